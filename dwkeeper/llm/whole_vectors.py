"""Vectors in whole numbers, so that sums, distances and inner products of them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size from which a component counts as unusable: squared distances of larger ones need more than 64 bits.
TOO_LARGE = 1 << 14


def whole_vectors(vectors: DataFrame, factor: int) -> DataFrame:
    """``vectors`` with an array of int ``whole``: each component of ``embedding`` times ``factor``, rounded down.

    Rows whose vector is null or empty, or has a null, non-finite or too large component, are left out.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.abs(x.cast("double")) < TOO_LARGE)
    return vectors.where(usable).withColumn(
        "whole", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("int")))
