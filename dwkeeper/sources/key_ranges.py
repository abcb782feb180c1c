"""Reading a table in ranges of a key that hold about equally many rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from math import isfinite

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S.%f}'"
    return f"DATE '{value}'" if isinstance(value, dt.date) else str(value)


def range_predicates(table: DataFrame, key: str, ranges: int, quote: str = "`") -> list[str]:
    """SQL conditions that split the rows by a numeric or time key; each row satisfies exactly one.

    The bounds are approximate quantiles, so a cluster of keys or an outlier doesn't make one range
    much larger than the others, as equally wide ranges would. Only the key is read for them. Null
    keys belong to the first range. A key with few distinct values gives fewer ranges.
    """
    shares = [n / ranges for n in range(1, ranges)]
    bounds = table.agg(F.percentile_approx(F.col(f"`{key}`"), shares)).first()[0] if shares else None
    cuts, name = [_literal(b) for b in sorted({b for b in bounds or [] if not isinstance(b, float) or isfinite(b)})], f"{quote}{key}{quote}"
    if not cuts:
        return ["1 = 1"]
    between = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{name} < {cuts[0]} OR {name} IS NULL", *between, f"{name} >= {cuts[-1]}"]


def read_in_ranges(table: DataFrame, key: str, ranges: int) -> DataFrame:
    """The rows of a stored table, each range of keys in a scan of its own with the range pushed into it.

    Nothing is shuffled. It pays where rows are stored about in the order of the key, as those of
    an application table are: a scan then skips the parts that hold other ranges.
    """
    return reduce(DataFrame.unionAll, [table.where(p) for p in range_predicates(table, key, ranges)])
