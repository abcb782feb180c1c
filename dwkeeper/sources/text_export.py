"""Headerless delimited text for bulk loads, lossless in both directions.

The format is the text format of PostgreSQL-style ``COPY``: one line per row,
fields joined by a one-character separator, NULL written as ``\\N``, and
inside values a backslash written as ``\\\\``, newline as ``\\n``, carriage
return as ``\\r`` and the separator as ``\\xHH``. No escaped value contains a
raw separator or line break, so any line and any field can be split on them
directly. Encoding and decoding are column expressions; the write produces one
part file per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARK = "\\N"


def _hex_escape(sep: str) -> str:
    return "\\x%02X" % ord(sep)


def encode_field(value: Column, sep: str = "|") -> Column:
    """A value as COPY text (NULL as ``\\N``)."""
    text = value.cast("string")
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("\n"), F.lit("\\n"))
    text = F.replace(text, F.lit("\r"), F.lit("\\r"))
    text = F.replace(text, F.lit(sep), F.lit(_hex_escape(sep)))
    return F.coalesce(text, F.lit(NULL_MARK))


def decode_field(field: Column, sep: str = "|") -> Column:
    """Inverse of :func:`encode_field`.

    The field is cut at each escaped backslash first, so the remaining
    escapes in every piece are unambiguous; the pieces are then rejoined
    with a single backslash.
    """
    pieces = F.split(field, r"\\\\", -1)

    def unescape(p: Column) -> Column:
        p = F.replace(p, F.lit("\\n"), F.lit("\n"))
        p = F.replace(p, F.lit("\\r"), F.lit("\r"))
        return F.replace(p, F.lit(_hex_escape(sep)), F.lit(sep))

    decoded = F.array_join(F.transform(pieces, unescape), "\\")
    return F.when(field == F.lit(NULL_MARK), F.lit(None).cast("string")).otherwise(decoded)


def encode_lines(df: DataFrame, columns: list[str], sep: str = "|") -> DataFrame:
    """One ``value`` column of encoded lines."""
    return df.select(F.concat_ws(sep, *[encode_field(F.col(f"`{c}`"), sep) for c in columns]).alias("value"))


def export_text(df: DataFrame, path: str, columns: list[str], sep: str = "|") -> None:
    """Write the chosen columns as COPY text part files into a new folder ``path``."""
    encode_lines(df, columns, sep).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str, columns: list[str], sep: str = "|") -> DataFrame:
    """Read COPY text part files back into string columns named ``columns``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    fields = F.split(F.col("value"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    return lines.select(*[decode_field(fields[i], sep).alias(c) for i, c in enumerate(columns)])
