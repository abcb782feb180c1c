"""Keeping a copy of a table equal to its source by copying only the key ranges that differ.

Both sides are compared by row counts and checksums of wide key ranges first. Where these differ,
narrow ranges are compared, and only in differing narrow ranges are rows compared one by one. The
copy is a table of partitions (:mod:`~dwkeeper.sources.commits`), so a repair is one commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.sources import merge
from dwkeeper.sources.commits import BUCKET, rewrite
from dwkeeper.sources.scratch import materialize

#: Keys in a range that is copied as a whole, ranges that share a first checksum, and those in a partition of the copy.
RANGE, WIDE, BLOCK = 1000, 1000, 1000


def _start(key: str, size: int) -> Column:
    return (F.floor(F.col(key) / size) * size).cast("long")


def _checksums(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Row count and checksum of each range that has rows; null and empty values give different sums."""
    values = [F.col(f"`{c}`") for c in rows.columns]
    row_hash = F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(38,0)")
    return rows.groupBy(_start(key, size).alias("range_start")).agg(F.count("*").alias("n"), F.sum(row_hash).alias("checksum"))


def _differing(source: DataFrame, replica: DataFrame, key: str, size: int) -> DataFrame:
    left, right = (_checksums(rows, key, size).select("range_start", F.struct("n", "checksum").alias(side))
                   for rows, side in ((source, "source"), (replica, "replica")))
    return materialize(left.join(right, "range_start", "full").where(
        ~F.col("source").eqNullSafe(F.col("replica"))).select("range_start"), "ranges")


def _within(rows: DataFrame, key: str, size: int, ranges: DataFrame) -> DataFrame:
    """The rows in some ranges; the span of these reaches the scan."""
    first, last = ranges.agg(F.min("range_start"), F.max("range_start")).first()
    if first is None:
        return rows.limit(0)
    span = rows.where(F.col(key).between(first, last + size - 1)).withColumn("range_start", _start(key, size))
    return span.join(ranges, "range_start", "left_semi").drop("range_start")


def range_differences(source: DataFrame, replica: DataFrame, key: str, size: int = RANGE) -> DataFrame:
    """``range_start, source_rows, replica_rows, missing, extra, changed`` for each range of ``size`` keys that differs.

    ``key`` is a whole number that is neither null nor repeated. ``missing`` rows are only in the
    source, ``extra`` ones only in the replica, ``changed`` ones in both with another value. Null
    equals null and differs from all else.
    """
    wide = _differing(source, replica, key, size * WIDE)
    source, replica = (_within(rows, key, size * WIDE, wide) for rows in (source, replica))
    narrow = _differing(source, replica, key, size)
    left, right = (_within(rows, key, size, narrow).select(F.col(key).alias("key"), F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias(side))
                   for rows, side in ((source, "source"), (replica, "replica")))
    both = left.join(right, "key", "full")
    in_source, in_replica = F.col("source").isNotNull(), F.col("replica").isNotNull()
    counted = {"source_rows": in_source, "replica_rows": in_replica, "missing": ~in_replica, "extra": ~in_source,
               "changed": in_source & in_replica & ~F.col("source").eqNullSafe(F.col("replica"))}
    return both.groupBy(_start("key", size).alias("range_start")).agg(
        *[F.count_if(condition).alias(name) for name, condition in counted.items()])


def _partition(key: str, size: int) -> Column:
    return merge.id_block(key, size * BLOCK)


def write_replica(rows: DataFrame, target: str, key: str, size: int = RANGE) -> None:
    """Store a copy of a table, or replace those of its partitions that ``rows`` fall in."""
    merge.replace_partitions(rows, target, _partition(key, size))


def read_replica(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return merge.read_merged(spark, target, schema)


def repair_replica(source: DataFrame, target: str, key: str, size: int = RANGE) -> DataFrame:
    """Make the copy at ``target`` equal to ``source``; returns the differing ranges as they were before.

    In those ranges the copy's rows are replaced by the source's, so rows that the source lacks go.
    Rows of all other ranges are kept as they are, and partitions without a differing range aren't touched.
    """
    spark = source.sparkSession
    found = materialize(range_differences(source, read_replica(spark, target, source.schema), key, size), "differences")
    ranges = found.select("range_start")
    touched = merge.partitions_of(ranges, _partition("range_start", size))

    def repaired(current: DataFrame, parts: list[int]) -> DataFrame:
        kept = current.drop(BUCKET).withColumn("range_start", _start(key, size)).join(ranges, "range_start", "left_anti").drop("range_start")
        return kept.unionByName(_within(source, key, size, ranges)).withColumn(BUCKET, _partition(key, size)).where(F.col(BUCKET).isin(parts))

    if touched:
        rewrite(spark, target, source.schema, touched, repaired)
    return found
