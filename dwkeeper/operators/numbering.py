"""Numbering rows 1..n in a global order without moving them to one task.

A window ``row_number()`` with no partition clause sends every row to a single
task. Here the rows are range-partitioned on the order keys and sorted inside
each partition; each partition's row count (one small row per partition) gives
its starting offset, and a row's number is that offset plus its position in the
partition. The ranged frame is checkpointed so both passes see the same
partitions even if an executor is lost.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwkeeper.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows 1..n by ``order`` (which should be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id()) \
        .checkpoint(eager=True)
    sizes = {r["_pid"]: r["count"] for r in ranged.groupBy("_pid").count().collect()}
    pids = sorted(sizes)
    starts = [0, *accumulate(sizes[p] for p in pids)][:-1]
    if not pids:
        return ranged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("int"))
    offsets = F.create_map(*[x for p, s in zip(pids, starts) for x in (F.lit(p), F.lit(s))])
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    number = (offsets[F.col("_pid")] + position + F.lit(1)).cast("int")
    return ranged.withColumn(name, number).drop("_pid", "_mid")
