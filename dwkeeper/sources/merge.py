"""Merging change rows into a keyed table, the newest version of each key winning.

The target is a Parquet table partitioned by a value computed from the key
(``_part``): a block of ids, a date, or a hash bucket. Because the partition
is a function of the key, every version of a key lands in the same partition,
so a batch only has to rewrite the partitions it touches: their current rows
and the batch are reduced to the newest row per key and written to a new folder.

All changes of a batch appear in one commit (:mod:`~dwkeeper.sources.commits`), and several writers
may merge into one table at the same time. A merge that stops before its commit leaves the table as
it was, and its batch can be applied again.

Choose the partition so changes stay local: ids assigned in increasing order
(executions, lock captures) partition by id block, histories by date, so a
batch of recent changes rewrites only recent partitions; hash buckets spread
keys evenly but make every large batch touch every bucket.

Re-applying a batch, or applying batches in any order, gives the same table,
because "newest wins" is order-independent and exact repeats collapse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.operators.runs import latest_by
from dwkeeper.sources.commits import BUCKET, newest, read_folders, read_parts, rewrite

#: Hash buckets used when no partition expression is given.
DEFAULT_BUCKETS = 16

#: Ids per partition when a table is partitioned by id block.
ID_BLOCK = 1_000_000


def bucket_of(keys: list[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash bucket of the key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("long")


def id_block(column: str, block: int = ID_BLOCK) -> Column:
    """Block of ``block`` consecutive ids the value falls in."""
    return F.floor(F.col(column) / F.lit(block)).cast("long")


def day_number(column: str) -> Column:
    """Days since 1970-01-01 of a date column."""
    return F.unix_date(F.col(column)).cast("long")


def _reduce(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Newest row per key, or plain de-duplication when there is no order."""
    if not order:
        return df.dropDuplicates(keys)
    return latest_by(df, keys, order).select(*df.columns)


def merge_latest(batch: DataFrame, target: str, keys: list[str], order: list[str],
                 partition: Column | None = None) -> list[int]:
    """Upsert ``batch`` into the table at ``target``: per key the row greatest on ``order`` wins.

    ``partition`` must be computed from the key columns only (default: a hash
    bucket of ``keys``) and not be null. With an empty ``order`` the table keeps one
    row per distinct ``keys``. Returns the partitions the batch touched (dates, id
    blocks or buckets, so few), for callers that refresh summaries of just those.
    """
    part = partition if partition is not None else bucket_of(keys)
    touched = partitions_of(batch, part)

    def merged(current: DataFrame, parts: list[int]) -> DataFrame:
        changes = batch if len(parts) == len(touched) else batch.where(part.isin(parts))
        return _reduce(current.drop(BUCKET).unionByName(changes), keys, order).withColumn(BUCKET, part)

    rewrite(batch.sparkSession, target, batch.schema, touched, merged)
    return touched


def partitions_of(rows: DataFrame, part: Column) -> list[int]:
    """The partitions that rows fall in."""
    return sorted(r[0] for r in rows.select(part.alias(BUCKET)).distinct().collect())


def replace_partitions(rows: DataFrame, target: str, partition: Column) -> list[int]:
    """Make ``rows`` all that the partitions they fall in hold; others stay as they are."""
    touched = partitions_of(rows, partition)
    rewrite(rows.sparkSession, target, rows.schema, touched,
            lambda _, parts: rows.withColumn(BUCKET, partition).where(F.col(BUCKET).isin(parts)))
    return touched


def read_partitions(spark: SparkSession, target: str, schema: T.StructType, touched: list[int]) -> DataFrame:
    """Rows of the merged table in the given partitions (the partition column kept)."""
    return read_parts(spark, target, schema, touched)


def refresh_summary(summarize: Callable[[list[int]], DataFrame], touched: list[int], summary_target: str) -> None:
    """Replace the summaries of the touched partitions with ``summarize(partitions)``, whose rows hold ``_part``.

    It reads the summarized table itself, so that a summary made again after another writer's
    commit covers that writer's rows.
    """
    if touched:
        one = summarize(touched[:1]).drop(BUCKET)
        rewrite(one.sparkSession, summary_target, one.schema, touched, lambda _, parts: summarize(parts))


def read_merged(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The merged table's rows, with their declared schema or else the stored one."""
    folders = newest(spark, target)[1].values()
    if schema is None:
        schema = spark.read.parquet(*[f"{target}/{f}" for f in folders if f]).drop(BUCKET).schema
    return read_folders(spark, target, schema, folders).drop(BUCKET)


read_summary = read_merged
