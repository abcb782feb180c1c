"""Retention of dated partition and backup folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.config import DEFAULT_RUN

DATED_NAME = r"^[0-9]{8}$"


def folder_date(name):
    """The date a folder name stands for: exactly 8 digits forming a valid ``yyyyMMdd``, else NULL."""
    return F.when(name.rlike(DATED_NAME), F.try_to_date(name, "yyyyMMdd"))


def expired_partitions(partition_dirs: DataFrame, keep: int = 30) -> DataFrame:
    """Dated folders of each table beyond its newest ``keep`` dates; other names are never expired.

    Retention goes by count, not age. Only the list is returned; nothing is
    deleted. The ranking window is per table, whose size is bounded by the
    number of dated folders it has.
    """
    dated = partition_dirs.select("table_name", "name").distinct() \
        .withColumn("partition_date", folder_date(F.col("name"))).where(F.col("partition_date").isNotNull())
    w = Window.partitionBy("table_name").orderBy(F.desc("partition_date"), F.desc("name"))
    ranked = dated.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") > keep).select("table_name", "name", "partition_date", "rank")


EXPIRED_PARTITIONS_SQL = f"""WITH d AS (
  SELECT DISTINCT table_name, name, TRY_STRPTIME(name, '%Y%m%d')::DATE AS partition_date
  FROM partition_dirs WHERE regexp_full_match(name, '[0-9]{{8}}'))
SELECT table_name, name, partition_date, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY partition_date DESC, name DESC) AS rank
  FROM d WHERE partition_date IS NOT NULL)
WHERE rank > {DEFAULT_RUN.keep_partitions}"""
