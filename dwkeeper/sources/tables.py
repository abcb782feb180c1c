"""Loading the warehouse-operations tables from a folder of Parquet files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (stored as ``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> StructType:
    """The declared schema of a stored table, read from the Parquet footers."""
    return load_table(spark, tables_dir, name).schema


def footer_counts(spark: SparkSession, tables_dir: str, names: list[str] | tuple) -> DataFrame:
    """``table_name, table_cnt`` of stored tables, counted from their files' footers alone.

    Only the newer file reader takes a count from the footers, so the result belongs to a session
    of its own with that reader switched on; the caller's settings stay as they are.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return reduce(DataFrame.unionAll, [load_table(session, tables_dir, name).agg(F.count("*").alias("table_cnt")).select(
        F.lit(name).alias("table_name"), "table_cnt") for name in names])
