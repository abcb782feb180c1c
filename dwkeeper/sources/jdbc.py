"""Reading and writing relational databases over JDBC.

Reads are split into key ranges of similar size, each a query of its own that an
executor pulls; together they cover the whole key space, so every row is read
exactly once, those with NULL keys included. Writes go in batches;
a replace empties the target with ``TRUNCATE`` and keeps its definition.
JDBC writes commit per partition, so they are not atomic across the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dwkeeper.sources.key_ranges import range_predicates


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of one database."""
    url: str
    properties: dict = field(default_factory=dict)
    fetch_size: int = 10_000
    batch_size: int = 10_000

    def options(self) -> dict:
        return {"url": self.url, **self.properties}


def jdbc_scan(spark: SparkSession, source: JdbcSource, table: str, split_column: str | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Rows of ``table`` (or a ``(subquery) alias``), read in parallel key ranges when a split column is given.

    The ranges hold about equally many rows; a first query reads the split column alone to find them.
    """
    reader = spark.read.format("jdbc").options(**source.options()).option("fetchsize", source.fetch_size)
    if not split_column:
        return reader.option("dbtable", table).load()
    keys = reader.option("dbtable", f"(SELECT {split_column} FROM {table}) split_keys").load()
    return spark.read.jdbc(source.url, table, predicates=range_predicates(keys, split_column, num_partitions, quote=""),
                           properties={**source.properties, "fetchsize": str(source.fetch_size)})


def jdbc_append(df: DataFrame, source: JdbcSource, table: str) -> None:
    """Insert ``df``'s rows into ``table`` in batches; an empty frame writes nothing."""
    df.write.format("jdbc").options(**source.options()).option("dbtable", table) \
        .option("batchsize", source.batch_size).mode("append").save()


def jdbc_replace(df: DataFrame, source: JdbcSource, table: str) -> None:
    """Empty ``table`` (keeping its definition) and load ``df`` into it."""
    df.write.format("jdbc").options(**source.options()).option("dbtable", table) \
        .option("batchsize", source.batch_size).option("truncate", "true").mode("overwrite").save()


@dataclass(frozen=True)
class JdbcTables:
    """A database's tables as a source for the ingest and copy jobs (``read(name)``).

    ``split_columns`` names, per table, a numeric or date key to read in
    parallel ranges; other tables are read in one pass.
    """
    spark: SparkSession
    source: JdbcSource
    split_columns: dict = field(default_factory=dict)
    num_partitions: int = 8

    def read(self, table: str) -> DataFrame:
        return jdbc_scan(self.spark, self.source, table, self.split_columns.get(table), self.num_partitions)


@dataclass(frozen=True)
class JdbcTarget:
    """A database as the target of a copy: each table is emptied and reloaded (``replace``)."""
    source: JdbcSource

    def replace(self, table: str, df: DataFrame) -> int:
        """Reload ``table`` with ``df``; returns the rows written. Validates the rows can be read first."""
        rows = df.count()
        jdbc_replace(df, self.source, table)
        return rows
