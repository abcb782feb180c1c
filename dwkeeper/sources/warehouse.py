"""Warehouse tables: ORC day-partitioned snapshots, append-only histories and tables replaced whole.

Partitions are replaced atomically from a reader's point of view: each load
writes its rows to a fresh attempt folder (Spark's commit protocol makes the
folder complete only when the job commits) and then points the catalog
partition at it with one ``ALTER TABLE ... SET LOCATION``. A reader sees the
old rows or the new rows, never a half-written partition, and a stopped load
leaves only an unattached attempt folder behind.

A journal of small files, one for each start and each finished load, says which folder holds each
partition and with which columns. The warehouse lasts as long as its folder does: a later process
opens it by its path, and any process sees what others have loaded since.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.config import RunConfig
from dwkeeper.session import new_work_dir
from dwkeeper.sources import storage


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class Warehouse:
    """A catalog database whose tables live under ``root`` (a shared folder)."""

    spark: SparkSession
    root: str
    database: str
    #: What the catalog knows of each table: finished load by partition (``""`` for a table replaced whole).
    _loads: dict[str, dict[str, dict]] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse database in the shared work folder."""
        root = new_work_dir(spark, label)
        return cls(spark, root, f"dwk_{uuid.uuid4().hex[:10]}").create()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The lasting warehouse in the folder ``root``, with all tables loaded so far; a new one if it has none."""
        root = root.rstrip("/")
        wh = cls(spark, root, f"dwk_{hashlib.sha256(root.encode()).hexdigest()[:10]}").create()
        for table in wh.tables():
            wh.refresh(table)
        return wh

    @classmethod
    def of_run(cls, spark: SparkSession, run: RunConfig, label: str) -> "Warehouse":
        """The lasting warehouse that the run names, or else a new one for this job."""
        return cls.open(spark, run.warehouse) if run.warehouse else cls.fresh(spark, label)

    def tables(self) -> list[str]:
        """Names of all tables loaded so far."""
        return [unquote(name) for name in storage.names_in(self.spark, f"{self.root}/_load_journal")]

    def create(self) -> "Warehouse":
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION {_literal(self.root)}")
        return self

    def name(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        self.refresh(table)
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """All rows loaded so far, by whichever process.

        Where loads had different columns, the table has all of them: null where a load lacked one,
        and text where a column changed its type.
        """
        self.refresh(table)
        loads = [x for part, x in self._loads.get(table, {}).items() if part]
        if len({x["schema"] for x in loads}) > 1:
            return self._evolved(table, loads)
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(self.name(table))

    def _evolved(self, table: str, loads: list[dict]) -> DataFrame:
        by_schema: dict[str, list[dict]] = {}
        for x in sorted(loads, key=lambda x: x["noted_at"]):
            by_schema.setdefault(x["schema"], []).append(x)
        schemas = {text: T.StructType.fromJson(json.loads(text)) for text in by_schema}
        kinds: dict[str, set] = {}
        for f in (f for schema in schemas.values() for f in schema.fields):
            kinds.setdefault(f.name, set()).add(f.dataType)
        part, base = loads[0]["partition_col"], f"{self.location(table)}/_attempts"

        def read(text: str) -> DataFrame:
            stored = T.StructType([*schemas[text].fields, T.StructField(part, T.StringType())])
            rows = self.spark.read.schema(stored).format(loads[0]["format"]).option("basePath", base).load(
                [x["location"] for x in by_schema[text]])
            columns = [(F.col(_quote(c)) if c in schemas[text].names else F.lit(None)).cast(
                next(iter(k)) if len(k) == 1 else T.StringType()).alias(c) for c, k in kinds.items()]
            return rows.select(*columns, _quote(part))

        return reduce(DataFrame.unionByName, map(read, by_schema))

    # -- journal ----------------------------------------------------------------

    def _journal(self, table: str) -> str:
        return f"{self.root}/_load_journal/{quote(table, safe='')}"

    def note(self, table: str, partition: str, attempt: str, state: str, rows: int | None, location: str, **details) -> None:
        """Add a journal entry; its name tells partition, time, attempt and state, so lists of them are enough to search."""
        at = time.time_ns()
        entry = {"rows_written": rows, "location": location, "noted_at": at, **details}
        storage.publish(self.spark, f"{self._journal(table)}/{quote(partition, safe='')},{at:020d},{attempt},{state}", json.dumps(entry))

    def _entries(self, table: str) -> list[tuple[str, str, str, str, str]]:
        """``(partition, time, attempt, state, file name)`` of each journal entry of a table, oldest first."""
        parts = [(*name.split(","), name) for name in storage.names_in(self.spark, self._journal(table)) if name.count(",") == 3
                 and not name.endswith(".draft")]
        return sorted(((unquote(p), at, attempt, state, name) for p, at, attempt, state, name in parts), key=lambda e: e[1])

    def _finished(self, table: str) -> dict[str, str]:
        """File name of each partition's newest finished load."""
        return {p: name for p, _, _, state, name in self._entries(table) if state == "committed"}

    def committed(self, table: str) -> dict[str, str]:
        """The folder that each partition's newest finished load wrote."""
        self.refresh(table)
        return {p: x["location"] for p, x in self._loads.get(table, {}).items()}

    def unfinished_attempts(self, table: str, partition: str) -> list[str]:
        """Attempts of a partition that started but never committed."""
        own = [(attempt, state) for p, _, attempt, state, _ in self._entries(table) if p == partition]
        return sorted({a for a, state in own if state == "started"} - {a for a, state in own if state == "committed"})

    def refresh(self, table: str) -> None:
        """Tell the catalog of loads that it doesn't know yet."""
        known = self._loads.setdefault(table, {})
        new = {p: {**json.loads(storage.read_text(self.spark, f"{self._journal(table)}/{name}")), "name": name}
               for p, name in self._finished(table).items() if known.get(p, {}).get("name") != name}
        if not new:
            return
        newest = max(new.values(), key=lambda x: x["noted_at"])
        schema = T.StructType.fromJson(json.loads(newest["schema"]))
        if newest["partition_col"] is None:
            self._switch(table, schema, newest["location"], newest["format"])
        else:
            self._create_partitioned(table, schema, newest["partition_col"], newest["format"], newest["comment"])
            spec = {p: f"PARTITION ({_quote(newest['partition_col'])}={_literal(p)})" for p in new}
            located = " ".join(f"{spec[p]} LOCATION {_literal(x['location'])}" for p, x in new.items())
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {located}")
            for p, x in new.items():
                self.spark.sql(f"ALTER TABLE {self.name(table)} {spec[p]} SET LOCATION {_literal(x['location'])}")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        known.update(new)

    # -- day-partitioned snapshot tables ----------------------------------------

    def _create_partitioned(self, table: str, schema: T.StructType, partition_col: str, fmt: str, comment: str | None) -> None:
        extra = f" COMMENT {_literal(comment)}" if comment else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_columns(schema)}, {_quote(partition_col)} string) "
            f"USING {fmt} PARTITIONED BY ({_quote(partition_col)}){extra} "
            f"LOCATION {_literal(self.location(table))}")

    def ensure_partitioned(self, table: str, schema: T.StructType, partition_col: str,
                           fmt: str = "orc", comment: str | None = None) -> None:
        """Create the table (partitioned by a string column) if the catalog lacks it, with all finished partitions."""
        if not self.exists(table):
            self._create_partitioned(table, schema, partition_col, fmt, comment)

    def replace_partition(self, table: str, df: DataFrame, partition_col: str, value: str,
                          fmt: str = "orc", comment: str | None = None) -> dict:
        """Replace one partition with ``df``'s rows, atomically for readers; returns a load report row.

        An empty ``df`` leaves the partition empty. Rerunning with the same
        rows gives the same partition content.
        """
        attempt, counted = uuid.uuid4().hex, Observation()
        folder = f"{self.location(table)}/_attempts/{partition_col}={value}/{attempt}"
        self.note(table, value, attempt, "started", None, folder)
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists").save(folder)
        rows = counted.get["rows"]
        self.note(table, value, attempt, "committed", rows, folder, schema=df.schema.json(), partition_col=partition_col,
                  format=fmt, comment=comment)
        self.refresh(table)
        return {"table_name": table, "partition": value, "attempt_id": attempt, "rows_written": rows,
                "location": folder}

    def read_partition(self, table: str, partition_col: str, value: str) -> DataFrame:
        return self.table(table).where(F.col(partition_col) == value)

    # -- append-only tables -------------------------------------------------------

    def append_batch(self, table: str, df: DataFrame, batch_id: str, batch_col: str = "load_id",
                     fmt: str = "parquet") -> dict:
        """Append ``df`` as one new batch partition; re-applying the same ``batch_id`` replaces it.

        Existing batches are never touched, and a failed write leaves no rows
        behind because the batch becomes visible only when its partition is
        registered.
        """
        return self.replace_partition(table, df, batch_col, batch_id, fmt)

    # -- tables replaced whole ------------------------------------------------------

    def replace_table(self, table: str, df: DataFrame, fmt: str = "parquet") -> dict:
        """Replace a whole table's rows atomically.

        The rows are written to a fresh folder first; the table is switched to
        it only after the write succeeded, so a failed load leaves the old rows.
        """
        folder, counted = self.new_version(table), Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists").save(folder)
        rows = counted.get["rows"]
        self.attach(table, df.schema, folder, rows, fmt)
        return {"table_name": table, "rows_written": rows, "location": folder}

    def new_version(self, table: str) -> str:
        """A folder for the next rows of a table that is replaced whole."""
        return f"{self.location(table)}/_versions/{uuid.uuid4().hex}"

    def attach(self, table: str, schema: T.StructType, folder: str, rows: int | None = None, fmt: str = "parquet") -> None:
        """Switch a table to the rows in a folder; columns that aren't in ``schema`` are not seen."""
        storage.make_folder(self.spark, folder)
        self.note(table, "", uuid.uuid4().hex, "committed", rows, folder, schema=schema.json(), partition_col=None, format=fmt)
        self.refresh(table)

    def _switch(self, table: str, schema: T.StructType, folder: str, fmt: str) -> None:
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            if self.spark.table(self.name(table)).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_literal(folder)}")
                return
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_columns(schema)}) USING {fmt} LOCATION {_literal(folder)}")
