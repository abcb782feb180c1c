"""Jobs that write: ODS snapshots, database copies, history appends, merges and exports.

Every job that writes returns what it wrote, read back from storage, so the
result can be checked against the source. Output goes to a
:class:`~dwkeeper.sources.warehouse.Warehouse` (a catalog database in a
shared folder): the lasting one that the run configuration names, or else a
new one for each job.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.config import DEFAULT_RUN, RunConfig
from dwkeeper.functions.numbers import ratio_e4, ratio_value
from dwkeeper.functions.status import status_code_from_api_name, status_code_sql
from dwkeeper.functions.times import as_date, instant_literal
from dwkeeper.operators import catalog, counts, ingest, payloads, pages, runs, scheduler
from dwkeeper.session import new_work_dir
from dwkeeper.sources import merge, storage, text_export
from dwkeeper.sources.key_ranges import read_in_ranges
from dwkeeper.sources.tables import load_table, table_path
from dwkeeper.sources.warehouse import Warehouse

PARTITION_COL = "partition_day"


def ods_table_name(source_table: str) -> str:
    """The snapshot table of a source table, which may be given with its database (``db.table``)."""
    return f"ods_{source_table.lower().replace('.', '_')}_dd_f"


# --- ODS snapshots ------------------------------------------------------------

def load_snapshot(wh: Warehouse, source: DataFrame, source_table: str, partition_day: str,
                  loaded_at: str) -> dict:
    """Replace one day partition of ``ods_<table>_dd_f`` with a full conformed copy of ``source``."""
    conformed = ingest.ods_conform(source, loaded_at)
    return wh.replace_partition(ods_table_name(source_table), conformed, PARTITION_COL, partition_day)


def restart_snapshot_load(wh: Warehouse, source: DataFrame, source_table: str, partition_day: str,
                          loaded_at: str) -> dict:
    """Finish a snapshot load that stopped midway, leaving the day as one clean run would.

    Unfinished attempts (started in the journal, never committed) are
    reported; their folders were never attached to the table, so readers
    never saw them. The day is then loaded again from scratch.
    """
    target = ods_table_name(source_table)
    stale = wh.unfinished_attempts(target, partition_day)
    report = load_snapshot(wh, source, source_table, partition_day, loaded_at)
    report["abandoned_attempts"] = stale
    return report


def snapshot_partition(wh: Warehouse, source_table: str, partition_day: str) -> DataFrame:
    return wh.read_partition(ods_table_name(source_table), PARTITION_COL, partition_day)


def ods_daily_snapshot(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Load the day's snapshot of ``source_orders`` and return the partition as stored."""
    wh = Warehouse.of_run(spark, run, "ods")
    load_snapshot(wh, load_table(spark, tables_dir, "source_orders"), "source_orders", run.partition_day,
                  run.loaded_at)
    return snapshot_partition(wh, "source_orders", run.partition_day)


LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("error", T.StringType())])


@dataclass(frozen=True)
class FolderSource:
    """Source databases stored as a folder of ``<table>.parquet`` or ``<database>.<table>.parquet`` tables."""
    spark: SparkSession
    tables_dir: str

    def read(self, table: str) -> DataFrame:
        return load_table(self.spark, self.tables_dir, table)

    def holds(self, table: str) -> bool:
        return storage.exists(self.spark, table_path(self.tables_dir, table))


def _qualified(listed: DataFrame) -> set[str]:
    """Names of listed tables (db_name, table_name), with their database where several have a table of that name."""
    found = {tuple(r) for r in listed.select("db_name", "table_name").collect()}
    names = [table for _, table in found]
    return {f"{db}.{table}" if names.count(table) > 1 else table for db, table in found}


def _with_absent(report: DataFrame, absent: list[str]) -> DataFrame:
    """A load report with a row for each catalogued table that the source doesn't hold."""
    rows = [(name, None, "absent", None, None) for name in absent]
    return report.unionByName(report.sparkSession.createDataFrame(rows, LOAD_REPORT_SCHEMA))


def ingest_database(wh: Warehouse, source, table_names: list[str], partition_day: str, loaded_at: str,
                    deny: tuple = (), parallel: int = 4) -> DataFrame:
    """Snapshot every listed table not on the deny list; one table's failure does not stop the rest.

    Only table names pass through the driver; each table is one distributed
    scan-conform-write job, and up to ``parallel`` tables load at once (Spark
    schedules concurrent jobs from driver threads).
    """
    def one(name: str) -> tuple:
        try:
            report = load_snapshot(wh, source.read(name), name, partition_day, loaded_at)
            return (name, ods_table_name(name), "loaded", report["rows_written"], None)
        except Exception as exc:
            return (name, ods_table_name(name), "failed", None, f"{type(exc).__name__}: {exc}")

    names = [n for n in sorted(set(table_names)) if n not in deny]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(one, names))
    return wh.spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def ods_database_ingest(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Snapshot the source tables the MySQL catalog lists (plus ``source_orders``) and report each load."""
    listed = catalog.select_tables(load_table(spark, tables_dir, "catalog_columns"), run.deny_tables) \
        .where(F.col("source_system") == "mysql")
    names = _qualified(listed) | {"source_orders"}
    source = FolderSource(spark, tables_dir)
    held = [n for n in sorted(names) if source.holds(n)]
    report = ingest_database(Warehouse.of_run(spark, run, "ods"), source, held, run.partition_day, run.loaded_at, run.deny_tables)
    return _with_absent(report, sorted(names - set(held)))


def replicate_database(wh: Warehouse, source, table_names: list[str], parallel: int = 4,
                       target=None, rules: dict | None = None, max_records: int | None = 0,
                       max_fraction: float | None = 0.02) -> DataFrame:
    """Copy each table to a same-named target table, names, types and column order unchanged.

    The target is the warehouse ``wh`` by default, where each table is
    replaced only after its new rows are fully written (a failed copy leaves
    the old rows); or any object with ``replace(name, df) -> rows``, such as a
    :class:`~dwkeeper.sources.jdbc.JdbcTarget`, which truncates and reloads.
    A failure is recorded and the other tables are still copied; up to
    ``parallel`` tables are copied at once. The report is built in ``wh``'s session.
    Tables with copy ``rules`` (name -> :class:`~dwkeeper.operators.ingest.CopyRules`)
    are copied only when their bad rows stay within both error limits.
    """
    def one(name: str) -> tuple:
        try:
            table_rules = (rules or {}).get(name)
            if table_rules is not None:
                verdict = ingest.error_limit_verdict(source.read(name), table_rules, max_records, max_fraction).first()
                if not verdict["passed"]:
                    return (name, name, "refused", None,
                            f"{verdict['bad_rows']} bad of {verdict['total_rows']} rows")
            if target is not None:
                return (name, name, "copied", target.replace(name, source.read(name)), None)
            report = wh.replace_table(name, source.read(name))
            return (name, name, "copied", report["rows_written"], None)
        except Exception as exc:
            return (name, name, "failed", None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(one, sorted(set(table_names))))
    return wh.spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def database_replication(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Copy the catalogued source tables (plus ``source_orders``) whose bad rows stay within the error limits."""
    listed = catalog.select_tables(load_table(spark, tables_dir, "catalog_columns")) \
        .where(F.col("source_system") == "mysql")
    names = _qualified(listed) | {"source_orders"}
    source = FolderSource(spark, tables_dir)
    held = [n for n in sorted(names) if source.holds(n)]
    report = replicate_database(Warehouse.of_run(spark, run, "replica"), source, held, rules={"source_orders": ingest.SOURCE_ORDERS_RULES},
                                max_records=run.max_bad_records, max_fraction=run.max_bad_fraction)
    return _with_absent(report, sorted(names - set(held)))


def row_count_snapshot_check(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Load the day's snapshot, compare its row count with the source's and record it in the count history.

    Raises when the counts differ (nothing is recorded then).
    """
    wh = Warehouse.of_run(spark, run, "ods")
    source = load_table(spark, tables_dir, "source_orders")
    load_snapshot(wh, source, "source_orders", run.partition_day, run.loaded_at)
    table = ods_table_name("source_orders")
    day = as_date(f"{run.partition_day[:4]}-{run.partition_day[4:6]}-{run.partition_day[6:]}")
    source_cnt = source.count()
    loaded_cnt = snapshot_partition(wh, "source_orders", run.partition_day).count()
    if source_cnt != loaded_cnt:
        raise RuntimeError(f"{table} {run.partition_day}: source has {source_cnt} rows, loaded {loaded_cnt}")
    history = spark.createDataFrame([(table, "", loaded_cnt, day, None)],
                                    "table_name string, table_desc string, table_cnt bigint, "
                                    "statistics_date date, ratio double") \
        .withColumn("create_time", instant_literal(run.run_time))
    wh.append_batch("table_counts_history", history, f"{run.partition_day}-{table}")
    return spark.createDataFrame([(table, day, source_cnt, loaded_cnt, source_cnt == loaded_cnt)],
                                 "table_name string, statistics_date date, source_cnt bigint, "
                                 "loaded_cnt bigint, match boolean")


# --- count history --------------------------------------------------------------

HISTORY_TABLE = "table_counts_history"


def append_count_history(wh: Warehouse, day_rows: DataFrame, run_time: str, batch_id: str) -> DataFrame:
    """Append a day's monitor rows with ``create_time = run_time`` as one batch; returns that batch."""
    batch = day_rows.select("table_name", "table_desc", "table_cnt", "statistics_date", "ratio",
                            instant_literal(run_time).alias("create_time"))
    wh.append_batch(HISTORY_TABLE, batch, batch_id)
    return wh.table(HISTORY_TABLE).where(F.col("load_id") == batch_id).drop("load_id")


def run_row_count_monitor(wh: Warehouse, table_counts: DataFrame, day, run_time: str) -> tuple[DataFrame, str]:
    """The daily monitor: the day's counts and ratios, appended to the history, and the digest message.

    The batch id is the day, so a rerun for the same day replaces that day's
    batch (its rows carry the rerun's ``create_time``) instead of adding a
    second copy. Returns the appended rows and the message.
    """
    day_rows = counts.day_counts(table_counts, day)
    appended = append_count_history(wh, day_rows, run_time, f"monitor-{as_date(day)}")
    message_rows = counts.count_digest(table_counts.where(F.col("statistics_date").isin(
        as_date(day), as_date(day) - dt.timedelta(days=1)))) \
        .where(F.col("statistics_date") == F.lit(as_date(day))).select("message").collect()
    return appended, (message_rows[0]["message"] if message_rows else "")


def record_row_counts(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Append the monitored day's counts to the history, store the day's message, and return the day's rows."""
    wh = Warehouse.of_run(spark, run, "monitor")
    table_counts = load_table(spark, tables_dir, "table_counts")
    _, message = run_row_count_monitor(wh, table_counts, run.day, run.run_time)
    wh.append_batch("count_messages", spark.createDataFrame([(message,)], "message string"), f"monitor-{run.day}")
    return counts.day_counts(table_counts, run.day)


def quarantine_payloads(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Store responses that cannot be parsed in the table ``payload_quarantine`` and return it."""
    wh = Warehouse.of_run(spark, run, "quarantine")
    wh.replace_table("payload_quarantine", payloads.payload_quarantine(load_table(spark, tables_dir, "scheduler_payloads")))
    return wh.table("payload_quarantine")


def copy_orders_within_limits(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Copy ``source_orders`` if its bad rows stay within the limits; returns the verdict either way.

    Bad rows and their reasons are stored in any case. A caller that must stop on a refused copy
    uses :func:`gated_copy`, which raises.
    """
    source, rules = load_table(spark, tables_dir, "source_orders"), ingest.SOURCE_ORDERS_RULES
    try:
        report = gated_copy(Warehouse.of_run(spark, run, "copy"), source, "source_orders", rules, run.max_bad_records, run.max_bad_fraction)
        verdict = ingest.within_limits(report["total_rows"], report["bad_rows"], run.max_bad_records, run.max_bad_fraction)
    except CopyRefused as refused:
        verdict = refused.verdict
    return spark.createDataFrame([verdict], "total_rows bigint, bad_rows bigint, bad_fraction double, passed boolean")


def count_history_append(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Append the monitored day's counts and ratios to the history and read back what was appended."""
    wh = Warehouse.of_run(spark, run, "history")
    day_rows = counts.day_counts(load_table(spark, tables_dir, "table_counts"), run.day)
    appended = append_count_history(wh, day_rows, run.run_time, f"{run.day}-{run.run_time}".replace(" ", "T"))
    return appended.where(F.col("create_time") == instant_literal(run.run_time))


def backfill_snapshots(wh: Warehouse, source_of, source_table: str, days: list[dt.date]) -> None:
    """Load the full copy of each day that isn't finished yet and append its row count to the history.

    ``source_of(day)`` gives the source as of a day. A day is finished once its count is recorded, so
    a stopped backfill goes on where it was; :func:`backfill_day` loads any day again.
    """
    finished = wh.committed(HISTORY_TABLE)
    for day in days:
        if _count_batch(source_table, day) not in finished:
            backfill_day(wh, source_of(day), source_table, day)


def _count_batch(source_table: str, day: dt.date) -> str:
    return f"{day:%Y%m%d}-{ods_table_name(source_table)}"


def backfill_day(wh: Warehouse, source: DataFrame, source_table: str, day: dt.date) -> None:
    """Replace one day's snapshot, stamped 01:00 of the day after, and its row in the count history."""
    loaded_at = f"{day + dt.timedelta(days=1)} 01:00:00"
    report = load_snapshot(wh, source, source_table, f"{day:%Y%m%d}", loaded_at)
    count = wh.spark.createDataFrame([(report["table_name"], report["rows_written"], day)],
                                     "table_name string, table_cnt bigint, statistics_date date")
    wh.append_batch(HISTORY_TABLE, count.withColumn("create_time", instant_literal(loaded_at)),
                    _count_batch(source_table, day))


def snapshot_days(wh: Warehouse, source_table: str, days: list[dt.date]) -> DataFrame:
    """Each day's stored rows against the day before, read from the whole snapshot table."""
    stored = wh.table(ods_table_name(source_table)).groupBy(PARTITION_COL).agg(
        F.count("*").alias("rows"), F.max("data_create_time").alias("loaded_at"))
    wanted = wh.spark.createDataFrame([(f"{d:%Y%m%d}", f"{d - dt.timedelta(days=1):%Y%m%d}") for d in days],
                                      f"{PARTITION_COL} string, day_before string")
    counted = wanted.join(stored, PARTITION_COL, "left").withColumn("row_cnt", F.coalesce("rows", F.lit(0)).cast("long"))
    before = counted.select(F.col(PARTITION_COL).alias("day_before"), F.col("row_cnt").alias("previous_cnt"))
    return counted.join(before, "day_before", "left").select(
        PARTITION_COL, "row_cnt", "previous_cnt",
        ratio_value(ratio_e4(F.col("row_cnt"), F.col("previous_cnt"))).alias("ratio"), "loaded_at")


# --- run fact tables --------------------------------------------------------------

RUN_FACT_SCHEMA = T.StructType([
    T.StructField("exec_id", T.LongType()), T.StructField("project_id", T.LongType()),
    T.StructField("flow_id", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("submit_time", T.LongType()), T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()), T.StructField("submit_day", T.StringType())])


def write_runs_by_day(wh: Warehouse, current: DataFrame, table: str = "flow_runs_by_day") -> DataFrame:
    """Write runs partitioned by UTC submit day, replacing only the days present; returns the table.

    All days appear in one commit, so readers never see some of them replaced and others not.
    """
    rows = current.select(*[f.name for f in RUN_FACT_SCHEMA.fields if f.name != "submit_day"],
                          runs.submit_day(current).cast("string").alias("submit_day"))
    merge.replace_partitions(rows, wh.location(table), F.unix_date(F.col("submit_day").cast("date")).cast("long"))
    return merge.read_merged(wh.spark, wh.location(table), RUN_FACT_SCHEMA)


def runs_partitioned_write(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Current runs written by submit day, read back."""
    needed = [f.name for f in RUN_FACT_SCHEMA.fields if f.name != "submit_day"]
    return write_runs_by_day(Warehouse.of_run(spark, run, "runs"), runs.current_runs(load_table(spark, tables_dir, "flow_runs"), needed))


#: Ties between records of one execution fetched at the same time go to the greater of these, in this order.
FEED_ORDER = ["fetched_at", "end_time", "status", "start_time", "submit_time", "project_id", "flow_id", "submit_user"]


def merge_feeds(target: str, feeds: list[DataFrame]) -> None:
    """Merge several feeds of execution records into one run table, each by a writer of its own at the same time.

    A writer commits a batch for each month of fetches. The record that is greatest on
    ``FEED_ORDER`` wins, so neither the batches nor the order of the commits matter.
    """
    def write(feed: DataFrame) -> None:
        for batch in _by_fetch_month(feed):
            merge.merge_latest(batch, target, ["exec_id"], FEED_ORDER, merge.id_block("exec_id"))

    with ThreadPoolExecutor(max_workers=max(1, len(feeds))) as writers:
        list(writers.map(write, feeds))


def _by_fetch_month(feed: DataFrame) -> list[DataFrame]:
    month = F.date_trunc("month", "fetched_at")
    bounds = feed.groupBy(month.alias("m")).agg(F.min("fetched_at"), F.max("fetched_at")).orderBy("m").collect()
    return [feed.where(F.col("fetched_at").between(F.lit(first), F.lit(last))) for _, first, last in bounds]


def run_feeds_merge(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """One run table from two feeds, the fetched run history and the stored execution responses, merged at the same time."""
    columns = ["exec_id", "project_id", "flow_id", "status", "submit_user", "submit_time", "start_time", "end_time", "fetched_at"]
    history = load_table(spark, tables_dir, "flow_runs").select(*columns)
    responses = payloads.execution_records(load_table(spark, tables_dir, "scheduler_payloads")).withColumn(
        "status", status_code_from_api_name(F.col("status"))).select(*columns)
    target = new_work_dir(spark, "run-feeds") + "/table"
    merge_feeds(target, [history, responses])
    return merge.read_merged(spark, target, history.schema)


def upsert_runs(batch: DataFrame, target: str) -> None:
    """Merge fetched execution rows into the run fact table at ``target``; the newest fetch wins.

    The table is partitioned by block of execution ids; the scheduler numbers
    executions in increasing order, so a batch of recent fetches rewrites only
    the newest blocks.
    """
    merge.merge_latest(batch, target, ["exec_id"], list(runs.CURRENT_ORDER), merge.id_block("exec_id"))


def runs_upsert(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Apply ``flow_runs`` as a change feed, one batch per fetch month, and read the fact table back."""
    feed = load_table(spark, tables_dir, "flow_runs")
    target = new_work_dir(spark, "run-facts") + "/table"
    for batch in _by_fetch_month(feed):
        upsert_runs(batch, target)
    return merge.read_merged(spark, target, feed.schema)


# --- exports and reads --------------------------------------------------------------

def bulk_text_export(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Export the chosen ``source_orders`` columns as COPY text part files and read them back."""
    cols = list(run.export_columns)
    path = new_work_dir(spark, "export") + "/source_orders"
    text_export.export_text(load_table(spark, tables_dir, "source_orders"), path, cols, run.export_separator)
    back = text_export.read_text(spark, path, cols, run.export_separator)
    return back.select(*[F.col(c).alias(c.lower()) for c in cols])


def source_table_read(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """``source_orders`` read in ranges of order ids, schema and values unchanged."""
    return read_in_ranges(load_table(spark, tables_dir, "source_orders"), "OrderId", spark.sparkContext.defaultParallelism)


class CopyRefused(RuntimeError):
    """A copy whose bad rows exceed a limit; ``verdict`` holds the counts."""

    def __init__(self, table: str, verdict: Row):
        super().__init__(f"copy of {table} refused: {verdict['bad_rows']} bad of {verdict['total_rows']} rows "
                         f"({verdict['bad_fraction']:.4f})")
        self.verdict = verdict


def gated_copy(wh: Warehouse, source: DataFrame, target_table: str, rules: ingest.CopyRules,
               max_records: int | None, max_fraction: float | None) -> dict:
    """Copy ``source`` only if its bad rows stay within both limits.

    The source is read once: its rows are counted while they are written, good and bad ones apart.
    Bad rows always become ``<target>_rejects`` with their reason; good rows become the target only
    when the verdict passes; otherwise the job fails with the counts.
    """
    counted, folder = Observation(), wh.new_version(target_table)
    reason = ingest.bad_row_reason(rules)
    marked = source.withColumn("reason", reason).withColumn("_bad", reason.isNotNull())
    marked.observe(counted, F.count(F.lit(1)).alias("total_rows"), F.count_if("_bad").alias("bad_rows")).write.partitionBy(
        "_bad").parquet(folder)
    verdict = ingest.within_limits(**counted.get, max_records=max_records, max_fraction=max_fraction)
    wh.attach(f"{target_table}_rejects", marked.drop("_bad").schema, f"{folder}/_bad=true")
    if not verdict["passed"]:
        raise CopyRefused(target_table, verdict)
    wh.attach(target_table, source.schema, f"{folder}/_bad=false")
    return {"table_name": target_table, "rows_written": verdict["total_rows"] - verdict["bad_rows"], "location": folder,
            **verdict.asDict()}


#: Response kind -> what turns its responses into rows.
PAYLOAD_PARSERS = {
    "projects": payloads.parse_project_payloads, "flows": payloads.parse_flow_payloads,
    "schedule": payloads.parse_schedule_payloads, "executions": payloads.parse_execution_payloads,
    "flow_nodes": payloads.parse_flow_node_payloads}


def load_scheduler_metadata(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Fill one table per response kind and a quarantine of bad responses; returns a report per kind.

    Every table is replaced by what the responses hold, so loading them again adds nothing.
    """
    loaded = [(kind, wh.replace_table(f"scheduler_{kind}", parse(responses))["rows_written"])
              for kind, parse in PAYLOAD_PARSERS.items()]
    wh.replace_table("payload_quarantine", payloads.payload_quarantine(responses))

    def per_kind(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("kind", "request_key", "fetched_at").distinct().groupBy("kind").agg(F.count("*").alias(name))

    return wh.spark.createDataFrame(loaded, "kind string, rows_loaded bigint").join(
        per_kind(responses, "payloads"), "kind", "left").join(
        per_kind(wh.table("payload_quarantine"), "quarantined"), "kind", "left").fillna(0).select(
        "kind", "payloads", "quarantined", "rows_loaded")


def scheduler_metadata_load(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Load stored scheduler responses of all kinds into a table each and report what was loaded."""
    return load_scheduler_metadata(Warehouse.of_run(spark, run, "scheduler"), load_table(spark, tables_dir, "scheduler_payloads"))


# --- scheduler dimension and due flows ------------------------------------------------

def refresh_project_dimension(wh: Warehouse, rows: DataFrame, table: str = "dim_scheduler_project") -> DataFrame:
    """Validate the new dimension rows, then replace the whole table with them.

    Rows must have a project id and name, and ids must be unique; the old
    table stays untouched when they do not.
    """
    check = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("project_id").alias("ids"),
                     F.count_if(F.col("project_id").isNull() | F.col("project_name").isNull()).alias("bad")).first()
    if check["bad"] or check["ids"] != check["n"]:
        raise ValueError(f"project dimension rows are invalid: {check.asDict()}")
    wh.replace_table(table, rows)
    return wh.table(table)


def project_dimension_refresh(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Rebuild the scheduler project dimension from stored responses and pages, read back."""
    p = load_table(spark, tables_dir, "scheduler_payloads")
    rows = scheduler.project_dimension(
        payloads.parse_project_payloads(p),
        pages.extract_project_descriptions(load_table(spark, tables_dir, "scheduler_pages")),
        payloads.parse_flow_payloads(p), payloads.parse_schedule_payloads(p))
    return refresh_project_dimension(Warehouse.of_run(spark, run, "dim"), rows)


def store_flows_due(wh: Warehouse, due: DataFrame, table: str = "flows_due") -> DataFrame:
    """Store due flows partitioned by due day (only the days present are replaced)."""
    rows = due.select("due_day", "flow_id", "next_execution_time")
    merge.replace_partitions(rows, wh.location(table), merge.day_number("due_day"))
    return merge.read_merged(wh.spark, wh.location(table), rows.schema)


def flows_due_tomorrow(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Flows due the day after each schedule-page capture, stored by due day and read back."""
    due = pages.flows_due_next_day(load_table(spark, tables_dir, "scheduler_pages"))
    return store_flows_due(Warehouse.of_run(spark, run, "due"), due)


#: Tables that caller SQL can name.
QUERY_TABLES = ("flow_runs", "job_logs", "scheduler_payloads", "scheduler_pages", "table_counts", "catalog_columns",
                "table_params", "data_dictionary", "lock_samples", "source_orders", "partition_dirs", "flow_sla")


def warehouse_sql_query(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN,
                        sql: str | None = None, args: dict | None = None) -> DataFrame:
    """Run caller SQL with bound named arguments over the stored tables and those that jobs have written.

    All are views under their names; a table of the run's lasting warehouse wins over a stored one.

    The default query lists each project's failed current runs per submit day
    on or after ``:since`` (epoch ms).
    """
    for name in QUERY_TABLES:
        load_table(spark, tables_dir, name).createOrReplaceTempView(name)
    if run.warehouse:
        written = Warehouse.open(spark, run.warehouse)
        for name in written.tables():
            written.table(name).createOrReplaceTempView(name)
    if sql is None:
        sql = WAREHOUSE_SQL_DEFAULT
        args = {"status": 70, "since": 0}
    return spark.sql(sql, args=args or {})


#: Default caller query of :func:`warehouse_sql_query`: failed current runs per project and UTC submit day.
WAREHOUSE_SQL_DEFAULT = """
WITH cur AS (
  SELECT exec_id, max_by(struct(status, project_id, submit_time), struct(fetched_at, end_time, status)) AS r
  FROM flow_runs GROUP BY exec_id)
SELECT r.project_id AS project_id, date_from_unix_date(CAST(floor(r.submit_time / 86400000) AS INT)) AS day,
       count(*) AS failed_runs
FROM cur WHERE r.status = :status AND r.submit_time >= :since
GROUP BY 1, 2"""


# ---------------------------------------------------------------------------
# DuckDB SQL of what the write jobs must read back, used to test them.

ODS_DAILY_SNAPSHOT_SQL = (f"SELECT *, '{DEFAULT_RUN.partition_day}' AS partition_day FROM ("
                          + ingest.ODS_CONFORM_SQL + ")")

ROW_COUNT_SNAPSHOT_CHECK_SQL = f"""SELECT 'ods_source_orders_dd_f' AS table_name,
  DATE '{DEFAULT_RUN.partition_day[:4]}-{DEFAULT_RUN.partition_day[4:6]}-{DEFAULT_RUN.partition_day[6:]}' AS statistics_date,
  count(*) AS source_cnt, count(*) AS loaded_cnt, true AS match FROM source_orders"""

COUNT_HISTORY_APPEND_SQL = (f"SELECT table_name, table_desc, table_cnt, statistics_date, ratio, "
                            f"TIMESTAMPTZ '{DEFAULT_RUN.run_time}+00' AS create_time FROM ("
                            + counts.ROW_COUNT_MONITOR_SQL + ")")

RUNS_PARTITIONED_WRITE_SQL = f"""WITH {runs.CURRENT_RUNS_CTE}
SELECT exec_id, project_id, flow_id, status, submit_time, start_time, end_time,
  strftime(DATE '1970-01-01' + CAST(floor(submit_time / 86400000) AS INTEGER), '%Y-%m-%d') AS submit_day
FROM current_runs"""

RUN_FEEDS_MERGE_SQL = f"""WITH {payloads.EXECUTION_RECORDS_CTE}, feeds AS (
  SELECT exec_id, project_id, flow_id, status, submit_user, submit_time, start_time, end_time, fetched_at FROM flow_runs
  UNION ALL
  SELECT exec_id, project_id, flow_id, {status_code_sql('status')}, submit_user, submit_time, start_time, end_time, fetched_at
  FROM records)
SELECT * FROM feeds QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in FEED_ORDER)}) = 1"""

RUNS_UPSERT_SQL = f"WITH {runs.CURRENT_RUNS_CTE} SELECT * FROM current_runs"

BULK_TEXT_EXPORT_SQL = """SELECT CAST(OrderId AS VARCHAR) AS orderid, OrderNo AS orderno, CAST(Amount AS VARCHAR) AS amount,
  PayTime AS paytime, Remark AS remark FROM source_orders"""

SOURCE_TABLE_READ_SQL = "SELECT * FROM source_orders"

PROJECT_DIMENSION_REFRESH_SQL = scheduler.PROJECT_DIMENSION_SQL

WAREHOUSE_SQL_QUERY_SQL = f"""WITH {runs.CURRENT_RUNS_CTE}
SELECT project_id, DATE '1970-01-01' + CAST(floor(submit_time / 86400000) AS INTEGER) AS day, count(*) AS failed_runs
FROM current_runs WHERE status = 70 AND submit_time >= 0 GROUP BY 1, 2"""
