"""Monitors fed by Structured Streaming file sources.

Each stream reads a table's files as they arrive (declared schema) and handles
every micro-batch with ``foreachBatch``:

* the batch is merged into a keyed state table (newest version per key wins,
  exact repeats collapse), partitioned by a value derived from the key such as
  an id block or a date -- see :mod:`dwkeeper.sources.merge`;
* summaries are recomputed only for the state partitions the batch touched
  and replace those partitions' summaries.

Both steps are pure functions of the stored state, so a micro-batch that is
replayed after a failure rewrites the same partitions; with the checkpoint,
a stopped stream resumes without loss or double counting. Because a run can
change outcome after it was first seen, outcome counts must retract its old
outcome; recounting touched partitions does that, which an append-only
watermarked aggregation cannot. Rows arriving any time late are counted.

All files that have arrived since the last run are one micro-batch, so a backlog
rewrites each state partition once however many files it came in. With
``files_per_trigger`` batches are smaller, and each rewrites what it touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.functions.status import FAILED, run_bucket
from dwkeeper.functions.times import utc_date_from_millis
from dwkeeper.operators import locks, payloads, runs
from dwkeeper.session import new_work_dir
from dwkeeper.sources import merge
from dwkeeper.sources.storage import is_folder
from dwkeeper.sources.tables import table_path, table_schema


@dataclass(frozen=True)
class StreamPaths:
    """Where a monitor keeps its checkpoint, state and results (a shared folder)."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamPaths":
        return cls(new_work_dir(spark, label))


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str = "*",
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``name_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a stored table ``<tables_dir>/<name>.parquet``, one file or a folder of part files."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, table_schema(spark, tables_dir, name), "*.parquet", files_per_trigger)
    return file_stream(spark, tables_dir, table_schema(spark, tables_dir, name), f"{name}.parquet",
                       files_per_trigger)


def run_to_end(stream: DataFrame, handler, paths: StreamPaths) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


# --- latest count per table and day -------------------------------------------------

COUNT_KEYS = ["table_name", "statistics_date"]


def count_history_handler(paths: StreamPaths):
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.merge_latest(batch.select("table_name", "statistics_date", "table_desc", "table_cnt", "create_time"),
                           paths.table("latest_counts"), COUNT_KEYS, ["create_time", "table_cnt", "table_desc"],
                           merge.day_number("statistics_date"))
    return handle


def latest_counts_table(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    return merge.read_merged(spark, paths.table("latest_counts"), schema)


def count_history_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                         files_per_trigger: int | None = None,
        stream: DataFrame | None = None) -> DataFrame:
    """Maintain the latest count per table and day from the count history read as a stream."""
    paths = paths or StreamPaths.fresh(spark, "count-stream")
    stream = stream if stream is not None else table_stream(spark, tables_dir, "table_counts", files_per_trigger)
    run_to_end(stream, count_history_handler(paths), paths)
    schema = T.StructType([stream.schema[c] for c in
                           ["table_name", "statistics_date", "table_desc", "table_cnt", "create_time"]])
    return latest_counts_table(spark, paths, schema)


# --- run state shared by the run monitors --------------------------------------------

def merge_run_state(batch: DataFrame, paths: StreamPaths) -> DataFrame:
    """Merge fetched run rows into the run state (partitioned by exec id block); returns the touched blocks."""
    return merge.merge_latest(batch, paths.table("run_state"), ["exec_id"], list(runs.CURRENT_ORDER),
                              merge.id_block("exec_id"))


def outcome_counts_handler(paths: StreamPaths, schema: T.StructType):
    def handle(batch: DataFrame, batch_id: int) -> None:
        def counts(parts: list[int]) -> DataFrame:
            state = merge.read_partitions(batch.sparkSession, paths.table("run_state"), schema, parts)
            return state.groupBy(merge.BUCKET, utc_date_from_millis(F.col("submit_time")).alias("day"),
                                 run_bucket(F.col("status")).alias("bucket")).agg(F.count(F.lit(1)).alias("runs"))

        merge.refresh_summary(counts, merge_run_state(batch, paths), paths.table("outcome_counts"))
    return handle


OUTCOME_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("bucket", T.StringType()),
                               T.StructField("runs", T.LongType())])


def run_outcomes_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                        files_per_trigger: int | None = None,
        stream: DataFrame | None = None) -> DataFrame:
    """Live runs per submit day and outcome bucket; a run moves bucket when its status changes."""
    paths = paths or StreamPaths.fresh(spark, "outcome-stream")
    stream = stream if stream is not None else table_stream(spark, tables_dir, "flow_runs", files_per_trigger)
    run_to_end(stream, outcome_counts_handler(paths, stream.schema), paths)
    partial = merge.read_summary(spark, paths.table("outcome_counts"), OUTCOME_SCHEMA)
    return partial.groupBy("day", "bucket").agg(F.sum("runs").cast("bigint").alias("runs"))


def failure_windows_handler(paths: StreamPaths, schema: T.StructType):
    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_millis(F.floor(F.col("submit_time") / F.lit(3_600_000)) * F.lit(3_600_000))

        def failures(parts: list[int]) -> DataFrame:
            state = merge.read_partitions(batch.sparkSession, paths.table("run_state"), schema, parts)
            return state.where(F.col("status") == FAILED).groupBy(
                merge.BUCKET, "project_id", "flow_id", hour.alias("window_start")).agg(F.count(F.lit(1)).alias("failures"))

        merge.refresh_summary(failures, merge_run_state(batch, paths), paths.table("failure_windows"))
    return handle


FAILURE_WINDOW_SCHEMA = T.StructType([
    T.StructField("project_id", T.LongType()), T.StructField("flow_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("failures", T.LongType())])


def flow_failure_windows_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                                files_per_trigger: int | None = None,
        stream: DataFrame | None = None) -> DataFrame:
    """Failed runs per flow and UTC hour of submission, by each run's final state."""
    paths = paths or StreamPaths.fresh(spark, "failure-stream")
    stream = stream if stream is not None else table_stream(spark, tables_dir, "flow_runs", files_per_trigger)
    run_to_end(stream, failure_windows_handler(paths, stream.schema), paths)
    partial = merge.read_summary(spark, paths.table("failure_windows"), FAILURE_WINDOW_SCHEMA)
    return partial.groupBy("project_id", "flow_id", "window_start").agg(
        F.sum("failures").cast("bigint").alias("failures")).where(F.col("failures") >= 1)


# --- lock captures ---------------------------------------------------------------------

LOCK_SUMMARY_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("captured_at", T.TimestampType()),
    T.StructField("pairs", T.LongType()), T.StructField("waiting_pids", T.LongType()),
    T.StructField("blocking_pids", T.LongType())])


def summarize_captures(rows: DataFrame) -> DataFrame:
    """Per capture with a blocking pair: pairs, distinct waiting and blocking sessions, capture time."""
    pairs = locks.blocking_pairs(rows)
    per = pairs.groupBy("snapshot_id").agg(
        F.count_distinct("waiting_pid", "blocking_pid", "relation").alias("pairs"),
        F.count_distinct("waiting_pid").alias("waiting_pids"),
        F.count_distinct("blocking_pid").alias("blocking_pids"))
    return per.join(locks.snapshot_times(rows), "snapshot_id").select(*LOCK_SUMMARY_SCHEMA.names)


#: Lock captures per state partition (captures are numbered in increasing order).
LOCK_CAPTURE_BLOCK = 10_000


def lock_capture_handler(paths: StreamPaths, schema: T.StructType):
    def handle(batch: DataFrame, batch_id: int) -> None:
        block = merge.id_block("snapshot_id", LOCK_CAPTURE_BLOCK)
        touched = merge.merge_latest(batch, paths.table("lock_rows"), list(schema.names), [], block)

        def summary(parts: list[int]) -> DataFrame:
            rows = merge.read_partitions(batch.sparkSession, paths.table("lock_rows"), schema, parts)
            return summarize_captures(rows.drop(merge.BUCKET)).withColumn(merge.BUCKET, block)

        merge.refresh_summary(summary, touched, paths.table("lock_summary"))
    return handle


def lock_wait_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                     files_per_trigger: int | None = None,
        stream: DataFrame | None = None) -> DataFrame:
    """Blocking per lock capture; rows of one capture may arrive in different batches."""
    paths = paths or StreamPaths.fresh(spark, "lock-stream")
    stream = stream if stream is not None else table_stream(spark, tables_dir, "lock_samples", files_per_trigger)
    run_to_end(stream, lock_capture_handler(paths, stream.schema), paths)
    return merge.read_summary(spark, paths.table("lock_summary"), LOCK_SUMMARY_SCHEMA)


# --- execution responses ------------------------------------------------------------------

EXECUTION_SCHEMA = T.StructType([
    T.StructField("exec_id", T.LongType()), T.StructField("project_id", T.LongType()),
    T.StructField("flow_id", T.StringType()), T.StructField("submit_time", T.LongType()),
    T.StructField("start_time", T.LongType()), T.StructField("end_time", T.LongType()),
    T.StructField("submit_user", T.StringType()), T.StructField("status", T.StringType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("request_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType())])


def execution_ingest_handler(paths: StreamPaths):
    def handle(batch: DataFrame, batch_id: int) -> None:
        execs = batch.where(F.col("kind") == "executions")
        bad = payloads.payload_quarantine(execs)
        merge.merge_latest(bad, paths.table("quarantine"), ["kind", "request_key", "fetched_at"], ["reason"])
        merge.merge_latest(payloads.execution_records(execs), paths.table("executions"), ["exec_id"], ["fetched_at"],
                           merge.id_block("exec_id"))
    return handle


def execution_payload_stream_ingest(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None,
                                    files_per_trigger: int | None = None,
        stream: DataFrame | None = None) -> DataFrame:
    """Executions upserted by id from stored execution responses read as a stream; bad ones quarantined."""
    paths = paths or StreamPaths.fresh(spark, "execution-stream")
    stream = stream if stream is not None else table_stream(spark, tables_dir, "scheduler_payloads", files_per_trigger)
    run_to_end(stream, execution_ingest_handler(paths), paths)
    stored = T.StructType(list(EXECUTION_SCHEMA.fields) + [T.StructField("fetched_at", T.TimestampType())])
    return merge.read_merged(spark, paths.table("executions"), stored).select(*EXECUTION_SCHEMA.names)


def quarantined_payloads(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return merge.read_merged(spark, paths.table("quarantine"), QUARANTINE_SCHEMA)


# ---------------------------------------------------------------------------
# DuckDB SQL of the final state each stream must reach, used to test them.

COUNT_HISTORY_STREAM_SQL = """SELECT table_name, statistics_date, table_desc, table_cnt, create_time FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, statistics_date
                               ORDER BY create_time DESC, table_cnt DESC, table_desc DESC NULLS LAST) AS rn
  FROM table_counts) WHERE rn = 1"""

RUN_OUTCOMES_STREAM_SQL = f"""WITH {runs.CURRENT_RUNS_CTE}
SELECT DATE '1970-01-01' + CAST(floor(submit_time / 86400000) AS INTEGER) AS day,
  CASE WHEN status = 50 THEN 'succeeded' WHEN status = 30 THEN 'running' ELSE 'not_succeeded' END AS bucket,
  count(*) AS runs
FROM current_runs GROUP BY 1, 2"""

FLOW_FAILURE_WINDOWS_STREAM_SQL = f"""WITH {runs.CURRENT_RUNS_CTE}
SELECT project_id, flow_id, make_timestamptz(CAST(floor(submit_time / 3600000) AS BIGINT) * 3600000000) AS window_start,
  count(*) AS failures
FROM current_runs WHERE status = 70 GROUP BY 1, 2, 3"""

LOCK_WAIT_STREAM_SQL = f"""WITH {locks.LOCK_PAIRS_CTE},
snap AS (SELECT snapshot_id, min(captured_at) AS captured_at FROM lock_samples GROUP BY snapshot_id)
SELECT p.snapshot_id, s.captured_at, count(DISTINCT (waiting_pid, blocking_pid, relation)) AS pairs,
  count(DISTINCT waiting_pid) AS waiting_pids, count(DISTINCT blocking_pid) AS blocking_pids
FROM pairs p JOIN snap s USING (snapshot_id) WHERE NOT is_self GROUP BY p.snapshot_id, s.captured_at"""

EXECUTION_PAYLOAD_STREAM_INGEST_SQL = payloads.PARSE_EXECUTION_PAYLOADS_SQL
