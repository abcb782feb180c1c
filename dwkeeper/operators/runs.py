"""Scheduler run history: current state of each run and reports over it.

``flow_runs`` holds one row per fetch of an execution, so an execution can
appear several times (first seen running, later final) and exact copies occur.
:func:`current_runs` reduces it to one row per ``exec_id``; every report here
starts from that. All grouping is by key with partial (map-side) aggregation;
windows are used only where order inside a group matters, and then either
with a per-group limit (Spark's ``WindowGroupLimit``) or on time-bounded
sub-groups so a single hot flow cannot land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.functions.status import (FAILED, RUNNING, SUCCEEDED, run_bucket, status_name,
                                       status_name_sql)
from dwkeeper.functions.times import (MS_PER_DAY, as_date, epoch_millis, utc_date_from_millis,
                                      utc_text_from_millis)

#: Order that picks the current row of an execution: newest fetch, then the
#: larger end time, then the larger status.
CURRENT_ORDER = ("fetched_at", "end_time", "status")


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest on ``order`` (then on all other columns).

    Written as ``max(struct(order..., rest...))`` so it aggregates partially
    on the map side and never sorts a whole group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys]))


def current_runs(flow_runs: DataFrame, keep: list[str] | tuple | None = None) -> DataFrame:
    """One row per execution: the row of its latest fetch.

    ``keep`` names the columns a report needs besides ``exec_id`` and the
    ordering columns; only those are read from storage and carried through
    the shuffle. By default every column is kept.
    """
    if keep is not None:
        wanted = ["exec_id", *CURRENT_ORDER, *[c for c in keep if c not in CURRENT_ORDER and c != "exec_id"]]
        flow_runs = flow_runs.select(*wanted)
    return latest_by(flow_runs, ["exec_id"], list(CURRENT_ORDER)).select(*flow_runs.columns)


def submit_day(runs: DataFrame) -> Column:
    return utc_date_from_millis(F.col("submit_time"))


def decode_runs(runs: DataFrame) -> DataFrame:
    """Epoch times as UTC text (``-1`` kept), status names and outcome buckets."""
    return runs.select(
        "exec_id", "flow_id", "status",
        status_name(F.col("status")).alias("status_name"),
        run_bucket(F.col("status")).alias("bucket"),
        utc_text_from_millis(F.col("submit_time")).alias("submit_text"),
        utc_text_from_millis(F.col("start_time")).alias("start_text"),
        utc_text_from_millis(F.col("end_time")).alias("end_text"),
    )


def started_on(runs: DataFrame, day) -> DataFrame:
    """Runs whose start time falls on the UTC day ``[day 00:00, day+1 00:00)``."""
    start = epoch_millis(str(as_date(day)))
    return runs.where((F.col("start_time") >= F.lit(start)) & (F.col("start_time") < F.lit(start + MS_PER_DAY)))


def current_runs_within(flow_runs: DataFrame, column: str, lo_ms: int, hi_ms: int,
                        keep: list[str] | tuple | None = None) -> DataFrame:
    """Current runs whose ``column`` (an epoch-ms time) lies in ``[lo_ms, hi_ms)``, reducing only candidates.

    An execution qualifies only if some fetched row of it has the time in
    range (its current row does), so the range filter is pushed to the scan
    to find those executions, all their rows are kept with a semi-join, and
    only they are reduced to their current row. The result is exact; the
    reduction no longer shuffles the whole history. Adaptive execution turns
    the semi-join into a broadcast when the candidates are few.
    """
    in_range = (F.col(column) >= F.lit(lo_ms)) & (F.col(column) < F.lit(hi_ms))
    candidates = flow_runs.where(in_range).select("exec_id").distinct()
    rows = flow_runs.join(candidates, "exec_id", "left_semi")
    return current_runs(rows, keep).where(in_range)


def current_runs_started_on(flow_runs: DataFrame, day, keep: list[str] | tuple | None = None) -> DataFrame:
    """Current runs whose start falls on the UTC ``day`` (see :func:`current_runs_within`)."""
    start = epoch_millis(str(as_date(day)))
    return current_runs_within(flow_runs, "start_time", start, start + MS_PER_DAY, keep)


def latest_run_per_flow(runs: DataFrame, day) -> DataFrame:
    """Latest run of each ``flow_id`` (across projects) among runs started on ``day``.

    Ties on start time go to the larger ``exec_id``.
    """
    picked = latest_by(started_on(runs, day).select("flow_id", "start_time", "exec_id", "project_id",
                                                    "status", "end_time"),
                       ["flow_id"], ["start_time", "exec_id"])
    return picked.select("flow_id", "exec_id", "project_id", "status", "start_time", "end_time")


def recent_flow_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest runs of every (project, flow), by submit time then ``exec_id``."""
    w = Window.partitionBy("project_id", "flow_id").orderBy(F.desc("submit_time"), F.desc("exec_id"))
    ranked = runs.select("project_id", "flow_id", "exec_id", "status", "submit_time", "start_time",
                         "end_time").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "project_id", "flow_id", "rank", "exec_id", "status", "submit_time", "start_time", "end_time")


def run_duration_by_flow(runs: DataFrame) -> DataFrame:
    """Count and duration statistics (seconds) of successful runs per flow."""
    ok = runs.where((F.col("status") == SUCCEEDED) & (F.col("start_time") > 0) & (F.col("end_time") > 0))
    dur = ((F.col("end_time") - F.col("start_time")) / F.lit(1000.0)).alias("d")
    return ok.select("project_id", "flow_id", dur).groupBy("project_id", "flow_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("d").alias("avg_s"), F.min("d").alias("min_s"),
        F.max("d").alias("max_s"), F.sum("d").alias("total_s"))


def queue_delay_by_flow(runs: DataFrame) -> DataFrame:
    """Wait between submission and start (seconds) of started runs per flow."""
    started = runs.where(F.col("start_time") > 0)
    delay = ((F.col("start_time") - F.col("submit_time")) / F.lit(1000.0)).alias("d")
    return started.select("project_id", "flow_id", delay).groupBy("project_id", "flow_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("d").alias("avg_delay_s"), F.max("d").alias("max_delay_s"))


def daily_flow_outcomes(runs: DataFrame) -> DataFrame:
    """Runs per submit day and project by outcome bucket."""
    s = F.col("status")
    return runs.select(submit_day(runs).alias("day"), "project_id", "status").groupBy("day", "project_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == SUCCEEDED).alias("succeeded"),
        F.count_if(s == RUNNING).alias("running"),
        F.count_if((s != SUCCEEDED) & (s != RUNNING)).alias("not_succeeded"),
        F.count_if(s == FAILED).alias("failed"))


def submit_user_activity(runs: DataFrame) -> DataFrame:
    """Runs, failures and distinct flows per submitting user and submit day."""
    return runs.select("submit_user", submit_day(runs).alias("day"), "status", "project_id", "flow_id") \
        .groupBy("submit_user", "day").agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == FAILED).alias("failed"),
            F.count_distinct("project_id", "flow_id").alias("flows"))


def running_run_ages(runs: DataFrame, as_of) -> DataFrame:
    """Runs still shown as running and how long (seconds) they have run at ``as_of``."""
    now_ms = epoch_millis(as_of)
    return runs.where((F.col("status") == RUNNING) & (F.col("start_time") > 0)).select(
        "exec_id", "project_id", "flow_id", "start_time",
        ((F.lit(now_ms) - F.col("start_time")) / F.lit(1000.0)).alias("running_s"))


def flow_failure_streaks(runs: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Current and longest run of consecutive failures per flow.

    Runs are ordered by submit time then ``exec_id``. A streak summary
    (runs, leading failures, trailing failures, longest inner streak, all
    failed) is an associative monoid, so it is computed per (flow, time
    bucket) with a window bounded by the bucket, and the bucket summaries are
    folded in time order per flow. A flow holding a large share of all runs is
    therefore spread over many tasks instead of one.
    """
    key = ["project_id", "flow_id"]
    f = (F.col("status") == FAILED).cast("int")
    base = runs.select(*key, "submit_time", "exec_id", f.alias("f"),
                       F.floor(F.col("submit_time") / F.lit(bucket_ms)).alias("bucket"))
    ordered = Window.partitionBy(*key, "bucket").orderBy("submit_time", "exec_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    marked = base.withColumn("ok_before", F.sum(1 - F.col("f")).over(ordered))
    # Group k holds the k-th successful run (k > 0) and the failures after it,
    # so its failures form one island; one chain of aggregations, no branches.
    groups = marked.groupBy(*key, "bucket", "ok_before").agg(
        F.sum("f").alias("len"), F.count(F.lit(1)).alias("c"))
    summary = groups.groupBy(*key, "bucket").agg(
        F.sum("c").cast("bigint").alias("n"), F.max("ok_before").alias("oks"),
        F.max("len").cast("bigint").alias("best"),
        F.coalesce(F.max(F.when(F.col("ok_before") == 0, F.col("len"))), F.lit(0)).cast("bigint").alias("prefix"),
        F.max_by("len", "ok_before").cast("bigint").alias("suffix")) \
        .select(*key, F.struct("bucket", "n", "prefix", "suffix", "best",
                               (F.col("oks") == 0).alias("all_failed")).alias("s"))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("prefix"),
                    F.lit(0).cast("bigint").alias("suffix"), F.lit(0).cast("bigint").alias("best"),
                    F.lit(True).alias("all_failed"))

    def merge(acc: Column, x: Column) -> Column:
        return F.struct(
            (acc["n"] + x["n"]).alias("n"),
            F.when(acc["all_failed"], acc["n"] + x["prefix"]).otherwise(acc["prefix"]).alias("prefix"),
            F.when(x["all_failed"], acc["suffix"] + x["n"]).otherwise(x["suffix"]).alias("suffix"),
            F.greatest(acc["best"], x["best"], acc["suffix"] + x["prefix"]).alias("best"),
            (acc["all_failed"] & x["all_failed"]).alias("all_failed"))

    folded = summary.groupBy(*key).agg(
        F.aggregate(F.array_sort(F.collect_list("s")), zero, merge).alias("t"))
    return folded.select(*key, F.col("t.suffix").cast("int").alias("current_streak"),
                         F.col("t.best").cast("int").alias("longest_streak")) \
        .where(F.col("longest_streak") >= 1)


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL over the stored tables, used to test them.

CURRENT_RUNS_CTE = """current_runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY exec_id
                                 ORDER BY fetched_at DESC, end_time DESC, status DESC, project_id DESC,
                                          project_name DESC, flow_id DESC, submit_user DESC NULLS LAST,
                                          submit_time DESC, start_time DESC) AS rn
    FROM flow_runs) WHERE rn = 1)"""


def _utc_text_sql(col: str) -> str:
    return (f"CASE WHEN {col} = -1 THEN '-1' ELSE "
            f"strftime(make_timestamp(CAST(floor({col} / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') END")


def _day_sql(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400000) AS INTEGER))"


_DAY_START = epoch_millis(str(DEFAULT_RUN.day))

DECODE_RUNS_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT exec_id, flow_id, status, {status_name_sql('status')} AS status_name,
  CASE WHEN status = 50 THEN 'succeeded' WHEN status = 30 THEN 'running' ELSE 'not_succeeded' END AS bucket,
  {_utc_text_sql('submit_time')} AS submit_text, {_utc_text_sql('start_time')} AS start_text,
  {_utc_text_sql('end_time')} AS end_text
FROM current_runs"""

LATEST_RUN_PER_FLOW_SQL = f"""WITH {CURRENT_RUNS_CTE},
day_runs AS (SELECT * FROM current_runs WHERE start_time >= {_DAY_START} AND start_time < {_DAY_START + MS_PER_DAY})
SELECT flow_id, exec_id, project_id, status, start_time, end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY flow_id ORDER BY start_time DESC, exec_id DESC) AS rn FROM day_runs)
WHERE rn = 1"""

RECENT_FLOW_RUNS_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT project_id, flow_id, CAST(rank AS INTEGER) AS rank, exec_id, status, submit_time, start_time, end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, flow_id ORDER BY submit_time DESC, exec_id DESC) AS rank
  FROM current_runs) WHERE rank <= {DEFAULT_RUN.recent_runs}"""

RUN_DURATION_BY_FLOW_SQL = f"""WITH {CURRENT_RUNS_CTE},
d AS (SELECT project_id, flow_id, (end_time - start_time) / 1000.0 AS d FROM current_runs
      WHERE status = 50 AND start_time > 0 AND end_time > 0)
SELECT project_id, flow_id, count(*) AS runs, avg(d) AS avg_s, min(d) AS min_s, max(d) AS max_s, sum(d) AS total_s
FROM d GROUP BY project_id, flow_id"""

QUEUE_DELAY_BY_FLOW_SQL = f"""WITH {CURRENT_RUNS_CTE},
d AS (SELECT project_id, flow_id, (start_time - submit_time) / 1000.0 AS d FROM current_runs WHERE start_time > 0)
SELECT project_id, flow_id, count(*) AS runs, avg(d) AS avg_delay_s, max(d) AS max_delay_s
FROM d GROUP BY project_id, flow_id"""

DAILY_FLOW_OUTCOMES_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT {_day_sql('submit_time')} AS day, project_id, count(*) AS total,
  count(*) FILTER (WHERE status = 50) AS succeeded, count(*) FILTER (WHERE status = 30) AS running,
  count(*) FILTER (WHERE status NOT IN (50, 30)) AS not_succeeded, count(*) FILTER (WHERE status = 70) AS failed
FROM current_runs GROUP BY 1, 2"""

SUBMIT_USER_ACTIVITY_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT submit_user, {_day_sql('submit_time')} AS day, count(*) AS runs,
  count(*) FILTER (WHERE status = 70) AS failed, count(DISTINCT (project_id, flow_id)) AS flows
FROM current_runs GROUP BY 1, 2"""

RUNNING_RUN_AGES_SQL = f"""WITH {CURRENT_RUNS_CTE}
SELECT exec_id, project_id, flow_id, start_time, ({epoch_millis(DEFAULT_RUN.as_of)} - start_time) / 1000.0 AS running_s
FROM current_runs WHERE status = 30 AND start_time > 0"""

FLOW_FAILURE_STREAKS_SQL = f"""WITH {CURRENT_RUNS_CTE},
o AS (SELECT project_id, flow_id, status,
        sum(CASE WHEN status <> 70 THEN 1 ELSE 0 END) OVER (
          PARTITION BY project_id, flow_id ORDER BY submit_time, exec_id ROWS UNBOUNDED PRECEDING) AS ok
      FROM current_runs),
isl AS (SELECT project_id, flow_id, ok, count(*) AS len FROM o WHERE status = 70 GROUP BY ALL),
tot AS (SELECT project_id, flow_id, max(ok) AS tot_ok FROM o GROUP BY ALL)
SELECT i.project_id, i.flow_id,
  CAST(coalesce(max(CASE WHEN i.ok = t.tot_ok THEN i.len END), 0) AS INTEGER) AS current_streak,
  CAST(max(i.len) AS INTEGER) AS longest_streak
FROM isl i JOIN tot t USING (project_id, flow_id) GROUP BY ALL"""
