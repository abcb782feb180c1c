"""Reports that combine run history with stored scheduler responses and pages.

Run health, missed schedules, the project dimension, per-project inventory,
payload-versus-history reconciliation, job dependency depth and the last log
of each job. Everything is joins and aggregations on keys; single-row
reports are one global aggregation over tagged rows (no cross join).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.functions.status import RUNNING, SUCCEEDED, status_code_from_api_name, status_code_sql
from dwkeeper.functions.times import MS_PER_DAY, as_date, epoch_millis, utc_date_from_millis, utc_date_of
from dwkeeper.operators.graphs import dependency_levels, transitive_closure
from dwkeeper.operators.runs import CURRENT_RUNS_CTE, latest_by, latest_run_per_flow
from dwkeeper.operators.pages import EXTRACT_PROJECT_DESCRIPTIONS_SQL, FLOWS_DUE_CTE
from dwkeeper.operators.payloads import (EXECUTIONS_PARSED_CTE, FLOW_NODES_PARSED_CTE, PARSE_FLOW_PAYLOADS_SQL,
                                         PARSE_PROJECT_PAYLOADS_SQL, PARSE_SCHEDULE_PAYLOADS_SQL)
from dwkeeper.config import DEFAULT_RUN


def run_health(runs: DataFrame, due: DataFrame, pages: DataFrame, day) -> DataFrame:
    """One row for ``day``: latest run per flow bucketed, flows expected, failed flows, alert.

    ``expected`` counts the flows the schedule pages listed as due on ``day``;
    it is NULL when no schedule page was fetched the day before.
    """
    day = as_date(day)
    latest = latest_run_per_flow(runs, day)
    s = F.col("status")
    tagged = latest.select(F.lit("run").alias("k"), "flow_id", "status") \
        .unionByName(due.where(F.col("due_day") == F.lit(day)).select(
            F.lit("due").alias("k"), "flow_id", F.lit(None).cast("int").alias("status"))) \
        .unionByName(pages.where((F.col("page_kind") == "schedule")
                                 & (utc_date_of(F.col("fetched_at")) == F.lit(day - dt.timedelta(days=1))))
                     .select(F.lit("page").alias("k"), F.lit(None).cast("string").alias("flow_id"),
                             F.lit(None).cast("int").alias("status")))
    is_run = F.col("k") == "run"
    other = is_run & (s != SUCCEEDED) & (s != RUNNING)
    agg = tagged.agg(
        F.count_if(is_run & (s == SUCCEEDED)).alias("succeeded"),
        F.count_if(is_run & (s == RUNNING)).alias("running"),
        F.count_if(other).alias("not_succeeded"),
        F.count_if(F.col("k") == "due").alias("due"),
        F.count_if(F.col("k") == "page").alias("pages"),
        F.array_sort(F.collect_list(F.when(other, F.col("flow_id")))).alias("failed"))
    return agg.select(
        F.lit(day).alias("day"), "succeeded", "running", "not_succeeded",
        F.when(F.col("pages") > 0, F.col("due")).alias("expected"),
        F.array_join("failed", "\n").alias("failed_flows"),
        (F.col("not_succeeded") > 0).alias("alert"))


def health_digest(health: DataFrame, title: str = "flow runs") -> DataFrame:
    """The run-health message; the running count is left out when it is 0."""
    lines = F.concat_ws(
        "\n",
        F.concat(F.lit(title + " "), F.col("day").cast("string")),
        F.concat(F.lit("succeeded: "), F.col("succeeded").cast("string")),
        F.when(F.col("running") > 0, F.concat(F.lit("running: "), F.col("running").cast("string"))),
        F.concat(F.lit("not succeeded: "), F.col("not_succeeded").cast("string")),
        F.when(F.col("expected").isNotNull(), F.concat(F.lit("expected: "), F.col("expected").cast("string"))),
        F.when(F.col("failed_flows") != "", F.col("failed_flows")))
    return health.select("day", "alert", lines.alias("message"))


def missed_schedules(due: DataFrame, runs: DataFrame) -> DataFrame:
    """Due flows with no run (of any project) submitted on their due day."""
    submitted = runs.select(utc_date_from_millis(F.col("submit_time")).alias("due_day"), "flow_id").distinct()
    return due.join(submitted, ["due_day", "flow_id"], "left_anti").select("due_day", "flow_id",
                                                                           "next_execution_time")


def execution_payload_reconcile(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored execution responses checked against the run fact table."""
    r = runs.select("exec_id", F.col("status").alias("r_status"), F.col("submit_time").alias("r_submit"),
                    F.col("start_time").alias("r_start"), F.col("end_time").alias("r_end"),
                    F.lit(True).alias("hit"))
    j = parsed.join(r, "exec_id", "left")
    hit = F.col("hit").isNotNull()
    status_ok = F.coalesce(status_code_from_api_name(F.col("status")) == F.col("r_status"), F.lit(False))
    times_ok = (F.col("submit_time").eqNullSafe(F.col("r_submit")) & F.col("start_time").eqNullSafe(F.col("r_start"))
                & F.col("end_time").eqNullSafe(F.col("r_end")))
    return j.select("exec_id", hit.alias("in_runs"), F.when(hit, status_ok).alias("status_match"),
                    F.when(hit, times_ok).alias("times_match"))


def project_dimension(projects: DataFrame, descriptions: DataFrame, flows: DataFrame,
                      schedules: DataFrame) -> DataFrame:
    """Project id, name, description, first flow and its cron; '' for whatever is absent."""
    desc = latest_by(descriptions.select("project_name", "page_id", "description").where(
        F.col("project_name").isNotNull()), ["project_name"], ["page_id"]).select("project_name", "description")
    first = flows.where(F.col("position") == 0).select("project_name", F.col("flow_id").alias("first_flow"))
    cron = schedules.select("project_id", F.col("flow_id").alias("first_flow"), "cron_expression")
    return projects.join(desc, "project_name", "left").join(first, "project_name", "left") \
        .join(cron, ["project_id", "first_flow"], "left").select(
            "project_id", "project_name", F.coalesce("description", F.lit("")).alias("project_desc"),
            F.coalesce("first_flow", F.lit("")).alias("flow_id"),
            F.coalesce("cron_expression", F.lit("")).alias("cron_expression"))


def project_flow_inventory(projects: DataFrame, flows: DataFrame, schedules: DataFrame, nodes: DataFrame,
                           runs: DataFrame) -> DataFrame:
    """Per project: flows, scheduled flows, job nodes, runs and the last submit time."""
    f = flows.groupBy("project_name").agg(F.count(F.lit(1)).alias("flows"))
    s = schedules.groupBy("project_id").agg(F.count(F.lit(1)).alias("scheduled"))
    n = nodes.groupBy("project_name").agg(F.count(F.lit(1)).alias("nodes"))
    r = runs.groupBy("project_id").agg(F.count(F.lit(1)).alias("runs"), F.max("submit_time").alias("last_submit"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return projects.select("project_id", "project_name").join(f, "project_name", "left") \
        .join(s, "project_id", "left").join(n, "project_name", "left").join(r, "project_id", "left") \
        .select("project_id", "project_name", zero("flows"), zero("scheduled"), zero("nodes"), zero("runs"),
                "last_submit")


def job_dependency_levels(nodes: DataFrame) -> DataFrame:
    """Each job's depth in its flow graph and how many jobs transitively wait on it.

    Upstream names that are not nodes of the flow are ignored; jobs on or
    downstream of a cycle get a NULL level.
    """
    group = ["project_name", "flow_id"]
    jobs = nodes.select(*group, "job_id").distinct()
    edges = nodes.select(*group, F.col("job_id").alias("job"), F.explode("upstream").alias("up")) \
        .join(jobs.withColumnRenamed("job_id", "up"), [*group, "up"], "left_semi").distinct()
    # The two iterations are independent; run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        levels_f = pool.submit(dependency_levels, jobs.withColumnRenamed("job_id", "job"), edges, group)
        reach_f = pool.submit(transitive_closure,
                              edges.select(*group, F.col("up").alias("a"), F.col("job").alias("b")), group)
        levels, reach = levels_f.result(), reach_f.result()
    downstream = reach.groupBy(*group, F.col("a").alias("job")).agg(F.count_distinct("b").alias("downstream"))
    return levels.join(downstream, [*group, "job"], "left").select(
        *group, F.col("job").alias("job_id"), F.col("level").cast("int").alias("level"),
        F.coalesce("downstream", F.lit(0)).cast("bigint").alias("downstream"))


def last_job_log(runs: DataFrame, job_logs: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each (project, flow, job) seen in logs: the flow's newest run and the job's log in it.

    Jobs that are not nodes of the flow are flagged and get no log.
    """
    keyed = runs.select("exec_id", "project_name", "flow_id", "submit_time")
    requests = job_logs.select("exec_id", "job_id").distinct().join(keyed, "exec_id").select(
        "project_name", "flow_id", "job_id").distinct()
    newest = latest_by(keyed.select("project_name", "flow_id", "submit_time", "exec_id"),
                       ["project_name", "flow_id"], ["submit_time", "exec_id"]).select(
        "project_name", "flow_id", F.col("exec_id").alias("newest_exec_id"))
    node_keys = nodes.select("project_name", "flow_id", "job_id").distinct().withColumn("is_node", F.lit(True))
    # Only the logs of each flow's newest run are needed; the semi-join drops
    # every other log text before the per-job reduction shuffles it.
    newest_logs = job_logs.join(newest.select(F.col("newest_exec_id").alias("exec_id")), "exec_id", "left_semi")
    last_attempt = latest_by(newest_logs.select(F.col("exec_id").alias("newest_exec_id"), "job_id", "attempt",
                                                "log_text"),
                             ["newest_exec_id", "job_id"], ["attempt"])
    out = requests.join(newest, ["project_name", "flow_id"], "left") \
        .join(node_keys, ["project_name", "flow_id", "job_id"], "left") \
        .join(last_attempt.select("newest_exec_id", "job_id", "log_text"), ["newest_exec_id", "job_id"], "left")
    is_node = F.coalesce(F.col("is_node"), F.lit(False))
    return out.select("project_name", "flow_id", "job_id", "newest_exec_id", is_node.alias("is_node"),
                      F.when(is_node, F.col("log_text")).alias("log_text"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the same reports, used to test them.

_DAY = DEFAULT_RUN.day
_DAY_START = epoch_millis(str(_DAY))

RUN_HEALTH_MONITOR_SQL = f"""WITH {CURRENT_RUNS_CTE}, {FLOWS_DUE_CTE},
latest AS (SELECT * FROM current_runs WHERE start_time >= {_DAY_START} AND start_time < {_DAY_START + MS_PER_DAY}
           QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY start_time DESC, exec_id DESC) = 1),
pg AS (SELECT count(*) AS n FROM scheduler_pages WHERE page_kind = 'schedule'
         AND CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '{_DAY}' - INTERVAL 1 DAY),
ex AS (SELECT count(*) AS n FROM due WHERE due_day = DATE '{_DAY}')
SELECT DATE '{_DAY}' AS day, count(*) FILTER (WHERE status = 50) AS succeeded,
  count(*) FILTER (WHERE status = 30) AS running, count(*) FILTER (WHERE status NOT IN (50, 30)) AS not_succeeded,
  (SELECT CASE WHEN pg.n > 0 THEN ex.n END FROM pg, ex) AS expected,
  coalesce(string_agg(flow_id, chr(10) ORDER BY flow_id) FILTER (WHERE status NOT IN (50, 30)), '') AS failed_flows,
  count(*) FILTER (WHERE status NOT IN (50, 30)) > 0 AS alert
FROM latest"""

MISSED_SCHEDULES_SQL = f"""WITH {CURRENT_RUNS_CTE}, {FLOWS_DUE_CTE}
SELECT due_day, flow_id, next_execution_time FROM due d
WHERE NOT EXISTS (SELECT 1 FROM current_runs r WHERE r.flow_id = d.flow_id
                  AND (DATE '1970-01-01' + CAST(floor(r.submit_time / 86400000) AS INTEGER)) = d.due_day)"""

EXECUTION_PAYLOAD_RECONCILE_SQL = f"""WITH {CURRENT_RUNS_CTE}, {EXECUTIONS_PARSED_CTE}
SELECT e.exec_id, r.exec_id IS NOT NULL AS in_runs,
  CASE WHEN r.exec_id IS NOT NULL THEN coalesce({status_code_sql('e.status')} = r.status, false) END AS status_match,
  CASE WHEN r.exec_id IS NOT NULL THEN e.submit_time IS NOT DISTINCT FROM r.submit_time
       AND e.start_time IS NOT DISTINCT FROM r.start_time AND e.end_time IS NOT DISTINCT FROM r.end_time END AS times_match
FROM execs e LEFT JOIN current_runs r USING (exec_id)"""

PROJECT_DIMENSION_SQL = f"""WITH p AS ({PARSE_PROJECT_PAYLOADS_SQL}),
f AS (SELECT project_name, flow_id FROM ({PARSE_FLOW_PAYLOADS_SQL}) WHERE position = 0),
s AS ({PARSE_SCHEDULE_PAYLOADS_SQL}),
d AS (SELECT project_name, description FROM ({EXTRACT_PROJECT_DESCRIPTIONS_SQL}) WHERE project_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY project_name ORDER BY page_id DESC) = 1)
SELECT p.project_id, p.project_name, coalesce(d.description, '') AS project_desc, coalesce(f.flow_id, '') AS flow_id,
  coalesce(s.cron_expression, '') AS cron_expression
FROM p LEFT JOIN d USING (project_name) LEFT JOIN f USING (project_name)
  LEFT JOIN s ON s.project_id = p.project_id AND s.flow_id = f.flow_id"""

PROJECT_FLOW_INVENTORY_SQL = f"""WITH {CURRENT_RUNS_CTE}, {FLOW_NODES_PARSED_CTE},
p AS ({PARSE_PROJECT_PAYLOADS_SQL}),
f AS (SELECT project_name, count(*) AS flows FROM ({PARSE_FLOW_PAYLOADS_SQL}) GROUP BY 1),
s AS (SELECT project_id, count(*) AS scheduled FROM ({PARSE_SCHEDULE_PAYLOADS_SQL}) GROUP BY 1),
n AS (SELECT project_name, count(*) AS nodes FROM nodes GROUP BY 1),
r AS (SELECT project_id, count(*) AS runs, max(submit_time) AS last_submit FROM current_runs GROUP BY 1)
SELECT p.project_id, p.project_name, coalesce(f.flows, 0) AS flows, coalesce(s.scheduled, 0) AS scheduled,
  coalesce(n.nodes, 0) AS nodes, coalesce(r.runs, 0) AS runs, r.last_submit
FROM p LEFT JOIN f USING (project_name) LEFT JOIN s USING (project_id) LEFT JOIN n USING (project_name)
  LEFT JOIN r USING (project_id)"""

JOB_DEPENDENCY_LEVELS_SQL = f"""WITH RECURSIVE {FLOW_NODES_PARSED_CTE},
jobs AS (SELECT DISTINCT project_name AS p, flow_id AS f, job_id AS job FROM nodes),
e AS (SELECT DISTINCT x.project_name AS p, x.flow_id AS f, x.up, x.job_id AS job
      FROM (SELECT project_name, flow_id, job_id, unnest(upstream) AS up FROM nodes) x
      JOIN jobs j ON j.p = x.project_name AND j.f = x.flow_id AND j.job = x.up),
r(p, f, a, b) AS (SELECT p, f, up, job FROM e UNION SELECT r.p, r.f, r.a, e.job FROM r JOIN e ON e.p = r.p AND e.f = r.f AND e.up = r.b),
cyc AS (SELECT DISTINCT p, f, a AS job FROM r WHERE a = b),
bad AS (SELECT p, f, job FROM cyc UNION SELECT r.p, r.f, r.b FROM r JOIN cyc ON cyc.p = r.p AND cyc.f = r.f AND cyc.job = r.a),
good_e AS (SELECT * FROM e WHERE (p, f, job) NOT IN (SELECT (p, f, job) FROM bad)),
depth(p, f, job, d) AS (
  SELECT p, f, job, 0 FROM jobs WHERE (p, f, job) NOT IN (SELECT (p, f, job) FROM bad)
  UNION SELECT depth.p, depth.f, good_e.job, depth.d + 1 FROM depth JOIN good_e
    ON good_e.p = depth.p AND good_e.f = depth.f AND good_e.up = depth.job),
lv AS (SELECT p, f, job, max(d) AS level FROM depth GROUP BY ALL),
ds AS (SELECT p, f, a AS job, count(DISTINCT b) AS downstream FROM r GROUP BY ALL)
SELECT j.p AS project_name, j.f AS flow_id, j.job AS job_id, CAST(lv.level AS INTEGER) AS level,
  coalesce(ds.downstream, 0) AS downstream
FROM jobs j LEFT JOIN lv USING (p, f, job) LEFT JOIN ds USING (p, f, job)"""

LAST_JOB_LOG_SQL = f"""WITH {CURRENT_RUNS_CTE}, {FLOW_NODES_PARSED_CTE},
logs AS (SELECT DISTINCT * FROM job_logs),
req AS (SELECT DISTINCT r.project_name, r.flow_id, l.job_id FROM logs l JOIN current_runs r USING (exec_id)),
newest AS (SELECT project_name, flow_id, exec_id AS newest_exec_id FROM current_runs
           QUALIFY row_number() OVER (PARTITION BY project_name, flow_id ORDER BY submit_time DESC, exec_id DESC) = 1),
last_attempt AS (SELECT exec_id, job_id, log_text FROM logs
                 QUALIFY row_number() OVER (PARTITION BY exec_id, job_id ORDER BY attempt DESC, log_text DESC) = 1),
nk AS (SELECT DISTINCT project_name, flow_id, job_id FROM nodes)
SELECT q.project_name, q.flow_id, q.job_id, n.newest_exec_id, nk.job_id IS NOT NULL AS is_node,
  CASE WHEN nk.job_id IS NOT NULL THEN la.log_text END AS log_text
FROM req q LEFT JOIN newest n USING (project_name, flow_id)
  LEFT JOIN nk USING (project_name, flow_id, job_id)
  LEFT JOIN last_attempt la ON la.exec_id = n.newest_exec_id AND la.job_id = q.job_id"""

RUN_HEALTH_DIGEST_SQL = f"""SELECT day, alert, concat_ws(chr(10),
    'flow runs ' || strftime(day, '%Y-%m-%d'),
    'succeeded: ' || CAST(succeeded AS VARCHAR),
    CASE WHEN running > 0 THEN 'running: ' || CAST(running AS VARCHAR) END,
    'not succeeded: ' || CAST(not_succeeded AS VARCHAR),
    CASE WHEN expected IS NOT NULL THEN 'expected: ' || CAST(expected AS VARCHAR) END,
    CASE WHEN failed_flows <> '' THEN failed_flows END) AS message
FROM ({RUN_HEALTH_MONITOR_SQL})"""
