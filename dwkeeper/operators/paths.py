"""What a late source table or a slow job holds up, followed along the jobs that wait for each other.

``nodes`` are the rows of :func:`~dwkeeper.operators.payloads.parse_flow_node_payloads`: project_name,
flow_id, job_id and the jobs it waits for in ``upstream``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwkeeper.operators.graphs import dependency_levels
from dwkeeper.operators.payloads import FLOW_NODES_PARSED_CTE
from dwkeeper.operators.runs import CURRENT_RUNS_CTE
from dwkeeper.sources.scratch import materialize

FLOW = ["project_name", "flow_id"]

READ_LINE = r"read [0-9]+ records from source table ([^ \n]+)"
LOG_TIME = r"(?md)^([0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) UTC"


def _waits(nodes: DataFrame) -> DataFrame:
    """``up, job``: each job with one that it waits for."""
    return nodes.select(*FLOW, F.explode("upstream").alias("up"), F.col("job_id").alias("job")).distinct()


def source_table_impact(job_logs: DataFrame, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``source_table, project_name, flow_id, job_id, hops, last_read``: the jobs that suffer if a source table is late.

    ``hops`` is 0 for a job whose logs show that it reads the table, with the submit time of the last
    run in which it did, and else the fewest steps over jobs it waits for to one that does.
    """
    tables = F.array_distinct(F.regexp_extract_all("log_text", F.lit(READ_LINE), F.lit(1)))
    reads = job_logs.where(F.col("log_text").contains(" records from source table ")).select(
        "exec_id", "job_id", F.explode(tables).alias("source_table")).distinct()
    known = runs.select("exec_id", "submit_time", *FLOW)
    job = ["source_table", *FLOW, "job_id"]
    newest = materialize(reads.join(known, "exec_id").groupBy(*job).agg(F.max("submit_time").alias("last_read")).withColumn(
        "hops", F.lit(0)).select(*job, "hops", "last_read"), "reached")
    edges, reached = materialize(_waits(nodes), "edges"), newest
    while not newest.isEmpty():
        following = newest.withColumnRenamed("job_id", "up").join(edges, [*FLOW, "up"]).select(
            "source_table", *FLOW, F.col("job").alias("job_id"), (F.col("hops") + 1).alias("hops"), F.lit(None).cast("long").alias("last_read"))
        newest = materialize(following.distinct().join(reached, job, "left_anti"), "reached")
        reached = reached.unionByName(newest)
    return reached


def job_durations(job_logs: DataFrame) -> DataFrame:
    """``exec_id, job_id, duration_s``: from the first to the last time in a job's logs, over all its attempts."""
    times = F.transform(F.regexp_extract_all("log_text", F.lit(LOG_TIME), F.lit(1)), lambda t: F.unix_seconds(
        F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("dd-MM-yyyy HH:mm:ssXXX"))))
    spans = job_logs.select("exec_id", "job_id", F.array_min(times).alias("first"), F.array_max(times).alias("last"))
    return spans.groupBy("exec_id", "job_id").agg(F.coalesce(F.max("last") - F.min("first"), F.lit(0)).alias("duration_s"))


def _flow_graphs(nodes: DataFrame) -> DataFrame:
    """Each flow in a row: its ``jobs`` so that each comes after those it waits for, and by place in that order
    the places of the jobs it waits for (``ups``) and, counted from the end, of those that wait for it (``downs``).

    ``circular`` flows have jobs that wait for each other or themselves, and no such order.
    """
    waits = materialize(_waits(nodes), "edges")
    jobs = nodes.select(*FLOW, F.col("job_id").alias("job")).union(waits.select(*FLOW, "up")).distinct()
    levels = dependency_levels(jobs, waits, FLOW)
    ups = waits.groupBy(*FLOW, "job").agg(F.collect_list("up").alias("ups"))
    downs = waits.groupBy(*FLOW, F.col("up").alias("job")).agg(F.collect_list("job").alias("downs"))
    rows = levels.join(ups, [*FLOW, "job"], "left").join(downs, [*FLOW, "job"], "left")
    flows = rows.groupBy(*FLOW).agg(F.max(F.col("level").isNull()).alias("circular"), F.array_sort(
        F.collect_list(F.struct("level", "job", "ups", "downs"))).alias("ordered"))

    def places(names: str, order: Column) -> Column:
        own = F.transform("ordered", lambda x: F.coalesce(x[names], F.array().cast("array<string>")))
        return F.transform(own, lambda some: F.transform(some, lambda name: F.array_position(order, name).cast("int")))

    order = F.col("ordered")["job"]
    return flows.select(*FLOW, "circular", order.alias("jobs"), places("ups", order).alias("ups"),
                        F.reverse(places("downs", F.reverse(order))).alias("downs"))


def _longest(durations: Column, before: Column) -> Column:
    """For each place the longest chain that ends there; ``before`` holds the places, all earlier, that lead to it."""
    def add(chains: Column, at: Column) -> Column:
        leading = F.transform(F.element_at(before, at), lambda place: F.element_at(chains, place))
        return F.array_append(chains, F.element_at(durations, at) + F.coalesce(F.array_max(leading), F.lit(0)))
    return F.aggregate(F.sequence(F.lit(1), F.size(durations)), F.array().cast("array<bigint>"), add)


def run_critical_path(job_logs: DataFrame, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``exec_id, job_id, duration_s, slack_s``: how much longer each job of a run could take without delaying it.

    The jobs without slack decide how long the run takes. ``slack_s`` is null for runs of flows whose
    jobs wait in a circle. A run's jobs are gathered in one row, whose size its flow bounds, so all
    runs are worked out in one pass however long their chains are.
    """
    own = job_durations(job_logs).groupBy("exec_id").agg(F.map_from_entries(F.collect_list(F.struct("job_id", "duration_s"))).alias("took"))
    rows = own.join(runs.select("exec_id", *FLOW), "exec_id").join(_flow_graphs(nodes), FLOW, "left")
    ordered = F.transform("jobs", lambda job: F.coalesce(F.try_element_at("took", job), F.lit(0).cast("bigint")))
    timed = rows.withColumn("durations", F.when(~F.col("circular"), ordered))
    chained = timed.select("exec_id", "took", "jobs", "circular", _longest(F.col("durations"), F.col("ups")).alias("until"),
                           F.reverse(_longest(F.reverse("durations"), F.col("downs"))).alias("since"))
    longest = F.greatest(F.array_max("until"), F.array_max(F.map_values("took")))
    each = chained.select("exec_id", "jobs", "circular", "until", "since", longest.alias("longest"), F.explode("took").alias("job_id", "duration_s"))
    place = F.array_position("jobs", F.col("job_id")).cast("int")
    through = F.when(place > 0, F.element_at("until", place) + F.element_at("since", place) - F.col("duration_s")).otherwise(F.col("duration_s"))
    return each.select("exec_id", "job_id", "duration_s", F.when(
        ~F.coalesce("circular", F.lit(False)), F.col("longest") - through).alias("slack_s"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the same reports, used to test them.

_WAITS = "w AS (SELECT DISTINCT project_name AS p, flow_id AS f, unnest(upstream) AS up, job_id AS job FROM nodes)"

SOURCE_TABLE_IMPACT_SQL = f"""WITH RECURSIVE {CURRENT_RUNS_CTE}, {FLOW_NODES_PARSED_CTE}, {_WAITS},
l AS (SELECT DISTINCT exec_id, job_id, unnest(regexp_extract_all(log_text, 'read [0-9]+ records from source table ([^ \\n]+)', 1)) AS t FROM job_logs),
z AS (SELECT t, project_name AS p, flow_id AS f, job_id AS job, max(submit_time) AS last_read
      FROM l JOIN current_runs USING (exec_id) GROUP BY ALL),
r(t, p, f, job, hops) AS (SELECT t, p, f, job, 0 FROM z UNION
  SELECT r.t, r.p, r.f, w.job, r.hops + 1 FROM r JOIN w ON w.p = r.p AND w.f = r.f AND w.up = r.job WHERE r.hops < 60),
m AS (SELECT t, p, f, job, min(hops) AS hops FROM r GROUP BY ALL)
SELECT t AS source_table, p AS project_name, f AS flow_id, job AS job_id, hops, last_read FROM m LEFT JOIN z USING (t, p, f, job)"""
