"""Approximate aggregates over run history: quantiles, distinct counts and top failing flows.

All three are mergeable: each task keeps a small sketch or partial count per
group and only those are shuffled, so a hot flow or project adds no more
shuffle volume than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.functions.status import FAILED, SUCCEEDED
from dwkeeper.operators.runs import submit_day

#: Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
#: log2 of the HLL sketch's register count. The sketch stays an exact list of
#: hashed ids while a group is small and switches to 2^16 registers (about
#: 0.4 % relative standard error) only for large groups.
DISTINCT_LG_K = 16


def run_duration_quantiles(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact run count and approximate median, 90th and 99th percentile duration of successful runs per flow."""
    ok = runs.where((F.col("status") == SUCCEEDED) & (F.col("start_time") > 0) & (F.col("end_time") > 0))
    dur = ((F.col("end_time") - F.col("start_time")) / F.lit(1000.0)).alias("d")
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return ok.select("project_id", "flow_id", dur).groupBy("project_id", "flow_id").agg(
        F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "project_id", "flow_id", "runs", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
        F.col("q")[2].alias("p99_s"))


def approx_top_failing_flows(runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flows with the most failed runs.

    Failures are counted exactly with a partial aggregation per flow, and the
    top ``k`` are taken with a per-partition top-k merged at the end
    (``TakeOrderedAndProject``), so no stage sorts all flows in one task.
    """
    per_flow = runs.where(F.col("status") == FAILED).groupBy("project_id", "flow_id").agg(
        F.count(F.lit(1)).cast("double").alias("failures_est"))
    return per_flow.orderBy(F.desc("failures_est"), "project_id", "flow_id").limit(k)


def approx_distinct_runs(flow_runs: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct executions per project and UTC submit day, straight from raw fetched rows.

    Uses a mergeable HLL sketch per group (no de-duplicating shuffle of the
    raw rows); small groups are counted exactly by the sketch's sparse mode.
    """
    return flow_runs.select("project_id", submit_day(flow_runs).alias("day"), "exec_id") \
        .groupBy("project_id", "day").agg(F.hll_sketch_agg("exec_id", lg_k).alias("sk")) \
        .select("project_id", "day", F.hll_sketch_estimate("sk").cast("double").alias("runs_est"))
