"""Learned monitors: count anomalies, run failure risk and run-time forecasts.

Features are built with window functions over per-day aggregates (a table's
or flow's history has one row per day, so no window holds more than the
calendar span) and joined back to the rows on their key and day. Models are
Spark ML estimators, trained and applied on the executors.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.functions.status import FAILED, RUNNING, SUCCEEDED, UNFINISHED
from dwkeeper.functions.times import epoch_millis, utc_text_from_millis
from dwkeeper.operators.counts import latest_count
from dwkeeper.operators.runs import submit_day
from dwkeeper.sources.scratch import materialize


# --- count anomalies ---------------------------------------------------------------

def count_anomaly_model(table_counts: DataFrame, history_days: int = 28, threshold: float = 3.0,
                        min_spread: float = 0.05) -> DataFrame:
    """Flag days whose count departs from the table's recent pattern.

    The pattern is the mean and spread of ``log(1 + count)`` over the ``history_days`` calendar days
    before each day, blended with those of the same weekday: n such days weigh n * n against 1, so
    tables that load less at weekends are soon not flagged every weekend. One over the number of
    earlier days is added to the spread, as a short history says little. A day is an anomaly when its
    log count is more than ``threshold`` spreads from the expected level (the spread is at least
    ``min_spread``, about 5 %), or when it is zero after days that were not. Zero-count days are left
    out of the pattern so one failed load does not hide the next anomaly.
    """
    latest = latest_count(table_counts).select("table_name", "statistics_date", "table_cnt")
    x = F.log1p(F.col("table_cnt").cast("double"))
    base = F.when(F.col("table_cnt") > 0, F.col("x"))
    order = F.unix_date("statistics_date")
    w = Window.partitionBy("table_name").orderBy(order).rangeBetween(-history_days, -1)
    same_day = Window.partitionBy("table_name", F.dayofweek("statistics_date")).orderBy(order) \
        .rangeBetween(-history_days, -1)
    scored = latest.withColumn("x", x).withColumn("mean", F.avg(base).over(w)) \
        .withColumn("spread", F.stddev_pop(base).over(w)).withColumn("history", F.count(base).over(w)) \
        .withColumn("weekday_mean", F.avg(base).over(same_day)).withColumn("weekday_n", F.count(base).over(same_day)) \
        .withColumn("weekday_spread", F.stddev_pop(base).over(same_day))
    weight = F.col("weekday_n") * F.col("weekday_n")

    def blend(weekday: str, overall: str):
        return (weight * F.coalesce(weekday, F.lit(0.0)) + F.col(overall)) / (weight + 1)

    level = blend("weekday_mean", "mean")
    spread = F.greatest(blend("weekday_spread", "spread"), F.lit(min_spread)) + F.try_divide(F.lit(1.0), F.col("history"))
    z = (F.col("x") - level) / spread
    return scored.select(
        "table_name", "statistics_date", "table_cnt", F.round(F.expm1(level)).alias("expected_cnt"), z.alias("z_score"),
        F.col("history").alias("history_days"),
        F.coalesce((F.abs(z) > threshold) | ((F.col("table_cnt") == 0) & (F.col("history") > 0)), F.lit(False)).alias("is_anomaly"))


# --- failure classifier ------------------------------------------------------------

FEATURES = ["flow_rate", "flow_rate_7d", "flow_log_runs", "project_rate", "user_rate", "hour_rate", "hour_sin",
            "hour_cos"]


def _prior_rates(terminal: DataFrame, keys: list[str], prefix: str, prior: float, weight: float = 5.0) -> DataFrame:
    """Smoothed failure rate of each key over all earlier days and over the 7 days before."""
    daily = terminal.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("f"))
    order = F.unix_date("day")
    w_all = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    w_7 = Window.partitionBy(*keys).orderBy(order).rangeBetween(-7, -1)
    n_all = F.coalesce(F.sum("n").over(w_all), F.lit(0))
    f_all = F.coalesce(F.sum("f").over(w_all), F.lit(0.0))
    n_7 = F.coalesce(F.sum("n").over(w_7), F.lit(0))
    f_7 = F.coalesce(F.sum("f").over(w_7), F.lit(0.0))
    return daily.select(
        *keys, "day",
        ((f_all + F.lit(weight * prior)) / (n_all + F.lit(weight))).alias(f"{prefix}_rate"),
        ((f_7 + F.lit(weight * prior)) / (n_7 + F.lit(weight))).alias(f"{prefix}_rate_7d"),
        F.log1p(n_all.cast("double")).alias(f"{prefix}_log_runs"))


def labelled_terminal_runs(runs: DataFrame) -> DataFrame:
    """Terminal runs (final states only) with the failure label and the keys the features use."""
    return runs.where(~F.col("status").isin(list(UNFINISHED))).select(
        "exec_id", "project_id", "flow_id", F.coalesce("submit_user", F.lit("")).alias("user"), "submit_time",
        submit_day(runs).alias("day"), (F.col("status") == FAILED).cast("double").alias("label"))


def failure_features(terminal: DataFrame, prior: float) -> DataFrame:
    """Labelled terminal runs with features computed from earlier days only."""
    flow = _prior_rates(terminal, ["project_id", "flow_id"], "flow", prior)
    project = _prior_rates(terminal, ["project_id"], "project", prior).select("project_id", "day", "project_rate")
    user = _prior_rates(terminal, ["user"], "user", prior).select("user", "day", "user_rate")
    with_hour = terminal.withColumn("hour", F.floor(F.pmod(F.col("submit_time"), F.lit(86_400_000)) / 3_600_000))
    hourly = _prior_rates(with_hour, ["hour"], "hour", prior).select("hour", "day", "hour_rate")
    angle = (F.pmod(F.col("submit_time"), F.lit(86_400_000)) / F.lit(3_600_000.0)) * F.lit(2 * math.pi / 24)
    return with_hour.join(flow, ["project_id", "flow_id", "day"]).join(project, ["project_id", "day"]) \
        .join(user, ["user", "day"]).join(hourly, ["hour", "day"]) \
        .withColumn("hour_sin", F.sin(angle)).withColumn("hour_cos", F.cos(angle))


def run_failure_classifier(runs: DataFrame, cutoff: str) -> DataFrame:
    """Train on terminal runs submitted before ``cutoff``; score later terminal runs with ``p_fail``.

    The labelled runs and their features are each written once to the shared
    work folder, so training passes and scoring do not recompute the run
    de-duplication and the feature windows.
    """
    cut = epoch_millis(cutoff)
    terminal = materialize(labelled_terminal_runs(runs), "failure-runs")
    prior = terminal.where(F.col("submit_time") < cut).agg(F.avg("label")).first()[0] or 0.0
    feats = materialize(failure_features(terminal, prior), "failure-features")
    train = feats.where(F.col("submit_time") < cut)
    scored = feats.where(F.col("submit_time") >= cut)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, tol=1e-4, regParam=0.01).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train))
    # Scored by its formula: a fitted model holds on to the session, which can't be sent to tasks once it has observed a query.
    weighed = sum((F.lit(float(c)) * F.col(f) for f, c in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return scored.select("exec_id", (1 / (1 + F.exp(-weighed))).alias("p_fail"))


# --- run-time forecast ---------------------------------------------------------------

def run_duration_forecast(runs: DataFrame, accuracy: int = 10_000, as_of=None) -> DataFrame:
    """Forecast the finish of runs still running from the flow's typical successful run time.

    The typical time is the flow's median successful duration; flows without
    history fall back to their project's median, then to the overall median.
    With ``as_of``, a run is ``overdue`` once it has run longer than the
    90th percentile of its flow's successful runs.
    """
    ok = runs.where((F.col("status") == SUCCEEDED) & (F.col("start_time") > 0) & (F.col("end_time") > 0)) \
        .select("project_id", "flow_id", ((F.col("end_time") - F.col("start_time")) / F.lit(1000.0)).alias("d"))
    per_flow = ok.groupBy("project_id", "flow_id").agg(
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("fq"), F.count(F.lit(1)).alias("history_runs"))
    per_project = ok.groupBy("project_id").agg(F.percentile_approx("d", [0.5, 0.9], accuracy).alias("pq"))
    overall = ok.agg(F.percentile_approx("d", [0.5, 0.9], accuracy)).first()[0]
    running = runs.where((F.col("status") == RUNNING) & (F.col("start_time") > 0)).select(
        "exec_id", "project_id", "flow_id", "start_time")
    j = running.join(per_flow, ["project_id", "flow_id"], "left").join(per_project, "project_id", "left")
    glob = F.array(*[F.lit(v) for v in (overall or [None, None])]).cast("array<double>")
    q = F.coalesce("fq", "pq", glob)
    basis = F.when(F.col("fq").isNotNull(), F.lit("flow")).when(F.col("pq").isNotNull(), F.lit("project")) \
        .otherwise(F.lit("overall"))
    end_ms = (F.col("start_time") + F.round(q[0] * F.lit(1000.0))).cast("bigint")
    overdue = F.lit(None).cast("boolean") if as_of is None else \
        (F.lit(epoch_millis(as_of)) - F.col("start_time") > q[1] * F.lit(1000.0))
    return j.select("exec_id", "project_id", "flow_id", "start_time", q[0].alias("expected_s"),
                    q[1].alias("p90_s"), end_ms.alias("forecast_end_time"),
                    utc_text_from_millis(end_ms, missing=None).alias("forecast_end_text"), basis.alias("basis"),
                    F.coalesce("history_runs", F.lit(0)).alias("history_runs"), overdue.alias("overdue"))
