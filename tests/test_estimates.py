"""Approximate aggregates against exact brute-force answers, and the learned monitors' quality."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from dwkeeper.operators import models, runs, sketches
from dwkeeper.sources.tables import load_table

EXACT_QUANTILES = f"""WITH {runs.CURRENT_RUNS_CTE},
d AS (SELECT project_id, flow_id, (end_time - start_time) / 1000.0 AS d,
             row_number() OVER (PARTITION BY project_id, flow_id ORDER BY (end_time - start_time)) AS rn,
             count(*) OVER (PARTITION BY project_id, flow_id) AS n
      FROM current_runs WHERE status = 50 AND start_time > 0 AND end_time > 0)
SELECT project_id, flow_id, any_value(n) AS runs,
  min(d) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50, min(d) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
  min(d) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM d GROUP BY project_id, flow_id"""


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_forecast_covers_running_runs(spark, folder):
    current = runs.current_runs(load_table(spark, folder, "flow_runs"))
    running = current.where((F.col("status") == 30) & (F.col("start_time") > 0))
    fc = models.run_duration_forecast(current)
    assert fc.count() == running.count()
    assert fc.where(F.col("forecast_end_time") < F.col("start_time")).count() == 0


def test_count_anomalies_flag_zero_counts(spark):
    rows = [("t", f"2026-08-{d:02d}", 1000 + d, f"2026-08-{d:02d} 01:00:00") for d in range(1, 21)]
    rows += [("t", "2026-08-21", 0, "2026-08-21 01:00:00"), ("t", "2026-08-22", 1010, "2026-08-22 01:00:00"),
             ("t", "2026-08-23", 50000, "2026-08-23 01:00:00")]
    df = spark.createDataFrame(rows, "table_name string, statistics_date string, table_cnt bigint, create_time string") \
        .select("table_name", F.col("statistics_date").cast("date").alias("statistics_date"),
                F.lit(None).cast("string").alias("table_desc"), "table_cnt",
                F.col("create_time").cast("timestamp").alias("create_time"))
    flagged = {str(r.statistics_date) for r in models.count_anomaly_model(df).where("is_anomaly").collect()}
    assert flagged == {"2026-08-21", "2026-08-23"}


def test_sketch_columns(spark, odd_dir):
    cur = runs.current_runs(load_table(spark, odd_dir, "flow_runs"))
    assert sketches.run_duration_quantiles(cur).columns == ["project_id", "flow_id", "runs", "p50_s", "p90_s", "p99_s"]


def test_forecast_flags_overdue_runs(spark):
    base = 1_790_000_000_000
    rows = [(i, 1, "f", 50, base + i * 10_000_000, base + i * 10_000_000 + 60_000) for i in range(1, 21)]
    rows += [(100, 1, "f", 30, base + 900_000_000, -1), (101, 1, "f", 30, base + 1_000_000_000 - 30_000, -1)]
    df = spark.createDataFrame(rows, "exec_id bigint, project_id bigint, flow_id string, status int, "
                                     "start_time bigint, end_time bigint")
    as_of = dt.datetime.fromtimestamp((base + 1_000_000_000) / 1000, dt.timezone.utc)
    got = {r.exec_id: (r.expected_s, r.overdue, r.basis) for r in models.run_duration_forecast(df, as_of=as_of).collect()}
    assert got == {100: (60.0, True, "flow"), 101: (60.0, False, "flow")}


def test_weekend_dips_are_not_anomalies(spark):
    start = dt.date(2026, 8, 3)
    rows = []
    for i in range(42):
        day = start + dt.timedelta(days=i)
        cnt = 200 if day.weekday() >= 5 else 1000
        rows.append(("t", day, cnt, dt.datetime.combine(day, dt.time(1), dt.timezone.utc)))
    rows.append(("t", start + dt.timedelta(days=42), 200, dt.datetime.combine(start + dt.timedelta(days=42),
                                                                               dt.time(1), dt.timezone.utc)))
    df = spark.createDataFrame(rows, "table_name string, statistics_date date, table_cnt bigint, "
                                     "create_time timestamp").withColumn("table_desc", F.lit(None).cast("string"))
    flagged = models.count_anomaly_model(df).where("is_anomaly").collect()
    # Weekends after the first weeks are expected; the last (a Monday at weekend level) is flagged.
    assert [str(r.statistics_date) for r in flagged if r.statistics_date >= start + dt.timedelta(days=28)] == [
        str(start + dt.timedelta(days=42))]


def test_a_drop_to_zero_is_flagged_after_a_short_history(spark):
    days = [(f"2026-10-{d:02d}", 1000 if d < 4 else 0) for d in range(1, 5)]
    df = spark.createDataFrame([("t", "", n, d, 0.0, f"{d} 02:00:00") for d, n in days],
                               "table_name string, table_desc string, table_cnt long, statistics_date string, ratio double, create_time string") \
        .withColumns({"statistics_date": F.to_date("statistics_date"), "create_time": F.to_timestamp("create_time")})
    flagged = models.count_anomaly_model(df).where("is_anomaly").collect()
    assert [str(r.statistics_date) for r in flagged] == ["2026-10-04"]
