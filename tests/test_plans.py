"""Physical plans: no Python in the hot path, no cross products, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from dwkeeper.plans import loads, reports
from dwkeeper.sources.tables import footer_counts

SKIP = {"lock_wait_chains", "job_dependency_levels", "source_table_impact", "run_critical_path"}  # iterative: they run jobs while building the plan
REPORTS = [name for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__ and not name.startswith("_") and name not in SKIP
           and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cross_product(spark, sf_dir, name):
    plan = _plan(getattr(reports, name)(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_monitor_day_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(reports.row_count_monitor(spark, sf_dir))
    assert "PushedFilters: [In(statistics_date" in plan or "PushedFilters: [IsNotNull(statistics_date), In(" in plan


def test_capture_time_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(reports.growth_lookup(spark, sf_dir))
    assert "EqualTo(recorded_at" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(reports.running_run_ages(spark, sf_dir))
    # Only the columns of the current-run choice and of the report are read.
    scanned = plan.split("FileScan parquet [")[1].split("]")[0]
    assert "project_name" not in scanned and "submit_user" not in scanned and "fetched_at" in scanned
    plan = _plan(reports.count_gaps(spark, sf_dir))
    assert "ReadSchema: struct<table_name:string,statistics_date:date>" in plan


def test_current_runs_aggregate_partially(spark, sf_dir):
    plan = _plan(reports.decode_runs(spark, sf_dir))
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_day_filter_of_latest_runs_reaches_the_scan(spark, sf_dir):
    plan = _plan(reports.latest_run_per_flow(spark, sf_dir))
    assert "GreaterThanOrEqual(start_time" in plan and "LessThan(start_time" in plan


def test_row_counts_come_from_file_footers(spark, sf_dir):
    plan = _plan(footer_counts(spark, sf_dir, ["flow_runs", "job_logs"]))
    assert plan.count("PushedAggregation: [COUNT(*)]") == 2
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_key_ranges_are_pushed_into_their_scans(spark, sf_dir):
    plan = _plan(loads.source_table_read(spark, sf_dir))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == spark.sparkContext.defaultParallelism
    assert plan.count("GreaterThanOrEqual(OrderId,") == plan.count("FileScan") - 1
