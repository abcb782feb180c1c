"""Write jobs: idempotent reruns, untouched neighbours, atomic replacement and lossless export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, normalized_rows
from dwkeeper.config import DEFAULT_RUN
from dwkeeper.operators import ingest, runs
from dwkeeper.plans import loads
from dwkeeper.session import new_work_dir
from dwkeeper.sources import merge, text_export
from dwkeeper.sources.tables import load_table
from dwkeeper.sources.warehouse import Warehouse


def _rows(df):
    return normalized_rows(df.collect())


def test_snapshot_rerun_is_idempotent_and_other_days_untouched(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-ods")
    source = load_table(spark, odd_dir, "source_orders")
    loads.load_snapshot(wh, source, "source_orders", "20261024", DEFAULT_RUN.loaded_at)
    loads.load_snapshot(wh, source, "source_orders", "20261025", DEFAULT_RUN.loaded_at)
    first = _rows(loads.snapshot_partition(wh, "source_orders", "20261025"))
    loads.load_snapshot(wh, source, "source_orders", "20261025", DEFAULT_RUN.loaded_at)
    assert _rows(loads.snapshot_partition(wh, "source_orders", "20261025")) == first
    assert len(first) == source.count()
    # An empty source empties its day and leaves the other day alone.
    loads.load_snapshot(wh, source.limit(0), "source_orders", "20261025", DEFAULT_RUN.loaded_at)
    assert loads.snapshot_partition(wh, "source_orders", "20261025").count() == 0
    assert loads.snapshot_partition(wh, "source_orders", "20261024").count() == source.count()


def test_restart_after_a_stopped_attempt(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-restart")
    source = load_table(spark, odd_dir, "source_orders")
    table = loads.ods_table_name("source_orders")
    conformed = ingest.ods_conform(source, DEFAULT_RUN.loaded_at)
    wh.ensure_partitioned(table, conformed.schema, loads.PARTITION_COL)
    # A load that wrote some files and never committed.
    folder = f"{wh.location(table)}/_attempts/partition_day=20261025/stopped"
    wh.note(table, "20261025", "stopped", "started", None, folder)
    conformed.limit(10).write.orc(folder)
    report = loads.restart_snapshot_load(wh, source, "source_orders", "20261025", DEFAULT_RUN.loaded_at)
    assert report["abandoned_attempts"] == ["stopped"]
    again = loads.restart_snapshot_load(wh, source, "source_orders", "20261025", DEFAULT_RUN.loaded_at)
    assert again["abandoned_attempts"] == ["stopped"]
    assert_same_rows(loads.snapshot_partition(wh, "source_orders", "20261025"), duck(odd_dir),
                     loads.ODS_DAILY_SNAPSHOT_SQL)


def test_history_append_keeps_existing_batches(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-history")
    day_rows = loads.counts.day_counts(load_table(spark, odd_dir, "table_counts"), DEFAULT_RUN.day)
    loads.append_count_history(wh, day_rows, "2026-10-26 02:00:00", "run-1")
    before = _rows(wh.table(loads.HISTORY_TABLE))
    loads.append_count_history(wh, day_rows, "2026-10-26 03:00:00", "run-2")
    loads.append_count_history(wh, day_rows, "2026-10-26 03:00:00", "run-2")
    after = wh.table(loads.HISTORY_TABLE)
    assert _rows(after.where(F.col("load_id") == "run-1")) == before
    assert after.where(F.col("load_id") == "run-2").count() == day_rows.count()


def test_partitioned_write_replaces_only_present_days(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-runs")
    current = runs.current_runs(load_table(spark, odd_dir, "flow_runs"))
    all_rows = loads.write_runs_by_day(wh, current)
    days = [r[0] for r in all_rows.select("submit_day").distinct().orderBy("submit_day").collect()]
    one_day = current.where(runs.submit_day(current).cast("string") == days[0]).withColumn("status", F.lit(999))
    back = loads.write_runs_by_day(wh, one_day)
    assert back.where(F.col("submit_day") == days[0]).select("status").distinct().collect()[0][0] == 999
    others = back.where(F.col("submit_day") != days[0])
    assert _rows(others) == _rows(all_rows.where(F.col("submit_day") != days[0]))


def test_merge_is_order_independent_and_idempotent(spark, odd_dir):
    feed = load_table(spark, odd_dir, "flow_runs")
    target = new_work_dir(spark, "test-merge") + "/t"
    late = feed.where(F.col("fetched_at") >= F.lit("2026-09-15").cast("timestamp"))
    early = feed.where(F.col("fetched_at") < F.lit("2026-09-15").cast("timestamp"))
    for batch in (late, early, late, feed):
        loads.upsert_runs(batch, target)
    assert_same_rows(merge.read_merged(spark, target, feed.schema), duck(odd_dir), loads.RUNS_UPSERT_SQL)


def test_text_export_round_trips_awkward_values(spark):
    # Made-up values for the test: separators, escapes, line breaks, NULL marker text.
    values = [("1", "a|b", "x\\N"), ("2", None, "\\N"), ("3", "", "line1\nline2\r\n"), ("4", "\\x7C", "\\\\|\\"),
              ("5", "  pad  ", "é 中文 \t tab"), ("6", "quote\"'", None)]
    df = spark.createDataFrame(values, "id string, a string, b string")
    path = new_work_dir(spark, "test-export") + "/out"
    text_export.export_text(df, path, ["id", "a", "b"], "|")
    back = text_export.read_text(spark, path, ["id", "a", "b"], "|")
    assert sorted(map(tuple, back.collect())) == sorted(values)


def test_gated_copy_refuses_and_quarantines(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-gate")
    source = load_table(spark, odd_dir, "source_orders")
    verdict = ingest.error_limit_verdict(source, ingest.SOURCE_ORDERS_RULES, 0, 0.02).first()
    if verdict["passed"]:
        pytest.skip("the odd rows hold no bad row")
    with pytest.raises(RuntimeError):
        loads.gated_copy(wh, source, "orders_copy", ingest.SOURCE_ORDERS_RULES, 0, 0.02)
    rejects = wh.table("orders_copy_rejects")
    assert rejects.count() == verdict["bad_rows"]
    assert rejects.where(F.col("reason").isNull()).count() == 0
    assert not wh.exists("orders_copy")
    report = loads.gated_copy(wh, source, "orders_copy", ingest.SOURCE_ORDERS_RULES, None, None)
    assert report["rows_written"] == verdict["total_rows"] - verdict["bad_rows"]


def test_monitor_rerun_supersedes_its_day(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-monitor")
    table_counts = load_table(spark, odd_dir, "table_counts")
    first, message = loads.run_row_count_monitor(wh, table_counts, DEFAULT_RUN.day, "2026-10-26 02:00:00")
    again, _ = loads.run_row_count_monitor(wh, table_counts, DEFAULT_RUN.day, "2026-10-26 04:00:00")
    history = wh.table(loads.HISTORY_TABLE)
    assert history.count() == first.count() == again.count()
    assert history.select("create_time").distinct().count() == 1
    assert message.startswith(f"row counts {DEFAULT_RUN.day}\n")
    assert len(message.split("\n")) == first.count() + 1
