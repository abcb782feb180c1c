"""Hand-worked cases of schedule drift, service levels, growth trends, lock waits and interrupted merges."""

from __future__ import annotations

import datetime as dt

import pytest

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.operators import counts, locks, service, statistics
from dwkeeper.session import new_work_dir
from dwkeeper.sources import merge, storage

UTC = dt.timezone.utc
HOUR = 3_600_000


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 10, day, hour, tzinfo=UTC)


def ms(day: int, hour: int = 0) -> int:
    return int(at(day, hour).timestamp() * 1000)


def test_schedule_drift(spark):
    announced = spark.createDataFrame([("p", "f", at(1, 2)), ("p", "f", at(2, 2)), ("p", "f", at(3, 2)), ("q", "f", at(1, 2))],
                                      "project_name string, flow_id string, announced_at timestamp")
    runs = spark.createDataFrame([("p", "f", ms(1, 1), 1), ("p", "f", ms(1, 2), 3), ("p", "f", ms(1, 2), 2), ("p", "f", ms(3, 5) + 500, 4)],
                                 "project_name string, flow_id string, submit_time long, exec_id long")
    found = sorted((r["project_name"], r["announced_at"].day, r["exec_id"], r["delay_s"])
                   for r in service.schedule_drift(announced, runs).collect())
    assert found == [("p", 1, 2, 0.0), ("p", 2, None, None), ("p", 3, 4, 10800.5), ("q", 1, None, None)]


def test_sla_breaches(spark):
    levels = spark.createDataFrame([(1, "f", 3600, "03:00"), (1, "g", None, "24:00"), (1, "h", 10, None)],
                                   "project_id long, flow_id string, max_duration_s long, due_by string")
    runs = spark.createDataFrame([
        (1, 1, "f", ms(1, 1), ms(1, 2), ms(1, 3)), (2, 1, "f", ms(1, 1), ms(1, 1), ms(1, 3) + 1), (3, 1, "g", ms(1), ms(1), ms(9)),
        (4, 1, "h", ms(24), ms(25), -1), (5, 1, "h", ms(1), -1, ms(2)), (6, 2, "f", ms(1), ms(1), ms(9))],
        "exec_id long, project_id long, flow_id string, submit_time long, start_time long, end_time long")
    found = {r["exec_id"]: (r["duration_s"], r["too_long"], r["too_late"])
             for r in service.sla_breaches(runs, levels, "2026-10-26 00:00:00").collect()}
    assert found == {2: (7200.001, True, True), 4: (86400.0, True, False)}


def test_growth_trend(spark):
    rows = [(1, "d", "a", "totalSize", v, at(day)) for day, v in ((1, "100"), (2, "-1"), (3, "300"), (3, "300"), (4, ""))]
    rows += [(1, "d", "renamed", "numRows", "7", at(5)), (2, "d", "b", "totalSize", "900", at(1)), (3, "d", "c", "numRows", None, at(1))]
    found = {r["tbl_id"]: tuple(r)[2:] for r in statistics.table_growth_trend(spark.createDataFrame(
        rows, "tbl_id long, db_name string, tbl_name string, param_key string, param_value string, recorded_at timestamp"), 900).collect()}
    assert found == {1: ("renamed", 300, 100.0, 7, None, 6.0), 2: ("b", 900, None, None, None, 0.0), 3: ("c", None, None, None, None, None)}


def test_lock_waits_last_seen_is_the_latest_row_of_a_capture(spark):
    rows = [(1, at(1, 1), 10, 5, True), (1, at(1, 2), 11, 5, False), (1, at(1, 3), 12, 5, False), (2, at(2), 10, 5, False)]
    samples = spark.createDataFrame([(s, t, p, "u", "q", r, "public", "t", "m", g) for s, t, p, r, g in rows],
                                    "snapshot_id long, captured_at timestamp, pid long, usename string, current_query string, "
                                    "relation long, rel_schema string, rel_name string, lock_mode string, granted boolean")
    row = locks.lock_wait_by_table(samples).first()
    assert tuple(row)[1:5] == ("public.t", 1, 2, 2)
    assert (row["last_seen"] - row["first_seen"]) == dt.timedelta(hours=2)


def test_a_merge_that_stops_loses_nothing(spark, monkeypatch):
    target = new_work_dir(spark, "merge") + "/table"
    batch = lambda *rows: spark.createDataFrame(rows, "id long, v long")
    merge.merge_latest(batch((1, 1), (2, 1)), target, ["id"], ["v"], merge.id_block("id"))
    with monkeypatch.context() as patch:
        patch.setattr(storage, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            merge.merge_latest(batch((2, 5), (3, 1)), target, ["id"], ["v"], merge.id_block("id"))
    rows = lambda: sorted(map(tuple, merge.read_merged(spark, target).collect()))
    assert rows() == [(1, 1), (2, 1)]
    merge.merge_latest(batch((2, 5), (3, 1)), target, ["id"], ["v"], merge.id_block("id"))
    assert rows() == [(1, 1), (2, 5), (3, 1)]


def test_another_day_moves_every_date():
    run = DEFAULT_RUN.for_day(dt.date(2026, 11, 1))
    assert (run.partition_day, run.loaded_at, run.as_of) == ("20261101", "2026-11-02 01:00:00", "2026-11-02 00:00:00")


def test_stored_counts_are_those_of_the_latest_capture(spark):
    captures = [("t", at(1, 1), "100"), ("t", at(1, 5), "90"), ("t", at(2, 1), "80"), ("t", at(2, 5), "-1")]
    params = spark.createDataFrame([(t, m, "numRows", v) for t, m, v in captures],
                                   "tbl_name string, recorded_at timestamp, param_key string, param_value string")
    days = sorted({m.date() for _, m, _ in captures})
    kept = spark.createDataFrame([("t", "", 90, d, at(9)) for d in days],
                                 "table_name string, table_desc string, table_cnt long, statistics_date date, create_time timestamp")
    found = {tuple(r)[2:] for r in counts.stats_vs_counts(params, kept).collect()}
    assert found == {(90, 90, 0, False), (None, 90, None, True)}


def test_a_line_end_makes_a_time_or_number_unreadable(spark):
    runs = spark.createDataFrame([(1, 1, "f", 0, 1000, 90_000_000)], "exec_id long, project_id long, flow_id string, submit_time long, start_time long, end_time long")
    levels = spark.createDataFrame([(1, "f", None, "08:00\n")], "project_id long, flow_id string, max_duration_s long, due_by string")
    assert service.sla_breaches(runs, levels, "2026-10-26 00:00:00").count() == 0
    params = spark.createDataFrame([(1, "d", "t", "totalSize", "5\n", at(1))],
                                   "tbl_id long, db_name string, tbl_name string, param_key string, param_value string, recorded_at timestamp")
    assert statistics.table_growth_trend(params, 900).first()["size_bytes"] is None
