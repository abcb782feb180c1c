"""Hand-worked edge cases, one small frame each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from dwkeeper.operators import (counts, ingest, locks, runs, scheduler,
                                statistics)

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_conform_keeps_int_and_lowers_names(spark):
    df = spark.createDataFrame([(1, Decimal("12.5"), 7)], "ID int, Amt decimal(10,2), N bigint")
    out = ingest.ods_conform(df, "2026-10-26 01:00:00")
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("id", "int"), ("amt", "string"), ("n", "string"), ("data_create_time", "string"),
        ("data_last_upd_time", "string")]
    assert tuple(out.first()) == (1, "12.50", "7", "2026-10-26 01:00:00", "2026-10-26 01:00:00")


def test_one_bad_row_in_a_hundred(spark):
    rows = [(f"SO{i}", 1.0, "") for i in range(99)] + [(None, 1.0, "")]
    df = spark.createDataFrame(rows, "OrderNo string, Amount double, PayTime string")
    strict = ingest.error_limit_verdict(df, ingest.SOURCE_ORDERS_RULES, 0, 0.02).first()
    assert (strict.total_rows, strict.bad_rows, strict.passed) == (100, 1, False)
    relaxed = ingest.error_limit_verdict(df, ingest.SOURCE_ORDERS_RULES, None, 0.02).first()
    assert relaxed.passed


def test_pay_time_validity(spark):
    times = ["2026-02-28 10:00:00", "2026-02-30 10:00:00", "0000-00-00 00:00:00", "", None, "2026-2-28 10:00:00"]
    df = spark.createDataFrame([("x", 1.0, t) for t in times], "OrderNo string, Amount double, PayTime string")
    good, bad = ingest.split_rows(df, ingest.SOURCE_ORDERS_RULES)
    assert sorted(r.PayTime for r in bad.collect()) == ["0000-00-00 00:00:00", "2026-02-30 10:00:00",
                                                        "2026-2-28 10:00:00"]
    assert good.count() == 3


def test_decoded_queued_run(spark):
    df = spark.createDataFrame([(1, "f", 110, 1704067200999, 1704067200999, -1)],
                               "exec_id bigint, flow_id string, status int, submit_time bigint, start_time bigint, "
                               "end_time bigint")
    r = runs.decode_runs(df).first()
    assert (r.start_text, r.end_text, r.status_name, r.bucket) == ("2024-01-01 00:00:00", "-1", "Queued",
                                                                   "not_succeeded")


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "source_system string, db_name string, table_name string, "
                                       "table_comment string, column_name string, column_type string, "
                                       "data_type string, column_comment string, ordinal int, not_null boolean, "
                                       "column_default string")


def _counts(spark, rows):
    return spark.createDataFrame([(t, None, c, dt.date.fromisoformat(d), ts(ct)) for t, c, d, ct in rows],
                                 "table_name string, table_desc string, table_cnt bigint, statistics_date date, "
                                 "create_time timestamp")


def test_ratio_uses_only_the_calendar_day_before(spark):
    rows = [("a", 150, "2026-10-25", "2026-10-26 01:00:00"), ("a", 100, "2026-10-24", "2026-10-25 01:00:00"),
            ("b", 150, "2026-10-25", "2026-10-26 01:00:00"), ("b", 0, "2026-10-24", "2026-10-25 01:00:00"),
            ("c", 150, "2026-10-25", "2026-10-26 01:00:00"), ("c", 90, "2026-10-23", "2026-10-24 01:00:00"),
            ("d", 1, "2026-10-25", "2026-10-26 01:00:00"), ("d", 32, "2026-10-24", "2026-10-25 01:00:00")]
    got = {r.table_name: (r.previous_cnt, r.ratio) for r in counts.day_counts(_counts(spark, rows), "2026-10-25")
           .collect()}
    assert got == {"a": (100, 1.5), "b": (0, 0.0), "c": (None, 0.0), "d": (32, 0.0313)}


def test_rerun_the_same_day_supersedes(spark):
    rows = [("a", 10, "2026-10-25", "2026-10-26 01:00:00"), ("a", 12, "2026-10-25", "2026-10-26 05:00:00")]
    assert [r.table_cnt for r in counts.latest_count(_counts(spark, rows)).collect()] == [12]


def test_two_waiters_one_holder(spark):
    rows = [(1, ts("2026-10-01 00:00:00"), 10, "u1", "q1", 500, "public", "t", "ExclusiveLock", True),
            (1, ts("2026-10-01 00:00:00"), 11, "u2", "q2", 500, "public", "t", "ShareLock", False),
            (1, ts("2026-10-01 00:00:00"), 12, None, "q3", 500, "public", "t", "ShareLock", False),
            (1, ts("2026-10-01 00:00:00"), 12, None, "q3", 500, "public", "t", "ShareLock", False),
            (1, ts("2026-10-01 00:00:00"), 13, "u4", "q4", None, None, None, "AccessShareLock", False)]
    df = spark.createDataFrame(rows, "snapshot_id bigint, captured_at timestamp, pid bigint, usename string, "
                                     "current_query string, relation bigint, rel_schema string, rel_name string, "
                                     "lock_mode string, granted boolean")
    report = locks.lock_blocker_report(df)
    assert sorted((r.waiting_pid, r.blocking_pid, r.table_ref) for r in report.collect()) == [
        (11, 10, "public.t"), (12, 10, "public.t")]
    assert [r.blocking_pid for r in locks.blocking_pids(df).collect()] == [10]


def test_table_statistics_defaults(spark):
    rows = [(1, "dw", "t", "numRows", "-1", ts("2026-10-20 06:00:00")),
            (1, "dw", "t", "totalSize", "10", ts("2026-10-20 06:00:00")),
            (1, "dw", "t", "numRows", "5", ts("2026-10-19 06:00:00")),
            (1, "dw", "t", "rawDataSize", "9", ts("2026-10-19 06:00:00"))]
    df = spark.createDataFrame(rows, "tbl_id bigint, db_name string, tbl_name string, param_key string, "
                                     "param_value string, recorded_at timestamp")
    r = statistics.table_statistics(df).first()
    assert (r.num_rows, r.raw_data_size) == (0, 0)


def _runs(spark, rows):
    return spark.createDataFrame(rows, "exec_id bigint, project_id bigint, flow_id string, status int, "
                                       "start_time bigint, end_time bigint")


def test_latest_run_of_the_day_wins(spark):
    day = dt.datetime(2026, 10, 25, tzinfo=UTC)
    ms = lambda h: int((day + dt.timedelta(hours=h)).timestamp() * 1000)
    rows = [(1, 1, "f", 70, ms(1), ms(1.5)), (2, 1, "f", 50, ms(2), ms(2.5)), (3, 1, "g", 50, ms(-20), ms(-19))]
    got = runs.latest_run_per_flow(_runs(spark, rows), "2026-10-25").collect()
    assert [(r.flow_id, r.exec_id, r.status) for r in got] == [("f", 2, 50)]


def test_health_without_failures_raises_no_alert(spark):
    day = dt.datetime(2026, 10, 25, tzinfo=UTC)
    ms = lambda h: int((day + dt.timedelta(hours=h)).timestamp() * 1000)
    rows = [(1, 1, "f", 50, ms(1), ms(2)), (2, 1, "g", 30, ms(3), -1)]
    due = spark.createDataFrame([], "due_day date, flow_id string, next_execution_time string")
    pg = spark.createDataFrame([], "page_id bigint, page_kind string, project_name string, fetched_at timestamp, "
                                   "html string")
    h = scheduler.run_health(_runs(spark, rows), due, pg, "2026-10-25").first()
    assert (h.succeeded, h.running, h.not_succeeded, h.expected, h.failed_flows, h.alert) == (1, 1, 0, None, "",
                                                                                            False)
    message = scheduler.health_digest(scheduler.run_health(_runs(spark, rows), due, pg, "2026-10-25")).first().message
    assert "running: 1" in message
    rows = [(1, 1, "f", 50, ms(1), ms(2))]
    message = scheduler.health_digest(scheduler.run_health(_runs(spark, rows), due, pg, "2026-10-25")).first().message
    assert "running" not in message


def test_project_dimension_first_flow_and_blanks(spark):
    projects = spark.createDataFrame([(1, "p1"), (2, "p2")], "project_id bigint, project_name string")
    desc = spark.createDataFrame([(10, "p1", "about p1")], "page_id bigint, project_name string, description string")
    flows = spark.createDataFrame([("p1", 1, "f_b", 1), ("p1", 1, "f_a", 0)],
                                  "project_name string, project_id bigint, flow_id string, position int")
    sched = spark.createDataFrame([(1, "f_a", "s", "0 0 2 * * ?", 0)],
                                  "project_id bigint, flow_id string, schedule_id string, cron_expression string, "
                                  "next_exec_time bigint")
    got = {r.project_id: tuple(r)[1:] for r in scheduler.project_dimension(projects, desc, flows, sched).collect()}
    assert got == {1: ("p1", "about p1", "f_a", "0 0 2 * * ?"), 2: ("p2", "", "", "")}


def test_job_outside_the_flow_is_flagged(spark):
    runs_df = spark.createDataFrame([(1, "p", "f", 100)], "exec_id bigint, project_name string, flow_id string, "
                                                          "submit_time bigint")
    logs_df = spark.createDataFrame([(1, "j1", 1, "log a"), (1, "j1", 2, "log b"), (1, "stray", 1, "x")],
                                    "exec_id bigint, job_id string, attempt int, log_text string")
    nodes = spark.createDataFrame([("p", "f", "j1", "command", [])],
                                  "project_name string, flow_id string, job_id string, job_type string, "
                                  "upstream array<string>")
    got = {r.job_id: (r.is_node, r.log_text) for r in scheduler.last_job_log(runs_df, logs_df, nodes).collect()}
    assert got == {"j1": (True, "log b"), "stray": (False, None)}


def test_lock_samples_from_captured_lists(spark):
    # Made-up lock, session and table lists for the test.
    lock_rows = spark.createDataFrame([(1, 10, 500, "ExclusiveLock", True), (1, 11, 500, "ShareLock", False),
                                       (1, 11, None, "ExclusiveLock", True)],
                                      "snapshot_id bigint, pid bigint, relation bigint, lock_mode string, granted boolean")
    activity = spark.createDataFrame([(1, ts("2026-10-01 00:00:00"), 10, "u1", "update t"),
                                      (1, ts("2026-10-01 00:00:00"), 11, "u2", "select t")],
                                     "snapshot_id bigint, captured_at timestamp, procpid bigint, usename string, "
                                     "current_query string")
    tables = spark.createDataFrame([(500, "public", "t")], "relid bigint, schemaname string, relname string")
    samples = locks.capture_lock_samples(lock_rows, activity, tables)
    assert samples.count() == 3
    pairs = locks.lock_blocker_report(samples).collect()
    assert [(r.waiting_pid, r.blocking_pid, r.table_ref, r.waiting_query) for r in pairs] == [
        (11, 10, "public.t", "select t")]


def test_growth_history_lookup(spark):
    growth = spark.createDataFrame([(1, ts("2026-10-20 06:00:00"), "10", ""), (1, ts("2026-10-20 06:00:00"), "12", None),
                                    (1, ts("2026-10-19 06:00:00"), "99", "99"), (2, ts("2026-10-20 06:00:00"), "-1", "7")],
                                   "table_id bigint, create_time timestamp, total_records string, total_size string")
    requests = spark.createDataFrame([(1,), (2,), (3,)], "table_id bigint")
    got = {r.table_id: (r.total_records, r.total_size)
           for r in statistics.growth_from_history(requests, growth, "2026-10-20 06:00:00").collect()}
    assert got == {1: (12, 0), 2: (0, 7), 3: (0, 0)}
