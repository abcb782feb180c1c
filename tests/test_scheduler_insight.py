"""Cron coverage, concurrency, root failures, metadata loads and lasting warehouses on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dwkeeper.operators import changes, logs, service
from dwkeeper.operators.cron import starts_within
from dwkeeper.plans import loads
from dwkeeper.sources.warehouse import Warehouse

WEEK = [dt.date(2026, 10, 19) + dt.timedelta(days=n) for n in range(7)]
HOUR = 3_600_000


def test_cron_starts(spark):
    expected = {
        "0 0 10 ? * 2": 1, "0 15 */2 ? * *": 84, "0 0 10 1 * ?": 0, "* * * * * *": 604_800, "0 0 1 ? * mon-Fri": 5,
        "0 0/20,5 8-9 ? OCT *": 56, "0 0 1 ? * 7#4": 1, "0 0 1 ? * 7L": 0, "0 0 1 L * ?": 0, "0 0 1 24W * ?": 1,
        "0 0 1 25W * ?": 0, "0 0 1 * * ? 2026": 7, "0 0 1 * * ? 2027": 0, "0 0 1 * * ? 2025/1": 7, "0 50/5 1 20-21 10 ?": 4,
        "": None, "0 0 1": None, "0 0 24 * * ?": None, "0 0 1 ? * XYZ": None, "0 0 1 1 * 9": None, "0 */0 1 * * ?": None,
        "0 *,5 1 * * ?": None, "x 0 1 1 * ?": None, "0 0 1 LW * ?": None, None: None}
    rows = spark.createDataFrame([(e,) for e in expected], "e string")
    found = {r["e"]: r["n"] for r in rows.select("e", starts_within(F.col("e"), WEEK).alias("n")).collect()}
    assert found == expected


def test_cron_last_days_of_a_month(spark):
    days = [dt.date(2026, 10, 25) + dt.timedelta(days=n) for n in range(7)]
    rows = spark.createDataFrame([(e,) for e in ("0 0 1 L * ?", "0 0 1 31W * ?", "0 0 1 ? * SATL", "0 0 1 ? * 7#5")], "e string")
    assert [r[0] for r in rows.select(starts_within(F.col("e"), days)).collect()] == [1, 1, 1, 1]


def test_concurrency_equals_a_count_of_every_run_in_every_hour(spark):
    draw = random.Random(5)
    runs = [(s, draw.choice([-1, s, s + draw.randrange(1, 9 * HOUR), (s // HOUR + 1) * HOUR]))
            for s in (draw.choice([-1, draw.randrange(1, 60) * HOUR // 2]) for _ in range(60))]
    runs.append((200 * HOUR, 203 * HOUR))
    as_of = 100 * HOUR
    going = [(s, e if e > 0 else as_of) for s, e in runs if s > 0]
    going = [(s, e) for s, e in going if e > s]
    expected = {}
    for hour in range(0, 210):
        a, b = hour * HOUR, (hour + 1) * HOUR
        here = [(max(s, a), min(e, b)) for s, e in going if s < b and e > a]
        if here:
            expected[hour] = (len(here), max(sum(s <= t < e for s, e in here) for t, _ in here), sum(e - s for s, e in here) / 1000)
    found = service.run_concurrency_by_hour(spark.createDataFrame(runs, "start_time long, end_time long"), "1970-01-05 04:00:00")
    assert {int(r["h"]) // 3600: (r["runs"], r["peak"], r["busy_s"])
            for r in found.withColumn("h", F.unix_seconds("hour")).collect()} == expected


def test_error_signatures(spark):
    # Log texts made up for the test.
    job_logs = spark.createDataFrame([
        (1, "a", 0, "x 5 ERROR code 12, row 7\nfine\nERROR code 3, row 9"), (1, "a", 0, "x 5 ERROR code 12, row 7\nfine\nERROR code 3, row 9"),
        (2, "b", 0, "ERROR code 1, row 2"), (3, "b", 0, "error"), (9, "b", 0, "ERROR ERROR 1é")], "exec_id long, job_id string, attempt int, log_text string")
    runs = spark.createDataFrame([(1, 10), (2, 5)], "exec_id long, submit_time long")
    assert sorted(map(tuple, logs.error_signatures(job_logs, runs).collect())) == [
        ("ERROR ERROR #é", 1, 1, 1, None, None), ("ERROR code #, row #", 3, 2, 2, 5, 10)]


def test_failures_begin_where_no_other_failure_was_waited_for(spark):
    nodes = spark.createDataFrame([("p", "f", "a", []), ("p", "f", "b", ["a"]), ("p", "f", "c", ["b"]), ("p", "f", "x", ["y"]),
                                   ("p", "f", "y", ["x"])], "project_name string, flow_id string, job_id string, upstream array<string>")
    runs = spark.createDataFrame([(1, 7, "p", "f", 70), (2, 7, "p", "f", 50), (3, 7, "q", "g", 70)],
                                 "exec_id long, project_id long, project_name string, flow_id string, status int")
    # Log texts made up for the test.
    job_logs = spark.createDataFrame([
        (1, "a", 0, "ERROR"), (1, "b", 0, "ERROR"), (1, "b", 1, "done"), (1, "c", 0, "ERROR"), (1, "c", 0, "ERROR"), (1, "x", 0, "ERROR"),
        (1, "y", 0, "ERROR"), (2, "a", 0, "ERROR"), (3, "z", 0, "ERROR")], "exec_id long, job_id string, attempt int, log_text string")
    assert sorted(map(tuple, logs.failed_run_root_jobs(runs, job_logs, nodes).collect())) == [
        (1, "a", 7, "f", 1), (1, "x", 7, "f", 1), (1, "y", 7, "f", 1), (3, "z", 7, "g", 0)]


def test_snapshot_changes(spark):
    schema = "id long, a string, b long"
    old = spark.createDataFrame([(1, "x", 1), (2, None, 1), (3, "x", 1), (4, "x", None)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, "", 2), (4, "x", None), (5, "x", 1)], schema)
    assert sorted(map(tuple, changes.snapshot_changes(old, new, "id").collect())) == [
        (2, "update", ["a", "b"]), (3, "delete", []), (5, "insert", [])]


def test_loading_responses_again_changes_nothing(spark):
    at = dt.datetime(2026, 10, 25, tzinfo=dt.timezone.utc)
    # Responses made up for the test; the second is cut off.
    responses = spark.createDataFrame([
        ("projects", "k", at, '{"projects": [{"projectId": 1, "projectName": "p"}]}'), ("projects", "l", at, '{"projects": ['),
        ("flows", "k", at, "{}")], "kind string, request_key string, fetched_at timestamp, body string")
    wh = Warehouse.fresh(spark, "responses")
    expected = [("executions", 0, 0, 0), ("flow_nodes", 0, 0, 0), ("flows", 1, 0, 0), ("projects", 2, 1, 1), ("schedule", 0, 0, 0)]
    for rows in (responses, responses.union(responses)):
        assert sorted(map(tuple, loads.load_scheduler_metadata(wh, rows).collect())) == expected


def test_a_catalog_that_forgot_a_table_gets_all_its_days_back(spark):
    wh = Warehouse.fresh(spark, "lasting")
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    loads.backfill_day(wh, rows, "t", WEEK[0])
    loads.backfill_day(wh, rows.limit(1), "t", WEEK[0])
    # Another process has a catalog of its own; only the folder is the same.
    other = Warehouse(spark, wh.root, wh.database + "_later").create()
    asked = []
    loads.backfill_snapshots(other, lambda day: asked.append(day) or rows, "t", WEEK[:2])
    assert asked == [WEEK[1]]
    found = {r["partition_day"]: (r["row_cnt"], r["previous_cnt"], r["ratio"]) for r in loads.snapshot_days(other, "t", WEEK[:2]).collect()}
    assert found == {"20261019": (1, None, 0.0), "20261020": (2, 1, 2.0)}
