"""One warehouse used by several processes, with failing loads and changing columns."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from dataclasses import replace

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.plans import loads, nightly
from dwkeeper.session import new_work_dir
from dwkeeper.sources.warehouse import Warehouse

DAY = dt.date(2026, 1, 5)


def test_two_processes_add_to_one_history(spark, odd_dir):
    root = new_work_dir(spark, "lasting")
    subprocess.run([sys.executable, "-m", "dwkeeper", "run", "record_row_counts", odd_dir, "--day", "2026-10-24", "--master", "local[2]",
                    "--warehouse", root], check=True, capture_output=True, timeout=300)
    run = replace(DEFAULT_RUN, warehouse=root)
    loads.record_row_counts(spark, odd_dir, run)
    history = Warehouse.open(spark, root).table(loads.HISTORY_TABLE)
    assert {r[0] for r in history.select("statistics_date").distinct().collect()} == {dt.date(2026, 10, 24), dt.date(2026, 10, 25)}
    counted = loads.warehouse_sql_query(spark, odd_dir, run, f"SELECT count(*) AS n FROM {loads.HISTORY_TABLE}").first()["n"]
    assert counted == history.count() > 0


def test_a_warehouse_sees_what_another_has_loaded_since(spark):
    one = Warehouse.fresh(spark, "shared")
    other = Warehouse(spark, one.root, one.database + "_other").create()
    rows = lambda n: spark.range(n)
    one.replace_partition("t", rows(2), "day", "a,b/c=1")
    assert other.table("t").count() == 2
    one.replace_partition("t", rows(3), "day", "2")
    one.replace_partition("t", rows(5), "day", "a,b/c=1")
    assert other.table("t").count() == 8 and other.tables() == ["t"]
    one.replace_table("whole", rows(4))
    assert other.table("whole").count() == 4
    other.replace_table("whole", rows(1).selectExpr("id", "'x' AS more"))
    assert [tuple(r) for r in one.table("whole").collect()] == [(0, "x")]


def test_columns_that_come_go_or_change_their_type(spark):
    wh = Warehouse.fresh(spark, "evolving")
    for day, row in enumerate(["1 AS a, 'x' AS b", "2 AS a, 'y' AS b, 2.5D AS c", "'three' AS a, 3.5D AS c"]):
        wh.replace_partition("t", spark.sql(f"SELECT {row}"), "day", str(day))
    assert sorted(map(tuple, wh.table("t").select("day", "a", "b", "c").collect())) == [
        ("0", "1", "x", None), ("1", "2", "y", 2.5), ("2", "three", None, 3.5)]


def test_a_night_goes_on_after_a_failure_and_keeps_databases_apart(spark):
    wh = Warehouse.fresh(spark, "nights")

    def failing():
        raise ConnectionError("made up for the test")

    def night(day: int, first, second) -> str:
        databases = {"a": {"orders": first, "skipped": failing}, "b": {"orders": second}}
        return nightly.run_night(wh, databases, DAY + dt.timedelta(days=day), deny=("skipped",))

    night(0, lambda: spark.range(4), lambda: spark.range(3))
    assert night(1, lambda: spark.range(5), failing) == "nightly load 2026-01-06\na.orders 5 1.2500\nb.orders not loaded"
    night(2, lambda: spark.range(0), lambda: spark.range(2))
    night(2, lambda: spark.range(1), lambda: spark.range(2))
    found = sorted(map(tuple, nightly.nightly_history(wh).collect()))
    assert found == [("20260105", "a", "orders", True, 4, None, 0.0), ("20260105", "b", "orders", True, 3, None, 0.0),
                     ("20260106", "a", "orders", True, 5, 4, 1.25), ("20260106", "b", "orders", False, None, 3, 0.0),
                     ("20260107", "a", "orders", True, 1, 5, 0.2), ("20260107", "b", "orders", True, 2, None, 0.0)]
    assert wh.table("ods_b_orders_dd_f").count() == 5


def test_same_named_tables_of_two_databases_are_both_loaded(spark):
    listed = spark.createDataFrame([("a", "t"), ("b", "t"), ("b", "u")], "db_name string, table_name string")
    assert loads._qualified(listed) == {"a.t", "b.t", "u"}
    assert loads.ods_table_name("a.T") == "ods_a_t_dd_f"
