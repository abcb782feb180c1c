"""Multi-table jobs: ingest and copy reports, dictionary upkeep, caller SQL with bound arguments."""

from __future__ import annotations

from pyspark.sql import functions as F

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.plans import loads
from dwkeeper.sources.tables import load_table
from dwkeeper.sources.warehouse import Warehouse


def test_ingest_isolates_failures(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-ingest")
    report = loads.ingest_database(wh, loads.FolderSource(spark, odd_dir),
                                   ["source_orders", "no_such_table", "lock_samples"], "20261025",
                                   DEFAULT_RUN.loaded_at, deny=("lock_samples",))
    rows = {r.source_table: r for r in report.collect()}
    assert set(rows) == {"source_orders", "no_such_table"}
    assert rows["source_orders"].status == "loaded"
    assert rows["source_orders"].rows_written == load_table(spark, odd_dir, "source_orders").count()
    assert rows["no_such_table"].status == "failed" and rows["no_such_table"].error


def test_replication_keeps_names_types_and_order(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-copy")
    report = loads.replicate_database(wh, loads.FolderSource(spark, odd_dir), ["source_orders", "missing_one"])
    status = {r.source_table: r.status for r in report.collect()}
    assert status == {"source_orders": "copied", "missing_one": "failed"}
    source = load_table(spark, odd_dir, "source_orders")
    copied = wh.table("source_orders")
    assert copied.schema.simpleString() == source.schema.simpleString()
    assert copied.exceptAll(source).count() == 0 and source.exceptAll(copied).count() == 0
    # A second copy replaces the rows instead of adding to them.
    loads.replicate_database(wh, loads.FolderSource(spark, odd_dir), ["source_orders"])
    assert wh.table("source_orders").count() == source.count()


def test_default_caller_sql_matches_duckdb(spark, odd_dir):
    from conftest import assert_same_rows, duck
    assert_same_rows(loads.warehouse_sql_query(spark, odd_dir), duck(odd_dir), loads.WAREHOUSE_SQL_QUERY_SQL)


def test_caller_sql_with_bound_arguments(spark, odd_dir):
    sql = "SELECT count(*) AS n FROM flow_runs WHERE status = :status AND project_id >= :low"
    got = loads.warehouse_sql_query(spark, odd_dir, sql=sql, args={"status": 70, "low": 0}).first().n
    expected = load_table(spark, odd_dir, "flow_runs").where((F.col("status") == 70) & (F.col("project_id") >= 0)).count()
    assert got == expected


def test_replication_refuses_tables_over_the_error_limits(spark, odd_dir):
    from dwkeeper.operators import ingest
    wh = Warehouse.fresh(spark, "test-copy-limits")
    report = loads.replicate_database(wh, loads.FolderSource(spark, odd_dir), ["source_orders", "table_counts"],
                                      rules={"source_orders": ingest.SOURCE_ORDERS_RULES})
    status = {r.source_table: r.status for r in report.collect()}
    verdict = ingest.error_limit_verdict(load_table(spark, odd_dir, "source_orders"), ingest.SOURCE_ORDERS_RULES).first()
    assert status["source_orders"] == ("copied" if verdict["passed"] else "refused")
    assert status["table_counts"] == "copied"


def test_whole_database_jobs_tell_absent_tables_from_failed_ones(spark, odd_dir):
    for job in (loads.ods_database_ingest, loads.database_replication):
        report = {r["source_table"]: r["status"] for r in job(spark, odd_dir).collect()}
        assert report.pop("source_orders") in ("loaded", "copied", "refused")
        assert set(report.values()) == {"absent"}
