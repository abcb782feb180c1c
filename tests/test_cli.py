"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

from dwkeeper.__main__ import jobs, main


def test_runs_a_job_into_parquet(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="dwkeeper-cli-") + "/monitor"
    assert main(["run", "row_count_monitor", sf_dir, "--day", "2026-10-24", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["table_name", "statistics_date", "table_desc", "table_cnt", "previous_cnt", "ratio"]
    assert {str(r.statistics_date) for r in written.select("statistics_date").distinct().collect()} <= {"2026-10-24"}
