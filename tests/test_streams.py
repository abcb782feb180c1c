"""Streaming monitors: any file order and batching, stop and restart, equal the batch answer."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from dwkeeper.sources.commits import newest
from dwkeeper.sources.tables import load_table
from dwkeeper.streaming import monitors as M


def _split_files(spark, tables_dir, name, parts=4):
    """Write a table as several Parquet files in shuffled row order; returns the file paths."""
    out = tempfile.mkdtemp(prefix=f"dwkeeper-test-{name}-")
    load_table(spark, tables_dir, name).orderBy(F.xxhash64(*load_table(spark, tables_dir, name).columns)) \
        .repartition(parts).write.parquet(out + "/all")
    return sorted(glob.glob(out + "/all/*.parquet"))


def _feed(files, folder, which):
    for i in which:
        shutil.copy(files[i], os.path.join(folder, f"part-{i:03d}.parquet"))


CASES = [
    ("table_counts", M.count_history_stream, M.COUNT_HISTORY_STREAM_SQL),
    ("flow_runs", M.run_outcomes_stream, M.RUN_OUTCOMES_STREAM_SQL),
    ("flow_runs", M.flow_failure_windows_stream, M.FLOW_FAILURE_WINDOWS_STREAM_SQL),
    ("lock_samples", M.lock_wait_stream, M.LOCK_WAIT_STREAM_SQL),
    ("scheduler_payloads", M.execution_payload_stream_ingest, M.EXECUTION_PAYLOAD_STREAM_INGEST_SQL),
]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_resumes_and_matches_batch(spark, odd_dir, table, job, sql):
    files = _split_files(spark, odd_dir, table)
    folder = tempfile.mkdtemp(prefix="dwkeeper-test-feed-")
    schema = load_table(spark, odd_dir, table).schema
    paths = M.StreamPaths.fresh(spark, "test-stream")
    # First run sees the later files only (rows arrive out of order), then stops.
    _feed(files, folder, range(2, len(files)))
    job(spark, odd_dir, paths=paths, stream=M.file_stream(spark, folder, schema, "*.parquet", 1)).collect()
    # The remaining files arrive; the restarted stream resumes from its checkpoint.
    _feed(files, folder, range(0, 2))
    result = job(spark, odd_dir, paths=paths, stream=M.file_stream(spark, folder, schema, "*.parquet", 2))
    assert_same_rows(result, duck(odd_dir), sql)


def test_replaying_a_batch_changes_nothing(spark, odd_dir):
    paths = M.StreamPaths.fresh(spark, "test-replay")
    batch = load_table(spark, odd_dir, "flow_runs")
    handler = M.outcome_counts_handler(paths, batch.schema)
    handler(batch, 0)
    handler(batch, 0)
    handler(batch.where(F.col("status") == 70), 1)
    partial = M.merge.read_summary(spark, paths.table("outcome_counts"), M.OUTCOME_SCHEMA)
    result = partial.groupBy("day", "bucket").agg(F.sum("runs").cast("bigint").alias("runs"))
    assert_same_rows(result, duck(odd_dir), M.RUN_OUTCOMES_STREAM_SQL)


BACKLOGS = [
    ("table_counts", M.count_history_stream, "latest_counts"),
    ("flow_runs", M.flow_failure_windows_stream, "run_state"),
    ("flow_runs", M.run_outcomes_stream, "run_state"),
    ("lock_samples", M.lock_wait_stream, "lock_rows"),
    ("scheduler_payloads", M.execution_payload_stream_ingest, "executions"),
]


@pytest.mark.parametrize("table,job,state", BACKLOGS, ids=[c[1].__name__ for c in BACKLOGS])
def test_a_backlog_of_files_rewrites_the_state_once(spark, odd_dir, table, job, state):
    folder, paths = tempfile.mkdtemp(prefix="dwkeeper-test-backlog-"), M.StreamPaths.fresh(spark, "test-backlog")
    os.mkdir(f"{folder}/{table}.parquet")
    _feed(_split_files(spark, odd_dir, table), f"{folder}/{table}.parquet", range(4))
    found = job(spark, folder, paths=paths)
    assert newest(spark, paths.table(state))[0] == 1
    assert_same_rows(found, duck(odd_dir), dict((c[1], c[2]) for c in CASES)[job])
