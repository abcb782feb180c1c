"""Tables that several writers change at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from dwkeeper.plans import loads
from dwkeeper.session import new_work_dir
from dwkeeper.sources import commits, merge, storage



def batch(spark, *rows):
    return spark.createDataFrame(rows, "id long, v long")


def stored(spark, target):
    return sorted(map(tuple, merge.read_merged(spark, target).collect()))


@pytest.mark.parametrize("other, expected", [
    ([(2, 7), (3, 1)], [(1, 5), (2, 7), (3, 1)]),
    ([(10, 1)], [(1, 5), (2, 5), (10, 1)]),
    ([(1, 9), (11, 2)], [(1, 9), (2, 5), (11, 2)]),
])
def test_a_commit_between_reading_and_committing_is_kept(spark, monkeypatch, other, expected):
    """The second writer changes the same partition, another one, or both."""
    target, block = new_work_dir(spark, "merge") + "/table", merge.id_block("id", 10)
    merge.merge_latest(batch(spark, (1, 1)), target, ["id"], ["v"], block)
    publish, waiting = storage.publish, [other]

    def late(*args):
        if waiting:
            merge.merge_latest(batch(spark, *waiting.pop()), target, ["id"], ["v"], block)
        return publish(*args)

    monkeypatch.setattr(storage, "publish", late)
    merge.merge_latest(batch(spark, (1, 5), (2, 5)), target, ["id"], ["v"], block)
    assert stored(spark, target) == expected


def test_partitions_that_nobody_else_changed_are_written_once(spark, monkeypatch):
    target, block = new_work_dir(spark, "merge") + "/table", merge.id_block("id", 10)
    publish, waiting, built = storage.publish, [(1, 3)], []

    def late(*args):
        if waiting:
            merge.merge_latest(batch(spark, waiting.pop()), target, ["id"], ["v"], block)
        return publish(*args)

    def build(rows, parts):
        built.append(parts)
        return batch(spark, *[(p * 10, 1) for p in parts]).withColumn(commits.BUCKET, block)

    monkeypatch.setattr(storage, "publish", late)
    commits.rewrite(spark, target, batch(spark, (0, 0)).schema, [0, 1, 2], build)
    assert built == [[0, 1, 2], [0]]


def test_many_writers_at_once_lose_no_row(spark):
    target = new_work_dir(spark, "merge") + "/table"

    def write(writer: int) -> None:
        for k in range(3):
            merge.merge_latest(batch(spark, (100 * writer + k, writer), (k, writer)), target, ["id"], ["v"],
                               merge.id_block("id", 50))

    with ThreadPoolExecutor(5) as writers:
        list(writers.map(write, range(1, 6)))
    assert stored(spark, target) == [*((k, 5) for k in range(3)), *((100 * w + k, w) for w in range(1, 6) for k in range(3))]


@pytest.mark.parametrize("claim", [storage._link, storage._rename])
def test_a_name_can_be_claimed_once(spark, monkeypatch, claim):
    monkeypatch.setattr(storage, "_link", claim)
    path = new_work_dir(spark, "names") + "/000001"
    assert storage.publish(spark, path, "first é")
    assert not storage.publish(spark, path, "second")
    assert storage.read_text(spark, path) == "first é"
    assert [n for n in storage.names_in(spark, path.rsplit("/", 1)[0])] == ["000001"]


def test_replacing_partitions_leaves_the_others(spark):
    target, block = new_work_dir(spark, "parts") + "/table", merge.id_block("id", 10)
    merge.replace_partitions(batch(spark, (1, 1), (2, 1), (11, 1)), target, block)
    assert merge.replace_partitions(batch(spark, (3, 2), (25, 2)), target, block) == [0, 2]
    assert stored(spark, target) == [(3, 2), (11, 1), (25, 2)]


def test_two_feeds_merged_at_once_equal_their_newest_records(spark, odd_dir):
    found = loads.run_feeds_merge(spark, odd_dir)
    assert_same_rows(found, duck(odd_dir), loads.RUN_FEEDS_MERGE_SQL)
    assert found.where(F.col("exec_id").isNull()).count() == 0
