"""Copies of tables: in ranges, within error limits, and kept equal to their source."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dwkeeper.operators import ingest
from dwkeeper.plans import loads
from dwkeeper.session import new_work_dir
from dwkeeper.sources import commits, replicas
from dwkeeper.sources.key_ranges import range_predicates, read_in_ranges
from dwkeeper.sources.warehouse import Warehouse

ROWS = "id long, note string, amount double"


def brute_differences(source: dict, replica: dict, size: int) -> set[tuple]:
    found = set()
    for start in {k // size * size for k in {*source, *replica}}:
        s, r = ({k: v for k, v in side.items() if start <= k < start + size} for side in (source, replica))
        changed = sum(k in r and r[k] != v for k, v in s.items())
        if missing_extra_changed := (len(s.keys() - r.keys()), len(r.keys() - s.keys()), changed):
            if any(missing_extra_changed):
                found.add((start, len(s), len(r), *missing_extra_changed))
    return found


def test_only_differing_ranges_are_copied_again(spark, monkeypatch):
    monkeypatch.setattr(replicas, "WIDE", 4)
    monkeypatch.setattr(replicas, "BLOCK", 3)
    draw, target = random.Random(5), new_work_dir(spark, "replica") + "/table"
    source = {k: (draw.choice([None, "", "a", "A "]), draw.choice([None, 0.5])) for k in draw.sample(range(-200, 2000), 700)}
    replica = dict(source) | {k: ("new", None) for k in (-205, 3, 5000)}
    for k in [k for k in source if 600 <= k < 640 or k % 97 == 0]:
        del replica[k]
    for k in [k for k in source if k % 89 == 0 and k in replica]:
        replica[k] = ({None: "", "": None}.get(source[k][0], "b"), source[k][1])

    def frame(rows: dict):
        return spark.createDataFrame([(k, *v) for k, v in rows.items()], ROWS)

    replicas.write_replica(frame(replica), target, "id", 10)
    before = commits.newest(spark, target)[1]
    expected = brute_differences(source, replica, 10)
    assert {tuple(r) for r in replicas.repair_replica(frame(source), target, "id", 10).collect()} == expected
    assert {tuple(r) for r in replicas.read_replica(spark, target, frame({}).schema).collect()} == {(k, *v) for k, v in source.items()}
    after = commits.newest(spark, target)[1]
    assert {p for p in {*before, *after} if before.get(p) != after.get(p)} == {start // 30 for start, *_ in expected}
    assert replicas.repair_replica(frame(source), target, "id", 10).count() == 0


@pytest.mark.parametrize("kind, keys", [
    ("long", [None, None, 5, 5, 5, 5, 5, 5, 6, 7, 100, 10**15]), ("long", [None]), ("long", [3, 3, 3]), ("long", []),
    ("date", [dt.date(2026, 1, d) for d in range(1, 20)] + [None]),
    ("timestamp", [dt.datetime(2026, 1, 1, 0, 0, 0, d) for d in range(1, 20)]),
    ("double", [float("nan"), 0.1, -5.5, None, float("inf")]),
])
def test_ranges_hold_each_row_once(spark, kind, keys):
    table = spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], f"`a key` {kind}, n string")
    assert sorted(r["n"] for r in read_in_ranges(table, "a key", 4).collect()) == sorted(map(str, range(len(keys))))


def test_ranges_are_of_similar_size_however_the_keys_lie(spark):
    table = spark.range(0, 10_000).selectExpr("CASE WHEN id < 9000 THEN id ELSE id * id END AS k")
    sizes = [table.where(p).count() for p in range_predicates(table, "k", 8)]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


def test_a_gated_copy_reads_its_source_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(1, "n", 1.0, ""), (2, None, 1.0, None), (3, "n", 1.0, "0000-00-00 00:00:00")]
    source = spark.createDataFrame(rows, "OrderId long, OrderNo string, Amount double, PayTime string")
    wh, once = Warehouse.fresh(spark, "gate"), source.mapInArrow(counted, source.schema)
    report = loads.gated_copy(wh, once, "orders", ingest.SOURCE_ORDERS_RULES, 2, None)
    assert (report["total_rows"], report["bad_rows"], report["rows_written"], read.value) == (3, 2, 1, 3)
    assert [r["OrderId"] for r in wh.table("orders").collect()] == [1] and wh.table("orders").columns == source.columns
    assert {(r["OrderId"], r["reason"]) for r in wh.table("orders_rejects").collect()} == {
        (2, "OrderNo is NULL"), (3, "PayTime is not a valid time")}
    good = source.where("OrderId = 1")
    loads.gated_copy(wh, good, "clean", ingest.SOURCE_ORDERS_RULES, 0, 0)
    assert wh.table("clean_rejects").count() == 0 and wh.table("clean").count() == 1
    assert loads.gated_copy(wh, good.limit(0), "empty", ingest.SOURCE_ORDERS_RULES, 0, 0)["total_rows"] == 0
