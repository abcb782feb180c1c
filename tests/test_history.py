"""Histories built from snapshots: every loaded day can be rebuilt, and unchanged rows take no space."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from dwkeeper.session import new_work_dir
from dwkeeper.sources import commits, history
from dwkeeper.sources.history import as_of, load_snapshot_day, read_history

SCHEMA = "`Order Id` long, note string, amount double"
FIRST = dt.date(2026, 1, 1)


def made_up_days(count: int) -> list[dict]:
    """Snapshots in which a few rows come, go, return and change from day to day."""
    draw, rows, days = random.Random(4), {}, []
    for _ in range(count):
        for key in draw.sample(range(30), 6):
            if key in rows and draw.random() < 0.4:
                del rows[key]
            else:
                rows[key] = (draw.choice([None, "", " a", "a"]), draw.choice([None, 1.5, float("nan")]))
        days.append(dict(rows))
    return days


def snapshot(spark, rows: dict):
    return spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA)


def text(rows) -> list[str]:
    return sorted(str(tuple(r)) for r in rows)


def test_every_loaded_day_can_be_rebuilt(spark):
    target, days = new_work_dir(spark, "history") + "/table", made_up_days(6)
    for n, rows in enumerate(days):
        load_snapshot_day(snapshot(spark, rows), target, "Order Id", FIRST + dt.timedelta(days=n))
    schema = snapshot(spark, {}).schema
    for n, rows in enumerate(days):
        found = as_of(spark, target, schema, "Order Id", FIRST + dt.timedelta(days=n)).collect()
        assert text(found) == text((k, *v) for k, v in rows.items())
    versions = [(r["Order Id"], r["valid_from"]) for r in read_history(spark, target, schema, "Order Id").collect()]
    assert len(versions) == len(set(versions))
    expected = sum(k not in before or str(before[k]) != str(v) for before, after in zip([{}, *days], days) for k, v in after.items())
    assert len(versions) == expected


def test_unchanged_rows_take_no_space_and_reloading_changes_nothing(spark):
    target, rows = new_work_dir(spark, "history") + "/table", {1: ("a", 1.0), 2: (None, None)}
    schema = snapshot(spark, rows).schema
    load_snapshot_day(snapshot(spark, rows), target, "Order Id", FIRST)
    for day in (FIRST + dt.timedelta(days=1), FIRST + dt.timedelta(days=1)):
        load_snapshot_day(snapshot(spark, rows), target, "Order Id", day)
    assert commits.read_parts(spark, target, schema).count() == 2
    load_snapshot_day(snapshot(spark, {1: ("b", 1.0)}), target, "Order Id", day)
    assert text(as_of(spark, target, schema, "Order Id", day).collect()) == text([(1, "b", 1.0)])
    load_snapshot_day(snapshot(spark, rows), target, "Order Id", day)
    assert commits.read_parts(spark, target, schema).count() == 2
    with pytest.raises(ValueError, match="later than"):
        load_snapshot_day(snapshot(spark, rows), target, "Order Id", FIRST)


def test_a_load_moves_whole_rows_of_the_new_snapshot_only(spark, monkeypatch, capsys):
    """Stored versions take part in the comparison by key and hashed state, however wide their rows are."""
    target, rows = new_work_dir(spark, "history") + "/table", {1: ("a", 1.0), 2: (None, None)}
    load_snapshot_day(snapshot(spark, rows), target, "Order Id", FIRST)
    monkeypatch.setattr(history, "rewrite", lambda _spark, _target, _schema, parts, build: build(None, parts).explain("formatted"))
    load_snapshot_day(snapshot(spark, rows), target, "Order Id", FIRST + dt.timedelta(days=1))
    moved = re.findall(r"\) (?:Broadcast)?Exchange *\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum(bool(re.search(r"\b(note|old|new)#", columns)) for columns in moved) == 1


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    target, schema = new_work_dir(spark, "history") + "/table", "id long, a string, b string, c array<string>"
    states = [(1, None, "x", [None, "y"]), (1, "x", None, [None, "y"]), (1, "x", "", [None, "y"]), (1, "x", "", ["y", None])]
    for n, row in enumerate(states):
        load_snapshot_day(spark.createDataFrame([row], schema), target, "id", FIRST + dt.timedelta(days=n))
    found = read_history(spark, target, spark.createDataFrame([], schema).schema, "id").orderBy("valid_from").collect()
    assert [tuple(r)[:4] for r in found] == states
