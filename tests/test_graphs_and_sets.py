"""Rings of blocking sessions and similar column lists against versions that look at all pairs."""

from __future__ import annotations

import random
from dwkeeper.operators.graphs import strong_components
from dwkeeper.operators.locks import deadlock_groups
from dwkeeper.operators.similar_sets import similar_sets

SAMPLES = "snapshot_id long, pid long, relation long, granted boolean"


def reachable(edges: set[tuple]) -> set[tuple]:
    reach = set(edges)
    while more := {(a, d) for a, b in reach for c, d in edges if b == c} - reach:
        reach |= more
    return reach


def test_strong_components_equal_mutual_reachability(spark):
    draw = random.Random(1)
    graphs = {g: {(draw.randrange(14), draw.randrange(14)) for _ in range(draw.randrange(4, 26))} for g in range(12)}
    graphs[50] = {(i, (i + 1) % 12) for i in range(12)} | {(20, 3), (5, 21)}
    graphs[51] = {(1, 2), (2, 3)}
    expected = set()
    for g, edges in graphs.items():
        reach = reachable({(a, b) for a, b in edges if a != b})
        expected |= {(g, a, min(b for b in range(30) if (a, b) in reach and (b, a) in reach)) for a in range(30) if (a, a) in reach}
    rows = [(g, a, b) for g, edges in graphs.items() for a, b in edges]
    found = strong_components(spark.createDataFrame(rows * 2, "g long, a long, b long"), ["g"]).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_deadlock_groups_equal_a_search_over_all_pairs(spark):
    draw = random.Random(2)
    rows = {(s, draw.randrange(9), draw.choice([None, *range(7)]), draw.random() < 0.5) for s in range(15) for _ in range(draw.randrange(3, 30))}
    expected = set()
    for s in range(15):
        own = [r for r in rows if r[0] == s and r[2] is not None]
        waits = {(a, b, rel) for _, a, rel, held in own if not held for _, b, r, h in own if h and r == rel and a != b}
        reach = reachable({(a, b) for a, b, _ in waits})
        groups = {frozenset(b for b in range(9) if (a, b) in reach and (b, a) in reach) for a in range(9) if (a, a) in reach}
        expected |= {(s, min(g), tuple(sorted(g)), tuple(sorted({r for a, b, r in waits if {a, b} <= g}))) for g in groups}
    found = deadlock_groups(spark.createDataFrame([*rows, *rows], SAMPLES)).collect()
    assert expected and {(s, g, tuple(p), tuple(r)) for s, g, p, r in found} == expected and len(found) == len(expected)
    assert deadlock_groups(spark.createDataFrame([], SAMPLES)).count() == 0


def brute_pairs(left: dict, right: dict, percent: int) -> set[tuple]:
    return {(a, b, len(x & y)) for a, x in left.items() for b, y in right.items() if x and 100 * len(x & y) >= percent * len(x | y)}


def test_similar_sets_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    def sets(prefix: str) -> dict:
        base = [draw.sample("abcdefghijklmnopqrst", draw.randint(1, 12)) for _ in range(6)]
        return {f"{prefix}{i}": set(draw.choice(base)) ^ set(draw.sample("abcdefghijklmnopqrst", draw.randint(0, 2))) for i in range(40)}

    def items(named: dict):
        return spark.createDataFrame([(n, i) for n, s in named.items() for i in [*s, None]] * 2, "name string, item string")

    left, right = sets("l"), {**sets("r"), "exact": set("abcd")}
    left["exact"] = set("abcde")
    for percent in (80, 50, 100):
        found = similar_sets(items(left), items(right), percent).collect()
        assert {tuple(r)[:3] for r in found} == brute_pairs(left, right, percent) and len(found) == len({tuple(r)[:2] for r in found})
        assert all(abs(r["similarity"] - r["shared"] / len(left[r["left"]] | right[r["right"]])) < 1e-12 for r in found)
