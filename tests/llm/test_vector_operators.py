"""Clusters and hard negatives of vectors against versions that compare everything."""

from __future__ import annotations

import hashlib
from math import floor, inf, nan

import numpy as np

from dwkeeper.llm import hard_negatives as mining
from dwkeeper.llm.centroids import candidates, cluster_vectors, nearest
from dwkeeper.llm.hard_negatives import hard_negatives

VECTOR = "vec_id long, embedding array<float>, label int, cluster string, score double"


def made_up_vectors(n: int, width: int, seed: int) -> list[tuple]:
    """Vectors around a few centres, a third of them equal, and rows that hold no usable vector."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((4, width)) / width ** 0.5
    rows = [centres[draw.integers(4)] + draw.standard_normal(width) / 30 for _ in range(n)]
    rows = [[float(np.float32(x)) for x in (centres[0] if i % 3 == 0 else r)] for i, r in enumerate(rows)]
    rows[4], rows[5], rows[6], rows[7] = None, [None] + rows[5][1:], [nan] + rows[6][1:], [inf] + rows[7][1:]
    rows[8], rows[10], rows[11], rows[14] = [], [1e9] + rows[10][1:], [0.0] * width, rows[14][:width // 2]
    return [(i, r, None if i == 13 else int(draw.integers(3)), "old", 0.5) for i, r in enumerate(rows)]


def whole(vector: list | None, factor: int) -> list[int] | None:
    if not vector or any(x is None or not abs(x) < 16384 for x in vector):
        return None
    return [floor(factor * x) for x in vector]


def brute_clusters(rows: list[tuple], clusters: int, rounds: int, seed: int) -> tuple[dict, list]:
    kept = {r[0]: v for r in rows if (v := whole(r[1], 1024)) and len(v) == 64}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def near(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own: dict[int, list] = {}
        for v in kept.values():
            own.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else c for k, c in enumerate(centroids)]
    return {i: near(v)[::-1] for i, v in kept.items()}, centroids


def test_clusters_equal_a_version_that_compares_all_centroids(spark):
    rows = made_up_vectors(700, 64, 1)
    table = spark.createDataFrame(rows, VECTOR).repartition(5)
    for clusters, rounds, seed in ((8, 10, 3), (3, 2, 5)):
        assigned, centroids = cluster_vectors(table, clusters, rounds, seed=seed)
        expected, known = brute_clusters(rows, clusters, rounds, seed)
        assert centroids == known
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == expected


def test_clusters_of_few_repeated_and_no_rows(spark):
    rows = [(7, [1.0, 2.0], 0, "", 0.0)] * 3 + [(None, [1.0, 2.0], 0, "", 0.0), (8, [5.0, 5.0], None, "", 0.0)]
    assigned, centroids = cluster_vectors(spark.createDataFrame(rows, VECTOR), width=2, factor=1)
    assert len(centroids) == 5 and assigned.count() == 5
    assert {r["distance"] for r in assigned.collect()} == {0}
    assigned, centroids = cluster_vectors(spark.createDataFrame([], VECTOR))
    assert assigned.count() == 0 and centroids == []


def test_boxes_keep_every_nearest_centroid():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-900, 900, (12, 6))
    blocks = [draw.integers(-900, 900, 6) + draw.integers(-60, 60, (20, 6)) for _ in range(60)]
    possible = candidates(np.stack([b.min(0) for b in blocks]), np.stack([b.max(0) for b in blocks]), centroids)
    assert possible.sum() < possible.size / 2
    for block, own in zip(blocks, possible):
        at, squares = nearest(block, np.repeat(own[None], len(block), 0), centroids)
        every = ((block[:, None] - centroids) ** 2).sum(2)
        assert (at == every.argmin(1)).all() and (squares == every.min(1)).all()


def brute_negatives(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    kept = [(i, v, label) for i, x, label, *_ in rows if label is not None and (v := whole(x, 256))]
    found = set()
    for a, va, la in (r for r in kept if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in kept if i != a)
        for p, pid, _ in [s for s in scored if s[2] == la][:positives]:
            fitting = [s for s in scored if s[2] != la and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found |= {(a, pid, k, i, -p, -s) for k, (s, i, _) in enumerate(fitting, 1)}
    return found


def test_hard_negatives_equal_a_version_that_scores_all_pairs(spark, monkeypatch):
    rows = made_up_vectors(900, 16, 4)
    table = spark.createDataFrame(rows, VECTOR).repartition(3)
    expected = brute_negatives(rows, 20, 5, 10)
    assert len(expected) > 500
    assert {tuple(r) for r in hard_negatives(table, every=20).collect()} == expected
    monkeypatch.setattr(mining, "BATCH", 30)
    monkeypatch.setattr(mining, "_STEP", 64)
    again = hard_negatives(table.union(table.limit(50)), every=20).collect()
    assert {tuple(r) for r in again} == expected and len(again) == len(expected)


def test_hard_negatives_with_nothing_to_find(spark):
    alone = [(0, [1.0, 0.5], 1, "", 0.0), (1, [1.0], 2, "", 0.0), (None, [1.0, 1.0], 1, "", 0.0)]
    assert hard_negatives(spark.createDataFrame(alone, VECTOR)).count() == 0
    assert hard_negatives(spark.createDataFrame([], VECTOR)).count() == 0


def test_anchors_that_point_one_way_share_narrow_clusters():
    draw = np.random.default_rng(6)
    towards = np.eye(8)[0] * 100
    clusters = mining.anchor_clusters(towards + draw.standard_normal((50, 8)))
    assert sum(len(c.members) for c in clusters) == 50 and all(c.spread < 0.1 for c in clusters)
