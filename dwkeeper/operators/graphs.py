"""Graph reachability and depth over edge tables, as iterated joins.

Graphs here are small per group (sessions of one lock capture, jobs of one
flow) but there are many groups, so each step is one distributed join over
all groups at once. Iteration stops when a round adds nothing; each round's
result is written to the shared work folder and read back, which keeps the
plan short and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.sources.scratch import materialize


def transitive_closure(edges: DataFrame, group: list[str], src: str = "a", dst: str = "b") -> DataFrame:
    """All (group, a, b) with a path a -> ... -> b of one or more edges.

    Each round joins the pairs it found last with all pairs so far, so paths
    double in length and a graph of depth n takes about log n rounds.
    """
    reach = materialize(edges.select(*group, F.col(src).alias("a"), F.col(dst).alias("b")).distinct(), "edges")
    newest = reach

    def join(first: DataFrame, second: DataFrame) -> DataFrame:
        return first.withColumnRenamed("b", "via").join(
            second.withColumnRenamed("a", "via"), [*group, "via"]).select(*group, "a", "b")

    while True:
        found = join(newest, reach).unionByName(join(reach, newest)).distinct()
        newest = materialize(found.join(reach, [*group, "a", "b"], "left_anti"), "closure")
        if newest.isEmpty():
            return reach
        # Every part of the union is already written, so the plan stays a union of file scans.
        reach = reach.unionByName(newest)


def dependency_levels(nodes: DataFrame, edges: DataFrame, group: list[str]) -> DataFrame:
    """Depth of each node: 0 without upstream, else 1 + the deepest upstream.

    ``nodes`` has ``group`` + ``job``; ``edges`` has ``group`` + ``up``, ``job``
    (``job`` waits on ``up``). Levels are assigned round by round (Kahn's
    order); nodes on or downstream of a cycle are never assigned and get NULL.
    """
    e = materialize(edges.select(*group, "up", "job").distinct(), "edges")
    n = nodes.select(*group, "job").distinct()
    assigned = materialize(n.join(e.select(*group, "job"), [*group, "job"], "left_anti")
                           .withColumn("level", F.lit(0)), "levels")
    while True:
        ups = e.join(assigned.select(*group, F.col("job").alias("up"), F.col("level").alias("up_level")),
                     [*group, "up"], "left")
        ready = ups.groupBy(*group, "job").agg(
            F.count(F.lit(1)).alias("n"), F.count("up_level").alias("done"), F.max("up_level").alias("deepest")) \
            .where(F.col("n") == F.col("done")) \
            .join(assigned.select(*group, "job"), [*group, "job"], "left_anti") \
            .select(*group, "job", (F.col("deepest") + 1).alias("level"))
        ready = materialize(ready, "levels")
        if ready.isEmpty():
            break
        assigned = assigned.unionByName(ready)
    return n.join(assigned, [*group, "job"], "left")


def strong_components(edges: DataFrame, group: list[str]) -> DataFrame:
    """``group, node, component`` for each node of ``edges`` (group, a, b) that lies on a circle.

    ``component`` is the smallest node of all that reach the node and are reached from it. Every
    node learns the smallest node that reaches it and the smallest it reaches; where the two are
    one node, that is its component. Edges between nodes that differ in either can't be on a
    circle, so the rest is coloured again without them. Nothing is stored for each pair of nodes.
    """
    edges = materialize(edges.select(*group, "a", "b").where("a <> b").distinct(), "edges")
    found = None
    while True:
        starts, ends = edges.select(*group, F.col("a").alias("b")), edges.select(*group, F.col("b").alias("a"))
        inner = edges.join(starts, [*group, "b"], "left_semi").join(ends, [*group, "a"], "left_semi").select(*group, "a", "b")
        before, edges = edges, materialize(inner, "edges")
        if edges.isEmpty():
            return found if found is not None else before.select(*group, F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
        nodes = _coloured(edges, group)
        done = nodes.where("reached_by = reaches").select(*group, "node", F.col("reaches").alias("component"))
        # A node between two circles is alone in its component.
        done = done.join(done.where("node <> component").select(*group, "component"), [*group, "component"], "left_semi").select(
            *group, "node", "component")
        found = done if found is None else found.unionByName(done)
        open_nodes = nodes.where("reached_by <> reaches")
        left, right = (open_nodes.select(*group, F.col("node").alias(end), "reached_by", "reaches") for end in "ab")
        edges = materialize(edges.join(left, [*group, "a"]).join(right, [*group, "b", "reached_by", "reaches"]).select(
            *group, "a", "b"), "edges")


#: Steps along edges between two writes of the colours.
_STEPS = 3


def _coloured(edges: DataFrame, group: list[str]) -> DataFrame:
    """The smallest node that reaches each node and the smallest that it reaches, itself included."""
    both = materialize(edges.select(*group, F.col("a").alias("from"), F.col("b").alias("to"), F.lit(True).alias("forth")).union(
        edges.select(*group, F.col("b").alias("from"), F.col("a").alias("to"), F.lit(False).alias("forth"))), "edges")
    nodes = both.select(*group, F.col("from").alias("node")).distinct().withColumns(
        {"reached_by": F.col("node"), "reaches": F.col("node")})
    while True:
        moved = nodes
        for _ in range(_STEPS):
            told = both.join(moved.withColumnRenamed("node", "from"), [*group, "from"]).select(
                *group, F.col("to").alias("node"), F.when(F.col("forth"), F.col("reached_by")).alias("reached_by"),
                F.when(~F.col("forth"), F.col("reaches")).alias("reaches"))
            moved = moved.unionByName(told).groupBy(*group, "node").agg(
                F.min("reached_by").alias("reached_by"), F.min("reaches").alias("reaches"))
        before, nodes = nodes, materialize(moved, "colours")
        if nodes.join(before, [*group, "node", "reached_by", "reaches"], "left_anti").isEmpty():
            return nodes
