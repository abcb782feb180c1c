"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.sources.scratch import materialize


def _hang_on_smallest(edges: DataFrame, keep) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` that satisfy ``keep`` to the smallest node around ``u``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(smallest, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (u, v)``: the smallest node it can reach.

    Alternates large-star and small-star steps, so a component of n nodes takes about log n
    rounds however long its paths are. A node with very many neighbours is only ever the
    many-row side of a join, which adaptive execution can split. Each round is written to the
    shared work folder. Nodes may be of any type that sorts; edges with a null end are ignored.
    """
    edges = materialize(edges.where("u <> v").select("u", "v").distinct(), "links")
    before = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both, F.col("v") > F.col("u")).where("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _hang_on_smallest(down, F.col("v") != F.col("m")).union(
            down.groupBy("u").agg(F.min("v").alias("v")))
        edges = materialize(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
