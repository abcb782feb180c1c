"""Pairs of sets that share most of their items, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwkeeper.sources.scratch import materialize


def _least_shared(size: Column, percent: int) -> Column:
    """Items of a set of ``size`` that any set similar enough to it must share, at least."""
    return F.ceil(size * percent / 100).cast("int")


def similar_sets(left: DataFrame, right: DataFrame, percent: int = 80) -> DataFrame:
    """``left, right, shared, similarity`` for each pair of sets with a similarity of at least ``percent``.

    Both tables have a row for each item: ``name, item``. Null items and repeated rows don't
    count. The similarity is the number of items in both sets divided by that in either.

    Sets that similar share an item among the rarest few of each, so only sets that meet in one of
    those are compared. Names with equal sets are compared as one.
    """
    def sets(rows: DataFrame) -> DataFrame:
        return rows.where("item is not null").groupBy("name").agg(F.array_sort(F.collect_set("item")).alias("items"))

    lefts, rights = materialize(sets(left), "sets"), materialize(sets(right), "sets")
    every = lefts.select("items").union(rights.select("items")).distinct()
    held = every.select("items", F.explode("items").alias("item"))
    counts = held.groupBy("item").agg(F.count("*").alias("n"))
    by_rarity = held.join(counts, "item").groupBy("items").agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("ordered"))
    size = F.size("items")
    rare = materialize(by_rarity.select("items", F.explode(F.slice("ordered", F.lit(1), size - _least_shared(size, percent) + 1)).alias("o"))
                       .select("items", "o.item"), "rare")

    def side(names: DataFrame, called: str) -> DataFrame:
        return rare.join(names.select("items").distinct(), "items", "left_semi").withColumnRenamed("items", called)

    met = side(lefts, "l").join(side(rights, "r"), "item").where(
        (F.size("l") >= _least_shared(F.size("r"), percent)) & (F.size("r") >= _least_shared(F.size("l"), percent))).select("l", "r").distinct()
    shared = F.size(F.array_intersect("l", "r")).cast("long")
    pairs = met.withColumn("shared", shared).withColumn("either", F.size("l") + F.size("r") - F.col("shared")).where(
        F.col("shared") * 100 >= F.col("either") * percent)
    return pairs.join(lefts.select(F.col("name").alias("left"), F.col("items").alias("l")), "l").join(
        rights.select(F.col("name").alias("right"), F.col("items").alias("r")), "r").select(
        "left", "right", "shared", (F.col("shared") / F.col("either")).alias("similarity"))
