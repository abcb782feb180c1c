"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words, and each document an expected number of copies, smaller
for long documents so that a few of them don't make up a source. The whole part of it is certain.
The rest is the chance of one more copy: documents are ranked by random odds over the odds of that
chance and taken in this order until the source has its words. A document that no longer fits is
passed over for later, shorter ones. The random draw is a hash, so reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.sources.scratch import materialize

#: Ranks are gathered in steps of this share of a source before the cut is chosen.
STEPS = 1 << 16
BROADCAST_SOURCES = 10_000
#: How many copies a document gets against one of half its length.
LONGER = 0.9
#: A source is full when it lacks less than this share of its target.
NEAR = 1e-4


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sizes (source, source_size)`` with the ``target`` of each source.

    Sources in code point order, null last, weigh ``weights`` in turn and divide ``share`` of all
    words among them. No target exceeds ``most`` times its source; what is above goes to the
    others by weight. Sources fill up in the order of size over weight, which gives the level
    that all others reach in one pass over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    fill = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    levelled = ranked.withColumn("level", (
        share * F.sum("source_size").over(everything)
        - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levelled.withColumn("common", level).select("source", "source_size", F.least(
        most * F.col("source_size"), F.coalesce("common", F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _preference(size: Column) -> Column:
    """Relative number of copies of a document of ``size`` words: less by a tenth for each doubling."""
    return F.pow(F.lit(LONGER), F.floor(F.log2(F.greatest(size, F.lit(1)))))


def copy_levels(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with the ``level`` that, times its preference and up to ``most``, gives each document's expected copies.

    The expected words of a source then add up to its target. Documents of one preference count as one
    row, a few dozen for a source; the shortest reach ``most`` first.
    """
    classes = sizes.where("size > 0").groupBy("source", _preference(F.col("size")).alias("preference")).agg(F.sum("size").alias("words"))
    own = Window.partitionBy("source").orderBy(F.desc("preference"))
    full, rest = own.rowsBetween(Window.unboundedPreceding, -1), own.rowsBetween(0, Window.unboundedFollowing)
    wanted = classes.join(targets.select(F.col("source").alias("mix_source"), "target"), F.col("source").eqNullSafe(F.col("mix_source")))
    levels = wanted.withColumn("level", (F.col("target") - most * F.coalesce(F.sum("words").over(full), F.lit(0)))
                               / F.sum(F.col("words") * F.col("preference")).over(rest))
    known = levels.groupBy(F.col("source").alias("mix_source")).agg(
        F.coalesce(F.max(F.when(F.col("level") * F.col("preference") <= most, F.col("level"))), F.lit(float("inf"))).alias("level"))
    return targets.join(known, F.col("source").eqNullSafe(F.col("mix_source")), "left").drop("mix_source").fillna(0.0, ["level"])


def _with_draws(rows: DataFrame) -> DataFrame:
    """Rows with ``draw, size, level, most`` and their certain copies ``whole`` and place ``step`` in the order for one more."""
    expected = F.least(F.col("most"), F.col("level") * _preference(F.col("size")))
    whole = F.floor(expected + 1e-12)
    chance = F.greatest(expected - whole, F.lit(0.0))
    odds = F.try_divide(F.col("draw") / (1 - F.col("draw")) * (1 - chance), chance)
    # Odds over inclusion odds, brought to 0..1 in the same order; null without a chance.
    step = F.when(chance > 1e-12, F.floor(odds / (1 + odds) * STEPS))
    return rows.withColumns({"whole": whole, "step": step})


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 1) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies`` added.

    Reads ``doc_id``, ``text`` and ``source``; columns of the added names are replaced. Documents
    without words have size 0; their copies don't count towards any target. A source of such
    documents alone has target 0. Rows that share a ``doc_id`` share their draw; without one, equal
    texts do. A source takes at most its target, and lacks less than any document that it passed over.
    """
    added = ("size", "source_size", "target", "copies")
    kept = documents.drop(*added).select(F.struct("*").alias("mix_row"), "source", word_count(F.col("text")).alias("size"), (
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), 11) + 0.5)
        / float(1 << 53)).alias("draw"))
    sizes = materialize(kept.drop("mix_row"), "sizes")
    targets = materialize(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    plan = materialize(copy_levels(sizes, targets, most).withColumn("most", F.lit(float(most))), "levels")
    small = plan.count() <= BROADCAST_SOURCES

    def joined(rows: DataFrame, more: DataFrame) -> DataFrame:
        more = more.withColumnRenamed("source", "mix_source")
        return rows.join(F.broadcast(more) if small else more, rows["source"].eqNullSafe(more["mix_source"]), "left").drop("mix_source")

    placed = materialize(_with_draws(joined(sizes, plan)).select("source", "size", "whole", "step"), "placed")
    takes = _choose(placed, plan, joined)
    chosen = plan.join(takes.withColumnRenamed("source", "mix_taker"), F.col("source").eqNullSafe(F.col("mix_taker")), "left")
    found = _with_draws(joined(kept, chosen.drop("mix_taker")))
    one_more = F.exists("takes", lambda t: (F.col("step") > t["after"]) & (F.col("step") <= t["to"]) & (F.col("size") <= t["room"]))
    return found.withColumn("copies", (F.col("whole") + F.coalesce(one_more, F.lit(False)).cast("int")).cast("long")).select(
        "mix_row.*", *added)


def _choose(placed: DataFrame, plan: DataFrame, joined) -> DataFrame:
    """``source, takes``: documents of a step above ``after`` up to ``to`` with at most ``room`` words get one more copy.

    Each round goes on in the order of steps from where the last one ended, among the documents that
    still fit, up to the first that doesn't. A source has at most ``STEPS`` rows in a round.
    """
    certain = placed.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    state = joined(certain, plan.select("source", "target")).select(
        "source", "target", (F.col("target") - F.col("certain")).alias("room"), F.lit(-1).cast("long").alias("after"),
        F.array().cast("array<struct<after: bigint, to: bigint, room: double>>").alias("takes"))
    state, in_order = materialize(state, "rooms"), Window.partitionBy("source").orderBy("step")
    while True:
        fitting = joined(placed.where("step is not null and size > 0"), state.where(F.col("room") > NEAR * F.col("target"))).where(
            "step > after and size <= room")
        taken = fitting.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("room").alias("room")).withColumn(
            "taken", F.sum("words").over(in_order))
        fits = F.col("taken") <= F.col("room")
        ends = materialize(taken.groupBy("source").agg(F.max(F.when(fits, F.col("step"))).alias("to"), F.min("step").alias("first"),
                                                       F.coalesce(F.max(F.when(fits, F.col("taken"))), F.lit(0)).alias("words")), "ends")
        if ends.isEmpty():
            return state.select("source", "takes")
        take = F.when(F.col("to").isNotNull(), F.array(F.struct("after", "to", "room")))
        # A step whose documents fit one by one but not together is passed over.
        state = materialize(joined(state, ends).select(
            "source", "target", (F.col("room") - F.coalesce("words", F.lit(0))).alias("room"), F.coalesce("to", "first", "after").alias("after"),
            F.concat("takes", F.coalesce(take, F.array().cast("array<struct<after: bigint, to: bigint, room: double>>"))).alias("takes")), "rooms")


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, without the columns that :func:`mix` adds."""
    return mixed.where("copies > 0").withColumn(
        "mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("mix_copy", "size", "source_size", "target", "copies")
