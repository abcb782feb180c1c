"""What changed between two full snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` for each row inserted, deleted or updated.

    Both snapshots have the same columns and no key twice. NULL equals NULL and differs from
    everything else. ``changed_columns`` names an update's differing columns in table order and
    is empty for the others. One join on the key compares all columns.
    """
    others = [c for c in new.columns if c != key]

    def packed(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col(f"`{key}`").alias("key"), F.struct(*[F.col(f"`{c}`") for c in others]).alias(side))

    both = packed(old, "old").join(packed(new, "new"), "key", "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in others]))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select(F.col("key").alias(key), change.alias("change"), F.when(
        change == "update", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")).where(
        "change <> 'update' or size(changed_columns) > 0")
