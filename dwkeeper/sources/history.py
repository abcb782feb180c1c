"""A table's history from its daily full snapshots, with each version of a row stored once.

A load stores only what changed since the day before: new versions of rows, and for each version
that ended its key and first day. All records of a day form one partition and one commit, so a
day can be loaded again, and rows that stay the same take no space however many days are loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.sources.commits import BUCKET, newest, read_parts, rewrite

_EPOCH = dt.date(1970, 1, 1)


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def read_history(spark: SparkSession, target: str, schema: T.StructType, key: str, until: dt.date | None = None) -> DataFrame:
    """Every version of every row with ``valid_from``, its first day, and ``valid_to``, the first day after it.

    ``valid_to`` is null for versions that the newest loaded day has. With ``until``, the history is
    the one that the loads up to that day had made. Versions that a column was missing from have null there.
    """
    stored = T.StructType([*schema.fields, T.StructField("valid_from", T.DateType())])
    last = None if until is None else (until - _EPOCH).days
    parts = [p for p in newest(spark, target)[1] if last is None or p <= last]
    day = F.date_from_unix_date(F.col(BUCKET).cast("int"))
    records = read_parts(spark, target, stored, parts)
    ended = records.where(F.col("valid_from") < day).select(
        F.col(_quoted(key)).alias("ended_key"), F.col("valid_from").alias("ended_from"), day.alias("valid_to"))
    versions = records.where(F.col("valid_from") == day).drop(BUCKET)
    return versions.join(ended, (F.col(_quoted(key)) == F.col("ended_key")) & (F.col("valid_from") == F.col("ended_from")),
                         "left").select(*[_quoted(c) for c in schema.names], "valid_from", "valid_to")


def as_of(spark: SparkSession, target: str, schema: T.StructType, key: str, day: dt.date) -> DataFrame:
    """The snapshot of a loaded day."""
    return read_history(spark, target, schema, key, day).where("valid_to is null").drop("valid_from", "valid_to")


def _state(schema: T.StructType) -> Column:
    """What tells two states of a row apart: 128 hashed bits of its plain columns, and nested ones as they are.

    Hashes pass over nulls, so which columns are null is hashed too.
    """
    columns = {f.name: F.col(_quoted(f.name)) for f in schema.fields}
    nested = [f.name for f in schema.fields if not isinstance(f.dataType, T.AtomicType)]
    hashed = [F.array(*[c.isNull() for c in columns.values()]), *[c for name, c in columns.items() if name not in nested]]
    return F.struct(F.xxhash64(F.lit(1), *hashed), F.xxhash64(F.lit(2), *hashed), *[columns[name] for name in nested])


def _states(spark: SparkSession, target: str, schema: T.StructType, key: str, before: int) -> DataFrame | None:
    """``key, valid_from, state`` of the rows that the last load before a day had; None if there was no load.

    Versions of a key end in the order in which they began, so those that began after the last ended one are left.
    """
    parts = [p for p in newest(spark, target)[1] if p < before]
    if not parts:
        return None
    stored = T.StructType([*schema.fields, T.StructField("valid_from", T.DateType())])
    records = read_parts(spark, target, stored, parts)
    day = F.date_from_unix_date(F.col(BUCKET).cast("int"))
    ended = records.where(F.col("valid_from") < day).groupBy(F.col(_quoted(key)).alias("key")).agg(
        F.max("valid_from").alias("last_ended"))
    return records.where(F.col("valid_from") == day).select(
        F.col(_quoted(key)).alias("key"), "valid_from", _state(schema).alias("state")).join(ended, "key", "left").where(
        "last_ended is null or valid_from > last_ended").drop("last_ended")


def load_snapshot_day(snapshot: DataFrame, target: str, key: str, day: dt.date) -> None:
    """Add a day's full snapshot to the history at ``target``.

    ``key`` is neither null nor repeated in the snapshot. Null equals null and differs from all else. Days are loaded in order;
    the newest may be loaded again, with the same rows or others. Loading an earlier one fails,
    as later days were stored by their difference from it.
    """
    spark, schema, number = snapshot.sparkSession, snapshot.schema, (day - _EPOCH).days
    loaded = newest(spark, target)[1]
    if loaded and max(loaded) > number:
        raise ValueError(f"{target} holds {_EPOCH + dt.timedelta(days=max(loaded))}, later than {day}")
    stored = T.StructType([*schema.fields, T.StructField("valid_from", T.DateType())])
    end_type = T.StructType([T.StructField(f.name, f.dataType) for f in stored.fields])

    def changes(_: DataFrame, parts: list[int]) -> DataFrame:
        new = snapshot.select(F.col(_quoted(key)).alias("key"), _state(schema).alias("new_state"),
                              F.struct(*[F.col(_quoted(c)) for c in schema.names]).alias("new"))
        version = F.struct("new.*", F.lit(day)).cast(end_type)
        before = _states(spark, target, schema, key, number)
        if before is None:
            return new.select(version.alias("r")).select("r.*").withColumn(BUCKET, F.lit(number).cast("long"))
        both = before.join(new, "key", "full").where(~F.col("state").eqNullSafe(F.col("new_state")))
        end = F.struct(*[F.col("key") if c == key else F.lit(None) for c in schema.names], F.col("valid_from")).cast(end_type)
        records = F.array_compact(F.array(F.when(F.col("state").isNotNull(), end), F.when(F.col("new").isNotNull(), version)))
        return both.select(F.explode(records).alias("r")).select("r.*").withColumn(BUCKET, F.lit(number).cast("long"))

    rewrite(spark, target, stored, [number], changes)
