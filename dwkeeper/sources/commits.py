"""Tables of partitions that several writers may change at the same time.

A table is a folder of immutable row folders and numbered commits. A commit is one file that lists
the row folder of each partition; the newest one is the table, so readers see whole commits only. A
writer prepares its rows from the commit it has read and then claims the next number. If another
writer has claimed it meanwhile, the partitions that this one changed are prepared again from the new
state, the others are kept as they are, and the next number is tried: no writer hides another's rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.sources import storage

#: The column that holds a row's partition.
BUCKET = "_part"


def _commits(target: str) -> str:
    return f"{target}/_commits"


def newest(spark: SparkSession, target: str) -> tuple[int, dict[int, str]]:
    """Number of the newest commit and each partition's row folder, ``""`` if it has no rows.

    A table that doesn't exist yet has number 0 and no partitions.
    """
    numbers = [int(n) for n in storage.names_in(spark, _commits(target)) if n.isdigit()]
    if not numbers:
        return 0, {}
    listed = json.loads(storage.read_text(spark, f"{_commits(target)}/{max(numbers):012d}"))
    return max(numbers), {int(part): folder for part, folder in listed.items()}


def read_folders(spark: SparkSession, target: str, schema: T.StructType, folders: Iterable[str]) -> DataFrame:
    """Rows of some row folders with the partition column; columns that a folder lacks are null."""
    full = T.StructType([*schema.fields, T.StructField(BUCKET, T.LongType())])
    paths = [f"{target}/{f}" for f in folders if f]
    return spark.read.schema(full).parquet(*paths) if paths else spark.createDataFrame([], full)


def read_parts(spark: SparkSession, target: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
    """Rows of the table, or of some of its partitions, with the partition column."""
    wanted = None if parts is None else set(parts)
    return read_folders(spark, target, schema,
                        [f for part, f in newest(spark, target)[1].items() if wanted is None or part in wanted])


def _write(rows: DataFrame, target: str) -> dict[int, str]:
    """Write rows that hold the partition column to a folder of their own; the folder of each partition."""
    folder = f"rows-{uuid.uuid4().hex}"
    # Rebalance keeps each partition's rows together for few output files,
    # while adaptive execution splits a partition that is too large.
    rows.withColumn("_folder", F.col(BUCKET)).hint("rebalance", BUCKET).write.partitionBy("_folder").parquet(f"{target}/{folder}")
    return {int(n.removeprefix("_folder=")): f"{folder}/{n}"
            for n in storage.names_in(rows.sparkSession, f"{target}/{folder}") if n.startswith("_folder=")}


def rewrite(spark: SparkSession, target: str, schema: T.StructType, parts: list[int],
            build: Callable[[DataFrame, list[int]], DataFrame]) -> None:
    """Replace the rows of ``parts`` in one commit.

    ``build(rows, some)`` gets the current rows of some of the partitions and gives all their new
    rows, with the partition column. It is called again for partitions that another writer has
    changed before the commit, so it must not depend on what it was given before.
    """
    number, folders = newest(spark, target)
    stale, written = sorted(set(parts)), {}
    while True:
        if stale:
            current = read_folders(spark, target, schema, [folders[p] for p in stale if p in folders])
            written |= dict.fromkeys(stale, "") | _write(build(current, stale), target)
        kept = {p: f for p, f in folders.items() if p not in set(parts)}
        if storage.publish(spark, f"{_commits(target)}/{number + 1:012d}", json.dumps(kept | written)):
            return
        before, (number, folders) = folders, newest(spark, target)
        stale = [p for p in sorted(set(parts)) if folders.get(p) != before.get(p)]
        written = {p: f for p, f in written.items() if p not in set(stale)}
