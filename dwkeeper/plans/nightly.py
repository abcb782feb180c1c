"""The nightly routine of the warehouse: load every source table, count it, and compare with the night before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.functions.numbers import ratio_e4, ratio_text, ratio_value
from dwkeeper.plans.loads import load_snapshot
from dwkeeper.sources.warehouse import Warehouse

HISTORY, MESSAGES = "nightly_loads", "nightly_messages"

#: For each database, its tables and how to read each.
Databases = dict[str, dict[str, Callable[[], DataFrame]]]


def run_night(wh: Warehouse, databases: Databases, day: dt.date, deny: tuple = (), parallel: int = 4) -> str:
    """Load the day's full copy of every table that isn't on the deny list; returns the digest message.

    Each table has a snapshot table of its own, named after its database too. A table that can't be
    loaded is recorded as such and the others go on. The outcomes are added to one history, where they
    replace those of an earlier run for that day.
    """
    partition, loaded_at = f"{day:%Y%m%d}", f"{day + dt.timedelta(days=1)} 01:00:00"

    def load(db: str, table: str) -> tuple:
        try:
            report = load_snapshot(wh, databases[db][table](), f"{db}.{table}", partition, loaded_at)
            return partition, db, table, True, report["rows_written"], None
        except Exception as error:
            return partition, db, table, False, None, f"{type(error).__name__}: {error}"

    wanted = [(db, table) for db, tables in sorted(databases.items()) for table in sorted(tables) if table not in deny]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        outcomes = list(pool.map(lambda names: load(*names), wanted))
    wh.append_batch(HISTORY, wh.spark.createDataFrame(
        outcomes, "partition_day string, db_name string, table_name string, loaded boolean, row_cnt bigint, error string"), partition)
    message = digest(wh, day)
    wh.append_batch(MESSAGES, wh.spark.createDataFrame([(message,)], "message string"), partition)
    return message


def nightly_history(wh: Warehouse) -> DataFrame:
    """Every load of every night with the count of the night before and their ratio, 0 where there is none."""
    nights = wh.table(HISTORY).select("partition_day", "db_name", "table_name", "loaded", "row_cnt")
    following = F.date_format(F.date_add(F.to_date("partition_day", "yyyyMMdd"), 1), "yyyyMMdd")
    before = nights.select(following.alias("partition_day"), "db_name", "table_name", F.col("row_cnt").alias("previous_cnt"))
    ratio = F.coalesce(ratio_e4(F.col("row_cnt"), F.col("previous_cnt")), F.lit(0))
    return nights.join(before, ["partition_day", "db_name", "table_name"], "left").select(
        "partition_day", "db_name", "table_name", "loaded", "row_cnt", "previous_cnt", ratio_value(ratio).alias("ratio"))


def digest(wh: Warehouse, day: dt.date) -> str:
    """The night's message: a line for each table with its count and ratio, or that it failed."""
    ratio = ratio_text(F.round(F.col("ratio") * 10_000).cast("bigint"))
    line = F.concat(F.col("db_name"), F.lit("."), F.col("table_name"), F.lit(" "), F.when(
        F.col("loaded"), F.concat(F.col("row_cnt").cast("string"), F.lit(" "), ratio)).otherwise(F.lit("not loaded")))
    tonight = nightly_history(wh).where(F.col("partition_day") == f"{day:%Y%m%d}")
    return "\n".join([f"nightly load {day}", *(r[0] for r in tonight.orderBy("db_name", "table_name").select(line).collect())])
