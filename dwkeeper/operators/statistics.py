"""Stored table statistics from captured metastore parameters.

``table_params`` is a long key/value table captured daily. Statistics are
read from it instead of scanning the tables: the stored row count and raw
size of each table's latest capture, and exact-time growth lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.functions.times import instant_literal
from dwkeeper.operators.counts import stored_number


def _zero_default(value):
    return F.coalesce(stored_number(value), F.lit(0).cast("bigint"))


def table_statistics(table_params: DataFrame) -> DataFrame:
    """Row count and raw size of each table's latest capture (0 when missing, blank or -1).

    One aggregation per ``tbl_id``: the latest capture time overall and the
    latest (time, value) of each key; a key counts only when its time is the
    latest capture's. The aggregation combines partially on the map side.
    """
    key = F.col("param_key")
    stamped = lambda k: F.max(F.when(key == k, F.struct("recorded_at", "param_value")))
    agg = table_params.groupBy("tbl_id").agg(
        F.max(F.struct("recorded_at", "db_name", "tbl_name")).alias("cap"),
        stamped("numRows").alias("n"), stamped("rawDataSize").alias("r"))
    at = F.col("cap.recorded_at")
    value_at = lambda s: F.when(F.col(f"{s}.recorded_at") == at, F.col(f"{s}.param_value"))
    return agg.select("tbl_id", F.col("cap.db_name").alias("db_name"), F.col("cap.tbl_name").alias("tbl_name"),
                      at.alias("recorded_at"), _zero_default(value_at("n")).alias("num_rows"),
                      _zero_default(value_at("r")).alias("raw_data_size"))


def table_growth_trend(table_params: DataFrame, size_limit: int) -> DataFrame:
    """Bytes and rows each table gains per day, and the days left until it has ``size_limit`` bytes.

    The trend is the least-squares line through all captured values; values that aren't plain
    whole numbers are left out. Repeated rows of one capture count once.
    """
    number = F.when(F.col("param_value").rlike(r"^[0-9]+\z"), F.col("param_value").try_cast("bigint"))
    captures = table_params.groupBy("tbl_id", "recorded_at").agg(
        F.max(F.struct("db_name", "tbl_name")).alias("name"),
        F.max(F.when(F.col("param_key") == "totalSize", number)).alias("size"),
        F.max(F.when(F.col("param_key") == "numRows", number)).alias("rows"))
    days = F.unix_micros("recorded_at") / 86_400_000_000
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("recorded_at", c)))[c]
    trend = captures.groupBy("tbl_id").agg(
        F.max(F.struct("recorded_at", "name"))["name"].alias("name"), newest("size").alias("size_bytes"),
        F.round(F.regr_slope("size", days), 3).alias("bytes_per_day"), newest("rows").alias("num_rows"),
        F.round(F.regr_slope("rows", days), 3).alias("rows_per_day"))
    left = F.when(F.col("size_bytes") >= size_limit, 0.0).when(
        F.col("bytes_per_day") > 0, F.try_divide(F.lit(size_limit) - F.col("size_bytes"), "bytes_per_day"))
    return trend.select("tbl_id", "name.db_name", "name.tbl_name", "size_bytes", "bytes_per_day", "num_rows",
                        "rows_per_day", left.cast("double").alias("days_to_limit"))


def growth_lookup(requests: DataFrame, table_params: DataFrame, at) -> DataFrame:
    """Recorded row and byte totals of each requested (db_name, table_name) at exactly ``at``.

    The capture-time filter is pushed to the scan; a request with no capture
    at that time gets zeros.
    """
    moment = table_params.where((F.col("recorded_at") == instant_literal(at))
                                & F.col("param_key").isin("numRows", "totalSize"))
    value = stored_number(F.col("param_value"))
    pivot = moment.groupBy(F.col("db_name"), F.col("tbl_name").alias("table_name")).agg(
        F.max(F.when(F.col("param_key") == "numRows", value)).alias("n"),
        F.max(F.when(F.col("param_key") == "totalSize", value)).alias("s"))
    return requests.select("db_name", "table_name").distinct().join(pivot, ["db_name", "table_name"], "left") \
        .select("db_name", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("total_records"),
                F.coalesce("s", F.lit(0)).cast("bigint").alias("total_size"))


def growth_from_history(requests: DataFrame, growth: DataFrame, at) -> DataFrame:
    """Row and byte totals of each requested ``table_id`` recorded exactly at ``at``.

    ``growth``: table_id, create_time, total_records, total_size (text as
    stored). Several rows at that time take the larger value; no row, NULL,
    blank or ``-1`` gives 0.
    """
    moment = growth.where(F.col("create_time") == instant_literal(at)).groupBy("table_id").agg(
        F.max(stored_number(F.col("total_records"))).alias("n"), F.max(stored_number(F.col("total_size"))).alias("s"))
    return requests.select("table_id").distinct().join(moment, "table_id", "left").select(
        "table_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("s", F.lit(0)).cast("bigint").alias("total_size"))


def hive_tables(catalog: DataFrame) -> DataFrame:
    """Distinct (db_name, table_name) of the warehouse catalog."""
    return catalog.where(F.col("source_system") == "hive").select("db_name", "table_name").distinct()


_NUMBER = "CASE WHEN TRY_CAST(trim({v}) AS BIGINT) = -1 THEN NULL ELSE TRY_CAST(trim({v}) AS BIGINT) END"

_WHOLE = ("coalesce(CASE WHEN TRY_CAST(trim({v}) AS BIGINT) = -1 THEN NULL "
          "ELSE TRY_CAST(trim({v}) AS BIGINT) END, 0)")

TABLE_STATISTICS_SQL = f"""WITH cap AS (
  SELECT tbl_id, max(recorded_at) AS recorded_at FROM table_params GROUP BY tbl_id),
latest AS (SELECT p.* FROM table_params p JOIN cap c USING (tbl_id, recorded_at))
SELECT tbl_id, any_value(db_name) AS db_name, any_value(tbl_name) AS tbl_name, recorded_at,
  {_WHOLE.format(v="max(CASE WHEN param_key = 'numRows' THEN param_value END)")} AS num_rows,
  {_WHOLE.format(v="max(CASE WHEN param_key = 'rawDataSize' THEN param_value END)")} AS raw_data_size
FROM latest GROUP BY tbl_id, recorded_at"""

GROWTH_LOOKUP_SQL = f"""WITH req AS (SELECT DISTINCT db_name, table_name FROM catalog_columns WHERE source_system = 'hive'),
p AS (SELECT db_name, tbl_name AS table_name,
        max(CASE WHEN param_key = 'numRows' THEN {_NUMBER.format(v='param_value')} END) AS n,
        max(CASE WHEN param_key = 'totalSize' THEN {_NUMBER.format(v='param_value')} END) AS s
      FROM table_params WHERE recorded_at = TIMESTAMPTZ '{DEFAULT_RUN.growth_at}+00' GROUP BY ALL)
SELECT r.db_name, r.table_name, coalesce(p.n, 0) AS total_records, coalesce(p.s, 0) AS total_size
FROM req r LEFT JOIN p USING (db_name, table_name)"""
