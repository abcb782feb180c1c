"""Conforming source rows to ODS form and checking them against copy limits.

ODS snapshot tables keep ``int`` columns as ``int`` and land every other
column as text, with two audit columns stamped with the load time. Text forms
are fixed so a reload produces the same bytes: decimals keep their scale,
dates are ``yyyy-MM-dd`` and timestamps ``yyyy-MM-dd HH:mm:ss`` in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.functions.times import utc_text_of

AUDIT_COLUMNS = ("data_create_time", "data_last_upd_time")
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def ods_text(col: Column, data_type: T.DataType) -> Column:
    """The ODS text form of a value of ``data_type``."""
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, T.TimestampType):
        return utc_text_of(col)
    if isinstance(data_type, T.TimestampNTZType):
        return F.substring(col.cast("string"), 1, 19)
    if isinstance(data_type, T.BinaryType):
        return F.base64(col)
    return col.cast("string")


def ods_conform(df: DataFrame, loaded_at: str, keep_types: tuple = (T.IntegerType,)) -> DataFrame:
    """Lower-case column names, keep ``int`` columns, turn the rest into text, add audit columns."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        value = c if isinstance(f.dataType, keep_types) else ods_text(c, f.dataType)
        cols.append(value.alias(f.name.lower()))
    stamp = F.lit(loaded_at).cast("string")
    return df.select(*cols, *[stamp.alias(a) for a in AUDIT_COLUMNS])


@dataclass(frozen=True)
class CopyRules:
    """What a row must satisfy to be copied: required columns and time-text columns."""
    required: tuple = ()
    time_text: tuple = ()
    extra: dict = field(default_factory=dict)


#: The copy target's rules for ``source_orders``.
SOURCE_ORDERS_RULES = CopyRules(required=("OrderNo", "Amount"), time_text=("PayTime",))


def valid_time_text(col: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` and a real calendar time."""
    return col.rlike(TIME_TEXT) & F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def bad_row_reason(rules: CopyRules) -> Column:
    """Why a row breaks the rules, or NULL for a good row."""
    reason = None
    checks = [(F.col(f"`{c}`").isNull(), f"{c} is NULL") for c in rules.required]
    checks += [(F.col(f"`{c}`").isNotNull() & (F.col(f"`{c}`") != "") & ~valid_time_text(F.col(f"`{c}`")),
                f"{c} is not a valid time") for c in rules.time_text]
    for cond, text in checks:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return reason if reason is not None else F.lit(None).cast("string")


def error_limit_verdict(df: DataFrame, rules: CopyRules, max_records: int | None = 0,
                        max_fraction: float | None = 0.02) -> DataFrame:
    """One row: total and bad rows, bad fraction, and whether both limits hold.

    A limit of ``None`` is not checked. One aggregation pass over the source.
    """
    agg = df.select(bad_row_reason(rules).isNotNull().alias("bad")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if("bad").alias("bad_rows"))
    frac = F.when(F.col("total_rows") > 0, F.col("bad_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    ok = F.lit(True)
    if max_records is not None:
        ok = ok & (F.col("bad_rows") <= F.lit(max_records))
    if max_fraction is not None:
        ok = ok & (frac <= F.lit(max_fraction))
    return agg.select("total_rows", "bad_rows", frac.cast("double").alias("bad_fraction"), ok.alias("passed"))


def split_rows(df: DataFrame, rules: CopyRules) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason`` column)."""
    marked = df.withColumn("_reason", bad_row_reason(rules))
    good = marked.where(F.col("_reason").isNull()).drop("_reason")
    bad = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def within_limits(total_rows: int, bad_rows: int, max_records: int | None, max_fraction: float | None) -> Row:
    """The same verdict from counts that are known already."""
    fraction = bad_rows / total_rows if total_rows else 0.0
    passed = (max_records is None or bad_rows <= max_records) and (max_fraction is None or fraction <= max_fraction)
    return Row(total_rows=total_rows, bad_rows=bad_rows, bad_fraction=fraction, passed=passed)


# ---------------------------------------------------------------------------
# DuckDB SQL of the same steps, used to test them.

ODS_CONFORM_SQL = f"""SELECT CAST(OrderId AS VARCHAR) AS orderid, OrderNo AS orderno, CAST(UserId AS VARCHAR) AS userid,
  ShopId AS shopid, CAST(Amount AS VARCHAR) AS amount, CAST(Discount AS VARCHAR) AS discount, Status AS status,
  PayTime AS paytime, strftime(CreatedDate, '%Y-%m-%d') AS createddate,
  strftime(UpdatedAt AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS updatedat, Remark AS remark,
  '{DEFAULT_RUN.loaded_at}' AS data_create_time, '{DEFAULT_RUN.loaded_at}' AS data_last_upd_time
FROM source_orders"""

ERROR_LIMIT_GATE_SQL = f"""WITH b AS (
  SELECT OrderNo IS NULL OR Amount IS NULL OR (PayTime IS NOT NULL AND PayTime <> '' AND NOT coalesce(
    regexp_full_match(PayTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(PayTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad
  FROM source_orders)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE bad) AS bad_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE bad)) / count(*) ELSE 0.0 END AS bad_fraction,
  count(*) FILTER (WHERE bad) <= {DEFAULT_RUN.max_bad_records}
    AND (CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE bad)) / count(*) ELSE 0.0 END) <= {DEFAULT_RUN.max_bad_fraction}
    AS passed
FROM b"""
