"""Daily row-count monitor: latest counts, day-over-day ratios, digests and gaps.

The count history (``table_counts``) is append-only: a rerun on the same day
adds a row with a later ``create_time``, which supersedes the earlier one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.functions.numbers import RATIO_SQL, ratio_e4, ratio_text, ratio_value
from dwkeeper.functions.times import as_date, utc_date_of
from dwkeeper.operators.runs import latest_by

COUNT_KEY = ["table_name", "statistics_date"]


def latest_count(table_counts: DataFrame) -> DataFrame:
    """The most recently recorded count per table and day."""
    picked = latest_by(table_counts.select("table_name", "statistics_date", "create_time",
                                           "table_cnt", "table_desc"),
                       COUNT_KEY, ["create_time"])
    return picked.select("table_name", "statistics_date", "table_desc", "table_cnt", "create_time")


def _with_previous(latest: DataFrame) -> DataFrame:
    """Attach the count of the calendar day before (NULL when that day has no count)."""
    w = Window.partitionBy("table_name").orderBy("statistics_date")
    prev_day = F.lag("statistics_date").over(w)
    prev_cnt = F.lag("table_cnt").over(w)
    return latest.withColumn(
        "previous_cnt",
        F.when(prev_day == F.date_sub("statistics_date", 1), prev_cnt).cast("bigint"))


def count_ratio(table_counts: DataFrame) -> DataFrame:
    """Day-over-day ratio of every table on every counted day.

    The history is clustered by table once; the latest-count aggregate and the
    previous-day window then reuse that partitioning, so the plan has a single
    shuffle. A table holds one row per day, so no table can be a hot key.
    """
    latest = latest_count(table_counts.repartition("table_name"))
    ratios = _with_previous(latest)
    e4 = ratio_e4(F.col("table_cnt"), F.col("previous_cnt"))
    return ratios.select("table_name", "statistics_date", "table_cnt", "previous_cnt",
                         ratio_value(e4).alias("ratio"), "table_desc")


def day_counts(table_counts: DataFrame, day) -> DataFrame:
    """Monitor rows of one day: its latest count against the previous day's latest count."""
    day = as_date(day)
    window = table_counts.where(F.col("statistics_date").isin(day - dt.timedelta(days=1), day))
    ratios = count_ratio(window).where(F.col("statistics_date") == F.lit(day))
    return ratios.select("table_name", "statistics_date",
                         F.coalesce("table_desc", F.lit("")).alias("table_desc"),
                         "table_cnt", "previous_cnt", "ratio")


def count_digest(table_counts: DataFrame, title: str = "row counts") -> DataFrame:
    """One message per day: a header line, then one line per table by name."""
    ratios = count_ratio(table_counts)
    e4 = ratio_e4(F.col("table_cnt"), F.col("previous_cnt"))
    line = F.concat_ws(" ", F.coalesce("table_desc", F.lit("")), F.col("table_name"),
                       F.col("table_cnt").cast("string"), ratio_text(e4))
    grouped = ratios.select("statistics_date", F.struct("table_name", line.alias("line")).alias("l")) \
        .groupBy("statistics_date").agg(F.array_sort(F.collect_list("l")).alias("ls"))
    header = F.concat(F.lit(title + " "), F.col("statistics_date").cast("string"))
    body = F.array_join(F.transform("ls", lambda x: x["line"]), "\n")
    return grouped.select("statistics_date", F.concat_ws("\n", header, body).alias("message"),
                          F.size("ls").alias("lines"))


def count_gaps(table_counts: DataFrame) -> DataFrame:
    """Days without a count strictly between a table's first and last counted day."""
    days = table_counts.select("table_name", "statistics_date").repartition("table_name").distinct()
    w = Window.partitionBy("table_name").orderBy("statistics_date")
    nxt = days.withColumn("next_date", F.lead("statistics_date").over(w)) \
        .where(F.datediff("next_date", "statistics_date") > 1)
    return nxt.select("table_name", F.explode(F.sequence(
        F.date_add("statistics_date", 1), F.date_sub("next_date", 1))).alias("missing_date"))


def stored_number(value: F.Column) -> F.Column:
    """Parse a metastore parameter as a whole number; missing, blank or ``-1`` give NULL."""
    parsed = F.trim(value).try_cast("bigint")
    return F.when(parsed == -1, F.lit(None).cast("bigint")).otherwise(parsed)


def stats_vs_counts(table_params: DataFrame, table_counts: DataFrame) -> DataFrame:
    """Metastore row counts against the monitor's exact counts of the same UTC day.

    A day is a UTC date on which the table's parameters were captured; its
    stored count is ``numRows`` at the day's latest capture (NULL when missing,
    blank or ``-1``). Days with both a capture and a counted row are compared; missing
    statistics count as stale.
    """
    captured = table_params.select(
        "tbl_name", utc_date_of(F.col("recorded_at")).alias("day"), F.struct(
            "recorded_at", F.when(F.col("param_key") == "numRows", stored_number(F.col("param_value"))).alias("n")).alias("capture")) \
        .groupBy("tbl_name", "day").agg(F.max("capture")["n"].alias("stored_rows"))
    counted = latest_count(table_counts).select(
        F.col("table_name").alias("tbl_name"), F.col("statistics_date").alias("day"),
        F.col("table_cnt").alias("counted_rows"))
    both = captured.join(counted, ["tbl_name", "day"])
    diff = (F.col("stored_rows") - F.col("counted_rows"))
    return both.select("tbl_name", "day", "stored_rows", "counted_rows", diff.alias("diff"),
                       F.coalesce(diff != 0, F.lit(True)).alias("stale"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the same reports, used to test them.

LATEST_COUNT_CTE = """latest AS (
  SELECT table_name, statistics_date, table_desc, table_cnt, create_time FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, statistics_date ORDER BY create_time DESC, table_cnt DESC,
                                                     table_desc DESC NULLS LAST) AS rn
    FROM table_counts) WHERE rn = 1)"""

LATEST_COUNT_SQL = f"WITH {LATEST_COUNT_CTE} SELECT * FROM latest"

_RATIO = RATIO_SQL.format(n="l.table_cnt", p="p.table_cnt")

COUNT_RATIO_CTE = f"""{LATEST_COUNT_CTE},
ratios AS (
  SELECT l.table_name, l.statistics_date, l.table_cnt, p.table_cnt AS previous_cnt, {_RATIO} AS ratio,
         l.table_desc,
         CASE WHEN p.table_cnt IS NULL OR p.table_cnt = 0 THEN 0
              ELSE (CAST(l.table_cnt AS HUGEINT) * 20000 + p.table_cnt) // (2 * CAST(p.table_cnt AS HUGEINT)) END AS e4
  FROM latest l LEFT JOIN latest p
    ON p.table_name = l.table_name AND p.statistics_date = l.statistics_date - INTERVAL 1 DAY)"""

COUNT_RATIO_SQL = f"""WITH {COUNT_RATIO_CTE}
SELECT table_name, statistics_date, table_cnt, previous_cnt, ratio FROM ratios"""

ROW_COUNT_MONITOR_SQL = f"""WITH {COUNT_RATIO_CTE}
SELECT table_name, statistics_date, coalesce(table_desc, '') AS table_desc, table_cnt, previous_cnt, ratio
FROM ratios WHERE statistics_date = DATE '{DEFAULT_RUN.day}'"""

COUNT_DIGEST_SQL = f"""WITH {COUNT_RATIO_CTE},
lines AS (SELECT statistics_date, table_name,
            coalesce(table_desc, '') || ' ' || table_name || ' ' || CAST(table_cnt AS VARCHAR) || ' ' ||
            CAST(e4 // 10000 AS VARCHAR) || '.' || lpad(CAST(e4 % 10000 AS VARCHAR), 4, '0') AS line
          FROM ratios)
SELECT statistics_date,
  'row counts ' || strftime(statistics_date, '%Y-%m-%d') || chr(10) || string_agg(line, chr(10) ORDER BY table_name) AS message,
  CAST(count(*) AS INTEGER) AS lines
FROM lines GROUP BY statistics_date"""

COUNT_GAPS_SQL = """WITH d AS (SELECT DISTINCT table_name, statistics_date FROM table_counts),
n AS (SELECT table_name, statistics_date,
             lead(statistics_date) OVER (PARTITION BY table_name ORDER BY statistics_date) AS next_date FROM d)
SELECT table_name, CAST(statistics_date + INTERVAL (i) DAY AS DATE) AS missing_date
FROM n, range(1, CAST(next_date - statistics_date AS BIGINT)) AS r(i)
WHERE next_date - statistics_date > 1"""

STATS_VS_COUNTS_SQL = f"""WITH {LATEST_COUNT_CTE},
stored AS (
  SELECT tbl_name, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day,
         max(CASE WHEN param_key = 'numRows' AND TRY_CAST(trim(param_value) AS BIGINT) <> -1
                  THEN TRY_CAST(trim(param_value) AS BIGINT) END) AS stored_rows
  FROM (SELECT *, max(recorded_at) OVER (PARTITION BY tbl_name, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS newest FROM table_params)
  WHERE recorded_at = newest GROUP BY 1, 2)
SELECT s.tbl_name, s.day, s.stored_rows, l.table_cnt AS counted_rows, s.stored_rows - l.table_cnt AS diff,
       coalesce(s.stored_rows - l.table_cnt <> 0, true) AS stale
FROM stored s JOIN latest l ON l.table_name = s.tbl_name AND l.statistics_date = s.day"""
