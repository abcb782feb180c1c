"""Time conversions that do not depend on the session time zone.

Run times are epoch milliseconds and capture times are instants. Reports
render them in UTC, so these helpers use integer arithmetic on the epoch
instead of ``date_format`` (which follows ``spark.sql.session.timeZone``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def utc_date_from_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp (an instant)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_text_from_seconds(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC for whole epoch seconds."""
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    sod = F.pmod(seconds, F.lit(86400))

    def two(v):
        return F.lpad(v.cast("int").cast("string"), 2, "0")

    return F.concat(day.cast("string"), F.lit(" "), two(F.floor(sod / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(sod, F.lit(60))))


def utc_text_from_millis(ms: Column, missing: str | None = "-1") -> Column:
    """Render epoch ms as UTC text, milliseconds dropped; ``-1`` stays ``'-1'``."""
    seconds = F.floor(ms / F.lit(1000)).cast("bigint")
    text = utc_text_from_seconds(seconds)
    if missing is None:
        return text
    return F.when(ms == -1, F.lit(missing)).otherwise(text)


def utc_text_of(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, fractions dropped."""
    return utc_text_from_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint"))


def parse_utc(value: str | dt.datetime) -> dt.datetime:
    """A UTC-aware datetime from ``yyyy-MM-dd[ HH:mm:ss]`` text or a datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value.strip().replace("T", " ").removesuffix("UTC").removesuffix("Z").strip()
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)


def epoch_millis(value: str | dt.datetime) -> int:
    """Epoch milliseconds of a UTC time."""
    moment = parse_utc(value)
    return int(moment.timestamp() * 1000)


def instant_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC time, independent of the session zone."""
    moment = parse_utc(value)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())
