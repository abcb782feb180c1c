"""How often cron expressions fire, computed from their fields without listing moments.

An expression has the fields second, minute, hour, day of month, month, day of week (1 is
Sunday) and optionally year. A time of day fires on every day that matches, so the starts in a
span of days are the matching days times the matching hours, minutes and seconds.
"""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = r"^(?:(\*)(?=/)|([0-9]{1,4})(?:-([0-9]{1,4}))?)(?:/([0-9]{1,4}))?$"
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
WEEKDAYS = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")


def _numbered(field: Column, names: tuple[str, ...]) -> Column:
    """The field with three-letter names replaced by their numbers from 1."""
    for number, name in enumerate(names, 1):
        field = F.regexp_replace(field, rf"(?i)(?<![A-Za-z0-9/#]){name}(?=[-,/#L]|$)", str(number))
    return field


def field_values(field: Column, low: int, high: int) -> Column:
    """The values that a field allows, or NULL if it isn't a list of numbers, ranges and steps in range."""
    def values(part: Column) -> Column:
        def group(n: int) -> Column:
            return F.regexp_extract(part, _PART, n).try_cast("int")

        start = F.coalesce(group(2), F.lit(low))
        step = F.coalesce(group(4), F.lit(1))
        end = F.coalesce(group(3), F.when(group(4).isNotNull(), F.lit(high)), start)
        valid = part.rlike(_PART) & (start >= low) & (end >= start) & (end <= high) & (step >= 1)
        return F.when(valid, F.sequence(start, F.greatest(start, end), F.greatest(step, F.lit(1))))

    return F.when(field.isin("*", "?"), F.array(*map(F.lit, range(low, high + 1)))).otherwise(
        F.array_distinct(F.flatten(F.transform(F.split(field, ",", -1), values))))


def _nearest_weekday(year: int, month: int, day: int) -> int:
    """The Monday-to-Friday day of the month that is nearest to ``day``."""
    last = calendar.monthrange(year, month)[1]
    weekday = dt.date(year, month, day).weekday()
    if weekday == 5:
        return day - 1 if day > 1 else day + 2
    if weekday == 6:
        return day + 1 if day < last else day - 2
    return day


def starts_within(expression: Column, days: list[dt.date]) -> Column:
    """Seconds of ``days`` at which a cron expression fires; NULL for text that isn't one."""
    fields = F.split(F.trim(expression), r"\s+")
    second, minute, hour = (field_values(fields[i], 0, high) for i, high in enumerate((59, 59, 23)))
    of_month, month = fields[3], field_values(_numbered(fields[4], MONTHS), 1, 12)
    of_week = _numbered(fields[5], WEEKDAYS)
    year = F.when(F.size(fields) == 7, field_values(F.get(fields, F.lit(6)), 1970, 2199)).otherwise(
        F.array(*[F.lit(y) for y in sorted({d.year for d in days})]))
    month_days, week_days = field_values(of_month, 1, 31), field_values(of_week, 1, 7)

    def fires(day: dt.date) -> Column:
        last, weekday = calendar.monthrange(day.year, day.month)[1], day.isoweekday() % 7 + 1
        moved = [f"{n}W" for n in range(1, last + 1) if _nearest_weekday(day.year, day.month, n) == day.day]
        in_month = F.when(of_month == "L", F.lit(day.day == last)).when(
            of_month.rlike("^([1-9]|[12][0-9]|3[01])W$"), of_month.isin(moved)).otherwise(
            F.array_contains(month_days, day.day))
        in_week = F.when(of_week.rlike("^[1-7]L$"), (of_week == f"{weekday}L") & F.lit(day.day + 7 > last)).when(
            of_week.rlike("^[1-7]#[1-5]$"), of_week == f"{weekday}#{(day.day + 6) // 7}").otherwise(
            F.array_contains(week_days, weekday))
        #: A NULL from any field must not be hidden by another that doesn't match.
        return in_month.cast("int") * in_week.cast("int") * F.array_contains(month, day.month).cast("int") * \
            F.array_contains(year, day.year).cast("int")

    per_day = F.size(second).cast("long") * F.size(minute) * F.size(hour)
    whole = F.size(fields).isin(6, 7) & second.isNotNull() & minute.isNotNull() & hour.isNotNull()
    return F.when(whole, per_day * reduce(lambda a, b: a + b, map(fires, days)))
