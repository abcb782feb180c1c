"""Exact ratio arithmetic for the count monitor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_e4(count: Column, previous: Column) -> Column:
    """``count / previous`` rounded half up to 4 places, as an integer of 1/10000.

    Computed on integers, so 1/32 gives 313 (0.0313) with no floating-point
    tie error: ``(20000 * n + p) div (2 * p)``. Decimal(38, 0) keeps the
    intermediate product from overflowing. A NULL or zero previous count gives 0.
    """
    n = count.cast("decimal(38,0)")
    p = previous.cast("decimal(38,0)")
    numerator = n * F.lit(20000) + p
    denominator = p * F.lit(2)
    # Subtracting the remainder first makes the division exact, so no
    # intermediate decimal rounding can push the quotient up by one.
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return F.when(previous.isNull() | (previous == 0), F.lit(0).cast("bigint")).otherwise(quotient)


def ratio_value(e4: Column) -> Column:
    """A ratio held as 1/10000 units, as a double."""
    return (e4 / F.lit(10000.0)).cast("double")


def ratio_text(e4: Column) -> Column:
    """A ratio held as 1/10000 units, printed with exactly four decimals."""
    whole = F.floor(e4 / F.lit(10000)).cast("bigint")
    frac = F.pmod(e4, F.lit(10000)).cast("bigint")
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 4, "0"))


# DuckDB form of the same half-up ratio, used by the SQL versions of the reports.
RATIO_SQL = ("CASE WHEN {p} IS NULL OR {p} = 0 THEN 0.0 ELSE "
             "CAST((CAST({n} AS HUGEINT) * 20000 + {p}) // (2 * CAST({p} AS HUGEINT)) AS DOUBLE) / 10000.0 END")
