"""Exact money arithmetic and rounding.

Money stays ``decimal(18,2)``; sums are exact decimals.  Means, shares and
growth rates are rounded half away from zero from the exact quotient, using
integer arithmetic on scaled values, so the result never depends on how rows
were partitioned or in which order partial sums were merged.  Values are cast
to double only at the end, for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.schemas import MONEY


def rounded_quotient(numer: Column, denom: Column) -> Column:
    """numer / denom rounded half away from zero to a whole number, for integer-valued inputs.

    Null when either side is null or the denominator is 0.
    """
    n = numer.cast("decimal(38,0)")
    d = denom.cast("decimal(38,0)")
    magnitude = (F.abs(n) * 2 + F.abs(d)).cast("decimal(38,0)")
    # Integral division truncates exactly; (2|n| + |d|) div 2|d| rounds |n / d| half up.
    q = F.call_function("div", magnitude, (F.abs(d) * 2).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed)


def round_ratio(numer: Column, denom: Column, places: int) -> Column:
    """Exact numer / denom rounded half away from zero to ``places``, as double.

    ``numer`` and ``denom`` are exact (integers or decimals of scale <= 2).
    """
    scale = 10 ** (places + 2)
    # Scale both sides to integers: numer carries at most 2 decimals.
    q = rounded_quotient(numer.cast("decimal(38,2)") * scale, denom.cast("decimal(38,2)") * 100)
    return (q.cast("decimal(38,0)") / F.lit(10 ** places)).cast(f"decimal(38,{places})").cast("double")


def mean_money(total: Column, count: Column) -> Column:
    """Mean of money values from their exact sum and count, to the cent, as double."""
    return round_ratio(total, count, 2)


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """part * 100 / whole rounded half away from zero, as double; null when whole is 0."""
    return round_ratio(part.cast("decimal(38,2)") * 100, whole, places)


def growth_pct(current: Column, previous: Column, places: int = 1) -> Column:
    """(current - previous) / previous * 100 from exact values; null if previous is null or 0."""
    return round_ratio((current - previous) * 100, previous, places)


def money_out(total: Column) -> Column:
    """An exact money sum rounded half away from zero to cents, as double."""
    return F.round(total.cast("decimal(38,2)"), 2).cast("double")


def sum_money(col: str | Column) -> Column:
    """Exact sum of a money column (null if every value is null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY))


def ratio_pct(numer: Column, denom: Column) -> Column:
    """numer / denom * 100 per row as an exact-enough decimal; null when denom is null or 0."""
    return F.when(denom != 0, (numer.cast("decimal(18,2)") * 100) / denom.cast("decimal(18,2)"))


def mean_of(sum_col: Column, count_col: Column, places: int) -> Column:
    """Round a decimal sum / count half away from zero to ``places``, as double."""
    return F.round(F.try_divide(sum_col, count_col.cast("decimal(20,0)")), places).cast("double")
