"""Calendar parts of a purchase date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# Full English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer, e.g. 20180107; null for a null date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))


def weekday_name(d: Column) -> Column:
    """Full English weekday name, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(w) for w in WEEKDAY_NAMES]), F.weekday(d) + 1)


def calendar_columns(d: Column, monday_zero: bool) -> list[Column]:
    """The date dimension's columns for a date; weekday is Sunday = 1 or Monday = 0."""
    weekday = F.weekday(d) if monday_zero else F.dayofweek(d)
    return [
        d.alias("full_date"),
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        weekday.cast("int").alias("weekday"),
        weekday_name(d).alias("weekday_name"),
    ]
