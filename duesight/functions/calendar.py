"""Calendar arithmetic on due dates, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_monday(day: Column) -> Column:
    """The Monday on or before ``day`` (Spark's ``weekday`` has Monday = 0)."""
    return F.date_sub(day, F.weekday(day))


def lookback_start(monday: Column, months: int) -> Column:
    """``monday`` minus whole calendar months, clamped to the month's last day."""
    return F.add_months(monday, -int(months))


def days_to_month_end(day: Column) -> Column:
    """Days from ``day`` to the last day of its month (0 on that day)."""
    return F.datediff(F.last_day(day), day)


def days_late(clearing: Column, due: Column) -> Column:
    """Whole days paid after the due date, never negative."""
    return F.greatest(F.datediff(clearing, due), F.lit(0))


def days_late_after_month_end(late_days: Column, to_month_end: Column) -> Column:
    """Days paid after the end of the due month, never negative."""
    return F.greatest(late_days - to_month_end, F.lit(0))


def payment_category(late_days: Column, late_am_days: Column) -> Column:
    """0 paid on time, 1 late within the due month, 2 late after it."""
    return (F.when(late_days <= 0, F.lit(0))
            .when(late_am_days <= 0, F.lit(1))
            .otherwise(F.lit(2)))
