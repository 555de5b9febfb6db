"""Calendar parts of an order datetime, as the time dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week(ts: Column) -> Column:
    """Week of the year 0-53, weeks starting on Sunday.

    Days before the year's first Sunday are week 0, so 2005-01-01 (a Saturday)
    is week 0 and 2006-12-31 (a Sunday) is week 53.  ``dayofweek`` counts
    Sunday as 1, so ``dayofyear + 7 - dayofweek`` is the day of the year of
    the week's Sunday shifted by a full week; dividing by 7 numbers the weeks.
    """
    return F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("int")


def weekday_digit(ts: Column) -> Column:
    """Monday '0' to Sunday '6', as a one-digit string."""
    return F.weekday(ts).cast("string")


def calendar_parts(ts: Column) -> list[Column]:
    """day, month, year, week, quarter and weekday of a datetime."""
    return [
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        sunday_week(ts).alias("week"),
        F.quarter(ts).alias("quarter"),
        weekday_digit(ts).alias("weekday"),
    ]
