"""Month arithmetic as Spark column expressions.

A month is encoded as ``year * 12 + month`` (months 1..12), so consecutive months
differ by one across year ends and a three-month window is an integer range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(date_col: Column | str) -> Column:
    """year * 12 + month of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 12 + F.month(d)).cast("int")


def month_start(index_col: Column | str | int) -> Column:
    """First day of the month with the given index."""
    i = F.lit(index_col) if isinstance(index_col, int) else (
        F.col(index_col) if isinstance(index_col, str) else index_col)
    return F.make_date(F.floor((i - 1) / 12).cast("int"), (F.pmod(i - 1, F.lit(12)) + 1).cast("int"), F.lit(1))


def month_of_year(index_col: Column | str) -> Column:
    """Month of year (1..12) of a month index."""
    i = F.col(index_col) if isinstance(index_col, str) else index_col
    return (F.pmod(i - 1, F.lit(12)) + 1).cast("int")


def month_to_index(value: str | dt.date | int) -> int:
    """'2017-06', '2017-06-01', a date or an index -> month index."""
    if isinstance(value, int):
        return value
    if isinstance(value, dt.date):
        return value.year * 12 + value.month
    year, month = str(value).split("-")[:2]
    return int(year) * 12 + int(month)


def index_to_date(index: int) -> dt.date:
    """First day of the month with the given index, on the driver (for parameters only)."""
    return dt.date((index - 1) // 12, (index - 1) % 12 + 1, 1)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null so that min, max, mean and median skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates)."""
    return F.datediff(later, earlier)


def month_end_calendar(spark, begin: str, end: str):
    """Month-end dates lying inside [begin, end], one row per month: the cohort calendar."""
    b, e = F.to_date(F.lit(begin)), F.to_date(F.lit(end))
    months = F.sequence(F.trunc(b, "MM"), F.trunc(e, "MM"), F.expr("INTERVAL 1 MONTH"))
    return (spark.range(1).select(F.explode(months).alias("m"))
            .select(F.last_day("m").alias("month_end"))
            .where((F.col("month_end") >= b) & (F.col("month_end") <= e)))
