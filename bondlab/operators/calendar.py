"""Business-day calendars built from a holiday table.

A calendar has one row per day.  A business day is a weekday that is not a
holiday of the named market; a month's month-end is its last business day.
The calendar is a Spark plan over a generated day sequence and the holiday
table; it is one row per day of the span, so its size is known from the
span alone (``calendar_rows``) and jobs broadcast it on that bound.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlab.functions.dates import as_date
from bondlab.operators.joins import days_between, join_bounded, month_bound


def _first_of_month(day: _dt.date) -> _dt.date:
    return day.replace(day=1)


def _previous_month(day: _dt.date) -> _dt.date:
    return (_first_of_month(day) - _dt.timedelta(days=1)).replace(day=1)


def _last_of_month(day: _dt.date) -> _dt.date:
    nxt = (day.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return nxt - _dt.timedelta(days=1)


CALENDAR_COLUMNS = ("dt", "is_business", "month_end", "prev_month_end", "is_month_end")


def calendar_rows(first_day, last_day) -> int:
    """Row count of ``business_calendar(..., first_day, last_day)``."""
    return days_between(_first_of_month(as_date(first_day)), _last_of_month(as_date(last_day)))


def business_calendar(holidays: DataFrame, calendar_name: str, first_day, last_day) -> DataFrame:
    """Days of the whole months from ``first_day``'s to ``last_day``'s.

    Columns: dt, is_business, month_end, prev_month_end, is_month_end.  The
    month before the span is evaluated too, so the first month also has a
    previous month-end; a month without a business day has a null
    month-end.  Holidays of other calendars are ignored.
    """
    spark = holidays.sparkSession
    lo = _previous_month(as_date(first_day))
    hi = _last_of_month(as_date(last_day))
    start = _first_of_month(as_date(first_day))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("dt"))
    closed = (holidays.where((F.col("calendar_name") == calendar_name)
                             & F.col("holiday_date").between(F.lit(lo), F.lit(hi)))
              .select(F.col("holiday_date").alias("dt")).distinct()
              .withColumn("_closed", F.lit(True)))
    # dayofweek: 1 = Sunday ... 7 = Saturday.
    weekday = F.dayofweek("dt").between(2, 6)
    flagged = (join_bounded(days, closed, "dt", "left",
                            bound_rows=days_between(lo, hi))
               .select("dt", (weekday & F.col("_closed").isNull()).alias("is_business"),
                       F.trunc("dt", "month").alias("_month")))
    months = flagged.groupBy("_month").agg(
        F.max(F.when(F.col("is_business"), F.col("dt"))).alias("month_end"))
    previous = months.select(F.add_months("_month", 1).alias("_month"),
                             F.col("month_end").alias("prev_month_end"))
    n_months = month_bound(lo, hi)
    cal = join_bounded(join_bounded(flagged, months, "_month", bound_rows=n_months),
                       previous, "_month", "left", bound_rows=n_months)
    return (cal.where(F.col("dt") >= F.lit(start))
            .select("dt", "is_business", "month_end", "prev_month_end",
                    F.coalesce(F.col("dt") == F.col("month_end"),
                               F.lit(False)).alias("is_month_end")))
