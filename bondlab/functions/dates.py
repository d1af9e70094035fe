"""Date Column builders: day counts, effective maturity, trailing windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days360(start: Column | str, end: Column | str) -> Column:
    """Days between two dates under the 30/360 bond basis.

    The start day is capped at 30; an end day of 31 becomes 30 when the
    (capped) start day is 30.  February gets no special rule.  Null if either
    date is null; negative when ``end`` precedes ``start``.
    """
    start, end = _col(start), _col(end)
    d1 = F.least(F.dayofmonth(start), F.lit(30))
    d2_raw = F.dayofmonth(end)
    d2 = F.when((d2_raw == 31) & (d1 == 30), F.lit(30)).otherwise(d2_raw)
    return (F.lit(360) * (F.year(end) - F.year(start))
            + F.lit(30) * (F.month(end) - F.month(start))
            + d2 - d1).cast("int")


def year_fraction_30_360(start: Column | str, end: Column | str) -> Column:
    """Years between two dates under 30/360: ``days360 / 360``."""
    return days360(start, end).cast("double") / F.lit(360.0)


def effective_maturity(called: Column | str = "called_date",
                       stated: Column | str = "stated_maturity",
                       first_call: Column | str = "first_call_date") -> Column:
    """Called date, else stated maturity, else first call date."""
    return F.coalesce(_col(called), _col(stated), _col(first_call))


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def trailing_window(as_of: str | _dt.date, days: int = 30) -> tuple[_dt.date, _dt.date]:
    """The ``days`` calendar days before ``as_of``: (as_of - days, as_of - 1)."""
    end = as_date(as_of) - _dt.timedelta(days=1)
    start = as_date(as_of) - _dt.timedelta(days=days)
    return start, end
