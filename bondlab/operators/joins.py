"""Joins to a side whose size is bounded by the job's parameters.

Many jobs join the data to a small table: one row per calendar day, per
rebalance date, per sleeve or per partition.  Its row count does not grow
with the data but with a window or a setting the caller knows before any
Spark job runs, so the caller passes that bound.  The small side is
broadcast only when the bound is known and below ``MAX_BROADCAST_ROWS``;
beyond it (or when no bound is known) the join is planned normally, and
adaptive execution picks the strategy from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlab.functions.dates import as_date

# A few million narrow rows is still a cheap broadcast; above it, a shuffle
# join is the safer default.
MAX_BROADCAST_ROWS = 2_000_000


def days_between(first, last) -> int:
    """Number of calendar days from ``first`` to ``last``, inclusive."""
    return max((as_date(last) - as_date(first)).days + 1, 0)


def dates_bound(first, last, per_date: int = 1) -> int:
    """Row bound of a table with at most ``per_date`` rows per calendar day."""
    return days_between(first, last) * per_date


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 bound_rows: int | None = None) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when its row
    count is known to be at most ``bound_rows`` and that is small enough."""
    if bound_rows is not None and bound_rows <= MAX_BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)


def month_bound(first, last) -> int:
    """Number of calendar months touched from ``first`` to ``last``."""
    a, b = as_date(first), as_date(last)
    return max((b.year - a.year) * 12 + b.month - a.month + 1, 0)


__all__ = ["MAX_BROADCAST_ROWS", "dates_bound", "days_between", "join_bounded", "month_bound"]
