"""Numeric Column builders with explicit null and NaN rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: Column | str) -> Column:
    """True when the value is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def at_least(c: Column | str, floor: float) -> Column:
    """``c >= floor`` where null and NaN fail (Spark orders NaN above all)."""
    c = _col(c)
    return F.coalesce(usable(c) & (c >= F.lit(floor)), F.lit(False))


def market_value(price: Column | str = "price", amount: Column | str = "amount") -> Column:
    """Market value of a position quoted per 100 face."""
    return _col(price) * _col(amount) / F.lit(100.0)


def strict_sum(c: Column | str) -> Column:
    """Sum that is null as soon as one term is null (aggregate)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def sum_or_zero(c: Column | str) -> Column:
    """Sum skipping null and NaN terms; 0 when nothing is left (aggregate)."""
    c = _col(c)
    return F.coalesce(F.sum(F.when(usable(c), c)), F.lit(0.0))


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    return F.bround(_col(c), scale)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that gives null for a zero or null divisor."""
    return F.try_divide(_col(num), _col(den))
