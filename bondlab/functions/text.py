"""Text Column builders: identifiers, dates delivered as text, and display
formats for exported reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qualify_identifier(identifier: Column | str, suffix: Column | str, sep: str = "@") -> Column:
    """Append a market or price-source suffix, e.g. ``XS123@BGN``."""
    return F.concat_ws(sep, _col(identifier), suffix if isinstance(suffix, Column) else F.lit(suffix))


def parse_date(text: Column | str) -> Column:
    """A date delivered as ISO text (2019-03-29) or as 2019/3/29; else null."""
    text = _col(text)
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyy/M/d"))


def percent_text(value: Column | str, digits: int = 2) -> Column:
    """Display a fraction as a percentage string, e.g. 0.0123 -> '1.23%'.

    Null stays null (written blank on export); the numeric column is kept
    in the returned tables, only exports carry the text.
    """
    value = _col(value)
    return F.when(value.isNotNull(), F.format_string(f"%.{digits}f%%", value * 100))


def fixed_text(value: Column | str, digits: int) -> Column:
    """Display a number with a fixed number of decimals."""
    value = _col(value)
    return F.when(value.isNotNull(), F.format_string(f"%.{digits}f", value.cast("double")))
