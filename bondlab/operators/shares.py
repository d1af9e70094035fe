"""Shares of a group total without gathering the group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlab.operators.joins import join_bounded


def share_of_total(df: DataFrame, value_col: str, group_cols=(), out: str = "share",
                   groups_bound: int | None = None) -> DataFrame:
    """Add ``out = value / sum(value)`` over the group (null for a zero total).

    The totals are an aggregate with map-side combine, one row per group
    (dates, sleeves or indices, never bonds), joined back by key; with a
    known ``groups_bound`` they are broadcast.  Without groups the total is
    one number.
    """
    groups = list(group_cols)
    if not groups:
        # One group: its total is a single number, read once as a literal.
        total = df.agg(F.sum(value_col)).first()[0]
        return df.withColumn(out, F.try_divide(F.col(value_col), F.lit(total).cast("double")))
    totals = df.groupBy(*groups).agg(F.sum(value_col).alias("_share_total"))
    return (join_bounded(df, totals, groups, bound_rows=groups_bound)
            .withColumn(out, F.try_divide(F.col(value_col), F.col("_share_total")))
            .drop("_share_total"))
