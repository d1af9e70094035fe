"""Capped market-value weights.

Start from ``w = mv / sum(mv)``; while any weight exceeds the limit ``L``,
clip it to ``L`` and share the excess among the uncapped entities in
proportion to market value.  The loop converges to a fixed point that has a
closed form.  Rank the entities by value, descending, ``r = 1..n``, and let
``tail(r)`` be the value of ranks ``r..n``:

    lambda = max over r of (1 - (r - 1) * L) / tail(r)
    w      = min(L, lambda * mv)

Only ranks with ``(r - 1) * L < 1`` can set lambda, so lambda needs just the
top ``ceil(1 / L)`` entities of each group and the group total.  Spark
computes the top ranks with a row-number filter, which it evaluates as a
partial top-k before the shuffle, so no group ever has to fit in one task.
When ``n * L < 1`` every entity ends at ``L`` and the weights sum to
``n * L``, as the loop does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlab.operators.joins import join_bounded

_GROUP = "_cap_group"


def cap_weights(entities: DataFrame, limit: float | Column, group_cols=(),
                value_col: str = "market_value", min_limit: float | None = None,
                groups_bound: int | None = None) -> DataFrame:
    """Add ``raw_weight``, ``weight`` and ``capped`` to one row per entity.

    ``entities`` holds one row per entity and group with a usable
    ``value_col``.  ``limit`` is a number, or a Column (for a limit that
    differs by group) together with ``min_limit``, the smallest value it
    takes, which sizes the top-k.  Group totals are one row per group: the
    groups are rebalance dates, sleeves or indices, never bonds.
    ``groups_bound``, when the caller knows it, bounds the number of groups
    and lets the per-group solution join back by broadcast.
    """
    if isinstance(limit, Column):
        if min_limit is None:
            raise ValueError("a column limit needs min_limit")
        limit_expr = limit
    else:
        min_limit = float(limit)
        limit_expr = F.lit(float(limit))
    if min_limit <= 0:
        raise ValueError("the limit must be positive")
    top_k = math.ceil(1.0 / min_limit) + 1

    groups = list(group_cols)
    if not groups:
        entities = entities.withColumn(_GROUP, F.lit(0))
        groups = [_GROUP]
    value = F.col(value_col)
    entities = entities.withColumn("_cap_limit", limit_expr)

    totals = entities.groupBy(*groups).agg(
        F.sum(value).alias("_cap_total"), F.count(F.lit(1)).alias("_cap_n"))
    by_value = Window.partitionBy(*groups).orderBy(value.desc())
    top = (entities.select(*groups, value_col, "_cap_limit")
           .withColumn("_cap_rank", F.row_number().over(by_value))
           .where(F.col("_cap_rank") <= top_k))
    before = Window.partitionBy(*groups).orderBy("_cap_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    top = top.withColumn("_cap_before", F.coalesce(F.sum(value).over(before), F.lit(0.0)))
    candidates = join_bounded(top, totals, groups, bound_rows=groups_bound).withColumn(
        "_cap_candidate",
        F.try_divide(F.lit(1.0) - (F.col("_cap_rank") - 1) * F.col("_cap_limit"),
                     F.col("_cap_total") - F.col("_cap_before")))
    lam = candidates.groupBy(*groups).agg(
        F.max("_cap_candidate").alias("_cap_lambda"),
        F.first("_cap_total").alias("_cap_total"),
        F.first("_cap_n").alias("_cap_n"))

    if groups == [_GROUP]:
        # One group: lambda, total and count are three numbers, so they are
        # read once and used as literals instead of joining a one-row table.
        one = lam.first() or {"_cap_lambda": None, "_cap_total": None, "_cap_n": None}  # no entities
        weighted = (entities.withColumn("_cap_lambda", F.lit(one["_cap_lambda"]).cast("double"))
                    .withColumn("_cap_total", F.lit(one["_cap_total"]).cast("double"))
                    .withColumn("_cap_n", F.lit(one["_cap_n"]).cast("long")))
    else:
        weighted = join_bounded(entities, lam, groups, bound_rows=groups_bound)
    scaled = F.col("_cap_lambda") * value
    weighted = (weighted
                .withColumn("raw_weight", F.try_divide(value, F.col("_cap_total")))
                .withColumn("weight", F.when(F.col("_cap_lambda").isNotNull(),
                                             F.least(F.col("_cap_limit"), scaled)))
                .withColumn("capped", F.col("weight") == F.col("_cap_limit"))
                .withColumn("group_size", F.col("_cap_n"))
                .drop("_cap_lambda", "_cap_total", "_cap_n", "_cap_limit"))
    if _GROUP in weighted.columns:
        weighted = weighted.drop(_GROUP)
    return weighted

