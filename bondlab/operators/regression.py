"""Least squares per group, from sums that Spark aggregates.

The fit ``y = a + b * x1 + c * x2`` needs only a handful of sums, so a group
of any size is fitted without gathering its rows.  The sums are taken around
the group's means, which keeps them exact when values are large and close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlab.operators.joins import join_bounded

# Shares of a sum of squares below which a spread is rounding noise.
NO_SPREAD = 1e-24
COLLINEAR = 1e-12
PERFECT_FIT = 1e-20


def fit_two(rows: DataFrame, group: str, y: str, x1: str, x2: str, least_rows: int = 4,
            groups_bound: int | None = None) -> DataFrame:
    """Add ``fitted``, ``residual`` and ``residual_z`` to every row.

    All three are null for a group with fewer than ``least_rows`` rows, or
    whose values determine no unique fit: a constant ``x1`` or ``x2``, or one
    that is a linear function of the other.  ``residual_z`` is the residual
    over the root mean square of the group's residuals, null if they are all
    0 but for rounding.  The three input columns must hold numbers.
    """
    def back(left: DataFrame, sums: DataFrame) -> DataFrame:
        return join_bounded(left, sums, group, bound_rows=groups_bound)

    names = {"_y": y, "_p": x1, "_q": x2}
    means = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), *(
        part for n, c in names.items() for part in (F.avg(c).alias(f"{n}_mean"), F.sum(
            F.col(c).cast("double") * F.col(c)).alias(f"{n}_square"))))
    centred = back(rows, means).withColumns({n: F.col(c) - F.col(f"{n}_mean") for n, c in names.items()})
    pairs = [("_p", "_p"), ("_q", "_q"), ("_p", "_q"), ("_p", "_y"), ("_q", "_y")]
    sums = centred.groupBy(group).agg(*(F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in pairs),
                                      *(F.first(c).alias(c) for c in ("_n", "_p_square", "_q_square")))
    pp, qq, pq, py, qy = (F.col(a + b) for a, b in pairs)
    determinant = pp * qq - pq * pq
    unique = ((F.col("_n") >= least_rows) & (pp > F.col("_p_square") * NO_SPREAD)
              & (qq > F.col("_q_square") * NO_SPREAD) & (determinant > pp * qq * COLLINEAR))
    slopes = sums.select(group, F.when(unique, F.try_divide(py * qq - qy * pq, determinant)).alias("_b"),
                         F.when(unique, F.try_divide(qy * pp - py * pq, determinant)).alias("_c"))
    change = F.col("_b") * F.col("_p") + F.col("_c") * F.col("_q")
    fitted = back(centred, slopes).withColumn("fitted", F.col("_y_mean") + change).withColumn(
        "residual", F.col("_y") - change)
    spread = fitted.groupBy(group).agg(F.avg(F.col("residual") * F.col("residual")).alias("_square"))
    real = F.col("_square") > F.col("_y_square") / F.col("_n") * PERFECT_FIT
    return back(fitted, spread).withColumn(
        "residual_z", F.when(real, F.col("residual") / F.sqrt("_square"))).select(
        *rows.columns, "fitted", "residual", "residual_z")
