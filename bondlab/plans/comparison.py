"""Comparisons with the index: portfolios, exclusions and fair spreads.

The jobs share one stored panel of prices.  Several weight histories ride
along on its month-end rows, so that a single pass over the bonds' returns
serves all sides of a comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.numeric import nan_to_null, usable
from bondlab.operators.joins import dates_bound, join_bounded
from bondlab.operators.regression import fit_two
from bondlab.operators.returns import bond_return_frame, month_end_weights, side_levels
from bondlab.plans.index import IndexRun
from bondlab.plans.portfolio import sleeve_run_weights
from bondlab.plans.ratings import issuer_consensus

EXCLUDED_TICKERS = ("KOLVARN",)


def side_weights(sides: dict[str, DataFrame]) -> DataFrame:
    """One row per month-end and bond with ``rebalance_<side>``, the side's
    total weight, null where the side has no row."""
    rows = None
    for side, weights in sides.items():
        own = weights.select("dt", "bond_id", *(
            (F.col("weight") if name == side else F.lit(None).cast("double")).alias(f"rebalance_{name}")
            for name in sides))
        rows = own if rows is None else rows.unionByName(own)
    return rows.groupBy("dt", "bond_id").agg(*(F.sum(f"rebalance_{s}").alias(f"rebalance_{s}") for s in sides))


def side_returns(panel: DataFrame, sides: dict[str, DataFrame], extra=()) -> DataFrame:
    """The panel with every bond's factor since the last month-end and its
    weight there on each side.  ``extra`` names further columns to keep."""
    rows = panel.select("bond_id", "ticker", "dt", "px_mid", "coupon", "is_month_end", "prev_month_end", *extra)
    month_end = rows.where("is_month_end").join(side_weights(sides), ["dt", "bond_id"], "left")
    others = rows.where(~F.col("is_month_end")).withColumns(
        {f"rebalance_{s}": F.lit(None).cast("double") for s in sides})
    return bond_return_frame(others.unionByName(month_end), held=tuple(sides))


def _both_sides(run: IndexRun) -> dict[str, DataFrame]:
    return {"portfolio": sleeve_run_weights(run, run.t), "index": run.bond_weights}


def portfolio_backtest(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Daily levels of the two-sleeve portfolio and of the index.

    Both are scaled to the bonds that have a return on the day, so bonds that
    matured or lack a price or coupon don't pull the level down.  ``active``
    is the portfolio's level over the index level, less 1.
    """
    run = IndexRun(spark, root, **settings)
    frame = side_returns(run.panel, _both_sides(run))
    levels = side_levels(frame, {"portfolio": F.lit(True), "index": F.lit(True)})
    active = F.try_divide(F.col("portfolio_level"), F.col("index_level")) - 1
    return levels.select("dt", "month_end", "portfolio_return", "index_return", "portfolio_level", "index_level",
                         "portfolio_covered", "index_covered", active.alias("active"))


def active_exposures(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Portfolio and index weights at each rebalance, by issuer within
    sector, by sector and in total, in one pass over the holdings.

    A null sector is a sector of its own.  Every level's figures add up to
    those of the level above.
    """
    run = IndexRun(spark, root, **settings)
    weights = side_weights(_both_sides(run)).select(
        "dt", "bond_id", *(F.greatest(F.coalesce(f"rebalance_{s}", F.lit(0.0)), F.lit(0.0)).alias(f"{s}_weight")
                           for s in ("portfolio", "index")))
    held = (weights.where("portfolio_weight > 0 OR index_weight > 0")
            .join(run.t.bond_master.select("bond_id", "ticker"), "bond_id")
            .join(run.t.issuers.select("ticker", "sector"), "ticker", "left"))
    return spark.sql(EXPOSURE_LEVELS_QUERY, held=held)


# grouping_id counts the columns that a level leaves out: 1 is the ticker, 2 the sector.
EXPOSURE_LEVELS_QUERY = """
SELECT dt, CASE grouping_id() WHEN 0 THEN 'issuer' WHEN 1 THEN 'sector' ELSE 'total' END AS level,
       sector, ticker, sum(portfolio_weight) AS portfolio_weight, sum(index_weight) AS index_weight,
       sum(portfolio_weight) - sum(index_weight) AS active_weight, count(*) AS bonds
FROM {held} GROUP BY dt, GROUPING SETS ((sector, ticker), (sector), ())
"""


def return_attribution(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Why the portfolio's monthly return differs from the index, by sector.

    ``allocation`` is what the choice of sectors added, ``selection`` the
    choice of bonds within them; over all sectors both add up to the gap.
    Bonds and weights are those of ``portfolio_backtest``, each side scaled
    to 1.  A month in which a side has no usable bond gives no rows.
    """
    run = IndexRun(spark, root, **settings)
    frame = side_returns(run.panel, _both_sides(run))
    usable_rows = frame.where(F.col("is_month_end") & (F.col("base_dt") == F.col("prev_month_end")) & usable("factor"))
    sides = ("portfolio", "index")
    parts = [F.when(F.col(s) > 0, F.col(s) * gain) for s in sides for gain in (F.lit(1.0), F.col("factor") - 1)]
    names = [f"{s}_{part}" for s in sides for part in ("weight", "gain")]
    # Issuers are summed first, so a large one reaches the sector join as one row a month.
    per_issuer = usable_rows.groupBy("dt", "ticker").agg(*(F.sum(p).alias(n) for p, n in zip(parts, names)))
    per_sector = per_issuer.join(run.t.issuers.select("ticker", "sector"), "ticker", "left").groupBy("dt", "sector").agg(
        *(F.sum(n).alias(n) for n in names)).where("portfolio_weight IS NOT NULL OR index_weight IS NOT NULL")
    totals = per_sector.groupBy("dt").agg(*(F.sum(n).alias(f"_{n}") for n in names))
    rows = join_bounded(per_sector, totals, "dt", bound_rows=dates_bound(run.start, run.end)).where(
        "_portfolio_weight > 0 AND _index_weight > 0")
    whole = F.col("_index_gain") / F.col("_index_weight")
    scaled = rows.select("dt", "sector", whole.alias("_whole"), *(
        F.coalesce(F.col(f"{s}_weight") / F.col(f"_{s}_weight"), F.lit(0.0)).alias(f"{s}_weight") for s in sides), *(
        F.try_divide(F.col(f"{s}_gain"), F.col(f"{s}_weight")).alias(f"{s}_return") for s in sides))
    reference = F.coalesce("index_return", "_whole")
    return scaled.select(
        "dt", "sector", "portfolio_weight", "index_weight", "portfolio_return", "index_return",
        ((F.col("portfolio_weight") - F.col("index_weight")) * (reference - F.col("_whole"))).alias("allocation"),
        F.coalesce(F.col("portfolio_weight") * (F.col("portfolio_return") - reference), F.lit(0.0)).alias("selection"))


def rebalance_trades(spark: SparkSession, root: str, **settings) -> DataFrame:
    """What to buy and sell at each rebalance of the two-sleeve portfolio.

    The old weight is last month's, moved by the bond's return since; the
    money of bonds without a return, such as matured ones, is reinvested.
    ``cost`` is half the spread between bid and ask on what is traded.
    """
    run = IndexRun(spark, root, **settings)
    frame = side_returns(run.panel, {"portfolio": sleeve_run_weights(run, run.t)}, extra=("px_bid", "px_ask"))
    moved = F.when((F.col("base_dt") == F.col("prev_month_end")) & usable("factor") & (F.col("portfolio") > 0),
                   F.col("portfolio") * F.col("factor"))
    rows = frame.where("is_month_end").select(
        "dt", "bond_id", "ticker", "px_mid", "px_bid", "px_ask", F.coalesce(moved, F.lit(0.0)).alias("_old"),
        F.coalesce("rebalance_portfolio", F.lit(0.0)).alias("_new")).where("_old > 0 OR _new > 0")
    totals = rows.groupBy("dt").agg(F.sum("_old").alias("_all_old"), F.sum("_new").alias("_all_new"))
    scaled = join_bounded(rows, totals, "dt", bound_rows=dates_bound(run.start, run.end)).withColumns({
        f"{side}_weight": F.coalesce(F.try_divide(F.col(f"_{side}"), F.col(f"_all_{side}")), F.lit(0.0))
        for side in ("old", "new")})
    trade = F.col("new_weight") - F.col("old_weight")
    cost = F.abs(trade) * F.try_divide(F.col("px_ask") - F.col("px_bid"), 2 * F.col("px_mid"))
    return scaled.select("dt", "bond_id", "ticker", "old_weight", "new_weight", trade.alias("trade"),
                         nan_to_null(cost).alias("cost"))


def exclusion_impact(spark: SparkSession, root: str, exclude_bonds=(), exclude_tickers=EXCLUDED_TICKERS,
                     **settings) -> DataFrame:
    """The index with and without named bonds and issuers.

    Prices are filled once.  Without the excluded bonds the others take up
    their weight under the same cap.  ``effect`` is what they added to the
    level.  Names match exactly, and a bond without a ticker stays.
    """
    run = IndexRun(spark, root, **settings)
    out = F.lit(False)
    for column, names in (("bond_id", exclude_bonds), ("ticker", exclude_tickers)):
        if names:
            out = out | F.coalesce(F.col(column).isin(*names), F.lit(False))
    bound = dates_bound(run.start, run.end)
    _, reduced = month_end_weights(run.panel.where(~out), run.limit, max_days=run.max_days, groups_bound=bound)
    frame = side_returns(run.panel, {"full": run.bond_weights, "reduced": reduced})
    levels = side_levels(frame, {"full": F.lit(True), "reduced": ~out})
    gone = run.bond_weights.where(out).groupBy(F.col("dt").alias("month_end")).agg(
        F.sum("weight").alias("excluded_weight"))
    return join_bounded(levels, gone, "month_end", "left", bound_rows=bound).select(
        "dt", "month_end", F.coalesce("excluded_weight", F.lit(0.0)).alias("excluded_weight"), "full_level",
        "reduced_level", (F.col("full_level") - F.col("reduced_level")).alias("effect"))


def relative_value(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Each bond's spread against what its rating and duration imply.

    For every month-end, spreads are fitted on the issuer's consensus score
    and the bond's duration.  A positive residual marks a cheap bond.  The
    last three columns are null on dates with too few or too uniform bonds.
    """
    run = IndexRun(spark, root, **settings)
    rows = run.panel.where(F.col("is_month_end") & F.col("ticker").isNotNull() & usable("z_spread")
                           & usable("oas_duration"))
    scored = rows.join(issuer_consensus(run.t).select("ticker", "score"), "ticker").select(
        "dt", "bond_id", "ticker", "score", F.col("oas_duration").alias("duration"), "z_spread")
    return fit_two(scored, "dt", "z_spread", "score", "duration",
                   groups_bound=dates_bound(run.start, run.end)).withColumnRenamed("fitted", "fitted_spread")
