"""Risk of the model portfolio from replayed price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlab.functions.numeric import usable
from bondlab.operators.calendar import business_calendar, calendar_rows
from bondlab.operators.joins import join_bounded
from bondlab.plans.history import WINDOW_END, WINDOW_START, history_rows
from bondlab.plans.portfolio import model_holdings
from bondlab.plans.universe import screened_universe
from bondlab.session import materialize
from bondlab.sources.tables import BondTables


def issuer_results(prices: DataFrame, holdings: DataFrame, days: DataFrame, days_bound: int) -> DataFrame:
    """Each issuer's result per business day: the sum of weight times move.

    ``days`` has ``dt`` and ``previous``, the business day before.  A bond
    without a usable price on either day has not moved.
    """
    series = Window.partitionBy("bond_id").orderBy("dt")
    moves = (join_bounded(prices.select("bond_id", "dt", "px_mid"), days, "dt", bound_rows=days_bound)
             .withColumn("_dt", F.lag("dt").over(series)).withColumn("_px", F.lag("px_mid").over(series))
             .where((F.col("_dt") == F.col("previous")) & usable("px_mid") & usable("_px")
                    & (F.col("px_mid") != 0) & (F.col("_px") != 0)))
    return moves.join(holdings, "bond_id").groupBy("ticker", "dt").agg(
        F.sum(F.col("weight") * (F.col("px_mid") / F.col("_px") - 1)).alias("result"))


def tail_losses(results: DataFrame, holdings: DataFrame, days: list, percent: int = 5) -> DataFrame:
    """What each issuer lost on the portfolio's worst days.

    The tail is that share of ``days``, rounded up; of equal days the earlier
    comes first.  An issuer without a result on a day counts as 0 there.
    """
    issuers = holdings.groupBy("ticker").agg(F.sum("weight").alias("weight"))
    totals = {row.dt: row.total for row in results.groupBy("dt").agg(F.sum("result").alias("total")).collect()}
    tail = sorted(days, key=lambda day: (totals.get(day, 0.0), day))[:-(-len(days) * percent // 100)]
    every = issuers.withColumn("dt", F.explode(F.array(*map(F.lit, tail)).cast("array<date>")))
    rows = every.join(results, ["ticker", "dt"], "left").withColumn("result", F.coalesce("result", F.lit(0.0)))
    worst = F.min(F.struct("result", "dt"))
    return rows.groupBy("ticker").agg(F.first("weight").alias("weight"), F.avg("result").alias("tail_result"),
                                      worst.alias("_worst")).select(
        "ticker", "weight", "tail_result", F.col("_worst.dt").alias("worst_dt"), F.col("_worst.result").alias("worst_result"))


def tail_risk(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END, percent: int = 5,
              calendar_name: str = "HK") -> DataFrame:
    """The model portfolio's mean loss on its worst days, by issuer.

    Today's holdings are replayed over the daily price moves of the window.
    """
    t = BondTables(spark, root)
    holdings = materialize(model_holdings(t).select("bond_id", "ticker", "weight"), "holdings")
    calendar = business_calendar(t.market_holidays, calendar_name, start, end).where(
        F.col("is_business") & F.col("dt").between(F.lit(start), F.lit(end)))
    days = calendar.select("dt", F.lag("dt").over(Window.partitionBy(F.lit(0)).orderBy("dt")).alias("previous"))
    bonds = screened_universe(t).join(holdings.select("bond_id"), "bond_id", "left_semi")
    results = materialize(issuer_results(history_rows(t.bond_quotes, bonds, start, end), holdings, days,
                                         calendar_rows(start, end)), "issuer-results")
    dates = [row.dt for row in days.where(F.col("previous").isNotNull()).collect()]  # one row per day
    return tail_losses(results, holdings, dates, percent)
