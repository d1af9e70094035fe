"""Monthly index return from the payments that bonds really made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlab.functions.dates import days360
from bondlab.functions.numeric import at_least, market_value, usable
from bondlab.operators.calendar import business_calendar
from bondlab.operators.joins import dates_bound, join_bounded
from bondlab.operators.returns import (INDEX_LIMIT, MAX_DAYS_TO_MATURITY, compounded, issuer_weights_by_date,
                                       split_to_bonds)
from bondlab.plans.history import WINDOW_END, WINDOW_START, history_rows
from bondlab.plans.universe import YIELD_FLOOR, screened_universe
from bondlab.session import materialize
from bondlab.sources.tables import BondTables


def payments_up_to(dates: DataFrame, flows: DataFrame) -> DataFrame:
    """Add to every (bond, date) what the bond has paid up to that date.

    ``dates`` has one row per bond and date, with ``issue_date``.  Adds
    ``coupons`` (their sum), ``unfixed`` (how many have no amount),
    ``redemption`` (null before it) and ``accrued``: the part of the next
    coupon earned since the last one, or since issue; 0 once redeemed, and
    null if the next coupon is not known.  Repeated payments count once.
    """
    paid = flows.dropDuplicates(["bond_id", "pay_date", "flow"]).select(
        "bond_id", F.col("pay_date").alias("dt"), F.struct("flow", "amount", "pay_date").alias("_flow"))
    rows = dates.withColumn("_asked", F.lit(True)).unionByName(
        paid.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
    # A payment on the date itself has been made, so payments come first.
    order = Window.partitionBy("bond_id").orderBy("dt", "_asked")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    coupon = F.when(F.col("_flow.flow") == "coupon", F.col("_flow"))
    known = (rows.withColumn("coupons", F.coalesce(F.sum(coupon["amount"]).over(before), F.lit(0.0)))
             .withColumn("unfixed", F.count(F.when(coupon.isNotNull() & coupon["amount"].isNull(), 1)).over(before))
             .withColumn("redemption", F.last(F.when(F.col("_flow.flow") == "redemption", F.col("_flow.amount")), True)
                         .over(before))
             .withColumn("_last", F.last(coupon["pay_date"], True).over(before))
             .withColumn("_next", F.first(coupon, True).over(after)).where("_asked"))
    since = F.coalesce("_last", "issue_date")
    earned = F.col("_next.amount") * F.try_divide(days360(since, "dt"), days360(since, F.col("_next.pay_date")))
    return known.withColumn("accrued", F.when(F.col("redemption").isNotNull(), 0.0).otherwise(earned)).select(
        *dates.columns, "coupons", "unfixed", "redemption", "accrued")


def monthly_parts(rows: DataFrame) -> DataFrame:
    """Price and coupon return of every bond from each month-end to the next."""
    series = Window.partitionBy("bond_id").orderBy("dt")

    def after(name: str) -> Column:
        return F.lead(name).over(series)

    cost = F.col("px_mid") + F.col("accrued")
    gained = F.when(F.col("_unfixed") == F.col("unfixed"), F.col("_coupons") - F.col("coupons")
                    + F.col("_accrued") - F.col("accrued"))
    nexts = {f"_{c}": after(c) for c in ("dt", "px_mid", "coupons", "unfixed", "redemption", "accrued")}
    end = F.coalesce("_redemption", F.when(usable("_px_mid"), F.col("_px_mid")))
    return rows.withColumns(nexts).where(F.col("_dt").isNotNull()).withColumns({
        "price_part": F.try_divide(end - F.col("px_mid"), cost), "coupon_part": F.try_divide(gained, cost)})


def cash_return_index(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END, limit: float = INDEX_LIMIT,
                      floor: float = YIELD_FLOOR, max_days: int = MAX_DAYS_TO_MATURITY,
                      calendar_name: str = "HK") -> DataFrame:
    """Monthly return and level of the index, split into price and coupons.

    Bonds are chosen by their yield on each month-end, not by today's, and
    weighted under the issuer cap.  A redemption pays out like a sale.  Bonds
    with an unknown part are left out; ``covered`` is the others' weight.
    """
    t = BondTables(spark, root)
    universe = screened_universe(t).select("bond_id", "ticker", "amount", "issue_date", "effective_maturity")
    calendar = business_calendar(t.market_holidays, calendar_name, start, end).where(
        F.col("is_month_end") & F.col("dt").between(F.lit(start), F.lit(end)))
    dates, bound = [row.dt for row in calendar.select("dt").orderBy("dt").collect()], dates_bound(start, end)
    every = universe.withColumn("dt", F.explode(F.array(*map(F.lit, dates)).cast("array<date>")))
    prices = join_bounded(history_rows(t.bond_quotes, universe, start, end).select("bond_id", "dt", "px_mid", "ytm"),
                          calendar.select("dt"), "dt", "left_semi", bound_rows=bound)
    rows = payments_up_to(every.join(prices, ["bond_id", "dt"], "left"), t.table("bond_cash_flows"))
    left = days360("dt", "effective_maturity")
    held = materialize(monthly_parts(rows).withColumn("eligible", F.coalesce(
        usable("px_mid") & at_least("ytm", floor) & usable("amount") & left.between(1, max_days), F.lit(False))).where(
        "eligible AND ticker IS NOT NULL").withColumn("market_value", market_value("px_mid", "amount")), "held-bonds")
    weighted = split_to_bonds(held, issuer_weights_by_date(held, limit, groups_bound=bound))
    known = usable("price_part") & usable("coupon_part")
    daily = weighted.groupBy(F.col("_dt").alias("dt")).agg(
        F.coalesce(F.sum(F.when(known, F.col("weight"))), F.lit(0.0)).alias("covered"),
        *(F.sum(F.when(known, F.col("weight") * F.col(f"{p}_part"))).alias(f"_{p}") for p in ("price", "coupon")))
    months = calendar.where(F.col("dt") > F.lit(dates[0])).select("dt").join(daily, "dt", "left").withColumn(
        "covered", F.coalesce("covered", F.lit(0.0))).withColumns(
        {f"{p}_return": F.try_divide(F.col(f"_{p}"), F.col("covered")) for p in ("price", "coupon")}).withColumn(
        "total_return", F.col("price_return") + F.col("coupon_return"))
    growth = F.col("total_return") + 1
    chain = compounded(growth, F.lit(True), Window.partitionBy(F.lit(0)).orderBy("dt"))
    return months.withColumn("index_level", 100 * growth * chain).select(
        "dt", "price_return", "coupon_return", "total_return", "covered", "index_level")
