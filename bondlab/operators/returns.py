"""Month-end weights and the chained total-return index.

Notation, for bond ``b`` and panel day ``t`` (business days only):

* month-end rows are the panel rows dated on their month's last business day;
  each rebalances the index with capped issuer weights split over bonds;
* the bond's ``anchor`` is its first month-end row: it enters the weights
  there, and its coupon accrues from that day;
* ``V(b, t) = px_mid + coupon * days360(anchor, t) / 360``; accrual never
  resets;
* the bond's factor on ``t`` is ``V(b, t) / V(b, base)``, ``base`` being its
  latest month-end row strictly before ``t``, so a month-end day still uses
  the previous base;
* the held weight on ``t`` is the bond's weight at its latest month-end row
  strictly before ``t``;
* ``R(t) = sum of weight * factor`` (null if any term is null), and the
  level is ``100 * R(t) * product of R(e) over month-end days e < t``.

Every per-bond step is a window over ``group + bond_id`` in date order, and
every per-day step an aggregate with map-side combine, so a large issuer or
a large index date never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from bondlab.functions.dates import days360
from bondlab.functions.numeric import market_value, strict_sum, usable
from bondlab.operators.capping import cap_weights

INDEX_LIMIT = 0.05
MAX_DAYS_TO_MATURITY = 720


def tenor_rows(panel: DataFrame, max_days: int = MAX_DAYS_TO_MATURITY) -> DataFrame:
    """Month-end panel rows with 30/360 days to maturity and eligibility.

    A row is eligible when at most ``max_days`` remain (inclusive) and its
    mid price and amount are known; only eligible rows carry a market value.
    """
    rows = (panel.where(F.col("is_month_end"))
            .withColumn("days360", days360("dt", "stated_maturity"))
            .withColumn("years_to_maturity", F.col("days360") / F.lit(360.0))
            .withColumn("short_dated", F.coalesce(F.col("days360") <= max_days, F.lit(False))))
    eligible = F.col("short_dated") & usable("px_mid") & usable("amount")
    return (rows.withColumn("eligible", eligible)
            .withColumn("market_value",
                        F.when(eligible, market_value("px_mid", "amount"))))


def issuer_weights_by_date(month_end: DataFrame, limit: float = INDEX_LIMIT,
                           group_cols=(), groups_bound: int | None = None) -> DataFrame:
    """Capped issuer weights per rebalance date over eligible month-end rows.

    A bond without a ticker belongs to no issuer and takes no part.
    ``groups_bound`` bounds the number of (group, date) pairs when known.
    """
    g = list(group_cols)
    issuers = (month_end.where(F.col("eligible") & F.col("ticker").isNotNull())
               .groupBy(*g, "dt", "ticker")
               .agg(F.sum("market_value").alias("market_value")))
    return cap_weights(issuers, limit, group_cols=[*g, "dt"], groups_bound=groups_bound)


def split_to_bonds(month_end: DataFrame, issuer_weights: DataFrame, group_cols=()) -> DataFrame:
    """Bond weight = issuer weight * bond value / issuer value; bonds that
    are not eligible or have no issuer get 0.

    Joined on (group, dt, ticker); adaptive execution broadcasts the issuer
    table when small and splits a hot issuer's partition otherwise.
    """
    g = list(group_cols)
    issuer = issuer_weights.select(*g, "dt", "ticker",
                                   F.col("market_value").alias("issuer_value"),
                                   F.col("weight").alias("issuer_weight"))
    joined = month_end.join(issuer, [*g, "dt", "ticker"], "left")
    weight = F.when(F.col("eligible") & F.col("ticker").isNotNull(),
                    F.try_divide(F.col("market_value") * F.col("issuer_weight"),
                                 F.col("issuer_value"))).otherwise(F.lit(0.0))
    return joined.withColumn("weight", weight).drop("issuer_value", "issuer_weight")


def month_end_weights(panel: DataFrame, limit: float = INDEX_LIMIT, group_cols=(),
                      max_days: int = MAX_DAYS_TO_MATURITY,
                      groups_bound: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(issuer weights by date, bond weights on every month-end panel row)."""
    month_end = tenor_rows(panel, max_days)
    issuers = issuer_weights_by_date(month_end, limit, group_cols, groups_bound)
    return issuers, split_to_bonds(month_end, issuers, group_cols)


def attach_rebalance_weights(panel: DataFrame, bond_weights: DataFrame,
                             group_cols=()) -> DataFrame:
    """Panel rows with ``rebalance_weight`` set on month-end rows.

    ``bond_weights`` are the panel's own month-end rows with their weight,
    so the other panel rows are appended to them instead of joining the
    whole panel on (bond, day): the per-bond windows that follow then
    shuffle the panel once.
    """
    cols = panel.columns
    month_end = bond_weights.select(*cols, F.col("weight").alias("rebalance_weight"))
    others = (panel.where(~F.col("is_month_end"))
              .withColumn("rebalance_weight", F.lit(None).cast("double")))
    return others.unionByName(month_end)


def bond_return_frame(panel: DataFrame, group_cols=(), held=("weight",)) -> DataFrame:
    """Per panel row: anchor, accrued, value, base, factor and held weights.

    ``panel`` needs bond_id, dt, px_mid, coupon, is_month_end and, for each
    name in ``held``, ``rebalance_<name>``, which is set on month-end rows.
    Adds anchor, accrued and value (rows from the anchor on), and base_dt,
    factor and the held weights (rows after it).
    """
    keys = [*group_cols, "bond_id"]
    whole = Window.partitionBy(*keys)
    before = Window.partitionBy(*keys).orderBy("dt").rowsBetween(
        Window.unboundedPreceding, -1)
    me = F.col("is_month_end")
    frame = panel.withColumn("anchor", F.min(F.when(me, F.col("dt"))).over(whole))
    since_anchor = F.col("dt") >= F.col("anchor")
    accrued = F.col("coupon") * days360("anchor", "dt") / F.lit(360.0)
    frame = (frame.withColumn("accrued", F.when(since_anchor, accrued))
             .withColumn("value", F.when(since_anchor, F.col("px_mid") + F.col("accrued"))))
    # The bond's latest month-end row before the day, null up to the anchor.
    base = F.last(F.when(me, F.struct("dt", "value", *(F.col(f"rebalance_{w}").alias(w) for w in held))),
                  ignorenulls=True).over(before)
    return (frame.withColumn("_base", base)
            .withColumn("base_dt", F.col("_base.dt"))
            .withColumn("factor", F.try_divide(F.col("value"), F.col("_base.value")))
            .withColumns({w: F.col(f"_base.{w}") for w in held})
            .drop("_base"))


def index_mtd(returns: DataFrame, group_cols=(), on_exit: str = "drop",
              missing: str = "void") -> DataFrame:
    """Per day: mtd_return = sum(weight * factor), strict; weight_covered.

    ``on_exit='drop'`` leaves the weight of bonds that left the panel out of
    the day's return; ``'renormalize'`` divides by the covered weight.
    ``missing='void'`` makes a day's return null when any bond's term is
    missing; ``'skip'`` leaves such terms out and divides by the weight of the
    others, which then is the ``weight_covered``.
    """
    if missing not in ("void", "skip"):
        raise ValueError("missing must be 'void' or 'skip'")
    if on_exit not in ("drop", "renormalize"):
        raise ValueError("on_exit must be 'drop' or 'renormalize'")
    g = list(group_cols)
    held = returns.where(F.col("dt") > F.col("anchor"))
    if missing == "skip":
        term = F.col("weight") * F.col("factor")
        known = term.isNotNull() & ~F.isnan(term)
        held = held.withColumns({c: F.when(known, F.col(c)).otherwise(0.0) for c in ("weight", "factor")})
    daily = held.groupBy(*g, "dt").agg(
        F.first("prev_month_end").alias("month_end"),
        F.first("is_month_end").alias("is_month_end"),
        strict_sum(F.col("weight") * F.col("factor")).alias("mtd_return"),
        F.sum("weight").alias("weight_covered"))
    if on_exit == "renormalize" or missing == "skip":
        daily = daily.withColumn("mtd_return",
                                 F.try_divide(F.col("mtd_return"), F.col("weight_covered")))
    return daily


def chain_levels(daily: DataFrame, group_cols=(), base: float = 100.0) -> DataFrame:
    """index_level = base * R(t) * product of month-end R(e), e < t.

    A null month-end factor makes every later level null.  The window sees
    one row per index and day.
    """
    g = list(group_cols)
    spec = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    chain = compounded(F.col("mtd_return"), F.col("is_month_end"), spec.orderBy("dt"))
    return daily.withColumn("index_level", F.lit(base) * F.col("mtd_return") * chain)


def compounded(factor: Column, counts: Column, by_date: WindowSpec) -> Column:
    """Product of ``factor`` over the earlier rows that count; 1 if there are
    none, and null once one of them is null."""
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    counted = F.when(counts, factor)
    complete = F.count(F.when(counts, F.lit(1))).over(before) == F.count(counted).over(before)
    return F.when(complete, F.coalesce(F.product(counted).over(before), F.lit(1.0)))


def side_levels(frame: DataFrame, sides: dict[str, Column], base: float = 100.0) -> DataFrame:
    """Returns and levels of several portfolios over the same bond factors.

    ``frame`` comes from ``bond_return_frame`` with one held weight per side,
    under the side's name.  ``sides`` also says which panel rows belong to
    each side's universe.  A side's month-to-date return is the weighted mean
    factor of the bonds that it held at the last month-end and that have a
    usable factor: the others, such as matured ones, are left out and the
    rest is scaled up.  Columns per side: ``<side>_return`` (null if no bond
    is left), ``<side>_covered`` (the weight used) and ``<side>_level``.

    One row per day after the first month-end of the panel.
    """
    from_last = F.col("base_dt") == F.col("prev_month_end")
    terms = []
    for side, member in sides.items():
        used = from_last & (F.col(side) > 0) & usable("factor") & member
        terms += [F.sum(F.when(used, F.col(side) * F.col("factor"))).alias(f"_{side}_sum"),
                  F.coalesce(F.sum(F.when(used, F.col(side))), F.lit(0.0)).alias(f"{side}_covered"),
                  F.max(member).alias(f"_{side}_open")]
    daily = frame.groupBy("dt").agg(F.first("prev_month_end").alias("month_end"),
                                    F.first("is_month_end").alias("is_month_end"), *terms)
    # One row per day from here on.
    by_date, every = Window.partitionBy(F.lit(0)).orderBy("dt"), Window.partitionBy(F.lit(0))
    out = daily.withColumn("_first", F.min(F.when(F.col("is_month_end"), F.col("dt"))).over(every))
    for side in sides:
        month_end = F.col("is_month_end") & F.col(f"_{side}_open")
        factor = F.try_divide(F.col(f"_{side}_sum"), F.col(f"{side}_covered"))
        out = (out.withColumn(f"{side}_return", factor)
               .withColumn("_entry", F.min(F.when(month_end, F.col("dt"))).over(every))
               .withColumn(f"{side}_level", F.lit(base) * F.col(f"{side}_return") * compounded(
                   F.col(f"{side}_return"), month_end & (F.col("dt") > F.col("_entry")), by_date)))
    return out.where(F.col("dt") > F.col("_first"))
