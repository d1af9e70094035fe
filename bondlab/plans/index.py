"""The flagship index: monthly rebalanced, issuer-capped, short-dated
high-yield total-return index, and every intermediate table of it.

One lazy plan runs from the quotes to the daily level:

1. panel: price-history rows of live bonds over the yield floor on business
   days of the market calendar, tagged with month-ends (one shuffle by bond);
2. month-end rows: 30/360 tenor screen, issuer market value per date, capped
   issuer weights (closed form, top-k per date), split over bonds;
3. returns: per-bond windows for accrual, base value, factor and held weight;
4. daily aggregate and the chained level (one row per index and day).

Several indices run in one plan by carrying ``index_id`` as a group column;
the price history is built once for the union of their bonds.

Every job here, and every report or portfolio job built on the index, takes
the settings of ``IndexRun`` as keyword arguments: the window (``start``,
``end``), the market calendar, the exclusion lists and so on.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlab.functions.dates import as_date, effective_maturity as eff_maturity
from bondlab.functions.numeric import at_least
from bondlab.operators.calendar import business_calendar, calendar_rows
from bondlab.operators.joins import dates_bound, join_bounded
from bondlab.operators.returns import (INDEX_LIMIT, MAX_DAYS_TO_MATURITY, attach_rebalance_weights,
                                       bond_return_frame, chain_levels, index_mtd,
                                       month_end_weights)
from bondlab.operators.shares import share_of_total as share_op
from bondlab.plans.history import _CALENDAR_CTE, _HISTORY_CTE, WINDOW_END, WINDOW_START, history_rows
from bondlab.plans.universe import SCREEN_INDEX, YIELD_FLOOR, screened_universe
from bondlab.plans.weighting import redistribution_sql
from bondlab.session import materialize
from bondlab.sources.schemas import QUOTE_FIELDS
from bondlab.sources.tables import BondTables

PANEL_ATTRS = ("ticker", "coupon", "amount", "stated_maturity", "yld")
PANEL_COLUMNS = ("bond_id", "ticker", "dt", "month_end", "is_month_end", "px_mid", "coupon",
                 "amount", "stated_maturity", "yld")
HOLDINGS_DATE = _dt.date(2019, 3, 29)


def build_panel(t: BondTables, universe: DataFrame, start=WINDOW_START, end=WINDOW_END,
                calendar_name: str = "HK", floor: float = YIELD_FLOOR,
                group_cols=(), quotes: DataFrame | None = None) -> DataFrame:
    """Business-day price rows of live bonds whose snapshot yield passes.

    ``universe`` has bond master columns with effective_maturity, plus the
    group columns when several indices run together.  Snapshot values apply
    to every date.  ``quotes`` stand in for the quote table if given.  Rows
    are clustered by bond_id.
    """
    g = list(group_cols)
    live = (universe.join(t.bond_snapshot.select("bond_id", "yld"), "bond_id")
            .where(at_least("yld", floor)))
    bonds = live.select("bond_id", "issue_date", "effective_maturity", *PANEL_ATTRS)
    if g:
        bonds = bonds.dropDuplicates(["bond_id"])
    rows = history_rows(t.bond_quotes if quotes is None else quotes, bonds, start, end, attrs=PANEL_ATTRS)
    cal = business_calendar(t.market_holidays, calendar_name, start, end).where(
        F.col("is_business"))
    panel = (join_bounded(rows, cal, "dt", bound_rows=calendar_rows(start, end))
             .where(F.col("dt") < F.col("stated_maturity")))
    if g:
        panel = panel.join(live.select(*g, "bond_id").distinct(), "bond_id")
    return panel.select(*g, *PANEL_COLUMNS, "prev_month_end",
                        *[c for c in QUOTE_FIELDS if c != "px_mid"])


class IndexRun:
    """Lazy tables of one index run (or several, keyed by ``group_cols``)."""

    def __init__(self, spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                 limit: float = INDEX_LIMIT, start=WINDOW_START, end=WINDOW_END,
                 calendar_name: str = "HK", floor: float = YIELD_FLOOR,
                 max_days: int = MAX_DAYS_TO_MATURITY, on_exit: str = "drop",
                 universe: DataFrame | None = None, group_cols=(), groups: int | None = None,
                 exclude_bonds=(), exclude_tickers=(), missing: str = "void",
                 quotes: DataFrame | None = None):
        self.t = BondTables(spark, root)
        self.quotes = quotes
        self.limit = limit
        self.start, self.end = as_date(start), as_date(end)
        self.calendar_name = calendar_name
        self.floor = floor
        self.max_days = max_days
        self.on_exit = on_exit
        self.missing = missing
        self.group_cols = list(group_cols)
        # Number of distinct group values (indices), when the caller knows it.
        self.groups = groups
        self.universe = universe if universe is not None else screened_universe(
            self.t, index_id, exclude_bonds, exclude_tickers)

    def date_within(self, d) -> _dt.date:
        """``d`` as a date; an error if the run's window doesn't hold it."""
        d = as_date(d)
        if not self.start <= d <= self.end:
            raise ValueError(f"{d} is outside the window {self.start} to {self.end}; "
                             "pass start and end to move it")
        return d

    @cached_property
    def panel(self) -> DataFrame:
        """The panel, stored once: weights, returns and reports all read it,
        and the quote scan and fill run a single time.  It is split by
        ``is_month_end`` so that the rebalance steps read only month-end
        rows (about one day in twenty) and only the columns they use."""
        panel = build_panel(self.t, self.universe, self.start, self.end, self.calendar_name,
                            self.floor, self.group_cols, self.quotes)
        return materialize(panel, "index-panel", partition_by=["is_month_end"])

    @cached_property
    def _weights(self) -> tuple[DataFrame, DataFrame]:
        # One solution row per rebalance date and group; without a known
        # group count the join is left to adaptive execution.
        if not self.group_cols:
            bound = dates_bound(self.start, self.end)
        elif self.groups is not None:
            bound = dates_bound(self.start, self.end, per_date=self.groups)
        else:
            bound = None
        return month_end_weights(self.panel, self.limit, self.group_cols, self.max_days, bound)

    @property
    def issuer_weights(self) -> DataFrame:
        return self._weights[0]

    @property
    def bond_weights(self) -> DataFrame:
        return self._weights[1]

    @cached_property
    def returns(self) -> DataFrame:
        weighted = attach_rebalance_weights(self.panel, self.bond_weights, self.group_cols)
        return bond_return_frame(weighted, self.group_cols)

    @cached_property
    def daily(self) -> DataFrame:
        return index_mtd(self.returns, self.group_cols, self.on_exit, self.missing)

    @cached_property
    def levels(self) -> DataFrame:
        return chain_levels(self.daily, self.group_cols)


def daily_panel(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                calendar_name: str = "HK", **settings) -> DataFrame:
    """Business-day prices of live bonds over the yield floor, with month-end."""
    return IndexRun(spark, root, index_id, calendar_name=calendar_name, **settings).panel.select(
        *PANEL_COLUMNS)


def tenor_screen(spark: SparkSession, root: str, max_days: int = MAX_DAYS_TO_MATURITY, **settings) -> DataFrame:
    """Month-end panel rows with 30/360 time to maturity and the 2-year flag."""
    from bondlab.operators.returns import tenor_rows

    rows = tenor_rows(IndexRun(spark, root, **settings).panel, max_days)
    return rows.select("dt", "bond_id", "ticker", "days360", "years_to_maturity",
                       F.col("short_dated").alias("eligible"))


def monthend_bond_weights(spark: SparkSession, root: str, limit: float = INDEX_LIMIT, **settings) -> DataFrame:
    """Each panel bond's index weight on every month-end (0 if not eligible)."""
    return IndexRun(spark, root, limit=limit, **settings).bond_weights.select(
        "dt", "bond_id", "ticker", "market_value", "weight")


def capped_weights_by_date(spark: SparkSession, root: str, limit: float = INDEX_LIMIT, **settings) -> DataFrame:
    """Capped issuer weights per rebalance date over eligible short bonds."""
    return IndexRun(spark, root, limit=limit, **settings).issuer_weights.select(
        "dt", "ticker", "market_value", "raw_weight", "weight")


def cap_breach(spark: SparkSession, root: str, limit: float = INDEX_LIMIT, **settings) -> DataFrame:
    """Per rebalance date: issuer count, largest raw share, breach, feasibility."""
    issuers = IndexRun(spark, root, limit=limit, **settings).issuer_weights
    return (issuers.groupBy("dt").agg(F.count(F.lit(1)).alias("issuers"),
                                      F.max("raw_weight").alias("max_raw_weight"),
                                      F.sum("weight").alias("weight_sum"))
            .withColumn("breach", F.col("max_raw_weight") > F.lit(limit))
            .withColumn("feasible", F.col("issuers") * F.lit(limit) >= F.lit(1.0))
            .select("dt", "issuers", "max_raw_weight", "breach", "feasible", "weight_sum"))


def share_of_total(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Each eligible bond's share of its rebalance date's market value."""
    run = IndexRun(spark, root, **settings)
    rows = run.bond_weights.where(F.col("market_value").isNotNull())
    return share_op(rows.select("dt", "bond_id", "market_value"), "market_value", ["dt"],
                    groups_bound=dates_bound(run.start, run.end))


def holdings_on_date(spark: SparkSession, root: str, d=HOLDINGS_DATE, **settings) -> DataFrame:
    """Bonds held with positive weight on one rebalance date."""
    run = IndexRun(spark, root, **settings)
    on_date = F.col("dt") == F.lit(run.date_within(d))
    return (run.bond_weights.where(on_date & (F.col("weight") > 0))
            .select("bond_id", "ticker", "weight"))


def weights_as_of(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Each held bond's weight on every panel day, from the last rebalance
    strictly before that day."""
    r = IndexRun(spark, root, **settings).returns
    return (r.where(F.col("dt") > F.col("anchor"))
            .select("bond_id", "dt", F.col("base_dt").alias("rebalance_dt"), "weight"))


def accrued_interest(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Clean price plus 30/360 coupon accrued since the bond's anchor, its
    first month-end in the weights, on every panel day from it."""
    r = IndexRun(spark, root, **settings).returns
    return (r.where(F.col("dt") >= F.col("anchor"))
            .select("bond_id", "dt", "anchor", "accrued", "value"))


def bond_mtd_return(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Each bond's month-to-date gross factor over its previous month-end."""
    r = IndexRun(spark, root, **settings).returns
    return r.where(F.col("dt") > F.col("anchor")).select("bond_id", "dt", "base_dt", "factor")


def index_mtd_return(spark: SparkSession, root: str, on_exit: str = "drop", **settings) -> DataFrame:
    """Index month-to-date gross return per day and the weight it covers."""
    return IndexRun(spark, root, on_exit=on_exit, **settings).daily.select(
        "dt", "month_end", "mtd_return", "weight_covered")


def return_gaps(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Held bonds without a usable return, per day and cause, with their weight.

    Bonds of the last rebalance with no price row on the day have matured or
    lack a price; they only lower the covered weight.  Bonds with a row but no
    coupon or another unusable value void the day's index return, unless the
    index runs with ``missing="skip"``.
    """
    run = IndexRun(spark, root, **settings)
    term = F.col("weight") * F.col("factor")
    cause = F.when(F.col("coupon").isNull(), "no_coupon").when(term.isNull() | F.isnan(term), "bad_value")
    present = run.returns.where(F.col("dt") > F.col("anchor")).select(
        "dt", F.col("prev_month_end").alias("month_end"), "weight", cause.alias("cause"))
    days = run.panel.select(F.col("dt").alias("day"), F.col("prev_month_end").alias("dt")).distinct()
    due = join_bounded(run.bond_weights.select("dt", "bond_id", "weight", "stated_maturity"), days, "dt",
                       bound_rows=dates_bound(run.start, run.end))
    seen = run.panel.select(F.col("dt").alias("day"), "bond_id")
    absent = due.join(seen, ["day", "bond_id"], "left_anti").select(
        F.col("day").alias("dt"), F.col("dt").alias("month_end"), "weight",
        F.when(F.col("stated_maturity") <= F.col("day"), "matured").otherwise("no_price").alias("cause"))
    return (present.where(F.col("cause").isNotNull()).unionByName(absent).groupBy("dt", "cause")
            .agg(F.first("month_end").alias("month_end"), F.count(F.lit(1)).alias("bonds"),
                 F.sum("weight").alias("weight"))
            .withColumn("voids_return", F.col("cause").isin("no_coupon", "bad_value")))


def total_return_index(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                       limit: float = INDEX_LIMIT, start=WINDOW_START, end=WINDOW_END,
                       on_exit: str = "drop", **settings) -> DataFrame:
    """Daily level (base 100) of the monthly rebalanced, capped index."""
    run = IndexRun(spark, root, index_id, limit, start, end, on_exit=on_exit, **settings)
    return run.levels.select("dt", "month_end", "mtd_return", "weight_covered", "index_level")


def multi_index_returns(spark: SparkSession, root: str, limit: float = INDEX_LIMIT,
                        start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Total-return levels of every parent index at once, one plan."""
    t = BondTables(spark, root)
    members = t.index_members.select("index_id", "bond_id").distinct()
    universe = (t.bond_master.join(members, "bond_id")
                .withColumn("effective_maturity", eff_maturity()))
    # The number of parent indices bounds the per-date capping tables.
    n_indices = t.index_members.select("index_id").distinct().count()
    run = IndexRun(spark, root, limit=limit, start=start, end=end, universe=universe,
                   group_cols=["index_id"], groups=n_indices)
    return run.levels.select("index_id", "dt", "month_end", "mtd_return", "weight_covered",
                             "index_level")


def rebased_index_series(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The index on a base of 100 in date order with its daily change.

    One row per day, so the date-ordered window is bounded by the calendar.
    """
    levels = total_return_index(spark, root, **settings)
    order = Window.partitionBy(F.lit(0)).orderBy("dt")
    return levels.select(
        F.row_number().over(order).alias("position"), "dt",
        F.col("index_level").alias("level"),
        (F.try_divide(F.col("index_level"), F.lag("index_level").over(order)) - 1)
        .alias("daily_change"))


def index_drawdown(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The index level beside its running peak and the drawdown from it.

    peak_level is the highest level on or before the day (days with no
    level are skipped); drawdown = level / peak - 1, null on a day without a
    level.  One row per day, so the date-ordered window is bounded by the
    calendar.
    """
    return drawdown_of(total_return_index(spark, root, **settings))


def drawdown_of(levels: DataFrame) -> DataFrame:
    """(dt, index_level, peak_level, drawdown) from one row per day."""
    upto = (Window.partitionBy(F.lit(0)).orderBy("dt")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peak = F.max("index_level").over(upto)
    return levels.select("dt", "index_level", peak.alias("peak_level")).withColumn(
        "drawdown", F.try_divide(F.col("index_level"), F.col("peak_level")) - 1)


# Reference SQL (DuckDB, source tables as views) stating what each job returns.
# NaN tests round-trip through text: DuckDB may fold isnan() on a Parquet column
# from min/max statistics that leave NaN values out.


def days360_sql(a: str, b: str) -> str:
    """30/360 bond-basis days from date expression ``a`` to ``b``."""
    d1 = f"least(day({a}), 30)"
    d2 = f"(CASE WHEN day({b}) = 31 AND least(day({a}), 30) = 30 THEN 30 ELSE day({b}) END)"
    return (f"(360 * (year({b}) - year({a})) + 30 * (month({b}) - month({a})) "
            f"+ {d2} - {d1})")


_PANEL_CTE = f"""{_HISTORY_CTE}, {_CALENDAR_CTE},
live AS (
  SELECT m.bond_id, m.ticker, m.coupon, m.amount, m.stated_maturity, s.yld
  FROM bond_master m JOIN bond_snapshot s USING (bond_id)
  WHERE m.bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')
    AND s.yld IS NOT NULL AND NOT isnan(CAST(CAST(s.yld AS VARCHAR) AS DOUBLE)) AND s.yld >= 4),
panel AS (
  SELECT h.bond_id, l.ticker, h.dt, c.month_end, c.is_month_end, c.prev_month_end, h.px_mid,
         l.coupon, l.amount, l.stated_maturity, l.yld, h.ytm, h.z_spread, h.oas_duration
  FROM history h JOIN live l USING (bond_id) JOIN cal c USING (dt)
  WHERE c.is_business AND h.dt < l.stated_maturity)"""

def month_end_weights_sql(panel: str = "panel", group: str = "", limit: str = "0.05") -> str:
    """CTE text from ``panel`` rows to ``bond_w``: the tenor screen, the
    capping loop per (group, date) and the split over bonds."""
    grp = f"{{'g': {group}, 'dt': dt}}" if group else "dt"
    vgrp = f"{{'g': v.{group}, 'dt': v.dt}}" if group else "v.dt"
    return f"""
me AS (
  SELECT p.*, CAST({days360_sql("p.dt", "p.stated_maturity")} AS INTEGER) AS days360
  FROM {panel} p WHERE p.is_month_end),
me_flags AS (
  SELECT *, coalesce(days360 <= 720, false) AS short_dated,
         coalesce(days360 <= 720, false) AND px_mid IS NOT NULL
           AND NOT isnan(CAST(CAST(px_mid AS VARCHAR) AS DOUBLE)) AND amount IS NOT NULL AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) AS eligible
  FROM me),
me_values AS (SELECT *, CASE WHEN eligible THEN px_mid * amount / 100 END AS market_value
              FROM me_flags),
ents AS (SELECT {grp} AS grp, ticker AS e, sum(market_value) AS cap FROM me_values
         WHERE eligible AND ticker IS NOT NULL GROUP BY ALL),
{redistribution_sql("ents", limit)},
bond_w AS (
  SELECT v.*, CASE WHEN v.eligible AND v.ticker IS NOT NULL THEN v.market_value * c.w / nullif(c.cap, 0) ELSE 0 END
           AS weight
  FROM me_values v LEFT JOIN capped c ON c.grp = {vgrp} AND c.e = v.ticker)"""


_WEIGHTS_CTE = f"{_PANEL_CTE}, {month_end_weights_sql()}"

_RETURNS_CTE = f"""{_WEIGHTS_CTE},
weighted AS (
  SELECT p.*, b.weight AS rebalance_weight FROM panel p
  LEFT JOIN bond_w b ON b.bond_id = p.bond_id AND b.dt = p.dt),
r1 AS (SELECT *, min(CASE WHEN is_month_end THEN dt END) OVER (PARTITION BY bond_id) AS anchor
       FROM weighted),
r2 AS (SELECT *, CASE WHEN dt >= anchor
                      THEN coupon * {days360_sql("anchor", "dt")} / 360.0 END AS accrued FROM r1),
r3 AS (SELECT *, CASE WHEN dt >= anchor THEN px_mid + accrued END AS value FROM r2),
returns AS (
  SELECT d.*, e.dt AS base_dt, d.value / nullif(e.value, 0) AS factor, e.rebalance_weight AS weight
  FROM r3 d ASOF LEFT JOIN (SELECT * FROM r3 WHERE is_month_end) e
    ON d.bond_id = e.bond_id AND d.dt > e.dt),
daily AS (
  SELECT dt, any_value(prev_month_end) AS month_end, any_value(is_month_end) AS is_month_end,
         CASE WHEN count(weight * factor) = count(*) THEN sum(weight * factor) END AS mtd_return,
         sum(weight) AS weight_covered
  FROM returns WHERE dt > anchor GROUP BY dt),
levels AS (
  SELECT *, 100 * mtd_return * CASE
      WHEN count(CASE WHEN is_month_end THEN 1 END) OVER w
           = count(CASE WHEN is_month_end THEN mtd_return END) OVER w
      THEN coalesce(product(CASE WHEN is_month_end THEN mtd_return END) OVER w, 1) END
      AS index_level
  FROM daily
  WINDOW w AS (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

LIVE_BUSINESS_DAY_PANEL_SQL = f"""
WITH {_PANEL_CTE}
SELECT bond_id, ticker, dt, month_end, is_month_end, px_mid, coupon, amount, stated_maturity, yld
FROM panel
"""

MONTH_END_TENOR_SQL = f"""
WITH RECURSIVE {_WEIGHTS_CTE}
SELECT dt, bond_id, ticker, days360, days360 / 360.0 AS years_to_maturity,
       short_dated AS eligible
FROM me_flags
"""

MONTH_END_BOND_WEIGHTS_SQL = f"""
WITH RECURSIVE {_WEIGHTS_CTE}
SELECT dt, bond_id, ticker, market_value, weight FROM bond_w
"""

ISSUER_WEIGHTS_BY_DATE_SQL = f"""
WITH RECURSIVE {_WEIGHTS_CTE}
SELECT grp AS dt, e AS ticker, cap AS market_value, raw_w AS raw_weight, w AS weight FROM capped
"""

CAP_BREACH_BY_DATE_SQL = f"""
WITH RECURSIVE {_WEIGHTS_CTE}
SELECT grp AS dt, count(*) AS issuers, max(raw_w) AS max_raw_weight,
       max(raw_w) > 0.05 AS breach, count(*) * 0.05 >= 1 AS feasible, sum(w) AS weight_sum
FROM capped GROUP BY grp
"""

ELIGIBLE_VALUE_SHARE_SQL = f"""
WITH RECURSIVE {_WEIGHTS_CTE}
SELECT dt, bond_id, market_value,
       market_value / nullif(sum(market_value) OVER (PARTITION BY dt), 0) AS share
FROM bond_w WHERE market_value IS NOT NULL
"""

POSITIVE_HOLDINGS_SQL = f"""
WITH RECURSIVE {_WEIGHTS_CTE}
SELECT bond_id, ticker, weight FROM bond_w WHERE dt = DATE '2019-03-29' AND weight > 0
"""

HELD_WEIGHTS_SQL = f"""
WITH RECURSIVE {_RETURNS_CTE}
SELECT bond_id, dt, base_dt AS rebalance_dt, weight FROM returns WHERE dt > anchor
"""

ACCRUED_VALUE_SQL = f"""
WITH RECURSIVE {_RETURNS_CTE}
SELECT bond_id, dt, anchor, accrued, value FROM returns WHERE dt >= anchor
"""

BOND_MTD_FACTOR_SQL = f"""
WITH RECURSIVE {_RETURNS_CTE}
SELECT bond_id, dt, base_dt, factor FROM returns WHERE dt > anchor
"""

INDEX_MTD_RETURN_SQL = f"""
WITH RECURSIVE {_RETURNS_CTE}
SELECT dt, month_end, mtd_return, weight_covered FROM daily
"""

INDEX_LEVEL_SQL = f"""
WITH RECURSIVE {_RETURNS_CTE}
SELECT dt, month_end, mtd_return, weight_covered, index_level FROM levels
"""

REBASED_LEVEL_SQL = f"""
WITH RECURSIVE {_RETURNS_CTE}
SELECT CAST(row_number() OVER (ORDER BY dt) AS INTEGER) AS position, dt,
       index_level AS level, index_level / lag(index_level) OVER (ORDER BY dt) - 1 AS daily_change
FROM levels
"""

INDEX_DRAWDOWN_SQL = f"""
WITH RECURSIVE {_RETURNS_CTE},
peaks AS (SELECT dt, index_level,
                 max(index_level) OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND CURRENT ROW) AS peak_level
          FROM levels)
SELECT dt, index_level, peak_level, index_level / peak_level - 1 AS drawdown FROM peaks
"""
