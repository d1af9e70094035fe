"""Report jobs: index statistics, weight matrices and report bundles.

Matrices pivot on an explicit list of rebalance dates (by default the
market's month-ends of the history window), so Spark needs no extra pass to
discover the columns.  Pivoting is the last step of each plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.numeric import sum_or_zero
from bondlab.functions.text import fixed_text, percent_text
from bondlab.operators.calendar import business_calendar
from bondlab.operators.joins import dates_bound, join_bounded
from bondlab.plans.index import IndexRun
from bondlab.plans.history import WINDOW_END, WINDOW_START
from bondlab.session import checkpoint_dir, store_root
from bondlab.sources.sinks import write_report_bundle
from bondlab.sources.tables import BondTables
from bondlab.plans import index as _index_sql, ratings as _ratings_sql


def rebalance_dates(t: BondTables, calendar_name: str = "HK", start=WINDOW_START,
                    end=WINDOW_END) -> list:
    """Month-ends of the window: one small list, used as pivot columns."""
    cal = business_calendar(t.market_holidays, calendar_name, start, end)
    rows = (cal.where(F.col("is_month_end") & F.col("dt").between(F.lit(start), F.lit(end)))
            .select("dt").orderBy("dt").collect())
    return [r.dt for r in rows]


def column_name(d) -> str:
    return "w_" + d.strftime("%Y_%m_%d")


def pivot_weights(weights: DataFrame, key: str, dates, fill=None) -> DataFrame:
    """``key`` x date matrix of summed weights over the given dates."""
    names = [column_name(d) for d in dates]
    tagged = (weights.where(F.col("dt").isin(*dates))
              .withColumn("_col", F.concat(F.lit("w_"), F.date_format("dt", "yyyy_MM_dd"))))
    matrix = tagged.groupBy(key).pivot("_col", names).agg(F.sum("weight"))
    if fill is not None:
        matrix = matrix.fillna(fill, subset=names)
    return matrix.select(key, *names)


def statistics_of(weights: DataFrame) -> DataFrame:
    """Weighted yield (/100), spread (0 places) and duration (2 places) per date."""
    def wsum(c):
        return sum_or_zero(F.col("weight") * F.col(c))
    return weights.groupBy("dt").agg(
        (wsum("ytm") / F.lit(100.0)).alias("index_yield"),
        F.bround(wsum("z_spread"), 0).alias("spread"),
        F.bround(wsum("oas_duration"), 2).alias("duration"))


def index_statistics(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Per rebalance date, the index's weighted yield, spread and duration."""
    return statistics_of(IndexRun(spark, root, **settings).bond_weights)


def pivot_bond_weights(spark: SparkSession, root: str, dates=None, **settings) -> DataFrame:
    """Bond x rebalance-date index weights, gaps filled with zero."""
    run = IndexRun(spark, root, **settings)
    dates = dates or rebalance_dates(run.t, run.calendar_name, run.start, run.end)
    return pivot_weights(run.bond_weights, "bond_id", dates, fill=0.0)


def pivot_issuer_weights(spark: SparkSession, root: str, dates=None, **settings) -> DataFrame:
    """Issuer x rebalance-date summed weights, gaps left empty."""
    run = IndexRun(spark, root, **settings)
    dates = dates or rebalance_dates(run.t, run.calendar_name, run.start, run.end)
    return pivot_weights(run.bond_weights, "ticker", dates)


def with_sector(t: BondTables, weights: DataFrame) -> DataFrame:
    return weights.join(t.issuers.select("ticker", "sector"), "ticker", "left")


def pivot_sector_weights(spark: SparkSession, root: str, dates=None, **settings) -> DataFrame:
    """Sector x rebalance-date summed weights via each issuer's sector."""
    run = IndexRun(spark, root, **settings)
    dates = dates or rebalance_dates(run.t, run.calendar_name, run.start, run.end)
    return pivot_weights(with_sector(run.t, run.bond_weights), "sector", dates)


def index_report(spark: SparkSession, root: str, dates=None, **settings) -> DataFrame:
    """Index statistics over all rebalance dates; writes them with the bond,
    issuer and sector matrices and the rebased index as one report bundle."""
    run = IndexRun(spark, root, **settings)
    dates = dates or rebalance_dates(run.t, run.calendar_name, run.start, run.end)
    checkpoint_dir(spark)
    weights = run.bond_weights.select("dt", "bond_id", "ticker", "weight", "ytm", "z_spread",
                                      "oas_duration").checkpoint()
    stats = statistics_of(weights)
    names = [column_name(d) for d in dates]
    issuer_matrix = pivot_weights(weights, "ticker", dates)
    tables = {
        "statistics": stats,
        "statistics_display": stats.select(
            "dt", percent_text("index_yield").alias("index_yield"),
            fixed_text("spread", 0).alias("spread"), fixed_text("duration", 2).alias("duration")),
        "issuer_weights_display": issuer_matrix.select(
            "ticker", *[percent_text(c).alias(c) for c in names]),
        "bond_weights": pivot_weights(weights, "bond_id", dates, fill=0.0),
        "issuer_weights": issuer_matrix,
        "sector_weights": pivot_weights(with_sector(run.t, weights), "sector", dates),
        "index_level": run.levels.select("dt", F.col("index_level").alias("index_value")),
    }
    write_report_bundle(tables, f"{store_root(spark, root)}/reports/index_report").collect()
    return stats


def report_bundle_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the snapshot weighting tables together for spreadsheets.

    Writes bond market values, issuer market values, capped issuer weights,
    the issuer ranking, sleeve assignment and consensus ratings under one
    folder; returns the manifest (name, path, rows).
    """
    from bondlab.plans.ratings import consensus_rating
    from bondlab.plans.universe import issuer_market_value, market_value, sleeve_assign
    from bondlab.plans.weighting import capped_weights, issuer_ranking

    tables = {
        "market_value": market_value(spark, root),
        "issuer_market_value": issuer_market_value(spark, root),
        "capped_weights": capped_weights(spark, root),
        "issuer_ranking": issuer_ranking(spark, root),
        "sleeves": sleeve_assign(spark, root),
        "consensus_rating": consensus_rating(spark, root),
    }
    return write_report_bundle(tables, f"{store_root(spark, root)}/reports/bundle")


def turnover_of(weights: DataFrame, dates_bound_rows: int | None = None) -> DataFrame:
    """One-way turnover per rebalance date: half the absolute weight change.

    Each bond weight enters its own date with a plus sign and the next
    rebalance date with a minus sign, so the change per bond is one
    aggregate, with no outer join of consecutive dates.  Bonds that enter
    or leave count in full.  The date map is one row per rebalance date;
    ``dates_bound_rows`` bounds it when the caller knows the window.
    """
    from pyspark.sql import Window

    dates = weights.select("dt").distinct()
    following = (dates.withColumn("next_dt", F.lead("dt").over(
        Window.partitionBy(F.lit(0)).orderBy("dt"))).where(F.col("next_dt").isNotNull()))
    w = weights.select("dt", "bond_id", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    leaving = (join_bounded(w, following, "dt", bound_rows=dates_bound_rows)
               .select(F.col("next_dt").alias("dt"), "bond_id", (-F.col("weight")).alias("weight")))
    later = following.select(F.col("next_dt").alias("dt"))
    change = (w.unionByName(leaving).groupBy("dt", "bond_id")
              .agg(F.sum("weight").alias("change")))
    return (change.groupBy("dt").agg((F.sum(F.abs("change")) / 2).alias("turnover"),
                                     F.count(F.when(F.col("change") != 0, 1)).alias("bonds_changed"))
            .transform(lambda d: join_bounded(d, later, "dt", bound_rows=dates_bound_rows)))


def index_turnover(spark: SparkSession, root: str, **settings) -> DataFrame:
    """One-way turnover of the index at each rebalance after the first."""
    run = IndexRun(spark, root, **settings)
    return turnover_of(run.bond_weights, dates_bound(run.start, run.end)).select(
        "dt", "turnover", "bonds_changed")


def issuer_concentration(spark: SparkSession, root: str, top: int = 10, **settings) -> DataFrame:
    """Herfindahl index and the top issuers' share of capped index weight,
    per rebalance date.  The top-k is a row-number filter (partial before
    the shuffle); the index sum is a map-side-combined aggregate."""
    from pyspark.sql import Window

    issuers = IndexRun(spark, root, **settings).issuer_weights.select("dt", "ticker", "weight")
    hhi = issuers.groupBy("dt").agg(F.sum(F.col("weight") * F.col("weight")).alias("hhi"),
                                    F.count(F.lit(1)).alias("issuers"))
    ranked = issuers.withColumn("_r", F.row_number().over(
        Window.partitionBy("dt").orderBy(F.col("weight").desc(), F.col("ticker"))))
    top_share = (ranked.where(F.col("_r") <= top).groupBy("dt")
                 .agg(F.sum("weight").alias("top_share")))
    return hhi.join(top_share, "dt").select("dt", "issuers", "hhi", "top_share")


def sector_attribution(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Each issuer sector's contribution to the index month-to-date return.

    Per day, the held bonds' ``weight * factor`` terms are summed by the
    issuer's sector (exact ticker match; no sector is a group of its own),
    so the contributions of one day add up to that day's month-to-date
    return.  A sector with a missing term has a null contribution, as the
    index has.  The terms are first combined per (day, issuer) on the map
    side, so a large issuer never reaches the sector join as raw rows.
    """
    run = IndexRun(spark, root, **settings)
    held = run.returns.where(F.col("dt") > F.col("anchor"))
    term = F.col("weight") * F.col("factor")
    per_issuer = held.groupBy("dt", "ticker").agg(
        F.first("prev_month_end").alias("month_end"),
        F.sum("weight").alias("weight"),
        F.sum(term).alias("_sum"),
        F.count(term).alias("_known"),
        F.count(F.lit(1)).alias("bonds"))
    sectors = run.t.issuers.select("ticker", "sector")
    per_sector = (per_issuer.join(sectors, "ticker", "left").groupBy("dt", "sector")
                  .agg(F.first("month_end").alias("month_end"),
                       F.sum("weight").alias("weight"),
                       F.sum("_sum").alias("_sum"),
                       F.sum("_known").alias("_known"),
                       F.sum("bonds").alias("bonds")))
    contribution = F.when(F.col("_known") == F.col("bonds"), F.col("_sum"))
    return per_sector.select("dt", "month_end", "sector", "weight",
                             contribution.alias("contribution"), "bonds")


def index_rating_mix(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Index weight on each rebalance date by the issuer's consensus rating.

    Held bonds (weight above 0) are first summed per (date, issuer) on the
    map side, then labelled with the issuer's consensus offshore score and
    label (15 when unrated) and summed per rating, so one large issuer
    reaches the join as one row per date.  Bonds whose issuer has no
    consensus form a group with a null rating.
    """
    from bondlab.plans.ratings import consensus_rating

    run = IndexRun(spark, root, **settings)
    held = run.bond_weights.where(F.col("weight") > 0)
    per_issuer = held.groupBy("dt", "ticker").agg(F.sum("weight").alias("weight"),
                                                 F.count(F.lit(1)).alias("bonds"))
    ratings = consensus_rating(spark, root).select("ticker", "score", "rating")
    mix = (per_issuer.join(ratings, "ticker", "left").groupBy("dt", "score", "rating")
           .agg(F.sum("weight").alias("weight"), F.sum("bonds").alias("bonds")))
    return mix.select("dt", "score", "rating", "weight", "bonds")


def membership_changes_of(weights: DataFrame, dates_bound_rows: int | None = None) -> DataFrame:
    """Bonds that enter or leave the index at each rebalance after the first.

    A bond enters when it has a positive weight on a rebalance date and had
    none (no row, or 0) on the previous one, and leaves in the opposite
    case.  Each weight is set against the next rebalance date by an append
    and one aggregate per (date, bond), as for turnover, with no outer join.
    """
    from pyspark.sql import Window

    dates = weights.select("dt").distinct()
    following = (dates.withColumn("next_dt", F.lead("dt").over(
        Window.partitionBy(F.lit(0)).orderBy("dt"))).where(F.col("next_dt").isNotNull()))
    held = (weights.where(F.col("weight") > 0)
            .select("dt", "bond_id", "ticker", F.col("weight").alias("weight_after"),
                    F.lit(None).cast("double").alias("weight_before")))
    before = (join_bounded(held, following, "dt", bound_rows=dates_bound_rows)
              .select(F.col("next_dt").alias("dt"), "bond_id", "ticker",
                      F.lit(None).cast("double").alias("weight_after"),
                      F.col("weight_after").alias("weight_before")))
    per_bond = (held.unionByName(before).groupBy("dt", "bond_id")
                .agg(F.max("ticker").alias("ticker"),
                     F.sum("weight_before").alias("weight_before"),
                     F.sum("weight_after").alias("weight_after")))
    change = (F.when(F.col("weight_before").isNull(), F.lit("enter"))
              .when(F.col("weight_after").isNull(), F.lit("leave")))
    later = following.select(F.col("next_dt").alias("dt"))
    return (join_bounded(per_bond.withColumn("change", change).where(F.col("change").isNotNull()),
                         later, "dt", bound_rows=dates_bound_rows)
            .select("dt", "bond_id", "ticker", "change", "weight_before", "weight_after"))


def index_membership_changes(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Bonds entering and leaving the capped index at each rebalance."""
    run = IndexRun(spark, root, **settings)
    return membership_changes_of(run.bond_weights, dates_bound(run.start, run.end))


# Reference SQL (DuckDB, source tables as views) stating what each job returns.
# NaN tests round-trip through text: DuckDB may fold isnan() on a Parquet column
# from min/max statistics that leave NaN values out.

_PIVOT_DATES = ("2018-10-31", "2018-11-30", "2018-12-31", "2019-01-31", "2019-02-28",
                "2019-03-29", "2019-04-30", "2019-05-31", "2019-06-28", "2019-07-31",
                "2019-08-29", "2019-09-30")


def _pivot_sql(key: str, source: str, fill_zero: bool) -> str:
    cells = []
    for d in _PIVOT_DATES:
        cell = f"sum(CASE WHEN dt = DATE '{d}' THEN weight END)"
        if fill_zero:
            cell = f"coalesce({cell}, 0)"
        cells.append(f"{cell} AS w_{d.replace('-', '_')}")
    dates = ", ".join(f"DATE '{d}'" for d in _PIVOT_DATES)
    return (f"SELECT {key}, " + ", ".join(cells) +
            f" FROM {source} WHERE dt IN ({dates}) GROUP BY {key}")


_STATS_SELECT = """
SELECT dt,
  coalesce(sum(CASE WHEN NOT isnan(CAST(CAST(weight * ytm AS VARCHAR) AS DOUBLE)) THEN weight * ytm END), 0) / 100 AS index_yield,
  round_even(coalesce(sum(CASE WHEN NOT isnan(CAST(CAST(weight * z_spread AS VARCHAR) AS DOUBLE)) THEN weight * z_spread END), 0),
             0) AS spread,
  round_even(coalesce(sum(CASE WHEN NOT isnan(CAST(CAST(weight * oas_duration AS VARCHAR) AS DOUBLE))
                               THEN weight * oas_duration END), 0), 2) AS duration
FROM bond_w GROUP BY dt
"""

INDEX_STATISTICS_SQL = f"WITH RECURSIVE {_index_sql._WEIGHTS_CTE} {_STATS_SELECT}"

BOND_WEIGHT_MATRIX_SQL = (f"WITH RECURSIVE {_index_sql._WEIGHTS_CTE} "
                          + _pivot_sql("bond_id", "bond_w", True))

ISSUER_WEIGHT_MATRIX_SQL = (f"WITH RECURSIVE {_index_sql._WEIGHTS_CTE} "
                            + _pivot_sql("ticker", "bond_w", False))

SECTOR_WEIGHT_MATRIX_SQL = (
    f"WITH RECURSIVE {_index_sql._WEIGHTS_CTE}, sector_w AS ("
    "SELECT b.*, i.sector FROM bond_w b LEFT JOIN issuers i ON i.ticker = b.ticker) "
    + _pivot_sql("sector", "sector_w", False))

INDEX_TURNOVER_SQL = f"""
WITH RECURSIVE {_index_sql._WEIGHTS_CTE},
dates AS (SELECT DISTINCT dt FROM bond_w),
nxt AS (SELECT d.dt, min(n.dt) AS next_dt FROM dates d JOIN dates n ON n.dt > d.dt GROUP BY d.dt),
prev AS (SELECT next_dt AS dt, dt AS prev_dt FROM nxt),
now_w AS (SELECT p.dt, w.bond_id, coalesce(w.weight, 0) AS w_now
          FROM prev p JOIN bond_w w ON w.dt = p.dt),
old_w AS (SELECT p.dt, w.bond_id, coalesce(w.weight, 0) AS w_old
          FROM prev p JOIN bond_w w ON w.dt = p.prev_dt),
pairs AS (
  SELECT coalesce(c.dt, o.dt) AS dt, coalesce(c.w_now, 0) - coalesce(o.w_old, 0) AS change
  FROM now_w c FULL JOIN old_w o ON c.dt = o.dt AND c.bond_id = o.bond_id)
SELECT dt, sum(abs(change)) / 2 AS turnover, count(*) FILTER (WHERE change <> 0) AS bonds_changed
FROM pairs WHERE dt IS NOT NULL GROUP BY dt
"""

ISSUER_CONCENTRATION_SQL = f"""
WITH RECURSIVE {_index_sql._WEIGHTS_CTE},
iw AS (SELECT grp AS dt, e AS ticker, w AS weight FROM capped),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY weight DESC, ticker) AS r
           FROM iw)
SELECT dt, count(*) AS issuers, sum(weight * weight) AS hhi,
       sum(CASE WHEN r <= 10 THEN weight END) AS top_share
FROM ranked GROUP BY dt
"""

SECTOR_ATTRIBUTION_SQL = f"""
WITH RECURSIVE {_index_sql._RETURNS_CTE}
SELECT r.dt, any_value(r.prev_month_end) AS month_end, i.sector, sum(r.weight) AS weight,
       CASE WHEN count(r.weight * r.factor) = count(*) THEN sum(r.weight * r.factor) END
         AS contribution,
       count(*) AS bonds
FROM returns r LEFT JOIN issuers i ON i.ticker = r.ticker
WHERE r.dt > r.anchor
GROUP BY r.dt, i.sector
"""

INDEX_RATING_MIX_SQL = f"""
WITH RECURSIVE {_index_sql._WEIGHTS_CTE}, {_ratings_sql._MASTER_SCORES_CTE},
{_ratings_sql._CANONICAL_CTE},
cons AS (SELECT ticker, coalesce(CAST(round_even(avg(score), 0) AS INTEGER), 15) AS score
         FROM master_scores GROUP BY ticker),
held AS (SELECT dt, ticker, weight FROM bond_w WHERE weight > 0)
SELECT h.dt, c.score, k.rating, sum(h.weight) AS weight, count(*) AS bonds
FROM held h LEFT JOIN cons c ON c.ticker = h.ticker LEFT JOIN canon k ON k.score = c.score
GROUP BY h.dt, c.score, k.rating
"""

INDEX_MEMBERSHIP_CHANGES_SQL = f"""
WITH RECURSIVE {_index_sql._WEIGHTS_CTE},
dates AS (SELECT DISTINCT dt FROM bond_w),
prev AS (SELECT d.dt, max(p.dt) AS prev_dt FROM dates d JOIN dates p ON p.dt < d.dt GROUP BY d.dt),
held AS (SELECT dt, bond_id, ticker, weight FROM bond_w WHERE weight > 0),
pairs AS (
  SELECT coalesce(n.dt, p.dt) AS dt, coalesce(n.bond_id, o.bond_id) AS bond_id,
         coalesce(n.ticker, o.ticker) AS ticker, o.weight AS weight_before, n.weight AS weight_after
  FROM (SELECT h.*, pr.prev_dt FROM held h JOIN prev pr USING (dt)) n
  FULL JOIN (SELECT o.*, pr.dt AS next_dt FROM held o JOIN prev pr ON pr.prev_dt = o.dt) o
    ON o.next_dt = n.dt AND o.bond_id = n.bond_id
  LEFT JOIN prev p ON p.prev_dt = o.dt)
SELECT dt, bond_id, ticker, CASE WHEN weight_before IS NULL THEN 'enter' ELSE 'leave' END AS change,
       weight_before, weight_after
FROM pairs WHERE weight_before IS NULL OR weight_after IS NULL
"""

ORACLE_CASES = {
    "index_membership_changes": (index_membership_changes, INDEX_MEMBERSHIP_CHANGES_SQL),
    "index_rating_mix": (index_rating_mix, INDEX_RATING_MIX_SQL),
    "sector_attribution": (sector_attribution, SECTOR_ATTRIBUTION_SQL),
    "index_turnover": (index_turnover, INDEX_TURNOVER_SQL),
    "issuer_concentration": (issuer_concentration, ISSUER_CONCENTRATION_SQL),
    "index_statistics": (index_statistics, INDEX_STATISTICS_SQL),
    "index_report": (index_report, INDEX_STATISTICS_SQL),
    "pivot_bond_weights": (pivot_bond_weights, BOND_WEIGHT_MATRIX_SQL),
    "pivot_issuer_weights": (pivot_issuer_weights, ISSUER_WEIGHT_MATRIX_SQL),
    "pivot_sector_weights": (pivot_sector_weights, SECTOR_WEIGHT_MATRIX_SQL),
}
