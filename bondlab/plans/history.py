"""Quote ingest and price-history jobs.

``price_history`` is the dense daily history of the universe: for each bond
and calendar day of the window, the latest quote on or before that day from
the first price source, with the whole series replaced by the second source
when the first has any gap.  It is stored partitioned by day, so a trailing
refresh replaces exactly its window's days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.dates import as_date, effective_maturity as eff_maturity, trailing_window
from bondlab.operators.calendar import business_calendar as build_calendar, calendar_rows
from bondlab.operators.joins import join_bounded
from bondlab.operators.history import (FIRST_SOURCE, QUOTE_KEY, SECOND_SOURCE, choose_source, fill_forward,
                                       filled_source, flag_gaps, latest_per_key, life_spans, reduce_seed,
                                       spread_rows, within_life)
from bondlab.plans.universe import SCREEN_INDEX, screened_universe
from bondlab.session import materialize, store_root
from bondlab.sources.schemas import QUOTE_FIELDS
from bondlab.sources.sinks import (clear_partition, file_version, is_folder, overwrite_table,
                                   replace_partitions, table_exists)
from bondlab.sources.tables import BondTables

WINDOW_START = _dt.date(2018, 10, 1)
WINDOW_END = _dt.date(2019, 9, 30)
LATE_CUTOFF = _dt.datetime(2019, 9, 1, tzinfo=_dt.timezone.utc)
# Files of a history that is stored by bond; more of them make an update rewrite less.
HISTORY_BUCKETS = 32
HISTORY_COLUMNS = ("bond_id", "dt", *QUOTE_FIELDS)
QUOTE_COLUMNS = ("bond_id", "src", "dt", *QUOTE_FIELDS, "loaded_at")


def history_rows(quotes: DataFrame, bonds: DataFrame, start=WINDOW_START, end=WINDOW_END,
                 attrs=()) -> DataFrame:
    """Price-history rows after the whole-series source fallback.

    ``bonds`` needs bond_id, issue_date, effective_maturity and ``attrs``.
    """
    spans = life_spans(bonds.select("bond_id", "issue_date", "effective_maturity", *attrs), start, end)
    # One row per bond: stored, since both the quotes and the days are chosen by it.
    chosen = materialize(choose_source(quotes, spans, start, end), "chosen-sources")
    filled = filled_source(quotes, chosen, start, end, attrs)
    return filled.where((F.col("src") == FIRST_SOURCE) | F.col("px_mid").isNotNull())


def _first_source_history(spark, root, index_id, start, end):
    """Filled rows of the universe's first source, with per-bond gap_days."""
    t = BondTables(spark, root)
    spans = life_spans(screened_universe(t, index_id), start, end).withColumn("src", F.lit(FIRST_SOURCE))
    return flag_gaps(filled_source(t.bond_quotes, spans, start, end))


def life_range_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes dated within their bond's life, issue to effective maturity.

    Repeated and restated rows are all kept; quotes of unknown bonds drop.
    """
    t = BondTables(spark, root)
    return within_life(t.bond_quotes, t.bond_master).select(
        "bond_id", "src", "dt", "px_mid", "loaded_at")


def gap_bonds(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
              start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Universe bonds whose filled first-source history misses a mid price."""
    flagged = _first_source_history(spark, root, index_id, start, end)
    return (flagged.where(F.col("px_mid").isNull())
            .groupBy("bond_id").agg(F.count(F.lit(1)).alias("gap_days")))


def complete_series(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                    start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """First-source history of the bonds with no missing mid price at all."""
    flagged = _first_source_history(spark, root, index_id, start, end)
    return (flagged.where(F.col("gap_days") == 0)
            .select("bond_id", "dt", "px_mid"))


def price_source_fallback(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                          start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Price-history rows with the source each came from; never mixed per bond."""
    t = BondTables(spark, root)
    return history_rows(t.bond_quotes, screened_universe(t, index_id), start, end).select(
        "bond_id", "dt", F.col("src").alias("source"), "px_mid")


def price_history(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                  start=WINDOW_START, end=WINDOW_END, exclude_bonds=(),
                  exclude_tickers=()) -> DataFrame:
    """Build the dense daily price history and replace the stored table.

    Restated and repeated quote rows collapse to the latest load per bond,
    source and day.  Rerunning with the same window rewrites the same rows.
    """
    t = BondTables(spark, root)
    bonds = screened_universe(t, index_id, exclude_bonds, exclude_tickers)
    rows = history_rows(t.bond_quotes, bonds, start, end).select(*HISTORY_COLUMNS)
    stored = overwrite_table(rows, f"{store_root(spark, root)}/price_history", partition_by="dt")
    return stored.select(*HISTORY_COLUMNS)


def trailing_window_refresh(spark: SparkSession, root: str, as_of=None, n: int = 30,
                            index_id: str = SCREEN_INDEX, exclude_bonds=(),
                            exclude_tickers=()) -> DataFrame:
    """Refresh the stored history for the ``n`` days before ``as_of``.

    Only the window's day partitions are replaced, so a rerun with the same
    arguments changes nothing and days outside the window keep their rows.
    A stored day of the window that has no rows any more is emptied.
    ``as_of`` defaults to the day after the latest quote date.
    """
    t = BondTables(spark, root)
    if as_of is None:
        latest = t.bond_quotes.agg(F.max("dt")).first()[0]
        as_of = latest + _dt.timedelta(days=1)
    start, end = trailing_window(as_of, n)
    bonds = screened_universe(t, index_id, exclude_bonds, exclude_tickers)
    rows = history_rows(t.bond_quotes, bonds, start, end).select(*HISTORY_COLUMNS)
    path = f"{store_root(spark, root)}/price_history"
    within = F.col("dt").between(F.lit(start), F.lit(end))
    if table_exists(spark, path):
        rows = materialize(rows, "refresh")
        old = spark.read.schema(rows.schema).parquet(path)
        # At most one row for each day of the window.
        emptied = old.where(within).select("dt").distinct().join(rows.select("dt").distinct(), "dt", "left_anti")
        days = [row.dt for row in emptied.collect()]
        replace_partitions(rows, path, "dt")
        for day in days:
            clear_partition(spark, path, "dt", day, rows.schema)
    else:
        overwrite_table(rows, path, partition_by="dt")
    return spark.read.schema(rows.schema).parquet(path).where(within).select(*HISTORY_COLUMNS)


def history_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bond days that differ between two price histories in any column.

    ``change`` is ``added``, ``removed`` or ``changed``; null equals null and
    NaN equals NaN.
    """
    def side(rows, name):
        return rows.select("bond_id", "dt", F.struct(*QUOTE_FIELDS).alias(name))

    both = side(old, "old").join(side(new, "new"), ["bond_id", "dt"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "bond_id", "dt", change.alias("change"), F.col("old.px_mid").alias("old_px_mid"),
        F.col("new.px_mid").alias("new_px_mid"))


def by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.hash("bond_id"), F.lit(buckets)))


def update_history(quotes: DataFrame, bonds: DataFrame, path: str, start, end, since: Column, buckets: int) -> DataFrame:
    """Bring a stored history up to date with quotes loaded ``since`` then.

    Only the bonds with such a quote are rebuilt, from all their quotes, and
    only the buckets that hold a changed bond are written again.  Returns the
    bond days that changed; a second run finds none.
    """
    spark = quotes.sparkSession
    late = quotes.where((F.col("loaded_at") >= since) & (F.col("dt") <= F.lit(end))).select("bond_id").distinct()
    affected = materialize(bonds.join(late, "bond_id", "left_semi"), "affected-bonds")
    new = materialize(history_rows(quotes, affected, start, end).select(*HISTORY_COLUMNS), "rebuilt-history")
    stored = spark.read.schema(by_bucket(new, buckets).schema).parquet(path)
    changes = materialize(history_changes(stored.join(affected, "bond_id", "left_semi"), new), "history-changes")
    # At most one row for each bucket.
    touched = [row.bucket for row in by_bucket(changes, buckets).select("bucket").distinct().collect()]
    if touched:
        kept = stored.where(F.col("bucket").isin(touched)).join(affected, "bond_id", "left_anti")
        rows = materialize(kept.unionByName(by_bucket(new, buckets).where(F.col("bucket").isin(touched))), "buckets")
        replace_partitions(rows, path, "bucket")
        for bucket in set(touched) - {row.bucket for row in rows.select("bucket").distinct().collect()}:
            clear_partition(spark, path, "bucket", bucket, rows.schema)
    return changes


def late_quote_update(spark: SparkSession, root: str, cutoff: _dt.datetime = LATE_CUTOFF, start=WINDOW_START,
                      index_id: str = SCREEN_INDEX, buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """Store the history as it was known at ``cutoff``, then apply all later loads.

    Returns every bond day that late and restated quotes added, removed or
    changed.  The history ends on the day before the cutoff.
    """
    t = BondTables(spark, root)
    bonds, end = screened_universe(t, index_id), cutoff.date() - _dt.timedelta(days=1)
    since = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    early = history_rows(t.bond_quotes.where(F.col("loaded_at") < since), bonds, start, end)
    path = f"{store_root(spark, root)}/price_history_by_bond"
    overwrite_table(by_bucket(early.select(*HISTORY_COLUMNS), buckets), path, "bucket")
    return update_history(t.bond_quotes, bonds, path, start, end, since, buckets)


def calendar_fill(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """One row per bond, source and calendar day, carrying the last quote.

    Days default to the span of all quote dates.  Quotes before ``start``
    still seed the first days.
    """
    t = BondTables(spark, root)
    quotes = t.bond_quotes
    if start is None or end is None:
        lo, hi = quotes.agg(F.min("dt"), F.max("dt")).first()
        start = lo if start is None else start
        end = hi if end is None else end
    start, end = as_date(start), as_date(end)
    keys = quotes.select("bond_id", "src").distinct()
    days = keys.withColumn("dt", F.explode(F.sequence(F.lit(start), F.lit(end))))
    wanted = quotes.where(F.col("dt") <= F.lit(end)).select(
        "bond_id", "src", "dt", "loaded_at", "px_mid", "ytm")
    filled = fill_forward(reduce_seed(wanted, start), days, ["bond_id", "src"],
                          ["px_mid", "ytm"], cluster_by=["bond_id"])
    return filled.select("bond_id", "src", "dt", "quote_dt", "px_mid", "ytm")


def quote_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Quote keys delivered in more than one load, first and last mid price."""
    t = BondTables(spark, root)
    # One shuffle by quote key serves both steps: copies share key and load
    # time, so one row per load keeps the counts exact, then loads per key.
    loads = spread_rows(t.bond_quotes.select(*QUOTE_KEY, "loaded_at", "px_mid"), *QUOTE_KEY)
    per_load = loads.groupBy(*QUOTE_KEY, "loaded_at").agg(F.first("px_mid").alias("px_mid"))
    audit = per_load.groupBy(*QUOTE_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("px_mid", "loaded_at").alias("first_px"),
        F.max_by("px_mid", "loaded_at").alias("last_px"))
    return (audit.where(F.col("loads") >= 2)
            .withColumn("changed", ~F.col("first_px").eqNullSafe(F.col("last_px"))))


def _invalid_reasons(known, src, bid, ask, prices, dt, start, end):
    checks = [
        (~known, "unknown bond"),
        (~src.isin(FIRST_SOURCE, SECOND_SOURCE), "unknown source"),
        (bid.isNotNull() & ask.isNotNull() & (bid > ask), "bid above ask"),
    ]
    for name, price in prices:
        checks.append((price.isNotNull() & (F.isnan(price) | (price <= 0)),
                       f"bad {name}"))
    checks.append(((start.isNotNull() & (dt < start)) | (end.isNotNull() & (dt > end)),
                   "outside bond life"))
    reasons = [F.when(F.coalesce(cond, F.lit(False)), F.lit(text)) for cond, text in checks]
    return F.concat_ws("; ", *reasons)


def quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load raw quotes, quarantine invalid rows, store one current row per key.

    A row is invalid for an unknown bond or source, a bid above the ask, a
    NaN or non-positive price, or a date outside the bond's life (a null
    bound is open).  Null prices are valid: they mark gaps.  Quarantined
    rows keep all columns plus ``reason``.
    """
    t = BondTables(spark, root, validate=True)
    life = t.bond_master.select("bond_id", F.col("issue_date").alias("_start"),
                                eff_maturity().alias("_end"), F.lit(True).alias("_known"))
    rows = t.bond_quotes.join(life, "bond_id", "left")
    reason = _invalid_reasons(
        F.coalesce(F.col("_known"), F.lit(False)), F.col("src"), F.col("px_bid"),
        F.col("px_ask"), [(c, F.col(c)) for c in ("px_mid", "px_bid", "px_ask")],
        F.col("dt"), F.col("_start"), F.col("_end"))
    # Checked once; both outputs below read the stored result.
    checked = materialize(rows.withColumn("reason", reason).drop("_start", "_end", "_known"), "checked-quotes")
    store = store_root(spark, root)
    quarantine = checked.where(F.col("reason") != "")
    quarantine.write.mode("overwrite").parquet(f"{store}/quote_quarantine")
    valid = checked.where(F.col("reason") == "").select(*QUOTE_COLUMNS)
    current = latest_per_key(valid, QUOTE_KEY)
    stored = overwrite_table(current.select(*QUOTE_COLUMNS), f"{store}/quote_store",
                             partition_by="dt")
    return stored.select(*QUOTE_COLUMNS)


def _quote_span(t: BondTables):
    return t.bond_quotes.agg(F.min("dt"), F.max("dt")).first()


def business_calendar(spark: SparkSession, root: str, calendar_name: str = "HK") -> DataFrame:
    """Calendar dimension over the quote span, from the month before the
    first quote to the month of the last, for one market's holidays."""
    t = BondTables(spark, root)
    lo, hi = _quote_span(t)
    first = (lo.replace(day=1) - _dt.timedelta(days=1)).replace(day=1)
    return build_calendar(t.market_holidays, calendar_name, first, hi)


def business_month_end(spark: SparkSession, root: str, calendar_name: str = "HK") -> DataFrame:
    """Each distinct quote date with its month's and the previous month's
    last business day."""
    t = BondTables(spark, root)
    lo, hi = _quote_span(t)
    cal = build_calendar(t.market_holidays, calendar_name, lo, hi)
    days = t.bond_quotes.select("dt").distinct()
    return (join_bounded(days, cal.select("dt", "month_end", "prev_month_end"), "dt",
                         bound_rows=calendar_rows(lo, hi))
            .select("dt", "month_end", "prev_month_end"))


def quote_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge new loads of the raw quote table into the stored quote history by key.

    What has been loaded is noted beside the target, so rerunning resumes
    where the last run stopped and never duplicates rows.  Every file is
    known by its name, length and modification time, so new contents under
    the same name are loaded as well.  A single file is read as a stream; a
    folder's changed files are merged oldest first, in batches of bounded size.
    """
    from bondlab.streaming.quote_upsert import run_quote_upsert, upsert_changed_files

    base = f"{store_root(spark, root)}/quote_stream"
    source = f"{root.rstrip('/')}/bond_quotes.parquet"
    if is_folder(spark, source):
        return upsert_changed_files(spark, source, f"{base}/table", f"{base}/loaded-files")
    return run_quote_upsert(spark, root, f"{base}/table", f"{base}/_checkpoint-{file_version(spark, source)}",
                            glob="bond_quotes.parquet")


# Reference SQL (DuckDB, source tables as views) stating what each job returns.
# NaN tests round-trip through text: DuckDB may fold isnan() on a Parquet column
# from min/max statistics that leave NaN values out.
# The forward fill is an ASOF join here, independent of the window used above.

QUOTES_WITHIN_LIFE_SQL = """
SELECT q.bond_id, q.src, q.dt, q.px_mid, q.loaded_at
FROM bond_quotes q JOIN bond_master m USING (bond_id)
WHERE q.dt >= m.issue_date
  AND q.dt <= coalesce(m.called_date, m.stated_maturity, m.first_call_date)
"""

QUOTE_RESTATEMENT_AUDIT_SQL = """
WITH loads AS (SELECT DISTINCT bond_id, src, dt, loaded_at, px_mid FROM bond_quotes),
g AS (
  SELECT bond_id, src, dt, count(*) AS loads, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at, arg_min_null(px_mid, loaded_at) AS first_px,
         arg_max_null(px_mid, loaded_at) AS last_px
  FROM loads GROUP BY bond_id, src, dt)
SELECT *, first_px IS DISTINCT FROM last_px AS changed FROM g WHERE loads >= 2
"""

_CALENDAR_CTE = """
all_days AS (
  SELECT CAST(d AS DATE) AS dt FROM (
    SELECT unnest(generate_series(
      CAST(date_trunc('month', (SELECT min(dt) FROM bond_quotes)) - INTERVAL 2 MONTH AS TIMESTAMP),
      CAST(date_trunc('month', (SELECT max(dt) FROM bond_quotes)) + INTERVAL 1 MONTH
           - INTERVAL 1 DAY AS TIMESTAMP),
      INTERVAL 1 DAY)) AS d)),
flags AS (
  SELECT dt, date_trunc('month', dt) AS month,
         dayofweek(dt) NOT IN (0, 6)
         AND dt NOT IN (SELECT holiday_date FROM market_holidays WHERE calendar_name = 'HK')
           AS is_business
  FROM all_days),
months AS (SELECT month, max(CASE WHEN is_business THEN dt END) AS month_end
           FROM flags GROUP BY month),
cal AS (
  SELECT f.dt, f.is_business, m.month_end, p.month_end AS prev_month_end,
         coalesce(f.dt = m.month_end, false) AS is_month_end
  FROM flags f JOIN months m USING (month)
  LEFT JOIN months p ON p.month = f.month - INTERVAL 1 MONTH)"""

QUOTE_SPAN_CALENDAR_SQL = f"""
WITH {_CALENDAR_CTE}
SELECT dt, is_business, month_end, prev_month_end, is_month_end FROM cal
WHERE dt >= date_trunc('month', (SELECT min(dt) FROM bond_quotes)) - INTERVAL 1 MONTH
"""

QUOTE_DAY_MONTH_END_SQL = f"""
WITH {_CALENDAR_CTE}
SELECT DISTINCT q.dt, c.month_end, c.prev_month_end
FROM bond_quotes q JOIN cal c USING (dt)
"""

CARRIED_QUOTES_SQL = """
WITH latest AS (
  SELECT bond_id, src, dt, px_mid, ytm FROM bond_quotes
  QUALIFY row_number() OVER (PARTITION BY bond_id, src, dt ORDER BY loaded_at DESC) = 1),
pairs AS (SELECT DISTINCT bond_id, src FROM bond_quotes),
days AS (
  SELECT p.bond_id, p.src, CAST(unnest(generate_series(
           CAST((SELECT min(dt) FROM bond_quotes) AS TIMESTAMP),
           CAST((SELECT max(dt) FROM bond_quotes) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS dt
  FROM pairs p)
SELECT d.bond_id, d.src, d.dt, q.dt AS quote_dt, q.px_mid, q.ytm
FROM days d ASOF LEFT JOIN latest q
  ON d.bond_id = q.bond_id AND d.src = q.src AND d.dt >= q.dt
"""

def history_cte(start: str = "DATE '2018-10-01'", end: str = "DATE '2019-09-30'") -> str:
    """CTE text of the dense price history for a window of SQL date expressions."""
    return f"""
universe AS (
  SELECT bond_id, issue_date,
         coalesce(called_date, stated_maturity, first_call_date) AS effective_maturity
  FROM bond_master
  WHERE bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')
    AND issue_date IS NOT NULL
    AND coalesce(called_date, stated_maturity, first_call_date) IS NOT NULL),
latest AS (
  SELECT bond_id, src, dt, px_mid, px_bid, px_ask, z_spread, oas_duration, ytm
  FROM bond_quotes WHERE src IN ('BGN', 'BVAL')
  QUALIFY row_number() OVER (PARTITION BY bond_id, src, dt ORDER BY loaded_at DESC) = 1),
spans AS (
  SELECT bond_id, greatest(issue_date, {start}) AS lo,
         least(effective_maturity, {end}) AS hi FROM universe),
bond_days AS (
  SELECT bond_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS DATE) AS dt
  FROM spans WHERE lo <= hi),
days AS (
  SELECT b.bond_id, s.src, b.dt FROM bond_days b
  JOIN (VALUES ('BGN'), ('BVAL')) AS s(src) ON true),
filled AS (
  SELECT d.bond_id, d.src, d.dt, q.px_mid, q.px_bid, q.px_ask, q.z_spread, q.oas_duration, q.ytm
  FROM days d ASOF LEFT JOIN latest q
    ON d.bond_id = q.bond_id AND d.src = q.src AND d.dt >= q.dt),
gaps AS (
  SELECT bond_id, count(*) AS gap_days FROM filled
  WHERE src = 'BGN' AND px_mid IS NULL GROUP BY bond_id),
history AS (
  SELECT f.* FROM filled f LEFT JOIN gaps g USING (bond_id)
  WHERE (g.bond_id IS NULL AND f.src = 'BGN')
     OR (g.bond_id IS NOT NULL AND f.src = 'BVAL' AND f.px_mid IS NOT NULL))"""


_HISTORY_CTE = history_cte()

GAP_BONDS_SQL = f"WITH {_HISTORY_CTE} SELECT bond_id, gap_days FROM gaps"

COMPLETE_FIRST_SOURCE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT bond_id, dt, px_mid FROM filled
WHERE src = 'BGN' AND bond_id NOT IN (SELECT bond_id FROM gaps)
"""

HISTORY_SOURCE_SQL = f"WITH {_HISTORY_CTE} SELECT bond_id, dt, src AS source, px_mid FROM history"

DENSE_PRICE_HISTORY_SQL = f"""
WITH {_HISTORY_CTE}
SELECT bond_id, dt, px_mid, px_bid, px_ask, z_spread, oas_duration, ytm FROM history
"""

_EARLY_HISTORY = history_cte(end="DATE '2019-08-31'")
LATE_QUOTE_CHANGES_SQL = f"""
WITH new_history AS (WITH {_EARLY_HISTORY} SELECT * FROM history),
old_history AS (
  WITH {_EARLY_HISTORY.replace("WHERE src IN ('BGN', 'BVAL')", "WHERE src IN ('BGN', 'BVAL') AND loaded_at < TIMESTAMPTZ '2019-09-01 00:00:00+00'")}
  SELECT * FROM history)
SELECT coalesce(o.bond_id, n.bond_id) AS bond_id, coalesce(o.dt, n.dt) AS dt,
       CASE WHEN o.bond_id IS NULL THEN 'added' WHEN n.bond_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.px_mid AS old_px_mid, n.px_mid AS new_px_mid
FROM old_history o FULL JOIN new_history n ON n.bond_id = o.bond_id AND n.dt = o.dt
WHERE o.bond_id IS NULL OR n.bond_id IS NULL
   OR (o.px_mid, o.px_bid, o.px_ask, o.z_spread, o.oas_duration, o.ytm)
      IS DISTINCT FROM (n.px_mid, n.px_bid, n.px_ask, n.z_spread, n.oas_duration, n.ytm)
"""

VALID_CURRENT_QUOTES_SQL = """
WITH checked AS (
  SELECT q.*, m.bond_id IS NOT NULL AS known, m.issue_date AS life_start,
         coalesce(m.called_date, m.stated_maturity, m.first_call_date) AS life_end
  FROM bond_quotes q LEFT JOIN bond_master m USING (bond_id)),
valid AS (
  SELECT * FROM checked
  WHERE known AND src IN ('BGN', 'BVAL')
    AND NOT coalesce(px_bid > px_ask, false)
    AND NOT coalesce(isnan(CAST(CAST(px_mid AS VARCHAR) AS DOUBLE)) OR px_mid <= 0, false)
    AND NOT coalesce(isnan(CAST(CAST(px_bid AS VARCHAR) AS DOUBLE)) OR px_bid <= 0, false)
    AND NOT coalesce(isnan(CAST(CAST(px_ask AS VARCHAR) AS DOUBLE)) OR px_ask <= 0, false)
    AND NOT coalesce(dt < life_start, false) AND NOT coalesce(dt > life_end, false))
SELECT bond_id, src, dt, px_mid, px_bid, px_ask, z_spread, oas_duration, ytm, loaded_at
FROM valid
QUALIFY row_number() OVER (PARTITION BY bond_id, src, dt ORDER BY loaded_at DESC) = 1
"""

LATEST_QUOTE_PER_KEY_SQL = """
SELECT bond_id, src, dt, px_mid, px_bid, px_ask, z_spread, oas_duration, ytm, loaded_at
FROM bond_quotes
QUALIFY row_number() OVER (PARTITION BY bond_id, src, dt ORDER BY loaded_at DESC) = 1
"""

TRAILING_WINDOW_HISTORY_SQL = f"""
WITH {history_cte("(SELECT max(dt) FROM bond_quotes) - 29", "(SELECT max(dt) FROM bond_quotes)")}
SELECT bond_id, dt, px_mid, px_bid, px_ask, z_spread, oas_duration, ytm FROM history
"""
