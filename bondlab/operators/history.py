"""Quote history: latest loads, life-range filters, calendar fill, fallback.

The price history is one row per bond and calendar day.  Each day carries
the latest quote on or before it, and within a quote day the latest load.
A bond whose first-source series has any missing mid price has its whole
series replaced by the second source's non-null rows.

Plan shape: which source a bond takes is settled first, from a narrow read of
the first source's dates and missing prices.  Only the chosen source's quotes
are then read in full.  They are unioned with generated day rows and shuffled
once by ``bond_id``, and a single ordered window does both the latest-load
choice and the forward fill.
A bond's rows are bounded by the window's days times its loads, so no
partition grows with an issuer's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlab.functions.dates import as_date, effective_maturity
from bondlab.sources.schemas import QUOTE_FIELDS

FIRST_SOURCE = "BGN"
SECOND_SOURCE = "BVAL"
QUOTE_KEY = ("bond_id", "src", "dt")
ROWS_PER_TASK = 250_000


def spread_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``rows`` by ``keys`` into tasks of about ``ROWS_PER_TASK`` rows.

    Aggregates that hold all keys of a task then need the same memory for a
    history of any length.  The rows are counted without reading a column.
    """
    tasks = max(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


def latest_per_key(df: DataFrame, keys=QUOTE_KEY, order_col: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows equal in key and order column are copies, so any of them will do.
    An aggregate (not a window) so that Spark combines map-side before the
    shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    # One max_by per column keeps fixed-width buffers, which Spark hashes instead of sorting.
    return df.groupBy(*keys).agg(*(F.max_by(c, order_col).alias(c) for c in rest)).select(*keys, *rest)


def within_life(quotes: DataFrame, bonds: DataFrame) -> DataFrame:
    """Quotes of known bonds dated from issue to effective maturity, inclusive."""
    life = bonds.select("bond_id", "issue_date",
                        effective_maturity().alias("effective_maturity"))
    return (quotes.join(life, "bond_id")
            .where((F.col("dt") >= F.col("issue_date"))
                   & (F.col("dt") <= F.col("effective_maturity")))
            .drop("issue_date", "effective_maturity"))


def fill_forward(quotes: DataFrame, days: DataFrame, keys, value_cols,
                 order_col: str = "loaded_at", cluster_by=None) -> DataFrame:
    """Give every row of ``days`` the latest quote dated on or before it.

    ``quotes`` has ``keys``, ``dt``, ``order_col`` and ``value_cols``;
    ``days`` has ``keys``, ``dt`` and any other attributes, which pass
    through.  Adds ``quote_dt`` and the value columns, carried as they are
    (a null value is carried as null); days before the first quote get
    nulls.  ``cluster_by`` names a prefix of ``keys`` to shuffle on, so that
    later per-bond windows reuse the partitioning.
    """
    keys = list(keys)
    carried = F.struct(F.col("dt").alias("quote_dt"),
                       *[F.col(c) for c in value_cols]).alias("_quote")
    quote_rows = quotes.select(*keys, "dt", F.col(order_col).alias("_order"), carried,
                               F.lit(0).alias("_kind"))
    day_rows = days.withColumn("_kind", F.lit(1))
    rows = quote_rows.unionByName(day_rows, allowMissingColumns=True)
    if cluster_by:
        rows = rows.repartition(*cluster_by)
    upto = (Window.partitionBy(*keys).orderBy("dt", "_kind", "_order")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (rows.withColumn("_carried", F.last("_quote", ignorenulls=True).over(upto))
              .where(F.col("_kind") == 1))
    out_cols = [c for c in days.columns]
    return filled.select(*out_cols, F.col("_carried.quote_dt").alias("quote_dt"),
                         *[F.col(f"_carried.{c}").alias(c) for c in value_cols])


def reduce_seed(quotes: DataFrame, start, keys=("bond_id", "src")) -> DataFrame:
    """Quotes from ``start`` on, plus the single latest quote before it per key.

    Only the last quote before a window can reach the window's days, so
    older history is reduced to one row per key by a map-side-combined
    aggregate instead of being shuffled.
    """
    start = as_date(start)
    keys = list(keys)
    rest = [c for c in quotes.columns if c not in keys]
    inside = quotes.where(F.col("dt") >= F.lit(start))
    seed = (quotes.where(F.col("dt") < F.lit(start)).groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct("dt", "loaded_at")).alias("_s"))
            .select(*keys, "_s.*"))
    return inside.unionByName(seed)


def life_spans(bonds: DataFrame, start, end) -> DataFrame:
    """``bonds`` that live inside the window, with their first and last day
    there as ``_lo`` and ``_hi``; a null issue date or maturity gives none."""
    lo = F.greatest(F.col("issue_date"), F.lit(as_date(start)))
    hi = F.least(F.col("effective_maturity"), F.lit(as_date(end)))
    return (bonds.where(F.col("issue_date").isNotNull() & F.col("effective_maturity").isNotNull())
            .withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi")))


def choose_source(quotes: DataFrame, spans: DataFrame, start, end, first: str = FIRST_SOURCE,
                  second: str = SECOND_SOURCE) -> DataFrame:
    """Add ``src``: the second source for bonds whose first one has a gap.

    A day has no price if no quote came on or before it, or if the latest one
    has none.  So a bond has a gap if the last quote up to its first day is
    missing or without a price, or if any later one is without a price.
    """
    dated = (quotes.where((F.col("src") == first) & (F.col("dt") <= F.lit(as_date(end))))
             .select("bond_id", "dt", "loaded_at", F.col("px_mid").isNull().alias("_missing")))
    life = spans.select("bond_id", "_lo", "_hi")
    latest = (reduce_seed(dated.join(life.select("bond_id"), "bond_id", "left_semi"), start, ("bond_id",))
              .repartition("bond_id").groupBy("bond_id", "dt")
              .agg(F.max_by("_missing", "loaded_at").alias("_missing")))
    early = F.col("dt") <= F.col("_lo")
    gaps = (latest.join(life, "bond_id").where(F.col("dt") <= F.col("_hi")).groupBy("bond_id")
            .agg(F.max_by(F.when(early, F.col("_missing")), F.when(early, F.col("dt"))).alias("_at_start"),
                 F.max(F.when(~early, F.col("_missing"))).alias("_later")))
    complete = gaps.where(~F.col("_at_start") & ~F.coalesce("_later", F.lit(False))).select(
        "bond_id", F.lit(first).alias("_complete"))
    return (spans.join(complete, "bond_id", "left")
            .withColumn("src", F.coalesce("_complete", F.lit(second))).drop("_complete"))


def filled_source(quotes: DataFrame, spans: DataFrame, start, end, attrs=(), fields=QUOTE_FIELDS) -> DataFrame:
    """Calendar-filled rows of one source per bond, within the bond's life.

    ``spans`` holds one row per bond with ``src``, ``_lo``, ``_hi`` and
    ``attrs``.  Result columns: bond_id, attrs, src, dt, quote_dt and the
    quote fields; rows are clustered by ``bond_id``.
    """
    wanted = (quotes.where(F.col("dt") <= F.lit(as_date(end)))
              .select("bond_id", "src", "dt", "loaded_at", *fields)
              .join(spans.select("bond_id", "src"), ["bond_id", "src"], "left_semi"))
    days = spans.select("bond_id", *attrs, "src", F.explode(F.sequence("_lo", "_hi")).alias("dt"))
    return fill_forward(reduce_seed(wanted, start), days, ["bond_id", "src"], fields, cluster_by=["bond_id"])


def flag_gaps(filled: DataFrame) -> DataFrame:
    """Add ``gap_days``: the bond's days with no mid price."""
    per_bond = Window.partitionBy("bond_id")
    missing = F.when(F.col("px_mid").isNull(), F.lit(1))
    return filled.withColumn("gap_days", F.coalesce(F.sum(missing).over(per_bond), F.lit(0)))
