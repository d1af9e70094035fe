"""Checks of delivered prices before an index run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlab.functions.numeric import usable
from bondlab.operators.history import FIRST_SOURCE, QUOTE_KEY, SECOND_SOURCE, spread_rows
from bondlab.sources.tables import BondTables

ROUNDING = 1e-9  # a difference this close to a limit is on it


def challenged_prices(quotes: DataFrame, jump: float = 0.10, frozen_days: int = 4, gap: float = 1.0,
                      first: str = FIRST_SOURCE, second: str = SECOND_SOURCE) -> DataFrame:
    """Quotes that need a second look, one row per quote and challenge.

    A series is one bond and source in date order, without its missing days:
    ``jump``: the price moved by more than that share since the previous quote;
    ``frozen``: it equals each of the ``frozen_days`` quotes before it;
    ``sources``: the first source differs from the second by more than ``gap``
    points on the same day.  ``reference_px`` is the price compared with.

    The latest load of a quote counts, if its price is a positive number.  All
    steps work per bond, so the quotes are shuffled once.
    """
    rows = spread_rows(quotes.select(*QUOTE_KEY, "px_mid", "loaded_at"), "bond_id")
    latest = rows.groupBy(*QUOTE_KEY).agg(F.max_by("px_mid", "loaded_at").alias("px_mid"))
    series = Window.partitionBy("bond_id", "src").orderBy("dt")
    day = Window.partitionBy("bond_id", "dt")
    price, previous = F.col("px_mid"), F.col("_previous")
    prices = (latest.where(usable("px_mid") & (price > 0))
              .withColumn("_previous", F.lag("px_mid").over(series))
              .withColumn("_before", F.lag("px_mid", frozen_days).over(series))
              .withColumn("_least", F.min("px_mid").over(series.rowsBetween(-frozen_days, 0)))
              .withColumn("_most", F.max("px_mid").over(series.rowsBetween(-frozen_days, 0)))
              .withColumn("_other", F.max(F.when(F.col("src") == second, price)).over(day)))
    jumped = F.abs(price - previous) > previous * (jump + ROUNDING)
    frozen = F.col("_before").isNotNull() & (F.col("_least") == F.col("_most"))
    apart = (F.col("src") == first) & (F.abs(price - F.col("_other")) > gap + ROUNDING)
    found = F.array_compact(F.array(*(
        F.when(met, F.struct(F.lit(name).alias("challenge"), reference.alias("reference_px")))
        for name, met, reference in (("jump", jumped, previous), ("frozen", frozen, previous),
                                     ("sources", apart, F.col("_other"))))))
    return prices.select("bond_id", "src", "dt", "px_mid", F.explode(found).alias("_found")).select(
        "bond_id", "src", "dt", "_found.challenge", "px_mid", "_found.reference_px")


def price_challenges(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that jump, stay frozen or disagree between the two sources."""
    return challenged_prices(BondTables(spark, root).bond_quotes)


# Reference SQL (DuckDB, source tables as views) stating what the job returns.
CHALLENGED_QUOTES_SQL = """
WITH latest AS (
  SELECT bond_id, src, dt, px_mid FROM bond_quotes
  QUALIFY row_number() OVER (PARTITION BY bond_id, src, dt ORDER BY loaded_at DESC) = 1),
prices AS (SELECT *, row_number() OVER (PARTITION BY bond_id, src ORDER BY dt) AS n FROM latest
           WHERE px_mid > 0 AND CAST(px_mid AS VARCHAR) <> 'nan')
SELECT p.bond_id, p.src, p.dt, 'jump' AS challenge, p.px_mid, q.px_mid AS reference_px
FROM prices p JOIN prices q ON q.bond_id = p.bond_id AND q.src = p.src AND q.n = p.n - 1
WHERE abs(p.px_mid / q.px_mid - 1) > 0.1 + 1e-9
UNION ALL
SELECT p.bond_id, p.src, p.dt, 'frozen', any_value(p.px_mid), any_value(p.px_mid)
FROM prices p JOIN prices q ON q.bond_id = p.bond_id AND q.src = p.src AND q.n BETWEEN p.n - 4 AND p.n - 1
GROUP BY p.bond_id, p.src, p.dt HAVING count(*) = 4 AND bool_and(q.px_mid = p.px_mid)
UNION ALL
SELECT p.bond_id, p.src, p.dt, 'sources', p.px_mid, q.px_mid
FROM prices p JOIN prices q ON q.bond_id = p.bond_id AND q.dt = p.dt
WHERE p.src = 'BGN' AND q.src = 'BVAL' AND abs(p.px_mid - q.px_mid) > 1 + 1e-9
"""
