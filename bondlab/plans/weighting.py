"""Snapshot weighting jobs: capped issuer weights and their bond split.

Issuer market value is the sum of bond values (snapshot price times amount,
per 100 face); weights are capped per issuer with the excess spread pro rata
(see ``bondlab.operators.capping``).  Issuer-level aggregates combine
map-side, so an issuer holding a large share of bonds is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.numeric import at_least, market_value, usable
from bondlab.operators.capping import cap_weights
from bondlab.operators.portfolio import global_positions
from bondlab.plans.universe import YIELD_FLOOR
from bondlab.sources.tables import BondTables

SNAPSHOT_LIMIT = 0.02
SECTOR_LIMIT = 0.02


def valued_bonds(t: BondTables, floor: float | None = YIELD_FLOOR) -> DataFrame:
    """Bonds with an issuer and a usable snapshot value (and yield floor)."""
    bonds = (t.bond_master.select("bond_id", "ticker", "amount")
             .join(t.bond_snapshot.select("bond_id", "price", "yld"), "bond_id")
             .where(F.col("ticker").isNotNull() & usable("price") & usable("amount")))
    if floor is not None:
        bonds = bonds.where(at_least("yld", floor))
    return bonds.withColumn("market_value", market_value("price", "amount"))


def issuer_caps(bonds: DataFrame, limit: float, entity=("ticker",)) -> DataFrame:
    issuers = bonds.groupBy(*entity).agg(F.sum("market_value").alias("market_value"))
    return cap_weights(issuers, limit)


def split_over_bonds(bonds: DataFrame, issuers: DataFrame, entity=("ticker",),
                     null_safe: bool = False) -> DataFrame:
    """Bond weight = entity weight * bond value / entity value.

    ``null_safe`` lets a null entity key (say a missing sector) match itself.
    """
    iss = issuers.select(*[F.col(c).alias(f"_e_{c}") for c in entity],
                         F.col("market_value").alias("_entity_value"),
                         F.col("weight").alias("_entity_weight"))
    cond = None
    for c in entity:
        eq = bonds[c].eqNullSafe(iss[f"_e_{c}"]) if null_safe else bonds[c] == iss[f"_e_{c}"]
        cond = eq if cond is None else cond & eq
    joined = bonds.join(iss, cond, "left")
    weight = F.try_divide(F.col("_entity_weight") * F.col("market_value"), F.col("_entity_value"))
    return joined.withColumn("weight", weight).drop(
        *[f"_e_{c}" for c in entity], "_entity_value", "_entity_weight")


def capped_weights(spark: SparkSession, root: str, limit: float = SNAPSHOT_LIMIT) -> DataFrame:
    """Capped issuer weights from snapshot market value of bonds over 4% yield."""
    t = BondTables(spark, root)
    return issuer_caps(valued_bonds(t), limit).select(
        "ticker", "market_value", "raw_weight", "weight", "capped")


def bond_weights(spark: SparkSession, root: str, limit: float = SNAPSHOT_LIMIT) -> DataFrame:
    """Split each issuer's capped weight over its bonds by market value."""
    t = BondTables(spark, root)
    bonds = valued_bonds(t)
    return split_over_bonds(bonds, issuer_caps(bonds, limit)).select(
        "bond_id", "ticker", "market_value", "weight")


def issuer_ranking(spark: SparkSession, root: str, limit: float = SNAPSHOT_LIMIT) -> DataFrame:
    """Issuers by descending uncapped weight (ties by ticker), capped beside."""
    ranked = global_positions(capped_weights(spark, root, limit),
                              [F.col("raw_weight").desc(), F.col("ticker").asc()])
    return ranked.select("position", "ticker", "raw_weight", "weight")


def sector_entities(t: BondTables, bonds: DataFrame) -> DataFrame:
    sectors = t.issuers.select("ticker", "sector")
    return bonds.join(sectors, "ticker", "left")


def capped_weights_with_sector(spark: SparkSession, root: str,
                               limit: float = SECTOR_LIMIT) -> DataFrame:
    """Capped weights over (sector, issuer) entities; a null sector is a value."""
    t = BondTables(spark, root)
    bonds = sector_entities(t, valued_bonds(t, floor=None))
    return issuer_caps(bonds, limit, ("sector", "ticker")).select(
        "sector", "ticker", "market_value", "weight")


# Reference SQL (DuckDB, source tables as views) stating what each job returns.
# NaN tests round-trip through text: DuckDB may fold isnan() on a Parquet column
# from min/max statistics that leave NaN values out.
# Capping is written as the clip-and-redistribute loop itself (a recursive
# query run for a fixed number of rounds), independent of the closed form.

CAP_ROUNDS = 80


def redistribution_sql(source: str, limit_sql: str, rounds: int = CAP_ROUNDS) -> str:
    """CTE text ``rounds`` over ``source(grp, e, cap)``: the weighting loop."""
    return f"""
rounds(step, grp, e, cap, lim, w) AS (
  SELECT 0, grp, e, cap, {limit_sql}, cap / sum(cap) OVER (PARTITION BY grp) FROM {source}
  UNION ALL
  SELECT step + 1, grp, e, cap, lim,
         CASE WHEN w >= lim THEN lim
              ELSE w + cap / sum(CASE WHEN w < lim THEN cap END) OVER (PARTITION BY grp)
                       * sum(greatest(w - lim, 0)) OVER (PARTITION BY grp) END
  FROM rounds WHERE step < {rounds}),
capped AS (
  SELECT grp, e, cap, lim, w, cap / sum(cap) OVER (PARTITION BY grp) AS raw_w
  FROM rounds WHERE step = {rounds})"""


_VALUED_CTE = """
valued AS (
  SELECT m.bond_id, m.ticker, s.price * m.amount / 100 AS market_value
  FROM bond_master m JOIN bond_snapshot s USING (bond_id)
  WHERE m.ticker IS NOT NULL AND s.price IS NOT NULL AND NOT isnan(CAST(CAST(s.price AS VARCHAR) AS DOUBLE))
    AND m.amount IS NOT NULL AND NOT isnan(CAST(CAST(m.amount AS VARCHAR) AS DOUBLE))
    AND s.yld IS NOT NULL AND NOT isnan(CAST(CAST(s.yld AS VARCHAR) AS DOUBLE)) AND s.yld >= 4),
ents AS (SELECT 'all' AS grp, ticker AS e, sum(market_value) AS cap FROM valued GROUP BY ticker)"""

CAPPED_ISSUER_WEIGHTS_SQL = f"""
WITH RECURSIVE {_VALUED_CTE}, {redistribution_sql("ents", "0.02")}
SELECT e AS ticker, cap AS market_value, raw_w AS raw_weight, w AS weight, w = lim AS capped
FROM capped
"""

BOND_SPLIT_WEIGHTS_SQL = f"""
WITH RECURSIVE {_VALUED_CTE}, {redistribution_sql("ents", "0.02")}
SELECT v.bond_id, v.ticker, v.market_value, c.w * v.market_value / nullif(c.cap, 0) AS weight
FROM valued v JOIN capped c ON c.e = v.ticker
"""

ISSUER_WEIGHT_RANKING_SQL = f"""
WITH RECURSIVE {_VALUED_CTE}, {redistribution_sql("ents", "0.02")}
SELECT CAST(row_number() OVER (ORDER BY raw_w DESC, e ASC) AS INTEGER) AS position,
       e AS ticker, raw_w AS raw_weight, w AS weight
FROM capped
"""

SECTOR_ISSUER_ENTITY_WEIGHTS_SQL = f"""
WITH RECURSIVE valued AS (
  SELECT m.ticker, i.sector, s.price * m.amount / 100 AS market_value
  FROM bond_master m JOIN bond_snapshot s USING (bond_id)
  LEFT JOIN issuers i ON i.ticker = m.ticker
  WHERE m.ticker IS NOT NULL AND s.price IS NOT NULL AND NOT isnan(CAST(CAST(s.price AS VARCHAR) AS DOUBLE))
    AND m.amount IS NOT NULL AND NOT isnan(CAST(CAST(m.amount AS VARCHAR) AS DOUBLE))),
ents AS (SELECT 'all' AS grp, {{'sector': sector, 'ticker': ticker}} AS e,
                sum(market_value) AS cap FROM valued GROUP BY sector, ticker),
{redistribution_sql("ents", "0.02")}
SELECT e.sector AS sector, e.ticker AS ticker, cap AS market_value, w AS weight FROM capped
"""
