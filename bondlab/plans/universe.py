"""Universe jobs: screens and descriptive views of the bond master.

The security master is the screened universe: the constituents of a parent
index (standing in for a saved vendor search), minus excluded bonds and
issuers, with the effective maturity every later job uses for bond life.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.dates import as_date, days360, effective_maturity as eff_maturity
from bondlab.functions.numeric import at_least, market_value as mv, usable
from bondlab.operators.portfolio import three_sleeves, top_per_group
from bondlab.operators.shares import share_of_total
from bondlab.session import store_root
from bondlab.sources.sinks import overwrite_table
from bondlab.sources.tables import BondTables

SCREEN_INDEX = "HYASIA"
HOME_COUNTRY = "CN"
YIELD_FLOOR = 4.0

MASTER_COLUMNS = ("bond_id", "ticker", "name", "coupon", "amount", "issue_date",
                  "stated_maturity", "effective_maturity", "country", "pricing_source")


def drop_excluded(bonds: DataFrame, bond_ids=(), tickers=()) -> DataFrame:
    """Remove named bonds and issuers; exact text match, null ticker kept.

    Lists are parameters of a run (a handful of names), so they become
    literal ``IN`` predicates that Spark pushes into the scan.
    """
    out = bonds
    if bond_ids:
        out = out.where(~F.col("bond_id").isin(*bond_ids))
    if tickers:
        out = out.where(F.col("ticker").isNull() | ~F.col("ticker").isin(*tickers))
    return out


def members_of(bonds: DataFrame, members: DataFrame, index_id: str) -> DataFrame:
    """Bonds that are constituents of ``index_id``; repeats count once."""
    ids = members.where(F.col("index_id") == index_id).select("bond_id")
    return bonds.join(ids, "bond_id", "left_semi")


def screened_universe(t: BondTables, index_id: str = SCREEN_INDEX, exclude_bonds=(),
                      exclude_tickers=()) -> DataFrame:
    """The security master rows, lazily: members, not excluded, with maturity."""
    bonds = members_of(t.bond_master, t.index_members, index_id)
    bonds = drop_excluded(bonds, exclude_bonds, exclude_tickers)
    return bonds.withColumn("effective_maturity", eff_maturity())


def security_master(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                    exclude_bonds=(), exclude_tickers=()) -> DataFrame:
    """Build the screened universe and store it as the security master table.

    Reads bond_master and index_members with validated schemas; the stored
    table is replaced whole on every run and returned as read back.
    """
    t = BondTables(spark, root, validate=True)
    rows = screened_universe(t, index_id, exclude_bonds, exclude_tickers).select(*MASTER_COLUMNS)
    return overwrite_table(rows, f"{store_root(spark, root)}/security_master")


def index_member_bonds(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX) -> DataFrame:
    """Bonds of the master that are constituents of a parent index."""
    t = BondTables(spark, root)
    return members_of(t.bond_master, t.index_members, index_id).select("bond_id", "ticker")


def country_split(spark: SparkSession, root: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Home or foreign by country of risk; bonds with no country are left out."""
    t = BondTables(spark, root)
    return (t.bond_master.where(F.col("country").isNotNull())
            .select("bond_id", "country",
                    F.when(F.col("country") == home, F.lit("home"))
                    .otherwise(F.lit("foreign")).alias("region")))


def exclusion_list(spark: SparkSession, root: str, bond_ids=(), tickers=()) -> DataFrame:
    """The bond master without the named bonds and issuers."""
    t = BondTables(spark, root)
    return drop_excluded(t.bond_master, bond_ids, tickers).select("bond_id", "ticker")


def seniority_screen(spark: SparkSession, root: str) -> DataFrame:
    """Senior debt only: no bank-capital tier and no subordinated rank.

    The tier must be the empty string (a null tier is dropped); the rank must
    not contain "Subordinated" (case-sensitive; a null rank is kept).
    """
    t = BondTables(spark, root)
    return (t.bond_master.where(senior_predicate())
            .select("bond_id", "ticker", "capital_tier", "payment_rank"))


def senior_predicate():
    return ((F.col("capital_tier") == "")
            & ~F.coalesce(F.col("payment_rank").contains("Subordinated"), F.lit(False)))


def effective_maturity(spark: SparkSession, root: str) -> DataFrame:
    """Called date, else stated maturity, else first call date, per bond."""
    t = BondTables(spark, root)
    return t.bond_master.select("bond_id", eff_maturity().alias("effective_maturity"))


def year_fraction_30_360(spark: SparkSession, root: str,
                         as_of: str | _dt.date = "2019-09-30") -> DataFrame:
    """Years to stated maturity from ``as_of`` under 30/360 bond basis."""
    t = BondTables(spark, root)
    d = days360(F.lit(as_date(as_of)), "stated_maturity")
    return (t.bond_master.where(F.col("stated_maturity").isNotNull())
            .select("bond_id", d.alias("days360"))
            .withColumn("years", F.col("days360") / F.lit(360.0)))


def unclassified_issuers(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                         home: str = HOME_COUNTRY) -> DataFrame:
    """Home issuers of member bonds with no sector on the issuer lists."""
    t = BondTables(spark, root)
    bonds = members_of(t.bond_master, t.index_members, index_id)
    tickers = (bonds.where((F.col("country") == home) & F.col("ticker").isNotNull())
               .select("ticker").distinct())
    classified = t.issuers.where(F.col("sector").isNotNull()).select("ticker")
    return tickers.join(classified, "ticker", "left_anti")


def sleeve_assign(spark: SparkSession, root: str) -> DataFrame:
    """Property, foreign or other sleeve of each bond's issuer by exact sector."""
    t = BondTables(spark, root)
    sectors = t.issuers.select("ticker", "sector")
    return (t.bond_master.select("bond_id", "ticker").join(sectors, "ticker", "left")
            .withColumn("sleeve", three_sleeves())
            .where(F.col("sleeve").isNotNull())
            .select("bond_id", "ticker", "sector", "sleeve"))


def market_value(spark: SparkSession, root: str) -> DataFrame:
    """Market value per bond: snapshot price times amount, per 100 face."""
    t = BondTables(spark, root)
    return (t.bond_master.select("bond_id", "ticker", "amount")
            .join(t.bond_snapshot.select("bond_id", "price"), "bond_id")
            .select("bond_id", "ticker", "price", "amount",
                    mv("price", "amount").alias("market_value")))


def yield_floor(spark: SparkSession, root: str, floor: float = YIELD_FLOOR) -> DataFrame:
    """Snapshot rows with a yield of at least ``floor``; null and NaN fail."""
    t = BondTables(spark, root)
    return t.bond_snapshot.where(at_least("yld", floor))


def issuer_market_value(spark: SparkSession, root: str) -> DataFrame:
    """Total market value, bond count and raw weight per issuer."""
    bonds = market_value(spark, root).where(F.col("ticker").isNotNull()
                                            & usable("market_value"))
    per_issuer = bonds.groupBy("ticker").agg(F.count(F.lit(1)).alias("bonds"),
                                             F.sum("market_value").alias("market_value"))
    return share_of_total(per_issuer, "market_value", out="raw_weight")


def top_yield_per_issuer(spark: SparkSession, root: str) -> DataFrame:
    """Each issuer's highest-yielding bond or bonds (ties kept)."""
    t = BondTables(spark, root)
    bonds = (t.bond_master.select("bond_id", "ticker")
             .join(t.bond_snapshot.select("bond_id", "yld"), "bond_id"))
    return top_per_group(bonds, "ticker", "yld").select("ticker", "bond_id", "yld")


# Reference SQL (DuckDB, source tables as views) stating what each job returns.
# NaN tests round-trip through text: DuckDB may fold isnan() on a Parquet column
# from min/max statistics that leave NaN values out.

HOME_FOREIGN_SPLIT_SQL = """
SELECT bond_id, country, CASE WHEN country = 'CN' THEN 'home' ELSE 'foreign' END AS region
FROM bond_master WHERE country IS NOT NULL
"""

INDEX_MEMBER_BONDS_SQL = """
SELECT bond_id, ticker FROM bond_master
WHERE bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')
"""

UNCLASSIFIED_HOME_ISSUERS_SQL = """
SELECT DISTINCT m.ticker FROM bond_master m
WHERE m.bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')
  AND m.country = 'CN' AND m.ticker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM issuers i WHERE i.ticker = m.ticker AND i.sector IS NOT NULL)
"""

EFFECTIVE_MATURITY_SQL = """
SELECT bond_id, coalesce(called_date, stated_maturity, first_call_date) AS effective_maturity
FROM bond_master
"""

SCREENED_MASTER_SQL = """
SELECT bond_id, ticker, name, coupon, amount, issue_date, stated_maturity,
       coalesce(called_date, stated_maturity, first_call_date) AS effective_maturity,
       country, pricing_source
FROM bond_master
WHERE bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')
"""

UNEXCLUDED_BONDS_SQL = "SELECT bond_id, ticker FROM bond_master"

SENIOR_BONDS_SQL = """
SELECT bond_id, ticker, capital_tier, payment_rank FROM bond_master
WHERE capital_tier = '' AND NOT coalesce(contains(payment_rank, 'Subordinated'), false)
"""

YEARS_TO_MATURITY_30_360_SQL = """
WITH d AS (
  SELECT bond_id, DATE '2019-09-30' AS d1, stated_maturity AS d2,
         least(day(DATE '2019-09-30'), 30) AS day1, day(stated_maturity) AS day2
  FROM bond_master WHERE stated_maturity IS NOT NULL)
SELECT bond_id,
       CAST(360 * (year(d2) - year(d1)) + 30 * (month(d2) - month(d1))
            + CASE WHEN day2 = 31 AND day1 = 30 THEN 30 ELSE day2 END - day1 AS INTEGER) AS days360,
       (360 * (year(d2) - year(d1)) + 30 * (month(d2) - month(d1))
            + CASE WHEN day2 = 31 AND day1 = 30 THEN 30 ELSE day2 END - day1) / 360.0 AS years
FROM d
"""

SLEEVE_OF_BOND_SQL = """
SELECT m.bond_id, m.ticker, i.sector,
       CASE WHEN i.sector = 'PROPERTY' THEN 'property'
            WHEN i.sector = 'NON CHINA' THEN 'foreign' ELSE 'other' END AS sleeve
FROM bond_master m JOIN issuers i ON i.ticker = m.ticker
WHERE i.sector IS NOT NULL
"""

BOND_MARKET_VALUE_SQL = """
SELECT m.bond_id, m.ticker, s.price, m.amount, s.price * m.amount / 100 AS market_value
FROM bond_master m JOIN bond_snapshot s USING (bond_id)
"""

YIELD_FLOOR_SQL = """
SELECT bond_id, price, yld, duration FROM bond_snapshot
WHERE yld IS NOT NULL AND NOT isnan(CAST(CAST(yld AS VARCHAR) AS DOUBLE)) AND yld >= 4
"""

ISSUER_MARKET_VALUE_SQL = """
WITH b AS (
  SELECT m.ticker, s.price * m.amount / 100 AS mv
  FROM bond_master m JOIN bond_snapshot s USING (bond_id)
  WHERE m.ticker IS NOT NULL),
i AS (SELECT ticker, count(*) AS bonds, sum(mv) AS market_value FROM b
      WHERE mv IS NOT NULL AND NOT isnan(CAST(CAST(mv AS VARCHAR) AS DOUBLE)) GROUP BY ticker)
SELECT ticker, bonds, market_value, market_value / sum(market_value) OVER () AS raw_weight FROM i
"""

TOP_YIELD_BONDS_SQL = """
WITH b AS (
  SELECT m.ticker, m.bond_id, s.yld FROM bond_master m JOIN bond_snapshot s USING (bond_id)
  WHERE m.ticker IS NOT NULL AND s.yld IS NOT NULL AND NOT isnan(CAST(CAST(s.yld AS VARCHAR) AS DOUBLE)))
SELECT ticker, bond_id, yld FROM b
WHERE yld = (SELECT max(yld) FROM b b2 WHERE b2.ticker = b.ticker)
"""
