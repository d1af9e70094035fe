"""Rating jobs: cleaned and scored agency labels, issuer screens, the
issuer pool and onshore (domestic) ratings.

Offshore labels come per bond from four agencies; onshore labels per
obligor from five domestic agencies, with a local second source by exchange
code.  Scores are "higher is better"; the high-yield band is 15 to 20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.ratings import OFFSHORE_AGENCIES, ONSHORE_AGENCIES
from bondlab.operators.ratings import (UNRATED, clean_labels, consensus, in_band, name_scores,
                                       offshore_scores, score_labels, score_range,
                                       unpivot_labels)
from bondlab.plans.universe import HOME_COUNTRY, SCREEN_INDEX, members_of, senior_predicate
from bondlab.session import store_root
from bondlab.sources.sinks import export_csv, overwrite_table
from bondlab.sources.tables import BondTables

ONSHORE_INDEX = "HYCHINA"
SCORED_AGENCIES = ("sp", "moody", "fitch")
FOREIGN_SECTOR = "NON CHINA"


def unpivot_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per bond and agency with the raw label (nulls kept)."""
    t = BondTables(spark, root)
    return unpivot_labels(t.agency_ratings, "bond_id", OFFSHORE_AGENCIES)


def clean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned label per bond and agency, general pattern."""
    labels = unpivot_ratings(spark, root)
    return clean_labels(labels).select("bond_id", "agency", F.col("label").alias("raw"),
                                       "cleaned")


def clean_rating_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned label per bond and agency, pattern chosen per agency."""
    labels = unpivot_ratings(spark, root)
    return clean_labels(labels, by_agency=True).select(
        "bond_id", "agency", F.col("label").alias("raw"), "cleaned")


def rating_scores(spark: SparkSession, root: str) -> DataFrame:
    """Offshore score of each bond's cleaned label per agency."""
    t = BondTables(spark, root)
    return offshore_scores(t.agency_ratings, t.credit_scale, OFFSHORE_AGENCIES).select(
        "bond_id", "agency", "cleaned", "score")


def score_to_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each bond's lowest score and its canonical label ('unrated' if none)."""
    t = BondTables(spark, root)
    scores = offshore_scores(t.agency_ratings, t.credit_scale, OFFSHORE_AGENCIES)
    lowest = scores.groupBy("bond_id").agg(F.min("score").alias("min_score"))
    return name_scores(lowest, t.credit_scale, "offshore", "min_score", "rating",
                       unrated=UNRATED).select("bond_id", "min_score", "rating")


def rating_range(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest score per issuer and country of risk.

    Every bond of the master counts: a group without any score keeps its row,
    with null scores and no rated bonds.
    """
    t = BondTables(spark, root)
    scores = offshore_scores(t.agency_ratings, t.credit_scale, SCORED_AGENCIES)
    bonds = t.bond_master.select("bond_id", "ticker", "country").join(
        scores.select("bond_id", "score"), "bond_id", "left")
    return bonds.groupBy("ticker", "country").agg(
        F.max("score").alias("max_score"), F.min("score").alias("min_score"),
        F.count_distinct(F.when(F.col("score").isNotNull(), F.col("bond_id")))
        .alias("rated_bonds"))


def rating_range_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Score range per bond over four agencies, then per issuer.

    The issuer range equals one max/min over all its scores; the two levels
    mirror how the range is reported per bond first.
    """
    t = BondTables(spark, root)
    scores = offshore_scores(t.agency_ratings, t.credit_scale, OFFSHORE_AGENCIES,
                             by_agency=True)
    per_bond = score_range(scores, ["bond_id"])
    bonds = per_bond.join(t.bond_master.select("bond_id", "ticker"), "bond_id").where(
        F.col("ticker").isNotNull())
    return bonds.groupBy("ticker").agg(F.max("max_score").alias("max_score"),
                                       F.min("min_score").alias("min_score"))


def _master_scores(t: BondTables, bonds: DataFrame | None = None) -> DataFrame:
    """(bond_id, ticker, score) for every bond with a ticker; unrated -> null."""
    bonds = t.bond_master if bonds is None else bonds
    scores = offshore_scores(t.agency_ratings, t.credit_scale, SCORED_AGENCIES)
    return (bonds.where(F.col("ticker").isNotNull()).select("bond_id", "ticker")
            .join(scores.select("bond_id", "score"), "bond_id", "left"))


def rating_band(spark: SparkSession, root: str, keep_unrated: bool = False) -> DataFrame:
    """Issuers whose every offshore score lies strictly inside 15..20."""
    t = BondTables(spark, root)
    ranges = score_range(_master_scores(t), ["ticker"])
    return ranges.where(in_band(keep_unrated=keep_unrated)).select(
        "ticker", "max_score", "min_score")


def issuer_consensus(t: BondTables, bonds: DataFrame | None = None) -> DataFrame:
    """(ticker, score, n_scores): mean of all bond x agency scores, half-even."""
    return consensus(_master_scores(t, bonds), ["ticker"])


def consensus_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each issuer's consensus offshore rating (15 when unrated)."""
    t = BondTables(spark, root)
    return name_scores(issuer_consensus(t), t.credit_scale, "offshore").select(
        "ticker", "score", "rating", "n_scores")


def pool_rows(t: BondTables, index_id: str = SCREEN_INDEX, home: str = HOME_COUNTRY) -> DataFrame:
    """Curated home issuers plus foreign issuers whose senior member bonds
    are all rated inside the high-yield band (lazy)."""
    domestic = t.issuers.where(F.col("list_name") == "domestic").select("ticker", "sector")
    bonds = (members_of(t.bond_master, t.index_members, index_id)
             .where(F.col("country").isNotNull() & (F.col("country") != home)
                    & senior_predicate()))
    scores = offshore_scores(t.agency_ratings, t.credit_scale, SCORED_AGENCIES)
    rated = bonds.select("bond_id", "ticker", "country").join(
        scores.select("bond_id", "score"), "bond_id")
    foreign = (score_range(rated, ["ticker", "country"])
               .where(F.col("max_score").isNotNull() & in_band())
               .select("ticker", F.lit(FOREIGN_SECTOR).alias("sector")))
    return domestic.unionByName(foreign)


def issuer_pool(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX) -> DataFrame:
    """Select the index issuer pool and export it as a file for later jobs."""
    t = BondTables(spark, root)
    return export_csv(pool_rows(t, index_id), f"{store_root(spark, root)}/exports/issuer_pool")


def monthly_issuer_pool(spark: SparkSession, root: str, index_id: str = SCREEN_INDEX,
                        home: str = HOME_COUNTRY) -> DataFrame:
    """Home issuers of member bonds inside the high-yield band, with their
    score range and sector, exported as a file for the monthly rebalance.

    All four agencies count.  Issuers without any score stay in, and member
    bonds without a ticker form one issuer.
    """
    t = BondTables(spark, root)
    bonds = members_of(t.bond_master, t.index_members, index_id).where(F.col("country") == home)
    scores = offshore_scores(t.agency_ratings, t.credit_scale, OFFSHORE_AGENCIES, by_agency=True)
    rated = bonds.select("bond_id", "ticker").join(scores.select("bond_id", "score"), "bond_id", "left")
    pool = score_range(rated, ["ticker"]).where(in_band(keep_unrated=True)).join(t.issuers, "ticker", "left").select(
        "ticker", "max_score", "min_score", "issuer_name", "sector", "list_name")
    return export_csv(pool, f"{store_root(spark, root)}/exports/monthly_issuer_pool")


def onshore_sources(t: BondTables, index_id: str = ONSHORE_INDEX) -> DataFrame:
    """(ticker, primary_score, secondary_score) per issuer of the universe.

    Primary: the best cleaned label of five domestic agencies on the bond's
    obligor.  Secondary: the local source's label by exchange code.
    """
    bonds = (members_of(t.bond_master, t.index_members, index_id)
             .where(F.col("ticker").isNotNull())
             .select("bond_id", "ticker", "obligor_id", "local_code"))
    obligor = bonds.select("ticker", "obligor_id").join(t.obligor_ratings, "obligor_id")
    labels = obligor.unpivot(["ticker"], list(ONSHORE_AGENCIES), "agency", "label")
    primary = (score_labels(clean_labels(labels, trim=True), t.credit_scale, "onshore")
               .groupBy("ticker").agg(F.max("score").alias("primary_score")))
    local = (bonds.select("ticker", "local_code").join(t.local_ratings, "local_code")
             .withColumn("label", F.nullif(F.col("rating"), F.lit("NaN"))))
    secondary = (score_labels(local, t.credit_scale, "onshore", label_col="label")
                 .groupBy("ticker").agg(F.max("score").alias("secondary_score")))
    tickers = bonds.select("ticker").distinct()
    return tickers.join(primary, "ticker", "left").join(secondary, "ticker", "left")


def rating_source_fallback(spark: SparkSession, root: str,
                           index_id: str = ONSHORE_INDEX) -> DataFrame:
    """Onshore score per issuer: primary agencies, else the local source."""
    t = BondTables(spark, root)
    s = onshore_sources(t, index_id)
    return s.select(
        "ticker", "primary_score", "secondary_score",
        F.coalesce("primary_score", "secondary_score").alias("score"),
        F.when(F.col("primary_score").isNotNull(), F.lit("primary"))
        .when(F.col("secondary_score").isNotNull(), F.lit("secondary")).alias("source"))


def onshore_rows(t: BondTables, index_id: str = ONSHORE_INDEX) -> DataFrame:
    s = onshore_sources(t, index_id).select(
        "ticker", F.coalesce("primary_score", "secondary_score").alias("score"))
    rated = s.where(F.col("score").isNotNull())
    return name_scores(rated, t.credit_scale, "onshore").select("ticker", "score", "rating")


def onshore_ratings(spark: SparkSession, root: str, index_id: str = ONSHORE_INDEX) -> DataFrame:
    """Best onshore rating per domestic issuer, stored for later jobs."""
    t = BondTables(spark, root)
    return overwrite_table(onshore_rows(t, index_id),
                           f"{store_root(spark, root)}/onshore_rating")


def id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Each bond's issuer, obligor and local code with the labels they reach."""
    t = BondTables(spark, root)
    labelled = (t.obligor_ratings
                .where(F.greatest(*[F.col(a).isNotNull() for a in ONSHORE_AGENCIES]))
                .select("obligor_id", F.lit(True).alias("has_obligor_rating")))
    local = t.local_ratings.select(
        "local_code", F.nullif(F.col("rating"), F.lit("NaN")).alias("local_rating"))
    return (t.bond_master.select("bond_id", "ticker", "obligor_id", "local_code")
            .join(labelled, "obligor_id", "left").join(local, "local_code", "left")
            .select("bond_id", "ticker", "obligor_id", "local_code",
                    F.coalesce("has_obligor_rating", F.lit(False)).alias("has_obligor_rating"),
                    "local_rating"))


# Reference SQL (DuckDB, source tables as views) stating what each job returns.
# DuckDB's regular expressions also take the first matching alternative.

_LABELS_CTE = """
labels AS (
  SELECT bond_id, 'sp' AS agency, sp AS label FROM agency_ratings
  UNION ALL SELECT bond_id, 'moody', moody FROM agency_ratings
  UNION ALL SELECT bond_id, 'fitch', fitch FROM agency_ratings
  UNION ALL SELECT bond_id, 'composite', composite FROM agency_ratings)"""

_GENERAL = r"'\*[+-]?|-u|-1|NR|WR|WD|pi|[()uPe ]'"

_SCORES_CTE = _LABELS_CTE + f""",
cleaned AS (SELECT bond_id, agency, label,
                   regexp_replace(label, {_GENERAL}, '', 'g') AS cleaned FROM labels),
scores AS (
  SELECT c.bond_id, c.agency, c.cleaned, s.score FROM cleaned c
  LEFT JOIN credit_scale s ON s.scale_name = 'offshore' AND s.rating = c.cleaned)"""

_CANONICAL_CTE = """
canon AS (SELECT score, min(rating) AS rating FROM credit_scale
          WHERE scale_name = 'offshore' AND canonical GROUP BY score)"""

AGENCY_LABELS_SQL = f"WITH {_LABELS_CTE} SELECT bond_id, agency, label FROM labels"

GENERAL_CLEAN_SQL = f"""
WITH {_LABELS_CTE}
SELECT bond_id, agency, label AS raw, regexp_replace(label, {_GENERAL}, '', 'g') AS cleaned
FROM labels
"""

PER_AGENCY_CLEAN_SQL = f"""
WITH {_LABELS_CTE}
SELECT bond_id, agency, label AS raw,
       CASE agency
         WHEN 'moody' THEN regexp_replace(label, '\\*-|NR|WR|[()uPe ]', '', 'g')
         WHEN 'sp' THEN regexp_replace(label, '\\*-?|NR|[u ]', '', 'g')
         ELSE regexp_replace(label, '\\*-?|NR|WD|[u ]', '', 'g') END AS cleaned
FROM labels
"""

OFFSHORE_SCORES_SQL = f"WITH {_SCORES_CTE} SELECT bond_id, agency, cleaned, score FROM scores"

LOWEST_BOND_RATING_SQL = f"""
WITH {_SCORES_CTE}, {_CANONICAL_CTE},
low AS (SELECT bond_id, min(score) AS min_score FROM scores GROUP BY bond_id)
SELECT l.bond_id, l.min_score, CASE WHEN l.min_score IS NULL THEN 'unrated' ELSE c.rating END
       AS rating
FROM low l LEFT JOIN canon c ON c.score = l.min_score
"""

ISSUER_COUNTRY_RANGE_SQL = f"""
WITH {_SCORES_CTE}
SELECT m.ticker, m.country, max(s.score) AS max_score, min(s.score) AS min_score,
       count(DISTINCT CASE WHEN s.score IS NOT NULL THEN s.bond_id END) AS rated_bonds
FROM bond_master m LEFT JOIN scores s ON s.bond_id = m.bond_id AND s.agency IN ('sp', 'moody', 'fitch')
GROUP BY m.ticker, m.country
"""

ISSUER_RANGE_FOUR_AGENCIES_SQL = f"""
WITH {_LABELS_CTE},
cleaned AS (
  SELECT bond_id, CASE agency
    WHEN 'moody' THEN regexp_replace(label, '\\*-|NR|WR|[()uPe ]', '', 'g')
    WHEN 'sp' THEN regexp_replace(label, '\\*-?|NR|[u ]', '', 'g')
    ELSE regexp_replace(label, '\\*-?|NR|WD|[u ]', '', 'g') END AS cleaned FROM labels),
per_bond AS (
  SELECT c.bond_id, max(s.score) AS mx, min(s.score) AS mn FROM cleaned c
  LEFT JOIN credit_scale s ON s.scale_name = 'offshore' AND s.rating = c.cleaned
  GROUP BY c.bond_id)
SELECT m.ticker, max(p.mx) AS max_score, min(p.mn) AS min_score
FROM per_bond p JOIN bond_master m USING (bond_id)
WHERE m.ticker IS NOT NULL GROUP BY m.ticker
"""

HOME_ISSUERS_IN_BAND_SQL = f"""
WITH {_LABELS_CTE},
bonds AS (SELECT bond_id, ticker FROM bond_master WHERE country = 'CN'
          AND bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')),
ranges AS (
  SELECT b.ticker, max(s.score) AS max_score, min(s.score) AS min_score
  FROM bonds b LEFT JOIN labels l USING (bond_id)
  LEFT JOIN credit_scale s ON s.scale_name = 'offshore' AND s.rating = CASE l.agency
    WHEN 'moody' THEN regexp_replace(l.label, '\\*-|NR|WR|[()uPe ]', '', 'g')
    WHEN 'sp' THEN regexp_replace(l.label, '\\*-?|NR|[u ]', '', 'g')
    ELSE regexp_replace(l.label, '\\*-?|NR|WD|[u ]', '', 'g') END
  GROUP BY b.ticker)
SELECT r.ticker, r.max_score, r.min_score, i.issuer_name, i.sector, i.list_name
FROM ranges r LEFT JOIN issuers i ON i.ticker = r.ticker
WHERE r.max_score IS NULL OR (r.max_score < 21 AND r.min_score > 14)
"""

_MASTER_SCORES_CTE = _SCORES_CTE + """,
master_scores AS (
  SELECT m.bond_id, m.ticker, s.score FROM bond_master m
  LEFT JOIN scores s ON s.bond_id = m.bond_id AND s.agency IN ('sp', 'moody', 'fitch')
  WHERE m.ticker IS NOT NULL)"""

HIGH_YIELD_BAND_ISSUERS_SQL = f"""
WITH {_MASTER_SCORES_CTE}
SELECT ticker, max(score) AS max_score, min(score) AS min_score FROM master_scores
GROUP BY ticker HAVING max(score) < 21 AND min(score) > 14
"""

ISSUER_CONSENSUS_RATING_SQL = f"""
WITH {_MASTER_SCORES_CTE}, {_CANONICAL_CTE},
cons AS (SELECT ticker, coalesce(CAST(round_even(avg(score), 0) AS INTEGER), 15) AS score,
                count(score) AS n_scores FROM master_scores GROUP BY ticker)
SELECT c.ticker, c.score, k.rating, c.n_scores FROM cons c LEFT JOIN canon k USING (score)
"""

_POOL_CTE = _SCORES_CTE + """,
foreign_bonds AS (
  SELECT m.bond_id, m.ticker, m.country FROM bond_master m
  WHERE m.bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')
    AND m.country IS NOT NULL AND m.country <> 'CN' AND m.capital_tier = ''
    AND NOT coalesce(contains(m.payment_rank, 'Subordinated'), false)),
foreign_ranges AS (
  SELECT f.ticker, f.country, max(s.score) AS mx, min(s.score) AS mn
  FROM foreign_bonds f JOIN scores s ON s.bond_id = f.bond_id
  WHERE s.agency IN ('sp', 'moody', 'fitch') GROUP BY f.ticker, f.country),
pool AS (
  SELECT ticker, sector FROM issuers WHERE list_name = 'domestic'
  UNION ALL
  SELECT ticker, 'NON CHINA' FROM foreign_ranges WHERE mx IS NOT NULL AND mx < 21 AND mn > 14)"""

INDEX_ISSUER_POOL_SQL = f"WITH {_POOL_CTE} SELECT ticker, sector FROM pool"

_ONSHORE_CTE = r"""
bonds AS (
  SELECT bond_id, ticker, obligor_id, local_code FROM bond_master
  WHERE ticker IS NOT NULL
    AND bond_id IN (SELECT bond_id FROM index_members WHERE index_id = 'HYCHINA')),
ob AS (SELECT b.ticker, o.* FROM bonds b JOIN obligor_ratings o USING (obligor_id)),
ol AS (
  SELECT ticker, agency_1 AS label FROM ob UNION ALL SELECT ticker, agency_2 FROM ob
  UNION ALL SELECT ticker, agency_3 FROM ob UNION ALL SELECT ticker, agency_4 FROM ob
  UNION ALL SELECT ticker, agency_5 FROM ob),
primary_scores AS (
  SELECT l.ticker, max(s.score) AS primary_score FROM ol l
  LEFT JOIN credit_scale s ON s.scale_name = 'onshore'
   AND s.rating = trim(regexp_replace(l.label, '\*[+-]?|-u|-1|NR|WR|WD|pi|[()uPe ]', '', 'g'))
  GROUP BY l.ticker),
secondary_scores AS (
  SELECT b.ticker, max(s.score) AS secondary_score FROM bonds b
  JOIN local_ratings r USING (local_code)
  LEFT JOIN credit_scale s ON s.scale_name = 'onshore' AND s.rating = nullif(r.rating, 'NaN')
  GROUP BY b.ticker),
tickers AS (SELECT DISTINCT ticker FROM bonds),
both_sources AS (
  SELECT t.ticker, p.primary_score, q.secondary_score FROM tickers t
  LEFT JOIN primary_scores p USING (ticker) LEFT JOIN secondary_scores q USING (ticker))"""

ONSHORE_SOURCE_FALLBACK_SQL = f"""
WITH {_ONSHORE_CTE}
SELECT ticker, primary_score, secondary_score, coalesce(primary_score, secondary_score) AS score,
       CASE WHEN primary_score IS NOT NULL THEN 'primary'
            WHEN secondary_score IS NOT NULL THEN 'secondary' END AS source
FROM both_sources
"""

BEST_ONSHORE_RATING_SQL = f"""
WITH {_ONSHORE_CTE},
canon AS (SELECT score, min(rating) AS rating FROM credit_scale
          WHERE scale_name = 'onshore' AND canonical GROUP BY score),
rated AS (SELECT ticker, coalesce(primary_score, secondary_score) AS score FROM both_sources)
SELECT r.ticker, r.score, c.rating FROM rated r LEFT JOIN canon c USING (score)
WHERE r.score IS NOT NULL
"""

BOND_ID_CROSSWALK_SQL = """
SELECT m.bond_id, m.ticker, m.obligor_id, m.local_code,
       EXISTS (SELECT 1 FROM obligor_ratings o WHERE o.obligor_id = m.obligor_id
               AND (o.agency_1 IS NOT NULL OR o.agency_2 IS NOT NULL OR o.agency_3 IS NOT NULL
                    OR o.agency_4 IS NOT NULL OR o.agency_5 IS NOT NULL)) AS has_obligor_rating,
       (SELECT nullif(l.rating, 'NaN') FROM local_ratings l WHERE l.local_code = m.local_code)
         AS local_rating
FROM bond_master m
"""
