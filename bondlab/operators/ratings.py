"""Rating operators: unpivot agency labels, clean, score, summarise.

Rating scales are small fixed tables (a few dozen labels), so they are
broadcast to every join that scores or names a rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlab.functions.ratings import (GENERAL_PATTERN, OFFSHORE_AGENCIES, clean_label,
                                       clean_label_by_agency)

UNRATED = "unrated"


def unpivot_labels(ratings: DataFrame, key: str, agencies=OFFSHORE_AGENCIES,
                   label_col: str = "label") -> DataFrame:
    """One row per key and agency; missing labels are kept as nulls."""
    return ratings.unpivot([key], list(agencies), "agency", label_col)


def clean_labels(labels: DataFrame, label_col: str = "label", by_agency: bool = False,
                 pattern: str = GENERAL_PATTERN, trim: bool = False) -> DataFrame:
    """Add ``cleaned``: the label with its marks deleted."""
    cleaned = (clean_label_by_agency(label_col, "agency") if by_agency
               else clean_label(label_col, pattern))
    if trim:
        cleaned = F.trim(cleaned)
    return labels.withColumn("cleaned", cleaned)


def scale(credit_scale: DataFrame, scale_name: str) -> DataFrame:
    """(rating, score) pairs of one scale."""
    return (credit_scale.where(F.col("scale_name") == scale_name)
            .select("rating", "score").dropDuplicates(["rating"]))


def canonical_labels(credit_scale: DataFrame, scale_name: str) -> DataFrame:
    """(score, rating): the one label to use when naming a score."""
    return (credit_scale.where((F.col("scale_name") == scale_name) & F.col("canonical"))
            .groupBy("score").agg(F.min("rating").alias("rating")))


def score_labels(labels: DataFrame, credit_scale: DataFrame, scale_name: str = "offshore",
                 label_col: str = "cleaned", score_col: str = "score") -> DataFrame:
    """Add the score of each label by exact match; unknown labels get null."""
    s = scale(credit_scale, scale_name).select(
        F.col("rating").alias("_label"), F.col("score").alias(score_col))
    return (labels.join(s, F.col(label_col) == F.col("_label"), "left")
            .drop("_label"))


def name_scores(df: DataFrame, credit_scale: DataFrame, scale_name: str = "offshore",
                score_col: str = "score", rating_col: str = "rating",
                unrated: str | None = None) -> DataFrame:
    """Add the canonical label of a score column (``unrated`` when null)."""
    labels = canonical_labels(credit_scale, scale_name).select(
        F.col("score").alias("_score"), F.col("rating").alias("_rating"))
    out = df.join(labels, F.col(score_col) == F.col("_score"), "left")
    rating = F.col("_rating")
    if unrated is not None:
        rating = F.when(F.col(score_col).isNull(), F.lit(unrated)).otherwise(rating)
    return out.withColumn(rating_col, rating).drop("_score", "_rating")


def offshore_scores(agency_ratings: DataFrame, credit_scale: DataFrame,
                    agencies=("sp", "moody", "fitch"), by_agency: bool = False) -> DataFrame:
    """(bond_id, agency, label, cleaned, score) for the chosen agencies."""
    labels = unpivot_labels(agency_ratings.select("bond_id", *agencies), "bond_id", agencies)
    return score_labels(clean_labels(labels, by_agency=by_agency), credit_scale, "offshore")


def score_range(scores: DataFrame, keys) -> DataFrame:
    """max_score and min_score over non-null scores per key (null if none)."""
    return scores.groupBy(*keys).agg(F.max("score").alias("max_score"),
                                     F.min("score").alias("min_score"))


def in_band(low_exclusive: int = 14, high_exclusive: int = 21,
            keep_unrated: bool = False):
    """Predicate: every score strictly inside the band (optionally unrated too)."""
    inside = (F.col("max_score") < high_exclusive) & (F.col("min_score") > low_exclusive)
    inside = F.coalesce(inside, F.lit(False))
    if keep_unrated:
        inside = inside | F.col("max_score").isNull()
    return inside


def consensus(scores: DataFrame, keys, default: int = 15) -> DataFrame:
    """Mean score per key, rounded half to even; ``default`` when unscored."""
    return scores.groupBy(*keys).agg(
        F.coalesce(F.bround(F.avg("score"), 0).cast("int"), F.lit(default)).alias("score"),
        F.count("score").alias("n_scores"))
