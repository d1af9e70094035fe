"""Portfolio operators: sleeves, top-yield selection, breakdowns, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlab.functions.numeric import usable
from bondlab.operators.joins import join_bounded

# Model-portfolio sleeves: the sector that selects each and its allocation.
PROPERTY_SECTOR = "PROPERTY"
FOREIGN_SECTOR = "NON CHINA"
SLEEVE_ALLOCATIONS = {"property": 0.50, "foreign": 0.15, "other": 0.35}


def three_sleeves(sector="sector"):
    """property / foreign / other by exact sector text; null sector: none."""
    s = F.col(sector) if isinstance(sector, str) else sector
    return (F.when(s == PROPERTY_SECTOR, F.lit("property"))
            .when(s == FOREIGN_SECTOR, F.lit("foreign"))
            .when(s.isNotNull(), F.lit("other")))


def two_sleeves(sector="sector"):
    """property / other (any other non-null sector)."""
    s = F.col(sector) if isinstance(sector, str) else sector
    return F.when(s == PROPERTY_SECTOR, F.lit("property")).when(s.isNotNull(), F.lit("other"))


def top_per_group(df: DataFrame, key: str = "ticker", value: str = "yld") -> DataFrame:
    """Rows whose value equals their group's maximum usable value; ties kept.

    The maximum is a map-side-combined aggregate; the rows are then matched
    on (key, value), which spreads a large group over many partitions.
    """
    candidates = df.where(F.col(key).isNotNull() & usable(value))
    best = candidates.groupBy(key).agg(F.max(value).alias("_best"))
    return candidates.join(best, (candidates[key] == best[key])
                           & (candidates[value] == best["_best"]), "left_semi")


def breakdown(holdings: DataFrame, dimensions, weight: str = "weight") -> DataFrame:
    """Total weight and holding count per value of each dimension.

    Dimensions are unpivoted to (dimension, value) rows and aggregated in
    one pass; a null value is a group of its own.
    """
    cast = holdings.select(weight, *[F.col(d).cast("string").alias(d) for d in dimensions])
    long = cast.unpivot([weight], list(dimensions), "dimension", "value")
    return long.groupBy("dimension", "value").agg(
        F.sum(weight).alias("weight"), F.count(F.lit(1)).alias("holdings"))


def global_positions(df: DataFrame, order_cols, name: str = "position") -> DataFrame:
    """1-based consecutive positions in a total order, computed distributively.

    Rows are range-partitioned and sorted, checkpointed so the layout is
    fixed, and numbered within each partition; partition offsets come from
    per-partition counts (one row per partition).  No step gathers the rows
    into one task.  ``order_cols`` must order rows totally.
    """
    from bondlab.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    numbered = (sorted_rows.withColumn("_part", F.shiftright("_mid", 33))
                .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33)))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    parts = sorted_rows.rdd.getNumPartitions()
    return (join_bounded(numbered, offsets.select("_part", "_offset"), "_part", bound_rows=parts)
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_mid", "_part", "_local", "_offset"))
