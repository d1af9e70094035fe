"""Monthly publication of the index from stored state.

A run adds the days from one month-end to the next.  It reads only the
quotes of its own window: what it needs from earlier ones was stored by the
run before.  Published levels are never written again, whatever is loaded
later.

Stored under one folder, by the month-end that a run starts from:

* ``levels``: the published days;
* ``quotes``: the last quote of every bond and source before that month-end;
* ``anchors``: the first month-end on which each bond had a price, from which
  its coupon accrues.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.dates import days360
from bondlab.functions.numeric import usable
from bondlab.operators.calendar import business_calendar
from bondlab.operators.history import reduce_seed
from bondlab.plans.index import IndexRun
from bondlab.session import store_root
from bondlab.sources.schemas import QUOTE_FIELDS
from bondlab.sources.sinks import is_complete
from bondlab.sources.tables import BondTables

QUOTES = ("bond_id", "src", "dt", "loaded_at", *QUOTE_FIELDS)
LEVELS = "dt date, mtd_return double, covered double, index_level double"
ANCHORS = "bond_id string, anchor date"


def month_ends(t: BondTables, calendar_name: str = "HK") -> list[_dt.date]:
    """Month-ends within the span of the quotes, in order."""
    first, last = t.bond_quotes.agg(F.min("dt"), F.max("dt")).first()
    if first is None:
        return []
    calendar = business_calendar(t.market_holidays, calendar_name, first, last)
    days = calendar.where(F.col("is_month_end") & F.col("dt").between(F.lit(first), F.lit(last)))
    return [row.dt for row in days.orderBy("dt").collect()]


def publish_month(spark: SparkSession, root: str, folder: str, start: _dt.date, end: _dt.date,
                  previous: _dt.date | None, **settings) -> None:
    """Publish the days after ``start`` up to ``end``, both month-ends.

    ``previous`` is the month-end that the run before started from, or None
    for the first run, which alone reads older quotes.
    """
    t = BondTables(spark, root)
    quotes = t.bond_quotes.select(*QUOTES)
    if previous is None:
        earlier, chain = quotes.where(F.col("dt") < F.lit(start)), 1.0
        anchors = spark.createDataFrame([], ANCHORS)
    else:
        stored = spark.read.schema(quotes.schema).parquet(f"{folder}/quotes/{previous}")
        earlier = stored.unionByName(quotes.where((F.col("dt") >= F.lit(previous)) & (F.col("dt") < F.lit(start))))
        anchors = spark.read.schema(ANCHORS).parquet(f"{folder}/anchors/{previous}")
        last = (spark.read.schema(LEVELS).parquet(f"{folder}/levels/month_end={previous}")
                .where(F.col("dt") == F.lit(start)).first())
        chain = last.index_level / 100 if last and last.index_level is not None else None
    reduce_seed(earlier, start).write.mode("overwrite").parquet(f"{folder}/quotes/{start}")
    window = quotes.where(F.col("dt").between(F.lit(start), F.lit(end)))
    seeded = spark.read.schema(quotes.schema).parquet(f"{folder}/quotes/{start}").unionByName(window)
    run = IndexRun(spark, root, start=start, end=end, quotes=seeded, **settings)

    entering = run.panel.where(F.col("dt") == F.lit(start)).select("bond_id").join(anchors, "bond_id", "left_anti")
    anchors.unionByName(entering.withColumn("anchor", F.lit(start))).write.mode("overwrite").parquet(
        f"{folder}/anchors/{start}")
    anchors = spark.read.schema(ANCHORS).parquet(f"{folder}/anchors/{start}")

    def value(price: str, day) -> Column:
        return F.col(price) + F.col("coupon") * days360("anchor", day) / 360

    held = run.bond_weights.where(F.col("dt") == F.lit(start)).select(
        "bond_id", "weight", F.col("px_mid").alias("_price")).join(anchors, "bond_id")
    days = run.panel.where(F.col("dt") > F.lit(start)).select("bond_id", "dt", "px_mid", "coupon")
    factors = days.join(held, "bond_id", "left").withColumn(
        "factor", F.try_divide(value("px_mid", "dt"), value("_price", F.lit(start))))
    used = (F.col("weight") > 0) & usable("factor")
    daily = factors.groupBy("dt").agg(
        F.sum(F.when(used, F.col("weight") * F.col("factor"))).alias("_sum"),
        F.coalesce(F.sum(F.when(used, F.col("weight"))), F.lit(0.0)).alias("covered"))
    daily = daily.withColumn("mtd_return", F.try_divide("_sum", "covered")).select(
        "dt", "mtd_return", "covered", (F.col("mtd_return") * F.lit(chain).cast("double") * 100).alias("index_level"))
    daily.coalesce(1).write.mode("overwrite").parquet(f"{folder}/levels/month_end={start}")  # one row per day


def index_publication(spark: SparkSession, root: str, until: _dt.date | None = None, folder: str | None = None,
                      **settings) -> DataFrame:
    """Publish every month that is complete and not yet published.

    ``until`` stops after the month that ends there.  Returns all published
    days.  A run that stopped half-way is done again.
    """
    folder = folder or f"{store_root(spark, root)}/index_publication"
    ends = [d for d in month_ends(BondTables(spark, root), settings.get("calendar_name", "HK"))
            if until is None or d <= until]
    for previous, start, end in zip([None, *ends], ends, ends[1:]):
        if not is_complete(spark, f"{folder}/levels/month_end={start}"):
            publish_month(spark, root, folder, start, end, previous, **settings)
    schema = spark.createDataFrame([], LEVELS + ", month_end date").schema
    if len(ends) < 2:
        levels = spark.createDataFrame([], schema)
    else:
        levels = spark.read.schema(schema).parquet(f"{folder}/levels")
    return levels.select("dt", "month_end", "mtd_return", "covered", "index_level")
