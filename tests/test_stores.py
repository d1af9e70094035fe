"""Stored tables, exports and settings that the index jobs share."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bondlab.functions.text import fixed_text
from bondlab.operators.capping import cap_weights
from bondlab.plans import history, index
from bondlab.session import store_root
from bondlab.sources.sinks import export_csv, overwrite_table
from bondlab.sources.tables import BondTables, read_lookup


def test_empty_table_replaces_the_stored_rows(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "dt date, x int"
    overwrite_table(spark.createDataFrame([(dt.date(2020, 1, 1), 1)], schema), path, "dt")
    empty = overwrite_table(spark.createDataFrame([], schema), path, "dt")
    assert empty.columns == ["dt", "x"] and empty.count() == 0


def test_failed_rebuild_keeps_the_stored_table(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.range(3), path)
    broken = spark.range(3).select(F.raise_error(F.lit("no rows")).cast("long").alias("id"))
    with pytest.raises(Exception, match="no rows"):
        overwrite_table(broken, path)
    assert spark.read.parquet(path).count() == 3


def test_hot_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 400_000, numPartitions=8).select(
        F.lit(dt.date(2020, 1, 1)).alias("dt"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        stored = overwrite_table(rows, str(tmp_path / "t"), "dt")
    finally:
        spark.conf.unset(size)
    assert stored.count() == 400_000
    assert len(list((tmp_path / "t" / "dt=2020-01-01").glob("*.parquet"))) > 1


def test_exports_keep_empty_text_and_line_breaks(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, 'two\nlines "quoted", and a comma'), (4, " blank ")]
    path = str(tmp_path / "t")
    returned = export_csv(spark.createDataFrame(rows, "id int, text string"), path)
    assert sorted(map(tuple, returned.collect())) == rows
    assert sorted(map(tuple, read_lookup(spark, path, "id int, text string").collect())) == rows


def test_capping_no_entities_gives_no_rows(spark):
    assert cap_weights(spark.createDataFrame([], "ticker string, market_value double"), 0.05).count() == 0


def test_display_figures_have_no_thousands_marks(spark):
    assert spark.range(1).select(fixed_text(F.lit(12345.678), 1)).first()[0] == "12345.7"


def test_date_outside_the_window_is_an_error(spark, small_root):
    with pytest.raises(ValueError, match="outside the window"):
        index.holdings_on_date(spark, small_root, d=dt.date(2021, 3, 31))


def test_window_can_be_moved_to_later_quotes(spark, small_root, tmp_path):
    """The same data dated two years later: later month-ends are found."""
    later = tmp_path / "later"
    later.mkdir()
    for name in ("bond_master", "bond_snapshot", "index_members", "market_holidays"):
        (later / f"{name}.parquet").symlink_to(f"{small_root}/{name}.parquet")
    quotes = BondTables(spark, small_root).bond_quotes.withColumn("dt", F.date_add("dt", 728))
    quotes.write.parquet(str(later / "bond_quotes.parquet"))
    held = index.monthend_bond_weights(spark, str(later), start=dt.date(2020, 10, 1),
                                       end=dt.date(2021, 9, 24))
    assert held.agg(F.max("dt")).first()[0] > dt.date(2021, 7, 1)


def test_excluded_issuer_leaves_history_and_index(spark, small_root):
    panel = index.daily_panel(spark, small_root)
    ticker = panel.where("ticker IS NOT NULL").first()["ticker"]
    left = index.daily_panel(spark, small_root, exclude_tickers=[ticker])
    assert left.where(F.col("ticker") == ticker).count() == 0 < left.count()
    bonds = {r[0] for r in panel.where(F.col("ticker") == ticker).select("bond_id").distinct().collect()}
    rows = history.price_history(spark, small_root, exclude_tickers=[ticker])
    assert not bonds & {r[0] for r in rows.select("bond_id").distinct().collect()}


def test_refresh_clears_days_without_rows(spark, small_root):
    stored = f"{store_root(spark, small_root)}/price_history"
    history.price_history(spark, small_root)
    day = dt.date(2019, 3, 1)
    outside = sorted(file for file in os.listdir(f"{stored}/dt={day}"))
    first = history.trailing_window_refresh(spark, small_root, n=5)
    assert first.count() > 0
    assert history.trailing_window_refresh(spark, small_root, n=5, index_id="none").count() == 0
    assert sorted(file for file in os.listdir(f"{stored}/dt={day}")) == outside
    history.price_history(spark, small_root)


def test_gaps_name_the_days_without_a_return(spark, odd_root):
    levels = index.total_return_index(spark, odd_root)
    void = {r[0] for r in levels.where("mtd_return IS NULL OR isnan(mtd_return)").select("dt").collect()}
    gaps = index.return_gaps(spark, odd_root)
    assert {r[0] for r in gaps.where("voids_return").select("dt").collect()} == void
    skipped = index.total_return_index(spark, odd_root, missing="skip")
    assert skipped.where("mtd_return IS NULL OR isnan(mtd_return)").count() == 0
