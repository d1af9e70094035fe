"""Column functions: 30/360 day counts, effective maturity, rating patterns,
and the business calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bondlab.functions.dates import days360, effective_maturity, trailing_window
from bondlab.functions.ratings import clean_label, clean_label_by_agency
from bondlab.operators.calendar import business_calendar

D = dt.date


@pytest.mark.parametrize("start, end, days", [
    (D(2019, 1, 31), D(2019, 2, 28), 28),
    (D(2019, 2, 28), D(2019, 3, 31), 33),
    (D(2019, 1, 31), D(2019, 3, 31), 60),
    (D(2019, 3, 29), D(2021, 3, 29), 720),
    (D(2019, 3, 29), D(2021, 3, 30), 721),
    (D(2019, 9, 30), D(2019, 1, 15), -255),
])
def test_days360(spark, start, end, days):
    df = spark.createDataFrame([(start, end)], "a date, b date")
    assert df.select(days360("a", "b")).first()[0] == days


def test_days360_null(spark):
    df = spark.createDataFrame([(D(2019, 1, 1), None)], "a date, b date")
    assert df.select(days360("a", "b")).first()[0] is None


def test_effective_maturity(spark):
    rows = [(D(2019, 3, 1), D(2020, 1, 1), D(2019, 6, 1)),
            (None, D(2020, 1, 1), D(2019, 6, 1)),
            (None, None, D(2019, 6, 1)),
            (None, None, None)]
    df = spark.createDataFrame(rows, "called_date date, stated_maturity date, first_call_date date")
    got = [r[0] for r in df.select(effective_maturity()).collect()]
    assert got == [D(2019, 3, 1), D(2020, 1, 1), D(2019, 6, 1), None]


def test_trailing_window():
    assert trailing_window("2019-10-01", 30) == (D(2019, 9, 1), D(2019, 9, 30))


# Raw label -> (general, moody, sp, fitch/composite) cleaned forms.
CLEANING = [
    ("BB *-", "BB", "BB", "BB", "BB"),
    ("BB- *-", "BB-", "BB-", "BB-", "BB-"),
    ("BB *+", "BB", "BB*+", "BB+", "BB+"),
    ("BB-u", "BB", "BB-", "BB-", "BB-"),
    ("B+u", "B+", "B+", "B+", "B+"),
    ("(P)Ba2", "Ba2", "Ba2", "(P)Ba2", "(P)Ba2"),
    ("B1e", "B1", "B1", "B1e", "B1e"),
    ("BBpi", "BB", "BBpi", "BBpi", "BBpi"),
    ("A-1", "A", "A-1", "A-1", "A-1"),
    ("NR", "", "", "", ""),
    ("WR", "", "", "WR", "WR"),
    ("WD", "", "WD", "WD", ""),
    (None, None, None, None, None),
]


def test_rating_patterns(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING], "raw string")
    out = df.select(
        "raw", clean_label("raw").alias("general"),
        clean_label_by_agency("raw", F.lit("moody")).alias("moody"),
        clean_label_by_agency("raw", F.lit("sp")).alias("sp"),
        clean_label_by_agency("raw", F.lit("fitch")).alias("fitch"),
        clean_label_by_agency("raw", F.lit("composite")).alias("composite")).collect()
    for row, (raw, general, moody, sp, fitch) in zip(out, CLEANING):
        assert (row.general, row.moody, row.sp, row.fitch, row.composite) == \
            (general, moody, sp, fitch, fitch), raw


def test_calendar_month_end_with_holiday(spark):
    holidays = spark.createDataFrame(
        [("HK", D(2018, 3, 30), "made-up closure"), ("CN", D(2019, 3, 29), "other market")],
        "calendar_name string, holiday_date date, holiday_name string")
    cal = business_calendar(holidays, "HK", D(2018, 3, 1), D(2019, 3, 31))
    ends = {r.dt: r for r in cal.collect()}
    assert ends[D(2019, 3, 15)].month_end == D(2019, 3, 29)
    assert ends[D(2018, 3, 10)].month_end == D(2018, 3, 29)
    assert ends[D(2018, 4, 3)].prev_month_end == D(2018, 3, 29)
    assert ends[D(2018, 3, 1)].prev_month_end == D(2018, 2, 28)
    assert not ends[D(2018, 3, 30)].is_business
    assert not ends[D(2019, 3, 30)].is_business
    assert ends[D(2019, 3, 29)].is_month_end
    assert min(ends) == D(2018, 3, 1) and max(ends) == D(2019, 3, 31)


def test_text_helpers(spark):
    from bondlab.functions.text import fixed_text, parse_date, percent_text, qualify_identifier
    df = spark.createDataFrame([("XS1", "2019/3/29", 0.01234, 2.345)],
                               "id string, d string, w double, x double")
    r = df.select(qualify_identifier("id", "BGN").alias("q"), parse_date("d").alias("d"),
                  parse_date(F.lit("2019-03-29")).alias("iso"),
                  parse_date(F.lit("not a date")).alias("bad"),
                  percent_text("w").alias("p"), fixed_text("x", 1).alias("f")).first()
    assert (r.q, r.d, r.iso, r.bad, r.p, r.f) == ("XS1@BGN", D(2019, 3, 29), D(2019, 3, 29), None,
                                                 "1.23%", "2.3")


def test_sql_over_registered_views(spark):
    import os
    from bondlab.sources.tables import register_views
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    register_views(spark, root, ["bond_master", "index_members"])
    n = spark.sql("SELECT count(*) FROM bond_master WHERE bond_id IN "
                  "(SELECT bond_id FROM index_members WHERE index_id = 'HYASIA')").first()[0]
    assert n > 0


def test_calendar_month_without_business_day(spark):
    # Made-up closures covering every weekday of February 2019.
    closed = [D(2019, 2, d) for d in range(1, 29) if D(2019, 2, d).weekday() < 5]
    holidays = spark.createDataFrame([("HK", d, "made-up closure") for d in closed],
                                     "calendar_name string, holiday_date date, holiday_name string")
    cal = {r.dt: r for r in business_calendar(holidays, "HK", D(2019, 2, 1),
                                              D(2019, 3, 31)).collect()}
    assert cal[D(2019, 2, 28)].month_end is None
    assert not cal[D(2019, 2, 28)].is_month_end
    assert cal[D(2019, 3, 5)].prev_month_end is None
    assert cal[D(2019, 2, 1)].prev_month_end == D(2019, 1, 31)


def test_join_bounded_broadcasts_only_under_the_bound(spark):
    from bondlab.operators.joins import MAX_BROADCAST_ROWS, join_bounded

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k").groupBy("k").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = join_bounded(big, small, "k", bound_rows=10)
        unbounded = join_bounded(big, small, "k")
        too_big = join_bounded(big, small, "k", bound_rows=MAX_BROADCAST_ROWS + 1)
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().sparkPlan().toString()
        for df in (unbounded, too_big):
            assert "BroadcastHashJoin" not in df._jdf.queryExecution().sparkPlan().toString()
        assert hinted.count() == unbounded.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
