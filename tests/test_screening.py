"""Saved searches and price checks on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from bondlab.plans import screening
from bondlab.plans.price_checks import challenged_prices
from bondlab.sources.tables import BondTables


@pytest.fixture(scope="module")
def bonds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bonds"))
    nothing = {f.name: None for f in screening.SCHEMAS["bond_master"].fields}
    master = [("a", "CN", 5.0, dt.date(2020, 1, 1)), ("b", "cn ", None, None), ("c", None, float("nan"), None),
              ("d", "HK", 0.0, dt.date(2019, 9, 30))]
    spark.createDataFrame([nothing | {"bond_id": b, "country": c, "coupon": k, "stated_maturity": m, "obligor_id": 7}
                           for b, c, k, m in master], screening.SCHEMAS["bond_master"]).write.parquet(f"{root}/bond_master.parquet")
    spark.createDataFrame([("a", 99.0, 4.0, 1.0), ("b", 98.0, float("nan"), 1.0), ("c", 97.0, None, 1.0)],
                          screening.SCHEMAS["bond_snapshot"]).write.parquet(f"{root}/bond_snapshot.parquet")
    return BondTables(spark, root)


@pytest.mark.parametrize("conditions, found", [
    ((), "abcd"),
    ((("country", "=", "CN"),), "a"),
    ((("country", "<>", "CN"),), "bd"),
    ((("country", "contains", "n "),), "b"),
    ((("coupon", "<>", "5"),), "d"),
    ((("coupon", ">=", "0"),), "ad"),
    ((("yld", ">=", "4"),), "a"),
    ((("yld", "<", "1e9"), ("obligor_id", "=", "7")), "a"),
    ((("stated_maturity", ">", "2019-09-30"),), "a"),
    ((("stated_maturity", "<=", "2019-09-30"),), "d")])
def test_conditions_find_bonds(bonds, conditions, found):
    assert "".join(sorted(r.bond_id for r in screening.find_bonds(bonds, conditions).collect())) == found


@pytest.mark.parametrize("wrong", [("nation", "=", "CN"), ("Country", "=", "CN"), ("country", "like", "CN"),
                                   ("coupon", "contains", "5"), ("coupon", "=", "five"), ("coupon", "<", "nan"),
                                   ("stated_maturity", "=", "30.9.2019"), ("country", "=", None)])
def test_wrong_conditions_are_errors(bonds, wrong):
    with pytest.raises(ValueError):
        screening.find_bonds(bonds, [wrong])
    with pytest.raises(ValueError):
        screening.fetch_fields(bonds, bonds.bond_master, ["price", "prize"])


def test_conditions_reach_the_scan(bonds):
    plan = screening.find_bonds(bonds, screening.DEFAULT_CONDITIONS)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(country,CN)" in plan and "GreaterThanOrEqual(yld,4.0)" in plan


def test_search_is_read_from_its_files(spark, small_root, tmp_path):
    folder = str(tmp_path / "search")
    screening.save_search(spark, folder, [("country", "=", "HK")], ["price", "bond_id", "country", "price"])
    rows = screening.saved_search(spark, small_root, folder)
    assert rows.columns == ["bond_id", "price", "country"]
    assert {r.country for r in rows.collect()} == {"HK"}


def quotes_of(spark, rows):
    loaded = dt.datetime(2019, 1, 1)
    return spark.createDataFrame([(b, s, dt.date(2019, 1, d), p, loaded + dt.timedelta(days=day)) for b, s, d, p, day in rows],
                                 "bond_id string, src string, dt date, px_mid double, loaded_at timestamp")


def test_challenged_prices(spark):
    nan = float("nan")
    rows = [("a", "BGN", 1, 100.0, 0), ("a", "BGN", 2, nan, 0), ("a", "BGN", 3, 110.0, 0),  # exactly 10%
            ("a", "BGN", 4, 121.1, 0), ("a", "BGN", 4, 121.1, 0), ("a", "BGN", 5, 500.0, 0), ("a", "BGN", 5, 121.1, 1),
            ("a", "BGN", 7, 121.1, 0), ("a", "BGN", 8, 121.1, 0), ("a", "BGN", 9, 121.1, 0), ("a", "BGN", 10, -1.0, 0),
            ("a", "BVAL", 3, 109.0, 0), ("a", "BVAL", 4, 120.0, 0), ("a", "BVAL", 7, None, 0),
            ("b", "BVAL", 1, 0.3, 0), ("b", "BVAL", 2, 0.27, 0), ("b", "BVAL", 3, 0.2, 0)]
    got = {(r.bond_id, r.src, r.dt.day, r.challenge): (r.px_mid, r.reference_px)
           for r in challenged_prices(quotes_of(spark, rows)).collect()}
    assert got == {("a", "BGN", 4, "jump"): (121.1, 110.0), ("a", "BVAL", 4, "jump"): (120.0, 109.0),
                   ("a", "BGN", 4, "sources"): (121.1, 120.0), ("a", "BGN", 9, "frozen"): (121.1, 121.1),
                   ("b", "BVAL", 3, "jump"): (0.2, 0.27)}
    assert challenged_prices(quotes_of(spark, [])).count() == 0
