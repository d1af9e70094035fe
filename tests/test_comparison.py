"""Comparisons with the index: worked cases and plain recomputations."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bondlab.operators.regression import fit_two
from bondlab.operators.returns import side_levels
from bondlab.plans import comparison, index, ratings

D = dt.date
JAN, FEB, MAR = D(2019, 1, 31), D(2019, 2, 28), D(2019, 3, 29)
PANEL = ("bond_id string, ticker string, dt date, px_mid double, coupon double, is_month_end boolean, "
         "prev_month_end date")


def built_panel(spark, prices):
    """``prices``: bond -> day -> price; without coupons, so values are prices."""
    previous = {JAN: D(2018, 12, 31), D(2019, 2, 15): JAN, FEB: JAN, D(2019, 3, 15): FEB, MAR: FEB}
    rows = [(b, b, day, p, 0.0, day in (JAN, FEB, MAR), previous[day])
            for b, series in prices.items() for day, p in series.items()]
    return spark.createDataFrame(rows, PANEL)


def weights_of(spark, rows):
    return spark.createDataFrame(rows, "dt date, bond_id string, weight double")


def test_sides_scale_to_the_bonds_that_they_can_price(spark):
    mid = D(2019, 3, 15)
    panel = built_panel(spark, {"A": {JAN: 100.0, FEB: 110.0, mid: 121.0, MAR: 110.0},
                                "B": {JAN: 100.0, FEB: 90.0},  # matured after February
                                "C": {JAN: 50.0, FEB: None, mid: 60.0, MAR: 55.0}})
    one = weights_of(spark, [(JAN, "A", 0.2), (JAN, "B", 0.2), (FEB, "A", 0.1), (FEB, "B", 0.3), (JAN, "A", 0.2)])
    two = weights_of(spark, [(JAN, "B", 0.5), (JAN, "C", 0.5), (FEB, "B", 0.6), (FEB, "C", 0.4)])
    frame = comparison.side_returns(panel, {"one": one, "two": two})
    got = {r.dt: r for r in side_levels(frame, {"one": F.lit(True), "two": F.lit(True)}).collect()}
    assert sorted(got) == [FEB, mid, MAR]
    # A counts twice on 31 January: (0.4 * 1.1 + 0.2 * 0.9) / 0.6.
    assert got[FEB].one_return == pytest.approx(0.62 / 0.6) and got[FEB].one_covered == pytest.approx(0.6)
    assert got[mid].one_return == pytest.approx(1.1) and got[mid].one_covered == pytest.approx(0.1)
    assert got[mid].one_level == pytest.approx(100 * 1.1 * 0.62 / 0.6)
    assert got[MAR].one_level == pytest.approx(100 * 0.62 / 0.6)
    # On side two only B has a price at the end of February, and C has none to start March from.
    assert got[FEB].two_return == pytest.approx(0.9) and got[FEB].two_covered == pytest.approx(0.5)
    assert got[MAR].two_return is None and got[MAR].two_covered == 0 and got[MAR].two_level is None


def test_bond_that_skips_a_month_end_has_no_factor_there(spark):
    panel = built_panel(spark, {"A": {JAN: 100.0, FEB: 100.0, MAR: 100.0}, "B": {JAN: 100.0, MAR: 130.0}})
    weights = weights_of(spark, [(JAN, "A", 0.5), (JAN, "B", 0.5), (FEB, "A", 1.0)])
    frame = comparison.side_returns(panel, {"all": weights})
    got = {r.dt: r.all_level for r in side_levels(frame, {"all": F.lit(True)}).collect()}
    assert got == {FEB: 100.0, MAR: 100.0}


def brute_levels(panel, values, weights, member=lambda bond: True):
    """Return and level per day by plain loops over days and bonds."""
    days = sorted({r.dt for r in panel if member(r)})
    month_ends = sorted({r.dt for r in panel if r.is_month_end and member(r)})
    out, chain = {}, 1.0
    for day in days:
        before = [m for m in month_ends if m < day]
        if not before:
            continue
        used = []
        for bond, w in weights.get(before[-1], {}).items():
            now, then = values.get((bond, day)), values.get((bond, before[-1]))
            if w > 0 and now is not None and then and not math.isnan(now / then):
                used.append((w, now / then))
        covered = sum(w for w, _ in used)
        factor = sum(w * f for w, f in used) / covered if used else None
        out[day] = (factor, covered, None if factor is None or chain is None else 100 * factor * chain)
        if day in month_ends:
            chain = None if factor is None or chain is None else chain * factor
    return out


def by_date(rows):
    out = defaultdict(lambda: defaultdict(float))
    for r in rows:
        out[r.dt][r.bond_id] += r.weight
    return out


def same(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9)


def test_exclusion_equals_an_index_without_the_issuer(spark, small_root):
    gone = ["KOLVARN"]
    panel = index.daily_panel(spark, small_root, exclude_tickers=gone).collect()
    values = {(r.bond_id, r.dt): r.value for r in index.accrued_interest(spark, small_root, exclude_tickers=gone).collect()}
    weights = index.monthend_bond_weights(spark, small_root, exclude_tickers=gone).collect()
    expected = brute_levels(panel, values, by_date(weights))
    impact = comparison.exclusion_impact(spark, small_root, exclude_tickers=gone)
    got = {r.dt: r for r in impact.collect()}
    assert all(same(r.reduced_level, expected.get(day, (None,) * 3)[2]) for day, r in got.items())
    assert any(r.excluded_weight > 0 and r.effect for r in got.values())
    same_levels = comparison.exclusion_impact(spark, small_root, exclude_tickers=["nobody"])
    assert same_levels.where("abs(effect) > 1e-9 or excluded_weight > 0").count() == 0


def test_exclusion_reads_the_quotes_once(spark, small_root, monkeypatch):
    from bondlab.plans.index import build_panel

    built = []
    monkeypatch.setattr(index, "build_panel", lambda *args: built.append(1) or build_panel(*args))
    plan = comparison.exclusion_impact(spark, small_root)._jdf.queryExecution().toString()
    assert len(built) == 1 and "bond_quotes" not in plan


def test_attribution_adds_up_to_the_gap(spark, small_root):
    months = {r.dt: r for r in comparison.portfolio_backtest(spark, small_root).collect()}
    ends = {r.dt for r in index.daily_panel(spark, small_root).where("is_month_end").select("dt").distinct().collect()}
    rows = comparison.return_attribution(spark, small_root).collect()
    expected = {d for d, r in months.items() if d in ends and r.portfolio_return and r.index_return}
    assert {r.dt for r in rows} == expected != set()
    for day in expected:
        own = [r for r in rows if r.dt == day]
        assert sum(r.portfolio_weight for r in own) == pytest.approx(1) == sum(r.index_weight for r in own)
        gap = months[day].portfolio_return - months[day].index_return
        assert sum(r.allocation + r.selection for r in own) == pytest.approx(gap)
        for r in own:
            assert (r.portfolio_return is None) == (r.portfolio_weight == 0)
            assert r.portfolio_weight or r.selection == 0


FIT_CASES = [(1, 15, 2.0, 500.0), (1, 17, 3.0, 420.0), (1, 18, 1.0, 380.0), (1, 20, 4.5, 300.0), (1, 16, 2.5, 510.0),
             (2, 15, 2.0, 500.0), (2, 16, 3.0, 400.0), (2, 17, 1.0, 300.0),  # too few
             *((3, s, 0.1 * s, 9.0 * s * s) for s in (15, 16, 17, 18, 19)),  # duration follows from the score
             *((4, 15, d, 100 * d) for d in (1.1, 2.2, 3.3, 4.4)),  # one score
             *((5, s, 2.3, 7.0 * s * s) for s in (15, 16, 17, 19)),  # one duration
             *((6, s, d, 900.1 - 33.3 * s + 7.7 * d) for s, d in ((15, 2.1), (16, 1.3), (19, 4.9), (20, 2.2)))]


def test_fit_matches_least_squares(spark):
    rows = spark.createDataFrame(FIT_CASES, "g int, score int, duration double, spread double")
    got = defaultdict(list)
    for r in fit_two(rows, "g", "spread", "score", "duration").collect():
        got[r.g].append(r)
    assert sorted(map(len, got.values())) == [3, 4, 4, 4, 5, 5]
    for g in (2, 3, 4, 5):
        assert all(r.fitted is None and r.residual is None and r.residual_z is None for r in got[g]), g
    x = np.array([[1, r.score, r.duration] for r in got[1]])
    y = np.array([r.spread for r in got[1]])
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    scale = np.sqrt(np.mean((y - fitted) ** 2))
    for r, f in zip(got[1], fitted):
        assert r.fitted == pytest.approx(f) and r.residual_z == pytest.approx((r.spread - f) / scale)
    assert all(r.residual == pytest.approx(0, abs=1e-9) and r.residual_z is None for r in got[6])


def test_relative_value_fits_every_month_end(spark, small_root):
    scores = {r.ticker: r.score for r in ratings.consensus_rating(spark, small_root).collect()}
    dates = defaultdict(list)
    for r in comparison.relative_value(spark, small_root).collect():
        assert r.score == scores[r.ticker] and not math.isnan(r.z_spread)
        dates[r.dt].append(r)
    assert len(dates) > 1
    for rows in dates.values():
        if rows[0].residual is not None:
            assert sum(r.residual for r in rows) == pytest.approx(0, abs=1e-6)
            x = np.array([[1, r.score, r.duration] for r in rows])
            y = np.array([r.z_spread for r in rows])
            np.testing.assert_allclose([r.fitted_spread for r in rows], x @ np.linalg.lstsq(x, y, rcond=None)[0])
