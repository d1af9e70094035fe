"""The total-return chain on a hand-built two-bond panel."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bondlab.operators.returns import (attach_rebalance_weights, bond_return_frame, chain_levels,
                                       index_mtd)

D = dt.date
PANEL_SCHEMA = ("bond_id string, dt date, px_mid double, coupon double, is_month_end boolean, "
                "prev_month_end date")
PREV = {D(2019, 1, 31): D(2018, 12, 31), D(2019, 2, 15): D(2019, 1, 31),
        D(2019, 2, 28): D(2019, 1, 31), D(2019, 3, 15): D(2019, 2, 28),
        D(2019, 3, 29): D(2019, 2, 28), D(2019, 4, 1): D(2019, 3, 29)}
PRICES = {D(2019, 1, 31): (100, 90), D(2019, 2, 15): (101, 90), D(2019, 2, 28): (102, 88),
          D(2019, 3, 15): (101, 89), D(2019, 3, 29): (103, 91), D(2019, 4, 1): (103, 92)}
WEIGHTS = {D(2019, 1, 31): (0.60, 0.40), D(2019, 2, 28): (0.50, 0.50),
           D(2019, 3, 29): (0.25, 0.75)}


def panel_frames(spark, b_matures=None):
    rows, weights = [], []
    for day, (pa, pb) in PRICES.items():
        is_me = day in WEIGHTS
        for bond, price, coupon, w in (("A", pa, 6.0, 0), ("B", pb, 12.0, 1)):
            if bond == "B" and b_matures and day >= b_matures:
                continue
            rows.append((bond, day, float(price), coupon, is_me, PREV[day]))
            if is_me:
                weights.append((bond, day, float(price), coupon, is_me, PREV[day],
                                WEIGHTS[day][w]))
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    bw = spark.createDataFrame(weights, PANEL_SCHEMA + ", weight double")
    return panel, bw


def levels(spark, on_exit="drop", b_matures=None):
    panel, bw = panel_frames(spark, b_matures)
    returns = bond_return_frame(attach_rebalance_weights(panel, bw))
    daily = index_mtd(returns, on_exit=on_exit)
    return returns, {r.dt: r for r in chain_levels(daily).collect()}


def test_worked_index(spark):
    # Both bonds accrue from their first month-end, 2019-01-31.
    returns, out = levels(spark)
    expected = {D(2019, 2, 15): 100.97222222, D(2019, 2, 28): 101.00592593,
                D(2019, 3, 15): 101.54237080, D(2019, 3, 29): 104.04387537,
                D(2019, 4, 1): 104.94753554}
    assert set(out) == set(expected)
    for day, level in expected.items():
        assert out[day].index_level == pytest.approx(level, abs=1e-7)
    factors = {(r.bond_id, r.dt): r for r in returns.collect()}
    assert factors[("A", D(2019, 2, 28))].factor == pytest.approx(1.02466667, abs=1e-8)
    assert factors[("B", D(2019, 3, 15))].factor == pytest.approx(1.01761619, abs=1e-8)
    first = factors[("A", D(2019, 1, 31))]
    assert (first.anchor, first.accrued, first.value) == (D(2019, 1, 31), 0.0, 100.0)
    assert first.factor is None and first.base_dt is None and first.weight is None
    assert factors[("A", D(2019, 3, 15))].base_dt == D(2019, 2, 28)
    assert factors[("A", D(2019, 2, 28))].base_dt == D(2019, 1, 31)
    assert factors[("B", D(2019, 2, 28))].weight == pytest.approx(0.4)
    assert out[D(2019, 3, 15)].month_end == D(2019, 2, 28)


@pytest.mark.parametrize("on_exit, level", [("drop", 51.25048567), ("renormalize", 102.50097135)])
def test_bond_leaving_mid_month(spark, on_exit, level):
    _, out = levels(spark, on_exit, b_matures=D(2019, 3, 20))
    assert out[D(2019, 3, 29)].index_level == pytest.approx(level, abs=1e-7)
    assert out[D(2019, 3, 29)].weight_covered == pytest.approx(0.5)


def test_null_factor_nulls_later_levels(spark):
    panel, bw = panel_frames(spark)
    missing = F.when((F.col("bond_id") == "A") & (F.col("dt") == D(2019, 2, 28)),
                     F.lit(None)).otherwise(F.col("px_mid"))
    panel = panel.withColumn("px_mid", missing)
    bw = bw.withColumn("px_mid", missing)
    daily = index_mtd(bond_return_frame(attach_rebalance_weights(panel, bw)))
    out = {r.dt: r for r in chain_levels(daily).collect()}
    assert out[D(2019, 2, 15)].index_level is not None
    assert out[D(2019, 2, 28)].mtd_return is None
    assert all(out[d].index_level is None for d in out if d > D(2019, 2, 15))


def test_flat_prices_give_flat_index(spark):
    rows, weights = [], []
    for day in PRICES:
        is_me = day in WEIGHTS
        for bond in ("A", "B"):
            rows.append((bond, day, 100.0, 0.0, is_me, PREV[day]))
            if is_me:
                weights.append((bond, day, 100.0, 0.0, is_me, PREV[day], 0.5))
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    bw = spark.createDataFrame(weights, PANEL_SCHEMA + ", weight double")
    daily = index_mtd(bond_return_frame(attach_rebalance_weights(panel, bw)))
    for r in chain_levels(daily).collect():
        assert r.index_level == pytest.approx(100.0)


def _days360(a, b):
    d1 = min(a.day, 30)
    d2 = 30 if (b.day == 31 and d1 == 30) else b.day
    return 360 * (b.year - a.year) + 30 * (b.month - a.month) + d2 - d1


def brute_force_index(panel_rows, weight_rows, holidays):
    """The index chain by plain loops over bonds and days, from the panel,
    the month-end weights and the market's holiday dates, following the
    formulas step by step."""
    from collections import defaultdict

    def previous_month_end(d):
        day = d.replace(day=1) - dt.timedelta(days=1)
        while day.weekday() >= 5 or day in holidays:
            day -= dt.timedelta(days=1)
        return day

    weight = {(r.bond_id, r.dt): r.weight for r in weight_rows}
    by_bond = defaultdict(list)
    for r in panel_rows:
        by_bond[r.bond_id].append(r)
    terms = defaultdict(list)
    day_is_month_end = {r.dt: r.is_month_end for r in panel_rows}
    for bond, rows in by_bond.items():
        rows.sort(key=lambda r: r.dt)
        rebalances = [r.dt for r in rows if (bond, r.dt) in weight]
        if not rebalances:
            continue
        held = [r for r in rows if r.dt > rebalances[0]]
        if not held:
            continue
        anchor = rebalances[0]

        def value(r):
            if r.px_mid is None or r.coupon is None or r.dt < anchor:
                return None
            return r.px_mid + r.coupon * _days360(anchor, r.dt) / 360.0

        for r in held:
            w = weight[(bond, [d for d in rebalances if d < r.dt][-1])]
            factor = None
            if r.dt > anchor:
                bases = [x for x in rows if x.is_month_end and anchor <= x.dt < r.dt]
                vb, vt = (value(bases[-1]) if bases else None), value(r)
                if vb not in (None, 0) and vt is not None:
                    factor = vt / vb
            terms[r.dt].append((w, factor))
    out, chain, broken = {}, 1.0, False
    for day in sorted(terms):
        ws = [w for w, _ in terms[day]]
        products = [None if w is None or f is None else w * f for w, f in terms[day]]
        mtd = None if any(p is None for p in products) else sum(products)
        level = None if broken or mtd is None else 100.0 * mtd * chain
        out[day] = (previous_month_end(day), mtd, sum(w for w in ws if w is not None), level)
        if day_is_month_end[day]:
            if mtd is None:
                broken = True
            else:
                chain *= mtd
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_index_matches_brute_force(spark, data):
    import math
    import os

    from bondlab.plans import index

    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    if not os.path.isdir(root):
        pytest.skip(f"no {data} data set")
    holidays = {r.holiday_date for r in spark.read.parquet(f"{root}/market_holidays.parquet")
                .where("calendar_name = 'HK'").collect()}
    expected = brute_force_index(index.daily_panel(spark, root).collect(),
                                 index.monthend_bond_weights(spark, root).collect(), holidays)
    got = {r.dt: r for r in index.total_return_index(spark, root).collect()}
    assert expected and set(got) == set(expected)

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None
                                             and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))

    for day, (month_end, mtd, covered, level) in expected.items():
        r = got[day]
        assert r.month_end == month_end
        assert same(r.mtd_return, mtd) and same(r.weight_covered, covered)
        assert same(r.index_level, level), (day, r.index_level, level)


def test_drawdown_on_built_levels(spark):
    from bondlab.plans.index import drawdown_of

    days = [D(2019, 2, d) for d in (1, 4, 5, 6, 7, 8)]
    levels = [100.0, 105.0, None, 98.0, 110.0, 99.0]
    df = spark.createDataFrame(list(zip(days, levels)), "dt date, index_level double")
    got = {r.dt: (r.peak_level, r.drawdown) for r in drawdown_of(df).collect()}
    assert [got[d][0] for d in days] == [100.0, 105.0, 105.0, 105.0, 110.0, 110.0]
    assert got[days[0]][1] == 0 and got[days[1]][1] == 0 and got[days[4]][1] == 0
    assert got[days[2]][1] is None
    assert got[days[3]][1] == pytest.approx(98.0 / 105.0 - 1)
    assert got[days[5]][1] == pytest.approx(99.0 / 110.0 - 1)
