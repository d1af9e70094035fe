"""Tail losses and cash returns on built rows and against plain loops."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bondlab.operators.capping import cap_weights
from bondlab.plans import cash_returns, history, risk
from bondlab.sources.tables import BondTables

D = dt.date


def days360(a, b):
    first = min(a.day, 30)
    return 360 * (b.year - a.year) + 30 * (b.month - a.month) + (30 if b.day == 31 and first == 30 else b.day) - first


def business_days(spark, root, start=history.WINDOW_START, end=history.WINDOW_END):
    closed = {r.holiday_date for r in BondTables(spark, root).market_holidays.where("calendar_name = 'HK'").collect()}
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return [d for d in days if d.weekday() < 5 and d not in closed]


def test_tail_names_the_issuers_behind_the_loss(spark):
    days = [D(2019, 3, d) for d in (4, 5, 6, 7, 8)]
    results = spark.createDataFrame([("A", days[0], -0.02), ("B", days[0], 0.01), ("A", days[1], -0.01), ("B", days[3], -0.01),
                                     ("A", days[4], 0.03)], "ticker string, dt date, result double")
    holdings = spark.createDataFrame([("1", "A", 0.2), ("2", "A", 0.1), ("3", "B", 0.4), ("4", "C", 0.3)],
                                     "bond_id string, ticker string, weight double")
    got = {r.ticker: r for r in risk.tail_losses(results, holdings, days, percent=30).collect()}  # 1.5 days: the first two
    assert got["A"].weight == pytest.approx(0.3) and got["A"].tail_result == pytest.approx(-0.015)
    assert (got["A"].worst_dt, got["A"].worst_result) == (days[0], -0.02)
    assert (got["B"].worst_dt, got["B"].worst_result, got["B"].tail_result) == (days[1], 0.0, 0.005)
    assert (got["C"].worst_dt, got["C"].worst_result, got["C"].tail_result) == (days[0], 0.0, 0.0)


def test_payments_accrue_between_coupons(spark):
    flows = [("A", D(2019, 1, 15), "coupon", 3.0), ("A", D(2019, 1, 15), "coupon", 3.0), ("A", D(2019, 7, 15), "coupon", 3.6),
             ("A", D(2019, 7, 15), "redemption", 101.0), ("B", D(2019, 4, 30), "coupon", None)]
    asked = [("A", D(2018, 10, 15)), ("A", D(2019, 1, 15)), ("A", D(2019, 4, 15)), ("A", D(2019, 7, 15)), ("B", D(2019, 4, 1)),
             ("B", D(2019, 5, 1)), ("C", D(2019, 4, 1))]
    dates = spark.createDataFrame([(b, d, D(2018, 7, 15)) for b, d in asked], "bond_id string, dt date, issue_date date")
    out = cash_returns.payments_up_to(dates, spark.createDataFrame(flows, "bond_id string, pay_date date, flow string, amount double"))
    got = {(r.bond_id, r.dt): tuple(r)[3:] for r in out.collect()}
    assert [got[a] for a in asked] == [(0.0, 0, None, 1.5), (3.0, 0, None, 0.0), (3.0, 0, None, pytest.approx(1.8)),
                                       (pytest.approx(6.6), 0, 101.0, 0.0), (0.0, 0, None, None), (0.0, 1, None, None),
                                       (0.0, 0, None, None)]


def test_cash_index_matches_plain_loops(spark, small_root):
    t = BondTables(spark, small_root)
    prices = {(r.bond_id, r.dt): r for r in history.price_history(spark, small_root).collect()}
    bonds = {r.bond_id: r for r in t.bond_master.withColumn("matures", F.coalesce("called_date", "stated_maturity", "first_call_date")).collect()}
    flows = defaultdict(set)
    for r in t.table("bond_cash_flows").collect():
        flows[r.bond_id].add((r.pay_date, r.flow, r.amount))
    days = business_days(spark, small_root)
    ends = [a for a, b in zip(days, [*days[1:], None]) if b is None or b.month != a.month]
    level = 100.0
    got = cash_returns.cash_return_index(spark, small_root).orderBy("dt").collect()
    assert [r.dt for r in got] == ends[1:]

    def accrued(bond, d):
        if any(day <= d and flow == "redemption" for day, flow, _ in flows[bond]):
            return 0.0
        coupons = sorted((day, amount) for day, flow, amount in flows[bond] if flow == "coupon")
        later = [c for c in coupons if c[0] > d]
        if not later or later[0][1] is None:
            return None
        p = max([day for day, _ in coupons if day <= d], default=bonds[bond].issue_date)
        return later[0][1] * days360(p, d) / days360(p, later[0][0])

    for m, e, r in zip(ends, ends[1:], got):
        held = {b: row.px_mid for (b, d), row in prices.items() if d == m and row.px_mid is not None and row.ytm is not None
                and row.ytm >= 4 and bonds[b].ticker is not None and bonds[b].amount is not None
                and 1 <= days360(m, bonds[b].matures) <= 720}
        value = defaultdict(float)
        for b, px in held.items():
            value[bonds[b].ticker] += px * bonds[b].amount / 100
        capped = {}
        if value:
            frame = spark.createDataFrame(list(value.items()), "ticker string, market_value double")
            capped = {w.ticker: w.weight for w in cap_weights(frame, 0.05).collect()}
        terms = []
        for b, px in held.items():
            paid = [(flow, amount) for day, flow, amount in flows[b] if m < day <= e]
            redeemed = [a for flow, a in paid if flow == "redemption"]
            end = redeemed[0] if redeemed else getattr(prices.get((b, e)), "px_mid", None)
            coupons, a0, a1 = [a for flow, a in paid if flow == "coupon"], accrued(b, m), accrued(b, e)
            if end is None or None in coupons or a0 is None or a1 is None:
                continue
            w = capped[bonds[b].ticker] * px * bonds[b].amount / 100 / value[bonds[b].ticker]
            terms.append((w, (end - px) / (px + a0), (sum(coupons) + a1 - a0) / (px + a0)))
        covered = sum(w for w, _, _ in terms)
        assert r.covered == pytest.approx(covered)
        if terms and level is not None:
            assert r.price_return == pytest.approx(sum(w * p for w, p, _ in terms) / covered, abs=1e-12)
            assert r.coupon_return == pytest.approx(sum(w * c for w, _, c in terms) / covered, abs=1e-12)
            level *= 1 + r.total_return
            assert r.index_level == pytest.approx(level)
        else:
            level = None
            assert r.index_level is None
