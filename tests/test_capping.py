"""Capped weights: worked cases, and the closed form against the loop."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from bondlab.operators.capping import cap_weights


def redistribute(values, limit, rounds=10_000):
    """The clip-and-redistribute loop, in plain Python."""
    total = sum(values)
    weights = [v / total for v in values]
    for _ in range(rounds):
        if max(weights) <= limit + 1e-15:
            break
        clipped = [min(w, limit) for w in weights]
        excess = sum(w - c for w, c in zip(weights, clipped))
        free = [i for i, c in enumerate(clipped) if c < limit]
        free_total = sum(values[i] for i in free)
        weights = list(clipped)
        if free_total > 0:
            for i in free:
                weights[i] = clipped[i] + values[i] / free_total * excess
    return weights


def run_caps(spark, values, limit, groups=None):
    rows = [(groups[i] if groups else "g", f"T{i}", float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "grp string, ticker string, market_value double")
    out = cap_weights(df, limit, group_cols=["grp"]).orderBy("grp", "ticker").collect()
    return {(r.grp, r.ticker): r for r in out}


@pytest.mark.parametrize("values, limit, expected", [
    ([50, 28, 12, 10], 0.30, [3 / 10, 3 / 10, 12 / 55, 2 / 11]),
    ([40, 40, 10, 10], 0.30, [3 / 10, 3 / 10, 1 / 5, 1 / 5]),
    ([40, 30, 20, 10], 0.25, [1 / 4] * 4),
    ([50, 30, 20], 0.25, [1 / 4] * 3),
])
def test_worked_cases(spark, values, limit, expected):
    got = run_caps(spark, values, limit)
    for i, want in enumerate(expected):
        assert got[("g", f"T{i}")].weight == pytest.approx(want, abs=1e-12)


def test_infeasible_cap_sums_below_one(spark):
    got = run_caps(spark, [50, 30, 20], 0.25)
    assert sum(r.weight for r in got.values()) == pytest.approx(0.75)
    assert all(r.capped for r in got.values())


def test_groups_are_independent(spark):
    values = [50, 28, 12, 10, 5, 5]
    got = run_caps(spark, values, 0.30, groups=["a", "a", "a", "a", "b", "b"])
    assert got[("a", "T0")].weight == pytest.approx(0.3)
    assert got[("b", "T4")].weight == pytest.approx(0.3)
    assert got[("b", "T4")].raw_weight == pytest.approx(0.5)


def test_column_limit_per_group(spark):
    df = spark.createDataFrame([("a", "X", 90.0), ("a", "Y", 10.0), ("b", "Z", 60.0),
                                ("b", "W", 40.0)], "grp string, ticker string, market_value double")
    df = df.withColumn("lim", F.when(F.col("grp") == "a", 0.6).otherwise(0.55))
    out = {r.ticker: r.weight for r in cap_weights(df, F.col("lim"), ["grp"],
                                                   min_limit=0.55).collect()}
    assert out["X"] == pytest.approx(0.6) and out["Y"] == pytest.approx(0.4)
    assert out["Z"] == pytest.approx(0.55) and out["W"] == pytest.approx(0.45)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.01, max_value=1e6, allow_nan=False), min_size=1,
                max_size=40),
       st.sampled_from([0.02, 0.05, 0.1, 0.25, 0.3]))
def test_closed_form_matches_loop(spark, values, limit):
    got = run_caps(spark, values, limit)
    want = redistribute(values, limit)
    for i, w in enumerate(want):
        assert got[("g", f"T{i}")].weight == pytest.approx(w, rel=1e-9, abs=1e-12)
    total = sum(r.weight for r in got.values())
    assert total == pytest.approx(min(1.0, len(values) * limit), rel=1e-9)
    assert max(r.weight for r in got.values()) <= limit * (1 + 1e-12)


def test_scaling_values_changes_nothing(spark):
    values = [7, 3, 3, 1, 1, 1, 0.5]
    base = run_caps(spark, values, 0.2)
    scaled = run_caps(spark, [v * 1000 for v in values], 0.2)
    for key, row in base.items():
        assert scaled[key].weight == pytest.approx(row.weight, rel=1e-12)


def test_top_k_is_enough_for_many_entities(spark):
    values = [1000.0] + [1.0 + (i % 7) for i in range(400)]
    got = run_caps(spark, values, 0.02)
    want = redistribute(values, 0.02)
    assert math.isclose(sum(r.weight for r in got.values()), 1.0, rel_tol=1e-9)
    for i, w in enumerate(want):
        assert got[("g", f"T{i}")].weight == pytest.approx(w, rel=1e-9)


def test_hot_issuer_weights_survive_skew_handling(spark):
    from bondlab.operators.returns import month_end_weights

    # Built rows: issuer HOT holds a third of the bonds on every date.
    rows = []
    for day in (dt.date(2019, 1, 31), dt.date(2019, 2, 28), dt.date(2019, 3, 29)):
        for i in range(300):
            ticker = "HOT" if i % 3 == 0 else f"T{i % 40}"
            rows.append((f"B{i}", ticker, day, True, 90.0 + i % 17, 1e6 * (1 + i % 5),
                         dt.date(2020, 6, 30) if i % 11 else dt.date(2025, 1, 1)))
    panel = spark.createDataFrame(
        rows, "bond_id string, ticker string, dt date, is_month_end boolean, px_mid double, "
              "amount double, stated_maturity date")

    plans = []

    def weights():
        _, bonds = month_end_weights(panel, 0.05)
        rows = bonds.collect()
        plans.append(bonds._jdf.queryExecution().executedPlan().toString())
        return sorted((r.dt, r.bond_id, r.weight) for r in rows)

    plain = weights()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        skewed = weights()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in plans[-1]
    assert [r[:2] for r in plain] == [r[:2] for r in skewed]
    for a, b in zip(plain, skewed):
        assert a[2] == pytest.approx(b[2], rel=1e-12, abs=1e-15)
    per_date = {}
    for day, _, w in plain:
        per_date[day] = per_date.get(day, 0.0) + w
    assert all(total == pytest.approx(1.0) for total in per_date.values())
