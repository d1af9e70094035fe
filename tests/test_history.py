"""Quote history: latest load, calendar fill against a brute force, and
the whole-series source fallback."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from bondlab.operators.history import fill_forward, latest_per_key, reduce_seed
from bondlab.plans.history import HISTORY_COLUMNS, by_bucket, history_rows, quote_restatements, update_history
from bondlab.plans.price_checks import challenged_prices
from bondlab.sources.schemas import QUOTE_FIELDS

D = dt.date
TS = dt.datetime
QUOTE_SCHEMA = ("bond_id string, src string, dt date, px_mid double, px_bid double, "
                "px_ask double, z_spread double, oas_duration double, ytm double, "
                "loaded_at timestamp")


def quote(bond, src, day, px, loaded=None):
    loaded = loaded or TS(day.year, day.month, day.day, 22, 0)
    return (bond, src, day, px, None, None, None, None, None, loaded)


def test_latest_load_wins_and_copies_count_once(spark):
    rows = [quote("X", "BGN", D(2019, 1, 2), 100.0, TS(2019, 1, 2, 22)),
            quote("X", "BGN", D(2019, 1, 2), 101.0, TS(2019, 1, 20, 9)),
            quote("X", "BGN", D(2019, 1, 2), 101.0, TS(2019, 1, 20, 9)),
            quote("X", "BVAL", D(2019, 1, 2), 99.0, TS(2019, 1, 2, 22))]
    out = latest_per_key(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()
    got = {(r.src, r.dt): r.px_mid for r in out}
    assert got == {("BGN", D(2019, 1, 2)): 101.0, ("BVAL", D(2019, 1, 2)): 99.0}


def brute_fill(quotes, keys_days):
    """For each (bond, src, day): the latest quote dated on or before it."""
    out = {}
    for (bond, src, day) in keys_days:
        best = None
        for q in quotes:
            if q[0] == bond and q[1] == src and q[2] <= day:
                if best is None or (q[2], q[9]) > (best[2], best[9]):
                    best = q
        out[(bond, src, day)] = (best[2], best[3]) if best else (None, None)
    return out


def test_fill_forward_matches_brute_force(spark):
    rng = random.Random(7)
    quotes = []
    for bond in ("A", "B", "C"):
        for src in ("BGN", "BVAL"):
            for _ in range(15):
                day = D(2019, 1, 1) + dt.timedelta(days=rng.randrange(40))
                px = None if rng.random() < 0.2 else round(90 + rng.random() * 20, 3)
                loaded = TS(2019, 1, 1) + dt.timedelta(hours=rng.randrange(2000))
                quotes.append(quote(bond, src, day, px, loaded))
    start, end = D(2019, 1, 10), D(2019, 2, 5)
    days = [(b, s, start + dt.timedelta(days=i)) for b in ("A", "B", "C", "Z")
            for s in ("BGN", "BVAL") for i in range((end - start).days + 1)]
    qdf = spark.createDataFrame(quotes, QUOTE_SCHEMA)
    ddf = spark.createDataFrame(days, "bond_id string, src string, dt date")
    filled = fill_forward(reduce_seed(qdf, start), ddf, ["bond_id", "src"], ["px_mid"],
                          cluster_by=["bond_id"])
    got = {(r.bond_id, r.src, r.dt): (r.quote_dt, r.px_mid) for r in filled.collect()}
    assert got == brute_fill(quotes, days)


def bonds_frame(spark, ids):
    return spark.createDataFrame([(b, D(2019, 1, 1), D(2019, 12, 31)) for b in ids],
                                 "bond_id string, issue_date date, effective_maturity date")


def history(spark, quotes, ids, start=D(2019, 1, 1), end=D(2019, 1, 3)):
    qdf = spark.createDataFrame(quotes, QUOTE_SCHEMA + ", ticker string")
    return history_rows(qdf, bonds_frame(spark, ids), start, end)


def test_gap_bond_takes_whole_second_series(spark):
    days = [D(2019, 1, 1), D(2019, 1, 2), D(2019, 1, 3)]
    rows = [quote("G", "BGN", d, p) + ("T",) for d, p in zip(days, [None, 100.0, 101.0])]
    rows += [quote("G", "BVAL", d, p) + ("T",) for d, p in zip(days, [98.0, 99.0, 99.0])]
    rows += [quote("N", "BGN", d, p) + ("T",) for d, p in zip(days, [100.0, 100.5, 101.0])]
    rows += [quote("E", "BGN", d, p) + ("T",) for d, p in zip(days, [None, 100.0, 101.0])]
    rows += [quote("E", "BVAL", d, None) + ("T",) for d in days]
    out = history(spark, rows, ["G", "N", "E"]).collect()
    series = {}
    for r in out:
        series.setdefault(r.bond_id, []).append((r.dt, r.src, r.px_mid))
    assert sorted(series["G"]) == [(d, "BVAL", p) for d, p in zip(days, [98.0, 99.0, 99.0])]
    assert sorted(series["N"]) == [(d, "BGN", p) for d, p in zip(days, [100.0, 100.5, 101.0])]
    assert "E" not in series


def test_bond_without_first_source_falls_back(spark):
    rows = [quote("S", "BVAL", D(2019, 1, 1), 97.0) + ("T",)]
    out = history(spark, rows, ["S"]).collect()
    assert sorted((r.dt, r.src, r.px_mid) for r in out) == [
        (D(2019, 1, 1), "BVAL", 97.0), (D(2019, 1, 2), "BVAL", 97.0),
        (D(2019, 1, 3), "BVAL", 97.0)]


def test_seed_before_window_and_life_bounds(spark):
    rows = [quote("L", "BGN", D(2018, 12, 20), 95.0) + ("T",)]
    qdf = spark.createDataFrame(rows, QUOTE_SCHEMA + ", ticker string")
    bonds = spark.createDataFrame([("L", D(2019, 1, 2), D(2019, 1, 3))],
                                  "bond_id string, issue_date date, effective_maturity date")
    out = history_rows(qdf, bonds, D(2019, 1, 1), D(2019, 1, 5)).collect()
    got = sorted((r.dt, r.src, r.px_mid) for r in out)
    assert got == [(D(2019, 1, 2), "BGN", 95.0), (D(2019, 1, 3), "BGN", 95.0)]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_result_does_not_depend_on_partitioning(spark, n_partitions):
    days = [D(2019, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    rows = [quote(b, "BGN", d, 100.0 + i) + ("T",) for b in "PQR" for i, d in enumerate(days)]
    qdf = spark.createDataFrame(rows, QUOTE_SCHEMA + ", ticker string").repartition(n_partitions)
    out = history_rows(qdf, bonds_frame(spark, "PQR"), D(2019, 1, 1), D(2019, 1, 3))
    assert sorted((r.bond_id, r.dt, r.px_mid) for r in out.collect()) == sorted(
        (b, d, 100.0 + i) for b in "PQR" for i, d in enumerate(days))


def brute_history(quotes, life, start, end):
    """Price history by plain loops: fill both sources, then choose per bond."""
    out = {}
    for bond, (issued, matures) in life.items():
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        days = [d for d in days if issued <= d <= matures]
        filled = brute_fill(quotes, [(bond, s, d) for s in ("BGN", "BVAL") for d in days])
        gap = any(filled[bond, "BGN", d][1] is None for d in days)
        for d in days:
            price = filled[bond, "BVAL" if gap else "BGN", d][1]
            if price is not None:
                out[bond, d] = price
    return out


def random_quotes(rng, bonds, n, first_load, last_load):
    rows = []
    for _ in range(n):
        day = D(2018, 12, 25) + dt.timedelta(days=rng.randrange(30))
        px = None if rng.random() < 0.05 else round(90 + rng.random() * 20, 3)
        loaded = first_load + rng.random() * (last_load - first_load)
        rows.append(quote(rng.choice(bonds), rng.choice(("BGN", "BGN", "BVAL")), day, px, loaded))
    return rows


def test_source_choice_matches_plain_loops(spark):
    rng = random.Random(11)
    bonds = [f"b{i}" for i in range(40)]
    rows = random_quotes(rng, bonds, 500, TS(2019, 1, 1), TS(2019, 3, 1))
    life = {b: (D(2018, 12, 20) + dt.timedelta(days=rng.randrange(20)), D(2019, 1, 5) + dt.timedelta(days=rng.randrange(20)))
            for b in bonds}
    frame = spark.createDataFrame([(b, *days) for b, days in life.items()],
                                  "bond_id string, issue_date date, effective_maturity date")
    start, end = D(2019, 1, 1), D(2019, 1, 15)
    out = history_rows(spark.createDataFrame(rows, QUOTE_SCHEMA), frame, start, end).collect()
    assert {(r.bond_id, r.dt): r.px_mid for r in out} == brute_history(rows, life, start, end)
    assert len({r.src for r in out}) == 2 and len(out) == len({(r.bond_id, r.dt) for r in out})


def test_second_source_is_read_for_gap_bonds_only(spark):
    days = [D(2019, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    rows = [quote("full", s, d, 100.0) for s in ("BGN", "BVAL") for d in days]
    rows += [quote("gap", "BGN", D(2019, 1, 2), 100.0)] + [quote("gap", "BVAL", d, 90.0) for d in days]
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    from bondlab.operators import history as operators

    quotes = spark.createDataFrame(rows, QUOTE_SCHEMA)
    spans = operators.life_spans(bonds_frame(spark, ["full", "gap"]), days[0], days[-1])
    chosen = operators.choose_source(quotes, spans, days[0], days[-1])
    assert {r.bond_id: r.src for r in chosen.collect()} == {"full": "BGN", "gap": "BVAL"}
    kept = quotes.join(chosen.select("bond_id", "src"), ["bond_id", "src"], "left_semi").mapInArrow(count, quotes.schema)
    assert kept.count() == 6 == seen.value


def test_late_quotes_change_only_what_they_touch(spark, tmp_path):
    """The updated table equals a full rebuild, and untouched buckets keep their files."""
    rng, late = random.Random(5), TS(2019, 2, 1)
    bonds, start, end = [f"b{i}" for i in range(12)], D(2019, 1, 1), D(2019, 1, 20)
    rows = random_quotes(rng, bonds, 200, TS(2019, 1, 1), late - dt.timedelta(days=1))
    new = random_quotes(rng, bonds[:2], 6, late, TS(2019, 3, 1))
    frame, path = bonds_frame(spark, bonds), str(tmp_path / "history")

    def full(quotes):
        return history_rows(spark.createDataFrame(quotes, QUOTE_SCHEMA), frame, start, end).select(*HISTORY_COLUMNS)

    by_bucket(full(rows), 8).write.partitionBy("bucket").parquet(path)
    files = {f.name for f in (tmp_path / "history").glob("*/*.parquet")}
    old = {(r.bond_id, r.dt): r for r in full(rows).collect()}
    update = [spark.createDataFrame(rows + new, QUOTE_SCHEMA), frame, path, start, end, F.lit(late), 8]
    changes = {(r.bond_id, r.dt): r for r in update_history(*update).collect()}
    expected = {(r.bond_id, r.dt): r for r in full(rows + new).collect()}
    stored = spark.read.parquet(path).select(*HISTORY_COLUMNS)
    assert {(r.bond_id, r.dt): r for r in stored.collect()} == expected
    assert set(changes) == {k for k in {*old, *expected} if old.get(k) != expected.get(k)} != set()
    for key, r in changes.items():
        assert r.change == ("added" if key not in old else "removed" if key not in expected else "changed")
        assert (r.old_px_mid, r.new_px_mid) == tuple(t[key].px_mid if key in t else None for t in (old, expected))
    assert files & {f.name for f in (tmp_path / "history").glob("*/*.parquet")}
    assert update_history(*update).count() == 0


def test_history_changes_compare_every_column(spark):
    from bondlab.plans.history import history_changes

    nan, day = float("nan"), D(2019, 1, 1)
    columns = "bond_id string, dt date, " + ", ".join(f"{c} double" for c in QUOTE_FIELDS)
    old = spark.createDataFrame([("same", day, 1.0, nan, None, 1.0, 1.0, 1.0), ("other", day, 1.0, 1.0, 1.0, 1.0, 1.0, nan)], columns)
    new = spark.createDataFrame([("same", day, 1.0, nan, None, 1.0, 1.0, 1.0), ("other", day, 1.0, 1.0, 1.0, 1.0, 1.0, None)], columns)
    assert [tuple(r) for r in history_changes(old, new).collect()] == [("other", day, "changed", 1.0, 1.0)]


def daily_quotes(spark, bonds, days):
    """Quotes at 100 of every bond, each loaded twice."""
    return spark.createDataFrame(
        [quote(f"B{b}", "BGN", D(2019, 1, 1) + dt.timedelta(d), 100.0, TS(2019, 3, load))
         for b in range(bonds) for d in range(days) for load in (1, 2)], QUOTE_SCHEMA)


def test_restatements_split_a_longer_history_over_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bondlab.operators.history.ROWS_PER_TASK", 20)
    daily_quotes(spark, 30, 20).write.parquet(f"{tmp_path}/bond_quotes.parquet")
    found = quote_restatements(spark, str(tmp_path))
    assert found.count() == 600
    assert found.rdd.getNumPartitions() > 60


def test_price_checks_split_a_longer_history_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("bondlab.operators.history.ROWS_PER_TASK", 20)
    found = challenged_prices(daily_quotes(spark, 30, 20))
    assert found.where("challenge = 'frozen'").count() == found.count() == 30 * 16
    assert found.rdd.getNumPartitions() > 60
