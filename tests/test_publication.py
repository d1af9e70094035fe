"""The monthly publication against plain loops over each month's own panel."""

import datetime as dt
import math

import pytest

from bondlab.plans import index
from bondlab.plans.publication import index_publication

D = dt.date
ENDS = [D(2018, 10, 31), D(2018, 11, 30), D(2018, 12, 31), D(2019, 1, 31)]


def days360(a, b):
    first = min(a.day, 30)
    return 360 * (b.year - a.year) + 30 * (b.month - a.month) + (30 if b.day == 31 and first == 30 else b.day) - first


def brute_publication(spark, root, ends):
    anchors, chain, out = {}, 1.0, {}
    for m, e in zip(ends, ends[1:]):
        panel = index.daily_panel(spark, root, start=m, end=e).collect()
        weights = {r.bond_id: r.weight for r in index.monthend_bond_weights(spark, root, start=m, end=e).collect() if r.dt == m}
        base = {r.bond_id: r for r in panel if r.dt == m}
        for bond in base:
            anchors.setdefault(bond, m)

        def value(r):
            if r.px_mid is not None and r.coupon is not None:
                return r.px_mid + r.coupon * days360(anchors[r.bond_id], r.dt) / 360

        for day in sorted({r.dt for r in panel if r.dt > m}):
            terms = [(weights[r.bond_id], value(r), value(base[r.bond_id])) for r in panel
                     if r.dt == day and weights.get(r.bond_id, 0) > 0]
            terms = [(w, a / b) for w, a, b in terms if a is not None and b and not math.isnan(a / b)]
            covered = sum(w for w, _ in terms)
            factor = sum(w * f for w, f in terms) / covered if terms else None
            out[day] = (m, factor, covered, None if factor is None or chain is None else 100 * factor * chain)
        chain = out[e][3] / 100 if e in out and out[e][3] is not None else None
    return out


def test_months_add_up_singly_or_at_once(spark, small_root, tmp_path):
    at_once = index_publication(spark, small_root, until=ENDS[-1], folder=str(tmp_path / "once")).collect()
    single, files = str(tmp_path / "single"), set()
    for end in ENDS[1:]:
        rows = index_publication(spark, small_root, until=end, folder=single).collect()
        now = {(str(f), f.stat().st_mtime_ns) for f in (tmp_path / "single" / "levels").glob("*/*.parquet")}
        assert files < now  # published files stay as they are
        files = now
    together = {r.dt: r.index_level for r in at_once}
    assert together == {r.dt: r.index_level and pytest.approx(r.index_level) for r in rows}
    expected = brute_publication(spark, small_root, ENDS)
    assert {r.dt for r in rows} == set(expected)
    for r in rows:
        m, *numbers = expected[r.dt]
        assert r.month_end == m
        for got, plain in zip((r.mtd_return, r.covered, r.index_level), numbers):
            assert got == plain or got == pytest.approx(plain, rel=1e-9)
    assert any(r.index_level for r in rows)
