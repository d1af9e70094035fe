"""Whole jobs: stored tables, refreshes, the streaming upsert, several
indices in one plan, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bondlab.plans import history, index, reports, universe, weighting
from bondlab.sources.schemas import SCHEMAS
from bondlab.streaming.quote_upsert import run_quote_upsert

D = dt.date
TS = dt.datetime


def test_security_master_is_replaced_on_rerun(spark, small_root):
    first = universe.security_master(spark, small_root).count()
    again = universe.security_master(spark, small_root, exclude_tickers=["KOLVARN"])
    assert again.where(F.col("ticker") == "KOLVARN").count() == 0
    assert again.count() < first
    assert universe.security_master(spark, small_root).count() == first


def _rows(rows):
    """Rows as sortable tuples, NaN made comparable."""
    def fix(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v
    return sorted(tuple(fix(v) for v in r) for r in rows)


def test_trailing_refresh_replaces_only_its_window(spark, small_root):
    full = history.price_history(spark, small_root).collect()
    refreshed = history.trailing_window_refresh(spark, small_root, as_of="2019-07-01",
                                                n=10).collect()
    window = {r.dt for r in refreshed}
    assert min(window) >= D(2019, 6, 21) and max(window) <= D(2019, 6, 30)
    stored = history.trailing_window_refresh(spark, small_root, as_of="2019-07-01", n=10)
    assert _rows(stored.collect()) == _rows(refreshed)
    from bondlab.session import store_root
    table = spark.read.parquet(f"{store_root(spark, small_root)}/price_history")
    outside = table.where(~F.col("dt").between(D(2019, 6, 21), D(2019, 6, 30)))
    cols = list(history.HISTORY_COLUMNS)
    before = _rows(r for r in full if not D(2019, 6, 21) <= r.dt <= D(2019, 6, 30))
    assert _rows(outside.select(*cols).collect()) == before


def test_quote_ingest_quarantines_with_reasons(spark, small_root):
    valid = history.quote_ingest(spark, small_root)
    assert valid.groupBy("bond_id", "src", "dt").count().where("count > 1").count() == 0
    from bondlab.session import store_root
    bad = spark.read.parquet(f"{store_root(spark, small_root)}/quote_quarantine")
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert "unknown bond" in reasons
    assert all(r for r in reasons)


def _loads(spark, folder, name, rows):
    df = spark.createDataFrame(rows, SCHEMAS["bond_quotes"])
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _q(bond, day, px, loaded):
    # Made-up quote rows for the test.
    return (bond, "BGN", day, "T", px, px - 0.25, px + 0.25, 300.0, 2.0, 7.0, loaded)


def test_stream_upsert_resumes_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source, target, ckpt = f"{base}/loads", f"{base}/table", f"{base}/_checkpoint"
    os.makedirs(source)
    _loads(spark, source, "load1", [_q("A", D(2019, 1, 2), 100.0, TS(2019, 1, 2, 22)),
                                    _q("B", D(2019, 1, 2), 90.0, TS(2019, 1, 2, 22))])
    _loads(spark, source, "load2", [_q("A", D(2019, 1, 2), 101.0, TS(2019, 1, 9, 9)),
                                    _q("A", D(2019, 1, 3), 102.0, TS(2019, 1, 3, 22))])
    run_quote_upsert(spark, f"{source}/*", target, ckpt, max_files_per_trigger=1)
    # A late delivery of an old load, an exact repeat and a new day arrive later.
    _loads(spark, source, "load3", [_q("A", D(2019, 1, 2), 99.0, TS(2019, 1, 5, 9)),
                                    _q("A", D(2019, 1, 3), 102.0, TS(2019, 1, 3, 22)),
                                    _q("B", D(2019, 1, 4), 91.0, TS(2019, 1, 4, 22))])
    out = run_quote_upsert(spark, f"{source}/*", target, ckpt, max_files_per_trigger=1)
    again = run_quote_upsert(spark, f"{source}/*", target, ckpt, max_files_per_trigger=1)
    got = {(r.bond_id, r.dt): r.px_mid for r in out.collect()}
    assert got == {("A", D(2019, 1, 2)): 101.0, ("B", D(2019, 1, 2)): 90.0,
                   ("A", D(2019, 1, 3)): 102.0, ("B", D(2019, 1, 4)): 91.0}
    assert _rows(again.collect()) == _rows(out.collect())


def test_stopped_merge_loses_no_history(spark, tmp_path, monkeypatch):
    """The run stops after the old day is gone and before the new one is there."""
    source, target, ckpt = str(tmp_path / "loads"), str(tmp_path / "table"), str(tmp_path / "_checkpoint")
    os.makedirs(source)
    day = D(2019, 1, 2)
    _loads(spark, source, "load1", [_q("A", day, 100.0, TS(2019, 1, 2, 22)), _q("B", day, 90.0, TS(2019, 1, 2, 22))])
    run_quote_upsert(spark, f"{source}/*", target, ckpt)
    _loads(spark, source, "load2", [_q("A", day, 101.0, TS(2019, 1, 9, 9))])

    def stop(df, path, partition_by):
        shutil.rmtree(tmp_path / "table" / "dt=2019-01-02")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("bondlab.streaming.quote_upsert.replace_partitions", stop)
        with pytest.raises(Exception, match="stopped"):
            run_quote_upsert(spark, f"{source}/*", target, ckpt)
    for _ in range(2):
        out = run_quote_upsert(spark, f"{source}/*", target, ckpt)
        assert {(r.bond_id, r.px_mid) for r in out.collect()} == {("A", 101.0), ("B", 90.0)}


def _by_dt(row):
    return row.dt


def test_multi_index_equals_single_runs(spark, small_root):
    multi = index.multi_index_returns(spark, small_root).cache()
    ids = [r.index_id for r in multi.select("index_id").distinct().collect()]
    assert len(ids) >= 2
    for index_id in ids:
        single = index.total_return_index(spark, small_root, index_id=index_id).collect()
        mine = multi.where(F.col("index_id") == index_id).drop("index_id").collect()
        assert len(single) == len(mine)
        for a, b in zip(sorted(single, key=_by_dt), sorted(mine, key=_by_dt)):
            assert a.dt == b.dt
            for col in ("mtd_return", "weight_covered", "index_level"):
                if a[col] is None:
                    assert b[col] is None
                else:
                    assert b[col] == pytest.approx(a[col], rel=1e-12)


def test_issuer_ranking_positions_are_consecutive(spark, small_root):
    rows = weighting.issuer_ranking(spark, small_root).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    raw = [r.raw_weight for r in rows]
    assert raw == sorted(raw, reverse=True)


def test_month_end_weights_sum_to_feasible_total(spark, small_root):
    issuers = index.cap_breach(spark, small_root).collect()
    for r in issuers:
        assert r.weight_sum == pytest.approx(min(1.0, r.issuers * 0.05), rel=1e-9)


def test_report_bundle_writes_every_table(spark, small_root):
    manifest = {r.name: r.rows for r in reports.report_bundle_export(spark, small_root).collect()}
    assert set(manifest) == {"market_value", "issuer_market_value", "capped_weights",
                             "issuer_ranking", "sleeves", "consensus_rating"}
    assert manifest["market_value"] == universe.market_value(spark, small_root).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_scan_prunes_columns_and_pushes_filters(spark, small_root):
    df = history.life_range_quotes(spark, small_root)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "bond_quotes" in line and "FileScan" in line]
    assert scan and "ReadSchema: struct<bond_id:string,src:string,dt:date,px_mid:double," \
                    "loaded_at:timestamp>" in scan[0]
    flagship = _plan(index.total_return_index(spark, small_root))
    assert "Window" in flagship


def test_sector_contributions_add_up_to_the_index_return(spark, small_root):
    parts = reports.sector_attribution(spark, small_root)
    whole = index.index_mtd_return(spark, small_root)
    summed = {r.dt: (r.c, r.w, r.nulls) for r in parts.groupBy("dt").agg(
        F.sum("contribution").alias("c"), F.sum("weight").alias("w"),
        F.count(F.when(F.col("contribution").isNull(), 1)).alias("nulls")).collect()}
    rows = whole.collect()
    assert rows and set(summed) == {r.dt for r in rows}
    for r in rows:
        c, w, nulls = summed[r.dt]
        assert math.isclose(w, r.weight_covered, rel_tol=1e-9, abs_tol=1e-12)
        if r.mtd_return is None:
            assert nulls > 0
        else:
            assert nulls == 0 and math.isclose(c, r.mtd_return, rel_tol=1e-9)


def test_index_does_not_depend_on_partitioning(spark, small_root):
    def levels():
        return sorted((r.dt, r.index_level) for r in
                      index.total_return_index(spark, small_root).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(levels())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    first = results[0]
    assert first
    for other in results[1:]:
        assert [d for d, _ in other] == [d for d, _ in first]
        for (_, a), (_, b) in zip(first, other):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)


def test_rebalance_steps_read_only_month_end_rows(spark, small_root):
    df = index.total_return_index(spark, small_root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line
             and "is_month_end" in line]
    assert scans
    for line in scans:
        assert "PartitionFilters: [isnotnull(is_month_end" in line


@pytest.mark.parametrize("job", [index.total_return_index, index.rebased_index_series])
def test_single_partition_steps_see_one_row_per_day(spark, small_root, job):
    df = job(spark, small_root)
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        below = "\n".join(lines[i + 1:i + 4])
        assert "HashAggregate(keys=[dt" in below, below


def test_membership_changes_on_built_rows(spark):
    rows = [  # dt, bond_id, ticker, weight
        (D(2019, 1, 31), "stay", "T1", 0.5), (D(2019, 2, 28), "stay", "T1", 0.4),
        (D(2019, 1, 31), "leaves", "T2", 0.5),
        (D(2019, 2, 28), "enters", "T3", 0.6),
        (D(2019, 1, 31), "zeroed", "T4", 0.0), (D(2019, 2, 28), "zeroed", "T4", 0.0),
        (D(2019, 2, 28), "drops", "T5", 0.0), (D(2019, 1, 31), "drops", "T5", 0.2),
        (D(2019, 3, 29), "drops", "T5", 0.3),
    ]
    weights = spark.createDataFrame(rows, "dt date, bond_id string, ticker string, weight double")
    got = {(r.dt, r.bond_id): (r.change, r.weight_before, r.weight_after)
           for r in reports.membership_changes_of(weights).collect()}
    assert got == {
        (D(2019, 2, 28), "leaves"): ("leave", 0.5, None),
        (D(2019, 2, 28), "enters"): ("enter", None, 0.6),
        (D(2019, 2, 28), "drops"): ("leave", 0.2, None),
        (D(2019, 3, 29), "drops"): ("enter", None, 0.3),
        (D(2019, 3, 29), "stay"): ("leave", 0.4, None),
        (D(2019, 3, 29), "enters"): ("leave", 0.6, None),
    }


def test_stream_upsert_reads_a_quote_table_stored_as_a_folder(spark, small_root, scratch):
    quotes = spark.read.parquet(f"{small_root}/bond_quotes.parquet")
    cut = quotes.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    root = tempfile.mkdtemp(prefix="folder-quotes-", dir=scratch)
    target = f"{root}/bond_quotes.parquet"
    quotes.where(F.col("loaded_at") <= cut).coalesce(1).write.parquet(target)
    quotes.where(F.col("loaded_at") > cut).coalesce(1).write.mode("append").parquet(target)
    got = history.quote_stream_upsert(spark, root)
    key = ["bond_id", "src", "dt"]
    latest = (quotes.groupBy(*key).agg(F.max("loaded_at").alias("loaded_at")))
    assert got.count() == latest.count()
    assert got.join(latest, [*key, "loaded_at"], "left_anti").count() == 0
    again = history.quote_stream_upsert(spark, root)
    assert again.count() == latest.count()


def test_stream_upsert_reads_a_restated_part_file_again(spark, small_root, scratch):
    quotes = spark.read.parquet(f"{small_root}/bond_quotes.parquet").limit(200).localCheckpoint()
    root = tempfile.mkdtemp(prefix="restated-quotes-", dir=scratch)
    target, restated = f"{root}/bond_quotes.parquet", f"{root}/restated"
    quotes.coalesce(1).write.parquet(target)
    before = history.quote_stream_upsert(spark, root).count()
    later = quotes.withColumn("px_mid", F.lit(77.0)).withColumn("loaded_at", F.expr("loaded_at + INTERVAL 1 DAY"))
    later.coalesce(1).write.parquet(restated)
    old, new = (next(Path(folder).glob("*.parquet")) for folder in (target, restated))
    shutil.copyfile(new, old)
    shutil.copyfile(new.with_name(f".{new.name}.crc"), old.with_name(f".{old.name}.crc"))
    after = history.quote_stream_upsert(spark, root)
    assert after.count() == before and after.where("px_mid = 77").count() == before
