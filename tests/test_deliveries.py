"""Text deliveries: what is written comes back, and faults are named."""

import datetime as dt
import math

from pyspark.sql import functions as F

from bondlab.sources import deliveries
from bondlab.sources.deliveries import LOADED, load_delivery, quote_fields, record, write_delivery
from bondlab.sources.schemas import SCHEMAS

DAY, TIME = dt.date(2019, 3, 8), dt.datetime(2019, 3, 8, 22, 0, 0, 123456)
# Made up: tickers that look like parts of a record.
TICKERS = ["A", "", None, " a\tb ", "two\nlines\r\n", '"quoted", \'x\'', "\\N", "\\", "\\\\n", "\\t\t\\", "@|;,", "中 é", "\u2028\x0b\x85", "NaN"]


def test_quotes_survive_a_delivery(spark, tmp_path):
    nan = float("nan")
    rows = [(f"Z@{i}", "BGN", DAY, t, 0.1 + 0.2, nan, None, 1e-17, -0.0, 123456789.12345679, TIME) for i, t in enumerate(TICKERS)]
    quotes = spark.createDataFrame(rows + rows[:1], SCHEMAS["bond_quotes"])
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    write_delivery(quotes.select(record(quote_fields()).alias("record")), folder)
    loaded = load_delivery(spark, folder, store)
    assert loaded.columns == [*LOADED, "reason"]

    def plain(found):
        return sorted(repr(["nan" if isinstance(v, float) and math.isnan(v) else v for v in r]) for r in found)

    assert plain(tuple(r)[:-1] for r in loaded.where("reason IS NULL").collect()) == plain(rows + rows[:1])
    assert spark.read.parquet(f"{store}/delivered_quotes").count() == len(rows) + 1
    assert spark.read.schema("record string, reason string").parquet(f"{store}/rejected_records").count() == 0


def test_faulty_records_are_set_aside(spark, tmp_path):
    good = "X@1@BVAL\t2019/3/8\tT\t1\t1\t1\t1\t1\t1\t2019-03-08 22:00:00.000001Z"
    lines = {good: None, good.replace("2019/3/8", "2019-02-30"): "bad_date", good.replace("2019/3/8", "8.3.2019"): "bad_date",
             good.replace("T\t1", "T\tn/a"): "bad_number", good.replace("2019-03-08 22", "yesterday"): "bad_time",
             good + "\tmore": "too_long", "X@1@BVAL\t2019-03-08": "cut_off", "X@1@BVAL": "cut_off"}
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    write_delivery(spark.createDataFrame([(x,) for x in lines], "record string"), folder)
    rows = load_delivery(spark, folder, store).collect()
    assert sorted(str(r.reason) for r in rows) == sorted(map(str, lines.values()))
    for r in rows:
        assert (r.bond_id, r.src) == ("X@1", "BVAL")
        assert r.reason is None or all(v is None for v in tuple(r)[2:-1])
    stored = spark.read.parquet(f"{store}/rejected_records").where(F.col("reason").isNotNull()).collect()
    assert {r.record: r.reason for r in stored} == {x: reason for x, reason in lines.items() if reason}


def test_only_faulty_records_are_copied_as_text(spark, tmp_path, monkeypatch):
    copies = []

    def copied(rows, name):
        copies.append(materialize(rows, name))
        return copies[-1]

    materialize = deliveries.materialize
    monkeypatch.setattr(deliveries, "materialize", copied)
    # Made up: a good record, one without values, one cut off and one without any text.
    good = "X@BVAL\t2019/3/8\tT\t1\t1\t1\t1\t1\t1\t2019-03-08 22:00:00.000001Z"
    blank = "\t".join(["X@BVAL", *["\\N"] * 9])
    lines = [good, good, blank, "X@BVAL\t2019-03-08", ""]
    write_delivery(spark.createDataFrame([(x,) for x in lines], "record string"), str(tmp_path / "in"))
    loaded = load_delivery(spark, str(tmp_path / "in"), str(tmp_path / "store")).collect()
    assert sorted((r.ticker or "", r.reason or "") for r in loaded) == [
        ("", ""), ("", "cut_off"), ("", "cut_off"), ("T", ""), ("T", "")]
    assert sorted(str(r.record) for r in copies[0].collect()) == ["", "None", "None", "None", "X@BVAL\t2019-03-08"]
