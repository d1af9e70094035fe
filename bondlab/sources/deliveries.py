"""Quote deliveries as text files.

One record is one line, so large files are read in parallel.  Fields are
parted by tabs, and ``\\N`` stands for null.  Inside a text, a backslash
starts a two-character sign: ``\\t``, ``\\n``, ``\\r`` or ``\\\\``.

    <bond>@<source>  <date>  <ticker>  <prices ...>  <load time>

Dates come as 2019-03-08 or 2019/3/8.  A line that breaks the form is kept
as delivered, with the reason, and never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.functions.text import parse_date, qualify_identifier
from bondlab.session import materialize
from bondlab.sources.schemas import QUOTE_FIELDS, SCHEMAS
from bondlab.sources.sinks import overwrite_table

SEPARATOR, NULL = "\t", "\\N"
SIGNS = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
LOAD_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
FIELDS = ("identifier", "dt", "ticker", *QUOTE_FIELDS, "loaded_at")
LOADED = tuple(SCHEMAS["bond_quotes"].names)


def escaped(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for character, sign in SIGNS.items():
        out = F.replace(out, F.lit(character), F.lit(sign))
    return F.coalesce(out, F.lit(NULL))


def unescaped(field: Column) -> Column:
    def plain(part: Column) -> Column:
        for character, sign in SIGNS.items():
            part = F.replace(part, F.lit(sign), F.lit(character))
        return part

    # Between doubled backslashes, every other one starts a sign.
    parts = F.transform(F.split(field, r"\\\\"), plain)
    # Most fields have no sign, and they are already plain.
    return F.when(~F.contains(field, F.lit("\\")), field).when(field != NULL, F.array_join(parts, "\\"))


def quote_fields(date_text: Column | None = None) -> dict[str, Column]:
    """The fields of a quote's record, as text."""
    dates = F.date_format("dt", "yyyy-MM-dd") if date_text is None else date_text
    return {"identifier": qualify_identifier("bond_id", F.col("src")), "dt": dates, "ticker": F.col("ticker"),
            **{c: F.col(c).cast("string") for c in QUOTE_FIELDS}, "loaded_at": F.date_format("loaded_at", LOAD_TIME)}


def record(fields: dict[str, Column]) -> Column:
    return F.concat_ws(SEPARATOR, *(escaped(field) for field in fields.values()))


def write_delivery(records: DataFrame, folder: str) -> None:
    """Write a table with one column of records as text files."""
    records.write.mode("overwrite").option("lineSep", "\n").text(folder)


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a delivery: the quote's columns, ``reason`` and ``record``.

    ``reason`` is null for a good record.  Otherwise it names the first fault
    found, and only ``bond_id`` and ``src`` are filled: ``cut_off`` (too few
    fields), ``too_long`` (too many), ``bad_date``, ``bad_number`` or
    ``bad_time``.
    """
    cut = F.split("record", SEPARATOR)
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("record"), cut.alias("_cut"))
    raw = {name: unescaped(F.get("_cut", F.lit(i))) for i, name in enumerate(FIELDS)}
    given = lines.select("record", F.size("_cut").alias("_size"), *(c.alias(f"_{name}") for name, c in raw.items()))
    typed = {"dt": parse_date("_dt"), **{c: F.col(f"_{c}").try_cast("double") for c in QUOTE_FIELDS},
             "loaded_at": F.try_to_timestamp("_loaded_at", F.lit(LOAD_TIME))}
    read = given.withColumns(typed)

    def broken(*names: str) -> Column:
        return F.greatest(F.lit(False), *(F.col(c).isNull() & F.col(f"_{c}").isNotNull() for c in names))

    reason = (F.when(F.col("_size") < len(FIELDS), "cut_off").when(F.col("_size") > len(FIELDS), "too_long")
              .when(broken("dt"), "bad_date").when(broken(*QUOTE_FIELDS), "bad_number")
              .when(broken("loaded_at"), "bad_time"))
    source = F.substring_index("_identifier", "@", -1)
    bond = F.expr("left(_identifier, length(_identifier) - length(substring_index(_identifier, '@', -1)) - 1)")
    out = read.withColumn("reason", reason)
    values = [F.when(F.col("reason").isNull(), F.col("_ticker" if c == "ticker" else c)).alias(c) for c in LOADED[2:]]
    return out.select(bond.alias("bond_id"), source.alias("src"), *values, "reason", "record")


def load_delivery(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Store a delivery's good quotes and its faulty records; return all records.

    The quotes go to ``<store>/delivered_quotes``, the faulty lines with
    their reason to ``<store>/rejected_records``.
    """
    # A good record's text is all in its columns; only faulty ones are needed as delivered.
    faulty_text = F.when(F.col("reason").isNotNull(), F.col("record"))
    rows = materialize(read_delivery(spark, folder).withColumn("record", faulty_text), "delivery")
    overwrite_table(rows.where(F.col("reason").isNull()).select(*LOADED), f"{store}/delivered_quotes", "dt")
    overwrite_table(rows.where(F.col("reason").isNotNull()).select("record", "reason"), f"{store}/rejected_records")
    return rows.select(*LOADED, "reason")
