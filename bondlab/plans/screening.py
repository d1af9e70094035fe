"""Saved searches: conditions and field lists kept as data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.session import store_root
from bondlab.sources.schemas import SCHEMAS
from bondlab.sources.sinks import export_csv, overwrite_table
from bondlab.sources.tables import BondTables, read_lookup

CONDITION_SCHEMA = "field string, comparison string, value string"
FIELD_SCHEMA = "position int, field string"
# Bonds at home that yield at least 4% and mature after the snapshot.
DEFAULT_CONDITIONS = (("country", "=", "CN"), ("yld", ">=", "4"), ("stated_maturity", ">", "2019-09-30"))
DEFAULT_FIELDS = ("ticker", "name", "coupon", "amount", "stated_maturity", "industry_group", "price", "yld", "duration")

FIELDS = {f.name: f.dataType for table in ("bond_snapshot", "bond_master") for f in SCHEMAS[table].fields}
COMPARISONS = {
    "=": lambda field, value: field == value,
    "<>": lambda field, value: field != value,
    "<": lambda field, value: field < value,
    "<=": lambda field, value: field <= value,
    ">": lambda field, value: field > value,
    ">=": lambda field, value: field >= value,
    "contains": lambda field, value: field.contains(value),
}
PARSERS = {T.StringType(): str, T.DoubleType(): float, T.LongType(): int, T.DateType(): dt.date.fromisoformat}


def known_field(name: str) -> str:
    if name not in FIELDS:
        raise ValueError(f"unknown field {name!r}; fields are {', '.join(sorted(FIELDS))}")
    return name


def condition(field: str, comparison: str, value: str) -> Column:
    """One stored condition as a typed predicate, which Spark pushes into the scan.

    The value is read as the field's type.  A null or NaN in the field meets
    no condition.
    """
    kind = FIELDS[known_field(field)]
    if comparison not in COMPARISONS:
        raise ValueError(f"unknown comparison {comparison!r}; comparisons are {', '.join(COMPARISONS)}")
    if comparison == "contains" and kind != T.StringType():
        raise ValueError(f"{field} holds no text to search with 'contains'")
    try:
        typed = PARSERS[kind](value)
    except (TypeError, ValueError) as error:
        raise ValueError(f"{value!r} is no value for {field} ({kind.simpleString()})") from error
    if value is None or isinstance(typed, float) and math.isnan(typed):
        raise ValueError(f"{field} can't be compared with {value!r}")
    met = COMPARISONS[comparison](F.col(field), F.lit(typed))
    return ~F.isnan(field) & met if kind == T.DoubleType() else met


def bonds_with_analytics(t: BondTables) -> DataFrame:
    """All fields of every bond; a bond without a snapshot row has null analytics."""
    return t.bond_master.join(t.bond_snapshot, "bond_id", "left")


def find_bonds(t: BondTables, conditions) -> DataFrame:
    """Ids of the bonds that meet every (field, comparison, value); no
    conditions find all bonds."""
    found = bonds_with_analytics(t)
    for row in conditions:
        found = found.where(condition(*row))
    return found.select("bond_id")


def fetch_fields(t: BondTables, bonds: DataFrame, fields) -> DataFrame:
    """``bond_id`` and the named fields, as stored, of the given bonds."""
    names = dict.fromkeys(map(known_field, fields))
    names.pop("bond_id", None)
    return bonds_with_analytics(t).join(bonds.select("bond_id"), "bond_id", "left_semi").select("bond_id", *names)


def save_search(spark: SparkSession, folder: str, conditions=DEFAULT_CONDITIONS, fields=DEFAULT_FIELDS) -> None:
    """Store a search as two headed text files that a spreadsheet can edit."""
    export_csv(spark.createDataFrame(list(conditions), CONDITION_SCHEMA), f"{folder}/conditions")
    export_csv(spark.createDataFrame(list(enumerate(fields, 1)), FIELD_SCHEMA), f"{folder}/fields")


def saved_search(spark: SparkSession, root: str, search: str | None = None) -> DataFrame:
    """Run a stored search, and store the bonds found and their fields.

    ``search`` is the folder of a search that ``save_search`` wrote.  By
    default the search for bonds at home over the yield floor is saved and run.
    """
    store = f"{store_root(spark, root)}/saved_search"
    if search is None:
        search = f"{store}/search"
        save_search(spark, search)
    t = BondTables(spark, root)
    # Both lists are typed in by people, so they are short.
    conditions = [tuple(row) for row in read_lookup(spark, f"{search}/conditions", CONDITION_SCHEMA).collect()]
    fields = [row.field for row in read_lookup(spark, f"{search}/fields", FIELD_SCHEMA).orderBy("position").collect()]
    found = overwrite_table(find_bonds(t, conditions), f"{store}/bonds")
    return overwrite_table(fetch_fields(t, found, fields), f"{store}/fields")


# Reference SQL (DuckDB, source tables as views) stating what the job returns.
HOME_BONDS_OVER_YIELD_FLOOR_SQL = """
SELECT m.bond_id, m.ticker, m.name, m.coupon, m.amount, m.stated_maturity, m.industry_group, s.price, s.yld, s.duration
FROM bond_master m JOIN bond_snapshot s USING (bond_id)
WHERE m.country = 'CN' AND s.yld >= 4 AND CAST(s.yld AS VARCHAR) <> 'nan' AND m.stated_maturity > DATE '2019-09-30'
"""
