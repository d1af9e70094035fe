"""Readers for the source tables of a bond data set.

A data set is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Tables are read lazily with their declared
schema; Catalyst pushes column selection and filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bondlab.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Parquet has two timestamp flavours; both read as instants in Spark.
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, timestamps) and isinstance(stored, timestamps)


def validate_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored compatibly."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, fields[field.name]):
            problems.append(f"{field.name} is {fields[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    With ``validate`` the file footers are checked against the declaration
    first (a metadata read, no data scan).
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    declared = SCHEMAS[name]
    if validate:
        validate_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register the source tables as temporary views, for ``spark.sql``.

    Views are lazy: a query over them is planned by Catalyst like any
    DataFrame plan, with column pruning and filter pushdown into the scan.
    """
    names = list(names or SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def read_lookup(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headed mapping table (CSV, as exported for spreadsheets).

    The schema is declared, never inferred; text keeps its blanks and line
    breaks, and empty text ("") stays apart from null (nothing).
    """
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            # A blank field becomes this mark, and the mark null; so "" can stay empty text.
            .option("emptyValue", "").option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))


class BondTables:
    """Lazy accessors for every source table of one data set."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = False):
        self.spark = spark
        self.root = root
        self.validate = validate

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.validate)

    @cached_property
    def bond_master(self) -> DataFrame:
        return self.table("bond_master")

    @cached_property
    def bond_snapshot(self) -> DataFrame:
        return self.table("bond_snapshot")

    @cached_property
    def bond_quotes(self) -> DataFrame:
        return self.table("bond_quotes")

    @cached_property
    def issuers(self) -> DataFrame:
        return self.table("issuers")

    @cached_property
    def agency_ratings(self) -> DataFrame:
        return self.table("agency_ratings")

    @cached_property
    def index_members(self) -> DataFrame:
        return self.table("index_members")

    @cached_property
    def obligor_ratings(self) -> DataFrame:
        return self.table("obligor_ratings")

    @cached_property
    def local_ratings(self) -> DataFrame:
        return self.table("local_ratings")

    @cached_property
    def credit_scale(self) -> DataFrame:
        return self.table("credit_scale")

    @cached_property
    def market_holidays(self) -> DataFrame:
        return self.table("market_holidays")
