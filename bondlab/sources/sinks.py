"""Writers: stored tables, spreadsheet exports and report bundles.

Stored tables are Parquet folders that are replaced whole, or partition by
partition for windowed refreshes.  Exports are folders of headed CSV part
files that a spreadsheet opens directly.  Each writer returns the table read back from
storage, which also cuts the lineage for downstream jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.session import materialize


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    The rows are shuffled right before they are written.  Adaptive execution
    runs everything up to that shuffle before the old files are removed, so a
    plan that fails leaves the old table in place.
    """
    rows = split_large(df, partition_by) if partition_by else df.hint("rebalance")
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # The schema is stated, since a table without rows has no file to infer it from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_large(df: DataFrame, partition_by: str) -> DataFrame:
    """Gather each partition value's rows into few files of a good size: small
    values share a task, and a large one is split over several."""
    return df.hint("rebalance", F.col(partition_by))


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    Uses Spark's dynamic partition overwrite, so partitions outside the new
    rows stay as they are and rerunning with the same rows changes nothing.
    """
    (split_large(df, partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).parquet(path))


def clear_partition(spark: SparkSession, path: str, partition_by: str, value, schema) -> None:
    """Leave one partition of the table at ``path`` without rows."""
    columns = [f for f in schema.fields if f.name != partition_by]
    (spark.createDataFrame([], T.StructType(columns)).write.mode("overwrite")
     .parquet(f"{path.rstrip('/')}/{partition_by}={value}"))


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (a Parquet dataset of part files)."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def file_version(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file: new contents, new version."""
    fs, hadoop_path = file_system(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path.suffix("/_SUCCESS")) or (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when Spark has finished writing a table at ``path``."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path.suffix("/_SUCCESS"))


def _csv_writer(df: DataFrame):
    """Headed CSV that keeps text exactly as it is: blanks, line breaks, and
    empty text (written as "") apart from null (written as nothing).

    Every task writes its own headed part file, so an export never funnels
    a table through one task; a spreadsheet opens the parts one by one.
    """
    return (df.write.mode("overwrite").option("header", True)
            .option("nullValue", "").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a headed CSV folder for spreadsheets; nulls are written blank.

    Returns the exported rows from a typed copy, not from the text file.
    """
    rows = materialize(df, "export")
    _csv_writer(rows).csv(path)
    return rows


def write_report_bundle(tables: Mapping[str, DataFrame], folder: str,
                        fmt: str = "csv") -> DataFrame:
    """Write several named tables under one folder; return a manifest.

    The manifest has one row per table (name, path, rows), counted from the
    written files so that it reflects what a reader of the folder sees.
    """
    from bondlab.sources.tables import read_lookup

    manifest = None
    spark = None
    for name, table in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        spark = table.sparkSession
        writer = table.write.mode("overwrite")
        if fmt == "csv":
            _csv_writer(table).csv(path)
            stored = read_lookup(spark, path, table.schema)
        else:
            writer.parquet(path)
            stored = spark.read.parquet(path)
        row = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit(path).alias("path"), "rows")
        manifest = row if manifest is None else manifest.unionByName(row)
    if manifest is None:
        raise ValueError("a report bundle needs at least one table")
    return manifest
