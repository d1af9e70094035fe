"""Streaming upsert of quote loads into a stored quote table.

Each micro-batch of raw quote rows is merged by key (bond, source, day):
the stored row is replaced only by a row with a later load time, so late
deliveries of old loads and exact repeats change nothing.  The merge reads
and rewrites only the day partitions the batch touches, and is idempotent,
so a batch replayed after a restart (Structured Streaming re-runs the last
uncommitted batch from its checkpoint) leaves the same table.

The merged days are first written whole to a folder of their own beside the
table.  If a run stops while it replaces the table's days, the next run
merges that folder in before it reads on, so no day's history is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlab.operators.history import QUOTE_KEY, latest_per_key
from bondlab.session import materialize
from bondlab.sources.schemas import QUOTE_FIELDS, SCHEMAS
from bondlab.sources.sinks import file_system, replace_partitions, table_exists

# Part files merged at once; each batch rewrites the days that it touches.
BATCH_BYTES = 64 * 2**30
TARGET_COLUMNS = ("bond_id", "src", "dt", *QUOTE_FIELDS, "loaded_at")


def _stored(spark: SparkSession, target: str) -> DataFrame:
    # The schema is stated, since a table without rows has no file to infer it from.
    return spark.read.schema(SCHEMAS["bond_quotes"]).parquet(target).select(*TARGET_COLUMNS)


def merge_quotes(batch: DataFrame, target: str) -> None:
    """Merge one batch of quote rows into the table at ``target``."""
    spark = batch.sparkSession
    latest = latest_per_key(batch.select(*TARGET_COLUMNS), QUOTE_KEY)
    # The days a batch touches are bounded by the calendar, so the list is
    # small and turns into a partition filter on the stored table.
    days = [r.dt for r in latest.select("dt").distinct().collect()]
    if not days:
        return
    if table_exists(spark, target):
        stored = _stored(spark, target).where(F.col("dt").isin(*days))
        merged = latest_per_key(stored.unionByName(latest), QUOTE_KEY)
    else:
        merged = latest
    # A full copy of the merged days, before the stored ones are replaced.
    copy = f"{_merges(target)}/{uuid.uuid4().hex}"
    merged.select(*TARGET_COLUMNS).write.parquet(copy)
    replace_partitions(spark.read.parquet(copy), target, "dt")
    fs, path = file_system(spark, copy)
    fs.delete(path, True)


def _merges(target: str) -> str:
    return f"{target.rstrip('/')}-merges"


def finish_stopped_merges(spark: SparkSession, target: str) -> None:
    """Merge in the days of earlier runs that stopped while replacing them.

    A copy without ``_SUCCESS`` was never complete, and the table was not
    touched for it.  A copy that has been merged in gets a ``_MERGED`` mark.
    """
    fs, folder = file_system(spark, _merges(target))
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        copy = status.getPath().toString()
        done = file_system(spark, f"{copy}/_MERGED")[1]
        if fs.exists(file_system(spark, f"{copy}/_SUCCESS")[1]) and not fs.exists(done):
            merge_quotes(spark.read.parquet(copy), target)
            fs.create(done).close()


def start_quote_upsert(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start streaming the Parquet quote files of ``source_dir`` into ``target``.

    Files are taken in arrival order; ``max_files_per_trigger`` makes each
    load file its own micro-batch.
    """
    finish_stopped_merges(spark, target)
    reader = spark.readStream.schema(SCHEMAS["bond_quotes"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, _epoch: merge_quotes(df, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_quote_upsert(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file, wait, and return the stored table."""
    query = start_quote_upsert(spark, source_dir, target, checkpoint, glob,
                               max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return _result(spark, target)


def upsert_changed_files(spark: SparkSession, folder: str, target: str, loaded: str,
                         batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Merge the part files of ``folder`` that are new or have new contents.

    Files are taken in the order of their modification time, as many at once
    as ``batch_bytes`` allows (at least one).  The table ``loaded`` lists the
    merged files with length and modification time.  It is extended after
    each batch, so a stopped run goes on where it was, and a file that
    changes while it is read is merged again by the next run.
    """
    finish_stopped_merges(spark, target)
    # Only names and versions are selected, so no file's contents are read here.
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select("path", "length", "modificationTime"))
    if table_exists(spark, loaded):
        files = files.join(spark.read.schema(files.schema).parquet(loaded), files.columns, "left_anti")
    changed = materialize(files, "changed-files").orderBy("modificationTime", "path")

    def merge(batch):
        paths = [row.path for row in batch]
        merge_quotes(spark.read.schema(SCHEMAS["bond_quotes"]).option("basePath", folder).parquet(*paths), target)
        spark.createDataFrame(batch, files.schema).coalesce(1).write.mode("append").parquet(loaded)

    # The list comes to the driver partition by partition, never whole.
    batch, size = [], 0
    for row in changed.toLocalIterator():
        if batch and size + row.length > batch_bytes:
            merge(batch)
            batch, size = [], 0
        batch.append(row)
        size += row.length
    if batch:
        merge(batch)
    return _result(spark, target)


def _result(spark: SparkSession, target: str) -> DataFrame:
    if not table_exists(spark, target):
        return spark.createDataFrame([], SCHEMAS["bond_quotes"]).select(*TARGET_COLUMNS)
    return _stored(spark, target)
