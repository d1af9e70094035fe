"""Spark session settings and shared storage locations.

Jobs never pick machine-local folders on their own: stored tables go under
``spark.bondlab.store.dir`` (or the session's warehouse directory), and lineage is
cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.bondlab.store.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# Settings every job relies on: adaptive execution re-plans joins from
# runtime sizes and splits skewed join partitions; UTC keeps load
# timestamps stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bondlab", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be one every executor reaches, so an unset
    setting is an error there.  Only a single-machine (``local``) session,
    whose tasks all share one disk, gets a private folder when unset.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bondlab-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on the "
                           "cluster's distributed file system) before running the jobs")
    return spark.sparkContext.getCheckpointDir()


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about ``BATCH_BYTES``.

    Spark's own limit is 10,000 rows or 64 MB, and an executor holds several
    copies of a batch outside its heap for every running task.  A size that
    the session already sets is left as it is.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def store_root(spark: SparkSession, source_root: str) -> str:
    """Folder for tables a job stores, one sub-folder per source data set.

    Without ``spark.bondlab.store.dir`` it lies in the session's warehouse, which
    Spark's own tables need every executor to reach as well; a mounted folder
    (``file:``) serves as well as a distributed file system.

    Keyed by the source folder so that two data sets never overwrite each
    other's stored security master or price history.
    """
    base = spark.conf.get(STORE_CONF, None)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {STORE_CONF} (or spark.sql.warehouse.dir) to a shared "
                               "folder: stored tables must be reachable from every executor")
        base = (warehouse or "spark-warehouse").rstrip("/") + "/bondlab"
    source = source_root.rstrip("/")
    tag = os.path.basename(source) or "root"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{base.rstrip('/')}/{tag}-{digest}"


def materialize(df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but later steps read the stored
    table with column pruning, filter pushdown and (with ``partition_by``)
    partition pruning, and a lost executor costs a re-read, not a rerun of
    the plan.  Each call writes a new folder, so concurrent runs never meet.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
