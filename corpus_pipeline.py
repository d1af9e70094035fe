"""Turn a raw text corpus into packed training sequences.

Each stage takes the documents that the stage before it kept and is written
as Parquet before the next one starts, so a failed run resumes by rerunning
one stage and no plan grows across stages.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.llm.corpus import TOXIC_SCORE, table
from bondlab.llm.decontamination import find_passages
from bondlab.llm.near_duplicates import near_duplicates
from bondlab.llm.packing import pack
from bondlab.llm.personal_data import find_personal_data, redacted
from bondlab.llm.toxicity import find_toxic_passages, fit_toxicity
from bondlab.operators.joins import join_bounded
from bondlab.session import checkpoint_dir, limit_batches, materialize


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not listed; the list is broadcast only
    if its row count allows it.  Documents without an id can't be told apart,
    so they stay."""
    rejected = materialize(rejected.select("doc_id").distinct(), "rejected")
    return join_bounded(docs, rejected, "doc_id", "left_anti", bound_rows=rejected.count()).select(*docs.columns)


def packaged(docs: DataFrame) -> DataFrame:
    """The id and text of every document, beside the rest of its row.  What an
    operator adds then never meets a column of the same name.

    The row holds no second copy of the text, which would double the batches
    that an operator exchanges with its Python workers.
    """
    rest = F.struct("*").withField("text", F.lit(None).cast(docs.schema["text"].dataType))
    return docs.select("doc_id", "text", rest.alias("_document"))


def in_small_batches(stage):
    """The stage, with whole texts sent to Python workers a few megabytes at a time."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic."""
    scored = find_toxic_passages(packaged(docs), fit_toxicity(docs, table(spark, root, "labels")))
    whole = F.col("_document").withField("text", F.col("text"))
    return scored.where(F.col("score") < TOXIC_SCORE).select(whole.alias("_document")).select("_document.*")


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return without(docs, near_duplicates(docs).where(~F.col("kept")))


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    return without(docs, find_passages(docs, table(spark, root, "benchmark")).where("n_hit > 0"))


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, and correct the stated length."""
    found = find_personal_data(packaged(docs))
    clean = F.col("_document").withField("text", redacted(F.col("text"), F.col("personal_data")))
    if "n_chars" in docs.columns:
        length = F.when(F.size("personal_data") > 0, F.length(clean["text"]).cast("long"))
        clean = clean.withField("n_chars", F.coalesce(length, F.col("_document.n_chars")))
    return found.select(clean.alias("_document")).select("_document.*")


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
