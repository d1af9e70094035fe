"""Jobs over a text corpus: ``job(spark, root) -> DataFrame``.

``root`` holds the tables as ``<name>.parquet``.  Every job reads its whole
tables and returns one row per document (or per piece of one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlab.llm.byte_pairs import decode, encode
from bondlab.llm.decontamination import find_passages
from bondlab.llm.fill_in_middle import fill_in_middle, restored
from bondlab.llm.language import detect_language, fit_languages
from bondlab.llm.language_model import fit_language_model, score_texts
from bondlab.llm.near_duplicates import near_duplicates
from bondlab.llm.packing import pack
from bondlab.llm.personal_data import KINDS, find_personal_data
from bondlab.llm.search import search
from bondlab.llm.secrets import common_words, find_secrets
from bondlab.llm.toxicity import find_toxic_passages, fit_toxicity

TOXIC_SCORE = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Documents that a model must not learn from: one fold of a hash of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a model of the other folds' labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, root, "labels").where(~held_out(3)))
    return find_toxic_passages(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(3).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and list the personal data in every document."""
    found = find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    known = F.filter("personal_data", lambda s: s["known"])
    return found.select("doc_id", *(count_of(known, kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("personal_data")).alias("spans"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark."""
    found = find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), similarity=0.85, shingle_words=3)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return pack(table(spark, root, "documents"), sequence_tokens=1024, end_id=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with filters learned from the other folds."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    return detect_language(docs, fit_languages(docs.where(~held_out(3))), keep=["doc_id"]).select(
        "doc_id", held_out(3).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and list the secrets in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, common_words(docs))
    known = F.filter("secrets", lambda s: s["known"])
    return found.select("doc_id", *(count_of(known, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model of the other folds' texts."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = fit_language_model(docs.where(~held_out(5)))
    return score_texts(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens if model else 0).cast("long").alias("train_tokens"), "base_score", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches in the corpus for every fiftieth document's text."""
    docs = table(spark, root, "documents")
    return search(docs, docs.where(F.col("doc_id") % 50 == 0))


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Cut every document in three for fill-in-the-middle training, and rebuild it."""
    filled = fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    return filled.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                         F.sha2("formatted", 256).alias("output_sha256"),
                         F.sha2(restored(F.col("formatted"), F.col("form")), 256).alias("restored_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document as token ids, and decode them again."""
    decoded = decode(encode(table(spark, root, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
