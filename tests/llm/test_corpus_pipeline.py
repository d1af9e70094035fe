"""The stages from raw documents to packed sequences, on a small built corpus.

All texts here are made up for the tests.
"""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bondlab.session import BATCH_CONF

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no") for b in ("ra", "sti", "ven", "wo", "zel", "pam")]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars", "score", "passages", "personal_data")
PASSAGE = "the benchmark asks how many grains of sand fit in one small glass jar today"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) + (" grubble snarp " if i % 4 == 0 else " ") + prose(i + 999) for i in range(400)}
    texts |= {401: texts[1], 402: texts[2] + " tail", 403: f"{prose(1403)} {PASSAGE} {prose(2403)}",
              405: f"{prose(405)} call +1 555 010 9921 or jo@mail.example.com", 406: "", 407: None}
    rows = [(i, t, "en", "web", len(t or ""), "mine", 7, "kept") for i, t in texts.items()]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, score string, passages int, personal_data string"
    spark.createDataFrame(rows, kinds).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_every_stage_rejects_its_own(spark, corpus):
    root, texts = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = set(texts)
    gone = {"toxicity": {i for i in left if i < 400 and i % 4 == 0}, "near_duplicates": {401, 402}, "decontamination": {403},
            "personal_data": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        left -= gone[name]
        assert tuple(docs.columns) == COLUMNS
        rows = docs.collect()
        assert {r.doc_id for r in rows} == left and len(rows) == len(left), name
        assert all((r.score, r.passages, r.personal_data) == ("mine", 7, "kept") for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)
    changed = {r.doc_id: r for r in rows if r.text != texts[r.doc_id]}
    assert set(changed) == {405} and changed[405].text.endswith("call <phone> or <email>")
    assert changed[405].n_chars == len(changed[405].text)


def test_pipeline_packs_what_is_left(spark, corpus):
    root, texts = corpus
    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} == {i for i in texts if i >= 400 or i % 4} - {401, 402, 403}
    assert max(r.offset + r.length for r in rows) <= 1024


@pytest.mark.parametrize("stage, operator", [("toxicity", "find_toxic_passages"), ("personal_data", "find_personal_data")])
def test_operators_get_every_text_once(spark, corpus, monkeypatch, stage, operator):
    root, texts = corpus
    given = []
    real = getattr(corpus_pipeline, operator)
    monkeypatch.setattr(corpus_pipeline, operator, lambda docs, *more: given.append(docs) or real(docs, *more))
    dict(corpus_pipeline.STAGES)[stage](spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    assert sum(len(t or "") for t in texts.values()) <= given[0].toArrow().nbytes < 1.5 * sum(len(t or "") for t in texts.values())


def test_stages_send_long_texts_in_small_batches(spark, corpus):
    root, _ = corpus
    spark.conf.unset(BATCH_CONF)
    corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    sizes = [r.n for r in sizes.collect()]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 5_000_000
