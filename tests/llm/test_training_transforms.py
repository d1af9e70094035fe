"""Fill-in-the-middle texts, byte-pair encoding and hard negatives against plain versions.

All texts and vectors here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bondlab.llm import corpus, hard_negatives
from bondlab.llm.byte_pairs import decode, encode, load, tokenizer_path
from bondlab.llm.fill_in_middle import Cutter, WaveletMatrix, fill_in_middle, restored
from bondlab.llm.hard_negatives import mine_hard_negatives

DOCS = "doc_id long, text string"
ODD = [None, "", " \n\t", "é", "one<S>two", "<P>", "a\n\nb c\r\n", "😀 中文 text", "x" * 50_000, "long text\n" * 20_000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, repeated rows, a null id and columns with clashing names."""
    rows = [*enumerate(ODD), (3, "é"), (3, "é"), (None, "of nobody")]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], DOCS + ", form string, `Ids` int")


def test_rank_counts_symbols():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols)
    stops = np.arange(1001)
    for symbol in range(4):
        assert matrix.rank(symbol, stops).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"\s*\S+"), ("line", r"[^\n]*\n|[^\n]+$")])
def test_units_are_cut_whole(unit, pattern):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "é", " ", "\n", "😀b"], k=rng.randrange(0, 30))) for _ in range(200)]
    units = [re.findall(pattern, t) for t in texts]
    cutter = Cutter(texts, unit)
    assert cutter.units.tolist() == list(map(len, units))
    for k in range(12):
        wanted = np.minimum(k, cutter.units)
        for text, own, n, cut in zip(texts, units, wanted, cutter.cut(wanted)):
            # White space after a word stays with it, up to the next word.
            end = len(text) if n == len(own) and n else len("".join(own[:n]))
            if unit == "word" and 0 < n < len(own):
                end += len(own[n]) - len(own[n].lstrip())
            assert cut == end


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_middles_are_moved_and_restored(spark, odd_docs, unit):
    out = fill_in_middle(odd_docs, unit)
    assert out.columns == ["doc_id", "text", "Ids", "n_units", "form", "prefix_chars", "middle_chars", "formatted"]
    rows = out.withColumn("again", restored(F.col("formatted"), F.col("form"))).collect()
    assert len(rows) == odd_docs.count() and {r.form for r in rows} > {"plain"}
    for r in rows:
        text = r.text or ""
        assert r.again == text and r.Ids == 7
        if r.form == "plain":
            assert r.formatted == text and r.prefix_chars is None and r.middle_chars is None
            continue
        prefix, middle = text[:r.prefix_chars], text[r.prefix_chars:][:r.middle_chars]
        suffix = text[r.prefix_chars + r.middle_chars:]
        assert r.formatted == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else
                               f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert "<S>" not in text
    assert fill_in_middle(odd_docs.limit(0), unit).count() == 0
    with pytest.raises(ValueError, match="marks"):
        fill_in_middle(odd_docs, unit, marks=("<P>", "<S>", "<<M>"))


def test_words_are_split_like_the_tokenizer():
    tokenizer = load(tokenizer_path(None))
    rng = random.Random(3)
    bits = ["a", "b", "'", "'s", "'ll", "'re", "e", "l", " ", "  ", "\n", "\t", "1", "²", "é", "中", "!", "...", "\x00",
            "<|endoftext|>", "<|endof", "　", "x́", "😀", "\x85", "​"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(0, 25))) for _ in range(5000)]
    words, counts = tokenizer.split(pa.array(texts))
    words = iter(words.to_pylist())
    for text, count, encoded in zip(texts, counts, tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)):
        own = list(itertools.islice(words, int(count)))
        assert "".join(own) == text
        assert [i for ids in tokenizer.encode(own) for i in ids] == encoded.ids


def test_encoding_equals_the_tokenizer_and_decodes(spark, odd_docs, monkeypatch):
    monkeypatch.setattr("bondlab.llm.byte_pairs.SLICE_BYTES", 1000)  # many buckets of words
    tokenizer = load(tokenizer_path(None)).tokenizer
    out = decode(encode(odd_docs).withColumn("Decoded", F.lit(1))).collect()
    expected = [(i, t or "") for i, t in ((r.doc_id, r.text) for r in odd_docs.collect())]
    assert sorted((str(r.doc_id), r.decoded) for r in out) == sorted((str(i), t) for i, t in expected)
    for r in out:
        assert r.ids == tokenizer.encode(r.decoded, add_special_tokens=False).ids
    assert encode(odd_docs.limit(0)).count() == 0


def test_decoding_odd_ids(spark):
    rows = [(1, None), (2, []), (3, [262, None, -5, 10**6, 262]), (4, [50256]), (5, [161])]
    out = decode(spark.createDataFrame(rows, "n int, ids array<int>"))
    assert {r.n: r.decoded for r in out.collect()} == {1: "", 2: "", 3: " the the", 4: "<|endoftext|>", 5: "�"}


def plain_negatives(rows, anchors, positives=5, negatives=10, low=30, high=90):
    out = set()
    for a, label, vector in rows:
        if not anchors(a):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(s, n) for s, n, other in scored if other != label and -low * score <= -100 * s <= -high * score]
            out |= {(a, p, rank, n, -score, -s) for rank, (s, n) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("kind", ["spread", "clustered", "copies"])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, kind):
    """Small parts, so that all anchors meet all rows in several tasks."""
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 150)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = {"spread": rng.normal(size=(400, 8)), "clustered": centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) / 9,
               "copies": np.repeat(centres[:2], 200, axis=0)}[kind]
    labels = rng.integers(0, 4, 400)
    rows = [(i, int(labels[i]), vectors[i].tolist()) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    expected = plain_negatives([(i, k, np.floor(256 * np.array(v)).astype(int)) for i, k, v in rows], lambda i: i % 20 == 0)
    assert {tuple(r) for r in got.collect()} == expected and (expected or kind == "copies")


def test_bounds_hold_every_score():
    rng = np.random.default_rng(5)
    points = np.floor(256 * rng.normal(size=(300, 6)) * rng.exponential(size=(300, 1)))
    points[:5] = 0
    norms, references = np.linalg.norm(points, axis=1), hard_negatives.reference_directions(points, 4)
    angles = np.arccos(np.clip(points @ references.T / np.maximum(norms, 1e-9)[:, None], -1, 1))
    cells = hard_negatives.Cells(pa.table({
        "vec_id": np.arange(300), "label": rng.integers(0, 3, 300), "norm": norms,
        "vector": pa.array(list(points)), "angles": pa.array(list(angles))}))
    for cell, (lo, hi) in enumerate(cells.spans):
        least, most = cells.bounds(cell, angles, norms)
        scores = points @ cells.points[lo:hi].T
        assert (scores.min(axis=1) >= least).all() and (scores.max(axis=1) <= most).all()


@pytest.mark.parametrize("same_label", [True, False])
def test_windows_find_the_best_rows_of_many_cells(monkeypatch, same_label):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 16)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 5))
    points = np.floor(20 * (centres[rng.integers(0, 8, 600)] + rng.normal(size=(600, 5)) / 9))  # with many ties
    norms, references = np.linalg.norm(points, axis=1), hard_negatives.reference_directions(points, 8)
    labels, ids = rng.integers(0, 3, 600), rng.permutation(600)
    rows = pa.table({"vec_id": ids, "label": labels, "norm": norms, "vector": pa.array(list(points.astype(np.int64))),
                     "angles": pa.array(list(np.arccos(np.clip(points @ references.T / norms[:, None], -1, 1))))})
    windows = rows.slice(0, 60).sort_by("vec_id")
    windows = pa.table({**{c: windows[c] for c in windows.column_names}, "positive_id": np.arange(60),
                        "positive_score": np.zeros(60, np.int64), "low": [None, -500, 300] * 20, "high": [None, 200, 900] * 20})
    found = {(r["anchor_id"], r["found_id"], r["score"]) for r in
             hard_negatives.best_in_window(rows, windows, same_label, 7).to_pylist()}
    expected = set()
    for w in windows.to_pylist():
        scores = (points @ np.array(w["vector"])).astype(int).tolist()
        fit = [(-s, int(i)) for s, i, k in zip(scores, ids, labels) if i != w["vec_id"] and (k == w["label"]) == same_label
               and (w["low"] is None or w["low"] <= s <= w["high"])]
        expected |= {(w["vec_id"], i, -s) for s, i in sorted(fit)[:7]}
    assert found == expected


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, i % 2, [1.0 + i / 10, 0.5]) for i in range(8)]
    odd = [(20, None, [1.0, 1.0]), (21, 0, None), (22, 1, [nan, 1.0]), (23, 0, [None, 1.0]), (24, 1, [inf, 1.0]), (25, 0, [])]
    schema = "vec_id long, label int, embedding array<double>"

    def mined(rows):
        table = spark.createDataFrame(rows, schema).withColumn("score", F.lit("x")).withColumn("rank", F.lit(1))
        return {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 2 == 0).collect()}

    assert mined(good + odd + good[:3]) == mined(good) != set()
    assert mined([]) == set() == mined(odd)


def test_jobs_return_digests_of_whole_tables(spark, tmp_path):
    docs = spark.createDataFrame([*enumerate(ODD)], DOCS)
    docs.withColumn("lang", F.lit("en")).write.parquet(str(tmp_path / "documents.parquet"))
    texts = dict(enumerate(t or "" for t in ODD))
    for r in corpus.middles_to_fill(spark, str(tmp_path)).collect():
        draw = [int(sha(f"1:{r.doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
        text, n = texts[r.doc_id], len(texts[r.doc_id])
        assert r.n == n and r.restored_sha256 == sha(text)
        if r.form != "plain":
            ends = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
            assert (r.prefix_chars, r.middle_chars) == (ends[0], ends[1] - ends[0])
            assert r.form == ("spm" if draw[3] % 100 < 20 else "psm") and draw[2] % 100 < 90
    tokenizer = load(tokenizer_path(None)).tokenizer
    for r in corpus.token_round_trip(spark, str(tmp_path)).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(texts[r.doc_id]))
