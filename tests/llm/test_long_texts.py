"""Long lines and values, and what a password costs to guess, against a plain version.

All texts, numbers and passwords here are made up for the tests.
"""

import random
import time
import tracemalloc
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from bondlab.llm.personal_data import find_personal_data
from bondlab.llm.search import _word_hashes
from bondlab.llm.secrets import DATE, KEY_ROWS, LONGEST_WORD, SPAN_COST, CommonWords, find_secrets, guess_cost
from bondlab.llm.words import ALPHANUMERIC, hash_text, hash_words

WORDS = ["winter", "love", "pass", "secret", "sun", "sunday"]


def word_table():
    hashes = np.array([hash_text(w) for w in WORDS], np.uint64)
    order = np.argsort(hashes)
    return CommonWords(hashes[order], order + 1)


def plain_cost(value):
    """Cheapest split into parts, trying every part at every place."""
    low, n = value.lower(), len(value)
    pairs = {(a, b) for row in KEY_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}

    def chain(part, follows):
        return all(follows(a, b) for a, b in zip(part, part[1:]))

    best = [0.0] + [float("inf")] * n
    for i in range(n):
        for j in range(i + 1, n + 1):
            part, size, costs = low[i:j], j - i, []
            if size == 1:
                best[j] = min(best[j], best[i] + 1.0 + 0.4 * (not value[i].isalnum()))
            longest = j == n
            if size >= 3 and chain(part, lambda a, b: a == b) and (longest or low[j] != low[j - 1]):
                costs.append(1.0 + log10(size))
            if size >= 4 and chain(part, lambda a, b: (a, b) in pairs) and (longest or (low[j - 1], low[j]) not in pairs):
                costs.append(1.7 + log10(size))
            for d in (1, -1):
                def step(a, b, d=d):
                    return ord(b) - ord(a) == d and a.isalnum() and b.isalnum()
                if size >= 3 and chain(part, step) and (longest or not step(low[j - 1], low[j])):
                    costs.append(1.0 + log10(size))
            if value[i].isdigit() and (match := DATE.match(value, i)) and match.end() == j:
                costs.append(2.1 if size == 4 else 4.6)
            if part in WORDS and size <= LONGEST_WORD:
                case = 0.0 if value[i:j] == part else 0.3 if value[i + 1:j] == part[1:] else 1.0
                costs.append(log10(WORDS.index(part) + 2) + case)
            best[j] = min([best[j], *(best[i] + SPAN_COST + c for c in costs)])
    return best[n]


def test_guess_cost_matches_every_split():
    rng, table = random.Random(8), word_table()
    bits = [*WORDS, "Winter", "LOVE", "qwert", "4321", "abcd", "aaaa", "2019-03-08", "1999", "x", "7", "!", "é", "K"]
    for _ in range(500):
        value = "".join(rng.choices(bits, k=rng.randrange(0, 6)))
        assert guess_cost(value, table) == pytest.approx(plain_cost(value)), value


@pytest.mark.parametrize("text, kinds", [
    ("g" * 1_000_000 + ": x", set()),
    ("abc " * 5 + "acgt" * 250_000 + "_key = 'Xk7#pQ2v!tR9'", {"password"}),
    ("password = " + "aB3/" * 250_000, {"assign"})])
def test_secrets_in_long_texts_take_seconds(spark, text, kinds):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    found = find_secrets(docs, word_table()).first()["secrets"]
    assert {s["kind"] for s in found} == kinds and time.monotonic() - started < 90


def test_long_lines_of_numbers_take_seconds(spark):
    rng = random.Random(9)
    line = " ".join(str(rng.randrange(10**4)) for _ in range(200_000))
    docs = spark.createDataFrame([(1, line), *((i, "call (555) 010-7788 now") for i in range(2, 600))],
                                 "doc_id long, text string").coalesce(1)
    started = time.monotonic()
    found = {r.doc_id: r.personal_data for r in find_personal_data(docs).collect()}
    assert all([(s["kind"], s["start"], s["end"]) for s in found[i]] == [("phone", 5, 19)] for i in range(2, 600))
    assert time.monotonic() - started < 90


def test_search_index_hashes_long_columns_in_little_memory():
    texts = pa.array(["some words of a text " * 500] * 800)  # made up for the test
    whole = hash_words(texts, ALPHANUMERIC)
    tracemalloc.start()
    hashes, lengths = _word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (hashes == whole.hashes).all() and (lengths == whole.counts).all()
    assert peak < 6 * texts.nbytes
