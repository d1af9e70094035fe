"""Find secrets: credentials, access keys and long hexadecimal keys.

Fixed patterns find the usual notations.  Values in a wider credential
context (``pwd:``, ``login =`` ...) are judged by how many guesses an
attacker would need: the cheapest way to cut the value into words, dates,
repeats, keyboard walks, sequences and brute-force spans, by dynamic
programming.  Placeholders and everyday words are cheap to guess and are left
alone; only values beyond ``LEAST_GUESSES`` are added.  A fixed pattern may
end inside a value, at a character such as ``!``; the whole value is then
judged as well and stands beside the pattern's span.
"""

from __future__ import annotations

import re
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.llm.words import column_bytes, hash_spans, hash_words, slices
from bondlab.session import materialize

KINDS = ("assign", "access", "hex", "password")
SPANS = "array<struct<kind: string, start: long, end: long, known: boolean, guesses: double>>"
ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
CONTEXT = re.compile(rb"(?:pwd|pass(?:word|wd|phrase|code)?|secret|token|credentials?|login|auth|apikey|(?<![a-z])[a-z]+_key)"
                     rb"[\"']?[ \t]*[:=][ \t]*(?:\"([^\"\s]+)\"|'([^'\s]+)'|([^\s\"',;]+))", re.I)
LEAST_GUESSES = 10.0       # decimal logarithm
DICTIONARY_WORDS = 10_000
LONGEST_WORD = 24
SPAN_COST = 0.3            # for telling where one part ends and the next begins
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d|(?:19|20)\d\d")
_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
_BESIDE = {(a, b) for row in KEY_ROWS for pair in zip(row, row[1:]) for a, b in (pair, pair[::-1])}


def _run_ends(text: str, follows) -> list[int]:
    """End of the longest run from each place in which ``follows`` holds."""
    ends = [len(text)] * len(text)
    for i in range(len(text) - 2, -1, -1):
        ends[i] = ends[i + 1] if follows(text[i], text[i + 1]) else i + 1
    return ends


class CommonWords(NamedTuple):
    """Hashes of the most common words, sorted, with their frequency ranks."""

    hashes: np.ndarray
    ranks: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of every word, 0 for those that are not common."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ranks[at], 0)


def _words_inside(low: str, ranks: CommonWords) -> dict[int, list[tuple[int, int]]]:
    """Common words in a lower-case text: start -> (end, rank)."""
    letters = np.array([c.isalpha() for c in low] + [False])
    stops = np.flatnonzero(~letters)
    left = stops[np.searchsorted(stops, np.arange(len(low)))] - np.arange(len(low))  # letters from each place on
    data = np.frombuffer(low.encode("utf-8", "replace"), np.uint8)
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    found: dict[int, list[tuple[int, int]]] = {}
    for size in range(3, min(LONGEST_WORD, int(left.max(initial=0))) + 1):
        starts = np.flatnonzero(left >= size)
        rank = ranks.of(hash_spans(data, places[starts], places[starts + size]))
        for start, own in zip(starts[rank > 0].tolist(), rank[rank > 0].tolist()):
            found.setdefault(start, []).append((start + size, own))
    return found


def guess_cost(value: str, ranks: CommonWords) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation needs.

    Time and memory grow with the length of the value, not with its square.
    """
    n, low = len(value), "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    cheapest = [0.0] + [float("inf")] * n
    same = _run_ends(low, lambda a, b: a == b)
    walks = _run_ends(low, lambda a, b: (a, b) in _BESIDE)
    steps = [_run_ends(low, lambda a, b, d=d: ord(b) - ord(a) == d and a.isalnum() and b.isalnum()) for d in (1, -1)]
    words = _words_inside(low, ranks)
    dates: dict[int, int] = {}
    for start in range(n):
        if value[start].isdigit() and (match := DATE.match(value, start)):
            dates[start] = match.end()

    def offer(end: int, cost: float) -> None:
        cheapest[end] = min(cheapest[end], cost)

    for i in range(n):
        here = cheapest[i]
        offer(i + 1, here + 1.0 + (0.4 if not value[i].isalnum() else 0.0))  # brute force
        here += SPAN_COST
        if same[i] - i >= 3:
            offer(same[i], here + 1.0 + log10(same[i] - i))
        if walks[i] - i >= 4:
            offer(walks[i], here + 1.7 + log10(walks[i] - i))
        for run in steps:
            if run[i] - i >= 3:
                offer(run[i], here + 1.0 + log10(run[i] - i))
        if i in dates:
            offer(dates[i], here + (2.1 if dates[i] - i == 4 else 4.6))
        for j, rank in words.get(i, ()):
            case = 0.0 if value[i:j] == low[i:j] else 0.3 if value[i + 1:j] == low[i + 1:j] else 1.0
            offer(j, here + log10(rank + 1) + case)
    return cheapest[n]


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> CommonWords:
    """The most common words of the corpus."""

    def run(batches):
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                new, n = np.unique(hash_words(batch["text"][lo:hi]).hashes, return_counts=True)
                keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
                if len(keys) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])
                    keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Written first, so that tasks merge their candidates instead of the driver.
    top = materialize(counted.orderBy(F.desc("n"), "word").limit(size), "common-words").orderBy(
        F.desc("n"), "word").collect()
    hashes = np.array([row["word"] for row in top], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return CommonWords(hashes[order], order + 1)


def _hex_runs(data: np.ndarray, bounds: np.ndarray):
    """(row, start, end) of runs of 24 or more lower-case hexadecimal digits."""
    inside = np.concatenate([[0], _HEX[data].astype(np.int8), [0]])
    cuts = np.flatnonzero(np.diff(inside))
    starts, ends = cuts[::2], cuts[1::2]
    long = ends - starts >= 24
    for a, b in zip(starts[long], ends[long]):
        row = int(np.searchsorted(bounds, a, "right")) - 1
        while a < b:  # a run may go on into the next rows
            end = min(b, bounds[row + 1])
            if end - a >= 24:
                yield row, int(a), int(end)
            a, row = end, row + 1


def _row_secrets(text: bytes, ranks: CommonWords):
    for match in ASSIGN.finditer(text):
        if len(match[1]) >= 6:
            yield "assign", *match.span(), True, guess_cost(match[1].decode(), ranks)
    for match in ACCESS.finditer(text):
        if len(match[0]) >= 20:
            yield "access", *match.span(), True, None


def find_secrets(docs: DataFrame, ranks: CommonWords) -> DataFrame:
    """All columns of ``docs`` and ``secrets``: spans in code points, ordered
    by start and kind.  ``known`` tells the spans of fixed patterns, and
    ``guesses`` the decimal logarithm of the guesses that a value needs.

    Null and empty texts have no secrets.  Repeated rows are searched alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def search(column: pa.Array) -> pa.Array:
        data, bounds = column_bytes(column)
        found: list[list] = [[] for _ in range(len(column))]
        for row, a, b in _hex_runs(data, bounds):
            found[row].append(("hex", a - bounds[row], b - bounds[row], True, None))
        # Every other pattern needs one of these marks.
        marks = np.flatnonzero((data == 58) | (data == 61))
        rows = set(np.searchsorted(bounds, marks, "right") - 1)
        whole, at = data.tobytes(), -1
        while (at := whole.find(b"AKIA", at + 1)) >= 0:
            rows.add(int(np.searchsorted(bounds, at, "right")) - 1)
        for row in rows:
            text = whole[bounds[row]:bounds[row + 1]]
            found[row] += _row_secrets(text, shared.value)
            for match in CONTEXT.finditer(text):
                a, b = match.span(match.lastindex)
                if not any(s <= a and b <= e for _, s, e, _, _ in found[row]):
                    cost = guess_cost(text[a:b].decode("utf-8", "replace"), shared.value)
                    if cost >= LEAST_GUESSES:
                        found[row].append(("password", a, b, False, cost))
        for row, spans in enumerate(found):
            if spans:
                points = np.append(0, np.cumsum((data[bounds[row]:bounds[row + 1]] & 0xC0) != 0x80))
                found[row] = sorted(((k, int(points[a]), int(points[b]), known, cost) for k, a, b, known, cost in spans),
                                    key=lambda s: (s[1], KINDS.index(s[0])))
        names = ("kind", "start", "end", "known", "guesses")
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64())
        return pa.array([[dict(zip(names, s)) for s in spans] for spans in found],
                        pa.list_(pa.struct(list(zip(names, kinds)))))

    def run(batches):
        for batch in batches:
            parts = [search(batch["text"][lo:hi]) for lo, hi in slices(batch["text"])]
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(parts)],
                                                 names=[*batch.schema.names, "secrets"])

    plain = docs.drop("secrets")
    return plain.mapInArrow(run, T.StructType([*plain.schema, T.StructField("secrets", T.DataType.fromDDL(SPANS))]))
