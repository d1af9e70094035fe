"""Find benchmark passages in training documents with a positional index.

The index is split by documents: each row holds a few megabytes of text as
posting lists (term -> word positions) for the terms that the benchmark
uses; other terms can't take part in a match.  It is stored once and then
searched by blocks of benchmark phrases of a fixed size, so neither the
corpus nor the benchmark has to fit in memory.

A phrase is searched from its rarest term in the segment: that posting list,
moved back by the term's offset in the phrase, is intersected with the list
of the next rarest term, and so on, until no start is left or all terms agree.
With ``slack`` above 0 a term may stand up to that many words from its
place (proximity match).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlab.llm.words import ALPHANUMERIC, hash_words, mix, slices
from bondlab.session import materialize

PHRASES_PER_BLOCK = 500_000
# Up to this many distinct benchmark terms (eight bytes each) the index keeps
# only those; beyond it, it keeps every term of the corpus.
MAX_VOCABULARY = 5_000_000
INDEX = "segment long, doc_ids binary, ids_null binary, words binary, terms binary, bounds binary, postings binary"


def phrases(items: DataFrame, size: int) -> DataFrame:
    """(item_id, terms): every run of ``size`` words of every item; a shorter
    item, if it has words at all, is one phrase."""

    def run(batches):
        for batch in batches:
            words = hash_words(batch["text"], ALPHANUMERIC)
            ids, terms = [], []
            for item, a, b in zip(batch["item_id"].to_pylist(), words.rows[:-1], words.rows[1:]):
                for at in range(a, max(b - size, a) + 1) if b > a else ():
                    ids.append(item)
                    terms.append(words.hashes[at:min(at + size, b)].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(terms, pa.list_(pa.int64()))],
                                             names=["item_id", "terms"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "item_id string, terms array<long>")


def build_index(docs: DataFrame, vocabulary: np.ndarray | None, gap: int) -> DataFrame:
    """Posting lists by segment of the ``vocabulary`` (sorted hashes), or of
    all terms when it is None.

    Word positions count through the segment, with ``gap`` unused positions
    between documents so that no match can cross from one to the next.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                words = hash_words(batch["text"][lo:hi], ALPHANUMERIC)
                counts = words.counts
                known = np.unique(words.hashes) if shared.value is None else shared.value
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                at = np.flatnonzero(known[place] == words.hashes) if len(known) else np.zeros(0, np.int64)
                place = place[at].astype(np.int32)
                at += np.repeat(np.arange(hi - lo) * gap, counts)[at]
                order = np.argsort(place, kind="stable")
                terms, first = np.unique(place[order], return_index=True)
                ids = batch["doc_id"][lo:hi]
                row = (0, np.asarray(ids.fill_null(0)).tobytes(), np.asarray(ids.is_null()).tobytes(),
                       counts.tobytes(), known[terms].tobytes(), np.append(first, len(at)).tobytes(),
                       at[order].astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0]], pa.int64()), *(pa.array([x], pa.binary()) for x in row[1:])],
                    names=["segment", "doc_ids", "ids_null", "words", "terms", "bounds", "postings"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX).withColumn(
        "segment", F.monotonically_increasing_id())


def _near(starts: np.ndarray, positions: np.ndarray, slack: int) -> np.ndarray:
    """The starts that have a position at most ``slack`` away."""
    after = np.searchsorted(positions, starts - slack)
    inside = after < len(positions)
    starts, after = starts[inside], after[inside]
    return starts[positions[after] <= starts + slack]


def _search(terms: np.ndarray, lengths: np.ndarray, known: np.ndarray, bounds: np.ndarray,
            postings: np.ndarray, slack: int):
    """(phrase, starts) for every phrase that occurs in the segment."""
    if not len(known):
        return
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    used = np.arange(terms.shape[1]) < lengths[:, None]
    present = ((known[place] == terms) | ~used).all(axis=1)
    sizes = np.where(used, np.diff(bounds)[place], np.iinfo(np.int64).max)
    for phrase in np.flatnonzero(present):
        order = np.argsort(sizes[phrase], kind="stable")[:lengths[phrase]]
        starts = None
        for offset in order:
            lo = bounds[place[phrase, offset]]
            own = postings[lo:lo + sizes[phrase, offset]].astype(np.int64) - offset
            starts = own if starts is None else _near(starts, own, slack)
            if not len(starts):
                break
        else:
            yield phrase, starts


def search(index: DataFrame, block: list, gap: int, slack: int) -> DataFrame:
    """Hits of a block of (item_id, terms) rows: one row per document with
    its number of words, the items found and the word spans that they cover."""
    width = max(len(terms) for _, terms in block) if block else 1
    matrix = np.zeros((len(block), width), np.int64)
    for i, (_, terms) in enumerate(block):
        matrix[i, :len(terms)] = terms
    lengths = np.array([len(terms) for _, terms in block], np.int64)
    shared = index.sparkSession.sparkContext.broadcast((matrix.view(np.uint64), lengths, [i for i, _ in block]))

    def run(batches):
        terms, lengths, items = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["words"], np.int64)
                n = len(counts)
                known = np.frombuffer(row["terms"], np.uint64)
                first = np.concatenate([[0], np.cumsum(counts + gap)])[:-1]
                covered = np.zeros(int((counts + gap).sum()) + 1, np.int32)
                found = [set() for _ in range(n)]
                for phrase, starts in _search(terms, lengths, known, np.frombuffer(row["bounds"], np.int64),
                                              np.frombuffer(row["postings"], np.int32), slack):
                    starts = starts[starts >= 0]
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, np.minimum(starts + lengths[phrase], len(covered) - 1), -1)
                    if items[phrase] is not None:
                        for doc in np.unique(np.searchsorted(first, starts, "right") - 1):
                            found[doc].add(items[phrase])
                inside = (np.cumsum(covered) > 0).astype(np.int8)
                edges = np.diff(inside, prepend=0, append=0)
                begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                doc = np.searchsorted(first, begins, "right") - 1
                spans = [[] for _ in range(n)]
                for d, a, b in zip(doc, begins - first[doc], ends - first[doc]):
                    if a < counts[d]:
                        spans[d].append((int(a), int(min(b, counts[d]))))
                ids = np.frombuffer(row["doc_ids"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["segment"])), pa.array(np.arange(n)),
                     pa.array(ids, mask=np.frombuffer(row["ids_null"], bool)), pa.array(counts),
                     pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                     pa.array([[{"first": a, "last": b} for a, b in s] for s in spans],
                              pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                    names=["segment", "place", "doc_id", "n_words", "items", "spans"])

    return index.mapInArrow(run, "segment long, place long, doc_id long, n_words long, items array<string>, "
                                 "spans array<struct<first: long, last: long>>")


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 0) -> DataFrame:
    """Benchmark items whose phrases of ``size`` words occur in each document.

    Result, one row per input row: ``doc_id``, ``n_words``, ``items`` (sorted
    ids as strings), ``spans`` (covered word ranges, end exclusive, in order)
    and ``n_hit`` (words inside them).  Words are runs of ASCII letters
    (without case), digits and characters beyond ASCII.  Null and empty
    texts have no words and match nothing; an item without an id still
    covers words.  An empty benchmark leaves every document clean.  Further
    columns are ignored.
    """
    wanted = materialize(phrases(items, size).distinct(), "phrases")
    distinct = wanted.select(F.explode("terms").alias("term")).distinct()
    vocabulary = None
    if distinct.count() <= MAX_VOCABULARY:
        vocabulary = np.sort(np.array([r["term"] for r in distinct.toLocalIterator()], np.int64).view(np.uint64))
    index = materialize(build_index(docs, vocabulary, size + slack + 1), "postings")
    blocks = max(1, -(-wanted.count() // PHRASES_PER_BLOCK))
    spread = F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks))
    parts = []
    for block in range(blocks):
        rows = [(r["item_id"], r["terms"]) for r in wanted.where(spread == block).toLocalIterator()]
        parts.append(search(index, rows, size + slack + 1, slack))
    hits = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            hits = hits.union(part)
        hits = hits.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    reach = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end")),
                        lambda acc, s: F.struct(
                            (acc["total"] + F.greatest(s["last"] - F.greatest(s["first"], acc["end"]), F.lit(0)))
                            .alias("total"), F.greatest(acc["end"], s["last"]).alias("end")))
    return hits.select("doc_id", "n_words", "items", "spans", reach["total"].alias("n_hit"))
