"""Exact top-k text search by BM25 with block-max dynamic pruning.

The index is split by documents into shards of a few megabytes of text, each
with posting lists (term -> documents, counts).  Every shard answers all
queries by itself with statistics of the whole corpus, and the best answers
are merged, so the result is that of scoring every document.

Within a shard a query's rare terms are summed over their lists.  With the
block maxima of the frequent terms, over blocks of ``BLOCK`` documents, these
sums bound every document's score from above.  The k-th result is bounded from
below by the most promising documents, scored in full, and by the best answers
of the shards before.  Only a document that can reach that bound is scored in
full (block-max WAND's test).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlab.llm.words import ALPHANUMERIC, hash_words, slices
from bondlab.session import materialize

K1, B = 1.2, 0.75
BLOCK = 8
SHARD_BYTES = 12 << 20
HASHED_BYTES = 1 << 20  # text split into words at a time, which takes many times its size
QUERY_TERMS_PER_BLOCK = 400_000
TIE = 2e-9  # scores are compared to nine digits
FREQUENT = 0.2  # share of a shard's documents from which a term is kept as a dense column


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and every text's number of words."""
    parts = []
    for lo, hi in slices(texts, HASHED_BYTES):
        words = hash_words(texts[lo:hi], ALPHANUMERIC)
        parts.append((words.hashes, words.counts))
    hashes, lengths = zip(*parts)
    return np.concatenate(hashes), np.concatenate(lengths)


def build_shards(docs: DataFrame) -> DataFrame:
    """Posting lists of all terms, one row per shard."""

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"], SHARD_BYTES):
                hashes, lengths = _word_hashes(batch["text"][lo:hi])
                terms, key = np.unique(hashes, return_inverse=True)
                del hashes
                key *= hi - lo
                key += np.repeat(np.arange(hi - lo, dtype=np.int32), lengths)
                key, count = np.unique(key, return_counts=True)
                bounds = np.searchsorted(key, np.arange(len(terms) + 1) * (hi - lo))
                ids = batch["doc_id"][lo:hi].fill_null(-(2**63)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (
                        ids, lengths, terms, bounds, (key % (hi - lo)).astype(np.int32), count.astype(np.int32))],
                    names=["ids", "lengths", "terms", "bounds", "docs", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "ids binary, lengths binary, terms binary, bounds binary, docs binary, counts binary")


def _frequencies(shards: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for terms, bounds in zip(batch["terms"].to_pylist(), batch["bounds"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.int64)), pa.array(
                    np.diff(np.frombuffer(bounds, np.int64)))], names=["term", "n"])

    return shards.select("terms", "bounds").mapInArrow(run, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                words = hash_words(batch["text"][lo:hi], ALPHANUMERIC)
                own = [np.unique(words.hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
                ids = np.repeat(np.asarray(batch["doc_id"][lo:hi]), [len(o) for o in own])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(own).view(np.int64))],
                                                 names=["query_id", "term"])

    return queries.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "query_id long, term long")


class _Shard:
    """A shard's lists of the asked terms, with what every posting adds to a score."""

    def __init__(self, row: dict, average: float, asked: np.ndarray, rarity: np.ndarray):
        """``asked`` has the distinct terms of all queries in order, ``rarity`` their weights."""
        self.ids = np.frombuffer(row["ids"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        terms, bounds = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["bounds"], np.int64)
        docs, counts = np.frombuffer(row["docs"], np.int32).astype(np.int64), np.frombuffer(row["counts"], np.int32)
        at = np.searchsorted(terms, asked)
        here = np.append(terms, np.uint64(0))[at] == asked
        here &= at < len(terms)
        weight = np.zeros(len(terms))
        weight[at[here]] = rarity[here]
        norm = K1 * (1 - B + B * lengths / average)
        adds = counts * (K1 + 1) / (counts + norm[docs]) * np.repeat(weight, np.diff(bounds))
        starts = bounds[at]
        ends = np.where(here, bounds[np.minimum(at + 1, len(terms))], starts)
        sizes = ends - starts
        often = np.flatnonzero(sizes > max(FREQUENT * len(self.ids), 16))
        self.docs, self.adds = docs, adds
        self.dense = np.zeros((-(-len(self.ids) // BLOCK) * BLOCK, len(often)))
        for column, (lo, hi) in enumerate(zip(starts[often], ends[often])):
            self.dense[docs[lo:hi], column] = adds[lo:hi]
        self.block_max = self.dense.reshape(len(self.dense) // BLOCK, BLOCK, len(often)).max(axis=1)
        self.column = np.full(len(asked), len(often))  # the last column stands for rare terms
        self.column[often] = np.arange(len(often))
        sizes[often] = 0
        self.starts, self.sizes = starts, sizes

    def search(self, terms: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the k best that reach ``least``, in no order; those
        that tie with the last of them are listed too.  ``terms`` are places in ``asked``."""
        sizes = self.sizes[terms]
        after = np.cumsum(sizes)
        places = np.repeat(self.starts[terms] - after + sizes, sizes)
        places += np.arange(len(places))
        score = np.bincount(self.docs[places], self.adds[places], len(self.dense))
        has = np.bincount(self.column[terms], minlength=self.dense.shape[1] + 1)[:-1].astype(float)
        reach = (score.reshape(-1, BLOCK) + (self.block_max @ has)[:, None]).ravel()
        chosen = np.flatnonzero(reach > max(least - TIE, 0.0))
        if len(chosen) > 4 * k:
            # The most promising ones, scored in full, bound the k-th result from below.
            promise = reach[chosen]
            best = chosen[np.argpartition(promise, -k)[-k:]]
            sure = (score[best] + self.dense[best] @ has).min()
            chosen = chosen[promise >= sure - TIE]
        full = score[chosen] + self.dense[chosen] @ has
        enough = full > max(least - TIE, 0.0)
        if len(full) > k:
            enough &= full >= np.partition(full, -k)[-k] - TIE
        return self.ids[chosen[enough]], full[enough]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query text.

    Both tables have ``doc_id`` and ``text``.  Result: ``query_id``, ``rank``
    from 1, ``doc_id`` and ``score`` (BM25; each distinct query word counts
    once; ties go to the smaller id).  Only documents that share a word with
    the query are listed, so null and empty texts give and get no rows.  Rows
    with a null doc_id are no answers, and no queries.  Further columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL")
    shards = materialize(build_shards(docs), "shards")

    def totals(batches):
        for batch in batches:
            sizes = [np.frombuffer(x, np.int64) for x in batch["lengths"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([len(x) for x in sizes]), pa.array(
                [int(x.sum()) for x in sizes])], names=["docs", "words"])

    n, words = shards.select("lengths").mapInArrow(totals, "docs long, words long").agg(
        F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    average = max(words / max(n, 1), 1e-9)
    terms = _query_terms(queries).join(_frequencies(shards), "term")
    rarity = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = materialize(terms.select("query_id", "term", rarity.alias("rarity")), "queries")
    blocks = max(1, -(-asked.count() // QUERY_TERMS_PER_BLOCK))
    answers = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).orderBy("query_id").toPandas()
        ids, first = np.unique(part["query_id"].to_numpy(np.int64), return_index=True)
        distinct, one, places = np.unique(part["term"].to_numpy(np.int64).view(np.uint64),
                                          return_index=True, return_inverse=True)
        shared = spark.sparkContext.broadcast((
            ids, np.append(first, len(part)), places, distinct, part["rarity"].to_numpy(float)[one]))

        def run(batches, shared=shared):
            ids, bounds, places, distinct, rarity = shared.value
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
            for batch in batches:
                for row in range(len(batch)):  # one shard at a time, in place
                    shard = _Shard({name: batch[name][row].as_buffer() for name in batch.schema.names}, average,
                                   distinct, rarity)
                    for q, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                        least = best[q][1][-1] if len(best[q][1]) == k else 0.0
                        found = [np.concatenate(x) for x in zip(best[q], shard.search(places[a:b], k, least))]
                        order = np.lexsort((found[0], -np.round(found[1], 9)))[:k]
                        best[q] = (found[0][order], found[1][order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(b[0]) for b in best])),
                 *(pa.array(np.concatenate([b[i] for b in best] + [np.zeros(0, kind)]).astype(kind))
                   for i, kind in enumerate((np.int64, np.float64)))], names=["query_id", "doc_id", "score"])

        found = shards.mapInArrow(run, "query_id long, doc_id long, score double")
        answers = found if answers is None else answers.union(found)
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 9)), "doc_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")
