"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the words and word pairs of the whole training text.  The
model's tables are stored as sorted hash arrays in the shared folder, and
scoring tasks look them up through memory maps; nothing passes through the
driver but totals.

Every pair that was counted is stored, also one seen once, so a phrase of a
single training text is known.  What the discounts take from the counts goes
to the word's continuation probability, so probabilities add up to 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.llm.array_store import SortedArrays, store_sorted
from bondlab.llm.words import hash_words, mix, slices
from bondlab.session import materialize

# Ends every text, and stands before its first word.  No word has this hash by design of the seed.
END = np.uint64(0x5EED0FE4D0F7E875)


class LanguageModel(NamedTuple):
    words: SortedArrays     # by hash: count
    smoothing: SortedArrays  # by word number: continuation probability, share and total of what follows
    pairs: SortedArrays     # by hash of two word numbers: discounted count
    tokens: int
    vocabulary: int
    unknown: float          # probability of a word never seen


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, each row closed by ``END``, and the row bounds."""
    words = hash_words(column)
    return np.insert(words.hashes, words.rows[1:], END), words.rows + np.arange(len(words.rows))


def _pairs(numbers: np.ndarray, end: int) -> np.ndarray:
    """Every word's number below that of the word before it.  A row begins
    after the END of the row before, or of nothing."""
    before = np.append(np.int64(end), numbers[:-1])
    return (before << 32) | numbers


def _count(docs: DataFrame, keys_of) -> DataFrame:
    """(key, n) over all texts; ``keys_of`` gives the 64-bit keys of a column."""

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                keys, n = np.unique(keys_of(batch["text"][lo:hi]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def discounts(seen: dict[int, int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how
    many keys were seen once to four times."""
    n = [max(seen.get(i, 0), 1) for i in (1, 2, 3, 4)]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]


def _discount(n: Column, by: list[float]) -> Column:
    return F.when(n == 1, by[0]).when(n == 2, by[1]).otherwise(by[2])


def _seen(table: DataFrame, column: str) -> dict[int, int]:
    return {r[column]: r["count"] for r in table.where(F.col(column) <= 4).groupBy(column).count().collect()}


def fit_language_model(docs: DataFrame) -> LanguageModel | None:
    """Count all texts of ``docs`` (null: empty); None for an empty table."""
    counted = materialize(_count(docs, lambda column: _sequences(column)[0]), "words")
    vocabulary, tokens = counted.agg(F.count("*"), F.sum("n")).first()
    if not vocabulary:
        return None
    words = store_sorted(counted, "words", vocabulary)
    end = int(words.find(np.array([END]))[0][0])

    def pair_keys(column):
        return _pairs(words.find(_sequences(column)[0])[0], end)

    pairs = materialize(_count(docs, pair_keys), "pairs")
    before, after = F.shiftrightunsigned("key", 32), F.col("key").bitwiseAND(0xFFFFFFFF)
    by = discounts(_seen(pairs, "n"))
    left = F.col("n") - _discount(F.col("n"), by)
    follow = pairs.groupBy(before.alias("word")).agg(
        F.sum("n").alias("total"), (1 - F.sum(left) / F.sum("n")).alias("share"))
    continued = materialize(pairs.groupBy(after.alias("word")).agg(F.count("*").alias("n")), "continued")
    lower = discounts(_seen(continued, "n"))
    kinds, freed = continued.agg(F.sum("n"), F.sum(F.least(F.col("n"), _discount(F.col("n"), lower)))).first()
    unknown = freed / kinds / (vocabulary + 1)
    alone = (F.col("n") - _discount(F.col("n"), lower)) / kinds + unknown
    smoothing = continued.select("word", alone.cast("double").alias("alone")).join(follow, "word", "left").select(
        F.col("word").alias("key"), "alone", F.coalesce("share", F.lit(1.0)).cast("float").alias("share"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"))
    kept = pairs.select("key", left.cast("float").alias("left"))

    def hashed(batches):
        for batch in batches:
            keys = mix(np.asarray(batch["key"]).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["left"]], names=["key", "left"])

    stored = kept.mapInArrow(hashed, "key long, left float")
    return LanguageModel(words, store_sorted(smoothing, "smoothing", vocabulary, max(int(vocabulary).bit_length(), 1)),
                         store_sorted(stored, "pairs", kept.count()), tokens, vocabulary, unknown)


def score_texts(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) and, for every text,
    ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``base_score`` (smoothed single words) and ``score`` (the model), both
    log10 probabilities.  ``10 ** (-score / n_tokens)`` is the perplexity.

    Null and empty texts have the end as their only token.  Without a model
    (nothing to learn from) every token counts as unknown with probability 1.
    Columns of ``docs`` that have the name of a new one are replaced.
    """
    new = T.StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([*docs.select(*kept).schema, *new])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # file names and totals, not the tables

    def chances(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        model = shared.value
        if model is None:
            return np.zeros(len(hashes), np.int64), np.ones(len(hashes))
        numbers, (counts,) = model.words.find(np.append(hashes, END))
        end, numbers, counts = numbers[-1], numbers[:-1], counts[:-1]
        _, (alone, share, total) = model.smoothing.find(np.append(numbers, end).view(np.uint64))
        alone = np.where(numbers >= 0, alone[:-1], model.unknown)
        share, total = np.append(share[-1], share[:-2]), np.append(total[-1], total[:-2])
        known = (numbers >= 0) & (total > 0)
        pairs = mix(_pairs(numbers, end)[known].view(np.uint64))
        left = np.zeros(len(numbers))
        left[known] = model.pairs.find(pairs)[1][0]
        return counts, np.where(total > 0, left / np.maximum(total, 1) + share * alone, alone)

    def run(batches):
        model = shared.value
        tokens, vocabulary = (model.tokens, model.vocabulary) if model else (0, 0)
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                hashes, rows = _sequences(batch["text"][lo:hi])
                counts, chance = chances(hashes)
                base = np.log10((counts + 0.5) / (tokens + 0.5 * (vocabulary + 1)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][lo:hi] for c in kept), pa.array(np.diff(rows)),
                     *(pa.array(np.add.reduceat(x, rows[:-1])) for x in ((counts > 0).astype(np.int64), base,
                                                                        np.log10(chance)))], names=schema.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)
