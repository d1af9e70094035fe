"""Tell a text's language with n-gram filters that hold all languages at once.

The filter is a Bloom filter whose slots are bit masks: bit l of a slot is
set when some n-gram of language l falls there.  The bitwise "and" of an
n-gram's slots therefore names every language that contains it.  Counting the
bits of each language over a text's n-grams, less the share that its filter
would answer by chance, gives the share of the text that it explains.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.llm.words import column_bytes, mix, slices

NGRAM_BYTES = 4
MAX_DOCUMENTS = 2_000    # labelled documents that each language is learned from
MAX_NGRAMS = 50_000      # most common n-grams of each language in the filter
LEAST_SHARE = 0.2        # of an n-gram's frequency in the language that uses it most; drops quoted passages
SLOT_BITS = 19
PROBES = 3
UNKNOWN = "und"
# ASCII letters in lower case and bytes beyond ASCII; everything else is a blank.
_LETTERS = np.full(256, 32, np.uint8)
for _byte in range(256):
    if chr(_byte).isalpha() and _byte < 128 or _byte >= 128:
        _LETTERS[_byte] = _byte + 32 if 65 <= _byte <= 90 else _byte


class LanguageFilter(NamedTuple):
    """Languages by frequency, their bit masks by slot (one row for every 64
    languages) and each one's share of chance answers."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of every row that begin with a letter, and the row bounds."""
    data, bounds = column_bytes(column)
    letters = _LETTERS[data].astype(np.uint64)
    n = max(len(letters) - NGRAM_BYTES + 1, 0)
    keys = np.zeros(n, np.uint64)
    for step in range(NGRAM_BYTES):
        keys |= letters[step:step + n] << np.uint64(8 * step)
    valid = letters[:n] != 32
    for end in bounds[1:-1]:
        valid[max(end - NGRAM_BYTES + 1, 0):end] = False  # would reach into the next row
    places = np.flatnonzero(valid)
    return mix(keys[places]), np.searchsorted(places, bounds)


def _probes(keys: np.ndarray):
    for probe in range(PROBES):
        yield (keys >> np.uint64(probe * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


def sample_ids(labelled: DataFrame, sizes: dict[str, int], most: int) -> DataFrame:
    """The ``most`` ids of each language with the smallest hashes.

    Ids whose hash can't be among them are left out before the sort, so a
    frequent language sends a few thousand ids to one task, not all.  The
    bound leaves ``2 * most + 100`` ids on average; fewer than ``most`` is
    less likely than one in a billion.
    """
    near = 2 * most + 100
    bounds = labelled.sparkSession.createDataFrame(
        [(lang, near * 2**64 // n - 2**63 if n > near else None) for lang, n in sizes.items()],
        "lang string, bound long")  # no bound: all ids
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    return labelled.withColumn("hash", F.xxhash64("doc_id")).join(F.broadcast(bounds), "lang").where(
        "bound IS NULL OR hash <= bound").withColumn("place", place).where(F.col("place") <= most).select("doc_id").distinct()


def fit_languages(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of rows where neither is null.

    At most ``max_documents`` documents of each language are read, chosen by
    a hash of the id.  An n-gram counts for a language when it stands in two
    of its documents at least.
    """
    sample = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    chosen = sample_ids(sample.select("doc_id", "lang"), sizes, max_documents)

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                keys, rows = _ngrams(batch["text"][lo:hi])
                own = [np.unique(keys[a:b]) for a, b in zip(rows[:-1], rows[1:])]
                names, codes = np.unique(np.array(batch["lang"][lo:hi].to_pylist(), object), return_inverse=True)
                for code, name in enumerate(names):
                    grams, count = np.unique(np.concatenate([o for o, c in zip(own, codes) if c == code]),
                                             return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(count)],
                        names=["lang", "ngram", "n"])

    # ids of at most max_documents rows per language
    counted = sample.join(F.broadcast(chosen), "doc_id").select("lang", "text").mapInArrow(
        run, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")).where("n > 1")
    read = docs.sparkSession.createDataFrame(
        [(lang, float(min(n, max_documents))) for lang, n in sizes.items()], "lang string, read double")
    shares = counted.join(F.broadcast(read), "lang").withColumn("share", F.col("n") / F.col("read"))
    own = shares.withColumn("most", F.max("share").over(Window.partitionBy("ngram"))).where(
        F.col("share") >= LEAST_SHARE * F.col("most"))
    common = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    kept = own.select("lang", "ngram", "n").withColumn("place", F.row_number().over(common)).where(F.col("place") <= MAX_NGRAMS).toPandas()
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    slots = np.zeros((len(languages) // 64 + 1, 1 << SLOT_BITS), np.uint64)
    chance = np.zeros(len(languages))
    for code, lang in enumerate(languages):
        plane, bit = slots[code // 64], np.uint64(1) << np.uint64(code % 64)
        for slot in _probes(kept.loc[kept["lang"] == lang, "ngram"].to_numpy(np.int64).view(np.uint64)):
            plane[slot] |= bit
        chance[code] = ((plane & bit) > 0).mean() ** PROBES
    return LanguageFilter(languages, slots, chance)


def _has_letter(data: np.ndarray) -> bool:
    folded = data | 32
    if ((folded >= 97) & (folded <= 122)).any():
        return True
    return any(map(str.isalpha, data.tobytes().decode("utf-8", "replace")))


def detect_language(docs: DataFrame, model: LanguageFilter, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all), ``lang_pred`` and ``score``.

    ``score`` is the best language's part of what the best two explain: 1
    when only one language fits, 0.5 for a tie, 0 when none fits.  A tie goes
    to the more frequent language.  A text that is null or has no letter is
    ``und`` with score 0, as is every text when nothing was learned.  Columns
    of ``docs`` that have the name of a new one are replaced.
    """
    new = T.StructType.fromDDL("lang_pred string, score double")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([*docs.select(*kept).schema, *new])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                column = batch["text"][lo:hi]
                keys, rows = _ngrams(column)
                total = np.maximum(np.diff(rows), 1)
                hits = np.zeros((max(len(model.languages), 2), hi - lo))
                for plane, slots in enumerate(model.slots):
                    masks = np.bitwise_and.reduce([slots[p] for p in _probes(keys)])
                    for bit in range(min(64, len(model.languages) - 64 * plane)):
                        found = np.cumsum((masks >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)
                        hits[64 * plane + bit] = np.diff(np.append(0, found)[rows])
                chance = np.zeros(len(hits))
                chance[:len(model.chance)] = model.chance
                share = np.maximum((hits / total - chance[:, None]) / (1 - chance[:, None]), 0)
                best, (second, first) = share.argmax(axis=0), np.sort(share, axis=0)[-2:]
                score = first / np.maximum(first + second, 1e-12)
                data, bounds = column_bytes(column)
                known = np.array([bool(model.languages) and _has_letter(data[a:b])
                                  for a, b in zip(bounds[:-1], bounds[1:])], bool)
                names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][lo:hi] for c in kept), pa.array(names, pa.string()), pa.array(score * known)],
                    names=schema.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)
