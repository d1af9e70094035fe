"""Find toxic passages and score documents by them.

Every word has a log-odds weight between toxic and clean labelled documents,
shrunk by a Dirichlet prior that follows the word's overall frequency.  A
linear-time scan (Ruzzo and Tompa's maximal scoring segments) finds all
passages whose weights add up; every word also costs a fixed amount, so a
passage ends when toxic words become rare.

By extreme-value theory the best passage of a clean text of n words reaches
a score S with an expected count of K n exp(-lambda S).  A passage's evidence
is minus the logarithm of that count; the evidence of a document's significant
passages is added up and mapped to a probability by a logistic curve.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.llm.words import ALPHANUMERIC, hash_words, slices
from bondlab.session import materialize

MAX_LABELLED = 20_000     # labelled documents that a model learns from
MAX_WEIGHTS = 50_000      # words with the surest weights that a model keeps
PRIOR_SHARE = 0.05        # weight of the prior, as a share of the labelled documents
SURE = 24.0               # least likelihood ratio statistic of a kept weight (chance 1 in a million)
PURE = 0.8                # share of toxic documents above which a word adds to a passage
WORD_COST = 0.1
MAX_EVIDENCE = 1_000.0
COUNTS = ["clean_0", "toxic_0", "clean_1", "toxic_1"]
PASSAGES = "array<struct<start: long, end: long, evidence: double>>"


class ToxicityModel(NamedTuple):
    """Word weights by sorted hash, and the calibration of passage scores."""

    hashes: np.ndarray
    weights: np.ndarray
    decay: float = 1.0       # lambda of the extreme-value law
    rate: float = 0.01       # its K
    slope: float = 0.0       # of the logistic curve over the evidence
    base: float = -20.0      # its value for a text without evidence


def maximal_segments(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Maximal scoring segments as (first, last) positive element.

    ``left`` and ``right`` are the running sums before and after each
    positive element; everything between two of them only lowers the sum.
    """
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    previous: list[int] = []  # nearest earlier segment that starts lower
    for k in range(len(left)):
        low, high, first = left[k], right[k], k
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = previous[j]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, first, k))
                previous.append(j)
                break
            low, first = found[j][0], found[j][2]
            del found[j:], previous[j:]
    return [(first, last) for _, _, first, last in found]


def _scan(column: pa.Array, model: ToxicityModel):
    """Number of words of every row, and (row, start byte, end byte, score) of
    every maximal segment."""
    words = hash_words(column, ALPHANUMERIC)
    n, segments = len(words.hashes), []
    if n and len(model.hashes):
        place = np.minimum(np.searchsorted(model.hashes, words.hashes), len(model.hashes) - 1)
        scores = np.where(model.hashes[place] == words.hashes, model.weights[place], 0.0) - WORD_COST
        after = np.cumsum(scores)
        positive = np.flatnonzero(scores > 0)
        rows = np.searchsorted(words.rows, positive, "right") - 1
        cuts = np.flatnonzero(np.diff(rows, prepend=-1, append=-1)) if len(rows) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = positive[a:b]
            left, right = after[own] - scores[own], after[own]
            for first, last in maximal_segments(left, right):
                segments.append((rows[a], words.starts[own[first]], words.ends[own[last]], right[last] - left[first]))
    return words, segments


def _evidence(model: ToxicityModel, score: float, n_words: int) -> float:
    return min(model.decay * score - np.log(model.rate * n_words), MAX_EVIDENCE)


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) and, for every row,
    ``evidence``, ``score`` (0 to 1, higher is likelier toxic) and
    ``passages`` (code point ranges with their evidence).

    Null and empty texts have no passages and the score of no evidence.
    Repeated rows are scored alike.  Columns of ``docs`` that have the name of
    a new one are replaced.
    """
    new = T.StructType.fromDDL(f"evidence double, score double, passages {PASSAGES}")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = T.StructType([*docs.select(*kept).schema, *new])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                column = batch["text"][lo:hi]
                words, segments = _scan(column, model)
                counts, passages = words.counts, [[] for _ in range(hi - lo)]
                for row, start, end, score in segments:
                    evidence = _evidence(model, score, counts[row])
                    if evidence > 0:
                        text = words.data[words.row_starts[row]:end].tobytes()
                        cut = start - words.row_starts[row]
                        first = len(text[:cut].decode("utf-8", "replace"))
                        passages[row].append({"start": first, "evidence": float(evidence), "end": first + len(
                            text[cut:].decode("utf-8", "replace"))})
                total = np.array([sum(p["evidence"] for p in own) for own in passages])
                score = 1 / (1 + np.exp(-np.clip(model.base + model.slope * total, -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][lo:hi] for c in kept), pa.array(total, pa.float64()), pa.array(score, pa.float64()),
                     pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                                            ("evidence", pa.float64())])))],
                    names=schema.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def _word_documents(labelled: DataFrame) -> DataFrame:
    """Toxic and clean documents of each half (column ``half``) by word."""

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                words = hash_words(batch["text"][lo:hi], ALPHANUMERIC)
                kind = 2 * np.asarray(batch["half"][lo:hi]) + np.asarray(batch["toxic"][lo:hi])
                own = [np.unique(words.hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
                kind = np.repeat(kind, [len(x) for x in own])
                keys, place = np.unique(np.concatenate(own), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), *(pa.array(np.bincount(place[kind == k], minlength=len(keys)))
                                                      for k in range(4))], names=["word", *COUNTS])

    counted = labelled.select("text", "toxic", "half").mapInArrow(
        run, "word long, " + ", ".join(f"{c} long" for c in COUNTS))
    return counted.groupBy("word").agg(*(F.sum(c).alias(c) for c in COUNTS))


def _best_scores(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    """Passage scores of each labelled document, 0 always among them."""

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                words, segments = _scan(batch["text"][lo:hi], model)
                scores = [[0.0] for _ in range(hi - lo)]
                for row, _, _, score in segments:
                    scores[row].append(float(score))
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"][lo:hi], pa.array(words.counts), pa.array(scores, pa.list_(pa.float64()))],
                    names=["toxic", "n_words", "scores"])

    return labelled.select("text", "toxic").mapInArrow(run, "toxic int, n_words long, scores array<double>")


def _log_odds(toxic, clean, n_toxic: float, n_clean: float) -> np.ndarray:
    """Log-odds that a document with the word is toxic, less those of a share
    of ``PURE``.  The Dirichlet prior gives each word its overall frequency.

    The margin keeps out words that toxic documents merely use more often,
    such as those of a group of near copies that is partly toxic.
    """
    prior = (toxic + clean) * PRIOR_SHARE
    share = n_toxic / (n_toxic + n_clean)
    a, b = toxic + prior * share, clean + prior * (1 - share)
    return np.log(a) - np.log(b) - np.log(PURE / (1 - PURE))


def _likelihood_ratio(toxic, clean, n_toxic: float, n_clean: float, log, greatest):
    """How surely a word prefers one class; for columns and for arrays."""
    both = greatest((toxic + clean) / (n_toxic + n_clean), 1e-12)  # a word may be missing from a half
    return 2 * (toxic * log(greatest(toxic, 0.5) / (both * n_toxic)) + clean * log(
        greatest(clean, 0.5) / (both * n_clean)))


def _calibrate(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Decay and rate of the extreme-value law from clean documents.

    Above a threshold the best scores of clean texts fall off exponentially;
    their mean excess gives the decay, their number the rate.  One imagined
    document on the threshold keeps both defined when no clean text has a
    passage.
    """
    threshold = 1.0
    above = best[best > threshold]
    decay = (len(above) + 1) / ((above - threshold).sum() + 1)
    return decay, (len(above) + 1) / (max(n_words.sum(), 1) * np.exp(-decay * threshold))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve by Newton steps with a small penalty."""
    design, theta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2),
                               design.T @ (y - p) - 1e-2 * theta)
        theta += np.clip(step, -2, 2)
    return max(float(theta[0]), 0.0), float(theta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0/1) covers.

    At most ``max_labelled`` labels are used, chosen by a hash of the id, so
    the model's size and cost don't grow with the corpus.  Rows with a null
    id or label are left out.  Without a toxic and a clean document nothing
    can be learned, and every text then scores close to 0.
    """
    sample = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = materialize(sample.withColumn("half", F.pmod(F.hash("doc_id"), F.lit(2))), "labels")
    # At most max_labelled rows of three numbers each.
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")
    sizes = {(r["half"], r["toxic"]): float(r["count"]) for r in texts.groupBy("half", "toxic").count().collect()}
    size = [[sizes.get((half, toxic), 0.0) for toxic in (0, 1)] for half in (0, 1)]
    total = [size[0][0] + size[1][0], size[0][1] + size[1][1]]
    empty = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    if not all(total):
        return empty
    def sure(toxic, clean, n_toxic, n_clean):
        return _likelihood_ratio(F.expr(toxic), F.expr(clean), n_toxic, n_clean, F.log,
                                 lambda column, least: F.greatest(column, F.lit(least)))

    halves = [half for half in (0, 1) if all(size[half])]
    surest = F.greatest(F.lit(0.0), sure("toxic_0 + toxic_1", "clean_0 + clean_1", total[1], total[0]), *(
        F.coalesce(sure(f"toxic_{h}", f"clean_{h}", size[h][1], size[h][0]), F.lit(0.0)) for h in halves))
    kept = _word_documents(texts).withColumn("sure", surest).where(F.col("sure") >= SURE).orderBy(
        F.desc("sure"), "word").limit(MAX_WEIGHTS).toPandas()
    kept = kept.assign(hash=kept["word"].to_numpy().view(np.uint64)).sort_values("hash")

    def model(toxic, clean, n_toxic, n_clean):
        seen = toxic.to_numpy(float) + clean.to_numpy(float) > 0
        toxic, clean = toxic.to_numpy(float)[seen], clean.to_numpy(float)[seen]
        keep = _likelihood_ratio(toxic, clean, n_toxic, n_clean, np.log, np.maximum) >= SURE
        return empty._replace(hashes=kept["hash"].to_numpy()[seen][keep],
                              weights=_log_odds(toxic, clean, n_toxic, n_clean)[keep])

    # Each half is scored with the weights of the other one, as unseen texts are.
    unseen = [(half, model(kept[f"toxic_{1 - half}"], kept[f"clean_{1 - half}"], size[1 - half][1], size[1 - half][0]))
              for half in (0, 1) if 1 - half in halves]
    found = [_best_scores(texts.where(F.col("half") == half), weights) for half, weights in unseen]
    whole = model(kept["toxic_0"] + kept["toxic_1"], kept["clean_0"] + kept["clean_1"], total[1], total[0])
    if not found:
        return whole._replace(base=-5.0)
    scored = pd.concat([part.toPandas() for part in found])
    clean = scored[scored["toxic"] == 0]
    decay, rate = _calibrate(clean["scores"].map(max).to_numpy(float), clean["n_words"].to_numpy(float))
    whole = whole._replace(decay=decay, rate=rate)
    evidence = [sum(max(_evidence(whole, s, n), 0.0) for s in scores if s > 0)
                for scores, n in zip(scored["scores"], scored["n_words"])]
    slope, base = _logistic(np.array(evidence), scored["toxic"].to_numpy(float))
    return whole._replace(slope=slope, base=base)
