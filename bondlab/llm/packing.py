"""Pack tokenized documents into fixed-length training sequences.

Vector best fit: every open sequence has residual capacity in three
dimensions (tokens, number of pieces, attention cost as the sum of squared
piece lengths).  Pieces are placed longest first into the sequence that the
selection rule prefers among those where the piece fits in every dimension.

Pieces of equal length are interchangeable, so the placement is worked out
once per length from the length histogram (at most ``sequence_tokens``
rows, whatever the corpus size); the pieces then look up their places in
Spark.  The result is the same as placing every piece one by one.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlab.llm.words import slices
from bondlab.session import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
SETTINGS_FILE = "byte_bpe_50k.json"
# Splits a text into the units that byte pairs are merged within.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "part int, place long")


class Limits(NamedTuple):
    """Capacity of one sequence in each dimension."""

    tokens: int
    pieces: int
    attention: int


class Placement(NamedTuple):
    """Pieces ``first_rank <= rank < end_rank`` of a length, ``per_sequence``
    to each of the sequences from ``first_sequence`` on, from ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


@functools.lru_cache(maxsize=2)
def load_tokenizer(folder: str | None):
    """Byte-pair encoder of the rank file, with the special tokens that the
    settings file beside it adds."""
    import tiktoken

    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, SETTINGS_FILE), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenize(docs: DataFrame, sequence_tokens: int, end_id: int, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: documents longer than a sequence are cut, and only
    the first piece may be shorter than a full one."""

    def cut(batches):
        encoder = load_tokenizer(tokenizer_dir)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                rows = []
                for doc_id, text in zip(batch["doc_id"][lo:hi].to_pylist(), batch["text"][lo:hi].to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"),
                                    end_id).astype("<u4")
                    start, stop = 0, len(ids) % sequence_tokens or sequence_tokens
                    piece = 0
                    while start < len(ids):
                        length = stop - start
                        rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:stop]), part, seen[length]))
                        seen[length] += 1
                        start, stop, piece = stop, stop + sequence_tokens, piece + 1
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _fits(residual, length: int) -> int:
    """How many pieces of this length a sequence can still take."""
    return min(residual[0] // length, residual[1], residual[2] // (length * length))


def _clamp(residual) -> tuple[int, int, int]:
    """Residuals that can no longer bind are cut to what the tokens allow, so
    that sequences with the same real room count as equal."""
    tokens, pieces, attention = residual
    return tokens, min(pieces, tokens), min(attention, tokens * tokens)


def best_fit(counts: dict[int, int], limits: Limits, rule: str = "norm",
             weights=(1.0, 1.0, 1.0)) -> tuple[list[Placement], int]:
    """Placements for ``counts`` pieces by length, and the number of sequences.

    ``rule="norm"`` picks the sequence with the smallest weighted norm of
    what would stay free; ``rule="dot"`` the one whose residual has the
    largest weighted dot product with the piece.
    """
    if limits.pieces < 1 or any(n > limits.tokens or n * n > limits.attention for n in counts):
        raise ValueError("a piece exceeds the limits of an empty sequence")
    scale = np.array(weights, float) / np.array([limits.tokens, limits.pieces, limits.attention], float) ** 2
    open_: dict[tuple, list] = {}  # residual -> ranges (first sequence, how many)
    placements, used = [], 0

    def place(length, rank, residual, first, bins, each):
        placements.append(Placement(length, rank, rank + bins * each, first, each, limits.tokens - residual[0]))
        left = _clamp((residual[0] - each * length, residual[1] - each, residual[2] - each * length * length))
        if left[0] and left[1]:
            open_.setdefault(left, []).append((first, bins))
        return rank + bins * each

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        demand = np.array([length, 1, length * length], float)
        while rank < total:
            fitting = [r for r in open_ if _fits(r, length)]
            if fitting:
                room = np.array(fitting, float)
                score = (((room - demand) ** 2) @ scale if rule == "norm" else -(room * demand) @ scale)
                residual = fitting[int(np.argmin(score))]
                ranges = open_[residual]
                first, bins = ranges.pop()
                if not ranges:
                    del open_[residual]
            else:
                residual, first, bins = _clamp(limits), used, -(-(total - rank) // _fits(limits, length))
                used += bins
            each = _fits(residual, length)
            full = min(bins, (total - rank) // each)
            if full:
                rank = place(length, rank, residual, first, full, each)
            rest = min(total - rank, each) if full < bins else 0
            if rest:
                rank = place(length, rank, residual, first + full, 1, rest)
            if untouched := bins - full - bool(rest):
                open_.setdefault(residual, []).append((first + full + bool(rest), untouched))
    return placements, used


def pack(docs: DataFrame, sequence_tokens: int = 1024, end_id: int = 2, max_pieces: int | None = None,
         max_attention: int | None = None, rule: str = "norm", tokenizer_dir: str | None = None) -> DataFrame:
    """Assign every piece of every document to a sequence and an offset.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  A
    null or empty text is one end token.  Repeated rows are packed once
    each.  ``max_pieces`` and ``max_attention`` (sum of squared piece
    lengths) default to values that a full sequence can never exceed.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    limits = Limits(sequence_tokens, max_pieces or sequence_tokens, max_attention or sequence_tokens**2)
    pieces = materialize(tokenize(docs, sequence_tokens, end_id, tokenizer_dir), "pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placements, _ = best_fit(counts, limits, rule)
    plan = spark.createDataFrame(placements, "length long, first_rank long, end_rank long, "
                                             "first_sequence long, per_sequence long, offset_base long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("base") + F.col("place"))
    # The plan has a few rows per length at most: its size depends on sequence_tokens alone.
    here = F.broadcast(plan.withColumnRenamed("length", "plan_length"))
    at = F.col("rank") - F.col("first_rank")
    return ranked.join(here, (F.col("length") == F.col("plan_length")) & (F.col("rank") >= F.col("first_rank"))
                       & (F.col("rank") < F.col("end_rank"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("offset_base") + at % F.col("per_sequence") * F.col("length")).alias("offset"))
