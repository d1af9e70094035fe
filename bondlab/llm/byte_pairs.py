"""Byte-pair encoding of a corpus through its distinct words.

The words of a corpus repeat, so each distinct one is encoded only once:

1. every slice of documents is split into words, and the list of its distinct
   words is shuffled by word;
2. equal words meet in one task, which encodes them once and sends the ids
   back to their slices;
3. the slice's documents, as places in its list of words, meet the ids, which
   are set in by place.

A common word takes one row's entry per slice, however often it occurs.

Splitting follows the byte-level rule of the tokenizer file: contractions,
runs of letters, of digits and of other signs, each with a blank before it,
and white space.  It is done with numpy on whole slices.  Which characters
are letters, digits or blanks is asked of the tokenizer itself.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bondlab.llm.grouped_batches import group_bounds, whole_groups
from bondlab.llm.words import column_bytes, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 23  # most text whose distinct words are listed together
SPLIT_BYTES = 1 << 21  # text that is split at once
DECODED_IDS = 1 << 19  # ids that are joined at once
BLANK, SPACE, LETTER, DIGIT, SIGN, EDGE, UNKNOWN = range(7)  # BLANK is " ", SPACE any other white space
TOKENS = "doc_id long, ids array<int>"


def tokenizer_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class ByteTokenizer:
    """A byte-level tokenizer, its character classes and its pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings["pre_tokenizer"] or {}
        if (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) != ("ByteLevel", True, False):
            raise ValueError(f"{path} doesn't split texts by the byte-level rule")
        added = settings["added_tokens"]
        if settings["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} changes texts before splitting them")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)
        self.classes[0x20] = BLANK

    def classes_of(self, points: np.ndarray) -> np.ndarray:
        found = self.classes[points]
        if (found == UNKNOWN).any():
            for point in np.unique(points[found == UNKNOWN]).tolist():
                self.classes[point] = next(
                    (kind for kind, mate in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!"))
                     if len(self.tokenizer.pre_tokenizer.pre_tokenize_str(mate + chr(point))) == 1), SPACE)
            found = self.classes[points]
        return found

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in order, and the number of words per text."""
        data, bounds = column_bytes(texts)
        text = data.tobytes()
        points = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), "<u4")
        places = np.flatnonzero((data & 0xC0) != 0x80)
        kind = self.classes_of(points)
        special = [m.span() for m in self.special.finditer(text)] if self.special else []
        rows = np.searchsorted(bounds, [s for s, _ in special], "right") - 1
        special = np.array([s for s, row in zip(special, rows) if s[1] <= bounds[row + 1]], np.int64).reshape(-1, 2)
        edges = np.searchsorted(places, np.concatenate([bounds, special.ravel()]))
        edges = np.unique(edges[edges < len(places)])
        starts = self._starts(points, kind, edges)
        for first, end in np.searchsorted(places, special):
            starts[first + 1:end] = False
        offsets = np.append(places[starts], len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                      [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        return words, np.diff(np.searchsorted(offsets[:-1], bounds))

    @staticmethod
    def _starts(points: np.ndarray, kind: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where words start; no word crosses the positions ``edges``."""
        size = len(kind)
        before, after = np.full(size, EDGE, np.uint8), np.full(size, EDGE, np.uint8)
        before[1:], after[:-1] = kind[:-1], kind[1:]
        before[edges] = EDGE
        after[edges[edges > 0] - 1] = EDGE
        white = kind <= SPACE
        # The last blank of a run goes with the word after it, other white space stands alone there.
        starts = np.where(white, (before > SPACE) | ((after > SPACE) & (after < EDGE)),
                          (before != kind) & (before != BLANK))
        quote = np.flatnonzero((points == ord("'")) & starts & (after == LETTER))
        first = points[quote + 1]
        second = np.where(after[quote + 1] == LETTER, points[np.minimum(quote + 2, size - 1)], 0)
        short = np.isin(first, [ord(c) for c in "stmd"])
        long = ((second == ord("e")) & ((first == ord("r")) | (first == ord("v")))) | (
            (first == ord("l")) & (second == ord("l")))
        starts[quote[short | long] + 1] = False
        ends = np.concatenate([quote[short] + 2, quote[long] + 3])
        starts[ends[ends < size]] = True
        return starts

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    @functools.cached_property
    def pieces(self) -> pa.Array:
        """The bytes of every id; ids without a piece have none."""
        # The file writes a byte as a printable character: itself, or one from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        table: list = [None] * (max(self.tokenizer.get_vocab().values()) + 1)
        for piece, number in self.tokenizer.get_vocab().items():
            table[number] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
        return pa.array(table, pa.large_binary())


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def _lists(values: pa.Array, sizes) -> pa.Array:
    """Cut ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def squeezed(numbers) -> bytes:
    """Numbers below 2**32, compressed with their leading bytes apart."""
    planes = np.ascontiguousarray(np.asarray(numbers).astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes())


def unsqueezed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _strings(lengths: np.ndarray, data: bytes) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _slices_of(path: str, batches):
    """Per slice of documents: its name, ids, word counts, places and words.

    The name is a digest of the contents, and the commonest word has place
    0, so every reading of a slice gives the same.
    """
    tokenizer = load(path)
    for batch in batches:
        size = len(column_bytes(batch["text"])[0])
        for lo, hi in slices(batch["text"], size // (size // SLICE_BYTES + 1) * 17 // 16 + 1):  # of even size
            texts, ids = batch["text"].slice(lo, hi - lo), batch["doc_id"].slice(lo, hi - lo)
            name = hashlib.blake2b(digest_size=8)
            for column in (ids, texts):
                name.update(repr(column.null_count).encode())
            name.update(np.ascontiguousarray(ids.fill_null(-1).to_numpy()))
            words, counts = [], []
            for first, end in slices(texts, SPLIT_BYTES):
                name.update(np.ascontiguousarray(column_bytes(texts.slice(first, end - first))[0]))
                found, count = tokenizer.split(texts.slice(first, end - first))
                words.append(found)
                counts.append(count)
            counts = np.concatenate(counts)
            coded = pa.chunked_array(words).dictionary_encode().unify_dictionaries()
            places = np.concatenate([np.zeros(0, np.int32), *(c.indices.to_numpy() for c in coded.chunks)])
            distinct = coded.chunk(0).dictionary if coded.num_chunks else words[0].slice(0, 0)
            del words, coded
            order = np.argsort(-np.bincount(places, minlength=len(distinct)), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            yield (int.from_bytes(name.digest(), "little", signed=True), ids, counts, rank[places],
                   distinct.take(pa.array(order)))


def _word_lists(path: str, buckets: int):
    """The distinct words of every slice with their places, by bucket."""
    def split(batches):
        for name, _, _, _, words in _slices_of(path, batches):
            bucket = np.array([xxhash.xxh3_64_intdigest(w) % buckets for w in words.to_pylist()], np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, firsts = np.unique(bucket[order], return_index=True)
            rows = []
            for number, places in zip(numbers.tolist(), np.split(order, firsts[1:])):
                data, bounds = column_bytes(words.take(pa.array(places)))
                rows.append((number, name, squeezed(np.diff(places, prepend=0)), squeezed(np.diff(bounds)),
                             zstandard.compress(data.tobytes())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["bucket", "slice", "places", "lengths", "words"])
    return split


def _encode_buckets(path: str):
    """Encode each distinct word of a bucket once, and list the ids by slice."""
    def encode(batches):
        tokenizer = load(path)
        for table in whole_groups(batches, ["bucket"]):
            bounds = group_bounds(table, ["bucket"])
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                bucket = table.slice(lo, hi - lo)
                coded = pa.chunked_array([
                    _strings(unsqueezed(n.as_py()), zstandard.decompress(w.as_py()))
                    for n, w in zip(bucket["lengths"], bucket["words"])]).dictionary_encode().unify_dictionaries()
                distinct = coded.chunk(0).dictionary
                ids = pa.concat_arrays([
                    pa.array(tokenizer.encode(distinct.slice(at, 10_000).to_pylist()), pa.list_(pa.int32()))
                    for at in range(0, len(distinct), 10_000)])
                rows = []
                for name, places, part in zip(bucket["slice"].to_pylist(), bucket["places"].to_pylist(), coded.chunks):
                    own = ids.take(part.indices)
                    rows.append((name, places, squeezed(own.value_lengths()), squeezed(own.flatten())))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["slice", "places", "lengths", "ids"])
    return encode


def _places(path: str):
    """Every slice's documents as the places of their words, in one row."""
    def split(batches):
        for name, ids, counts, places, _ in _slices_of(path, batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.int64()), _lists(ids, [len(ids)]), _lists(pa.array(counts, pa.int32()), [len(ids)]),
                 pa.array([squeezed(places)])], names=["slice", "doc_ids", "counts", "places"])
    return split


def _set_in(docs: pa.Table, words: pa.Table) -> pa.Table:
    """Replace the places in a slice's documents by the ids of its words."""
    lists = [[unsqueezed(row[c]) for c in ("places", "lengths", "ids")] for row in words.to_pylist()]
    size = max((int(places.sum()) + 1 for places, _, _ in lists), default=0)
    starts, length, first = np.zeros(size, np.int64), np.zeros(size, np.int64), 0
    for steps, lengths, ids in lists:
        places = np.cumsum(steps)
        starts[places], length[places] = first + np.cumsum(lengths) - lengths, lengths
        first += len(ids)
    flat = np.concatenate([ids.astype(np.int32) for _, _, ids in lists]) if lists else np.zeros(0, np.int32)
    out = []
    for row in range(len(docs)):  # one, unless the same slice is there twice
        counts = docs["counts"][row].values.to_numpy()
        spoken = unsqueezed(docs["places"][row].as_py())
        if len(spoken) and spoken.max() >= size:
            raise ValueError("the documents changed between two readings: store them first")
        columns, at = [], 0
        for count in counts.tolist():
            own = spoken[at:at + count]
            ends = np.cumsum(length[own])
            columns.append(flat[np.repeat(starts[own] - (ends - length[own]), length[own])
                                + np.arange(ends[-1] if count else 0)])
            at += count
        out.append(pa.table({"doc_id": docs["doc_ids"][row].values,
                             "ids": _lists(pa.array(np.concatenate(columns), pa.int32()), [len(c) for c in columns])}))
    return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()),
                                                       "ids": pa.array([], pa.list_(pa.int32()))})


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every document, as the tokenizer file gives them.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  A
    null or empty text has no ids.  Repeated rows are encoded once each.
    Strings of special tokens inside a text become those tokens.

    The documents are read twice.  If they are not a stored table and the
    second reading gives them in another order, an error says so.
    """
    path = tokenizer_path(tokenizer_dir)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lists = texts.mapInArrow(_word_lists(path, size // SLICE_BYTES + 1),
                             "bucket long, slice long, places binary, lengths binary, words binary")
    ids = lists.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _encode_buckets(path), "slice long, places binary, lengths binary, ids binary")
    places = texts.mapInArrow(_places(path), "slice long, doc_ids array<long>, counts array<int>, places binary")
    return places.groupBy("slice").cogroup(ids.groupBy("slice")).applyInArrow(_set_in, TOKENS)


def _joined(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """The text of every list of ids."""
    flat, counts = ids.flatten(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces)))
    found = pc.fill_null(pieces.take(pc.if_else(known, flat, None)), b"")
    if not len(found):
        return pa.array([""] * len(ids), pa.string())
    _, offsets, data = found.buffers()
    offsets = np.frombuffer(offsets, np.int64)[found.offset:found.offset + len(found) + 1]
    bounds = offsets[np.concatenate([[0], np.cumsum(counts)])].tolist()
    data = memoryview(data or b"")
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def decode(tokens: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``.

    Ids are joined to their pieces, a table with one row per entry of the
    vocabulary, which every task holds; whole Arrow columns are joined at
    once.  Null or empty ids give an empty text, null or unknown ids inside
    give nothing, and bytes that are no text give the replacement character.
    A column ``decoded`` is replaced; all others are kept.
    """
    path = tokenizer_path(tokenizer_dir)
    kept = [c for c in tokens.columns if c.lower() != "decoded"]

    def join(batches):
        pieces = load(path).pieces
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(), dtype=np.int64)
            lo = 0
            while lo < len(batch):
                hi = max(int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + DECODED_IDS, "right")), lo + 1)
                part, lo = batch.slice(lo, hi - lo), hi
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), _joined(part["ids"], pieces)],
                                                 names=[*kept, "decoded"])

    rows = tokens.select(*(F.col(f"`{c}`") for c in kept))
    return rows.mapInArrow(join, StructType([*rows.schema.fields, StructField("decoded", StringType())]))
