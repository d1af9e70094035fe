"""Words of a text column as 64-bit hashes, computed with numpy on Arrow buffers.

Corpus-wide operators (counts, shingles, indexes) need only to know whether
two words are equal.  Hashing a whole column at once avoids one Python
object per word and keeps every word eight bytes wide, however long it is.

A word's hash is a polynomial over random 64-bit values of its bytes, mixed
at the end; the seed is fixed, so hashes agree between tasks and runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(
    1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)


def _byte_classes(is_word) -> np.ndarray:
    """256 entries: 0 for a separator, else the byte with A-Z lower-cased."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        folded = byte + 32 if 0x41 <= byte <= 0x5A else byte
        if is_word(folded):
            table[byte] = folded
    return table


# Words between white space (space, tab, line feed, vertical tab, form feed,
# carriage return).  A NUL byte counts as a word character and folds to 1.
SPACED = _byte_classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
SPACED[0] = 1
# Words of digits, letters and every character beyond ASCII.
ALPHANUMERIC = _byte_classes(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)


class Words(NamedTuple):
    """Words of all rows in order; row i owns words ``rows[i]:rows[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    row_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 row bounds; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every bit depends on every input bit."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    return keys


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_BASE), 2 * _BLOCK_BYTES)
_DOWN = _powers(pow(int(_BASE), -1, 2**64), 2 * _BLOCK_BYTES)


def _hash_spans(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        stop = max(int(np.searchsorted(ends, origin + _BLOCK_BYTES, "right")), at + 1)
        size = int(ends[stop - 1] - origin)
        up, down = _UP, _DOWN
        if size > len(up):  # one word longer than a block
            up, down = _powers(int(_BASE), size), _powers(pow(int(_BASE), -1, 2**64), size)
        sums = np.empty(size + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_VALUES[folded[origin:origin + size]] * up[:size], out=sums[1:])
        first = starts[at:stop] - origin
        out[at:stop] = (sums[ends[at:stop] - origin] - sums[first]) * down[first]
        at = stop
    return mix(out)


def hash_words(column: pa.Array, classes: np.ndarray = SPACED) -> Words:
    """Split every row into words of the given byte classes and hash them.

    ASCII letters are compared without case.  Null and empty rows have no
    words.
    """
    data, bounds = column_bytes(column)
    folded = classes[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    cuts = bounds[:-1][bounds[:-1] < len(data)]  # rows follow each other without a separator
    begins[cuts] = inside[cuts]
    cuts = cuts[cuts > 0] - 1
    stops[cuts] = inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_hash_spans(folded, starts, ends), np.searchsorted(starts, bounds), starts, ends, data, bounds)


def hash_text(word: str) -> int:
    """Hash of a single word, as ``hash_words`` gives it."""
    data = np.frombuffer(word.encode("utf-8"), np.uint8)
    folded = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8)
    folded[folded == 0] = 1
    return int(_hash_spans(folded, np.array([0]), np.array([len(data)]))[0])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of parts of a lower-case text, as ``hash_words`` gives them for
    whole words.  Both bounds must grow; the parts may overlap."""
    return _hash_spans(np.where(data == 0, 1, data).astype(np.uint8), starts, ends)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row, and the row bounds.

    A row with fewer words, but not none, gives one window of all its words.
    """
    counts = words.counts
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.concatenate([[0], np.cumsum(lengths)])
    n = len(words.hashes)
    keys = np.zeros(n, np.uint64)
    for step in range(size):  # positions past the row's end are dropped below
        part = words.hashes[step:] * _UP[step + 1]
        keys[:n - step] += part[:n - step] if step else part
    first = np.repeat(words.rows[:-1] - rows[:-1], lengths) + np.arange(rows[-1])
    keys = keys[first] if n else keys
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.rows[row]:words.rows[row + 1]]
        keys[rows[row]] = (own * _UP[1:len(own) + 1]).sum(dtype=np.uint64) + np.uint64(size - len(own))
    return mix(keys), rows


def slices(column: pa.Array, max_bytes: int = 1 << 22):
    """Row ranges (start, stop) of at most ``max_bytes`` of text, or one row."""
    _, bounds = column_bytes(column)
    at = 0
    while at < len(column):
        stop = max(int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1, at + 1)
        yield at, stop
        at = stop
