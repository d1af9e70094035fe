"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at random unit boundaries
(characters, words or lines), and the middle moves to the end.

The cuts are found with a wavelet matrix over character classes.  A class
says whether a character starts a word, a line, both or neither, so ranks of
a few classes add up to the number of units begun before any position, and
bisection on that number finds where a unit starts.  One matrix serves a
whole slice of documents; its bits take a quarter of a byte per character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlab.llm.words import slices

# Classes: bit 0 is set where a word starts, bit 1 where a line starts.
UNIT_CLASSES = {"character": (0, 1, 2, 3), "word": (1, 3), "line": (2, 3)}
MARKS = ("<P>", "<S>", "<M>")
ADDED = "n_units long, form string, prefix_chars long, middle_chars long, formatted string"
_WORD_BITS = 64


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, two bits each."""

    LEVELS = 2

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(self.LEVELS)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, -len(ones) % _WORD_BITS + _WORD_BITS)), bitorder="little")
            words = packed.view("<u8")
            self.bits.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(self.size - int(self.before[-1][-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _ones(self, level: int, stop: np.ndarray) -> np.ndarray:
        word, bit = stop // _WORD_BITS, (stop % _WORD_BITS).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[level][word] + np.bitwise_count(self.bits[level][word] & below)

    def rank(self, symbol: int, stop: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position in ``stop``."""
        first = np.zeros_like(stop)
        for level in range(self.LEVELS):
            if symbol >> (self.LEVELS - 1 - level) & 1:
                first = self.zeros[level] + self._ones(level, first)
                stop = self.zeros[level] + self._ones(level, stop)
            else:
                first, stop = first - self._ones(level, first), stop - self._ones(level, stop)
        return stop - first


def character_classes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of every code point; ``starts`` are the texts' first positions."""
    blank = _BLANK[np.minimum(points, len(_BLANK) - 1)]
    after_blank, after_break = np.ones(len(points), bool), np.ones(len(points), bool)
    after_blank[1:], after_break[1:] = blank[:-1], points[:-1] == 0x0A
    after_blank[starts] = after_break[starts] = True
    return (~blank & after_blank).astype(np.uint8) | (after_break.astype(np.uint8) << 1)


# White space by code point; the last entry stands for all higher ones.
_BLANK = np.array([chr(p).isspace() for p in range(0x3001)] + [False])


class Cutter:
    """Units of a slice of texts, and the positions at which they begin."""

    def __init__(self, texts: list[str], unit: str):
        lengths = np.array([len(t) for t in texts], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        self.matrix = WaveletMatrix(character_classes(points, self.bounds[:-1][lengths > 0]))
        self.classes = UNIT_CLASSES[unit]
        self.first = self._begun(self.bounds[:-1])
        self.units = self._begun(self.bounds[1:]) - self.first

    def _begun(self, stop: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, stop) for c in self.classes)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Characters in the first ``units`` units of every text.

        What precedes the first unit belongs to it; all units are the whole text.
        """
        low, high = self.bounds[:-1].copy(), self.bounds[1:].copy()
        wanted = self.first + units
        while (open_ := low < high).any():  # last position with at most that many units before it
            middle = (low + high + 1) // 2
            enough = self._begun(middle) <= wanted
            low = np.where(open_ & enough, middle, low)
            high = np.where(open_ & ~enough, middle - 1, high)
        return np.where(units > 0, low - self.bounds[:-1], 0)


def _checked(marks) -> tuple[str, str, str]:
    prefix, suffix, middle = marks
    for mark in marks:
        if len(mark) < 2 or any(m[1:].count(mark[0]) or m[:-1].count(mark[-1]) for m in marks):
            raise ValueError("marks need a first and a last character that stand nowhere else in them")
    if len({*marks}) < 3:
        raise ValueError("marks must differ")
    return prefix, suffix, middle


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20, marks=MARKS) -> DataFrame:
    """Add the rearranged text and how it was cut.

    ``docs`` needs ``doc_id`` and ``text``.  All columns are kept, except
    that those named in ``ADDED`` are replaced: ``n_units``, ``form``
    (``plain``, ``psm``: prefix, suffix, middle, or ``spm``: suffix, prefix,
    middle), ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``formatted``.  The choices depend on ``seed`` and ``doc_id`` alone, so
    repeated rows are cut alike, and rows without an id alike too.

    A text stays plain if it is null, empty or contains a mark, and else
    with ``plain_percent``.  A null text is formatted as an empty one.
    """
    prefix_mark, suffix_mark, middle_mark = _checked(marks)
    names = [f.split()[0] for f in ADDED.split(", ")]
    kept = [c for c in docs.columns if c.lower() not in names]
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))

    def rearranged(text, form, prefix, middle):
        if form == "plain":
            return text
        head, body, tail = text[:prefix], text[prefix:prefix + middle], text[prefix + middle:]
        if form == "psm":
            return "".join((prefix_mark, head, suffix_mark, tail, middle_mark, body))
        return "".join((suffix_mark, tail, prefix_mark, head, middle_mark, body))

    def cut(batches):
        for batch in batches:
            for lo, hi in slices(batch["_text"]):
                part = batch.slice(lo, hi - lo)
                texts = [t or "" for t in part["_text"].to_pylist()]
                draw = np.array(part["_draws"].to_pylist(), np.int64).reshape(-1, 4)
                cutter = Cutter(texts, unit)
                ends = np.sort(draw[:, :2] % (cutter.units + 1)[:, None], axis=1)
                prefix = cutter.cut(ends[:, 0])
                middle = cutter.cut(ends[:, 1]) - prefix
                marked = np.array([not t or any(m in t for m in marks) for t in texts], bool)
                plain = marked | (draw[:, 2] % 100 >= 100 - plain_percent)
                form = np.where(plain, "plain", np.where(draw[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
                formatted = [rearranged(*row) for row in zip(texts, form, prefix.tolist(), middle.tolist())]
                added = [pa.array(cutter.units, pa.int64()), pa.array(form.tolist(), pa.string()),
                         pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain),
                         pa.array(formatted, pa.string())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *added], names=[*kept, *names])

    quoted = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*quoted).schema
    for field in ADDED.split(", "):
        schema = schema.add(*field.split())
    return docs.select(*quoted, F.col("text").alias("_text"), draws.alias("_draws")).mapInArrow(cut, schema)


def restored(formatted: Column, form: Column, marks=MARKS) -> Column:
    """The original text, rebuilt from its rearranged form alone."""
    _checked(marks)
    parts = F.split(formatted, "|".join(f"\\Q{m}\\E" for m in marks))
    head, tail = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", formatted).otherwise(F.concat(head, parts[3], tail))
