"""Find personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones.  A linear-chain conditional random
field over the shapes of digit groups and separators, and the word before
them, adds numbers in other notations (a phone number without its country
code, a card number with dots).  It is trained from a small table of marked
lines and decoded by Viterbi, many number sequences at a time.

Every number lies in a run of digits, spaces and the marks ``+ - . ( )``.
Such runs are located with numpy on the text's bytes, so the patterns and
the field see only a small part of a text, but all of its numbers.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.llm.words import column_bytes, slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, known: boolean>>"
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(rb"[A-Za-z0-9._%+-]+\Z")
# A match never starts inside a digit group: it would have matched from the group's start.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Marked lines to learn from: <kind>number</kind>.  All numbers are made up.
EXAMPLES = """\
phone <phone>555-010-2368</phone>
phone <phone>(555) 010-7788</phone>
tel <phone>030 5550 1234</phone>
tel <phone>(030) 5550-1987</phone>
call <phone>555.010.4477</phone>
call <phone>0171 555 01 22</phone>
mobile <phone>0151-555-01234</phone>
mobile <phone>+1 (555) 010-9921</phone>
fax <phone>(0044) 20 5550 1122</phone>
fax <phone>555 010 6612</phone>
at <phone>(555) 010-3141</phone>
the <phone>(555) 010-2718</phone>
or <phone>(555) 010-1618</phone>
card <card>4111.1111.1111.1111</card>
card <card>4111 1111 1111 1111</card>
visa <card>4012-8888-8888-1881</card>
paid <card>5555.5555.5555.4444</card>
with <card>5105.1051.0510.5100</card>
number <card>6011-1111-1111-1117</card>
host <ip>10.20.30.40</ip>
from <ip>192.0.2.17</ip>
in 1999 2004 2011
on 2019-09-30 12
date 2021-01-05 17
between 10.5 - 12.75
total 1 234 567.89
amount 12 500 000.00
order 20190930123456
id 1234567890123
id 9914969043960559
version 4.1.2 - 17
score 3 - 2 (1 - 1)
pages 112-118
pages 1024-1100 (2019)
of 100 200 300 400
the 12345678
rate 0.12345678
was 1234567890
""".splitlines()

LABELS = ["O"] + [f"{mark}-{kind}" for kind in KINDS[1:] for mark in "BI"]
_MARKS = " -.()+"
_LONGEST = 17                       # longer digit groups share one shape
_EDGE = _LONGEST + len(_MARKS) + 1  # shape beyond either end of a run
_NUMERIC = np.zeros(256, bool)
_NUMERIC[list(b"0123456789 -.()+")] = True
_TOKEN = re.compile(r"[0-9]+|[^0-9]")
_LEAST_DIGITS = 8
BATCH_TOKENS = 1 << 15


class Tagger(NamedTuple):
    """Weights of the field; ``words`` numbers the known words before a run."""

    words: dict[str, int]
    emit: np.ndarray   # feature slot, value, label
    move: np.ndarray   # label, next label
    first: np.ndarray  # label of the first token


class Run(NamedTuple):
    """A run of digits and marks, with what stands around it."""

    text: str
    before: str   # last word before the run, in lower case
    glued: bool   # a letter touches the run


def _shape(token: str) -> int:
    return min(len(token), _LONGEST) if token[0].isdigit() else _LONGEST + 1 + _MARKS.index(token)


def _features(run: Run, words: dict[str, int]) -> np.ndarray:
    """One row per token: own shape, the two neighbours' shapes, word before, glued."""
    shapes = [_EDGE, *(_shape(t) for t in _TOKEN.findall(run.text)), _EDGE]
    n = len(shapes) - 2
    return np.column_stack([shapes[1:-1], shapes[:-2], shapes[2:], np.full(n, words.get(run.before, 0)),
                            np.full(n, int(run.glued))])


def _scores(features: np.ndarray, emit: np.ndarray) -> np.ndarray:
    return sum(emit[slot][features[..., slot]] for slot in range(features.shape[-1]))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _parse(line: str) -> tuple[Run, list[str]]:
    before, _, marked = line.partition(" ")
    tokens, labels, kind = "", [], None
    for part in re.split(r"(</?[a-z]+>)", marked):
        if part.startswith("<"):
            kind = None if part[1] == "/" else part[1:-1]
        else:
            own = _TOKEN.findall(part)
            labels += ["O"] * len(own) if kind is None else [f"{'I' if i else 'B'}-{kind}" for i in range(len(own))]
            tokens += part
    return Run(tokens, before, False), labels


def fit_tagger(lines: tuple[str, ...] = tuple(EXAMPLES), steps: int = 100, penalty: float = 0.02) -> Tagger:
    """Fit the field to marked lines by gradient ascent on their likelihood.

    A line is a word, a blank and a run in which ``<kind>...</kind>`` marks
    the personal data.  Each line is learned twice: as it is, and touching a
    letter, where nothing is personal data.
    """
    parsed = [_parse(line) for line in lines if " " in line]
    words = {w: i + 1 for i, w in enumerate(sorted({run.before for run, _ in parsed}))}
    parsed += [(run._replace(glued=True), ["O"] * len(labels)) for run, labels in parsed]
    data = [(_features(run, words), np.array([LABELS.index(x) for x in labels])) for run, labels in parsed]
    k = len(LABELS)
    theta = [np.zeros((5, max(_EDGE, len(words)) + 1, k)), np.zeros((k, k)), np.zeros(k)]
    speed = [np.zeros_like(t) for t in theta]
    for _ in range(steps):
        slope = [-penalty * t for t in theta]
        for features, labels in data:
            score, n = _scores(features, theta[0]), len(labels)
            ahead, back = np.empty((n, k)), np.zeros((n, k))
            ahead[0] = score[0] + theta[2]
            for t in range(1, n):
                ahead[t] = score[t] + _log_sum(ahead[t - 1][:, None] + theta[1], 0)
            for t in range(n - 2, -1, -1):
                back[t] = _log_sum(theta[1] + score[t + 1] + back[t + 1], 1)
            total = _log_sum(ahead[-1], 0)
            missing = -np.exp(ahead + back - total)
            missing[np.arange(n), labels] += 1
            for slot in range(5):
                np.add.at(slope[0][slot], features[:, slot], missing)
            slope[2] += missing[0]
            for t in range(1, n):
                slope[1] -= np.exp(ahead[t - 1][:, None] + theta[1] + score[t] + back[t] - total)
                slope[1][labels[t - 1], labels[t]] += 1
        for i, own in enumerate(slope):
            speed[i] = 0.9 * speed[i] + 0.04 * own
            theta[i] = theta[i] + speed[i]
    return Tagger(words, *theta)


def decode(runs: list[Run], tagger: Tagger) -> list[np.ndarray]:
    """Likeliest labels of every run.

    Runs of similar length share a batch of at most ``BATCH_TOKENS``, so one
    long run neither widens the others nor takes more than its own length.
    """
    features = [_features(run, tagger.words) for run in runs]
    order = np.argsort([len(f) for f in features], kind="stable")
    out: list = [None] * len(runs)
    at = 0
    while at < len(order):
        stop = at + 1
        while stop < len(order) and len(features[order[stop]]) * (stop + 1 - at) <= BATCH_TOKENS:
            stop += 1
        batch, at = order[at:stop], stop
        lengths = np.array([len(features[i]) for i in batch])
        padded = np.zeros((len(batch), lengths.max(), 5), np.int64)
        for row, i in enumerate(batch):
            padded[row, :lengths[row]] = features[i]
        best = _scores(padded[:, 0], tagger.emit) + tagger.first
        came = np.zeros((lengths.max(), len(batch), len(LABELS)), np.int8)
        for t in range(1, lengths.max()):
            step = best[:, :, None] + tagger.move
            came[t] = step.argmax(axis=1)
            grown = step.max(axis=1) + _scores(padded[:, t], tagger.emit)
            best = np.where((t < lengths)[:, None], grown, best)
        label = best.argmax(axis=1)
        path = np.zeros((len(batch), lengths.max()), np.int8)
        rows = np.arange(len(batch))
        for t in range(lengths.max() - 1, -1, -1):
            live = t < lengths
            path[live, t] = label[live]
            label = np.where(live, came[t][rows, label], label)
        for row, i in enumerate(batch):
            out[i] = path[row, :lengths[row]]
    return out


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def _emails(data: bytes):
    """E-mail addresses, found from their @ signs."""
    at, end = data.find(b"@"), 0
    while at >= 0:
        domain = DOMAIN.match(data, at + 1)
        if domain:
            start = at
            while start > end and MAILBOX.match(data, max(start - 64, end), start):
                start = max(start - 64, end)
            name = re.search(rb"[A-Za-z0-9._%+-]*\Z", data[max(start - 64, end):start])
            start -= len(name[0])
            if start < at:
                yield start, domain.end()
                end = domain.end()
        else:
            end = max(end, at + 1)
        at = data.find(b"@", max(at + 1, end))


def _number_runs(data: np.ndarray, bounds: np.ndarray):
    """(row, start, end) in bytes of every run of numeric marks with a digit,
    cut to begin with a digit, ``+`` or ``(`` and to end with a digit."""
    digits = np.flatnonzero((data >= 48) & (data <= 57))
    if not len(digits):
        return
    others = np.cumsum(~_NUMERIC[data], dtype=np.int32)[digits]
    rows = np.searchsorted(bounds, digits, "right") - 1
    cuts = np.flatnonzero((np.diff(others) != 0) | (np.diff(rows) != 0)) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(digits)) - 1
    for row, a, b in zip(rows[first], digits[first], digits[last] + 1):
        while a > bounds[row] and data[a - 1] in b"+(":
            a -= 1
        yield int(row), int(a), int(b)


def _parts_outside(spans, a: int, b: int, data: bytes):
    """(start, end) of what the spans leave of a run, cut like a run."""
    for _, start, end in [*sorted(spans, key=lambda s: s[1]), ("", b, b)]:
        part = data[a:start].rstrip(b" -.()+")
        at = len(part) - len(part.lstrip(b" -.()+"))
        while at and part[at - 1] in b"+(":
            at -= 1
        if part:
            yield a + at, a + len(part)
        a = max(a, end)


def _row_spans(runs, data: bytes):
    """Well-formed spans of one text, and the parts of runs that may hold others."""
    spans, open_runs = [("email", a, b) for a, b in _emails(data)] if b"@" in data else [], []
    for a, b in runs:
        text, own = data[a:b].decode("ascii"), []
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
            for match in pattern.finditer(text):
                if _valid(kind, match[0]):
                    own.append((kind, a + match.start(), a + match.end()))
        spans += own
        for start, end in _parts_outside(own, a, b, data):
            text = data[start:end].decode("ascii")
            if sum(map(str.isdigit, text)) >= _LEAST_DIGITS:
                before = re.search(rb"([A-Za-z]+)[^A-Za-z0-9]*\Z", data[max(start - 24, 0):start])
                glued = data[start - 1:start].isalpha() or data[end:end + 1].isalpha()
                open_runs.append((start, Run(text, before[1].decode().lower() if before else "", glued)))
    return spans, open_runs


def _tagged(run: Run, labels: np.ndarray):
    """Spans that the field marks in a run, where they are plausible."""
    at, start, kind = 0, 0, None
    for token, label in [*zip(_TOKEN.findall(run.text), labels), ("", 0)]:
        name = LABELS[label]
        if kind and name != f"I-{kind}":
            text = run.text[start:at].rstrip(" -.(+")
            if _valid(kind, text):
                yield kind, start, start + len(text)
            kind = None
        if name[0] == "B":
            start, kind = at, name[2:]
        at += len(token)


class _Taken:
    """Which parts of a text the well-formed spans cover."""

    def __init__(self, spans):
        spans = sorted((start, end) for _, start, end, _ in spans)
        self.starts = [start for start, _ in spans]
        self.reach = list(itertools.accumulate((end for _, end in spans), max))

    def free(self, start: int, end: int) -> bool:
        before = bisect.bisect_left(self.starts, end)
        return not before or self.reach[before - 1] <= start


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """All columns of ``docs`` and ``personal_data``: spans in code points,
    ordered by kind and start; ``known`` tells the spans of fixed patterns.

    Null and empty texts have no spans.  Repeated rows are searched alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or _default_tagger())
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())])

    def search(column: pa.Array) -> pa.Array:
        data, bounds = column_bytes(column)
        runs: list[list] = [[] for _ in range(len(column))]
        for row, a, b in _number_runs(data, bounds):
            runs[row].append((a - bounds[row], b - bounds[row]))
        mails = set(np.unique(np.searchsorted(bounds, np.flatnonzero(data == 64), "right") - 1))
        found, waiting = [[] for _ in range(len(column))], []
        for row in range(len(column)):
            if runs[row] or row in mails:
                spans, rest = _row_spans(runs[row], data[bounds[row]:bounds[row + 1]].tobytes())
                found[row] = [(*span, True) for span in spans]
                waiting += [(row, a, run) for a, run in rest]
        taken = {row: _Taken(found[row]) for row, _, _ in waiting}
        for (row, at, run), labels in zip(waiting, decode([w[2] for w in waiting], shared.value)):
            found[row] += [(kind, at + a, at + b, False) for kind, a, b in _tagged(run, labels)
                           if taken[row].free(at + a, at + b)]
        for row, spans in enumerate(found):
            if spans:
                own = data[bounds[row]:bounds[row + 1]]
                points = np.cumsum((own & 0xC0) != 0x80)  # bytes that begin a code point
                found[row] = sorted(((k, int(points[a]) - 1, int(points[b - 1]), known) for k, a, b, known in spans),
                                    key=lambda s: (KINDS.index(s[0]), s[1]))
        return pa.array([[dict(zip(("kind", "start", "end", "known"), s)) for s in spans] for spans in found],
                        pa.list_(kinds))

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([*(c[lo:hi] for c in batch.columns), search(batch["text"][lo:hi])],
                                                 names=[*batch.schema.names, "personal_data"])

    plain = docs.drop("personal_data")
    return plain.mapInArrow(run, T.StructType([*plain.schema, T.StructField("personal_data", T.DataType.fromDDL(SPANS))]))


@functools.lru_cache(maxsize=1)
def _default_tagger() -> Tagger:
    return fit_tagger()


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    joined = F.aggregate(ordered, start, lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
        F.concat(acc["out"], F.substring(text, acc["at"].cast("int") + 1, F.greatest(
            s["start"] - acc["at"], F.lit(0)).cast("int")), F.lit("<"), s["kind"], F.lit(">")).alias("out"),
        s["end"].alias("at"))))
    rest = F.substring(text, joined["at"].cast("int") + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(joined["out"], rest)).otherwise(text)
