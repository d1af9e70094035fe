"""Format conversations for training and mask the assistant's words.

The template is a black box: a function from a list of turns to a string.
It is rendered for successive prefixes of a conversation, and what a turn adds
to the output is that turn's span.  A template that changes earlier output
when a turn is added rewrites history; no mask can be right for it, so it
is reported (``rewrites``) and its spans are left empty.

A conversation of any length is read as a stream in turn order.  A template
may depend on all earlier turns, so it is given the whole prefix each time.
One that is marked ``turn_independent``, like the built-in one, is rendered
inside windows of ``WINDOW`` turns that begin with the turn before, so the
work grows with the length of the conversation, not its square.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[list[Turn]], str]

# Marks of the built-in template.  "~" begins an escape inside texts, so no
# text can contain a mark, whatever it says.
OPEN, BODY, CLOSE = "[INST:", "]", "</s>"
_ESCAPES = {"~": "~0", "[": "~1", "]": "~2", "<": "~3"}
_PLAIN = {escape: char for char, escape in _ESCAPES.items()}
_SPECIAL = re.compile(r"[~\[\]<]")
_TURN = re.compile(r"\[INST:([^\]]*)\]([^<]*)</s>")


def escape(text: str) -> str:
    return _SPECIAL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub("~[0-3]", lambda m: _PLAIN[m[0]], text)


def turn_independent(template: Template) -> Template:
    """Mark a template whose output for a turn doesn't depend on other turns."""
    template.turn_independent = True
    return template


@turn_independent
def marked_turns(turns: list[Turn]) -> str:
    """Built-in template: every turn between marks, control strings escaped."""
    return "".join(f"{OPEN}{escape(t.role)}{BODY}{escape(t.text)}{CLOSE}" for t in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns in an output of the built-in template."""
    return [Turn(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def added_text(before: str, after: str) -> str | None:
    """What a further turn added, or None if earlier output changed."""
    return after[len(before):] if after.startswith(before) else None


def format_turns(turns, template: Template = marked_turns, window: int = WINDOW):
    """(turn, added text) for a stream of turns; None from the turn that
    changed history.  ``window`` holds for turn-independent templates."""
    alone = getattr(template, "turn_independent", False)
    held: list[Turn] = []
    rendered: str | None = ""
    for turn in turns:
        if rendered is None:
            yield turn, None
            continue
        if alone and len(held) >= window:
            held = held[-1:]
            rendered = template(held)
        held.append(turn)
        output = template(held)
        added = added_text(rendered, output)
        yield turn, added
        rendered = None if added is None else output


def answer_range(added: str) -> tuple[int, int]:
    """Where the text of a turn lies in what the built-in template added."""
    start = added.index(BODY) + len(BODY)
    return start, len(added) - len(CLOSE)


def text_range(added: str, earlier: list[Turn], turn: Turn, template: Template, at: int) -> tuple[int, int]:
    """Where the text of a turn lies in what any template added for it.

    The turn is rendered with two other texts as well: what all three outputs
    begin and end with is the template's own.  ``at`` is the length of the
    output for the ``earlier`` turns.
    """
    outputs = [added, *(template([*earlier, turn._replace(text=text)])[at:] for text in "01")]
    start = len(commonprefix(outputs))
    return start, len(added) - len(commonprefix([output[start:][::-1] for output in outputs]))


class _Digest:
    """Running digests of one conversation, read back from its formatted text."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss, self.rewrites = hashlib.sha256(), hashlib.sha256(), False

    def add(self, added: str | None) -> None:
        if added is None:
            self.rewrites = True
            return
        for turn in read_turns(added):
            self.n_turns += 1
            self.turns.update(f"{turn.role}\n{turn.text}\n".encode("utf-8", "surrogatepass"))
            if turn.role == "assistant":
                start, end = answer_range(added)
                answer = unescape(added[start:end])
                self.loss_chars += len(answer)
                self.loss.update(answer.encode("utf-8", "surrogatepass"))
        self.formatted_chars += len(added)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars, self.rewrites)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns of a conversation together and in order, sorted on disk if need be."""
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, the ``formatted``
    text that the turn adds, and ``loss_start`` and ``loss_end``, the part of
    it to learn from: an assistant's text, with any template (empty for other
    roles).  Joined in turn order, the parts are the formatted conversation.

    Null roles and texts are empty.  Turns that repeat a number are ordered by
    role and text, and a null conv_id is a conversation of its own.  With a
    template that rewrites history ``formatted`` is null from that turn.
    """

    alone = getattr(template, "turn_independent", False)

    def run(batches):
        for conv_id, rows in _conversations(batches):
            numbers: list = []
            earlier: list[Turn] = []  # stays empty if the template doesn't need them
            length = 0

            def turns(rows=rows, numbers=numbers):
                for number, turn in rows:
                    numbers.append(number)
                    yield turn

            out = []
            for turn, added in format_turns(turns(), template):
                start, end = 0, 0
                if turn.role == "assistant" and added is not None:
                    start, end = text_range(added, earlier, turn, template, length)
                if not alone and added is not None:
                    earlier.append(turn)
                    length += len(added)
                out.append((conv_id, numbers.pop(), turn.role, added, start, end))
                if len(out) == 1000:
                    yield _batch(out, TURN_COLUMNS)
                    out = []
            yield _batch(out, TURN_COLUMNS)

    return _in_order(conversations).mapInArrow(run, _ddl(TURN_COLUMNS))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of the text under
    the loss mask, both read back from the formatted output."""

    def run(batches):
        out = []
        for conv_id, rows in _conversations(batches):
            digest = _Digest(conv_id)
            for _, added in format_turns(turn for _, turn in rows):
                digest.add(added)
            out.append(digest.row())
            if len(out) == 1000:
                yield _batch(out, DIGEST_COLUMNS)
                out = []
        yield _batch(out, DIGEST_COLUMNS)

    return _in_order(conversations).mapInArrow(run, _ddl(DIGEST_COLUMNS))


TURN_COLUMNS = {"conv_id": "long", "turn": "long", "role": "string", "formatted": "string", "loss_start": "long",
                "loss_end": "long"}
DIGEST_COLUMNS = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long",
                  "loss_sha256": "string", "formatted_chars": "long", "rewrites": "boolean"}
_ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _batch(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[] for _ in columns]
    return pa.RecordBatch.from_arrays([pa.array(v, _ARROW[k]) for v, k in zip(values, columns.values())],
                                      names=list(columns))


def _conversations(batches):
    """(conv_id, turns) in order; the turns are a stream to be used up first."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))))
    ahead = next(rows, None)
    while ahead is not None:
        conv_id = ahead[0]

        def turns():
            nonlocal ahead
            while ahead is not None and ahead[0] == conv_id:
                _, number, role, text = ahead
                ahead = next(rows, None)
                yield number, Turn(role, text)

        yield conv_id, turns()
