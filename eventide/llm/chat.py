"""Formatting conversations for training from a declarative template.

A finite-state machine over the roles walks each conversation's turns, checks
their order and emits text segments: the marks around a turn, and its text.  Each
segment says whether the model is to learn it (the loss flag).  Control strings
inside texts are escaped, so that formatted text reads back into its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.session import ship_package


@dataclass(frozen=True)
class Template:
    """How turns are written and in which order they may come.

    ``marks`` gives the strings before and after a role's text.  Roles without
    marks are written with ``other``: before the role's name, between it and the
    text, and after the text.  ``order`` gives the states of the machine: for each,
    the roles it accepts and the state that follows.  Texts of ``learned`` roles
    carry the loss flag.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    order: dict[str, dict[str, str]]
    final: frozenset[str]
    learned: frozenset[str]
    start: str = "start"
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        controls = sorted({m for pair in self.marks.values() for m in pair} | set(self.other))
        object.__setattr__(self, "controls", tuple(controls))
        for a in controls:
            if len(a) < 2 or "\\" in a:
                raise ValueError(f"control string {a!r} needs two characters at least, none a backslash")
            for b in controls:
                if a != b and a in b or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)) + (a != b)) if n < len(a)):
                    raise ValueError(f"control strings {a!r} and {b!r} overlap")

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern, re.Pattern]:
        inner = "|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in self.controls)
        escaped = "|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in self.controls)
        return re.compile(inner), re.compile(escaped), re.compile("|".join(map(re.escape, self.controls)))

    def escape(self, text: str) -> str:
        """Break control strings with a backslash after their first character; one
        that is broken already gets another, so that nothing is lost."""
        return self._patterns[0].sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub("", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as ``(text, loss)`` segments."""
        body = (self.escape(text), role in self.learned)
        if role in self.marks:
            before, after = self.marks[role]
            return [(before, False), body, (after, False)]
        opening, between, after = self.other
        return [(opening + self.escape(role) + between, False), body, (after, False)]

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Turns ``(role, text)`` of a formatted text."""
        starts = {before: role for role, (before, _) in self.marks.items()}
        parts, at, turns = self._patterns[2], 0, []
        while at < len(text):
            opening = parts.match(text, at)
            role, at = starts.get(opening[0]), opening.end()
            if role is None:
                middle = parts.search(text, at)
                role, at = self.unescape(text[at:middle.start()]), middle.end()
            closing = parts.search(text, at)
            turns.append((role, self.unescape(text[at:closing.start()])))
            at = closing.end()
        return turns


# Instruction turns in brackets; the model learns what the assistant says.
INSTRUCTIONS = Template(
    marks={"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
    order={"start": {"system": "open", "user": "asked"}, "open": {"user": "asked"},
           "asked": {"assistant": "answered"}, "answered": {"user": "asked"}},
    final=frozenset({"answered"}),
    learned=frozenset({"assistant"}),
)

SEGMENTS = "conv_id long, position long, segment int, text string, loss boolean, state string"
INVALID = "invalid"


def emit_segments(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    """Run the machine over turns sorted by conversation, carrying its state across
    batches; a conversation is never held whole."""
    conv, position, state = object(), 0, template.start
    for batch in batches:
        rows = []
        for new, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if new != conv:
                conv, position, state = new, 0, template.start
            state = template.order.get(state, {}).get(role, INVALID)
            rows += [(conv, position, k, part, loss, state)
                     for k, (part, loss) in enumerate(template.segments(role or "", text or ""))]
            position += 1
        types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.string()]
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         [f.split()[0] for f in SEGMENTS.split(", ")])


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Formatted conversations as segments, in order: ``conv_id, position`` (of the
    turn), ``segment`` (within it), ``text, loss, state``.

    Takes ``conv_id, turn, role, text`` (other columns are ignored).  The texts of a
    conversation's segments, joined, are its formatted text.  ``state`` is the
    machine's state after the turn: ``invalid`` from the first turn that may not
    follow, and a conversation is complete if its last state is one of
    ``template.final``.  Null roles and texts count as empty, and a null role is
    invalid; turns with equal numbers are ordered by role and text, and repeated rows
    are turns of their own; no turns give no segments.

    Segments leave each task in the order of the conversation, so that a following
    narrow step can read conversations from start to end without another sort.
    """
    ship_package(turns.sparkSession)
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(lambda b: emit_segments(b, template), SEGMENTS)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, valid boolean")


def digest_segments(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    """Read formatted turns back and digest each conversation, turn after turn."""
    names = [f.split()[0] for f in DIGESTS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    conv = turn = None
    parts, done = [], []

    def close_turn():
        for role, text in template.parse("".join(parts)):
            turns.update(f"{role}\n{text}\n".encode())
            counts[0] += 1

    def close():
        close_turn()
        done.append((conv, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2], state in template.final))

    for batch in batches:
        for new, position, _, text, loss, now in zip(*(c.to_pylist() for c in batch.columns)):
            if (new, position) != (conv, turn):
                if turn is not None and new != conv:
                    close()
                elif turn is not None:
                    close_turn()
                if turn is None or new != conv:
                    turns, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                conv, turn, parts = new, position, []
            parts.append(text)
            state = now
            counts[2] += len(text)
            if loss:
                plain = template.unescape(text)
                learned.update(plain.encode())
                counts[1] += len(plain)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done = []
    if turn is not None:
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format conversations and report what their formatted text says.

    One row per conversation: ``n_turns`` and ``turns_sha256`` (role and text of every
    turn, a line end after each) as parsed back, ``loss_chars`` and ``loss_sha256`` of
    the text under the loss flag without its escapes, ``formatted_chars``, and
    ``valid``: whether the turns follow the template's order to a final state.  Both
    steps are narrow, so each task reads the segments in the order it wrote them.
    """
    return format_conversations(turns, template).mapInArrow(lambda b: digest_segments(b, template), DIGESTS)
