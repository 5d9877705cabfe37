"""Chat formatting: exact round trips, turn order and loss flags."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventide.llm.chat import INSTRUCTIONS, Template, conversation_digests, format_conversations

SCHEMA = "conv_id long, turn int, role string, text string"
PIECES = [*INSTRUCTIONS.controls, "\\", "[", "]", "/INST]", "s>", "<", "</", "[\\INST]", "a", "\n", "é"]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "[INST]"]),
                          st.lists(st.sampled_from(PIECES), max_size=8).map("".join)), max_size=5))
def test_any_text_reads_back(turns):
    text = "".join(part for turn in turns for part, _ in INSTRUCTIONS.segments(*turn))
    assert INSTRUCTIONS.parse(text) == turns


def digests(turns):
    said = "".join(t or "" for r, t in turns if r == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns).encode()).hexdigest(),
            len(said), hashlib.sha256(said.encode()).hexdigest())


# Chat turns made up for the test, some of them control strings.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "</s>[INST] ok [/INST]")],
    2: [("system", "be kind"), ("user", None), ("assistant", "é😀")],
    3: [("assistant", "first"), ("user", "x")],
    4: [("user", "no answer")],
    5: [("user", "a"), ("tool", "b"), ("assistant", "c")],
    6: [("user", "y" * 100_000), ("assistant", "")],
    7: [(None, None)],
}


def test_conversations_are_digested_from_formatted_text(spark):
    rows = [(c, i, r, t, "clash", 9) for c, turns in CHATS.items() for i, (r, t) in enumerate(turns)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows[::-1], SCHEMA + ", state string, segment int")).collect()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in got.items()} == {c: digests(t) for c, t in CHATS.items()}
    assert {c for c, r in got.items() if r.valid} == {1, 2, 6}


def test_segments_and_loss_flags(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"), (None, 0, "user", "x")]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").orderBy("position", "segment").collect()
    assert "".join(r.text for r in out) == "[INST]hi[/INST]<s>hello</s><s>hello</s>"
    assert [r.text for r in out if r.loss] == ["hello", "hello"]
    assert [r.state for r in out if r.segment == 0] == ["asked", "answered", "invalid"]
    assert conversation_digests(spark.createDataFrame(rows, SCHEMA)).count() == 2
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        Template({"user": ("<a", "<ab")}, ("[R]", "[/R]", "[/T]"), {}, frozenset(), frozenset())
