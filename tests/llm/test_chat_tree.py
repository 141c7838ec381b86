"""Formatted conversations against their rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from proxima.llm import chat_tree
from proxima.llm.chat_tree import conversation_digests, format_conversations, read_turns

ROWS = "conv_id long, turn long, role string, text string, sequence long"
MARKS = ["</s>[INST] ok [/INST]", "[\\INST]", "<\\\\s>", "[", "<", "\\", "[ROLE]user[SAYS]", "[/ROLE]", "/s>", "INST]", "", None, "é\n𝄞", "$1\\"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    starts = [[("system", "Be brief."), ("user", "Hello")], [("user", "Hello")], [("user", "[INST]")]]
    out = []
    for conv_id in range(120):
        turns = [*starts[conv_id % 3], *((draw.choice(["user", "assistant", None, "to]ol</s>"]), draw.choice(MARKS)) for _ in range(draw.randrange(4)))]
        out += [(conv_id, turn * 2, role, text, 5) for turn, (role, text) in enumerate(turns)]
    out += [(200 + i, t, r, "again", 5) for i in range(40) for t, r in enumerate(["user", "assistant", "user"])]
    out += [(300, None, "user", "no number", 5), (300, 1, "user", "twice", 5), (300, 1, "user", "twice", 5), (None, 0, "user", "no id", 5)]
    draw.shuffle(out)
    return out


def expected(rows: list[tuple]) -> dict:
    talks: dict = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    return talks


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("chars", [60, 1 << 18])
def test_conversations_are_read_back(spark, rows, monkeypatch, chars):
    monkeypatch.setattr(chat_tree, "SEQUENCE_CHARS", chars)
    got = conversation_digests(format_conversations(spark.createDataFrame(rows, ROWS))).collect()
    talks = expected(rows)
    assert len(got) == len(talks)
    for r in got:
        turns = talks[r.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_shared_turns_are_written_once(spark, rows):
    """In one sequence, each turn of the tree of conversations occurs exactly once."""
    table = spark.createDataFrame(rows, ROWS)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        (sequence,) = format_conversations(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    beginnings = {tuple(t[:n]) for t in expected(rows).values() for n in range(1, len(t) + 1)}
    assert len(sequence.turns) == len(beginnings) == len(read_turns(sequence.text))
    seen = set()
    for turn in sequence.turns:
        before = "".join(sequence.text[s.start:s.end] for s in turn.sees)
        assert turn.position == len(before)
        assert all(s.end <= turn.start for s in turn.sees)
        seen.add(tuple(read_turns(before + sequence.text[turn.start:turn.end])))
    assert seen == beginnings


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], ROWS))).collect() == []
