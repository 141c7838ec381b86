"""Formats conversations for training, with turns that several of them begin with written once.

Conversations are sorted by the digests of their turns, so those with the same
beginning follow each other and walking through them visits the tree of all
conversations depth first.  Each one only adds the turns in which it differs from
the one before.  The turns are packed into training sequences of bounded length;
where a sequence is full, the next one starts with the shared turns again, as
attention doesn't reach beyond a sequence.

Positions are counted in characters, so that any tokenizer can follow.  Every turn
has the position that it has in its own conversation, and the intervals of the
sequence that it may attend to besides itself.

The template is ``[INST]text[/INST]`` for users, ``text</s>`` for assistants and
``[ROLE]role[SAYS]text[/ROLE]`` for all others.  A control string inside a text gets
a backslash after its first character, one more if it has some already.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.llm.workers import prepare_workers
from proxima.session import materialise

SEQUENCE_CHARS = 1 << 18  # characters of a training sequence, unless one conversation is longer
SEQUENCE_CONVERSATIONS = 4096  # conversations of a training sequence

_CONTROL = r"/?(?:(?:INST|ROLE|SAYS)\]|s>)"
_ESCAPED = re.compile(rf"([\[<]\\*)\\({_CONTROL})")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\]|\[ROLE\](.*?)\[SAYS\](.*?)\[/ROLE\]|(.*?)</s>", re.DOTALL)
_END = "</s>"

_PLAN = (
    "turns array<struct<conv_id: long, turn: long, digest: binary, start: long, end: long, position: long, parent: int>>, "
    "conversations array<struct<conv_id: long, last_turn: int>>"
)
_SEQUENCES = (
    "sequence long, text string, turns array<struct<start: long, end: long, position: long, "
    "sees: array<struct<start: long, end: long>>, loss_end: long>>, conversations array<struct<conv_id: long, last_turn: int>>"
)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]\\*)({_CONTROL})", r"$1\\$2")


def unescape(text: str) -> str:
    """A text as it was before its control strings were escaped."""
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for found in _TURN.finditer(formatted):
        user, role, other, assistant = found.groups()
        named = ("user", user) if user is not None else ("assistant", assistant) if role is None else (unescape(role), other)
        turns.append((named[0], unescape(named[1])))
    return turns


def _formatted_turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    body = _escaped(text)
    piece = (
        F.when(role == "user", F.concat(F.lit("[INST]"), body, F.lit("[/INST]")))
        .when(role == "assistant", F.concat(body, F.lit(_END)))
        .otherwise(F.concat(F.lit("[ROLE]"), _escaped(role), F.lit("[SAYS]"), body, F.lit("[/ROLE]")))
    )
    formatted = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), piece.alias("piece"))
    return formatted.withColumn("digest", F.unhex(F.sha2("piece", 256)))


class _Plan:
    """One training sequence: its turns in depth-first order and the conversations in it."""

    def __init__(self):
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[bytes] = []  # digests of the last conversation
        self.places: list[int] = []  # and where its turns are

    def shared(self, path: list[dict]) -> int:
        """How many turns the conversation shares with the one before."""
        n = 0
        while n < min(len(path), len(self.path)) and path[n]["digest"] == self.path[n]:
            n += 1
        return n

    def has_room(self, path: list[dict]) -> bool:
        size = self.turns[-1]["end"] if self.turns else 0
        added = sum(t["chars"] for t in path[self.shared(path):])
        return not self.turns or (size + added <= SEQUENCE_CHARS and len(self.conversations) < SEQUENCE_CONVERSATIONS)

    def add(self, conv_id: int | None, path: list[dict]) -> None:
        shared = self.shared(path)
        del self.path[shared:], self.places[shared:]
        for turn in path[shared:]:
            start = self.turns[-1]["end"] if self.turns else 0
            parent = self.places[-1] if self.places else -1
            before = self.turns[parent] if self.places else {"position": 0, "start": 0, "end": 0}
            self.path.append(turn["digest"])
            self.places.append(len(self.turns))
            self.turns.append({
                "conv_id": conv_id, "turn": turn["turn"], "digest": turn["digest"], "start": start, "end": start + turn["chars"],
                "position": before["position"] + before["end"] - before["start"], "parent": parent,
            })
        self.conversations.append({"conv_id": conv_id, "last_turn": self.places[-1]})

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"turns": self.turns, "conversations": self.conversations}], schema=schema)


def _plan_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs sorted conversations into sequences."""
    conversation = pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])
    turn = pa.struct([
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("digest", pa.binary()), ("start", pa.int64()), ("end", pa.int64()),
        ("position", pa.int64()), ("parent", pa.int32()),
    ])
    schema = pa.schema([("turns", pa.list_(turn)), ("conversations", pa.list_(conversation))])
    plan = _Plan()
    for batch in batches:
        for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path"), strict=True):
            turns = path.as_py()
            if not plan.has_room(turns):
                yield plan.row(schema)
                plan = _Plan()
            plan.add(conv_id, turns)
    if plan.turns:
        yield plan.row(schema)


def _write_sequence(plan: pa.Table, pieces: pa.Table) -> pa.Table:
    """Fills a planned sequence with its texts and says what each turn may see."""
    turn = pa.struct([
        ("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
        ("sees", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("loss_end", pa.int64()),
    ])
    texts = dict(zip(pieces["digest"].to_pylist(), pieces["piece"].to_pylist(), strict=True))
    turns, written = [], []
    for planned in plan["turns"][0].as_py():
        piece = texts[planned["digest"]]
        sees: list[dict] = []
        if planned["parent"] >= 0:
            before = turns[planned["parent"]]
            sees = list(before["sees"])
            if sees and sees[-1]["end"] == before["start"]:
                sees[-1] = {"start": sees[-1]["start"], "end": before["end"]}
            else:
                sees.append({"start": before["start"], "end": before["end"]})
        answers = not piece.startswith(("[INST]", "[ROLE]"))
        loss_end = planned["end"] - len(_END) if answers else planned["start"]
        turns.append({c: planned[c] for c in ("start", "end", "position")} | {"sees": sees, "loss_end": loss_end})
        written.append(piece)
    return pa.table({
        "sequence": plan["sequence"], "text": ["".join(written)], "turns": pa.array([turns], pa.list_(turn)), "conversations": plan["conversations"],
    })


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Training sequences that hold every conversation, shared beginnings once.

    ``conversations`` has a row for each turn: ``conv_id`` and ``turn`` (whole
    numbers), ``role`` and ``text``; other columns are ignored.  A null role or text
    is empty, rows without a ``conv_id`` are one conversation, turns with the same
    number follow each other in a fixed order, and repeated rows are turns of their
    own.  Without rows there are no sequences.

    Returns ``sequence``, its ``text``, its ``turns`` and its ``conversations``.  A turn
    lies from ``start`` to ``end``; ``position`` is that of its first character in its
    conversation, ``sees`` are the intervals of earlier turns, and text from
    ``start`` to ``loss_end`` is what a model learns to answer.  A conversation is its
    ``conv_id`` and the index of its ``last_turn``.

    A task holds one conversation's digests, or the texts of one sequence.
    """
    prepare_workers(conversations.sparkSession)
    pieces = _formatted_turns(conversations)
    step = F.struct("turn", "digest", F.length("piece").cast("long").alias("chars"))
    paths = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("path"))
    order = ["digests", "conv_id"]
    sorted_paths = paths.withColumn("digests", F.transform("path", lambda t: t["digest"])).repartitionByRange(*order).sortWithinPartitions(*order)
    planned = sorted_paths.select("conv_id", "path").mapInArrow(_plan_sequences, _PLAN)
    plan = materialise(planned.select(F.monotonically_increasing_id().alias("sequence"), "*"), "chat-plan")

    wanted = plan.select("sequence", F.explode("turns").alias("t")).select(
        "sequence", F.col("t.conv_id").alias("source_id"), F.col("t.turn").alias("source_turn"), F.col("t.digest").alias("source_digest")
    ).distinct()
    is_source = (
        (F.col("digest") == F.col("source_digest")) & F.col("conv_id").eqNullSafe(F.col("source_id")) & F.col("turn").eqNullSafe(F.col("source_turn"))
    )
    texts = pieces.join(wanted, is_source).select(F.col("sequence").alias("text_of"), "digest", "piece")
    return plan.groupBy("sequence").cogroup(texts.groupBy("text_of")).applyInArrow(_write_sequence, _SEQUENCES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            text, turns = batch.column("text")[i].as_py(), batch.column("turns")[i].as_py()
            starts = [t["start"] for t in turns]
            known: dict[int, dict] = {}
            rows = []
            for conversation in batch.column("conversations")[i].as_py():
                last = conversation["last_turn"]
                if last not in known:
                    spans = [*turns[last]["sees"], {"start": turns[last]["start"], "end": turns[last]["end"]}]
                    formatted = "".join(text[s["start"]:s["end"]] for s in spans)
                    inside = [t for s in spans for t in turns[bisect_left(starts, s["start"]):bisect_left(starts, s["end"])]]
                    loss = "".join(unescape(text[t["start"]:t["loss_end"]]) for t in inside)
                    said = read_turns(formatted)
                    known[last] = {
                        "n_turns": len(said),
                        "turns_sha256": hashlib.sha256("".join(f"{role}\n{body}\n" for role, body in said).encode()).hexdigest(),
                        "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(formatted),
                    }
                rows.append({"conv_id": conversation["conv_id"]} | known[last])
            yield pa.RecordBatch.from_pylist(rows)


def conversation_digests(sequences: DataFrame) -> DataFrame:
    """Reads every conversation back from the training sequences and returns sizes and digests.

    ``turns_sha256`` covers role and text of each turn, each with a line feed after it;
    ``loss_sha256`` covers all text that a model learns to answer.
    """
    return sequences.mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
