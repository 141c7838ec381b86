"""A hidden Markov language model over whole corpora.

Words are counted over all training texts.  The commonest ones, a fixed number,
are the model's symbols; all others are one symbol more, and which of them it is
follows their own counts.  Latent states are trained by Baum-Welch: every round
takes the expected counts of all training texts, each as one whole chain, and
sums them over all partitions.  A text's probability is computed exactly by the
scaled forward recursion.

Counts of rare words are never gathered anywhere: texts send the rare words that
they hold to the counts by a join.  As no rare word is common, no key is hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.words import hash_words, slices
from proxima.llm.workers import prepare_workers
from proxima.session import discard, materialise, write_scratch

SYMBOLS = 1 << 17
STATES = 8
START_BITS = 18
#: Training ends when a round gains less than this many nats a token, or after ``MOST_ROUNDS``.
LEAST_GAIN = 2e-3
MOST_ROUNDS = 64
#: Long texts are cut into pieces of this many tokens that are worked on side by side.
PIECE = 1024
TRAIN_TOKENS = 1_000_000
#: A task takes about this many tokens, as each sends counts for all the symbols that it saw.
TASK_TOKENS = 16_000_000
#: Rows of expected counts that travel together.
BLOCK = 1024
SCORE_TOKENS = 2_000_000
HELD_WORDS = 2_000_000
#: Weight, in tokens, of the average word in a word's share of the states.
PRIOR_TOKENS = 2.0

#: Stands for the end of a text among the word hashes.
END = np.uint64(0x454E44)

_SUM = np.ones((STATES, STATES), dtype=np.float32)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text with its end token, and where each text begins."""
    found = hash_words(column)
    return np.insert(found.hashes, found.first[1:], END), found.first + np.arange(len(found.first))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts, size = [], [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        return distinct, np.bincount(place, np.concatenate(counts)).astype(np.int64)

    for batch in batches:
        for part in slices(batch):
            own, n = np.unique(tokens(part.column("text"))[0], return_counts=True)
            words.append(own)
            counts.append(n)
            size += len(own)
            if size > HELD_WORDS:
                own, n = merged()
                yield pa.record_batch({"word": pa.array(own.view(np.int64)), "n": pa.array(n)})
                words, counts, size = [], [], 0
    if words:
        own, n = merged()
        yield pa.record_batch({"word": pa.array(own.view(np.int64)), "n": pa.array(n)})


class Vocabulary(NamedTuple):
    """The commonest words by hash, their counts, and totals over all words and the rare ones.

    ``starts`` says where the words with each value of the first ``START_BITS`` bits begin.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    rare_tokens: int
    rare_types: int
    starts: np.ndarray

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in ``words``; the number of words for a rare or unknown one."""
        first_bits = (hashes >> np.uint64(64 - START_BITS)).astype(np.int64)
        place, after = self.starts[first_bits], self.starts[first_bits + 1]
        found = np.full(len(hashes), len(self.words), dtype=np.int32)
        sought = np.flatnonzero(place < after)
        while len(sought):
            here = place[sought]
            hit = self.words[here] == hashes[sought]
            found[sought[hit]] = here[hit]
            sought = sought[~hit & (here + 1 < after[sought])]
            place[sought] += 1
        return found


class HiddenMarkovModel(NamedTuple):
    """Start, transition and emission probabilities; ``emit`` has a row per symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class _Pieces(NamedTuple):
    """Texts cut into pieces, the longest first: where they begin, their sizes and their numbers in their texts.

    ``place`` says where the pieces, text after text, are in this order, and
    ``alive`` how many of them have a token at each step.
    """

    begin: np.ndarray
    size: np.ndarray
    number: np.ndarray
    place: np.ndarray
    alive: np.ndarray


def _pieces(after: np.ndarray) -> _Pieces:
    """Cuts texts that end before the positions ``after``."""
    first = np.concatenate([[0], after[:-1]])
    n = -(-(after - first) // PIECE)
    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = np.repeat(first, n) + number * PIECE
    size = np.minimum(np.repeat(after, n) - begin, PIECE)
    order = np.argsort(-size, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    alive = np.searchsorted(-size[order], -np.arange(size.max()), side="left")
    return _Pieces(begin[order], size[order], number[order], place, alive)


def _borders(pieces: _Pieces, symbols: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each piece gets from the rest of its text: the states before it, and the weight of what follows."""
    before = np.tile(start, (len(pieces.size), 1))
    behind = np.ones_like(before)
    number = pieces.number[pieces.place]
    later = np.flatnonzero(number)
    if not len(later):
        return before, behind
    chained = np.sort(pieces.place[np.union1d(later, later - 1)])
    begin, size = pieces.begin[chained], pieces.size[chained]
    through = np.where(pieces.number[chained, None, None] > 0, move, np.eye(STATES, dtype=np.float32))
    through *= emit.take(symbols[begin], axis=0)[:, None]
    for t in range(1, size[0]):
        n = int(np.searchsorted(-size, -t, side="left"))
        ahead = (through[:n].reshape(-1, STATES) @ move).reshape(n, STATES, STATES)
        ahead *= emit.take(symbols[begin[:n] + t], axis=0)[:, None]
        if t % 4 == 0:
            ahead /= ahead.reshape(n, -1).max(axis=1)[:, None, None]
        through[:n] = ahead
    row = np.zeros(len(pieces.size), dtype=np.int64)
    row[chained] = np.arange(len(chained))
    later = later[np.argsort(number[later], kind="stable")]
    steps = np.split(later, np.flatnonzero(np.diff(number[later])) + 1)
    for now in steps:
        last, own = pieces.place[now - 1], pieces.place[now]
        found = np.einsum("ni,nij->nj", before[last], through[row[last]])
        before[own] = found / found.sum(axis=1, keepdims=True)
    for now in reversed(steps):
        last, own = pieces.place[now - 1], pieces.place[now]
        found = np.einsum("nij,nj->ni", through[row[own]], behind[own])
        behind[last] = found / found.max(axis=1, keepdims=True)
    return before, behind


def expected_counts(model: HiddenMarkovModel, symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions of whole texts under the model, and their log likelihood.

    ``symbols`` are the texts one after the other, each closed by ``end``.
    """
    start, move = model.start.astype(np.float32), model.move.astype(np.float32)
    highest = model.emit.max(axis=1, keepdims=True)
    emit = np.ascontiguousarray(model.emit / highest, dtype=np.float32)
    likelihood = float(np.log(highest[:, 0]) @ np.bincount(symbols, minlength=len(emit)))
    pieces = _pieces(np.flatnonzero(symbols == end) + 1)
    before, behind = _borders(pieces, symbols, start, move, emit)
    opening = pieces.number == 0
    shown = [symbols[pieces.begin[:n] + t] for t, n in enumerate(pieces.alive)]
    forward, last = [], np.empty_like(before)
    for t, n in enumerate(pieces.alive):
        ahead = forward[-1][:n] @ move if t else np.where(opening[:, None], start, before @ move)
        ahead *= emit.take(shown[t], axis=0)
        total = ahead @ _SUM
        likelihood += float(np.log(total[:, 0]).sum(dtype=np.float64))
        ahead /= total
        forward.append(ahead)
        last[:n] = ahead
    behind /= (last * behind) @ _SUM
    moves, states, backward = np.zeros((STATES, STATES)), [None] * len(forward), move.T.copy()
    for t in range(len(forward) - 1, -1, -1):
        n = pieces.alive[t]
        states[t] = forward[t] * behind[:n]
        seen = emit.take(shown[t], axis=0) * behind[:n]
        earlier = forward[t - 1][:n] if t else before[~opening]
        if not t:
            seen = seen[~opening]
        back = seen @ backward
        scale = (earlier * back) @ _SUM
        moves += earlier.T @ (seen / scale)
        if t:
            behind[:n] = back / scale
    starts = states[0][opening].sum(axis=0, dtype=np.float64)
    flat, weights = np.concatenate(shown), np.concatenate(states)
    emits = np.column_stack([np.bincount(flat, weights[:, k], len(emit)) for k in range(STATES)])
    return starts, moves * model.move, emits, likelihood


def fitted(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, frequency: np.ndarray) -> HiddenMarkovModel:
    """The model that fits expected counts, smoothed so that nothing is impossible.

    A word's share of the states is drawn towards the average word's, the more
    the fewer times it was seen; its overall frequency is ``frequency``.
    """
    starts, moves = starts + 1, moves + 1
    usual = (emits.sum(axis=0) + 1) / (emits.sum() + STATES)
    shares = (emits + PRIOR_TOKENS * usual) / (emits.sum(axis=1, keepdims=True) + PRIOR_TOKENS)
    emits = shares * frequency[:, None]
    return HiddenMarkovModel(
        starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0)
    )


def _as_symbols(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Every text as 32-bit symbols."""
    for batch in batches:
        for part in slices(batch):
            hashes, first = tokens(part.column("text"))
            symbols = vocabulary.value.symbols(hashes)
            buffers = [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(symbols)]
            yield pa.record_batch({"symbols": pa.Array.from_buffers(pa.binary(), part.num_rows, buffers)})


def _expect(batches: Iterator[pa.RecordBatch], model, end: int) -> Iterator[pa.RecordBatch]:
    """Expected counts of a task's texts: likelihood, starts, moves and emissions below each other.

    They are sent in blocks of rows, without the rows of symbols that the task didn't see.
    """
    rows = 2 + STATES + len(model.value.emit)
    counts = np.zeros((-(-rows // BLOCK) * BLOCK, STATES))
    for batch in batches:
        column = batch.column("symbols").cast(pa.large_binary())
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1] // 4
        symbols, at = np.frombuffer(column.buffers()[2], dtype=np.int32, count=offsets[-1]), 0
        while at < len(column):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TRAIN_TOKENS, side="right")) - 1)
            starts, moves, emits, likelihood = expected_counts(model.value, symbols[offsets[at]:offsets[upto]], end)
            counts[0, 0] += likelihood
            counts[1] += starts
            counts[2:2 + STATES] += moves
            counts[2 + STATES:rows] += emits
            at = upto
    sent = []
    for block, values in enumerate(counts.reshape(-1, BLOCK, STATES)):
        used = np.flatnonzero(values.any(axis=1))
        if len(used):
            sent.append((block, used.astype(np.uint16).tobytes(), values[used].astype(np.float32).tobytes()))
    block, used, values = zip(*sent, strict=True) if sent else ((), (), ())
    yield pa.record_batch({"block": pa.array(block, pa.int64()), "used": pa.array(used, pa.binary()), "counts": pa.array(values, pa.binary())})


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, used, counts in zip(batch.column("block").to_pylist(), batch.column("used"), batch.column("counts"), strict=True):
            rows = np.frombuffer(used.as_buffer(), dtype=np.uint16)
            sums = total.setdefault(block, np.zeros((BLOCK, STATES)))
            sums[rows] += np.frombuffer(counts.as_buffer(), dtype=np.float32).reshape(-1, STATES)
    yield pa.record_batch({"block": pa.array(list(total), pa.int64()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})


def _next_model(texts: DataFrame, model: HiddenMarkovModel, frequency: np.ndarray, end: int) -> tuple[HiddenMarkovModel, float]:
    """One round of Baum-Welch over all texts, given as symbols, and their log likelihood before it."""
    sent = texts.sparkSession.sparkContext.broadcast(model)
    sums = (
        texts.mapInArrow(partial(_expect, model=sent, end=end), "block long, used binary, counts binary")
        .repartition("block").mapInArrow(_add_blocks, "block long, counts binary").collect()
    )
    sent.destroy()
    rows = 2 + STATES + len(frequency)
    found = np.zeros((-(-rows // BLOCK), BLOCK * STATES))
    for block, counts in sums:
        found[block] = np.frombuffer(counts, dtype=np.float64)
    found = found.reshape(-1, STATES)[:rows]
    return fitted(found[1], found[2:2 + STATES], found[2 + STATES:], frequency), float(found[0, 0])


def forward_scores(model: HiddenMarkovModel, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of every text's probability; texts advance together."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, falling = first[:-1][order], lengths[order]
    scores, state = np.zeros(len(order)), None
    for t in range(falling[0] if len(falling) else 0):
        alive = int(np.searchsorted(-falling, -t, side="left"))
        ahead = np.broadcast_to(model.start, (alive, STATES)) if state is None else state[:alive] @ model.move
        state = ahead * model.emit[symbols[begins[:alive] + t]]
        total = state.sum(axis=1)
        scores[:alive] += np.log(total)
        state /= total[:, None]
    out = np.empty(len(order))
    out[order] = scores
    return out


def _score(batches: Iterator[pa.RecordBatch], vocabulary, model) -> Iterator[pa.RecordBatch]:
    """A row per text, and a row for every rare word of a text with a null doc_id."""
    known, row = vocabulary.value, TaskContext.get().partitionId() << 40
    logs = np.append(np.log10((known.counts + 1) / (known.tokens + known.types + 1)), 0)

    def scored(held: list) -> pa.RecordBatch:
        nonlocal row
        symbols = np.concatenate([s for _, s, _, _ in held])
        hashes = np.concatenate([h for _, _, h, _ in held])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, _, _, f in held]))])
        n, text = len(first) - 1, np.repeat(np.arange(len(first) - 1), np.diff(first))
        rare = symbols == len(known.words)
        order = np.flatnonzero(rare)
        order = order[np.lexsort((hashes[order], text[order]))]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (text[order[1:]] != text[order[:-1]]) | (hashes[order[1:]] != hashes[order[:-1]])
        begins = np.flatnonzero(fresh)
        counted = np.bincount(text, ~rare, n).astype(np.int64)
        columns = {
            "row_id": row + np.arange(n),
            "n_tokens": np.diff(first),
            "n_known": counted,
            "base_score": np.bincount(text, logs[symbols], n),
            "score": forward_scores(model.value, symbols, first) / np.log(10),
        }
        ids = pa.concat_arrays([i for i, _, _, _ in held])
        out = pa.table({"doc_id": ids, **{k: pa.array(v) for k, v in columns.items()}, "word": pa.nulls(n, pa.int64())})
        if len(begins):
            chosen = order[begins]
            found = {"row_id": row + text[chosen], "n_tokens": np.diff(begins, append=len(order)), "word": hashes[chosen].view(np.int64)}
            rares = pa.table({name: pa.array(found[name]) if name in found else pa.nulls(len(begins), out.schema.field(name).type) for name in out.column_names})
            out = pa.concat_tables([out, rares])
        row += n
        return out.combine_chunks()

    held, size = [], 0
    for batch in batches:
        for part in slices(batch):
            hashes, first = tokens(part.column("text"))
            held.append((part.column("doc_id"), known.symbols(hashes), hashes, first))
            size += len(hashes)
            if size > SCORE_TOKENS:
                yield from scored(held).to_batches()
                held, size = [], 0
    if held:
        yield from scored(held).to_batches()


class LanguageModel(NamedTuple):
    """A trained model: its vocabulary, latent states, and the table of all word counts."""

    vocabulary: Vocabulary
    states: HiddenMarkovModel
    counts: DataFrame


def train_language_model(texts: DataFrame) -> LanguageModel:
    """Counts the words of every row's ``text`` and trains the latent states on them."""
    spark, texts = texts.sparkSession, texts.select("text")
    counts = materialise(
        texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    steps = (
        counts.groupBy(F.floor(F.log2("n") * 8).alias("step"))
        .agg(F.min("n").alias("least"), F.count("*").alias("types"), F.sum("n").alias("tokens"))
        .orderBy(F.desc("step")).toPandas()
    )
    common = steps[steps["types"].cumsum() < SYMBOLS]
    least = int(common["least"].min()) if len(common) else 1 << 62
    end = int(END.view(np.int64))
    head = counts.where((F.col("n") >= least) | (F.col("word") == end)).toPandas()
    hashes = head["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shown = head["n"].to_numpy(dtype=np.int64)[order]
    total, types = int(steps["tokens"].sum()), int(steps["types"].sum())
    starts = np.searchsorted(hashes[order] >> np.uint64(64 - START_BITS), np.arange((1 << START_BITS) + 1, dtype=np.uint64)).astype(np.int32)
    vocabulary = Vocabulary(hashes[order], shown, total, types, total - int(shown.sum()), types - len(shown), starts)

    frequency = np.append(shown + 1, vocabulary.rare_tokens + vocabulary.rare_types + 1).astype(np.float64)
    frequency /= frequency.sum()
    noise = np.random.default_rng(0).gamma(2.0, size=(len(frequency), STATES))
    uniform = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = fitted(np.ones(STATES), uniform * 1e3, 1e3 * noise, frequency)
    if not total:
        return LanguageModel(vocabulary, model, counts)
    end_symbol = int(vocabulary.symbols(np.array([END]))[0])
    words = spark.sparkContext.broadcast(vocabulary)
    path = write_scratch(texts.mapInArrow(partial(_as_symbols, vocabulary=words), "symbols binary"), "symbols")
    encoded = spark.read.parquet(path).coalesce(max(spark.sparkContext.defaultParallelism, -(-total // TASK_TOKENS)))
    before = -math.inf
    for _ in range(MOST_ROUNDS):
        model, likelihood = _next_model(encoded, model, frequency, end_symbol)
        if likelihood - before < LEAST_GAIN * total:
            break
        before = likelihood
    discard(spark, path)
    return LanguageModel(vocabulary, model, counts)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of every whole text under the model and its word frequencies.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text is its end token alone.  Repeated rows are scored one by
    one.  A model trained on nothing gives every text the score 0.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (words drawn independently) and ``score`` (the full model).
    """
    spark, known = documents.sparkSession, model.vocabulary
    rows = materialise(
        documents.select("doc_id", "text").mapInArrow(
            partial(_score, vocabulary=spark.sparkContext.broadcast(known), model=spark.sparkContext.broadcast(model.states)),
            "doc_id long, row_id long, n_tokens long, n_known long, base_score double, score double, word long",
        ),
        "scores",
    )
    seen = F.coalesce("n", F.lit(0))
    rare = (
        rows.where("word is not null").select("row_id", "word", "n_tokens")
        .join(model.counts, "word", "left")
        .groupBy("row_id")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("n_tokens")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("n_tokens") * F.log10((seen + 1) / F.lit(float(known.tokens + known.types + 1)))).alias("rare_base"),
            F.sum(F.col("n_tokens") * F.log10((seen + 1) / F.lit(float(known.rare_tokens + known.rare_types + 1)))).alias("rare_score"),
        )
    )
    def plus(column: str, more: str):
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return rows.where("word is null").join(rare, "row_id", "left").select(
        "doc_id", "n_tokens", plus("n_known", "rare_known"), plus("base_score", "rare_base"), plus("score", "rare_score")
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them.

    Documents whose CRC-32 of the id leaves remainder 2 by seven are held out.
    """
    prepare_workers(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_language_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
