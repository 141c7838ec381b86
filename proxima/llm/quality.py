"""Document quality from overlapping heuristic labellers and a hashed linear scorer.

Simple rules each vote on a document: sound, poor, or no opinion.  No rule is
right everywhere, and no true labels are needed: expectation-maximisation
estimates how often each rule is right from how the rules agree, using the
number of documents with each pattern of votes.  The posterior of a pattern
then labels its documents, and a linear scorer over text statistics and hashed
word shapes learns these labels, so that it also judges documents on which the
rules are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.words import hash_words, mix, range_hashes, slices, text_buffers
from proxima.llm.workers import prepare_workers

SHAPE_BITS = 8
SAMPLE_ROWS = 8192
SHORT_LETTERS, SHORT_WORDS = 40, 8

#: Text statistics with the value up to which a text looks sound and the value
#: from which it looks poor; between them the rule has no opinion.
RULES = {
    "capitals": (0.2, 0.5),  # share of the ASCII letters
    "symbols": (0.06, 0.12),  # share of characters other than letters, digits and blanks
    "marked_words": (0.1, 0.3),  # words ending in two or more symbols
    "lone_symbols": (0.05, 0.15),  # words without letter or digit
    "repeated_words": (0.1, 0.25),  # words equal to the one before
    "repeated_phrases": (0.3, 0.5),  # five-word runs that the text already had
}

_SMALL, _CAPITAL, _DIGIT, _SYMBOL, _BLANK = range(5)
_KINDS = np.full(256, _SYMBOL, dtype=np.uint8)
_KINDS[48:58] = _DIGIT
_KINDS[65:91] = _CAPITAL
_KINDS[97:123] = _KINDS[128:] = _SMALL
_KINDS[[32, *range(9, 14)]] = _BLANK


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for every range."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[end] - total[start]


def text_statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The statistics that ``RULES`` names and the share of each hashed word shape.

    One row per text; a text without words has zeros.  Shares are taken of the
    text's length plus a few words, as very short texts tell little.  A shape is a word's
    sequence of small letters, capitals, digits and symbols, runs cut to one.
    """
    found = hash_words(column)
    raw, _ = text_buffers(column)
    first, start, end = found.first, found.start, found.end
    kinds, begins, ends = _KINDS[raw], first[:-1], first[1:]
    counts = [_sums(kinds == k, start, end) for k in (_SMALL, _CAPITAL, _DIGIT, _SYMBOL)]
    ascii_small = _sums((kinds == _SMALL) & (raw < 128), start, end)
    marked = (end - start > 2) & (_sums(kinds == _SYMBOL, np.maximum(end - 2, start), end) == 2)
    again = np.zeros(len(start), dtype=bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    again[begins[begins < len(again)]] = False
    phrases = np.zeros(len(begins))
    for i, (a, b) in enumerate(zip(begins, ends, strict=True)):
        if b - a > 5:
            runs = sum(found.hashes[a + k:b - 4 + k] * np.uint64(2 * k + 1) for k in range(5))
            phrases[i] = 1 - len(np.unique(runs)) / len(runs)
    words, letters = ends - begins + SHORT_WORDS, _sums(counts[1] + ascii_small, begins, ends)
    statistics = np.column_stack(
        [
            _sums(counts[1], begins, ends) / (letters + SHORT_LETTERS),
            _sums(counts[3], begins, ends) / (_sums(end - start, begins, ends) + SHORT_LETTERS),
            _sums(marked, begins, ends) / words,
            _sums(counts[0] + counts[1] + counts[2] == 0, begins, ends) / words,
            _sums(again, begins, ends) / words,
            phrases,
        ]
    )
    changes = np.ones(len(kinds), dtype=bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[start] = True
    place = np.concatenate([[0], np.cumsum(changes)])
    slot = mix(range_hashes(kinds[changes], place[start], place[end])) >> np.uint64(64 - SHAPE_BITS)
    text = np.repeat(np.arange(len(begins)), ends - begins)
    shapes = np.bincount((text << SHAPE_BITS) + slot.astype(np.int64), minlength=len(begins) << SHAPE_BITS)
    return statistics, shapes.reshape(len(begins), -1) / words[:, None]


def votes(statistics: np.ndarray) -> np.ndarray:
    """Every rule's vote on every text: 0 no opinion, 1 sound, 2 poor."""
    sound, poor = np.array(list(RULES.values())).T
    return np.where(statistics >= poor, 2, np.where(statistics <= sound, 1, 0))


def _pattern(given: np.ndarray) -> np.ndarray:
    """Votes as one number with a digit of base three per rule."""
    return given @ 3 ** np.arange(len(RULES))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.record_batch({"pattern": pa.array(_pattern(votes(text_statistics(part.column("text"))[0])))})


def estimate_posteriors(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document is sound, for every pattern of votes.

    ``counts`` has the number of documents with each pattern.  Both kinds of
    document have their own vote frequencies per rule, independent of the other
    rules'.  At the start any vote for poor is believed.
    """
    given = np.arange(len(counts))[:, None] // 3 ** np.arange(len(RULES)) % 3
    sound = np.where((given == 2).any(axis=1), 0.1, 0.9)
    chosen = given[:, :, None] == np.arange(3)
    for _ in range(rounds):
        logs = []
        for share in (sound, 1 - sound):
            weight = counts * share
            frequency = (weight[:, None, None] * chosen).sum(axis=0) + 1.0
            frequency /= frequency.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + (chosen * np.log(frequency)).sum(axis=(1, 2)))
        sound = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return sound


def _inputs(statistics: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Scorer inputs: every statistic's position between its rule's bounds, and shapes."""
    sound, poor = np.array(list(RULES.values())).T
    place = np.clip((statistics - sound) / (poor - sound), -0.5, 1.5)
    return np.column_stack([np.ones(len(place)), place, np.maximum(place - 0.5, 0), np.sqrt(shapes)])


def _sample_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            statistics, shapes = text_statistics(part.column("text"))
            inputs = _inputs(statistics, shapes).astype(np.float32)
            yield pa.record_batch(
                {"pattern": pa.array(_pattern(votes(statistics))), "inputs": pa.array([row.tobytes() for row in inputs], pa.binary())}
            )


class QualityModel(NamedTuple):
    """Weights of the scorer, and the posterior of every pattern of votes."""

    weights: np.ndarray
    posteriors: np.ndarray


def _fit(inputs: np.ndarray, target: np.ndarray, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft targets by accelerated gradient descent."""
    weights = ahead = np.zeros(inputs.shape[1])
    rate = 4 / max((inputs**2).sum(axis=1).max(initial=1.0), 1.0)
    for step in range(steps):
        slope = inputs.T @ (1 / (1 + np.exp(-np.clip(inputs @ ahead, -500, 500))) - target) / max(len(inputs), 1)
        after = ahead - rate * (slope + decay * ahead)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


def train_quality(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learns to tell sound from poor texts without labels.

    Vote patterns are counted over all rows.  The scorer is fitted on about
    ``sample_rows`` rows, chosen by a hash of ``doc_id`` and ``text``.
    """
    counted = documents.select("text").mapInArrow(_patterns, "pattern long").groupBy("pattern").count().toPandas()
    counts = np.zeros(3 ** len(RULES))
    counts[counted["pattern"].to_numpy(dtype=np.int64)] = counted["count"]
    posteriors = estimate_posteriors(counts)
    share = min(1.0, sample_rows / max(counts.sum(), 1))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = documents.where(chosen).select("text").mapInArrow(_sample_inputs, "pattern long, inputs binary").toPandas()
    inputs = np.frombuffer(b"".join(sample["inputs"]), dtype=np.float32).reshape(len(sample), -1 if len(sample) else 1)
    return QualityModel(_fit(inputs.astype(np.float64), posteriors[sample["pattern"].to_numpy(dtype=np.int64)]), posteriors)


def _score(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            inputs = _inputs(*text_statistics(part.column("text")))
            score = np.full(len(inputs), 0.5)
            if len(weights.value) == inputs.shape[1]:
                score = 1 / (1 + np.exp(-np.clip(inputs @ weights.value, -500, 500)))
            empty = np.diff(hash_words(part.column("text")).first) == 0
            yield part.append_column("quality_score", pa.array(np.where(empty, 0.0, score)))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows with ``quality_score``: the probability that the text is sound.

    Whole texts are read.  Texts without a word (null, empty or blank) score 0.
    Repeated rows are scored one by one.  All columns stay; one that is already
    named ``quality_score`` is replaced.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    documents = documents.drop("quality_score")
    schema = documents.select("*", F.lit(0.0).alias("quality_score")).schema
    return documents.mapInArrow(partial(_score, weights=weights), schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is worth keeping."""
    prepare_workers(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, train_quality(documents))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
