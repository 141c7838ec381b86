"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and word pairs with one word between.
Every coordinate has its own learning rate, and the L1 term keeps weights at
exactly zero until enough evidence gathers, so what is left is a short list of
weights that any task can hold.  Training rows are dealt over shards by a hash
of their id, each shard trains by itself, and the mean of their weights is the
model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.words import hash_words, mix, slices
from proxima.llm.workers import prepare_workers

SLOT_BITS = 20
SHARD_ROWS = 8192
EPOCHS = 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.01

_SALTS = [np.uint64(x) for x in (0x8CB92BA72F3D8DD7, 0xAAAAAAAAAAAAAAAB, 0xD6E8FEB86659FD93)]


def features(hashes: np.ndarray) -> np.ndarray:
    """Slots of the words, neighbouring pairs and skip pairs of one text, repeats included.

    Slot 0 is the intercept.  Single words have half of the slots to themselves.
    """
    half = np.uint64((1 << (SLOT_BITS - 1)) - 1)
    words = mix(hashes ^ _SALTS[0]) & half
    pairs = [mix(hashes[:-gap] * _SALTS[gap] + hashes[gap:]) & half for gap in (1, 2) if len(hashes) > gap]
    return np.concatenate([words, *(p + half + np.uint64(1) for p in pairs)]).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal state: a gradient sum and a squared gradient sum per slot."""

    def __init__(self) -> None:
        self.z = np.zeros(1 << SLOT_BITS)
        self.n = np.zeros(1 << SLOT_BITS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, slots: np.ndarray, label: int) -> None:
        """One step on a text whose distinct features are ``slots``."""
        weights = self.weights(slots)
        gradient = 1 / (1 + math.exp(-max(-30.0, min(30.0, weights.sum())))) - label
        before = self.n[slots]
        after = before + gradient * gradient
        self.z[slots] += gradient - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights
        self.n[slots] = after


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for part in slices(batch):
            found = hash_words(part.column("text"), letters_only=True)
            for i, label in enumerate(part.column("label").to_pylist()):
                own = np.unique(features(found.hashes[found.first[i]:found.first[i + 1]]))
                rows.append((np.append(own, 0).astype(np.int32), label))
    if not rows:
        return
    model, order = FollowTheLeader(), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            model.learn(*rows[i])
    weights = model.weights()
    kept = np.flatnonzero(weights)
    yield pa.record_batch({"slot": pa.array(np.append(kept, -1)), "weight": pa.array(np.append(weights[kept], 1.0))})


def _score(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    model = weights.value
    for batch in batches:
        for part in slices(batch):
            found = hash_words(part.column("text"), letters_only=True)
            scores = np.full(part.num_rows, model[0])
            for i in range(part.num_rows):
                slots = features(found.hashes[found.first[i]:found.first[i + 1]])
                scores[i] += model[np.unique(slots[(model[slots] != 0) & (slots > 0)])].sum()
            scores = 1 / (1 + np.exp(-np.clip(scores, -700, 700)))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(scores)})


def train_toxicity(labelled: DataFrame, labels: DataFrame | None = None) -> np.ndarray:
    """Feature weights learned from ``text`` and ``label`` (1 toxic, 0 not).

    Labels may come as a table of their own, with one ``label`` per ``doc_id``.  Texts
    and labels then meet where the texts are needed, so that texts move only once.

    Uses every row with a label; ``doc_id`` only deals the rows over shards of
    about ``SHARD_ROWS``.  Without any row the weights give every text a score
    of practically zero.  The result has a fixed number of slots.
    """
    label = F.col("label").cast("int").alias("label")
    if labels is None:
        labelled = labelled.where(F.col("label").isin(0, 1)).select("doc_id", "text", label)
        shards = max(1, round(labelled.select("label").count() / SHARD_ROWS))
        dealt = labelled.repartition(shards, F.xxhash64("doc_id"))
    else:
        labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", label)
        shards = max(1, round(labelled.select("doc_id").join(labels, "doc_id").count() / SHARD_ROWS))
        dealt = labelled.select("doc_id", "text").repartition(shards, "doc_id").join(labels.repartition(shards, "doc_id"), "doc_id")
    sums = (
        dealt.mapInArrow(_train, "slot long, weight double")
        .groupBy("slot")
        .agg(F.sum("weight").alias("weight"))
        .toPandas()
    )
    weights = np.zeros(1 << SLOT_BITS)
    trained = sums["slot"].to_numpy() == -1
    if not trained.any():
        weights[0] = -30.0
        return weights
    weights[sums["slot"][~trained]] = sums["weight"][~trained] / sums["weight"][trained].iloc[0]
    return weights


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row.

    Whole texts are scored; a null or empty text gets the intercept's score.
    Repeated rows are scored one by one and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    return documents.select("doc_id", "text").mapInArrow(partial(_score, weights=shared), "doc_id long, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Documents whose CRC-32 of the id is divisible by five are held out.  An id
    labelled twice counts as toxic if one of its labels says so.
    """
    prepare_workers(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train_toxicity(documents.where(~held_out), labels)
    return score_toxicity(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
