"""Removes every passage that also occurs elsewhere, exactly and across all documents.

A window is a run of ``length`` bytes.  Windows are dealt over shards by
content: the smallest hash among the short strings inside a window is the same
wherever the window occurs, so equal windows always meet.  Neighbouring windows
with the same smallest hash travel together as one stretch of text, and only
stretches whose hash occurs at least twice travel at all.  Equal stretches are
merged before they are sent.

Each shard sorts the suffixes of its text by external induction; neighbours in
this order whose common prefix is as long as a window are repeats.  They go
back to the documents that hold them as byte ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.suffix_sort import suffix_order
from proxima.llm.words import mix, range_hashes, slices, text_buffers
from proxima.llm.workers import prepare_workers
from proxima.session import discard, materialise, write_scratch

SEED_BYTES = 40
SHARD_BYTES = 3_000_000
SLICE_BYTES = 1 << 19

#: Tells texts apart and is never null; repeated rows share it, as they lose the same.
_DOCUMENT = ["doc_key", "text_hash"]
_STRETCH = ["seed", "content"]


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that share their smallest seed hash.

    ``offsets`` are the bounds of the texts in ``data``.  Returns the text, the
    position of the first window in it, the number of windows, the seed hash, a
    hash of the bytes that the windows cover and how often the seed occurs in
    them, for every run.
    """
    windows = len(data) - length + 1
    if windows < 1:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64))
    seed = min(SEED_BYTES, length)
    starts = np.arange(len(data) - seed + 1)
    hashes = range_hashes(data, starts, starts + seed)
    smallest = _smallest_in_window(hashes, length - seed + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    whole = np.arange(windows) + length <= offsets[text + 1]
    new = np.ones(windows, dtype=bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, windows))
    first, count = first[whole[first]], count[whole[first]]
    content = range_hashes(data, first, first + count + length - 1)
    seeds = count + length - seed
    begin = np.cumsum(seeds) - seeds
    inside = np.repeat(first - begin, seeds) + np.arange(seeds.sum())
    times = np.add.reduceat(hashes[inside] == np.repeat(smallest[first], seeds), begin, dtype=np.int64) if len(begin) else begin
    return text[first], first - offsets[text[first]], count, smallest[first], content, times


def _find_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=SLICE_BYTES):
            text, at, count, seed, content, times = stretches(*text_buffers(part.column("text")), length)
            rows = pa.array(text)
            yield pa.record_batch(
                {
                    "doc_key": part.column("doc_key").take(rows),
                    "text_hash": part.column("text_hash").take(rows),
                    "seed": pa.array(mix(seed).view(np.int64)),
                    "content": pa.array(content.view(np.int64)),
                    "at": pa.array(at.astype(np.int32)),
                    "windows": pa.array(count.astype(np.int32)),
                    "times": pa.array(times),
                }
            )


def _cut_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed for each document."""
    for batch in batches:
        for part in slices(batch, size=SLICE_BYTES):
            data, offsets = text_buffers(part.column("text"))
            whole, listed = data.tobytes(), part.column("stretches")
            found = listed.flatten()
            at = found.field("at").to_numpy().astype(np.int64) + np.repeat(offsets[:-1], listed.value_lengths().to_numpy())
            end = at + found.field("windows").to_numpy() + length - 1
            yield pa.record_batch(
                {
                    "seed": found.field("seed"),
                    "content": found.field("content"),
                    "copies": found.field("copies"),
                    "bytes": pa.array([whole[a:b] for a, b in zip(at.tolist(), end.tolist(), strict=True)], pa.binary()),
                }
            )


def repeated_windows(text: np.ndarray, is_window: np.ndarray, length: int) -> np.ndarray:
    """Marks the windows of a text whose bytes another marked window has too.

    ``is_window`` says which positions count as windows.
    """
    order = suffix_order(text, length)
    order = order[is_window[order]]
    eight = np.zeros(len(text), dtype=np.uint64)
    for k in range(8):
        eight[:len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * k)
    same = np.arange(1, len(order))
    for step in [*range(0, length - 8, 8), length - 8]:
        same = same[eight[order[same] + step] == eight[order[same - 1] + step]]
    out = np.zeros(len(text), dtype=bool)
    out[order[same]] = out[order[same - 1]] = True
    return out


def _sort_shard(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of every stretch in the shard, as ranges of windows."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    shard = pa.Table.from_batches(parts).combine_chunks()
    pieces = shard.column("bytes").to_pylist()
    text = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    first = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    is_window = np.ones(len(text), dtype=np.int8)
    is_window[(first[:, None] + sizes[:, None] - np.arange(length)).reshape(-1)] = 0
    repeated = repeated_windows(text, is_window.astype(bool), length)
    for start, size in zip(first[shard.column("copies").to_numpy() > 1], sizes[shard.column("copies").to_numpy() > 1], strict=True):
        repeated[start:start + size - length + 1] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    piece = np.searchsorted(first, begin, side="right") - 1
    yield pa.record_batch(
        {
            "seed": shard.column("seed").combine_chunks().take(pa.array(piece)),
            "content": shard.column("content").combine_chunks().take(pa.array(piece)),
            "begin": pa.array((begin - first[piece]).astype(np.int32)),
            "end": pa.array((end - first[piece]).astype(np.int32)),
        }
    )


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_buffers(part.column("text"))
            whole, rows = data.tobytes(), []
            for start, end, ranges in zip(offsets[:-1].tolist(), offsets[1:].tolist(), part.column("ranges"), strict=True):
                kept, at, removed, spans = [], 0, 0, 0
                if ranges.is_valid:
                    begins, ends = (ranges.values.field(n).to_numpy().astype(np.int64) for n in ("begin", "end"))
                    order = np.argsort(begins)
                    begins, ends = begins[order], np.maximum.accumulate(ends[order] + length - 1)
                    new = np.flatnonzero(begins[1:] > ends[:-1]) + 1
                    for b, e in zip(begins[np.append(0, new)].tolist(), ends[np.append(new - 1, len(ends) - 1)].tolist(), strict=True):
                        kept.append(whole[start + at:start + b])
                        at, removed, spans = e, removed + e - b, spans + 1
                kept.append(whole[start + at:end])
                rows.append((end - start, removed, spans, b"".join(kept)))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
            numbers = {"n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}
            yield pa.record_batch(
                {"doc_id": part.column("doc_id"), "text_hash": part.column("text_hash")}
                | {k: pa.array(v, pa.int64()) for k, v in numbers.items()}
                | {"kept": pa.array(kept, pa.binary())}
            )


def remove_repeated_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts elsewhere.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Texts are compared as UTF-8, within and across documents, as they are in the
    input: all copies of a passage go, none stays.  Strings never span two
    documents.  Repeated rows are documents of their own, so their long texts
    are removed.  Null, empty and shorter texts lose nothing.

    A doc_id may be null.

    Returns one row per input row: ``doc_id``, ``text_hash`` (of the text, to
    tell rows with one id apart), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes).
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    texts = texts.withColumn("doc_key", F.coalesce("doc_id", "text_hash"))
    long_texts = texts.where(F.octet_length("text") >= length)
    found_path = write_scratch(
        long_texts.mapInArrow(
            partial(_find_stretches, length=length),
            "doc_key long, text_hash long, seed long, content long, at int, windows int, times long",
        ),
        "stretches",
    )
    found = spark.read.parquet(found_path)
    seeds = found.groupBy("seed").agg(F.sum("times").alias("n")).where("n > 1").select("seed")
    shared = materialise(found.join(seeds, "seed", "left_semi"), "shared-stretches")
    discard(spark, found_path)
    distinct = materialise(
        shared.groupBy(*_STRETCH).agg(
            F.min(F.struct(*_DOCUMENT, "at", "windows")).alias("where"), F.count("*").alias("copies")
        ),
        "distinct-stretches",
    )
    size = distinct.agg(F.coalesce(F.sum(F.col("where.windows") + length), F.lit(0))).first()[0]
    shards = max(1, math.ceil(size / SHARD_BYTES))
    listed = distinct.groupBy(*(F.col(f"where.{c}").alias(c) for c in _DOCUMENT)).agg(
        F.collect_list(F.struct(*_STRETCH, "copies", "where.at", "where.windows")).alias("stretches")
    )
    ranges = (
        long_texts.join(listed, _DOCUMENT).dropDuplicates(_DOCUMENT).select("text", "stretches")
        .mapInArrow(partial(_cut_stretches, length=length), "seed long, content long, copies long, bytes binary")
        .repartition(shards, "seed")
        .mapInArrow(partial(_sort_shard, length=length), "seed long, content long, begin int, end int")
    )
    ranges = materialise(ranges, "repeated-ranges")
    removed = (
        shared.join(ranges, _STRETCH)
        .groupBy(*_DOCUMENT)
        .agg(F.collect_set(F.struct((F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end")).alias("end"))).alias("ranges"))
    )
    return texts.join(removed, _DOCUMENT, "left").mapInArrow(
        partial(_remove, length=length), "doc_id long, text_hash long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once 200-byte repeats are gone, as a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
