"""Near-duplicate embeddings: hyperplane signs in several tables, checked exactly.

A table's code is the sign of a vector against a few random hyperplanes.
Vectors with equal codes in a table meet in one bucket, where their cosines are
computed exactly.  Only sums per vector and a spanning set of links leave a
bucket, never its pairs.  Buckets are cut into blocks of bounded size and every
two blocks are compared by themselves, so a hot bucket spreads over many tasks
and none holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.components import connected_components
from proxima.llm.vectors import commonest_length, is_finite, matrix
from proxima.llm.workers import prepare_workers
from proxima.session import materialise

BUCKET_ROWS = 32
BLOCK_ROWS = 2048
MISSED = 0.005

_BUCKET = ["table", "code", "block_a", "block_b"]


def plan_tables(rows: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for ``rows`` vectors.

    Codes get longer with the logarithm of the rows, so that a bucket of
    unrelated vectors keeps about ``BUCKET_ROWS`` of them, and tables are added
    until a pair at exactly ``cosine`` is missed with probability ``missed``.
    """
    bits = max(8, round(math.log2(max(rows, 1) / BUCKET_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-together))


def _codes(batches: Iterator[pa.RecordBatch], planes: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    tables = planes.shape[1] // bits
    for batch in batches:
        signs = matrix(batch.column("vector"), len(planes)) @ planes > 0
        codes = signs.reshape(batch.num_rows, tables, bits) @ (1 << np.arange(bits))
        yield pa.record_batch(
            {
                "vec_id": batch.column("vec_id"),
                "copies": batch.column("copies"),
                "vector": batch.column("vector"),
                "codes": pa.ListArray.from_arrays(
                    pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables), pa.array(codes.reshape(-1))
                ),
            }
        )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Re-cuts sorted batches so that no bucket is torn apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(k).to_numpy() for k in _BUCKET])
        cut = int(np.argmax((keys == keys[-1]).all(axis=1)))
        if held and not cut and [held[-1].column(k)[-1].as_py() for k in _BUCKET] == keys[-1].tolist():
            held.append(batch)
            continue
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches over the links a-b."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
    return root


def _bucket_links(batches: Iterator[pa.RecordBatch], width: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket: their number per vector, and links that span them."""
    for table in _whole_groups(batches):
        vectors = matrix(table.column("vector").combine_chunks(), width)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        keys = np.column_stack([table.column(k).to_numpy() for k in _BUCKET])
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        edges = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
        found = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            number, _, block_a, block_b = keys[start]
            left = right = np.arange(start, end)
            if block_a != block_b:
                left, right = left[block[start:end] == block_a], left[block[start:end] == block_b]
            close = vectors[left] @ vectors[right].T >= cosine
            a, b = np.nonzero(np.triu(close, 1) if block_a == block_b else close)
            a, b = left[a], right[b]
            for earlier in range(number):  # a pair counts in the first table that brings it together
                if not len(a):
                    break
                new = codes[a, earlier] != codes[b, earlier]
                a, b = a[new], b[new]
            if len(a):
                a, b, n = a - start, b - start, end - start
                links = np.bincount(a, copies[start + b], n) + np.bincount(b, copies[start + a], n)
                linked = np.flatnonzero(links)
                found.append((ids[start + linked], links[linked].astype(np.int64), ids[start + _roots(a, b, n)[linked]]))
        if found:
            vec_id, n_links, reaches = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch({"vec_id": pa.array(vec_id), "n_links": pa.array(n_links), "reaches": pa.array(reaches)})


def similar_vector_groups(
    embeddings: DataFrame, cosine: float = 0.9, vector: str = "embedding", seed: int = 7
) -> DataFrame:
    """Links vectors whose cosine is ``cosine`` or more and groups what they connect.

    ``embeddings`` needs ``vec_id`` (long, not null) and an array column; other
    columns are ignored.  Cosines are taken in double precision.  Vectors that
    are null, empty, all zero or hold null or non-finite components link with
    nothing, and neither do vectors of another length than most have.  Equal
    vectors are compared once and count as often as they occur.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable, itself included) and
    ``kept`` (whether it is that smallest one).
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    rows = embeddings.select("vec_id", F.col(vector).alias("vector"))
    usable = rows.where(is_finite("vector")).where(F.exists("vector", lambda x: x != 0))
    width = commonest_length(usable, "vector")
    usable = usable.where(F.size("vector") == width)
    classes = materialise(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    bits, tables = plan_tables(classes.count(), cosine)
    planes = np.random.default_rng(seed).standard_normal((width, bits * tables))
    coded = classes.mapInArrow(
        partial(_codes, planes=planes, bits=bits), "vec_id long, copies long, vector array<float>, codes array<long>"
    )
    coded = materialise(coded, "codes")
    sizes = (
        coded.select(F.posexplode("codes").alias("table", "code"))
        .groupBy("table", "code").count().where("count > 1")
        .select("table", "code", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    )
    buckets = (
        coded.select("*", F.posexplode("codes").alias("table", "code"))
        .join(sizes, ["table", "code"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other"), "table": F.col("table").cast("long")})
        .drop("other", "blocks")
    )
    links = materialise(
        buckets.repartition(*_BUCKET).sortWithinPartitions(*_BUCKET).mapInArrow(
            partial(_bucket_links, width=width, cosine=cosine), "vec_id long, n_links long, reaches long"
        ),
        "vector-links",
    )
    degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "reaches"))
    found = (
        classes.join(degrees, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at cosine 0.9."""
    return similar_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.9)
