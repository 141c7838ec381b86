"""Exact top-k search by inner product, with pivots ruling candidates out.

Vectors are lifted by one coordinate so that all have the same norm; the
largest inner product is then the smallest distance.  The distances of a block
of candidates to many pivots are computed once.  For a query, the largest
difference between its own distance to a pivot and a candidate's is a lower
bound of their distance, so an upper bound of the score.  Candidates are
evaluated in the order of these bounds until the k-th best score beats the next
bound, which makes the result exact.

Queries and candidates are cut into blocks of bounded size and every query
block meets every candidate block in a task of its own.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxima.llm.vectors import commonest_length, is_finite, matrix
from proxima.llm.workers import prepare_workers
from proxima.session import materialise

PIVOTS = 64
PIVOT_SAMPLE = 2048
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
STEP = 256

_SCHEMA = "query_id long, vec_id long, score long"


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows of ``sample`` far from each other: each next one is farthest from all before."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if nearest.max() == 0:
            break
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def _lift(vectors: np.ndarray, norm: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(norm - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, norm: float, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The k best of one block for each query, and how many scores were computed.

    ``queries`` and ``vectors`` are integer matrices, ``pivots`` are lifted.  A
    vector with the query's own id is no candidate; ties go to smaller ids.
    """
    real = vectors.astype(np.float64)
    table = _distances(_lift(real, norm), pivots)
    asked = queries.astype(np.float64)
    lifted = np.column_stack([asked, np.zeros(len(asked))])
    to_pivots, lengths = _distances(lifted, pivots), (asked**2).sum(axis=1)
    margin = 1e-9 * (norm + lengths.max(initial=0)) + 1e-6
    out, evaluated = [], 0
    for i, query_id in enumerate(query_ids):
        lower = np.zeros(len(ids))
        for p in range(len(pivots)):
            np.maximum(lower, np.abs(table[:, p] - to_pivots[i, p]), out=lower)
        bound = (lengths[i] + norm - lower**2) / 2 + margin
        order = np.argsort(-bound)
        best_scores, best_ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for at in range(0, len(order), STEP):
            if len(best_scores) == k and bound[order[at]] < best_scores[-1]:
                break
            rows = order[at:at + STEP]
            rows = rows[ids[rows] != query_id]
            evaluated += len(rows)
            scores = np.concatenate([best_scores, vectors[rows] @ queries[i]])
            found = np.concatenate([best_ids, ids[rows]])
            top = np.lexsort((found, -scores))[:k]
            best_scores, best_ids = scores[top], found[top]
        out.append((np.full(len(best_ids), query_id), best_ids, best_scores))
    return *(np.concatenate(x) for x in zip(*out, strict=True)), evaluated


def _search(left: pa.Table, right: pa.Table, width: int, pivots: np.ndarray, norm: float, k: int) -> pa.Table:
    if not left.num_rows or not right.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    values = [np.floor(matrix(t.column("vector").combine_chunks(), width)).astype(np.int64) for t in (left, right)]
    query_id, vec_id, score, _ = search_block(
        left.column("vec_id").to_numpy(), values[0], right.column("vec_id").to_numpy(), values[1], pivots, norm, k
    )
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all vectors.

    Both tables have ``vec_id`` (long, not null) and ``vector`` (an array of
    whole numbers as doubles); other columns are ignored.  Vectors that are
    null, empty, hold null or non-finite components, or have another length
    than most vectors take no part.  A query's own id is never among its
    results; of equal scores the smaller vec_id ranks first.  Repeated rows
    rank one after the other.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer
    than ``k`` rows where there are fewer candidates.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    usable = vectors.where(is_finite("vector"))
    width = commonest_length(usable, "vector")
    columns = ["vec_id", F.col("vector").cast("array<double>").alias("vector")]
    candidates = materialise(usable.where(F.size("vector") == width).select(*columns), "candidates")
    asked = materialise(queries.where(is_finite("vector") & (F.size("vector") == width)).select(*columns), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, norm = candidates.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0.0))).first()
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toPandas()["vector"]
    pivots = np.zeros((1, width + 1))
    if len(sample):
        pivots = choose_pivots(_lift(np.stack(sample.to_numpy()), norm), PIVOTS)
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    blocks = max(1, math.ceil(count / CANDIDATE_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = asked.select("*", block(query_blocks).alias("query_block"), every(blocks).alias("block"))
    right = candidates.select("*", block(blocks).alias("block"), every(query_blocks).alias("query_block"))
    keys = ["query_block", "block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _search(a, b, width, pivots, norm, k), _SCHEMA
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches for every fiftieth embedding, components scaled to 1/256ths."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    scaled = embeddings.select(
        "vec_id",
        F.when(is_finite("embedding"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))).alias("vector"),
    )
    return top_inner_products(scaled.where("vec_id % 50 = 0"), scaled, k=5)
