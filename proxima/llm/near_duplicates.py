"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

Every document becomes its set of distinct word shingles.  SuperMinHash gives
each set a signature: every shingle carries a random permutation of the slots
and a rank for each, and a slot keeps the smallest rank it is given, so one
shingle can win only few slots and estimates vary less than with independent
hashes.  Ranks grow with the permutation's step, so a document stops as soon
as no slot can still improve, mostly after one or two steps.

Signatures are cut into bands.  Sets that agree in a band are candidates and
their full sets are compared before they are linked.  A bucket of n sets costs
n - 1 comparisons with its smallest member, not all pairs.  Sets that this
leaves in different groups although they share a bucket go through an exact
prefix-filtered join, so no link between groups is lost.  Variants of one
template join by their differences from it, not by the template that all share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.components import connected_components
from proxima.llm.words import hash_words, mix, shingles, slices
from proxima.llm.workers import prepare_workers
from proxima.session import discard, materialise, write_scratch

BANDS = 20
ROWS_PER_BAND = 4
FREQUENCY_BITS = 18

_STEP = np.uint64(0xD1342543DE82EF95)


def super_minhash(elements: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures of several sets of distinct 64-bit elements.

    Set i is ``elements[first[i]:first[i + 1]]``.  All sets advance together,
    one permutation step at a time; sets whose signature is final drop out.
    Empty sets keep infinite slots.
    """
    sizes = np.diff(first)
    signature = np.full((len(sizes), slots), np.inf)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int32), (len(elements), 1))
    for step in range(slots):
        if not len(elements):
            break
        rows = np.arange(len(elements))
        draw = mix(elements + np.uint64((step + 1) * int(_STEP) % 2**64))
        other = step + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots - step)).astype(np.int64)
        slot = order[rows, other]
        order[rows, other] = order[rows, step]
        rank = step + (mix(draw) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        np.minimum.at(signature.reshape(-1), owner * slots + slot, rank)
        open_sets = signature.max(axis=1) > step + 1
        if not open_sets.all():
            stay = open_sets[owner]
            elements, owner, order = elements[stay], owner[stay], order[stay]
    return signature


def _distinct_shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, text after text, and where each begins."""
    found = hash_words(column)
    sets = [np.unique(shingles(found.hashes[a:b], words)) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]), first


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            elements, first = _distinct_shingles(part.column("text"), words)
            signature = super_minhash(elements, first, BANDS * ROWS_PER_BAND)
            keys = np.zeros((part.num_rows, BANDS), dtype=np.uint64)
            for row in range(ROWS_PER_BAND):
                keys = mix(keys * _STEP + signature[:, row::ROWS_PER_BAND].copy().view(np.uint64))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(elements ^ salt))]) for salt in (np.uint64(1), _STEP)]
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(np.diff(first)),
                    "set_a": pa.array((sums[0][first[1:]] - sums[0][first[:-1]]).view(np.int64)),
                    "set_b": pa.array((sums[1][first[1:]] - sums[1][first[:-1]]).view(np.int64)),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1).view(np.int64))
                    ),
                }
            )


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            elements, first = _distinct_shingles(part.column("text"), words)
            yield pa.record_batch(
                {
                    "set_id": part.column("doc_id"),
                    "elements": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(elements.view(np.int64))),
                }
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity, as exact integers."""
    left = sets.select(F.col("set_id").alias("a"), F.col("elements").alias("in_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("elements").alias("in_b"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("in_a") + F.size("in_b") - shared).alias("total"))
        .where(F.col("shared") * 100 >= F.col("total") * percent)
        .select("a", "b")
    )


def _slots(elements: np.ndarray) -> np.ndarray:
    return (mix(elements) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    for batch in batches:
        counts += np.bincount(_slots(batch.column("elements").flatten().to_numpy().view(np.uint64)), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.record_batch({"slot": pa.array(used), "n": pa.array(counts[used])})


def _rarest(batches: Iterator[pa.RecordBatch], counts) -> Iterator[pa.RecordBatch]:
    """The first ``length`` elements of every set, rare ones first; ``left`` counts those from there on."""
    for batch in batches:
        rows = []
        for row, (elements, length) in enumerate(zip(batch.column("elements"), batch.column("length").to_pylist(), strict=True)):
            own = elements.values.to_numpy().view(np.uint64)
            order = np.lexsort((own, counts.value[_slots(own)]))[:max(length, 0)]
            rows.append((np.full(len(order), row), own[order], len(own) - np.arange(len(order))))
        if rows:
            row, element, left = (np.concatenate(x) for x in zip(*rows, strict=True))
            others = {name: batch.column(name).take(pa.array(row)) for name in ("set_id", "home", "excess")}
            yield pa.record_batch({"element": pa.array(element.view(np.int64)), "left": pa.array(left), **others})


def _homes(tried: DataFrame) -> DataFrame:
    """For every compared set, the one among its partners that most sets were compared with."""
    reach = tried.groupBy("a").agg(F.count("*").alias("n"))
    met = tried.select("a", "b").union(reach.select("a", F.col("a").alias("b")))
    return met.join(reach, "a").groupBy(F.col("b").alias("set_id")).agg(F.max(F.struct("n", "a"))["a"].alias("home"))


def _differences(open_sets: DataFrame, sets: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """Every open set as the elements in which it differs from its home.

    Elements are salted with the home, so those of different homes never meet.
    """
    home = sets.select(F.col("set_id").alias("home"), F.col("elements").alias("in_home"))
    differing = F.concat(F.array_except("elements", "in_home"), F.array_except("in_home", "elements"))
    salt = F.xxhash64("home")
    return (
        open_sets.join(homes, "set_id")
        .join(home, "home")
        .select("set_id", "home", F.size("elements").cast("long").alias("n"), F.transform(differing, lambda e: e.bitwiseXOR(salt)).alias("elements"))
        .withColumn("excess", F.size("elements") * (100 + percent) - F.col("n") * (100 - percent))
    )


def _by_rarity(open_sets: DataFrame, differences: DataFrame, homes: DataFrame, least: DataFrame, percent: int) -> DataFrame:
    """The elements by which similar sets find each other, with what bounds their overlap.

    Sets a and b that differ from a common set in A and B are similar if and only
    if ``2 * (100 + percent) * |A & B| >= excess(a) + excess(b)``.  A whole set is
    its difference from the empty one.  Prefix filtering then says how many of
    the rarest elements of each set are enough to meet every similar one.  Rows
    of whole sets carry their home, as sets of one home meet by their differences.
    """
    spark, step = open_sets.sparkSession, 2 * (100 + percent)
    needed = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col("least.excess")) / step))
    size = F.size("elements").cast("long")
    columns = ["set_id", "elements", "home", "excess", "length"]
    keyed = (
        differences.join(least, "home")
        .withColumns({"length": size - needed + 1, "home": F.lit(None).cast("long")})
        .select(*columns)
        .union(
            open_sets.join(homes, "set_id")
            .withColumns({"excess": size * 2 * percent, "length": size - F.ceil(size * percent / 100) + 1})
            .select(*columns)
        )
    )
    counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    found = keyed.select("elements").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts[found["slot"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return keyed.mapInArrow(
        partial(_rarest, counts=spark.sparkContext.broadcast(counts)), "element long, left long, set_id long, home long, excess long"
    )


def _in_components(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows whose element occurs in several components, with the commonest of them as ``main``."""
    located = keyed.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "set_id")
    )
    main = (
        located.groupBy("element", "component_id").agg(F.count("*").alias("n"))
        .groupBy("element").agg(F.count("*").alias("components"), F.max(F.struct("n", "component_id"))["component_id"].alias("main"))
        .where("components > 1").drop("components")
    )
    return located.join(main, "element")


def _meeting(left: DataFrame, right: DataFrame, percent: int, order: str) -> DataFrame:
    """Pairs of sets from different components that share an element and may be similar."""
    a, b = (side.select("element", *(F.col(c).alias(f"{c}_{x}") for c in side.columns if c != "element")) for side, x in ((left, "a"), (right, "b")))
    return (
        a.join(b, "element")
        .where("component_id_a <> component_id_b and coalesce(home_a <> home_b, true)").where(order)
        .where(F.least("left_a", "left_b") * 2 * (100 + percent) >= F.col("excess_a") + F.col("excess_b"))
        .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b"))
        .distinct()
    )


def _remaining_links(open_sets: DataFrame, sets: DataFrame, tried: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """``links`` and what else is needed to join all similar sets.

    Variants of one template are alike in nearly everything, so they are compared
    by what sets them apart from one of them.  Those that differ little enough from
    it are similar whatever they share, and one star joins them.  The others meet
    by rare elements: first each with one set per element, which joins most of
    them, then every pair that is still in different components.
    """
    homes = materialise(_homes(tried), "homes")
    differences = materialise(_differences(open_sets, sets, homes, percent), "differences")
    least = differences.groupBy("home").agg(F.min(F.struct("excess", "set_id")).alias("least"))
    certain = (
        differences.join(least, "home").where("excess + least.excess <= 0 and set_id <> least.set_id")
        .select(F.col("least.set_id").alias("a"), F.col("set_id").alias("b"))
    )
    links = materialise(links.union(certain), "certain")
    keyed = materialise(_by_rarity(open_sets, differences, homes, least, percent), "rarest")

    split = materialise(_in_components(keyed, connected_components(links)), "split")
    hubs = split.groupBy("element").agg(F.min_by(F.struct(*(c for c in split.columns if c != "element")), F.struct("excess", "set_id")).alias("hub"))
    stars = _meeting(hubs.select("element", "hub.*"), split, percent, "true").join(tried, ["a", "b"], "left_anti")
    links = materialise(links.union(_confirmed(stars, sets, percent)), "stars")

    split = materialise(_in_components(keyed, connected_components(links)), "split")
    outside = split.where("component_id <> main")
    pairs = _meeting(outside, split, percent, "component_id_b = main_b or set_id_a < set_id_b").join(tried, ["a", "b"], "left_anti")
    return links.union(_confirmed(pairs, sets, percent))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets are ``percent`` percent alike or more.

    ``documents`` needs ``doc_id`` (long, not null) and ``text``; other columns
    are ignored.  A document with fewer words than ``words`` has its whole word
    sequence as its one shingle; a null, empty or blank text has none and links
    with nothing.  Similarity is intersection over union of the full sets.
    Repeated rows are equal sets and fall into one group.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links, itself included) and
    ``kept`` (whether it is that smallest one).
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select("doc_id", "text")
    sketches = materialise(
        texts.mapInArrow(
            partial(_sketch, words=words),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "sketches",
    )
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0")
    classes = materialise(filled.groupBy(*same).agg(F.min("doc_id").alias("set_id"), F.first("bands").alias("bands")), "sets")
    members = classes.select("set_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min("set_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    buckets = materialise(members.join(shared, ["band", "key"]).select("band", "key", "set_id", "pivot", "n_shingles"), "buckets")
    sets_path = write_scratch(
        texts.join(buckets.select(F.col("set_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(partial(_full_sets, words=words), "set_id long, elements array<long>"),
        "elements",
    )
    sets = spark.read.parquet(sets_path)
    tried = materialise(
        buckets.where("set_id <> pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct(), "tried"
    )
    links = materialise(_confirmed(tried, sets, percent), "confirmed")
    groups = connected_components(links)

    located = buckets.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "set_id")
    )
    split = located.groupBy("band", "key").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi")).where("lo < hi")
    open_ids = located.join(split, ["band", "key"], "left_semi").select("set_id").distinct()
    open_sets = materialise(sets.join(open_ids, "set_id"), "open")
    groups = connected_components(_remaining_links(open_sets, sets, tried, links, percent))
    discard(spark, sets_path)

    ids = (
        classes.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
        .select(*same, F.coalesce("component_id", "set_id").alias("component_id"))
    )
    return sketches.join(ids, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
