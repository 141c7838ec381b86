"""Mines hard negatives: rows of other labels that score somewhat below an anchor's positives.

Each label's vectors are laid along a Hilbert curve and stored as Parquet blocks
of neighbours.  A block's zone map holds the smallest and the largest value of
every dimension, and interval arithmetic turns it into bounds for the scores of
all its rows.  Anchors are grouped along the same curve.  A group reads only those
blocks whose bounds reach into a window of scores that one of its anchors still
has to fill.  Where the bounds rule little out, as with vectors that fill many
dimensions evenly, this is a matrix product of blocks.

The search runs twice: for positives every score counts, for negatives the
window that each positive opens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.llm.vectors import is_finite
from proxima.llm.workers import prepare_workers
from proxima.session import materialise

AXES, BITS = 8, 7  # dimensions that the curve runs through, and bits of each
BLOCK_ROWS = 1024  # rows in a block
GROUP_ROWS = 1024  # anchors in a group
PAGE_BLOCKS = 1024  # zone maps that are compared with a group at once
LANE_BLOCKS = 16  # blocks that a task searches one after the other, best bound first

_BLOCK = "label string, width int, ids array<long>, vectors array<double>, low array<double>, high array<double>"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of points along the Hilbert curve through a grid of ``2**bits`` cells a side.

    ``cells`` has a row for each dimension.  The steps are those of J. Skilling,
    "Programming the Hilbert curve" (2004), taken for all points at once.
    """
    x = cells.astype(np.int64)
    for shift in range(bits - 1, 0, -1):
        lower = (1 << shift) - 1
        for i in range(len(x)):
            flip = (x[i] >> shift) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(flip, lower, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    place = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for row in x ^ turn:
            place = place << 1 | (row >> shift) & 1
    return place


def _on_curve(rows: DataFrame) -> DataFrame:
    """Adds each vector's ``place`` on the curve through the dimensions that vary most."""
    spread = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("variance")
    )
    axes = spread.orderBy(F.desc("variance"), "axis").limit(AXES).collect()
    if not axes:
        return rows.withColumn("place", F.lit(0).cast("long"))
    side = (1 << BITS) - 1

    @F.pandas_udf("long")
    def place(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_places(np.stack([c.to_numpy() for c in cells]), BITS))

    return rows.withColumn("place", place(*[
        F.coalesce(F.floor((F.get("vector", F.lit(a.axis)) - a.low) * (side / max(a.high - a.low, 1.0))), F.lit(0)) for a in axes
    ]))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cuts sorted rows where label or length changes, and after ``BLOCK_ROWS`` rows."""
    keys = list(zip(batch.column("label").to_pylist(), batch.column("width").to_pylist(), strict=True))
    at = 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[at] or i - at == BLOCK_ROWS:
            yield batch.slice(at, i - at)
            at = i


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs sorted rows into blocks of one label and one length."""
    held: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        label, width = rows["label"][0].as_py(), rows["width"][0].as_py()
        ids = rows["vec_id"].to_numpy()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        order = np.argsort(ids, kind="stable")
        columns = [ids[order], vectors[order].ravel(), vectors.min(axis=0), vectors.max(axis=0)]
        held.clear()
        return pa.RecordBatch.from_pydict({"label": [label], "width": pa.array([width], pa.int32())} | {
            name: pa.array([c]) for name, c in zip(("ids", "vectors", "low", "high"), columns, strict=True)
        })

    for batch in batches:
        for run in _runs(batch):
            if held and (
                sum(r.num_rows for r in held) + run.num_rows > BLOCK_ROWS
                or any(held[0].column(c)[0] != run.column(c)[0] for c in ("label", "width"))
            ):
                yield block()
            held.append(run)
    if held:
        yield block()


def _store_blocks(rows: DataFrame) -> DataFrame:
    """Writes the vectors as blocks along the curve, label by label."""
    order = ["width", "label", "place", "vec_id"]
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "width", "vec_id", "vector").mapInArrow(_cut_blocks, _BLOCK)
    return materialise(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks")


def _group_anchors(anchors: DataFrame) -> DataFrame:
    """Gathers anchors that are close on the curve into rows of about ``GROUP_ROWS``.

    Anchors at one place are told apart by a hash, so a group stays small even if
    most anchors are equal.
    """
    key = F.shiftleft(F.shiftright("place", BITS * AXES - 31), 31) + F.shiftrightunsigned(F.xxhash64("vec_id"), 33)
    keyed = anchors.withColumn("key", key)
    groups = math.ceil(keyed.count() / GROUP_ROWS)
    ends = np.zeros(0, dtype=np.int64)
    if groups > 1:
        shares = [i / groups for i in range(1, groups)]
        ends = np.array(keyed.agg(F.percentile_approx("key", shares, max(10000, 10 * groups))).first()[0])

    @F.pandas_udf("long")
    def group(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, keys.to_numpy()))

    member = F.struct("vec_id", "label", "vector", "windows")
    return materialise(keyed.groupBy(group("key").alias("group"), "width").agg(F.collect_list(member).alias("anchors")).select(
        F.monotonically_increasing_id().alias("group"), "width", "anchors"
    ), "anchor-groups")


class _Anchors:
    """A group's anchors as arrays; ``low`` and ``high`` have a column for each window."""

    def __init__(self, members: pa.Array, width: int):
        self.ids = members.field("vec_id").to_numpy()
        self.labels = np.array(members.field("label").to_pylist(), dtype=object)
        self.vectors = members.field("vector").flatten().to_numpy().reshape(-1, width)
        windows = members.field("windows").to_pylist()
        size = max(map(len, windows), default=0)
        # A missing window is one that no score fits.
        ends = [[(w["low"], w["high"]) for w in ws] + [(np.inf, -np.inf)] * (size - len(ws)) for ws in windows]
        self.low, self.high = np.array(ends, dtype=np.float64).reshape(len(windows), size, 2).transpose(2, 0, 1)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each anchor in blocks with these zone maps."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return up @ low.T + down @ high.T, up @ high.T + down @ low.T

    def takes(self, labels: np.ndarray, same_label: bool) -> np.ndarray:
        """Whether each anchor looks for rows of each label."""
        return (self.labels[:, None] == labels[None]) == same_label


def _sure_score(least: np.ndarray, inside: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """A score that the k-th best row reaches at least, as whole blocks lie in the window."""
    order = np.argsort(np.where(inside, -least, np.inf), axis=1)
    found = np.cumsum(np.take_along_axis(np.where(inside, rows, 0), order, axis=1), axis=1) > k
    at = np.take_along_axis(order, found.argmax(axis=1)[:, None], axis=1)
    return np.where(found.any(axis=1), np.take_along_axis(least, at, axis=1)[:, 0], -np.inf)


def _choose(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of a page of zone maps that some anchor of the group has to read."""
    for batch in batches:
        for i in range(batch.num_rows):
            width = batch.column("width")[i].as_py()
            anchors, zones = _Anchors(batch.column("anchors")[i].values, width), batch.column("zones")[i].values
            low, high = (zones.field(c).flatten().to_numpy().reshape(-1, width) for c in ("low", "high"))
            rows = zones.field("rows").to_numpy()
            least, most = anchors.bounds(low, high)
            taken = anchors.takes(np.array(zones.field("label").to_pylist(), dtype=object), same_label)
            wanted = np.zeros(len(rows), dtype=bool)
            for start, end in zip(anchors.low.T, anchors.high.T, strict=True):
                start, end = start[:, None], end[:, None]
                sure = _sure_score(least, taken & (least >= start) & (most <= end), rows, k)
                wanted |= (taken & (most >= np.maximum(start, sure[:, None])) & (least <= end)).any(axis=0)
            chosen = np.flatnonzero(wanted)
            yield pa.RecordBatch.from_pydict({
                "group": np.full(len(chosen), batch.column("group")[i].as_py()),
                "block": zones.field("block").to_numpy()[chosen],
                "most": most.max(axis=0)[chosen],
            })


def _best_rows(left: pa.Table, right: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows of some blocks for every window of a group's anchors."""
    found: list[list[np.ndarray]] = []
    if left.num_rows and right.num_rows:
        width = left["width"][0].as_py()
        anchors = _Anchors(left["anchors"][0].values, width)
        size = anchors.low.shape[1]
        held = [[np.zeros(0, dtype=np.int64)] * 2 + [np.zeros(0)] for _ in range(size)]
        reached = np.full(anchors.low.shape, -np.inf)
        for i in np.argsort(-right["most"].to_numpy(), kind="stable"):
            low, high = (np.array(right[c][i].as_py())[None] for c in ("low", "high"))
            (least, most), taken = anchors.bounds(low, high), anchors.takes(np.array([right["label"][i].as_py()], dtype=object), same_label)
            open_windows = taken & (most >= np.maximum(anchors.low, reached)) & (least <= anchors.high)
            asking = np.flatnonzero(open_windows.any(axis=1))
            if not len(asking):
                continue
            ids = right["ids"][i].values.to_numpy()
            scores = anchors.vectors[asking] @ right["vectors"][i].values.to_numpy().reshape(-1, width).T
            own = anchors.ids[asking][:, None] == ids
            for w in range(size):
                start, end = np.maximum(anchors.low, reached)[asking, w, None], anchors.high[asking, w, None]
                fits = (scores >= start) & (scores <= end) & ~own
                if len(ids) > k:
                    kth = np.partition(np.where(fits, scores, -np.inf), -k, axis=1)[:, -k, None]
                    fits &= scores >= kth
                row, column = np.nonzero(fits)
                who, vec_id, score = (np.concatenate(x) for x in zip(held[w], (asking[row], ids[column], scores[row, column]), strict=True))
                order = np.lexsort((vec_id, -score, who))
                who, vec_id, score = who[order], vec_id[order], score[order]
                place = np.arange(len(who)) - np.searchsorted(who, who)
                reached[who[place == k - 1], w] = score[place == k - 1]
                held[w] = [x[place < k] for x in (who, vec_id, score)]
        found = [[anchors.ids[who], np.full(len(who), w), vec_id, score] for w, (who, vec_id, score) in enumerate(held)]
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0)] * 4
    return pa.table({c: x.astype(np.int64) for c, x in zip(("anchor_id", "window", "vec_id", "score"), columns, strict=True)})


def _search(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in every window of scores that an anchor has, ranked from 1."""
    groups = _group_anchors(anchors)
    count = blocks.count()
    pages, lanes = max(1, math.ceil(count / PAGE_BLOCKS)), max(1, math.ceil(count / LANE_BLOCKS))

    def one_of(n: int):
        return F.pmod(F.xxhash64("block"), F.lit(n))

    zone = F.struct("block", "label", F.size("ids").alias("rows"), "low", "high")
    zones = blocks.groupBy("width", one_of(pages).alias("page")).agg(F.collect_list(zone).alias("zones"))
    every_page = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))).alias("page"))
    chosen = materialise(
        every_page.join(zones, ["width", "page"]).select("group", "width", "anchors", "zones")
        .mapInArrow(lambda batches: _choose(batches, k, same_label), "group long, block long, most double")
        .withColumn("lane", one_of(lanes)), "chosen-blocks",
    )
    lanes_asked = chosen.select("group", F.col("lane").alias("asked_lane")).distinct()
    asked = groups.join(lanes_asked, "group").withColumnRenamed("group", "asked_group")
    searched = chosen.join(blocks, "block").groupBy("group", "lane")
    best = asked.groupBy("asked_group", "asked_lane").cogroup(searched).applyInArrow(
        lambda left, right: _best_rows(left, right, k, same_label), "anchor_id long, window long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For every anchor and positive, the best negatives that score clearly lower than the positive.

    Both tables have ``vec_id`` (long, not null), ``label`` and ``vector`` (an array
    of whole numbers as doubles); other columns are ignored.  A score is an inner
    product; higher ones come first, equal ones by smaller vec_id.  An anchor's
    positives are its ``positives`` best rows of the same label.  Negatives are rows
    of another label whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's, both included.

    Rows without a label, and vectors that are null, empty or hold null or
    non-finite components, take no part.  Vectors of different lengths are never
    compared.  Rows with the anchor's own id are neither positive nor negative.
    Repeated rows rank one after the other; of several anchors with one id only one
    counts, the first by label and vector.  Scores are exact below 2**53.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no row.
    """
    prepare_workers(rows.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        columns = ["vec_id", F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector")]
        return table.where(F.col("label").isNotNull() & is_finite("vector")).select(*columns, F.size("vector").alias("width"))

    first = F.min(F.struct("label", "vector", "width"))
    asking = usable(anchors).groupBy("vec_id").agg(first.alias("row")).select("vec_id", "row.*")
    asking = materialise(_on_curve(asking), "anchors")
    blocks = _store_blocks(_on_curve(usable(rows)))

    everything = F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    positive = materialise(_search(asking.withColumn("windows", F.array(everything)), blocks, positives, True), "positives")
    share = [F.col("score") * F.lit(float(p)) / 100 for p in (least_percent, most_percent)]
    window = F.struct("rank", F.ceil(share[0]).cast("double").alias("low"), F.floor(share[1]).cast("double").alias("high"))
    windows = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    negative = _search(asking.join(windows, "vec_id"), blocks, negatives, False)
    pairs = positive.select("anchor_id", F.col("vec_id").alias("positive_id"), (F.col("rank") - 1).alias("window"), F.col("score").alias("positive_score"))
    return pairs.join(negative.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and the embedding in whole multiples of 1/``scale``, rounded down."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.select("vec_id", "label", F.when(is_finite("embedding"), whole).alias("vector"))


def negatives_of_embeddings(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives for each embedding whose ``vec_id`` is a multiple of ``every``."""
    rows = scaled_vectors(embeddings)
    return hard_negatives(rows.where(F.col("vec_id") % every == 0), rows)
