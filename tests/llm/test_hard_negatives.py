"""Hard negatives against a comparison of all rows, and the Hilbert curve's own laws."""

from __future__ import annotations

import numpy as np
import pytest

from proxima.llm import hard_negatives
from proxima.llm.hard_negatives import hard_negatives as mine
from proxima.llm.hard_negatives import hilbert_places, negatives_of_embeddings

ROWS = "vec_id long, label int, vector array<double>, rank int"


def expected(rows: list[tuple], every: int, positives: int = 5, negatives: int = 10) -> list[tuple]:
    out = []
    usable = [(i, label, v) for i, label, v, _ in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for anchor_id, label, vector in usable:
        if anchor_id % every:
            continue
        scored = [(-int(np.dot(vector, v)), i, other) for i, other, v in usable if i != anchor_id and len(v) == len(vector)]
        scored.sort()
        for score, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out += [(anchor_id, positive_id, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fitting[:negatives])]
    return sorted(out)


def found(table) -> list[tuple]:
    return sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in table.collect())


@pytest.fixture(scope="module")
def rows():
    """Groups of near copies, many equal vectors, odd vectors and ones of another length."""
    draw = np.random.default_rng(8)
    centres = draw.integers(-60, 60, (12, 10))
    values = [(centres[i % 12] + draw.integers(-9, 9, 10)).tolist() for i in range(500)] + [centres[0].tolist()] * 80
    out = [(i, int(draw.integers(0, 3)), [float(x) for x in v], 7) for i, v in enumerate(values)]
    odd = [None, [], [float("nan")] * 10, [None] + [1.0] * 9, [float("inf")] + [1.0] * 9, [0.0] * 10, [3.0, 4.0], [3.0, 5.0], [2.0, 2.0]]
    out += [(600 + i, i % 2, v, 7) for i, v in enumerate(odd)]
    return [*out, (700, None, [1.0] * 10, 7), out[11], out[12]]


@pytest.mark.parametrize("size", [16, 1024])
def test_negatives_match_all_pairs(spark, rows, monkeypatch, size):
    for name in ("BLOCK_ROWS", "GROUP_ROWS", "PAGE_BLOCKS"):
        monkeypatch.setattr(hard_negatives, name, size)
    table = spark.createDataFrame(rows, ROWS)
    assert found(mine(table.where("vec_id % 9 = 0"), table)) == expected(rows, 9)


def test_no_rows(spark, rows):
    nothing = spark.createDataFrame([], ROWS)
    assert found(mine(nothing, nothing)) == []
    assert found(mine(nothing, spark.createDataFrame(rows, ROWS))) == []
    assert found(negatives_of_embeddings(spark.createDataFrame([(0, None, None)], "vec_id long, label int, embedding array<float>"))) == []


def test_bounds_rule_blocks_out():
    """Two blocks far apart: the anchor needs only the one on its own side."""
    anchors = object.__new__(hard_negatives._Anchors)
    anchors.vectors = np.array([[5.0, -2.0]])
    least, most = anchors.bounds(np.array([[1.0, -3.0], [-9.0, 4.0]]), np.array([[2.0, -1.0], [-7.0, 6.0]]))
    assert (least.tolist(), most.tolist()) == ([[7.0, -57.0]], [[16.0, -43.0]])
    sure = hard_negatives._sure_score(least, np.ones((1, 2), dtype=bool), np.array([6, 6]), 5)
    assert sure.tolist() == [7.0] and most[0, 1] < sure[0]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_neighbours(dimensions, bits):
    """Every cell has a place of its own, and the next place is one step away."""
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    places = hilbert_places(cells, bits)
    assert sorted(places) == list(range(cells.shape[1]))
    steps = np.abs(np.diff(cells[:, np.argsort(places)], axis=1)).sum(axis=0)
    assert (steps == 1).all()
