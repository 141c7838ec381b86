"""Exact medians and largest distances against direct computations; all rows are made up."""

from __future__ import annotations

import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from helpers import km
from proxima.operators import medians, spread
from proxima.operators.medians import exact_medians
from proxima.operators.spread import largest_spread


@pytest.mark.parametrize("gathered", [3, 10000])
def test_medians_equal_sorted_ones(spark, monkeypatch, gathered):
    """Ties, even and odd counts, single values, wide gaps and one large group."""
    monkeypatch.setattr(medians, "GATHERED", gathered)
    monkeypatch.setattr(medians, "RANGES", 4)
    draw = random.Random(1)
    groups = {
        "large": [draw.gauss(0, 1) for _ in range(301)], "ties": [1.0] * 50 + [2.0] * 50, "gap": [float(i) for i in range(20)] + [1e12 + i for i in range(20)],
        "one": [5.0], "two": [5.0, 8.0], "prices": [float(draw.randrange(9)) for _ in range(64)], "equal": [7.0] * 30,
    }
    rows = [(k, x) for k, xs in groups.items() for x in [*xs, None]] + [("none", None)]
    got = exact_medians(spark.createDataFrame(rows, "k string, value double"), ["k"]).collect()
    assert {r.k: r["median"] for r in got} == {k: statistics.median(xs) for k, xs in groups.items()}


def test_spread_equals_all_pairs(spark, monkeypatch):
    """Many points in one city, a few on a line, and some all over the Earth."""
    monkeypatch.setattr(spread, "PART_POINTS", 50)
    draw = np.random.default_rng(4)
    groups = {
        "city": draw.uniform([43.5, -79.7], [43.9, -79.1], (400, 2)), "line": np.column_stack([np.linspace(43, 44, 9), np.full(9, -79.0)]),
        "earth": draw.uniform([-90, -180], [90, 180], (60, 2)), "pole": draw.uniform([80, -180], [90, 180], (60, 2)), "two": np.array([[0.0, 0.0], [1.0, 1.0]]),
    }
    rows = [(k, float(a), float(b)) for k, points in groups.items() for a, b in [*points, points[0]]] + [("one", 1.0, 1.0), ("one", None, 1.0), ("two", None, None)]
    got = largest_spread(spark.createDataFrame(rows, "id string, latitude double, longitude double"), "id").collect()
    assert {r.id: round(r.max_spread_km, 6) for r in got} == {k: round(max(km(a, b) for a, b in combinations(p, 2)), 6) for k, p in groups.items()}
