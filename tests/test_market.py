"""Comparable homes, listing periods and changed features against direct computations; all homes are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, km
from proxima.operators.feature_changes import affected_addresses, by_category, changed_sites, feature_differences, updated_features
from proxima.operators.features import address_features
from proxima.session import materialise

SALES = "property_address string, area_name string, price int, latitude float, longitude float, extract_tag string"
GEOCODED = "location_name string, facility_display_name string, facility_type string, latitude float, longitude float"
TAGS = ["20260104T000000", "20260111T000000", "20260118T000000", "20260125T000000"]


@pytest.fixture(scope="module")
def sales(spark):
    """Scattered homes, a tower of 40 units on one point, one home with twelve points, one far away."""
    draw = random.Random(2)
    rows = []
    for i in range(120):
        place = (43.6 + draw.random() / 5, -79.5 + draw.random() / 5)
        rows += [(f"{i} Made Up St", "A", 500000 + draw.randrange(9), *place, t) for t in draw.sample(TAGS, draw.randrange(1, 4))]
    rows += [(f"#{i} - 1 Tower Rd", "B", 300000 + i, 43.7, -79.4, TAGS[0]) for i in range(40)]
    rows += [("2 Tower Rd", "B", 400000 - i, 43.7 + i / 5000, -79.4, TAGS[i % 3]) for i in range(12)]
    rows += [("9 Far Away", "C", 1, 10.0, 170.0, TAGS[3]), ("No place", "C", 2, None, None, TAGS[3])]
    return materialise(spark.createDataFrame(rows, SALES), "test-sales")


@pytest.fixture(scope="module")
def states(spark):
    """Sites before and after: some move, appear or vanish; outdoor tracks appear; then all are gone."""
    draw = random.Random(3)
    names = ["Sport Field", "Outdoor Pool", "Outdoor Rink", "Playground"]
    before = [(f"Park {i}", names[i % 4], f"type {i % 5}", 43.6 + draw.random() / 5, -79.5 + draw.random() / 5) for i in range(60)]
    after = [*before[4:], ("Park 5", "Sport Field", "type 9", *before[5][3:]), ("New park", "Outdoor Pool", "type 1", 43.65, -79.41)]
    after[7] = (*after[7][:3], after[7][3] + 0.01, after[7][4])
    tracks = [("Track", "Outdoor Track", "type 1", 43.7, -79.4)]
    return [materialise(spark.createDataFrame(rows, GEOCODED), "test-state") for rows in (before, after, after + tracks, [])]


def test_updates_equal_full_builds(sales, states):
    features = materialise(address_features(sales, states[0]), "test-features")
    for before, after in zip(states, [*states[1:], states[0]], strict=True):
        updated, fresh = updated_features(sales, features, before, after)
        full = materialise(address_features(sales, after), "test-features")
        assert_same_rows(updated.toPandas(), full.toPandas())
        assert_same_rows(feature_differences(features, fresh).toPandas(), feature_differences(features, full).toPandas())
        assert not feature_differences(features, full).isEmpty()
        features = full


def test_a_change_reaches_only_some_addresses(sales, states):
    """One new pool among others: homes that have a closer one and are over 1 km away are left alone."""
    features = materialise(address_features(sales, states[0]), "test-features")
    pool = states[1].where("location_name = 'New park'")
    changed = changed_sites(states[0], states[0].unionByName(pool))
    affected = {r.property_address for r in affected_addresses(sales, features, changed).collect()}
    closest = {r.property_address: r.proximity for r in by_category(features).where("category = 'Outdoor Pool'").collect()}
    reached = {
        r.property_address for r in sales.where(F.col("latitude").isNotNull()).collect()
        if km((r.latitude, r.longitude), (43.65, -79.41)) <= max(1.0, closest[r.property_address])
    }
    assert affected == reached
    assert 0 < len(affected) < len(closest) / 2
