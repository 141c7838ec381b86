"""Distinct tuples of addresses and the sites near them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from proxima.functions.geo import haversine_km
from proxima.operators.features import address_features, home_points, near_tuples, pairs_within, site_points
from proxima.session import materialise


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up homes, two of them with several points, and sites, some of one name at two places."""
    sales = spark.createDataFrame(
        [("a", 43.65, -79.38), ("a", 43.65, -79.38), ("a", 43.652, -79.38), ("a", 43.7, -79.4), ("b", 43.651, -79.381),
         ("c", 43.7, -79.401), ("d", None, None), ("e", 10.0, 10.0)],
        "property_address string, latitude float, longitude float")
    sites = spark.createDataFrame(
        [("park", "Outdoor Pool", "pool", 43.651, -79.38), ("park", "Outdoor Pool", "pool", 43.651, -79.382),
         ("park", "Outdoor Pool", "pool", 43.651, -79.38), ("yard", "Sport Field", "field", 43.701, -79.4), (None, "Sport Field", "field", 43.65, -79.38)],
        "location_name string, facility_display_name string, facility_type string, latitude float, longitude float")
    return sales, sites


def test_tuples_equal_those_of_all_pairs(tables):
    sales, sites = tables
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("site_latitude"), F.col("site_longitude"))
    pairs = sales.crossJoin(site_points(sites)).withColumn("d", d).where("d < 1")
    expected = pairs.select("property_address", "facility_location", "facility_category", "facility_type", "d").distinct().collect()
    got = near_tuples(sales, sites, 1.0).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == {tuple(r) for r in expected}


@pytest.mark.parametrize("near", [near_tuples, pairs_within])
def test_pairs_are_counted_by_address_without_moving_them(tables, near):
    counts = near(*tables, 1.0).groupBy("property_address").count()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("BroadcastHashJoin")]


def test_features_from_stored_tuples_equal_those_computed_anew(tables):
    sales, sites = tables
    stored = materialise(near_tuples(sales, sites), "test-tuples")
    expected = {tuple(r) for r in address_features(sales, sites).collect()}
    assert {tuple(r) for r in address_features(sales, sites, near=stored).collect()} == expected


def test_stored_points_serve_tuples_and_features_and_are_not_dealt_again(tables):
    sales, sites = tables
    points = materialise(home_points(sales), "test-points")
    stored = materialise(near_tuples(sales, sites, homes=points), "test-tuples")
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in near_tuples(sales, sites).collect()}
    features = address_features(sales, sites, near=stored, homes=points)
    assert {tuple(r) for r in features.collect()} == {tuple(r) for r in address_features(sales, sites).collect()}
    assert "REPARTITION_BY_NUM" not in features._jdf.queryExecution().executedPlan().toString()


def test_features_equal_those_of_all_pairs_and_homes_stay_where_they_are(spark):
    """Made-up homes in a few crowded cells and far away, one on each side of the date line."""
    crowd = [(f"home {n}", 43.6 + (n % 17) * 0.0011, -79.4 + (n % 23) * 0.0013) for n in range(120)]
    sales = spark.createDataFrame(
        [*crowd, ("home 3", 43.9, -79.1), ("zero", 0.0, 0.0), ("nowhere", None, None), ("half", 43.6, None), ("east", -16.0, 179.999), ("west", -16.0, -179.999)],
        "property_address string, latitude float, longitude float")
    sites = spark.createDataFrame(
        [(f"site {n}", ("Outdoor Pool", "Sport Field")[n % 2], "made-up type", 43.5 + (n % 7) * 0.031, -79.5 + (n % 11) * 0.027) for n in range(70)]
        + [("island", "Outdoor Rink", "made-up type", -16.01, 179.9)],
        "location_name string, facility_display_name string, facility_type string, latitude float, longitude float")
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("site_latitude"), F.col("site_longitude"))
    expected = {}
    for r in sales.crossJoin(site_points(sites)).withColumn("d", d).collect():
        if r.d is not None:
            expected.setdefault((r.property_address, r.facility_category), set()).add((r.facility_location, r.d))
    features = address_features(sales, sites)
    got = features.collect()
    assert {r.property_address for r in got} == {r.property_address for r in sales.collect()} and len(got) == 125
    for r in got:
        for category, prefix in (("Outdoor Pool", "outdoor_pool"), ("Sport Field", "sport_field"), ("Outdoor Rink", "outdoor_rink"), ("Outdoor Track", "outdoor_track")):
            found = expected.get((r.property_address, category), set())
            assert r[f"{prefix}_nearby"] == sum(km < 1 for _, km in found)
            assert r[f"{prefix}_proximity"] == (pytest.approx(min(km for _, km in found), rel=1e-9) if found else None)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("BroadcastHashJoin")]
