"""The grid radius join equals the brute-force filtered cross join."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from proxima.functions.geo import haversine_km
from proxima.operators.spatial import closest_per_category, radius_join, ranked_by_distance

# Made-up points chosen to sit on cell edges, across the antimeridian, near
# both poles, at the equator and at out-of-range latitudes.
POINTS = [
    (43.6532, -79.3832), (43.6621, -79.3957), (0.0, 0.0), (0.0, 179.9995), (0.0, -179.9995),
    (89.9999, 10.0), (89.9990, -170.0), (-89.9995, 45.0), (43.6532, -79.3700), (10.0, 0.0045),
    (10.0, -0.0045), (-33.8688, 151.2093), (95.0, 20.0), (43.0, 180.0), (None, 1.0),
]
SITES = [
    (43.6540, -79.3840, "Outdoor Pool"), (43.6600, -79.3900, "Sport Field"), (0.0, 179.9999, "Outdoor Pool"),
    (0.0, -179.9999, "Sport Field"), (89.9995, 100.0, "Outdoor Rink"), (-89.9999, -135.0, "Outdoor Rink"),
    (10.0, 0.0, "Outdoor Track"), (-33.87, 151.21, "Outdoor Pool"), (85.0, -160.0, "Sport Field"),
    (43.0, -179.9999, "Outdoor Track"),
]


@pytest.fixture(scope="module")
def frames(spark):
    pts = spark.createDataFrame(
        [(i, la, lo) for i, (la, lo) in enumerate(POINTS)], "pid int, point_lat float, point_lon float")
    sites = spark.createDataFrame(
        [(j, la, lo, c) for j, (la, lo, c) in enumerate(SITES)], "sid int, site_lat float, site_lon float, category string")
    return pts, sites


def brute(pts, sites, radius):
    d = haversine_km(F.col("point_lat"), F.col("point_lon"), F.col("site_lat"), F.col("site_lon"))
    return {(r.pid, r.sid) for r in pts.crossJoin(sites).where(d < radius).select("pid", "sid").collect()}


@pytest.mark.parametrize("radius", [0.05, 1.0, 25.0, 700.0, 12000.0])
def test_grid_join_equals_cross_join(frames, radius):
    pts, sites = frames
    got = {(r.pid, r.sid) for r in radius_join(pts, sites, radius, "point_lat", "point_lon", "site_lat", "site_lon")
           .select("pid", "sid").collect()}
    assert got == brute(pts, sites, radius)


def test_haversine_edges(spark):
    row = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0, 43.5, -79.5, None)],
                                "a double, b double, c double, d double, e double, f double, g double").select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("antipodes"),
        haversine_km(F.col("e"), F.col("f"), F.col("e"), F.col("f")).alias("same"),
        haversine_km(F.col("g"), F.col("f"), F.col("e"), F.col("f")).alias("missing"),
    ).first()
    assert math.isclose(row.antipodes, math.pi * 6371.0, rel_tol=1e-12)
    assert row.same == 0.0
    assert row.missing is None


def test_closest_search_equals_brute_force_minimum(frames):
    pts, sites = frames
    pts = pts.where(F.col("point_lat").isNotNull()).select("point_lat", "point_lon").distinct()
    wanted = pts.crossJoin(sites.select("category").distinct())
    got = {(r.point_lat, r.point_lon, r.category): r.min_km for r in closest_per_category(wanted, sites).collect()}
    d = haversine_km(F.col("point_lat"), F.col("point_lon"), F.col("site_lat"), F.col("site_lon"))
    exp = {(r.point_lat, r.point_lon, r.category): r.m for r in
           pts.crossJoin(sites).groupBy("point_lat", "point_lon", "category").agg(F.min(d).alias("m")).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert math.isclose(got[k], exp[k], rel_tol=1e-12)


def test_ranked_search_with_a_dense_cell_and_a_far_site(spark):
    """Many points and sites in one city block, one site a continent away, one lone point."""
    pts = spark.range(300).select(
        (F.col("id") % 120).alias("owner"), (43.65 + F.col("id") * 1e-5).cast("float").alias("point_lat"),
        (-79.38 - F.col("id") % 7 * 1e-5).cast("float").alias("point_lon"),
    ).union(spark.createDataFrame([(999, -45.0, 170.0)], "owner long, lat float, lon float"))
    sites = spark.range(60).select(
        F.col("id").alias("site"), (43.651 + F.col("id") % 20 * 1e-5).cast("float").alias("site_lat"),
        F.lit(-79.3801).cast("float").alias("site_lon"),
    ).union(spark.createDataFrame([(777, 10.0, 20.0)], "site long, lat float, lon float"))
    d = haversine_km(F.col("point_lat"), F.col("point_lon"), F.col("site_lat"), F.col("site_lon"))
    pairs = {(r.owner, r.d, r.site) for r in pts.crossJoin(sites).select("owner", "site", d.alias("d")).collect()}
    for k in (3, 70):
        expected = {}
        for owner, distance, site in sorted(pairs):
            rows = expected.setdefault(owner, [])
            if len(rows) < k:
                rows.append((len(rows) + 1, site, distance))
        got = {}
        for r in ranked_by_distance(pts, sites, ["owner"], ["owner", "site"], ["site"], k).collect():
            got.setdefault(r.owner, []).append((r["rank"], r.site, r.distance_km))
        assert {o: sorted(rows) for o, rows in got.items()} == expected
