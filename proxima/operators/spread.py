"""The largest distance between two points of a group.

It lies between two corners of the group's convex hull, as long as the points are
within an eighth of the Earth's circumference of one of them.  Hulls of parts are
built first and their corners then merged, so a group with many points is never
gathered whole and its points aren't paired with each other.  Points that are
farther apart than that are all kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.session import ship_library
from proxima.settings import EARTH_RADIUS_KM

PART_POINTS = 4096  # points that a task reduces at once
_CORNERS = "lat double, lon double"


def _unit(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon)
    return np.column_stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])


def hull_corners(lat: np.ndarray, lon: np.ndarray, centre: tuple[float, float]) -> np.ndarray:
    """Indexes of points that include all corners of the hull around ``centre``.

    Great circles are straight lines in the projection from the Earth's middle onto
    the plane that touches it at ``centre``.
    """
    (mid,) = _unit(*(np.array([c]) for c in centre))
    points = _unit(lat, lon)
    height = points @ mid
    if height.min() < np.cos(np.pi / 4):
        return np.arange(len(lat))
    east = np.cross([0.0, 0.0, 1.0] if abs(mid[2]) < 0.9 else [1.0, 0.0, 0.0], mid)
    east /= np.linalg.norm(east)
    flat = np.column_stack([points @ east, points @ np.cross(mid, east)]) / height[:, None]
    order = np.lexsort((flat[:, 1], flat[:, 0]))

    def side(indexes) -> list[int]:
        chain: list[int] = []
        for i in indexes:
            while len(chain) > 1:
                a, b = flat[chain[-1]] - flat[chain[-2]], flat[i] - flat[chain[-2]]
                if a[0] * b[1] - a[1] * b[0] > 0:
                    break
                chain.pop()
            chain.append(i)
        return chain

    return np.unique(side(order) + side(order[::-1]))


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple[float, float]]:
    return table["lat"].to_numpy(), table["lon"].to_numpy(), (table["mid_lat"][0].as_py(), table["mid_lon"][0].as_py())


def _corners(table: pa.Table) -> pa.Table:
    return table.take(hull_corners(*_columns(table)))


def _farthest(table: pa.Table, key: str) -> pa.Table:
    lat, lon, centre = _columns(table)
    kept = hull_corners(lat, lon, centre)
    phi, lam = np.radians(lat[kept]), np.radians(lon[kept])
    most = 0.0
    for p, m in zip(phi, lam, strict=True):
        h = np.sin((phi - p) / 2) ** 2 + np.cos(phi) * np.cos(p) * np.sin((lam - m) / 2) ** 2
        most = max(most, float(h.max()))
    return pa.table({key: table[key][:1], "max_spread_km": [2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(min(most, 1.0)))]})


def largest_spread(points: DataFrame, key: str) -> DataFrame:
    """The largest great-circle distance in km between two points of every ``key``.

    ``points`` has ``key`` (a string), ``latitude`` and ``longitude``; null coordinates
    are no points.  Keys with fewer than two distinct points are left out.
    """
    ship_library(points.sparkSession)
    distinct = points.select(key, F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")).dropna().distinct()
    mid = F.min(F.struct("lat", "lon")).alias("mid")
    groups = distinct.groupBy(key).agg(F.count("*").alias("points"), mid).where("points > 1")
    part = F.pmod(F.xxhash64("lat", "lon"), F.ceil(F.col("points") / PART_POINTS))
    dealt = distinct.join(groups, key).select(key, part.alias("part"), "lat", "lon", F.col("mid.lat").alias("mid_lat"), F.col("mid.lon").alias("mid_lon"))
    corners = dealt.groupBy(key, "part").applyInArrow(_corners, dealt.schema)
    return corners.groupBy(key).applyInArrow(lambda t: _farthest(t, key), f"`{key}` string, max_spread_km double")
