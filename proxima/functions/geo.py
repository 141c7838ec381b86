"""Great-circle distance and the latitude/longitude grid used for radius joins.

The grid turns "all pairs closer than r" into an equi-join.  Latitude is cut
into bands of height r (as an angle); each band is cut into as many longitude
cells as the band's widest-reaching latitude allows, so that every point within
r of a point lies in its band's 3 x 3 neighbourhood of cells.  Points take one
cell; sites are copied to the (up to) nine cells around them.  Longitude wraps
at +/-180 and bands that touch a pole are a single cell, so the join is exact
anywhere on the sphere.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.settings import EARTH_RADIUS_KM

# Relative widening of cells so rounding in the coordinate arithmetic can never
# push a pair that is within the radius into non-adjacent cells.
_GRID_MARGIN = 1e-6


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``2 R asin(sqrt(h))`` with ``h = sin^2(dphi/2) + cos phi1 cos phi2 sin^2(dlambda/2)``;
    ``h`` above 1 (rounding near antipodes) counts as 1, and a null coordinate
    gives null.  Coordinates are widened to 64 bits before any arithmetic.
    """
    p1 = F.radians(lat1.cast("double"))
    p2 = F.radians(lat2.cast("double"))
    half_dp = F.sin((p2 - p1) / 2)
    half_dl = F.sin((F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))) / 2)
    h = half_dp * half_dp + F.cos(p1) * F.cos(p2) * half_dl * half_dl
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(h))


def normalised_lat_lon(lat: Column, lon: Column) -> tuple[Column, Column]:
    """The same point with latitude in [-90, 90] and longitude in [-180, 180).

    Any real latitude names a point on the sphere for the distance formula:
    beyond a pole it continues down the opposite meridian.
    """
    la = F.pmod(lat.cast("double") + 180.0, F.lit(360.0)) - 180.0
    over = F.abs(la) > 90.0
    nlat = F.when(la > 90.0, 180.0 - la).when(la < -90.0, -180.0 - la).otherwise(la)
    lo = lon.cast("double") + F.when(over, F.lit(180.0)).otherwise(F.lit(0.0))
    nlon = F.pmod(lo + 180.0, F.lit(360.0)) - 180.0
    return nlat, nlon


@dataclass(frozen=True)
class Grid:
    """Cell layout for joining points with sites closer than ``radius_km``.

    The radius is a number, or a column when rows use grids of different sizes.
    """

    radius_km: float | Column
    earth_radius_km: float = EARTH_RADIUS_KM

    @property
    def angle(self) -> Column:
        return F.lit(self.radius_km) / F.lit(float(self.earth_radius_km)) * F.lit(1 + _GRID_MARGIN)

    @property
    def is_global(self) -> Column:
        """True when the radius reaches a quarter of the sphere: one cell holds all."""
        return self.angle >= math.pi / 2

    @property
    def band_height(self) -> Column:
        return F.degrees(self.angle)

    @property
    def last_band(self) -> Column:
        return F.when(self.is_global, 0).otherwise(F.ceil(F.lit(180.0) / self.band_height).cast("int") - 1)

    def band_of(self, nlat: Column) -> Column:
        b = F.floor((nlat + 90.0) / self.band_height).cast("int")
        return F.least(F.greatest(b, F.lit(0)), self.last_band)

    def cells_in_band(self, band: Column) -> Column:
        """Number of longitude cells of a band (1 when it touches a pole)."""
        lower = band.cast("double") * self.band_height - 90.0
        upper = F.least(lower + self.band_height, F.lit(90.0))
        phi_max = F.greatest(F.abs(lower), F.abs(upper))
        reach = F.sin(self.angle) / F.cos(F.radians(phi_max))
        width = F.degrees(F.asin(reach)) * (1 + _GRID_MARGIN)
        n = F.floor(F.lit(360.0) / width).cast("int")
        return F.when(self.is_global | (phi_max >= 90.0) | (reach >= 1.0) | (n < 1), F.lit(1)).otherwise(n)

    def cell_of(self, nlon: Column, n_cells: Column) -> Column:
        width = F.lit(360.0) / n_cells.cast("double")
        return F.pmod(F.floor((nlon + 180.0) / width).cast("int"), n_cells)

    def add_cell(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        """Adds the cell of each point as ``_band`` and ``_cell``, both -1 without coordinates.

        Every step is a column of its own, so that no step is computed twice.  The
        results are never null: a join would otherwise test them for null before
        these steps, on one expression that repeats each step many times over.
        """
        nlat, nlon = normalised_lat_lon(F.col(lat), F.col(lon))
        return (
            points.withColumns({"_nlat": nlat, "_nlon": nlon})
            .withColumn("_band", self.band_of(F.col("_nlat")))
            .withColumn("_cells", self.cells_in_band(F.col("_band")))
            .withColumn("_cell", self.cell_of(F.col("_nlon"), F.col("_cells")))
            .withColumns({c: F.coalesce(c, F.lit(-1)) for c in ("_band", "_cell")})
            .drop("_nlat", "_nlon", "_cells")
        )

    def add_cells_around(self, sites: DataFrame, lat: str, lon: str) -> DataFrame:
        """Copies each site to the (up to nine) cells that cover every point within the radius."""
        nlat, nlon = normalised_lat_lon(F.col(lat), F.col(lon))
        j, n = F.col("_own"), F.col("_cells")
        return (
            sites.withColumns({"_nlat": nlat, "_nlon": nlon})
            .withColumn("_own", self.band_of(F.col("_nlat")))
            .withColumn("_band", F.explode(F.sequence(F.greatest(j - 1, F.lit(0)), F.least(j + 1, self.last_band))))
            .withColumn("_cells", self.cells_in_band(F.col("_band")))
            .withColumn("_own", self.cell_of(F.col("_nlon"), n))
            .withColumn("_cell", F.explode(F.array_distinct(F.array(F.pmod(j - 1, n), j, F.pmod(j + 1, n)))))
            .drop("_nlat", "_nlon", "_cells", "_own")
        )
