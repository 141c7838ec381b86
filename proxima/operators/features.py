"""Geocoding, the pair table and the per-sale proximity features.

The pair table's meaning is "every sale against every geocoded facility", kept
as distinct (address, location, category, type, distance) tuples.  Nothing
here forms those all pairs: counts come from the grid radius join and closest
distances from the two-pass nearest-site search, both over distinct sale points and
distinct sites, so the work grows with the points near each site rather than
with the product of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.functions.geo import haversine_km
from proxima.operators.spatial import CANDIDATE_GRID, closest_candidates, closest_per_category, dealt, in_every_task, radius_join
from proxima.session import materialise
from proxima.settings import FACILITY_COLUMNS, FEATURE_CATEGORIES, NEARBY_KM, category_prefix

def geocode(facilities: DataFrame, postal: DataFrame) -> DataFrame:
    """Facilities with the coordinates of every postal row of exactly their code.

    Unmatched facilities vanish; a code with several postal rows gives one row
    per postal row.  No tag filter: every stored tag of both sides takes part.
    """
    coords = postal.select("postal_code", "latitude", "longitude")
    return facilities.join(coords, "postal_code").select(*FACILITY_COLUMNS, "latitude", "longitude")


def sale_points(sales: DataFrame) -> DataFrame:
    """Distinct (property_address, sale_latitude, sale_longitude) of stored sales.

    De-duplicating first makes a listing repeated across tags, or an address
    with thousands of rows, cost one point each in every later join.
    """
    return sales.select(
        "property_address",
        F.col("latitude").alias("sale_latitude"),
        F.col("longitude").alias("sale_longitude"),
    ).distinct()


def site_points(geocoded: DataFrame) -> DataFrame:
    """Distinct sites: (facility_location, facility_category, facility_type, site point)."""
    return geocoded.select(
        F.col("location_name").alias("facility_location"),
        F.col("facility_display_name").alias("facility_category"),
        "facility_type",
        F.col("latitude").alias("site_latitude"),
        F.col("longitude").alias("site_longitude"),
    ).distinct()


def pairs_within(sales: DataFrame, geocoded: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Every distinct sale point and site strictly closer than ``radius_km``.

    All pairs of an address are in one task, as long as there are few sites.
    """
    points = materialise(sale_points(sales).dropna(subset=["sale_latitude", "sale_longitude"]), "sale-points")
    return _near_sites(dealt(points, "property_address", radius_km=radius_km), site_points(geocoded), radius_km)


def _near_sites(points: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    return radius_join(points, sites, radius_km, "sale_latitude", "sale_longitude", "site_latitude", "site_longitude")


def home_points(sales: DataFrame) -> DataFrame:
    """Sale points, and whether each is its address's only one with coordinates."""
    placed = F.count(F.col("sale_latitude") + F.col("sale_longitude")).over(Window.partitionBy("property_address"))
    return sale_points(sales).withColumn("_only_point", placed == 1)


def _homes(sales: DataFrame) -> DataFrame:
    return materialise(home_points(sales), "sale-points")


def near_tuples(sales: DataFrame, geocoded: DataFrame, radius_km: float = NEARBY_KM, homes: DataFrame | None = None) -> DataFrame:
    """Distinct pair-table tuples closer than ``radius_km`` (an address's points pool).

    ``homes`` holds the ``home_points`` of the same sales, if they are stored already.

    An address with one point meets a site that lies at one place once, so most pairs
    are tuples already; only those of the others are compared.
    """
    stored = _homes(sales) if homes is None else homes
    return _tuples_of_homes(dealt(stored, "property_address", radius_km=radius_km), geocoded, radius_km)


def _tuples_of_homes(homes: DataFrame, geocoded: DataFrame, radius_km: float) -> DataFrame:
    sites = site_points(geocoded).dropna(subset=["site_latitude", "site_longitude"])
    name = ["facility_location", "facility_category", "facility_type"]
    pairs = _near_sites(homes, _with_only(sites, name, "_only_place"), radius_km)
    one_point, one_place = F.col("_only_point"), F.col("_only_place")
    columns = ["property_address", *name, F.col("distance_km").alias("facility_proximity")]
    # Each condition concerns one side, so no pair is measured for more than one of these parts.
    once, moved_home, moved_site = (pairs.where(c).select(*columns) for c in (one_point & one_place, ~one_point, one_point & ~one_place))
    return once.union(moved_home.distinct()).union(moved_site.distinct())


def _with_only(rows: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Adds whether a row is the only one with its ``keys``."""
    return rows.withColumn(flag, F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1)


def count_view(near_tuples: DataFrame, categories=FEATURE_CATEGORIES) -> DataFrame:
    """Per address with any nearby tuple: count per category, null when none."""
    return near_tuples.groupBy("property_address").agg(
        *[
            F.sum(F.when(F.col("facility_category") == c, F.lit(1))).cast("long").alias(f"{category_prefix(c)}_count")
            for c in categories
        ]
    )


def point_minima(sales: DataFrame, geocoded: DataFrame, categories=FEATURE_CATEGORIES) -> DataFrame:
    """Closest distance per distinct sale coordinate and category, however far.

    Returns ``point_lat``, ``point_lon``, ``category``, ``min_km``.
    """
    coords = sale_points(sales).select(
        F.col("sale_latitude").alias("point_lat"), F.col("sale_longitude").alias("point_lon")
    ).where(F.col("point_lat").isNotNull() & F.col("point_lon").isNotNull()).distinct()
    sites = site_points(geocoded).select(
        F.col("facility_category").alias("category"),
        F.col("site_latitude").alias("site_lat"),
        F.col("site_longitude").alias("site_lon"),
    )
    wanted = coords.withColumn("category", F.explode(F.array(*[F.lit(c) for c in categories])))
    return closest_per_category(wanted, sites)


def address_minima(sales: DataFrame, minima: DataFrame) -> DataFrame:
    """Per address and category, the minimum over all of the address's points."""
    pts = sale_points(sales)
    return pts.join(
        minima,
        (pts.sale_latitude == minima.point_lat) & (pts.sale_longitude == minima.point_lon),
    ).groupBy("property_address", "category").agg(F.min("min_km").alias("min_km"))


def pivot_closest(per_address: DataFrame, addresses: DataFrame, categories=FEATURE_CATEGORIES,
                  suffix: str = "proximity") -> DataFrame:
    """One row per address of ``addresses`` with a distance column per category."""
    wide = per_address.groupBy("property_address").agg(
        *[F.min(F.when(F.col("category") == c, F.col("min_km"))).alias(f"{category_prefix(c)}_{suffix}") for c in categories]
    )
    return addresses.join(wide, "property_address", "left")


def closest_view(sales: DataFrame, geocoded: DataFrame, categories=FEATURE_CATEGORIES) -> DataFrame:
    """Per address, the closest site distance of each category at any range.

    Every address with a point has pair-table rows as soon as any site exists,
    so the view lists all addresses then; with no sites at all it is empty.
    """
    addresses = sales.select("property_address").distinct()
    if geocoded.isEmpty():
        addresses = addresses.limit(0)
    minima = point_minima(sales, geocoded, categories)
    return pivot_closest(address_minima(sales, minima), addresses, categories)


def address_features(sales: DataFrame, geocoded: DataFrame, categories=FEATURE_CATEGORIES,
                     radius_km: float = NEARBY_KM, near: DataFrame | None = None,
                     homes: DataFrame | None = None) -> DataFrame:
    """One row per distinct stored address with the eight feature columns.

    ``near`` holds the ``near_tuples`` of the same tables and radius, and ``homes`` the
    ``home_points`` of the same sales, if they are stored already.

    Counts are distinct nearby tuples (0 when none); distances are the closest
    site of the category at any range (null when the category has no site).

    Homes are dealt by address once.  Each meets the sites inside the radius, which are
    counted, and those outside that can be the closest of their category; one aggregate
    over both gives all features without moving either.
    """
    cats = list(categories)
    geo = geocoded.where(F.col("facility_display_name").isin(*cats))
    stored = _homes(sales) if homes is None else homes
    # Stored tuples are grouped by address once more in any case, so dealing the homes would save nothing.
    homes = dealt(stored, "property_address", radius_km=radius_km) if near is None else stored
    near = _tuples_of_homes(homes, geo, radius_km) if near is None else near
    counted = near.select("property_address", F.col("facility_category").alias("category"), F.col("facility_proximity").alias("km"), F.lit(True).alias("near"))
    rows = counted.union(_closest_beyond(homes, _candidates(stored, geo, radius_km)).withColumn("near", F.lit(False)))
    every = homes.select("property_address", F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(False))
    prefixes = [category_prefix(c) for c in cats]
    return rows.union(every).groupBy("property_address").agg(
        *[F.count(F.when((F.col("category") == c) & F.col("near"), F.lit(1))).cast("int").alias(f"{p}_nearby") for c, p in zip(cats, prefixes)],
        *[F.min(F.when(F.col("category") == c, F.col("km"))).alias(f"{p}_proximity") for c, p in zip(cats, prefixes)],
    )


_POINT = {"sale_latitude": "point_lat", "sale_longitude": "point_lon"}


def _candidates(homes: DataFrame, geocoded: DataFrame, radius_km: float) -> DataFrame:
    """The sites that can be the closest of their category to a home, unless one inside the radius is."""
    place = {"site_latitude": "site_lat", "site_longitude": "site_lon", "facility_category": "category"}
    return materialise(closest_candidates(homes.withColumnsRenamed(_POINT), site_points(geocoded).withColumnsRenamed(place), radius_km), "candidates")


def _closest_beyond(homes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distances from homes to the ``candidates`` for the closest site of a category."""
    cells = CANDIDATE_GRID.add_cell(homes.withColumnsRenamed(_POINT), "point_lat", "point_lon")
    distance = haversine_km(F.col("point_lat"), F.col("point_lon"), F.col("site_lat"), F.col("site_lon"))
    return cells.join(in_every_task(candidates), ["_band", "_cell"]).select("property_address", "category", distance.alias("km"))
