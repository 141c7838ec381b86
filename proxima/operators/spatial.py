"""Distance joins between sale points and sites without forming all pairs.

``radius_join`` is the spatial equi-join on the grid of ``proxima.functions.geo``
followed by the exact distance test.

The nearest-site searches take two passes, whatever the size of the tables.
The first bounds how far each point has to look: sites are laid on grids of
growing cell size, every cell keeps a few of those inside it, and one probe for
each group of neighbouring points measures those of the smallest cell that holds
enough.  The k-th distance that it finds, plus the way to it, bounds the k-th
distance of every point of its group.  The second pass joins each point once, on
the smallest grid that covers its bound, so a point meets few sites in a dense city
and in open country alike.  Sites are only copied to cells that hold a point.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.functions.geo import Grid, haversine_km
from proxima.session import materialise
from proxima.settings import EARTH_RADIUS_KM
from proxima.sources.raw import spread

# Radii, in km, of the grids that searches use.  The last one spans the sphere.
SEARCH_RADII = tuple(0.125 * 3.0**i for i in range(-2, 12))

# Grids from this radius on take their sites from what its cells keep.
SPARSE_RADIUS_KM = SEARCH_RADII[3]

# Cell size, in km, of the points that share one probe; and where sites are as dense as points.
PROBE_CELL_KM = 0.375
DENSE_PROBE_CELL_KM = 0.02

# Sites that a cell keeps for the first pass, for each site that is asked for.
KEPT_PER_CELL = 4

# Points of one cell that share a task in the second pass; a cell with more is dealt over several.
POINTS_PER_KEY = 5_000

# Sites are copied to the grids that points within this many km of them use.
AREA_KM = SEARCH_RADII[4]

# Added to every bound, in km: more than rounding can take from a distance.
BOUND_SLACK_KM = 0.001

# Sites, copied to their cells, that every task may hold; more than that are shuffled to the points.
SITES_PER_TASK = 500_000

# Points that one task joins with the sites within 1 km of them; fewer for larger areas.
POINTS_PER_TASK = 25_000


# Cells whose points share the sites that can be the closest to them.
CANDIDATE_GRID = Grid(PROBE_CELL_KM)


def in_every_task(sites: DataFrame) -> DataFrame:
    """Lets every task hold all of the stored ``sites`` if they are few.

    The points then stay where they are, and so do their pairs, which are many times
    more: grouping pairs by what the points are dealt by moves nothing.
    """
    return F.broadcast(sites) if sites.count() <= SITES_PER_TASK else sites


def dealt(points: DataFrame, *keys: str, radius_km: float = 1.0) -> DataFrame:
    """Deals stored points by ``keys``, over as many tasks as their pairs within ``radius_km`` ask for."""
    wanted = math.ceil(points.count() * max(1.0, radius_km**2) / POINTS_PER_TASK)
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, wanted)
    return points.repartition(tasks, *keys)


def radius_join(points: DataFrame, sites: DataFrame, radius_km: float,
                point_lat: str, point_lon: str, site_lat: str, site_lon: str,
                on: tuple[str, ...] = (), distance: str = "distance_km") -> DataFrame:
    """Every (point, site) pair strictly closer than ``radius_km``, with its distance.

    Equi-joins points and sites on grid cells (and on the ``on`` columns), then
    keeps pairs whose great-circle distance is below the radius.  Rows with a
    null coordinate never match.  Where sites are few, points stay in their tasks.
    """
    grid = Grid(radius_km)
    around = in_every_task(materialise(grid.add_cells_around(sites, site_lat, site_lon), "sites-around"))
    joined = grid.add_cell(points, point_lat, point_lon).join(around, ["_band", "_cell", *on]).drop("_band", "_cell")
    d = haversine_km(F.col(point_lat), F.col(point_lon), F.col(site_lat), F.col(site_lon))
    return joined.withColumn(distance, d).where(F.col(distance) < F.lit(radius_km))


_CELL = ["_radius", "_band", "_cell"]
CELL_KEYS = ["_grid", "_band", "_cell", "_salt"]


def _with_cell(points: DataFrame) -> DataFrame:
    """Adds the cell of each point on the grid of its own ``_radius``."""
    return Grid(F.col("_radius")).add_cell(points, "point_lat", "point_lon")


def _on_grids(rows: DataFrame, radii) -> DataFrame:
    """Repeats every row for each of the given grids."""
    return rows.withColumn("_radius", F.explode(F.array(*[F.lit(r) for r in radii])))


def _bounded(points: DataFrame, sites: DataFrame, names: list[str], k: int, on: list[str], probe_km: float = PROBE_CELL_KM) -> DataFrame:
    """Adds ``_bound``: no less than the distance to the k-th site with its own ``names``.

    It is null where fewer than ``k`` such sites exist.  Large cells choose among the
    sites that smaller ones keep: a small cell that leaves any out keeps ``k`` at least.
    """
    order = Window.partitionBy(*_CELL, *on).orderBy(F.xxhash64(*names), *names)

    def kept_on(rows: DataFrame, radii) -> DataFrame:
        # Rows of one name share a dense rank, so cells are cut down before their rows move, and these move once.
        placed = Grid(F.col("_radius")).add_cell(_on_grids(rows, radii), "site_lat", "site_lon")
        first = placed.withColumn("_n", F.dense_rank().over(order)).where(F.col("_n") <= KEPT_PER_CELL * k)
        return first.groupBy(*_CELL, *on, *names).agg(F.min(F.struct("site_lat", "site_lon")).alias("_site"))

    place = [c for c in ("site_lat", "site_lon") if c not in names]
    few = materialise(kept_on(sites, [SPARSE_RADIUS_KM]).select(*on, *names, *[f"_site.{c}" for c in place]), "sparse-sites")
    fine, coarse = ([r for r in SEARCH_RADII if (r < SPARSE_RADIUS_KM) == small] for small in (True, False))
    kept = materialise(
        kept_on(sites, fine).unionByName(kept_on(few, coarse)).groupBy(*_CELL, *on).agg(F.collect_list("_site").alias("_sites")), "kept-sites"
    )
    group_cell = ["_group_band", "_group_cell"]
    points = spread(materialise(
        Grid(probe_km).add_cell(points, "point_lat", "point_lon")
        .withColumnsRenamed({"_band": "_group_band", "_cell": "_group_cell"}),
        "points",
    ))
    # Any place serves as a probe, as the way to it is added to what it finds.
    probe = [*group_cell, *on, "probe_lat", "probe_lon"]
    probes = points.groupBy(*group_cell, *on).agg(F.min("point_lat").alias("probe_lat"), F.min("point_lon").alias("probe_lon"))
    looks = Grid(F.col("_radius")).add_cell(_on_grids(probes, SEARCH_RADII), "probe_lat", "probe_lon")
    smallest = looks.join(kept.select(*_CELL, *on, (F.size("_sites") >= k).alias("_enough")), [*_CELL, *on]).groupBy(*probe).agg(
        F.coalesce(F.min(F.when(F.col("_enough"), F.col("_radius"))), F.lit(SEARCH_RADII[-1])).alias("_radius")
    )
    distances = F.transform(
        "_sites", lambda s: haversine_km(F.col("probe_lat"), F.col("probe_lon"), s["site_lat"], s["site_lon"])
    )
    found = Grid(F.col("_radius")).add_cell(smallest, "probe_lat", "probe_lon").join(kept, [*_CELL, *on]).select(
        *probe, F.get(F.sort_array(distances), F.lit(k - 1)).alias("_found")
    )
    way = haversine_km(F.col("point_lat"), F.col("point_lon"), F.col("probe_lat"), F.col("probe_lon"))
    found = in_every_task(materialise(found, "found"))  # one row for each group of points, so the points can stay where they are
    return (
        points.join(found, [*group_cell, *on])
        .withColumn("_bound", F.col("_found") + way + F.lit(BOUND_SLACK_KM))
        .drop(*group_cell, "probe_lat", "probe_lon", "_found")
    )


def _sites_on_used_grids(points: DataFrame, sites: DataFrame, used: list[float]) -> DataFrame:
    """Every site with each ``_radius`` that a point uses which can reach it.

    A few distant points use large grids; sites far from them are not copied there.
    """
    area = ["_radius", "_band", "_cell"]
    grid = Grid(F.greatest("_radius", F.lit(AREA_KM)))
    reached = materialise(grid.add_cells_around(points.select("_radius", "point_lat", "point_lon"), "point_lat", "point_lon").select(*area).distinct(), "areas")
    return grid.add_cell(_on_grids(sites, used), "site_lat", "site_lon").join(reached, area, "left_semi").drop("_band", "_cell")


def pairs_within_bound(points: DataFrame, sites: DataFrame, on: list[str], by: tuple[str, ...] = ("point_lat", "point_lon"),
                       keep_cells: bool = False) -> DataFrame:
    """Every point with the sites no farther than its ``_bound`` (null: all sites).

    Points are dealt by the ``by`` columns and stay there if there are few sites.
    Otherwise points and sites meet by cell, and only crowded cells are dealt over
    several keys.  ``keep_cells`` keeps the columns of ``CELL_KEYS``: all pairs of a
    point agree in them, and grouping by them as well moves no pair.
    """
    covering = F.coalesce(*[F.when(F.col("_bound") <= r, F.lit(r)) for r in SEARCH_RADII], F.lit(SEARCH_RADII[-1]))
    keyed = materialise(_with_cell(points.withColumn("_radius", covering)), "bounded-points")
    used = [r["_radius"] for r in keyed.select("_radius").distinct().collect()] or [SEARCH_RADII[0]]  # no more than there are grids
    cell = ["_grid", "_band", "_cell", *on]

    def numbered(rows: DataFrame) -> DataFrame:
        """Grids as whole numbers: Spark rewrites fractional join keys, and then moves rows that lie right already."""
        return rows.withColumn("_grid", (F.col("_radius") * 1e6).cast("long")).drop("_radius")

    if sites.count() * 9 * len(used) <= SITES_PER_TASK:
        around = Grid(F.col("_radius")).add_cells_around(_on_grids(sites, used), "site_lat", "site_lon")
        pairs = dealt(numbered(keyed), *by).join(F.broadcast(numbered(around)), cell).withColumn("_salt", F.lit(0))
    else:
        around = numbered(Grid(F.col("_radius")).add_cells_around(_sites_on_used_grids(keyed, sites, used), "site_lat", "site_lon"))
        keyed = numbered(keyed)
        parts = F.ceil(F.count("*") / POINTS_PER_KEY).cast("int")
        crowded = F.broadcast(materialise(keyed.groupBy(*cell).agg(parts.alias("_parts")).where("_parts > 1"), "crowded-cells"))  # few by definition
        parts = F.coalesce("_parts", F.lit(1))
        salted = keyed.join(crowded, cell, "left").withColumn("_salt", F.pmod(F.xxhash64("point_lat", "point_lon"), parts).cast("int")).drop("_parts")
        copied = around.join(crowded, cell, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
        pairs = salted.join(copied, [*cell, "_salt"])
    d = haversine_km(F.col("point_lat"), F.col("point_lon"), F.col("site_lat"), F.col("site_lon"))
    near = pairs.withColumn("distance_km", d).where(F.col("_bound").isNull() | (F.col("distance_km") <= F.col("_bound"))).drop("_bound")
    return near if keep_cells else near.drop(*CELL_KEYS)


def closest_per_category(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Minimum distance from every point to a site of its category, however far.

    ``points``: distinct ``point_lat``, ``point_lon`` and ``category``, without
    null coordinates.  ``sites``: ``category``, ``site_lat``, ``site_lon``.
    Returns the columns of ``points`` and ``min_km``; points whose category has
    no site are left out.
    """
    keys = ["point_lat", "point_lon", "category"]
    places = sites.select("category", "site_lat", "site_lon").dropna().distinct()
    places = materialise(places, "places")
    bounded = _bounded(points.select(*keys), places, ["site_lat", "site_lon"], 1, ["category"])
    return pairs_within_bound(bounded, places, ["category"]).groupBy(*keys).agg(F.min("distance_km").alias("min_km"))


def closest_candidates(points: DataFrame, sites: DataFrame, beyond_km: float) -> DataFrame:
    """The sites that can be the closest of their category to a point, for every cell that holds points.

    ``points``: ``point_lat`` and ``point_lon``.  ``sites``: ``category``, ``site_lat``
    and ``site_lon``.  Returns the columns of ``sites`` with the ``_band`` and ``_cell`` of
    the points on ``CANDIDATE_GRID``.  Cells whose points all have a site of the
    category closer than ``beyond_km`` are left out.  There are as many rows as the area
    of the points asks for, however many points it holds.
    """
    low, high = (lambda c: F.min(c).cast("double")), (lambda c: F.max(c).cast("double"))
    boxes = CANDIDATE_GRID.add_cell(points.dropna(subset=["point_lat", "point_lon"]), "point_lat", "point_lon").groupBy("_band", "_cell").agg(
        ((low("point_lat") + high("point_lat")) / 2).alias("point_lat"), ((low("point_lon") + high("point_lon")) / 2).alias("point_lon"),
        ((high("point_lat") - low("point_lat")) / 2).alias("_up"), ((high("point_lon") - low("point_lon")) / 2).alias("_across"),
    )
    # No point of a cell is farther from the middle than the way along its meridian and then along the middle's parallel.
    half_round = F.lit(math.pi * EARTH_RADIUS_KM)
    across = haversine_km(F.col("point_lat"), F.lit(0.0), F.col("point_lat"), F.col("_across"))
    way = F.radians("_up") * EARTH_RADIUS_KM + F.when(F.col("_across") < 180.0, across).otherwise(half_round) + BOUND_SLACK_KM
    cell = {"_band": "_home_band", "_cell": "_home_cell"}
    middles = boxes.withColumnsRenamed(cell).withColumn("_way", way).drop("_up", "_across")
    places = materialise(sites.select("category", "site_lat", "site_lon").dropna().distinct(), "places")
    probes = materialise(middles, "middles").join(F.broadcast(places.select("category").distinct()))
    bounded = _bounded(probes, places, ["site_lat", "site_lon"], 1, ["category"])
    pairs = pairs_within_bound(bounded.withColumn("_bound", F.col("_bound") + 2 * F.col("_way")), places, ["category"])
    closest = F.min("distance_km").over(Window.partitionBy(*cell.values(), "category"))
    return (
        pairs.withColumn("_closest", closest)
        .where((F.col("_closest") + F.col("_way") >= beyond_km) & (F.col("distance_km") <= F.col("_closest") + 2 * F.col("_way")))
        .select(*[F.col(new).alias(old) for old, new in cell.items()], "category", "site_lat", "site_lon")
    )


def ranked_by_distance(points: DataFrame, sites: DataFrame, group: list[str], keep: list[str],
                       order: list[str], k: int, on: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` closest distinct candidates of every group, ranked.

    ``points`` holds the ``group`` columns, ``point_lat`` and ``point_lon`` (a
    group may own several points, whose candidates pool); ``sites`` holds
    ``site_lat``, ``site_lon`` and the site columns.  A candidate is a distinct
    combination of the ``keep`` columns and ``distance_km``; candidates rank by
    distance, then by ``order``.  Returns ``keep``, ``distance_km`` and
    ``rank`` (1..k, fewer when fewer exist).  The rank filter becomes a window
    group limit that Spark applies before the shuffle as well as after it.
    """
    on = list(on)
    names = [c for c in keep if c in sites.columns and c not in on]
    places = materialise(sites.dropna(subset=["site_lat", "site_lon"]), "places")
    bounded = _bounded(points, places, names, k, on)
    nearest = F.min("_bound").over(Window.partitionBy(*group))
    pairs = pairs_within_bound(bounded.withColumn("_bound", nearest), places, on, tuple(group))
    # Identical candidates (the same tuple reached from two points of a
    # group) share a dense rank, so ranking needs no separate distinct
    # pass; the rank filter is applied before and after the shuffle.
    ordering = [F.col("distance_km").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order]]
    return pairs.select(*keep, "distance_km").withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*group).orderBy(*ordering))
    ).where(F.col("rank") <= k).distinct()


def nearest_names(points: DataFrame, sites: DataFrame, name: str, k: int, digits: int = 6, also: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` names closest to every point; a name with several places counts once, at its closest.

    ``points`` holds distinct ``point_lat`` and ``point_lon``, ``sites`` holds ``name``,
    ``site_lat`` and ``site_lon``, all without null coordinates, and the ``also`` columns,
    which depend on the name alone.  Names rank by their distance rounded to ``digits``
    decimals, then by the name itself.  Returns ``point_lat``, ``point_lon``, ``name``,
    the ``also`` columns, ``distance_km`` and ``rank`` (from 1).

    Of the names at one place only the first ``k`` can be among the results, as each
    of them is at least as close as the rest, so a crowded place costs no more.
    """
    point, place = ["point_lat", "point_lon"], ["site_lat", "site_lon"]
    crowd = Window.partitionBy(*place).orderBy(name)
    first = sites.select(name, *also, *place).distinct().withColumn("_n", F.row_number().over(crowd)).where(F.col("_n") <= k)
    places = materialise(first.drop("_n"), "places")
    bounded = _bounded(points.select(*point), places, [name], k, [], DENSE_PROBE_CELL_KM)
    pairs = pairs_within_bound(bounded, places, [], keep_cells=True)
    closest = pairs.groupBy(*CELL_KEYS, *point, name).agg(F.min("distance_km").alias("distance_km"), *[F.min(c).alias(c) for c in also])
    order = Window.partitionBy(*CELL_KEYS, *point).orderBy(F.round("distance_km", digits), name)
    ranked = closest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*point, name, *also, "distance_km", "rank")
