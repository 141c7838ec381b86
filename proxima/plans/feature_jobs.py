"""Jobs over the proximity features: views, the feature table and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxima.operators.features import (
    address_features,
    address_minima,
    closest_view,
    count_view,
    geocode,
    near_tuples,
    pairs_within,
    pivot_closest,
    point_minima,
    sale_points,
    site_points,
)
from proxima.operators.reports import (
    category_long,
    nearest_k_for_address,
    page_by_price as page_rows,
    price_summary_by_nearby,
    ranked_closest,
)
from proxima.operators.spatial import ranked_by_distance
from proxima.plans.context import Inputs
from proxima.plans.tables import Lake
from proxima.session import materialise
from proxima.settings import FACILITIES_DATASET, FEATURE_CATEGORIES, NEARBY_KM, POSTAL_DATASET, SALES_DATASET, category_prefix

FEATURE_TABLE = "dwh_sales_facilities"


def features_of_sales(sales: DataFrame, features: DataFrame) -> DataFrame:
    """One row per sale row with its address's features (counts 0 when absent)."""
    out = sales.join(features, "property_address", "left")
    prefixes = [category_prefix(c) for c in FEATURE_CATEGORIES]
    return out.select(
        "property_address",
        F.col("price").alias("sales_price"),
        *[F.coalesce(F.col(f"{p}_nearby"), F.lit(0)).alias(f"{p}_nearby") for p in prefixes],
        *[F.col(f"{p}_proximity") for p in prefixes],
        *[c for c in ("extract_tag", "area_name", "latitude", "longitude") if c in sales.columns],
    )


def geocode_facilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored facilities with their postal code's coordinates, published as a view."""
    inp = Inputs(spark, sf_dir)
    geo = geocode(inp.facilities, inp.postal)
    geo.createOrReplaceTempView("stg_recreation_locations")
    return spark.table("stg_recreation_locations")


def facilities_count_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per address, distinct nearby sites (under 1 km) of the four categories."""
    inp = Inputs(spark, sf_dir)
    view = count_view(near_tuples(inp.sales, inp.geocoded, NEARBY_KM))
    view.createOrReplaceTempView("dwh_facilities_count")
    return spark.table("dwh_facilities_count")


def facilities_closest_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per address, the closest site of each of the four categories at any range."""
    inp = Inputs(spark, sf_dir)
    view = closest_view(inp.sales, inp.geocoded)
    view.createOrReplaceTempView("dwh_facilities_closest")
    return spark.table("dwh_facilities_closest")


def sales_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-sale feature table, replaced in full in the lake."""
    inp = Inputs(spark, sf_dir)
    table = features_of_sales(inp.sales.select("property_address", "price"), address_features(inp.sales, inp.geocoded))
    lake = Lake.fresh(spark)
    lake.replace_all(FEATURE_TABLE, table)
    return lake.read(FEATURE_TABLE)


def page_by_price(spark: SparkSession, sf_dir: str, offset: int = 500, limit: int = 5) -> DataFrame:
    """One page of the feature table by descending price.

    Features depend on the address alone, so price and address decide the page
    and only its own addresses need features.
    """
    inp = Inputs(spark, sf_dir)
    order = [F.col("price").desc_nulls_first(), F.col("property_address").asc_nulls_last()]
    page = materialise(inp.sales.select("property_address", "price").orderBy(*order).offset(offset).limit(limit), "page")
    shown = inp.sales.join(page.select("property_address").distinct(), "property_address", "left_semi")
    return page_rows(features_of_sales(page, address_features(shown, inp.geocoded)), 0, limit)


def nearest_k_facilities(spark: SparkSession, sf_dir: str, address: str | None = None,
                         category: str = "Outdoor Rink", k: int = 5) -> DataFrame:
    """The k closest sites of one category to one address (default: the busiest address)."""
    inp = Inputs(spark, sf_dir)
    if address is None:
        top = (inp.sales.groupBy("property_address").count()
               .orderBy(F.col("count").desc(), F.col("property_address").asc()).first())
        if top is None:
            return spark.createDataFrame([], "facility_location string, facility_type string, facility_proximity double")
        address = top.property_address
    return nearest_k_for_address(inp.sales, inp.geocoded, address, category, k)


def ranked_closest_all(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """The three closest sites per address and category, ranked."""
    inp = Inputs(spark, sf_dir)
    return ranked_closest(inp.sales, inp.geocoded, list(FEATURE_CATEGORIES), k)


def multi_radius_counts(spark: SparkSession, sf_dir: str, radii=(1, 2, 5)) -> DataFrame:
    """Distinct nearby-site counts per address and category at several radii.

    One radius join at the largest radius serves every radius through
    conditional counts.
    """
    inp = Inputs(spark, sf_dir)
    sites = inp.geocoded.where(F.col("facility_display_name").isin(*FEATURE_CATEGORIES))
    tuples = near_tuples(inp.sales, sites, float(max(radii)))
    counts = tuples.groupBy("property_address").agg(
        *[
            F.count(F.when((F.col("facility_category") == c) & (F.col("facility_proximity") < r), F.lit(1))).alias(
                f"{r}|{category_prefix(c)}"
            )
            for r in radii
            for c in FEATURE_CATEGORIES
        ]
    )
    per_radius = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(r)).alias("radius_km"),
                    *[F.col(f"`{r}|{category_prefix(c)}`").alias(f"{category_prefix(c)}_nearby") for c in FEATURE_CATEGORIES],
                )
                for r in radii
            ]
        )
    )
    long = counts.select("property_address", per_radius.alias("_r")).select("property_address", "_r.*")
    addresses = inp.sales.select("property_address").distinct()
    grid = addresses.withColumn("radius_km", F.explode(F.array(*[F.lit(int(r)) for r in radii])))
    out = grid.join(long, ["property_address", "radius_km"], "left")
    return out.select(
        "property_address",
        "radius_km",
        *[F.coalesce(F.col(f"{category_prefix(c)}_nearby"), F.lit(0)).cast("long").alias(f"{category_prefix(c)}_nearby")
          for c in FEATURE_CATEGORIES],
    )


def multi_radius_closest_rank(spark: SparkSession, sf_dir: str, radii=(1, 2, 5)) -> DataFrame:
    """Every site within the largest radius of each address, ranked by distance in its category.

    A site is a location and facility type.  It counts once, at its smallest distance
    to any point of the address, and gets the smallest radius that is greater.
    """
    inp = Inputs(spark, sf_dir)
    site = ["property_address", "facility_category", "facility_location", "facility_type"]
    near = pairs_within(inp.sales, inp.geocoded, float(max(radii))).groupBy(*site).agg(F.min("distance_km").alias("facility_proximity"))
    order = Window.partitionBy(*site[:2]).orderBy(F.round("facility_proximity", 6), *site[2:])
    radius = F.coalesce(*[F.when(F.col("facility_proximity") < r, F.lit(int(r))) for r in sorted(radii)])
    return near.select(*site, F.row_number().over(order).alias("closest_rank"), "facility_proximity", radius.alias("radius_km"))


def pairs_within_radius(spark: SparkSession, sf_dir: str, radius_km: float = NEARBY_KM) -> DataFrame:
    """Every distinct sale point and site strictly within the radius of each other."""
    inp = Inputs(spark, sf_dir)
    return pairs_within(inp.sales, inp.geocoded, radius_km).select(
        "property_address", "sale_latitude", "sale_longitude", "facility_location", "facility_category",
        "facility_type", "site_latitude", "site_longitude", "distance_km",
    )


def count_by_category_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearby distinct-site counts per address for every category, long form."""
    inp = Inputs(spark, sf_dir)
    return category_long(near_tuples(inp.sales, inp.geocoded, NEARBY_KM))


def address_proximity_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The features keyed by address, written beside a sales fact table."""
    inp = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    lake.replace_all("fact_sales", inp.sales.select("property_address", "extract_tag", "area_name", "price", "latitude", "longitude"))
    lake.replace_all("dim_address_proximity", address_features(inp.sales, inp.geocoded))
    return lake.read("dim_address_proximity")


def price_by_nearby_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sale prices summarised per category and nearby count."""
    inp = Inputs(spark, sf_dir)
    table = features_of_sales(inp.sales.select("property_address", "price"), address_features(inp.sales, inp.geocoded))
    return price_summary_by_nearby(table)


def approx_price_quantiles_by_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate price deciles (10th, 50th, 90th) per category and nearby count."""
    inp = Inputs(spark, sf_dir)
    table = features_of_sales(inp.sales.select("property_address", "price"), address_features(inp.sales, inp.geocoded))
    long = _nearby_long(table)
    q = F.percentile_approx("sales_price", [0.1, 0.5, 0.9], 10000)
    return long.groupBy("facility_category", "nearby").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q")).select(
        "facility_category", "nearby", "sales",
        F.col("_q")[0].cast("int").alias("price_p10"),
        F.col("_q")[1].cast("int").alias("price_p50"),
        F.col("_q")[2].cast("int").alias("price_p90"),
    )


def _nearby_long(table: DataFrame) -> DataFrame:
    per_category = F.explode(F.array(*[
        F.struct(F.lit(c).alias("facility_category"), F.col(f"{category_prefix(c)}_nearby").alias("nearby"))
        for c in FEATURE_CATEGORIES
    ]))
    return table.select("sales_price", per_category.alias("_c")).select("_c.*", "sales_price")


def area_facility_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per neighbourhood, sales with at least one site of each category nearby."""
    inp = Inputs(spark, sf_dir)
    table = inp.sales.select("property_address", "area_name").join(address_features(inp.sales, inp.geocoded), "property_address", "left")
    return table.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("sales"),
        *[F.count(F.when(F.col(f"{category_prefix(c)}_nearby") > 0, F.lit(1))).alias(f"with_{category_prefix(c)}")
          for c in FEATURE_CATEGORIES],
    )


def sales_without_nearby(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses with none of the four categories within 1 km."""
    inp = Inputs(spark, sf_dir)
    dim = address_features(inp.sales, inp.geocoded)
    prefixes = [category_prefix(c) for c in FEATURE_CATEGORIES]
    none_near = dim.where(" AND ".join(f"{p}_nearby = 0" for p in prefixes))
    rows = inp.sales.groupBy("property_address").agg(F.count(F.lit(1)).alias("sale_rows"))
    return none_near.join(rows, "property_address").select(
        "property_address", F.least(*[F.col(f"{p}_proximity") for p in prefixes]).alias("closest_km"), "sale_rows"
    )


def expanding_radius_closest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closest site of each category for every distinct sale point."""
    inp = Inputs(spark, sf_dir)
    minima = point_minima(inp.sales, inp.geocoded)
    pts = sale_points(inp.sales).where(F.col("sale_latitude").isNotNull() & F.col("sale_longitude").isNotNull())
    wide = minima.groupBy("point_lat", "point_lon").agg(
        *[F.min(F.when(F.col("category") == c, F.col("min_km"))).alias(f"{category_prefix(c)}_proximity") for c in FEATURE_CATEGORIES]
    )
    out = pts.join(wide, (pts.sale_latitude == wide.point_lat) & (pts.sale_longitude == wide.point_lon), "left")
    return out.select(
        "property_address",
        F.col("sale_latitude").alias("latitude"),
        F.col("sale_longitude").alias("longitude"),
        *[f"{category_prefix(c)}_proximity" for c in FEATURE_CATEGORIES],
    )


def approx_closest_distance(spark: SparkSession, sf_dir: str, snap_degrees: float = 0.0002) -> DataFrame:
    """Closest-site distance per address and category to within about 16 metres.

    Sale points are snapped to a 0.0002-degree lattice (at most ~16 m away)
    before the nearest-site search, so nearby homes share one search; by the
    triangle inequality each distance moves by at most the snap distance.
    """
    inp = Inputs(spark, sf_dir)
    snapped = inp.sales.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "property_address",
        (F.round(F.col("latitude") / snap_degrees) * snap_degrees).alias("latitude"),
        (F.round(F.col("longitude") / snap_degrees) * snap_degrees).alias("longitude"),
    )
    minima = point_minima(snapped, inp.geocoded)
    addresses = snapped.select("property_address").distinct()
    if inp.geocoded.isEmpty():
        addresses = addresses.limit(0)
    return pivot_closest(address_minima(snapped, minima), addresses)


def approx_nearby_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearby counts per address and category (exact from the radius join)."""
    inp = Inputs(spark, sf_dir)
    sites = inp.geocoded.where(F.col("facility_display_name").isin(*FEATURE_CATEGORIES))
    counts = count_view(near_tuples(inp.sales, sites, NEARBY_KM))
    out = inp.sales.select("property_address").distinct().join(counts, "property_address", "left")
    return out.select(
        "property_address",
        *[F.coalesce(F.col(f"{category_prefix(c)}_count"), F.lit(0)).cast("long").alias(f"{category_prefix(c)}_nearby")
          for c in FEATURE_CATEGORIES],
    )


def k_nearest_sites_per_point(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k nearest distinct sites of any category for every distinct sale point."""
    inp = Inputs(spark, sf_dir)
    pts = sale_points(inp.sales).where(F.col("sale_latitude").isNotNull() & F.col("sale_longitude").isNotNull())
    coords = pts.select(F.col("sale_latitude").alias("point_lat"), F.col("sale_longitude").alias("point_lon")).distinct()
    sites = site_points(inp.geocoded).withColumnRenamed("site_latitude", "site_lat").withColumnRenamed("site_longitude", "site_lon")
    site_cols = ["facility_location", "facility_category", "facility_type", "site_lat", "site_lon"]
    ranked = ranked_by_distance(coords, sites, ["point_lat", "point_lon"], ["point_lat", "point_lon", *site_cols],
                                site_cols, k)
    out = pts.join(ranked, (pts.sale_latitude == ranked.point_lat) & (pts.sale_longitude == ranked.point_lon))
    return out.select(
        "property_address",
        F.col("sale_latitude").alias("latitude"),
        F.col("sale_longitude").alias("longitude"),
        F.col("rank").alias("site_rank"),
        "facility_location", "facility_category", "facility_type", "distance_km",
    )


def site_demand_within_radius(spark: SparkSession, sf_dir: str, radius_km: float = NEARBY_KM) -> DataFrame:
    """For every site, distinct sale addresses and points strictly within the radius."""
    inp = Inputs(spark, sf_dir)
    keys = ["facility_location", "facility_category", "facility_type", "site_latitude", "site_longitude"]
    pairs = pairs_within(inp.sales, inp.geocoded, radius_km)
    by_address = pairs.groupBy("property_address", *keys).agg(F.count("*").alias("points"))  # pairs are distinct
    demand = by_address.groupBy(*keys).agg(F.count("*").alias("addresses"), F.sum("points").alias("points"))
    out = site_points(inp.geocoded).join(demand, keys, "left")
    return out.select(*keys, F.coalesce("addresses", F.lit(0)).alias("addresses"), F.coalesce("points", F.lit(0)).alias("points"))


def features_by_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-sale features with tag, area and point, written partitioned by tag."""
    inp = Inputs(spark, sf_dir)
    table = features_of_sales(inp.sales, address_features(inp.sales, inp.geocoded))
    lake = Lake.fresh(spark)
    path = lake.path("features_by_tag")
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_tag").parquet(path)
    return spark.read.parquet(path).select(*table.columns)


def refresh_current_tag_only(spark: SparkSession, sf_dir: str, tag: str | None = None) -> DataFrame:
    """Features of one sales tag against the latest postal and facility tags not after it."""
    inp = Inputs(spark, sf_dir)
    if tag is None:
        tag = inp.raw.landings.where(F.col("dataset") == SALES_DATASET).agg(F.max("extract_tag")).first()[0]
    sales = inp.sales.where(F.col("extract_tag") == tag)
    geo = geocode(landed_batch(inp, inp.facilities, FACILITIES_DATASET, tag), landed_batch(inp, inp.postal, POSTAL_DATASET, tag))
    return features_of_sales(sales.select("property_address", "price"), address_features(sales, geo))


def landed_batch(inp: Inputs, table: DataFrame, dataset: str, tag: str) -> DataFrame:
    """The stored batch of the last tag of ``dataset`` that landed and is not after ``tag``.

    If that batch was emptied, there are no rows; older batches don't stand in for it.
    """
    landed = inp.raw.landings.where((F.col("dataset") == dataset) & (F.col("extract_tag") <= tag))
    return table.where(F.col("extract_tag") == F.lit(landed.agg(F.max("extract_tag")).first()[0]))
