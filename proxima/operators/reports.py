"""Reporting queries on the feature table and the pair tuples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.operators.features import sale_points, site_points
from proxima.operators.spatial import ranked_by_distance
from proxima.settings import FEATURE_CATEGORIES, category_prefix


def page_by_price(features: DataFrame, offset: int = 500, limit: int = 5,
                  category: str = "Outdoor Pool") -> DataFrame:
    """One page of sales by descending price (nulls first), ties broken by the
    other columns ascending (nulls last), so the page never depends on
    partitioning.  Each partition hands only its top rows to the final merge.
    """
    p = category_prefix(category)
    cols = ["property_address", "sales_price", f"{p}_nearby", f"{p}_proximity"]
    ordered = features.select(*cols).orderBy(
        F.col("sales_price").desc_nulls_first(),
        F.col("property_address").asc_nulls_last(),
        F.col(f"{p}_nearby").asc_nulls_last(),
        F.col(f"{p}_proximity").asc_nulls_last(),
    )
    return ordered.offset(offset).limit(limit)


def ranked_closest(sales: DataFrame, geocoded: DataFrame, categories: list[str], k: int,
                   addresses: DataFrame | None = None) -> DataFrame:
    """The k closest pair tuples per address and category, at any range.

    Tuples are distinct (address, location, category, type, distance) over all
    of an address's points; ranks order by distance, location, then type.
    """
    pts = sale_points(sales).where(F.col("sale_latitude").isNotNull() & F.col("sale_longitude").isNotNull())
    if addresses is not None:
        pts = pts.join(addresses, "property_address", "left_semi")
    sites = site_points(geocoded).where(F.col("facility_category").isin(*categories)).select(
        "facility_location",
        "facility_category",
        "facility_type",
        F.col("site_latitude").alias("site_lat"),
        F.col("site_longitude").alias("site_lon"),
    ).distinct()
    present = sites.select("facility_category").distinct()
    points = pts.select(
        "property_address",
        F.col("sale_latitude").alias("point_lat"),
        F.col("sale_longitude").alias("point_lon"),
    ).withColumn("facility_category", F.explode(F.array(*[F.lit(c) for c in categories]))).join(
        present, "facility_category", "left_semi"
    )
    ranked = ranked_by_distance(
        points,
        sites,
        group=["property_address", "facility_category"],
        keep=["property_address", "facility_category", "facility_location", "facility_type"],
        order=["facility_location", "facility_type"],
        k=k,
        on=("facility_category",),
    )
    return ranked.select(
        "property_address",
        "facility_category",
        F.col("rank").alias("closest_rank"),
        "facility_location",
        "facility_type",
        F.col("distance_km").alias("facility_proximity"),
    )


def nearest_k_for_address(sales: DataFrame, geocoded: DataFrame, address: str, category: str, k: int) -> DataFrame:
    """The k closest sites of one category to one address, in rank order."""
    one = sales.where(F.col("property_address") == address)
    ranked = ranked_closest(one, geocoded, [category], k)
    return ranked.orderBy("closest_rank").select("facility_location", "facility_type", "facility_proximity")


def category_long(near_tuples: DataFrame) -> DataFrame:
    """Nearby tuple counts per address and every category, absent pairs left out."""
    return near_tuples.groupBy("property_address", "facility_category").agg(F.count(F.lit(1)).alias("nearby"))


def price_summary_by_nearby(features: DataFrame, categories=FEATURE_CATEGORIES) -> DataFrame:
    """Count, mean, min and max price per category and nearby count."""
    per_category = F.explode(F.array(*[
        F.struct(F.lit(c).alias("facility_category"), F.col(f"{category_prefix(c)}_nearby").alias("nearby"))
        for c in categories
    ]))
    long = features.select("sales_price", per_category.alias("_c")).select("_c.*", "sales_price")
    return long.groupBy("facility_category", "nearby").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("sales_price").cast("double").alias("avg_price"),
        F.min("sales_price").alias("min_price"),
        F.max("sales_price").alias("max_price"),
    )
