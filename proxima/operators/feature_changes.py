"""What a new set of sites changes in the features of addresses.

Only sites that appeared, vanished or moved can change a feature, and each of them
only for addresses that have it within the counting radius or no farther than
their closest site so far.  All other addresses keep their features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.operators.features import address_features, sale_points, site_points
from proxima.operators.spatial import BOUND_SLACK_KM, pairs_within_bound
from proxima.session import materialise
from proxima.settings import FEATURE_CATEGORIES, NEARBY_KM, category_prefix

# Distances that differ by no more than this, in km, count as equal.
ROUNDING_KM = 0.001


def by_category(features: DataFrame, categories=FEATURE_CATEGORIES) -> DataFrame:
    """One row per address and category: ``nearby`` and ``proximity``."""
    each = F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(f"{category_prefix(c)}_nearby").alias("nearby"),
                 F.col(f"{category_prefix(c)}_proximity").alias("proximity"))
        for c in categories
    ]))
    return features.select("property_address", each.alias("_f")).select("property_address", "_f.*")


def changed_sites(before: DataFrame, after: DataFrame, categories=FEATURE_CATEGORIES) -> DataFrame:
    """Sites of two geocoded states that only one of them has (``category``, ``site_lat``, ``site_lon``)."""
    old, new = (site_points(g).where(F.col("facility_category").isin(*categories)) for g in (before, after))
    return old.subtract(new).union(new.subtract(old)).select(
        F.col("facility_category").alias("category"), F.col("site_latitude").alias("site_lat"), F.col("site_longitude").alias("site_lon")
    ).dropna().distinct()


def affected_addresses(sales: DataFrame, features: DataFrame, changed: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Addresses with a feature that one of the ``changed`` sites can alter.

    ``features`` are those of all stored addresses before the change.  Where a
    category had no site before, its first ones reach every address.
    """
    points = sale_points(sales).dropna().join(by_category(features), "property_address")
    reach = F.greatest(F.lit(float(radius_km)), F.col("proximity")) + BOUND_SLACK_KM
    near = pairs_within_bound(
        points.where(F.col("proximity").isNotNull()).select(
            "property_address", "category", F.col("sale_latitude").alias("point_lat"), F.col("sale_longitude").alias("point_lon"),
            reach.alias("_bound"),
        ),
        changed, ["category"],
    )
    first = points.where(F.col("proximity").isNull()).join(changed.select("category").distinct(), "category", "left_semi")
    return near.select("property_address").union(first.select("property_address")).distinct()


def updated_features(sales: DataFrame, features: DataFrame, before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of all addresses after a change of sites, and those rows that were computed anew.

    ``before`` and ``after`` are geocoded facilities, ``features`` belong to ``before``.
    """
    changed = materialise(changed_sites(before, after), "changed-sites")
    affected = materialise(affected_addresses(sales, features, changed), "affected-addresses")
    fresh = materialise(address_features(sales.join(affected, "property_address", "left_semi"), after), "fresh-features")
    return features.join(affected, "property_address", "left_anti").unionByName(fresh), fresh


def feature_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Address and category pairs whose count or distance differs between two feature tables.

    Addresses that ``after`` lacks are left out.
    """
    keys = ["property_address", "category"]
    old = by_category(before).withColumnsRenamed({"nearby": "old_nearby", "proximity": "old_proximity"})
    new = by_category(after).withColumnsRenamed({"nearby": "new_nearby", "proximity": "new_proximity"})
    moved = F.abs(F.col("old_proximity") - F.col("new_proximity")) > ROUNDING_KM
    one_missing = F.col("old_proximity").isNull() != F.col("new_proximity").isNull()
    differs = (F.col("old_nearby") != F.col("new_nearby")) | one_missing | F.coalesce(moved, F.lit(False))
    return new.join(old, keys).where(differs).select(
        "property_address", F.col("category").alias("facility_category"), "old_nearby", "new_nearby", "old_proximity", "new_proximity"
    )
