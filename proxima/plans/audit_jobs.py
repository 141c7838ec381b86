"""Jobs that watch source quality, landings and changes between snapshots."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxima.operators.cleaning import SALES_FIELDS, dedupe_sales, quarantined_sales, sales_checked, sales_valid
from proxima.plans.context import Inputs
from proxima.plans.sources import RawTables
from proxima.plans.tables import Lake
from proxima.settings import FACILITY_COLUMNS, NULL_TOKENS, SALES_AREA_TEXT, SALES_DATASET
from proxima.sources.raw import ROWS_OF_DATASET, current_landings

SALE_TUPLE = ["property_address", "area_name", "price", "latitude", "longitude"]


def batch_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sales tag: raw rows and how many each cleaning rule removed.

    raw_rows = incomplete + invalid + duplicate + outside + stored.  The report
    is stored, and tags whose stored batch is empty are written to a flag
    table and raised as a warning before anyone uses the batch.
    """
    lake = Lake.fresh(spark)
    lake.replace_all("batch_quality", quality_counts(spark, sf_dir))
    report = lake.read("batch_quality")
    flagged = empty_batches(report)
    if not flagged.isEmpty():
        lake.replace_all("batch_quality_flags", flagged)
        warnings.warn("sales tags with an empty stored batch: "
                      + ", ".join(r.extract_tag for r in lake.read("batch_quality_flags").collect()))
    return report


def quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-tag counts of ``batch_quality_report``."""
    raw = RawTables.read(spark, sf_dir)
    rows = raw.current_sale_rows()
    checked = sales_checked(rows)
    by_status = checked.groupBy("extract_tag").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("status") == "incomplete", 1)).alias("incomplete_rows"),
        F.count(F.when(F.col("status") == "invalid", 1)).alias("invalid_rows"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid_rows"),
    )
    distinct = dedupe_sales(sales_valid(rows)).groupBy("extract_tag").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("address").contains(SALES_AREA_TEXT), 1)).alias("stored_rows"),
    )
    tags = raw.landings.where(F.col("dataset") == SALES_DATASET).select("extract_tag").distinct()
    out = tags.join(by_status, "extract_tag", "left").join(distinct, "extract_tag", "left").na.fill(0)
    return out.select(
        "extract_tag",
        F.col("raw_rows").cast("long"),
        F.col("incomplete_rows").cast("long"),
        F.col("invalid_rows").cast("long"),
        (F.col("valid_rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        (F.col("distinct_rows") - F.col("stored_rows")).cast("long").alias("outside_rows"),
        F.col("stored_rows").cast("long"),
    )


def empty_batches(report: DataFrame) -> DataFrame:
    """Tags of a quality report whose stored batch is empty, to flag before use."""
    return report.where(F.col("stored_rows") == 0).select("extract_tag")


def null_token_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per tag and raw sales field, how often each missing-value token and real null occur."""
    raw = RawTables.read(spark, sf_dir)
    rows = raw.current_sale_rows()
    per_field = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SALES_FIELDS
    ]))
    long = rows.select("extract_tag", per_field.alias("_f")).select("extract_tag", "_f.*")
    tokens = long.where(F.col("value").isNull() | F.col("value").isin(*NULL_TOKENS))
    return tokens.groupBy("extract_tag", "column_name", F.col("value").alias("token")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def landing_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line per landed file: rows, current or superseded, and whether it was late."""
    raw = RawTables.read(spark, sf_dir)
    lands = raw.landings
    counts = None
    for dataset, table in ROWS_OF_DATASET.items():
        c = getattr(raw, table).groupBy("landing_id").agg(F.count(F.lit(1)).alias("data_rows")).withColumn(
            "dataset", F.lit(dataset)
        )
        counts = c if counts is None else counts.unionByName(c)
    current = current_landings(lands).select(
        "landing_id", "dataset", "extract_tag", "file_name", F.col("landing_id").alias("current_id")
    )
    file_key = ["dataset", "extract_tag", "file_name"]
    tag_first = lands.groupBy("dataset", "extract_tag").agg(F.min("landed_at").alias("first_landed"))
    newer = Window.partitionBy("dataset").orderBy(F.col("extract_tag").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tag_first = tag_first.withColumn("newer_first_landed", F.min("first_landed").over(newer))
    out = (
        lands.join(counts, ["landing_id", "dataset"], "left")
        .join(current.select(*file_key, "current_id"), file_key, "left")
        .join(tag_first.select("dataset", "extract_tag", "newer_first_landed"), ["dataset", "extract_tag"], "left")
    )
    return out.select(
        "landing_id",
        "dataset",
        "extract_tag",
        "file_name",
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
        (F.col("current_id") == F.col("landing_id")).alias("is_current"),
        F.when(F.col("current_id") != F.col("landing_id"), F.col("current_id")).alias("superseded_by"),
        F.coalesce(F.col("newer_first_landed") < F.col("landed_at"), F.lit(False)).alias("is_late"),
    )


def flatten_facilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every Facility child of the current documents with its location fields."""
    flat = RawTables.read(spark, sf_dir).flat_facilities()
    return flat.select(
        "extract_tag", "doc_pos", "child_pos", "facility_id", "facility_type", "facility_name",
        "facility_display_name", "location_id", "location_name", "location_address", "postal_code",
    )


def duplicate_facility_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facility ids occurring more than once in one current document, before cleaning."""
    flat = RawTables.read(spark, sf_dir).flat_facilities().where(F.col("facility_id").isNotNull())
    return flat.groupBy("extract_tag", "facility_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("location_id").alias("locations"),
        F.min("doc_pos").alias("first_doc_pos"),
    ).where(F.col("occurrences") > 1)


def unmatched_facility_postal_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facility postal codes with no exactly equal stored postal code."""
    inp = Inputs(spark, sf_dir)
    lost = inp.facilities.join(inp.postal.select("postal_code"), "postal_code", "left_anti")
    return lost.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("facilities"), F.count_distinct("location_id").alias("locations")
    )


def postal_code_multi_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Postal codes stored with more than one coordinate pair."""
    inp = Inputs(spark, sf_dir)
    return inp.postal.groupBy("postal_code").agg(
        F.count_distinct("latitude", "longitude").alias("points"),
        F.count(F.lit(1)).alias("postal_rows"),
        F.count_distinct("city").alias("cities"),
    ).where(F.col("points") > 1)


def address_multi_coordinate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sale addresses stored with more than one coordinate pair."""
    inp = Inputs(spark, sf_dir)
    return inp.sales.groupBy("property_address").agg(
        F.count_distinct("latitude", "longitude").alias("points"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).where(F.col("points") > 1)


def coordinate_range_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sale points outside the box spanned by the stored postal points."""
    inp = Inputs(spark, sf_dir)
    box = inp.postal.agg(
        F.min("latitude").alias("lo_lat"), F.max("latitude").alias("hi_lat"),
        F.min("longitude").alias("lo_lon"), F.max("longitude").alias("hi_lon"),
    ).first()
    points = inp.sales.groupBy("property_address", "latitude", "longitude").agg(F.count(F.lit(1)).alias("sale_rows"))
    if box is None or box.lo_lat is None:
        return points
    inside = F.col("latitude").between(float(box.lo_lat), float(box.hi_lat)) & F.col("longitude").between(
        float(box.lo_lon), float(box.hi_lon)
    )
    return points.where(~inside)


def category_site_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category and type: stored facilities and locations, and how many geocode."""
    inp = Inputs(spark, sf_dir)
    keys = [F.col("facility_display_name").alias("facility_category"), "facility_type"]
    stored = inp.facilities.groupBy(*keys).agg(
        F.count_distinct("facility_id").alias("facilities"), F.count_distinct("location_id").alias("locations")
    )
    geo = inp.geocoded.groupBy(*keys).agg(
        F.count_distinct("facility_id").alias("geocoded_facilities"),
        F.count_distinct("location_name", "latitude", "longitude").alias("sites"),
    )
    out = stored.join(geo, ["facility_category", "facility_type"], "left")
    return out.select(
        "facility_category", "facility_type", "facilities", "locations",
        F.coalesce("geocoded_facilities", F.lit(0)).alias("geocoded_facilities"),
        F.coalesce("sites", F.lit(0)).alias("sites"),
    )


def _previous_tags(tags: DataFrame) -> DataFrame:
    """(extract_tag, previous_tag) for each tag after the first of a short tag list."""
    w = Window.orderBy("extract_tag")
    return tags.select("extract_tag", F.lag("extract_tag").over(w).alias("previous_tag")).where(
        F.col("previous_tag").isNotNull()
    )


def snapshot_diff_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Between consecutive sales tags: distinct stored sales added, removed and kept."""
    inp = Inputs(spark, sf_dir)
    steps = _previous_tags(inp.raw.landings.where(F.col("dataset") == SALES_DATASET).select("extract_tag").distinct())
    rows = inp.sales.select(*SALE_TUPLE, "extract_tag").distinct()
    now = rows.join(steps, "extract_tag").select(*SALE_TUPLE, "extract_tag", F.lit(True).alias("in_now"))
    before = rows.join(steps.select(F.col("previous_tag").alias("p"), "extract_tag"), rows.extract_tag == F.col("p")).select(
        *[rows[c] for c in SALE_TUPLE], steps.extract_tag, F.lit(True).alias("in_before")
    )
    both = now.join(before, [*SALE_TUPLE, "extract_tag"], "full")
    counts = both.groupBy("extract_tag").agg(
        F.count(F.when(F.col("in_before").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("in_now").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("in_now") & F.col("in_before"), 1)).alias("kept"),
    )
    out = steps.join(counts, "extract_tag", "left")
    return out.select(
        "extract_tag", "previous_tag",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "kept")],
    )


def facility_changes_between_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facilities added, removed or changed between consecutive facility tags."""
    inp = Inputs(spark, sf_dir)
    fac = inp.facilities
    steps = _previous_tags(fac.select("extract_tag").distinct())
    fields = [c for c in FACILITY_COLUMNS if c != "facility_id"]
    new = fac.join(steps, "extract_tag").select("facility_id", "extract_tag", *[F.col(c).alias(f"new_{c}") for c in fields])
    old = fac.join(steps.withColumnRenamed("extract_tag", "next_tag"), fac.extract_tag == F.col("previous_tag")).select(
        "facility_id", F.col("next_tag").alias("extract_tag"), *[F.col(c).alias(f"old_{c}") for c in fields],
        F.lit(True).alias("_old"),
    )
    new = new.withColumn("_new", F.lit(True))
    both = new.join(old, ["facility_id", "extract_tag"], "full")
    differs = None
    for c in fields:
        d = ~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
        differs = d if differs is None else differs | d
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(differs, "changed")
    return both.select(
        "extract_tag", "facility_id", kind.alias("change_kind"),
        F.col("old_facility_name").alias("old_name"), F.col("new_facility_name").alias("new_name"),
    ).where(F.col("change_kind").isNotNull())


def price_change_by_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses whose lowest price moved between their first and last tag.

    One aggregate: the smallest (tag, price) gives the first tag and its lowest
    price, the largest (tag, -price) the last tag and its lowest price.
    """
    inp = Inputs(spark, sf_dir)
    agg = inp.sales.groupBy("property_address").agg(
        F.min(F.struct("extract_tag", "price")).alias("first"),
        F.max(F.struct("extract_tag", (-F.col("price").cast("long")).alias("neg"))).alias("last"),
    )
    out = agg.select(
        "property_address",
        F.col("first.extract_tag").alias("first_tag"),
        F.col("last.extract_tag").alias("last_tag"),
        F.col("first.price").alias("first_price"),
        (-F.col("last.neg")).cast("int").alias("last_price"),
    )
    return out.where((F.col("first_tag") != F.col("last_tag")) & (F.col("first_price") != F.col("last_price"))).withColumn(
        "price_change", F.col("last_price").cast("long") - F.col("first_price").cast("long")
    )


def approx_distinct_addresses_by_tag(spark: SparkSession, sf_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct addresses per stored tag from an HLL sketch.

    A sketch with 2^16 buckets keeps about 0.4% standard error and counts small
    tags exactly, and sketches of tags can be merged across refreshes.
    """
    inp = Inputs(spark, sf_dir)
    return inp.sales.groupBy("extract_tag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("property_address", lg_k)).cast("double").alias("approx_addresses")
    )


def quarantine_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined sales rows per tag and reason."""
    raw = RawTables.read(spark, sf_dir)
    rows = raw.current_sale_rows()
    q = quarantined_sales(rows)
    return q.groupBy("extract_tag", "reason").agg(F.count(F.lit(1)).alias("rows"))

