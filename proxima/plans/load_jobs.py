"""Jobs that load landed raw rows into the tag-partitioned source tables.

Each job reads a folder of landed raw tables and writes into a fresh lake
under the session's shared folder, then returns the stored table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.operators.cleaning import (
    clean_facilities,
    clean_postal,
    clean_sales,
    flatten_facilities,
    quarantined_postal,
    quarantined_sales,
)
from proxima.plans.context import Inputs
from proxima.plans.sources import RawTables
from proxima.plans.tables import FACILITIES_SCHEMA, POSTAL_SCHEMA, QUARANTINE_SCHEMA, SALES_SCHEMA, Lake, writing_by_tag
from proxima.settings import FACILITIES_DATASET, POSTAL_DATASET, SALES_DATASET
from proxima.sources.raw import ROWS_OF_DATASET, current_landings, rows_of_landings

SALES_TABLE = "src_property_sales"
POSTAL_TABLE = "src_postal_locations"
FACILITIES_TABLE = "src_recreation_facilities"
SALES_QUARANTINE = "quarantine_property_sales"
POSTAL_QUARANTINE = "quarantine_postal_locations"

# Run tag whose sales landed twice; the default tag of the replay jobs.
RELANDED_TAG = "20260118T000000"

# Run tag whose sales landed after newer tags; the as-of job's default moment
# is its last landing.
LATE_TAG = "20260208T000000"


def landing_tags(landings: DataFrame, dataset: str) -> list[str]:
    """Run tags with any landing of ``dataset`` (a short list of run tags)."""
    rows = landings.where(F.col("dataset") == dataset).select("extract_tag").distinct().collect()
    return sorted(r.extract_tag for r in rows)


def _of_tags(landings: DataFrame, dataset: str, tags: list[str] | None) -> tuple[DataFrame, list[str]]:
    """The landings of some run tags (None: all of them) and these tags."""
    if tags is None:
        return landings, landing_tags(landings, dataset)
    return landings.where(F.col("extract_tag").isin(*tags)), tags


def store_sales(lake: Lake, raw: RawTables, as_of=None, tags: list[str] | None = None) -> DataFrame:
    """Clean current sales landings into the sales table, replacing each tag's batch.

    Untyped rows go to the quarantine table with their reason.
    """
    current, tags = _of_tags(current_landings(raw.landings, SALES_DATASET, as_of), SALES_DATASET, tags)
    rows = rows_of_landings(raw.sale_rows, current)
    lake.declare(SALES_TABLE, SALES_SCHEMA)
    lake.declare(SALES_QUARANTINE, QUARANTINE_SCHEMA)
    lake.replace_batches(SALES_TABLE, clean_sales(rows), tags)
    quarantine = quarantined_sales(rows)
    lake.replace_batches(SALES_QUARANTINE, quarantine, tags)
    return lake.read(SALES_TABLE)


def store_postal(lake: Lake, raw: RawTables, as_of=None, tags: list[str] | None = None) -> DataFrame:
    """Clean current postal landings into the postal table, one batch per tag."""
    current, tags = _of_tags(current_landings(raw.landings, POSTAL_DATASET, as_of), POSTAL_DATASET, tags)
    rows = rows_of_landings(raw.postal_rows, current)
    lake.declare(POSTAL_TABLE, POSTAL_SCHEMA)
    lake.declare(POSTAL_QUARANTINE, QUARANTINE_SCHEMA)
    lake.replace_batches(POSTAL_TABLE, clean_postal(rows), tags)
    quarantine = quarantined_postal(rows)
    lake.replace_batches(POSTAL_QUARANTINE, quarantine, tags)
    return lake.read(POSTAL_TABLE)


def store_facilities(lake: Lake, raw: RawTables, as_of=None, tags: list[str] | None = None) -> DataFrame:
    """Flatten and clean current facility documents, one batch per tag."""
    current, tags = _of_tags(current_landings(raw.landings, FACILITIES_DATASET, as_of), FACILITIES_DATASET, tags)
    rows = rows_of_landings(raw.facility_locations, current)
    lake.declare(FACILITIES_TABLE, FACILITIES_SCHEMA)
    lake.replace_batches(FACILITIES_TABLE, clean_facilities(flatten_facilities(rows)), tags)
    return lake.read(FACILITIES_TABLE)


def _load(spark: SparkSession, sf_dir: str, store, table: str, name: str) -> DataFrame:
    """Run one load into a fresh lake; later jobs on the same raw files read
    the stored table instead of cleaning again."""
    lake = Lake.fresh(spark)
    stored = store(lake, RawTables.read(spark, sf_dir))
    Inputs(spark, sf_dir).adopt(name, lake.path(table))
    return stored


def load_property_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every tag of current sales landings into the sales source table."""
    return _load(spark, sf_dir, store_sales, SALES_TABLE, "sales")


def load_postal_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every tag of current postal-code landings; only Ontario rows stay."""
    return _load(spark, sf_dir, store_postal, POSTAL_TABLE, "postal")


def load_recreation_facilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every tag of current facility documents, one row per kept facility."""
    return _load(spark, sf_dir, store_facilities, FACILITIES_TABLE, "facilities")


def quarantine_sale_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete raw sales rows that cannot be typed, kept in their own table."""
    lake = Lake.fresh(spark)
    store_sales(lake, RawTables.read(spark, sf_dir))
    return lake.read(SALES_QUARANTINE).select("landing_id", "line_no", "reason", "raw_value")


def reload_same_tag(spark: SparkSession, sf_dir: str, tag: str = RELANDED_TAG) -> DataFrame:
    """Load all sales tags, then load one tag again; the table must not change."""
    raw = RawTables.read(spark, sf_dir)
    lake = Lake.fresh(spark)
    store_sales(lake, raw)
    store_sales(lake, raw, tags=[tag])
    return lake.read(SALES_TABLE)


def sales_state_as_of(spark: SparkSession, sf_dir: str, as_of=None) -> DataFrame:
    """The sales source table as the landings that had arrived by ``as_of`` build it.

    The default moment is the last landing of the late-landed tag.
    """
    raw = RawTables.read(spark, sf_dir)
    if as_of is None:
        as_of = (
            raw.landings.where((F.col("dataset") == SALES_DATASET) & (F.col("extract_tag") == LATE_TAG))
            .agg(F.max("landed_at")).first()[0]
        )
    return clean_sales(rows_of_landings(raw.sale_rows, current_landings(raw.landings, SALES_DATASET, as_of)))


def replay_raw_snapshot(spark: SparkSession, sf_dir: str, dataset: str = SALES_DATASET,
                        tag: str = RELANDED_TAG) -> DataFrame:
    """Read back one dataset's raw rows for one tag, as its current landings hold them.

    The raw snapshot is kept partitioned by tag, so the read touches only that
    tag's files; superseded landings never appear.
    """
    raw = RawTables.read(spark, sf_dir)
    lake = Lake.fresh(spark)
    source = getattr(raw, ROWS_OF_DATASET[dataset])
    snapshot = lake.path(f"raw_{dataset.replace('-', '_')}")
    with writing_by_tag(spark):
        rows_of_landings(source, current_landings(raw.landings, dataset)).write.partitionBy("extract_tag").parquet(snapshot)
    schema = T.StructType([*source.schema.fields, T.StructField("extract_tag", T.StringType())])
    return spark.read.schema(schema).parquet(snapshot).where(F.col("extract_tag") == tag).select(*source.columns)


def replay_landings(lake: Lake, raw: RawTables) -> dict[str, DataFrame]:
    """Apply every landing, superseded ones included, to the three source tables.

    A landing replaces what its file contributed to its tag before, so landings of
    one file are applied one after the other in landing order.  Different files
    don't touch each other: all first landings are applied together, then all
    second ones, and so on.  Each pass only rebuilds the tags that it concerns.
    """
    order = Window.partitionBy("dataset", "extract_tag", "file_name").orderBy("landed_at", "landing_id")
    numbered = raw.landings.withColumn("_nth", F.row_number().over(order))
    stores = {SALES_DATASET: store_sales, POSTAL_DATASET: store_postal, FACILITIES_DATASET: store_facilities}
    stored = {}
    for nth in range(1, (numbered.agg(F.max("_nth")).first()[0] or 1) + 1):
        so_far = replace(raw, landings=numbered.where(F.col("_nth") <= nth).drop("_nth"))
        for dataset, store in stores.items():
            tags = landing_tags(numbered.where(F.col("_nth") == nth), dataset)
            if tags or nth == 1:
                stored[dataset] = store(lake, so_far, tags=tags)
    return stored


def backfill_all_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay every landing in landing order; report what each tag then holds.

    A tag whose last landing is empty ends without rows, and a tag that landed after
    newer ones changes only its own batch.
    """
    raw = RawTables.read(spark, sf_dir)
    stored = replay_landings(Lake.fresh(spark), raw)
    return stored_rows(raw.landings, stored)


def stored_rows(landings: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Rows that each landed run tag holds in its dataset's source table, 0 if none."""
    counts = None
    for dataset, table in stored.items():
        c = table.groupBy("extract_tag").agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("dataset", F.lit(dataset))
        counts = c if counts is None else counts.unionByName(c)
    tags = landings.select("dataset", "extract_tag").distinct()
    return tags.join(counts, ["dataset", "extract_tag"], "left").select(
        "dataset", "extract_tag", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows")
    )


def align_raw_sales(rows: DataFrame) -> DataFrame:
    """Raw sales rows of a refreshed file whose columns changed, in the layout
    the load rules read.

    Columns are matched by name: a missing column becomes null text, an extra
    one is ignored, and a retyped one is turned back into text so the same
    typing rules apply to every batch.  Stored batches keep their schema.
    """
    present = set(rows.columns)
    return rows.select(
        *[F.col(c) for c in ("landing_id", "line_no", "extract_tag") if c in present],
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
          for c in ("row_label", "address", "area_name", "price", "lat", "lng")],
    )


def reload_evolved_sales(lake: Lake, rows: DataFrame, tag: str) -> DataFrame:
    """Replace one sales tag's batch from rows of a file with a changed layout."""
    aligned = align_raw_sales(rows).where(F.col("extract_tag") == tag)
    lake.declare(SALES_TABLE, SALES_SCHEMA)
    lake.declare(SALES_QUARANTINE, QUARANTINE_SCHEMA)
    lake.replace_batches(SALES_TABLE, clean_sales(aligned), [tag])
    lake.replace_batches(SALES_QUARANTINE, quarantined_sales(aligned), [tag])
    return lake.read(SALES_TABLE)
