"""The landed raw tables and which landings are current.

A landing is one landed file.  The same file name can land again for a tag; the
latest landing (by ``landed_at``, then ``landing_id``) supersedes the earlier
ones, and only current landings feed the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


RAW_TABLES = ("landings", "sale_rows", "postal_rows", "facility_locations")

# Which raw row table holds the rows of each dataset's landings.
ROWS_OF_DATASET = {
    "property-sales": "sale_rows",
    "postal-locations": "postal_rows",
    "recreation-facilities": "facility_locations",
}


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as ``{folder}/{name}.parquet``; row tables are spread
    over the cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return df if name == "landings" else spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan is narrower.

    A file written as one Parquet row group is read by one task however large
    it is.  Filters still run in that scan task (Spark pushes them below the
    repartition), which is why the cleaning filters are kept to small
    expressions; the typing, de-duplication and joins after them run on every
    core.  Large inputs already arrive in many splits and are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def current_landings(landings: DataFrame, dataset: str | None = None, as_of=None) -> DataFrame:
    """Landings that are current for their (dataset, extract_tag, file_name).

    ``as_of`` (a timestamp or its text) keeps only landings that had arrived by
    then, which gives the state at a past moment.
    """
    lands = landings
    if dataset is not None:
        lands = lands.where(F.col("dataset") == dataset)
    if as_of is not None:
        lands = lands.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    latest = lands.groupBy("dataset", "extract_tag", "file_name").agg(
        F.max(F.struct("landed_at", "landing_id")).getField("landing_id").alias("landing_id")
    )
    return lands.join(latest.select("landing_id"), "landing_id", "left_semi")


def rows_of_landings(rows: DataFrame, landings: DataFrame) -> DataFrame:
    """Raw rows of the given landings, each carrying its landing's ``extract_tag``."""
    return rows.join(landings.select("landing_id", "extract_tag"), "landing_id")
