"""Running per-tag counts of landed files and rows while landings stream in.

Each landed file arrives as its rows (a landing without rows as one record
with a null ``line_no``).  Every micro-batch folds its landings into a
per-file table -- landings received, rows received, and the rows of the
file's current landing -- which is replaced tag by tag; the per-tag report is
an aggregate of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.plans.tables import Lake
from proxima.session import materialise

STREAM_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("extract_tag", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
])

PER_LANDING = "stream_landings_seen"


def run_landing_counts(spark: SparkSession, folder: str, lake: Lake, checkpoint: str) -> DataFrame:
    """Consume the landed-row files in ``folder`` and return the report."""
    schema = T.StructType([*STREAM_SCHEMA.fields, T.StructField("dataset", T.StringType())])
    # Files of all datasets share one folder; each record names its dataset.
    lake.declare(PER_LANDING, T.StructType([
        T.StructField("dataset", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("landing_id", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("data_rows", T.LongType()), T.StructField("extract_tag", T.StringType()),
    ]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_landing = batch.groupBy("dataset", "extract_tag", "file_name", "landing_id", "landed_at").agg(
            F.count("line_no").alias("data_rows")
        )
        tags = [r.extract_tag for r in per_landing.select("extract_tag").distinct().collect()]
        seen = lake.read(PER_LANDING).where(F.col("extract_tag").isin(*tags))
        merged = materialise(
            seen.unionByName(per_landing.select(*seen.columns)).dropDuplicates(["dataset", "landing_id"]),
            "stream-landings",
        )
        lake.replace_batches(PER_LANDING, merged, tags)

    query = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(folder)
        .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    seen = lake.read(PER_LANDING)
    current = seen.groupBy("dataset", "extract_tag", "file_name").agg(
        F.max(F.struct("landed_at", "landing_id", "data_rows")).getField("data_rows").alias("current_rows")
    ).groupBy("dataset", "extract_tag").agg(F.sum("current_rows").alias("current_rows"))
    totals = seen.groupBy("dataset", "extract_tag").agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum("data_rows").alias("received_rows"),
        F.max("landed_at").cast("timestamp").alias("last_landed_at"),
    )
    return totals.join(current, ["dataset", "extract_tag"]).select(
        "dataset", "extract_tag", "landings", "received_rows", F.col("current_rows").cast("long"), "last_landed_at"
    )
