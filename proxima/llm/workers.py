"""What the corpus operators need of a session before they run Python tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from proxima.session import ship_library

BATCH_BYTES = "8m"


def prepare_workers(spark: SparkSession) -> None:
    """Ships the library to the executors and keeps the batches of long texts small.

    Python tasks get Arrow batches of at most ``BATCH_BYTES`` for the rest of the
    session, as each batch is held several times over while it is worked on.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
