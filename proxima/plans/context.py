"""Shared inputs of the jobs: raw tables of a folder and their derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.operators.features import geocode
from proxima.plans.sources import RawTables
from proxima.session import scratch_path

# Stored source tables per (application, folder, raw-file fingerprint): the
# Parquet path of each derived table already written in this application.
_STORED: dict[tuple, dict[str, str]] = {}


def raw_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """A digest of the paths, sizes and modification times of a folder's raw
    Parquet files.

    Read from file metadata only (the binary-file source skips the contents
    when they are not selected) and folded on the executors, so only three
    numbers reach the driver however many files there are.
    """
    digest = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .where(F.col("path").contains(".parquet"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("digest"),
            F.max("modificationTime").alias("latest"),
        )
        .first()
    )
    return (digest.files, str(digest.digest), str(digest.latest))


class Inputs:
    """Source tables derived from one folder of landed raw tables.

    Each derived table is computed once, written to the shared folder the way
    the refresh stores its source tables, and reused by every later job of the
    same application while the raw files are unchanged; a changed or new raw
    file gives new tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = RawTables.read(spark, folder)
        key = (spark.sparkContext.applicationId, folder, raw_fingerprint(spark, folder))
        self._stored = _STORED.setdefault(key, {})

    def adopt(self, name: str, path: str) -> None:
        """Record an already stored copy of a derived table (for example the
        source table a load job just wrote) so later jobs read it."""
        self._stored.setdefault(name, path)

    def _table(self, name: str, build) -> DataFrame:
        path = self._stored.get(name)
        if path is None:
            path = scratch_path(self.spark, name)
            build().write.parquet(path)
            self._stored[name] = path
        return self.spark.read.parquet(path)

    @property
    def sales(self) -> DataFrame:
        return self._table("sales", self.raw.sales)

    @property
    def postal(self) -> DataFrame:
        return self._table("postal", self.raw.postal)

    @property
    def facilities(self) -> DataFrame:
        return self._table("facilities", self.raw.facilities)

    @property
    def geocoded(self) -> DataFrame:
        return self._table("geocoded", lambda: geocode(self.facilities, self.postal))
