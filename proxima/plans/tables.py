"""Stored tables of one warehouse folder.

Source tables are Parquet tables partitioned by ``extract_tag``, one batch per
run tag.  Loading a tag replaces exactly that tag's batch with a *static*
partition overwrite, so re-running a tag never doubles it and an empty re-run
clears it.  Derived tables (pairs, features) are replaced in full.  Spark's
commit protocol stages each write and publishes it on job commit, so a write
that stops part way leaves the previous batch readable and a re-run repairs it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.session import discard, scratch_path, write_folder

TAG_PATTERN = re.compile(r"^[0-9]{8}T[0-9]{6}$")

SALES_SCHEMA = T.StructType([
    T.StructField("property_address", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("extract_tag", T.StringType()),
])

POSTAL_SCHEMA = T.StructType([
    T.StructField("postal_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("province_abbr", T.StringType()),
    T.StructField("time_zone", T.IntegerType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("extract_tag", T.StringType()),
])

FACILITIES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "facility_id", "facility_type", "facility_name", "facility_display_name",
        "location_id", "location_address", "location_name", "postal_code", "extract_tag",
    )]
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("extract_tag", T.StringType()),
])

# Tags whose files one task writes side by side; a task with more sorts the rest by tag.
OPEN_FILES = 16


@contextmanager
def writing_by_tag(spark: SparkSession, overwrite: str = "static") -> Iterator[None]:
    """Settings for a write that is partitioned by tag.

    A task keeps a file open for each tag, so it needs no sorted copy of its rows.
    """
    wanted = {"spark.sql.sources.partitionOverwriteMode": overwrite, "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _check_tag(tag: str) -> str:
    if not TAG_PATTERN.match(tag):
        raise ValueError(f"not a run tag: {tag!r}")
    return tag


class Lake:
    """Tables stored under one root folder and registered in their own database."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Rows that the last replacement of each table wrote.
        self.rows_written: dict[str, int] = {}
        self._versions: dict[str, list[str]] = {}
        self.database = "lake_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lake") -> "Lake":
        """A lake in a new folder under the session's shared folder."""
        return cls(spark, scratch_path(spark, name))

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def declare(self, table: str, schema: T.StructType, partitioned: bool = True, also_by: tuple[str, ...] = ()) -> None:
        """Create the table if absent; existing rows are left alone.

        Each tag's batch may be partitioned further, ``also_by`` other columns.
        """
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(['extract_tag', *also_by])})" if partitioned else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet{part} "
            f"LOCATION '{self.path(table)}'"
        )

    def columns(self, table: str) -> list[str]:
        return self.spark.table(self.name(table)).columns

    def replace_batch(self, table: str, df: DataFrame, tag: str) -> None:
        """Replace one tag's batch with the rows of ``df`` that carry that tag."""
        _check_tag(tag)
        cols = [c for c in self.columns(table) if c != "extract_tag"]
        view = f"_batch_{abs(hash((table, tag)))}"
        df.where(df.extract_tag == tag).select(*cols).createOrReplaceTempView(view)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (extract_tag = '{tag}') "
            f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)

    def clear_batch(self, table: str, tag: str) -> None:
        """Empty one tag's batch (a static overwrite with no rows)."""
        _check_tag(tag)
        schema = self.spark.table(self.name(table)).schema
        empty = self.spark.createDataFrame([], schema)
        self.replace_batch(table, empty, tag)

    def replace_batches(self, table: str, df: DataFrame, tags: list[str]) -> None:
        """Replace the batches of ``tags`` with ``df`` in one write.

        Rows are written with a dynamic partition overwrite, which replaces the
        batch of every tag that has rows.  The write also observes which tags it
        wrote, and each covered tag that got no rows is then cleared with a
        static overwrite, so an empty re-run empties its batch.
        """
        cols = self.columns(table)
        seen = Observation(f"tags_{table}")
        observed = df.select(*cols).observe(seen, F.collect_set("extract_tag").alias("tags"), F.count("*").alias("rows"))
        with writing_by_tag(df.sparkSession, overwrite="dynamic"):  # a micro-batch has a session of its own
            observed.write.insertInto(self.name(table), overwrite=True)
        written = set(seen.get.get("tags") or [])
        self.rows_written[table] = seen.get.get("rows", 0)
        for tag in tags:
            if tag not in written:
                self.clear_batch(table, tag)

    def replace_all(self, table: str, df: DataFrame) -> None:
        """Replace a whole table (derived tables are rebuilt in full).

        The rows go to a new folder and the table then points there, so a write
        that fails leaves the old rows in place, and ``df`` may read the table.
        Queries that still read the version before the last one keep working; older
        versions that this lake object wrote are removed after the switch.
        """
        folder = f"{self.path(table)}-{uuid.uuid4().hex[:12]}"
        if self.exists(table):
            df = df.select(*self.columns(table))
        seen = Observation(f"rows_{table}")
        write_folder(df.observe(seen, F.count("*").alias("rows")), folder)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self.spark.catalog.createTable(self.name(table), path=folder, source="parquet", schema=df.schema)
        self.rows_written[table] = seen.get.get("rows", 0)
        versions = self._versions.setdefault(table, [])
        versions.append(folder)
        while len(versions) > 2:
            discard(self.spark, versions.pop(0))

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a declared table; those already there stay."""
        df.select(*self.columns(table)).write.insertInto(self.name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))
