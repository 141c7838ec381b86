"""Jobs that land raw files as replayable snapshots and scan file folders.

Landed files sit under ``<folder>/landing_id=<id>/<file_name>``; the landings
table names each file's dataset, run tag and (for archives) the member to
read.  A snapshot keeps a dataset's raw rows partitioned by run tag, so one
tag can be replayed with a partition-pruned read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.functions.xml import parse_location
from proxima.settings import FACILITIES_DATASET, FACILITY_FIELDS, SURPLUS
from proxima.sources.files import csv_file_rows, landed_files, xml_elements, zip_member_rows


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Store raw rows partitioned by run tag, replacing the tags present."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("extract_tag").parquet(path))
    return rows.sparkSession.read.parquet(path)


def land_archives(spark: SparkSession, folder: str, landings: DataFrame, dataset: str,
                  names: list[str], snapshot_path: str) -> DataFrame:
    """Read the named CSV member of every landed zip of ``dataset`` and keep its
    raw rows as a snapshot: landing_id, line_no, the fields as text, surplus (fields beyond them), extract_tag."""
    meta = landings.where(F.col("dataset") == dataset).select("landing_id", "member_name", "extract_tag")
    files = landed_files(spark, folder, "*.zip").join(meta, "landing_id")
    rows = zip_member_rows(files, names).join(meta.select("landing_id", "extract_tag"), "landing_id")
    snap = write_snapshot(rows.select("landing_id", "line_no", *names, SURPLUS, "extract_tag"), snapshot_path)
    return snap.select("landing_id", "line_no", *names, SURPLUS, "extract_tag")


def land_documents(spark: SparkSession, folder: str, landings: DataFrame, snapshot_path: str,
                   dataset: str = FACILITIES_DATASET, row_tag: str = "Location") -> DataFrame:
    """One row per Location element of every landed facilities document, in
    document order, kept as a snapshot: landing_id, doc_pos, location_xml, extract_tag."""
    meta = landings.where(F.col("dataset") == dataset).select("landing_id", "extract_tag")
    files = landed_files(spark, folder, "*.xml").join(meta.select("landing_id"), "landing_id", "left_semi")
    elements = xml_elements(files.select("landing_id", "content"), row_tag, key="landing_id")
    rows = elements.join(meta, "landing_id").select(
        "landing_id", "doc_pos", F.col("element_xml").alias("location_xml"), "extract_tag"
    )
    return write_snapshot(rows, snapshot_path).select("landing_id", "doc_pos", "location_xml", "extract_tag")


def scan_csv_folder(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Every CSV file of a folder as text rows with file name and line number."""
    return csv_file_rows(spark, folder, names)


def scan_xml_folder(spark: SparkSession, folder: str, row_tag: str = "Location") -> DataFrame:
    """One nested row per Location element of every XML file in ``folder``.

    Facilities are always a list (one child is a one-element list, an empty
    <Facilities/> an empty list); all values stay text.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").option(
        "recursiveFileLookup", "true").load(folder).select("path", "content")
    elements = xml_elements(files, row_tag, key="path")
    parsed = elements.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        "doc_pos",
        parse_location(F.col("element_xml")).alias("_loc"),
    )
    return parsed.select(
        "file_name",
        "doc_pos",
        F.col("_loc.LocationID").alias("location_id"),
        F.col("_loc.LocationName").alias("location_name"),
        F.col("_loc.Address").alias("address"),
        F.col("_loc.PostalCode").alias("postal_code"),
        F.transform(F.coalesce(F.col("_loc.Facilities.Facility"), F.array()), _facility).alias("facilities"),
    )


def _facility(f):
    return F.struct(*[f[src].alias(dst) for src, dst in FACILITY_FIELDS.items()])
