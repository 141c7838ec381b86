"""Landed files: CSV members of zip archives, plain CSV files and XML documents.

Archives and documents are read with Spark's binary-file source; each file is
opened inside one task (zip and XML cannot be split), and its rows are emitted
in Arrow batches of bounded size, so no file passes whole through the driver
and memory stays flat however many rows a file holds.  The per-file parsing is
the standard-library csv/zip/XML readers; everything after it is DataFrames.
"""

from __future__ import annotations

import csv
import io
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.functions.text import null_if_token
from proxima.session import ship_library
from proxima.settings import SURPLUS

# Rows handed to Spark per Arrow batch while a file is parsed.
BATCH_ROWS = 10_000


def _csv_rows(text: io.TextIOBase, width: int):
    """(line_no, fields) for each data record; the header is line 1.

    Empty fields are None and short records are padded with None.  One more
    field lists what a long record has beyond ``width``; it is None for others.
    """
    reader = csv.reader(text)
    next(reader, None)
    start = reader.line_num + 1
    for record in reader:
        fields = [f if f != "" else None for f in record[:width]]
        fields += [None] * (width - len(fields))
        fields.append(record[width:] or None)
        yield start, fields
        start = reader.line_num + 1


def _batches(rows, key_columns: dict, names: list[str]) -> Iterator[pd.DataFrame]:
    chunk = []
    for line_no, fields in rows:
        chunk.append([line_no, *fields])
        if len(chunk) >= BATCH_ROWS:
            yield _frame(chunk, key_columns, names)
            chunk = []
    if chunk:
        yield _frame(chunk, key_columns, names)


def _frame(chunk, key_columns: dict, names: list[str]) -> pd.DataFrame:
    df = pd.DataFrame(chunk, columns=["line_no", *names, SURPLUS], dtype=object)
    df["line_no"] = df["line_no"].astype("int64")
    for k, v in key_columns.items():
        df[k] = v
    return df


def _text_schema(keys: list[tuple[str, T.DataType]], names: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, t) for k, t in keys]
        + [T.StructField("line_no", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in names]
        + [T.StructField(SURPLUS, T.ArrayType(T.StringType()))]
    )


def zip_member_rows(files: DataFrame, names: list[str]) -> DataFrame:
    """CSV records of one named member of each zip archive.

    ``files`` holds ``landing_id``, ``member_name`` and ``content`` (the
    archive bytes, from the binary-file source).  Other members are ignored;
    an archive without its member fails the job.  A landing with no member
    name reads the archive's only CSV member, and fails if there is not
    exactly one.  ``surplus`` lists the fields that a long record has beyond
    ``names``.
    """
    ship_library(files.sparkSession)
    schema = _text_schema([("landing_id", T.LongType())], names)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for landing_id, member, content in zip(batch["landing_id"], batch["member_name"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    if member is None:
                        csvs = [n for n in archive.namelist() if n.lower().endswith(".csv")]
                        if len(csvs) != 1:
                            raise KeyError(f"archive of landing {landing_id} names no member and holds {len(csvs)} CSV files")
                        member = csvs[0]
                    if member not in archive.namelist():
                        raise KeyError(f"archive of landing {landing_id} has no member {member!r}")
                    with archive.open(member) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                        for out in _batches(_csv_rows(text, len(names)), {"landing_id": int(landing_id)}, names):
                            yield out[schema.fieldNames()]

    return files.select("landing_id", "member_name", "content").mapInPandas(parse, schema)


def csv_file_rows(spark: SparkSession, folder: str, names: list[str], tokens_as_null: bool = True) -> DataFrame:
    """Records of every ``*.csv`` file in ``folder`` with file name and line number.

    Quoting is undone (a doubled quote is one quote), empty fields and, by
    default, missing-value tokens are null, and short records are padded.
    ``surplus`` lists the fields that a long record has beyond ``names``.
    """
    ship_library(spark)
    schema = _text_schema([("file_name", T.StringType())], names)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option(
        "recursiveFileLookup", "true").load(folder).select("path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8", newline="")
                name = path.rsplit("/", 1)[-1]
                for out in _batches(_csv_rows(text, len(names)), {"file_name": name}, names):
                    yield out[schema.fieldNames()]

    rows = files.mapInPandas(parse, schema)
    if tokens_as_null:
        rows = rows.select("file_name", "line_no", *[null_if_token(F.col(n)).alias(n) for n in names], SURPLUS)
    return rows


def xml_elements(files: DataFrame, row_tag: str, key: str = "path") -> DataFrame:
    """One row per ``row_tag`` child of each document root, in document order.

    ``files`` holds ``key`` and ``content``.  Returns ``key``, ``doc_pos``
    (0-based position among the row elements) and ``element_xml``, the
    element re-serialised; entities in it stay escaped, so parsing it again
    gives the same tree and text.
    """
    ship_library(files.sparkSession)
    key_type = files.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, key_type), T.StructField("doc_pos", T.LongType()), T.StructField("element_xml", T.StringType())
    ])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, content in zip(batch[key], batch["content"]):
                chunk, pos, depth = [], 0, 0
                for event, elem in ET.iterparse(io.BytesIO(content), events=("start", "end")):
                    if event == "start":
                        depth += 1
                        continue
                    depth -= 1
                    if depth == 1 and elem.tag == row_tag:
                        elem.tail = None
                        chunk.append((k, pos, ET.tostring(elem, encoding="unicode")))
                        pos += 1
                        elem.clear()
                        if len(chunk) >= BATCH_ROWS:
                            yield pd.DataFrame(chunk, columns=schema.fieldNames())
                            chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=schema.fieldNames())

    return files.select(key, "content").mapInPandas(parse, schema)


def landed_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Binary-file rows (``path``, ``content``) of the files under ``folder``
    whose names match ``glob``, with ``landing_id`` taken from a
    ``landing_id=<n>`` folder in the path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true").load(folder)
    return files.select(
        "path",
        "content",
        F.regexp_extract("path", r"landing_id=([0-9]+)", 1).cast("long").alias("landing_id"),
    )
