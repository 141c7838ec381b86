"""WARC archives of web pages: a de-duplicating writer and a salvaging reader.

The writer puts out WARC 1.1 files with Spark's text sink, one record per page,
so a lost executor leaves no half-written file behind.  Of pages with
equal payloads only one is stored; the others refer to it.

The reader takes plain and gzipped archives.  Where a record fails its checks
it looks for the next version line and the next gzip member alike, goes on from
whichever valid one comes first and reports the bytes it had to skip.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.workers import prepare_workers
from proxima.session import materialise, scratch_path

RECORDS_PER_FILE = 2048
SHARED_FROM_BYTES = 100
PAYLOADS_PER_BATCH = 256
INFLATE_BYTES = 1 << 16

_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_BEGIN = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_SCHEMA = (
    "file string, offset long, n_bytes long, problem string, record_id string, record_type string, "
    "refers_to string, target_uri string, digest string, payload binary"
)


def write_archives(pages: DataFrame, folder: str, shared_from: int = SHARED_FROM_BYTES, compression: str = "gzip") -> None:
    """Writes one WARC record per row of ``pages`` into a new folder.

    ``pages`` needs ``page_id`` (long, not null), ``url`` and ``html``; other
    columns are ignored.  A null html is an empty payload, a null url leaves its
    header out.  Of equal payloads of ``shared_from`` bytes or more the smallest
    page_id is a response record and all others are revisits of it.

    With ``compression`` "gzip" each file is one gzip member; damage to it costs
    the records that follow in this file.  "none" writes plain text, of which
    only the damaged records are lost.
    """
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), F.coalesce("html", F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= shared_from)
        .groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))

    def header(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    block = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(revisit, header("WARC-Refers-To", F.format_string("<urn:page:%d>", "original"))).otherwise(""),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows.join(first, "digest", "left").select(record.alias("record")).write.option("lineSep", _END.decode()).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).option("compression", compression).text(folder)


class Record(NamedTuple):
    """A record, or a gap if ``problem`` is set; ``offset`` and ``n_bytes`` are its place in the file."""

    offset: int
    n_bytes: int
    problem: str | None
    headers: dict[str, str]
    payload: bytes | None


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The record at ``at`` and where the next one begins; ValueError if it is damaged."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    top = data.find(_END, at)
    if top < 0:
        raise ValueError("unfinished header")
    lines = data[at:top].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    begin, end = top + 4, top + 4 + int(length)
    if data[end:end + 4] != _END:
        raise ValueError("record does not end where its length says")
    payload = data[begin:end]
    method, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if method == "sha256" and headers.get("warc-type") != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("payload does not match its digest")
    return Record(at, end + 4 - at, None, headers, payload), end + 4


def read_records(data: bytes) -> Iterator[Record]:
    """Records and gaps of plain text, which together cover all of its bytes."""
    at = 0
    while at < len(data):
        try:
            record, at = _parse(data, at)
            yield record
        except ValueError as problem:
            found = _VERSION.search(data, at + 1)
            after = found.start() if found else len(data)
            yield Record(at, after - at, str(problem), {}, None)
            at = after


def _unzip(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at``, where it ends, and what damage ended it early."""
    unzip, after, content, step = zlib.decompressobj(31), at, bytearray(), INFLATE_BYTES
    while not unzip.eof:
        if after >= len(data):
            return bytes(content), after, "unfinished member"
        before = unzip.copy()
        try:
            content += unzip.decompress(data[after:after + step])
            after += step
        except zlib.error as problem:
            if step == 1:
                return bytes(content), after, str(problem)
            unzip, step = before, 1  # go on byte by byte to the damaged spot
    return bytes(content), min(after, len(data)) - len(unzip.unused_data), None


def read_archive(data: bytes) -> Iterator[Record]:
    """Records and gaps of an archive, whether its parts are plain or gzipped.

    Offsets of gzipped records are those of their compressed members.  Of a
    damaged member, the records before the damage are read too; its bytes count
    as a gap, so those records have none of their own.
    """
    at = 0
    while at < len(data):
        try:
            if data.startswith(_MEMBER, at):
                content, after, damage = _unzip(data, at)
                for record in read_records(content):
                    if not damage:
                        yield record._replace(offset=at, n_bytes=after - at)
                    elif not record.problem:
                        yield record._replace(offset=at, n_bytes=0)
                if damage:
                    raise ValueError(damage)
                at = after
            else:
                record, at = _parse(data, at)
                yield record
        except ValueError as problem:
            found = _BEGIN.search(data, at + 1)
            after = found.start() if found else len(data)
            yield Record(at, after - at, str(problem), {}, None)
            at = after


def _salvage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.binary()]
    schema = pa.schema(list(zip(names, types, strict=True)))
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            data, rows = content.as_py(), []
            for r in read_archive(data):
                digest = r.headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
                rows.append(
                    (path, r.offset, r.n_bytes, r.problem, r.headers.get("warc-record-id"), r.headers.get("warc-type"),
                     r.headers.get("warc-refers-to"), r.headers.get("warc-target-uri"), digest, r.payload)
                )
                if len(rows) == PAYLOADS_PER_BATCH:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema=schema)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archives of a folder, and every gap between them.

    Records have their headers in columns and a null ``problem``.  Gaps have the
    reason in ``problem``; ``file``, ``offset`` and ``n_bytes`` say where the
    quarantined bytes are.  An empty archive gives no rows.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0")
    return files.select("path", "content").mapInArrow(_salvage, _SCHEMA)


def page_records(archives: DataFrame) -> DataFrame:
    """What the archives hold of every page, from the records that could be read.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.  A revisit has the size of the payload that it refers to,
    null if that record is lost.
    """
    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    found = materialise(
        archives.where("problem is null").select(
            page("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("stored"),
            F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
            "record_type",
            page("refers_to").alias("refers_to"),
        ),
        "page-records",
    )
    originals = found.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("stored").alias("original"))
    revisits = found.where("record_type = 'revisit'").join(originals, "refers_to", "left").withColumn("stored", F.col("original"))
    columns = ["page_id", F.col("stored").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"]
    return found.where("record_type <> 'revisit'").select(*columns).union(revisits.select(*columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages table to WARC archives and reports what they read back as."""
    archives = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return page_records(read_archives(spark, archives))
