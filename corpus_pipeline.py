"""A training corpus from raw documents: poor and repeated text out, sources mixed, text encoded.

Each stage takes the documents that the one before kept and returns documents
with the same columns, extra ones included; the last returns their tokens.  Every
stage's output is written as Parquet and read back, so a lost executor never costs more than one
stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.near_duplicates import near_duplicate_groups
from proxima.llm.quality import score_quality, train_quality
from proxima.llm.repeated_passages import remove_repeated_passages
from proxima.llm.source_mixing import source_rates
from proxima.llm.subwords import encode_documents
from proxima.llm.workers import prepare_workers
from proxima.session import materialise


#: Columns that the stages read or write; all others are only carried along.
USED = ("doc_id", "text", "lang", "source", "n_chars")


def _carried(name: str) -> str:
    return name if name in USED else f"_carried_{name}"


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with other names for carried columns, which thus can't clash with a stage's own."""
    return docs.toDF(*map(_carried, docs.columns))


def _restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """What a stage kept, with the columns of ``docs``."""
    return kept.select(*(f"`{_carried(name)}`" for name in docs.columns)).toDF(*docs.columns)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely poor than sound, and those without a word."""
    prepare_workers(spark)
    return _restored(score_quality(_set_aside(docs), train_quality(docs)).where("quality_score >= 0.5"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates.

    One without an id is kept if no other of its group has one.
    """
    keyed = _set_aside(docs).withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    first = keyed.select("_key", "doc_id").join(members, "_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return _restored(keyed.join(first.select("first._key"), "_key", "left_semi").dropDuplicates(["_key"]), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that several documents share; documents left without text go."""
    kept = remove_repeated_passages(docs).select(
        F.coalesce("doc_id", "text_hash").alias("_key"), "text_hash", "n_removed",
        F.try_validate_utf8(F.col("kept").cast("string")).alias("valid"), F.col("kept").cast("string").alias("raw"),
    )
    text = F.coalesce("valid", F.make_valid_utf8("raw"))
    left = kept.select("_key", F.col("text_hash").alias("_hash"), "n_removed", text.alias("left")).dropDuplicates(["_key", "_hash"])
    keyed = _set_aside(docs).withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit("")))).withColumn("_key", F.coalesce("doc_id", "_hash"))
    cut = keyed.join(left, ["_key", "_hash"]).where((F.col("n_removed") == 0) | (F.length(F.trim("left")) > 0))
    changed = F.col("n_removed") > 0
    updated = {"text": F.when(changed, F.col("left")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        updated["n_chars"] = F.when(changed, F.length("left").cast("long")).otherwise(F.col("n_chars"))
    return _restored(cut.withColumns(updated), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes every document as often as the mix asks for, so that small sources get more weight."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _restored(source_rates(_set_aside(docs)).select("*", copies.alias("copy")), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens: ``doc_id``, ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("reject_poor_quality", reject_poor_quality),
    ("keep_one_of_each_group", keep_one_of_each_group),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
