"""The whole corpus pipeline on made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

CLASHING = ["quality_score", "n_removed", "left", "rate", "copies", "n_tokens", "_key", "_hash", "kept", "text_hash", "raw"]
SENTENCES = "The river runs past the old mill, and people walk there in the evening. It was number {} on the list of places to see. "


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    sound = spark.createDataFrame(
        [(100 + i, SENTENCES.format(i) + " ".join(f"The house {i * j} was seen by the {j} people of {i}." for j in range(40))) for i in range(30)],
        "doc_id long, text string",
    ).withColumns({"lang": F.lit("en"), "source": F.lit("s1")})
    table = documents.select("doc_id", "text", "lang", "source").union(sound)
    path = tmp_path_factory.mktemp("corpus")
    table.withColumns({name: F.concat(F.lit(name), "doc_id") for name in CLASHING}).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_stages_keep_extra_columns_and_the_last_returns_tokens(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialise(stage(spark, docs, folder))
        assert after.schema == docs.schema
        assert all(row[name] == f"{name}{row.doc_id}" for row in after.collect() for name in CLASHING)
        docs = after
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len(texts.keys() & set(range(100, 130))) == 30
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in tokens} == texts.keys()
    for row in tokens:
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_no_documents_give_no_tokens(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
