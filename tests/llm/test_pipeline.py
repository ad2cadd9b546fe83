"""The corpus pipeline on a small table, stage by stage."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_take_effect(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns
        docs = spark.createDataFrame(left.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[4] > 0
    encoded = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
