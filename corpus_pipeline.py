"""Prepares ``documents`` for training: clean, deduplicate, mix and encode.

Each stage is a function of (spark, docs, folder). Its result is written as
Parquet and read again as the documents of the next stage, so a lost
executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.exact import drop_exact_duplicates
from tillroll.llm.jobs import PIECE_MODEL
from tillroll.llm.mixing import keep_mixed_documents
from tillroll.llm.near import drop_near_duplicates
from tillroll.llm.pieces import encode_texts
from tillroll.llm.rules import keep_good_documents
from tillroll.session import Intermediate


def reject_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is linked by a similarity of 0.8 over runs of five words."""
    return drop_near_duplicates(docs, size=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents so that domains, languages and sources reach their target weights."""
    return keep_mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document left, with the model in the folder TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality rules", reject_bad_documents),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded documents."""
    docs, before = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), None
    for name, stage in STAGES:
        written = Intermediate(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before is not None:
            before.drop()
        docs, before = written.frame, written
    return docs
