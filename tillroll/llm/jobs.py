"""Corpus jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each job reads the whole tables it names (Parquet, ``<folder>/<table>.parquet``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import classifier, divergence, exact, lines, mixing, near, personal, pieces, repeats, rules, sharding

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near copies, by runs of four words and a similarity of 0.85."""
    return near.near_duplicates(_table(spark, folder, "documents"), size=4, percent=85)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return personal.find_personal_data(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict of the rules for every document."""
    return rules.quality_report(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that the corpus held before."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), length=100).drop("kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words or more that came before."""
    return lines.drop_repeated_passages(_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document; ``tokenizers`` is the model's folder, by default TOKENIZER_DIR."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_texts(_table(spark, folder, "documents"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for a training mix with target weights by domain, language and source."""
    return mixing.mix_corpus(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learnt quality score for every document."""
    return classifier.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, of eight equal ones, and its place there."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that mark each source."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
