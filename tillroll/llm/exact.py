"""Exact deduplication that keeps very frequent texts out of the shuffle.

A Misra-Gries pass over the text digests (Spark's ``freqItems``) names every
digest that may cover more than a set share of the rows. Their number is at
most the inverse of that share, so the verified counts and winners of these
digests are broadcast and their rows are settled where they are read. All other
digests are rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are; null becomes empty."""
    # For plain ASCII the built-in lower() does the same and is much faster.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.coalesce(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), F.lit(""))


def exact_duplicates(docs: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """One row per document with the document that stands for its text.

    Of equal texts (see :func:`normalised`) the largest ``doc_id`` stays.
    Returns doc_id, keep_id, group_size, kept, text_sha256. Empty and null texts
    form one group. Rows that repeat a document's id and text count as one
    document; a null id stays only if its whole group has none. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    digests = materialize(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
                          .distinct(), "digests")
    candidates = digests.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    winner = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    frequent = digests.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy("text_sha256").agg(*winner)
    frequent = materialize(frequent, "frequent-digests")
    settled = digests.join(F.broadcast(frequent), "text_sha256")
    others = digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
    shuffled = others.join(others.groupBy("text_sha256").agg(*winner), "text_sha256")
    return settled.unionByName(shuffled).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns.

    A document is known by its id and text together, so every distinct text stays
    also where ids are missing or repeated. Rows that repeat both stay together.
    """
    dropped = exact_duplicates(docs).filter("not kept")
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.sha2(normalised(docs["text"]), 256) == dropped["text_sha256"])
    return docs.join(dropped, same, "left_anti")
