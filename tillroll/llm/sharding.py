"""Shards by rendezvous hashing: every shard bids for a record, and the highest bid wins.

A bid depends only on the record's key, the shard's number and its weight. A new
shard therefore takes records from the others and moves nothing between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import Intermediate

# monotonically_increasing_id() holds the partition above this bit and the row below it.
PARTITION_BITS = 33


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that gets ``key``; shard i gets a share of ``weights[i]`` of all keys.

    Records with the same key share a shard, those without a key too.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    seed = F.xxhash64(key.cast("string"))

    def bid(shard: int) -> Column:
        # 52 bits of the hash, moved by a half, lie strictly between 0 and 1.
        chance = (F.shiftrightunsigned(F.xxhash64(seed, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((F.lit(-float(weights[shard])) / F.log(chance)).alias("bid"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*map(bid, range(len(weights)))))["shard"]


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 in the order of ``doc_id``, without a task that holds a whole shard.

    Rows are sorted in ranges. Each range knows how many rows of its shard lie in earlier ranges.
    """
    read = Intermediate(rows.withColumn("read_place", F.monotonically_increasing_id()), "shard-rows")
    order = ["shard", "doc_id", "read_place"]
    ranges = Intermediate(read.frame.repartitionByRange(*order).sortWithinPartitions(*order).drop("read_place")
                          .withColumn("place", F.monotonically_increasing_id()), "shard-ranges").frame
    read.drop()
    ranges = ranges.withColumn("range", F.shiftright("place", PARTITION_BITS))
    runs = ranges.groupBy("shard", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - F.col("rows")
    # One row per range, and one more for each shard that ends inside a range.
    runs = F.broadcast(runs.select("shard", "range", (earlier - F.col("first")).alias("shift")))
    return ranges.join(runs, ["shard", "range"]).withColumn("slot", F.col("place") + F.col("shift")) \
        .drop("range", "place", "shift")


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """The shard of every document and its place there.

    Returns doc_id, size (UTF-8 bytes of the text and one more), text_crc32, law
    (``key``: the shard follows from doc_id and the shards alone), shard, slot (from
    0, without gaps, by doc_id) and grown_shard: the shard after one more of average
    weight joins. A null text counts as empty. Repeated rows and rows without an id
    are kept, each with a slot of its own. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    return _with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float] = (1.0,) * 8) -> None:
    """Write ``docs`` to a new folder with one subfolder ``shard=N`` per shard.

    Large shards are written by several tasks. A column named shard is replaced.
    """
    placed = docs.withColumn("shard", shard_of(docs["doc_id"], weights))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
