"""Shards: every row placed once, few moves, shares by weight."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm.sharding import shard_documents, shard_of, write_shards

SCHEMA = "doc_id long, text string, shard string, range string"


def test_all_rows_get_gapless_slots(spark):
    # Made-up rows: repeated ones, rows without id or text, a very long text, columns with clashing names.
    rows = [(i, f"text é {i}", "x", "y") for i in range(3000)] + [(5, "copy", None, None)] * 500
    rows += [(None, None, "x", None)] * 50 + [(-1, "", None, None), (-2, "é" * 200_000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = shard_documents(docs).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add((r.shard, r.grown_shard))
        assert r.law == "key" and r.grown_shard in (r.shard, 8)
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    moved = sum(r.grown_shard == 8 for r in found if r.doc_id is not None and r.doc_id != 5)
    assert 0.07 < moved / 3000 < 0.15
    assert shard_documents(docs.limit(0)).collect() == []


def test_shares_follow_weights(spark):
    shard = shard_of(F.col("id"), [1.0, 2.0, 5.0])
    rows = {r.shard: r["count"] for r in spark.range(40_000).groupBy(shard.alias("shard")).count().collect()}
    assert [round(rows[i] / 5000) for i in range(3)] == [1, 2, 5]
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [1.0, 0.0])


def test_written_shards_hold_their_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", None, "kept") for i in range(200)], SCHEMA)
    write_shards(docs, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 200
    assert back.filter(F.col("shard") != shard_of(F.col("doc_id"), (1.0,) * 8)).count() == 0
