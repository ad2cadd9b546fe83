"""Removing byte strings that a corpus already held before.

A repeated string can only be where a fingerprint occurs twice, so fingerprints
find the places first: each window of ``length`` bytes is represented by its
smallest 32-byte hash, and neighbouring windows with the same one form a region. Regions that are
equal as a whole need no further look. For the rest, which are mostly the
borders of repeated passages, the text itself decides: the strings of a bucket are
split into an older and a newer shard, each shard gets a Burrows-Wheeler transform, and the two
are merged by refining their interleave one character at a time. After
``length`` rounds the refined intervals hold exactly the suffixes that share as
many bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import Texts, factors, mix, slices
from tillroll.session import Intermediate, release_shuffles

GRAM = 32
BUCKET_ROWS = 10_000
# Small buckets of unrelated prints stay in a processor's cache.
POOL_ROWS = 1_000
_BASE = int(factors(1, 5)[0]) & ~7 | 5
_BYTES = factors(256, 6)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if width > span else values


def _regions(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, window count, fingerprint and content hash of all regions, and whether
    the fingerprint occurs in the region more than once."""
    data, offsets = texts.data, texts.offsets
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool)
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(data) + 1, pow(_BASE, -1, 2 ** 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:-1])])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    width = length - GRAM + 1
    least = _least(grams, width)

    sizes = np.diff(offsets)
    inside = np.zeros(len(data) + 1, np.int64)
    long_enough = sizes >= length
    np.add.at(inside, offsets[:-1][long_enough], 1)
    np.add.at(inside, offsets[1:][long_enough] - length + 1, -1)
    valid = np.cumsum(inside)[:len(least)] > 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1] | border[1:len(least)]
    first = np.flatnonzero(new)
    stops = np.flatnonzero(new | ~valid)
    after = np.searchsorted(stops, first, "right")
    count = np.append(stops, len(least))[after] - first

    place = np.arange(len(grams))
    own = (grams == least[np.minimum(place, len(least) - 1)]) | (grams == least[np.maximum(place - width + 1, 0)])
    chosen, seen = np.flatnonzero(own), np.concatenate([[0], np.cumsum(own)])
    # Grams of the neighbouring regions lie in reach too, so only those equal to the region's own count.
    ahead = seen[first]
    reach = seen[first + count - 1 + width] - ahead
    region = np.repeat(np.arange(len(first)), reach)
    near = chosen[np.arange(len(region)) + np.repeat(ahead - (np.cumsum(reach) - reach), reach)]
    several = np.bincount(region[grams[near] == least[first[region]]], minlength=len(first)) > 1
    content = mix((sums[first + count - 1 + length] - sums[first]) * inverse[first] + count.astype(np.uint64))
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first - offsets[text], count, least[first], content, several & (count > 1)


def _region_rows(docs: DataFrame, length: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            text, first, count, least, content, several = _regions(texts, length)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id").take(pa.array(text)), pa.array(first), pa.array(count),
                 pa.array(least.view(np.int64)), pa.array(content.view(np.int64)), pa.array(several)],
                ["doc_id", "first", "windows", "print", "content", "several"])

    return docs.select("doc_id", "text").mapInArrow(
        compute, "doc_id long, first long, windows long, print long, content long, several boolean")


def _transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of strings, each closed by an end mark.

    Bytes count from 1 and the end mark is 0. Equal suffixes keep the order of their strings.
    """
    lengths = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(lengths) - 1
    data = np.zeros(int(lengths.sum()), np.int64)
    inside = np.ones(len(data), bool)
    inside[ends] = False
    data[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
    # End marks differ by string, so every suffix has a rank of its own in the end.
    rank = data + len(strings)
    rank[ends] = np.arange(len(strings))
    step = 1
    while True:
        ahead = np.zeros(len(data), np.int64)
        ahead[:-step] = rank[step:] + 1
        key = rank * (len(data) + len(strings) + 300) + ahead
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(len(data), np.int64)
        rank[order] = fresh
        if fresh[-1] == len(data) - 1:
            break
        step *= 2
    before = np.roll(data, 1)
    before[0] = 0
    return order, before[order].astype(np.int16)


def _longer(transform: np.ndarray) -> np.ndarray:
    """For the place of each suffix, the place of the one that starts a character earlier."""
    places = np.empty(len(transform), np.int32)
    places[np.argsort(transform, kind="stable")] = np.arange(len(transform))
    return places


def merge_transforms(old: np.ndarray, new: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms by the first ``depth`` characters of their suffixes.

    Returns the places, counted through both transforms, of all suffixes that share these characters
    with another one, in merged order, and the interval each lies in. A suffix alone in its
    interval stays alone, so later rounds leave it out.
    """
    both = np.concatenate([old, new])
    longer = np.concatenate([_longer(old), _longer(new) + np.int32(len(old))])
    place, interval = np.arange(len(both), dtype=np.int32), np.zeros(len(both), np.int32)
    for _ in range(depth):
        characters = both[place]
        # End marks come first in the order; nothing lies ahead of them.
        order = np.argsort(characters, kind="stable")[np.count_nonzero(characters == 0):]
        characters, origin, place = characters[order], interval[order], longer[place[order]]
        starts = np.ones(len(order) + 1, bool)
        starts[1:-1] = (characters[1:] != characters[:-1]) | (origin[1:] != origin[:-1])
        shared = ~(starts[:-1] & starts[1:])
        place, interval = place[shared], np.cumsum(starts[:-1], dtype=np.int32)[shared]
    return place, interval


def repeated_windows(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String number, start and interval of every window that occurs more than once; equal ones share an interval."""
    half = max(1, len(strings) // 2)
    shards = [strings[:half], strings[half:] or [b""]]
    (order_old, old), (order_new, new) = map(_transform, shards)
    place, interval = merge_transforms(old, new, length)
    suffix = np.concatenate([order_old, order_new + len(order_old)])[place]
    starts = np.cumsum([0] + [len(s) + 1 for part in shards for s in part])
    string = np.searchsorted(starts, suffix, "right") - 1
    return string, suffix - starts[string], interval


def _bucket_repeats(length: int):
    """Repeated byte ranges among the strings of one bucket."""

    def compute(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("doc_id", "ascending"), ("first", "ascending")])
        string, start, interval = repeated_windows(rows.column("piece").to_pylist(), length)
        doc = rows.column("doc_id").to_numpy()[string]
        at = rows.column("first").to_numpy()[string] + start
        order = np.lexsort((at, doc, interval))
        doc, at, interval = doc[order], at[order], interval[order]
        # The first place of each interval is the earliest; it may come in twice with a repeated row.
        heads = np.diff(interval, prepend=-1) != 0
        head = np.maximum.accumulate(np.where(heads, np.arange(len(at)), 0))
        again = (doc != doc[head]) | (at != at[head])
        doc, at = doc[again], at[again]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        cut = np.ones(len(at), bool)
        cut[1:] = (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(at)) - 1
        return pa.table({"doc_id": doc[first], "start": at[first], "end": at[last] + length} if len(at) else
                        {name: pa.array([], pa.int64()) for name in ("doc_id", "start", "end")})

    return compute


def _pieces(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` (doc_id, print, first, windows, shards) with the bytes of each region."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("print", "first", "windows", "shards")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = batch.column("wanted")
            owner = pa.array(np.repeat(np.arange(len(batch)), regions.value_lengths().to_numpy()))
            columns = dict(zip(("print", "first", "windows", "shards"), regions.flatten().flatten()))
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            piece = [texts[i][a:a + n - 1 + length] for i, a, n in zip(
                owner.to_pylist(), columns["first"].to_pylist(), columns["windows"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), columns["print"], columns["first"], columns["shards"],
                 pa.array(piece, pa.binary())], ["doc_id", "print", "first", "shards", "piece"])

    return docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(
        cut, "doc_id long, print long, first long, shards long, piece binary")


def repeated_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, start, end): byte ranges covered by strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same
    one. Ranges may overlap. Matches never cross documents; null texts have none.
    """
    docs = docs.filter("doc_id is not null")

    def keep(df: DataFrame, name: str, *finished: Intermediate) -> Intermediate:
        """Write a step and free the disk of those before it."""
        written = Intermediate(df, f"repeats-{name}")
        for step in finished:
            step.drop()
        release_shuffles(docs.sparkSession)
        return written

    regions = _region_rows(docs, length)
    prints = regions.groupBy("print").agg(F.count("*").alias("n"), F.max("several").alias("any")).filter("n > 1 or any")
    shared = keep(regions.join(prints.select("print"), "print"), "shared")
    classes = keep(shared.frame.groupBy("print", "content", "windows").agg(
        F.min(F.struct("doc_id", "first")).alias("earliest"), F.max("several").alias("several"),
        F.count("*").alias("places")), "classes")
    copied = classes.frame.filter("places > 1").drop("several", "places")
    copies = keep(shared.frame.join(copied, ["print", "content", "windows"]).filter(
        F.struct("doc_id", "first") != F.col("earliest")).select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("windows") + length - 1).alias("end")),
        "copies", shared)

    # A print with very many different regions is split: every two of its shards meet in a bucket of their own.
    differing = classes.frame.groupBy("print").agg(F.count("*").alias("n"), F.max("several").alias("any")) \
        .filter("n > 1 or any").select("print", (1 + F.floor(F.col("n") / BUCKET_ROWS)).alias("shards"))
    wanted = classes.frame.join(differing, "print").select(
        F.col("earliest.doc_id").alias("doc_id"), "print", F.col("earliest.first").alias("first"), "windows", "shards")
    pieces = keep(_pieces(docs, wanted, length), "pieces", classes)
    buckets = 1 + pieces.frame.count() // POOL_ROWS
    own = F.pmod(F.xxhash64("doc_id", "first"), F.col("shards"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1), lambda other: F.xxhash64(
        "print", F.least(own, other), F.greatest(own, other)))
    dealt = pieces.frame.withColumn("bucket", F.explode(
        F.when(F.col("shards") == 1, F.array(F.pmod("print", F.lit(buckets)))).otherwise(pairs)))
    borders = keep(dealt.select("bucket", "doc_id", "first", "piece").groupBy("bucket").applyInArrow(
        _bucket_repeats(length), "doc_id long, start long, end long"), "borders", pieces)
    return copies.frame.union(borders.frame)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every text without the bytes in :func:`repeated_ranges`.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept, the remaining bytes. They may end inside a character. Null and empty texts stay
    empty, repeated rows are cut alike, and rows without a doc_id stay whole.
    """
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(iter([batch])):
                found = texts.rows.column("ranges")
                owner = np.repeat(np.arange(len(texts)), found.value_lengths().fill_null(0).to_numpy())
                start, end = (part.to_numpy() + texts.offsets[owner] for part in found.flatten().flatten())
                change = np.zeros(len(texts.data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, end, -1)
                gone = np.cumsum(change)[:-1] > 0
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                first[heads] = gone[heads]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[texts.offsets] for x in (gone, first))
                kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.offsets, texts.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [texts.rows.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(np.diff(removed)),
                     pa.array(np.diff(spans)), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
