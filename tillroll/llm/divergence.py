"""How far the sources of a language lie apart in their words.

Every source is a segment tree over the language's terms, with the term counts as
leaves. Equal subtrees are one node, within a tree and between trees. To compare
two sources both trees are walked together from the root, and a pair of nodes that
turns up at many places is priced once.

A language's terms are dealt in blocks, and each task walks the trees over one
block. The distances of two sources add up over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import LOWER, Texts, slices
from tillroll.session import Intermediate

# A term is a run of letters: A-Z, a-z and everything outside ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SCALE, PRIOR = 1_000_000_000, 5
# A task holds the counts of at most this many terms for two bands of sources.
BLOCK_TERMS, BAND_SOURCES = 4096, 64
NO_TERM = -1


def _terms(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts, with A-Z in lower case, and the row of each."""
    inside = LETTER[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    # Texts follow each other without a gap, so a text's first letter begins a term.
    firsts = texts.offsets[:-1][texts.offsets[:-1] < len(texts.data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    letters = LOWER[texts.data[inside]]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return terms.dictionary_encode(), np.searchsorted(texts.offsets, starts, "right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of a slice of documents: occurrences and documents with the term."""
    for texts in slices(batches):
        terms, rows = _terms(texts)
        if not len(terms):
            continue
        langs, sources = (texts.rows.column(name).dictionary_encode() for name in ("lang", "source"))
        groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        in_row, times = np.unique(rows * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
        row, term = np.divmod(in_row, len(terms.dictionary))
        found, where, documents = np.unique(groups[row] * len(terms.dictionary) + term,
                                            return_inverse=True, return_counts=True)
        occurrences = np.zeros(len(found), np.int64)
        np.add.at(occurrences, where, times)
        group, term = np.divmod(found, len(terms.dictionary))
        yield pa.RecordBatch.from_arrays([
            langs.dictionary.take(pa.array(group // len(sources.dictionary))),
            sources.dictionary.take(pa.array(group % len(sources.dictionary))),
            terms.dictionary.take(pa.array(term)).cast(pa.string()),
            pa.array(occurrences), pa.array(documents.astype(np.int64))],
            ["lang", "source", "term", "n", "documents"])


class SharedTrees:
    """Segment trees of equal width, one per row of ``counts``, in which equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), NO_TERM, np.int64)
        padded[:, :counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []  # of each level's nodes, lowest level first
        below = len(self.leaves)
        while nodes.shape[1] > 1:
            pairs, where = np.unique(nodes[:, 0::2] * below + nodes[:, 1::2], return_inverse=True)
            nodes = where.reshape(len(counts), -1)
            self.children.append(np.divmod(pairs, below))
            below = len(pairs)
        self.roots = nodes[:, 0]

    def distance(self, one: int, other: int, prices: list[np.ndarray]) -> int:
        """Sum of the price differences of two trees' leaves; ``prices`` holds each tree's price per leaf."""
        left, right, times = self.roots[[one]], self.roots[[other]], np.ones(1, np.int64)
        for first, second in reversed(self.children):
            size = max(int(first.max()), int(second.max())) + 1
            pairs, where = np.unique(np.concatenate([first[left] * size + first[right], second[left] * size + second[right]]),
                                     return_inverse=True)
            seen, times = np.concatenate([times, times]), np.zeros(len(pairs), np.int64)
            np.add.at(times, where, seen)
            left, right = np.divmod(pairs, size)
        return int((np.abs(prices[one][left] - prices[other][right]) * times).sum())


def _distances(table: pa.Table) -> pa.Table:
    """The distance over one block of terms for every two sources of two bands."""
    block = {name: table.column(name).to_pylist() for name in ("lang", "source", "band", "low", "high", "total", "terms", "block_terms")}
    counts = np.zeros((len(table), block["block_terms"][0]), np.int64)
    for row, found in enumerate(table.column("found")):
        if found.is_valid:
            counts[row, found.values.field("at").to_numpy()] = found.values.field("n").to_numpy()
    trees = SharedTrees(counts)
    # Python's whole numbers don't overflow, however frequent a term is.
    prices = [np.array([0 if n == NO_TERM else 1 + SCALE * (n + PRIOR) // (total + PRIOR * terms)
                        for n in trees.leaves.tolist()], np.int64) for total, terms in zip(block["total"], block["terms"])]
    low, high, band, sources = block["low"][0], block["high"][0], block["band"], block["source"]
    ones = [i for i in range(len(table)) if band[i] == low]
    others = [i for i in range(len(table)) if band[i] == high]
    pairs = [(i, j) for i in ones for j in others if low != high or sources[i] < sources[j]]
    return pa.table({
        "lang": pa.array([block["lang"][0]] * len(pairs), pa.string()), "source": pa.array([sources[i] for i, _ in pairs], pa.string()),
        "other": pa.array([sources[j] for _, j in pairs], pa.string()),
        "value": pa.array([trees.distance(i, j, prices) for i, j in pairs], pa.int64())})


def _share(count: str, total: str) -> Column:
    """A term's smoothed share of a group's terms, in whole billionths and at least one."""
    return F.expr(f"1 + (cast({count} + {PRIOR} as decimal(28, 0)) * {SCALE}) div ({total} + {PRIOR} * terms)")


def _source_pairs(kept: DataFrame, groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every source and every other one of its language."""
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    bands = groups.withColumn("band", F.floor(number / BAND_SOURCES))
    partners = bands.groupBy("lang").agg(F.max("band").alias("last_band"))
    counts = kept.groupBy("lang", "block", "source").agg(
        F.collect_list(F.struct((F.col("place") - F.col("first")).cast("int").alias("at"), "n")).alias("found"))
    # A language without terms still has its sources, all at distance zero.
    trees = (bands.join(partners, "lang").join(blocks.drop("first"), "lang", "left")
             .join(counts, ["lang", "block", "source"], "left")
             .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), "last_band")))
             .select("lang", "block", "source", "total", "terms", "band", F.coalesce("block_terms", F.lit(0)).alias("block_terms"),
                     "found", F.least("band", "partner").alias("low"), F.greatest("band", "partner").alias("high")))
    halves = (trees.groupBy("lang", "block", "low", "high")
              .applyInArrow(_distances, "lang string, source string, other string, value long")
              .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    both = F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))
    return halves.select("lang", F.explode(both).alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Counts the terms that at least ``least_documents`` documents of a language hold.
    Returns lang, source, part, item, value, rank. Part ``pair``: the summed
    difference of term shares to every other source (item), largest first. Part
    ``term``: the ``top_terms`` terms that the source uses more than its language as
    a whole. Shares are whole billionths, computed exactly. Null texts, languages and
    sources count as empty strings. Repeated rows count as documents of their own.
    Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = (docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    counted = Intermediate(counted, "term-counts")
    # Terms of similar frequency are neighbours, so that rare ones form large equal subtrees.
    terms = (counted.frame.groupBy("lang", "term")
             .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
             .filter(F.col("documents") >= least_documents)
             .repartitionByRange("lang", "documents", "term").sortWithinPartitions("lang", "documents", "term")
             .select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("place")))
    terms = Intermediate(terms, "terms").frame.withColumn("block", F.floor(F.col("place") / BLOCK_TERMS))
    blocks = terms.groupBy("lang", "block").agg(F.min("place").alias("first"), F.count("*").alias("block_terms"))
    kept = Intermediate(counted.frame.drop("documents").join(terms, ["lang", "term"]).join(blocks, ["lang", "block"]),
                        "kept-terms").frame
    counted.drop()
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    groups = Intermediate(groups, "source-totals").frame
    marks = (kept.join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), (_share("n", "total") - _share("lang_n", "lang_total")).alias("value"))
             .filter("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    pairs = _source_pairs(kept, groups, blocks).withColumn("rank", rank).select(*columns("pair"))
    return pairs.unionByName(marks.withColumn("rank", rank).filter(F.col("rank") <= top_terms).select(*columns("term")))
