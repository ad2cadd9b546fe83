"""Near-duplicate documents: an exact similarity join over word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches a threshold. The n-grams have one global order, that of their hashes,
which is cut into fragments. The join works from the first fragment on:

1. Only a document's first n-grams, enough that similar documents must share
   several of them, are compared across the corpus. This leaves the documents
   that may have a partner.
2. Among these, n-grams are ranked by how many documents hold them. A pair must
   share one of its rarest, at a place that its allowed difference permits.
3. For such pairs the overlap is counted fragment by fragment, and the partial
   counts are summed per pair.

Documents with equal sets are one class and take part once. Pairs are first formed
with one central document per n-gram; only documents that this leaves in different groups
are paired further, so a large group of copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import LOWER, Texts, hash_spans, mix, slices, windows, word_spans
from tillroll.operators.components import connected_components
from tillroll.session import Intermediate, materialize

FRAGMENTS = 8


def _sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of every text."""
    starts, ends, bounds = word_spans(texts)
    hashes, cuts = windows(hash_spans(LOWER[texts.data], starts, ends), bounds, size)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _list_column(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(values.view(np.int64)))


def _missing(n, percent: int):
    """How many n-grams of a set of ``n`` a similar set can lack."""
    return n - (n * percent + 99) // 100


def _shared(n):
    """How many n-grams similar documents are required to share in the first step."""
    return 1 + n // 16


def _first_ngrams(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, set size, two sums that identify the set, and its first n-grams."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            sets = _sets(texts, size)
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (lambda s: s, mix)]
            first = [s[:_missing(len(s), percent) + _shared(len(s))] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sums[0]), pa.array(sums[1]), _list_column(first)],
                ["doc_id", "n", "sum_a", "sum_b", "first"])

    return docs.select("doc_id", "text").mapInArrow(
        compute, "doc_id long, n long, sum_a long, sum_b long, first array<long>")


def _fragments(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, fragment, ngrams): every set cut along the global order."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            ids, totals, numbers, parts = [], [], [], []
            for doc_id, ngrams in zip(texts.rows.column("doc_id").to_pylist(), _sets(texts, size)):
                owner = (ngrams >> np.uint64(61)).astype(np.int64)
                cuts = np.searchsorted(owner, np.arange(FRAGMENTS + 1))
                for fragment in np.flatnonzero(np.diff(cuts)):
                    ids.append(doc_id)
                    totals.append(len(ngrams))
                    numbers.append(int(fragment))
                    parts.append(ngrams[cuts[fragment]:cuts[fragment + 1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(totals, pa.int64()), pa.array(numbers, pa.int32()),
                 _list_column(parts)], ["doc_id", "n", "fragment", "ngrams"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, n long, fragment int, ngrams array<long>")


def _possible_partners(first: DataFrame, percent: int) -> DataFrame:
    """doc_id of the documents that share enough of their first n-grams with others."""
    # Six of the eight bytes are enough here: a chance match only keeps a document for the next step.
    ngrams = first.select("doc_id", F.explode("first").alias("ngram")).select(
        "doc_id", F.shiftright("ngram", 16).alias("ngram"))
    common = ngrams.groupBy("ngram").count().filter("count > 1").select("ngram")
    least = _shared_column(F.floor((F.col("n") * percent + 99) / 100))
    shared = ngrams.join(common, "ngram").groupBy("doc_id").count()
    return shared.join(first.select("doc_id", "n"), "doc_id").filter(F.col("count") >= least).select("doc_id").distinct()


def _shared_column(n: Column) -> Column:
    return 1 + F.floor(n / 16)


def _rarest(fragments: DataFrame, percent: int) -> DataFrame:
    """(ngram, doc_id, n, place): the n-grams by which a document can still meet a partner.

    ``place`` is the rank of the n-gram in its document, rarest first. N-grams
    that no other document has come first and cannot match.
    """
    ngrams = fragments.select("doc_id", "n", F.explode("ngrams").alias("ngram"))
    counts = ngrams.groupBy("ngram").agg(F.count("*").alias("docs")).filter("docs > 1")
    shared = ngrams.join(counts, "ngram")
    per_doc = shared.groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("docs", "ngram"))).alias("ranked"))
    alone = F.col("n") - F.size("ranked")
    allowed = F.col("n") - F.floor((F.col("n") * percent + 99) / 100)
    return (per_doc.filter(alone <= allowed)
            .select("doc_id", "n", alone.alias("alone"),
                    F.posexplode(F.slice("ranked", F.lit(1), (allowed - alone + 1).cast("int"))))
            .select(F.col("col.ngram").alias("ngram"), "doc_id", "n", (F.col("alone") + F.col("pos")).alias("place")))


def _can_match(percent: int) -> Column:
    """Whether two sets can still overlap enough when this is the first n-gram that they share.

    All n-grams before it are missing from the other set, which bounds the overlap
    by what is left of either set, and the difference by what is missed on both sides.
    """
    both, missed = F.col("n") + F.col("other_n"), F.col("place") + F.col("other_place")
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return ((100 + percent) * left >= percent * both) & ((100 + percent) * missed <= (100 - percent) * both)


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold, from partial overlaps summed over the fragments."""
    left = fragments.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "fragment",
                            F.col("ngrams").alias("ngrams_a"))
    right = fragments.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "fragment",
                             F.col("ngrams").alias("ngrams_b"))
    overlap = F.sum(F.size(F.array_intersect("ngrams_a", "ngrams_b"))).alias("both")
    return (pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(overlap)
            .filter(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word n-grams.

    Words are compared with A-Z in lower case. A text with fewer than ``size`` words
    has one n-gram, all its words; a null text or one without words has none and is linked with
    nothing. Returns doc_id, n_shingles (size of the set) and component_id, the
    smallest doc_id reachable over links. Rows that repeat a doc_id must repeat its
    text and come back each; rows with a null doc_id are linked with nothing and
    have no component_id.
    """
    first = materialize(_first_ngrams(docs, size, percent), "near-first")
    classes = materialize(first.filter("n > 0 and doc_id is not null").groupBy("n", "sum_a", "sum_b")
                          .agg(F.min("doc_id").alias("same_as")), "near-classes")
    own = first.join(classes.select(F.col("same_as").alias("doc_id")), "doc_id", "left_semi")
    partners = materialize(_possible_partners(own, percent), "near-partners")
    fragments = materialize(_fragments(docs.select("doc_id", "text").join(partners, "doc_id", "left_semi"), size)
                            .dropDuplicates(["doc_id", "fragment"]), "near-fragments")
    rare = Intermediate(_rarest(fragments, percent), "near-rarest")

    # The document with the fewest n-grams of its own stands closest to the middle of a group.
    centre = rare.frame.groupBy("ngram").agg(F.min(F.struct("place", "doc_id", "n")).alias("c")).select(
        "ngram", F.col("c.doc_id").alias("other"), F.col("c.n").alias("other_n"), F.col("c.place").alias("other_place"))
    to_centre = materialize(
        rare.frame.join(centre, "ngram").filter((F.col("doc_id") != F.col("other")) & _can_match(percent))
        .select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct(), "near-centres")
    links = materialize(_similar(to_centre, fragments, percent), "near-links")
    groups = connected_components(links)

    grouped = materialize(rare.frame.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "ngram", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("found")), "near-grouped")
    rare.drop()
    other = grouped.select("ngram", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "found")))
    apart = (grouped.join(other, "ngram").filter((F.col("doc_id") > F.col("other_doc_id"))
                                                 & (F.col("found") != F.col("other_found")) & _can_match(percent))
             .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct()
             .join(to_centre, ["a", "b"], "left_anti"))
    all_links = links.union(_similar(apart, fragments, percent))
    linked = connected_components(all_links)
    members = first.join(classes, ["n", "sum_a", "sum_b"], "left").join(
        linked, F.col("same_as") == F.col("node"), "left")
    return members.select("doc_id", F.col("n").alias("n_shingles"),
                          F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "same_as", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of :func:`near_duplicates`, with all its columns."""
    dropped = near_duplicates(docs, size, percent).filter("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
