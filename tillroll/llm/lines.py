"""Removing passages that came before in the corpus, wherever in a line they start or end.

A passage is found by winnowing. Every run of ``min_words`` words marks the lowest hash of the
shorter runs inside it, so two places with the same passage mark the same short run at the same
distance. Marks that several texts hold are joined with the first place of the mark, and the match is extended
word by word to both sides. Passages around a mark that its first place lacks can still come
from another earlier place; these few are compared among each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import Texts, factors, hash_spans, mix, slices, word_spans
from tillroll.session import Intermediate, materialize, release_shuffles

# A doc_id can come with several texts; the hash of the text tells them apart.
TEXT_KEY = ["doc_id", "version"]


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, from the hashes of the words."""
    if len(words) < size:
        return words[:0]
    factor = factors(1, 7)[0]
    weights = np.cumprod(np.full(len(words), factor))
    back = np.cumprod(np.full(len(words), pow(int(factor), -1, 2 ** 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * weights)])
    return mix((sums[size:] - sums[:-size]) * back[:len(words) - size + 1])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def _places(bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window inside a text, and the number of windows before each text's end."""
    counts = np.maximum(np.diff(bounds) - min_words + 1, 0)
    before = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(before[-1]) + np.repeat(bounds[:-1] - before[:-1], counts), before


def _window_keys(words: np.ndarray, min_words: int) -> np.ndarray:
    part = (min_words + 1) // 2
    return _lowest(_run_hashes(words, part), min_words - part + 1)


def _short_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Half of the hash of every word, never 0."""
    return hash_spans(texts.data, starts, ends) >> np.uint64(32) | np.uint64(1)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The short hash of every word, and how many words come before each text's end."""
    starts, ends, bounds = word_spans(texts)
    return _short_hashes(texts, starts, ends), bounds


def _keys(docs: DataFrame, min_words: int) -> DataFrame:
    """The keys of every text that has windows, and one row with ``whole`` for the text itself."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            words, bounds = _words(texts)
            at, bounds = _places(bounds, min_words)
            keys = _window_keys(words, min_words)[at]
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            full = np.flatnonzero(np.diff(bounds))
            whole = texts.rows.column("whole_hash").to_numpy()
            rows = pa.array(np.concatenate([owner[new], full]))
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(c).take(rows) for c in TEXT_KEY),
                 pa.array(np.concatenate([keys[new].view(np.int64), whole[full]])),
                 pa.array(np.arange(len(rows)) >= new.sum())], [*TEXT_KEY, "gram", "whole"])

    return docs.mapInArrow(compute, "doc_id long, version long, gram long, whole boolean")


def _marks(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the short runs that are the lowest of a window.

    Windows that their own text held before mark nothing, so a text that repeats itself has few marks.
    """
    part = (min_words + 1) // 2
    at, before = _places(bounds, min_words)
    if not len(at):
        return at, words[:0]
    owner = np.repeat(np.arange(1, len(bounds)), np.diff(before))
    new = np.unique(_run_hashes(words, min_words)[at] ^ mix(owner), return_index=True)[1]
    shorter = _run_hashes(words, part)
    reach = min_words - part
    lowest = np.zeros(len(shorter) + reach, np.uint64)
    lowest[at[new] + reach] = _window_keys(words, min_words)[at[new]]
    # No window's lowest run is above any run inside it, so a marked run equals the highest of these.
    marked = np.flatnonzero((~_lowest(~lowest, reach + 1) == shorter) & (shorter > 0))
    return marked, shorter[marked]


def _contexts(docs: DataFrame, min_words: int) -> DataFrame:
    """The marks of every text that are among its ``keys``, with the words that a passage around them can hold."""
    part = (min_words + 1) // 2
    reach = min_words - part

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            words, bounds = _words(texts)
            marked, grams = _marks(words, bounds, min_words)
            cuts = np.searchsorted(marked, bounds)
            wanted = np.concatenate([np.isin(grams[a:b], shared.values.to_numpy().view(np.uint64))
                                     for a, b, shared in zip(cuts, cuts[1:], texts.rows.column("keys"))])
            marked, grams = marked[wanted], grams[wanted]
            owner = np.searchsorted(bounds, marked, "right") - 1
            for block in range(0, len(marked), 10_000):
                at, text = marked[block:block + 10_000], owner[block:block + 10_000]
                place = at[:, None] + np.arange(-reach, part + reach)
                inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
                around = np.where(inside, words[np.clip(place, 0, len(words) - 1)], 0).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [*(texts.rows.column(c).take(pa.array(text)) for c in TEXT_KEY),
                     pa.array(grams[block:block + 10_000].view(np.int64)),
                     pa.array((at - bounds[text]).astype(np.int32)),
                     pa.array([row.tobytes() for row in around], pa.binary())], [*TEXT_KEY, "gram", "at", "around"])

    return docs.mapInArrow(compute, "doc_id long, version long, gram long, at int, around binary")


def _extend(pairs: DataFrame, min_words: int) -> DataFrame:
    """The run of words around each mark that its first place has too, and the passages it lacks.

    A run that is long enough has no ``passage``. Every passage around the mark that is not in
    the run comes as a row of its own, with its hash.
    """
    part = (min_words + 1) // 2
    reach = min_words - part

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, part + 2 * reach)
                          for c in ("around", "first_around"))
            if not len(own):
                continue
            at, grams = batch.column("at").to_numpy(), batch.column("gram").to_numpy()
            same, there = (own == other) & (own > 0), own > 0
            length = lambda flags: np.logical_and.accumulate(flags, axis=1).sum(1)
            left, right = length(same[:, :reach][:, ::-1]), length(same[:, reach + part:])
            match = same[:, reach:reach + part].all(1)
            runs = np.flatnonzero(match & (left + right >= reach))

            # A passage that starts ``offset`` words into the context holds as many words behind the mark.
            offset = np.arange(reach + 1)
            within = lambda before, after: (reach - offset <= before[:, None]) & (offset <= after[:, None])
            open_ = within(there[:, :reach].sum(1), there[:, reach + part:].sum(1)) & ~(within(left, right) & match[:, None])
            row, offset = np.nonzero(open_)
            flat, place = own.ravel().astype(np.uint64), row * own.shape[1] + offset
            lowest = _window_keys(flat, min_words)[place].view(np.int64) == grams[row]
            row, offset, place = row[lowest], offset[lowest], place[lowest]
            passages = _run_hashes(flat, min_words)[place].view(np.int64)

            begin = np.concatenate([at[runs] - left[runs], at[row] - reach + offset])
            end = np.concatenate([at[runs] + part + right[runs], at[row] - reach + offset + min_words])
            rows = pa.array(np.concatenate([runs, row]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in [*TEXT_KEY, "gram"]),
                 pa.array(np.concatenate([np.zeros(len(runs), np.int64), passages]), mask=np.arange(len(rows)) < len(runs)),
                 pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))],
                [*TEXT_KEY, "gram", "passage", "begin", "end"])

    return pairs.mapInArrow(compute, "doc_id long, version long, gram long, passage long, begin int, end int")


def _earlier_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, version, copy, runs): the runs of words that an earlier text holds; a ``copy`` equals one as a whole."""
    keys = Intermediate(_keys(docs, min_words), "passage-keys")
    # Copies have the same two hashes. All windows of a copy come again and none is the first of its kind, so copies
    # alone make no key suspect.
    same = ["gram", "whole", "twin"]
    every = keys.frame.withColumn("twin", F.expr("if(whole, version, 0)"))
    shared = every.groupBy(same).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("version").alias("low"),
        F.max("version").alias("high")).filter("if(whole, first < last, low < high)").select(*same, "first")
    texts = materialize(every.join(shared, same).groupBy(TEXT_KEY).agg(
        F.max(F.expr("whole and doc_id > first")).alias("copy"),
        F.collect_set(F.expr("if(whole, null, gram)")).alias("keys")), "passage-texts")
    keys.drop()
    release_shuffles(docs.sparkSession)

    suspects = docs.join(texts.filter("not copy and size(keys) > 0").drop("copy"), TEXT_KEY)
    marks = Intermediate(_contexts(suspects, min_words), "passage-marks")
    release_shuffles(docs.sparkSession)
    place = F.struct(*TEXT_KEY, "at")
    first = marks.frame.groupBy("gram").agg(F.min(F.struct(*TEXT_KEY, "at", "around")).alias("first"))
    later = marks.frame.join(first, "gram").filter(place > F.struct("first.doc_id", "first.version", "first.at"))
    found = Intermediate(_extend(later.select("*", F.col("first.around").alias("first_around")).drop("first"), min_words),
                         "passage-runs")
    marks.drop()
    release_shuffles(docs.sparkSession)

    rest, place = found.frame.filter("passage is not null"), F.struct(*TEXT_KEY, "begin")
    first = rest.groupBy("gram", "passage").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .filter("first <> last").drop("last")
    again = rest.join(first, ["gram", "passage"]).filter(place > F.col("first")).drop("first")
    runs = found.frame.filter("passage is null").unionByName(again).groupBy(TEXT_KEY).agg(
        F.lit(False).alias("copy"), F.collect_list(F.struct("begin", "end")).alias("runs"))
    copies = texts.filter("copy").select(*TEXT_KEY, "copy", F.array().cast("array<struct<begin: int, end: int>>").alias("runs"))
    earlier = materialize(runs.unionByName(copies), "passage-repeats")
    found.drop()
    release_shuffles(docs.sparkSession)
    return earlier


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> bytes:
    """The lines of ``text``, each closed by a line feed, without the words that are ``gone``.

    Lines that lose all their words go too, and so do blank lines inside a passage.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    text, kept, done = text + b"\n", [], 0
    for first, after in edges.reshape(-1, 2):
        line, close = text.rfind(b"\n", 0, starts[first]) + 1, text.find(b"\n", ends[after - 1])
        left = first > 0 and ends[first - 1] > line
        right = after < len(starts) and starts[after] < close
        if left and right:
            broken = b"\n" in text[starts[first]:ends[after - 1]]
            kept += [text[done:ends[first - 1]], b"\n" if broken else text[ends[first - 1]:starts[first]]]
            done = starts[after]
        elif left:
            kept.append(text[done:ends[first - 1]])
            done = close
        else:
            kept.append(text[done:line])
            done = starts[after] if right else close + 1
    return b"".join([*kept, text[done:]])


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every text without the passages that came before in the corpus.

    A passage is a run of at least ``min_words`` words, whatever space or line breaks part them;
    it can start and end inside a line. Its first place, by doc_id and position, stays; of a
    passage that repeats at once, one period stays. Returns doc_id, n_lines, n_removed (lines that
    are gone as a whole) and text. Null and empty texts become one empty line, repeated rows are
    cut alike, rows without a doc_id stay whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            starts, ends, bounds = word_spans(texts)
            at, before = _places(bounds, min_words)
            grams = _run_hashes(_short_hashes(texts, starts, ends), min_words)[at]
            totals, removed, left = [], [], []
            for i, (doc_id, copy, runs) in enumerate(zip(*(texts.rows.column(c) for c in ("doc_id", "copy", "runs")))):
                text, own = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes(), grams[before[i]:before[i + 1]]
                totals.append(text.count(b"\n") + 1)
                change = np.zeros(bounds[i + 1] - bounds[i] + 1, np.int64)
                if doc_id.is_valid and len(own):
                    again = np.full(len(own), bool(copy.as_py()))
                    in_order = np.sort(own)
                    if not again[0] and (in_order[1:] == in_order[:-1]).any():
                        again[:] = True
                        again[np.unique(own, return_index=True)[1]] = False
                    opens = np.flatnonzero(again)
                    change[opens] += 1
                    change[opens + min_words] -= 1
                    if runs.is_valid:
                        np.add.at(change, runs.values.field("begin").to_numpy(), 1)
                        np.add.at(change, runs.values.field("end").to_numpy(), -1)
                if change.any():
                    gone = np.cumsum(change)[:-1] > 0
                    span = slice(bounds[i], bounds[i + 1])
                    text = _without(text, starts[span] - texts.offsets[i], ends[span] - texts.offsets[i], gone)
                    removed.append(totals[-1] - text.count(b"\n"))
                    text = text[:-1]
                else:
                    removed.append(0)
                left.append(text)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_removed", "text"])

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    known = docs.filter("doc_id is not null").withColumn("whole_hash", F.xxhash64(F.lit(1), "text"))
    return docs.join(_earlier_runs(known, min_words), TEXT_KEY, "left").mapInArrow(
        cut, "doc_id long, n_lines long, n_removed long, text string")
