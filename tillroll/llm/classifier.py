"""A quality classifier that adds up one lookup table per feature and per pair of features.

The model is a generalised additive model with pairwise interactions. Boosting
visits the features in turn; each visit fits a tree with at most four leaves to
the remaining error over that feature alone and adds it to the feature's table.
Afterwards the pairs that explain most of what is left get small two-way tables.
A score is the sum of one entry per table, looked up for whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.measures import DIGITS, MARKS, Measures
from tillroll.llm.text import slices
from tillroll.session import materialize

FEATURES = ["log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "echoed_words", "capitals",
            "digits", "marks"]


def _features(m: Measures) -> np.ndarray:
    """One row of features per text; shares of an empty text are zero."""
    words, lines, chars = (np.maximum(x, 1) for x in (m.n_words, m.n_lines, m.word_chars))
    return np.column_stack([
        np.log1p(m.n_words), m.word_chars / words, m.n_symbols / words, m.n_dup_lines / lines,
        m.n_repeat_words / words, m.n_echo_words / words, m.n_capitals / chars, m.count(DIGITS) / chars,
        m.count(MARKS) / words])


def text_features(docs: DataFrame) -> DataFrame:
    """doc_id and the features of every text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            values = _features(Measures(texts))
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), *(pa.array(c) for c in values.T)],
                                             ["doc_id", *FEATURES])

    return docs.select("doc_id", "text").mapInArrow(
        compute, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _tree(error: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value for every bin of a tree fitted to the summed errors of the bins."""
    value = np.full(len(error), error.sum() / (weight.sum() + 1))
    if depth == 0 or len(error) < 2:
        return value
    left, left_weight = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
    gain = left ** 2 / (left_weight + 1) + (error.sum() - left) ** 2 / (weight.sum() - left_weight + 1)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= error.sum() ** 2 / (weight.sum() + 1) + 1e-9:
        return value
    return np.concatenate([_tree(error[:cut], weight[:cut], depth - 1), _tree(error[cut:], weight[cut:], depth - 1)])


@dataclass
class AdditiveModel:
    """Cut points and lookup tables; their size depends on the settings alone."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for feature, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[feature], x[:, feature], "right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"),
                           np.searchsorted(self.coarse[b], x[:, b], "right")]
        return _logistic(total)


def _cut_points(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.2, bins: int = 32,
        n_pairs: int = 6) -> AdditiveModel:
    """Fit the tables. Without rows every score is one half; with one class they stay near that class."""
    features = range(x.shape[1])
    if not len(y):
        none = [np.zeros(0)] * x.shape[1]
        return AdditiveModel(none, 0.0, [np.zeros(1)] * x.shape[1], none, {})
    share = (y.sum() + 1) / (len(y) + 2)
    cuts, coarse = ([_cut_points(x[:, f], n) for f in features] for n in (bins, 6))
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts], coarse, {})
    codes = [np.searchsorted(cuts[f], x[:, f], "right") for f in features]
    total = np.full(len(y), model.base)

    for _ in range(rounds):
        for f in features:
            p = _logistic(total)
            size = len(model.tables[f])
            step = rate * _tree(np.bincount(codes[f], y - p, size), np.bincount(codes[f], p * (1 - p), size))
            model.tables[f] += step
            total += step[codes[f]]

    wide = [np.searchsorted(coarse[f], x[:, f], "right") for f in features]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = len(coarse[b]) + 1
        code, size, p = wide[a] * width + wide[b], (len(coarse[a]) + 1) * width, _logistic(total)
        return code, np.bincount(code, y - p, size), np.bincount(code, p * (1 - p), size)

    def explained(pair: tuple[int, int]) -> float:
        _, error, weight = cells(*pair)
        return float((error ** 2 / (weight + 1)).sum())

    for a, b in sorted(combinations(features, 2), key=explained, reverse=True)[:n_pairs]:
        model.pairs[a, b] = np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))
    for _ in range(rounds // 5):
        for (a, b), table in model.pairs.items():
            code, error, weight = cells(a, b)
            grid_error, grid_weight = error.reshape(table.shape), weight.reshape(table.shape)
            # A tree that cuts the first feature once and then the second on either side.
            cut = _tree(grid_error.sum(1), grid_weight.sum(1), 1)
            step = np.empty_like(table)
            for value in np.unique(cut):
                side = cut == value
                step[side] = rate * _tree(grid_error[side].sum(0), grid_weight[side].sum(0), 1)
            table += step
            total += step.ravel()[code]
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  max_training_rows: int = 50_000) -> DataFrame:
    """Score every document's text: doc_id, held_out, score and predicted.

    Learns ``labels.quality`` from up to ``max_training_rows`` labelled documents
    outside the held-out fifth, picked by a hash of the id; scores use the text
    alone. Null labels are skipped. Null and empty texts are scored like any text with no
    words. Without labels every score is one half.
    """
    features = materialize(text_features(docs), "features")
    known = (labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .filter(~held_out(F.col("doc_id"))))
    training, place = features.join(known, "doc_id"), F.xxhash64("doc_id")
    # Only rows near the lowest hashes can be picked, so tasks send little more than the sample.
    share = (1.1 * max_training_rows + 1000) / max(1, training.count())
    if share < 1:
        training = training.filter(place < int(share * 2 ** 64) - 2 ** 63)
    sample = training.orderBy(place, "doc_id").limit(max_training_rows).select("quality", *FEATURES).toPandas()
    model = fit(sample[FEATURES].to_numpy(float), sample["quality"].to_numpy(float))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(np.column_stack([batch.column(name).to_numpy() for name in FEATURES]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(score),
                                              pa.array((score >= threshold).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    return features.withColumn("held_out", held_out(F.col("doc_id"))).mapInArrow(
        apply, "doc_id long, held_out boolean, score double, predicted int")
