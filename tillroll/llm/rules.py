"""Quality rules applied as a short-circuit cascade.

Every rule rejects texts on its own, so their order changes the cost but not
the result. The cost and the share of rejected texts of each rule are measured
on a small sample, and the rules run in the order of rejections per second: a text
rejected by one rule is not looked at by the next.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.measures import Measures
from tillroll.llm.text import Texts, slices

Rule = Callable[[Measures], np.ndarray]

# Shares are compared as whole numbers, so no rounding decides about a text.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 30 * m.n_words),
    "capitals": lambda m: 10 * m.n_capitals > 4 * m.word_chars,
}


def _only(texts: Texts, wanted: np.ndarray) -> Texts:
    """The texts that ``wanted`` marks."""
    lengths = np.diff(texts.offsets)
    return Texts(texts.rows.filter(pa.array(wanted)), texts.data[np.repeat(wanted, lengths)],
                 np.concatenate([[0], np.cumsum(lengths[wanted])]))


def passes(measures: Measures, rules: list[Rule]) -> np.ndarray:
    """Which of the measured texts no rule rejects; later rules see only what earlier ones left."""
    count = len(measures.n_words)
    alive = np.arange(count)
    for rule in rules:
        good = ~rule(measures)
        alive = alive[good]
        if not len(alive):
            break
        if 4 * good.sum() < 3 * len(good):
            measures = Measures(_only(measures.texts, good))
        elif not good.all():
            # Few were rejected: counting on is cheaper than cutting the texts anew.
            measures = _Masked(measures, good)
    kept = np.zeros(count, bool)
    kept[alive] = True
    return kept


class _Masked(Measures):
    """Counts of some of the texts of another set of counts."""

    def __init__(self, all_of: Measures, wanted: np.ndarray):
        self._all_of, self._wanted = all_of, wanted

    def __getattribute__(self, name):
        if name.startswith("n_") or name == "word_chars":
            return getattr(self._all_of, name)[self._wanted]
        if name == "texts":
            return _only(self._all_of.texts, self._wanted)
        return super().__getattribute__(name)


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` documents spread over the table."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected = int(rule(Measures(texts)).sum())
                yield pa.RecordBatch.from_pydict(
                    {"name": [name], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    found = (docs.select("text").sample(share, seed=1)
             .mapInArrow(measure, "name string, rejected long, seconds double")
             .groupBy("name").agg((F.sum("rejected") / (F.sum("seconds") + 1e-9)).alias("worth")).collect())
    worth = {row["name"]: row["worth"] for row in found}
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def keep_good_documents(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns.

    Null and empty texts have no words and are rejected by ``few_words``.
    Repeated rows are judged alike. An empty table stays empty.
    """
    ordered = [rules[name] for name in order_rules(docs, rules)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            yield texts.rows.filter(pa.array(passes(Measures(texts), ordered)))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Per document the counts behind the rules, whether a base rule rejects it, and the verdict of all.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept. Null and empty texts count zero and are not kept.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ordered = [rules[name] for name in order_rules(docs, rules) if name not in BASE_RULES]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            # The report shows these counts for every text, so the other rules use them too.
            measures = Measures(texts)
            failed = np.logical_or.reduce([rule(measures) for rule in BASE_RULES.values()])
            kept = np.zeros(len(texts), bool)
            if not failed.all():
                kept[~failed] = passes(_Masked(measures, ~failed), ordered)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), *(pa.array(getattr(measures, name).astype(np.int64)) for name in counts),
                 pa.array(failed), pa.array(kept)], ["doc_id", *counts, "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        report, f"doc_id long, {', '.join(f'{name} long' for name in counts)}, base_failed boolean, kept boolean")
