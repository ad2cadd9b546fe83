"""Distances between sources against sums over plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import divergence
from tillroll.llm.divergence import SharedTrees, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def _plain(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        mine, all_of_it = shares(own[source]), shares(sum(own.values(), Counter()))
        pairs = [(sum(abs(mine[t] - other[t]) for t in kept), s)
                 for s, other in ((s, shares(c)) for s, c in own.items() if s != source)]
        marks = [(mine[t] - all_of_it[t], t) for t in kept if own[source][t] and mine[t] > all_of_it[t]]
        for part, items, most in (("pair", pairs, None), ("term", marks, top)):
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items[:most])}
    return found


@pytest.mark.parametrize("block,band", [(4096, 64), (7, 2)])
def test_matches_plain_sums(spark, monkeypatch, block, band):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "BAND_SOURCES", band)
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{'é' * (i % 3)}{'X' * (i // 26)}" for i in range(70)] + ["Straße", "ÉTÉ", "été"]
    # Made-up rows: one source with most documents, nulls, empty and long texts, repeated rows, clashing columns.
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))) + rng.choice(["", "-", "9Z", "\n"]),
             rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", "ß", None]), "x", 1) for i in range(400)]
    rows += rows[:30] + [(1, None, "en", "silent", None, None), (2, "one two", "fr", "a", None, None), (3, "", "fr", "b", None, None),
                         (4, None, None, None, None, None), (5, "WA " * 50_000, "en", "s2", None, None)]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), 20, 10).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _plain(rows, 20, 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_subtrees_are_one_node():
    trees = SharedTrees(np.array([[1, 2, 1, 2, 0, 0, 0], [1, 2, 1, 2, 0, 0, 5]]))
    # Pairs (0, 0), (0, padding), (1, 2) and (5, padding), though the two trees have eight of them.
    assert len(trees.children[0][0]) == 4
    prices = [np.array([0, 10, 20, 30, 40]), np.array([0, 11, 21, 31, 90])]
    assert trees.distance(0, 1, prices) == 6 * 1 + 80
