"""Budgets over a tree and the documents they choose."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillroll.llm.mixing import keep_mixed_documents, mix_corpus, mix_sources, share_out


def test_shortage_goes_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    given = share_out(400, supply, {})
    assert given == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}


def test_family_shortage_goes_to_the_next_family():
    supply = {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 1000, ("b", "off"): 1000}
    given = share_out(400, supply, {("b", "off"): 0})
    assert given == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 370, ("b", "off"): 0}


def _plain_shares(budget, supply, weights):
    """Pour the budget drop by drop: each goes down the tree to the open group furthest below its weight."""
    used = Counter()
    is_open = lambda group: any(leaf[:len(group)] == group and used[leaf] < supply[leaf] for leaf in supply)
    for _ in range(budget):
        group = ()
        while group not in supply:
            children = {leaf[:len(group) + 1] for leaf in supply if leaf[:len(group)] == group}
            group = min(filter(is_open, sorted(children)), key=lambda child: used[child] / weights.get(child, 1))
            used[group] += 1
    return {leaf: used[leaf] for leaf in supply}


def test_shares_match_pouring_drop_by_drop():
    pick = random.Random(4)
    for _ in range(20):
        supply = {(a, b, c): pick.choice([5, 40, 300]) for a in "xy" for b in "pqr" for c in "mn"[:pick.randint(1, 2)]}
        weights = {group[:n]: pick.choice([1, 2, 3]) for group in supply for n in (1, 2, 3)}
        budget = sum(supply.values()) * 2 // 3
        plain = _plain_shares(budget, supply, weights)
        assert share_out(budget, supply, weights) == pytest.approx(plain, abs=6)


SCHEMA = "doc_id long, text string, lang string, source string, tokens int"


def test_leaves_reach_their_budgets(spark):
    rows = [(i, "x" * (4 * (1 + i % 7)), "en", "big" if i % 3 else "small", 0) for i in range(3000)]
    rows += [(5000, None, None, None, 0), (5001, "", "en", "big", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    total = sum(-(-len(r[1] or "") // 4) for r in rows)
    for parts in (50, 2_000):
        chosen = mix_sources(docs, ["lang", "source"], {("en", "small"): 3.0}, max_epochs=3,
                             rows_per_part=parts).collect()
        used = Counter()
        for row in chosen:
            used[row.source] += row.tokens
        assert used["small"] == pytest.approx(total * 0.75, abs=7) and used["big"] == pytest.approx(total * 0.25, abs=7)
        # A document comes again only after its whole leaf was used.
        times = Counter(row.doc_id for row in chosen if row.source == "small")
        assert set(times.values()) <= {2, 3} and len(set((r.doc_id, r.epoch) for r in chosen)) == len(chosen)


def test_same_seed_same_choice_and_all_columns(spark):
    docs = spark.createDataFrame([(i, "word " * i, "en", f"s{i % 4}", i) for i in range(400)], SCHEMA)
    first, second = ({r.doc_id for r in keep_mixed_documents(docs).collect()} for _ in range(2))
    assert first == second and 0 < len(first) < 400
    assert keep_mixed_documents(docs).columns == docs.columns
    assert keep_mixed_documents(docs.limit(0)).count() == 0


def test_small_languages_reach_their_targets(spark):
    rows = [(i, "x" * 40, "de" if i % 10 == 0 else "en", "web", 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    used = Counter()
    for row in mix_corpus(docs).collect():
        used[row.lang] += row.tokens
    # German texts are a tenth of the corpus and weigh 0.2 beside 0.5 for English.
    assert used["de"] / used.total() == pytest.approx(2 / 7, abs=0.002)
    once = [row.doc_id for row in keep_mixed_documents(docs).collect()]
    assert len(once) == len(set(once))


def test_documents_without_an_id_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(None, "word " * 9, "en", f"s{i % 4}", i) for i in range(20)], SCHEMA)
    assert keep_mixed_documents(docs).count() == 20
