"""Exact deduplication against a plain grouping of the same rows."""

from __future__ import annotations

import hashlib

from tillroll.llm.exact import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string"


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_groups_match_brute_force(spark):
    # Made-up rows: one very frequent text, ties in case only, accents, nulls, a very long text.
    texts = ["Same"] * 300 + ["SAME", "same", "É", "é", None, "", "", "x" * 200_000, "X" * 200_000, " same"]
    texts += [f"text {i % 40}" for i in range(90)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows + rows[:5], SCHEMA)).collect()}
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(_lower(text), []).append(i)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), i == max(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_keeps_one_of_each_and_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "A", "y"), (3, None, None), (None, "b", "z")], SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.keep_id) for r in kept.collect()) == [(0, "z"), (2, "y"), (3, None)]


def test_every_distinct_text_stays(spark):
    # Made-up rows with missing and repeated ids, and columns named like those of the join.
    schema = "doc_id long, text string, dropped_id long, text_sha256 string"
    for rows in ([(None, "a"), (1, "a"), (None, "b")], [(5, "x"), (5, "y"), (6, "x")], [(None, "a"), (None, "b"), (None, None)]):
        kept = drop_exact_duplicates(spark.createDataFrame([(*r, 1, "s") for r in rows], schema))
        assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t in rows})


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
