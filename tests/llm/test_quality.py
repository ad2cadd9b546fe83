"""Quality counts against a plain count, and the classifier on held-out documents."""

from __future__ import annotations

import os
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from tillroll.llm.classifier import fit, score_quality
from tillroll.llm.measures import Measures
from tillroll.llm.rules import RULES, keep_good_documents, quality_report
from tillroll.llm.text import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t# |", max_size=60)), min_size=1, max_size=8))
def test_counts_match_plain_python(texts):
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    (part,) = slices(iter([batch]))
    found = np.column_stack([getattr(Measures(part), name) for name in COUNTS])
    assert [tuple(row) for row in found.tolist()] == [_counts(text) for text in texts]


GOOD = "a plain sentence with more than ten different words that nobody would want to reject here"


def test_cascade_equals_all_rules_together(spark):
    # Made-up rows, one for each reason to reject, with a clashing column name.
    texts = [GOOD, None, "", "too short", "go " * 40, GOOD.replace(" ", " # "), GOOD.upper(), "x" * 300_000,
             f"{GOOD}\n" * 5, GOOD, GOOD + " é" * 3]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    report = {r.doc_id: r for r in quality_report(docs).collect()}
    assert {i: tuple(report[i][name] for name in COUNTS) for i in report} == {i: _counts(t) for i, t in enumerate(texts)}
    kept = {r.doc_id for r in keep_good_documents(docs).collect()}
    assert kept == {i for i, r in report.items() if r.kept} == {0, 9, 10}
    for row in report.values():
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
    assert keep_good_documents(docs.limit(0)).count() == quality_report(docs.limit(0)).count() == 0
    assert set(RULES) > {"few_words"}


def test_classifier_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = score_quality(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").filter("held_out").select("score", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.9


def test_pair_table_learns_what_single_features_cannot():
    pick = np.random.default_rng(1)
    x = pick.random((4000, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((fit(x, y).score(x) > 0.5) == y).mean() > 0.85


def test_a_bounded_sample_has_the_lowest_hashes(spark):
    # Made-up texts: good ones are sentences, bad ones are symbols. Only 200 of 6,000 labelled rows are learnt from.
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id % 2 = 0, repeat('some plain words here ', 5), repeat('# $ ', 9)) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as quality")
    scored = score_quality(docs, labels, max_training_rows=200)
    assert scored.filter("predicted <> cast(doc_id % 2 = 0 as int)").count() == 0 and scored.count() == 6000


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
