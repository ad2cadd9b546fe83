"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tillroll.llm.near import drop_near_duplicates, near_duplicates


def _set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(docs, size, percent):
    sets = {i: _set(t, size) for i, t in docs}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _docs():
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdé") for _ in range(pick.randint(1, 4)))
    shared = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "a", "A", "a b", "a b", "é", "É", "x" * 100_000]
    for _ in range(25):
        base = [word() for _ in range(pick.choice([5, 12, 40, 120, 400]))]
        for _ in range(pick.choice([1, 3, 12])):
            # Copies drift apart step by step, so some are linked only through others.
            for _ in range(pick.choice([0, 1, 2])):
                base[pick.randrange(len(base))] = word()
            texts.append((shared + "\n" if pick.random() < 0.5 else "") + " ".join(base))
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    docs = _docs()
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int")
    for size, percent in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, size, percent).collect()}
        assert found == _expected(docs, size, percent)
    kept = drop_near_duplicates(frame)
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in _expected(docs, 5, 80).items() if i == c}
    assert kept.columns == frame.columns


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
