"""Repeated byte strings against a plain search."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tillroll.llm.repeats import merge_transforms, remove_repeats, repeated_windows


def _expected(docs, length):
    seen, result = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            if data[a:a + length] in seen:
                gone[a:a + length] = b"\1" * length
            seen.add(data[a:a + length])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        result[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def test_merged_intervals_share_their_first_characters():
    pick = random.Random(2)
    strings = [bytes(pick.choice(b"ab") for _ in range(pick.randrange(40))) for _ in range(20)]
    string, start, interval = repeated_windows(strings, 6)
    groups, expected = {}, {}
    for s, a, g in zip(string.tolist(), start.tolist(), interval.tolist()):
        groups.setdefault(g, set()).add((s, a))
    for s, data in enumerate(strings):
        for a in range(len(data) - 5):
            expected.setdefault(data[a:a + 6], set()).add((s, a))
    assert sorted(map(sorted, groups.values())) == sorted(sorted(found) for found in expected.values() if len(found) > 1)
    assert not len(merge_transforms(np.zeros(1, np.int16), np.zeros(1, np.int16), 3)[0])


def test_removal_matches_plain_search(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefé") for _ in range(pick.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(4)]
    texts = [None, "", "a" * 1000, "ab " * 300, "x" * 99, "x" * 100, "x" * 100, "y" * 101]
    for _ in range(60):
        parts = [prose(pick.randrange(60))] + [pick.choice(shared)[pick.randrange(50):] for _ in range(pick.randrange(3))]
        pick.shuffle(parts)
        texts += [pick.choice(["", " "]).join(parts)] * pick.choice([1, 1, 3])
    docs = list(enumerate(texts))
    pick.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs + docs[:3]], "doc_id long, text string, kept string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(frame).collect()}
    assert found == _expected(docs, 100)
    assert remove_repeats(frame.limit(0)).count() == 0
