"""Repeated passages against planted copies and a plain search."""

from __future__ import annotations

import random

from tillroll.llm.lines import drop_repeated_passages


def test_planted_passages_go_and_all_else_stays(spark):
    pick = random.Random(8)
    line = lambda n: " ".join("".join(pick.choice("abcdefgé") for _ in range(5)) for _ in range(n))
    passages = [[line(60)], [line(9) for _ in range(8)], [line(30), "", line(30)]]
    short = line(12)
    rows, expected = [], {}
    for i in range(90):
        own = [[line(8) for _ in range(3)], [line(8)]]
        body = passages[i % 3]
        rows.append((i, "\n".join(own[0] + [short] + body + own[1]), i))
        expected[i] = "\n".join(own[0] + [short] + (body if i < 3 else []) + own[1])
    rows += [(200, None, 0), (201, "", 0), (202, "\n\n", 0), (203, "x" * 100_000, 0), (204, "\n".join(passages[0] * 3), 0),
             (205, rows[1][1], 0)]
    # The short line ahead of a copied document's passage is part of the longest match.
    expected |= {200: "", 201: "", 202: "\n\n", 203: "x" * 100_000, 204: "", 205: ""}
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, line int")
    found = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert set(found) == set(expected)
    for i, row in found.items():
        kept, lines = row.text.split("\n"), (dict((r[0], r[1]) for r in rows)[i] or "").split("\n")
        assert row.n_lines == len(lines)
        # Where the first place has the short line too, the match includes it.
        assert row.text in (expected[i], expected[i].replace(short + "\n", "")), i
        assert len(kept) == len(lines) - row.n_removed or row.text == ""
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def _plain(rows, size):
    """The words left of every text when each run of ``size`` words is looked up among all before it."""
    seen, left = set(), {}
    for doc_id, text in rows:
        words = text.split()
        gone = set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i:i + size])
            gone |= set(range(i, i + size)) if run in seen else set()
            seen.add(run)
        left[doc_id] = [word for i, word in enumerate(words) if i not in gone]
    return left


def test_passages_inside_lines_go(spark):
    # Made-up words.
    pick = random.Random(3)
    words = lambda n: [pick.choice("abcdefgh") + str(pick.randrange(10_000)) for _ in range(n)]
    passage, long = words(50), words(130)
    rows = [(0, " ".join(words(7) + passage[:30] + words(4))), (1, " ".join(words(9) + passage + words(5))),
            (2, "ahead of " + " ".join(passage) + " it goes on\nlast"), (3, "one " + " ".join(passage[:49]) + " two"),
            (4, "top\nthen " + " ".join(passage[:20]) + "\n\n" + " ".join(passage[20:]) + " rest\nend"),
            (5, "so " + " ".join(passage) + "\nend"), (6, " ".join(passage) + " after"),
            (7, " ".join(long)), (8, " ".join(words(3) + long[40:100] + words(3) + long[:60]))]
    for i in range(9, 60):
        start = pick.randrange(80)
        rows.append((i, " ".join(words(5) + long[start:start + pick.randrange(40, 60)] + words(5))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert {i: row.text.split() for i, row in found.items()} == _plain(rows, 50)
    assert [found[i].text for i in (2, 4, 5, 6)] == \
        ["ahead of it goes on\nlast", "top\nthen\nrest\nend", "so\nend", "after"]
    assert [found[i].n_removed for i in (2, 4, 5, 6)] == [0, 1, 0, 0]


def test_a_common_sentence_with_many_surroundings(spark):
    # Made-up words. The sentence is too short to go alone; only whole passages around it do, whichever place came first.
    pick = random.Random(5)
    words = lambda n: [pick.choice("abcdefgh") + str(pick.randrange(10_000)) for _ in range(n)]
    common, before, after = words(32), [words(25) for _ in range(6)], [words(25) for _ in range(6)]
    rows = []
    for i in range(150):
        ahead, behind = pick.choice(before), pick.choice(after)
        body = ahead[pick.randrange(25):] + common + behind[:pick.randrange(25)]
        rows.append((i, " ".join(words(3) + body + words(3) + (body if i % 9 == 0 else []))))
    rows += [(200, "again " * 5000), (201, "again " * 70), (202, " ".join(common * 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in drop_repeated_passages(docs).collect()}
    assert found == _plain(rows, 50)
