"""Cheapest repairs against a plain search through all paths, and whole reports against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillroll.llm import repair
from tillroll.llm.repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place string, edits string"


def _plain(rows):
    """Cost, edits and repaired lines of one conversation, row by row over all states that matter."""
    # best[what may come next] = (cost, edits, lines)
    seen, best = set(), {"": (0, "", [])}

    def after(state, initial):
        return initial if initial and state + initial in ("s", "u", "su", "ua", "au") else None

    def inserted(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    if following := after(state, role[0]):
                        path = cost + 3, edits + "I", [*lines, f"{role}:"]
                        best[following] = min(best.get(following, path), path)
        return best

    for role, text in rows:
        must_go = not re.search(r"[^\x20\x09-\x0D]", text) or (role, text) in seen
        extra = 0 if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else 3
        seen.add((role, text))
        found = {}
        for state, (cost, edits, lines) in inserted(best).items():
            choices = [(state, (cost + 4, edits + "D", lines))]
            for other in () if must_go else {role, "user", "assistant"}:
                if other == role or role[:1] != other[:1]:
                    step = (0, "K") if other == role else (3, "R")
                    choices.append((after(state, other[:1]), (cost + step[0] + extra, edits + step[1], [*lines, f"{other}:{text}"])))
            for following, path in choices:
                if following is not None:
                    found[following] = min(found.get(following, path), path)
        best = found
    best = inserted(best)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("segment_rows", [256, 3])
def test_reports_match_plain_search(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(repair, "SEGMENT_ROWS", segment_rows)
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Hi.", "Yes!", "cut off", "\t\n", "", None, "So? \n", "é.", "."]
    # Made-up conversations, most with broken turns; one is long, one has no id.
    sizes = {**{i: rng.randint(1, 9) for i in range(150)}, 150: 700, None: 8}
    rows = [(conv, rng.choice([None, i, i, i + 1]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"{i}.", "x", None)
            for conv, size in sizes.items() for i in range(size)]
    rows += [(200, 0, "user", "a. " * 70_000, None, None), (200, 0, "user", "a. " * 70_000, None, None)]
    known = spark.createDataFrame([(i,) for i in [*sizes, 200, 999]], "conv_id long")
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(6), known).collect()}
    assert set(found) == {*sizes, 200, 999}
    for conv in [*sizes, 200]:
        own = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ")
                      for c, t, r, x, *_ in rows if c == conv))
        cost, edits, lines = _plain([(r, x) for *_, r, x in own])
        row = found[conv]
        assert (row.cost, row.audit) == (cost, edits)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        turns = [t for known_turn, t, *_ in own if known_turn]
        assert row.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        initials = [r[:1] for *_, r, _ in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        blank = sum(not x.strip(" \t\n\x0b\x0c\r") for *_, x in own)
        assert row.blank == blank
        assert row.duplicate == len(own) - blank - len({(r, x) for *_, r, x in own if x.strip(" \t\n\x0b\x0c\r")})
    assert tuple(found[999]) == (999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_edits_give_whole_conversations(spark):
    # A made-up conversation that lost its first question.
    rows = [(1, 1, "assistant", "Four.", None, None), (1, 2, "user", "Thanks.", None, None), (1, 3, "assistant", "Welcome.", None, None)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place", "step").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [
        ("I", "user", ""), ("K", "assistant", "Four."), ("K", "user", "Thanks."), ("K", "assistant", "Welcome.")]


def test_all_equal_paths_are_finished():
    # Three questions in a row can be mended in two ways of equal cost.
    assert cheapest_edits("uuu", repair.START, repair.ASSISTANT) == (6, "KIKR")
    assert cheapest_edits("s", repair.START, repair.SYSTEM) == (0, "K")
    assert cheapest_edits("u", repair.USER, repair.SYSTEM) is None


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == []
