"""Chat formatting: exact round trips and branches against a plain walk."""

from __future__ import annotations

import hashlib

from tillroll.llm.chat import conversation_digests, format_conversations, read_learnt, read_turns

MESSAGE = "tree_id long, message_id long, parent_id long, role string, text string, score double, formatted int"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    # Made-up turns, some with the control strings of the template in them.
    nasty = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<", "|im_end|>\n", "", None, "é\n\n$1", "x" * 99_999]
    rows = [(7, i, "assistant" if i % 2 else "user", t, 1) for i, t in enumerate(nasty * 15)]
    rows += [(8, 0, "assist\nant%0A<|", "hi", 1), (8, 1, None, "no", 1), (9, None, "assistant", "same", 1),
             (9, None, "assistant", "same", 1)]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, score int")
    found = {r.conv_id: r for r in conversation_digests(docs).collect()}
    for conv in (7, 8, 9):
        own = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == _sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learnt), _sha(learnt))
    assert conversation_digests(docs.limit(0)).count() == 0


def test_best_branches_of_a_tree(spark):
    # Made-up replies: 1 -> 2 -> 4 and 1 -> 3, an orphan with a parent that is missing, and a circle.
    rows = [(1, 1, None, "user", "q", None, 0), (1, 2, 1, "assistant", "a", 1.0, 0), (1, 3, 1, "assistant", "b", 3.0, 0),
            (1, 4, 2, "user", "c", 1.0, 0), (2, 5, 99, "user", "o", 1.0, 0), (3, 6, 7, "user", "x", 1.0, 0),
            (3, 7, 6, "user", "y", 1.0, 0), (None, 8, None, "user", "z", 1.0, 0)]
    messages = spark.createDataFrame(rows, MESSAGE)
    chosen = format_conversations(messages, per_tree=2)
    found = {(r.tree_id, r.branch_rank): [t.text for t in r.turns] for r in
             chosen.withColumn("turns", read_turns(chosen.formatted)).collect()}
    assert found == {(1, 1): ["q", "b"], (1, 2): ["q", "a", "c"], (2, 1): ["o"]}
    best = format_conversations(messages).filter("tree_id = 1")
    assert best.select(read_learnt(best.formatted, best.loss_spans)).first()[0] == ["b"]
