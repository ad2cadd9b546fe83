"""Conversations for training, formatted from trees of replies.

Every message names the message it answers. Self-joins that double their reach
each time find all messages on the way from each last reply to its root, so a
thread of n messages takes log2(n) joins. The branches of a tree are ranked by
the sum of their scores, and each chosen branch becomes one text with a mask of
the parts that a model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import Intermediate

START, END, LEARNT_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"


def escape(text: Column) -> Column:
    """The text without control strings: every ``<|`` gets a backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def replies_in_turn(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations, where every turn answers the one before it.

    Rows with equal turns follow each other by role and text; a null turn comes first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, above): every message of each branch and its distance from the leaf."""
    ids = messages.select("tree_id", "message_id")
    known = ids.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    parents = (messages.select("tree_id", "message_id", "parent_id").join(known, ["tree_id", "parent_id"], "left")
               .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("jump")))
    jumps = Intermediate(parents, "reply-jumps")
    leaves = ids.join(jumps.frame.select("tree_id", F.col("jump").alias("message_id")),
                      ["tree_id", "message_id"], "left_anti")
    found = Intermediate(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                                       F.lit(0).alias("above")), "reply-branches")
    # Links that run in a circle have no leaf, and would otherwise never end.
    longest = (ids.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0)
    reach = 1
    while reach < longest:
        further = (found.frame.join(jumps.frame.filter("jump is not null"), ["tree_id", "message_id"])
                   .select("tree_id", "leaf_id", F.col("jump").alias("message_id"), F.col("above") + reach))
        next_found = Intermediate(found.frame.union(further), "reply-branches")
        ahead = jumps.frame.select("tree_id", F.col("message_id").alias("jump"), F.col("jump").alias("onward"))
        next_jumps = Intermediate(jumps.frame.filter("jump is not null").join(ahead, ["tree_id", "jump"])
                                  .select("tree_id", "message_id", F.col("onward").alias("jump")), "reply-jumps")
        found.drop()
        jumps.drop()
        found, jumps, reach = next_found, next_jumps, 2 * reach
    return found.frame


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Format the ``per_tree`` best branches of every tree.

    ``messages``: tree_id, message_id (unique in a tree), parent_id (null or
    unknown for a root), role, text, score. Returns tree_id, leaf_id, branch_rank,
    score, formatted and loss_spans: start and length in code points of each text written by
    the assistant. Branches with equal scores rank by their last message. Null
    roles and texts are empty, null scores zero. Rows without a tree_id or
    message_id are left out, as are messages whose links run in a circle.
    """
    messages = messages.select("tree_id", "message_id", "parent_id", "role", "text", "score") \
        .filter("tree_id is not null and message_id is not null")
    parts = _branches(messages).join(messages.drop("parent_id"), ["tree_id", "message_id"])
    role = _escape_role(F.coalesce("role", F.lit("")))
    parts = parts.select(
        "tree_id", "leaf_id", "above", F.coalesce("score", F.lit(0.0)).alias("score"),
        (F.coalesce("role", F.lit("")) == LEARNT_ROLE).alias("learnt"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    branch = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above"))
    length = F.length("head") + F.length("body") + len(END)
    before = F.sum(length).over(branch) - length
    turns = parts.withColumn("start", (before + F.length("head")).cast("long"))
    in_order = lambda value: F.transform(F.array_sort(F.collect_list(value)), lambda x: x["part"])
    spans = in_order(F.when(F.col("learnt"), F.struct(
        "start", F.struct("start", F.length("body").cast("long").alias("length")).alias("part"))))
    formatted = F.array_join(in_order(F.struct("start", F.concat("head", "body", F.lit(END)).alias("part"))), "")
    branches = turns.groupBy("tree_id", "leaf_id").agg(
        F.sum("score").alias("score"), formatted.alias("formatted"), spans.alias("loss_spans"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    return branches.withColumn("branch_rank", rank).filter(F.col("branch_rank") <= per_tree)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        _unescape_role(F.substring_index(F.replace(part, F.lit(START), F.lit("")), "\n", 1)).alias("role"),
        unescape(F.substring(part, F.locate("\n", part) + 1, F.length(part))).alias("text")))


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were written."""
    return F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read the result back.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line
    break after both), loss_chars and loss_sha256 (all text under the loss mask),
    and formatted_chars.
    """
    texts = format_conversations(replies_in_turn(conversations)).select(
        "tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learnt(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
