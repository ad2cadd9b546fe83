"""Mixing sources to target weights under one token budget.

The budget runs down a tree of groups, for example domain, language and source.
A group that cannot fill its part leaves the rest to its siblings first; only
what a whole family cannot fill goes to the families beside it. Every leaf then
takes whole passes over its documents and, of one last pass in seeded order, as
long a prefix as its budget allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

Path = tuple[str, ...]

# Plans of up to this many leaves, some 10 MB, go to every executor.
BROADCAST_LEAVES = 100_000


def share_out(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Tokens for every leaf of ``supply``, which maps the path of each leaf to what it can give.

    ``weights`` holds the weight of a group among its siblings by its path; groups
    without an entry weigh 1.
    """
    depth = len(next(iter(supply), ()))
    given: dict[Path, float] = {}
    # What every group can give, by the group above it.
    below: dict[Path, dict[Path, float]] = {}
    for leaf, tokens in supply.items():
        for level in range(depth):
            rooms = below.setdefault(leaf[:level], {})
            rooms[leaf[:level + 1]] = rooms.get(leaf[:level + 1], 0) + tokens

    def fill(prefix: Path, amount: float) -> None:
        if len(prefix) == depth:
            given[prefix] = amount
            return
        room = below[prefix]
        open_children = {child: weights.get(child, 1.0) for child in room}
        parts = dict.fromkeys(room, 0.0)
        while open_children and (total := sum(open_children.values())) > 0:
            full = [child for child, weight in open_children.items() if amount * weight / total >= room[child]]
            if not full:
                parts |= {child: amount * weight / total for child, weight in open_children.items()}
                break
            for child in full:
                parts[child] = room[child]
            amount -= sum(room[child] for child in full)
            open_children = {c: w for c, w in open_children.items() if c not in full}
        for child, part in parts.items():
            fill(child, part)

    if supply:
        fill((), min(budget, sum(supply.values())))
    return given


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[Path, float], budget_share: float = 1.0,
                max_epochs: int = 1, seed: int = 0, rows_per_part: int = 2_000) -> DataFrame:
    """Choose documents so that groups reach their target weights.

    ``levels`` names the columns of the tree from the top; ``weights`` as in
    :func:`share_out`; the budget is ``budget_share`` times the tokens of ``docs``,
    at four characters a token. Returns doc_id, the levels, tokens and epoch, with one row
    for each pass that uses a document. The document at which a leaf reaches its
    budget is taken whole. A null level counts as an empty name; null and empty texts
    have no tokens and stay with their leaf's first documents. Repeated rows are
    separate documents. An empty table gives an empty result.

    The tree has one entry per leaf and is planned on the driver; documents
    never go there.
    """
    leaf = [F.coalesce(F.col(level).cast("string"), F.lit("")).alias(level) for level in levels]
    sized = materialize(docs.select("doc_id", *leaf, F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4)
                                    .cast("long").alias("tokens")), "mixing-sizes")
    found = sized.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).collect()
    supply = {tuple(row[level] for level in levels): row["tokens"] for row in found}
    given = share_out(budget_share * sum(supply.values()), {k: v * max_epochs for k, v in supply.items()}, weights)
    plan = []
    for path, amount in given.items():
        passes = int(amount // supply[path]) if supply[path] else int(amount == 0 and weights.get(path, 1.0) > 0)
        plan.append((*path, passes, float(amount - passes * supply[path])))
    small = len(plan) <= BROADCAST_LEAVES
    plan = docs.sparkSession.createDataFrame(
        plan, ", ".join(f"{level} string" for level in levels) + ", passes int, rest double")
    if small:
        # Documents stay where they are, so a leaf with a third of them is no hot key.
        plan = F.broadcast(plan)

    # The last pass is cut into parts by ranges of a seeded hash. Sums over parts show which parts are
    # taken whole, so only the one part in which a leaf reaches its budget is put in order row by row.
    bits = max(1, (max((row["n"] for row in found), default=1) // rows_per_part).bit_length())
    planned = sized.join(plan, list(levels)).withColumn("place", F.xxhash64(F.lit(seed), "passes", "doc_id")) \
        .withColumn("part", F.shiftright("place", 64 - bits))
    whole = planned.filter("passes > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
    sums = planned.filter("rest > 0").groupBy(*levels, "part").agg(F.sum("tokens").alias("in_part"))
    earlier = Window.partitionBy(*levels).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
    last = planned.filter("rest > 0").join(sums, [*levels, "part"]).filter("before < rest") \
        .withColumn("epoch", F.col("passes"))
    in_order = Window.partitionBy(*levels).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    border = last.filter("before + in_part > rest").withColumn(
        "before", F.col("before") + F.coalesce(F.sum("tokens").over(in_order), F.lit(0))).filter("before < rest")
    columns = ["doc_id", *levels, "tokens", "epoch"]
    return whole.select(columns).union(last.filter("before + in_part <= rest").select(columns)).union(
        border.select(columns))


# Long texts are a domain of their own, since short ones would outnumber them.
LONG_TEXT = 8000
CORPUS_LEVELS = ("domain", "lang", "source")
CORPUS_WEIGHTS: dict[Path, float] = {
    ("long",): 0.3, ("short",): 0.7,
    **{(domain, lang): weight for domain in ("long", "short")
       for lang, weight in {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "": 0.05}.items()},
}


def mix_corpus(docs: DataFrame, budget_share: float = 0.8, max_epochs: int = 4) -> DataFrame:
    """:func:`mix_sources` over the domain (long or short texts), language and source of ``documents``.

    Small groups reach their targets by repeating documents, up to ``max_epochs`` times.
    """
    domain = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    return mix_sources(docs.select("doc_id", "text", "lang", "source", domain.alias("domain")), CORPUS_LEVELS,
                       CORPUS_WEIGHTS, budget_share, max_epochs)


def keep_mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that one pass of :func:`mix_corpus` chooses, each once and with all their columns.

    Documents that share an id, or have none, stay together if one of them is chosen.
    """
    chosen = mix_corpus(docs, max_epochs=1)
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi")
