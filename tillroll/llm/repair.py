"""Repairs conversations with broken turn structure by their cheapest edits.

A repaired conversation is empty, or alternates between user and assistant, ends
with the assistant and may open with one system turn. The edits of a conversation
are a path through a lattice: one axis counts the rows taken, the other is what the
last turn allows next. Two searches run towards each other, from the start and from
the end. Once they have met, they go on until no path of the same cost is left, and
of all such paths the one whose edits come first in ASCII order wins.

Long conversations are cut in segments. Each is searched once for every state in
which it can begin and end, and the results are joined in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import Intermediate

SEGMENT_ROWS = 256
SPACES = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# What the last turn was, and so which turns may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

# A row's code is the initial of its role, in upper case if its text is truncated. Rows that must go are all alike.
OTHER_ROLE, MUST_GO = "o", "x"


def _row_edits(code: str) -> list[tuple[int, str, int, int]]:
    """(state before, edit, state after, cost) for a row."""
    edits = [(state, DELETE, state, COSTS[DELETE]) for state in FOLLOWS]
    if code == MUST_GO:
        return edits
    extra = TRUNCATED_COST if code.isupper() else 0
    for state, turns in FOLLOWS.items():
        for initial, after in turns.items():
            if initial == code.lower():
                edits.append((state, KEEP, after, COSTS[KEEP] + extra))
            elif initial in ROLES:
                edits.append((state, REROLE, after, COSTS[REROLE] + extra))
    return edits


ROW_EDITS = {code: _row_edits(code) for code in "suaoSUAO" + MUST_GO}
INSERTS = [(state, INSERT, after, COSTS[INSERT])
           for state, turns in FOLLOWS.items() for initial, after in turns.items() if initial in ROLES]


def _steps(codes: str, node: tuple[int, int], back: bool) -> Iterator[tuple[str, tuple[int, int], int]]:
    """(edit, next node, cost) from a node of the lattice, forwards or backwards."""
    row, state = node
    for before, edit, after, cost in INSERTS:
        if state == (after if back else before):
            yield edit, (row, before if back else after), cost
    if row > 0 if back else row < len(codes):
        for before, edit, after, cost in ROW_EDITS[codes[row - 1 if back else row]]:
            if state == (after if back else before):
                yield edit, (row - 1, before) if back else (row + 1, after), cost


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, begin: int, end: int) -> tuple[int, str] | None:
    """Least cost and, at that cost, the first edits in ASCII order that lead from one state to another.

    Entries of both heaps are (cost, rows taken, edits, node). A step that costs
    nothing takes a row, so a node leaves its heap with its best edits.
    """
    heaps = [(0, 0, "", (0, begin))], [(0, 0, "", (len(codes), end))]
    if not codes and begin == end:
        return 0, ""
    done: tuple[dict, dict] = {}, {}
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][:2] < heaps[0][0][:2]
        cost, taken, edits, node = heappop(heaps[back])
        if node in done[back]:
            continue
        done[back][node] = cost, edits
        for edit, following, price in _steps(codes, node, back):
            path = edit + edits if back else edits + edit
            if following in done[not back]:
                rest, others = done[not back][following]
                crossing = cost + price + rest, others + path if back else path + others
                best = min(best or crossing, crossing)
            heappush(heaps[back], (cost + price, taken + (edit != INSERT), path, following))
    return best


def _ways(row: dict) -> dict:
    """The cheapest edits of a segment for each state before and after it."""
    begins, ends = ((START,), ENDS) if row["alone"] else (FOLLOWS, FOLLOWS)
    found = [(begin, end, cheapest_edits(row["codes"], begin, end)) for begin in begins for end in ends]
    return {**row, "ways": [{"begin": b, "end": e, "cost": way[0], "edits": way[1]} for b, e, way in found if way]}


def _join_segments(row: dict) -> dict:
    """The way chosen for each segment of a conversation."""
    best = {START: (0, "", None)}
    for segment in row["segments"]:
        following: dict = {}
        for way in segment["ways"]:
            if way["begin"] in best:
                cost, edits, chosen = best[way["begin"]]
                path = cost + way["cost"], edits + way["edits"], (chosen, segment, way)
                following[way["end"]] = min(following.get(way["end"], path), path, key=lambda p: p[:2])
        best = following
    _, _, chosen = min((best[state] for state in ENDS if state in best), key=lambda p: p[:2])
    parts = []
    while chosen:
        chosen, segment, way = chosen
        parts.append({"first": segment["first"], "codes": segment["codes"], "begin": way["begin"], "edits": way["edits"]})
    return {"parts": parts}


def _edits_by_row(part: dict) -> dict:
    """A segment's edits, each with the row that it changes or follows, and the role that it sets."""
    row, state, steps = -1, part["begin"], []
    for step, edit in enumerate(part["edits"]):
        row += edit != INSERT
        initial = None
        if edit == KEEP:
            state = FOLLOWS[state][part["codes"][row].lower()]
        elif edit != DELETE:
            initial = "a" if state == USER else "u"
            state = FOLLOWS[state][initial]
        steps.append({"place": part["first"] + max(row, 0), "step": step, "edit": edit, "new_role": ROLES.get(initial)})
    return {"steps": steps}


WAYS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
PARTS = pa.list_(pa.struct([("first", pa.int64()), ("codes", pa.string()), ("begin", pa.int32()), ("edits", pa.string())]))
STEPS = pa.list_(pa.struct([("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())]))


def _each(function: Callable[[dict], dict], column: str, kind: pa.DataType,
          batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to every row what ``function`` returns for it as ``column``."""
    for batch in batches:
        values = [function(row)[column] for row in batch.to_pylist()]
        yield batch.append_column(column, pa.array(values, kind))


def _placed(rows: DataFrame) -> DataFrame:
    """The rows with ``place``, which follows the order of conversations and turns, and their first fault."""
    text = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    order = ["conv_id", "turn", "role"]
    placed = (rows.select("conv_id", "turn", text("role"), text("text"))
              .repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
              .withColumn("place", F.monotonically_increasing_id()))
    placed = Intermediate(placed, "placed-turns").frame.withColumn("text_key", F.sha2("text", 256))
    first = (placed.groupBy(F.col("conv_id").alias("first_conv"), F.col("role").alias("first_role"), F.col("text_key").alias("first_key"))
             .agg(F.min("place").alias("first_place"), F.count("*").alias("copies")).filter("copies > 1"))
    same = (F.col("conv_id").eqNullSafe(F.col("first_conv")) & (F.col("role") == F.col("first_role"))
            & (F.col("text_key") == F.col("first_key")))
    end = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("first_place"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return placed.join(first, same, "left").select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order.

    ``rows``: conv_id, turn, role, text; a null role or text is read as one space.
    Rows go by turn, null turns first, then by role and text. Blank rows and repeats of
    a conversation's earlier rows must be deleted; keeping a text that doesn't end with
    ``.``, ``!`` or ``?`` costs extra. Returns conv_id, place and step (the order of
    edits), turn, found_role, fault, edit (K keep, R change the role, D delete, I insert),
    role and text. The repaired conversation is all but the deleted rows. Rows without
    a conv_id form one conversation. Other columns are ignored.
    """
    placed = Intermediate(_placed(rows), "faulty-turns").frame
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    in_order = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    segments = (placed.groupBy("conv_id", F.floor(F.col("place") / SEGMENT_ROWS).alias("segment"))
                .agg(F.min("place").alias("first"), in_order.alias("rows"))
                .select("conv_id", "first", F.array_join("rows.code", "").alias("codes")))
    per_conversation = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("segments"))
    segments = per_conversation.select("conv_id", (F.size("segments") == 1).alias("alone"), F.inline("segments"))
    ways = segments.repartition("conv_id", "first").mapInArrow(
        partial(_each, _ways, "ways", WAYS),
        f"{_ddl(segments)}, ways array<struct<begin int, end int, cost long, edits string>>")
    joined = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes", "ways"))).alias("segments"))
    parts = joined.mapInArrow(
        partial(_each, _join_segments, "parts", PARTS),
        f"{_ddl(joined)}, parts array<struct<first long, codes string, begin int, edits string>>").select(F.inline("parts"))
    steps = parts.mapInArrow(
        partial(_each, _edits_by_row, "steps", STEPS),
        f"{_ddl(parts)}, steps array<struct<place long, step int, edit string, new_role string>>").select(F.inline("steps"))
    inserted = F.col("edit") == INSERT
    own = lambda name: F.when(~inserted, F.col(name))
    return placed.join(steps, "place").select(
        "conv_id", "place", "step", own("turn").alias("turn"), own("role").alias("found_role"), own("fault").alias("fault"), "edit",
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)


REPORT = [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
          ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]


class _Report:
    """Adds up one conversation, edit by edit, without holding its texts."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = self.illegal = self.cost = self.lines = 0
        self.audit, self.digest = [], sha256()

    def add(self, edit: dict) -> None:
        kind = edit["edit"]
        self.audit.append(kind)
        self.cost += COSTS[kind]
        if kind != INSERT:
            initial = edit["found_role"][:1]
            self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
            self.last_initial = initial
            if edit["turn"] is not None and edit["turn"] != self.last_turn:
                self.first_turn = edit["turn"] if self.first_turn is None else self.first_turn
                self.last_turn = edit["turn"]
                self.turns += 1
            if edit["fault"]:
                self.faults[edit["fault"]] += 1
        if kind != DELETE:
            self.cost += TRUNCATED_COST if edit["fault"] == "truncated" else 0
            self.digest.update(f"{chr(10) if self.lines else ''}{edit['role']}:{edit['text']}".encode())
            self.lines += 1

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit),
                "repaired_sha256": self.digest.hexdigest()}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its edits follow each other."""
    conv_type = None

    def edits() -> Iterator[dict]:
        nonlocal conv_type
        for batch in batches:
            conv_type = batch.schema.field("conv_id").type
            # A short slice at a time, since texts can be long.
            for start in range(0, len(batch), 256):
                yield from batch.slice(start, 256).to_pylist()

    for conv_id, own in groupby(edits(), key=lambda edit: edit["conv_id"]):
        report = _Report()
        for edit in own:
            report.add(edit)
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **report.row()}], pa.schema([("conv_id", conv_type), *REPORT]))


def repair_report(rows: DataFrame, known: DataFrame) -> DataFrame:
    """What was wrong with every conversation and how :func:`repair_conversations` mends it.

    ``known`` holds a column conv_id with every conversation to report, also those
    that have lost all rows. Returns conv_id; gaps (turn numbers missing between the first
    and the last); blank, duplicate and truncated rows by their first fault; illegal
    (neighbouring roles that may not follow each other); cost; audit (the edits as letters); and
    repaired_sha256 over the repaired ``role:text`` lines.
    """
    edits = repair_conversations(rows)
    kind = edits.schema["conv_id"].dataType.simpleString()
    reports = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(
        _reports, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, repaired_sha256 string").withColumnRenamed("conv_id", "found_id"))
    known = known.select("conv_id").distinct()
    return (known.join(reports, known["conv_id"].eqNullSafe(reports["found_id"]), "left").drop("found_id")
            .fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"])
            .fillna({"audit": "", "repaired_sha256": sha256().hexdigest()}))
