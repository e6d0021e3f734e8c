"""Repairing conversations whose turns are blank, repeated, cut off or in the wrong order.

A conversation should run ``system?, (user, assistant)+``. Rows may be kept,
given the other role, deleted, or joined by new empty turns; the cheapest
edits are a shortest path through a lattice of rows read and turns written.
Two searches, one from each end, meet in the middle. All crossings of equal
cost count, and of all cheapest paths the one with the least audit text wins.

Conversations are read in order in ranges of rows. One that lies within a
range is solved at once. A longer one is cut into stretches, each solved from
every state it may be entered in to every state it may be left in; the
stretches' costs and audits, not their texts, then meet to choose among them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.llm.tables import stored

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
STRETCH_CHARS = 1 << 22  # a stretch ends with the row that goes beyond this
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)

# States by what was written last: nothing, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EXPECTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {"su", "ua", "au"}

_SPACE = " \t\n\x0b\x0c\r"
ROW_TYPE = "array<struct<role string, text string, fault int>>"
OPTION_TYPE = "array<struct<enter int, leave int, cost long, audit string>>"
STRETCH_TYPE = (
    f"conv_id long, stretch long, whole boolean, n_blank long, n_duplicate long, n_truncated long, n_illegal long, "
    f"first string, last string, options {OPTION_TYPE}, rows {ROW_TYPE}"
)


@cache
def moves(fault: int, initial: str) -> tuple[tuple[int, str, int, int], ...]:
    """Edits of one row as ``(state before, letter, state after, cost)``."""
    found = [(s, "D", s, DELETE) for s in range(4)]
    if fault < BLANK:
        extra = CUT_OFF if fault == TRUNCATED else 0
        found += [(s, "K", after, extra) for (s, letter), after in NEXT.items() if letter == initial]
        found += [(s, "R", after, REROLE + extra) for s, after in EXPECTED.items()]
    return tuple(found)


INSERTIONS = tuple((s, "I", after, INSERT) for s, after in EXPECTED.items())


def cheapest(rows: list[tuple[int, str]], enter: int, leave: tuple[int, ...]) -> tuple[int, str] | None:
    """Least cost and audit from state ``enter`` before the first row to one of ``leave`` after the last.

    Rows are ``(fault, initial of the role)``. None if there is no way.
    """
    n = len(rows)

    def ahead(i: int, state: int) -> Iterator[tuple[str, tuple[int, int], int]]:
        for before, letter, after, cost in moves(*rows[i]) if i < n else ():
            if before == state:
                yield letter, (i + 1, after), cost
        yield "I", (i, EXPECTED[state]), INSERT

    def behind(i: int, state: int) -> Iterator[tuple[str, tuple[int, int], int]]:
        for before, letter, after, cost in moves(*rows[i - 1]) if i else ():
            if after == state:
                yield letter, (i - 1, before), cost
        for before, letter, after, cost in INSERTIONS:
            if after == state:
                yield letter, (i, before), cost

    reached = ({(0, enter): 0}, {(n, s): 0 for s in leave})
    # Among equal costs, rows nearer to each search's own end come first, so free edits are settled in order.
    heaps = ([(0, 0, enter)], [(0, -n, s) for s in leave])
    settled: tuple[dict, dict] = ({}, {})
    best = min((reached[1][v] for v in reached[0] if v in reached[1]), default=float("inf"))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, i, state = heapq.heappop(heaps[side])
        node = (abs(i), state)
        if node in settled[side]:
            continue
        settled[side][node] = cost
        for _, near, step in (behind if side else ahead)(*node):
            total = cost + step
            if total < reached[side].get(near, float("inf")):
                reached[side][near] = total
                heapq.heappush(heaps[side], (total, -near[0] if side else near[0], near[1]))
                best = min(best, total + reached[1 - side].get(near, float("inf")))
    if best == float("inf"):
        return None

    left = {(n, s): 0 for s in leave} | settled[1]  # cost still to come
    for node in reversed(settled[0]):
        if node not in left:
            left[node] = min((step + left[near] for _, near, step in ahead(*node) if near in left), default=float("inf"))
    node, audit = (0, enter), []
    while left.get(node, reached[1].get(node)) or node[0] < n:
        rest = left.get(node, reached[1].get(node))
        letter, node = min((a, near) for a, near, step in ahead(*node) if step + left.get(near, reached[1].get(near, float("inf"))) == rest)
        audit.append(letter)
    return int(best), "".join(audit)


def repaired(rows: list[dict], enter: int, audit: str) -> list[dict]:
    """The turns that the edits in ``audit`` make of ``rows``."""
    out, state, at = [], enter, 0
    for letter in audit:
        row = None if letter == "I" else rows[at]
        at += letter != "I"
        if letter == "K":
            state = NEXT[state, row["role"][0]]
            out.append({"role": row["role"], "text": row["text"]})
        elif letter != "D":
            state = EXPECTED[state]
            out.append({"role": ROLES[state], "text": row["text"] if row else ""})
    return out


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """One row per distinct turn of a conversation, its first fault and how often it occurs there."""
    at = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), at.alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    key = ["conv_id", "role", "digest", "at"]
    distinct = rows.withColumn("digest", F.sha2("text", 256)).groupBy(*key).agg(F.max("text").alias("text"), F.count("*").alias("copies"))
    said = rows.select("conv_id", "role", F.sha2("text", 256).alias("digest"), "at")
    first = said.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).withColumn("is_first", F.lit(True))
    body = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(body == "", BLANK).when(F.col("is_first").isNull(), DUPLICATE)
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    )
    return distinct.join(first, key, "left").select("conv_id", "at", "role", "text", "copies", fault.alias("fault"))


def _stretch(conv_id: int, number: int, rows: list[dict], opens: bool, closes: bool) -> dict:
    """A conversation's rows with the cheapest edits for every way through them."""
    initials = [r["role"][:1] for r in rows]
    lattice = [(r["fault"], i) for r, i in zip(rows, initials)]
    options = []
    for enter in (START,) if opens else range(4):
        for leave in (COMPLETE,) if closes else [(s,) for s in range(4)]:
            found = cheapest(lattice, enter, leave)
            if found:
                options.append({"enter": enter, "leave": START if closes else leave[0], "cost": found[0], "audit": found[1]})
    faults = [r["fault"] for r in rows]
    return {
        "conv_id": conv_id, "stretch": number, "whole": opens and closes,
        "n_blank": faults.count(BLANK), "n_duplicate": faults.count(DUPLICATE), "n_truncated": faults.count(TRUNCATED),
        "n_illegal": sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])),
        "first": initials[0], "last": initials[-1], "options": options, "rows": rows,
    }


def _spelled_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
    """Every row of every conversation; further copies of a row are duplicates, or blank if it is."""
    for batch in batches:
        for row in batch.to_pylist():
            turn = {"role": row["role"], "text": row["text"], "fault": row["fault"]}
            yield row["conv_id"], turn
            again = {"role": row["role"], "text": "", "fault": BLANK if row["fault"] == BLANK else DUPLICATE}
            for _ in range(row["copies"] - 1):
                yield row["conv_id"], again


def solve_stretches(batches: Iterator[pa.RecordBatch], most_rows: int) -> Iterator[pa.RecordBatch]:
    """Cut ordered rows into stretches of one conversation each, with the cheapest edits of each."""
    schema = _arrow_schema()
    number = TaskContext.get().partitionId() << 32
    rows, chars, current, opens, done = [], 0, None, False, []
    for conv_id, row in _spelled_out(batches):
        if rows and (conv_id != current or len(rows) == most_rows or chars > STRETCH_CHARS):
            done.append(_stretch(current, number, rows, opens, conv_id != current))
            number, rows, chars, opens = number + 1, [], 0, conv_id != current
            if len(done) == 256:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        current = conv_id
        rows.append(row)
        chars += len(row["text"])
    if rows:
        done.append(_stretch(current, number, rows, opens, False))
    yield pa.RecordBatch.from_pylist(done, schema)


def _arrow_schema() -> pa.Schema:
    row = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("fault", pa.int32())]))
    option = pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    counts = [(c, pa.int64()) for c in ("n_blank", "n_duplicate", "n_truncated", "n_illegal")]
    return pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("whole", pa.bool_()), *counts,
                      ("first", pa.string()), ("last", pa.string()), ("options", option), ("rows", row)])


def choose_ways(group: pa.Table) -> pa.Table:
    """The cheapest way through all stretches of one conversation, with the least audit.

    An audit that begins another one is as good a start, as the insertions
    that follow can also be made in the next stretch. So the least one can be
    taken stretch by stretch.
    """
    stretches = sorted(group.to_pylist(), key=lambda s: s["stretch"])
    left = [{s: 0 for s in COMPLETE}]
    for stretch in reversed(stretches):
        costs: dict[int, int] = {}
        for o in stretch["options"]:
            if o["leave"] in left[-1]:
                costs[o["enter"]] = min(costs.get(o["enter"], 1 << 62), o["cost"] + left[-1][o["leave"]])
        left.append(costs)
    state, chosen = START, []
    for stretch, here, after in zip(stretches, left[:0:-1], left[-2::-1]):
        ways = [o for o in stretch["options"] if o["enter"] == state and o["cost"] + after.get(o["leave"], 1 << 62) == here[state]]
        way = min(ways, key=lambda o: o["audit"])
        previous = stretches[len(chosen) - 1]["last"] if chosen else None
        wrong = previous is not None and previous + stretch["first"] not in FOLLOWS
        chosen.append({"conv_id": stretch["conv_id"], "stretch": stretch["stretch"], "way": way, "seam": int(wrong)})
        state = way["leave"]
    way = pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    return pa.Table.from_pylist(chosen, pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("way", way), ("seam", pa.int64())]))


def apply_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        ways, rows = batch.column("way").to_pylist(), batch.column("rows").to_pylist()
        turns = [repaired(r, w["enter"], w["audit"]) for r, w in zip(rows, ways)]
        kept = [c for c in batch.schema.names if c not in ("way", "rows")]
        columns = [batch.column(c) for c in kept]
        columns += [pa.array([w["cost"] for w in ways], pa.int64()), pa.array([w["audit"] for w in ways]), pa.array(turns, kind)]
        yield pa.RecordBatch.from_arrays(columns, [*kept, "cost", "audit", "turns"])


def repair_conversations(turns: DataFrame, stretch_rows: int = 512) -> DataFrame:
    """Edit conversations into ``system?, (user, assistant)+`` at the least cost.

    Takes ``conv_id, turn, role, text``; other columns are ignored. Rows count in
    the order of turn (unknown ones first), role and text; a null role or text is
    a space. Keeping a row costs nothing, a new role or an empty new turn 3, a
    deletion 4, and keeping a text that doesn't end in ``.``, ``!`` or ``?`` 3.
    Blank rows and those said before must go. A role with another initial than
    s, u or a can't be kept.

    Returns one row per conversation, or per stretch of a long one (of at most
    ``stretch_rows``), in the order
    of ``stretch``: ``conv_id, stretch, whole, n_blank, n_duplicate, n_truncated,
    n_illegal`` (neighbours that may not follow each other), ``cost``, ``audit``
    (D, I, K or R for each edit) and the repaired ``turns``.
    """
    order = ["conv_id", "at", "role"]
    rows = turns_with_faults(turns).repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
    rows = rows.select("conv_id", "role", "text", "copies", "fault")
    solved = stored(rows.mapInArrow(partial(solve_stretches, most_rows=stretch_rows), STRETCH_TYPE), "repair_stretches")

    parts = solved.filter("NOT whole")
    way_type = OPTION_TYPE.removeprefix("array<").removesuffix(">")
    ways = parts.select("conv_id", "stretch", "first", "last", "options").groupBy("conv_id").applyInArrow(
        choose_ways, f"conv_id long, stretch long, way {way_type}, seam long"
    )
    counts = ["conv_id", "stretch", "whole", "n_blank", "n_duplicate", "n_truncated"]

    def picked(df: DataFrame, way: Column, illegal: Column) -> DataFrame:
        return df.select(*counts, illegal.alias("n_illegal"), way.alias("way"), "rows")

    chosen = picked(solved.filter("whole"), F.col("options")[0], F.col("n_illegal")).unionByName(
        picked(parts.join(stored(ways, "repair_ways"), ["conv_id", "stretch"]), F.col("way"), F.col("n_illegal") + F.col("seam"))
    )
    kinds = "conv_id long, stretch long, whole boolean, n_blank long, n_duplicate long, n_truncated long, n_illegal long"
    return chosen.mapInArrow(apply_ways, f"{kinds}, cost long, audit string, turns array<struct<role string, text string>>")
