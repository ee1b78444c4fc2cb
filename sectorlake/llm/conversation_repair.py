"""Repair of conversations whose turns were lost, repeated or mislabelled.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn, or nothing at all.  Turns are kept, given another role, deleted or
inserted so that this costs least; of equally cheap repairs, the one whose edits
(K, R, D, I) read first in the alphabet is taken.

What a repair has done so far matters only by the state it is in: nothing yet, after the
system's, a user's or an assistant's turn.  So the costs of a long run of turns are a table
from state to state.  The edits are found by divide and conquer: costs from the start and
costs to the end meet in the middle, the best state there is fixed, and both halves follow.
That takes no more memory than the turns.  The same search runs over the tables of the
parts of a conversation that lies in several partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.spread import in_order, joined_by_hot_key
from sectorlake.llm.storage import Scratch

EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
RETYPE, DELETE, INSERT, CUT = 3, 4, 3, 3
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that may be made up
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]")

# From each state to each state, the cost and what orders equal costs, or None.
Table = list[list[tuple[int, object] | None]]

PIECE = ("conv_id long, part int, whole boolean, gaps long, blank long, duplicate long, truncated long, "
         "illegal long, cost long, "
         "turns array<struct<turn: long, role: string, text: string, edit: string, fault: string>>")
_TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                   ("edit", pa.string()), ("fault", pa.string())])
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PIECE = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("whole", pa.bool_()),
                    *((x, pa.int64()) for x in COUNTS), ("turns", pa.list_(_TURN))])


def _turn_table(initial: str, drop: bool, cut: bool) -> Table:
    """Cost and edits of getting past a turn, after up to two inserted ones."""
    table: Table = [[None] * 4 for _ in STATES]

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        if table[start][end] is None or (cost, edits) < table[start][end]:
            table[start][end] = cost, edits

    for start, inserts in product(STATES, range(3)):
        state = start
        for _ in range(inserts):
            state = NEXT[state]
        cost, edits = inserts * INSERT, "I" * inserts
        offer(start, state, cost + DELETE, f"{edits}D")
        if drop:
            continue
        offer(start, NEXT[state], cost + RETYPE + cut * CUT, f"{edits}R")
        if (initial, state) == ("s", EMPTY):
            offer(start, SYSTEM, cost + cut * CUT, f"{edits}K")
        elif initial == ("a" if NEXT[state] == ASSISTANT else "u"):
            offer(start, NEXT[state], cost + cut * CUT, f"{edits}K")
    return table


TURNS = {(initial, cut): _turn_table(initial, False, cut) for initial, cut in product(["s", "u", "a", ""], [False, True])}
DROPPED = _turn_table("", True, False)
# Past the last turn, what is missing is added; all ends count as the state EMPTY.
END: Table = [[(0, ""), None, None, None], [(2 * INSERT, "II"), None, None, None],
              [(INSERT, "I"), None, None, None], [(0, ""), None, None, None]]


def costs_from(tables: Sequence[Table], start: int) -> list[tuple[int, int] | None]:
    """For each state at the end, the least cost from ``start`` and the rank of its edits in the alphabet.

    Edits up to the same turn never start with one another, so ranks decide their order.
    """
    reached: list[tuple[int, int] | None] = [None] * 4
    reached[start] = 0, 0
    for table in tables:
        best: list[tuple | None] = [None] * 4
        for before, row in zip(reached, table, strict=True):
            if before is not None:
                for end, step in enumerate(row):
                    if step is not None:
                        offer = before[0] + step[0], before[1], step[1]
                        if best[end] is None or offer < best[end]:
                            best[end] = offer
        order = sorted(x[1:] for x in best if x is not None)
        reached = [None if x is None else (x[0], order.index(x[1:])) for x in best]
    return reached


def costs_to(tables: Sequence[Table], end: int) -> list[int | None]:
    """For each state at the start, the least cost to reach ``end``."""
    left: list[int | None] = [None] * 4
    left[end] = 0
    for table in reversed(tables):
        left = [min((step[0] + rest for step, rest in zip(row, left, strict=True)
                     if step is not None and rest is not None), default=None) for row in table]
    return left


def route(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """The states before each table and after the last one on the best way from ``start`` to ``end``."""
    states = [start] * len(tables) + [end]
    halves = [(0, len(tables))]
    while halves:
        low, high = halves.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        ahead, behind = costs_from(tables[low:middle], states[low]), costs_to(tables[middle:high], states[high])
        _, _, states[middle] = min((ahead[x][0] + behind[x], ahead[x][1], x) for x in STATES
                                   if ahead[x] is not None and behind[x] is not None)
        halves += [(low, middle), (middle, high)]
    return states


def faults(turns: list[dict], repeated: set[int]) -> Iterator[str | None]:
    """The first fault of each turn; ``repeated`` are places of turns known from an earlier part."""
    seen = set()
    for place, turn in enumerate(turns):
        text = turn["text"] or ""
        key = turn["role"], turn["text"]
        if not WORD.search(text):
            yield "blank"
        elif key in seen or place in repeated:
            yield "duplicate"
        else:
            yield None if text.rstrip(SPACE)[-1] in ".!?" else "truncated"
        seen.add(key)


def tables_of(turns: list[dict], found: list[str | None]) -> list[Table]:
    """The cost table of each turn."""
    return [DROPPED if fault in ("blank", "duplicate") else
            TURNS[x if (x := (turn["role"] or "")[:1]) in ("s", "u", "a") else "", fault == "truncated"]
            for turn, fault in zip(turns, found, strict=True)]


def repaired_part(turns: list[dict], found: list[str | None], start: int = EMPTY, end: int = EMPTY, last: bool = True,
                  before: tuple[int | None, str | None] = (None, None)) -> dict:
    """Repair turns from state ``start`` to ``end``, of which ``last`` says if the conversation ends there.

    ``before`` has the turn number and the role's initial of the turn ahead of them.
    """
    tables = tables_of(turns, found) + ([END] if last else [])
    states, new, cost = route(tables, start, end), [], 0
    for place, (table, state, after) in enumerate(zip(tables, states[:-1], states[1:], strict=True)):
        price, edits = table[state][after]
        cost += price
        for edit in edits:
            if edit == "I":
                state = NEXT[state]
                new.append({"turn": None, "role": NAMES[state], "text": "", "edit": edit, "fault": None})
                continue
            turn = turns[place] | {"edit": edit, "fault": found[place]}
            if edit == "D":
                turn |= {"role": None, "text": None}
            elif edit == "R":
                turn |= {"role": NAMES[NEXT[state]]}
            new.append(turn)
    number, initial = before
    gaps = illegal = 0
    for turn in turns:
        own = (turn["role"] or "")[:1]
        illegal += initial is not None and initial + own not in LEGAL
        initial = own
        if turn["turn"] is not None:
            gaps += max(0, turn["turn"] - number - 1) if number is not None else 0
            number = turn["turn"]
    return {"gaps": gaps, "illegal": illegal, "cost": cost, "turns": new,
            **{x: sum(fault == x for fault in found) for x in ("blank", "duplicate", "truncated")}}


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(100 + len(x["text"] or "") for x in row["turns"])
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, _PIECE)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, _PIECE)


def _inside(turns: DataFrame) -> DataFrame:
    """Repair what lies inside a partition; the first and last conversation stay as they are."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[dict]:
            at, part, held, first = None, None, [], True

            def piece(whole: bool) -> dict:
                empty = dict.fromkeys(COUNTS, 0) | {"turns": held}
                return {"conv_id": at, "part": part, "whole": whole} | (
                    repaired_part(held, list(faults(held, set()))) if whole else empty)

            for batch in batches:
                for row in batch.to_pylist():
                    if held and row["conv_id"] != at:
                        yield piece(not first)
                        held, first = [], False
                    at, part = row.pop("conv_id"), row.pop("part")
                    held.append(row)
            if held:
                yield piece(False)

        return _batches(pieces())

    rows = turns.where("conv_id is not null").selectExpr("conv_id", "cast(turn as long) as turn", "role", "text")
    return in_order(rows, "conv_id", "turn").mapInArrow(repair, PIECE)


def _repeated(parts: DataFrame) -> DataFrame:
    """Add ``repeated``: the places of turns that an earlier part of the conversation has."""
    turns = parts.select("conv_id", "part", F.posexplode("turns").alias("place", "of")).select(
        "conv_id", "part", "place", F.struct("conv_id", F.xxhash64("of.role", "of.text").alias("one"),
                                             F.xxhash64(F.lit(1), "of.text", "of.role").alias("two")).alias("code"))
    first = turns.groupBy("code").agg(F.min("part").alias("first"), F.max("part").alias("final")).where("first < final")
    places = (joined_by_hot_key(turns, first, "code", "place").where("part > first")
              .groupBy("conv_id", "part").agg(F.collect_list("place").alias("repeated")))
    return parts.join(places, ["conv_id", "part"], "left")


def _across(scratch: Scratch, parts: DataFrame) -> DataFrame:
    """Repair conversations at the borders of partitions, part by part.

    Only the cost table of each part, two a partition at most, comes together in one place.
    """
    def found_in(row: dict) -> list[str | None]:
        return list(faults(row["turns"], set(row["repeated"] or ())))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tables = tables_of(row["turns"], found_in(row))
                flat = [x for start in STATES for step in costs_from(tables, start) for x in step or (-1, -1)]
                numbers = [x["turn"] for x in row["turns"] if x["turn"] is not None]
                yield pa.RecordBatch.from_pydict({
                    "conv_id": pa.array([row["conv_id"]], pa.int64()), "part": pa.array([row["part"]], pa.int32()),
                    "steps": pa.array([flat], pa.list_(pa.int64())), "turn": pa.array(numbers[-1:] or [None], pa.int64()),
                    "initial": [(row["turns"][-1]["role"] or "")[:1]]})

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield {x: row[x] for x in ("conv_id", "part", "whole")} | repaired_part(
                        row["turns"], found_in(row), row["start"], row["end"], row["last"],
                        (row["turn_before"], row["initial_before"]))

        return _batches(pieces())

    parts = scratch.table(_repeated(parts), "parts")
    measured = parts.mapInArrow(measure, "conv_id long, part int, steps array<long>, turn long, initial string")
    borders, rows = [], []

    def close() -> None:
        tables = [[[None if x < 0 else (x, rank) for x, rank in zip(row.steps[i:i + 8:2], row.steps[i + 1:i + 8:2], strict=True)]
                   for i in range(0, 32, 8)] for row in rows]
        states, turn, initial = route([*tables, END], EMPTY, EMPTY), None, None
        for i, row in enumerate(rows):
            last = i == len(rows) - 1
            borders.append((row.conv_id, row.part, states[i], EMPTY if last else states[i + 1], last, turn, initial, len(rows) == 1))
            turn, initial = turn if row.turn is None else row.turn, row.initial

    for row in scratch.table(measured, "measured").orderBy("conv_id", "part").toLocalIterator():
        if rows and row.conv_id != rows[0].conv_id:
            close()
            rows = []
        rows.append(row)
    if rows:
        close()
    ways = scratch.spark.createDataFrame(
        borders, "conv_id long, part int, start int, end int, last boolean, turn_before long, initial_before string, whole boolean")
    return parts.drop("whole").join(F.broadcast(ways), ["conv_id", "part"]).mapInArrow(repair, PIECE)


def repaired(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repair all conversations (conv_id, turn, role, text).

    Returns a row per conversation, or several for one that lies in several partitions;
    these are not ``whole`` and follow each other by ``part``.  ``turns`` has the edited
    turns in order, deleted ones without role and text; the other columns count missing turn
    numbers, faults, neighbours whose roles don't fit, and the cost.

    Turns go by number, null first; equal ones keep the table's order.  A turn's first fault
    counts: ``blank`` without a visible character, ``duplicate`` if the conversation had its
    role and text before, ``truncated`` without a closing mark.  The first two must go, a truncated
    one costs more to keep.  A null role fits nowhere and a null text is blank.  Rows
    without a conv_id are left out.
    """
    scratch = Scratch(spark, "conversation-repair")
    pieces = scratch.table(_inside(turns), "inside")
    return pieces.where("whole").union(_across(scratch, pieces.where("not whole")).select(pieces.columns))
