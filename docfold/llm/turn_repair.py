"""Repair the structure of conversations with the fewest edits.

A well-formed conversation has an optional system turn and then pairs of a user
and an assistant turn.  Every turn is kept (``K``), given the role that is due
(``R``) or deleted (``D``), and missing turns are inserted empty (``I``).  Each
edit has a cost; of the cheapest repairs, the one whose letters come first in
the alphabet is taken.

All rows of a conversation reach one task twice, sorted by turn: first without
their texts from the last turn to the first, then whole from the first to the
last.  On the way back the task works out what the rest of the conversation
costs from each state, and remembers per turn one small number, its best moves.
On the way forth it follows those moves and hands out the repaired turns, so it
never holds a conversation.  Remembered moves of very long ones go to a file.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: What an unfinished text costs when its turn stays.
TRUNCATED = 5
SPACES = " \t\n\x0b\x0c\r"
#: States: nothing said yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that is due, and the role of a turn that leads to a state.
DUE = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States that a kept turn leads to, by state and first letter of its role.
KEPT = {(START, "s"): SYSTEM} | {(state, ROLES[due][0]): due for state, due in enumerate(DUE)}
#: What it costs to end a conversation in each state: the missing turns.
ENDING = (0, 2 * COSTS["I"], COSTS["I"], 0)
#: Moves remembered in memory before the older ones are written to a file.
HELD = 1_000_000
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000


def best_moves(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[str, tuple[int, ...]]:
    """The best next edit in each state before a turn, and what each state then costs above the cheapest.

    ``after`` holds the costs of the states after the turn.
    """
    moves = [{"D": COSTS["D"] + cost} for cost in after]
    if fault in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        for state, move in enumerate(moves):
            move["R"] = COSTS["R"] + extra + after[DUE[state]]
            if (state, initial) in KEPT:
                move["K"] = COSTS["K"] + extra + after[KEPT[state, initial]]
    costs = [min(move.values()) for move in moves]
    for _ in range(2):  # after two inserted turns the states repeat
        costs = [min(cost, COSTS["I"] + costs[DUE[state]]) for state, cost in enumerate(costs)]
    for state, move in enumerate(moves):
        move["I"] = COSTS["I"] + costs[DUE[state]]
    best = "".join(min(edit for edit, cost in move.items() if cost == costs[state]) for state, move in enumerate(moves))
    return best, tuple(cost - min(costs) for cost in costs)


class Stack:
    """Small numbers, last in, first out; older ones go to a nameless file that ends with the task."""

    def __init__(self):
        self.top, self.file, self.blocks = array("H"), None, 0

    def push(self, number: int) -> None:
        if len(self.top) == HELD:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.blocks * HELD * self.top.itemsize)
            self.file.write(self.top.tobytes())
            self.top, self.blocks = array("H"), self.blocks + 1
        self.top.append(number)

    def pop(self) -> int:
        if not self.top:
            self.blocks -= 1
            self.file.seek(self.blocks * HELD * self.top.itemsize)
            self.top.frombytes(self.file.read(HELD * self.top.itemsize))
        return self.top.pop()


def repaired_turns(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The edits of each conversation of ``rows``, which come as the module's docstring says.

    Only a few cost patterns exist, so every step is worked out once per task.
    """
    numbers: dict[tuple, int] = {}
    steps: list[tuple] = []  # best moves, costs before the turn, fault
    for key, talk in groupby(rows, key=itemgetter(0)):
        moves, costs, state, place = Stack(), ENDING, START, 0
        for _, whole, fault, turn, role, text in talk:
            if not whole:
                known = costs, role, fault
                if known not in numbers:
                    numbers[known] = len(steps)
                    steps.append((*best_moves(*known), fault))
                moves.push(numbers[known])
                costs = steps[numbers[known]][1]
                continue
            best, _, fault = steps[moves.pop()]
            while best[state] == "I":
                state = DUE[state]
                yield key, place, "I", None, None, None, ROLES[state], ""
                place += 1
            edit, now = best[state], None
            if edit != "D":
                state = KEPT[state, role[:1]] if edit == "K" else DUE[state]
                now = role if edit == "K" else ROLES[state]
            yield key, place, edit, fault, turn, role, now, text
            place += 1
        while state in (SYSTEM, USER):
            state = DUE[state]
            yield key, place, "I", None, None, None, ROLES[state], ""
            place += 1


def in_batches(rows: Iterable[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at])
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The edits that make every conversation of ``turns`` well-formed, one row per edit.

    Returns the id column, ``place`` (0, 1, ... in each conversation), ``edit``
    (K, R, D or I), ``fault``, ``turn``, ``was`` (the role so far), ``role``
    (the role now, null if deleted) and ``text``.  Rows that are not deleted
    are the repaired conversation.  The rows of a conversation come one after
    the other, in order of ``place``.

    A turn's fault is the first that holds: ``blank`` (only white space),
    ``duplicate`` (an earlier turn says the same in the same role) or
    ``truncated`` (no full stop, exclamation or question mark at the end).
    Blank and duplicate turns are always deleted.  Roles count by their first
    letter: s, u or a.

    Turns are put in order by turn number, null first, and those with equal
    numbers by a digest of role and text.  Repeated rows are duplicates.  A
    null role or text counts as empty, and rows with a null id form one
    conversation.  Other columns are ignored.  An empty table gives an empty
    result.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))
    said = F.rtrim("text", F.lit(SPACES))
    brief = rows.select(
        "id", "turn", "digest", F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("").alias("role"),
        (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"))
    brief = brief.withColumn("copy", F.row_number().over(Window.partitionBy("id", "digest").orderBy("turn")))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("ended"), "truncated")
    none = F.lit(None).cast("string")
    both = brief.select("id", F.lit(False).alias("whole"), fault.alias("fault"), "turn", "role", none.alias("text"), "digest", "copy").union(
        rows.select("id", F.lit(True), none, "turn", "role", "text", "digest", F.lit(0)))
    back = F.when(~F.col("whole"), F.struct("turn", "digest", "copy"))
    ordered = both.repartition("id").sortWithinPartitions("id", "whole", back.desc(), "turn", "digest")

    schema = T.StructType([
        T.StructField(id_col, turns.schema[id_col].dataType), T.StructField("place", T.LongType()),
        T.StructField("edit", T.StringType()), T.StructField("fault", T.StringType()),
        T.StructField("turn", turns.schema[turn_col].dataType), *(T.StructField(n, T.StringType()) for n in ("was", "role", "text"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from in_batches(repaired_turns(rows_of(batches)), to_arrow_schema(schema), text_at=-1)

    return ordered.select("id", "whole", "fault", "turn", "role", "text").mapInArrow(run, schema)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of the edits that ``repair_conversations`` returns, read in their order.

    Columns: the id column, ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate``, ``truncated`` (turns with that
    fault), ``illegal`` (neighbouring turns whose roles don't follow each
    other), ``cost``, ``audit`` (the edits' letters) and ``repaired_sha256``
    (digest of the repaired turns as ``role:text`` lines).
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([edits.schema.fields[0], *(T.StructField(n, T.LongType()) for n in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def reports(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, talk in groupby(rows, key=itemgetter(0)):
            audit, repaired, line_end = bytearray(), hashlib.sha256(), ""
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            numbers, first, last, illegal, cost, before = 0, None, None, 0, 0, None
            for _, _, edit, fault, turn, was, role, text in talk:
                audit += edit.encode()
                cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if edit != "D":
                    repaired.update(f"{line_end}{role}:{text}".encode())
                    line_end = "\n"
                if edit == "I":
                    continue
                if fault:
                    faults[fault] += 1
                if before is not None and before + was[:1] not in ("su", "ua", "au"):
                    illegal += 1
                before = was[:1]
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            gaps = last - first + 1 - numbers if numbers else 0
            yield key, gaps, *faults.values(), illegal, cost, audit.decode(), repaired.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from in_batches(reports(rows_of(batches)), to_arrow_schema(schema), text_at=-2)

    return edits.mapInArrow(run, schema)
