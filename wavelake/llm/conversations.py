"""Repair of chat conversations whose turns don't alternate as they should.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Rows that break this are mended by
the cheapest edits: a row is kept (K), given the role of user or assistant
(R), or deleted (D), and an empty turn may be inserted anywhere (I).

The parser is a generalised LR parser. It reads a conversation once and
follows every edit at the same time on a graph-structured stack, whose
branches share what lies below them. Branches that reach the same top state
go on alike, so only the one with the smallest (cost, edits) stays, and at
most five branches are alive however long a conversation is.

Rows without text and rows seen before in their conversation must go; rows
that break off in mid-sentence cost extra to keep. A null role or text
counts as an empty one, and a role other than system, user or assistant
can't be kept. Rows of one turn are taken by role, then text.

A conversation is read in order by one task, since a repair depends on all
rows before. The task holds no whole conversation: edits leave as soon as
all branches agree on them.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
ROWS_AT_ONCE = 2_000

# Parser states, named for what was read last.
START, SYSTEM, USER, PAIR, PAIRS, NEXT_USER, NEXT_PAIR = range(7)
SHIFT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR,
    (PAIRS, "u"): NEXT_USER, (NEXT_USER, "a"): NEXT_PAIR,
}
# Symbols that a finished rule takes off the stack; they become PAIRS.
REDUCE = {PAIR: 2, NEXT_PAIR: 3}
ACCEPTED = (START, PAIRS)


@lru_cache
def shifted(stack: tuple, initial: str) -> tuple | None:
    """The stack (state, rest) after a turn whose role starts with ``initial``, or None if it can't follow."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (PAIRS, stack)
    return stack


class Branch(NamedTuple):
    """One way to mend the rows read so far; branches compare by cost, then edits."""

    cost: int
    edits: str
    stack: tuple


def keep_cheapest(tops: dict[int, Branch], branch: Branch) -> bool:
    """Adds a branch unless its top state was reached at least as cheaply."""
    known = tops.get(branch.stack[0])
    if known is None or branch[:2] < known[:2]:
        tops[branch.stack[0]] = branch
        return True
    return False


def with_inserts(tops: dict[int, Branch]) -> dict[int, Branch]:
    """``tops`` and what they reach by inserted turns."""
    waiting = list(tops.values())
    while waiting:
        cost, edits, stack = waiting.pop()
        for initial in ROLES:
            reached = shifted(stack, initial)
            if reached and keep_cheapest(tops, new := Branch(cost + INSERT_COST, edits + "I", reached)):
                waiting.append(new)
    return tops


class Edit(NamedTuple):
    """One step of a repair; ``turn`` is null for an inserted turn."""

    edit: str
    fault: str | None
    turn: int | None
    role: str
    text: str


class Conversation:
    """The repair of one conversation, fed row by row in order."""

    def __init__(self) -> None:
        self.tops = {START: Branch(0, "", (START, None))}
        self.waiting: deque = deque()
        self.last = ""

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> list[Edit]:
        """Takes the next row; returns edits that are certain by now."""
        tops: dict[int, Branch] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for cost, edits, stack in with_inserts(self.tops).values():
            keep_cheapest(tops, Branch(cost + DELETE_COST, edits + "D", stack))
            if fault in (BLANK, DUPLICATE):
                continue
            if reached := shifted(stack, role[:1]):
                keep_cheapest(tops, Branch(cost + extra, edits + "K", reached))
            for initial in ROLES:
                if reached := shifted(stack, initial):
                    keep_cheapest(tops, Branch(cost + extra + REROLE_COST, edits + "R", reached))
        self.tops = tops
        self.waiting.append((turn, role, text, fault))
        if len(self.waiting) % 64:
            return []
        agreed = commonprefix([b.edits for b in tops.values()])
        self.tops = {s: b._replace(edits=b.edits[len(agreed):]) for s, b in tops.items()}
        return self.apply(agreed)

    def finish(self) -> tuple[int, list[Edit]]:
        """The total cost and the remaining edits."""
        best = min(b for s, b in with_inserts(self.tops).items() if s in ACCEPTED)
        return best.cost, self.apply(best.edits)

    def apply(self, edits: str) -> list[Edit]:
        out = []
        for edit in edits:
            turn, role, text, fault = (None, "", "", None) if edit == "I" else self.waiting.popleft()
            if edit in "RI":
                role = ROLES["a" if self.last == "u" else "u"]
            if edit != "D":
                self.last = role[:1]
            out.append(Edit(edit, fault, turn, role, text))
        return out


def in_order(rows: DataFrame) -> DataFrame:
    """The rows with their first ``fault``, whole conversations in each task, in order."""
    blank_free = F.rtrim("text", F.lit(SPACE))
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault: Column = (
        F.when(blank_free == "", BLANK)
        .when(F.col("_copy") > 1, DUPLICATE)
        .when(~F.right(blank_free, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    rows = rows.withColumn("_copy", copy).withColumn("fault", fault).drop("_copy")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Conversation ids with their rows (turn, role, text, fault), to be read in turn."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    ahead = next(rows, None)

    def of_one(conv_id: object) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conv_id:
            row, ahead = ahead[1:], next(rows, None)
            yield row

    while ahead is not None:
        yield ahead[0], of_one(ahead[0])


def as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of bounded length."""
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)


def _id_type(rows: DataFrame) -> tuple[str, pa.DataType]:
    """The type of ``conv_id`` for Spark and for Arrow: long for whole numbers, else string."""
    kind = dict(rows.dtypes)["conv_id"]
    return ("bigint", pa.int64()) if kind in ("bigint", "int", "smallint", "tinyint") else ("string", pa.string())


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that mend every conversation, one row for each, in order of ``step``.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.
    The rows whose ``edit`` isn't D are the repaired conversation. ``fault``
    is blank, duplicate, truncated or null. No rows give no rows.
    """
    sql_type, arrow_type = _id_type(rows)
    schema = pa.schema([("conv_id", arrow_type), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in conversations(batches):
            repair, step = Conversation(), 0
            for turn in turns:
                for edit in repair.read(*turn):
                    yield (conv_id, step, *edit)
                    step += 1
            for edit in repair.finish()[1]:
                yield (conv_id, step, *edit)
                step += 1

    ordered = in_order(rows).withColumn("conv_id", F.col("conv_id").cast(sql_type))
    return ordered.mapInArrow(
        lambda batches: as_batches(edits(batches), schema),
        f"conv_id {sql_type}, step bigint, edit string, fault string, turn bigint, role string, text string",
    )


def conversation_reports(rows: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and its repair in short.

    ``gaps`` counts turn numbers that are missing between the first and the
    last one, ``blank``, ``duplicate`` and ``truncated`` the rows with that
    fault, and ``illegal`` the neighbours whose roles can't follow each
    other. ``cost`` and ``audit`` are the repair's cost and edits, and
    ``repaired_sha256`` digests the lines ``role:text`` of the result.
    """
    sql_type, arrow_type = _id_type(rows)
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    schema = pa.schema([("conv_id", arrow_type), *[(c, pa.int64()) for c in counts],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in conversations(batches):
            repair, digest, audit = Conversation(), hashlib.sha256(), []
            found = dict.fromkeys(counts, 0)
            first = last = None
            before, lines = None, 0

            def note(edits: list[Edit]) -> None:
                nonlocal lines
                audit.append("".join(e.edit for e in edits))
                for e in edits:
                    if e.edit != "D":
                        digest.update(f"{chr(10) if lines else ''}{e.role}:{e.text}".encode())
                        lines += 1

            for turn, role, text, fault in turns:
                if fault:
                    found[fault] += 1
                if before is not None and before + role[:1] not in LEGAL_NEIGHBOURS:
                    found["illegal"] += 1
                if turn is not None and turn != last:
                    found["gaps"] += 0 if last is None else turn - last - 1
                    last = turn
                before = role[:1]
                note(repair.read(turn, role, text, fault))
            found["cost"], rest = repair.finish()
            note(rest)
            yield (conv_id, *found.values(), "".join(audit), digest.hexdigest())

    ordered = in_order(rows).withColumn("conv_id", F.col("conv_id").cast(sql_type))
    return ordered.mapInArrow(
        lambda batches: as_batches(reports(batches), schema),
        f"conv_id {sql_type}, " + ", ".join(f"{c} bigint" for c in counts) + ", audit string, repaired_sha256 string",
    )
