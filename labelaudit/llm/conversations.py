"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

The cheapest edits that leave ``system? (user assistant)+``, or nothing, are found
by dynamic programming over the turns. A path's weight is one integer: its high
digits are the cost, its low digits the letters of the edits in order, padded with
zeros at the end. The smallest integer is therefore the cheapest path and, of
equally cheap ones, the first in alphabetical order, and the edits are read back
from its digits.

Turns are read as a sorted stream, some at a time. What all paths still open have
in common is settled and given out at once, so a very long conversation never has
to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelaudit.llm.exact_duplicates import WHITE_SPACE

#: Turns that one round of path search takes.
TURNS_AT_ONCE = 256
#: Edits that a batch of results holds.
EDITS_AT_ONCE = 10_000

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = " DIKR"
EDIT_COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
DIGIT_BITS = 3

#: A path that costs more than this above another can't win: the other can copy its
#: edits after inserting the turn due and deleting a system turn that comes too late.
MAX_LEAD = EDIT_COST[INSERT] + EDIT_COST[DELETE]

#: What the repaired conversation holds so far: nothing, a system turn only, whole
#: exchanges, or a user turn without its answer.
NOTHING, SYSTEM, ANSWERED, ASKED = range(4)
COMPLETE = (NOTHING, ANSWERED)
#: The state after a turn of each role, by the state before it.
AFTER = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: ASKED, SYSTEM: ASKED, ANSWERED: ASKED},
    "a": {ASKED: ANSWERED},
}
#: Inserted and re-roled turns take the role that is due.
DUE = {**AFTER["u"], **AFTER["a"]}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}


class Turn(NamedTuple):
    role: str
    text: str
    fault: int


def _turn(role: str, text: str, fault: int) -> Turn:
    """A turn without the text if it has to go: only such turns can follow one another
    for long while several paths stay open."""
    return Turn(role, "" if fault in (BLANK, DUPLICATE) else text, fault)


class Edit(NamedTuple):
    """One edit and the turn as it is afterwards; a deleted turn has no role."""

    letter: str
    cost: int
    role: str | None
    text: str | None


def _edit_weights(width: int):
    """The weight that an edit adds to a path which already has ``length`` edits."""

    def added(edit: int, length: int, more: int = 0) -> int:
        return ((EDIT_COST[edit] + more) << (DIGIT_BITS * width + 2)) + (edit << DIGIT_BITS * (width - 1 - length))

    return added


def _search(turns: list[Turn], begin: dict[int, int], last: bool) -> dict[int, tuple[int, int, list[int]]]:
    """The best path through ``turns`` to each state: ``(cost above the cheapest,
    state it began in, edits)``, the paths in alphabetical order.

    ``begin`` has such a cost of each possible first state, in alphabetical
    order of the edits that led there: that order is the digit after the cost. Paths
    that have taken the same number of turns and end with a turn's edit are never one
    another's beginning, so the order of their digits stays right whatever follows.
    """
    width = 3 * len(turns) + 2
    added = _edit_weights(width)
    low = DIGIT_BITS * width
    paths = {s: ((cost << low + 2) + (order << low), 0) for order, (s, cost) in enumerate(begin.items())}

    def offer(to: dict[int, tuple[int, int]], state: int, path: tuple[int, int], edit: int, more: int = 0) -> None:
        weight, length = path
        weight += added(edit, length, more)
        if state not in to or weight < to[state][0]:
            to[state] = (weight, length + 1)

    def insert() -> None:
        # A missing question, then a missing answer; more is never cheaper.
        for state in (NOTHING, SYSTEM, ANSWERED, ASKED):
            if state in paths:
                offer(paths, DUE[state], paths[state], INSERT)

    for turn in turns:
        insert()
        after: dict[int, tuple[int, int]] = {}
        more = TRUNCATED_COST if turn.fault == TRUNCATED else 0
        for state, path in paths.items():
            offer(after, state, path, DELETE)
            if turn.fault not in (BLANK, DUPLICATE):
                offer(after, DUE[state], path, REROLE, more)
                kept = AFTER.get(turn.role[:1], {}).get(state)
                if kept is not None:
                    offer(after, kept, path, KEEP, more)
        paths = after
    if last:
        insert()
        paths = {s: p for s, p in paths.items() if s in COMPLETE}
    first, lowest = list(begin), min(weight for weight, _ in paths.values()) >> low + 2
    out = {}
    for state, (weight, length) in sorted(paths.items(), key=lambda x: x[1][0] & ((1 << low + 2) - 1)):
        cost = (weight >> low + 2) - lowest
        if cost > MAX_LEAD:
            continue
        edits = [(weight >> DIGIT_BITS * (width - 1 - i)) & 7 for i in range(length)]
        out[state] = (cost, first[(weight >> low) & 3], edits)
    return out


def _edited(turns: list[Turn], state: int, edits: list[int]) -> Iterator[Edit]:
    """Apply ``edits`` to ``turns``, beginning in ``state``."""
    rest = iter(turns)
    for edit in edits:
        turn = Turn("", "", 0) if edit == INSERT else next(rest)
        cost = EDIT_COST[edit] + (TRUNCATED_COST if turn.fault == TRUNCATED and edit != DELETE else 0)
        if edit == DELETE:
            yield Edit(LETTERS[edit], cost, None, None)
            continue
        if edit == KEEP:
            state, role = AFTER[turn.role[:1]][state], turn.role
        else:
            state = DUE[state]
            role = "user" if state == ASKED else "assistant"
        yield Edit(LETTERS[edit], cost, role, turn.text)


def cheapest_edits(turns: Iterable[Turn], at_once: int = TURNS_AT_ONCE) -> Iterator[Edit]:
    """The edits of one conversation, in order, read and given out as a stream."""
    turns = iter(turns)
    waiting: list[tuple[list[Turn], dict[int, tuple[int, int, list[int]]]]] = []
    begin = {NOTHING: 0}
    part = list(islice(turns, at_once))
    while part:
        following = list(islice(turns, at_once))
        found = _search(part, begin, last=not following)
        waiting.append((part, found))
        if following:
            ends = set(found)
        else:
            ends = {min(found, key=lambda s: found[s][0])}  # the first of equal costs
        # Go back to where all open paths meet; what lies before is settled.
        settled = len(waiting)
        while settled and len(ends) > 1:
            settled -= 1
            ends = {waiting[settled][1][s][1] for s in ends}
        state, chosen = ends.pop(), []
        for done, paths in reversed(waiting[:settled]):
            _, before, edits = paths[state]
            chosen.append((done, before, edits))
            state = before
        for done, before, edits in reversed(chosen):
            yield from _edited(done, before, edits)
        waiting = waiting[settled:]
        begin = {s: cost for s, (cost, _, _) in found.items()}
        part = following


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation whole and in order in one
    partition; one shuffle serves both the search for repeats and the order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        text.alias("text"),
    ).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(ending == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED)
    )
    return (
        rows.withColumn("copy", copy)
        .select("conv_id", "turn", "role", "text", F.coalesce(fault, F.lit(0)).alias("fault"))
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, edit, role, text)``: every edit of every conversation of
    ``turns (conv_id, turn, role, text)``, ``place`` counting from 1.

    ``edit`` is D, I, K or R (delete, insert, keep, re-role); rows with a role are the
    repaired conversation. Turns are taken by ``turn``, nulls first, ties by role and
    text. Null roles and texts count as empty. Rows without a ``conv_id`` form one
    conversation. Other columns are ignored.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (
            (conv_id, place, e.letter, e.role, e.text)
            for conv_id, rows in groupby(_rows(batches), key=itemgetter(0))
            for place, e in enumerate(cheapest_edits(_turn(*r[2:]) for r in rows), 1)
        )
        while some := list(islice(edits, EDITS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*some), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                names=["conv_id", "place", "edit", "role", "text"],
            )

    return _sorted_turns(turns).mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


class _Report:
    """Counts over a conversation's turns as they pass by."""

    def __init__(self) -> None:
        self.faults = [0, 0, 0, 0]
        self.illegal = self.distinct = 0
        self.first = self.turn = self.initial = None

    def watch(self, rows: Iterable[tuple]) -> Iterator[Turn]:
        for _, turn, role, text, fault in rows:
            self.faults[fault] += 1
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn = turn
                self.distinct += 1
            if self.initial is not None and (self.initial, role[:1]) not in LEGAL_PAIRS:
                self.illegal += 1
            self.initial = role[:1]
            yield _turn(role, text, fault)

    def gaps(self) -> int:
        return 0 if self.turn is None else min(self.turn - self.first + 1 - self.distinct, (1 << 63) - 1)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, turns by their first fault,
    neighbouring roles that must not follow each other, the cost and letters of the
    cheapest edits, and the SHA-256 of the repaired turns as lines ``role:text``.

    The turns are read as in ``repaired_turns``. ``conversations (conv_id)`` names
    conversations to report even if none of their turns is left.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
                seen, cost, letters, digest, between = _Report(), 0, [], hashlib.sha256(), b""
                for edit in cheapest_edits(seen.watch(rows)):
                    cost += edit.cost
                    letters.append(edit.letter)
                    if edit.role is not None:
                        digest.update(between + f"{edit.role}:{edit.text}".encode())
                        between = b"\n"
                counts = (*seen.faults[1:], seen.illegal, cost)
                yield (conv_id, seen.gaps(), *counts, "".join(letters), digest.hexdigest())

        rows = judged()
        types = [pa.int64()] * 7 + [pa.string()] * 2
        while some := list(islice(rows, EDITS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*some), types)],
                names=[c.split()[0] for c in REPORT.split(", ")],
            )

    found = _sorted_turns(turns).mapInArrow(report, REPORT)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    joined = every.alias("e").join(found.alias("f"), F.expr("e.conv_id <=> f.conv_id"), "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(
        "e.conv_id", *[F.coalesce(f"f.{c}", F.lit(empty.get(c, 0))).alias(c) for c in found.columns if c != "conv_id"]
    )
