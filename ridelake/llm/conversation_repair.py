"""Repair of chat conversations whose turns don't alternate as they should.

A well-formed conversation is an optional system turn followed by pairs of a user and
an assistant turn, or it is empty.  A parser for that grammar reads the turns in order
and follows all repairs side by side: keep a turn, give it another role, delete it, or
insert one.  Each way has a cost.  The open ways form a graph-structured stack; where
two of them have the same stack top, they can only go on alike, so the cheaper one
stays, and of equally cheap ones the one whose letters sort first.

A way that costs so much more than the best one that no later turn can make up for it
is given up.  What all open ways agree on is settled and leaves memory, so a
conversation of any length is read as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an unfinished turn adds to the cost if it stays.
TRUNCATED = 1
NEW_ROLES = {"u": "user", "a": "assistant"}

#: Stack tops: nothing read, the system turn, an open user turn, pairs of turns.
EMPTY, SYSTEM, USER, PAIRS = range(4)
#: The top after a role's initial was shifted and what is complete was reduced.
SHIFTED = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
COMPLETE = (EMPTY, PAIRS)
#: From any top, inserting a pair and deleting a system turn leads wherever another top could.
GIVE_UP = 2 * COSTS[INSERT] + COSTS[DELETE]

#: Adjacent roles that may follow each other, by their initials.
LEGAL = ("su", "ua", "au")
#: Turns after which settled ones leave memory.
SETTLE = 64

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Way(NamedTuple):
    """A way to repair what was read: its cost, its letters, and the turns it leaves, last first."""

    cost: int
    audit: str
    turns: tuple | None

    def then(self, action: str, turn: tuple[str, str] | None = None, extra: int = 0) -> Way:
        return Way(self.cost + COSTS[action] + extra, self.audit + action, (turn, self.turns) if turn else self.turns)


def _with_inserts(tops: dict[int, Way]) -> dict[int, Way]:
    """``tops`` and those reached by inserting turns, each with its best way."""
    best, open_ = dict(tops), list(tops)
    while open_:
        top = open_.pop()
        for initial, role in NEW_ROLES.items():
            if (after := SHIFTED.get((top, initial))) is not None:
                way = best[top].then(INSERT, (role, ""))
                if after not in best or way[:2] < best[after][:2]:
                    best[after] = way
                    open_.append(after)
    return best


class Repair:
    """One conversation, turn by turn."""

    def __init__(self) -> None:
        self.tops = {EMPTY: Way(0, "", None)}
        self.settled: list[str] = []
        self.digest, self.written, self.read = hashlib.sha256(), 0, 0
        self.counts = dict.fromkeys(COUNTS, 0)
        self.low = self.high = None
        self.distinct, self.last = 0, None

    def add(self, turn: int | None, role: str, text: str, repeated: bool, times: int) -> Iterator[tuple[str, str]]:
        """Read ``times`` equal turns; yields turns of the repaired conversation as they are settled."""
        if turn is not None and turn != self.high:
            self.low, self.high, self.distinct = turn if self.low is None else self.low, turn, self.distinct + 1
        initial, counts = role[:1], self.counts
        counts["illegal"] += times - 1 + (self.last is not None and self.last + initial not in LEGAL)
        self.last = initial
        end = text.rstrip(WHITE_SPACE)[-1:]
        deleted = times
        if not end:
            counts["blank"] += times
        else:
            counts["duplicate"] += times - (not repeated)
            if not repeated:
                deleted -= 1
                cut = end not in ".!?"
                counts["truncated"] += cut
                self._read(role, text, TRUNCATED * cut)
        if deleted:
            self.tops = {
                top: Way(way.cost + deleted * COSTS[DELETE], way.audit + DELETE * deleted, way.turns)
                for top, way in self.tops.items()
            }
        self.read += 1
        if self.read % SETTLE == 0:
            yield from self._settle()

    def _read(self, role: str, text: str, extra: int) -> None:
        after: dict[int, Way] = {}

        def reach(top: int | None, way: Way) -> None:
            if top is not None and (top not in after or way[:2] < after[top][:2]):
                after[top] = way

        for top, way in _with_inserts(self.tops).items():
            reach(top, way.then(DELETE))
            reach(SHIFTED.get((top, role[:1])), way.then(KEEP, (role, text), extra))
            for initial, new in NEW_ROLES.items():
                reach(SHIFTED.get((top, initial)), way.then(REROLE, (new, text), extra))
        limit = min(way.cost for way in after.values()) + GIVE_UP
        self.tops = {top: way for top, way in after.items() if way.cost <= limit}

    def _settle(self) -> Iterator[tuple[str, str]]:
        """Write out the turns that all open ways share."""
        shared = commonprefix([way.audit for way in self.tops.values()])
        if not shared:
            return
        # Equal letters for the same turns lead to equal results.
        count = len(shared) - shared.count(DELETE)
        first: list[tuple[str, str]] = []
        for top, way in self.tops.items():
            turns, left = [], way.turns
            while left:
                turns.append(left[0])
                left = left[1]
            turns.reverse()
            first, rest = turns[:count], None
            for turn in turns[count:]:
                rest = (turn, rest)
            self.tops[top] = Way(way.cost, way.audit[len(shared) :], rest)
        self.settled.append(shared)
        for role, text in first:
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written += 1
            yield role, text

    def finish(self) -> Iterator[tuple[str, str]]:
        """End the conversation; yields the rest of the repaired one."""
        ends = _with_inserts(self.tops)
        way = min((ends[top] for top in COMPLETE if top in ends), key=lambda way: way[:2])
        self.tops = {PAIRS: way}
        yield from self._settle()
        self.counts["cost"] = way.cost
        if self.distinct:
            self.counts["gaps"] = self.high - self.low + 1 - self.distinct

    def summary(self) -> tuple:
        return (*self.counts.values(), "".join(self.settled), self.digest.hexdigest())


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns with their number, in order; ``repeated`` if an earlier one has the same role and text."""
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    # Equal rows are counted where they are read, however many there are.
    distinct = rows.groupBy("conversation", "turn", "role", "text").agg(F.count(F.lit(1)).alias("times"))
    earlier = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return (
        distinct.withColumn("repeated", F.row_number().over(earlier) > 1)
        .repartition("conversation")
        .sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, Repair, Iterator[tuple[str, str]], bool]]:
    """For every turn and every end of a conversation: its id, its repair, settled turns, and whether it ended."""
    current, repair = None, None
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("turn", "role", "text", "repeated", "times")]
        for key, *row in zip(batch.column("conversation"), *columns):
            if repair is None or key != current:
                if repair is not None:
                    yield current, repair, repair.finish(), True
                current, repair = key, Repair()
            yield current, repair, repair.add(*row), False
    if repair is not None:
        yield current, repair, repair.finish(), True


def repaired_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: id, ``place`` from 0, role and text of every turn.

    Turns are taken by number (NULL first), then by role and text.  Turns without any
    text and repeats of an earlier role and text are deleted.  A NULL role is none that
    can be kept.  Inserted turns have an empty text.
    """
    ordered = _ordered(turns, conversation, turn, role, text)
    kind = ordered.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        place = 0
        for key, _, settled, ended in _conversations(batches):
            for new_role, new_text in settled:
                rows.append((key.as_py(), place, new_role, new_text))
                place += 1
            if ended:
                place = 0
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "place", "role", "text"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "place", "role", "text"])

    found = ordered.mapInArrow(run, f"id {kind}, place long, role string, text string")
    return found.withColumnRenamed("id", conversation)


def repair_summary(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: what is wrong with it, and how it is repaired at the least cost.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    turns are counted by their first fault; ``illegal`` counts neighbours whose roles
    may not follow each other.  ``audit`` has a letter per edit (keep, rerole, delete,
    insert), ``cost`` is their sum, and ``repaired_sha256`` is the hash of the lines
    ``role:text`` that :func:`repaired_turns` gives.  See there for the order of turns.
    """
    ordered = _ordered(turns, conversation, turn, role, text)
    kind = ordered.schema["conversation"].dataType.simpleString()
    names = ["id", *COUNTS, "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for key, repair, settled, ended in _conversations(batches):
            for _ in settled:
                pass
            if ended:
                rows.append((key.as_py(), *repair.summary()))
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    counts = ", ".join(f"{name} long" for name in COUNTS)
    found = ordered.mapInArrow(run, f"id {kind}, {counts}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("id", conversation)
