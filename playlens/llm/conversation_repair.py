"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation is well formed if its roles are those of (system)? (user assistant)+,
or if it is empty.  Every turn can be kept, given another role or deleted, and empty
turns can be inserted; the cheapest edits are found by dynamic programming over the
four places where such a sequence can stand.

The costs of these four places differ by little, so only a few cost vectors exist
once their lowest value is taken off.  Following Four Russians, a table holds what
each of them becomes over every possible block of turns.  A conversation is read
from its end block by block through that table; then its blocks are expanded from
the first to the last, each of them backward, and the edits read off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.textblocks import stored

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLOCK = 4

# Places in a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

# Kinds of turn: one that must go, or an initial (others are "") with or without a proper end.
KINDS = [None] + [(initial, cut) for cut in (False, True) for initial in ("s", "u", "a", "")]
MUST_GO = 0
SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}


def moves(place: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next place) of all edits of a turn of this kind, in order of the letters."""
    yield "D", DELETE, place
    if kind != MUST_GO:
        initial, cut = KINDS[kind]
        if (initial, place) in INITIALS:
            yield "K", KEEP + CUT_OFF * cut, INITIALS[initial, place]
        yield "R", REROLE + CUT_OFF * cut, FOLLOWING[place]


def with_inserts(costs: list[int]) -> list[int]:
    """Allow inserted turns before whatever the costs stand for."""
    for _ in range(len(costs)):
        costs = [min(own, INSERT + costs[FOLLOWING[place]]) for place, own in enumerate(costs)]
    return costs


class BlockTable:
    """What every cost vector becomes over one turn and over every block of turns.

    A vector holds, for each place, the cost of finishing the conversation from
    there, less the lowest of the four.
    """

    def __init__(self) -> None:
        first = tuple(with_inserts([0 if place in ENDS else 10 ** 6 for place in range(4)]))
        self.vectors = [first]
        known = {first: 0}
        steps, rises = [], []
        for vector in self.vectors:
            rows = []
            for kind in range(len(KINDS)):
                costs = with_inserts([min(cost + vector[to] for _, cost, to in moves(place, kind)) for place in range(4)])
                low = min(costs)
                found = tuple(cost - low for cost in costs)
                if found not in known:
                    known[found] = len(self.vectors)
                    self.vectors.append(found)
                rows.append((known[found], low))
            steps.append([number for number, _ in rows])
            rises.append([low for _, low in rows])
        self.steps, self.rises = steps, rises
        step, rise = np.array(steps), np.array(rises)
        to, up = step, rise
        for _ in range(BLOCK - 1):  # one more turn before the blocks known so far
            up = (up[:, None, :] + rise[to].transpose(0, 2, 1)).reshape(len(step), -1)
            to = step[to].transpose(0, 2, 1).reshape(len(step), -1)
        self.block_steps, self.block_rises = to.tolist(), up.tolist()
        self.letters = lru_cache(maxsize=1 << 16)(self.expand)

    def expand(self, after: int, turns: tuple[int, ...], place: int) -> tuple[str, int]:
        """The cheapest edits of a few turns, the first in ASCII order, and the place they lead to.

        ``after`` is the vector behind the last turn; the vectors between the turns
        are computed backward from it.
        """
        vectors = [after]
        for kind in reversed(turns):
            vectors.append(self.steps[vectors[-1]][kind])
        vectors.reverse()
        letters = []
        for k, kind in enumerate(turns):
            here, later = self.vectors[vectors[k]], self.vectors[vectors[k + 1]]
            rise = self.rises[vectors[k + 1]][kind]
            letter = ""
            while letter in ("", "I"):
                options = [("I", FOLLOWING[place])] if here[place] == INSERT + here[FOLLOWING[place]] else []
                options += [(sign, to) for sign, cost, to in moves(place, kind) if here[place] + rise == cost + later[to]]
                letter, place = min(options)
                letters.append(letter)
        return "".join(letters), place

    def repair(self, turns: bytes) -> tuple[int, str]:
        """The lowest cost of a well-formed conversation and the edits that reach it."""
        rest = len(turns) % BLOCK
        vector = total = 0
        behind = []
        for low in range(len(turns) - rest, len(turns) and -1, -BLOCK):
            behind.append(vector)
            own = turns[low:low + BLOCK]
            if len(own) == BLOCK:
                number = 0
                for kind in own:
                    number = number * len(KINDS) + kind
                total += self.block_rises[vector][number]
                vector = self.block_steps[vector][number]
            else:
                for kind in reversed(own):
                    total += self.rises[vector][kind]
                    vector = self.steps[vector][kind]
        total += self.vectors[vector][START]
        place, audit = START, []
        for low, after in zip(range(0, len(turns) + 1, BLOCK), reversed(behind)):
            letters, place = self.letters(after, tuple(turns[low:low + BLOCK]), place)
            audit.append(letters)
        while place not in ENDS:
            audit.append("I")
            place = FOLLOWING[place]
        return total, "".join(audit)


@lru_cache(maxsize=1)
def block_table() -> BlockTable:
    """The table, built once in every Python worker."""
    return BlockTable()


class _Conversation:
    """One conversation's turns as they come in: a byte and a digest for each."""

    def __init__(self) -> None:
        self.turns, self.seen = bytearray(), set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = None
        self.numbers = 0
        self.initial: str | None = None

    def add(self, turn: int | None, initial: str, end: str, digest: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if self.initial is not None and self.initial + initial not in LEGAL:
            self.illegal += 1
        self.initial = initial
        kind = MUST_GO
        if not end:
            self.blank += 1
        elif digest in self.seen:
            self.duplicate += 1
        else:
            cut = end not in ".!?"
            self.truncated += cut
            kind = KINDS.index((initial if initial in ("s", "u", "a") else "", cut))
        self.seen.add(digest)
        self.turns.append(kind)

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, *block_table().repair(bytes(self.turns)))


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
ROWS = 5_000


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(cell) for cell in row if isinstance(cell, str))
        if len(held) >= ROWS or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(own, field.type) for own, field in zip(zip(*held), schema)],
                                             schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(own, field.type) for own, field in zip(zip(*held), schema)],
                                         schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _plain(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(own)
                          for name, own in ((role_col, "role"), (text_col, "text"))))


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    A conversation's rows are read in the order of turn (nulls first), role and text.
    The first fault of a row counts: ``blank`` (nothing but white space), ``duplicate``
    (role and text came earlier) or ``truncated`` (the end is not one of ``.!?``).
    ``gaps`` is the number of missing turns between the lowest and the highest,
    ``illegal`` that of neighbours whose roles do not follow each other.

    ``audit`` has one letter for each edit, in order: Keep (costs 0), Rerole to user or
    assistant (1), Delete (2; blank and duplicate rows must go) and Insert an empty turn
    (5).  A truncated row that stays costs 5 more.  ``cost`` is their sum; of equally
    cheap audits the first in ASCII order is given.

    One row per conversation; null roles and texts count as empty, a null conversation
    as one of its own.  One task reads a conversation in order, keeping a digest and a
    byte for each row but no texts.
    """
    rows = _plain(turns, conv_col, turn_col, role_col, text_col)
    kind = rows.schema["conv"].dataType.simpleString()
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select(
        "conv", "turn", F.substring("role", 1, 1).alias("initial"),
        F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1).alias("end"),
        F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("digest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv", first.schema.field(0).type)]
                           + [(part.split()[0], pa.string() if "string" in part else pa.int64())
                              for part in RESULT.split(", ")])

        def repaired() -> Iterator[tuple]:
            for conv, own in groupby(_rows(_chain(first, batches)), key=lambda row: row[0]):
                found = _Conversation()
                for _, *cells in own:
                    found.add(*cells)
                yield conv, *found.result()

        yield from _batches(repaired(), schema)

    return ordered.mapInArrow(run, f"conv {kind}, {RESULT}").withColumnRenamed("conv", conv_col)


def _chain(first: pa.RecordBatch, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from batches


def _edited(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(letter, role, text) of the turns that a conversation has after the edits."""
    place = START
    for letter in audit:
        role, text = next(rows) if letter != "I" else ("", "")
        if letter == "D":
            continue
        place = INITIALS[role[:1], place] if letter == "K" else FOLLOWING[place]
        yield letter, role if letter == "K" else NAMES[place], text


def repair_turns(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Carry out the plans of ``plan_repairs`` on the same turns.

    Returns ``conv_col``, ``position`` from 0 on, ``edit`` (K, R or I), ``role`` and
    ``text``.  A conversation's rows leave one task in order, and only one row of it is
    held at a time.  Conversations of which nothing remains have no row.
    """
    rows = _plain(turns, conv_col, turn_col, role_col, text_col)
    heads = plans.select(F.col(conv_col).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit(0).alias("body"))
    kind = rows.schema["conv"].dataType.simpleString()
    ordered = heads.unionByName(rows.withColumn("body", F.lit(1))).repartition("conv").sortWithinPartitions(
        "conv", "body", "turn", "role", "text").select("conv", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv", first.schema.field(0).type), ("position", pa.int64()), ("edit", pa.string()),
                            ("role", pa.string()), ("text", pa.string())])

        def repaired() -> Iterator[tuple]:
            for conv, own in groupby(_rows(_chain(first, batches)), key=lambda row: row[0]):
                audit = next(own)[2]
                for position, turn in enumerate(_edited(audit, ((role, text) for _, role, text in own))):
                    yield conv, position, *turn

        yield from _batches(repaired(), schema)

    return ordered.mapInArrow(run, f"conv {kind}, position long, edit string, role string, text string") \
        .withColumnRenamed("conv", conv_col)


def repair_report(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The plan of every conversation in ``conversations`` with the digest of what it becomes.

    Adds ``repaired_sha256`` (of the repaired turns as ``role:text``, one per line) to
    the columns of ``plan_repairs``.  A conversation without turns gives zeros, an empty
    audit and the digest of nothing.
    """
    names = (conv_col, turn_col, role_col, text_col)
    plans = stored(plan_repairs(turns, *names))
    repaired = repair_turns(turns, plans, *names).select(F.col(conv_col).alias("conv"), "role", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def found() -> Iterator[tuple]:
            for conv, own in groupby(_rows(_chain(first, batches)), key=lambda row: row[0]):
                line, content = "", hashlib.sha256()
                for _, role, text in own:
                    content.update(f"{line}{role}:{text}".encode())
                    line = "\n"
                yield conv, content.hexdigest()

        yield from _batches(found(), pa.schema([("conv", first.schema.field(0).type), ("repaired_sha256", pa.string())]))

    kind = repaired.schema["conv"].dataType.simpleString()
    digests = repaired.mapInArrow(digest, f"conv {kind}, repaired_sha256 string")
    known = conversations.select(F.col(conv_col).alias("of_conv")).distinct()
    plans = plans.withColumnRenamed(conv_col, "plan_conv")
    numbers = [part.split()[0] for part in RESULT.split(", ")[:-1]]
    return known.join(plans, F.col("of_conv").eqNullSafe(F.col("plan_conv")), "left").join(
        digests, F.col("of_conv").eqNullSafe(F.col("conv")), "left").select(
        F.col("of_conv").alias(conv_col), *(F.coalesce(F.col(name), F.lit(0)).alias(name) for name in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
