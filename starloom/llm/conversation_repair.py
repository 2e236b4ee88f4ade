"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in pairs. Repairs are deductions:
from "the first ``i`` turns are repaired and the result ends in state ``q``", together with one edit of turn ``i`` or
one inserted turn, follows the next such item. Knuth's agenda pops the lightest item first, by cost, then turns used,
then the initials of its edits, so an item is final when it is popped, and the goal's first derivation is the answer.

Of two derivations of one item that cost the same, neither one's initials can begin the other's (what is left over
would be insertions, which cost something). So appending the same edits to both keeps their order, and a long
conversation can be repaired piece by piece, carrying the best derivation of each state.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States: nothing yet, after a system, a user and an assistant turn. Roles are told by their initials.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
EXPECTED = ("user", "user", "assistant", "user")
COMPLETE, GOAL = (0, 3), 4
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"
# Turns repaired by one agenda; it bounds the memory a conversation takes.
PIECE = 512

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def fault_of(text: str, repeated: bool) -> str | None:
    """A turn's first fault: blank, duplicate or truncated."""
    body = text.rstrip(SPACE)
    return "blank" if not body else "duplicate" if repeated else None if body[-1] in ".!?" else "truncated"


def lightest(turns: list[tuple[str, str, str | None]], start: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits (cost, initials) that lead from ``start`` to each state after all turns, or to the goal."""
    agenda, final, found = [(0, 0, "", start)], set(), {}
    while agenda:
        cost, at, edits, state = heapq.heappop(agenda)
        if state == GOAL:
            return {GOAL: (cost, edits)}
        if (at, state) in final:
            continue
        final.add((at, state))
        expected = AFTER[state][EXPECTED[state][0]]
        heapq.heappush(agenda, (cost + INSERT, at, edits + "I", expected))
        if at == len(turns):
            found[state] = cost, edits
            if last and state in COMPLETE:
                heapq.heappush(agenda, (cost, at + 1, edits, GOAL))
            continue
        role, _, fault = turns[at]
        heapq.heappush(agenda, (cost + DELETE, at + 1, edits + "D", state))
        if fault in (None, "truncated"):
            kept = cost + (CUT_OFF if fault else 0)
            heapq.heappush(agenda, (kept + RELABEL, at + 1, edits + "R", expected))
            if role[:1] in AFTER[state]:
                heapq.heappush(agenda, (kept, at + 1, edits + "K", AFTER[state][role[:1]]))
    return found


def apply_edits(turns: list[tuple[str, str, str | None]], edits: str, state: int) -> Iterator[str]:
    """The repaired turns as text, each but the conversation's first after a line break."""
    rest = iter(turns)
    for edit in edits:
        role, text = EXPECTED[state], ""
        if edit != "I":
            own, text, _ = next(rest)
            if edit == "D":
                continue
            role = own if edit == "K" else role
        yield f"{chr(10) if state else ''}{role}:{text}"
        state = AFTER[state][role[0]]


@dataclass
class Conversation:
    """One conversation read in order, holding at most one piece of its turns at a time."""

    conv_id: int
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    numbers: int = 0
    initial: str | None = None
    turns: list = field(default_factory=list)
    best: dict = field(default_factory=lambda: {0: (0, "", sha256())})

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.numbers = turn, self.numbers + 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.illegal += 1
        self.initial = role[:1]
        fault = fault_of(text, repeated)
        if fault:
            self.counts[fault] += 1
        if len(self.turns) == PIECE:
            self.repair(last=False)
        self.turns.append((role, text, fault))

    def repair(self, last: bool) -> None:
        """Extend the best derivation of every state over the turns held."""
        chosen = {}
        for start, (cost, edits, _) in self.best.items():
            for state, (more, further) in lightest(self.turns, start, last).items():
                chosen[state] = min(chosen.get(state, (cost + more, edits + further, start, further)),
                                    (cost + more, edits + further, start, further))
        best = {}
        for state, (cost, edits, start, further) in chosen.items():
            digest = self.best[start][2].copy()
            for line in apply_edits(self.turns, further, start):
                digest.update(line.encode())
            best[state] = cost, edits, digest
        self.best, self.turns = best, []

    def row(self) -> tuple:
        self.repair(last=True)
        cost, edits, digest = self.best[GOAL]
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.numbers
        return (self.conv_id, gaps, *self.counts.values(), self.illegal, cost, edits, digest.hexdigest())


def repair_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations whose turns follow each other, whatever batches they come in."""
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    held = None
    for batch in batches:
        rows = []
        turns = [None if known else int(t) for t, known in zip(batch["turn"], batch["turn"].isna(), strict=True)]
        for conv_id, turn, role, text, copy in zip(
            batch["conv_id"], turns, batch["role"], batch["text"], batch["copy"], strict=True
        ):
            if held is None or held.conv_id != conv_id:
                rows += [held.row()] if held else []
                held = Conversation(conv_id)
            held.add(turn, role, text, copy > 1)
        yield pd.DataFrame(rows, columns=columns)
    if held:
        yield pd.DataFrame([held.row()], columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, the least cost of a sound structure, and the edits that reach it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by number,
    nulls first, and by role and text where a number repeats. Keeping a turn is free, another role costs 1, deleting
    2, inserting an empty turn 5; blank and repeated turns must go, and a turn that breaks off costs 5 if it stays.
    ``audit`` holds the edits' initials (Keep, Rerole, Delete, Insert), the first in the alphabet among equally cheap
    ones; ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Null roles and texts count as empty, an
    empty role cannot be kept, rows without a ``conv_id`` are left out, and an empty table gives no rows.

    The hash runs over a conversation from its first turn to its last, so each one passes through a single task. It is
    streamed there from a sort that can spill, and takes the memory of one piece and of its list of edits.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    numbered = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    return numbered.sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"
    ).mapInPandas(repair_all, SCHEMA)
