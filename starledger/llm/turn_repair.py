"""Repairing the order of speakers in damaged conversations.

A sound conversation may open with a system turn; after that, user and assistant alternate and
the assistant has the last word. Turns get lost, repeated, emptied, cut off or given to the wrong speaker.
A repair keeps, reroles, deletes or inserts turns, and the cheapest one is found by aligning the turns to
each length of the alternating pattern (Wagner-Fischer). All lengths end alike, so one table, filled from the
last turn backwards, holds them all. A quick repair gives a cost to beat, which bounds the band of
the table that can matter (Ukkonen). Of repairs that cost the same, the one whose list of edits
comes first in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPEAKERS = {"u": "user", "a": "assistant"}
IN_ORDER = {"su", "ua", "au"}
SPACE = " \t\n\v\f\r"
# The table grows with the square of a conversation's length. Longer ones are aligned to the
# pattern's two phases instead of its lengths, which finds the same repair.
LONG = 2_000
NEVER = 1 << 60
REPAIRED = "conv: long, gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, repaired: array<struct<role: string, text: string>>"


class Turn(NamedTuple):
    """What a repair depends on: the role's first letter, whether the turn must go, and what keeping it costs."""

    initial: str
    must_go: bool
    fault: int


def quick_cost(turns: Sequence[Turn]) -> int:
    """Cost of a simple repair: whatever is missing before a turn is inserted. Never under the least cost."""
    cost, expected = 0, "u"
    for turn in turns:
        if turn.must_go or turn.initial not in SPEAKERS:
            cost += DELETE
            continue
        if turn.initial != expected:
            cost += INSERT
        cost += turn.fault
        expected = "a" if turn.initial == "u" else "u"
    return min(cost + (INSERT if expected == "a" else 0), DELETE * len(turns))


def cheapest_repair(turns: Sequence[Turn]) -> tuple[int, str]:
    """Least cost, and the edits of that repair in order: D(elete), I(nsert), K(eep), R(erole)."""
    return _by_phase(turns) if len(turns) > LONG else _by_length(turns)


def _by_length(turns: Sequence[Turn]) -> tuple[int, str]:
    n, best = len(turns), quick_cost(turns)
    # rows[i][k - low[i]]: least cost of turning turns i.. into the last k speakers of "...uaua".
    low = [max(0, n - i - best // DELETE) for i in range(n + 1)]
    high = [n - i + best // INSERT for i in range(n + 1)]
    rows: list[list[int]] = [[]] * n + [[INSERT * k for k in range(high[n] + 1)]]

    def at(i: int, k: int) -> int:
        return rows[i][k - low[i]] if low[i] <= k <= high[i] else NEVER

    for i in range(n - 1, -1, -1):
        turn, row, before = turns[i], [], NEVER
        below, shift, width = rows[i + 1], low[i + 1], len(rows[i + 1])
        for k in range(low[i], high[i] + 1):
            place = k - shift
            cost = before + INSERT
            if 0 <= place < width and below[place] + DELETE < cost:
                cost = below[place] + DELETE
            if k and not turn.must_go and 0 < place <= width:
                kept = below[place - 1] + turn.fault + (0 if turn.initial == "ua"[k % 2] else REROLE)
                cost = min(cost, kept)
            row.append(cost)
            before = cost
        rows[i] = row

    def audit(i: int, k: int) -> str:
        """The first in the alphabet of the cheapest edits from turn i to the last k speakers."""
        edits = []
        while i < n or k:
            cost = at(i, k)
            if i < n and at(i + 1, k) + DELETE == cost:
                edits.append("D")
                i += 1
            elif k and at(i, k - 1) + INSERT == cost:
                edits.append("I")
                k -= 1
            else:
                edits.append("K" if turns[i].initial == "ua"[k % 2] else "R")
                i, k = i + 1, k - 1
        return "".join(edits)

    # Without a system turn every even length counts; with one, all before it goes, and a pair must follow.
    ends = [(at(0, k), 0, k, "") for k in range(low[0] + low[0] % 2, high[0] + 1, 2)]
    for i, turn in enumerate(turns[: best // DELETE + 1]):
        if turn.initial == "s" and not turn.must_go:
            start = max(2, low[i + 1] + low[i + 1] % 2)
            ends += [(DELETE * i + turn.fault + at(i + 1, k), i + 1, k, "D" * i + "K") for k in range(start, high[i + 1] + 1, 2)]
    least = min(end[0] for end in ends)
    return least, min(head + audit(i, k) for cost, i, k, head in ends if cost == least)


def _by_phase(turns: Sequence[Turn]) -> tuple[int, str]:
    """The same repair in time linear in the number of turns: of the speakers to come, only the next one is told apart."""
    # Phases: nothing said yet, a user must speak (after a system turn), the assistant is next, a pair is complete.
    START, OPENED, ANSWER, PAIRED = range(4)
    follow = {START: ("u", ANSWER), OPENED: ("u", ANSWER), ANSWER: ("a", PAIRED), PAIRED: ("u", ANSWER)}

    def moves(phase: int, turn: Turn, below: Sequence[int]) -> Iterator[tuple[int, str, int]]:
        yield below[phase] + DELETE, "D", phase
        if not turn.must_go:
            speaker, then = follow[phase]
            yield below[then] + turn.fault + (0 if turn.initial == speaker else REROLE), "K" if turn.initial == speaker else "R", then
            if phase == START and turn.initial == "s":
                yield below[OPENED] + turn.fault, "K", OPENED

    def inserted(row: list[int]) -> list[int]:
        for _ in range(2):
            row = [min(cost, row[follow[phase][1]] + INSERT) for phase, cost in enumerate(row)]
        return row

    rows = [[0, 2 * INSERT, INSERT, 0]]
    for turn in reversed(turns):
        rows.append(inserted([min(move[0] for move in moves(phase, turn, rows[-1])) for phase in range(4)]))
    rows.reverse()
    edits, i, phase = [], 0, START
    while i < len(turns) or phase in (OPENED, ANSWER):
        ways = [(letter, i + 1, then) for cost, letter, then in (moves(phase, turns[i], rows[i + 1]) if i < len(turns) else ()) if cost == rows[i][phase]]
        if rows[i][follow[phase][1]] + INSERT == rows[i][phase]:
            ways.append(("I", i, follow[phase][1]))
        letter, i, phase = min(ways)
        edits.append(letter)
    return rows[0][START], "".join(edits)


def apply_edits(rows: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``audit`` makes of ``rows``; inserted turns have no text."""
    out: list[tuple[str, str]] = []
    left = iter(rows)
    for edit in audit:
        speaker = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((speaker, ""))
            continue
        role, text = next(left)
        if edit != "D":
            out.append((role if edit == "K" else speaker, text))
    return out


def repaired(conv: int | None, rows: Sequence[tuple[int | None, str, str]]) -> dict[str, object]:
    """Figures and repaired turns of one conversation, given its (turn, role, text) rows in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), CUT_OFF if fault == "truncated" else 0))
    places = {place for place, _, _ in rows if place is not None}
    cost, audit = cheapest_repair(turns)
    return {
        "conv": conv,
        "gaps": max(places) - min(places) + 1 - len(places) if places else 0,
        **faults,
        "illegal": sum(a.initial + b.initial not in IN_ORDER for a, b in zip(turns, turns[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits([row[1:] for row in rows], audit)],
    }


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with its turns, the cheapest repair and its result.

    Returns ``id_col``; ``gaps`` (turn numbers missing between the first and the last); the turns that are ``blank``, a
    ``duplicate`` of an earlier one, or ``truncated`` (no closing mark), each counted for its first fault;
    ``illegal`` (neighbours out of order); ``cost`` and ``audit`` of the repair; and ``repaired``, the turns after it.

    Turns are taken by number, those without one first; turns of equal number by role and text. A null role or text
    stands for one blank. Rows without a conversation's id form one conversation. Rows are sorted by Spark and read as a stream; one
    conversation at a time is held in memory, as its repaired turns are one value.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, str, str]] = []
        conv: int | None = None
        for batch in batches:
            done = []
            for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and key != conv:
                    done.append(repaired(conv, held))
                    held = []
                conv = key
                held.append(tuple(row))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if held:
            yield pa.RecordBatch.from_pylist([repaired(conv, held)], schema=schema)

    whole, texts = pa.int64(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([(part.split(":")[0].strip(), whole) for part in REPAIRED.split(", ")[:7]] + [("audit", pa.string()), ("repaired", texts)])
    blank = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("place"), blank(role_col).alias("role"), blank(text_col).alias("text"))
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "place", "role", "text")
    return ordered.mapInArrow(repair, REPAIRED).withColumnRenamed("conv", id_col)
