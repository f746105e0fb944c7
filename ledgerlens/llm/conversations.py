"""Repair of damaged conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Edits keep a turn, give it the other role, delete it, or insert
an empty one. Of all cheapest ways the one whose list of edits comes first in ASCII order counts.

What follows a turn depends only on what the repaired conversation ends with so
far, one of four states. Hirschberg's method needs just two cost vectors over
these states at a time: one runs forward to the middle of a conversation and one back
from its end, they meet in the best crossing, and both halves are solved
likewise. A long conversation spans several sorted ranges of rows. Each range tells what it
costs to get from any state to any other, which fixes the states between the
ranges, and then all ranges are repaired on their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed

# What a repaired conversation ends with so far; it may stop when empty or after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
NEVER = 1 << 60
# Turns in one row of the result.
PIECE_TURNS = 1000

# As it stands in SQL text.
WHITE_SPACE = r" \t\n\u000b\u000c\r"


class Turn(NamedTuple):
    """Equal turns of a conversation. The first is `live` unless it is blank or was seen earlier."""

    conv_id: int | None
    turn: int | None
    role: str
    text: str
    copies: int
    blank: bool
    live: bool
    truncated: bool


class Piece(NamedTuple):
    """Some turns of a conversation in order, with their faults and their repair."""

    conv_id: int | None
    part: int
    piece: int
    first_turn: int | None
    last_turn: int | None
    turns: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    roles: str
    cost: int
    audit: str
    repaired: list[dict]


PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in Piece._fields[:10]]
    + [("roles", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
       ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
PIECE_DDL = ", ".join(f"{name} long" for name in Piece._fields[:10]) + (
    ", roles string, cost long, audit string, repaired array<struct<role: string, text: string>>")


def can_follow(state: int, initial: str) -> bool:
    return initial == NEXT_ROLE[state][0] or (state == EMPTY and initial == "s")


def inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """(state, cost, edits) after inserting no, one or two turns."""
    for n in range(3):
        yield state, n * INSERT, "I" * n
        state = AFTER[NEXT_ROLE[state]]


@lru_cache(maxsize=None)
def steps(turn: str) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn: the states after it, with the least (cost, edits).

    A turn is its role's initial, in upper case if its text is truncated. Edits end with the turn's own.
    """
    extra, initial, out = TRUNCATED * turn.isupper(), turn.lower(), []
    for start in STATES:
        best: dict[int, tuple[int, str]] = {}
        for state, cost, edits in inserted(start):
            role = AFTER[NEXT_ROLE[state]]
            ways = [(state, cost + DELETE, edits + "D"), (role, cost + REROLE + extra, edits + "R")]
            if can_follow(state, initial):
                ways.append((SYSTEM if initial == "s" else role, cost + KEEP + extra, edits + "K"))
            for end, total, done in ways:
                best[end] = min(best.get(end, (NEVER, "")), (total, done))
        out.append(best)
    return out


def from_state(start: int) -> list[tuple[int, int]]:
    return [(0 if state == start else NEVER, 0) for state in STATES]


def forward(turns: str, vector: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(cost, rank) of reaching each state after the turns. Of states with equal costs the lower rank has the lesser edits."""
    for turn in turns:
        ways = [(NEVER, 0, "")] * 4
        for start, (cost, rank) in enumerate(vector):
            if cost < NEVER:
                for end, (more, edits) in steps(turn)[start].items():
                    ways[end] = min(ways[end], (cost + more, rank, edits))
        vector = ranked(ways)
    return vector


def ranked(ways: list[tuple]) -> list[tuple[int, int]]:
    """(cost, rank) of each state, ranked by what follows the cost."""
    order = sorted(STATES, key=lambda state: ways[state][1:])
    return [(ways[state][0], order.index(state)) for state in STATES]


def backward(turns: str, end: int) -> list[int]:
    """Cost of getting from each state over the turns to `end`."""
    costs = [0 if state == end else NEVER for state in STATES]
    for turn in reversed(turns):
        costs = [min(more + costs[state] for state, (more, _) in ways.items()) for ways in steps(turn)]
    return costs


def best_edits(turns: str, start: int, end: int) -> str:
    """The least of the cheapest edits that lead over the turns from one state to another."""
    return (remembered_edits if len(turns) < 32 else met_edits)(turns, start, end)


def met_edits(turns: str, start: int, end: int) -> str:
    if len(turns) < 2:
        return steps(turns)[start][end][1] if turns else ""
    middle = len(turns) // 2
    left, right = forward(turns[:middle], from_state(start)), backward(turns[middle:], end)
    crossing = min(STATES, key=lambda state: (left[state][0] + right[state], left[state][1]))
    return best_edits(turns[:middle], start, crossing) + best_edits(turns[middle:], crossing, end)


remembered_edits = lru_cache(maxsize=100_000)(met_edits)


def last_state(vector: list[tuple[int, int]]) -> int:
    """The state after the last turn from which a conversation ends best."""
    return min(STATES, key=lambda state: (vector[state][0] + INSERT * len(closing(state)), vector[state][1]))


def closing(state: int) -> str:
    """The inserted turns that end a conversation."""
    return {SYSTEM: "II", USER: "I"}.get(state, "")


def letters(turns: list[Turn]) -> str:
    """The live turns, a letter each."""
    initials = [(t.role[:1] if t.role[:1] in ("s", "u", "a") else "x", t.truncated) for t in turns if t.live]
    return "".join(i.upper() if cut else i for i, cut in initials)


def repaired(turns: list[Turn], start: int, end: int, is_last: bool) -> Iterator[tuple[Turn | None, int, str, list]]:
    """(turn, cost, edits, repaired turns) for each turn, and at last for what is inserted behind all."""
    edits, state = iter(re.findall("I*[DKR]", best_edits(letters(turns), start, end))), start
    for turn in [*turns, None] if is_last else turns:
        own = closing(state) if turn is None else next(edits) if turn.live else ""
        cost, out = 0, []
        for edit in own:
            if edit == "D":
                cost += DELETE
                continue
            role = turn.role if edit == "K" else NEXT_ROLE[state]
            out.append({"role": role, "text": "" if edit == "I" else turn.text})
            cost += INSERT if edit == "I" else (KEEP if edit == "K" else REROLE) + TRUNCATED * turn.truncated
            state = SYSTEM if role[0] == "s" else AFTER[NEXT_ROLE[state]]
        more = turn.copies - turn.live if turn else 0
        yield turn, cost + DELETE * more, own + "D" * more, out


def illegal_pairs(roles: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:], strict=False)))


def pieces(turns: list[Turn], part: int, start: int, end: int, is_last: bool) -> Iterator[Piece]:
    steps_ = list(repaired(turns, start, end, is_last))
    for number, first in enumerate(range(0, len(steps_), PIECE_TURNS)):
        some = steps_[first:first + PIECE_TURNS]
        own = [turn for turn, *_ in some if turn]
        numbers = [t.turn for t in own if t.turn is not None]
        # A missing role counts as a sign that no role starts with.
        roles = "".join((t.role[:1] or "-") for t in own)
        yield Piece(
            turns[0].conv_id, part, number, min(numbers, default=None), max(numbers, default=None), len(set(numbers)),
            sum(t.copies for t in own if t.blank), sum(t.copies - t.live for t in own if not t.blank),
            sum(t.truncated for t in own if t.live), illegal_pairs(roles) + sum(t.copies - 1 for t in own),
            roles[:1] + roles[-1:], sum(cost for _, cost, *_ in some), "".join(edits for *_, edits, _ in some),
            [turn for *_, out in some for turn in out])


def in_order(batches) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    """Each conversation of a sorted range with its turns."""
    turns = (Turn(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(turns, key=lambda turn: turn.conv_id)


def sorted_turns(rows: DataFrame) -> DataFrame:
    """Equal turns as one row with their faults, in ranges sorted by conversation, turn, role and text."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = rows.select("conv_id", "turn", role, text).groupBy("conv_id", "turn", "role", "text").agg(
        F.count("*").alias("copies")).withColumn("said", F.sha2("text", 256))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    first = turns.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("said").alias("what")).agg(
        F.min(place).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("said") == F.col("what"))
    solid = F.expr(f"trim(TRAILING '{WHITE_SPACE}' FROM text)")
    return (turns.join(first, same).select(
        "conv_id", "turn", "role", "text", "copies", (solid == "").alias("blank"),
        ((solid != "") & place.eqNullSafe(F.col("first"))).alias("live"),
        (~F.substring(solid, -1, 1).isin(".", "!", "?")).alias("truncated"))
        .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
        .sortWithinPartitions("conv_id", "turn", "role", "text"))


def states_between(turns: DataFrame) -> dict[tuple[int, int | None], tuple[int, int, bool]]:
    """(state before, state after, is last) of each range's share in a conversation that spans several ranges.

    Only the first and the last conversation of a range can go on elsewhere, so this handles two rows a range.
    """

    def outer(batches):
        part, found = TaskContext.get().partitionId(), []
        for conv_id, own in in_order(batches):
            found[1:] = [(conv_id, letters(list(own)))]
        for conv_id, own in found:
            ways = [way for start in STATES for way in forward(own, from_state(start))]
            yield pa.record_batch([pa.array([v], t) for v, t in (
                (part, pa.int64()), (conv_id, pa.int64()), ([c for c, _ in ways], pa.list_(pa.int64())),
                ([r for _, r in ways], pa.list_(pa.int64())))], names=["part", "conv_id", "costs", "ranks"])

    rows = turns.mapInArrow(outer, "part long, conv_id long, costs array<long>, ranks array<long>").collect()
    shares: dict[int | None, list] = {}
    for row in sorted(rows, key=lambda row: row["part"]):
        shares.setdefault(row["conv_id"], []).append(row)
    out = {}
    for conv_id, own in shares.items():
        vector, origins = from_state(EMPTY), []
        for row in own:
            ways = [min((vector[start][0] + row["costs"][4 * start + end], vector[start][1],
                         row["ranks"][4 * start + end], start) for start in STATES) for end in STATES]
            origins.append([way[3] for way in ways])
            vector = ranked(ways)
        end = last_state(vector)
        for row, origin in zip(reversed(own), reversed(origins), strict=True):
            out[row["part"], conv_id] = (origin[end], end, row is own[-1])
            end = origin[end]
    return out


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults and repaired turns of every conversation, from rows of conv_id, turn, role and text.

    Turns are taken in order (null first), then by role and text. A turn is blank without a sign other than white
    space, else a duplicate if an earlier one has its role and text, else truncated unless it ends with
    `.`, `!` or `?`. Blank and duplicate turns are deleted. A null role or text counts as empty. Rows without a
    conv_id form one conversation.

    A conversation has one row for every 1,000 turns, and for every sorted range it lies in, ordered by part and piece;
    `conversation_reports` joins them.
    """
    turns = checkpointed(sorted_turns(rows))
    shared = turns.sparkSession.sparkContext.broadcast(states_between(turns))

    def repair(batches):
        part, ready = TaskContext.get().partitionId(), []
        for conv_id, own in in_order(batches):
            own = list(own)
            way = shared.value.get((part, conv_id)) or (
                EMPTY, last_state(forward(letters(own), from_state(EMPTY))), True)
            ready += pieces(own, part, *way)
            if len(ready) >= 500 or len(own) >= PIECE_TURNS:
                yield batch_of(ready, PIECE_SCHEMA)
                ready = []
        yield batch_of(ready, PIECE_SCHEMA)

    return turns.mapInArrow(repair, PIECE_DDL)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def conversation_reports(repairs: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, its faults, the cost and audit of its repair, and a digest.

    `repaired_sha256` is taken over the repaired turns as `role:text`, joined by line ends. A digest depends on all text
    before it, so a conversation passes through one task, piece by piece; the task holds one piece at a time.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])

    def report(own: Iterator[Piece]) -> tuple:
        digest, sums, audit, turns, first, last, role, begun = hashlib.sha256(), [0] * 5, [], 0, None, None, "", False
        for piece in own:
            lines = "\n".join(f"{turn['role']}:{turn['text']}" for turn in piece.repaired)
            digest.update(("\n" * (begun and bool(piece.repaired)) + lines).encode())
            begun = begun or bool(piece.repaired)
            joint = illegal_pairs(role + piece.roles[:1])
            counts = (piece.blank, piece.duplicate, piece.truncated, piece.illegal + joint, piece.cost)
            sums = [a + b for a, b in zip(sums, counts, strict=True)]
            audit.append(piece.audit)
            role = piece.roles[-1:] or role
            if piece.turns:
                turns += piece.turns - (last == piece.first_turn)
                first, last = piece.first_turn if first is None else first, piece.last_turn
        gaps = last - first + 1 - turns if turns else 0
        return piece.conv_id, gaps, *sums, "".join(audit), digest.hexdigest()

    def reports(batches):
        rows = (Piece(*row) for batch in batches
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        ready = []
        for _, own in groupby(rows, key=lambda piece: piece.conv_id):
            ready.append(report(own))
            if len(ready) >= 1000:
                yield batch_of(ready, schema)
                ready = []
        yield batch_of(ready, schema)

    ordered = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    return ordered.mapInArrow(reports, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema))
