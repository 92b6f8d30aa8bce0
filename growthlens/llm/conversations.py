"""Repair of damaged conversations by the cheapest edits.

A whole conversation has an optional system turn, then user and assistant in turns, each answered.
Every turn is kept, given another role or deleted, and empty turns can be inserted. The cheapest
way follows from costs-to-go, computed from the end. They are stored for every square root of n-th
turn only; the rest is computed again, one block at a time, on the way forward. Long conversations
thus need one byte a turn, and no more than two blocks of costs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

ROLES = {"u": "user", "a": "assistant"}
# What a repaired conversation can have reached, and where a turn with each initial leads from there.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = [{"s": SYSTEM, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED}]
COMPLETE = (EMPTY, ANSWERED)

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
INITIALS = "sua"  # others count alike: no place takes them

Costs = tuple[float, float, float, float]


def _moves(initial: int, fault: int) -> list[list[tuple[str, int, int]]]:
    """(edit, cost, reached) for one turn, from each state, in the edits' alphabetical order."""
    own = INITIALS[initial] if initial < len(INITIALS) else ""
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    out = []
    for state, nexts in enumerate(NEXT):
        moves = [(DELETE, COST[DELETE], state)]
        if fault in (SOUND, TRUNCATED):
            if own in nexts:
                moves.append((KEEP, extra, nexts[own]))
            moves += [(REROLE, COST[REROLE] + extra, to) for role, to in nexts.items() if role in ROLES]
        out.append(moves)
    return out


# A turn's code is 4 times its initial plus its fault.
MOVES = [_moves(code // 4, code % 4) for code in range(4 * (len(INITIALS) + 1))]
INSERTS = [next(to for role, to in nexts.items() if role in ROLES) for nexts in NEXT]


def _with_inserts(costs: list[float]) -> Costs:
    """Costs-to-go when turns can also be inserted first; more than two in a row never pay."""
    for _ in range(2):
        costs = [min(cost, COST[INSERT] + costs[to]) for cost, to in zip(costs, INSERTS)]
    return tuple(costs)


def _before(code: int, after: Costs) -> Costs:
    return _with_inserts([min(cost + after[to] for _, cost, to in moves) for moves in MOVES[code]])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing the turns, and the alphabetically first edits that reach it."""
    n = len(codes)
    size = max(1, math.isqrt(n))
    end = _with_inserts([0 if state in COMPLETE else math.inf for state in range(len(NEXT))])
    stored, costs = {n: end}, end
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % size == 0:
            stored[i] = costs
    total, state, edits = costs[EMPTY], EMPTY, []
    for begin in range(0, n, size):
        stop = min(n, begin + size)
        block = [stored[stop]]
        for i in range(stop - 1, begin, -1):
            block.append(_before(codes[i], block[-1]))
        block.append(stored[begin])
        for i in range(begin, stop):
            here, after = block.pop(), block[-1]
            while True:
                tight = [(edit, to) for edit, cost, to in MOVES[codes[i]][state] if cost + after[to] == here[state]]
                if COST[INSERT] + here[INSERTS[state]] == here[state]:
                    tight.append((INSERT, INSERTS[state]))
                edit, state = min(tight)
                edits.append(edit)
                if edit != INSERT:
                    break
    while end[state]:
        edits.append(INSERT)
        state = INSERTS[state]
    return int(total), "".join(edits)


ORDER = ["turn", "role", "digest"]


def _turns(turns: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    digest = F.unhex(F.md5(text.cast("binary")))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), text.alias("text")
    )


def _coded(turns: DataFrame) -> DataFrame:
    """One narrow row per distinct turn: its code, how many copies it has, whether an earlier turn says the same."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    place = F.expr(f"locate(left(role, 1), '{INITIALS}')")
    initial = F.when((F.length("role") > 0) & (place > 0), place - 1).otherwise(len(INITIALS))
    facts = turns.select("conv_id", *ORDER, (4 * initial + fault).alias("code"))
    # Copies are counted before any of them moves, so a turn repeated without end stays one row.
    distinct = facts.groupBy("conv_id", *ORDER, "code").agg(F.count("*").alias("copies"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    return distinct.withColumn("seen", F.row_number().over(same) > 1)


_REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string())]
)
_REPORT_TYPE = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of rows whose last column, a text, adds up to about `most` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1])
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _report(conversation: int | None, rows: Iterator[tuple]) -> tuple:
    codes, numbers, least, most, last = bytearray(), 0, None, None, None
    for _, turn, code, copies, seen in rows:
        again = code if code % 4 == BLANK else code - code % 4 + DUPLICATE
        codes.append(again if seen else code)
        codes.extend(bytes([again]) * (copies - 1))
        if turn is not None and turn != last:
            least, most, last, numbers = turn if least is None else least, turn, turn, numbers + 1
    faults = [sum(codes.count(4 * initial + fault) for initial in range(len(INITIALS) + 1)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    initials = [INITIALS[code // 4 : code // 4 + 1] for code in range(len(MOVES))]
    illegal = sum(initials[a] + initials[b] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    gaps = most - least + 1 - numbers if numbers else 0
    return conversation, gaps, *faults, illegal, *cheapest_edits(bytes(codes))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    turns: (conv_id, turn, role, text); nulls in role and text count as one space. Turns are taken by
    `turn`, nulls first; equal ones by role and text digest. Each turn has one fault at most: blank, else
    duplicate (role and text seen earlier), else truncated (it ends in none of `.!?`). `gaps` are turn
    numbers left out, `illegal` neighbours whose roles can't follow each other. `audit` has one letter
    for each edit: Keep, Rerole, Delete, Insert. Repeated rows are duplicates; an empty table gives an
    empty result; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(_rows(batches), key=lambda row: row[0])
        yield from _in_batches((_report(key, rows) for key, rows in grouped), _REPORT)

    coded = _coded(_turns(turns)).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return coded.select("conv_id", "turn", "code", "copies", "seen").mapInArrow(run, _REPORT_TYPE)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """(role, text) of one repaired conversation; the first row brings the edits."""
    edits, state = iter(next(rows)[1]), EMPTY

    def due(state: int) -> str:
        return next(role for role in NEXT[state] if role in ROLES)

    for edit in edits:
        if edit == INSERT:
            initial, turn = due(state), ("", "")
        else:
            _, _, role, text = next(rows)
            if edit == DELETE:
                continue
            initial, turn = (role[0], (role, text)) if edit == KEEP else (due(state), ("", text))
        yield turn[0] or ROLES[initial], turn[1]
        state = NEXT[state][initial]


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of all conversations as their audits repair them.

    `audits` are those of the same turns. Inserted turns have an empty text. Rows of a conversation lie
    in one partition, in order. They pass through one at a time, so its length doesn't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(_rows(batches), key=lambda row: row[0])
        repaired = ((key, i, *turn) for key, rows in grouped for i, turn in enumerate(_repaired(rows)))
        yield from _in_batches(repaired, _REPAIRED)

    both = _turns(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(run, "conv_id long, position long, role string, text string")
