"""Finds faults in conversations and repairs them with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. A turn may be kept, given another role or
deleted, and empty turns may be inserted. Equal consecutive turns, told apart
only by role and fault, form runs. A run takes the cost of every state to the
next run at once, by powers of its min-plus transition; then the choices are
written out turn by turn.

Texts stay out of the planning: a task holds a byte or a few numbers for each
turn of one conversation, as its audit does. Texts stream past in order.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that breaks off and is not deleted.
TRUNCATED_COST = 3
SPACES = " \t\n\x0b\x0c\r"

# A turn's symbol is 4 * role + fault.
ROLES = "sua"  # initials; other roles count as the fourth
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FORCED = (USER, USER, ASSISTANT, USER)  # the turn that a state calls for
NEVER = 1 << 60
STEP = 1024
REMEMBERED_TURNS = 64

Costs = tuple[int, ...]


class Plan(NamedTuple):
    """Counts of faults, and the edits by their initials: one letter for each turn, and I for each new one."""
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def _moves(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of a turn, in the order of the letters."""
    role, fault = divmod(symbol, 4)
    yield DELETE, COST[DELETE], state
    if fault < DUPLICATE:
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        if role + 1 == FORCED[state] or (role, state) == (0, START):
            yield KEEP, COST[KEEP] + extra, role + 1
        yield REROLE, COST[REROLE] + extra, FORCED[state]


def _inserted(costs: Costs) -> Costs:
    """``costs`` from each state if turns may be inserted first."""
    once = [min(costs[s], COST[INSERT] + costs[FORCED[s]]) for s in range(4)]
    return tuple(min(costs[s], COST[INSERT] + once[FORCED[s]]) for s in range(4))


AT_END = _inserted((0, NEVER, NEVER, 0))


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2 ** k turns of one symbol."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(NEVER, *(half[a][m] + half[m][b] for m in range(4))) for b in range(4)) for a in range(4))
    single = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, to in _moves(state, symbol):
            single[state][to] = min(cost, single[state][to])
    columns = [_inserted(tuple(row[b] for row in single)) for b in range(4)]
    return tuple(tuple(column[a] for column in columns) for a in range(4))


def _before(symbol: int, count: int, after: Costs) -> Costs:
    """Costs to the end from before ``count`` turns, given those from after them."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            step = _power(symbol, k)
            after = tuple(min(a + b for a, b in zip(row, after)) for row in step)
    return after


def plan(symbols: bytes) -> Plan:
    """The cheapest edits for turns given by their symbols; of equal costs, the least audit in ASCII order."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    ends = array("q", AT_END)
    for symbol, count in reversed(runs):
        ends.extend(_before(symbol, count, tuple(ends[-4:])))
    total, state, audit = ends[-4], START, []
    del ends[-4:]
    for symbol, count in runs:
        end = tuple(ends[-4:])
        del ends[-4:]
        while count:
            count, size = max(0, count - STEP), min(count, STEP)
            costs = [_before(symbol, count, end)]
            for _ in range(size):
                costs.append(_before(symbol, 1, costs[-1]))
            for i in range(size, 0, -1):
                state = _choose(state, symbol, costs[i], costs[i - 1], audit)
    while AT_END[state]:
        audit.append(INSERT)
        state = FORCED[state]
    faults = [symbol % 4 for symbol in symbols]
    legal = {(0, 1), (1, 2), (2, 1)}
    return Plan(faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED),
                sum((a // 4, b // 4) not in legal for a, b in zip(symbols, symbols[1:])), total, "".join(audit))


def _choose(state: int, symbol: int, here: Costs, after: Costs, audit: list[str]) -> int:
    """Appends the edits of one turn to ``audit`` and returns the state they lead to."""
    while True:
        options = {edit: to for edit, cost, to in _moves(state, symbol) if cost + after[to] == here[state]}
        if COST[INSERT] + here[FORCED[state]] == here[state]:
            options[INSERT] = None
        edit = min(options)
        audit.append(edit)
        if edit != INSERT:
            return options[edit]
        state = FORCED[state]


@lru_cache(maxsize=20_000)
def _short_plan(symbols: bytes) -> Plan:
    return plan(symbols)


ORDER = ["conv_id", "turn", "role", "_head", "_hash", "_row"]
COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them. Turns of one number go by role and by the first letters of the text."""
    text = F.coalesce("text", F.lit(""))
    return stored(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                               text.alias("text"), F.left(text, F.lit(100)).alias("_head"), F.xxhash64(text).alias("_hash"),
                               F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).alias("_ending"),
                               F.monotonically_increasing_id().alias("_row")), "turns")


def _plans(rows: DataFrame) -> DataFrame:
    """conv_id and the columns of COUNTS."""
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = rows.groupBy("conv_id", same).agg(F.min(F.struct("turn", "_row"))["_row"].alias("_row")).select(
        "_row", F.lit(True).alias("first"))
    fault = (F.when(F.col("_ending") == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.col("_ending").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    marked = rows.drop("text").join(first, "_row", "left").select(
        *ORDER, (4 * role + fault).alias("symbol"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, symbols, low, last, distinct = None, bytearray(), None, None, 0

        def close() -> None:
            found = (_short_plan if len(symbols) <= REMEMBERED_TURNS else plan)(bytes(symbols))
            done.append((current, last - low + 1 - distinct if distinct else 0, *found))

        for batch in batches:
            for conv, turn, symbol in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "symbol"))):
                if conv != current or not symbols:
                    if symbols:
                        close()
                    current, symbols, low, last, distinct = conv, bytearray(), turn, None, 0
                symbols.append(symbol)
                if turn != last:
                    low, last, distinct = turn if low is None else low, turn, distinct + 1
            if done:
                yield _batch(done, batch.schema.field("conv_id").type)
                done = []
        if symbols:
            close()
            yield _batch(done, batch.schema.field("conv_id").type)

    def _batch(found: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *map(pa.array, columns[1:])], ["conv_id", *names])

    names = [c.split()[0] for c in COUNTS.split(", ")]
    ordered = marked.repartition("conv_id").sortWithinPartitions(*ORDER)
    return ordered.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {COUNTS}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str | None, str | None, str | None]]:
    """(plan, None, None, None) for each conversation, then (None, edit, role, text) for each edit of it."""
    roles = {USER: "user", ASSISTANT: "assistant"}
    edits: Iterator[str] = iter("")
    state = START

    def insertions() -> Iterator[tuple]:
        nonlocal state
        for edit in edits:
            if edit != INSERT:
                return edit
            state = FORCED[state]
            yield None, INSERT, roles[state], ""

    for batch in batches:
        for found, role, text in zip(*(batch.column(c).to_pylist() for c in ("plan", "role", "text"))):
            if found:
                yield from insertions()
                edits, state = iter(found["audit"]), START
                yield found, None, None, None
                continue
            edit = yield from insertions()
            if edit == REROLE:
                role = roles[FORCED[state]]
            if edit != DELETE:
                state = SYSTEM if (role[:1], state) == ("s", START) else FORCED[state]
            yield None, edit, role, text
    yield from insertions()


def _with_plans(turns: DataFrame) -> DataFrame:
    """Each conversation's plan and then its turns, in order, in one partition."""
    rows = _numbered(turns)
    plans = _plans(rows).select("conv_id", F.struct("*").alias("plan"))
    both = rows.withColumn("_turns", F.lit(True)).unionByName(plans.withColumn("_turns", F.lit(False)), allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "_turns", *ORDER[1:])
            .select("plan", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place, edit, role, text: the turns of every conversation after repair, numbered from 0.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Null roles and texts count as empty, turns without a number come first,
    and repeated rows count each. Deleted turns are not returned.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        conv, place = None, 0
        for found, edit, role, text in _edited(batches):
            if found:
                conv, place = found["conv_id"], 0
            elif edit != DELETE:
                out.append({"conv_id": conv, "place": place, "edit": edit, "role": role, "text": text})
                place += 1
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out)

    return _with_plans(turns).mapInArrow(run, f"conv_id {id_type}, place long, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """A row per conversation of ``turns`` (see ``repaired_turns``): conv_id, gaps (turn numbers left out),
    turns that are blank, duplicate or truncated, illegal (neighbours whose roles do not follow each other),
    cost and audit of the repair, and repaired_sha256 of its ``role:text`` lines."""
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        report, digest, start = None, None, b""
        for found, edit, role, text in _edited(batches):
            if found:
                if report:
                    out.append(report | {"repaired_sha256": digest.hexdigest()})
                report, digest, start = found, hashlib.sha256(), b""
            elif edit != DELETE:
                digest.update(start + f"{role}:{text}".encode())
                start = b"\n"
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if report:
            yield pa.RecordBatch.from_pylist([*out, report | {"repaired_sha256": digest.hexdigest()}])

    return _with_plans(turns).mapInArrow(run, f"conv_id {id_type}, {COUNTS}, repaired_sha256 string")
