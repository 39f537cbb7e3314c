"""Repairing the structure of logged conversations at the least cost.

A sound conversation may open with a system turn and then alternates user and
assistant turns, ending with the assistant.  Logs lose turns, hold them twice,
cut them off or name the wrong role.  Each turn is kept, given another role or
deleted, and missing ones are inserted, so that the edits cost least.

The roles written so far leave the conversation in one of four states, so the
cheapest way to any point is a vector of four costs.  As in Hirschberg's
method, a forward vector from the beginning and a backward vector from the end
meet in the middle, the best state to cross there splits the problem in two,
and each half is solved alike in linear space.  Of equally cheap edits those
win whose letters come first in ASCII order.  For that, the forward vector
also ranks the states by the letters of the way there.

A conversation of any length is cut into blocks of bounded size.  Each block
is reduced to its costs between any two states, the crossings between blocks
follow from these, and then all blocks are solved on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import checkpoint_root

BLOCK_BITS = 12
STATES = range(4)
START, SYSTEM, USER, ASSISTANT = STATES
FAR = 1 << 60

# Costs of the edits; a cut-off turn that stays adds one.
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1

_AFTER_INSERT = (USER, USER, ASSISTANT, USER)
_INSERTS_TO_END = (0, 2, 1, 0)
_INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}

WORD = r"[^\x20\x09-\x0D]"


def _keep(state: int, initial: str) -> int | None:
    """The state after a turn with this role, if the role may follow."""
    if initial == "s" and state == START:
        return SYSTEM
    if initial == "u" and state != USER:
        return USER
    return ASSISTANT if initial == "a" and state == USER else None


def _steps(code: str) -> list[list[tuple[int, int, str]]]:
    """From each state, the (state after, cost, letters) of every useful way past a turn.

    ``code`` is the initial of its role, in upper case if the turn is cut
    off, or ``-`` if it must go.  An insertion before a deletion is left out:
    after it, it costs the same and its letters come first.
    """
    found = []
    for state in STATES:
        best = {state: (DELETE, "D")}
        for before, reached, letters in ((0, state, ""), (INSERT, _AFTER_INSERT[state], "I")):
            kept = _keep(reached, code.lower())
            stays = before + (CUT_OFF if code.isupper() else 0)
            ways = [(kept, stays, letters + "K")] if kept is not None else []
            ways.append((_AFTER_INSERT[reached], stays + REROLE, letters + "R"))
            for after, cost, way in ways if code != "-" else []:
                best[after] = min(best.get(after, (FAR, "")), (cost, way))
        found.append([(after, *way) for after, way in best.items()])
    return found


_STEPS = {code: _steps(code) for code in "suaoSUAO-"}


def _forward(codes: str, enter: int) -> tuple[list[int], list[int]]:
    """Least cost from one state to each, and the order of the letters of these ways."""
    cost, rank = [FAR] * 4, [4] * 4
    cost[enter], rank[enter] = 0, 0
    for code in codes:
        steps = _STEPS[code]
        best = [(FAR, 4, "")] * 4
        for state in STATES:
            if cost[state] < FAR:
                for after, more, letters in steps[state]:
                    best[after] = min(best[after], (cost[state] + more, rank[state], letters))
        cost = [b[0] for b in best]
        # Ways past the same turns never begin with one another, so the earlier letters decide.
        order = sorted(STATES, key=lambda s: best[s][1:])
        rank = [order.index(s) if cost[s] < FAR else 4 for s in STATES]
    return cost, rank


def _backward(codes: str, leave: int) -> list[int]:
    """Least cost from each state to one."""
    cost = [FAR] * 4
    cost[leave] = 0
    for code in reversed(codes):
        cost = [min(FAR, *(more + cost[after] for after, more, _ in ways)) for ways in _STEPS[code]]
    return cost


def _crossing(cost: list[int], rank: list[int], rest: list[int] | tuple[int, ...]) -> int:
    return min(STATES, key=lambda s: (min(FAR, cost[s] + rest[s]), rank[s]))


def _solve(codes: str, enter: int, leave: int) -> list[str]:
    """The letters of each turn's edits on the way between two states."""
    if len(codes) == 1:
        return [letters for after, _, letters in _STEPS[codes][enter] if after == leave]
    half = len(codes) // 2
    cost, rank = _forward(codes[:half], enter)
    middle = _crossing(cost, rank, _backward(codes[half:], leave))
    return _solve(codes[:half], enter, middle) + _solve(codes[half:], middle, leave)


@lru_cache(maxsize=1 << 16)
def _block_ways(codes: str) -> tuple[tuple[list[int], list[int]], ...]:
    return tuple(_forward(codes, state) for state in STATES)


def _block_crossings(blocks: list[str | tuple], enter: int, end: tuple[int, ...]) -> list[int]:
    """The state after each block on the best way, from the blocks' costs alone."""
    rest = [list(end)]
    for ways in reversed(blocks[1:]):
        rest.append([min(FAR, *(ways[s][0][t] + rest[-1][t] for t in STATES)) for s in STATES])
    states = []
    for ways in blocks:
        enter = _crossing(*ways[enter], rest.pop())
        states.append(enter)
    return states


@lru_cache(maxsize=1 << 16)
def _edit_block(codes: str, enter: int, leave: int, is_last: bool) -> tuple[list[str], list[str]]:
    """For each turn the letters of its edits, and the initials of the roles written."""
    edits = _solve(codes, enter, leave)
    if is_last:
        edits[-1] += "I" * _INSERTS_TO_END[leave]
    roles, state = [], enter
    for code, letters in zip(codes, edits):
        written = ""
        for letter in letters:
            if letter != "D":
                state = _keep(state, code.lower()) if letter == "K" else _AFTER_INSERT[state]
                written += _INITIAL[state]
        roles.append(written)
    return edits, roles


def repair(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Every turn with its fault and edits, and the turns that take its place.

    Returns ``conv_id``, ``turn``, ``role`` and ``text`` as given, ``place``
    (orders the rows of a conversation), ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or null), ``edits`` (I, D, K and R for insert, delete, keep
    and change the role) and ``repaired``, an array of (role, text).

    Turns are taken in order of their number, null first, then role and text.
    A null role or text counts as one space, and rows with a null id form one
    conversation.  Roles count by their first letter; other roles than system,
    user and assistant have to change.  A turn is blank without any character
    but white space, a duplicate if role and text occurred before, and
    truncated if its last such character is not ``.``, ``!`` or ``?``.  Other
    columns are left out, and an empty table gives an empty result.
    """
    checkpoint_root(conversations.sparkSession)
    role, text = (F.coalesce(c, F.lit(" ")) for c in (role_column, text_column))
    given = conversations.select(
        F.col(id_column).alias("conv_id"),
        F.col(turn_column).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.md5(text).alias("digest"),
    )
    # Places are dealt out by range, so that one long conversation spreads over many tasks.
    by_place = ["conv_id", "turn", "role", "digest", F.monotonically_increasing_id()]
    turns = (
        given.repartitionByRange(*by_place)
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return _with_edits(turns, _edited_blocks(_coded(turns)))


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys of which null equals null; the keys are returned once."""
    named = right.select([F.col(c).alias(f"right_{c}" if c in keys else c) for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"right_{c}")) for c in keys]
    return left.join(named, same, how).drop(*[f"right_{c}" for c in keys])


def _coded(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``fault`` and ``code`` of every turn."""
    last = F.regexp_extract("text", rf"({WORD})[\x20\x09-\x0D]*\z", 1)
    narrow = turns.select("conv_id", "place", "role", "digest", last.alias("last"))
    repeated = (
        narrow.groupBy("conv_id", "role", "digest")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial"))
    return (
        _join(narrow, repeated, ["conv_id", "role", "digest"], "left")
        .select("conv_id", "place", fault.alias("fault"), initial.alias("initial"))
        .select("conv_id", "place", "fault", F.coalesce(code, "initial").alias("code"))
    )


def _edited_blocks(coded: DataFrame) -> DataFrame:
    """``place``, ``fault``, ``edits`` and ``roles`` (initials of the roles written) of every turn."""
    blocks = (
        coded.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "fault", "code"))).alias("rows"))
        .withColumn("codes", F.array_join("rows.code", ""))
        .checkpoint(eager=True)
    )

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [[x for way in _block_ways(codes) for part in way for x in part] for codes in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ways, pa.list_(pa.int64()))], names=["conv_id", "block", "ways"])

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crossings = []
            for found in batch.column(1).to_pylist():
                ways = [[(b["ways"][i : i + 4], b["ways"][i + 4 : i + 8]) for i in range(0, 32, 8)] for b in found]
                end = tuple(n * INSERT for n in _INSERTS_TO_END)
                leave = _block_crossings(ways, START, end)
                crossings.append(
                    [{"block": b["block"], "enter": e, "leave": s, "is_last": b is found[-1]}
                     for b, e, s in zip(found, [START, *leave], leave)]
                )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(crossings, kind)], names=["conv_id", "crossings"])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_edit_block(*row) for row in zip(*(batch.column(i).to_pylist() for i in range(1, 5)))]
            lists = [pa.array([d[i] for d in done], pa.list_(pa.string())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["rows", "edits", "roles"])

    kind = pa.list_(pa.struct([("block", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32()), ("is_last", pa.bool_())]))
    id_type = blocks.schema["conv_id"].dataType.simpleString()
    ways = blocks.select("conv_id", "block", "codes").mapInArrow(reduce, f"conv_id {id_type}, block long, ways array<long>")
    chained = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
    crossed = chained.mapInArrow(
        cross, f"conv_id {id_type}, crossings array<struct<block: long, enter: int, leave: int, is_last: boolean>>"
    ).select("conv_id", F.inline("crossings"))
    both = _join(blocks, crossed, ["conv_id", "block"])
    rows_type = blocks.schema["rows"].dataType.simpleString()
    edited = both.select("rows", "codes", "enter", "leave", "is_last").mapInArrow(
        edit, f"rows {rows_type}, edits array<string>, roles array<string>"
    )
    one = F.explode(F.arrays_zip("rows", "edits", "roles")).alias("one")
    return edited.select(one).select("one.rows.place", "one.rows.fault", "one.edits", "one.roles")


def _with_edits(turns: DataFrame, edited: DataFrame) -> DataFrame:
    def written(letter: Column, i: Column) -> Column:
        # Deleted turns write no role, and if there is one, it is the first letter.
        initial = F.substring("roles", i + 1 - F.when(F.col("edits").startswith("D"), 1).otherwise(0), F.lit(1))
        name = F.when(initial == "u", "user").otherwise("assistant")
        return F.struct(
            F.when(letter == "K", F.col("role")).otherwise(name).alias("role"),
            F.when(letter == "I", "").otherwise(F.col("text")).alias("text"),
            (letter != "D").alias("stays"),
        )

    kept = F.filter(F.transform(F.split("edits", ""), written), lambda t: t["stays"])
    repaired = F.transform(kept, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.join(edited, "place").select(
        "conv_id", "turn", "role", "text", "place", "fault", "edits", repaired.alias("repaired")
    )


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Report:
    """What one conversation's turns add up to, taken in order."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.initial, self.audit, self.digest, self.is_begun = "", [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str, fault: str | None, edits: str, repaired: list[dict]) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if fault:
            self.faults[fault] += 1
        if self.audit and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        self.audit.append(edits)
        self.cost += INSERT * edits.count("I") + REROLE * edits.count("R") + DELETE * edits.count("D")
        self.cost += CUT_OFF * (fault == "truncated" and "D" not in edits)
        for line in repaired:
            self.digest.update(f"{chr(10) if self.is_begun else ''}{line['role']}:{line['text']}".encode())
            self.is_begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result: its faults, edits and digest.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the number of ``blank``, ``duplicate`` and ``truncated`` turns,
    ``illegal`` (neighbouring roles that may not follow each other), ``cost``,
    ``audit`` (all edits' letters) and ``repaired_sha256`` (of the repaired
    turns as ``role:text`` lines).  Turns stream through a task in order; of
    each it keeps only the letters.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(part.split()[0] for part in REPORT.split(", "))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, done, current, open_report = [], [], None, None
        for batch in batches:
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if open_report is None or conversation != current:
                    if open_report:
                        done.append((current, *open_report.row()))
                    current, open_report = conversation, _Report()
                open_report.add(*turn)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
                done = []
        if open_report:
            last = (current, *open_report.row())
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(last, kinds)], names=names)

    in_order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    rows = in_order.select("conv_id", "turn", "role", "fault", "edits", "repaired")
    return rows.mapInArrow(add_up, f"conv_id {id_type}, {REPORT}")
