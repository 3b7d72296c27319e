"""Repair of conversations whose turns are out of order, blank, repeated or cut off.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
The cheapest edits that make it so are found by dynamic programming from the last turn back to the
first: for each place and each state of the pattern, what is the least cost of the rest?  Only
about the square root of these cost vectors is kept.  Walking forward, each block between two kept
vectors is computed again, and at every place the alphabetically first edit is taken among those
that lead to the least cost.

Edits are written as letters: `D` deletes a turn, `I` inserts an empty one, `K` keeps one and `R`
gives one the other role.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import pieces, stored

DELETE, INSERT, RENAME, TRUNCATED = 4, 3, 3, 3  # what each edit costs, and keeping a turn that is cut off

# States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # state after an inserted or renamed turn
ENDS = (START, ASSISTANT)
ROLES = ("", "system", "user", "assistant")

# A turn is one number: its role's state, plus these if it has a fault.
CUT_OFF, BLANK, REPEATED = 4, 8, 16
SPACE = " \t\n\x0b\f\r"


def _remembered(function):
    """Keep all results; unlike those of functools, such a function can be sent to tasks by value."""
    known = {}

    def call(*arguments):
        if arguments not in known:
            known[arguments] = function(*arguments)
        return known[arguments]

    return call


def _inserted(costs: list[float]) -> tuple[float, ...]:
    """Let turns be inserted before going on; three are enough to reach every state."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


LAST = _inserted([0 if q in ENDS else inf for q in range(4)])


def _kept(turn: int, state: int) -> int | None:
    """State after keeping a turn as it is, None if it doesn't fit."""
    role = turn & 3
    fits = state == START if role == SYSTEM else role and NEXT[state] == role
    return role if fits and turn < BLANK else None


@_remembered
def costs_before(turn: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least cost of a turn and all that follows, from each state."""
    extra = TRUNCATED if turn & CUT_OFF else 0
    costs = []
    for q in range(4):
        choices = [DELETE + after[q]]
        if turn < BLANK:
            choices.append(RENAME + extra + after[NEXT[q]])
            kept = _kept(turn, q)
            if kept is not None:
                choices.append(extra + after[kept])
        costs.append(min(choices))
    return _inserted(costs)


@_remembered
def first_edits(turn: int, after: tuple[float, ...], state: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and with this turn, and the state they lead to."""
    costs, extra, edits = costs_before(turn, after), TRUNCATED if turn & CUT_OFF else 0, ""
    while True:
        rest = costs[state]
        if rest == DELETE + after[state]:
            return edits + "D", state
        if rest == INSERT + costs[NEXT[state]]:
            edits, state = edits + "I", NEXT[state]
            continue
        kept = _kept(turn, state)
        if kept is not None and rest == extra + after[kept]:
            return edits + "K", kept
        return edits + "R", NEXT[state]


def _back(turn: int, after: tuple[float, ...]) -> tuple[tuple[float, ...], float]:
    """Costs before a turn less the least of them, so that few different vectors occur."""
    costs = costs_before(turn, after)
    least = min(costs)
    return tuple(c - least for c in costs), least


def cheapest_edits(turns: bytes | bytearray) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the alphabetically first edits of that cost."""
    step = isqrt(len(turns)) + 1
    vector, total, kept = LAST, 0.0, {}
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % step == 0 or i + 1 == len(turns):
            kept[i + 1] = vector
        vector, least = _back(turns[i], vector)
        total += least
    edits, state = [], START
    for low in range(0, len(turns), step):
        high = min(low + step, len(turns))
        block = [kept[high]]
        for i in range(high - 1, low, -1):
            block.append(_back(turns[i], block[-1])[0])
        for i in range(low, high):
            found, state = first_edits(turns[i], block[high - 1 - i], state)
            edits.append(found)
    while state not in ENDS:
        edits.append("I")
        state = NEXT[state]
    return int(total + vector[START]), "".join(edits)


def _runs(ids: pa.Array) -> Iterator[tuple[object, int, int]]:
    """Each stretch of equal ids with its first row and the row after its last."""
    if len(ids):
        encoded = pc.run_end_encode(ids)
        ends = encoded.run_ends.to_pylist()
        yield from zip(encoded.values.to_pylist(), [0, *ends[:-1]], ends, strict=True)


def _illegal(turns: bytes | bytearray) -> int:
    """Neighbouring turns that can't follow each other."""
    roles = np.frombuffer(turns, np.uint8) & 3
    pairs = roles[:-1] * 4 + roles[1:]
    return int((~np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])).sum())


def _ordered(rows: DataFrame, *more: str) -> DataFrame:
    return rows.repartition("id").sortWithinPartitions("id", *more, F.asc_nulls_first("turn"), "role", "digest")


def _named(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return rows.select(F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                       F.coalesce(text, F.lit("")).alias("text")).withColumn("digest", F.md5("text"))


def plan_repairs(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost of its repair and `audit`, the edits in order.

    Turns are taken by number, null first, then by role and a digest of the text.  `blank`,
    `duplicate` (role and text seen earlier) and `truncated` (no full stop, question or
    exclamation mark at the end) count the first fault of each turn, `illegal` the neighbours that
    can't follow each other, and `gaps` the missing numbers between the first and the last turn.
    Blank and repeated turns are always deleted.  Null roles and texts count as empty; rows without a
    conversation id form one conversation; an empty table gives an empty result.

    Texts are not moved: a task gets one short row per turn and keeps one byte of it.
    """
    named = _named(rows, conversation, turn, role, text)
    end = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    short = named.select(
        "id", "turn", "role", "digest", (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
        + F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(CUT_OFF)).alias("kind"))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    kinds = short.repartition("id").select(
        "id", "turn", "role", "digest", F.when(earlier & (F.col("kind") < BLANK), F.col("kind") % CUT_OFF + REPEATED).otherwise(F.col("kind")).alias("kind"))
    ordered = kinds.sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "digest").select("id", "turn", F.col("kind").cast("int"))
    id_type = named.schema["id"].dataType.simpleString()
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def finished(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        lines = []
        for key, turns, low, high, numbers in found:
            faults = [sum(t & fault > 0 for t in turns) for fault in (BLANK, REPEATED, CUT_OFF)]
            lines.append((key, high - low + 1 - numbers if numbers else 0, *faults, _illegal(turns), *cheapest_edits(turns)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            list(zip(*lines, strict=True)) or [[]] * 8, [kind, *[pa.int64()] * 6, pa.string()], strict=True)], names)

    def run(batches):
        open_: list | None = None  # id, turns so far, first, last and number of different turn numbers
        kind = pa.null()
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            codes = batch.column(2).to_numpy().astype(np.uint8)
            for key, low, high in _runs(batch.column(0)):
                if open_ is None or open_[0] != key:
                    if open_:
                        done.append(tuple(open_))
                    open_ = [key, bytearray(), None, None, 0]
                open_[1] += codes[low:high].tobytes()
                numbers = batch.column(1).slice(low, high - low).drop_null().to_numpy()
                if len(numbers):
                    open_[4] += int((np.diff(numbers) != 0).sum()) + (open_[3] != numbers[0])
                    open_[2] = int(numbers[0]) if open_[2] is None else open_[2]
                    open_[3] = int(numbers[-1])
            yield finished(done, kind)
        if open_:
            yield finished([tuple(open_)], kind)

    return ordered.mapInArrow(run, f"id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                   "audit string").withColumnRenamed("id", conversation)


def repaired_turns(rows: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per edit of `plans`: conversation, `place` from 0, `edit`, and the turn's role and text after it.

    Deleted turns are listed with their old role and text.  Each conversation's edits stand together
    and in order.  Its plan is sorted before its turns, so a task reads both in one pass and keeps no text.
    """
    named = _named(rows, conversation, turn, role, text)
    marks = plans.select(F.col(conversation).alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("row"))
    ordered = _ordered(named.withColumn("row", F.lit(1)).unionByName(marks), "row").select("id", "row", "role", "text")
    id_type = named.schema["id"].dataType.simpleString()

    def run(batches):
        audit, at, left, state, place = "", 0, 0, START, 0
        for whole in batches:
            for batch in pieces(whole, "text"):
                source, places, edits, roles = [], [], [], []
                old = batch.column(2).to_pylist()
                for i, is_turn in enumerate(batch.column(1).to_pylist()):
                    if not is_turn:
                        audit, at, state, place = batch.column(3)[i].as_py(), 0, START, 0
                        left = len(audit) - audit.count("I")
                        continue
                    left -= 1
                    open_ = True
                    while open_ or (not left and at < len(audit)):
                        edit = audit[at]
                        if edit != "D":
                            state = "_sua".index(old[i][0]) if edit == "K" else NEXT[state]
                        source.append((i, edit != "I"))
                        places.append(place)
                        edits.append(edit)
                        roles.append(old[i] if edit in "DK" else ROLES[state])
                        at, place, open_ = at + 1, place + 1, open_ and edit == "I"
                rows_, real = (np.array(c, t) for c, t in zip(zip(*source, strict=True), (np.int64, bool), strict=True)) if source else (
                    np.zeros(0, np.int64), np.zeros(0, bool))
                texts = pc.if_else(pa.array(real), batch.column(3).take(pa.array(rows_)), "")
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows_)), pa.array(places, pa.int64()),
                                                  pa.array(edits, pa.string()), pa.array(roles, pa.string()), texts],
                                                 ["id", "place", "edit", "role", "text"])

    return ordered.mapInArrow(run, f"id {id_type}, place long, edit string, role string, text string").withColumnRenamed("id", conversation)


def repair_report(rows: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cost and edits of each conversation, and the digest of its repaired turns as `role:text` lines.

    `conversations` may list ids that have no turns left; they get zeros, no edits and the digest of nothing.
    """
    plans = stored(plan_repairs(rows, conversation, turn, role, text), "repairs")
    edits = repaired_turns(rows, plans, conversation, turn, role, text).select(conversation, "edit", "role", "text")
    id_type = edits.schema[conversation].dataType.simpleString()

    def digests(batches):
        known, digest, empty, kind = False, hashlib.sha256(), True, pa.null()
        key, done = None, []

        def flushed():
            ids, values = zip(*done, strict=True) if done else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(values, pa.string())], ["of", "repaired_sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for owner, low, high in _runs(batch.column(0)):
                if not known or owner != key:
                    if known:
                        done.append((key, digest.hexdigest()))
                    known, key, digest, empty = True, owner, hashlib.sha256(), True
                for edit, name, words in zip(*(batch.column(c).slice(low, high - low).to_pylist() for c in (1, 2, 3)), strict=True):
                    if edit != "D":
                        digest.update(f"{'' if empty else chr(10)}{name}:{words}".encode("utf-8", "surrogatepass"))
                        empty = False
            yield flushed()
            done = []
        if known:
            done.append((key, digest.hexdigest()))
            yield flushed()

    found = edits.mapInArrow(digests, f"of {id_type}, repaired_sha256 string")
    report = plans.join(found, F.col(conversation).eqNullSafe(F.col("of"))).drop("of")
    if conversations is None:
        return report
    every = conversations.select(F.col(conversation).alias("every")).distinct()
    joined = every.join(report, F.col("every").eqNullSafe(F.col(conversation)), "left").drop(conversation).withColumnRenamed("every", conversation)
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.fillna({**dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0), **nothing})
