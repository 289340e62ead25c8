"""Repair the structure of conversations with the cheapest edits.

A conversation is well formed if it has an optional system turn and then user
and assistant turns by turns, or no turn at all. Turns can be kept, given another
role, deleted, or inserted without text; blank and repeated turns have to go, and
keeping a turn that breaks off costs extra. Of the cheapest repairs, the one whose
edits come first in the alphabet is taken.

The cheapest way on from each turn and state is found backwards. Only the costs
at every sqrt(n)-th turn are kept; those between are worked out again while the
edits are written from the front. So a conversation of n turns takes n bytes and
some sqrt(n) cost vectors, and its texts only stream past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}

#: Added when a turn that breaks off stays.
TRUNCATED_COST = 5

#: A state is the initial of the last role written; these initials may follow it. The last one can be made up.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
MADE_ROLES = {"u": "user", "a": "assistant"}

_FAULTS = (None, "truncated", "blank", "duplicate")
_BLANK = r"^[\x20\x09-\x0D]*\z"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"

Costs = dict[str, int]


def _with_inserts(costs: Costs) -> Costs:
    """Lower the costs where made-up turns lead to a cheaper state; more than two are never needed."""
    for _ in range(2):
        costs = {s: min(c, COSTS[INSERT] + costs[FOLLOWS[s][-1]]) for s, c in costs.items()}
    return costs


def _choices(code: int, state: str) -> Iterator[tuple[str, int, str]]:
    """What can be done with a turn in a state, in alphabetical order: edit, cost and next state."""
    initial, fault = "sua-"[code // len(_FAULTS)], _FAULTS[code % len(_FAULTS)]
    yield DELETE, COSTS[DELETE], state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if fault else 0
    if initial in FOLLOWS[state]:
        yield KEEP, COSTS[KEEP] + extra, initial
    yield REROLE, COSTS[REROLE] + extra, FOLLOWS[state][-1]


def _before(code: int, after: Costs) -> Costs:
    """The costs to the end from before a turn, given those from after it."""
    return _with_inserts({s: min(cost + after[to] for _, cost, to in _choices(code, s)) for s in FOLLOWS})


def cheapest_edits(codes: bytes) -> Iterator[list[tuple[str, int, str]]]:
    """For each turn, the inserts before it and its own edit, and at last the inserts at the end.

    An edit comes with its cost and the initial of the role it leaves. `codes`
    has one byte per turn: four times the place of its role's initial in "sua-",
    plus that of its fault in _FAULTS.
    """
    n = len(codes)
    step = isqrt(n) + 1
    end = _with_inserts({s: 0 if s in COMPLETE else 10**9 for s in FOLLOWS})
    checkpoints = {n: end}
    costs = end
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % step == 0:
            checkpoints[i] = costs

    state = ""
    for start in range(0, n, step):
        stop = min(start + step, n)
        block = [checkpoints[stop]]
        for i in range(stop - 1, start - 1, -1):
            block.append(_before(codes[i], block[-1]))
        for i in range(start, stop):
            here = block.pop()
            edits = []
            while not edits or edits[-1][0] == INSERT:
                made = FOLLOWS[state][-1]
                options = [(e, c, to, block[-1][to]) for e, c, to in _choices(codes[i], state)]
                options.append((INSERT, COSTS[INSERT], made, here[made]))
                edit, cost, state = next(o[:3] for o in sorted(options) if o[1] + o[3] == here[state])
                edits.append((edit, cost, state))
            yield edits
    edits = []
    while state not in COMPLETE:
        state = FOLLOWS[state][-1]
        edits.append((INSERT, COSTS[INSERT], state))
    yield edits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_pylist(kept, schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_pylist(kept, schema)


_REPAIRED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("position", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
        ("fault", pa.string()),
        ("edit", pa.string()),
        ("cost", pa.int64()),
        ("new_role", pa.string()),
    ]
)
_REPAIRED_SQL = (
    "conv_id bigint, position bigint, turn bigint, role string, text string, fault string, edit string, "
    "cost bigint, new_role string"
)

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = pa.schema(
    [("conv_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())]
)
_REPORT_SQL = f"conv_id bigint, {', '.join(f'{c} bigint' for c in _COUNTS)}, audit string, repaired_sha256 string"


def _with_faults(conversations: DataFrame) -> DataFrame:
    """Add each turn's first fault: blank, duplicate (role and text came earlier) or truncated."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(F.col("text").rlike(_BLANK), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(_ENDED), "truncated")
    )
    return conversations.withColumn("fault", fault)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn with what is wrong with it and its edit, and the turns to insert.

    `conversations` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn (nulls first), then role and text. Returns conv_id,
    position, turn, role, text, fault, edit, cost and new_role. The repaired
    conversation is its rows that have a new_role. Inserted rows have neither
    turn nor role. Null roles and texts count as empty, repeated rows are
    duplicates, and rows without a conv_id form one conversation. A
    conversation's rows pass through one task one by one, as each edit depends on
    those before.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    role = F.col("role")
    initial = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    fault = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in _FAULTS[1:]]), F.col("fault")), F.lit(0))
    code = (initial * len(_FAULTS) + fault).cast("int")
    # A conversation's codes come first, without texts; then its turns pass while the edits are written.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", F.col("fault").asc_nulls_first())
    dealt = (
        _with_faults(turns.repartition("conv_id"))
        .withColumns({"code": code, "place": F.row_number().over(order)})
        .withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("text", F.when(F.col("pass") == 1, F.col("text")))
        .sortWithinPartitions("conv_id", "pass", "place")
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), key=itemgetter("conv_id")):
                codes, edits, position = bytearray(), None, 0
                for row in rows:
                    if row["pass"] == 0:
                        codes.append(row["code"])
                        continue
                    edits = edits or cheapest_edits(bytes(codes))
                    for edit, cost, state in next(edits):
                        kept = {} if edit == INSERT else {k: row[k] for k in ("turn", "role", "text", "fault")}
                        new_role = {DELETE: None, KEEP: row["role"]}.get(edit, MADE_ROLES.get(state))
                        yield {"text": "", **kept, "conv_id": conv_id, "position": position, "edit": edit,
                               "cost": cost, "new_role": new_role}
                        position += 1
                for edit, cost, state in next(edits):
                    yield {"text": "", "conv_id": conv_id, "position": position, "edit": edit, "cost": cost,
                           "new_role": MADE_ROLES[state]}
                    position += 1

        return _batches(edited(), _REPAIRED)

    return dealt.mapInArrow(repair, _REPAIRED_SQL)


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits and a digest of the repaired turns.

    Takes the rows of `repair_conversations`. Returns conv_id, gaps (turn numbers
    that are missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbouring turns whose roles may not follow each other), cost,
    audit (the initials of all edits) and repaired_sha256 (of `role:text`, joined
    by line breaks).
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), key=itemgetter("conv_id")):
                out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
                first = last = before = None
                different, audit, digest, started = 0, [], hashlib.sha256(), False
                for row in rows:
                    audit.append(row["edit"])
                    out["cost"] += row["cost"]
                    if row["fault"]:
                        out[row["fault"]] += 1
                    if row["edit"] != INSERT:
                        initial = row["role"][:1]
                        out["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                        before = initial
                        if row["turn"] is not None and row["turn"] != last:
                            first = row["turn"] if first is None else first
                            last, different = row["turn"], different + 1
                    if row["new_role"] is not None:
                        digest.update(f"{chr(10) if started else ''}{row['new_role']}:{row['text']}".encode())
                        started = True
                out["gaps"] = last - first + 1 - different if different else 0
                yield {**out, "conv_id": conv_id, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        return _batches(reports(), _REPORT)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(report, _REPORT_SQL)
