"""Repairing the order of roles in conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in pairs. Turns may be kept, given another role or deleted,
and empty turns inserted. The cheapest way is found by parsing: the symbols of
the grammar are pairs of positions in that pattern, (p, q) standing for turns
that lead from p to q, and (p, r) splits into (p, q) and (q, r), so the grammar
is in Chomsky normal form. Each span of turns has a cell per symbol with the
least (cost, edits); cells of one turn include all insertions beside it. Spans
of one turn are joined to spans of two, these to four and so on. As every
symbol can be split at any turn, one split per span is enough.

Spans are as long as a task's share of a conversation, which may be cut over
many tasks, and are joined across tasks in the same way.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Next position for each role initial: 0 is the start, then after the system, a user and an assistant turn.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {"u": "user", "a": "assistant"}
ENDS = (0, 3)
LEGAL = {"su", "ua", "au"}
KEEP, INSERT, REROLE, DELETE, LEFT_OPEN = 0, 2, 2, 3, 1
#: White space at which a text may end.
WHITE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")
Cells = dict[tuple[int, int], tuple[int, str]]

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
ORDER = ["conv_id", "turn", "role", "key1", "key2"]
#: Turns of one conversation that are joined to a span at once.
TURNS = 4096
SPAN = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("number", pa.int64()), ("span", pa.string())])
TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                  ("text", pa.string())])
CHECKSUM = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


class Span(NamedTuple):
    """Some turns in a row: their turn numbers, roles at both ends, faults, and cheapest edits per symbol."""

    first_turn: int | None
    last_turn: int | None
    turns: int
    first_role: str
    last_role: str
    illegal: int
    blank: int
    duplicate: int
    truncated: int
    cells: Cells


def join_cells(left: Cells, right: Cells) -> Cells:
    found: Cells = {}
    for (p, q), (cost, edits) in left.items():
        for r in range(4):
            if (more := right.get((q, r))) and ((p, r) not in found or (cost + more[0], edits + more[1]) < found[p, r]):
                found[p, r] = cost + more[0], edits + more[1]
    return found


@cache
def insertions() -> Cells:
    """The cheapest inserted turns that lead from one position to another; none where it is the same."""
    found: Cells = {(p, p): (0, "") for p in range(4)}
    one = found | {(p, steps[c]): (INSERT, "I") for p, steps in enumerate(STEPS) for c in ROLES if c in steps}
    while (longer := join_cells(found, one)) != found:
        found = longer
    return found


@cache
def turn_cells(initial: str, fault: str | None) -> Cells:
    """Cells of one turn. Blank and repeated turns have to go; a truncated one that stays costs extra."""
    edits: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        more = LEFT_OPEN * (fault == "truncated")
        for p, steps in enumerate(STEPS):
            edits |= {(p, steps[c]): (REROLE + more, "R") for c in ROLES if c in steps}
            if initial in steps:
                edits[p, steps[initial]] = KEEP + more, "K"
    return join_cells(join_cells(insertions(), edits), insertions())


def turn_span(turn: int | None, role: str, fault: str | None) -> Span:
    return Span(turn, turn, int(turn is not None), role[:1], role[:1], 0, *(int(fault == f) for f in FAULTS),
                turn_cells(role[:1], fault))


def join_spans(spans: Iterable[Span]) -> Span:
    """All spans as one, joined with their neighbours until one is left."""

    def join(a: Span, b: Span) -> Span:
        again = a.last_turn is not None and a.last_turn == b.first_turn
        return Span(b.first_turn if a.first_turn is None else a.first_turn, a.last_turn if b.last_turn is None else b.last_turn,
                    a.turns + b.turns - again, a.first_role, b.last_role,
                    a.illegal + b.illegal + (a.last_role + b.first_role not in LEGAL),
                    a.blank + b.blank, a.duplicate + b.duplicate, a.truncated + b.truncated, join_cells(a.cells, b.cells))

    spans = list(spans)
    while len(spans) > 1:
        spans = [join(*spans[k:k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0]


def pack(span: Span) -> str:
    return json.dumps([*span[:-1], [(*symbol, *cell) for symbol, cell in span.cells.items()]])


def unpack(text: str) -> Span:
    *first, cells = json.loads(text)
    return Span(*first, {(p, q): (cost, edits) for p, q, cost, edits in cells})


def report(spans: Iterable[Span]) -> tuple:
    """The values of REPORT for a whole conversation."""
    whole = join_spans(spans)
    gaps = whole.last_turn - whole.first_turn + 1 - whole.turns if whole.turns else 0
    best = min(whole.cells[0, end] for end in ENDS if (0, end) in whole.cells)
    return gaps, whole.blank, whole.duplicate, whole.truncated, whole.illegal, *best


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with all that their order depends on; of texts that is a pair of hashes."""
    known = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    return known.select("*", *[F.xxhash64(F.lit(k), "role", "text").alias(f"key{k}") for k in (1, 2)])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Turns follow each other by ``turn``, null first; equal ones by role, then by
    hashes of role and text. A null role or text counts as a space, null conv_ids
    as one conversation. A turn has one fault at most, the first of: ``blank``;
    ``duplicate``, when role and text came before; ``truncated``, when the text
    ends without ``.``, ``!`` or ``?``. ``gaps`` are missing turn numbers,
    ``illegal`` neighbours whose roles can't follow each other.

    ``audit`` has a letter per edit: K(eep), R(ole), D(elete), I(nsert); of equally
    cheap repairs it is the first in ASCII order. An empty table gives no rows.
    """
    core = F.rtrim("text", F.lit(WHITE))
    light = _ordered(turns).select(*ORDER, (core == "").alias("blank"), F.right(core, F.lit(1)).isin(*".!?").alias("closed"))
    again = F.row_number().over(Window.partitionBy("conv_id", "key1", "key2").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(~F.col("closed"), "truncated")
    placed = light.withColumn("again", again).select(*ORDER, fault.alias("fault")).repartitionByRange(
        *ORDER).sortWithinPartitions(*ORDER).select("conv_id", "turn", "role", "fault")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        spans = ((conversation, part, number, pack(join_spans(turn_span(*turn) for _, *turn in some)))
                 for conversation, own in groupby(rows, itemgetter(0))
                 for number, some in enumerate(batched(own, TURNS)))
        for some in batched(spans, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*some)], schema=SPAN)

    ordered = F.array_sort(F.collect_list(F.struct("part", "number", "span")))
    judge = F.udf(lambda spans: report(unpack(s["span"]) for s in spans), REPORT, useArrow=True)
    spans = placed.mapInArrow(parse, "conv_id long, part long, number long, span string")
    return spans.groupBy("conv_id").agg(ordered.alias("spans")).select("conv_id", judge("spans").alias("found")).select(
        "conv_id", "found.*")


def apply_edits(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that are left after the edits."""
    position = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else next(c for c in ROLES if c in STEPS[position])
        position = STEPS[position][initial]
        yield edit, role if edit == "K" else ROLES[initial], text


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns, by the ``audit`` of each conversation in ``audits``.

    Returns conv_id, ``place`` from 0, the ``edit`` that a turn owes its place to, role
    and text. The rows of a conversation lie together and in order in one
    partition; a task holds one turn at a time, however long a conversation is.
    """
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)
    # The audit comes first, then the turns that it is about.
    sent = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]).select(
        "conv_id", "audit", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        repaired = ((conversation, place, *turn) for conversation, own in groupby(rows, itemgetter(0))
                    for place, turn in enumerate(apply_edits(next(own)[1], (row[2:] for row in own))))
        for some in batched(repaired, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*some)], schema=TURN)

    return sent.mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


def checksum_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repair_conversations``, as lines of ``role:text``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for some in batched(((conversation, _sha256(own)) for conversation, own in groupby(rows, itemgetter(0))), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*some)], schema=CHECKSUM)

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")


def _sha256(turns: Iterable[tuple]) -> str:
    found = hashlib.sha256()
    for k, (_, role, text) in enumerate(turns):
        found.update(f"{chr(10) * (k > 0)}{role}:{text}".encode())
    return found.hexdigest()
