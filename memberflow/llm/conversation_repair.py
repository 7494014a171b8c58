"""Repairing the structure of conversations.

Conversations come out as an optional system turn followed by pairs of a
user's and an assistant's turn, by the cheapest edits (``turn_repair``).

Columns read: ``conv_id, turn, role, text``; others are left out.  Turns are
taken by number, nulls first; equal numbers by role, then text.  A null role or
text counts as one space, and rows with a null ``conv_id`` form a conversation of
their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.llm.turn_repair import COSTS, TRUNCATED_COST, Repair, Turn

#: A character of a word, and a text that ends a sentence.
WORD = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
#: Pairs of neighbouring roles' initials that a sound conversation has.
SOUND = ("su", "ua", "au")
#: Rows handed back at once.
BATCH = 1000

EDITS = "edit string, position long, role string, text string, turn long, old_role string, fault string"
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def with_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its first ``fault``: blank, duplicate (role and text seen earlier), truncated, or null.

    Each partition holds whole conversations, one after the other and in order.
    Spark sorts them and may spill to disk, so a conversation can be of any length.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(FINISHED), "truncated")
    )
    return (
        rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
        .sortWithinPartitions(F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text", "copy").drop("copy")
    )


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of conversations that follow one another, each as a row of ``conv_id`` and ``EDITS``."""
    now, repair, position = None, None, 0

    def rows(edits):
        nonlocal position
        for edit in edits:
            source, kept = edit.source, edit.role is not None
            text = (source.text if source else "") if kept else None
            old = (source.turn, source.role, source.fault) if source else (None, None, None)
            yield (now, edit.kind, position if kept else None, edit.role, text, *old)
            position += kept

    for batch in batches:
        for conversation, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if repair is None or conversation != now:
                if repair:
                    yield from rows(repair.end())
                now, repair, position = conversation, Repair(), 0
            yield from rows(repair.add(Turn(*turn)))
    if repair:
        yield from rows(repair.end())


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of ``schema``."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _stream(turns: DataFrame, columns: str, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]) -> DataFrame:
    """Run ``rows_of`` over each partition's conversations; it gives rows of ``conv_id`` and ``columns``."""
    types = {"string": pa.string(), "long": pa.int64()}
    fields = [field.split() for field in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        key = pa.field("conv_id", first.schema.field("conv_id").type)
        schema = pa.schema([key, *[pa.field(name, types[kind]) for name, kind in fields]])

        def again():
            yield first
            yield from batches

        yield from _in_batches(rows_of(again()), schema)

    conversation = turns.schema["conv_id"].dataType.simpleString()
    return with_faults(turns).mapInArrow(run, f"conv_id {conversation}, {columns}")


def conversation_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each.

    ``edit`` is K (keep), R (change the role), D (delete) or I (insert an empty
    turn); ``position``, ``role`` and ``text`` are those of the repaired turn
    (null: deleted); ``turn``, ``old_role`` and ``fault`` those of the given one
    (null: inserted).  K costs 0, R and I 2, D 3; blank and duplicate turns have
    to be deleted, and a truncated one that stays costs 1 more.  Of equally cheap
    edits, those whose letters come first in ASCII are taken.

    A task reads one turn after the other and hands out edits as soon as they
    are certain.  It holds only turns that are still undecided.
    """
    return _stream(turns, EDITS, _edits)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns, numbered from 0: ``conv_id, turn, role, text``."""
    kept = conversation_edits(turns).where(F.col("position").isNotNull())
    return kept.select("conv_id", F.col("position").alias("turn"), "role", "text")


class _Summary:
    """Figures of one conversation, taken edit by edit."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.distinct = self.illegal = self.cost = 0
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, kind: str, position: int | None, role: str | None, text: str | None, turn: int | None, old_role: str | None, fault: str | None) -> None:
        self.audit.append(kind)
        self.cost += COSTS[kind] + (TRUNCATED_COST if fault == "truncated" and kind != "D" else 0)
        if position is not None:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        if kind == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + old_role[:1] not in SOUND:
            self.illegal += 1
        self.role = old_role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    now, summary = None, None
    for conversation, *edit in _edits(batches):
        if summary is None or conversation != now:
            if summary:
                yield now, *summary.row()
            now, summary = conversation, _Summary()
        summary.add(*edit)
    if summary:
        yield now, *summary.row()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what repairing it took.

    ``gaps`` counts turn numbers that are missing between the first and the
    last; ``illegal`` neighbouring turns whose roles don't follow each other in a
    sound conversation; ``audit`` has the letters of the edits in order, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    return _stream(turns, REPORT, _summaries)
