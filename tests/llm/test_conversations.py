"""Repair of conversation structure, against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from memberflow.llm.conversation_repair import conversation_edits, repair_report, repaired_conversations
from memberflow.llm.turn_repair import Repair, Turn

SPACE = " \t\n\v\f\r"


def fault_of(role: str, text: str, seen: set) -> str | None:
    first = (role, text) not in seen
    seen.add((role, text))
    if not text.strip(SPACE):
        return "blank"
    if not first:
        return "duplicate"
    return None if text.strip(SPACE)[-1] in ".!?" else "truncated"


def cheapest(turns: list[Turn]) -> tuple[int, str, list[str]]:
    """Tries every sequence of edits with up to two insertions in a gap."""
    gaps = ["", "u", "a", "ua", "au"]
    found = []
    options = [
        [("D", "", 3)]
        + ([] if t.fault in ("blank", "duplicate") else [
            ("K", t.role[:1] or "?", t.fault == "truncated"),
            *[("R", r, 2 + (t.fault == "truncated")) for r in "ua"],
        ])
        for t in turns
    ]
    for edits in product(*options):
        for inserted in product(gaps, repeat=len(turns) + 1):
            roles = inserted[0] + "".join(e[1] + i for e, i in zip(edits, inserted[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                letters = "I" * len(inserted[0]) + "".join(e[0] + "I" * len(i) for e, i in zip(edits, inserted[1:]))
                found.append((sum(e[2] for e in edits) + 2 * sum(map(len, inserted)), letters, roles))
    return min(found)


def edited(turns: list[Turn]) -> list:
    repair = Repair()
    return [edit for turn in turns for edit in repair.add(turn)] + list(repair.end())


def test_edits_are_the_cheapest_and_first():
    chance = random.Random(3)
    # Made-up turns of every kind of fault.
    for _ in range(400):
        turns = [
            Turn(n, chance.choice(["user", "assistant", "system", "tool", ""]), "x", chance.choice([None, None, "truncated", "blank", "duplicate"]))
            for n in range(chance.randint(0, 4))
        ]
        edits = edited(turns)
        _, letters, roles = cheapest(turns)
        assert "".join(e.kind for e in edits) == letters, turns
        assert "".join(e.role[:1] for e in edits if e.role) == roles


def test_agreed_edits_are_handed_out_early():
    repair = Repair()
    for n in range(10_000):
        done = list(repair.add(Turn(n, "user" if n % 2 == 0 else "assistant", "x", None)))
        assert n < 5 or done
    # Roles that fit nowhere leave two ways open until the end.
    assert "".join(e.kind for e in edited([Turn(n, "tool", "x", None) for n in range(20_001)])) == "D" + "R" * 20_000


def test_reports_equal_plain_ones(spark):
    chance = random.Random(8)
    # Made-up conversations with nulls, repeated rows and blank texts.
    rows = [
        (c, chance.choice([None, *range(6)]), chance.choice([None, "user", "assistant", "system", "tool"]), chance.choice([None, "", "\t", "Hi", "Yes.", "No! ", "é?\n"]))
        for c in [None, *range(80)] for _ in range(chance.randint(1, 3))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("clash"))
    found = {row.conv_id: row for row in repair_report(turns).collect()}
    repaired = repaired_conversations(turns).collect()
    assert len(found) == 81
    for conversation, row in found.items():
        mine = sorted(
            ((-1 if t is None else t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conversation)
        )
        mine = [(t, " " if r is None else r, x) for t, r, x in mine]
        seen: set = set()
        given = [Turn(None if t < 0 else t, r, x, fault_of(r, x, seen)) for t, r, x in mine]
        cost, letters, _ = cheapest(given)
        numbers = {t.turn for t in given if t.turn is not None}
        faults = [t.fault for t in given]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(given, given[1:]))
        assert (row.cost, row.audit) == (cost, letters)
        lines = [f"{r.role}:{r.text}" for r in sorted((r for r in repaired if r.conv_id == conversation), key=lambda r: r.turn)]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_empty_and_very_long_conversations(spark):
    schema = "conv_id string, turn int, role string, text string"
    assert repair_report(spark.createDataFrame([], schema)).count() == 0
    turns = spark.range(20_000).select(
        F.lit("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.repeat(F.lit("word "), 20), "id", F.lit(".")).alias("text"),
    )
    row = repair_report(turns).first()
    assert (row.conv_id, row.cost, row.audit) == ("long", 0, "K" * 20_000)
    assert conversation_edits(turns).where("edit = 'K' and turn = position").count() == 20_000
