"""Quality rules: measures against plain counting, and the order of the cascade."""

from __future__ import annotations

import random
import re
from collections import Counter
from time import sleep

from pyspark.sql import functions as F

from memberflow.llm.quality_rules import RULES, Cascade, Rule, Text, drop_rule_breakers, measured, rule_report
from memberflow.sources.tables import read_table


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + n for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for n in range(3)}
    lines = text.split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:n] for n, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), copies, len(repeated), failed


def test_measures_equal_plain_counts(spark):
    chance = random.Random(5)
    parts = ["a", "bb", "é", "😀x", "#", "<b>", " ", " ", "\n", "\n\n", "\t", " ", "\x1c", "\r"]
    # Made-up texts, with odd and very long ones.
    texts = [None, "", " \n ", "a " * 60_000, "same\nsame\n same\nsame"]
    texts += ["".join(chance.choices(parts, k=chance.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("clash"))
    rows = rule_report(docs).collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row in rows:
        assert tuple(row)[1:7] == plain(texts[row.doc_id])
        assert row.kept == (not any(rule.broken(Text(texts[row.doc_id])) for rule in RULES))
        assert not (row.base_failed and row.kept)
    assert rule_report(docs.limit(0)).count() == 0


def test_each_rule_rejects_its_texts_only():
    prose = [" ".join(f"word{n}{'abcdefgh'[m % 8]}" for m in range(9)) + "." for n in range(12)]
    broken = lambda text: {rule.name for rule in RULES if rule.broken(Text(text))}
    assert broken("\n".join(prose)) == set()
    assert broken("\n".join(prose[:4])) == {"under 50 words"}
    assert "over half of the words repeated" in broken("\n".join(prose[:6] * 4))
    assert broken("\n".join(x + " **" for x in prose)) == {"a symbol for every ten words"}
    assert broken("\n".join(x.replace(" ", "x" * 20 + " ") for x in prose)) == {"words too short or too long"}
    assert broken("\n".join([*prose, *["End"] * 30])) >= {"over half of the lines repeated"}
    assert broken("\n".join(x + " 12 34 56" for x in prose)) == {"over a fifth of the words without a letter"}
    assert broken("\n".join(x + ".." for x in prose)) == {"over 30 % of the lines cut off"}


def test_cascade_puts_rejections_per_second_first():
    slow = Rule("slow", lambda t: sleep(0.002) or len(t.words) > 1)
    idle, quick = Rule("idle", lambda t: sleep(0.0001) or False), Rule("quick", lambda t: len(t.words) > 1)
    cascade = Cascade([slow, idle, quick], sample=20)
    assert [cascade.keeps(Text("a b" if n % 2 else "a")) for n in range(20)] == [n % 2 == 0 for n in range(20)]
    assert [rule.name for rule in cascade.rules] == ["quick", "slow", "idle"]
    asked = []
    cascade.rules.append(Rule("last", lambda t: asked.append(t) or False))
    assert not cascade.keeps(Text("a b")) and not asked


def test_cascade_keeps_the_same_documents_after_any_sample(spark, medium_dir):
    docs, labels = read_table(spark, medium_dir, "documents"), read_table(spark, medium_dir, "labels")
    kept = {row.doc_id for row in measured(docs).where("kept").collect()}
    for sample in (0, 7):
        found = drop_rule_breakers(docs.coalesce(1), sample=sample)
        assert found.columns == docs.columns and {row.doc_id for row in found.collect()} == kept
    known = {row.doc_id: row.quality for row in labels.collect()}
    good = [doc_id in kept for doc_id, quality in known.items() if quality == 1]
    assert sum(good) > 0.9 * len(good) and not any(known.get(doc_id) == 0 for doc_id in kept)
