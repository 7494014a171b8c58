"""Scans for secrets through a trigram inverted index.

Each rule's regular expression gives a Boolean query over trigrams.  One pass
lists for every trigram in the queries the documents that hold it; intersecting
these postings leaves a rule's candidates, and only they are searched.  Rules
without mandatory trigrams search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.llm.storage import broadcast_if_small
from memberflow.llm.trigrams import trigram_query
from memberflow.session import materialize


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if ``group`` (0: the whole match) has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 0


#: Letters without case in the first rule are those of ASCII, as in Java's expressions.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


def _occurs(query: list[list[frozenset[str]]], grams: Column) -> Column:
    """Whether a document with these trigrams meets a query."""
    holds = lambda needed: reduce(Column.__and__, (F.array_contains(grams, gram) for gram in sorted(needed)))
    return reduce(Column.__and__, (reduce(Column.__or__, map(holds, condition)) for condition in query))


def _matches(docs: DataFrame, rule: Rule) -> DataFrame:
    """``(doc_id, text_key, kind, number, gap, length, counts)`` for each match, in order, with the text before it."""
    pattern, text = F.lit(rule.pattern), F.col("text")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length),
        F.transform(found, F.length),
        F.transform(tested, lambda x: F.length(x) >= rule.length),
    ).cast("array<struct<gap:int,length:int,counts:boolean>>")
    listed = docs.select("doc_id", "text_key", F.posexplode(matches).alias("number", "match"))
    return listed.where("match.length is not null").select("doc_id", "text_key", F.lit(rule.kind).alias("kind"), "number", "match.*")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, spans)``, one row for each row of ``docs``.

    ``spans`` lists the matches as structs of ``start``, ``kind_order`` (the
    rule's place in ``rules``), ``kind`` and ``end``, sorted; places count
    characters from 0 and ``end`` is exclusive.  Matches of one rule do not
    overlap, and one that is too short still takes its text.  A null text is
    empty, and rows that are copies of each other get equal results.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({gram for query in queries.values() for condition in query for needed in condition for gram in needed})
    small = F.lower("text")
    held = F.array_compact(F.array(*(F.when(F.contains(small, F.lit(gram)), F.lit(gram)) for gram in grams))) if grams else F.array().cast("array<string>")
    index = materialize(docs.select("doc_id", "text_key", held.alias("grams")), "index")
    postings = index.select(F.explode("grams").alias("gram"), "doc_id", "text_key")
    joint = postings.groupBy("doc_id", "text_key").agg(F.collect_set("gram").alias("grams"))

    parts = []
    for rule, query in queries.items():
        texts = docs
        if query:
            candidates = materialize(joint.where(_occurs(query, F.col("grams"))).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "candidates")
            same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
            texts = docs.join(broadcast_if_small(candidates), same, "left_semi")
        parts.append(_matches(texts.where(F.col("text").rlike(rule.pattern)), rule))
    matches = materialize(reduce(DataFrame.union, parts).distinct(), "matches")

    order = F.array_position(F.array(*(F.lit(rule.kind) for rule in rules)), F.col("kind"))
    before = Window.partitionBy("doc_id", "text_key", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    placed = matches.withColumn("end", end).where("counts")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), order.alias("kind_order"), "kind", "end")
    spans = placed.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    spans = materialize(spans, "spans")
    same = F.col("text_key").eqNullSafe(F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return index.join(spans, same, "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)`` with spans as ``kind:start:end``, joined by commas."""
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *(count(rule.kind) for rule in RULES), F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))
