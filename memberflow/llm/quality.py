"""A quality classifier for whole texts.

A factorisation machine scores hashed words, statistics of the text's
structure, and its recorded length, with all their pairwise interactions.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.factorisation import Machine, fit, sigmoid
from memberflow.llm.storage import broadcast_if_small
from memberflow.session import materialize

#: Features for words; the statistics follow.
WORDS = 1 << 14
#: Characters counted together: capitals, digits, signs that prose rarely has, and signs that it has.
KINDS = (string.ascii_uppercase, string.digits, "#$%&*+/<=>@[\\]^_`{|}~", "!\"'(),-.:;?")
STATISTICS = len(KINDS) + 6
#: Labelled documents of each label that the machine is fitted to.
SAMPLE = 2000


def features_of(text: str | None, length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a whole text and their values; ``length`` is the table's own count of characters."""
    text = text or ""
    data, words = text.encode(), Counter(text.split())
    total, lines = sum(words.values()), text.split("\n")
    hashed = np.fromiter((zlib.crc32(word.encode()) % WORDS for word in words), np.int64, len(words))
    counts = np.fromiter(words.values(), np.float64, len(words))
    shares = [1 - len(data.translate(None, kind.encode())) / max(len(data), 1) for kind in KINDS]
    shares += [
        len(words) / max(total, 1) ** 0.8,
        max(words.values(), default=0) / max(total, 1),
        min(len(text) / max(total, 1), 50) / 10,
        len(set(lines)) / len(lines),
        np.log1p(total) / 10,
        np.log1p(max(length or 0, 0)) / 10,
    ]
    return np.append(hashed, np.arange(WORDS, WORDS + STATISTICS)), np.append(np.sqrt(counts / max(total, 1)), shares)


def _columns(docs: DataFrame) -> list[Column]:
    length = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return [F.col("text"), length]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """A machine fitted to documents with a ``quality`` of 0 or 1 in ``labels``.

    Of each label, at most ``sample`` documents are taken, chosen by a hash of
    their ids.  Null labels and documents with both labels are left out.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other")
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    chosen = materialize(chosen[0].union(chosen[1]).select("doc_id", "label"), "labels")

    @F.pandas_udf("features array<long>, scales array<double>")
    def features(texts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features_of(x, None if pd.isna(n) else int(n)) for x, n in zip(texts, lengths)], columns=["features", "scales"])

    found = docs.join(broadcast_if_small(chosen), "doc_id").select("doc_id", "label", features(*_columns(docs)).alias("x")).select("doc_id", "label", "x.*")
    rows = found.toPandas().sort_values("doc_id")
    return fit(list(zip(rows["features"], rows["scales"])), rows["label"].to_numpy(np.int64), WORDS + STATISTICS)


def score(docs: DataFrame, machine: Machine) -> Column:
    """The chance, from 0 to 1, that a document of ``docs`` is a good one; null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def chance(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        logits = []
        for text, length in zip(texts, lengths):
            features, values = features_of(text, None if pd.isna(length) else int(length))
            logits.append(shared.value.logits(features, values, np.zeros(1, np.int64))[0][0])
        return pd.Series(sigmoid(np.array(logits, np.float64)))

    return chance(*_columns(docs))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no machine learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row for each row of ``docs``.

    The machine learns from labels outside the held-out third.
    """
    machine = train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score(docs, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score under one half."""
    return docs.where(score(docs, train(docs, labels.where(~is_held_out(F.col("doc_id"))))) >= 0.5)
