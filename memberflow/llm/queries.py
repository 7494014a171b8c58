"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from memberflow.llm import (
    bpe, decontamination, embeddings, line_dedup, quality, quality_rules, secret_scan, sharding, simhash, token_counts, whitening,
)
from memberflow.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal size, equal texts together."""
    return sharding.shard_by_bytes(read_table(spark, folder, "documents"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a 32,000-piece vocabulary."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def fuzzy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with each group of similar lines kept once in the table."""
    return line_dedup.repeated_lines_removed(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in each document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe.round_trip(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal vectors of each embedding."""
    return embeddings.similar_vectors(read_table(spark, folder, "embeddings"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it breaks none."""
    return quality_rules.rule_report(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight widest directions, scaled to equal variance."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"))
