"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes what the one before has kept, and its result is stored.  A run
that is given a folder for these results goes on after the last finished stage
when it is started again with the same folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from memberflow.llm import bpe, decontamination, line_dedup, quality, simhash
from memberflow.session import new_run_dir
from memberflow.sources.tables import read_table
from memberflow.sources.versions import current_folder, write_version


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_lines_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of similar lines."""
    return line_dedup.repeated_lines_removed(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", keep_lines_once),
    ("simhash near-dedup", keep_one_copy),
    ("benchmark decontamination", keep_clean),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, folder: str, results: str | None = None) -> DataFrame:
    """The encoded corpus of the ``documents`` in ``folder``.

    ``results`` is a folder that the driver and all executors share; without it,
    the run gets a new one and starts from the beginning.
    """
    results = results or new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stored = f"{results}/{number}-{name.replace(' ', '-')}"
        if current_folder(spark, stored) == stored:
            write_version(stage(spark, docs, folder), stored, "parquet")
        docs = spark.read.parquet(current_folder(spark, stored))
    return docs
