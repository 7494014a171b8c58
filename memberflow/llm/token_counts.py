"""Token counts of texts through a compiled transducer.

A piece has a space only in front.  Where a space follows other text, the
transducer is therefore back in its start state whatever came before: a text is
cut there into chunks, and the map from states to states that each chunk stands
for is constant.  Composing these maps adds their token counts, so one prefix
sum over all chunks of a batch gives the counts of its texts.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from memberflow.llm.transducer import SPACE, CountingTransducer

CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


def compile_model(model_file: str) -> CountingTransducer:
    """The transducer of a sentencepiece model of the pair-merging kind with byte fallback."""
    model = SentencePieceProcessor(model_file=model_file)
    special = lambda n: model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n)
    return CountingTransducer({model.id_to_piece(n): model.get_score(n) for n in range(len(model)) if not special(n)})


def token_counter(spark: SparkSession, model_file: str):
    """A function from a text column to its number of tokens, without begin and end tokens; null has none."""
    shared = spark.sparkContext.broadcast(compile_model(model_file))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        sizes = []

        def chunks(text: str | None) -> list[str]:
            found = CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []
            sizes.append(len(found))
            return found

        transducer = shared.value
        counts = np.fromiter(map(transducer.count, chain.from_iterable(map(chunks, texts))), np.int64)
        sums = np.concatenate([[0], np.cumsum(counts)])
        return pd.Series(np.diff(sums[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]), dtype="int64")

    return count


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row for each row of ``docs``.

    A null text counts as empty: no bytes and no tokens.
    """
    text = F.col(text_column)
    counted = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_counter(docs.sparkSession, model_file)(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
