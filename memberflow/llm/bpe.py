"""Encoding texts to token ids and back as DataFrame columns."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.llm.pair_merging import PairMerging


class Codec:
    """Column functions for one vocabulary file, whose content goes to every worker once."""

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        shared = spark.sparkContext.broadcast(PairMerging(Path(vocabulary_file).read_text(encoding="utf-8")))

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            codec = shared.value
            return pd.Series([codec.encode(text or "") for text in texts], dtype=object)

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            codec = shared.value
            return pd.Series([codec.decode(np.asarray(x).tolist()) for x in ids], dtype=object)

        self.shared, self.encode, self.decode = shared, encode, decode


def encode_documents(docs: DataFrame, vocabulary_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``; a null text has none.

    Columns of these names are replaced.
    """
    encoded = docs.withColumn("token_ids", Codec(docs.sparkSession, vocabulary_file).encode(F.col(text_column)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def round_trip(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of each whole text's ids and of the text they decode to.

    A null text counts as empty.  Each text is digested as soon as it is
    encoded, so a worker holds the ids of one document at a time.
    """
    shared = Codec(docs.sparkSession, vocabulary_file).shared

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = shared.value.encode(text or "")
            rows.append((len(ids), _sha256(" ".join(map(str, ids))), _sha256(shared.value.decode(ids))))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_column).alias("doc_id"), digests(F.col(text_column)).alias("found")).select("doc_id", "found.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
