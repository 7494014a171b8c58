"""SimHash fingerprints and near-duplicate documents by pigeonring filtering.

A fingerprint's bits form a ring of d + 1 segments for a distance limit of d
bits.  If two fingerprints differ in at most d bits, some segment starts a
chain in which the first one is equal, the first two differ in at most one bit,
the first three in at most two, and so on.  Buckets hold the fingerprints that
agree on the first two segments of such a chain but for one bit, so only they
reach the full comparison.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.components import connected_components, in_company, link_to_first
from memberflow.llm.storage import broadcast_if_small
from memberflow.llm.tiles import links_in_tiles
from memberflow.session import materialize

#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text, as a signed number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(islice(words, n, None) for n in range(shingle_words))))
    else:
        shingles = iter([b" ".join(words)])
    hashes, counts, total = map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK), np.uint64)):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column form of :func:`fingerprint_of`."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(x, shingle_words) for x in texts], dtype="int64")

    return of(text)


def _buckets(value: Column, distance: int) -> Column:
    """Keys of the chains' beginnings, one for each bit of the ring that may differ."""
    bounds = [64 * n // (distance + 1) for n in range(distance + 2)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(bounds, bounds[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = []
    for n, first in enumerate(masks):
        second = masks[(n + 1) % len(masks)]
        keys += [(n * 64 + bit, signed((first | second) & ~(1 << bit))) for bit in range(64) if second >> bit & 1]
    chains = F.array(*(F.struct(F.lit(number).alias("number"), F.lit(mask).alias("mask")) for number, mask in keys))
    return F.transform(chains, lambda x: F.xxhash64(x["number"], value.bitwiseAND(x["mask"])))


def near_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places whose fingerprints differ in at most ``distance`` bits."""
    bits = prints.view(np.uint64)
    return np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= distance, 1))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits.  Documents are linked if their
    fingerprints differ in at most ``distance`` bits (1 to 15), and
    ``component_id`` is the smallest id that links reach.  A text that is null
    or has no words has the fingerprint zero and is linked like any other.
    Rows that share an id count as one document each for links.
    """
    prints = materialize(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("print")), "prints")
    firsts = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    # Each row becomes many, so they are dealt out first.
    dealt = firsts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    members = dealt.select(F.explode(_buckets(F.col("print"), distance)).alias("bucket"), F.col("print").alias("node"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    links, unsettled = link_to_first(materialize(in_company(members), "members"), lambda pairs: pairs.where(near))
    more = links_in_tiles(unsettled, unsettled, "node", lambda values: near_pairs(values, distance))
    groups = connected_components(links.union(more))
    labelled = firsts.join(groups.withColumnRenamed("node", "print"), "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = materialize(labelled.join(lowest, "component").select("print", "component_id"), "labels")
    return prints.join(labels, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest ``doc_id`` of each group of near duplicates.

    Rows that share a ``doc_id`` stay or go together.
    """
    groups = simhash_groups(docs, shingle_words=shingle_words, distance=distance)
    repeated = materialize(groups.where("doc_id != component_id").select("doc_id").distinct(), "repeated")
    return docs.join(broadcast_if_small(repeated), "doc_id", "left_anti").select(docs.columns)
