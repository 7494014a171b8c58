"""Benchmark decontamination with suffix arrays over the corpus.

Each batch of documents becomes a suffix array over its words, cut to the
depth of a window and without suffixes that no benchmark text can begin.  Every
suffix of every benchmark item is looked up in it by binary search; matches
that follow each other word by word are joined into the longest verbatim ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import broadcast_if_small
from memberflow.session import materialize

#: Letters and digits of ASCII, small; every other character of ASCII parts words, and all others belong to words.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Benchmark text that one pass over the corpus takes along, in bytes.
BLOCK_BYTES = 32 << 20
MATCHES = "array<struct<item_id:string,start:int,n_words:int>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text."""
    return (text or "").encode().translate(PLAIN).split()


@dataclass
class Windows:
    """The windows of a block of benchmark items, as rows of word numbers from 1."""

    items: list[str]
    vocabulary: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, str]], depth: int) -> Windows:
        vocabulary: dict[bytes, int] = {}
        rows, lengths, owners, starts = [], [], [], []
        for owner, (_, text) in enumerate(items):
            numbers = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words_of(text)]
            for start in range(max(len(numbers) - depth, 0) + 1 if numbers else 0):
                window = numbers[start : start + depth]
                rows.append(window + [0] * (depth - len(window)))
                lengths.append(len(window))
                owners.append(owner)
                starts.append(start)
        table = np.array(rows, np.uint32).reshape(-1, depth)
        return cls([name for name, _ in items], vocabulary, table, *(np.array(x, np.int64) for x in (lengths, owners, starts)))

    def matches(self, texts: pd.Series) -> tuple[list[int], list[list[tuple[str, int, int]]]]:
        """For each text its number of words, and ``(item, first word, words)`` of each longest match."""
        counts, found, numbers = [], [[] for _ in texts], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            numbers.append(np.fromiter((self.vocabulary.get(word, 0) for word in words), np.uint32, len(words)))
            numbers.append(np.zeros(1, np.uint32))
        if not len(self.rows) or not sum(counts):
            return counts, found
        depth = self.rows.shape[1]
        stream = np.concatenate([*numbers, np.zeros(depth, np.uint32)])
        unknown = np.flatnonzero(stream == 0)
        places = np.flatnonzero(stream)
        known = unknown[np.searchsorted(unknown, places)] - places
        places, known = places[known >= self.lengths.min()], known[known >= self.lengths.min()]
        if not len(places):
            return counts, found
        suffixes = stream[places[:, None] + np.arange(depth)]
        suffixes[np.arange(depth) >= known[:, None]] = 0
        keys = _sortable(suffixes)
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        last = np.where(np.arange(depth) >= self.lengths[:, None], np.uint32(0xFFFFFFFF), self.rows)
        low = np.searchsorted(keys, _sortable(self.rows), "left")
        hits = np.searchsorted(keys, _sortable(last), "right") - low
        window = np.repeat(np.arange(len(hits)), hits)
        place = places[np.arange(len(window)) - np.repeat(np.cumsum(hits) - hits, hits) + low[window]]
        # Matches of following windows at following places are parts of one.
        offset = place - self.starts[window]
        order = np.lexsort((place, offset, self.owners[window]))
        window, place, offset = window[order], place[order], offset[order]
        owner = self.owners[window]
        begins = np.ones(len(place), bool)
        begins[1:] = (np.diff(owner) != 0) | (np.diff(offset) != 0) | (np.diff(place) != 1)
        begins = np.flatnonzero(begins)
        ends = np.append(begins[1:], len(place)) - 1
        sizes = np.array(counts) + 1
        bounds = np.cumsum(sizes) - sizes
        if len(place):
            text = np.searchsorted(bounds, place[begins], "right") - 1
            words = place[ends] - place[begins] + self.lengths[window[ends]]
            for n, item, start, length in zip(text.tolist(), owner[begins].tolist(), (place[begins] - bounds[text]).tolist(), words.tolist()):
                found[n].append((self.items[item], start, length))
        return counts, found


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size, without null texts."""
    block, size = [], 0
    for item in benchmark.toLocalIterator():
        block.append(tuple(item))
        size += len(item[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(shared: Broadcast) -> Callable[[pd.Series], pd.DataFrame]:
    def search(texts: pd.Series) -> pd.DataFrame:
        counts, matches = shared.value.matches(texts)
        return pd.DataFrame({"n_words": counts, "matches": matches})

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, n_words, matches)``, one row for each row of ``docs``.

    ``matches`` has the longest runs of words that a document shares with an
    item of ``benchmark`` (``item_id, text``), as the item, the run's first word
    in the document and its number of words; runs are of ``window`` words or
    more, or the whole of a shorter item.  Texts that are null or have no words
    match nothing.  The corpus is read once for each block of benchmark text.
    """
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    found = docs.select("doc_id", "text", F.lit(None).cast("int").alias("n_words"), F.lit(None).cast(MATCHES).alias("matches"))
    blocks = _blocks(items)
    block = next(blocks, [])
    while True:
        search = _search(docs.sparkSession.sparkContext.broadcast(Windows.of(block, window)))
        result = found.withColumn("result", F.pandas_udf(search, f"n_words int, matches {MATCHES}")("text"))
        matches = F.concat(F.coalesce("matches", F.array().cast(MATCHES)), "result.matches")
        result = result.select("doc_id", "text", F.col("result.n_words").alias("n_words"), matches.alias("matches"))
        block = next(blocks, None)
        if block is None:
            return result.drop("text")
        found = materialize(result, "matches")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest_match)``, one row for each row of ``docs``.

    ``n_hit`` counts the document's words inside matches, ``n_items`` the
    benchmark items matched, and ``items_sha256`` is the digest of their ids,
    sorted as strings and joined by commas.
    """
    hit = F.flatten(F.transform("matches", lambda x: F.sequence(x["start"], x["start"] + x["n_words"] - 1)))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda x: x["item_id"])))
    found = benchmark_matches(docs, benchmark, window)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda x: x["n_words"])), F.lit(0)).alias("longest_match"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that match the benchmark; rows that share a ``doc_id`` stay or go together."""
    found = materialize(benchmark_matches(docs, benchmark, window).where("size(matches) > 0").select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(docs.columns)
