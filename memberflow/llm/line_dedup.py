"""Fuzzy removal of repeated lines by MinHash.

Lines are compared by their shingles of 5 characters, so that lines from about
50 characters on stay similar when one character changes; longer shingles would
lose ordinary near copies.  A line's signature keeps the smallest hash of its
shingles in each of a number of bins; an empty bin borrows from another in a
fixed order.  Lines that agree on a band of the signature are candidates.  In a
large corpus most of these agree by chance, so a sketch of one bit for each bin
first rules out lines that are far apart.  The shingle sets of the others are
compared exactly, and of each connected component one line stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.components import connected_components, link_to_first
from memberflow.llm.storage import broadcast_if_small
from memberflow.llm.tiles import links_in_tiles
from memberflow.session import materialize

SHINGLE = 5
#: Two lines of similarity 0.8 share one of the bands with a chance of 0.996.
BANDS, ROWS = 14, 5
#: Bits in which the sketches of candidates may differ, of 64.  Lines of similarity 0.8 differ in 6 on average,
#: unrelated ones in 32.
APART = 24
#: Shingles in a part of a tile's matrix.
COLUMNS = 4096
#: Odd multipliers that spread the hashes.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: The bits of a hash that choose its bin.
LOW = np.uint64(0xFFFFFFFF)
#: Joining neighbours at these distances in turn makes single characters into shingles.
JOINS = (1, 2, 1)
#: For each bin of a signature, down its column, the order in which it borrows from others.
LENDERS = np.random.default_rng(0).permuted(np.tile(np.arange(BANDS * ROWS), (BANDS * ROWS, 1)), axis=1).T.copy()
#: Lines whose signatures are made together, and pairs compared together; their arrays fit a processor's cache.
AT_ONCE = 256


def _characters(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all lines in a row, and each line's number of shingles.  Shorter lines are filled up with null characters."""
    padded = [line.ljust(SHINGLE, "\0") for line in lines]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return chars, np.array([len(line) - SHINGLE + 1 for line in padded])


def _within_lines(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values``, one for each place in a row of lines, without those of shingles that reach into the next line."""
    inside = np.ones(len(values) + SHINGLE - 1, bool)
    ends = np.cumsum(counts + SHINGLE - 1)
    for n in range(1, SHINGLE):
        inside[ends - n] = False
    return values[inside[: len(values)]]


def _starts(values: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def signatures(lines: list[str]) -> np.ndarray:
    """One row for each line with the keys of its bands and, last, its sketch."""
    bins = BANDS * ROWS
    hashes, counts = _characters(lines)
    for n in JOINS:
        hashes = hashes[:-n] * np.uint64(pow(int(STEP), n, 1 << 64)) + hashes[n:]
    hashes = _within_lines(hashes, counts)
    hashes ^= hashes >> np.uint64(29)
    hashes *= MIX
    hashes ^= hashes >> np.uint64(32)
    places = np.repeat(np.arange(len(lines)) * bins, counts) + ((hashes & LOW) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    smallest = np.full(len(lines) * bins, EMPTY)
    np.minimum.at(smallest, places, hashes)
    # Empty bins take the value of the first full one in an order of their own.
    filled = smallest.copy()
    empty = np.flatnonzero(smallest == EMPTY)
    column = empty % bins
    line = empty - column
    for lenders in LENDERS:
        if not len(empty):
            break
        value = smallest[line + lenders[column]]
        filled[empty] = value
        left = np.flatnonzero(value == EMPTY)
        empty, column, line = empty[left], column[left], line[left]
    filled = filled.reshape(-1, bins)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for n in range(ROWS):
        keys = (keys ^ filled[:, n::ROWS]) * STEP
        keys ^= keys >> np.uint64(31)
    bits = filled[:, :64] * STEP >> np.uint64(63) << np.arange(64, dtype=np.uint64)
    return np.column_stack([keys, np.bitwise_or.reduce(bits, axis=1)]).view(np.int64)


def _signatures(lines: pd.Series) -> pd.Series:
    parts = (signatures(lines.iloc[n : n + AT_ONCE].tolist()) for n in range(0, len(lines), AT_ONCE))
    return pd.Series([keys for part in parts for keys in part], dtype=object)


def _ranks(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1].astype(np.uint64)


def _codes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all lines in a row as numbers, and how many each line has; equal numbers within one call mean equal shingles."""
    chars, counts = _characters(lines)
    # Numbering the characters that occur keeps the shingles' numbers short.  A table does so at once, but is long for rare ones.
    if chars.max() < 16 * len(chars):
        used = np.zeros(int(chars.max()) + 1, bool)
        used[chars] = True
        chars = (np.cumsum(used, dtype=np.uint64) - np.uint64(1))[chars]
    else:
        chars = _ranks(chars)
    bits = int(chars.max()).bit_length()
    codes = chars
    for n in range(1, SHINGLE):
        if (n + 1) * bits > 64:
            codes = _ranks(codes)
        codes = codes[:-1] << np.uint64(bits) | chars[n:]
    return _within_lines(codes, counts), counts


def similarities(lines: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarities of the character shingles of the lines at places ``a`` and ``b``, pair by pair."""
    codes, counts = _codes(lines)
    bits = int(codes.max()).bit_length()
    if bits + len(a).bit_length() > 63:
        codes = _ranks(codes)
        bits = 32
    # The shingles of both lines of every pair in a row, each marked with its pair and, in the last bit, its side.
    place = np.stack([a, b], axis=1).ravel()
    sizes = counts[place]
    ends = np.cumsum(sizes)
    taken = np.arange(ends[-1]) + np.repeat((np.cumsum(counts) - counts)[place] - ends + sizes, sizes)
    marks = np.arange(len(place), dtype=np.uint64)
    marks = (marks >> np.uint64(1)) << np.uint64(bits + 1) | marks & np.uint64(1)
    marked = np.sort(codes[taken] << np.uint64(1) | np.repeat(marks, sizes))
    marked = marked[_starts(marked)] >> np.uint64(1)
    # Each pair's shingles stand together: those of either line, and once more those of both.
    again = np.r_[0, np.cumsum(~_starts(marked))]
    bounds = np.searchsorted(marked, np.arange(len(a) + 1, dtype=np.uint64) << np.uint64(bits))
    common = np.diff(again[bounds])
    return common / (np.diff(bounds) - common)


def similarity_of(a: str, b: str) -> float:
    """Jaccard similarity of two lines' character shingles."""
    return float(similarities([a, b], np.array([0]), np.array([1]))[0])


def _similarities(a: pd.Series, b: pd.Series) -> pd.Series:
    found = [np.zeros(0)]
    for n in range(0, len(a), AT_ONCE):
        first, second = a.iloc[n : n + AT_ONCE].tolist(), b.iloc[n : n + AT_ONCE].tolist()
        places = np.arange(len(first))
        found.append(similarities(first + second, places, places + len(first)))
    return pd.Series(np.concatenate(found))


def similar_pairs(lines: list[str], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of lines whose similarity reaches the threshold, through products of their shingle matrix."""
    codes, counts = _codes(lines)
    bits = len(lines).bit_length()
    if int(codes.max()).bit_length() + bits > 64:
        codes = _ranks(codes)
    # Each line's distinct shingles in order, with the line's number in the last bits.
    found = np.sort(codes << np.uint64(bits) | np.repeat(np.arange(len(lines), dtype=np.uint64), counts))
    found = found[_starts(found)]
    codes, row = found >> np.uint64(bits), (found & np.uint64((1 << bits) - 1)).astype(np.int64)
    sizes = np.bincount(row)
    # Only shingles of several lines count as common ones.
    alone = _starts(codes)
    alone[:-1] &= alone[1:]
    codes, row = codes[~alone], row[~alone]
    column = np.cumsum(_starts(codes)) - 1
    width = int(column[-1]) + 1 if len(column) else 0
    common = np.zeros((len(lines), len(lines)), np.float32)
    for low in range(0, width, COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        matrix = np.zeros((len(lines), min(COLUMNS, width - low)), np.float32)
        matrix[row[part], column[part] - low] = 1
        common += matrix @ matrix.T
    together = sizes[:, None] + sizes - common.astype(np.float64)
    return np.nonzero(np.triu(common / together >= threshold, 1))


def _with_lines(texts: pd.Series, kept: pd.Series) -> pd.Series:
    """The texts with their blank lines and those of the given numbers."""

    def only(text: str | None, numbers: np.ndarray | None) -> str | None:
        keep = set(() if numbers is None else numbers)
        return text and "\n".join(line for n, line in enumerate(text.split("\n")) if n in keep or not line.strip(" "))

    return pd.Series([only(*x) for x in zip(texts, kept)], dtype=object)


def repeated_lines_removed(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with only the first of each component of similar lines left in ``text``, over the whole table.

    Lines are linked if the Jaccard similarity of their shingles of 5 characters
    is at least ``threshold``; the first is that of the smallest ``doc_id`` and
    line number.  Every row stays, if need be with an empty text; lines of nothing
    but spaces stay too, and null stays null.  Rows that share a ``doc_id`` are
    taken for copies of one row.  A column ``n_chars`` is set to the new text's length.
    """
    signature, similarity = F.pandas_udf(_signatures, "array<long>"), F.pandas_udf(_similarities, "double")
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")).where(F.trim("line") != "")
    # Two hashes of 64 bits tell lines apart; the stored row's number stands for the line from there on.
    keys = ["hash", "check"]
    lines = split.select(F.xxhash64("line").alias("hash"), F.xxhash64(F.lit("check"), "line").alias("check"), F.struct("doc_id", "number").alias("place"), "line")
    signed = lines.select(*keys, "place", signature("line").alias("signature"))
    firsts = signed.groupBy(keys).agg(F.min("place").alias("place"), F.any_value("signature").alias("signature")).select(
        F.monotonically_increasing_id().alias("node"), *keys, "place",
        F.slice("signature", 1, BANDS).alias("bands"), F.element_at("signature", -1).alias("sketch"),
    )
    firsts = materialize(firsts, "lines")

    def texts_of(nodes: DataFrame) -> DataFrame:
        nodes = materialize(nodes.distinct(), "nodes")
        wanted = materialize(firsts.select("node", *keys).join(broadcast_if_small(nodes), "node"), "wanted")
        return materialize(lines.join(broadcast_if_small(wanted), keys).groupBy("node").agg(F.any_value("line").alias("line")), "texts")

    def verify(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(firsts.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
        near = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= APART
        pairs = materialize(pairs.where(near).select("a", "b"), "pairs")
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("line").alias(f"line_{side}")), side)
        return pairs.where(similarity("line_a", "line_b") >= threshold).select("a", "b")

    links, unsettled = link_to_first(firsts.select(F.explode("bands").alias("bucket"), "node"), verify)
    compared = unsettled.join(texts_of(unsettled.select("node")), "node")
    more = links_in_tiles(compared, unsettled, "line", lambda found: similar_pairs(found.tolist(), threshold))
    groups = connected_components(links.union(more))
    labelled = firsts.join(groups, "node", "left").select("place", F.coalesce("component", "node").alias("component"))
    kept = labelled.groupBy("component").agg(F.min("place").alias("place"))
    kept = kept.groupBy(F.col("place.doc_id").alias("kept_id")).agg(F.collect_list("place.number").alias("kept_lines"))
    text = F.pandas_udf(_with_lines, "string")("text", "kept_lines").alias("text")
    result = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left").select(*(text if c == "text" else F.col(c) for c in docs.columns))
    return result.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else result
