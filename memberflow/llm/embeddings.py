"""Near-duplicate vectors through binary codes of randomly rotated vectors.

A vector's code is the signs of its coordinates after a random rotation, one bit
each.  It is stored with the vector's inner product with its own code: dividing
by that factor makes the inner product of a code and another vector an unbiased
estimate of the two vectors' cosine, with a known spread.  The other vector is
stored too, as one byte for each coordinate, whose rounding widens the spread.
Signs under further rotations put codes into buckets.  Only vectors with an
estimate near enough to the threshold are fetched, and such pairs computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.components import connected_components
from memberflow.llm.tiles import roots_of, tiles
from memberflow.session import materialize

#: Vectors in an average bucket.
BUCKET = 256
#: Chance of finding a pair right at the threshold; nearer pairs are found more surely.
RECALL = 0.9999
#: Standard deviations that an estimate may be off.
SPREAD = 6
#: Pairs computed exactly at a time.
PAIRS = 1 << 17
#: What the buckets hold of a vector besides its place.
CODE = ["code", "factor", "levels", "step"]
#: Where a row takes part in a comparison.
PLACE = ["node", "size", "table", "key", "low", "high", "block"]


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every worker."""
    return np.linalg.qr(np.random.default_rng([seed, dimensions]).standard_normal((dimensions, dimensions)))[0]


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each vector a key in each table, made of ``bits`` signs of rotated coordinates."""
    dimensions = vectors.shape[1]
    rotations = [rotation(dimensions, 1 + n) for n in range(-(-bits * tables // dimensions))]
    signs = (vectors @ np.hstack(rotations))[:, : bits * tables] > 0
    return signs.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))


def encode(unit: np.ndarray) -> dict[str, list]:
    """Codes of unit vectors with their correction factors, and the rotated vectors in whole steps."""
    rotated = unit @ rotation(unit.shape[1], 0)
    step = np.abs(rotated).max(axis=1) / 127
    return {
        "code": [bits.tobytes() for bits in np.packbits(rotated > 0, axis=1)],
        "factor": list(np.abs(rotated).sum(axis=1) / math.sqrt(unit.shape[1])),
        "levels": [levels.tobytes() for levels in np.rint(rotated / step[:, None]).astype(np.int8)],
        "step": list(step),
    }


def close_pairs(rows: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i < j`` of encoded vectors whose cosine may reach the threshold, by either one's code."""
    levels = np.frombuffer(b"".join(rows["levels"]), np.int8).reshape(len(rows), -1)
    dimensions = levels.shape[1]
    bits = np.unpackbits(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1), axis=1, count=dimensions)
    code = (bits.astype(np.float32) * 2 - 1) / np.float32(math.sqrt(dimensions))
    factor, step = rows["factor"].to_numpy(), rows["step"].to_numpy()
    spread = SPREAD * np.sqrt(np.maximum(1 - factor**2, 0)) * math.sqrt((1 - threshold**2) / max(dimensions - 1, 1))
    rounding = step * math.sqrt(dimensions) / 2
    product = code @ (levels * step[:, None].astype(np.float32)).T
    close = product + rounding.astype(np.float32) >= (threshold * factor - spread).astype(np.float32)[:, None]
    return np.nonzero(np.triu(close | close.T, 1))


def _across_blocks(tile: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs count in this tile: in one of two blocks only those across them."""
    block = tile["block"].to_numpy()
    return (block[a] != block[b]) | (tile["low"].iloc[0] == tile["high"].iloc[0])


def _close_in_tile(threshold: float):
    """A function from the codes of one tile to its rows that may be linked."""

    def close(tile: pd.DataFrame) -> pd.DataFrame:
        a, b = close_pairs(tile, threshold)
        counts = _across_blocks(tile, a, b)
        return tile.iloc[np.union1d(a[counts], b[counts])][PLACE]

    return close


def _links_in_tile(threshold: float):
    """A function from the vectors of one tile to their links and their component within it."""

    def links(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("node")
        unit, keys, table = unit_vectors(tile["embedding"]), np.stack(tile["keys"]), tile["table"].iloc[0]
        found = [np.zeros((2, 0), np.int64)]
        first, second = close_pairs(tile, threshold)
        for start in range(0, len(first), PAIRS):
            a, b = first[start : start + PAIRS], second[start : start + PAIRS]
            # A pair counts in the first table where it meets.
            new = _across_blocks(tile, a, b) & ~(keys[a, :table] == keys[b, :table]).any(axis=1)
            a, b = a[new], b[new]
            linked = np.einsum("nd,nd->n", unit[a], unit[b]) >= threshold
            found.append(np.stack([a[linked], b[linked]]))
        a, b = np.concatenate(found, axis=1)
        copies = tile["copies"].to_numpy().astype(np.float64)
        count = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        root = roots_of(a, b, len(tile))
        node = tile["node"].to_numpy()
        linked = count > 0
        return pd.DataFrame({"node": node[linked], "links": count[linked].astype(np.int64), "root": node[root[linked]]})

    return links


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each row of ``vectors``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    vector of that id.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    length.  Equal vectors are compared once, and a bucket too large for one task
    is compared block by block, each task returning one row for each vector.
    """
    vector = F.col("embedding")
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("embedding"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    bits = max(1, math.ceil(math.log2(max(distinct.count(), 1) / BUCKET)))
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - math.acos(threshold) / math.pi) ** bits))

    @F.pandas_udf("keys array<long>, code binary, factor double, levels binary, step double")
    def encoded(batch: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame(columns=["keys", *CODE])]
        for _, same in batch.groupby(batch.map(len)):
            unit = unit_vectors(same)
            parts.append(pd.DataFrame({"keys": list(bucket_keys(unit, bits, tables)), **encode(unit)}, index=same.index))
        return pd.concat(parts[1:] or parts).reindex(batch.index)

    coded = materialize(distinct.withColumn("found", encoded("embedding")).select("*", "found.*").drop("found"), "codes")
    members = coded.select("node", F.size("embedding").alias("size"), *CODE, F.posexplode("keys").alias("table", "key"))
    tile = ["size", "table", "key", "low", "high"]
    places = "node long, size int, table int, key long, low int, high int, block int"
    close = tiles(members, ["size", "table", "key"]).groupBy(*tile).applyInPandas(_close_in_tile(threshold), places)
    fetched = materialize(close, "close").join(coded, "node")
    compared = fetched.groupBy(*tile).applyInPandas(_links_in_tile(threshold), "node long, links long, root long")
    links = materialize(compared, "links")

    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = distinct.join(counts, "node", "left").join(components, "node", "left")
    labels = materialize(
        labels.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "labels"
    )
    found = rows.where(usable).join(labels, "embedding").select("vec_id", "n_links", "component_id")
    found = found.union(rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
