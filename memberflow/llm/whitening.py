"""Whitening of embedding vectors: principal directions of equal variance.

Vectors are first brought to whole numbers, so that sums are exact whatever the
order in which tasks add them up.  Each task reduces its centred rows to one
triangular factor by QR, block by block; the factors are joined in a tree, and
the last one, as wide as a vector, has the covariance of the whole table.  Its
singular values and vectors (``bidiagonal``) give the whitening directions.

Null vectors and those with null, infinite or undefined entries are left out, as
are vectors of another length than most, and entries of a million or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.bidiagonal import bidiagonal, right_vectors, singular_squares
from memberflow.session import materialize

#: Steps of a unit, and the offset that makes usual entries positive.
STEPS, OFFSET = 1024, 100_000
#: Entries beyond this would overflow exact sums over billions of rows.
LARGEST = 1 << 20
#: Triangular factors that one task joins.
TOGETHER_BITS = 6
#: Rows reduced at once, as entries of the block.
BLOCK = 1 << 21
#: Directions whose standard deviation is under this share of the largest hold nothing but rounding.
LEAST = 1e-12


@dataclass
class Whitening:
    """What whitening needs: rows, exact sums, and for each direction its variance, share and scaled entries."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]
    #: The largest entry of the whitened rows' covariance minus the identity.
    error: float


def whole_numbers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable vectors, with ``x``: entries in steps of 1/1024, plus an offset."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return vectors.where(F.col(column).isNotNull() & usable & (F.size(column) > 0)).withColumn("x", steps)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Rows and sums of the vectors of the commonest length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy()
            for length in np.unique(lengths):
                x = _matrix(batch.filter(pa.array(lengths == length)))
                rows, sums = found.get(length, (0, 0))
                found[length] = rows + len(x), sums + x.sum(axis=0)
        for length, (rows, sums) in found.items():
            yield pa.record_batch({"length": [int(length)], "rows": [rows], "sums": [sums.tolist()]})

    parts = materialize(vectors.select("x").mapInArrow(add, "length long, rows long, sums array<long>"), "vector-sums")
    most = parts.groupBy("length").agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    if most is None:
        return 0, np.zeros(0, np.int64)
    places = parts.where(F.col("length") == most.length).select(F.posexplode("sums").alias("place", "part"))
    sums = places.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    return most.rows, np.array([row.total for row in sums], np.int64)


def _centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean; the difference is taken in whole numbers, times ``rows``."""
    return (rows * x - sums) / rows


def _triangle(parts: list[np.ndarray]) -> np.ndarray:
    """The triangular factor of rows stacked upon each other."""
    rows = np.vstack(parts)
    missing = rows.shape[1] - len(rows)
    return np.linalg.qr(np.vstack([rows, np.zeros((missing, rows.shape[1]))]) if missing > 0 else rows, mode="r")


def _factor(vectors: DataFrame, rows: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    width, schema = len(sums), "block long, factor array<double>"

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            x, most = _matrix(batch), max(BLOCK // width, width)
            for start in range(0, len(x), most):
                factor = _triangle([factor, _centred(x[start : start + most], rows, sums)])
        if len(factor):
            yield pa.record_batch({"block": [TaskContext.get().partitionId()], "factor": [factor.ravel()]})

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        factor = _triangle([f.reshape(-1, width) for f in group["factor"]])
        return pd.DataFrame({"block": [key[0]], "factor": [factor.ravel()]})

    factors = vectors.select("x").mapInArrow(reduce, schema)
    for _ in range(3):
        factors = factors.groupBy(F.shiftright("block", TOGETHER_BITS).alias("block")).applyInPandas(join, schema)
    return _triangle([np.array(row.factor).reshape(-1, width) for row in factors.collect()])


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The whitening of vectors ``x`` (from ``whole_numbers``) along their ``components`` widest directions.

    There are fewer directions where the vectors vary in fewer; None if they don't vary at all.
    """
    rows, sums = _totals(vectors)
    if rows == 0:
        return None
    factor = _factor(vectors.where(F.size("x") == len(sums)), rows, sums)
    diagonal, upper, right = bidiagonal(factor)
    squares = singular_squares(diagonal, upper)
    chosen = squares[: min(components, int((squares > LEAST**2 * squares[0]).sum()))]
    if not len(chosen):
        return None
    directions = right @ right_vectors(diagonal, upper, chosen) / np.sqrt(chosen / rows)
    whitened = factor @ directions
    error = np.abs(whitened.T @ whitened / rows - np.eye(len(chosen))).max()
    return Whitening(rows, sums, directions, (chosen / (factor**2).sum()).tolist(), float(error))


def whiten(vectors: DataFrame, fitted: Whitening, key: str) -> DataFrame:
    """Each vector's ``key``, its ``whitened`` entries and its ``deviation``.

    ``deviation`` is its squared distance from the mean times the square of the
    number of rows, as an exact whole number; null where that exceeds a long.
    """
    rows, sums, directions = fitted.rows, fitted.sums, fitted.directions

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            apart = rows * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = _centred(x, rows, sums) @ directions
            yield pa.record_batch({
                key: batch.column(key),
                "deviation": pa.array((apart**2).sum(axis=1), mask=~fits),
                "whitened": pa.FixedSizeListArray.from_arrays(whitened.ravel(), whitened.shape[1]).cast(pa.list_(pa.float64())),
            })

    of_length = vectors.where(F.size("x") == len(sums)).select(key, "x")
    kind = vectors.schema[key].dataType.simpleString()
    return of_length.mapInArrow(project, f"{key} {kind}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector (``vec_id, embedding``) and direction, the widest direction first.

    ``explained`` is the direction's share of all variance.  The result is empty
    if there are no usable vectors, or all are equal.
    """
    usable = whole_numbers(vectors)
    fitted = fit_whitening(usable, components)
    if fitted is None:
        empty = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {empty}")
    found = whiten(usable, fitted, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, fitted.explained))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(fitted.error).alias("identity_error"),
    )
