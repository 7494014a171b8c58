"""Comparing all members of a bucket in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import broadcast_if_small
from memberflow.session import materialize

#: Members in a block of a large bucket.
BLOCK = 1024
#: Rows of tiles that a task takes at a time.
TOGETHER = 10_000


def _blocks() -> Column:
    """The number of blocks of a bucket of ``count`` members."""
    return F.ceil(F.col("count") / BLOCK)


def tiles(members: DataFrame, bucket: list[str]) -> DataFrame:
    """``members`` with their ``block`` and the tiles they take part in, as columns ``low`` and ``high``.

    A bucket is dealt out to blocks by a hash of ``node``, and each pair of
    blocks makes a tile.  A small bucket is one block and one tile.
    """
    large = materialize(members.groupBy(bucket).count().where(F.col("count") > BLOCK), "buckets")
    blocks = F.coalesce(_blocks(), F.lit(1)).cast("int")
    members = members.join(broadcast_if_small(large), bucket, "left").withColumn("block", F.pmod(F.hash("node"), blocks))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("count", "other")


def task_of_tile(members: DataFrame, bucket: list[str], rows: int) -> Column:
    """A number for each tile of ``members`` that brings tiles of about ``rows`` rows together.

    Each member of a bucket is in as many tiles as the bucket has blocks, so the
    rows are counted as they are in the tiles.
    """
    total = members.groupBy(bucket).count().agg(F.sum(F.col("count") * _blocks())).first()[0] or 0
    return F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(1 + total // rows))


def roots_of(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` places the smallest one that the links between places ``a`` and ``b`` reach."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, b, root[a])
        np.minimum.at(root, a, root[b])
        root = root[root]
        if (root == before).all():
            return root


def links_in_tiles(members: DataFrame, sizes: DataFrame, column: str, pairs: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links ``(a, b)`` that join the nodes of each bucket whose values in ``column`` are similar.

    ``pairs`` takes the values of a tile and returns the places of those that are
    similar.  A tile gives at most one link for each node, however many pairs it
    has.  ``sizes`` is a stored table with the buckets of ``members``.
    """

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        rows = rows.sort_values(["bucket", "low", "high", "node"])
        key, node, value = rows[["bucket", "low", "high"]].to_numpy(), rows["node"].to_numpy(), rows[column].to_numpy()
        bounds = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1), True])
        for low, high in zip(bounds, bounds[1:]):
            root = roots_of(*pairs(value[low:high]), high - low)
            found.append(np.stack([node[low + root], node[low:high]], axis=1)[root != np.arange(high - low)])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    task = task_of_tile(sizes, ["bucket"], TOGETHER).alias("task")
    return tiles(members, ["bucket"]).groupBy(task).applyInPandas(links, "a long, b long")
