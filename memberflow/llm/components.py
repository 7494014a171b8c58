"""Connected components of links, and links of items that share buckets.

The components are found by distributed union-find: in each round every node
points to its smallest neighbour, chains of pointers are halved until they end
in a root, and links are carried over to the roots.  Each round is stored, so a
lost executor repeats one step, and no task or driver holds a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node."""
    links = materialize(_ordered(links), "links")
    found = None
    while found is None or not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
        parents = ends.groupBy(F.col("x.a").alias("node")).agg(F.min("x.b").alias("parent"))
        parents = materialize(parents.select("node", F.least("node", "parent").alias("parent"), F.lit(True).alias("moved")), "parents")
        while not parents.where("moved").isEmpty():
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            parents = materialize(parents.join(above, "parent").select("node", F.col("above").alias("parent"), (F.col("above") < F.col("parent")).alias("moved")), "parents")
        roots = parents.select("node", F.col("parent").alias("root"))
        if found is None:
            found = roots.select("node", F.col("root").alias("component"))
        else:
            found = materialize(_renamed(found, roots, "component"), "components")
        links = materialize(_ordered(_renamed(_renamed(links, roots, "a"), roots, "b")), "links")
    return found


def in_company(members: DataFrame) -> DataFrame:
    """``members`` (bucket, node) without nearly all of those that are alone in their bucket.

    Worth its sort where a node has very many buckets and shares few of them.
    They are put in order of bucket and node over all tasks, so a large bucket
    is spread over several; a row stays if a neighbour has the same bucket, or
    if it is at the edge of a batch and may have one in the next.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            if len(bucket):
                same = bucket[1:] == bucket[:-1]
                yield batch.filter(pa.array(np.r_[True, same] | np.r_[same, True]))

    placed = members.select("bucket", "node").repartitionByRange("bucket", "node").sortWithinPartitions("bucket")
    return placed.mapInArrow(shared, "bucket long, node long")


def link_to_first(members: DataFrame, verify: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Links of nodes to the smallest one in their bucket, and the members that this leaves unsettled.

    ``members`` has ``(bucket, node)``; ``verify`` takes candidate pairs
    ``(a, b)``, each once, and returns those that are links.  Most groups come
    together this way with one pair for each row.  Unsettled are the members,
    again as ``(bucket, node)`` and with their ``component`` so far, of buckets
    that hold several components besides the smallest node, which has been
    compared with all others; only these can have links that still matter.
    """
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = materialize(shared.where("first < last").select("bucket", "first"), "buckets")
    members = materialize(members.join(shared, "bucket"), "members")
    links = materialize(verify(_ordered(members.select(F.col("first").alias("a"), F.col("node").alias("b")))), "links")
    components = connected_components(links)
    labelled = members.where("node != first").join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    labelled = materialize(labelled, "members")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return links, materialize(labelled.join(mixed.select("bucket"), "bucket"), "unsettled")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link between two nodes once, the smaller node first."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _renamed(table: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """``table`` with the nodes in ``column`` replaced by their roots, where they have one."""
    joined = table.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.select(*(F.coalesce("root", c).alias(c) if c == column else c for c in table.columns))
