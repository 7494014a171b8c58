"""Shards of near equal size by longest-processing-time scheduling.

Groups of equal texts, sorted by size, go one by one to the shard with the
least load.  Only groups of some size need a decision of their own: smaller
ones are first put into bundles by a hash, which are then scheduled like
groups.  The number of groups and bundles to schedule is therefore bounded by
the number of shards, not by the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.session import materialize

#: Groups larger than a shard divided by this are scheduled alone; there are as many bundles for each shard.
GRAIN = 256
#: Parts in which the rows of a shard are numbered.
PARTS = 1024
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """The shard of each item: the largest first, each to the least loaded shard, the lowest number of equals."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def shard_by_bytes(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``, one row for each row of ``docs``.

    Sizes are UTF-8 bytes plus 16 for each row.  Equal texts share a shard, and
    a null text equals an empty one.  ``slot`` numbers the rows of a shard from
    0 without gaps.  ``law`` is ``bytes``: the shards' sizes are near equal as
    far as the largest group allows.  ``grown_shard`` is null, as such shards
    change with their number.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("group"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * GRAIN)).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    item = F.when(F.col("size") * (shards * GRAIN) > total, F.col("group")).otherwise(bundle)
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size"))
    # At most two items for each of the grains: those above a grain's size, and the bundles.
    placed = schedule({x["item"]: x["size"] for x in items.collect()}, shards)
    shard_of = F.broadcast(spark.createDataFrame(list(placed.items()) or [("", 0)], "item string, shard int"))
    alone = shard_of.select(F.col("item").alias("group"), F.col("shard").alias("own_shard"))
    placed_rows = rows.join(alone, "group", "left").withColumn("item", bundle).join(shard_of, "item", "left")
    placed_rows = placed_rows.select(
        "doc_id", "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard"), F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)).alias("part")
    )
    placed_rows = materialize(placed_rows, "placed")
    sizes = placed_rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    numbered = placed_rows.withColumn("number", number).join(F.broadcast(starts), ["shard", "part"])
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("start") + F.col("number") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(docs: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write ``docs`` to a new folder, one subfolder for each shard of ``placed``; ids must be unique."""
    docs.join(placed.select("doc_id", "shard"), "doc_id").write.partitionBy("shard").parquet(folder)
