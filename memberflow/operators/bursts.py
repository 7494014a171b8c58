"""Runs of sign-ups from one address range in quick succession.

A run goes on as long as each sign-up follows the one before within a given
gap.  One range can hold a good part of all members, so no task puts a whole
range in order: runs are first found within one day of one range, and then only
the first and the last run of each day are joined across the days.  Sign-ups of
the same second are one row, so a day has at most 86,400.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.ip import ip_prefix_label

DAY = 86400


def _joined_runs(runs: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Join runs that follow each other within ``max_gap`` seconds; runs don't overlap."""
    in_order = Window.partitionBy(*keys).orderBy("first_joined")
    apart = F.coalesce(F.col("first_joined") - F.lag("last_joined").over(in_order) > max_gap, F.lit(True))
    numbered = runs.withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first_joined").alias("first_joined"), F.max("last_joined").alias("last_joined"),
        F.sum("members").cast("long").alias("members"), F.min("first_member_id").alias("first_member_id"),
    )


def signup_bursts(members: DataFrame, max_gap: int = 6 * 3600, min_members: int = 3) -> DataFrame:
    """Runs of at least ``min_members`` sign-ups from one three-octet range, at most ``max_gap`` seconds apart.

    Members without a sign-up time (NULL or 0) or an address (NULL, blank or
    'unknown') are left out.
    """
    address = F.btrim("ip_address", F.lit(" \t"))
    known = (F.col("joined") != 0) & (address != "") & (F.lower(address) != "unknown")
    seconds = members.where(known).groupBy(ip_prefix_label(address).alias("octet13"), "joined").agg(
        F.count(F.lit(1)).alias("members"), F.min("member_id").alias("first_member_id")
    )
    single = seconds.select(
        "octet13", F.floor(F.col("joined") / DAY).alias("_day"), F.col("joined").alias("first_joined"),
        F.col("joined").alias("last_joined"), "members", "first_member_id",
    )
    days = Window.partitionBy("octet13", "_day")
    daily = _joined_runs(single, ["octet13", "_day"], max_gap).withColumn(
        "_edge", (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(days))
    )
    columns = ["octet13", "first_joined", "last_joined", "members", "first_member_id"]
    # A run inside a day has another one on either side, more than the gap away.
    across = _joined_runs(daily.where("_edge"), ["octet13"], max_gap)
    runs = daily.where(~F.col("_edge")).select(*columns).unionByName(across.select(*columns))
    return runs.where(F.col("members") >= min_members)


# Reference SQL (DuckDB) over forum_members.
SIGNUP_BURSTS_SQL = """
WITH m AS (SELECT trim(ip_address, ' \t') AS ip, joined, member_id FROM forum_members WHERE joined <> 0),
p AS (SELECT array_to_string(string_split(ip, '.')[1:3], '.') || '.x' AS octet13, joined, member_id FROM m
      WHERE ip <> '' AND lower(ip) <> 'unknown'),
g AS (SELECT *, coalesce(joined - lag(joined) OVER w > 21600, true) AS apart FROM p WINDOW w AS (PARTITION BY octet13 ORDER BY joined)),
r AS (SELECT *, sum(apart::INT) OVER (PARTITION BY octet13 ORDER BY joined RANGE UNBOUNDED PRECEDING) AS run FROM g)
SELECT octet13, min(joined) AS first_joined, max(joined) AS last_joined, count(*) AS members, min(member_id) AS first_member_id
FROM r GROUP BY octet13, run HAVING count(*) >= 3
"""
