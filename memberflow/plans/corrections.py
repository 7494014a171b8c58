"""Taking things back out of a replayed master: a faulty export day, or members that the forum has deleted.

An increment can only set values, so neither can be undone by another one.
Both jobs read the lines that the replay has stored, leave some out, and make
the master anew from the rest.  What they leave out is recorded with the
replay's state, so later loads skip it too.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions.time import utc_date
from memberflow.operators.increments import INCREMENT_REPLAY_SQL
from memberflow.plans.replay import (
    Exclusions,
    applied_lines,
    exclusions,
    member_id_of,
    quarantined_lines,
    rewrite_history,
)
from memberflow.sources.catalog import write_table_version


def fullest_export_day(spark: SparkSession, state_root: str) -> dt.date | None:
    """The UTC day whose files gave the replay the most lines, good or bad; the earliest of several."""
    good = applied_lines(spark, state_root)
    if good is None:
        return None
    lines = good.select("exported_at").union(quarantined_lines(spark, state_root).select("exported_at"))
    days = lines.groupBy(utc_date(F.col("exported_at")).alias("day")).count()
    found = days.orderBy(F.col("count").desc(), "day").first()
    return found["day"] if found else None


def withdraw_increments(
    spark: SparkSession, base_master: DataFrame, state_root: str, table: str, day: dt.date | None = None
) -> DataFrame:
    """The master as the replay would have made it without the lines exported on ``day`` (UTC).

    Values set on that day give way to those they replaced, and members known
    only from it are gone.  Without ``day``, the fullest one is withdrawn.
    ``base_master`` is the master that the replay started from.
    """
    before = exclusions(spark, state_root)
    day = day or fullest_export_day(spark, state_root)
    days = tuple(sorted({*before.days, day} - {None}))
    return rewrite_history(spark, base_master, state_root, table, Exclusions(days, before.removed_path))


def remove_deleted_members(
    spark: SparkSession,
    export: DataFrame,
    base_master: DataFrame,
    state_root: str,
    table: str,
    quarantine_table: str,
    quarantine_location: str,
) -> DataFrame:
    """Remove all members that the forum's current full ``export`` lacks, and return the remaining master.

    Their master rows, stored lines and rejected rows go, also those in the
    quarantine of the first load; only their ids are kept, to skip them in
    later loads.  A ``referred_by`` that names one stays.  Earlier versions of
    the tables and of the replay's state are no longer read, but their files
    stay until the storage system expires them.
    """
    before = exclusions(spark, state_root)
    rejected = spark.table(quarantine_table)
    seen = [base_master, applied_lines(spark, state_root), quarantined_lines(spark, state_root), rejected]
    known = [rows.select(member_id_of(rows).alias("member_id")) for rows in seen if rows is not None]
    if before.removed_path:
        known.append(spark.read.parquet(before.removed_path))
    ids = known[0]
    for more in known[1:]:
        ids = ids.union(more)
    removed = f"{state_root}/removed/{uuid.uuid4().hex[:12]}"
    gone = ids.where(F.col("member_id").isNotNull()).distinct().join(export.select("member_id"), "member_id", "left_anti")
    gone.write.parquet(removed)
    excluded = Exclusions(before.days, removed)
    write_table_version(excluded.drop_from(rejected), quarantine_table, quarantine_location)
    return rewrite_history(spark, base_master, state_root, table, excluded)


# Reference SQL (DuckDB) over member_seed, member_increments and forum_members.

WITHDRAW_INCREMENTS_SQL = f"""
WITH first_copies AS (
  SELECT DISTINCT ON (source_file, line_no) *, CAST(timezone('UTC', exported_at) AS DATE) AS export_day
  FROM member_increments ORDER BY source_file, line_no, arrived_at),
fullest AS (SELECT export_day FROM first_copies GROUP BY 1 ORDER BY count(*) DESC, export_day LIMIT 1),
remaining AS (SELECT * FROM first_copies WHERE export_day <> (SELECT export_day FROM fullest))
SELECT * FROM ({INCREMENT_REPLAY_SQL.replace("member_increments", "remaining")})
"""

REMOVE_DELETED_MEMBERS_SQL = f"""
SELECT * FROM ({INCREMENT_REPLAY_SQL}) WHERE member_id IN (SELECT member_id FROM forum_members)
"""
