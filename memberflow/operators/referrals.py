"""Referral reports over the member table's ``referred_by`` self-reference.

A member's ``referred_by`` holds the ``member_id`` of the member who
referred them; 0 means none.  One referrer can account for a large share
of all members, so counts are aggregated by referrer id first (combined on
the map side) and only then joined to the referrer rows, which keeps the
hot referrer from concentrating rows in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.operators.ranking import rank_by_value, sort_by_measure


def _referring(members: DataFrame) -> DataFrame:
    return members.where(F.col("referred_by").isNotNull() & (F.col("referred_by") != 0))


def _referrers(members: DataFrame, name: str = "referred_by_name") -> DataFrame:
    return members.select(F.col("member_id").alias("_rid"), F.col("name").alias(name))


def referral_pairs(members: DataFrame) -> DataFrame:
    """Each referred member with its referrer's name; unknown referrers give no row."""
    m = _referring(members).select("member_id", "name", "referred_by")
    r = _referrers(members)
    return m.join(r, m.referred_by == r._rid, "inner").select(
        "member_id", "name", "referred_by", "referred_by_name"
    )


def _per_referrer(members: DataFrame) -> DataFrame:
    return _referring(members).groupBy("referred_by").agg(
        F.count(F.lit(1)).alias("referred"), F.sum("posts").cast("long").alias("referred_posts")
    )


def referral_counts(members: DataFrame, ordered: bool = True) -> DataFrame:
    """People referred per referrer name; namesakes merge, a NULL name is its own group."""
    per_id = _per_referrer(members)
    r = _referrers(members)
    out = (
        per_id.join(r, per_id.referred_by == r._rid, "inner")
        .groupBy("referred_by_name")
        .agg(F.sum("referred").cast("long").alias("no_of_people_referred"))
    )
    return sort_by_measure(out, "no_of_people_referred", "referred_by_name") if ordered else out


def referral_counts_by_id(members: DataFrame) -> DataFrame:
    """Referrers by member id: members referred, their posts, and a rank with ties."""
    per_id = _per_referrer(members)
    r = _referrers(members, "referrer_name")
    joined = per_id.join(r, per_id.referred_by == r._rid, "inner").select(
        F.col("_rid").alias("referrer_id"), "referrer_name", "referred", "referred_posts"
    )
    return rank_by_value(joined, "referred").select(
        "referrer_id", "referrer_name", "referred", "referred_posts", "rank_"
    )


def top_referrers(members: DataFrame, k: int = 10) -> DataFrame:
    """Referrers ranked k or better; more than k rows when the k-th place is tied."""
    return (
        referral_counts_by_id(members)
        .where(F.col("rank_") <= k)
        .select("referrer_id", "referrer_name", "referred", "rank_")
        .orderBy("rank_", "referrer_id")
    )


def unresolved_referrals(members: DataFrame) -> DataFrame:
    """Members whose non-zero referrer id matches no member (negative ids included)."""
    ids = members.select(F.col("member_id").alias("_rid"))
    return (
        _referring(members)
        .join(ids, F.col("referred_by") == F.col("_rid"), "left_anti")
        .select("member_id", "referred_by")
    )


# Reference SQL (DuckDB) over forum_members.
REFERRAL_PAIRS_SQL = """
SELECT m.member_id, m.name, m.referred_by, r.name AS referred_by_name
FROM forum_members m JOIN forum_members r ON m.referred_by = r.member_id
WHERE m.referred_by <> 0
"""

REFERRAL_COUNTS_SQL = f"""
SELECT referred_by_name, count(*) AS no_of_people_referred FROM ({REFERRAL_PAIRS_SQL}) p
GROUP BY referred_by_name ORDER BY no_of_people_referred DESC, referred_by_name ASC NULLS LAST
"""

REFERRAL_COUNTS_BY_ID_SQL = f"""
WITH c AS (SELECT r.member_id AS referrer_id, any_value(r.name) AS referrer_name, count(*) AS referred,
                  CAST(sum(m.posts) AS BIGINT) AS referred_posts
           FROM forum_members m JOIN forum_members r ON m.referred_by = r.member_id
           WHERE m.referred_by <> 0 GROUP BY r.member_id)
SELECT referrer_id, referrer_name, referred, referred_posts,
       CAST(rank() OVER (ORDER BY referred DESC) AS INTEGER) AS rank_ FROM c
"""

TOP_REFERRERS_SQL = f"""
SELECT referrer_id, referrer_name, referred, rank_ FROM ({REFERRAL_COUNTS_BY_ID_SQL}) WHERE rank_ <= 10
ORDER BY rank_, referrer_id
"""

UNRESOLVED_REFERRALS_SQL = """
SELECT member_id, referred_by FROM forum_members m
WHERE referred_by IS NOT NULL AND referred_by <> 0
  AND NOT EXISTS (SELECT 1 FROM forum_members r WHERE r.member_id = m.referred_by)
"""
