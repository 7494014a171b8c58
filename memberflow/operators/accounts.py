"""Folding accounts that share one e-mail address into a single account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.operators.profiles import DUPLICATE_EMAIL_ACCOUNTS_SQL, compared_address, duplicate_email_accounts
from memberflow.schema import MEMBER_COLUMNS

SUMMED = ["posts", "members_profile_views"]
KEPT = [c for c in MEMBER_COLUMNS if c not in ("member_id", *SUMMED)]


def merge_duplicate_accounts(members: DataFrame) -> DataFrame:
    """One row per address, with the smallest member_id, all posts and all profile views.

    Addresses are compared as in ``duplicate_email_accounts``; a member whose
    address is rejected stays alone.  Every other column takes the value of the
    account with the smallest id that has one.  A ``referred_by`` that names a
    folded account follows it to the one that stays, or becomes 0 where that is
    the row itself.

    Each group is an aggregate that tasks combine before the shuffle, so an
    address that very many accounts share costs no more than others.
    """
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("member_id", F.col(c).alias("v"))))["v"]
    address = compared_address(F.col("email"))
    alone = F.when(address.isNull(), F.col("member_id"))
    merged = members.groupBy(address.alias("_address"), alone.alias("_alone")).agg(
        F.min("member_id").alias("_id"),
        *[F.sum(c).cast("long").alias(c) for c in SUMMED],
        *[first(c).alias(c) for c in KEPT],
    ).withColumnRenamed("_id", "member_id")
    folded = duplicate_email_accounts(members).where(F.col("member_id") != F.col("first_member_id")).select(
        F.col("member_id").alias("_folded"), F.col("first_member_id").alias("_stays")
    )
    referrer = (
        F.when(F.col("_stays").isNull(), F.col("referred_by"))
        .when(F.col("_stays") == F.col("member_id"), F.lit(0))
        .otherwise(F.col("_stays"))
    )
    joined = merged.join(folded, F.col("referred_by") == F.col("_folded"), "left")
    return joined.withColumn("referred_by", referrer.cast("long")).select(*MEMBER_COLUMNS)


# Reference SQL (DuckDB) over forum_members.
_VALUE = {c: f"arg_min({c}, m.member_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in KEPT}
_VALUE |= {c: f"CAST(sum({c}) AS BIGINT) AS {c}" for c in SUMMED}

MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH duplicates AS ({DUPLICATE_EMAIL_ACCOUNTS_SQL}),
merged AS (
  SELECT coalesce(first_member_id, m.member_id) AS stays, {", ".join(_VALUE[c] for c in MEMBER_COLUMNS[1:])}
  FROM forum_members m LEFT JOIN duplicates d ON m.member_id = d.member_id GROUP BY 1)
SELECT stays AS member_id, {", ".join(MEMBER_COLUMNS[1:-1])},
  CASE WHEN d.member_id IS NULL OR d.member_id = first_member_id THEN referred_by
       WHEN first_member_id = stays THEN 0 ELSE first_member_id END AS referred_by
FROM merged LEFT JOIN duplicates d ON referred_by = d.member_id
"""
