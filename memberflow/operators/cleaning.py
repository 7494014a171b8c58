"""E-mail cleaning over the member table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.email import (
    REJECTED,
    email_domain,
    email_provider,
    email_rejection_reason,
    repair_email,
)


def with_corrected_email(members: DataFrame) -> DataFrame:
    """Add ``corrected_email`` (NULL when rejected), computed exactly once per row.

    The value is produced by a generator (``inline`` of a one-element
    array), which the optimizer does not push filters through; a filter on
    the domain or provider above it is therefore rewritten in terms of the
    stored ``corrected_email`` column instead of repeating the repair rules
    for every reference.
    """
    one = F.array(F.struct(repair_email(F.col("email")).alias("corrected_email")))
    return members.select("*", F.inline(one))


def clean_emails(members: DataFrame) -> DataFrame:
    """Repaired addresses with domain and provider; rejected addresses dropped.

    One row per accepted member row (duplicates kept):
    ``email, posts, corrected_email, tld, provider``.
    """
    corrected = with_corrected_email(members.select("email", "posts"))
    return (
        corrected.where(F.col("corrected_email").isNotNull())
        .withColumn("tld", email_domain(F.col("corrected_email")))
        .withColumn("provider", email_provider(F.col("tld")))
    )


def email_classification(members: DataFrame) -> DataFrame:
    """Every member with its repaired address, domain and provider (NULL when rejected)."""
    return (
        with_corrected_email(members.select("member_id", "email"))
        .withColumn("tld", email_domain(F.col("corrected_email")))
        .withColumn("provider", email_provider(F.col("tld")))
        .withColumn("accepted", F.col("corrected_email").isNotNull())
    )


def rejected_emails(members: DataFrame) -> DataFrame:
    """Members whose address cannot be repaired, with the reason."""
    return (
        members.select("member_id", "email", email_rejection_reason(F.col("email")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def with_provider_class(members: DataFrame, column: str = "provider") -> DataFrame:
    """Add the member's provider class, ``Rejected`` for rejected addresses."""
    provider = email_provider(email_domain(F.col("corrected_email")))
    return with_corrected_email(members).withColumn(column, F.coalesce(provider, F.lit(REJECTED))).drop(
        "corrected_email"
    )


# Reference SQL (DuckDB) for the cleaning rules, over a table or view named
# forum_members.  MEMBERS_CLASSIFIED_SQL adds corrected_email, tld and
# provider (NULL when rejected) to every member row.
REPAIRED_EMAIL_SQL = r"""CASE
  WHEN email IS NULL OR regexp_matches(email, '(?s)^[^@]*@+\z') THEN NULL
  WHEN length(email) - length(replace(email, '@', '')) >= 2
    THEN regexp_replace(email, '(?s)^(.*@)[^@]*@([^@]*)\z', '\1\2')
  WHEN length(email) - length(replace(email, '@', '')) = 1
       AND instr(split_part(email, '@', 2), '.') > 0 THEN email
END"""

PROVIDER_SQL = r"""CASE
  WHEN tld IS NULL THEN NULL
  WHEN contains(tld, 'gmail') THEN 'Gmail'
  WHEN contains(tld, 'yahoo') THEN 'Yahoo'
  WHEN contains(tld, 'hotmail') THEN 'Hotmail'
  WHEN suffix(tld, '.edu') THEN '.edu'
  WHEN contains(tld, '.edu.') THEN substr(tld, instr(tld, '.edu.'))
  WHEN suffix(tld, '.gov') THEN '.gov'
  WHEN contains(tld, '.gov.') THEN substr(tld, instr(tld, '.gov.'))
  ELSE 'Others'
END"""

MEMBERS_CLASSIFIED_SQL = f"""
WITH fm_c AS (SELECT *, {REPAIRED_EMAIL_SQL} AS corrected_email FROM forum_members),
fm_t AS (SELECT *, split_part(corrected_email, '@', 2) AS tld FROM fm_c),
members_classified AS (SELECT *, {PROVIDER_SQL} AS provider FROM fm_t)
"""

CLEAN_EMAILS_SQL = MEMBERS_CLASSIFIED_SQL + """
SELECT email, posts, corrected_email, tld, provider
FROM members_classified WHERE corrected_email IS NOT NULL
"""

EMAIL_CLASSIFICATION_SQL = MEMBERS_CLASSIFIED_SQL + """
SELECT member_id, email, corrected_email, tld, provider, corrected_email IS NOT NULL AS accepted
FROM members_classified
"""

REJECTED_EMAILS_SQL = r"""
SELECT member_id, email,
  CASE WHEN email IS NULL THEN 'null'
       WHEN regexp_matches(email, '(?s)^[^@]*@+\z') THEN 'only_at'
       WHEN NOT contains(email, '@') THEN 'no_at'
       ELSE 'no_dot' END AS reason
FROM forum_members
WHERE email IS NULL OR regexp_matches(email, '(?s)^[^@]*@+\z') OR NOT contains(email, '@')
   OR (length(email) - length(replace(email, '@', '')) = 1 AND instr(split_part(email, '@', 2), '.') = 0)
"""
