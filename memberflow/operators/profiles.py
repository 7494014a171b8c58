"""Member-level analyses: profiles, top posters, shared addresses, domain typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.functions.birthday import birthday_status
from memberflow.functions.email import email_domain, email_provider, repair_email
from memberflow.functions.ip import ip_class, ip_first_octet, is_class_c
from memberflow.functions.time import epoch_year
from memberflow.operators.cleaning import MEMBERS_CLASSIFIED_SQL, with_provider_class
from memberflow.operators.reports import CLASS_C_LABEL_SQL, IP_CLASS_SQL, OCTET_VALUE_SQL, UTC_YEAR_SQL


def member_profile(members: DataFrame) -> DataFrame:
    """One enriched row per member: provider, domain, sign-up year, birthday status,
    address class, resolved referrer and how many members it referred."""
    corrected = repair_email(F.col("email"))
    tld = email_domain(corrected)
    ip = F.col("ip_address")
    base = members.select(
        "member_id",
        email_provider(tld).alias("provider"),
        tld.alias("tld"),
        epoch_year(F.col("joined")).alias("year_joined"),
        birthday_status(F.col("bday_day"), F.col("bday_month"), F.col("bday_year")).alias("birthday_status"),
        F.when(ip.isNotNull() & (ip != ""), ip_class(ip_first_octet(ip))).alias("ip_class"),
        "referred_by",
    )
    referrers = members.select(F.col("member_id").alias("referrer_id"), F.col("name").alias("referrer_name"))
    referred = (
        members.where(F.col("referred_by").isNotNull())
        .groupBy(F.col("referred_by").alias("_rid"))
        .agg(F.count(F.lit(1)).alias("referred"))
    )
    # Most members name no referrer, which is 0 or null: they skip the shuffle.  A member of id 0 is one row.
    named = F.coalesce(F.col("referred_by") != 0, F.lit(False))
    found = F.col("referred_by") == F.col("referrer_id")
    with_ref = base.where(named).join(referrers, found, "left").unionByName(
        base.where(~named).join(F.broadcast(referrers.where("referrer_id = 0")), found, "left")
    )
    return with_ref.join(referred, with_ref.member_id == referred._rid, "left").select(
        "member_id", "provider", "tld", "year_joined", "birthday_status", "ip_class",
        "referrer_id", "referrer_name", F.coalesce("referred", F.lit(0)).cast("long").alias("referred"),
    )


def class_c_share_by_provider(members: DataFrame) -> DataFrame:
    """Per provider class: members, Class C sign-up addresses and their share."""
    return (
        with_provider_class(members)
        .groupBy("provider")
        .agg(F.count(F.lit(1)).alias("members"),
             F.count(F.when(is_class_c(F.col("ip_address")), True)).alias("class_c"))
        .withColumn("share", F.col("class_c") / F.col("members"))
    )


def top_posters_per_provider(members: DataFrame, k: int = 3) -> DataFrame:
    """The k members with most posts in each provider class, ties kept.

    Ranks are computed over distinct (provider, posts) values; only the
    values ranked k or better (at most k per provider) are joined back.
    """
    m = with_provider_class(members).where(F.col("posts").isNotNull())
    values = m.groupBy("provider", "posts").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("provider").orderBy(F.col("posts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("rank_", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
    keep = ranked.where(F.col("rank_") <= k).select("provider", "posts", "rank_")
    return m.join(keep, ["provider", "posts"]).select("provider", "member_id", "name", "posts", "rank_")


def referral_effect_on_posts(members: DataFrame) -> DataFrame:
    """Members, average posts and profile views per (sign-up year, referred or not)."""
    ids = members.select(F.col("member_id").alias("_rid")).distinct()
    named = F.coalesce(F.col("referred_by") != 0, F.lit(False))
    dated = members.where(F.col("joined").isNotNull())
    flagged = dated.where(named).join(ids, F.col("referred_by") == F.col("_rid"), "left").unionByName(
        dated.where(~named).withColumn("_rid", F.lit(None).cast("long"))
    )
    return (
        flagged.select(
            epoch_year(F.col("joined")).alias("year_joined"),
            F.col("_rid").isNotNull().alias("referred"),
            "posts", "members_profile_views",
        )
        .groupBy("year_joined", "referred")
        .agg(F.count(F.lit(1)).alias("members"), F.avg("posts").alias("avg_posts"),
             F.avg("members_profile_views").alias("avg_profile_views"))
    )


def shared_ip_addresses(members: DataFrame, min_members: int = 2) -> DataFrame:
    """Sign-up addresses (trimmed) held by at least ``min_members`` members."""
    ip = F.trim(F.col("ip_address"))
    return (
        members.select(ip.alias("ip_address"), "member_id", "posts")
        .where(F.col("ip_address").isNotNull() & (F.col("ip_address") != "") & (F.lower("ip_address") != "unknown"))
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("members"), F.min("member_id").alias("first_member_id"),
             F.sum("posts").cast("long").alias("total_posts"))
        .where(F.col("members") >= min_members)
    )


def _small_letters(text: Column) -> Column:
    """Each character in lower case by itself: a capital sigma gives the same letter at a word's end."""
    return F.lower(F.translate(text, "Σ", "σ"))


def compared_address(email: Column) -> Column:
    """The repaired address, trimmed and in lower case; NULL if the address is rejected."""
    return _small_letters(F.trim(repair_email(email)))


def duplicate_email_accounts(members: DataFrame) -> DataFrame:
    """Members whose repaired address (trimmed, lower-cased) is shared with another member.

    Addresses are counted first (combined on the map side); only shared
    ones are joined back to the members.
    """
    addr = members.select("member_id", compared_address(F.col("email")).alias("address")).where(
        F.col("address").isNotNull()
    )
    shared = (
        addr.groupBy("address")
        .agg(F.count(F.lit(1)).alias("accounts"), F.min("member_id").alias("first_member_id"))
        .where(F.col("accounts") >= 2)
    )
    return addr.join(shared, "address").select("member_id", "address", "accounts", "first_member_id")


def _deletion_variants(s: F.Column) -> F.Column:
    """The string and every string made from it by deleting one or two characters.

    Two strings within edit distance 2 always share one such variant, so
    joining on variants finds every candidate pair without comparing all
    pairs.
    """
    n = F.length(s)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    one = F.transform(idx, lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))
    two = F.flatten(F.transform(one, lambda v: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))),
        lambda j: F.concat(F.substr(v, F.lit(1), j - 1), F.substr(v, j + 1)),
    )))
    return F.array_distinct(F.concat(F.array(s), one, two))


def domain_typo_candidates(domains: DataFrame, min_addresses: int = 1000, max_distance: int = 2) -> DataFrame:
    """Likely misspellings of big domains.

    Input: ``domain_counts`` rows (``tld, addresses``).  A big domain has at
    least ``min_addresses`` addresses; a candidate is another domain with
    fewer addresses whose lower-cased, trimmed text is within edit distance
    ``max_distance`` of the big one's.  Candidate pairs come from an
    equi-join on deletion variants, limited to domains whose length can be
    within the distance, and every pair is verified with ``levenshtein``.
    """
    norm = F.lower(F.trim(F.col("tld")))
    d = domains.select("tld", "addresses", norm.alias("_norm")).where(F.col("tld").isNotNull())
    big = d.where(F.col("addresses") >= min_addresses)
    longest = big.agg(F.max(F.length("_norm"))).scalar()
    small = d.where(F.length("_norm") <= longest + max_distance)
    bv = big.select(F.col("tld").alias("suggested"), F.col("addresses").alias("_big_n"),
                    F.col("_norm").alias("_bnorm"), F.explode(_deletion_variants(F.col("_norm"))).alias("_v"))
    sv = small.select("tld", "addresses", "_norm", F.explode(_deletion_variants(F.col("_norm"))).alias("_v"))
    pairs = (
        sv.join(bv, "_v")
        .where((F.col("tld") != F.col("suggested")) & (F.col("addresses") < F.col("_big_n")))
        .select("tld", "suggested", "addresses", "_norm", "_bnorm")
        .dropDuplicates(["tld", "suggested"])
    )
    dist = F.levenshtein(F.col("_norm"), F.col("_bnorm"))
    return pairs.select("tld", "suggested", dist.cast("int").alias("distance"), "addresses").where(
        F.col("distance") <= max_distance
    )


# Reference SQL (DuckDB) over forum_members.

MEMBER_PROFILE_SQL = MEMBERS_CLASSIFIED_SQL + f"""
, referred AS (SELECT referred_by, count(*) AS n FROM forum_members WHERE referred_by IS NOT NULL GROUP BY 1)
SELECT m.member_id, m.provider, m.tld, {UTC_YEAR_SQL.replace("joined", "m.joined")} AS year_joined,
  CASE WHEN m.bday_day IS NULL OR m.bday_month IS NULL OR m.bday_year IS NULL THEN 'null'
       WHEN m.bday_day = 0 AND m.bday_month = 0 AND m.bday_year = 0 THEN 'unset'
       WHEN m.bday_day BETWEEN 1 AND 31 AND m.bday_month BETWEEN 1 AND 12 AND m.bday_year > 0 THEN 'valid'
       ELSE 'invalid' END AS birthday_status,
  CASE WHEN m.ip_address IS NOT NULL AND m.ip_address <> '' THEN
    {IP_CLASS_SQL.format(v=OCTET_VALUE_SQL.format(o="split_part(m.ip_address, '.', 1)"))} END AS ip_class,
  r.member_id AS referrer_id, r.name AS referrer_name, coalesce(c.n, 0) AS referred
FROM members_classified m
LEFT JOIN forum_members r ON m.referred_by = r.member_id
LEFT JOIN referred c ON c.referred_by = m.member_id
"""

CLASS_C_SHARE_BY_PROVIDER_SQL = MEMBERS_CLASSIFIED_SQL + f"""
SELECT coalesce(provider, 'Rejected') AS provider, count(*) AS members,
       count(*) FILTER (WHERE ({CLASS_C_LABEL_SQL}) IS NOT NULL) AS class_c,
       count(*) FILTER (WHERE ({CLASS_C_LABEL_SQL}) IS NOT NULL) / count(*) AS share
FROM members_classified GROUP BY 1
"""

TOP_POSTERS_PER_PROVIDER_SQL = MEMBERS_CLASSIFIED_SQL + """
SELECT provider, member_id, name, posts, rank_ FROM (
  SELECT coalesce(provider, 'Rejected') AS provider, member_id, name, posts,
         CAST(rank() OVER (PARTITION BY coalesce(provider, 'Rejected') ORDER BY posts DESC) AS INTEGER) AS rank_
  FROM members_classified WHERE posts IS NOT NULL) WHERE rank_ <= 3
"""

REFERRAL_EFFECT_ON_POSTS_SQL = f"""
SELECT {UTC_YEAR_SQL.replace("joined", "m.joined")} AS year_joined,
       (m.referred_by <> 0 AND r.member_id IS NOT NULL) AS referred,
       count(*) AS members, avg(m.posts) AS avg_posts, avg(m.members_profile_views) AS avg_profile_views
FROM forum_members m LEFT JOIN forum_members r ON m.referred_by = r.member_id AND m.referred_by <> 0
WHERE m.joined IS NOT NULL GROUP BY 1, 2
"""

SHARED_IP_ADDRESSES_SQL = """
SELECT trim(ip_address) AS ip_address, count(*) AS members, min(member_id) AS first_member_id,
       CAST(sum(posts) AS BIGINT) AS total_posts
FROM forum_members
WHERE ip_address IS NOT NULL AND trim(ip_address) <> '' AND lower(trim(ip_address)) <> 'unknown'
GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_EMAIL_ACCOUNTS_SQL = MEMBERS_CLASSIFIED_SQL + """
, a AS (SELECT member_id, lower(trim(corrected_email)) AS address FROM members_classified
        WHERE corrected_email IS NOT NULL)
SELECT member_id, address, count(*) OVER (PARTITION BY address) AS accounts,
       min(member_id) OVER (PARTITION BY address) AS first_member_id
FROM a QUALIFY count(*) OVER (PARTITION BY address) >= 2
"""

DOMAIN_TYPO_CANDIDATES_SQL = MEMBERS_CLASSIFIED_SQL + """
, d AS (SELECT tld, count(*) AS addresses FROM members_classified WHERE corrected_email IS NOT NULL GROUP BY tld)
SELECT t.tld, b.tld AS suggested, CAST(levenshtein(lower(trim(t.tld)), lower(trim(b.tld))) AS INTEGER) AS distance,
       t.addresses
FROM d b JOIN d t ON t.addresses < b.addresses
WHERE b.addresses >= 1000 AND levenshtein(lower(trim(t.tld)), lower(trim(b.tld))) <= 2
"""
