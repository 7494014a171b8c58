"""Member reports: birthdays, sign-ups, e-mail providers, IP ranges.

Tabular reports return ``key, measure`` rows in a repeatable order:
measure descending, then key ascending with NULL keys last (``ordered=False``
skips the global sort, for writing tables).  Every
aggregate is a plain ``groupBy``, so Spark combines partial counts on the
map side before the shuffle; a hot key such as one dominant e-mail domain
is reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.functions.birthday import birthday_status, valid_birthday
from memberflow.functions.email import BIG_PROVIDERS, OTHERS
from memberflow.functions.ip import class_c_label, ip_class, ip_first_octet, ip_prefix_label
from memberflow.functions.time import epoch_month_start, epoch_year
from memberflow.operators.cleaning import MEMBERS_CLASSIFIED_SQL, with_provider_class
from memberflow.operators.ranking import extreme_groups, sort_by_measure

LARGE_DOMAIN_THRESHOLD = 10000


def valid_birthdays(members: DataFrame) -> DataFrame:
    return members.where(valid_birthday(F.col("bday_day"), F.col("bday_month"), F.col("bday_year")))


def birth_day_counts(members: DataFrame) -> DataFrame:
    return valid_birthdays(members).groupBy("bday_day").agg(F.count(F.lit(1)).alias("birthdays"))


def birth_month_counts(members: DataFrame) -> DataFrame:
    return valid_birthdays(members).groupBy("bday_month").agg(F.count(F.lit(1)).alias("birthdays"))


def signup_year_counts(members: DataFrame, zone: str = "UTC") -> DataFrame:
    """Sign-ups per calendar year of ``joined``; NULL ``joined`` is ignored."""
    return (
        members.where(F.col("joined").isNotNull())
        .select(epoch_year(F.col("joined"), zone).alias("year_joined"))
        .groupBy("year_joined")
        .agg(F.count(F.lit(1)).alias("signups"))
    )


def most_frequent_birth_day(members: DataFrame) -> DataFrame:
    """Day(s) of the month with the most valid birthdays; ties all kept."""
    return extreme_groups(birth_day_counts(members), "bday_day", "birthdays", largest=True)


def least_frequent_birth_month(members: DataFrame) -> DataFrame:
    """Month(s) with the fewest valid birthdays, among months that occur."""
    return extreme_groups(birth_month_counts(members), "bday_month", "birthdays", largest=False)


def peak_signup_year(members: DataFrame, zone: str = "UTC") -> DataFrame:
    """Year(s) with the most sign-ups, in the given time zone."""
    return extreme_groups(signup_year_counts(members, zone), "year_joined", "signups", largest=True)


def edu_gov_counts(cleaned: DataFrame, ordered: bool = True) -> DataFrame:
    """Members per provider among education and government domains.

    Brands outrank suffixes, so a Yahoo domain ending in ``.edu`` counts
    under Yahoo; a domain of provider Others is left out.
    """
    out = (
        cleaned.where(F.col("tld").contains("gov") | F.col("tld").contains("edu"))
        .where(F.col("provider") != OTHERS)
        .groupBy("provider")
        .agg(F.count(F.lit(1)).alias("eduGov_Count"))
    )
    return sort_by_measure(out, "eduGov_Count", "provider") if ordered else out


def large_email_domains(cleaned: DataFrame, threshold: int = LARGE_DOMAIN_THRESHOLD, ordered: bool = True) -> DataFrame:
    """Domains with strictly more than ``threshold`` cleaned addresses."""
    out = (
        cleaned.groupBy("tld")
        .agg(F.count(F.lit(1)).alias("tld_count"))
        .where(F.col("tld_count") > threshold)
    )
    return sort_by_measure(out, "tld_count", "tld") if ordered else out


def posts_by_provider(cleaned: DataFrame, ordered: bool = True) -> DataFrame:
    """Total posts for each of Gmail, Yahoo and Hotmail that has rows."""
    out = (
        cleaned.where(F.col("provider").isin(BIG_PROVIDERS))
        .groupBy("provider")
        .agg(F.sum("posts").cast("long").alias("posts_count"))
    )
    return sort_by_measure(out, "posts_count", "provider") if ordered else out


def class_c_by_first_octet(members: DataFrame, ordered: bool = True) -> DataFrame:
    """Class C addresses per first octet, labelled like ``193.x.x.x``."""
    out = (
        members.select(class_c_label(F.col("ip_address")).alias("ipClassC"))
        .where(F.col("ipClassC").isNotNull())
        .groupBy("ipClassC")
        .agg(F.count(F.lit(1)).alias("count_octet1"))
    )
    return sort_by_measure(out, "count_octet1", "ipClassC") if ordered else out


def ip_prefix_frequency(members: DataFrame, ordered: bool = True) -> DataFrame:
    """Rows per first-three-octet prefix, labelled like ``10.1.2.x``."""
    out = (
        members.select(ip_prefix_label(F.col("ip_address")).alias("octet13"))
        .where(F.col("octet13").isNotNull())
        .groupBy("octet13")
        .agg(F.count(F.lit(1)).alias("occurrence"))
    )
    return sort_by_measure(out, "occurrence", "octet13") if ordered else out


def ip_first_octet_counts(members: DataFrame) -> DataFrame:
    """Members per first-octet text, with the octet's address class."""
    return (
        members.where(F.col("ip_address").isNotNull() & (F.col("ip_address") != ""))
        .select(ip_first_octet(F.col("ip_address")).alias("octet"))
        .groupBy("octet")
        .agg(F.count(F.lit(1)).alias("members"))
        .select("octet", ip_class(F.col("octet")).alias("ip_class"), "members")
    )


def provider_member_counts(cleaned: DataFrame) -> DataFrame:
    """Members, total and average posts per provider class of cleaned addresses."""
    return cleaned.groupBy("provider").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("posts").cast("long").alias("posts_total"),
        F.avg("posts").alias("avg_posts"),
    )


def domain_counts(cleaned: DataFrame) -> DataFrame:
    """Addresses and posts for every domain, with its provider class."""
    return cleaned.groupBy("tld").agg(
        F.any_value("provider").alias("provider"),
        F.count(F.lit(1)).alias("addresses"),
        F.sum("posts").cast("long").alias("posts_total"),
    ).select("tld", "provider", "addresses", "posts_total")


def birth_day_histogram(spark: SparkSession, members: DataFrame) -> DataFrame:
    """All 31 days with their valid-birthday counts, and which days hold the maximum."""
    days = spark.range(1, 32).select(F.col("id").cast("int").alias("bday_day"))
    hist = days.join(birth_day_counts(members), "bday_day", "left").select(
        "bday_day", F.coalesce("birthdays", F.lit(0)).cast("long").alias("birthdays")
    )
    top = F.max("birthdays").over(Window.partitionBy(F.lit(0)))
    return hist.withColumn("is_max", (F.col("birthdays") == top) & (top > 0)).orderBy("bday_day")


def birth_month_histogram(spark: SparkSession, members: DataFrame) -> DataFrame:
    """All 12 months with their valid-birthday counts, and which non-empty months hold the minimum."""
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("bday_month"))
    hist = months.join(birth_month_counts(members), "bday_month", "left").select(
        "bday_month", F.coalesce("birthdays", F.lit(0)).cast("long").alias("birthdays")
    )
    low = F.min(F.when(F.col("birthdays") > 0, F.col("birthdays"))).over(Window.partitionBy(F.lit(0)))
    return hist.withColumn(
        "is_min", F.coalesce((F.col("birthdays") > 0) & (F.col("birthdays") == low), F.lit(False))
    ).orderBy("bday_month")


def birthday_validity_summary(members: DataFrame) -> DataFrame:
    """Members per birthday status: null, unset, valid or invalid."""
    return (
        members.select(birthday_status(F.col("bday_day"), F.col("bday_month"), F.col("bday_year")).alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def signups_by_month(spark: SparkSession, members: DataFrame, zone: str = "UTC") -> DataFrame:
    """Monthly sign-ups from the first to the last month, gaps as 0, with a running total.

    The month series is generated from the bounds (one row per month, a
    few hundred at most) and the running total is a window over it.
    """
    monthly = (
        members.where(F.col("joined").isNotNull())
        .select(epoch_month_start(F.col("joined"), zone).alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    series = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = series.join(monthly, "month", "left").select(
        "month", F.coalesce("signups", F.lit(0)).cast("long").alias("signups")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("members_to_date", F.sum("signups").over(running).cast("long")).orderBy("month")


def signups_by_year_and_provider(members: DataFrame, zone: str = "UTC") -> DataFrame:
    """Sign-ups per (year, provider class) and the share of the year's sign-ups."""
    counts = (
        with_provider_class(members.where(F.col("joined").isNotNull()))
        .select(epoch_year(F.col("joined"), zone).alias("year_joined"), "provider")
        .groupBy("year_joined", "provider")
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    per_year = Window.partitionBy("year_joined")
    return counts.withColumn("share", F.col("signups") / F.sum("signups").over(per_year))


def posts_by_signup_year(members: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per sign-up year: members, posters, total, average and lower-median posts.

    The lower median is found from counts per distinct posts value within
    each year (the element at position ceil(n/2)), so no year's rows are
    gathered in one task.
    """
    m = members.where(F.col("joined").isNotNull()).select(
        epoch_year(F.col("joined"), zone).alias("year_joined"), "posts"
    )
    totals = m.groupBy("year_joined").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("posts") > 0, True)).alias("posters"),
        F.sum("posts").cast("long").alias("posts_total"),
        F.avg("posts").alias("avg_posts"),
    )
    median = lower_quantile(m.where(F.col("posts").isNotNull()), ["year_joined"], "posts", 0.5, "median_posts")
    return totals.join(median, "year_joined", "left").select(
        "year_joined", "members", "posters", "posts_total", "avg_posts", "median_posts"
    )


def lower_quantile(df: DataFrame, keys: list[str], value: str, q: float, name: str) -> DataFrame:
    """Exact element at 1-based position ceil(q*n) of each group's ascending values.

    Rows are first counted per (group, value), which collapses a group to
    its distinct values; a running count over those finds the position.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    running = counts.withColumn("_run", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    target = F.ceil(F.col("_n") * F.lit(q))
    return (
        running.where((F.col("_run") >= target) & (F.col("_run") - F.col("_c") < target))
        .select(*keys, F.col(value).alias(name))
    )


# Reference SQL (DuckDB) for the reports, over forum_members.
UTC_YEAR_SQL = "CAST(year(epoch_ms(joined * 1000)) AS INTEGER)"
VALID_BIRTHDAY_SQL = "(bday_day BETWEEN 1 AND 31 AND bday_month BETWEEN 1 AND 12 AND bday_year > 0)"
FIRST_OCTET_SQL = "split_part(ip_address, '.', 1)"
OCTET_VALUE_SQL = (
    "CASE WHEN regexp_matches(trim({o}, ' \t'), '^[+-]?[0-9]+\\z') "
    "THEN TRY_CAST(trim({o}, ' \t') AS DECIMAL(38,0)) END"
)
CLASS_C_LABEL_SQL = (
    f"CASE WHEN {OCTET_VALUE_SQL.format(o=FIRST_OCTET_SQL)} BETWEEN 192 AND 223 "
    f"THEN {FIRST_OCTET_SQL} || '.x.x.x' END"
)
IP_PREFIX_SQL = (
    "CASE WHEN ip_address IS NOT NULL AND ip_address <> '' "
    "THEN array_to_string(string_split(ip_address, '.')[1:3], '.') || '.x' END"
)
IP_CLASS_SQL = """CASE
  WHEN {v} BETWEEN 0 AND 127 THEN 'A' WHEN {v} BETWEEN 128 AND 191 THEN 'B'
  WHEN {v} BETWEEN 192 AND 223 THEN 'C' WHEN {v} BETWEEN 224 AND 239 THEN 'D'
  WHEN {v} BETWEEN 240 AND 255 THEN 'E' ELSE 'invalid' END"""

MOST_FREQUENT_BIRTH_DAY_SQL = f"""
WITH c AS (SELECT bday_day, count(*) AS n FROM forum_members WHERE {VALID_BIRTHDAY_SQL} GROUP BY bday_day)
SELECT bday_day FROM c WHERE n = (SELECT max(n) FROM c) ORDER BY bday_day
"""

LEAST_FREQUENT_BIRTH_MONTH_SQL = f"""
WITH c AS (SELECT bday_month, count(*) AS n FROM forum_members WHERE {VALID_BIRTHDAY_SQL} GROUP BY bday_month)
SELECT bday_month FROM c WHERE n = (SELECT min(n) FROM c) ORDER BY bday_month
"""

PEAK_SIGNUP_YEAR_SQL = f"""
WITH c AS (SELECT {UTC_YEAR_SQL} AS year_joined, count(*) AS n FROM forum_members
           WHERE joined IS NOT NULL GROUP BY 1)
SELECT year_joined FROM c WHERE n = (SELECT max(n) FROM c) ORDER BY year_joined
"""

SIGNUP_YEAR_COUNTS_SQL = f"""
SELECT {UTC_YEAR_SQL} AS year_joined, count(*) AS signups
FROM forum_members WHERE joined IS NOT NULL GROUP BY 1
"""

CLASS_C_BY_FIRST_OCTET_SQL = f"""
SELECT ipClassC, count(*) AS count_octet1 FROM (SELECT {CLASS_C_LABEL_SQL} AS ipClassC FROM forum_members)
WHERE ipClassC IS NOT NULL GROUP BY ipClassC ORDER BY count_octet1 DESC, ipClassC ASC NULLS LAST
"""

IP_PREFIX_FREQUENCY_SQL = f"""
SELECT octet13, count(*) AS occurrence FROM (SELECT {IP_PREFIX_SQL} AS octet13 FROM forum_members)
WHERE octet13 IS NOT NULL GROUP BY octet13 ORDER BY occurrence DESC, octet13 ASC NULLS LAST
"""

IP_FIRST_OCTET_COUNTS_SQL = f"""
SELECT octet, {IP_CLASS_SQL.format(v=OCTET_VALUE_SQL.format(o="octet"))} AS ip_class, members
FROM (SELECT {FIRST_OCTET_SQL} AS octet, count(*) AS members FROM forum_members
      WHERE ip_address IS NOT NULL AND ip_address <> '' GROUP BY 1)
"""

BIRTH_DAY_HISTOGRAM_SQL = f"""
WITH c AS (SELECT bday_day, count(*) AS n FROM forum_members WHERE {VALID_BIRTHDAY_SQL} GROUP BY bday_day),
d AS (SELECT CAST(range AS INTEGER) AS bday_day FROM range(1, 32)),
h AS (SELECT d.bday_day, coalesce(c.n, 0) AS birthdays FROM d LEFT JOIN c USING (bday_day))
SELECT bday_day, birthdays, birthdays = (SELECT max(birthdays) FROM h) AND birthdays > 0 AS is_max
FROM h ORDER BY bday_day
"""

BIRTH_MONTH_HISTOGRAM_SQL = f"""
WITH c AS (SELECT bday_month, count(*) AS n FROM forum_members WHERE {VALID_BIRTHDAY_SQL} GROUP BY bday_month),
d AS (SELECT CAST(range AS INTEGER) AS bday_month FROM range(1, 13)),
h AS (SELECT d.bday_month, coalesce(c.n, 0) AS birthdays FROM d LEFT JOIN c USING (bday_month))
SELECT bday_month, birthdays,
  coalesce(birthdays > 0 AND birthdays = (SELECT min(birthdays) FROM h WHERE birthdays > 0), false) AS is_min
FROM h ORDER BY bday_month
"""

BIRTHDAY_VALIDITY_SUMMARY_SQL = f"""
SELECT CASE WHEN bday_day IS NULL OR bday_month IS NULL OR bday_year IS NULL THEN 'null'
            WHEN bday_day = 0 AND bday_month = 0 AND bday_year = 0 THEN 'unset'
            WHEN {VALID_BIRTHDAY_SQL} THEN 'valid' ELSE 'invalid' END AS status,
       count(*) AS members
FROM forum_members GROUP BY 1
"""

SIGNUPS_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', epoch_ms(joined * 1000)) AS DATE) AS month, count(*) AS n
           FROM forum_members WHERE joined IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
f AS (SELECT s.month, coalesce(m.n, 0) AS signups FROM s LEFT JOIN m USING (month))
SELECT month, signups, CAST(sum(signups) OVER (ORDER BY month) AS BIGINT) AS members_to_date FROM f ORDER BY month
"""

POSTS_BY_SIGNUP_YEAR_SQL = f"""
SELECT {UTC_YEAR_SQL} AS year_joined, count(*) AS members, count(*) FILTER (WHERE posts > 0) AS posters,
       CAST(sum(posts) AS BIGINT) AS posts_total, avg(posts) AS avg_posts,
       CAST(quantile_disc(posts, 0.5) AS INTEGER) AS median_posts
FROM forum_members WHERE joined IS NOT NULL GROUP BY 1
"""


_CLEANED = MEMBERS_CLASSIFIED_SQL + ", cleaned AS (SELECT * FROM members_classified WHERE corrected_email IS NOT NULL)\n"

EDU_GOV_COUNTS_SQL = _CLEANED + """
SELECT provider, count(*) AS eduGov_Count FROM cleaned
WHERE (contains(tld, 'gov') OR contains(tld, 'edu')) AND provider <> 'Others'
GROUP BY provider ORDER BY eduGov_Count DESC, provider ASC NULLS LAST
"""

LARGE_EMAIL_DOMAINS_SQL = _CLEANED + """
SELECT tld, count(*) AS tld_count FROM cleaned GROUP BY tld HAVING count(*) > 10000
ORDER BY tld_count DESC, tld ASC NULLS LAST
"""

POSTS_BY_PROVIDER_SQL = _CLEANED + """
SELECT provider, CAST(sum(posts) AS BIGINT) AS posts_count FROM cleaned
WHERE provider IN ('Gmail', 'Yahoo', 'Hotmail') GROUP BY provider
ORDER BY posts_count DESC, provider ASC NULLS LAST
"""

PROVIDER_MEMBER_COUNTS_SQL = _CLEANED + """
SELECT provider, count(*) AS members, CAST(sum(posts) AS BIGINT) AS posts_total, avg(posts) AS avg_posts
FROM cleaned GROUP BY provider
"""

DOMAIN_COUNTS_SQL = _CLEANED + """
SELECT tld, any_value(provider) AS provider, count(*) AS addresses, CAST(sum(posts) AS BIGINT) AS posts_total
FROM cleaned GROUP BY tld
"""

SIGNUPS_BY_YEAR_AND_PROVIDER_SQL = MEMBERS_CLASSIFIED_SQL + f"""
, c AS (SELECT {UTC_YEAR_SQL} AS year_joined, coalesce(provider, 'Rejected') AS provider, count(*) AS signups
        FROM members_classified WHERE joined IS NOT NULL GROUP BY 1, 2)
SELECT year_joined, provider, signups, signups / sum(signups) OVER (PARTITION BY year_joined) AS share FROM c
"""
