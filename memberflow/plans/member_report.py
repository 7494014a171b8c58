"""The member report: nine reports over a member table, six published as tables.

Three reports name the extreme group(s) of a count (most frequent birth
day, least frequent birth month, peak sign-up year) and six are tabular
``key, measure`` rankings.  ``member_report`` stacks all nine as
``report, item, value`` rows; ``publish_member_reports`` replaces the six
report tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.functions.birthday import valid_birthday
from memberflow.functions.email import BIG_PROVIDERS, OTHERS, email_domain, email_provider
from memberflow.functions.ip import class_c_label, ip_prefix_label
from memberflow.functions.time import epoch_year
from memberflow.operators import referrals, reports
from memberflow.operators.cleaning import clean_emails, with_corrected_email
from memberflow.operators.ranking import extreme_rows, top_n
from memberflow.session import materialize
from memberflow.sources.avro import AVRO
from memberflow.sources.catalog import publish_reports

# Report name -> published table name, key column and measure column.
TABULAR_REPORTS = {
    "edu_gov_counts": ("eduGovCount_df", "provider", "eduGov_Count"),
    "large_email_domains": ("moreThan10KTld", "tld", "tld_count"),
    "posts_by_provider": ("providerGrp_df", "provider", "posts_count"),
    "class_c_by_first_octet": ("classCip_df", "ipClassC", "count_octet1"),
    "ip_prefix_frequency": ("ip_occurBy3octets", "octet13", "occurrence"),
    "referral_counts": ("max_referral", "referred_by_name", "no_of_people_referred"),
}

# Printed top rows of each tabular report.
TOP_ROWS = {
    "edu_gov_counts": 500,
    "large_email_domains": 20,
    "posts_by_provider": 20,
    "class_c_by_first_octet": 50,
    "ip_prefix_frequency": 500,
    "referral_counts": 500,
}


def tabular_reports(
    members: DataFrame, threshold: int = reports.LARGE_DOMAIN_THRESHOLD, ordered: bool = True
) -> dict[str, DataFrame]:
    cleaned = clean_emails(members)
    return {
        "edu_gov_counts": reports.edu_gov_counts(cleaned, ordered),
        "large_email_domains": reports.large_email_domains(cleaned, threshold, ordered),
        "posts_by_provider": reports.posts_by_provider(cleaned, ordered),
        "class_c_by_first_octet": reports.class_c_by_first_octet(members, ordered),
        "ip_prefix_frequency": reports.ip_prefix_frequency(members, ordered),
        "referral_counts": referrals.referral_counts(members, ordered),
    }


# Single-scan keys: report -> (key column in the keyed projection, output key name, measure).
_SCAN_REPORTS = {
    "most_frequent_birth_day": ("k_day", "bday_day", "birthdays"),
    "least_frequent_birth_month": ("k_month", "bday_month", "birthdays"),
    "peak_signup_year": ("k_year", "year_joined", "signups"),
    "edu_gov_counts": ("k_edu", "provider", "eduGov_Count"),
    "large_email_domains": ("k_tld", "tld", "tld_count"),
    "posts_by_provider": ("k_big", "provider", "posts_count"),
    "class_c_by_first_octet": ("k_classc", "ipClassC", "count_octet1"),
    "ip_prefix_frequency": ("k_prefix", "octet13", "occurrence"),
}


def tabular_keys() -> dict[str, F.Column]:
    """The key under which a member row counts in each single-table tabular report; NULL where it doesn't.

    The row must have its ``corrected_email``.
    """
    accepted = F.col("corrected_email").isNotNull()
    tld = email_domain(F.col("corrected_email"))
    provider = email_provider(tld)
    edu_gov = accepted & (tld.contains("gov") | tld.contains("edu")) & (provider != OTHERS)
    return {
        "edu_gov_counts": F.when(edu_gov, provider),
        "large_email_domains": F.when(accepted, tld),
        "posts_by_provider": F.when(accepted & provider.isin(BIG_PROVIDERS), provider),
        "class_c_by_first_octet": class_c_label(F.col("ip_address")),
        "ip_prefix_frequency": ip_prefix_label(F.col("ip_address")),
    }


def report_aggregates(members: DataFrame, zone: str = "UTC") -> DataFrame:
    """Counts and post sums for the eight single-table reports, from one scan.

    Every member row yields one key per report (NULL when the row does not
    take part in it); ``GROUPING SETS`` aggregates all keys in one pass with
    a single shuffle of map-side combined partial results.  The result has
    one row per (report, key) and is small: days, months, years, providers,
    domains and address prefixes.
    """
    m = with_corrected_email(members.select("email", "posts", "joined", "ip_address", "bday_day", "bday_month", "bday_year"))
    valid = valid_birthday(F.col("bday_day"), F.col("bday_month"), F.col("bday_year"))
    keyed = m.select(
        F.when(valid, F.col("bday_day")).alias("k_day"),
        F.when(valid, F.col("bday_month")).alias("k_month"),
        epoch_year(F.col("joined"), zone).alias("k_year"),
        *[key.alias(_SCAN_REPORTS[name][0]) for name, key in tabular_keys().items()],
        "posts",
    )
    keys = [k for k, _, _ in _SCAN_REPORTS.values()]
    agg = keyed.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("posts").cast("long").alias("posts_sum"),
        *[F.grouping(k).alias(f"g_{k}") for k in keys],
    )
    report = None
    for name, (k, _, _) in _SCAN_REPORTS.items():
        cond = (F.col(f"g_{k}") == 0) & F.col(k).isNotNull()
        report = F.when(cond, F.lit(name)) if report is None else report.when(cond, F.lit(name))
    item = F.coalesce(*[F.col(k).cast("string") for k in keys])
    return agg.select(report.alias("report"), item.alias("item"), "n", "posts_sum").where(F.col("report").isNotNull())


def _from_aggregates(agg: DataFrame, threshold: int = reports.LARGE_DOMAIN_THRESHOLD) -> dict[str, DataFrame]:
    """The eight reports, typed and named as their single-report functions return them."""
    def part(name, key_type, measure_col):
        _, key, measure = _SCAN_REPORTS[name]
        return agg.where(F.col("report") == name).select(
            F.col("item").cast(key_type).alias(key), F.col(measure_col).cast("long").alias(measure)
        )

    out = {
        "most_frequent_birth_day": part("most_frequent_birth_day", "int", "n"),
        "least_frequent_birth_month": part("least_frequent_birth_month", "int", "n"),
        "peak_signup_year": part("peak_signup_year", "int", "n"),
        "edu_gov_counts": part("edu_gov_counts", "string", "n"),
        "large_email_domains": part("large_email_domains", "string", "n").where(F.col("tld_count") > threshold),
        "posts_by_provider": part("posts_by_provider", "string", "posts_sum"),
        "class_c_by_first_octet": part("class_c_by_first_octet", "string", "n"),
        "ip_prefix_frequency": part("ip_prefix_frequency", "string", "n"),
    }
    for name, largest in [("most_frequent_birth_day", True), ("least_frequent_birth_month", False),
                          ("peak_signup_year", True)]:
        _, key, measure = _SCAN_REPORTS[name]
        out[name] = extreme_rows(out[name], key, measure, largest)
    return out


def single_scan_reports(members: DataFrame, zone: str = "UTC") -> dict[str, DataFrame]:
    """All nine reports: eight from one stored single-scan aggregate, plus referral counts.

    Three are the extreme-group rows (key and count); six are the unsorted
    tabular reports.
    """
    agg = materialize(report_aggregates(members, zone), "member-report")
    out = _from_aggregates(agg)
    out["referral_counts"] = referrals.referral_counts(members, ordered=False)
    return out


def _stack(name: str, df: DataFrame) -> DataFrame:
    key, measure = df.columns[0], df.columns[1]
    return df.select(
        F.lit(name).alias("report"),
        F.col(key).cast("string").alias("item"),
        F.col(measure).cast("long").alias("value"),
    )


def stack_reports(named: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in named.items():
        s = _stack(name, df)
        out = s if out is None else out.unionByName(s)
    return out


def member_report(members: DataFrame, zone: str = "UTC") -> DataFrame:
    """All nine reports as ``report, item, value`` rows."""
    named = single_scan_reports(members, zone)
    return stack_reports({n: named[n] for n in [*_EXTREMES, *TABULAR_REPORTS]})


_EXTREMES = ["most_frequent_birth_day", "least_frequent_birth_month", "peak_signup_year"]


def extremes_by_zone(members: DataFrame, zone: str) -> DataFrame:
    """The birthday and sign-up extremes as ``report, item, value`` rows, with sign-up years on the zone's clocks."""
    return stack_reports({
        "most_frequent_birth_day": extreme_rows(reports.birth_day_counts(members), "bday_day", "birthdays"),
        "least_frequent_birth_month": extreme_rows(reports.birth_month_counts(members), "bday_month", "birthdays", largest=False),
        "peak_signup_year": extreme_rows(reports.signup_year_counts(members, zone), "year_joined", "signups"),
    })


def publish_member_reports(
    spark: SparkSession, members: DataFrame, root: str, fmt: str = AVRO, database: str | None = None
) -> DataFrame:
    """Replace the six report tables and return all nine reports stacked.

    The tabular part of the result is read back from the published tables.
    """
    named = single_scan_reports(members)
    publish_reports({TABULAR_REPORTS[n][0]: named[n] for n in TABULAR_REPORTS}, root, fmt, database)
    prefix = f"{database}." if database else ""
    published = {n: spark.table(prefix + TABULAR_REPORTS[n][0]) for n in TABULAR_REPORTS}
    return stack_reports({**{n: named[n] for n in _EXTREMES}, **published})


def report_top_rows(members: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """The first N rows of each tabular report in its repeatable order, with positions.

    Each report is cut with a distributed top-k before positions are
    numbered, so the window only ever sees at most N rows per report.
    """
    limits = limits or TOP_ROWS
    named = single_scan_reports(members)
    out = None
    for name in TABULAR_REPORTS:
        _, key, measure = TABULAR_REPORTS[name]
        top = top_n(named[name], measure, key, limits[name])
        w = Window.partitionBy(F.lit(name)).orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last())
        part = top.select(
            F.lit(name).alias("report"),
            F.row_number().over(w).cast("int").alias("position"),
            F.col(key).cast("string").alias("item"),
            F.col(measure).cast("long").alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def report_drift(export_reports: DataFrame, master_reports: DataFrame) -> DataFrame:
    """Per (report, item) of the six tabular reports: value on the export, on the master, and the change."""
    tabular = list(TABULAR_REPORTS)
    a = export_reports.where(F.col("report").isin(tabular)).select(
        F.col("report").alias("a_report"), F.col("item").alias("a_item"), F.col("value").alias("value_export")
    )
    b = master_reports.where(F.col("report").isin(tabular)).select(
        F.col("report").alias("b_report"), F.col("item").alias("b_item"), F.col("value").alias("value_master")
    )
    cond = (F.col("a_report") == F.col("b_report")) & F.col("a_item").eqNullSafe(F.col("b_item"))
    j = a.join(b, cond, "full")
    return j.select(
        F.coalesce("a_report", "b_report").alias("report"),
        F.when(F.col("a_report").isNotNull(), F.col("a_item")).otherwise(F.col("b_item")).alias("item"),
        "value_export",
        "value_master",
        (F.coalesce("value_master", F.lit(0)) - F.coalesce("value_export", F.lit(0))).cast("long").alias("delta"),
    )


# Reference SQL (DuckDB) for the stacked report and its top rows, over forum_members.
def _tabular_sql() -> dict[str, str]:
    from memberflow.operators import referrals as r
    from memberflow.operators import reports as s

    return {
        "edu_gov_counts": s.EDU_GOV_COUNTS_SQL,
        "large_email_domains": s.LARGE_EMAIL_DOMAINS_SQL,
        "posts_by_provider": s.POSTS_BY_PROVIDER_SQL,
        "class_c_by_first_octet": s.CLASS_C_BY_FIRST_OCTET_SQL,
        "ip_prefix_frequency": s.IP_PREFIX_FREQUENCY_SQL,
        "referral_counts": r.REFERRAL_COUNTS_SQL,
    }


def _extremes_sql(year: str) -> list[str]:
    from memberflow.operators import reports as s

    return [
        f"""SELECT 'most_frequent_birth_day' AS report, CAST(bday_day AS VARCHAR) AS item, n AS value FROM (
              SELECT bday_day, count(*) AS n FROM forum_members WHERE {s.VALID_BIRTHDAY_SQL} GROUP BY 1)
            QUALIFY n = max(n) OVER ()""",
        f"""SELECT 'least_frequent_birth_month', CAST(bday_month AS VARCHAR), n FROM (
              SELECT bday_month, count(*) AS n FROM forum_members WHERE {s.VALID_BIRTHDAY_SQL} GROUP BY 1)
            QUALIFY n = min(n) OVER ()""",
        f"""SELECT 'peak_signup_year', CAST(y AS VARCHAR), n FROM (
              SELECT {year} AS y, count(*) AS n FROM forum_members WHERE joined IS NOT NULL GROUP BY 1)
            QUALIFY n = max(n) OVER ()""",
    ]


def _stacked_sql() -> str:
    parts = _extremes_sql(reports.UTC_YEAR_SQL)
    for name, sql in _tabular_sql().items():
        _, key, measure = TABULAR_REPORTS[name]
        body = sql.strip()
        parts.append(f"SELECT '{name}', CAST({key} AS VARCHAR), CAST({measure} AS BIGINT) FROM ({body})")
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


def _top_rows_sql() -> str:
    parts = []
    for name, sql in _tabular_sql().items():
        _, key, measure = TABULAR_REPORTS[name]
        parts.append(
            f"""SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {measure} DESC, {key} ASC NULLS LAST) AS INTEGER) AS position,
                       CAST({key} AS VARCHAR) AS item, CAST({measure} AS BIGINT) AS value
                FROM ({sql.strip()}) QUALIFY position <= {TOP_ROWS[name]}"""
        )
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


MEMBER_REPORT_SQL = _stacked_sql()
MEMBER_REPORT_BY_ZONE_SQL = " UNION ALL ".join(
    f"({part})" for part in _extremes_sql("year(timezone('Pacific/Auckland', to_timestamp(joined)))")
)
REPORT_TOP_ROWS_SQL = _top_rows_sql()


def _on_master_sql() -> str:
    from memberflow.operators.increments import REPLAYED_MASTER_SQL

    return f"WITH {REPLAYED_MASTER_SQL}, forum_members AS (SELECT * FROM replayed)\n{MEMBER_REPORT_SQL}"


MEMBER_REPORT_ON_MASTER_SQL = _on_master_sql()

REPORT_DRIFT_SQL = f"""
WITH e AS ({MEMBER_REPORT_SQL}),
m AS ({MEMBER_REPORT_ON_MASTER_SQL}),
t AS (SELECT unnest([{", ".join(f"'{n}'" for n in TABULAR_REPORTS)}]) AS report)
SELECT coalesce(e.report, m.report) AS report, coalesce(e.item, m.item) AS item,
       e.value AS value_export, m.value AS value_master,
       coalesce(m.value, 0) - coalesce(e.value, 0) AS delta
FROM (SELECT * FROM e WHERE report IN (SELECT report FROM t)) e
FULL OUTER JOIN (SELECT * FROM m WHERE report IN (SELECT report FROM t)) m
  ON e.report = m.report AND e.item IS NOT DISTINCT FROM m.item
"""
