"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads the whole input tables (``forum_members``,
``member_seed``, ``member_increments``) from ``data_dir`` and returns a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's shared checkpoint folder (see ``memberflow.session``) and
return what they read back from the tables they wrote.  Jobs that publish
report tables take the name of a ``database`` to keep them in, and replace
the tables it has; without one, each run gets a new database.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.operators import (
    accounts, approx, bursts, cleaning, cohorts, conversion, export_diff, increments, profiles, referral_graph,
    referrals, reports, sharing, table_profile as profiling,
)
from memberflow.operators.merge import upsert
from memberflow.plans import corrections, loads, member_report as report_plan, replay, report_changes
from memberflow.schema import MEMBER_COLUMNS
from memberflow.session import materialize, new_run_dir, unique_suffix
from memberflow.sources.avro import read_avro, write_avro
from memberflow.sources.catalog import publish_reports, report_database, write_table_version
from memberflow.sources.tables import forum_members, member_increments, member_seed, read_table


def _database(spark: SparkSession, root: str) -> str:
    name = f"memberflow_{unique_suffix()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/catalog'")
    return name


# ---- e-mail cleaning ---------------------------------------------------------

def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted member addresses, repaired, with domain and provider class; duplicates kept."""
    return cleaning.clean_emails(forum_members(spark, data_dir))


def email_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member with its repaired address, domain and provider, or NULLs when rejected."""
    return cleaning.email_classification(forum_members(spark, data_dir))


def rejected_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of members whose address cannot be repaired, with the reason."""
    return cleaning.rejected_emails(forum_members(spark, data_dir))


# ---- the nine reports ---------------------------------------------------------

def most_frequent_birth_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day(s) of the month holding the most valid birthdays, ties kept."""
    return reports.most_frequent_birth_day(forum_members(spark, data_dir))


def least_frequent_birth_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month(s) holding the fewest valid birthdays among months that occur."""
    return reports.least_frequent_birth_month(forum_members(spark, data_dir))


def peak_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year(s) with the most sign-ups (UTC)."""
    return reports.peak_signup_year(forum_members(spark, data_dir))


def _report_place(spark: SparkSession, name: str, database: str | None) -> tuple[str, str]:
    """The database for report tables and the folder for their files; a new database if none is given."""
    if database:
        return database, f"{report_database(spark, database)}/reports"
    root = new_run_dir(spark, name)
    return _database(spark, root), f"{root}/reports"


def _published(spark: SparkSession, data_dir: str, report: str, database: str | None) -> DataFrame:
    """Compute one tabular report, replace its table, and read the table back."""
    members = forum_members(spark, data_dir)
    table, key, measure = report_plan.TABULAR_REPORTS[report]
    df = report_plan.tabular_reports(members, ordered=False)[report]
    db, folder = _report_place(spark, report, database)
    publish_reports({table: df}, folder, report_plan.AVRO, db)
    return spark.table(f"{db}.{table}").orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last())


def edu_gov_counts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Members per provider among education and government domains, published as eduGovCount_df."""
    return _published(spark, data_dir, "edu_gov_counts", database)


def large_email_domains(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Domains with more than 10,000 cleaned addresses, published as moreThan10KTld."""
    return _published(spark, data_dir, "large_email_domains", database)


def posts_by_provider(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Total posts of Gmail, Yahoo and Hotmail members, published as providerGrp_df."""
    return _published(spark, data_dir, "posts_by_provider", database)


def class_c_by_first_octet(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Class C sign-up addresses per first octet, published as classCip_df."""
    return _published(spark, data_dir, "class_c_by_first_octet", database)


def ip_prefix_frequency(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Members per three-octet address prefix, published as ip_occurBy3octets."""
    return _published(spark, data_dir, "ip_prefix_frequency", database)


def referral_counts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Members referred per referrer name, published as max_referral."""
    return _published(spark, data_dir, "referral_counts", database)


def referral_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every referred member with the name of the member who referred them."""
    return referrals.referral_pairs(forum_members(spark, data_dir))


def member_report(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """All nine reports, with the six tabular ones published as tables."""
    db, folder = _report_place(spark, "member_report", database)
    return report_plan.publish_member_reports(spark, forum_members(spark, data_dir), folder, database=db)


def member_report_by_zone(spark: SparkSession, data_dir: str, zone: str = "Pacific/Auckland") -> DataFrame:
    """The most frequent birth day, least frequent birth month and peak sign-up year for a time zone."""
    return report_plan.extremes_by_zone(forum_members(spark, data_dir), zone)


def report_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed top rows of the six tabular reports, with positions, in a repeatable order."""
    return report_plan.report_top_rows(forum_members(spark, data_dir))


# ---- wider member reports -------------------------------------------------------

def provider_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, total and average posts per provider class."""
    return reports.provider_member_counts(cleaning.clean_emails(forum_members(spark, data_dir)))


def domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and posts for every e-mail domain, with its provider class."""
    return reports.domain_counts(cleaning.clean_emails(forum_members(spark, data_dir)))


def signup_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per UTC calendar year."""
    return reports.signup_year_counts(forum_members(spark, data_dir))


def signups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sign-ups with a running total, months without sign-ups included."""
    return reports.signups_by_month(spark, forum_members(spark, data_dir))


def signups_by_year_and_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per year and provider class, with the provider's share of the year."""
    return reports.signups_by_year_and_provider(forum_members(spark, data_dir))


def birth_day_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid birthdays on each of the 31 days, marking the most frequent."""
    return reports.birth_day_histogram(spark, forum_members(spark, data_dir))


def birth_month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid birthdays in each of the 12 months, marking the least frequent."""
    return reports.birth_month_histogram(spark, forum_members(spark, data_dir))


def birthday_validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose birthday fields are null, unset, valid or invalid."""
    return reports.birthday_validity_summary(forum_members(spark, data_dir))


def ip_first_octet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per first octet of the sign-up address, with its address class."""
    return reports.ip_first_octet_counts(forum_members(spark, data_dir))


def posts_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, posters, total, average and median posts per sign-up year."""
    return reports.posts_by_signup_year(forum_members(spark, data_dir))


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched row per member: provider, domain, year, birthday status, address class, referrer."""
    return profiles.member_profile(forum_members(spark, data_dir))


def class_c_share_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Class C sign-up addresses among each provider class."""
    return profiles.class_c_share_by_provider(forum_members(spark, data_dir))


def top_posters_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three members with most posts in each provider class, ties kept."""
    return profiles.top_posters_per_provider(forum_members(spark, data_dir))


def referral_effect_on_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of referred and non-referred members per sign-up year."""
    return profiles.referral_effect_on_posts(forum_members(spark, data_dir))


def shared_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up addresses held by several accounts (proxies or duplicate accounts)."""
    return profiles.shared_ip_addresses(forum_members(spark, data_dir))


def signup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sign-ups from one address range in quick succession (automated registration)."""
    return bursts.signup_bursts(forum_members(spark, data_dir))


def duplicate_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts sharing one repaired address, compared trimmed and lower-cased."""
    return profiles.duplicate_email_accounts(forum_members(spark, data_dir))


def domain_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely misspellings of big domains within edit distance 2."""
    domains = reports.domain_counts(cleaning.clean_emails(forum_members(spark, data_dir)))
    return profiles.domain_typo_candidates(domains)


def referral_counts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrers ranked by member id, with referred members' posts."""
    return referrals.referral_counts_by_id(forum_members(spark, data_dir))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten members who referred most, keeping ties at the tenth place."""
    return referrals.top_referrers(forum_members(spark, data_dir))


def unresolved_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose referrer id matches no member."""
    return referrals.unresolved_referrals(forum_members(spark, data_dir))


# ---- estimates and samples ---------------------------------------------------------

def approx_distinct_ip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct three-octet prefixes per provider class and overall."""
    return approx.approx_distinct_ip_prefixes(forum_members(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct repaired addresses of domains with over 1,000 rows."""
    return approx.approx_distinct_addresses(cleaning.clean_emails(forum_members(spark, data_dir)))


def approx_posts_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posts per provider class."""
    return approx.approx_posts_quantiles(forum_members(spark, data_dir))


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains holding at least one percent of all cleaned addresses."""
    return approx.heavy_domains(cleaning.clean_emails(forum_members(spark, data_dir)))


def sample_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of member rows."""
    return approx.sample_members(forum_members(spark, data_dir))


def sampled_provider_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider class shares estimated from a five-percent sample."""
    return approx.sampled_provider_shares(forum_members(spark, data_dir))


# ---- files -----------------------------------------------------------------------------

def avro_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned-address rows as Avro files and read them back."""
    path = new_run_dir(spark, "avro_roundtrip")
    write_avro(cleaning.clean_emails(forum_members(spark, data_dir)), path)
    return read_avro(spark, path)


# ---- loading the master ------------------------------------------------------------------

def seed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows that cannot be typed, with the first failing column."""
    return conversion.seed_validation(member_seed(spark, data_dir))


def increment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and quarantined increment lines; bad lines also go to a quarantine table."""
    out = conversion.increment_validation(member_increments(spark, data_dir))
    root = new_run_dir(spark, "increment_validation")
    db = _database(spark, root)
    bad = member_increments(spark, data_dir).withColumn("problem", conversion.conversion_problem()).where(
        F.col("problem").isNotNull()
    )
    write_table_version(bad, f"{db}.increment_quarantine", f"{root}/quarantine")
    return out


def increment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment feed with repeated lines and re-delivered files removed."""
    return increments.increment_dedup(member_increments(spark, data_dir))


def increment_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One net change per member: the latest non-empty value of every column."""
    return increments.increment_net_changes(member_increments(spark, data_dir))


def hot_member_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members changed at least five times on one export day."""
    return increments.hot_member_updates(member_increments(spark, data_dir))


def _initial(spark: SparkSession, data_dir: str, name: str):
    root = new_run_dir(spark, name)
    db = _database(spark, root)
    result = loads.initial_load(
        spark, member_seed(spark, data_dir), f"{db}.member_details", f"{root}/master",
        f"{db}.member_details_quarantine", f"{root}/quarantine",
    )
    return root, db, result


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed master table from the snapshot, quarantining untypable rows."""
    _, db, _ = _initial(spark, data_dir, "initial_load")
    return spark.table(f"{db}.member_details")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed as one increment into the master and store it as the master."""
    root, db, _ = _initial(spark, data_dir, "incremental_load")
    loads.incremental_load(
        spark, member_increments(spark, data_dir), f"{db}.member_details", f"{root}/master",
        f"{db}.increment_quarantine", f"{root}/increment_quarantine",
    )
    return spark.table(f"{db}.member_details")


def load_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load then one increment load, with the master's row count after each."""
    root = new_run_dir(spark, "load_with_counts")
    db = _database(spark, root)
    return loads.load_with_counts(
        spark, member_seed(spark, data_dir), member_increments(spark, data_dir), f"{db}.member_details", root
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text snapshot merged with the text increment lines on member_id, as text."""
    master = member_seed(spark, data_dir).select(*MEMBER_COLUMNS)
    inc = member_increments(spark, data_dir).select(*MEMBER_COLUMNS)
    return upsert(master, inc, "member_id")


def increment_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per increment file: lines, updates, inserts, rejects, deliveries and lag."""
    _, db, _ = _initial(spark, data_dir, "increment_file_summary")
    return increments.increment_file_summary(member_increments(spark, data_dir), spark.table(f"{db}.member_details"))


def _replayed(spark: SparkSession, data_dir: str, name: str):
    root, db, first = _initial(spark, data_dir, name)
    base = first.rows(spark)
    final = replay.replay_increments(
        spark, member_increments(spark, data_dir), base, f"{root}/replay", f"{db}.member_details"
    )
    return root, db, base, final


def increment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the master up to date by applying increment files once each, in export order."""
    _, db, _, _ = _replayed(spark, data_dir, "increment_replay")
    return spark.table(f"{db}.member_details")


def master_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-level audit of what the increments changed in the master."""
    _, _, base, final = _replayed(spark, data_dir, "master_change_log")
    return replay.master_change_log(base, final)


def master_as_of(spark: SparkSession, data_dir: str, as_of: str = "2017-02-15 00:00:00+00:00") -> DataFrame:
    """The master as it stood at ``as_of`` (give the zone offset; a bare time is read in the session zone)."""
    _, _, first = _initial(spark, data_dir, "master_as_of")
    return replay.master_as_of(first.rows(spark), member_increments(spark, data_dir), as_of)


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every member, read from the lines that the replay stores as it applies files."""
    root, _, base, _ = _replayed(spark, data_dir, "master_history")
    return replay.member_history(base, replay.applied_lines(spark, f"{root}/replay"))


def member_report_on_master(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The nine reports over the updated master, six published as tables."""
    _, _, _, final = _replayed(spark, data_dir, "member_report_on_master")
    db, folder = _report_place(spark, "member_report_on_master", database)
    return report_plan.publish_member_reports(spark, final, folder, database=db)


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each tabular report changed between the export and the updated master."""
    export = report_plan.member_report(forum_members(spark, data_dir))
    on_master = member_report_on_master(spark, data_dir)
    return report_plan.report_drift(export, on_master)


def report_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the six tabular reports that moved while increments were applied, day by day."""
    _, _, first = _initial(spark, data_dir, "report_changes_by_day")
    return report_changes.report_changes_by_day(first.rows(spark), member_increments(spark, data_dir))


def increment_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment that brings the loaded master up to date with the full member export."""
    _, _, first = _initial(spark, data_dir, "increment_from_export")
    return export_diff.increment_from_export(forum_members(spark, data_dir), first.rows(spark))


def withdraw_increments(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """The replayed master without the lines exported on one day; by default the day with the most lines."""
    root, db, base, _ = _replayed(spark, data_dir, "withdraw_increments")
    corrections.withdraw_increments(spark, base, f"{root}/replay", f"{db}.member_details", day)
    return spark.table(f"{db}.member_details")


def remove_deleted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed master without members that the export lacks, after the whole feed was delivered again."""
    root, db, base, _ = _replayed(spark, data_dir, "remove_deleted_members")
    state, table = f"{root}/replay", f"{db}.member_details"
    corrections.remove_deleted_members(
        spark, forum_members(spark, data_dir), base, state, table, f"{table}_quarantine", f"{root}/quarantine"
    )
    replay.replay_increments(spark, member_increments(spark, data_dir), base, state, table)
    return spark.table(table)


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sign-up month, how many of its members the change feed reports in each later month."""
    _, _, first = _initial(spark, data_dir, "signup_cohort_activity")
    lines = materialize(increments.good_lines(member_increments(spark, data_dir))[0], "good_lines")
    changes = increments.net_values(increments.versioned_changes(lines))
    return cohorts.signup_cohort_activity(increments.apply_net_changes(first.rows(spark), changes), lines)


# ---- the member base as a whole ----------------------------------------------------------

def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members with accounts that share an address folded into one, and referrals pointing at it."""
    return accounts.merge_duplicate_accounts(forum_members(spark, data_dir))


def shareable_members(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The member export with pseudonyms; without a ``secret`` to repeat them by, a new one is drawn."""
    return sharing.shareable_members(forum_members(spark, data_dir), secret or secrets.token_hex(32))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every column of the three member tables holds."""
    tables = ["forum_members", "member_seed", "member_increments"]
    first, *others = [profiling.table_profile(read_table(spark, data_dir, name), name) for name in tables]
    for other in others:
        first = first.unionByName(other)
    return first


# ---- the referral graph -----------------------------------------------------------------

def referral_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops from each member to the first member of its referral chain."""
    return referral_graph.referral_chain_depth(forum_members(spark, data_dir))


def referral_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members on referral loops, with the loop's smallest id and size."""
    return referral_graph.referral_cycles(forum_members(spark, data_dir))


def referral_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral families: connected groups of members over referral links."""
    return referral_graph.referral_communities(forum_members(spark, data_dir))


def referral_downline_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total referrals and the depth below every referrer."""
    return referral_graph.referral_downline_size(forum_members(spark, data_dir))
