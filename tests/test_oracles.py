"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from memberflow import jobs
from memberflow.operators import (
    accounts, bursts, cleaning, cohorts, conversion, export_diff, increments, merge, profiles, referrals, reports,
    table_profile,
)
from memberflow.plans import corrections, loads, member_report
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "clean_emails": (jobs.clean_emails, cleaning.CLEAN_EMAILS_SQL),
    "email_classification": (jobs.email_classification, cleaning.EMAIL_CLASSIFICATION_SQL),
    "rejected_emails": (jobs.rejected_emails, cleaning.REJECTED_EMAILS_SQL),
    "most_frequent_birth_day": (jobs.most_frequent_birth_day, reports.MOST_FREQUENT_BIRTH_DAY_SQL),
    "least_frequent_birth_month": (jobs.least_frequent_birth_month, reports.LEAST_FREQUENT_BIRTH_MONTH_SQL),
    "peak_signup_year": (jobs.peak_signup_year, reports.PEAK_SIGNUP_YEAR_SQL),
    "edu_gov_counts": (jobs.edu_gov_counts, reports.EDU_GOV_COUNTS_SQL),
    "large_email_domains": (jobs.large_email_domains, reports.LARGE_EMAIL_DOMAINS_SQL),
    "posts_by_provider": (jobs.posts_by_provider, reports.POSTS_BY_PROVIDER_SQL),
    "class_c_by_first_octet": (jobs.class_c_by_first_octet, reports.CLASS_C_BY_FIRST_OCTET_SQL),
    "ip_prefix_frequency": (jobs.ip_prefix_frequency, reports.IP_PREFIX_FREQUENCY_SQL),
    "referral_pairs": (jobs.referral_pairs, referrals.REFERRAL_PAIRS_SQL),
    "referral_counts": (jobs.referral_counts, referrals.REFERRAL_COUNTS_SQL),
    "member_report": (jobs.member_report, member_report.MEMBER_REPORT_SQL),
    "member_report_by_zone": (jobs.member_report_by_zone, member_report.MEMBER_REPORT_BY_ZONE_SQL),
    "report_top_rows": (jobs.report_top_rows, member_report.REPORT_TOP_ROWS_SQL),
    "provider_member_counts": (jobs.provider_member_counts, reports.PROVIDER_MEMBER_COUNTS_SQL),
    "domain_counts": (jobs.domain_counts, reports.DOMAIN_COUNTS_SQL),
    "signup_year_counts": (jobs.signup_year_counts, reports.SIGNUP_YEAR_COUNTS_SQL),
    "signups_by_month": (jobs.signups_by_month, reports.SIGNUPS_BY_MONTH_SQL),
    "signups_by_year_and_provider": (jobs.signups_by_year_and_provider, reports.SIGNUPS_BY_YEAR_AND_PROVIDER_SQL),
    "birth_day_histogram": (jobs.birth_day_histogram, reports.BIRTH_DAY_HISTOGRAM_SQL),
    "birth_month_histogram": (jobs.birth_month_histogram, reports.BIRTH_MONTH_HISTOGRAM_SQL),
    "birthday_validity_summary": (jobs.birthday_validity_summary, reports.BIRTHDAY_VALIDITY_SUMMARY_SQL),
    "ip_first_octet_counts": (jobs.ip_first_octet_counts, reports.IP_FIRST_OCTET_COUNTS_SQL),
    "posts_by_signup_year": (jobs.posts_by_signup_year, reports.POSTS_BY_SIGNUP_YEAR_SQL),
    "member_profile": (jobs.member_profile, profiles.MEMBER_PROFILE_SQL),
    "class_c_share_by_provider": (jobs.class_c_share_by_provider, profiles.CLASS_C_SHARE_BY_PROVIDER_SQL),
    "top_posters_per_provider": (jobs.top_posters_per_provider, profiles.TOP_POSTERS_PER_PROVIDER_SQL),
    "referral_effect_on_posts": (jobs.referral_effect_on_posts, profiles.REFERRAL_EFFECT_ON_POSTS_SQL),
    "shared_ip_addresses": (jobs.shared_ip_addresses, profiles.SHARED_IP_ADDRESSES_SQL),
    "duplicate_email_accounts": (jobs.duplicate_email_accounts, profiles.DUPLICATE_EMAIL_ACCOUNTS_SQL),
    "referral_counts_by_id": (jobs.referral_counts_by_id, referrals.REFERRAL_COUNTS_BY_ID_SQL),
    "top_referrers": (jobs.top_referrers, referrals.TOP_REFERRERS_SQL),
    "unresolved_referrals": (jobs.unresolved_referrals, referrals.UNRESOLVED_REFERRALS_SQL),
    "seed_validation": (jobs.seed_validation, conversion.SEED_VALIDATION_SQL),
    "increment_validation": (jobs.increment_validation, conversion.INCREMENT_VALIDATION_SQL),
    "increment_dedup": (jobs.increment_dedup, increments.INCREMENT_DEDUP_SQL),
    "increment_net_changes": (jobs.increment_net_changes, increments.INCREMENT_NET_CHANGES_SQL),
    "hot_member_updates": (jobs.hot_member_updates, increments.HOT_MEMBER_UPDATES_SQL),
    "initial_load": (jobs.initial_load, conversion.INITIAL_LOAD_SQL),
    "incremental_load": (jobs.incremental_load, loads.INCREMENTAL_LOAD_SQL),
    "load_with_counts": (jobs.load_with_counts, loads.LOAD_WITH_COUNTS_SQL),
    "upsert_by_key": (jobs.upsert_by_key, merge.UPSERT_BY_KEY_SQL),
    "increment_file_summary": (jobs.increment_file_summary, increments.INCREMENT_FILE_SUMMARY_SQL),
    "increment_replay": (jobs.increment_replay, increments.INCREMENT_REPLAY_SQL),
    "master_change_log": (jobs.master_change_log, increments.MASTER_CHANGE_LOG_SQL),
    "master_as_of": (jobs.master_as_of, increments.MASTER_AS_OF_SQL),
    "member_report_on_master": (jobs.member_report_on_master, member_report.MEMBER_REPORT_ON_MASTER_SQL),
    "report_drift": (jobs.report_drift, member_report.REPORT_DRIFT_SQL),
    "avro_report_roundtrip": (jobs.avro_report_roundtrip, cleaning.CLEAN_EMAILS_SQL),
    "domain_typo_candidates": (jobs.domain_typo_candidates, profiles.DOMAIN_TYPO_CANDIDATES_SQL),
    "master_history": (jobs.master_history, increments.MASTER_HISTORY_SQL),
    "signup_bursts": (jobs.signup_bursts, bursts.SIGNUP_BURSTS_SQL),
    "increment_from_export": (jobs.increment_from_export, export_diff.INCREMENT_FROM_EXPORT_SQL),
    "withdraw_increments": (jobs.withdraw_increments, corrections.WITHDRAW_INCREMENTS_SQL),
    "remove_deleted_members": (jobs.remove_deleted_members, corrections.REMOVE_DELETED_MEMBERS_SQL),
    "signup_cohort_activity": (jobs.signup_cohort_activity, cohorts.SIGNUP_COHORT_ACTIVITY_SQL),
    "merge_duplicate_accounts": (jobs.merge_duplicate_accounts, accounts.MERGE_DUPLICATE_ACCOUNTS_SQL),
    "table_profile": (jobs.table_profile, table_profile.TABLE_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
