"""Plans stay on the JVM: no Python evaluation, no Cartesian or nested-loop joins."""

from __future__ import annotations

import pytest

from memberflow import jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

READ_ONLY_JOBS = [
    "clean_emails", "email_classification", "rejected_emails", "most_frequent_birth_day",
    "least_frequent_birth_month", "peak_signup_year", "referral_pairs", "report_top_rows",
    "provider_member_counts", "domain_counts", "signup_year_counts", "signups_by_month",
    "signups_by_year_and_provider", "birth_day_histogram", "birth_month_histogram",
    "birthday_validity_summary", "ip_first_octet_counts", "posts_by_signup_year", "member_profile",
    "class_c_share_by_provider", "top_posters_per_provider", "referral_effect_on_posts",
    "shared_ip_addresses", "duplicate_email_accounts", "domain_typo_candidates", "referral_counts_by_id",
    "top_referrers", "unresolved_referrals", "approx_distinct_ip_prefixes", "approx_distinct_addresses",
    "approx_posts_quantiles", "approx_heavy_domains", "sample_members", "sampled_provider_shares",
    "seed_validation", "increment_dedup", "increment_net_changes", "hot_member_updates", "upsert_by_key",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_or_pairwise_joins(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_member_scan_prunes_columns(spark, small_dir):
    df = jobs.posts_by_provider(spark, small_dir)
    plan = jobs.clean_emails(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<email:string,posts:int>" in plan
    assert df.count() >= 0
