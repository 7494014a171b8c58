"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from memberflow.functions.ip import ip_prefix_label
from memberflow.operators import approx
from memberflow.operators.cleaning import clean_emails, with_provider_class
from memberflow.sources.tables import forum_members


def test_distinct_prefixes_within_five_percent(spark, medium_dir):
    m = forum_members(spark, medium_dir)
    est = {r.provider: r.distinct_prefixes for r in approx.approx_distinct_ip_prefixes(m).collect()}
    labelled = with_provider_class(m).select("provider", ip_prefix_label(F.col("ip_address")).alias("p")).where("p IS NOT NULL")
    exact = {r.provider: r.n for r in labelled.groupBy("provider").agg(F.count_distinct("p").alias("n")).collect()}
    exact["ALL"] = labelled.select("p").distinct().count()
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, (k, est[k], v)


def test_posts_quantiles_within_rank_tolerance(spark, medium_dir):
    m = with_provider_class(forum_members(spark, medium_dir)).where("posts IS NOT NULL")
    values = {}
    for r in m.select("provider", "posts").collect():
        values.setdefault(r.provider, []).append(r.posts)
    for r in approx.approx_posts_quantiles(forum_members(spark, medium_dir)).collect():
        xs = sorted(values[r.provider])
        n = len(xs)
        assert r.members == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert any(abs(p - target) <= slack for p in positions), (r.provider, q, got)


def test_heavy_domains_bounds(spark, medium_dir):
    cleaned = clean_emails(forum_members(spark, medium_dir))
    n = cleaned.count()
    exact = {r.tld: r.c for r in cleaned.groupBy("tld").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.tld: r.approx_count for r in approx.heavy_domains(cleaned).collect()}
    for tld, c in exact.items():
        if c >= 0.01 * n:
            assert tld in got
        if c < 0.005 * n:
            assert tld not in got
    for tld, c in got.items():
        assert abs(c - exact[tld]) <= 0.001 * n


def test_sample_is_reproducible_subset_of_expected_size(spark, medium_dir):
    m = forum_members(spark, medium_dir)
    n, f = m.count(), 0.05
    a = approx.sample_members(m, f, seed=7)
    b = approx.sample_members(m.repartition(5), f, seed=7)
    ids_a = sorted(r.member_id for r in a.select("member_id").collect())
    assert ids_a == sorted(r.member_id for r in b.select("member_id").collect())
    assert len(ids_a) == len(set(ids_a))
    assert abs(len(ids_a) - f * n) <= 4 * math.sqrt(f * (1 - f) * n)
    assert a.columns == m.columns


def test_sampled_shares_within_bounds(spark, medium_dir):
    m = forum_members(spark, medium_dir)
    n, f = m.count(), 0.05
    exact = {r.provider: r.c / n for r in with_provider_class(m).groupBy("provider").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.provider: r.share_estimate for r in approx.sampled_provider_shares(m, f).collect()}
    for p, share in exact.items():
        if share >= 0.01:
            assert abs(got[p] - share) <= 4 * math.sqrt(share * (1 - share) / (f * n)), p
