"""Sketch-based estimates and reproducible sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
quantiles the Greenwald-Khanna sketch (``percentile_approx``); both merge
partial sketches across tasks, so one pass over the data suffices and no
group's values are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.functions.ip import ip_prefix_label
from memberflow.operators.cleaning import with_provider_class

# Relative standard deviation asked of HyperLogLog++ (the error bound is about 3x this).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_ip_prefixes(members: DataFrame) -> DataFrame:
    """Estimated distinct three-octet prefixes per provider class and over all (``ALL``)."""
    labelled = with_provider_class(members).select(
        "provider", ip_prefix_label(F.col("ip_address")).alias("prefix")
    ).where(F.col("prefix").isNotNull())
    return (
        labelled.rollup("provider")
        .agg(F.approx_count_distinct("prefix", DISTINCT_RSD).cast("double").alias("distinct_prefixes"),
             F.grouping("provider").alias("_total"))
        .select(F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("provider")).alias("provider"),
                "distinct_prefixes")
    )


def approx_distinct_addresses(cleaned: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Exact rows and estimated distinct addresses for domains with more than ``min_rows`` rows.

    Domains are counted first, so only the large ones get a sketch.
    """
    large = cleaned.groupBy("tld").agg(F.count(F.lit(1)).alias("addresses")).where(F.col("addresses") > min_rows)
    estimate = F.approx_count_distinct("corrected_email", DISTINCT_RSD).cast("double").alias("distinct_estimate")
    return cleaned.join(large, "tld").groupBy("tld").agg(F.first("addresses").alias("addresses"), estimate)


def approx_posts_quantiles(members: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of posts per provider class, with exact member counts."""
    q = F.percentile_approx("posts", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_provider_class(members)
        .where(F.col("posts").isNotNull())
        .groupBy("provider")
        .agg(F.count(F.lit(1)).alias("members"), q.alias("_q"))
        .select("provider", "members",
                F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"),
                F.col("_q")[2].cast("int").alias("p99"))
    )


def heavy_domains(cleaned: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Domains holding at least ``min_share`` of all cleaned addresses, with counts and shares.

    Counts come from one grouped pass combined on the map side; the total
    is a scalar subquery over those counts, which reuses their shuffle.
    The counts are exact, so they meet any approximate bound.
    """
    counts = cleaned.groupBy("tld").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= total * F.lit(min_share)).select(
        "tld", F.col("approx_count").cast("long").alias("approx_count"), (F.col("approx_count") / total).alias("share")
    )


def sample_fraction_test(key: Column, fraction: float, seed: int) -> Column:
    """True for a pseudo-random ``fraction`` of keys, the same for the same seed.

    Inclusion is decided from a hash of the row's key, independently per
    row and regardless of how the input is partitioned or re-read.
    """
    h = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return h < F.lit(fraction)


def sample_members(members: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of member rows."""
    return members.where(sample_fraction_test(F.col("member_id"), fraction, seed))


def sampled_provider_shares(members: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Share of each provider class estimated from a sample of members."""
    sample = with_provider_class(sample_members(members, fraction, seed))
    counts = sample.groupBy("provider").agg(F.count(F.lit(1)).alias("sampled"))
    total = counts.agg(F.sum("sampled")).scalar()
    return counts.select("provider", (F.col("sampled") / total).alias("share_estimate"), "sampled")
