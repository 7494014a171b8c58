"""A bucketed master: merges leave its rows where they are."""

from __future__ import annotations

from memberflow.operators.conversion import split_converted
from memberflow.operators.merge import upsert
from memberflow.plans import loads
from memberflow.sources.catalog import Buckets, buckets_of
from memberflow.sources.tables import member_increments, member_seed
from memberflow.schema import MEMBER_COLUMNS


def _shuffled(plan: str, name: str) -> bool:
    """Whether an exchange in a plan's text has a scan of the table below it."""
    above: list[tuple[int, str]] = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, text) for d, text in above if d < depth]
        if name in line and "Scan" in line and any("Exchange" in text for _, text in above):
            return True
        above.append((depth, line))
    return False


def _loaded(spark, data_dir, folder, name, buckets):
    seed, lines = member_seed(spark, data_dir), member_increments(spark, data_dir)
    loads.initial_load(spark, seed, name, f"{folder}/{name}", f"{name}_bad", f"{folder}/{name}_bad", buckets=buckets)
    good, _ = split_converted(lines.select(*MEMBER_COLUMNS))
    plan = upsert(spark.table(name), good, "member_id")._jdf.queryExecution().executedPlan().toString()
    loads.incremental_load(spark, lines, name, f"{folder}/{name}", f"{name}_bad", f"{folder}/{name}_bad")
    return plan, sorted(map(str, spark.table(name).collect()))


def test_merging_into_buckets_shuffles_only_the_increment(spark, small_dir, scratch_dir):
    # Broadcasts, which would hide shuffles of small tables, are off.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan, plain = _loaded(spark, small_dir, scratch_dir, "plain_members", None)
        assert _shuffled(plan, "plain_members") and buckets_of(spark, "plain_members") is None
        plan, bucketed = _loaded(spark, small_dir, scratch_dir, "bucketed_members", 16)
        assert "bucketed_members" in plan and not _shuffled(plan, "bucketed_members")
        assert bucketed == plain and buckets_of(spark, "bucketed_members") == Buckets("member_id", 16)
        # The merged master is bucketed rightly, so grouping it by member needs no shuffle either.
        members = spark.table("bucketed_members").groupBy("member_id").count()
        assert not _shuffled(members._jdf.queryExecution().executedPlan().toString(), "bucketed_members")
        assert members.count() == spark.read.parquet(*spark.table("bucketed_members").inputFiles()).select("member_id").distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
