"""Corrections of the replayed master, merged accounts and the shareable copy of the export."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.operators.accounts import merge_duplicate_accounts
from memberflow.operators.sharing import shareable_members, with_id_pseudonyms
from memberflow.operators.table_profile import table_profile
from memberflow.plans.member_report import member_report
from memberflow.schema import MEMBER_COLUMNS, MEMBER_SCHEMA


def _members(spark, rows):
    return spark.createDataFrame([tuple(values.get(c) for c in MEMBER_COLUMNS) for values in rows], MEMBER_SCHEMA)


def _names(master):
    return {row["member_id"]: row["name"] for row in master.collect()}


def test_merged_accounts_keep_totals_and_stay_merged(spark, data_root):
    members = jobs.forum_members(spark, f"{data_root}/sf0.01")
    once = merge_duplicate_accounts(members).cache()
    totals = lambda df: df.agg(F.sum("posts"), F.sum("members_profile_views")).first()
    assert 0 < once.count() < members.count() and totals(once) == totals(members)
    twice = merge_duplicate_accounts(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_merged_accounts_follow_referrals(spark):
    rows = merge_duplicate_accounts(_members(spark, [
        {"member_id": 1, "email": " A@x.org", "referred_by": 2},
        {"member_id": 2, "email": "a@x.org ", "name": "", "posts": 3},
        {"member_id": 3, "email": "no address", "referred_by": 2},
        {"member_id": 4, "email": "no address", "referred_by": 4},
        {"member_id": 5, "referred_by": 77},
    ])).select("member_id", "name", "email", "posts", "referred_by").orderBy("member_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "", " A@x.org", 3, 0), (3, None, "no address", None, 1), (4, None, "no address", None, 4), (5, None, None, None, 77),
    ]


def test_shareable_members_give_the_same_reports(spark, small_dir):
    members = jobs.forum_members(spark, small_dir)
    shared = shareable_members(members, "a secret made up for the test").cache()
    counted = lambda df: sorted(
        (r["report"], "" if r["report"] == "referral_counts" else str(r["item"]), r["value"])
        for r in member_report(df).collect())
    ip = F.col("ip_address")
    assert counted(shared) == counted(members.withColumn("ip_address", F.when(ip.contains(":"), "unknown").otherwise(ip)))
    for column in ("member_id", "name"):
        assert shared.select(column).distinct().count() == members.select(column).distinct().count()
    kept = shared.join(members.select("member_id"), "member_id", "left_semi").count()
    assert kept == 0 and shared.schema == members.schema


def test_shareable_members_by_value(spark):
    rows = [
        {"member_id": 5, "name": "", "email": "me@old@x.org", "joined": 1483228799, "ip_address": "1.2.3.4", "referred_by": 5},
        {"member_id": 2**63 - 1, "name": "me", "email": "@x.org", "joined": 0, "ip_address": "::1", "referred_by": -1},
        {"member_id": 6, "email": "", "ip_address": "1.2.3", "referred_by": 0},
    ]
    first, second, third = shareable_members(_members(spark, rows), "one").collect()
    assert first["member_id"] == first["referred_by"] > 0 and second["member_id"] > 0
    assert (first["name"], first["joined"], first["ip_address"]) == ("", 1451606400, "1.2.3.0")
    assert first["email"].endswith("@old@x.org") and not first["email"].startswith("me")
    assert tuple(second)[2:5] == ("@x.org", 0, "unknown") and second["referred_by"] == -1
    assert (third["name"], third["email"], third["joined"], third["ip_address"], third["referred_by"]) == (None, "", None, "1.2.3", 0)
    assert shareable_members(_members(spark, rows), "two").first()["member_id"] != first["member_id"]


def test_id_pseudonyms_are_one_to_one(spark):
    ids = with_id_pseudonyms(spark.range(1, 200_001), "key", ["id"])
    assert ids.where(F.col("id") > 0).distinct().count() == 200_000


def test_profile_counts_each_column_by_itself(spark):
    found = table_profile(spark.createDataFrame([("b", 2), (" ", None), ("b", -1), (None, 2)], "a string, b int"), "t")
    assert [tuple(r) for r in found.orderBy("column_name").collect()] == [
        ("t", "a", 4, 1, 1, 2, " ", "b", "b", 2), ("t", "b", 4, 1, None, 2, "-1", "2", "2", 2),
    ]
    # Cells of all columns in one aggregation would make a task hold all their values, and sort them.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Sort [" not in plan


def test_profile_of_an_empty_table(spark):
    found = table_profile(spark.createDataFrame([], "a string, b int"), "none").orderBy("column_name").collect()
    assert [tuple(r) for r in found] == [
        ("none", "a", 0, 0, 0, 0, None, None, None, 0), ("none", "b", 0, 0, None, 0, None, None, None, 0),
    ]
