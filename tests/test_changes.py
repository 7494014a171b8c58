"""Report movements, sign-up bursts, repeated files and increments made from exports."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.operators.bursts import signup_bursts
from memberflow.operators.export_diff import increment_from_export
from memberflow.operators.merge import upsert
from memberflow.operators.reexports import reexported_files
from memberflow.plans.report_changes import REPORTS_AT_SQL, report_changes_by_day
from memberflow.schema import MEMBER_COLUMNS, MEMBER_SCHEMA
from tests.compare import TABLES


def _reports_on(con, day: dt.date) -> dict:
    rows = con.sql(REPORTS_AT_SQL.replace("{end}", str(day))).fetchall()
    return {(report, item): value for report, item, value in rows}


def _moved(con, days: list[dt.date]) -> list[tuple]:
    """Every report computed anew for the start and the end of each day."""
    moved, before = [], _reports_on(con, days[0])
    for day in days:
        after = _reports_on(con, day + dt.timedelta(days=1))
        for key in before.keys() | after.keys():
            if before.get(key) != after.get(key):
                moved.append((day, *key, before.get(key), after.get(key)))
        before = after
    return moved


def _sorted(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: [(v is None, v if v is not None else 0) for v in r])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_changes_equal_recomputed_reports(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    [(first, last)] = con.sql("SELECT min(exported_at)::DATE, max(exported_at)::DATE FROM member_increments").fetchall()
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    found = _sorted(jobs.report_changes_by_day(spark, data_dir).collect())
    if folder == "odd":
        days = [days[0], days[1], days[40], days[-1]]
        found = [row for row in found if row[0] in days]
        expected = [row for day in days for row in _moved(con, [day])]
    else:
        expected = _moved(con, days)
    assert expected and found == _sorted(expected)


def _members(spark, rows):
    return spark.createDataFrame([tuple(values.get(c) for c in MEMBER_COLUMNS) for values in rows], MEMBER_SCHEMA)


def _plain_bursts(rows, max_gap, min_members):
    ranges = {}
    for member, joined, ip in rows:
        ip = (ip or "").strip()
        if joined and ip and ip.lower() != "unknown":
            ranges.setdefault(".".join(ip.split(".")[:3]) + ".x", []).append((joined, member))
    found = []
    for label, times in ranges.items():
        run = []
        for joined, member in [*sorted(times), (10**12, 0)]:
            if run and joined - run[-1][0] > max_gap:
                if len(run) >= min_members:
                    found.append((label, run[0][0], run[-1][0], len(run), min(m for _, m in run)))
                run = []
            run.append((joined, member))
    return sorted(found)


@pytest.mark.parametrize("max_gap", [600, 6 * 3600, 3 * 86400])
def test_bursts_over_many_days(spark, max_gap):
    chance = random.Random(1)
    ips = ["10.1.2.3", " 10.1.2.9", "10.1.3.1", "10.1", "unknown", " UNKNOWN ", "", None]
    starts = [chance.randrange(-3, 40) * 86400 for _ in range(30)]
    rows = [(n, chance.choice([None, 0] + [chance.choice(starts) + chance.randrange(-5000, 200_000)] * 18), chance.choice(ips)) for n in range(3000)]
    # One run that goes on for twelve days, and copies of one second.
    rows += [(5000 + n, 5_000_000 + 500 * n, "10.9.9.1") for n in range(2000)] + [(9000 + n, 86400, "10.8.8.1") for n in range(5)]
    members = spark.createDataFrame(rows, "member_id long, joined long, ip_address string")
    assert sorted(map(tuple, signup_bursts(members, max_gap, 3).collect())) == _plain_bursts(rows, max_gap, 3)
    assert signup_bursts(members.limit(0)).count() == 0


def test_increment_from_export_brings_the_master_up_to_date(spark):
    master = _members(spark, [
        {"member_id": 1, "name": "Ann", "posts": 1}, {"member_id": 1, "name": "Ann", "posts": 2}, {"member_id": 2, "name": "Bob", "posts": 7},
        {"member_id": 3, "name": None, "posts": 3}, {"member_id": 4, "name": "Dan"},
    ])
    export = _members(spark, [
        {"member_id": 1, "name": "Ann", "posts": 2}, {"member_id": 2, "name": "Bob", "posts": None}, {"member_id": 3, "name": "Cy", "posts": 3},
        {"member_id": 5}, {"member_id": 6, "name": "Flo ", "email": "é@x.org"}, {"member_id": None, "name": "nobody"},
    ])
    increment = increment_from_export(export, master)
    assert increment.schema == MEMBER_SCHEMA
    found = {r.member_id: {k: v for k, v in r.asDict().items() if v is not None and k != "member_id"} for r in increment.collect()}
    assert found == {1: {"posts": 2}, 3: {"name": "Cy"}, 5: {}, 6: {"name": "Flo ", "email": "é@x.org"}}
    merged = upsert(master, increment, "member_id")
    assert increment_from_export(export, merged).count() == 0
    assert merged.where(F.col("member_id") == 1).select("posts").distinct().count() == 1


def test_increment_from_export_of_the_tables(spark, small_dir):
    increment = jobs.increment_from_export(spark, small_dir)
    master, export = jobs.initial_load(spark, small_dir), spark.read.parquet(f"{small_dir}/forum_members.parquet")
    assert increment.count() > 0 and increment_from_export(export, upsert(master, increment, "member_id")).count() == 0
