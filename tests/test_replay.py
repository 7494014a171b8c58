"""Increment replay: export order, resumable steps, re-runs, as-of and history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberflow.operators.increments import good_lines, increment_net_changes
from memberflow.plans import replay
from memberflow.schema import MEMBER_COLUMNS

TEXT = ", ".join(f"{c} string" for c in MEMBER_COLUMNS)
FEED = TEXT + ", source_file string, line_no int, exported_at timestamp, arrived_at timestamp"


# Increment lines below are made up for the tests, with malformed numbers on purpose.
def line(mid, name=None, email=None, posts=None, file="f1", no=1, exported=1, arrived=None):
    t = dt.datetime(2017, 1, 1) + dt.timedelta(hours=exported)
    a = t + dt.timedelta(hours=arrived if arrived is not None else 1)
    return (mid, name, email, None, None, posts, None, None, None, None, None, file, no, t, a)


def master(spark):
    return spark.createDataFrame(
        [(1, "ann", "a@x.org", 10, "1.1.1.1", 1, 1, 1, 1990, 0, 0), (2, "bob", "b@x.org", 20, None, 2, 0, 0, 0, 0, 0)],
        "member_id bigint, name string, email string, joined bigint, ip_address string, posts int, bday_day int, "
        "bday_month int, bday_year int, members_profile_views int, referred_by bigint",
    )


def feed(spark):
    rows = [
        line("1", name="ann2", file="f1", no=1, exported=1),
        line("1", posts="5", file="f2", no=1, exported=2, arrived=100),
        line("1", name="ann3", posts="7", file="f3", no=1, exported=3),
        line("1", name="late", file="f0", no=1, exported=0, arrived=200),
        line(" 3 ", email="c@y.org", file="f2", no=2, exported=2),
        line("3", name="cat", file="f3", no=2, exported=3),
        line("x", name="bad", file="f3", no=3, exported=3),
        line("2", posts="n/a", file="f3", no=4, exported=3),
    ]
    rows.append(rows[2][:-1] + (rows[2][-1] + dt.timedelta(days=2),))
    return spark.createDataFrame(rows, FEED)


def rows(df):
    return sorted(tuple(r) for r in df.select(*MEMBER_COLUMNS).collect())


def expected():
    return [
        (1, "ann3", "a@x.org", 10, "1.1.1.1", 7, 1, 1, 1990, 0, 0),
        (2, "bob", "b@x.org", 20, None, 2, 0, 0, 0, 0, 0),
        (3, "cat", "c@y.org", None, None, None, None, None, None, None, None),
    ]


def test_replay_applies_in_export_order(spark, scratch_dir):
    out = replay.replay_increments(spark, feed(spark), master(spark), f"{scratch_dir}/state", "replay_a")
    assert rows(out) == expected()
    assert replay.quarantined_lines(spark, f"{scratch_dir}/state").count() == 2


def test_stopping_and_resuming_equals_one_run(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    first = replay.replay_increments(spark, feed(spark), master(spark), state, "replay_b", files_per_step=1, max_steps=2)
    assert rows(first) != expected()
    done = replay.replay_increments(spark, feed(spark), master(spark), state, "replay_b", files_per_step=1)
    assert rows(done) == expected()
    assert rows(spark.table("replay_b")) == expected()
    again = replay.replay_increments(spark, feed(spark), master(spark), state, "replay_b", files_per_step=1)
    assert rows(again) == expected()


def test_late_file_applied_after_later_exports_does_not_win(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    without_f0 = feed(spark).where(F.col("source_file") != "f0")
    replay.replay_increments(spark, without_f0, master(spark), state, "replay_c")
    out = replay.replay_increments(spark, feed(spark), master(spark), state, "replay_c")
    assert rows(out) == expected()


def test_as_of_and_history(spark):
    base = master(spark)
    at = replay.master_as_of(base, feed(spark), dt.datetime(2017, 1, 1, 2))
    got = {r.member_id: (r.name, r.posts, r.email) for r in at.collect()}
    assert got[1] == ("ann2", 5, "a@x.org") and got[3] == (None, None, "c@y.org")
    history = replay.member_history(base, good_lines(feed(spark))[0])
    ann = history.where("member_id = 1").orderBy(F.col("valid_from").asc_nulls_first()).collect()
    assert [r.name for r in ann] == ["ann", "late", "ann2", "ann2", "ann3"]
    assert [r.is_current for r in ann] == [False, False, False, False, True]
    assert ann[0].valid_to == ann[1].valid_from


def test_net_changes_take_last_non_null_value(spark):
    got = {r.member_id: (r.name, r.posts, r.lines) for r in increment_net_changes(feed(spark)).collect()}
    assert got == {1: ("ann3", 7, 4), 3: ("cat", None, 2)}


def in_any_order(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_history_is_the_same_after_a_failed_step_and_a_late_file(spark, scratch_dir, monkeypatch):
    base, state = master(spark), f"{scratch_dir}/state"
    on_time = feed(spark).where(F.col("source_file") != "f0")
    replay.replay_increments(spark, on_time, base, state, "replay_h", files_per_step=1, max_steps=1)

    def fail(*_):
        raise RuntimeError("made-up failure after the step's lines are stored")

    with monkeypatch.context() as broken:
        broken.setattr(replay, "apply_net_changes", fail)
        with pytest.raises(RuntimeError):
            replay.replay_increments(spark, on_time, base, state, "replay_h")
    replay.replay_increments(spark, on_time, base, state, "replay_h")
    replay.replay_increments(spark, feed(spark), base, state, "replay_h")

    good, bad = good_lines(feed(spark))
    stepped = replay.member_history(base, replay.applied_lines(spark, state))
    assert in_any_order(stepped) == in_any_order(replay.member_history(base, good))
    assert in_any_order(replay.quarantined_lines(spark, state)) == in_any_order(bad)
    assert rows(stepped.where("is_current")) == expected()


def test_loaded_rows_of_one_member_have_separate_histories(spark):
    base = master(spark).union(master(spark).where("member_id = 1").withColumn("name", F.lit("ann2")))
    history = replay.member_history(base, good_lines(feed(spark).where("source_file = 'f1'"))[0]).where("member_id = 1")
    found = {(r.name, r.valid_from is None, r.is_current) for r in history.collect()}
    assert history.count() == 3
    assert found == {("ann", True, False), ("ann2", False, True), ("ann2", True, True)}


def test_history_without_lines_is_the_loaded_master(spark, scratch_dir):
    history = replay.member_history(master(spark), replay.applied_lines(spark, f"{scratch_dir}/none"))
    assert rows(history) == rows(master(spark)) and history.where("is_current").count() == 2
