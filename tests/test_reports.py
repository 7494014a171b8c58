"""Reports on small hand-made member tables."""

from __future__ import annotations

from memberflow.operators import referrals, reports
from memberflow.operators.cleaning import clean_emails

COLS = (
    "member_id bigint, name string, email string, joined bigint, ip_address string, posts int, "
    "bday_day int, bday_month int, bday_year int, members_profile_views int, referred_by bigint"
)


# Rows below are made up for the tests.
def member(mid, name="n", email="a@x.org", joined=0, ip="10.0.0.1", posts=0, day=0, month=0, year=0, ref=0):
    return (mid, name, email, joined, ip, posts, day, month, year, 0, ref)


def test_birthday_validity_rules(spark):
    rows = [
        member(1, day=31, month=2, year=1990),
        member(2, day=0, month=1, year=1990),
        member(3, day=32, month=1, year=1990),
        member(4, day=1, month=13, year=1990),
        member(5, day=1, month=1, year=0),
        (6, "n", "a@x.org", 0, "ip", 0, None, 1, 1990, 0, 0),
    ]
    df = spark.createDataFrame(rows, COLS)
    assert [r.bday_day for r in reports.most_frequent_birth_day(df).collect()] == [31]
    status = {r.status: r.members for r in reports.birthday_validity_summary(df).collect()}
    assert status == {"valid": 1, "invalid": 4, "null": 1}


def test_ties_are_all_returned_ascending(spark):
    rows = [member(i, day=d, month=1, year=2000) for i, d in enumerate([5, 5, 3, 3, 9])]
    df = spark.createDataFrame(rows, COLS)
    assert [r.bday_day for r in reports.most_frequent_birth_day(df).collect()] == [3, 5]


def test_no_valid_birthdays_gives_empty_result(spark):
    df = spark.createDataFrame([member(1), member(2, day=40, month=1, year=1)], COLS)
    assert reports.most_frequent_birth_day(df).count() == 0
    assert reports.least_frequent_birth_month(df).count() == 0


def test_least_frequent_month_ignores_absent_months(spark):
    rows = [member(i, day=1, month=m, year=2000) for i, m in enumerate([1, 1, 2, 2, 2, 7, 7])]
    df = spark.createDataFrame(rows, COLS)
    assert [r.bday_month for r in reports.least_frequent_birth_month(df).collect()] == [1, 7]


def test_signup_year_boundaries_in_any_session_zone(spark):
    rows = [member(1, joined=1451606399), member(2, joined=1451606400), member(3, joined=0),
            (4, "n", "e", None, "ip", 0, 0, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, COLS)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r.year_joined: r.signups for r in reports.signup_year_counts(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {2015: 1, 2016: 1, 1970: 1}


def test_peak_signup_year_in_another_zone(spark):
    df = spark.createDataFrame([member(1, joined=1451606400), member(2, joined=1451606400 + 3600)], COLS)
    assert [r.year_joined for r in reports.peak_signup_year(df, "America/New_York").collect()] == [2015]


def test_large_domain_threshold_is_strict(spark):
    rows = [member(i, email=f"u{i}@big.org") for i in range(11)] + [member(100 + i, email=f"u{i}@ten.org") for i in range(10)]
    df = spark.createDataFrame(rows, COLS)
    got = [(r.tld, r.tld_count) for r in reports.large_email_domains(clean_emails(df), threshold=10).collect()]
    assert got == [("big.org", 11)]


def test_ip_labels(spark):
    ips = ["191.0.2.1", "192.0.2.1", "223.0.2.1", "224.0.2.1", "200", "unknown", "2001:db8::1", "", None, " 199.1.1.1", "+195.1.1.1"]
    df = spark.createDataFrame([member(i, ip=ip) for i, ip in enumerate(ips)], COLS)
    c = {r.ipClassC: r.count_octet1 for r in reports.class_c_by_first_octet(df).collect()}
    assert c == {"192.x.x.x": 1, "223.x.x.x": 1, "200.x.x.x": 1, " 199.x.x.x": 1, "+195.x.x.x": 1}
    p = {r.octet13 for r in reports.ip_prefix_frequency(df).collect()}
    assert p == {"191.0.2.x", "192.0.2.x", "223.0.2.x", "224.0.2.x", "200.x", "unknown.x", "2001:db8::1.x",
                 " 199.1.1.x", "+195.1.1.x"}


def test_referrals_by_name_merge_namesakes_and_drop_unknown(spark):
    rows = [
        member(1, name="Ann"), member(2, name="Ann"), member(3, name="Bob"),
        member(4, ref=1), member(5, ref=2), member(6, ref=99), member(7, ref=0),
        (8, "x", "e", 0, "ip", 0, 0, 0, 0, 0, None), member(9, ref=9, name="Self"),
    ]
    df = spark.createDataFrame(rows, COLS)
    got = [(r.referred_by_name, r.no_of_people_referred) for r in referrals.referral_counts(df).collect()]
    assert got == [("Ann", 2), ("Self", 1)]
    pairs = referrals.referral_pairs(df).count()
    assert pairs == 3
    assert {r.member_id for r in referrals.unresolved_referrals(df).collect()} == {6}


def test_referral_rank_shares_ties(spark):
    rows = [member(i) for i in range(1, 5)] + [member(10 + i, ref=r) for i, r in enumerate([1, 1, 2, 2, 3])]
    df = spark.createDataFrame(rows, COLS)
    got = {r.referrer_id: r.rank_ for r in referrals.referral_counts_by_id(df).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert {r.referrer_id for r in referrals.top_referrers(df, k=1).collect()} == {1, 2}


def test_posts_by_provider_absent_provider_and_null_sums(spark):
    rows = [member(1, email="a@gmail.com", posts=3), (2, "n", "b@gmail.com", 0, "ip", None, 0, 0, 0, 0, 0),
            member(3, email="c@hotmail.com", posts=None)]
    df = spark.createDataFrame(rows, COLS)
    got = [(r.provider, r.posts_count) for r in reports.posts_by_provider(clean_emails(df)).collect()]
    assert got == [("Gmail", 3), ("Hotmail", None)]


def test_monthly_series_ignores_session_zone(spark):
    # 2016-01-31 23:30 UTC and 2016-03-01 00:30 UTC; February has no sign-ups.
    df = spark.createDataFrame([member(1, joined=1454283000), member(2, joined=1456792200)], COLS)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [(str(r.month), r.signups, r.members_to_date) for r in reports.signups_by_month(spark, df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2016-01-01", 1, 1), ("2016-02-01", 0, 1), ("2016-03-01", 1, 2)]
