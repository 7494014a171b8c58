"""E-mail repair, domain and provider rules on hand-made addresses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberflow.operators.cleaning import clean_emails, email_classification, rejected_emails
from memberflow.operators.reports import edu_gov_counts

# Made-up addresses for the tests, including deliberately malformed ones.
# (email, corrected_email, tld, provider, counted by the edu/gov report)
ACCEPTED = [
    ("a@x.org", "a@x.org", "x.org", "Others", False),
    ("a@j@x.org", "a@x.org", "x.org", "Others", False),
    ("a@@x.org", "a@x.org", "x.org", "Others", False),
    ("a@b@c@x.org", "a@b@x.org", "b", "Others", False),
    ("a@@@x.org", "a@@x.org", "", "Others", False),
    ("a@b@@", "a@b@", "b", "Others", False),
    ("a@j@host", "a@host", "host", "Others", False),
    ("@x.org", "@x.org", "x.org", "Others", False),
    ("a@GMAIL.COM", "a@GMAIL.COM", "GMAIL.COM", "Others", False),
    ("a@notgmail.net", "a@notgmail.net", "notgmail.net", "Gmail", False),
    ("a@yahoo.edu", "a@yahoo.edu", "yahoo.edu", "Yahoo", True),
    ("a@u.edu", "a@u.edu", "u.edu", ".edu", True),
    ("a@u.edu.au", "a@u.edu.au", "u.edu.au", ".edu.au", True),
    ("a@u.edu.gov", "a@u.edu.gov", "u.edu.gov", ".edu.gov", True),
    ("a@d.gov", "a@d.gov", "d.gov", ".gov", True),
    ("a@d.gov.uk", "a@d.gov.uk", "d.gov.uk", ".gov.uk", True),
    ("a@edu.pl", "a@edu.pl", "edu.pl", "Others", False),
    ("a@gov.uk", "a@gov.uk", "gov.uk", "Others", False),
    (" A@Hotmail.example ", " A@Hotmail.example ", "Hotmail.example ", "Others", False),
    ("x\n@y@z.org", "x\n@z.org", "z.org", "Others", False),
]

# (email, reason)
REJECTED = [
    ("a@host", "no_dot"),
    ("a.b@host", "no_dot"),
    ("a@", "only_at"),
    ("a@@", "only_at"),
    ("@", "only_at"),
    ("plain", "no_at"),
    ("", "no_at"),
    (None, "null"),
]


@pytest.fixture()
def members(spark):
    rows = [(i, e, i) for i, (e, *_rest) in enumerate(ACCEPTED)]
    rows += [(100 + i, e, 0) for i, (e, _) in enumerate(REJECTED)]
    return spark.createDataFrame(rows, "member_id bigint, email string, posts int")


def test_clean_emails_repairs_and_classifies(members):
    got = {r.email: (r.corrected_email, r.tld, r.provider) for r in clean_emails(members).collect()}
    assert got == {e: (c, t, p) for e, c, t, p, _ in ACCEPTED}


def test_clean_emails_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "a@x.org", 1), (2, "a@x.org", 1)], "member_id bigint, email string, posts int")
    assert clean_emails(df).count() == 2


def test_rejected_emails_reasons(members):
    got = {r.email: r.reason for r in rejected_emails(members).collect()}
    assert got == dict(REJECTED)


def test_email_classification_covers_every_member(members):
    rows = email_classification(members).collect()
    assert len(rows) == len(ACCEPTED) + len(REJECTED)
    for r in rows:
        assert r.accepted == (r.corrected_email is not None)
        if not r.accepted:
            assert r.tld is None and r.provider is None


def test_edu_gov_counts_brands_outrank_suffixes(members):
    got = {r.provider: r.eduGov_Count for r in edu_gov_counts(clean_emails(members)).collect()}
    expected = {}
    for _e, _c, _t, p, counted in ACCEPTED:
        if counted:
            expected[p] = expected.get(p, 0) + 1
    assert got == expected


def test_no_python_udfs_in_plan(members):
    plan = clean_emails(members)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
