"""Where jobs keep their files."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from memberflow.operators.profiles import duplicate_email_accounts
from memberflow.session import shared_root


def test_a_cluster_session_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_addresses_with_sigma_are_one_account_whatever_the_case(spark):
    # Made-up addresses: the last letter before the sign is a capital and a small sigma.
    members = spark.createDataFrame([(1, "ΝΙΚΟΣ@host.example"), (2, "νικοσ@host.example")], "member_id long, email string")
    assert duplicate_email_accounts(members).count() == 2
