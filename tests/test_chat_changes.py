import datetime as dt
import json
import os
import random

import pandas as pd
import pytest

from lumenflow.operators.chat_changes import register_users
from lumenflow.operators.chat_replay import decide_accounts
from lumenflow.operators.profiles import patch_profiles
from lumenflow.plans import chat
from tests.models import account_model, patch_model, register_model

ACCOUNTS = ("id bigint, username string, email string, password string, first_name string, last_name string, "
            "avatar string, status string, last_seen timestamp_ntz, bio string, phone_number string, "
            "created_at timestamp_ntz, updated_at timestamp_ntz")
REQUESTS = ("seq bigint, received_at timestamp_ntz, sid string, kind string, actor_id bigint, chat_id bigint, "
            "message_id bigint, target_user_id bigint, payload string")
T0 = dt.datetime(2026, 2, 27, 10, 0, 0)


def _accounts(spark, rows):
    # made-up accounts for the test
    return spark.createDataFrame(
        [(i, u, e, "hash", f, l, None, "offline", T0, None, ph, T0, T0) for i, u, e, f, l, ph in rows], ACCOUNTS)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(s, T0 + dt.timedelta(minutes=s), None, k, a, None, None, None, json.dumps(p)) for s, k, a, p in rows],
        REQUESTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_matches_one_at_a_time(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = sorted(tuple(r) for r in chat.register_users(spark, root).collect())
    want = sorted(register_model(pd.read_parquet(f"{root}/chat_accounts.parquet"),
                                 pd.read_parquet(f"{root}/chat_requests.parquet")))
    assert got == want


def test_rejected_signup_never_blocks(spark):
    accounts = _accounts(spark, [(1, "zed", "zed@x.test", "Z", "Ed", "")])
    requests = _requests(spark, [
        (1, "register", None, {"username": "a", "email": "x"}),
        (2, "register", None, {"username": "a", "email": "y"}),
        (3, "register", None, {"username": "b", "email": "y"}),
        (4, "register", None, {"username": "zed", "email": "q"}),
        (5, "register", None, {"username": "", "email": "q"}),
        (6, "register", None, {"username": "c", "email": "zed@x.test"}),
        (7, "register", None, {"username": "c", "email": "x"}),
    ])
    got = {r["seq"]: (r["accepted"], r["reason"]) for r in register_users(requests, accounts).collect()}
    assert got == {1: (True, None), 2: (False, "username_taken"), 3: (True, None), 4: (False, "username_taken"),
                   5: (False, "missing_field"), 6: (False, "email_taken"), 7: (False, "email_taken")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patches_match_one_at_a_time(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = sorted(tuple(r) for r in chat.patch_profiles(spark, root).collect())
    want = patch_model(pd.read_parquet(f"{root}/chat_accounts.parquet"),
                       pd.read_parquet(f"{root}/chat_requests.parquet"))
    assert [tuple(None if pd.isna(v) else v for v in w) for w in want] == got


def test_email_freed_by_an_earlier_change_can_be_taken(spark):
    accounts = _accounts(spark, [(1, "ann", "a@x", "Ann", "A", "111"), (2, "bob", "b@x", "Bob", "B", "222"),
                                 (3, "cy", "c@x", "Cy", "C", "333")])
    requests = _requests(spark, [
        (1, "update_profile", 2, {"email": "a@x"}),           # rejected: ann holds it
        (2, "update_profile", 1, {"email": "d@x", "bio": ""}),  # accepted: frees a@x
        (3, "update_profile", 2, {"email": "a@x", "phoneNumber": ""}),  # accepted now; empty phone keeps 222
        (4, "update_profile", 3, {"email": "d@x"}),           # rejected: ann took d@x
        (5, "update_profile", 3, {"firstName": "Cyd"}),
        (6, "update_profile", 1, {"email": "d@x"}),           # own email: not a change
    ])
    pdf_acc = accounts.toPandas()
    pdf_req = requests.toPandas()
    want = patch_model(pdf_acc, pdf_req)
    got = sorted(tuple(r) for r in patch_profiles(requests, accounts).collect())
    assert got == [tuple(None if pd.isna(v) else v for v in w) for w in want]
    by_id = {r[0]: r for r in got}
    assert by_id[2][3] == "a@x" and by_id[2][5] == "222"
    assert by_id[3][3] == "c@x" and by_id[3][1] == "Cyd"
    assert by_id[1][4] == ""


def test_later_decisions_do_not_hide_an_earlier_holder(spark):
    accounts = _accounts(spark, [(1, "ann", "a@x", "A", "A", "1"), (2, "bob", "b@x", "B", "B", "2"),
                                 (4, "dee", "d@x", "D", "D", "4")])
    requests = _requests(spark, [
        (3, "update_profile", 4, {"email": "b@x"}),   # rejected: bob holds it
        (5, "update_profile", 1, {"email": "b@x"}),   # still rejected: bob only moves at seq 7
        (7, "update_profile", 2, {"email": "c@x"}),   # accepted
    ])
    want = patch_model(accounts.toPandas(), requests.toPandas())
    got = sorted(tuple(r) for r in patch_profiles(requests, accounts).collect())
    assert got == [tuple(None if pd.isna(v) else v for v in w) for w in want]
    assert {r[0]: r[3] for r in got} == {2: "c@x"}


@pytest.mark.parametrize("seed", range(3))
def test_signups_and_updates_share_one_order(spark, seed):
    """Random logs over few names and emails, so that nearly every request is contested."""
    draw = random.Random(seed)
    accounts = _accounts(spark, [(i, f"u{i}", f"e{draw.randrange(5)}", "A", "A", "1") for i in range(5)])
    log = []
    for seq in range(40):
        if draw.random() < 0.5:
            log.append((seq, "register", None, {"username": f"u{draw.randrange(12)}", "email": f"e{draw.randrange(9)}"}))
        else:
            log.append((seq, "update_profile", draw.randrange(6), {"email": f"e{draw.randrange(9)}"}))
    requests = _requests(spark, log)
    signups, updates = account_model(accounts.toPandas(), requests.toPandas())
    decisions, verdicts = decide_accounts(requests, accounts)
    assert sorted((r["seq"], r["reason"]) for r in decisions.collect()) == signups
    new = {seq for seq, _ in signups}
    assert sorted(r["seq"] for r in verdicts.where("accepted").collect() if r["seq"] not in new) == updates


def test_repeated_and_chained_email_changes_take_few_jobs(spark):
    accounts = _accounts(spark, [(i, f"u{i}", f"e{i}", "A", "A", "1") for i in range(40)])
    # six accounts ask for two emails again and again, then each account takes over the email of the one before
    log = [(seq, "update_profile", seq % 6, {"email": f"wanted{seq % 2}"}) for seq in range(120)]
    log += [(200 + i, "update_profile", i, {"email": f"e{i - 1}" if i > 10 else "free"}) for i in range(10, 40)]
    requests = _requests(spark, log)
    want = patch_model(accounts.toPandas(), requests.toPandas())
    spark.sparkContext.setJobGroup("email changes", "profile patches of one log")
    try:
        got = sorted(tuple(r) for r in patch_profiles(requests, accounts).collect())
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("email changes")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == [tuple(None if pd.isna(v) else v for v in w) for w in want]
    assert 0 < len(jobs) < 100


def test_repeated_signups_and_email_changes_take_few_jobs(spark):
    accounts = _accounts(spark, [(i, f"u{i}", f"e{i}", "A", "A", "1") for i in range(6)])
    # the same requests again and again, made up for the test
    log = [(seq, "update_profile", seq % 6, {"email": f"wanted{seq % 2}"}) if seq % 3 else
           (seq, "register", None, {"username": f"new{seq % 4}", "email": f"wanted{seq % 5}"}) for seq in range(120)]
    requests = _requests(spark, log)
    signups, _ = account_model(accounts.toPandas(), requests.toPandas())
    spark.sparkContext.setJobGroup("account decisions", "signups and email changes of one log")
    try:
        decisions, _ = decide_accounts(requests, accounts)
        got = sorted((r["seq"], r["reason"]) for r in decisions.collect())
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("account decisions")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == signups
    assert 0 < len(jobs) < 100
