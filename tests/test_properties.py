"""Property tests: bulk changes equal the one-at-a-time models on random logs."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lumenflow.operators.chat_changes import register_users
from lumenflow.operators.profiles import patch_profiles
from tests.models import patch_model, register_model

ACCOUNTS = ("id bigint, username string, email string, password string, first_name string, last_name string, "
            "avatar string, status string, last_seen timestamp_ntz, bio string, phone_number string, "
            "created_at timestamp_ntz, updated_at timestamp_ntz")
REQUESTS = ("seq bigint, received_at timestamp_ntz, sid string, kind string, actor_id bigint, chat_id bigint, "
            "message_id bigint, target_user_id bigint, payload string")
T0 = dt.datetime(2026, 2, 27)

names = st.sampled_from(["a", "b", "c", "d", "", None])
mails = st.sampled_from(["a@x", "b@x", "c@x", "d@x", "e@x", "", None])


def _frames(spark, accounts, requests):
    # made-up accounts and requests generated for the test
    acc = spark.createDataFrame(
        [(i + 1, u, e, "h", "F", "L", None, "offline", T0, "bio", "555", T0, T0) for i, (u, e) in enumerate(accounts)],
        ACCOUNTS)
    req = spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(minutes=i), None, k, a, None, None, None, json.dumps(p))
         for i, (k, a, p) in enumerate(requests)], REQUESTS)
    return acc, req


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(names, mails), min_size=1, max_size=8))
def test_register_equals_sequential(spark, signups):
    acc, req = _frames(spark, [("a", "a@x"), ("z", "e@x")],
                       [("register", None, {"username": u, "email": e}) for u, e in signups])
    got = sorted(tuple(r) for r in register_users(req, acc).select("seq", "username", "email", "accepted", "reason")
                 .collect())
    assert got == sorted(register_model(acc.toPandas(), req.toPandas()))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 4), mails, st.sampled_from(["", "7", None])), min_size=1, max_size=8))
def test_patches_equal_sequential(spark, patches):
    acc, req = _frames(spark, [("a", "a@x"), ("b", "b@x"), ("c", "c@x"), ("d", "a@x")],
                       [("update_profile", a, {k: v for k, v in {"email": e, "phoneNumber": ph}.items()
                                               if v is not None}) for a, e, ph in patches])
    got = sorted(tuple(r) for r in patch_profiles(req, acc).collect())
    want = [tuple(None if v != v else v for v in w) for w in patch_model(acc.toPandas(), req.toPandas())]
    assert got == want


EVENTS = ("partition int, offset bigint, broker_time timestamp, event_id string, user_id string, event_type string, "
          "page string, product_id string, timestamp timestamp")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3600), st.one_of(st.none(), st.integers(-1800, 3600))),
                min_size=1, max_size=60))
def test_watermark_equals_sequential_rule(spark, arrivals):
    from lumenflow.operators.activity import on_time

    base = dt.datetime(2026, 2, 28, tzinfo=dt.timezone.utc)
    # made-up events: (broker arrival second, event time offset in seconds or None)
    rows = [(i % 3, i, base + dt.timedelta(seconds=b), f"e{i}", "u", "t", None, None,
             None if e is None else base + dt.timedelta(seconds=e)) for i, (b, e) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, EVENTS)
    got = sorted(r["offset"] for r in on_time(df).collect())
    kept, seen = [], None
    for row in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        t = row[8]
        if t is not None and (seen is None or t > seen - dt.timedelta(minutes=10)):
            kept.append(row[1])
        if t is not None:
            seen = t if seen is None else max(seen, t)
    assert got == sorted(kept)
