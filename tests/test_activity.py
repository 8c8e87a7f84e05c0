import json

import pytest
from pyspark.sql import functions as F

from lumenflow.plans import activity, activity_sql
from tests.oracle import assert_same

CASES = [
    (activity.parsed_events, activity_sql.PARSED_EVENTS_OUT_SQL),
    (activity.valid_events, activity_sql.VALID_EVENTS_SQL),
    (activity.distinct_users, activity_sql.DISTINCT_USERS_SQL),
    (activity.active_users_by_window, activity_sql.ACTIVE_USERS_BY_WINDOW_SQL),
    (activity.distinct_active_users_by_window, activity_sql.DISTINCT_ACTIVE_USERS_BY_WINDOW_SQL),
    (activity.page_views_by_window, activity_sql.PAGE_VIEWS_BY_WINDOW_SQL),
    (activity.product_views_by_window, activity_sql.PRODUCT_VIEWS_BY_WINDOW_SQL),
    (activity.cart_adds_by_window, activity_sql.CART_ADDS_BY_WINDOW_SQL),
    (activity.popular_pages, activity_sql.POPULAR_PAGES_SQL),
    (activity.popular_products, activity_sql.POPULAR_PRODUCTS_SQL),
    (activity.event_type_counters, activity_sql.EVENT_TYPE_COUNTERS_SQL),
    (activity.active_user_set, activity_sql.ACTIVE_USER_SET_SQL),
    (activity.late_events_by_window, activity_sql.LATE_EVENTS_BY_WINDOW_SQL),
    (activity.active_user_periods, activity_sql.ACTIVE_USER_PERIODS_SQL),
    (activity.user_visits, activity_sql.USER_VISITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [CASES[i] for i in (3, 8, 10, 13, 14)],
                         ids=["windows_odd", "pages_odd", "counters_odd", "periods_odd", "visits_odd"])
def test_activity_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_forwarded_messages_round_trip(spark, sf0001):
    valid = activity.valid_events(spark, sf0001)
    messages = activity.forwarded_events(spark, sf0001)
    assert messages.count() == valid.count()
    for row in messages.limit(200).collect():
        body = json.loads(row["message"])
        assert set(body) >= {"event_id", "user_id", "timestamp", "processed_at", "batch_id"}
        assert body["event_id"] == row["event_id"]
        assert isinstance(body["batch_id"], str)


def test_raw_sink_keeps_null_times(spark, sf001):
    raw = activity.raw_event_sink(spark, sf001)
    assert raw.count() == activity.valid_events(spark, sf001).count()
    assert raw.where(F.col("processed_at").isNull()).count() == 0
    assert dict(raw.dtypes)["timestamp"] == "timestamp_ntz"


def test_windowed_counts_decode_messages_once(spark, sf0001):
    plan = activity.page_views_by_window(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "parquet" not in plan  # only the checkpointed events are left to read


def test_forwarded_messages_are_published(spark, sf0001):
    sent = activity.forwarded_events(spark, sf0001)
    assert sent.inputFiles()
    assert sent.count() == activity.valid_events(spark, sf0001).count()
