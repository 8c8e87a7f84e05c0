"""Operators checked against brute-force versions on small rows the tests build."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lumenflow.operators.activity import BROKER_ORDER, active_user_set, closed_window_counts, event_type_counters, on_time
from lumenflow.operators.positions import global_position, position_within
from lumenflow.operators.prefix import max_before, sorted_ranges

EVENTS = ("partition int, offset bigint, broker_time timestamp, event_id string, user_id string, event_type string, "
          "page string, product_id string, timestamp timestamp")


def _events(spark, rows):
    # made-up broker events for the test
    base = dt.datetime(2026, 2, 28, 0, 0, tzinfo=dt.timezone.utc)
    out = []
    for i, (user, etype, minutes, page) in enumerate(rows):
        t = None if minutes is None else base + dt.timedelta(minutes=minutes)
        out.append((0, i, base + dt.timedelta(seconds=i), f"e{i}", user, etype, page, None, t))
    return spark.createDataFrame(out, EVENTS)


def test_global_position_is_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(f"k{i:04d}", rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(7)
    got = [(r["position"], r["key"]) for r in global_position(df, [F.col("n").desc(), F.col("key")]).collect()]
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert sorted(got) == want


def test_position_within_matches_row_number(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    # one hot key with most rows, some NULL times
    rows = [(0 if i % 3 else rng.randint(1, 5), i,
             None if i % 17 == 0 else base + dt.timedelta(minutes=rng.randint(0, 600))) for i in range(400)]
    df = spark.createDataFrame(rows, "chat bigint, id bigint, t timestamp_ntz").repartition(5)
    got = {(r["chat"], r["id"]): r["position"] for r in position_within(
        df, ["chat"], [F.col("t").asc_nulls_last(), F.col("id")], F.date_trunc("hour", "t")).collect()}
    want = {}
    for chat in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == chat), key=lambda r: (r[2] is None, r[2] or base, r[1]))
        want.update({(chat, r[1]): i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_position_within_numbers_null_keys_and_repeated_rows(spark):
    t = dt.datetime(2026, 1, 1, 9, 30)
    rows = [(None, "a", 1, None), (None, "a", 2, t), (None, None, 3, t), (1, "a", 4, t), (1, None, 5, None),
            (1, None, 6, t + dt.timedelta(hours=2)), (1, None, 7, t), (1, None, 7, t)]
    df = spark.createDataFrame(rows, "chat bigint, room string, id bigint, t timestamp_ntz")
    got = position_within(df, ["chat", "room"], [F.col("t").asc_nulls_last(), F.col("id")], F.date_trunc("hour", "t"))
    assert got.columns == ["chat", "room", "id", "t", "position"]
    assert sorted((r["id"], r["position"]) for r in got.collect()) == [
        (1, 2), (2, 1), (3, 1), (4, 1), (5, 4), (6, 3), (7, 1), (7, 2)]


def test_max_before_matches_running_max(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, rng.randint(0, 1000)])) for i in range(300)]
    df = spark.createDataFrame(rows, "pos bigint, v int").repartition(4)
    got = {r["pos"]: r["m"] for r in max_before(df, "v", [F.col("pos")], "m").collect()}
    running, want = None, {}
    for pos, v in rows:
        want[pos] = running
        if v is not None:
            running = v if running is None else max(running, v)
    assert got == want


def test_a_busy_second_is_spread_over_many_tasks(spark):
    # made-up events that all reach the broker within one second, most of them at one instant
    events = spark.range(40_000).selectExpr(
        "timestamp_millis(1772000000000 + if(id % 4 = 0, id % 1000, 500)) AS broker_time", "cast(id % 3 AS int) AS partition",
        "id AS offset", "timestamp_seconds(1772000000 + (id * 7919) % 100000) AS timestamp")
    advisory = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "false")
    try:
        sizes = [r["count"] for r in sorted_ranges(events, [F.col(c) for c in BROKER_ORDER]).groupBy("_range").count().collect()]
        kept = {r["offset"] for r in on_time(events).select("offset").collect()}
    finally:
        spark.conf.set(advisory, before)
    assert len(sizes) == 8 and max(sizes) < 10_000
    seen, expected = None, set()
    for row in sorted(events.collect()):
        if seen is None or row["timestamp"] > seen - dt.timedelta(minutes=10):
            expected.add(row["offset"])
        seen = row["timestamp"] if seen is None else max(seen, row["timestamp"])
    assert kept == expected


def test_late_rows_follow_the_watermark(spark):
    # broker order: 10:00, 10:04, NULL, 10:05, 10:01, 10:30, 10:02 (late), 11:00
    minutes = [600, 604, None, 605, 601, 630, 602, 660]
    events = _events(spark, [("u", "page_view", m, "/a") for m in minutes])
    kept = sorted(r["offset"] for r in on_time(events).collect())
    assert kept == [0, 1, 3, 4, 5, 7]
    windows = closed_window_counts(events, "page", F.count(F.lit(1)), "view_count").collect()
    got = sorted((r["window_start"].strftime("%H:%M"), r["view_count"]) for r in windows)
    # 11:00 - 10 min = 10:50 closes 10:00, 10:05 and 10:30 windows only
    assert got == [("10:00", 3), ("10:05", 1), ("10:30", 1)]


def test_counters_restart_after_idle_day(spark):
    hours = [0, 23, 46, 71]
    events = _events(spark, [("u", "login", h * 60, None) for h in hours])
    at46 = (dt.datetime(2026, 2, 28) + dt.timedelta(hours=46)).strftime("%Y-%m-%d %H:%M:%S")
    at71 = (dt.datetime(2026, 2, 28) + dt.timedelta(hours=71)).strftime("%Y-%m-%d %H:%M:%S")
    at96 = (dt.datetime(2026, 2, 28) + dt.timedelta(hours=96)).strftime("%Y-%m-%d %H:%M:%S")
    assert [tuple(r) for r in event_type_counters(events, at46).collect()] == [("login", 3)]
    assert [tuple(r) for r in event_type_counters(events, at71).collect()] == [("login", 1)]
    assert event_type_counters(events, at96).count() == 0


def test_active_set_ends_only_after_stream_wide_idle(spark):
    events = _events(spark, [("A", "login", 0, None), ("B", "login", 50, None), ("B", "login", 100, None)])
    at100 = "2026-02-28 01:40:00"
    assert sorted(r["user_id"] for r in active_user_set(events, at100).collect()) == ["A", "B"]
    assert active_user_set(events, "2026-02-28 03:00:00").count() == 0
    gap = _events(spark, [("A", "login", 0, None), ("B", "login", 61, None)])
    assert [r["user_id"] for r in active_user_set(gap, "2026-02-28 01:30:00").collect()] == ["B"]


def test_global_position_after_an_adaptive_join(spark):
    # rows produced by a join whose shuffle adaptive execution coalesces
    left = spark.range(0, 3000).select((F.col("id") % 997).alias("k"), F.col("id").alias("v"))
    right = spark.range(0, 997).select(F.col("id").alias("k"), (F.col("id") * 7 % 13).alias("w"))
    joined = left.join(right, "k").select("v", "w")
    ranked = global_position(joined, [F.col("w").desc(), F.col("v")])
    rows = ranked.select("position", "v", "w").collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 3001))
    ordered = [r["v"] for r in sorted(rows, key=lambda r: r["position"])]
    assert ordered == [v for v, _ in sorted(((r["v"], r["w"]) for r in rows), key=lambda t: (-t[1], t[0]))]
