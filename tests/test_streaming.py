"""The activity stream job: restart from checkpoints, closed windows, live totals."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lumenflow.functions.common import utc_wall
from lumenflow.operators import activity as ops
from lumenflow.sources import broker
from lumenflow.streaming import activity as stream
from lumenflow.streaming import windows
from tests.oracle import spark_rows


def _split_messages(spark, root, folder, parts=3):
    """Land the messages as several files in broker order, as a topic would deliver them."""
    messages = spark.read.parquet(f"{root}/activity_messages.parquet").withColumn("_at", F.unix_micros("timestamp"))
    edges = [float("-inf"), *messages.approxQuantile("_at", [i / parts for i in range(1, parts)], 0.0), float("inf")]
    for i in range(parts):
        part = messages.where((F.col("_at") > edges[i]) & (F.col("_at") <= edges[i + 1])).drop("_at")
        part.coalesce(1).write.parquet(f"{folder}/landing/part{i}")
    files = []
    for i in range(parts):
        (name,) = [f for f in os.listdir(f"{folder}/landing/part{i}") if f.endswith(".parquet")]
        files.append(f"{folder}/landing/part{i}/{name}")
    return files


def test_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    folder = os.path.join(scratch, "stream_restart")
    parts = _split_messages(spark, sf0001, folder)
    source = f"{folder}/source"
    os.makedirs(source)
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    # first run sees two files, then stops
    for p in parts[:2]:
        os.rename(p, f"{source}/batch{parts.index(p)}.parquet")
    stream.run_until_caught_up(stream.start_activity_stream(spark, source + "/", out, ckpt, max_files_per_trigger=1))
    # a third file lands; the restarted job resumes from its checkpoints
    os.rename(parts[2], f"{source}/batch2.parquet")
    stream.run_until_caught_up(stream.start_activity_stream(spark, source + "/", out, ckpt, max_files_per_trigger=1))
    # and a restart with nothing new changes nothing
    stream.run_until_caught_up(stream.start_activity_stream(spark, source + "/", out, ckpt, max_files_per_trigger=1))

    valid = broker.valid_events(broker.parse_events(spark.read.parquet(f"{sf0001}/activity_messages.parquet")))
    raw = stream.raw_table(spark, out).drop("processed_at")
    assert spark_rows(raw) == spark_rows(ops.raw_events(valid).drop("processed_at"))

    pages = stream.read_live(spark, out, "page_totals")
    want = ops.popularity(valid, "page_view", "page").drop("position")
    assert spark_rows(pages) == spark_rows(want)

    forwarded = spark.read.parquet(f"{out}/outbound/user_activity_forwarded")
    assert forwarded.count() == valid.count()
    assert forwarded.select("batch_id").distinct().count() == 3

    counters = stream.live_event_type_counters(spark, out)
    latest = valid.agg(F.max("timestamp")).first()[0].strftime("%Y-%m-%d %H:%M:%S.%f")
    assert spark_rows(counters) == spark_rows(ops.event_type_counters(valid, latest))

    assert_windows_match_batch(spark, out, valid)


WINDOW_JOBS = {
    "active_users_by_window": ops.active_users_by_window,
    "distinct_active_users_by_window": lambda valid: ops.active_users_by_window(valid, distinct=True),
    "page_views_by_window": ops.page_views_by_window,
    "product_views_by_window": ops.product_views_by_window,
    "cart_adds_by_window": ops.cart_adds_by_window,
}


def assert_windows_match_batch(spark, out, valid):
    """Each window table of the stream has the rows of its batch job: none missing, none twice."""
    for table, job in WINDOW_JOBS.items():
        got = spark_rows(windows.read_windows(spark, out, table).drop("processed_at"))
        assert got == spark_rows(job(valid)) and got, table


def test_live_parts_hold_every_batch_once():
    for batches in (0, 1, 15, 16, 17, 255, 256, 300, 4096 + 16 + 1):
        held = []
        for part in stream.live_parts(batches):
            size, end = map(int, part.split("/"))
            assert end % size == 0
            held += range(end - size, end)
        assert held == list(range(batches))


def test_merged_totals_and_replayed_batches(spark, scratch):
    """Made-up page views: 18 batches, two of them handed over twice, as after a failure."""
    out = os.path.join(scratch, "stream_parts")
    fields = "event_id string, user_id string, session_id string, event_type string, page string, product_id string, " \
             "category_id string, timestamp timestamp, device string, browser string, ip_address string, country string, city string"
    blank = dict.fromkeys(f.split()[0] for f in fields.split(", "))
    for batch_id in [*range(16), 15, 16, 17, 17]:
        row = blank | {"event_id": str(batch_id), "user_id": "u", "event_type": "page_view", "page": f"/{batch_id % 2}"}
        stream.fan_out_batch(spark.createDataFrame([tuple(row.values())], fields), batch_id, out)
    assert os.path.isdir(f"{out}/live/page_totals/16/1")
    totals = stream.read_live(spark, out, "page_totals")
    assert sorted(map(tuple, totals.collect())) == [("/0", 9), ("/1", 9)]


def test_parts_are_kept_long_enough_in_bounded_storage():
    """A part must stay for 40 batches after the batch that last needed it, however long the job runs."""
    written = {}
    history = {}
    for batches in range(1, 5001):
        size = 1
        while batches % size == 0:
            written[stream.part_folder(f"{size}/{batches}")] = f"{size}/{batches}"
            size *= stream.MERGED_PARTS
        history[batches] = stream.live_parts(batches)
        for part in history.get(batches - 40, []):
            assert written[stream.part_folder(part)] == part
    assert len(written) <= stream.PART_FOLDERS * 4


def test_windows_of_a_backlog_read_at_once_match_batch(spark, sf0001, scratch):
    out = os.path.join(scratch, "stream_backlog")
    valid = broker.valid_events(broker.parse_events(spark.read.parquet(f"{sf0001}/activity_messages.parquet")))
    windows.update_windows(valid, 0, out)
    assert_windows_match_batch(spark, out, valid)
    windows.update_windows(valid.limit(0), 1, out)
    windows.update_windows(valid.limit(0), 1, out)  # run again, as after a failure
    assert_windows_match_batch(spark, out, valid)


def test_counts_of_a_batch_are_stored_once_and_kept_for_open_windows(spark, sf0001, scratch, monkeypatch):
    out = os.path.join(scratch, "stream_counts")
    plans, window_rows = [], windows.window_rows

    def recorded(closed, table):
        plans.append(closed._jdf.queryExecution().executedPlan().toString())
        return window_rows(closed, table)

    monkeypatch.setattr(windows, "window_rows", recorded)
    valid = broker.valid_events(broker.parse_events(spark.read.parquet(f"{sf0001}/activity_messages.parquet")))
    windows.update_windows(valid, 0, out)
    assert len(plans) == len(windows.WINDOW_TABLES) and all("InMemoryTableScan" in plan for plan in plans)
    kept = spark.read.schema(windows.COUNTS).parquet(f"{out}/live/open_windows/0/counts")
    assert not kept.isEmpty() and kept.where("closed").isEmpty()


def test_greatest_times_need_no_running_maxima(spark, monkeypatch):
    """They come from the batch itself, so the maxima are worked out once, for the counts."""
    maxima_before = windows.maxima_before
    monkeypatch.setattr(windows, "maxima_before", lambda rows, values, order: maxima_before(rows, values, order).drop(*values.values()))
    t = dt.datetime(2026, 2, 28, 10, 0)
    # made-up events: the latest page view comes first, a later one has no time, and one comes too late
    rows = [(t, 0, 0, t + dt.timedelta(minutes=30), "u", "page_view", "/a", None), (t, 0, 1, None, "u", "page_view", "/a", None),
            (t, 0, 2, t, "v", "page_view", "/a", None), (t, 0, 3, t + dt.timedelta(minutes=40), "v", "login", None, None)]
    batch = spark.createDataFrame(rows, "broker_time timestamp_ntz, partition int, offset bigint, time timestamp_ntz, "
                                        "user_id string, event_type string, page string, product_id string")
    batch = batch.withColumn("timestamp", F.col("time").cast("timestamp")).drop("time")
    carried = {"product_view": t}
    counts, greatest = windows.count_batch(batch, carried, F.expr("INTERVAL 10 MINUTES"), "5 minutes")
    assert greatest == {"all": t + dt.timedelta(minutes=40), "page_view": t + dt.timedelta(minutes=30), "product_view": t,
                        "add_to_cart": None}
    assert sorted((r["branch"], r["key"], r["events"]) for r in counts.collect()) == [
        ("all", "login", 1), ("all", "page_view", 1), ("page_view", "/a", 1)]


def _land(spark, folder, name, times, start_offset):
    """Write one landed broker file of page views at the given event times (made up for the test)."""
    import json as js

    base = dt.datetime(2026, 2, 28, 10, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, t in enumerate(times):
        event = {"event_id": f"{name}-{i}", "user_id": "u1", "session_id": "s", "event_type": "page_view",
                 "page": "/a", "product_id": None, "category_id": None,
                 "timestamp": None if t is None else f"2026-02-28T{t}:00Z", "device": None, "browser": None,
                 "ip_address": None, "country": None, "city": None}
        rows.append((b"u1", js.dumps(event).encode(), "user-activity", 0, start_offset + i,
                     base + dt.timedelta(minutes=start_offset + i), 0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    df.coalesce(1).write.parquet(f"{folder}/staging/{name}")
    (part,) = [f for f in os.listdir(f"{folder}/staging/{name}") if f.endswith(".parquet")]
    os.rename(f"{folder}/staging/{name}/{part}", f"{folder}/source/{name}.parquet")


def test_windows_close_with_the_watermark_across_batches(spark, scratch):
    folder = os.path.join(scratch, "stream_late")
    os.makedirs(f"{folder}/source")
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    steps = [(["10:00", "10:04", None], []), (["10:05", "10:01"], []),
             (["10:30"], [("10:00", 3), ("10:05", 1)]), (["10:02"], []), (["11:00"], [("10:30", 1)])]
    seen = []
    for n, (times, emitted) in enumerate(steps):
        _land(spark, folder, f"f{n}", times, n * 10)
        stream.run_until_caught_up(stream.start_activity_stream(spark, f"{folder}/source/", out, ckpt))
        rows = windows.read_windows(spark, out, "page_views_by_window").collect()
        now = sorted((r["window_start"].strftime("%H:%M"), r["view_count"]) for r in rows)
        assert now == sorted(seen + emitted), (n, now)
        seen = now


def test_live_reads_match_batch(spark, sf0001, scratch):
    folder = os.path.join(scratch, "stream_live")
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    stream.run_until_caught_up(stream.start_activity_stream(spark, f"{sf0001}/activity_messages.parquet", out, ckpt))
    valid = broker.valid_events(broker.parse_events(spark.read.parquet(f"{sf0001}/activity_messages.parquet")))
    assert spark_rows(stream.live_popular(spark, out, "product_id")) == spark_rows(
        ops.popularity(valid, "product_view", "product_id"))
    top = stream.live_popular(spark, out, "page", k=3).collect()
    assert sorted(r["position"] for r in top) == [1, 2, 3]
    latest = valid.agg(F.max("timestamp")).first()[0].strftime("%Y-%m-%d %H:%M:%S.%f")
    end = valid.agg(F.max("timestamp")).first()[0].replace(tzinfo=None)
    for back in (0, 7, 95, 1511, 2900):
        at = (end - dt.timedelta(minutes=back, seconds=13 * (back > 0))).strftime("%Y-%m-%d %H:%M:%S.%f")
        assert spark_rows(stream.live_active_user_set(spark, out, at)) == spark_rows(ops.active_user_set(valid, at)), at
    assert stream.live_active_user_set(spark, out, end + dt.timedelta(minutes=61)).isEmpty()
    assert spark_rows(stream.live_active_periods(spark, out)) == spark_rows(ops.active_user_periods(valid))
