"""Activity metrics: late-data rule, tumbling-window counts, live counters, popularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.functions.common import utc_literal, utc_wall
from lumenflow.operators.positions import global_position
from lumenflow.operators.prefix import max_before
from lumenflow.schemas import EVENT_FIELDS
from lumenflow.session import cut_lineage

BROKER_ORDER = ["broker_time", "partition", "offset"]


def _seconds(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def on_time(events: DataFrame, delay_minutes: int = 10, horizon: str | None = None) -> DataFrame:
    """The events that the watermark rule keeps (see ``mark_on_time``)."""
    return mark_on_time(events, delay_minutes, horizon).where("on_time").drop("on_time")


def mark_on_time(events: DataFrame, delay_minutes: int = 10, horizon: str | None = None) -> DataFrame:
    """Add ``on_time``: the watermark rule in broker order (broker time, partition, offset).

    For each event, W = greatest event time among earlier events of the same
    input minus ``delay_minutes``; events with a NULL time or a time at or
    before W are late. The running maximum is a parallel prefix
    scan over ranges of equally many events. ``horizon`` optionally
    names a column with the input's final watermark (greatest time minus the
    delay), which decides which windows are closed.
    """
    order = [F.col(c) for c in BROKER_ORDER]
    delay = F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    with_max = max_before(events, "timestamp", order, "_seen_max", overall="_greatest" if horizon else None)
    watermark = F.col("_seen_max") - delay
    kept = F.col("timestamp").isNotNull() & (F.col("_seen_max").isNull() | (F.col("timestamp") > watermark))
    out = with_max.withColumn("on_time", kept).drop("_seen_max")
    if horizon:
        out = out.withColumn(horizon, F.col("_greatest") - delay).drop("_greatest")
    return out


def closed_window_counts(
    branch: DataFrame,
    key: str,
    measure: Column,
    measure_name: str,
    size_minutes: int = 5,
    delay_minutes: int = 10,
) -> DataFrame:
    """Counts per half-open tumbling window and ``key`` over on-time events.

    A window is emitted only once the branch's final watermark (its greatest
    event time minus the delay) has passed the window's end. That value comes
    from the same small table as the running maximum, so the events are
    read and decoded once. ``measure`` may use the key and ``user_id``.
    """
    needed = branch.select(*BROKER_ORDER, "timestamp", *dict.fromkeys([key, "user_id"]))
    kept = on_time(needed, delay_minutes, horizon="_horizon")
    counts = kept.groupBy(F.window("timestamp", f"{size_minutes} minutes").alias("w"), key).agg(
        measure.alias(measure_name), F.max("_horizon").alias("_horizon")
    )
    closed = counts.where(F.col("w.end") <= F.col("_horizon"))
    return closed.select(
        utc_wall("w.start").alias("window_start"),
        utc_wall("w.end").alias("window_end"),
        key,
        F.col(measure_name).cast("bigint").alias(measure_name),
    )


def active_users_by_window(valid: DataFrame, distinct: bool = False) -> DataFrame:
    """Per window and event type: events (or distinct users with ``distinct=True``)."""
    measure = F.count_distinct("user_id") if distinct else F.count(F.lit(1))
    return closed_window_counts(valid, "event_type", measure, "active_users")


def page_views_by_window(valid: DataFrame) -> DataFrame:
    branch = valid.where(F.col("event_type") == "page_view")
    return closed_window_counts(branch, "page", F.count(F.lit(1)), "view_count")


def product_views_by_window(valid: DataFrame) -> DataFrame:
    branch = valid.where(F.col("event_type") == "product_view")
    return closed_window_counts(branch, "product_id", F.count(F.lit(1)), "view_count")


def cart_adds_by_window(valid: DataFrame) -> DataFrame:
    branch = valid.where(F.col("event_type") == "add_to_cart")
    return closed_window_counts(branch, "product_id", F.count(F.lit(1)), "cart_count")


def distinct_users(valid: DataFrame) -> DataFrame:
    return valid.select("user_id").distinct()


def _minute_buckets(events: DataFrame, keys: list[str], bucket_seconds: int = 60) -> DataFrame:
    """Per key and time bucket: first and last event time and event count.

    Idle gaps longer than a bucket can only fall between buckets, so gap
    detection runs on this small table instead of on every event.
    """
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    return events.groupBy(*keys, bucket.alias("bucket")).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("n"),
    )


def event_type_counters(valid: DataFrame, at: str, ttl_hours: int = 24) -> DataFrame:
    """Running count per event type whose expiry renews on every event.

    A counter restarts at an event more than ``ttl_hours`` after the previous
    event of its type; types idle for longer than that at ``at`` have expired.
    """
    at_ts = utc_literal(at)
    events = valid.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= at_ts))
    return counters_from_buckets(_minute_buckets(events, ["event_type"]), at, ttl_hours)


def counters_from_buckets(buckets: DataFrame, at: str | None = None, ttl_hours: int = 24) -> DataFrame:
    """Event-type counters from per-(type, minute) first/last/count buckets.

    Gaps longer than a minute only fall between buckets, so restarts are
    found on this small table. Without ``at`` the counters are evaluated at
    the latest event time.
    """
    at_ts = utc_literal(at) if at is not None else buckets.agg(F.max("last_time")).scalar()
    by_time = Window.partitionBy("event_type").orderBy("bucket")
    previous = F.lag("last_time").over(by_time)
    ttl = F.expr(f"INTERVAL {int(ttl_hours)} HOURS")
    marked = buckets.withColumn("restart", previous.isNull() | ((F.col("first_time") - previous) > ttl))
    last_restart = F.max(F.when(F.col("restart"), F.col("bucket"))).over(Window.partitionBy("event_type"))
    tail = marked.withColumn("since", last_restart).where(F.col("bucket") >= F.col("since"))
    counters = tail.groupBy("event_type").agg(
        F.sum("n").alias("event_count"), F.max("last_time").alias("last_time")
    )
    alive = (at_ts - F.col("last_time")) <= ttl
    return counters.where(alive).select("event_type", F.col("event_count").cast("bigint"))


def active_user_set(valid: DataFrame, at: str, idle_hours: int = 1) -> DataFrame:
    """Users seen since the whole stream was last idle for more than ``idle_hours``.

    Users do not expire one by one: the period starts after the last stream-
    wide gap longer than the limit, and the set is empty once the stream has
    been idle that long at ``at``. ``last_seen`` is each user's latest time.
    """
    at_ts = utc_literal(at)
    events = valid.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= at_ts))
    buckets = _minute_buckets(events, [])
    by_time = Window.orderBy("bucket")  # one row per busy minute: bounded by the time span
    idle = F.expr(f"INTERVAL {int(idle_hours)} HOURS")
    prev_last = F.lag("last_time").over(by_time)
    starts = buckets.withColumn(
        "starts_period", prev_last.isNull() | ((F.col("first_time") - prev_last) > idle)
    )
    period_start = starts.where("starts_period").agg(F.max("first_time")).scalar()
    latest = events.agg(F.max("timestamp")).scalar()
    current = events.where((F.col("timestamp") >= period_start) & ((at_ts - latest) <= idle))
    return current.groupBy("user_id").agg(utc_wall(F.max("timestamp")).alias("last_seen"))


def user_hours(valid: DataFrame) -> DataFrame:
    """First and last event time of each user in each clock hour; events without a time are left out."""
    return valid.where(F.col("timestamp").isNotNull()).groupBy(
        "user_id", F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)).alias("hour")
    ).agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def active_user_periods(valid: DataFrame, idle_hours: int = 1) -> DataFrame:
    """When each user was in the active-user set: ``user_id``, ``joined_at``, ``left_at``.

    A user joins with their first event after the whole stream was idle for
    more than ``idle_hours`` and stays until it has been idle that long again.
    The set at any moment is the rows with ``joined_at <= moment <= left_at``.
    """
    return periods_from_hours(cut_lineage(user_hours(valid)), idle_hours)


def periods_from_hours(hours: DataFrame, idle_hours: int = 1) -> DataFrame:
    """``active_user_periods`` from the rows of ``user_hours``, which may arrive in any order and be merged.

    Events of one clock hour are never more than an hour apart, so they all
    belong to one period, whoever's they are. Periods are therefore found on
    one row per busy hour, which is then joined to the users of that hour.
    """
    if idle_hours < 1:
        raise ValueError("periods need an idle time of at least an hour")
    idle = F.expr(f"INTERVAL {int(idle_hours)} HOURS")
    by_time = Window.orderBy("hour")  # one row per busy hour: bounded by the time span
    busy = hours.groupBy("hour").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    previous = F.lag("last_time").over(by_time)
    starts = previous.isNull() | ((F.col("first_time") - previous) > idle)
    marked = busy.withColumn("starts", F.when(starts, F.col("first_time")))
    since = marked.select("hour", "last_time", F.max("starts").over(by_time).alias("since"))
    periods = since.select("hour", "since", F.max("last_time").over(Window.partitionBy("since")).alias("until"))
    members = hours.join(periods, "hour").groupBy("user_id", "since").agg(
        F.min("first_time").alias("joined_at"), F.max("until").alias("until"))
    return members.select("user_id", utc_wall("joined_at").alias("joined_at"), utc_wall(F.col("until") + idle).alias("left_at"))


def user_visits(valid: DataFrame, idle_hours: int = 1) -> DataFrame:
    """Visits of each user: a new one starts after more than ``idle_hours`` without an event of theirs.

    Repeated events count once, events without a time not at all. Events are
    reduced per user and clock hour first, which no visit can end in the
    middle of, so even the busiest user has few rows to put in order.
    """
    if idle_hours < 1:
        raise ValueError("visits need an idle time of at least an hour")
    events = valid.where(F.col("timestamp").isNotNull()).select(*EVENT_FIELDS).distinct()

    def of_type(name: str) -> Column:
        return F.col("event_type") == name

    hours = cut_lineage(
        events.groupBy(
            "user_id", F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)).alias("hour"),
            F.when(of_type("product_view"), F.col("product_id")).alias("viewed"),
        ).agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"), F.count(F.lit(1)).alias("events"),
              F.count_if(of_type("page_view")).alias("page_views"), F.max(of_type("purchase")).alias("bought"))
    )
    by_time = Window.partitionBy("user_id").orderBy("hour")
    busy = hours.groupBy("user_id", "hour").agg(F.min("first_time").alias("start"), F.max("last_time").alias("end"))
    previous = F.lag("end").over(by_time)
    starts = previous.isNull() | ((F.col("start") - previous) > F.expr(f"INTERVAL {int(idle_hours)} HOURS"))
    marked = busy.withColumn("starts", F.when(starts, F.col("start")))
    visits = marked.select("user_id", "hour", F.max("starts").over(by_time).alias("since"))
    totals = [F.max("last_time").alias("last_time"), *[F.sum(c).alias(c) for c in ("events", "page_views")], F.max("bought").alias("bought")]
    # One row per product first, then per visit: distinct products need no set in memory.
    products = hours.join(visits, ["user_id", "hour"]).groupBy("user_id", "since", "viewed").agg(*totals)
    return products.groupBy("user_id", "since").agg(*totals, F.count("viewed").alias("products_viewed")).select(
        "user_id", utc_wall("since").alias("started_at"), utc_wall("last_time").alias("ended_at"),
        "events", "page_views", "products_viewed", "bought")


def popularity(valid: DataFrame, event_type: str, key: str) -> DataFrame:
    """All-time count per non-NULL ``key`` of one event type, with a 1..n position."""
    counts = (
        valid.where((F.col("event_type") == event_type) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("view_count"))
    )
    ranked = global_position(counts, [F.col("view_count").desc(), F.col(key).asc()])
    return ranked.select(key, "view_count", "position")


def top_k(ranked: DataFrame, k: int) -> DataFrame:
    """A top-k read of a ranked popularity table."""
    return ranked.where(F.col("position") <= k)


def raw_events(valid: DataFrame, processed_at: Column | None = None, place: Sequence[str] = ()) -> DataFrame:
    """Rows of the raw events table: the 13 fields, UTC wall-clock time, processing time, and ``place`` columns as they are."""
    processed = processed_at if processed_at is not None else utc_wall(F.current_timestamp())
    return valid.select(
        *[utc_wall("timestamp").alias("timestamp") if f == "timestamp" else F.col(f) for f in EVENT_FIELDS],
        processed.alias("processed_at"),
        *place,
    )


def iso_text(col: Column) -> Column:
    """ISO-8601 text of an instant in UTC, e.g. ``2026-02-28T09:15:02.000000Z``."""
    return F.date_format(utc_wall(col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def forwarded_events(valid: DataFrame, batch_id: Column | str | int = 0, processed_at: Column | None = None) -> DataFrame:
    """One outbound JSON message per event: 13 fields (NULL as null), time as text,
    processing time and batch id; messages carry no key."""
    processed = processed_at if processed_at is not None else F.current_timestamp()
    batch = batch_id if isinstance(batch_id, Column) else F.lit(str(batch_id))
    body = F.struct(
        *[iso_text(F.col("timestamp")).alias("timestamp") if f == "timestamp" else F.col(f) for f in EVENT_FIELDS],
        iso_text(processed).alias("processed_at"),
        batch.cast("string").alias("batch_id"),
    )
    return valid.select("event_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def filter_by_type(df: DataFrame, column: str = "event_type", value: str | None = None) -> DataFrame:
    """Case-sensitive equality on a type column; no value keeps every row."""
    return df if value is None else df.where(F.col(column) == value)


def late_events_by_window(branch: DataFrame, key: str = "event_type", size_minutes: int = 5,
                          delay_minutes: int = 10) -> DataFrame:
    """Events the watermark rule drops, per tumbling window and ``key``.

    The windowed counts silently leave out events that arrive after the
    watermark passed them; this report counts them per window they belong
    to, so the loss is visible. Events without a time have no window and are
    counted under a NULL window.
    """
    late = mark_on_time(branch.select(*BROKER_ORDER, "timestamp", key), delay_minutes).where(~F.col("on_time"))
    w = F.window("timestamp", f"{size_minutes} minutes")
    timed = late.where(F.col("timestamp").isNotNull()).groupBy(w.alias("w"), key).agg(
        F.count(F.lit(1)).alias("late_events")
    ).select(
        utc_wall("w.start").alias("window_start"), utc_wall("w.end").alias("window_end"), key,
        F.col("late_events").cast("bigint"),
    )
    untimed = late.where(F.col("timestamp").isNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_events")
    ).select(
        F.lit(None).cast("timestamp_ntz").alias("window_start"), F.lit(None).cast("timestamp_ntz").alias("window_end"),
        key, "late_events",
    )
    return timed.unionByName(untimed)


def active_users_over_time(valid: DataFrame, start: str, end: str, idle_hours: int = 1) -> DataFrame:
    """Size of the active-user set at every full hour from ``start`` to ``end``.

    At each hour the set holds the users seen since the whole stream was last
    idle for more than ``idle_hours``; once the stream has been quiet that
    long it is empty. Each user counts once in a period, at their first
    event, so the sizes are running totals over one row per busy minute.
    """
    minute = 60_000_000
    # Minutes are numbered by their end, so an event at a full hour belongs to that hour.
    seen = cut_lineage(
        valid.where(F.col("timestamp").isNotNull())
        .groupBy("user_id", F.ceil(F.unix_micros("timestamp") / F.lit(minute)).alias("minute"))
        .agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    )
    idle = F.expr(f"INTERVAL {int(idle_hours)} HOURS")
    by_time = Window.orderBy("minute")  # one row per busy minute: bounded by the time span
    busy = seen.groupBy("minute").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    previous = F.lag("last_time").over(by_time)
    starts = previous.isNull() | ((F.col("first_time") - previous) > idle)
    periods = busy.withColumn("starts", F.when(starts, F.col("first_time"))).select(
        "minute", "last_time", F.max("starts").over(by_time).alias("since"))
    joined = (
        seen.select("user_id", "minute").join(periods.select("minute", "since"), "minute")
        .groupBy("user_id", "since").agg(F.min("minute").alias("minute"))
        .groupBy("minute").agg(F.count(F.lit(1)).alias("new_users"))
    )
    first, last = utc_literal(start), utc_literal(end)
    hours = valid.sparkSession.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("at"))
    marks = hours.select("at", F.ceil(F.unix_micros("at") / F.lit(minute)).alias("minute"))
    line = periods.join(joined, "minute", "left").unionByName(marks, allowMissingColumns=True)
    line = line.withColumns({"latest": F.max("last_time").over(by_time), "since": F.max("since").over(by_time)})
    total = F.sum("new_users").over(Window.partitionBy("since").orderBy("minute"))
    active = (F.col("at") - F.col("latest")) <= idle
    return line.withColumn("users", total).where(F.col("at").isNotNull()).select(
        utc_wall("at").alias("at"),
        F.when(active, F.col("users")).otherwise(0).cast("bigint").alias("active_users"),
        F.when(active, utc_wall("since")).alias("active_since"),
    )


def product_funnel(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Per viewed product: users who viewed it, then put it in the cart, then bought it.

    Each step counts only at or after the first time of the step before it.
    The events are decoded once; every step is reduced per user and product
    before it is shuffled.
    """
    steps = cut_lineage(
        valid.where(F.col("timestamp").isNotNull() & F.col("product_id").isNotNull()
                    & F.col("event_type").isin("product_view", "add_to_cart", "purchase"))
        .select("product_id", "user_id", "event_type", "timestamp")
    )
    keys = ["product_id", "user_id"]

    def reached(event_type: str, after: DataFrame, since: str, name: str) -> DataFrame:
        events = steps.where(F.col("event_type") == event_type).join(after, keys)
        return events.where(F.col("timestamp") >= F.col(since)).groupBy(*keys).agg(F.min("timestamp").alias(name))

    viewers = steps.where(F.col("event_type") == "product_view").groupBy(*keys).agg(F.min("timestamp").alias("viewed"))
    carters = reached("add_to_cart", viewers, "viewed", "carted")
    buyers = reached("purchase", carters, "carted", "bought")
    users = viewers.join(carters, keys, "left").join(buyers, keys, "left")
    counts = users.groupBy("product_id").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers"))

    def rate(part: str) -> Column:
        share = F.col(part).cast("decimal(18,0)") / F.col("viewers").cast("decimal(18,0)")
        return F.round(share, 4).cast("decimal(5,4)")

    return counts.join(products.select("product_id", "product_name", "category"), "product_id", "left").select(
        "product_id", "product_name", "category", "viewers", "carters", "buyers",
        rate("carters").alias("cart_rate"), rate("buyers").alias("buy_rate"),
    )
