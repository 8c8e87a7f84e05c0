"""Activity metrics over the broker message table, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.config import COUNTERS_AT, RUN_AS_OF
from lumenflow.operators import activity as ops
from lumenflow.schemas import EVENT_FIELDS
from lumenflow.sinks import publish_snapshot
from lumenflow.sources import broker
from lumenflow.sources.tables import read_table

KEYED_FIELDS = ["partition", "offset", *EVENT_FIELDS]


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return broker.parse_events(read_table(spark, root, "activity_messages"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return broker.valid_events(_parsed(spark, root))


def parsed_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into the 13 event fields, keyed by partition and offset."""
    return _parsed(spark, root).select(*KEYED_FIELDS)


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events that have both a user and an event type."""
    return _valid(spark, root).select(*KEYED_FIELDS)


def raw_event_sink(spark: SparkSession, root: str) -> DataFrame:
    """Valid events as appended to the raw events table."""
    return ops.raw_events(_valid(spark, root))


def active_users_by_window(spark: SparkSession, root: str) -> DataFrame:
    return ops.active_users_by_window(_valid(spark, root))


def distinct_active_users_by_window(spark: SparkSession, root: str) -> DataFrame:
    return ops.active_users_by_window(_valid(spark, root), distinct=True)


def page_views_by_window(spark: SparkSession, root: str) -> DataFrame:
    return ops.page_views_by_window(_valid(spark, root))


def product_views_by_window(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_views_by_window(_valid(spark, root))


def cart_adds_by_window(spark: SparkSession, root: str) -> DataFrame:
    return ops.cart_adds_by_window(_valid(spark, root))


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_users(_valid(spark, root))


def event_type_counters(spark: SparkSession, root: str, at: str = COUNTERS_AT) -> DataFrame:
    return ops.event_type_counters(_valid(spark, root), at)


def active_user_set(spark: SparkSession, root: str, at: str = COUNTERS_AT) -> DataFrame:
    return ops.active_user_set(_valid(spark, root), at)


def active_users_over_time(
    spark: SparkSession, root: str, start: str = "2026-02-22 00:00:00", end: str = RUN_AS_OF
) -> DataFrame:
    """How many users were active at every full hour of the week before the run."""
    return ops.active_users_over_time(_valid(spark, root), start, end)


def active_user_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each user was in the active-user set, so that the set can be asked for at any moment."""
    return ops.active_user_periods(_valid(spark, root))


def user_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each web user: when, how much they saw and whether they bought."""
    return ops.user_visits(_valid(spark, root))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Where buyers are lost, per product: from the view to the cart to the purchase."""
    return ops.product_funnel(_valid(spark, root), read_table(spark, root, "products"))


def popular_pages(spark: SparkSession, root: str) -> DataFrame:
    return ops.popularity(_valid(spark, root), "page_view", "page")


def popular_products(spark: SparkSession, root: str) -> DataFrame:
    return ops.popularity(_valid(spark, root), "product_view", "product_id")


def forwarded_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish one outbound JSON message for every valid event (one batch, id 0); returns them as written.

    Each run publishes to a folder of its own, so a repeated batch never doubles messages.
    """
    messages = ops.forwarded_events(_valid(spark, root))
    return publish_snapshot(spark, root, "forwarded_events", {"messages": messages})["messages"]


def _stream_dirs(spark: SparkSession, root: str) -> tuple[str, str]:
    """Output and checkpoint folders of the activity job for one input folder."""
    from lumenflow.session import folder_name, state_root, warehouse_root

    from lumenflow.streaming.activity import LAYOUT_VERSION

    tag = f"{folder_name(root)}_v{LAYOUT_VERSION}"
    return (f"{warehouse_root(spark)}/lumenflow/activity/{tag}", f"{state_root(spark)}/activity/{tag}")


def activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole activity stream job until it has caught up; returns the raw events table.

    Rerunning resumes from the checkpoints: already committed messages are
    neither lost nor written twice.
    """
    from lumenflow.sources.tables import table_path
    from lumenflow.streaming.activity import raw_table, run_until_caught_up, start_activity_stream

    out, ckpt = _stream_dirs(spark, root)
    run_until_caught_up(start_activity_stream(spark, table_path(root, "activity_messages"), out, ckpt))
    return raw_table(spark, out)


def micro_batch_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Run the activity job and return the per-batch log of the fan-out sinks
    (batch id, sink, events handed over)."""
    from lumenflow.streaming.activity import batch_log

    out, _ = _stream_dirs(spark, root)
    activity_stream(spark, root)
    return batch_log(spark, out)


def late_events_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Events dropped by the watermark rule, per 5-minute window and event type."""
    return ops.late_events_by_window(_valid(spark, root))
