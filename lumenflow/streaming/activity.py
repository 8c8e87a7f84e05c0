"""The activity stream job: broker messages in, raw events, closed windows,
live totals and forwarded messages out; restartable from checkpoints.

Queries (each with its own checkpoint under ``checkpoint_root``):

- ``raw``: decodes the topic, once, and appends valid events to the raw events
  table (file sink, exactly-once through its commit log). All other queries
  read that table as a stream, and only the columns they need;
- ``windows``: ``foreachBatch`` appending closed 5-minute windows behind a
  10-minute watermark that moves from event to event (see ``windows``);
- ``fan_out``: ``foreachBatch`` handing every micro-batch to the live totals
  (event-type minute buckets, hours of each user, page and product
  popularity) and then to the forwarder.

A micro-batch writes only its own counts to the live totals, in a part named
by its number, so a batch re-run after a failure replaces its part instead of
counting twice. Every 16 parts are merged into one of the next size, and 16
of those again, so a read adds up few parts however long the job has run.
Merged parts make room for later ones after a while, so storage stays bounded too.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lumenflow.functions.common import ntz_literal, parse_instant, utc_literal, utc_wall
from lumenflow.operators import activity as ops
from lumenflow.schemas import RAW_SCHEMAS
from lumenflow.session import cut_lineage
from lumenflow.sources import broker
from lumenflow.streaming.windows import update_windows

# Version of the queries' shapes and output layout. Checkpoints only resume
# queries of the same shape, so a change to either gets fresh folders.
LAYOUT_VERSION = 6

TOTALS = ["event_type_buckets", "user_hours", "page_totals", "product_totals"]

# Where a message stood in the topic; kept with the raw events, since windows need the order.
PLACE = ["broker_time", "partition", "offset"]


def stream_glob(path: str) -> str:
    """A glob that matches exactly this table, be it one file or a folder of files.

    The stream source lists what a glob matches but takes a plain path for a
    folder; a last character in brackets makes a glob of a full name.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Broker messages as a stream.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets``, ...) the topic is read directly with Spark's Kafka
    source, whose columns are the ones used here; otherwise landed Parquet
    files with the same columns are read from ``path``.
    """
    if kafka_options:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    reader = spark.readStream.schema(RAW_SCHEMAS["activity_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def read_raw_events(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw events table as a stream of what its commit log names, with event times as instants again."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The wall time is UTC; saying so in its text makes the session's time zone irrelevant.
    instant = F.concat(F.col("timestamp").cast("string"), F.lit("Z")).try_cast("timestamp")
    return reader.parquet(path).withColumn("timestamp", instant).drop("processed_at")


def raw_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The raw events table: the 13 event fields, times as UTC wall time, and the processing time."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/events/user_activity_events").drop(*PLACE)


# Parts of the live totals that are merged into one of the next size.
MERGED_PARTS = 16

# Folders for parts of one size. A part is merged after 16 at the latest and
# its folder is written again after 64, so a reader that found it has the time
# of 48 parts to finish.
PART_FOLDERS = 64

_TOTAL_KEYS = {
    "event_type_buckets": ["event_type", "bucket"],
    "user_hours": ["user_id", "hour"],
    "page_totals": ["page"],
    "product_totals": ["product_id"],
}

_TOTAL_SCHEMAS = {
    "event_type_buckets": "event_type string, bucket bigint, first_time timestamp, last_time timestamp, n bigint",
    "user_hours": "user_id string, hour bigint, first_time timestamp, last_time timestamp",
    "page_totals": "page string, view_count bigint",
    "product_totals": "product_id string, view_count bigint",
}


def live_parts(batches: int) -> list[str]:
    """Parts that together hold the first ``batches`` micro-batches once: ``<size>/<last batch>``."""
    size = 1
    while size * MERGED_PARTS <= batches:
        size *= MERGED_PARTS
    parts, done = [], 0
    while done < batches:
        if done + size > batches:
            size //= MERGED_PARTS
            continue
        done += size
        parts.append(f"{size}/{done}")
    return parts


def part_folder(part: str) -> str:
    """The folder that holds a part until 64 later ones of its size are written."""
    size, end = map(int, part.split("/"))
    return f"{size}/{end // size % PART_FOLDERS}"


def batch_log(spark: SparkSession, out_root: str) -> DataFrame:
    """Events handed over by each finished micro-batch, per sink; empty before the first."""
    schema = "sink string, events bigint, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/live/_batches")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _fresh_totals(name: str, batch: DataFrame) -> DataFrame:
    """This batch's own contribution to one totals table."""
    timed = batch.where(F.col("timestamp").isNotNull())
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(60_000_000)).cast("bigint")
    if name == "event_type_buckets":
        return timed.groupBy("event_type", bucket.alias("bucket")).agg(
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"), F.count(F.lit(1)).alias("n"))
    if name == "user_hours":
        return ops.user_hours(batch)
    event_type, key = ("page_view", "page") if name == "page_totals" else ("product_view", "product_id")
    return batch.where((F.col("event_type") == event_type) & F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("view_count"))


def _combine(name: str, rows: DataFrame) -> DataFrame:
    keys = _TOTAL_KEYS[name]
    if name in ("event_type_buckets", "user_hours"):
        counted = [F.sum("n").cast("bigint").alias("n")] if name == "event_type_buckets" else []
        return rows.groupBy(*keys).agg(
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), *counted)
    return rows.groupBy(*keys).agg(F.sum("view_count").cast("bigint").alias("view_count"))


def _update_totals(spark: SparkSession, path: str, name: str, batch: DataFrame, batch_id: int) -> None:
    """Write a batch's own counts as a part, and merge parts where the batch completes a larger one.

    The parts it merges are still there if the batch is run again, so that writes the same parts once more.
    """
    end, size = batch_id + 1, 1
    _fresh_totals(name, batch).write.mode("overwrite").parquet(f"{path}/{part_folder(f'1/{end}')}")
    while end % (size * MERGED_PARTS) == 0:
        parts = [f"{path}/{part_folder(f'{size}/{end - k * size}')}" for k in range(MERGED_PARTS)]
        size *= MERGED_PARTS
        merged = _combine(name, spark.read.schema(_TOTAL_SCHEMAS[name]).parquet(*parts))
        merged.write.mode("overwrite").parquet(f"{path}/{part_folder(f'{size}/{end}')}")


def fan_out_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Hand one micro-batch of valid events to the live totals, then the forwarder.

    Every write replaces what this ``batch_id`` wrote, so replaying a batch is
    idempotent. The log comes last: reads ignore batches it does not name.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        for name in TOTALS:
            _update_totals(spark, f"{out_root}/live/{name}", name, batch, batch_id)
        outbound = ops.forwarded_events(batch, F.lit(str(batch_id))).withColumn("batch_id", F.lit(batch_id))
        (outbound.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{out_root}/outbound/user_activity_forwarded"))
        log = spark.createDataFrame([(batch_id, n) for n in TOTALS + ["outbound"]], "batch_id bigint, sink string")
        (log.withColumn("events", F.lit(batch.count())).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_root}/live/_batches"))
    finally:
        batch.unpersist()


def start_activity_stream(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start every query of the activity job; returns the running queries.

    ``available_now`` processes what is there and stops (batch-like runs and
    tests); otherwise the queries run with the default trigger until stopped.
    ``max_files_per_trigger`` does not limit the window query: files of one
    batch of raw events have no order among them, so it takes whole batches.
    """
    out = out_root.rstrip("/")
    ckpt = checkpoint_root.rstrip("/")
    messages = read_messages(spark, source_path, max_files_per_trigger, kafka_options)

    def writer(df: DataFrame, name: str, mode: str = "append"):
        w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{ckpt}/{name}").queryName(
            f"activity_{name}_{abs(hash(out)) % 10_000_000}")
        return w.trigger(availableNow=True) if available_now else w

    table = f"{out}/events/user_activity_events"
    valid = broker.valid_events(broker.parse_events(messages))
    raw = ops.raw_events(valid, place=PLACE)
    queries = [writer(raw, "raw").format("parquet").start(table)]
    if available_now:  # the others take what is there when they start
        queries[0].awaitTermination()
    ordered = read_raw_events(spark, table, raw.schema)
    queries.append(writer(ordered, "windows").foreachBatch(lambda df, bid: update_windows(df, bid, out)).start())
    events = read_raw_events(spark, table, raw.schema, max_files_per_trigger)
    queries.append(writer(events, "fan_out").foreachBatch(lambda df, bid: fan_out_batch(df, bid, out)).start())
    return queries


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; raise the first query error."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def read_live(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The totals of one live table after the last finished micro-batch."""
    last = batch_log(spark, out_root).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], _TOTAL_SCHEMAS[name])
    parts = [f"{out_root.rstrip('/')}/live/{name}/{part_folder(part)}" for part in live_parts(last + 1)]
    return _combine(name, spark.read.schema(_TOTAL_SCHEMAS[name]).parquet(*parts))


def live_event_type_counters(spark: SparkSession, out_root: str, at: str | None = None, ttl_hours: int = 24) -> DataFrame:
    """Event-type counters from the live minute buckets, at ``at`` or the latest event time."""
    buckets = read_live(spark, out_root, "event_type_buckets")
    return ops.counters_from_buckets(buckets, at, ttl_hours)


def live_popular(spark: SparkSession, out_root: str, key: str = "page", k: int | None = None) -> DataFrame:
    """Ranked live popularity (``page`` or ``product_id``); rows with position <= k when given."""
    from lumenflow.operators.positions import global_position

    name = "page_totals" if key == "page" else "product_totals"
    ranked = global_position(read_live(spark, out_root, name), [F.col("view_count").desc(), F.col(key).asc()])
    ranked = ranked.select(key, "view_count", "position")
    return ranked if k is None else ranked.where(F.col("position") <= k)


def live_active_periods(spark: SparkSession, out_root: str) -> DataFrame:
    """When each user was in the active-user set, as far as the stream has come."""
    return ops.periods_from_hours(cut_lineage(read_live(spark, out_root, "user_hours")))


def live_active_user_set(spark: SparkSession, out_root: str, at: str | datetime | None = None) -> DataFrame:
    """The active-user set at any moment (UTC wall time; now, if not given) with each user's last event until then.

    It is empty once the stream has been quiet for an hour. The live totals
    know whole hours only, so events of the hour asked for come from the raw table.
    """
    moment = parse_instant(at) if at is not None else datetime.now(timezone.utc).replace(tzinfo=None)
    hour = moment.replace(minute=0, second=0, microsecond=0)
    periods = live_active_periods(spark, out_root)
    members = periods.where((F.col("joined_at") <= ntz_literal(moment)) & (F.col("left_at") >= ntz_literal(moment)))
    earlier = read_live(spark, out_root, "user_hours").where(F.col("last_time") < utc_literal(hour))
    recent = raw_table(spark, out_root).where(F.col("timestamp").between(ntz_literal(hour), ntz_literal(moment)))
    seen = earlier.select("user_id", utc_wall("last_time").alias("seen")).unionByName(
        recent.select("user_id", F.col("timestamp").alias("seen")))
    last = seen.groupBy("user_id").agg(F.max("seen").alias("last_seen"))
    return members.select("user_id").join(last, "user_id")
