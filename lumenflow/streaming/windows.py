"""Window tables of the activity stream: the same rows however the stream is cut into micro-batches.

Spark's own watermark moves once per micro-batch, so which events it drops
depends on where one batch ends and the next begins. Here the watermark moves
from event to event in broker order, as in the batch jobs, and is carried from
one micro-batch to the next together with the counts of windows still open.

What a batch leaves behind (greatest event times and open windows) goes to one
of two folders in turn. A batch that is run again after a failure finds what
the batch before it left and writes the same rows once more.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.functions.common import ntz_literal, utc_wall
from lumenflow.operators.activity import BROKER_ORDER
from lumenflow.operators.prefix import maxima_before

# The event types with a table of their own and the column that it counts by.
# Each follows the watermark of its own events; ALL follows that of every event.
TYPE_KEYS = {"page_view": "page", "product_view": "product_id", "add_to_cart": "product_id"}
ALL = "all"

# Table: events it counts, its key column, its measure, and whether users count once.
WINDOW_TABLES = {
    "active_users_by_window": (ALL, "event_type", "active_users", False),
    "distinct_active_users_by_window": (ALL, "event_type", "active_users", True),
    "page_views_by_window": ("page_view", "page", "view_count", False),
    "product_views_by_window": ("product_view", "product_id", "view_count", False),
    "cart_adds_by_window": ("add_to_cart", "product_id", "cart_count", False),
}

COUNT_KEYS = ["branch", "window_start", "window_end", "key", "user_id"]
COUNTS = ("branch string, window_start timestamp_ntz, window_end timestamp_ntz, key string, user_id string, "
          "events bigint, closed boolean")


def _later(seen: Column, delay: Column) -> Column:
    """Whether an event's time is after the watermark; the first event has none to be behind."""
    return F.col("time").isNotNull() & (seen.isNull() | (F.col("time") > seen - delay))


def count_batch(batch: DataFrame, carried: dict[str, datetime | None], delay: Column, size: str) -> tuple[DataFrame, dict[str, datetime | None]]:
    """On-time events of one micro-batch per branch, window, key and user, and each branch's greatest time after it.

    ``carried`` holds the greatest times before the batch. One sort of the
    batch serves all branches. Only ALL counts by user; the others have NULL there.
    """
    own_key = F.coalesce(*[F.when(F.col("event_type") == t, F.col(key)) for t, key in TYPE_KEYS.items()])
    rows = batch.select(*BROKER_ORDER, utc_wall("timestamp").alias("time"), "user_id", "event_type", own_key.alias("own_key"))
    rows = rows.withColumns({f"_time_{t}": F.when(F.col("event_type") == t, F.col("time")) for t in TYPE_KEYS})
    rows = rows.withColumn(f"_time_{ALL}", F.col("time"))
    branches = [ALL, *TYPE_KEYS]
    # Cached for the greatest times and the sort, which releases the rows.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    tops = rows.agg(*[F.max(f"_time_{b}").alias(b) for b in branches]).first().asDict()
    greatest = {b: max((t for t in (tops[b], carried.get(b)) if t is not None), default=None) for b in branches}
    marked = maxima_before(rows, {f"_seen_{b}": f"_time_{b}" for b in branches}, [F.col(c) for c in BROKER_ORDER])

    def seen(branch: str) -> Column:
        before = carried.get(branch)
        running = F.col(f"_seen_{branch}")
        return running if before is None else F.greatest(running, ntz_literal(before))

    def entry(branch: str, key: str, user: Column) -> Column:
        fields = F.struct(F.lit(branch).alias("branch"), F.col(key).alias("key"), user.cast("string").alias("user_id"))
        belongs = F.lit(True) if branch == ALL else F.col("event_type") == branch
        return F.when(belongs & _later(seen(branch), delay), fields)

    entries = F.array(entry(ALL, "event_type", F.col("user_id")), *[entry(t, "own_key", F.lit(None)) for t in TYPE_KEYS])
    counts = (
        marked.select("time", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.branch", F.window("time", size).alias("w"), "e.key", "e.user_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("branch", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "user_id", "events")
    )
    return counts, greatest


def window_rows(closed: DataFrame, table: str) -> DataFrame:
    """Rows of one window table from the counts of closed windows."""
    branch, key, measure, once = WINDOW_TABLES[table]
    value = F.count("user_id") if once else F.sum("events")
    rows = closed.where(F.col("branch") == branch).groupBy("window_start", "window_end", "key").agg(value.alias(measure))
    return rows.withColumnRenamed("key", key)


def update_windows(batch: DataFrame, batch_id: int, out_root: str, delay_minutes: int = 10, size_minutes: int = 5) -> None:
    """Count one micro-batch and append the windows that it closes to the window tables.

    A window is closed once the watermark of its branch has passed its end; no
    later event can be on time for it, so it is written once, and only the
    counts of open windows are left for the next batch. Batches must follow
    each other in broker order; inside a batch any order will do.
    """
    spark = batch.sparkSession
    delay = F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    held = f"{out_root}/live/open_windows"
    carried: dict[str, datetime | None] = {}
    if batch_id > 0:
        before = f"{held}/{(batch_id - 1) % 2}"
        carried = {r["branch"]: r["greatest"] for r in spark.read.parquet(f"{before}/greatest").collect()}
    counts, greatest = count_batch(batch, carried, delay, f"{int(size_minutes)} minutes")
    if batch_id > 0:
        still_open = spark.read.schema(COUNTS).parquet(f"{before}/counts").where(~F.col("closed")).drop("closed")
        counts = counts.unionByName(still_open).groupBy(*COUNT_KEYS).agg(F.sum("events").alias("events"))
    passed = F.lit(False)
    for branch, top in greatest.items():
        if top is not None:
            passed |= (F.col("branch") == branch) & (F.col("window_end") <= ntz_literal(top) - delay)
    after = f"{held}/{batch_id % 2}"
    # On disk, since there can be nearly as many counts as events in the batch.
    counts = counts.withColumn("closed", passed).persist(StorageLevel.DISK_ONLY)
    try:
        # Few windows are open; rebalanced, their counts fill few files.
        still_open = counts.where(~F.col("closed")).hint("rebalance")
        still_open.write.mode("overwrite").partitionBy("closed").parquet(f"{after}/counts")
        tops = spark.createDataFrame(list(greatest.items()), "branch string, greatest timestamp_ntz")
        tops.coalesce(1).write.mode("overwrite").parquet(f"{after}/greatest")

        closed = counts.where("closed")
        for table in WINDOW_TABLES:
            rows = window_rows(closed, table).withColumns(
                {"processed_at": utc_wall(F.current_timestamp()), "batch_id": F.lit(batch_id)})
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(f"{out_root}/events/{table}"))
    finally:
        counts.unpersist()


def read_windows(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """One window table of the stream, with the time each row was written; empty before the first window closes."""
    _, key, measure, _ = WINDOW_TABLES[table]
    schema = (f"window_start timestamp_ntz, window_end timestamp_ntz, {key} string, {measure} bigint, "
              "processed_at timestamp_ntz")
    try:
        return spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/events/{table}").select(
            "window_start", "window_end", key, measure, "processed_at")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
