"""Run metrics and job health over a run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.common import ntz_literal

RUN_LOG_COLUMNS = "pipeline, run_id, status, started_at, finished_at, records, bytes"


def run_metrics(runs: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Runs, records, bytes, mean duration, status shares and success rate for the
    ``hours`` before ``as_of``, with the change from the ``hours`` before that.

    ``runs`` has ``pipeline, run_id, status, started_at, finished_at, records,
    bytes``; a run belongs to the period in which it started. Success rate =
    completed / finished (completed or failed). One aggregate computes both
    periods; one row per pipeline plus an all-pipelines row (pipeline NULL).
    """
    end = ntz_literal(as_of)
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    period = (
        F.when((F.col("started_at") > end - span) & (F.col("started_at") <= end), F.lit("current"))
        .when((F.col("started_at") > end - span - span) & (F.col("started_at") <= end - span), F.lit("previous"))
    )
    tagged = runs.withColumn("period", period).where(F.col("period").isNotNull())
    duration = F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at"))

    def measures(p: str) -> list:
        mine = F.col("period") == p
        return [
            F.count_if(mine).alias(f"{p}_runs"),
            F.sum(F.when(mine, F.col("records"))).alias(f"{p}_records"),
            F.sum(F.when(mine, F.col("bytes"))).alias(f"{p}_bytes"),
            F.avg(F.when(mine, duration)).alias(f"{p}_mean_seconds"),
            F.count_if(mine & (F.col("status") == "completed")).alias(f"{p}_completed"),
            F.count_if(mine & (F.col("status") == "failed")).alias(f"{p}_failed"),
            F.count_if(mine & (F.col("status") == "running")).alias(f"{p}_running"),
        ]

    agg = tagged.rollup("pipeline").agg(*measures("current"), *measures("previous"))

    def rate(p: str):
        finished = F.col(f"{p}_completed") + F.col(f"{p}_failed")
        return F.when(finished > 0, F.round(F.col(f"{p}_completed") * 100.0 / finished, 2))

    def share(p: str, status: str):
        return F.when(F.col(f"{p}_runs") > 0, F.round(F.col(f"{p}_{status}") * 100.0 / F.col(f"{p}_runs"), 2))

    return agg.select(
        "pipeline",
        F.col("current_runs").alias("runs"),
        (F.col("current_runs") - F.col("previous_runs")).alias("runs_change"),
        F.col("current_records").alias("records"),
        (F.col("current_records") - F.col("previous_records")).alias("records_change"),
        F.col("current_bytes").alias("bytes"),
        F.round("current_mean_seconds", 1).alias("mean_duration_seconds"),
        F.round(F.col("current_mean_seconds") - F.col("previous_mean_seconds"), 1).alias("mean_duration_change"),
        share("current", "completed").alias("completed_share"),
        share("current", "failed").alias("failed_share"),
        share("current", "running").alias("running_share"),
        rate("current").alias("success_rate"),
        (rate("current") - rate("previous")).alias("success_rate_change"),
    )


def job_health(runs: DataFrame, as_of: str) -> DataFrame:
    """Per pipeline: its last run, last success, failures since then and mean duration.

    ``runs`` has ``pipeline, run_id, status, started_at, finished_at``. Runs are
    ordered by start, then id; those without a start, or starting after
    ``as_of``, do not count. A completed run that ends before it starts says
    nothing about the duration. Both passes combine before the shuffle, so a
    pipeline with most of the runs is no hot key.
    """
    started = runs.where(F.col("started_at") <= ntz_literal(as_of))
    order = F.struct("started_at", "run_id")
    completed = F.col("status") == "completed"
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    per_job = started.groupBy("pipeline").agg(
        F.max_by("status", order).alias("last_status"),
        F.max("started_at").alias("last_started_at"),
        F.max(F.when(completed, order)).alias("_success"),
        (F.avg(F.when(completed & (seconds >= 0), seconds)) / 1e6).alias("mean_seconds"),
    )
    success = per_job.select(F.col("pipeline").alias("_job"), F.col("_success").alias("_after"))
    failures = (
        started.where(F.col("status") == "failed")
        .join(success, F.col("pipeline").eqNullSafe(F.col("_job")))
        .where(F.col("_after").isNull() | (order > F.col("_after")))
        .groupBy("_job").agg(F.count(F.lit(1)).alias("_failures"))
    )
    return per_job.join(failures, F.col("pipeline").eqNullSafe(F.col("_job")), "left").select(
        "pipeline", "last_status", "last_started_at", F.col("_success.started_at").alias("last_success_at"),
        F.coalesce("_failures", F.lit(0)).cast("bigint").alias("failures_since"), "mean_seconds",
    )
