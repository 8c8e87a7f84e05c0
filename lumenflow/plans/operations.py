"""Reports on the data jobs themselves, from their run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.config import RUN_AS_OF
from lumenflow.operators import operations as ops
from lumenflow.sources.tables import read_table


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs").withColumnsRenamed(
        {"ended_at": "finished_at", "records_processed": "records", "bytes_processed": "bytes"}
    )


def run_metrics(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Runs, records, duration and success rate of the last 24 hours, against the 24 hours before."""
    return ops.run_metrics(_runs(spark, root), as_of)


def job_health(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Which jobs are failing: last run, last success, failures since then and usual duration."""
    return ops.job_health(_runs(spark, root), as_of)
