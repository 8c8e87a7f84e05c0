"""Table writers and the run log.

Tables are Parquet folders under a caller-given root. A job never overwrites
a folder it is reading: snapshots go to a new folder named by the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.functions.common import ntz_literal
from lumenflow.publishing import append_to_log, publication, read_log


RUN_RECORD = "status string, execution_id string, run_timestamp timestamp_ntz, records_processed bigint, error string"


def publish_snapshot(spark: SparkSession, root: str, job: str, tables: dict[str, DataFrame], out_root: str | None = None) -> dict[str, DataFrame]:
    """Publish the tables a job has changed as a run of their own (see ``publishing``) and return them as written."""
    with publication(spark, root, job, job, out_root) as run:
        return {name: run.write(name, df) for name, df in tables.items()}


def stamp_run(df: DataFrame, execution_id: str, as_of: str) -> DataFrame:
    """Add the run's ``etl_execution_id`` and ``etl_timestamp`` (always TIMESTAMP_NTZ)."""
    return df.withColumns({"etl_execution_id": F.lit(execution_id), "etl_timestamp": ntz_literal(as_of)})


def run_record(
    spark: SparkSession,
    execution_id: str,
    as_of: str,
    records: int | None,
    error: str | None = None,
) -> DataFrame:
    """One run-log row: status, execution id, run time, rows processed or the error."""
    status = "success" if error is None else "failed"
    row = [(status, execution_id, records if error is None else None, error)]
    df = spark.createDataFrame(row, "status string, execution_id string, records_processed bigint, error string")
    return df.select(
        "status", "execution_id", ntz_literal(as_of).alias("run_timestamp"), "records_processed", "error"
    )


def append_run_log(record: DataFrame, log_path: str) -> None:
    """Append a run record; the log keeps every run, successful or not."""
    append_to_log(record, log_path)


def run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every run record appended to the log."""
    return read_log(spark, log_path, RUN_RECORD)
