"""Results of jobs that appear all at once and stay readable.

Each run writes its tables to a folder of its own. Only when all are written
does a line in the job's log of published runs point to them, so a reader never
meets half a run, a failed run changes nothing, and what an earlier run has
returned can still be read. Runs over different inputs have different logs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.session import folder_name, warehouse_root

LOG = "run_id string, path string, tables array<string>"


def append_to_log(record: DataFrame, path: str) -> None:
    """Append to a log that other jobs may append to at the same time.

    Each record has a folder of its own: when a write to a folder ends, it
    clears away what others are still writing there.
    """
    record.coalesce(1).write.parquet(f"{path}/run={uuid.uuid4().hex}")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All records of a log, also those that earlier versions wrote to its folder itself."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def job_folder(spark: SparkSession, root: str, job: str, out_root: str | None = None) -> str:
    """Where a job keeps its runs over the input folder ``root``."""
    base = (out_root or warehouse_root(spark) + "/lumenflow").rstrip("/")
    return f"{base}/{job}/{folder_name(root)}"


class Publication:
    """The tables of one run while they are being written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.tables = spark, path, []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as written."""
        df.write.parquet(f"{self.path}/{name}")
        self.tables.append(name)
        return self.spark.read.parquet(f"{self.path}/{name}")


@contextmanager
def publication(spark: SparkSession, root: str, job: str, run_id: str, out_root: str | None = None) -> Iterator[Publication]:
    """Write tables of a run; they are published when the block ends without an error."""
    folder = job_folder(spark, root, job, out_root)
    run = Publication(spark, f"{folder}/run={uuid.uuid4().hex}")
    yield run
    entry = spark.createDataFrame([(run_id, run.path, run.tables)], LOG).withColumn("published_at", F.current_timestamp())
    append_to_log(entry, f"{folder}/published")


def published_runs(spark: SparkSession, root: str, job: str, out_root: str | None = None) -> DataFrame:
    """The log of published runs: ``run_id``, ``path``, ``tables``, ``published_at``."""
    return read_log(spark, f"{job_folder(spark, root, job, out_root)}/published", f"{LOG}, published_at timestamp")


def published_tables(spark: SparkSession, root: str, job: str, out_root: str | None = None, run_id: str | None = None) -> dict[str, DataFrame]:
    """The tables of the run published last, or last under ``run_id``."""
    runs = published_runs(spark, root, job, out_root)
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    last = runs.orderBy(F.desc("published_at"), "path").first()
    if last is None:
        raise LookupError(f"{job} has no published run" + (f" {run_id}" if run_id else ""))
    return {name: spark.read.parquet(f"{last['path']}/{name}") for name in last["tables"]}
