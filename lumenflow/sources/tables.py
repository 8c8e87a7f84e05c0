"""Typed Parquet scans of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema.

    Column selection and filters applied later are pushed into the Parquet scan
    by Catalyst, so callers should project and filter on bare columns.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
