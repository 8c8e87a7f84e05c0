"""Operational databases read over JDBC, in parallel and with the cutoff pushed down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.functions.common import midnight_days_before, ntz_literal


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table (or a parenthesised subquery with an alias) as a DataFrame.

    Given a numeric ``partition_column`` and its bounds, Spark opens
    ``num_partitions`` connections, each reading one range, instead of one
    connection reading everything. Filters applied afterwards on bare columns
    are sent to the database as a WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def read_changed_rows(db_table: DataFrame, as_of: str, column: str = "updated_at", days: int = 1) -> DataFrame:
    """Rows changed since midnight ``days`` before ``as_of``; the comparison reaches the database."""
    return db_table.where(F.col(column) >= ntz_literal(midnight_days_before(as_of, days)))
