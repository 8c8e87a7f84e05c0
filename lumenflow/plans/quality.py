"""Data quality jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.config import RUN_AS_OF
from lumenflow.operators import quality as ops
from lumenflow.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.constraint_audit(
        *_tables(spark, root, "customer_dim", "chat_accounts", "chats", "chat_members", "chat_messages")
    )


def customer_quality_scores(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    return ops.customer_quality_scores(read_table(spark, root, "customer_dim"), as_of)


def source_freshness(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    tables = _tables(spark, root, "customer_db", "landed_objects", "sales_transactions", "activity_messages",
                     "chat_messages")
    return ops.source_freshness(*tables, as_of)
