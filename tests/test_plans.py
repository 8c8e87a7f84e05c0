"""Plan checks: filters reach the scan, no Python UDFs, no cartesian products."""

import pytest

from pyspark.sql import functions as F

from lumenflow.operators.positions import position_within
from lumenflow.plans import activity, chat, customers, quality, sales, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles_of(df, column: str) -> int:
    """How many shuffles move the column when no join side is small enough to broadcast."""
    spark = df.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def members(seq):
        return [seq.apply(i) for i in range(seq.size())]

    def count(node) -> int:
        moved = node.nodeName() == "Exchange" and column in [a.name() for a in members(node.output())]
        return moved + sum(count(child) for child in members(node.children()))

    try:
        return count(df.select("*")._jdf.queryExecution().executedPlan().initialPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


JOBS = [
    sales.sales_by_category, sales.customer_purchase_frequency, warehouse.customer_360, warehouse.sales_trend,
    warehouse.product_performance, customers.customer_staging, customers.customer_dim_upsert,
    activity.active_users_by_window, activity.event_type_counters, activity.popular_pages, chat.chat_inbox,
    chat.message_history, chat.chat_labels, chat.search_chats, quality.constraint_audit,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, bad


def test_sales_cutoff_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(sales.recent_sales_lines(spark, sf0001))
    assert "GreaterThanOrEqual(transaction_date,2026-01-30T00:00)" in plan


def test_database_cutoff_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(customers.changed_db_customers(spark, sf0001))
    assert "GreaterThanOrEqual(updated_at,2026-02-28T00:00)" in plan


def test_summaries_read_only_needed_columns(spark, sf0001):
    plan = _plan(sales.sales_by_date(spark, sf0001))
    assert "products.parquet" not in plan and "customer_dim.parquet" not in plan
    assert "ReadSchema: struct<transaction_id:string,line_total:decimal(18,2)>" in plan


def test_numbering_moves_rows_once(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/chat_messages.parquet")
    numbered = position_within(messages, ["chat_id"], [F.col("created_at").asc_nulls_last(), F.col("id")],
                               F.date_trunc("hour", "created_at"))
    assert _shuffles_of(numbered, "content") == 1


def test_message_history_moves_profiles_once_after_their_join(spark, sf0001):
    assert _shuffles_of(chat.message_history(spark, sf0001), "sender_avatar") == 2  # for the join, then for the position


TZ_JOBS = [activity.active_users_by_window, activity.raw_event_sink, chat.chat_labels, customers.crm_contacts_since,
           sales.sales_by_date, activity.event_type_counters]


@pytest.mark.parametrize("job", TZ_JOBS, ids=[j.__name__ for j in TZ_JOBS])
def test_results_do_not_depend_on_session_time_zone(spark, sf0001, job):
    from tests.oracle import spark_rows

    def rows():
        df = job(spark, sf0001)
        return spark_rows(df.drop("processed_at") if "processed_at" in df.columns else df)

    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
