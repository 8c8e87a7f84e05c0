"""Repartitioning the inputs changes no result."""

import pytest

from lumenflow.operators import activity, chat, customers, sales
from lumenflow.sources import broker
from lumenflow.sources.customers import read_changed_since, read_crm_contacts, read_latest_csv
from tests.oracle import spark_rows


def _t(spark, root, name, parts):
    df = spark.read.parquet(f"{root}/{name}.parquet")
    return df.repartition(parts) if parts else df


@pytest.mark.parametrize("parts", [1, 13])
def test_sales_summaries(spark, sf001, parts):
    lines = sales.recent_sales_lines(_t(spark, sf001, "sales_transactions", parts),
                                     _t(spark, sf001, "transaction_items", parts), "2026-03-01 12:00:00")
    enriched = sales.enrich_sales(lines, _t(spark, sf001, "products", parts), _t(spark, sf001, "customer_dim", parts))
    base_lines = sales.recent_sales_lines(_t(spark, sf001, "sales_transactions", 0),
                                          _t(spark, sf001, "transaction_items", 0), "2026-03-01 12:00:00")
    base = sales.enrich_sales(base_lines, _t(spark, sf001, "products", 0), _t(spark, sf001, "customer_dim", 0))
    for op in (sales.sales_by_category, sales.customer_frequency, lambda e: sales.rank_categories(
            sales.sales_by_category(e))):
        assert spark_rows(op(enriched)) == spark_rows(op(base))


@pytest.mark.parametrize("parts", [1, 13])
def test_survivors(spark, sf001, parts):
    def run(p):
        objects = _t(spark, sf001, "landed_objects", p)
        conformed = customers.conform_sources(
            read_changed_since(_t(spark, sf001, "customer_db", p), "2026-03-01 12:00:00"),
            read_crm_contacts(objects, "2026-03-01 12:00:00", keep_position=True),
            read_latest_csv(objects, keep_position=True))
        return customers.dedupe_customers(conformed)
    assert spark_rows(run(parts)) == spark_rows(run(0))


@pytest.mark.parametrize("parts", [1, 13])
def test_receipts_and_windows(spark, sf001, parts):
    def run(p):
        receipts = chat.record_receipts(_t(spark, sf001, "chat_messages", p), _t(spark, sf001, "chat_accounts", p),
                                        _t(spark, sf001, "chat_requests", p))
        valid = broker.valid_events(broker.parse_events(_t(spark, sf001, "activity_messages", p)))
        return receipts, activity.page_views_by_window(valid), activity.popularity(valid, "page_view", "page")
    for got, want in zip(run(parts), run(0)):
        assert spark_rows(got) == spark_rows(want)
