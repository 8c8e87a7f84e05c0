"""Store dimension, warehouse load, run log, ordered reports, funnel and catch-up."""

import pytest
from pyspark.sql import functions as F

from lumenflow.plans import activity, activity_sql, customers, operations, operations_sql, sales, sales_sql, warehouse
from tests.oracle import assert_same, spark_rows

CASES = {
    "job_health": (operations.job_health, operations_sql.JOB_HEALTH_SQL),
    "ordered_sales_reports": (sales.ordered_sales_reports, sales_sql.ORDERED_SALES_REPORTS_SQL),
    "active_users_over_time": (activity.active_users_over_time, activity_sql.ACTIVE_USERS_OVER_TIME_SQL),
    "product_funnel": (activity.product_funnel, activity_sql.PRODUCT_FUNNEL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql)


def test_warehouse_load_splits_the_fact(spark, sf0001, scratch):
    loaded = warehouse.sales_warehouse_load(spark, sf0001, out_root=f"{scratch}/load")
    rejected = spark.read.parquet(f"{scratch}/load/sales_warehouse_load/*/*/rejected_sales")
    fact = warehouse.sales_fact(spark, sf0001)
    values = [c for c in fact.columns if c != "sales_key"]
    assert loaded.columns == fact.columns
    assert spark_rows(loaded.select(*values).unionByName(rejected.select(*values))) == spark_rows(fact.select(*values))
    assert loaded.select("sales_key").distinct().count() == loaded.count()
    products = warehouse.read_table(spark, sf0001, "products").select("product_id")
    assert loaded.where(F.col("product_id").isNotNull()).join(products, "product_id", "left_anti").isEmpty()
    missing = {key for row in rejected.select("missing").distinct().collect() for key in row["missing"]}
    assert missing and "store_id" not in missing


def test_catch_up_equals_separate_runs(spark, sf0001, scratch):
    whole = customers.customer_catch_up(spark, sf0001, start="2026-02-28 00:00:00", end="2026-02-28 12:00:00",
                                        every_hours=12, out_root=f"{scratch}/whole")
    first = customers.customer_catch_up(spark, sf0001, start="2026-02-28 00:00:00", end="2026-02-28 00:00:00",
                                        out_root=f"{scratch}/first")
    resumed = customers.customer_catch_up(spark, sf0001, start="2026-02-28 12:00:00", end="2026-02-28 12:00:00",
                                          out_root=f"{scratch}/second", dimension=first)
    assert spark_rows(resumed) == spark_rows(whole)
    before = warehouse.read_table(spark, sf0001, "customer_dim").select("customer_id", "created_at", "segment")
    kept = whole.select("customer_id", "created_at", "segment")
    assert before.exceptAll(kept).isEmpty()
