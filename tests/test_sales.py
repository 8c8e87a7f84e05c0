import pytest
from pyspark.sql import functions as F

from lumenflow.plans import sales, sales_sql
from lumenflow.publishing import published_tables
from tests.oracle import assert_same, spark_rows

CASES = [
    (sales.recent_sales_lines, sales_sql.RECENT_SALES_LINES_SQL),
    (sales.enriched_sales, sales_sql.ENRICHED_SALES_SQL),
    (sales.sales_by_category, sales_sql.SALES_BY_CATEGORY_SQL),
    (sales.sales_by_segment, sales_sql.SALES_BY_SEGMENT_SQL),
    (sales.sales_by_date, sales_sql.SALES_BY_DATE_SQL),
    (sales.customer_purchase_frequency, sales_sql.CUSTOMER_PURCHASE_FREQUENCY_SQL),
    (sales.top_categories_30d, sales_sql.TOP_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[2:4], ids=["category_odd", "segment_odd"])
def test_sales_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_sales_job_writes_four_equal_summaries(spark, sf001, scratch):
    out = f"{scratch}/sales_job"
    record = sales.sales_analytics(spark, sf001, out_root=out).collect()[0]
    assert record["status"] == "success", record["error"]
    assert record["execution_id"] == "sales_pipeline_20260301_120000"
    assert record["records_processed"] == sales.recent_sales_lines(spark, sf001).count()
    totals = []
    for name, col in [("sales_by_category", "total_sales"), ("sales_by_segment", "total_sales"),
                      ("sales_by_date", "total_sales"), ("customer_purchase_frequency", "total_spent")]:
        df = published_tables(spark, sf001, "sales_analytics", out)[name]
        assert set(["etl_execution_id", "etl_timestamp"]) <= set(df.columns)
        totals.append(df.agg(F.sum(col)).first()[0])
    assert len(set(totals)) == 1
    # the summaries written by the job equal the standalone queries
    written = published_tables(spark, sf001, "sales_analytics", out)["sales_by_category"].drop("etl_execution_id", "etl_timestamp")
    assert spark_rows(written) == spark_rows(sales.sales_by_category(spark, sf001))
    # a rerun replaces the tables and appends a second run record
    sales.sales_analytics(spark, sf001, out_root=out)
    assert spark.read.parquet(f"{out}/ops/etl_run_log").count() == 2


def test_sales_by_date_groups_hours_of_one_day(spark):
    # made-up sales lines for the test
    rows = [("t1", "2026-02-01 09:00:00", 10), ("t2", "2026-02-01 17:00:00", 30)]
    df = spark.createDataFrame(rows, "transaction_id string, ts string, amount int").select(
        "transaction_id", F.col("ts").cast("timestamp_ntz").alias("transaction_date"),
        F.col("amount").cast("decimal(18,2)").alias("line_total"))
    from lumenflow.operators.sales import sales_by_date
    assert sales_by_date(df).count() == 1
    assert sales_by_date(df, grain="raw").count() == 2


def test_failed_run_is_recorded_not_raised(spark, scratch):
    out = f"{scratch}/sales_failed"
    record = sales.sales_analytics(spark, f"{scratch}/no_such_tables", out_root=out).collect()[0]
    assert record["status"] == "failed" and record["records_processed"] is None and record["error"]
    logged = spark.read.parquet(f"{out}/ops/etl_run_log").collect()
    assert [r["status"] for r in logged] == ["failed"]
