"""Whole jobs: warehouse creation, product upsert law, chat log replay."""

from pyspark.sql import functions as F

from lumenflow.operators.upsert import merge_upsert
from lumenflow.plans import chat, warehouse
from lumenflow.plans.warehouse import staged_products
from tests.oracle import spark_rows


def test_warehouse_setup_creates_and_loads(spark, sf001, scratch):
    # a temporary view of the session is no table of the warehouse
    spark.range(1).createOrReplaceTempView("not_in_the_warehouse")
    inventory = {(r["schema_name"], r["table_name"]): r for r in
                 warehouse.warehouse_setup(spark, sf001, location=f"{scratch}/sqlwh", prefix="lf").collect()}
    assert len(inventory) == 17 + 2 + 6
    assert inventory[("lf_analytics", "sales_trend")]["kind"] == "view"
    fact_rows = inventory[("lf_warehouse", "fact_sales")]["rows"]
    assert fact_rows == warehouse.sales_fact(spark, sf001).count()
    view = spark.table("lf_analytics.sales_trend")
    assert spark_rows(view) == spark_rows(warehouse.sales_trend(spark, sf001))
    from lumenflow.plans import sales
    loaded = spark.table("lf_analytics.sales_by_segment").drop("etl_execution_id", "etl_timestamp")
    assert spark_rows(loaded) == spark_rows(sales.sales_by_segment(spark, sf001))


def test_a_daily_load_replaces_only_its_day(spark, sf0001, scratch):
    place = {"location": f"{scratch}/dailywh", "prefix": "daily"}
    fact = "daily_warehouse.fact_sales"

    def files(condition):
        spark.catalog.refreshTable(fact)
        return sorted(spark.table(fact).where(condition).inputFiles())

    whole = warehouse.sales_fact(spark, sf0001).drop("sales_key").where("date_key is not null")
    keys = [r[0] for r in whole.groupBy("date_key").count().orderBy(F.desc("count"), "date_key").limit(2).collect()]
    first, second = (f"{k // 10000}-{k // 100 % 100:02}-{k % 100:02}" for k in keys)
    for day, key in zip((first, second), keys):
        loaded = warehouse.daily_sales_load(spark, sf0001, day, **place)
        want = spark_rows(whole.where(F.col("date_key") == key))
        stored = spark.table(fact).where(F.col("date_key") == key)
        assert spark_rows(loaded.select(*whole.columns)) == spark_rows(stored.select(*whole.columns)) == want != []
    first_day = files(f"date_key = {keys[0]}")
    before = spark.table(fact).count()
    warehouse.daily_sales_load(spark, sf0001, second, **place)
    assert files(f"date_key = {keys[0]}") == first_day
    assert spark.table(fact).count() == before == spark.table(fact).select("sales_key").distinct().count()
    plan = spark.table(fact).where(f"date_key = {keys[0]}")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_key" in plan

    # a later session whose catalog doesn't know the table finds the loaded days again
    spark.sql(f"DROP TABLE {fact}")
    warehouse.create_warehouse(spark, **place)
    assert spark.table(fact).count() == before


def test_product_upsert_is_idempotent_and_keeps_created_at(spark, sf001):
    products = spark.read.parquet(f"{sf001}/products.parquet")
    staged = staged_products(products, "2026-03-01 12:00:00")
    once = merge_upsert(products, staged, "product_id", preserve=["created_at"])
    twice = merge_upsert(once, staged, "product_id", preserve=["created_at"])
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() == products.count()
    joined = once.alias("a").join(products.alias("b"), "product_id")
    assert joined.where(~F.col("a.created_at").eqNullSafe(F.col("b.created_at"))).count() == 0


def test_replay_publishes_consistent_tables(spark, sf001, scratch):
    out = f"{scratch}/replay"
    # a temporary view of the session is no table of the warehouse
    spark.range(1).createOrReplaceTempView("not_in_the_warehouse")
    inventory = {r["table_name"]: r["rows"] for r in chat.chat_state_replay(spark, sf001, out_root=out).collect()}
    accounts = spark.read.parquet(f"{sf001}/chat_accounts.parquet").count()
    accepted = chat.register_users(spark, sf001).where("accepted").count()
    assert inventory["chat_accounts"] == accounts + accepted
    sends = chat.append_messages(spark, sf001).count()
    assert inventory["chat_messages"] == spark.read.parquet(f"{sf001}/chat_messages.parquet").count() + sends
    created = chat.create_chats(spark, sf001).where("accepted").count()
    assert inventory["chats"] == spark.read.parquet(f"{sf001}/chats.parquet").count() + created
