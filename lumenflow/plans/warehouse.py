"""Warehouse tables and views built from the staged sales and dimension tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.config import RUN_AS_OF
from lumenflow.functions.common import execution_id as make_execution_id
from lumenflow.functions.common import midnight_days_before, ntz_literal, parse_instant
from lumenflow.operators import products as product_ops
from lumenflow.operators import warehouse as ops
from lumenflow.operators.upsert import merge_upsert
from lumenflow.plans.customers import customer_dim_upsert
from lumenflow.publishing import publication
from lumenflow.session import cut_lineage, folder_name, warehouse_root
from lumenflow.sinks import publish_snapshot, stamp_run
from lumenflow.sources.tables import read_table

# Calendar range covered by the date dimension used for the monthly trend.
CALENDAR_START = "2025-12-01"
CALENDAR_END = "2026-03-31"

# The last whole day before the default run time.
LAST_DAY = "2026-02-28"


def sales_fact(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    return ops.build_sales_fact(
        read_table(spark, root, "sales_transactions"), read_table(spark, root, "transaction_items"),
        make_execution_id("sales", as_of), as_of,
    )


def date_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    return ops.build_date_dim(spark, start, end)


def customer_purchases(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_purchases(
        read_table(spark, root, "customer_dim"), sales_fact(spark, root), read_table(spark, root, "products")
    )


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_360(
        read_table(spark, root, "customer_dim"), sales_fact(spark, root), read_table(spark, root, "products")
    )


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_trend(sales_fact(spark, root), date_dimension(spark))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_performance(sales_fact(spark, root), read_table(spark, root, "products"))


PRODUCT_CHANGE_COLUMNS = [
    "product_id", "product_name", "description", "category", "subcategory", "brand", "supplier_id",
    "cost_price", "retail_price", "sku", "created_at", "updated_at",
]


def staged_products(products: DataFrame, as_of: str, days: int = 1) -> DataFrame:
    """The product extract of a run: rows changed since midnight ``days`` before it,
    with outer blanks trimmed from the category, stamped with the run."""
    changed = products.where(F.col("updated_at") >= ntz_literal(midnight_days_before(as_of, days)))
    cleaned = changed.select(*PRODUCT_CHANGE_COLUMNS).withColumn("category", F.trim("category"))
    return stamp_run(cleaned, make_execution_id("product", as_of), as_of)


def product_dim_upsert(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The product dimension after upserting the run's product extract (keeps created_at)."""
    products = read_table(spark, root, "products")
    return merge_upsert(products, staged_products(products, as_of), "product_id", preserve=["created_at"])


def product_history(spark: SparkSession, root: str, as_of: str = RUN_AS_OF, out_root: str | None = None) -> DataFrame:
    """Load delivered product changes into the product dimension; returns every state of each product with its time.

    The run publishes the history together with the new dimension, in which
    products keep when they were created. Loading the same deliveries again
    changes nothing.
    """
    products = read_table(spark, root, "products")
    history = product_ops.product_history(products, read_table(spark, root, "product_extract"))
    with publication(spark, root, "product_history", make_execution_id("product", as_of), out_root) as run:
        written = run.write("product_history", history)
        changes = product_ops.current_products(written).where(F.col("updated_at").isNotNull())
        stamped = stamp_run(changes, make_execution_id("product", as_of), as_of)
        run.write("dim_product", merge_upsert(products, stamped, "product_id", target_only=["created_at"]))
    return written


def monthly_category_margins(spark: SparkSession, root: str) -> DataFrame:
    """Margins per product category and month; a new cost price never changes the months before it."""
    history = product_ops.product_history(read_table(spark, root, "products"), read_table(spark, root, "product_extract"))
    return product_ops.monthly_category_margins(sales_fact(spark, root), history)


def store_dim_upsert(spark: SparkSession, root: str, as_of: str = RUN_AS_OF, out_root: str | None = None) -> DataFrame:
    """Merge delivered store data into the store dimension; returns the new snapshot as written."""
    merged = ops.upsert_stores(
        read_table(spark, root, "store_dim"), read_table(spark, root, "store_extract"),
        read_table(spark, root, "sales_transactions"), make_execution_id("store", as_of), as_of,
    )
    return publish_snapshot(spark, root, "store_dim_upsert", {"store_dim": merged}, out_root)["store_dim"]


def sales_warehouse_load(spark: SparkSession, root: str, as_of: str = RUN_AS_OF, out_root: str | None = None) -> DataFrame:
    """Refresh the dimensions, then load the sales lines whose references exist; returns the loaded fact.

    Lines that name a customer, product, store or day without a dimension row
    go to ``rejected_sales`` with the names of all keys that are missing. Each
    run writes a snapshot of its own, so loading the same input again adds no line.
    """
    dimensions = publish_snapshot(spark, root, "sales_warehouse_load", {
        "dim_customer": customer_dim_upsert(spark, root, as_of, out_root),
        "dim_product": read_table(spark, root, "products"),
        "dim_store": store_dim_upsert(spark, root, as_of, out_root),
        "dim_date": date_dimension(spark),
    }, out_root)
    # Loaded and rejected lines are two parts of one evaluation, which also fixes the surrogate keys.
    checked = cut_lineage(ops.missing_references(sales_fact(spark, root, as_of), {
        "customer_id": dimensions["dim_customer"], "product_id": dimensions["dim_product"],
        "store_id": dimensions["dim_store"], "date_key": dimensions["dim_date"],
    }))
    loaded = F.size("missing") == 0
    return publish_snapshot(spark, root, "sales_warehouse_load", {
        "fact_sales": checked.where(loaded).drop("missing"),
        "rejected_sales": checked.where(~loaded),
    }, out_root)["fact_sales"]


def create_warehouse(spark: SparkSession, location: str, prefix: str = "lf") -> dict[str, str]:
    """Create the schemas, tables and views if absent; returns schema name by role.

    Tables are named with their folders, so a session whose catalog doesn't
    outlive it finds what earlier sessions loaded.
    """
    from lumenflow.plans.warehouse_ddl import CUSTOMER_360_VIEW, PARTITIONS, SALES_TREND_VIEW, TABLES

    names = {role: f"{prefix}_{role}" for role in TABLES}
    for role, tables in TABLES.items():
        folder = f"{location.rstrip('/')}/{names[role]}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {names[role]} LOCATION '{folder}'")
        for table, columns in tables.items():
            name = f"{names[role]}.{table}"
            if spark.catalog.tableExists(name):
                continue
            by = f"PARTITIONED BY ({PARTITIONS[table]})" if table in PARTITIONS else ""
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {by} LOCATION '{folder}/{table}'")
            if by:  # appending no rows makes sure that there is a folder to search
                spark.createDataFrame([], columns).write.mode("append").partitionBy(PARTITIONS[table]).parquet(f"{folder}/{table}")
                spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    w = names["warehouse"]
    spark.sql(f"CREATE OR REPLACE VIEW {names['analytics']}.customer_360 AS {CUSTOMER_360_VIEW.format(w=w)}")
    spark.sql(f"CREATE OR REPLACE VIEW {names['analytics']}.sales_trend AS {SALES_TREND_VIEW.format(w=w)}")
    return names


def daily_sales_load(
    spark: SparkSession, root: str, day: str = LAST_DAY, as_of: str = RUN_AS_OF, location: str | None = None, prefix: str | None = None,
) -> DataFrame:
    """Replace one day in the warehouse's sales fact; returns the day's lines as loaded.

    Only that day's partition is written, also when no sale is left in it, so
    repeating a load adds nothing and late sales are picked up by loading
    their day again. New lines are numbered after all existing ones.
    """
    names = create_warehouse(spark, location or warehouse_root(spark) + "/lumenflow_sql", prefix or warehouse_prefix(root))
    target = f"{names['warehouse']}.fact_sales"
    start = parse_instant(day)
    at = F.col("transaction_date")
    headers = read_table(spark, root, "sales_transactions").where(
        (at >= ntz_literal(start)) & (at < ntz_literal(start + timedelta(days=1))))
    lines = ops.build_sales_fact(headers, read_table(spark, root, "transaction_items"), make_execution_id("sales", as_of), as_of)
    last_key = spark.table(target).agg(F.max("sales_key")).first()[0]
    loaded = cut_lineage(lines.withColumn("sales_key", F.col("sales_key") + F.lit(0 if last_key is None else last_key + 1)))
    columns = [c for c in spark.table(target).columns if c != "date_key"]
    spark.sql(f"INSERT OVERWRITE {target} PARTITION (date_key = {start:%Y%m%d}) SELECT * FROM {{lines}}",
              lines=loaded.select(*columns))
    return loaded


def warehouse_prefix(root: str) -> str:
    """Start of the schema names of an input folder's own warehouse."""
    return f"lf_{folder_name(root)[:12]}"


def warehouse_setup(spark: SparkSession, root: str, as_of: str = RUN_AS_OF, location: str | None = None, prefix: str | None = None) -> DataFrame:
    """Create the warehouse, load it from the input tables, and list what exists.

    The names of its schemas begin with ``prefix``, by default one that belongs
    to the input folder, so that two inputs have two warehouses.

    Staging takes the raw sales and product extracts (stamped), the warehouse
    takes the customer and product dimensions, the calendar and the fact, the
    analytics schema the five summaries, the events schema the raw events and
    closed windows, and the chat schema the chat tables. Returns one row per table or view
    with its schema, kind and row count.
    """
    names = create_warehouse(spark, location or warehouse_root(spark) + "/lumenflow_sql", prefix or warehouse_prefix(root))
    run_id = make_execution_id("warehouse", as_of)

    def load(role: str, table: str, df: DataFrame) -> None:
        target = f"{names[role]}.{table}"
        df.select(*spark.table(target).columns).write.insertInto(target, overwrite=True)

    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    load("staging", "sales_transactions", stamp_run(t("sales_transactions"), run_id, as_of))
    load("staging", "sales_transaction_items", stamp_run(t("transaction_items"), run_id, as_of))
    load("staging", "products", t("products"))
    load("warehouse", "dim_customer", t("customer_dim"))
    load("warehouse", "dim_product", t("products"))
    load("warehouse", "dim_date", date_dimension(spark))
    # Rows of a day meet before they are written, else every task would add a file to every day.
    load("warehouse", "fact_sales", sales_fact(spark, root, as_of).hint("rebalance", "date_key"))
    from lumenflow.operators import sales as sales_ops
    from lumenflow.plans import activity, chat, customers, sales

    # one grouping-sets pass over the enriched lines feeds all four summaries
    sets = cut_lineage(sales_ops.summary_sets(sales.enriched_sales(spark, root, as_of)))
    sales_run = make_execution_id("sales", as_of)
    for name in ["sales_by_category", "sales_by_segment", "sales_by_date", "customer_purchase_frequency"]:
        load("analytics", name, stamp_run(sales_ops.split_summary(sets, name), sales_run, as_of))
    load("analytics", "product_performance", stamp_run(product_performance(spark, root), sales_run, as_of))
    processed = F.lit(as_of).cast("timestamp_ntz")
    load("events", "user_activity_events", activity.raw_event_sink(spark, root))
    load("events", "active_users_by_window",
         activity.active_users_by_window(spark, root).withColumn("processed_at", processed))
    load("events", "page_views_by_window",
         activity.page_views_by_window(spark, root).withColumn("processed_at", processed))
    load("staging", "customer_data", customers.customer_staging(spark, root, as_of))
    load("chat", "message_reads", chat.record_receipts(spark, root))
    load("chat", "users", t("chat_accounts"))
    load("chat", "chats", t("chats"))
    load("chat", "chat_users", t("chat_members"))
    load("chat", "messages", t("chat_messages"))
    inventory = None
    for role, schema in names.items():
        # The session's temporary views are listed with every schema.
        for row in spark.sql(f"SHOW TABLES IN {schema}").where("not isTemporary").collect():
            counted = spark.table(f"{schema}.{row['tableName']}").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(schema).alias("schema_name"), F.lit(row["tableName"]).alias("table_name"),
                F.lit("view" if row["tableName"] in ("customer_360", "sales_trend") else "table").alias("kind"),
                "rows")
            inventory = counted if inventory is None else inventory.unionByName(counted)
    return inventory
