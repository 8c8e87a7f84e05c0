"""Star-schema builders and the warehouse views, re-expressed as DataFrame jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.functions.common import exact_mean, exact_sum, ntz_literal
from lumenflow.operators.dedupe import keep_last
from lumenflow.operators.sales import sales_lines
from lumenflow.operators.upsert import merge_upsert
from lumenflow.session import cut_lineage
from lumenflow.sinks import stamp_run

FACT_COLUMNS = [
    "sales_key", "transaction_id", "customer_id", "product_id", "store_id", "date_key", "transaction_date",
    "quantity", "unit_price", "discount", "line_total", "payment_method", "etl_execution_id", "etl_timestamp",
]


def date_key(col: str) -> F.Column:
    """``yyyyMMdd`` of a date or timestamp as an integer (NULL stays NULL)."""
    c = F.col(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def build_date_dim(spark: SparkSession, start: str | date, end: str | date, holidays: DataFrame | None = None) -> DataFrame:
    """The calendar dimension, one row per day from ``start`` to ``end`` inclusive.

    ISO week, Monday = 1, full English month and day names; ``holidays``
    (``holiday_date date, holiday_name string``) marks holidays when given.
    """
    first = F.lit(str(start)).cast("date")
    days = spark.range(0, (date.fromisoformat(str(end)) - date.fromisoformat(str(start))).days + 1)
    d = days.select(F.date_add(first, F.col("id").cast("int")).alias("date_actual"))
    out = d.select(
        date_key("date_actual").alias("date_key"),
        "date_actual",
        F.year("date_actual").alias("year"),
        F.quarter("date_actual").alias("quarter"),
        F.month("date_actual").alias("month"),
        F.date_format("date_actual", "MMMM").alias("month_name"),
        F.dayofmonth("date_actual").alias("day"),
        (F.weekday("date_actual") + 1).alias("day_of_week"),
        F.date_format("date_actual", "EEEE").alias("day_name"),
        F.weekofyear("date_actual").alias("week_of_year"),
        (F.weekday("date_actual") >= 5).alias("is_weekend"),
    )
    if holidays is None:
        return out.withColumns({"is_holiday": F.lit(False), "holiday_name": F.lit(None).cast("string")})
    h = holidays.select(F.col("holiday_date").alias("date_actual"), "holiday_name")
    return out.join(h, "date_actual", "left").withColumn("is_holiday", F.col("holiday_name").isNotNull()).select(
        *out.columns, "is_holiday", "holiday_name"
    )


def build_sales_fact(transactions: DataFrame, items: DataFrame, execution_id: str, as_of: str) -> DataFrame:
    """Line-grain fact from staged headers and items (all dates, bag semantics).

    ``sales_key`` is distinct and non-NULL: each task numbers its own rows in
    a range reserved for its partition, so no global sort or single-task
    numbering is needed, and a retried task reuses its own range.
    """
    lines = sales_lines(transactions, items)
    return lines.select(
        F.monotonically_increasing_id().alias("sales_key"),
        "transaction_id", "customer_id", "product_id", "store_id",
        date_key("transaction_date").alias("date_key"),
        "transaction_date", "quantity", "unit_price", "discount", "line_total", "payment_method",
        F.lit(execution_id).alias("etl_execution_id"),
        ntz_literal(as_of).alias("etl_timestamp"),
    )


def customer_purchases(customers: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every dimension customer with each fact line and its product; non-buyers once with NULLs.

    Written as an inner join plus the customers without lines instead of one
    left join, so adaptive execution may split a hot customer's fact
    partition (it cannot split the non-preserved side of an outer join). Both
    parts read the lines, so those are built once and checkpointed.
    """
    c = customers.select("customer_id", "first_name", "last_name")
    lines = cut_lineage(
        fact.select("customer_id", "transaction_id", "transaction_date", "product_id", "quantity", "line_total")
    )
    p = products.select("product_id", "category")
    bought = c.join(lines, "customer_id", "inner").join(p, "product_id", "left")
    buyers = lines.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    never = c.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name",
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("transaction_id", "string"), ("transaction_date", "timestamp_ntz"), ("product_id", "string"),
            ("quantity", "int"), ("line_total", "decimal(18,2)"), ("category", "string")]],
    )
    cols = ["customer_id", "first_name", "last_name", "transaction_id", "transaction_date", "product_id",
            "quantity", "line_total", "category"]
    return bought.select(*cols).unionByName(never.select(*cols))


def customer_360(customers: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per dimension customer: distinct transactions, spend, mean line value, first and
    last purchase, lifetime in calendar days and distinct categories.

    The fact is aggregated per customer before it meets the wide customer
    rows, so a hot customer is reduced map-side; non-buyers get 0 counts and
    NULL measures.
    """
    lines = fact.select("customer_id", "transaction_id", "transaction_date", "product_id", "line_total").join(
        products.select("product_id", "category"), "product_id", "left"
    )
    per_customer = lines.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        exact_sum("line_total").alias("total_spent"),
        exact_mean("line_total").alias("avg_transaction_value"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("category").alias("categories_purchased"),
    )
    c = customers.select("customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country")
    joined = c.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country",
        F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        "total_spent", "avg_transaction_value", "first_purchase_date", "last_purchase_date",
        F.datediff(F.to_date("last_purchase_date"), F.to_date("first_purchase_date")).cast("int").alias(
            "customer_lifetime_days"
        ),
        F.coalesce("categories_purchased", F.lit(0)).cast("bigint").alias("categories_purchased"),
    )


def sales_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly trend: sales, distinct transactions and customers, value per transaction.

    The calendar side is one row per day of a bounded range, so it is
    broadcast; lines whose date has no calendar row drop out.
    """
    cal = dates.select("date_key", "year", "quarter", "month", "month_name")
    joined = fact.select("date_key", "transaction_id", "customer_id", "line_total").join(
        F.broadcast(cal), "date_key", "inner"
    )
    grouped = joined.groupBy("year", "quarter", "month", "month_name").agg(
        F.sum("line_total").alias("_sales"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    per_txn = F.when(
        (F.col("transaction_count") > 0) & F.col("_sales").isNotNull(),
        F.round(F.col("_sales") / F.col("transaction_count").cast("decimal(20,0)"), 2),
    )
    return grouped.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"), "month_name",
        F.col("_sales").cast("decimal(18,2)").alias("total_sales"),
        F.col("transaction_count").cast("bigint"), F.col("customer_count").cast("bigint"),
        per_txn.cast("decimal(18,2)").alias("avg_transaction_value"),
    )


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with lines: quantity, revenue, profit against cost price, margin.

    Profit is linear in the line, and cost price is constant per product, so
    the fact is pre-aggregated per product (hot products reduce map-side)
    and profit = revenue − cost × quantity over the lines where all three
    are known, computed after the one-row-per-product join.
    """
    complete = F.col("line_total").isNotNull() & F.col("quantity").isNotNull()
    per_product = fact.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity_sold"),
        F.sum("line_total").alias("_revenue"),
        F.sum(F.when(complete, F.col("line_total"))).alias("_rev_known"),
        F.sum(F.when(complete, F.col("quantity").cast("bigint"))).alias("_qty_known"),
        F.count(F.when(complete, F.lit(1))).alias("_n_known"),
    )
    p = products.select("product_id", "product_name", "category", "cost_price")
    joined = per_product.join(p, "product_id", "inner")
    profit = F.when(
        (F.col("_n_known") > 0) & F.col("cost_price").isNotNull(),
        F.col("_rev_known") - F.col("cost_price") * F.col("_qty_known").cast("decimal(20,0)"),
    )
    revenue = F.col("_revenue")
    margin = F.when(
        revenue.isNotNull() & (revenue != 0),
        F.round(profit.cast("decimal(20,2)") / revenue.cast("decimal(20,2)"), 4),
    )
    return joined.select(
        "product_id", "product_name", "category", F.col("quantity_sold").cast("bigint"),
        revenue.cast("decimal(18,2)").alias("total_revenue"),
        profit.cast("decimal(18,2)").alias("total_profit"),
        margin.try_cast("decimal(10,4)").alias("profit_margin"),
    )


def upsert_stores(stores: DataFrame, extract: DataFrame, sales: DataFrame, execution_id: str, as_of: str) -> DataFrame:
    """The store dimension after the newest delivered row of each store is merged in.

    Stores that only ``sales`` name get a row with NULL attributes, so every
    sale finds its store.
    """
    newest = keep_last(extract, ["store_id"], [F.col("updated_at")]).drop("updated_at")
    known = stores.select("store_id").unionByName(newest.select("store_id"))
    unnamed = sales.select("store_id").where(F.col("store_id").isNotNull()).distinct().join(known, "store_id", "left_anti")
    changes = newest.unionByName(unnamed, allowMissingColumns=True)
    return merge_upsert(stores, stamp_run(changes, execution_id, as_of), "store_id")


def missing_references(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The fact with ``missing``: the key columns whose value no row of their dimension has.

    ``dimensions`` maps a key column to the table that must hold its values; a
    NULL key refers to nothing and is not missing. The fact is the preserved
    side of each join, so adaptive execution may split a hot key.
    """
    marked = fact
    for key, table in dimensions.items():
        marked = marked.join(table.select(key).distinct().withColumn(f"_has_{key}", F.lit(True)), key, "left")
    missing = F.array(*[F.when(F.col(key).isNotNull() & F.col(f"_has_{key}").isNull(), F.lit(key)) for key in dimensions])
    return marked.select(*fact.columns, F.array_compact(missing).alias("missing"))
