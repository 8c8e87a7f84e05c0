"""The product dimension over time: every state a product has had, and sales at the costs of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.operators.prefix import neighbour, sorted_ranges

PRODUCT_VALUES = [
    "product_name", "description", "category", "subcategory", "brand", "supplier_id", "cost_price", "retail_price", "sku",
]


def product_history(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every state of each product with the time it held: ``valid_from`` up to ``valid_to``.

    A product starts with its row in ``products`` (``valid_from`` NULL), if it
    has one; its ``deliveries`` follow by ``updated_at``. One that changes
    nothing adds no state, and rows of one product and time are copies. The
    last state has no ``valid_to``. All states are ordered together in ranges
    of equal size, so a product with very many changes is spread over tasks.
    """
    first = products.select("product_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *PRODUCT_VALUES)
    later = deliveries.select("product_id", F.col("updated_at").alias("valid_from"), *PRODUCT_VALUES)
    states = first.unionByName(later).dropDuplicates(["product_id", "valid_from"])
    rows = sorted_ranges(states, [F.col("product_id"), F.col("valid_from").asc_nulls_first()])
    marked = neighbour(rows, ["product_id", *PRODUCT_VALUES], "before")
    changed = marked.where(~F.col("before").eqNullSafe(F.struct("product_id", *PRODUCT_VALUES))).drop("before")
    followed = neighbour(changed, ["product_id", "valid_from"], "next", following=True)
    valid_to = F.when(F.col("next.product_id") == F.col("product_id"), F.col("next.valid_from"))
    return followed.select("product_id", *PRODUCT_VALUES, "valid_from", valid_to.alias("valid_to"))


def current_products(history: DataFrame) -> DataFrame:
    """The last state of every product and when it began."""
    return history.where(F.col("valid_to").isNull()).select("product_id", *PRODUCT_VALUES, F.col("valid_from").alias("updated_at"))


def monthly_category_margins(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue, cost and margin per product category and month, at the category and cost that held when a line was sold.

    Lines are added up per product and moment before they meet the history.
    Lines without a date, quantity, value or known cost are left out.
    """
    known = F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull() & F.col("line_total").isNotNull()
    sold = fact.where(known).groupBy("product_id", "transaction_date").agg(
        F.sum("line_total").alias("revenue"), F.sum(F.col("quantity").cast("bigint")).cast("decimal(18,0)").alias("quantity"))
    held = history.where(F.col("cost_price").isNotNull()).select("product_id", "category", "cost_price", "valid_from", "valid_to")
    at = F.col("transaction_date")
    holds = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    totals = sold.join(held, "product_id").where(holds).groupBy("category", F.trunc(at, "month").alias("month")).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum(F.col("quantity") * F.col("cost_price")).cast("decimal(18,2)").alias("cost"))
    share = F.round((F.col("revenue") - F.col("cost")) / F.nullif("revenue", F.lit(0).cast("decimal(18,2)")), 4)
    return totals.withColumn("margin", share.try_cast("decimal(10,4)"))
