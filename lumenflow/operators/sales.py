"""Sales lines, enrichment and the four sales summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.common import exact_int_mean, exact_mean, exact_sum, midnight_days_before, ntz_literal
from lumenflow.operators.positions import global_position

LINE_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "total_amount", "payment_method", "store_id",
    "product_id", "quantity", "unit_price", "discount", "line_total",
]

PRODUCT_ATTRIBUTES = ["product_name", "category", "subcategory", "brand"]
CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "segment"]


def sales_lines(transactions: DataFrame, items: DataFrame, since: datetime | str | None = None) -> DataFrame:
    """Headers joined to their items: one row per header row and item row.

    ``total_amount`` repeats on every line of a transaction, so it must never
    be summed. The optional lower bound on ``transaction_date`` is a bare
    column comparison, which the Parquet scan receives as a pushed filter; the
    join then only shuffles headers of the window (and Spark's runtime bloom
    filter can prune the items side).
    """
    headers = transactions.select(
        "transaction_id", "customer_id", "transaction_date", "total_amount", "payment_method", "store_id"
    )
    if since is not None:
        headers = headers.where(F.col("transaction_date") >= ntz_literal(since))
    lines = items.select("transaction_id", "product_id", "quantity", "unit_price", "discount", "line_total")
    return headers.join(lines, "transaction_id", "inner").select(*LINE_COLUMNS)


def recent_sales_lines(transactions: DataFrame, items: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Lines of transactions dated from midnight ``days`` before ``as_of``; no upper bound."""
    return sales_lines(transactions, items, midnight_days_before(as_of, days))


def enrich_sales(
    lines: DataFrame, products: DataFrame | None, customers: DataFrame | None
) -> DataFrame:
    """Add product and customer attributes with left joins; unmatched lines keep NULLs.

    Both dimensions are narrowed before the join so their audit columns do
    not collide. Adaptive execution turns either join into a broadcast when
    the dimension's measured size is small, and splits the partition of a hot
    product or customer otherwise. Because ``product_id`` and ``customer_id``
    are keys of their dimensions, a left join never multiplies lines; a
    summary that needs no attribute of a dimension passes ``None`` and skips
    that join (and its shuffle of every line) entirely.
    """
    if products is not None:
        product_cols = products.select("product_id", *PRODUCT_ATTRIBUTES)
    else:
        product_cols = None
    if customers is not None:
        customer_cols = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    else:
        customer_cols = None
    enriched = lines.drop("total_amount")
    if product_cols is not None:
        enriched = enriched.join(product_cols, "product_id", "left")
    else:
        enriched = enriched.select("*", *[F.lit(None).cast("string").alias(c) for c in PRODUCT_ATTRIBUTES])
    if customer_cols is not None:
        enriched = enriched.join(customer_cols, "customer_id", "left")
    else:
        enriched = enriched.select("*", *[F.lit(None).cast("string").alias(c) for c in CUSTOMER_ATTRIBUTES])
    return (
        enriched
        .select(
            "transaction_id", "customer_id", "transaction_date", "payment_method", "store_id", "product_id",
            "quantity", "unit_price", "discount", "line_total", *PRODUCT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES,
        )
    )


def sales_by_category(enriched: DataFrame) -> DataFrame:
    """Per stored category: total sales, line count and mean quantity."""
    return enriched.groupBy("category").agg(
        exact_sum("line_total").alias("total_sales"),
        F.count("transaction_id").alias("transaction_count"),
        exact_int_mean("quantity").alias("avg_quantity_per_transaction"),
    )


def sales_by_segment(enriched: DataFrame) -> DataFrame:
    """Per customer segment: total sales, line count and mean line value."""
    return enriched.groupBy("segment").agg(
        exact_sum("line_total").alias("total_sales"),
        F.count("transaction_id").alias("transaction_count"),
        exact_mean("line_total").alias("avg_transaction_value"),
    )


def sales_by_date(enriched: DataFrame, grain: str = "day") -> DataFrame:
    """Per calendar day (or the raw timestamp with ``grain='raw'``): total and line count."""
    key = F.to_date("transaction_date") if grain == "day" else F.col("transaction_date")
    return enriched.groupBy(key.alias("transaction_date")).agg(
        exact_sum("line_total").alias("total_sales"),
        F.count("transaction_id").alias("transaction_count"),
    )


def customer_frequency(enriched: DataFrame) -> DataFrame:
    """Per buying customer and their names: line count, total spent, mean line value."""
    return enriched.groupBy("customer_id", "first_name", "last_name", "email").agg(
        F.count("transaction_id").alias("transaction_count"),
        exact_sum("line_total").alias("total_spent"),
        exact_mean("line_total").alias("avg_transaction_value"),
    )


def rank_categories(by_category: DataFrame) -> DataFrame:
    """Category summary with a position: highest sales first, NULL sales and category last."""
    ranked = global_position(
        by_category,
        [F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_last()],
    )
    return ranked.select("position", "category", "total_sales", "transaction_count", "avg_quantity_per_transaction")


SUMMARY_SETS = {
    "sales_by_category": ["category"],
    "sales_by_segment": ["segment"],
    "sales_by_date": ["sale_date"],
    "customer_purchase_frequency": ["customer_id", "first_name", "last_name", "email"],
}


def summary_sets(enriched: DataFrame) -> DataFrame:
    """All four summaries and the input line count in one scan of the lines.

    A GROUPING SETS aggregate expands each line once per summary after
    map-side partial aggregation, so the enriched join is computed and
    shuffled once instead of four times. ``set_id`` names the summary each
    row belongs to; the empty set carries the total line count.
    """
    prepared = enriched.select(
        "category", "segment", F.to_date("transaction_date").alias("sale_date"),
        "customer_id", "first_name", "last_name", "email", "transaction_id", "quantity", "line_total",
    )
    keys = ["category", "segment", "sale_date", "customer_id", "first_name", "last_name", "email"]
    grouped = prepared.groupingSets(
        [["category"], ["segment"], ["sale_date"], ["customer_id", "first_name", "last_name", "email"], []],
        *keys,
    ).agg(
        F.grouping_id(*keys).alias("gid"),
        F.sum("line_total").alias("sales_sum"),
        F.count("line_total").alias("sales_n"),
        F.count("transaction_id").alias("line_n"),
        F.sum(F.col("quantity").cast("bigint")).alias("qty_sum"),
        F.count("quantity").alias("qty_n"),
        F.count(F.lit(1)).alias("row_n"),
    )
    gid = F.col("gid")
    # grouping_id bits, most significant first: category..email (7 columns).
    set_id = (
        F.when(gid == 0b0111111, "sales_by_category")
        .when(gid == 0b1011111, "sales_by_segment")
        .when(gid == 0b1101111, "sales_by_date")
        .when(gid == 0b1110000, "customer_purchase_frequency")
        .otherwise("total")
    )
    return grouped.withColumn("set_id", set_id).drop("gid")


def split_summary(sets: DataFrame, name: str) -> DataFrame:
    """Pick one summary out of ``summary_sets`` with the published columns and types."""
    part = sets.where(F.col("set_id") == name)
    total = F.col("sales_sum").cast("decimal(18,2)")
    mean_value = F.round(F.col("sales_sum") / F.col("sales_n").cast("decimal(20,0)"), 2).cast("decimal(18,2)")
    mean_qty = F.round(
        F.col("qty_sum").cast("decimal(20,0)") / F.col("qty_n").cast("decimal(20,0)"), 2
    ).cast("decimal(10,2)")
    if name == "sales_by_category":
        return part.select("category", total.alias("total_sales"), F.col("line_n").alias("transaction_count"),
                           mean_qty.alias("avg_quantity_per_transaction"))
    if name == "sales_by_segment":
        return part.select("segment", total.alias("total_sales"), F.col("line_n").alias("transaction_count"),
                           mean_value.alias("avg_transaction_value"))
    if name == "sales_by_date":
        return part.select(F.col("sale_date").alias("transaction_date"), total.alias("total_sales"),
                           F.col("line_n").alias("transaction_count"))
    if name == "customer_purchase_frequency":
        return part.select("customer_id", "first_name", "last_name", "email",
                           F.col("line_n").alias("transaction_count"), total.alias("total_spent"),
                           mean_value.alias("avg_transaction_value"))
    raise ValueError(f"unknown summary {name!r}")


def order_report(summary: DataFrame, by: str, descending: bool = True, key: str | None = None) -> DataFrame:
    """A summary with a display ``position``: ``by`` descending (or ascending),
    NULLs last, ties broken by the group ``key`` so the order is total."""
    lead = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    tie = [F.col(key).asc_nulls_last()] if key else []
    return global_position(summary, [lead, *tie])


def ordered_reports(sets: DataFrame) -> DataFrame:
    """Three summaries out of ``summary_sets`` as one table, each with positions from 1.

    Segments and customers run from the highest total to the lowest, days in
    sequence; NULL totals and labels come last.
    """
    parts = [
        ("segment", "sales_by_segment", "segment", "total_sales"),
        ("date", "sales_by_date", "transaction_date", None),
        ("customer", "customer_purchase_frequency", "customer_id", "total_spent"),
    ]
    reports = []
    for report, summary, label, total in parts:
        rows = split_summary(sets, summary)
        ordered = order_report(rows, total, key=label) if total else order_report(rows, label, descending=False)
        reports.append(ordered.select(
            F.lit(report).alias("report"), F.col("position").cast("bigint"), F.col(label).cast("string").alias("label"),
            F.col("transaction_count").cast("bigint"), F.col(total or "total_sales").alias("total_sales"),
        ))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
