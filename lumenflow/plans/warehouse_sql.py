"""DuckDB statements restating the warehouse results."""

from __future__ import annotations

from lumenflow.plans.sqlcheck import half_up_mean, half_up_ratio

_FACT = """
SELECT t.transaction_id, t.customer_id, i.product_id, t.store_id, t.transaction_date, i.quantity, i.line_total
FROM sales_transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
"""

CUSTOMER_PURCHASES_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, f.transaction_id, f.transaction_date, f.product_id, f.quantity,
       f.line_total, p.category
FROM customer_dim c LEFT JOIN ({_FACT}) f ON f.customer_id = c.customer_id
LEFT JOIN products p ON p.product_id = f.product_id
"""

CUSTOMER_360_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone, city, state, country,
       count(DISTINCT transaction_id) AS total_transactions,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_spent,
       {half_up_mean('line_total')} AS avg_transaction_value,
       min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date,
       CAST(date_diff('day', CAST(min(transaction_date) AS DATE), CAST(max(transaction_date) AS DATE)) AS INTEGER)
         AS customer_lifetime_days,
       count(DISTINCT category) AS categories_purchased
FROM (
  SELECT c.*, f.transaction_id, f.transaction_date, f.line_total, p.category
  FROM customer_dim c LEFT JOIN ({_FACT}) f ON f.customer_id = c.customer_id
  LEFT JOIN products p ON p.product_id = f.product_id
) x
GROUP BY customer_id, first_name, last_name, email, phone, city, state, country
"""

SALES_TREND_SQL = f"""
WITH d AS (
  SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, year(day) AS year, quarter(day) AS quarter,
         month(day) AS month, strftime(day, '%B') AS month_name
  FROM (SELECT unnest(generate_series(DATE '2025-12-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS day)
), f AS (SELECT *, CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_key FROM ({_FACT}) x),
g AS (
  SELECT d.year, d.quarter, d.month, d.month_name, sum(f.line_total) AS s,
         count(DISTINCT f.transaction_id) AS transaction_count, count(DISTINCT f.customer_id) AS customer_count
  FROM f JOIN d ON f.date_key = d.date_key GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, CAST(month AS INTEGER) AS month,
       month_name, CAST(s AS DECIMAL(18,2)) AS total_sales, transaction_count, customer_count,
       CASE WHEN transaction_count > 0 THEN {half_up_ratio('s', 'transaction_count', 2, 'DECIMAL(18,2)')} END
         AS avg_transaction_value
FROM g
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT p.product_id, p.product_name, p.category, CAST(sum(f.quantity) AS BIGINT) AS quantity_sold,
       CAST(sum(f.line_total) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(CASE WHEN f.line_total IS NOT NULL AND f.quantity IS NOT NULL AND p.cost_price IS NOT NULL
                     THEN f.line_total - f.quantity * p.cost_price END) AS DECIMAL(18,2)) AS total_profit,
       CASE WHEN sum(f.line_total) <> 0 THEN
         {half_up_ratio(
             'sum(CASE WHEN f.line_total IS NOT NULL AND f.quantity IS NOT NULL AND p.cost_price IS NOT NULL '
             'THEN f.line_total - f.quantity * p.cost_price END)',
             'sum(f.line_total)', 4, 'DECIMAL(10,4)')}
       END AS profit_margin
FROM ({_FACT}) f JOIN products p ON p.product_id = f.product_id
GROUP BY p.product_id, p.product_name, p.category
"""

STORE_DIM_UPSERT_SQL = """
WITH newest AS (
    SELECT DISTINCT * EXCLUDE (updated_at) FROM store_extract e
    WHERE updated_at = (SELECT max(updated_at) FROM store_extract o WHERE o.store_id = e.store_id)
), changes AS (
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT DISTINCT store_id FROM sales_transactions
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_extract)
      AND store_id NOT IN (SELECT store_id FROM store_dim)
)
SELECT *, 'store_pipeline_20260301_120000' AS etl_execution_id, TIMESTAMP '2026-03-01 12:00:00' AS etl_timestamp FROM changes
UNION ALL
SELECT * FROM store_dim WHERE store_id NOT IN (SELECT store_id FROM changes)
"""

ORACLES = {
    "store_dim_upsert": STORE_DIM_UPSERT_SQL,
    "customer_purchases": CUSTOMER_PURCHASES_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "sales_trend": SALES_TREND_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
}

PRODUCT_HISTORY_SQL = """
WITH s AS (
  SELECT product_id, NULL::TIMESTAMP AS since,
         product_name, description, category, subcategory, brand, supplier_id, cost_price, retail_price, sku FROM products
  UNION
  SELECT product_id, updated_at,
         product_name, description, category, subcategory, brand, supplier_id, cost_price, retail_price, sku FROM product_extract
), v AS (
  SELECT *, row(product_name, description, category, subcategory, brand, supplier_id, cost_price, retail_price, sku) AS state FROM s
), c AS (
  SELECT *, row_number() OVER w AS n, lag(state) OVER w AS before FROM v WINDOW w AS (PARTITION BY product_id ORDER BY since NULLS FIRST)
), kept AS (SELECT * FROM c WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT product_id, product_name, description, category, subcategory, brand, supplier_id, cost_price, retail_price, sku,
       since AS valid_from, lead(since) OVER (PARTITION BY product_id ORDER BY since NULLS FIRST) AS valid_to
FROM kept
"""

MONTHLY_CATEGORY_MARGINS_SQL = f"""
WITH h AS MATERIALIZED ({PRODUCT_HISTORY_SQL}), l AS (
  SELECT h.category, date_trunc('month', t.transaction_date)::DATE AS month,
         sum(i.line_total) AS revenue, sum(i.quantity * h.cost_price) AS cost
  FROM transaction_items i JOIN sales_transactions t USING (transaction_id)
  JOIN h ON h.product_id = i.product_id AND coalesce(h.valid_from <= t.transaction_date, true)
    AND coalesce(h.valid_to > t.transaction_date, true)
  WHERE i.quantity IS NOT NULL AND i.line_total IS NOT NULL AND h.cost_price IS NOT NULL AND t.transaction_date IS NOT NULL
  GROUP BY ALL
)
SELECT category, month, revenue, cost, CASE WHEN revenue <> 0 THEN TRY_CAST(
    sign(revenue - cost) * sign(revenue)
    * ((2 * 10000 * (abs(revenue - cost) * 100)::HUGEINT + (abs(revenue) * 100)::HUGEINT) // (2 * (abs(revenue) * 100)::HUGEINT))
    / 10000 AS DECIMAL(10,4)) END
FROM l
"""
