"""DuckDB statements restating the sales results (run instant 2026-03-01 12:00:00)."""

from __future__ import annotations

from lumenflow.plans.sqlcheck import half_up_mean

RECENT_SALES_LINES_SQL = """
SELECT t.transaction_id, t.customer_id, t.transaction_date, t.total_amount, t.payment_method, t.store_id,
       i.product_id, i.quantity, i.unit_price, i.discount, i.line_total
FROM sales_transactions t JOIN transaction_items i ON t.transaction_id = i.transaction_id
WHERE t.transaction_date >= TIMESTAMP '2026-01-30 00:00:00'
"""

ENRICHED_SALES_SQL = f"""
SELECT l.transaction_id, l.customer_id, l.transaction_date, l.payment_method, l.store_id, l.product_id,
       l.quantity, l.unit_price, l.discount, l.line_total,
       p.product_name, p.category, p.subcategory, p.brand,
       c.first_name, c.last_name, c.email, c.segment
FROM ({RECENT_SALES_LINES_SQL}) l
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN customer_dim c ON l.customer_id = c.customer_id
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(line_total) AS DECIMAL(18,2)) AS total_sales,
       count(transaction_id) AS transaction_count,
       {half_up_mean('quantity', units=1, type_='DECIMAL(10,2)')} AS avg_quantity_per_transaction
FROM ({ENRICHED_SALES_SQL}) e GROUP BY category
"""

SALES_BY_SEGMENT_SQL = f"""
SELECT segment, CAST(sum(line_total) AS DECIMAL(18,2)) AS total_sales,
       count(transaction_id) AS transaction_count,
       {half_up_mean('line_total')} AS avg_transaction_value
FROM ({ENRICHED_SALES_SQL}) e GROUP BY segment
"""

SALES_BY_DATE_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, CAST(sum(line_total) AS DECIMAL(18,2)) AS total_sales,
       count(transaction_id) AS transaction_count
FROM ({ENRICHED_SALES_SQL}) e GROUP BY CAST(transaction_date AS DATE)
"""

CUSTOMER_PURCHASE_FREQUENCY_SQL = f"""
SELECT customer_id, first_name, last_name, email, count(transaction_id) AS transaction_count,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_spent,
       {half_up_mean('line_total')} AS avg_transaction_value
FROM ({ENRICHED_SALES_SQL}) e GROUP BY customer_id, first_name, last_name, email
"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER)
         AS position, category, total_sales, transaction_count, avg_quantity_per_transaction
FROM ({SALES_BY_CATEGORY_SQL}) s
"""

ORDERED_SALES_REPORTS_SQL = f"""
WITH r AS (
  SELECT 'segment' AS report, segment AS label, transaction_count AS n, total_sales AS total FROM ({SALES_BY_SEGMENT_SQL}) s
  UNION ALL
  SELECT 'date', CAST(transaction_date AS VARCHAR), transaction_count, total_sales FROM ({SALES_BY_DATE_SQL}) d
  UNION ALL
  SELECT 'customer', customer_id, transaction_count, total_spent FROM ({CUSTOMER_PURCHASE_FREQUENCY_SQL}) c
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY CASE WHEN report <> 'date' THEN total END DESC NULLS LAST, label NULLS LAST),
       label, n, total
FROM r
"""
