"""Warehouse schemas, tables and views as Spark SQL DDL over Parquet.

Four schemas (staging, warehouse, analytics, events) with 17 tables and the
customer-360 and monthly-trend views, plus the six chat tables. Keys are
declared in comments only: Parquet does not enforce them, and the
constraint audit counts violations instead.
"""

from __future__ import annotations

AUDIT = "etl_execution_id STRING, etl_timestamp TIMESTAMP_NTZ"

TABLES = {
    "staging": {
        "customer_data": "customer_id STRING, first_name STRING, last_name STRING, email STRING, phone STRING, "
                         "street STRING, city STRING, state STRING, postal_code STRING, country STRING, "
                         "full_name STRING, source STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
                         + AUDIT,
        "sales_transactions": "transaction_id STRING, customer_id STRING, transaction_date TIMESTAMP_NTZ, "
                              "total_amount DECIMAL(18,2), payment_method STRING, store_id STRING, " + AUDIT,
        "sales_transaction_items": "transaction_id STRING, product_id STRING, quantity INT, unit_price DECIMAL(18,2), "
                                   "discount DECIMAL(18,2), line_total DECIMAL(18,2), " + AUDIT,
        "products": "product_id STRING, product_name STRING, description STRING, category STRING, subcategory STRING, "
                    "brand STRING, supplier_id STRING, cost_price DECIMAL(18,2), retail_price DECIMAL(18,2), "
                    "sku STRING, " + AUDIT,
    },
    "warehouse": {
        "dim_customer": "customer_id STRING, first_name STRING, last_name STRING, email STRING, phone STRING, "
                        "street STRING, city STRING, state STRING, postal_code STRING, country STRING, "
                        "full_name STRING, segment STRING, source STRING, created_at TIMESTAMP_NTZ, "
                        "updated_at TIMESTAMP_NTZ, " + AUDIT,
        "dim_product": "product_id STRING, product_name STRING, description STRING, category STRING, "
                       "subcategory STRING, brand STRING, supplier_id STRING, cost_price DECIMAL(18,2), "
                       "retail_price DECIMAL(18,2), sku STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
                       + AUDIT,
        "dim_store": "store_id STRING, store_name STRING, address STRING, city STRING, state STRING, "
                     "postal_code STRING, country STRING, phone STRING, manager_id STRING, open_date DATE, " + AUDIT,
        "dim_date": "date_key INT, date_actual DATE, year INT, quarter INT, month INT, month_name STRING, day INT, "
                    "day_of_week INT, day_name STRING, week_of_year INT, is_weekend BOOLEAN, is_holiday BOOLEAN, "
                    "holiday_name STRING",
        "fact_sales": "sales_key BIGINT, transaction_id STRING, customer_id STRING, product_id STRING, "
                      "store_id STRING, date_key INT, transaction_date TIMESTAMP_NTZ, quantity INT, "
                      "unit_price DECIMAL(18,2), discount DECIMAL(18,2), line_total DECIMAL(18,2), "
                      "payment_method STRING, " + AUDIT,
    },
    "analytics": {
        "sales_by_category": "category STRING, total_sales DECIMAL(18,2), transaction_count BIGINT, "
                             "avg_quantity_per_transaction DECIMAL(10,2), " + AUDIT,
        "sales_by_segment": "segment STRING, total_sales DECIMAL(18,2), transaction_count BIGINT, "
                            "avg_transaction_value DECIMAL(18,2), " + AUDIT,
        "sales_by_date": "transaction_date DATE, total_sales DECIMAL(18,2), transaction_count BIGINT, " + AUDIT,
        "customer_purchase_frequency": "customer_id STRING, first_name STRING, last_name STRING, email STRING, "
                                       "transaction_count BIGINT, total_spent DECIMAL(18,2), "
                                       "avg_transaction_value DECIMAL(18,2), " + AUDIT,
        "product_performance": "product_id STRING, product_name STRING, category STRING, quantity_sold BIGINT, "
                               "total_revenue DECIMAL(18,2), total_profit DECIMAL(18,2), "
                               "profit_margin DECIMAL(10,4), " + AUDIT,
    },
    "events": {
        "user_activity_events": "event_id STRING, user_id STRING, session_id STRING, event_type STRING, page STRING, "
                                "product_id STRING, category_id STRING, timestamp TIMESTAMP_NTZ, device STRING, "
                                "browser STRING, ip_address STRING, country STRING, city STRING, "
                                "processed_at TIMESTAMP_NTZ",
        "active_users_by_window": "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, event_type STRING, "
                                  "active_users BIGINT, processed_at TIMESTAMP_NTZ",
        "page_views_by_window": "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, page STRING, "
                                "view_count BIGINT, processed_at TIMESTAMP_NTZ",
    },
    "chat": {
        "users": "id BIGINT, username STRING, email STRING, password STRING, first_name STRING, last_name STRING, "
                 "avatar STRING, status STRING, last_seen TIMESTAMP_NTZ, bio STRING, phone_number STRING, "
                 "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
        "chats": "id BIGINT, name STRING, is_group_chat BOOLEAN, group_admin_id BIGINT, last_message_id BIGINT, "
                 "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
        "chat_users": "chat_id BIGINT, user_id BIGINT",
        "messages": "id BIGINT, content STRING, sender_id BIGINT, chat_id BIGINT, created_at TIMESTAMP_NTZ, "
                    "updated_at TIMESTAMP_NTZ",
        "message_reads": "message_id BIGINT, user_id BIGINT, read_at TIMESTAMP_NTZ",
        "session": "sid STRING, sess STRING, expire TIMESTAMP_NTZ",
    },
}

# Facts are stored by day, so a day can be replaced without touching the others.
PARTITIONS = {"fact_sales": "date_key"}


# The two warehouse views, over the warehouse schema's tables ({w} is its name).
# Purchases are totalled per customer before the customer's own columns join.
CUSTOMER_360_VIEW = """
WITH purchases AS (
  SELECT customer_id,
         count(DISTINCT transaction_id) AS transactions, count(DISTINCT category) AS categories,
         sum(line_total) AS spent, avg(line_total) AS mean_line,
         min(transaction_date) AS first_date, max(transaction_date) AS last_date
  FROM {w}.fact_sales LEFT JOIN (SELECT product_id, category FROM {w}.dim_product) USING (product_id)
  GROUP BY customer_id
)
SELECT customer_id, first_name, last_name, email, phone, city, state, country,
       coalesce(transactions, 0) AS total_transactions,
       CAST(spent AS DECIMAL(18,2)) AS total_spent,
       CAST(round(mean_line, 2) AS DECIMAL(18,2)) AS avg_transaction_value,
       first_date AS first_purchase_date, last_date AS last_purchase_date,
       datediff(last_date, first_date) AS customer_lifetime_days,
       coalesce(categories, 0) AS categories_purchased
FROM {w}.dim_customer LEFT JOIN purchases USING (customer_id)
"""

# Lines are added up per purchase first; months then count purchases and buyers.
SALES_TREND_VIEW = """
WITH purchases AS (
  SELECT date_key, transaction_id, customer_id, sum(line_total) AS amount
  FROM {w}.fact_sales GROUP BY ALL
), months AS (
  SELECT year, quarter, month, month_name, sum(amount) AS amount,
         count(DISTINCT transaction_id) AS purchases, count(DISTINCT customer_id) AS buyers
  FROM purchases JOIN {w}.dim_date USING (date_key) GROUP BY ALL
)
SELECT year, quarter, month, month_name, CAST(amount AS DECIMAL(18,2)) AS total_sales,
       purchases AS transaction_count, buyers AS customer_count,
       CAST(round(try_divide(amount, purchases), 2) AS DECIMAL(18,2)) AS avg_transaction_value
FROM months
"""
