"""Declared schemas of the raw inputs and the published tables.

Inputs are read with these schemas rather than inferred, so identifiers,
phones and postal codes always stay text and money stays exact.
"""

from __future__ import annotations


def _schema(ddl: str) -> str:
    # Kept as DDL text: readers accept it directly and no session is needed at import.
    return ddl


RAW_SCHEMAS: dict[str, str] = {
    "customer_db": _schema(
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "address string, city string, state string, postal_code string, country string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "landed_objects": _schema(
        "object_key string, source_system string, last_modified timestamp_ntz, size_bytes bigint, body string"
    ),
    "customer_dim": _schema(
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "street string, city string, state string, postal_code string, country string, full_name string, "
        "segment string, source string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "etl_execution_id string, etl_timestamp timestamp_ntz"
    ),
    "products": _schema(
        "product_id string, product_name string, description string, category string, subcategory string, "
        "brand string, supplier_id string, cost_price decimal(18,2), retail_price decimal(18,2), sku string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, etl_execution_id string, etl_timestamp timestamp_ntz"
    ),
    "product_extract": _schema(
        "product_id string, product_name string, description string, category string, subcategory string, "
        "brand string, supplier_id string, cost_price decimal(18,2), retail_price decimal(18,2), sku string, "
        "updated_at timestamp_ntz"
    ),
    "sales_transactions": _schema(
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, "
        "total_amount decimal(18,2), payment_method string, store_id string"
    ),
    "transaction_items": _schema(
        "transaction_id string, product_id string, quantity int, unit_price decimal(18,2), "
        "discount decimal(18,2), line_total decimal(18,2)"
    ),
    "activity_messages": _schema(
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    ),
    "chat_accounts": _schema(
        "id bigint, username string, email string, password string, first_name string, last_name string, "
        "avatar string, status string, last_seen timestamp_ntz, bio string, phone_number string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "chats": _schema(
        "id bigint, name string, is_group_chat boolean, group_admin_id bigint, last_message_id bigint, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "chat_members": _schema("chat_id bigint, user_id bigint"),
    "chat_messages": _schema(
        "id bigint, content string, sender_id bigint, chat_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "chat_requests": _schema(
        "seq bigint, received_at timestamp_ntz, sid string, kind string, actor_id bigint, chat_id bigint, "
        "message_id bigint, target_user_id bigint, payload string"
    ),
    "store_dim": _schema(
        "store_id string, store_name string, address string, city string, state string, postal_code string, "
        "country string, phone string, manager_id string, open_date date, "
        "etl_execution_id string, etl_timestamp timestamp_ntz"
    ),
    "store_extract": _schema(
        "store_id string, store_name string, address string, city string, state string, postal_code string, "
        "country string, phone string, manager_id string, open_date date, updated_at timestamp_ntz"
    ),
    "job_runs": _schema(
        "run_id bigint, pipeline string, status string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "records_processed bigint, bytes_processed bigint, error string"
    ),
}

# The 13 fields of an activity event as producers write them.
EVENT_FIELDS = [
    "event_id", "user_id", "session_id", "event_type", "page", "product_id", "category_id",
    "timestamp", "device", "browser", "ip_address", "country", "city",
]

# Common customer columns shared by the three customer extracts.
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "street", "city", "state",
    "postal_code", "country", "created_at", "updated_at",
]

CUSTOMER_DIM_COLUMNS = [part.strip().split(" ")[0] for part in RAW_SCHEMAS["customer_dim"].split(",")]
