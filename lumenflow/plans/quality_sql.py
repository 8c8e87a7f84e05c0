"""DuckDB statements restating the data quality results (run instant 2026-03-01 12:00:00)."""

from __future__ import annotations


def _beyond_first(table: str, cols: str, nulls: bool) -> str:
    null_part = f" + (SELECT count(*) FROM {table} WHERE {' OR '.join(c + ' IS NULL' for c in cols.split(', '))})" \
        if nulls else ""
    not_null = " AND ".join(c + " IS NOT NULL" for c in cols.split(", "))
    return (f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {not_null} "
            f"GROUP BY {cols}) g){null_part}")


def _missing(table: str, col: str, ref: str, ref_col: str) -> str:
    return (f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {ref_col} FROM {ref} WHERE {ref_col} IS NOT NULL))")


_RULES = [
    ("customer_dim", "customer_id_key", _beyond_first("customer_dim", "customer_id", True)),
    ("chat_accounts", "id_key", _beyond_first("chat_accounts", "id", True)),
    ("chat_accounts", "username_unique", _beyond_first("chat_accounts", "username", False)),
    ("chat_accounts", "email_unique", _beyond_first("chat_accounts", "email", False)),
    ("chat_accounts", "required",
     "(SELECT count(*) FROM chat_accounts WHERE username IS NULL OR email IS NULL OR password IS NULL)"),
    ("chat_members", "pair_key", _beyond_first("chat_members", "chat_id, user_id", False)),
    ("chat_members", "chat_fk", _missing("chat_members", "chat_id", "chats", "id")),
    ("chat_members", "user_fk", _missing("chat_members", "user_id", "chat_accounts", "id")),
    ("chat_messages", "content_required", "(SELECT count(*) FROM chat_messages WHERE content IS NULL)"),
    ("chat_messages", "sender_fk", _missing("chat_messages", "sender_id", "chat_accounts", "id")),
    ("chat_messages", "chat_fk", _missing("chat_messages", "chat_id", "chats", "id")),
    ("chats", "admin_fk", _missing("chats", "group_admin_id", "chat_accounts", "id")),
    ("chats", "last_message_fk", _missing("chats", "last_message_id", "chat_messages", "id")),
]

CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST({expr} AS BIGINT) AS violations" for t, r, expr in _RULES
)

_AS_OF = "TIMESTAMP '2026-03-01 12:00:00'"

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, max({col}) AS latest, count(*) AS row_count, "
    f"CAST(CASE WHEN max({col}) IS NULL THEN NULL ELSE "
    f"trunc(epoch_us({_AS_OF} - max({col})) / 60000000.0) END AS BIGINT) AS age_minutes FROM {src}"
    for name, col, src in [
        ("customer_db", "updated_at", "customer_db"),
        ("crm", "last_modified", "(SELECT * FROM landed_objects WHERE source_system = 'crm')"),
        ("file", "last_modified", "(SELECT * FROM landed_objects WHERE source_system = 'file')"),
        ("sales_transactions", "transaction_date", "sales_transactions"),
        ("activity_messages", "CAST(\"timestamp\" AT TIME ZONE 'UTC' AS TIMESTAMP)", "activity_messages"),
        ("chat_messages", "created_at", "chat_messages"),
    ]
)

ORACLES = {
    "constraint_audit": CONSTRAINT_AUDIT_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
}
