"""Data quality: constraint audits, quality scores, source freshness.

Plain Parquet does not enforce keys, uniqueness or references, so these jobs
count violations instead. Each rule is one aggregate or anti join; all rules
are unioned into one small result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.common import ntz_literal, utc_wall
from lumenflow.functions.text import full_name


def _beyond_first(df: DataFrame, cols: list[str], null_rows: bool) -> DataFrame:
    """Rows beyond the first per key (non-NULL keys), plus NULL-key rows when asked."""
    key_ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    extras = df.where(key_ok).groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    total = extras.agg(F.sum("_extra").alias("v"))
    if null_rows:
        nulls = df.where(~key_ok).agg(F.count(F.lit(1)).alias("n"))
        return total.select(F.col("v")).unionByName(nulls.select(F.col("n").alias("v")))
    return total


def _sum_rule(table: str, rule: str, parts: DataFrame) -> DataFrame:
    return parts.agg(F.sum(F.coalesce("v", F.lit(0))).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )


def _missing_refs(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    keys = ref.select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull())
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti").agg(F.count(F.lit(1)).alias("v"))


def constraint_audit(
    customer_dim: DataFrame, accounts: DataFrame, chats: DataFrame, members: DataFrame, messages: DataFrame
) -> DataFrame:
    """One row per declared rule with its violation count (0 when clean)."""
    rules = [
        _sum_rule("customer_dim", "customer_id_key", _beyond_first(customer_dim, ["customer_id"], True)),
        _sum_rule("chat_accounts", "id_key", _beyond_first(accounts, ["id"], True)),
        _sum_rule("chat_accounts", "username_unique", _beyond_first(accounts, ["username"], False)),
        _sum_rule("chat_accounts", "email_unique", _beyond_first(accounts, ["email"], False)),
        _sum_rule("chat_accounts", "required", accounts.agg(
            F.count_if(F.col("username").isNull() | F.col("email").isNull() | F.col("password").isNull()).alias("v"))),
        _sum_rule("chat_members", "pair_key", _beyond_first(members, ["chat_id", "user_id"], False)),
        _sum_rule("chat_members", "chat_fk", _missing_refs(members, "chat_id", chats, "id")),
        _sum_rule("chat_members", "user_fk", _missing_refs(members, "user_id", accounts, "id")),
        _sum_rule("chat_messages", "content_required", messages.agg(F.count_if(F.col("content").isNull()).alias("v"))),
        _sum_rule("chat_messages", "sender_fk", _missing_refs(messages, "sender_id", accounts, "id")),
        _sum_rule("chat_messages", "chat_fk", _missing_refs(messages, "chat_id", chats, "id")),
        _sum_rule("chats", "admin_fk", _missing_refs(chats, "group_admin_id", accounts, "id")),
        _sum_rule("chats", "last_message_fk", _missing_refs(chats, "last_message_id", messages, "id")),
    ]
    return reduce(DataFrame.unionByName, rules)


# Email shape: one '@', a non-empty local part, a dotted domain, no white space.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def customer_quality_scores(dim: DataFrame, as_of: str, fresh_days: int = 365) -> DataFrame:
    """Five 0-100 scores (share of passing rows) and the count of failing rows.

    One aggregate computes every rule's pass count in a single scan; the
    five results are then unpivoted to rows.
    """
    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    rules = {
        "completeness": filled("email") & filled("phone") & filled("postal_code"),
        "accuracy": F.col("email") == F.lower(F.trim(F.col("email"))),
        "consistency": F.col("full_name") == full_name("first_name", "last_name"),
        "timeliness": (F.col("updated_at") <= ntz_literal(as_of))
        & (F.col("updated_at") >= ntz_literal(as_of) - F.expr(f"INTERVAL {int(fresh_days)} DAYS")),
        "validity": F.col("email").rlike(EMAIL_PATTERN),
    }
    agg = dim.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()],
    )
    rows = agg.select(
        "n", F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), F.col(k).alias("passing")) for k in rules]))
        .alias("r")
    )
    score = F.when(F.col("n") > 0, F.round(F.col("r.passing").cast("decimal(20,0)") * 100 / F.col("n").cast(
        "decimal(20,0)"), 2))
    return rows.select(
        F.col("r.dimension").alias("dimension"), score.cast("decimal(5,2)").alias("score"),
        (F.col("n") - F.col("r.passing")).cast("bigint").alias("issues"),
    )


def freshness(source: str, df: DataFrame, latest: Column, as_of: str) -> DataFrame:
    """One row: the source's latest change time, row count and whole minutes to ``as_of``."""
    agg = df.agg(F.max(latest).alias("latest"), F.count(F.lit(1)).alias("row_count"))
    age = F.timestamp_diff("MINUTE", F.col("latest"), ntz_literal(as_of))
    return agg.select(F.lit(source).alias("source"), "latest", F.col("row_count").cast("bigint"),
                      age.cast("bigint").alias("age_minutes"))


def source_freshness(
    customer_db: DataFrame, objects: DataFrame, transactions: DataFrame, messages: DataFrame,
    chat_messages: DataFrame, as_of: str,
) -> DataFrame:
    parts = [
        freshness("customer_db", customer_db, F.col("updated_at"), as_of),
        freshness("crm", objects.where(F.col("source_system") == "crm"), F.col("last_modified"), as_of),
        freshness("file", objects.where(F.col("source_system") == "file"), F.col("last_modified"), as_of),
        freshness("sales_transactions", transactions, F.col("transaction_date"), as_of),
        freshness("activity_messages", messages, utc_wall("timestamp"), as_of),
        freshness("chat_messages", chat_messages, F.col("created_at"), as_of),
    ]
    return reduce(DataFrame.unionByName, parts)
