"""Chat read models and bulk changes over the chat tables and request log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.operators import chat as ops
from lumenflow.operators import chat_changes as changes
from lumenflow.publishing import publication
from lumenflow.session import cut_lineage
from lumenflow.sinks import publish_snapshot
from lumenflow.sources.tables import read_table

SEARCH_TERM = "Ka"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return ops.record_receipts(
        _t(spark, root, "chat_messages"), _t(spark, root, "chat_accounts"), _t(spark, root, "chat_requests")
    )


def record_receipts(spark: SparkSession, root: str) -> DataFrame:
    return _receipts(spark, root)


def user_chats(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_chats(_t(spark, root, "chats"), _t(spark, root, "chat_members"))


def chat_roster(spark: SparkSession, root: str) -> DataFrame:
    return ops.chat_roster(_t(spark, root, "chats"), _t(spark, root, "chat_members"), _t(spark, root, "chat_accounts"))


def message_receipts(spark: SparkSession, root: str) -> DataFrame:
    return ops.message_receipts(_t(spark, root, "chat_messages"), _t(spark, root, "chat_accounts"),
                                _receipts(spark, root))


def chat_inbox(spark: SparkSession, root: str) -> DataFrame:
    return ops.chat_inbox(
        _t(spark, root, "chats"), _t(spark, root, "chat_members"), _t(spark, root, "chat_accounts"),
        _t(spark, root, "chat_messages"), _receipts(spark, root),
    )


def message_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.message_history(_t(spark, root, "chat_messages"), _t(spark, root, "chat_accounts"),
                               _receipts(spark, root))


def chat_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.chat_labels(chat_inbox(spark, root), _t(spark, root, "chat_members"), _t(spark, root, "chat_accounts"))


def search_chats(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    return ops.search_chats(_t(spark, root, "chats"), _t(spark, root, "chat_members"),
                            _t(spark, root, "chat_accounts"), term)


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    return ops.lookup_users(_t(spark, root, "chat_requests"), _t(spark, root, "chat_accounts"))


def user_presence(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_presence(_t(spark, root, "chat_accounts"), _t(spark, root, "chat_requests"))


def authorize_history_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.authorize_members(_t(spark, root, "chat_requests"), _t(spark, root, "chat_members"))


def authorize_admin_commands(spark: SparkSession, root: str) -> DataFrame:
    return ops.authorize_admins(_t(spark, root, "chat_requests"), _t(spark, root, "chats")).select(
        "seq", "kind", "chat_id", "actor_id", "accepted"
    )


def register_users(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Decide every signup and write the accounts with the accepted ones; returns the decisions."""
    accounts = _t(spark, root, "chat_accounts")
    decisions = cut_lineage(changes.register_users(_t(spark, root, "chat_requests"), accounts))
    added = changes.new_accounts(decisions, accounts)
    publish_snapshot(spark, root, "register_users", {"chat_accounts": accounts.select(*added.columns).unionByName(added)}, out_root)
    return decisions.select("seq", "username", "email", "accepted", "reason")


def chat_participants(spark: SparkSession, root: str) -> DataFrame:
    return changes.chat_participants(_t(spark, root, "chat_requests"))


def create_chats(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Decide every chat creation and write the chats and members with the accepted ones; returns the decisions."""
    requests, chats, members = (_t(spark, root, name) for name in ("chat_requests", "chats", "chat_members"))
    decisions = cut_lineage(changes.create_chats(requests, _t(spark, root, "chat_accounts")))
    new_chats, new_members = changes.created_chat_rows(decisions, changes.chat_participants(requests), chats)
    tables = {
        "chats": chats.select(*new_chats.columns).unionByName(new_chats),
        "chat_members": members.select(*new_members.columns).unionByName(new_members),
    }
    publish_snapshot(spark, root, "create_chats", tables, out_root)
    return decisions.drop("received_at")


def _sends(spark: SparkSession, root: str) -> DataFrame:
    return changes.accepted_sends(_t(spark, root, "chat_requests"), _t(spark, root, "chats"),
                                  _t(spark, root, "chat_accounts"))


def append_messages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the messages with the accepted new ones, all receipts and the chats' last messages; returns the new ones."""
    messages, chats = _t(spark, root, "chat_messages"), _t(spark, root, "chats")
    sends = cut_lineage(_sends(spark, root))
    added, receipts = changes.append_messages(sends, messages)
    with publication(spark, root, "append_messages", "append_messages", out_root) as run:
        written = run.write("chat_messages", messages.select(*added.columns).unionByName(added))
        run.write("message_reads", _receipts(spark, root).unionByName(receipts))
        run.write("last_messages", changes.last_message_pointer(chats, written))
    return sends.select("seq", "chat_id", "sender_id", "content", "created_at")


def message_fan_out(spark: SparkSession, root: str) -> DataFrame:
    return changes.fan_out_messages(_sends(spark, root), _t(spark, root, "chat_members"))


def last_message_pointer(spark: SparkSession, root: str) -> DataFrame:
    return changes.last_message_pointer(_t(spark, root, "chats"), _t(spark, root, "chat_messages"))


def rename_groups(spark: SparkSession, root: str) -> DataFrame:
    return changes.rename_groups(_t(spark, root, "chat_requests"), _t(spark, root, "chats"))


def apply_membership(spark: SparkSession, root: str) -> DataFrame:
    return changes.apply_membership(_t(spark, root, "chat_requests"), _t(spark, root, "chats"),
                                    _t(spark, root, "chat_members"), _t(spark, root, "chat_accounts"))


def cascade_delete(spark: SparkSession, root: str, account_id: int = 1, out_root: str | None = None) -> DataFrame:
    """Delete one account and its dependents and write all tables without them; returns the chats after the delete."""
    tables = changes.cascade_delete_account(
        _t(spark, root, "chat_accounts"), _t(spark, root, "chats"), _t(spark, root, "chat_members"),
        _t(spark, root, "chat_messages"), _receipts(spark, root), account_id,
    )
    written = publish_snapshot(spark, root, "cascade_delete", tables, out_root)
    return written["chats"].select(F.col("id").alias("chat_id"), "group_admin_id", "last_message_id")


def patch_profiles(spark: SparkSession, root: str) -> DataFrame:
    from lumenflow.operators.profiles import patch_profiles as patch

    return patch(_t(spark, root, "chat_requests"), _t(spark, root, "chat_accounts"))


def chat_state_replay(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the whole request log and publish the new chat tables.

    Tables are written into a new snapshot folder under the last applied
    ``seq``. Only after every table is written is the inventory (table, rows,
    counted from the written files) written as the snapshot's ``_manifest``:
    readers treat a snapshot without a manifest as incomplete, which gives
    the six tables one publication point without a cross-table transaction.
    """
    from lumenflow.operators.chat_replay import replay_requests
    from lumenflow.session import folder_name, warehouse_root

    requests = _t(spark, root, "chat_requests")
    tables = replay_requests(
        _t(spark, root, "chat_accounts"), _t(spark, root, "chats"), _t(spark, root, "chat_members"),
        _t(spark, root, "chat_messages"), requests,
    )
    last_seq = requests.agg(F.max("seq")).first()[0]
    # Each run has a folder of its own, so a rerun never touches a finished snapshot.
    run = f"upto_seq={last_seq}/run={uuid.uuid4().hex}"
    out = f"{(out_root or warehouse_root(spark) + '/lumenflow').rstrip('/')}/chat/{folder_name(root)}/{run}"
    inventory = None
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    for name in tables:
        counted = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        inventory = counted if inventory is None else inventory.unionByName(counted)
    inventory.coalesce(1).write.mode("overwrite").parquet(f"{out}/_manifest")
    return spark.read.parquet(f"{out}/_manifest")


def chat_unread_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per membership: messages in the chat and how many the member has not read."""
    return ops.unread_counts(_t(spark, root, "chat_members"), _t(spark, root, "chat_messages"),
                             _receipts(spark, root))


def chat_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per chat and day: messages, distinct senders and receipts."""
    return ops.chat_activity_by_day(_t(spark, root, "chat_messages"), _receipts(spark, root))
