"""Apply a whole chat request log to a chat snapshot.

Each kind of change is applied as a set operation (see ``chat_changes``)
in an order that respects references. Signups and profile updates compete for
emails, so they are decided together in ``seq`` order; then come the new
accounts, profile patches and presence; new chats with their members, renames and
membership commands; then messages, the last-message pointers and the
receipts. Requests can only name ids that existed when they were received,
so applying kinds in this order matches applying the log one request at a
time for every reference the log can make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.operators import chat_changes as changes
from lumenflow.operators.chat import record_receipts, user_presence
from lumenflow.operators.profiles import decide_email_requests, patch_profiles, profile_email_claims
from lumenflow.session import ensure_checkpoint_dir

ACCOUNT_COLUMNS = ["id", "username", "email", "password", "first_name", "last_name", "avatar", "status",
                   "last_seen", "bio", "phone_number", "created_at", "updated_at"]
CHAT_COLUMNS = ["id", "name", "is_group_chat", "group_admin_id", "last_message_id", "created_at", "updated_at"]


def decide_accounts(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions on all signups, and ``seq, accepted`` of all requests that set an email.

    A signup can take an email that an earlier profile update gave up, and the
    other way round.
    """
    signups = changes.signup_claims(requests, accounts)
    # Accounts and signups share one space of holders: ids as text, signups marked by a prefix.
    joining = signups.where("open").select(
        "seq", F.concat(F.lit("signup "), F.col("seq")).alias("actor_id"), F.col("email").alias("target"), "username")
    updates = profile_email_claims(requests, accounts).withColumn("actor_id", F.col("actor_id").cast("string"))
    claims = updates.unionByName(joining, allowMissingColumns=True)
    verdicts = decide_email_requests(claims, accounts.select(F.col("id").cast("string").alias("id"), "email"))
    return changes.decide_signups(signups, verdicts.where("accepted")), verdicts


def replay_requests(
    accounts: DataFrame, chats: DataFrame, members: DataFrame, messages: DataFrame, requests: DataFrame
) -> dict[str, DataFrame]:
    """The six chat tables after applying ``requests``."""
    ensure_checkpoint_dir(requests.sparkSession)
    signups, verdicts = decide_accounts(requests, accounts)
    # Decisions and intermediate tables are read by several later steps:
    # materialize them once instead of recomputing them in every consumer.
    signups = signups.checkpoint()
    accounts1 = accounts.select(*ACCOUNT_COLUMNS).unionByName(changes.new_accounts(signups, accounts)).checkpoint()
    patched = patch_profiles(requests, accounts, verdicts).select(
        "id", *[F.col(c).alias(f"_p_{c}") for c in ["first_name", "last_name", "email", "bio", "phone_number",
                                                     "updated_at"]], F.lit(True).alias("_patched"))
    presence = user_presence(accounts1, requests).select(
        "id", F.col("status").alias("_status"), F.col("last_seen").alias("_seen"))
    accounts2 = accounts1.join(patched, "id", "left").join(presence, "id", "left").select(
        *[
            F.when(F.col("_patched"), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c)
            if c in ("first_name", "last_name", "email", "bio", "phone_number", "updated_at")
            else F.coalesce(F.col("_status"), F.col("status")).alias("status") if c == "status"
            else F.coalesce(F.col("_seen"), F.col("last_seen")).alias("last_seen") if c == "last_seen"
            else F.col(c)
            for c in ACCOUNT_COLUMNS
        ]
    )

    created = changes.create_chats(requests, accounts1).checkpoint()
    new_chats, new_members = changes.created_chat_rows(created, changes.chat_participants(requests), chats)
    chats1 = chats.select(*CHAT_COLUMNS).unionByName(new_chats).checkpoint()
    members1 = changes.apply_membership(requests, chats1, members.unionByName(new_members), accounts1)
    renamed = changes.rename_groups(requests, chats1).select(
        F.col("chat_id").alias("id"), F.col("name").alias("_name"), F.col("updated_at").alias("_renamed_at"))

    sends = changes.accepted_sends(requests, chats1, accounts1)
    new_messages, _ = changes.append_messages(sends, messages)
    messages1 = messages.select(*new_messages.columns).unionByName(new_messages).checkpoint()
    pointers = changes.last_message_pointer(
        chats1.join(renamed, "id").select("id", F.col("_renamed_at").alias("updated_at")), messages1
    ).select(F.col("chat_id").alias("id"), F.col("last_message_id").alias("_last"), F.col("updated_at").alias("_at"))
    chats2 = chats1.join(renamed, "id").join(pointers, "id").select(
        "id", F.col("_name").alias("name"), "is_group_chat", "group_admin_id",
        F.coalesce("_last", "last_message_id").alias("last_message_id"), "created_at",
        F.col("_at").alias("updated_at"),
    )
    receipts = record_receipts(messages1, accounts1, requests)
    return {
        "chat_accounts": accounts2,
        "chats": chats2,
        "chat_members": members1,
        "chat_messages": messages1,
        "message_reads": receipts,
        "signup_decisions": signups.select("seq", "username", "email", "accepted", "reason"),
    }
