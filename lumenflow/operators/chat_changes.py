"""Bulk chat changes: a log of requests applied to the chat tables in ``seq`` order.

The chat server applied these one request at a time; here each kind of
change is a set operation over the whole request log that returns the new
rows (or new tables) plus a decision per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.operators.chat import authorize_admins, requests_of
from lumenflow.operators.ordered import first_claims
from lumenflow.operators.positions import global_position


def _ids(accounts: DataFrame, name: str = "user_id") -> DataFrame:
    return accounts.select(F.col("id").alias(name))


def signup_claims(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every signup with its fields and ``open``: complete, and its username not an existing account's."""
    signups = requests_of(requests, "register").select(
        "seq", "received_at", F.col("p.username").alias("username"), F.col("p.email").alias("email"),
        F.col("p.password").alias("password"), F.col("p.firstName").alias("first_name"),
        F.col("p.lastName").alias("last_name"),
    )
    missing = F.col("username").isNull() | (F.col("username") == "") | F.col("email").isNull() | (F.col("email") == "")
    taken_names = accounts.select(F.col("username"), F.lit(True).alias("_name_exists")).distinct()
    return signups.withColumn("_missing", missing).join(taken_names, "username", "left").withColumn(
        "open", ~F.col("_missing") & F.col("_name_exists").isNull())


def decide_signups(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    """``signup_claims`` with a decision, given the ``seq`` values accepted, and the reason of a rejection."""
    decided = claims.join(accepted.select("seq").withColumn("_accepted", F.lit(True)), "seq", "left")
    first_win = decided.where("_accepted").groupBy("username").agg(F.min("seq").alias("_won_at"))
    is_accepted = F.coalesce("_accepted", F.lit(False))
    reason = (
        F.when(F.col("_missing"), "missing_field")
        .when(is_accepted, F.lit(None).cast("string"))
        .when(F.col("_name_exists").isNotNull() | (F.col("_won_at") < F.col("seq")), "username_taken")
        .otherwise("email_taken")
    )
    return decided.join(first_win, "username", "left").select(
        "seq", "username", "email", is_accepted.alias("accepted"), reason.alias("reason"),
        "received_at", "password", "first_name", "last_name",
    )


def register_users(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide every signup: accepted, or rejected with a reason.

    ``missing_field`` when the username or email is NULL or ''; otherwise
    ``username_taken`` when an existing account or an earlier accepted signup
    has the username, else ``email_taken`` likewise (exact comparison).
    """
    claims = signup_claims(requests, accounts)
    free = claims.where("open").join(accounts.select("email"), "email", "left_anti")
    return decide_signups(claims, first_claims(free, "seq", ["username", "email"]))


def new_accounts(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accepted signups as account rows (status ``online``), ids after the current maximum."""
    accepted = decisions.where("accepted")
    base = accounts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = global_position(accepted, [F.col("seq").asc()], "_n", "bigint")
    return numbered.select(
        (base + F.col("_n")).cast("bigint").alias("id"), "username", "email", "password", "first_name", "last_name",
        F.lit(None).cast("string").alias("avatar"), F.lit("online").alias("status"),
        F.col("received_at").alias("last_seen"), F.lit(None).cast("string").alias("bio"),
        F.lit(None).cast("string").alias("phone_number"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
    )


def chat_participants(requests: DataFrame) -> DataFrame:
    """Per chat-creation request: invitees plus the creator, without repeats or NULLs."""
    asks = requests_of(requests, "create_chat")
    everyone = F.array_union(F.coalesce(F.col("p.userIds"), F.array().cast("array<bigint>")),
                             F.array(F.col("actor_id")))
    return asks.select("seq", F.explode(F.array_distinct(everyone)).alias("user_id")).where(
        F.col("user_id").isNotNull()
    ).distinct()


def create_chats(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide each chat-creation request.

    Rejected when the creator is NULL or any participant has no account;
    then the chat columns are NULL. Accepted chats are groups only when the
    payload says so; a group gets the payload name and the creator as admin.
    """
    asks = requests_of(requests, "create_chat").select(
        "seq", "actor_id", "received_at", F.coalesce(F.col("p.isGroupChat"), F.lit(False)).alias("_group"),
        F.col("p.chatName").alias("_name"),
    )
    parts = chat_participants(requests)
    known = parts.join(_ids(accounts), "user_id", "left_semi").groupBy("seq").agg(F.count(F.lit(1)).alias("_known"))
    total = parts.groupBy("seq").agg(F.count(F.lit(1)).alias("_total"))
    rows = asks.join(total, "seq", "left").join(known, "seq", "left")
    ok = F.col("actor_id").isNotNull() & (F.coalesce("_known", F.lit(0)) == F.coalesce("_total", F.lit(0)))
    return rows.select(
        "seq", ok.alias("accepted"),
        F.when(ok, F.col("_group")).alias("is_group_chat"),
        F.when(ok & F.col("_group"), F.col("_name")).alias("name"),
        F.when(ok & F.col("_group"), F.col("actor_id")).alias("group_admin_id"),
        F.when(ok, F.col("_total")).cast("bigint").alias("member_count"),
        "received_at",
    )


def created_chat_rows(decisions: DataFrame, participants: DataFrame, chats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New chats and their memberships for accepted requests, inserted together.

    Both come from the same numbered decisions, so a chat exists exactly when
    its members do.
    """
    base = chats.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = global_position(decisions.where("accepted"), [F.col("seq").asc()], "_n", "bigint").withColumn(
        "id", (base + F.col("_n")).cast("bigint")
    )
    new_chats = numbered.select(
        "id", "name", "is_group_chat", "group_admin_id", F.lit(None).cast("bigint").alias("last_message_id"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )
    new_members = participants.join(numbered.select("seq", F.col("id").alias("chat_id")), "seq", "inner").select(
        "chat_id", "user_id"
    )
    return new_chats, new_members


def accepted_sends(requests: DataFrame, chats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Send requests whose chat and sender exist and whose content is present."""
    sends = requests_of(requests, "send_message").select(
        "seq", "chat_id", F.col("actor_id").alias("sender_id"), F.col("p.content").alias("content"),
        F.col("received_at").alias("created_at"),
    )
    return (
        sends.where(F.col("content").isNotNull())
        .join(chats.select(F.col("id").alias("chat_id")), "chat_id", "left_semi")
        .join(_ids(accounts, "sender_id"), "sender_id", "left_semi")
    )


def append_messages(sends: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New message rows (ids after the current maximum, increasing with seq) and
    the sender's receipt for each."""
    base = messages.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = global_position(sends, [F.col("seq").asc()], "_n", "bigint").withColumn("id", (base + F.col("_n")).cast("bigint"))
    new_messages = numbered.select("id", "content", "sender_id", "chat_id", "created_at",
                                   F.col("created_at").alias("updated_at"))
    new_receipts = numbered.select(F.col("id").alias("message_id"), F.col("sender_id").alias("user_id"),
                                   F.col("created_at").alias("read_at"))
    return new_messages, new_receipts


def last_message_pointer(chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Point each chat at its greatest message id and advance ``updated_at``."""
    latest = messages.groupBy("chat_id").agg(
        F.max("id").alias("last_message_id"), F.max_by("created_at", "id").alias("_created")
    )
    return chats.select(F.col("id").alias("chat_id"), "updated_at").join(latest, "chat_id", "left").select(
        "chat_id", "last_message_id", F.greatest("updated_at", "_created").alias("updated_at")
    )


def fan_out_messages(sends: DataFrame, members: DataFrame) -> DataFrame:
    """Route each accepted message to every member of its chat (sender included if a member)."""
    return sends.select("seq", "chat_id").join(members.select("chat_id", F.col("user_id").alias("recipient_id")),
                                              "chat_id", "inner").select("seq", "chat_id", "recipient_id")


def rename_groups(requests: DataFrame, chats: DataFrame) -> DataFrame:
    """Admin-only renames: the highest-seq accepted rename per chat wins."""
    renames = (
        authorize_admins(requests, chats)
        .where((F.col("kind") == "rename_group") & F.col("accepted"))
        .withColumn("p", F.from_json("payload", "chatId bigint, chatName string"))
        .groupBy("chat_id")
        .agg(F.max_by(F.struct(F.col("p.chatName").alias("n"), F.col("received_at").alias("t")), "seq").alias("r"))
    )
    return chats.select(F.col("id").alias("chat_id"), "name", "updated_at").join(renames, "chat_id", "left").select(
        "chat_id",
        F.when(F.col("r").isNotNull(), F.col("r.n")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("r").isNotNull(), F.greatest("updated_at", "r.t")).otherwise(F.col("updated_at")).alias(
            "updated_at"
        ),
    )


def apply_membership(requests: DataFrame, chats: DataFrame, members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Admin-only adds and removals; the highest-seq command per (chat, user) decides."""
    commands = (
        authorize_admins(requests, chats)
        .where(F.col("kind").isin("add_member", "remove_member") & F.col("accepted"))
        .withColumn("user_id", F.from_json("payload", "chatId bigint, userId bigint")["userId"])
        .where(F.col("user_id").isNotNull())
        .join(_ids(accounts), "user_id", "left_semi")
        .groupBy("chat_id", "user_id")
        .agg(F.max_by("kind", "seq").alias("last_kind"))
    )
    current = members.select("chat_id", "user_id", F.lit(True).alias("_member"))
    merged = current.join(commands, ["chat_id", "user_id"], "full_outer")
    keep = F.when(F.col("last_kind").isNull(), F.col("_member")).otherwise(F.col("last_kind") == "add_member")
    return merged.where(keep).select("chat_id", "user_id").distinct()


def cascade_delete_account(
    accounts: DataFrame, chats: DataFrame, members: DataFrame, messages: DataFrame, receipts: DataFrame, user_id: int
) -> dict[str, DataFrame]:
    """Delete one account with its memberships, sent messages and their receipts.

    Chats are never deleted: an admin pointer to the account and a last-
    message pointer to a deleted message become NULL.
    """
    gone = messages.where(F.col("sender_id") == user_id).select(F.col("id").alias("message_id"))
    kept_messages = messages.where(~F.coalesce(F.col("sender_id") == user_id, F.lit(False)))
    kept_receipts = receipts.where(~F.coalesce(F.col("user_id") == user_id, F.lit(False))).join(
        gone, "message_id", "left_anti"
    )
    pointers = gone.select(F.col("message_id").alias("last_message_id"), F.lit(True).alias("_gone"))
    new_chats = chats.join(pointers, "last_message_id", "left").select(
        "id", "name", "is_group_chat",
        F.when(F.col("group_admin_id") == user_id, F.lit(None).cast("bigint")).otherwise(F.col("group_admin_id")).alias(
            "group_admin_id"
        ),
        F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("last_message_id")).alias(
            "last_message_id"
        ),
        "created_at", "updated_at",
    )
    return {
        "chat_accounts": accounts.where(F.col("id") != user_id),
        "chat_members": members.where(~F.coalesce(F.col("user_id") == user_id, F.lit(False))),
        "chat_messages": kept_messages,
        "message_reads": kept_receipts,
        "chats": new_chats,
    }
