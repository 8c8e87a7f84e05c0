"""Chat read models for every viewer at once: rosters, receipts, inboxes, history.

The chat server answered these per request with a query per chat; here each
is one plan over whole tables. Child tables (members, receipts) are
aggregated per chat or message before they meet the wider rows, so no join
multiplies members by receipts, and per-viewer results never build a
viewer-by-member cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.text import contains_ignore_case, strip_unicode
from lumenflow.operators.positions import position_within

PUBLIC_ACCOUNT_COLUMNS = [
    "id", "username", "email", "first_name", "last_name", "avatar", "status", "bio", "phone_number",
]

PAYLOAD_SCHEMAS = {
    "mark_read": "messageId bigint, userId bigint",
    "send_message": "chatId bigint, content string",
    "update_profile": "firstName string, lastName string, email string, bio string, phoneNumber string",
    "register": "username string, email string, password string, firstName string, lastName string",
    "create_chat": "userIds array<bigint>, isGroupChat boolean, chatName string",
    "rename_group": "chatId bigint, chatName string",
    "add_member": "chatId bigint, userId bigint",
    "remove_member": "chatId bigint, userId bigint",
}


def requests_of(requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds with their JSON payload parsed as ``p``."""
    schema = PAYLOAD_SCHEMAS.get(kinds[0])
    selected = requests.where(F.col("kind").isin(*kinds))
    if schema is None:
        return selected
    return selected.withColumn("p", F.from_json("payload", schema))


def user_chats(chats: DataFrame, members: DataFrame) -> DataFrame:
    """Every membership whose chat exists, with the chat's columns."""
    c = chats.select(
        F.col("id").alias("chat_id"), "name", "is_group_chat", "group_admin_id", "updated_at"
    )
    return members.select("user_id", "chat_id").join(c, "chat_id", "inner").select(
        "user_id", "chat_id", "name", "is_group_chat", "group_admin_id", "updated_at"
    )


def _members_with_accounts(members: DataFrame, accounts: DataFrame) -> DataFrame:
    return members.select("chat_id", "user_id").join(
        accounts.select(F.col("id").alias("user_id"), "username", "first_name", "last_name"), "user_id", "inner"
    )


def member_counts(chats: DataFrame, members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per chat: members that have an account (0 when none)."""
    counts = _members_with_accounts(members, accounts).groupBy("chat_id").agg(F.count(F.lit(1)).alias("member_count"))
    return chats.select(F.col("id").alias("chat_id")).join(counts, "chat_id", "left").select(
        "chat_id", F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count")
    )


def chat_roster(chats: DataFrame, members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per chat: member count and the id-sorted members with username and role."""
    c = chats.select(F.col("id").alias("chat_id"), "is_group_chat", "group_admin_id")
    role = F.when(F.col("is_group_chat") & (F.col("user_id") == F.col("group_admin_id")), "Admin").otherwise("Member")
    entries = _members_with_accounts(members, accounts).join(c, "chat_id", "inner").select(
        "chat_id", F.struct(F.col("user_id").alias("id"), "username", role.alias("role")).alias("m")
    )
    rosters = entries.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("member_count"), F.sort_array(F.collect_list("m")).alias("members")
    )
    empty = F.array().cast("array<struct<id:bigint,username:string,role:string>>")
    return c.select("chat_id").join(rosters, "chat_id", "left").select(
        "chat_id",
        F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count"),
        F.coalesce("members", empty).alias("members"),
    )


def record_receipts(messages: DataFrame, accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Receipts after applying mark-read requests; the first read time is kept.

    Every message holds its sender's receipt at its creation time. A request
    counts when both ids are present and known. Per (message, reader) the
    existing receipt wins, else the lowest-seq request: a ``min_by``
    aggregate, combined map-side, so a hot message is no hot task.
    Re-applying the same requests changes nothing.
    """
    existing = messages.select(
        F.col("id").alias("message_id"), F.col("sender_id").alias("user_id"), F.col("created_at").alias("read_at"),
        F.lit(0).alias("_rank"), F.lit(None).cast("bigint").alias("seq"),
    )
    marks = requests_of(requests, "mark_read").select(
        F.col("p.messageId").alias("message_id"), F.col("p.userId").alias("user_id"),
        F.col("received_at").alias("read_at"), F.lit(1).alias("_rank"), "seq",
    ).where(F.col("message_id").isNotNull() & F.col("user_id").isNotNull())
    marks = marks.join(messages.select(F.col("id").alias("message_id")), "message_id", "left_semi").join(
        accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    both = existing.unionByName(marks)
    first = F.struct("_rank", F.coalesce("seq", F.lit(0)))
    return both.groupBy("message_id", "user_id").agg(F.min_by("read_at", first).alias("read_at"))


def receipt_counts(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("message_id").agg(F.count(F.lit(1)).cast("int").alias("read_count"))


def message_receipts(messages: DataFrame, accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per message: readers (user id, username, read time) by read time then id; [] if none."""
    named = receipts.join(
        accounts.select(F.col("id").alias("user_id"), "username"), "user_id", "left"
    ).select(
        "message_id",
        # NULL read times sort last, as in SQL's default ascending order
        F.struct(F.col("read_at").isNull().alias("_late"), "read_at", "user_id", "username").alias("r"),
    )
    grouped = named.groupBy("message_id").agg(F.sort_array(F.collect_list("r")).alias("rs"))
    read_by = F.transform("rs", lambda r: F.struct(r["user_id"].alias("user_id"), r["username"].alias("username"),
                                                   r["read_at"].alias("read_at")))
    empty = F.array().cast("array<struct<user_id:bigint,username:string,read_at:timestamp_ntz>>")
    joined = messages.select(F.col("id").alias("message_id")).join(
        grouped.select("message_id", read_by.alias("read_by")), "message_id", "left"
    )
    return joined.select(
        "message_id",
        F.coalesce(F.size("read_by"), F.lit(0)).cast("int").alias("read_count"),
        F.coalesce("read_by", empty).alias("read_by"),
    )


def chat_inbox(
    chats: DataFrame, members: DataFrame, accounts: DataFrame, messages: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Every viewer's inbox: one row per membership whose chat exists.

    The last message comes from the chat's pointer when that message exists;
    ``unread`` means the viewer has no receipt for it. ``position`` orders a
    viewer's chats by ``updated_at`` (NULL first), then chat id.
    """
    counts = member_counts(chats, members, accounts)
    c = chats.select(
        F.col("id").alias("chat_id"), "name", "is_group_chat",
        F.when(F.col("is_group_chat"), F.col("group_admin_id")).alias("admin_id"),
        "last_message_id", "updated_at",
    )
    last = messages.select(
        F.col("id").alias("last_message_id"), F.col("content").alias("last_content"),
        F.col("sender_id").alias("last_sender_id"), F.col("created_at").alias("last_created_at"),
        F.lit(True).alias("_found"),
    )
    senders = accounts.select(F.col("id").alias("last_sender_id"), F.col("username").alias("_sender_name"))
    last_receipts = receipts.join(c.select(F.col("last_message_id").alias("message_id")), "message_id", "left_semi")
    per_chat = (
        c.join(last, "last_message_id", "left")
        .withColumn("last_message_id", F.when(F.col("_found"), F.col("last_message_id")))
        .join(senders, "last_sender_id", "left")
        .join(counts, "chat_id", "left")
        .join(receipt_counts(last_receipts).withColumnRenamed("message_id", "last_message_id"), "last_message_id", "left")
        .withColumn(
            "last_sender_username",
            F.when(F.col("last_message_id").isNotNull(), F.coalesce("_sender_name", F.lit(""))),
        )
        .withColumn("read_count", F.when(F.col("last_message_id").isNotNull(), F.coalesce("read_count", F.lit(0))))
    )
    viewers = members.select(F.col("user_id").alias("viewer_id"), "chat_id")
    own = last_receipts.select(
        F.col("message_id").alias("last_message_id"), F.col("user_id").alias("viewer_id"), F.lit(True).alias("_read")
    )
    rows = viewers.join(per_chat, "chat_id", "inner").join(own, ["last_message_id", "viewer_id"], "left")
    rows = rows.withColumn(
        "unread", F.col("last_message_id").isNotNull() & F.col("_read").isNull()
    )
    ranked = position_within(
        rows,
        ["viewer_id"],
        [F.col("updated_at").desc_nulls_first(), F.col("chat_id").asc()],
        F.date_trunc("day", "updated_at"),
        coarse_ascending=False,
        coarse_nulls_last=False,
    )
    return ranked.select(
        "viewer_id", "chat_id", "name", "is_group_chat", "admin_id", "member_count", "last_message_id",
        "last_content", "last_sender_id", "last_sender_username", "last_created_at", "read_count", "unread",
        "position",
    )


def message_history(messages: DataFrame, accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each message with its sender's public profile, receipt count, seen flag and
    position in its chat (created_at ascending, NULL last, then id)."""
    senders = accounts.select(
        F.col("id").alias("sender_id"), F.col("username").alias("sender_username"),
        F.col("first_name").alias("sender_first_name"), F.col("last_name").alias("sender_last_name"),
        F.col("avatar").alias("sender_avatar"),
    )
    counts = receipt_counts(receipts).withColumnRenamed("message_id", "id")
    # The counts come first: their shuffle then carries no profiles.
    rows = messages.join(counts, "id", "left").withColumn(
        "read_count", F.coalesce("read_count", F.lit(0)).cast("int")
    ).join(senders, "sender_id", "left")
    ranked = position_within(
        rows, ["chat_id"], [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
        F.date_trunc("hour", "created_at"),
    )
    return ranked.select(
        "id", "chat_id", "sender_id", "sender_username", "sender_first_name", "sender_last_name", "sender_avatar",
        "content", "created_at", "read_count", (F.col("read_count") > 1).alias("seen"), "position",
    )


def _two_lowest_members(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per chat, the two lowest member ids that have accounts (second may be NULL)."""
    known = members.select("chat_id", "user_id").join(
        accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    first = known.groupBy("chat_id").agg(F.min("user_id").alias("first_id"))
    second = (
        known.join(first, "chat_id")
        .where(F.col("user_id") > F.col("first_id"))
        .groupBy("chat_id")
        .agg(F.min("user_id").alias("second_id"))
    )
    return first.join(second, "chat_id", "left")


def chat_labels(inbox: DataFrame, members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Display text per inbox row: title, preview and clock time.

    The other member of a non-group chat is its lowest-id member (with an
    account) other than the viewer: the lowest id, or the second lowest when
    the viewer is the lowest, so no per-viewer member list is built.
    """
    lowest = _two_lowest_members(members, accounts)
    people = accounts.select(F.col("id").alias("other_id"), "username", "first_name", "last_name")
    other = F.when(F.col("first_id") != F.col("viewer_id"), F.col("first_id")).otherwise(F.col("second_id"))
    rows = inbox.join(lowest, "chat_id", "left").withColumn("other_id", other).join(people, "other_id", "left")
    person = strip_unicode(
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")),
                 F.lit(" ("), F.col("username"), F.lit(")"))
    )
    title = F.when(F.col("is_group_chat"), F.col("name")).when(
        F.col("username").isNotNull(), person
    ).otherwise(F.lit("Chat"))
    preview = F.when(
        F.col("last_content").isNull() | (F.col("last_content") == ""), F.lit("No messages yet")
    ).otherwise(F.col("last_content"))
    clock = F.coalesce(F.date_format("last_created_at", "h:mm a"), F.lit(""))
    return rows.select("viewer_id", "chat_id", title.alias("title"), preview.alias("preview"), clock.alias("time"))


def search_chats(chats: DataFrame, members: DataFrame, accounts: DataFrame, term: str) -> DataFrame:
    """Inbox rows matching ``term`` (case-insensitive literal substring).

    Named groups match on their name only; other chats when a member other
    than the viewer has a matching username or name. Counting matching
    members per chat and discounting the viewer keeps this linear in the
    membership table.
    """
    candidates = members.select(F.col("user_id").alias("viewer_id"), "chat_id").join(
        chats.select(F.col("id").alias("chat_id"), "name", "is_group_chat"), "chat_id", "inner"
    )
    if term == "":
        return candidates.select("viewer_id", "chat_id")
    named_group = F.col("is_group_chat") & F.col("name").isNotNull() & (F.col("name") != "")
    person_match = (
        contains_ignore_case("username", term)
        | F.coalesce(contains_ignore_case("first_name", term), F.lit(False))
        | F.coalesce(contains_ignore_case("last_name", term), F.lit(False))
    )
    matching = _members_with_accounts(members, accounts).where(person_match).select("chat_id", "user_id")
    per_chat = matching.groupBy("chat_id").agg(F.count(F.lit(1)).alias("matches"))
    viewer_matches = matching.select("chat_id", F.col("user_id").alias("viewer_id"), F.lit(1).alias("self_match"))
    rows = candidates.join(per_chat, "chat_id", "left").join(viewer_matches, ["chat_id", "viewer_id"], "left")
    others = F.coalesce("matches", F.lit(0)) - F.coalesce("self_match", F.lit(0))
    hit = F.when(named_group, contains_ignore_case("name", term)).otherwise(others > 0)
    return rows.where(hit).select("viewer_id", "chat_id")


def lookup_profiles(keys: DataFrame, accounts: DataFrame, by: str = "id") -> DataFrame:
    """Public profiles for a table of lookup keys, matched on ``by`` (``id`` or
    ``username``); keys without an account give no row. The password column
    is never selected, so it cannot leak through a later ``select("*")``."""
    if by not in ("id", "username"):
        raise ValueError("profiles are looked up by id or username")
    return keys.join(accounts.select(*PUBLIC_ACCOUNT_COLUMNS), by, "inner")


def lookup_users(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profile lookups of ``get_user`` requests answered in bulk."""
    asks = requests.where(F.col("kind") == "get_user").select("seq", F.col("target_user_id").alias("id"))
    return lookup_profiles(asks, accounts, "id").select("seq", *PUBLIC_ACCOUNT_COLUMNS)


PRESENCE_KINDS = {"login": "online", "connect": "online", "logout": "offline", "disconnect": "offline"}


def user_presence(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Current status per account: the highest-seq login/connect/logout/disconnect wins."""
    status = F.create_map(*[x for k, v in PRESENCE_KINDS.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    events = requests.where(F.col("kind").isin(*PRESENCE_KINDS)).select(
        F.col("actor_id").alias("id"), "seq", status.alias("_status"), F.col("received_at").alias("_seen")
    )
    latest = events.groupBy("id").agg(F.max_by(F.struct("_status", "_seen"), "seq").alias("e"))
    return accounts.select("id", "status", "last_seen").join(latest, "id", "left").select(
        "id",
        F.when(F.col("e").isNotNull(), F.col("e._status")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("e").isNotNull(), F.col("e._seen")).otherwise(F.col("last_seen")).alias("last_seen"),
    )


def authorize_members(requests: DataFrame, members: DataFrame, kind: str = "fetch_history") -> DataFrame:
    """Accept a request only from a member of its chat (NULL ids are rejected)."""
    asks = requests.where(F.col("kind") == kind).select("seq", "chat_id", "actor_id")
    pairs = members.select("chat_id", F.col("user_id").alias("actor_id"), F.lit(True).alias("_member")).distinct()
    return asks.join(pairs, ["chat_id", "actor_id"], "left").select(
        "seq", "chat_id", "actor_id", F.coalesce("_member", F.lit(False)).alias("accepted")
    )


ADMIN_KINDS = ("rename_group", "add_member", "remove_member")


def authorize_admins(requests: DataFrame, chats: DataFrame) -> DataFrame:
    """Accept rename/add/remove only from the chat's group admin; membership is not checked."""
    asks = requests.where(F.col("kind").isin(*ADMIN_KINDS)).select("seq", "kind", "chat_id", "actor_id", "payload",
                                                                    "received_at")
    admins = chats.select(F.col("id").alias("chat_id"), "group_admin_id")
    joined = asks.join(admins, "chat_id", "left")
    accepted = F.coalesce(F.col("actor_id") == F.col("group_admin_id"), F.lit(False))
    return joined.select("seq", "kind", "chat_id", "actor_id", accepted.alias("accepted"), "payload", "received_at")


def resolve_sessions(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Map each request's session cookie to a user, or give the reason it fails.

    ``sessions`` has ``sid, sess`` (JSON with ``userId`` and ``username``) and
    ``expire``. Reasons: ``missing_session`` (no cookie), ``unknown_session``
    (no such session) and ``no_user`` (a session without a user). ``expire``
    is returned for callers that filter on it.
    """
    s = sessions.select(
        "sid", "expire", F.from_json("sess", "userId bigint, username string").alias("_s"), F.lit(True).alias("_known")
    )
    joined = requests.select("seq", "sid", "kind").join(s, "sid", "left")
    reason = (
        F.when(F.col("sid").isNull(), "missing_session")
        .when(F.col("_known").isNull(), "unknown_session")
        .when(F.col("_s.userId").isNull(), "no_user")
    )
    return joined.select(
        "seq", "sid", "kind",
        F.when(reason.isNull(), F.col("_s.userId")).alias("user_id"),
        F.when(reason.isNull(), F.col("_s.username")).alias("username"),
        "expire", reason.alias("reason"),
    )


def unread_counts(members: DataFrame, messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per membership: messages in the chat and how many the member has not read.

    unread = messages in the chat − the member's receipts for messages of that
    chat. Both sides are aggregated first (per chat, per member and chat), so
    a chat with a third of all members and messages is never expanded into a
    member-by-message product.
    """
    per_chat = messages.groupBy("chat_id").agg(F.count(F.lit(1)).alias("messages"))
    located = receipts.join(messages.select(F.col("id").alias("message_id"), "chat_id"), "message_id", "inner")
    read = located.groupBy("user_id", "chat_id").agg(F.count(F.lit(1)).alias("read"))
    rows = members.select(F.col("user_id").alias("viewer_id"), "chat_id").join(per_chat, "chat_id", "left").join(
        read.withColumnRenamed("user_id", "viewer_id"), ["viewer_id", "chat_id"], "left")
    total = F.coalesce("messages", F.lit(0))
    return rows.select(
        "viewer_id", "chat_id", total.cast("bigint").alias("messages"),
        (total - F.coalesce("read", F.lit(0))).cast("bigint").alias("unread"),
    )


def chat_activity_by_day(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per chat and calendar day: messages sent, distinct senders, receipts recorded.

    Receipts are attributed to the chat of their message and to the day they
    were read. Both sides are aggregated per (chat, day) before they meet, so
    a busy chat is combined map-side in every task.
    """
    sent = messages.groupBy("chat_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sender_id").alias("senders")
    )
    located = receipts.join(messages.select(F.col("id").alias("message_id"), "chat_id"), "message_id", "inner")
    read = located.groupBy(F.col("chat_id").alias("r_chat"), F.to_date("read_at").alias("r_day")).agg(
        F.count(F.lit(1)).alias("reads"))
    # NULL chat ids and days are groups of their own on both sides: match null-safely
    both = sent.join(read, F.col("chat_id").eqNullSafe(F.col("r_chat")) & F.col("day").eqNullSafe(F.col("r_day")),
                     "full_outer")
    return both.select(
        F.when(F.col("messages").isNotNull(), F.col("chat_id")).otherwise(F.col("r_chat")).alias("chat_id"),
        F.when(F.col("messages").isNotNull(), F.col("day")).otherwise(F.col("r_day")).alias("day"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"),
        F.coalesce("reads", F.lit(0)).cast("bigint").alias("reads"),
    )
