"""DuckDB statements restating the chat results."""

from __future__ import annotations

RECORD_RECEIPTS_SQL = """
WITH existing AS (
  SELECT id AS message_id, sender_id AS user_id, created_at AS read_at, 0 AS rk, CAST(NULL AS BIGINT) AS seq
  FROM chat_messages
), marks AS (
  SELECT TRY_CAST(payload->>'$.messageId' AS BIGINT) AS message_id, TRY_CAST(payload->>'$.userId' AS BIGINT) AS user_id,
         received_at AS read_at, 1 AS rk, seq
  FROM chat_requests WHERE kind = 'mark_read'
), ok AS (
  SELECT * FROM marks
  WHERE message_id IN (SELECT id FROM chat_messages) AND user_id IN (SELECT id FROM chat_accounts)
), u AS (SELECT * FROM existing UNION ALL SELECT * FROM ok)
SELECT message_id, user_id, read_at FROM u
QUALIFY row_number() OVER (PARTITION BY message_id, user_id ORDER BY rk, coalesce(seq, 0)) = 1
"""

USER_CHATS_SQL = """
SELECT m.user_id, c.id AS chat_id, c.name, c.is_group_chat, c.group_admin_id, c.updated_at
FROM chat_members m JOIN chats c ON m.chat_id = c.id
"""

CHAT_ROSTER_SQL = """
WITH mem AS (
  SELECT m.chat_id, a.id, a.username,
         CASE WHEN c.is_group_chat AND a.id = c.group_admin_id THEN 'Admin' ELSE 'Member' END AS role
  FROM chat_members m JOIN chat_accounts a ON m.user_id = a.id JOIN chats c ON c.id = m.chat_id
)
SELECT c.id AS chat_id, count(mem.id) AS member_count,
       coalesce(list({'id': mem.id, 'username': mem.username, 'role': mem.role} ORDER BY mem.id)
                FILTER (WHERE mem.id IS NOT NULL), []) AS members
FROM chats c LEFT JOIN mem ON mem.chat_id = c.id
GROUP BY c.id
"""

MESSAGE_RECEIPTS_SQL = f"""
WITH r AS ({RECORD_RECEIPTS_SQL})
SELECT m.id AS message_id, CAST(count(r.user_id) + count(CASE WHEN r.message_id IS NOT NULL AND r.user_id IS NULL THEN 1 END) AS INTEGER) AS read_count,
       coalesce(list({{'user_id': r.user_id, 'username': a.username, 'read_at': r.read_at}}
                     ORDER BY r.read_at, r.user_id) FILTER (WHERE r.message_id IS NOT NULL), []) AS read_by
FROM chat_messages m LEFT JOIN r ON r.message_id = m.id LEFT JOIN chat_accounts a ON a.id = r.user_id
GROUP BY m.id
"""

_MEMBER_COUNTS = """
SELECT c.id AS chat_id, count(a.id) AS member_count
FROM chats c LEFT JOIN chat_members m ON m.chat_id = c.id LEFT JOIN chat_accounts a ON a.id = m.user_id
GROUP BY c.id
"""

CHAT_INBOX_SQL = f"""
WITH r AS ({RECORD_RECEIPTS_SQL}),
rc AS (SELECT message_id, count(*) AS n FROM r GROUP BY message_id),
mc AS ({_MEMBER_COUNTS}),
base AS (
  SELECT m.user_id AS viewer_id, c.id AS chat_id, c.name, c.is_group_chat,
         CASE WHEN c.is_group_chat THEN c.group_admin_id END AS admin_id,
         mc.member_count, lm.id AS last_message_id, lm.content AS last_content, lm.sender_id AS last_sender_id,
         CASE WHEN lm.id IS NOT NULL THEN coalesce(s.username, '') END AS last_sender_username,
         lm.created_at AS last_created_at,
         CASE WHEN lm.id IS NOT NULL THEN CAST(coalesce(rc.n, 0) AS INTEGER) END AS read_count,
         (lm.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r WHERE r.message_id = lm.id AND r.user_id = m.user_id))
           AS unread,
         c.updated_at
  FROM chat_members m JOIN chats c ON m.chat_id = c.id
  JOIN mc ON mc.chat_id = c.id
  LEFT JOIN chat_messages lm ON lm.id = c.last_message_id
  LEFT JOIN chat_accounts s ON s.id = lm.sender_id
  LEFT JOIN rc ON rc.message_id = lm.id
)
SELECT viewer_id, chat_id, name, is_group_chat, admin_id, member_count, last_message_id, last_content,
       last_sender_id, last_sender_username, last_created_at, read_count, unread,
       CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY updated_at DESC NULLS FIRST, chat_id) AS INTEGER)
         AS position
FROM base
"""

MESSAGE_HISTORY_SQL = f"""
WITH r AS ({RECORD_RECEIPTS_SQL}),
rc AS (SELECT message_id, count(*) AS n FROM r GROUP BY message_id)
SELECT m.id, m.chat_id, m.sender_id, a.username AS sender_username, a.first_name AS sender_first_name,
       a.last_name AS sender_last_name, a.avatar AS sender_avatar, m.content, m.created_at,
       CAST(coalesce(rc.n, 0) AS INTEGER) AS read_count, coalesce(rc.n, 0) > 1 AS seen,
       CAST(row_number() OVER (PARTITION BY m.chat_id ORDER BY m.created_at ASC NULLS LAST, m.id) AS INTEGER)
         AS position
FROM chat_messages m LEFT JOIN chat_accounts a ON a.id = m.sender_id LEFT JOIN rc ON rc.message_id = m.id
"""

CHAT_LABELS_SQL = f"""
WITH i AS ({CHAT_INBOX_SQL}),
o AS (
  SELECT i.viewer_id, i.chat_id, min(a.id) AS other_id
  FROM i JOIN chat_members m ON m.chat_id = i.chat_id JOIN chat_accounts a ON a.id = m.user_id
  WHERE a.id <> i.viewer_id
  GROUP BY i.viewer_id, i.chat_id
)
SELECT i.viewer_id, i.chat_id,
       CASE WHEN i.is_group_chat THEN i.name
            WHEN p.id IS NOT NULL THEN
              regexp_replace(coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') || ' (' || p.username || ')',
                             '^[\\s\\x1c-\\x1f\\x85\\xa0\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+|[\\s\\x1c-\\x1f\\x85\\xa0\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+$', '', 'g')
            ELSE 'Chat' END AS title,
       CASE WHEN i.last_content IS NULL OR i.last_content = '' THEN 'No messages yet' ELSE i.last_content END
         AS preview,
       coalesce(strftime(i.last_created_at, '%-I:%M %p'), '') AS time
FROM i LEFT JOIN o ON o.viewer_id = i.viewer_id AND o.chat_id = i.chat_id
LEFT JOIN chat_accounts p ON p.id = o.other_id
"""

SEARCH_CHATS_SQL = """
SELECT m.user_id AS viewer_id, c.id AS chat_id
FROM chat_members m JOIN chats c ON m.chat_id = c.id
WHERE CASE WHEN c.is_group_chat AND c.name IS NOT NULL AND c.name <> ''
           THEN contains(lower(c.name), lower('Ka'))
           ELSE EXISTS (
             SELECT 1 FROM chat_members o JOIN chat_accounts a ON a.id = o.user_id
             WHERE o.chat_id = c.id AND a.id <> m.user_id
               AND (contains(lower(a.username), lower('Ka')) OR contains(lower(a.first_name), lower('Ka'))
                    OR contains(lower(a.last_name), lower('Ka'))))
      END
"""

LOOKUP_USERS_SQL = """
SELECT r.seq, a.id, a.username, a.email, a.first_name, a.last_name, a.avatar, a.status, a.bio, a.phone_number
FROM chat_requests r JOIN chat_accounts a ON a.id = r.target_user_id WHERE r.kind = 'get_user'
"""

USER_PRESENCE_SQL = """
WITH e AS (
  SELECT actor_id AS id, seq, received_at,
         CASE WHEN kind IN ('login', 'connect') THEN 'online' ELSE 'offline' END AS st
  FROM chat_requests WHERE kind IN ('login', 'connect', 'logout', 'disconnect')
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY seq DESC) = 1
)
SELECT a.id, CASE WHEN e.id IS NOT NULL THEN e.st ELSE a.status END AS status,
       CASE WHEN e.id IS NOT NULL THEN e.received_at ELSE a.last_seen END AS last_seen
FROM chat_accounts a LEFT JOIN e ON e.id = a.id
"""

AUTHORIZE_HISTORY_SQL = """
SELECT r.seq, r.chat_id, r.actor_id,
       EXISTS (SELECT 1 FROM chat_members m WHERE m.chat_id = r.chat_id AND m.user_id = r.actor_id) AS accepted
FROM chat_requests r WHERE r.kind = 'fetch_history'
"""

AUTHORIZE_ADMIN_SQL = """
SELECT r.seq, r.kind, r.chat_id, r.actor_id, coalesce(c.group_admin_id = r.actor_id, false) AS accepted
FROM chat_requests r LEFT JOIN chats c ON c.id = r.chat_id
WHERE r.kind IN ('rename_group', 'add_member', 'remove_member')
"""

CHAT_PARTICIPANTS_SQL = """
WITH r AS (SELECT seq, actor_id, payload FROM chat_requests WHERE kind = 'create_chat'),
ids AS (
  SELECT seq, TRY_CAST(unnest(CAST(payload->'$.userIds' AS VARCHAR[])) AS BIGINT) AS user_id FROM r
  UNION ALL SELECT seq, actor_id FROM r
)
SELECT DISTINCT seq, user_id FROM ids WHERE user_id IS NOT NULL
"""

CREATE_CHATS_SQL = f"""
WITH r AS (SELECT seq, actor_id, payload FROM chat_requests WHERE kind = 'create_chat'),
p AS ({CHAT_PARTICIPANTS_SQL}),
agg AS (
  SELECT r.seq, count(p.user_id) AS total,
         count(CASE WHEN p.user_id IN (SELECT id FROM chat_accounts) THEN 1 END) AS known
  FROM r LEFT JOIN p ON p.seq = r.seq GROUP BY r.seq
),
d AS (
  SELECT r.seq, r.actor_id IS NOT NULL AND agg.known = agg.total AS ok,
         coalesce(TRY_CAST(r.payload->>'$.isGroupChat' AS BOOLEAN), false) AS grp,
         r.payload->>'$.chatName' AS nm, r.actor_id, agg.total
  FROM r JOIN agg ON agg.seq = r.seq
)
SELECT seq, ok AS accepted, CASE WHEN ok THEN grp END AS is_group_chat,
       CASE WHEN ok AND grp THEN nm END AS name, CASE WHEN ok AND grp THEN actor_id END AS group_admin_id,
       CASE WHEN ok THEN total END AS member_count
FROM d
"""

APPEND_MESSAGES_SQL = """
SELECT seq, chat_id, actor_id AS sender_id, payload->>'$.content' AS content, received_at AS created_at
FROM chat_requests
WHERE kind = 'send_message' AND payload->>'$.content' IS NOT NULL
  AND chat_id IN (SELECT id FROM chats) AND actor_id IN (SELECT id FROM chat_accounts)
"""

MESSAGE_FAN_OUT_SQL = f"""
SELECT s.seq, s.chat_id, m.user_id AS recipient_id
FROM ({APPEND_MESSAGES_SQL}) s JOIN chat_members m ON m.chat_id = s.chat_id
"""

LAST_MESSAGE_POINTER_SQL = """
WITH l AS (
  SELECT chat_id, id, created_at FROM chat_messages
  QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY id DESC) = 1
)
SELECT c.id AS chat_id, l.id AS last_message_id, greatest(c.updated_at, l.created_at) AS updated_at
FROM chats c LEFT JOIN l ON l.chat_id = c.id
"""

RENAME_GROUPS_SQL = f"""
WITH a AS ({AUTHORIZE_ADMIN_SQL}),
last AS (
  SELECT r.chat_id, r.payload->>'$.chatName' AS nm, r.received_at
  FROM chat_requests r JOIN a ON a.seq = r.seq
  WHERE a.accepted AND r.kind = 'rename_group'
  QUALIFY row_number() OVER (PARTITION BY r.chat_id ORDER BY r.seq DESC) = 1
)
SELECT c.id AS chat_id, CASE WHEN last.chat_id IS NOT NULL THEN last.nm ELSE c.name END AS name,
       CASE WHEN last.chat_id IS NOT NULL THEN greatest(c.updated_at, last.received_at) ELSE c.updated_at END
         AS updated_at
FROM chats c LEFT JOIN last ON last.chat_id = c.id
"""

APPLY_MEMBERSHIP_SQL = f"""
WITH a AS ({AUTHORIZE_ADMIN_SQL}),
cmd AS (
  SELECT r.chat_id, TRY_CAST(r.payload->>'$.userId' AS BIGINT) AS user_id, r.kind
  FROM chat_requests r JOIN a ON a.seq = r.seq
  WHERE a.accepted AND r.kind IN ('add_member', 'remove_member')
    AND TRY_CAST(r.payload->>'$.userId' AS BIGINT) IN (SELECT id FROM chat_accounts)
  QUALIFY row_number() OVER (PARTITION BY r.chat_id, TRY_CAST(r.payload->>'$.userId' AS BIGINT) ORDER BY r.seq DESC) = 1
)
SELECT chat_id, user_id FROM chat_members m
WHERE NOT EXISTS (SELECT 1 FROM cmd WHERE cmd.chat_id = m.chat_id AND cmd.user_id = m.user_id)
UNION
SELECT chat_id, user_id FROM cmd WHERE kind = 'add_member'
"""

CASCADE_DELETE_SQL = """
SELECT c.id AS chat_id,
       CASE WHEN c.group_admin_id = 1 THEN NULL ELSE c.group_admin_id END AS group_admin_id,
       CASE WHEN c.last_message_id IN (SELECT id FROM chat_messages WHERE sender_id = 1) THEN NULL
            ELSE c.last_message_id END AS last_message_id
FROM chats c
"""


ORACLES = {
    "record_receipts": RECORD_RECEIPTS_SQL,
    "user_chats": USER_CHATS_SQL,
    "chat_roster": CHAT_ROSTER_SQL,
    "message_receipts": MESSAGE_RECEIPTS_SQL,
    "chat_inbox": CHAT_INBOX_SQL,
    "message_history": MESSAGE_HISTORY_SQL,
    "chat_labels": CHAT_LABELS_SQL,
    "search_chats": SEARCH_CHATS_SQL,
    "lookup_users": LOOKUP_USERS_SQL,
    "user_presence": USER_PRESENCE_SQL,
    "authorize_history_requests": AUTHORIZE_HISTORY_SQL,
    "authorize_admin_commands": AUTHORIZE_ADMIN_SQL,
    "chat_participants": CHAT_PARTICIPANTS_SQL,
    "create_chats": CREATE_CHATS_SQL,
    "append_messages": APPEND_MESSAGES_SQL,
    "message_fan_out": MESSAGE_FAN_OUT_SQL,
    "last_message_pointer": LAST_MESSAGE_POINTER_SQL,
    "rename_groups": RENAME_GROUPS_SQL,
    "apply_membership": APPLY_MEMBERSHIP_SQL,
    "cascade_delete": CASCADE_DELETE_SQL,
}

CHAT_UNREAD_COUNTS_SQL = f"""
WITH r AS ({RECORD_RECEIPTS_SQL})
SELECT m.user_id AS viewer_id, m.chat_id,
       (SELECT count(*) FROM chat_messages x WHERE x.chat_id = m.chat_id) AS messages,
       (SELECT count(*) FROM chat_messages x WHERE x.chat_id = m.chat_id
          AND NOT EXISTS (SELECT 1 FROM r WHERE r.message_id = x.id AND r.user_id = m.user_id)) AS unread
FROM chat_members m
"""

ORACLES["chat_unread_counts"] = CHAT_UNREAD_COUNTS_SQL

CHAT_ACTIVITY_BY_DAY_SQL = f"""
WITH r AS ({RECORD_RECEIPTS_SQL}),
sent AS (SELECT chat_id, CAST(created_at AS DATE) AS day, count(*) AS messages, count(DISTINCT sender_id) AS senders
         FROM chat_messages GROUP BY ALL),
rd AS (SELECT m.chat_id, CAST(r.read_at AS DATE) AS day, count(*) AS reads
       FROM r JOIN chat_messages m ON m.id = r.message_id GROUP BY ALL)
SELECT coalesce(sent.chat_id, rd.chat_id) AS chat_id, coalesce(sent.day, rd.day) AS day,
       coalesce(messages, 0) AS messages, coalesce(senders, 0) AS senders, coalesce(reads, 0) AS reads
FROM sent FULL OUTER JOIN rd ON sent.chat_id IS NOT DISTINCT FROM rd.chat_id AND sent.day IS NOT DISTINCT FROM rd.day
"""

ORACLES["chat_activity_by_day"] = CHAT_ACTIVITY_BY_DAY_SQL
