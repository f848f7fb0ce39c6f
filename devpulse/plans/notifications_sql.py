"""Reference SQL (DuckDB) for the notification jobs, over views named after the tables."""

SEVERITY = "CASE status WHEN 'retry' THEN 3 WHEN 'error' THEN 2 ELSE 1 END"
FROM_SEVERITY = "CASE {0} WHEN 3 THEN 'retry' WHEN 2 THEN 'error' ELSE 'sent' END"

TICK = f"""
unsent AS (
  SELECT id, type, content_type, status, audience, created_at FROM notifications
  WHERE status IN ('pending', 'retry')
),
split AS (SELECT id, string_split(audience, ',') AS parts FROM unsent),
tokens AS (
  SELECT id AS notification_id, CAST(unnest(range(len(parts))) AS INTEGER) AS pos, unnest(parts) AS token
  FROM split
),
resolved AS (
  SELECT t.notification_id, t.pos, t.token,
         coalesce((SELECT u.id FROM users u WHERE u.id = t.token),
                  (SELECT min(u.id) FROM users u WHERE u.email = t.token)) AS user_id
  FROM tokens t
),
ch AS (
  SELECT r.notification_id, r.token, r.user_id, u.email,
         coalesce(map_extract_value(u.notification_means, n.type)[1], false) AS to_inbox,
         coalesce(map_extract_value(u.notification_means, n.type)[2], false) AS to_email
  FROM resolved r JOIN unsent n ON n.id = r.notification_id LEFT JOIN users u ON u.id = r.user_id
),
routed AS (
  SELECT DISTINCT 'inbox' AS channel, notification_id, user_id AS audience
  FROM ch WHERE user_id IS NOT NULL AND to_inbox
  UNION
  SELECT DISTINCT 'email', notification_id, email
  FROM ch WHERE user_id IS NOT NULL AND to_email AND email IS NOT NULL
),
undeliverable AS (
  SELECT 'inbox' AS channel, notification_id, audience, min(error) AS error FROM (
    SELECT notification_id, token AS audience, 'User not found' AS error FROM ch WHERE user_id IS NULL
    UNION ALL
    SELECT notification_id, user_id, 'No notification means enabled' FROM ch
    WHERE user_id IS NOT NULL AND NOT to_inbox AND NOT to_email
  ) GROUP BY notification_id, audience
),
candidates AS (
  SELECT channel, notification_id, audience, CAST(NULL AS VARCHAR) AS error FROM routed
  UNION ALL
  SELECT channel, notification_id, audience, error FROM undeliverable
),
settled AS (
  SELECT DISTINCT channel, notification_id, audience FROM delivery_states
  WHERE status IN ('sent', 'read', 'error')
),
kept AS (
  SELECT c.* FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM settled s
                    WHERE s.channel = c.channel AND s.notification_id = c.notification_id
                      AND s.audience = c.audience)
),
deliveries AS (
  SELECT k.*, n.type, n.content_type FROM kept k JOIN unsent n ON n.id = k.notification_id
),
inbox_out AS (
  SELECT channel, notification_id, audience,
    CASE WHEN error IS NOT NULL THEN 'retryable'
         WHEN type = 'message' THEN 'delivered'
         WHEN type = 'courseCompleted' AND content_type = 'application/json' THEN 'delivered'
         ELSE 'failed' END AS result,
    CASE WHEN error IS NOT NULL THEN error
         WHEN type = 'message' THEN ''
         WHEN type = 'courseCompleted' THEN
           CASE WHEN content_type = 'application/json' THEN '' ELSE 'Invalid content type' END
         ELSE 'Unsupported notification type' END AS error
  FROM deliveries WHERE channel = 'inbox'
),
email_out AS (
  SELECT channel, notification_id, audience,
    CASE WHEN type IN ('message', 'courseCompleted') THEN 'retryable' ELSE 'failed' END AS result,
    CASE WHEN type IN ('message', 'courseCompleted') THEN 'Hubspot webhook not configured'
         ELSE 'Unsupported notification type' END AS error
  FROM deliveries WHERE channel = 'email'
),
outcomes AS (SELECT * FROM inbox_out UNION ALL SELECT * FROM email_out),
prior AS (
  SELECT channel, notification_id, audience, max(attempts) AS prior FROM delivery_states
  GROUP BY channel, notification_id, audience
),
ticked AS (
  SELECT o.channel, o.notification_id, o.audience,
    CASE WHEN o.result = 'delivered' THEN 'sent'
         WHEN o.result = 'failed' THEN 'error'
         WHEN coalesce(p.prior, 0) < 2 THEN 'retry'
         ELSE 'error' END AS status,
    o.error,
    CAST(coalesce(p.prior, 0) + 1 AS INTEGER) AS attempts
  FROM outcomes o LEFT JOIN prior p USING (channel, notification_id, audience)
),
earlier AS (
  SELECT channel, notification_id, audience, CASE WHEN status = 'read' THEN 'sent' ELSE status END AS status
  FROM delivery_states s
  WHERE status IN ('sent', 'read', 'error')
    AND NOT EXISTS (SELECT 1 FROM ticked t
                    WHERE t.channel = s.channel AND t.notification_id = s.notification_id
                      AND t.audience = s.audience)
),
rollup_rows AS (
  SELECT * FROM (
    SELECT channel, notification_id, audience, status FROM ticked
    UNION ALL
    SELECT * FROM earlier
  ) WHERE notification_id IN (SELECT id FROM unsent)
),
channel_rollup AS (
  SELECT notification_id, channel, {FROM_SEVERITY.format(f"max({SEVERITY})")} AS status
  FROM rollup_rows GROUP BY notification_id, channel
),
notification_rollup AS (
  SELECT notification_id, {FROM_SEVERITY.format(f"max({SEVERITY})")} AS status
  FROM channel_rollup GROUP BY notification_id
)
"""

UNSENT_NOTIFICATIONS = f"WITH {TICK} SELECT id, type, content_type, status, audience, created_at FROM unsent"

EXPLODE_AUDIENCE = """
WITH split AS (SELECT id, string_split(audience, ',') AS parts FROM notifications)
SELECT id AS notification_id, CAST(unnest(range(len(parts))) AS INTEGER) AS pos, unnest(parts) AS token
FROM split"""

RESOLVE_RECIPIENTS = f"WITH {TICK} SELECT notification_id, pos, token, user_id FROM resolved"

ROUTE_CHANNELS = f"WITH {TICK} SELECT channel, notification_id, audience FROM routed"

UNDELIVERABLE_RECIPIENTS = f"WITH {TICK} SELECT channel, notification_id, audience, error FROM undeliverable"

SUPPRESS_SETTLED = f"WITH {TICK} SELECT channel, notification_id, audience FROM kept"

INBOX_OUTCOMES = f"WITH {TICK} SELECT channel, notification_id, audience, result, error FROM inbox_out"

EMAIL_OUTCOMES = f"WITH {TICK} SELECT channel, notification_id, audience, result, error FROM email_out"

ADVANCE_RETRIES = f"WITH {TICK} SELECT channel, notification_id, audience, status, error, attempts FROM ticked"

CHANNEL_STATUS = f"WITH {TICK} SELECT notification_id, channel, status FROM channel_rollup"

NOTIFICATION_STATUS = f"WITH {TICK} SELECT notification_id, status FROM notification_rollup"

DELIVERY_STATES_BY_STATUS = """
SELECT s.id, s.channel, s.notification_id, s.audience, s.status, s.attempts
FROM delivery_states s
WHERE s.notification_id IN (SELECT id FROM notifications)
  AND (s.status = 'retry'
       OR (s.status IN ('sent', 'error')
           AND s.notification_id IN (SELECT id FROM notifications WHERE status IN ('pending', 'retry'))))"""

USERS_BY_ID_OR_EMAIL = """
WITH tokens AS (SELECT DISTINCT unnest(string_split(audience, ',')) AS token FROM notifications)
SELECT u.id, u.email FROM users u
WHERE u.id IN (SELECT token FROM tokens) OR u.email IN (SELECT token FROM tokens)"""

INBOX = """
feed AS (
  SELECT s.audience, s.status, s.notification_id, n.type, n.title, n.content, n.short_description, n.created_at
  FROM delivery_states s JOIN notifications n ON n.id = s.notification_id
  WHERE s.channel = 'inbox' AND s.status IN ('sent', 'read')
)
"""

INBOX_FEED = f"WITH {INBOX} SELECT * FROM feed"

INBOX_TOP_K = f"""WITH {INBOX}
SELECT audience, CAST(rank AS INTEGER) AS rank, notification_id, status, created_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY audience
    ORDER BY CASE WHEN status = 'sent' THEN 0 ELSE 1 END, created_at DESC, notification_id DESC) AS rank
  FROM feed
) WHERE rank <= 20"""

USER_INBOX_FROM = """
once AS (
  SELECT audience, notification_id, min(CASE WHEN status = 'sent' THEN 0 ELSE 1 END) AS r,
         first(type) AS type, first(title) AS title, first(content) AS content,
         first(short_description) AS short_description, first(created_at) AS created_at
  FROM feed GROUP BY audience, notification_id
),
ranked AS (
  SELECT *, CASE WHEN r = 0 THEN 'sent' ELSE 'read' END AS status,
         row_number() OVER (PARTITION BY audience ORDER BY r, created_at DESC, notification_id DESC) AS rank
  FROM once
)
SELECT u.id AS user_id, CAST(k.rank AS INTEGER) AS rank, k.notification_id, k.type, k.title, k.content,
       k.short_description, k.status, k.created_at
FROM users u LEFT JOIN (SELECT * FROM ranked WHERE rank <= 20) k ON k.audience = u.id"""

USER_INBOX = f"WITH {INBOX}, {USER_INBOX_FROM}"

AUDIENCE = """
req AS (
  SELECT r.*, u.email AS creator_email, coalesce(u.custom_attributes, []) AS roles
  FROM notification_requests r JOIN users u ON u.id = r.creator
),
listed AS (
  SELECT id, creator, creator_email, hpos, hs[hpos] AS hackathon_id FROM (
    SELECT id, creator, creator_email, coalesce(audience.hackathons, []) AS hs,
           unnest(generate_series(1, len(coalesce(audience.hackathons, [])))) AS hpos
    FROM req)
),
hosted_rows AS (
  SELECT l.* FROM listed l JOIN hackathons h ON h.id = l.hackathon_id
  WHERE list_contains(coalesce(h.cohosts, []), l.creator)
     OR (l.creator_email IS NOT NULL AND list_contains(coalesce(h.cohosts, []), l.creator_email))
),
hosted AS (
  SELECT r.id, coalesce(list(h.hackathon_id ORDER BY h.hpos) FILTER (WHERE h.hackathon_id IS NOT NULL), [])
         AS hackathons
  FROM req r LEFT JOIN hosted_rows h ON h.id = r.id GROUP BY r.id
),
authorized AS (
  SELECT r.id,
    CASE WHEN list_contains(r.roles, 'devrel') THEN coalesce(r.audience."all", false) ELSE false END AS "all",
    CASE WHEN list_contains(r.roles, 'devrel') THEN coalesce(r.audience.users, [])
         WHEN list_contains(coalesce(r.audience.users, []), r.creator)
           OR (r.creator_email IS NOT NULL AND list_contains(coalesce(r.audience.users, []), r.creator_email))
           THEN [r.creator]
         ELSE [] END AS users,
    CASE WHEN list_contains(r.roles, 'devrel') THEN coalesce(r.audience.hackathons, [])
         WHEN list_contains(r.roles, 'notify_event') THEN h.hackathons
         ELSE [] END AS hackathons
  FROM req r JOIN hosted h ON h.id = r.id
),
dropped AS (
  SELECT * FROM authorized WHERE "all" OR len(users) > 0 OR len(hackathons) > 0
),
member_rows AS (
  SELECT DISTINCT hackathon_id, user_id FROM (
    SELECT p.hackathon_id, unnest(coalesce(p.member_ids, [])) AS user_id FROM projects p
    WHERE p.hackathon_id IN (SELECT id FROM hackathons))
  WHERE user_id IS NOT NULL
),
ranked_members AS (
  SELECT hackathon_id, user_id AS token,
         row_number() OVER (PARTITION BY hackathon_id ORDER BY user_id) - 1 AS rank
  FROM member_rows
),
sizes AS (SELECT hackathon_id, count(*) AS size FROM member_rows GROUP BY hackathon_id),
picked AS (
  SELECT id, hpos, hs[hpos] AS hackathon_id FROM (
    SELECT id, hackathons AS hs, unnest(generate_series(1, len(hackathons))) AS hpos
    FROM dropped WHERE NOT "all")
),
offsets AS (
  SELECT p.id, p.hpos, p.hackathon_id, coalesce(s.size, 0) AS size,
         coalesce(sum(coalesce(s.size, 0)) OVER (PARTITION BY p.id ORDER BY p.hpos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_
  FROM picked p LEFT JOIN sizes s ON s.hackathon_id = p.hackathon_id
),
member_count AS (SELECT id, sum(size) AS members FROM offsets GROUP BY id),
named AS (
  SELECT id, users AS us, unnest(generate_series(1, len(users))) AS upos FROM dropped WHERE NOT "all"
),
tokens AS (
  SELECT d.id AS notification_id, 0 AS pos, u.id AS token FROM dropped d, users u WHERE d."all"
  UNION ALL
  SELECT o.id, o.offset_ + m.rank, m.token FROM offsets o JOIN ranked_members m ON m.hackathon_id = o.hackathon_id
  UNION ALL
  SELECT n.id, coalesce(c.members, 0) + n.upos - 1, n.us[n.upos] FROM named n LEFT JOIN member_count c ON c.id = n.id
),
expanded AS (
  SELECT notification_id, CAST(pos AS INTEGER) AS pos, token FROM tokens
  UNION ALL
  SELECT id, 0, '' FROM dropped WHERE id NOT IN (SELECT notification_id FROM tokens)
),
encoded AS (
  SELECT notification_id, string_agg(token, ',' ORDER BY pos, token) AS audience
  FROM expanded GROUP BY notification_id
)
"""

AUTHORIZE_AUDIENCE = f'WITH {AUDIENCE} SELECT id, "all", users, hackathons FROM authorized'

DROP_EMPTY_AUDIENCE = f'WITH {AUDIENCE} SELECT id, "all", users, hackathons FROM dropped'

COHOSTED_HACKATHONS = f"WITH {AUDIENCE} SELECT id, hackathons FROM hosted"

HACKATHON_MEMBERS = f"""WITH {AUDIENCE}
SELECT hackathon_id, list(user_id ORDER BY user_id) AS users FROM member_rows GROUP BY hackathon_id"""

EXPAND_ALL_AUDIENCE = f"""WITH {AUDIENCE}
SELECT d.id AS notification_id, u.id AS token FROM dropped d, users u WHERE d."all" """

EXPAND_AUDIENCE = f"WITH {AUDIENCE} SELECT notification_id, pos, token FROM expanded"

ENCODE_AUDIENCE = f"WITH {AUDIENCE} SELECT notification_id, audience FROM encoded"

NOTIFICATION_REACH = """
WITH tokens AS (SELECT id AS notification_id, unnest(string_split(audience, ',')) AS token FROM notifications),
people AS (
  SELECT DISTINCT t.notification_id, u.id, u.email FROM tokens t JOIN users u
  ON u.id = coalesce((SELECT x.id FROM users x WHERE x.id = t.token), (SELECT min(x.id) FROM users x WHERE x.email = t.token))
  WHERE t.token <> ''
),
flags AS (
  SELECT p.notification_id,
    EXISTS (FROM delivery_states s WHERE s.notification_id = p.notification_id AND s.channel = 'inbox'
            AND s.audience = p.id AND s.status IN ('sent', 'read')) AS inbox,
    EXISTS (FROM delivery_states s WHERE s.notification_id = p.notification_id AND s.channel = 'inbox'
            AND s.audience = p.id AND s.status = 'read') AS read,
    EXISTS (FROM delivery_states s WHERE s.notification_id = p.notification_id AND s.channel = 'email'
            AND s.audience = p.email AND s.status IN ('sent', 'read')) AS email
  FROM people p
)
SELECT n.id AS notification_id, n.type, n.creator, count(f.notification_id) AS recipients,
       count(*) FILTER (f.inbox) AS inbox, count(*) FILTER (f.read) AS read, count(*) FILTER (f.email) AS email,
       count(*) FILTER (NOT f.inbox AND NOT f.email) AS unreached
FROM notifications n LEFT JOIN flags f ON f.notification_id = n.id GROUP BY ALL"""

SQL = {
    "notification_reach": NOTIFICATION_REACH,
    "unsent_notifications": UNSENT_NOTIFICATIONS,
    "explode_audience": EXPLODE_AUDIENCE,
    "resolve_recipients": RESOLVE_RECIPIENTS,
    "route_channels": ROUTE_CHANNELS,
    "undeliverable_recipients": UNDELIVERABLE_RECIPIENTS,
    "suppress_settled": SUPPRESS_SETTLED,
    "inbox_outcomes": INBOX_OUTCOMES,
    "email_outcomes": EMAIL_OUTCOMES,
    "advance_retries": ADVANCE_RETRIES,
    "channel_status": CHANNEL_STATUS,
    "notification_status": NOTIFICATION_STATUS,
    "delivery_states_by_status": DELIVERY_STATES_BY_STATUS,
    "users_by_id_or_email": USERS_BY_ID_OR_EMAIL,
    "inbox_feed": INBOX_FEED,
    "inbox_top_k": INBOX_TOP_K,
    "user_inbox": USER_INBOX,
    "authorize_audience": AUTHORIZE_AUDIENCE,
    "drop_empty_audience": DROP_EMPTY_AUDIENCE,
    "cohosted_hackathons": COHOSTED_HACKATHONS,
    "hackathon_members": HACKATHON_MEMBERS,
    "expand_all_audience": EXPAND_ALL_AUDIENCE,
    "expand_audience": EXPAND_AUDIENCE,
    "encode_audience": ENCODE_AUDIENCE,
}
