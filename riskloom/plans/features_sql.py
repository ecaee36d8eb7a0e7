"""Oracle SQL (DuckDB dialect) for the feature jobs in
``riskloom.plans.features``.

The statements use the plain formulation — a range join of every target with
every event of its account and a ranked pick of the newest snapshot — so they
check the bucketed lookback and the union-based as-of lookup of the Spark
jobs by a different route.
"""

# Human review verdicts; exact matching of actor and action.
HUMAN_LABELS_SQL = """SELECT DISTINCT event_id, user_id, action_time AS label_time,
  action_time - INTERVAL 30 MINUTE AS as_of_time,
  CAST(CASE WHEN action_name = 'human_suspend_abuse' THEN 1 ELSE 0 END AS INTEGER) AS label_value
FROM operator_actions
WHERE actor_type = 'human' AND action_name IN ('human_suspend_abuse', 'human_review_clean')"""

_LABELS = f"labels AS ({HUMAN_LABELS_SQL})"

# Scheduled time 2026-05-02 11:00 UTC, key 30 minutes earlier.
EVALUATION_TARGETS_SQL = f"""WITH {_LABELS}
SELECT DISTINCT user_id, as_of_time, 'human_label' AS target_source FROM labels
UNION ALL
SELECT a.user_id, TIMESTAMPTZ '2026-05-02 10:30:00+00' AS as_of_time, 'scheduled_unlabeled_sample' AS target_source
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.user_id = a.user_id)"""

_TARGETS = f"targets AS ({EVALUATION_TARGETS_SQL})"
_EVENTS = """ev AS (SELECT DISTINCT event_id, user_id, event_time, event_name, event_detail FROM behavior_logs)"""

_COUNTS = f"""counts AS (
  SELECT t.user_id, t.as_of_time,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'contact_created') AS BIGINT) AS contacts_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'message_sent'
      AND e.event_time >= t.as_of_time - INTERVAL 1 HOUR) AS BIGINT) AS messages_1h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'message_sent') AS BIGINT) AS messages_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'message_sent' AND e.event_detail = 'link'
      AND e.event_time >= t.as_of_time - INTERVAL 1 HOUR) AS BIGINT) AS link_messages_1h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'profile_updated') AS BIGINT) AS profile_updated_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'new_device_login') AS BIGINT) AS new_device_logins_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'failed_login') AS BIGINT) AS failed_logins_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'country_changed') AS BIGINT) AS country_changes_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'password_reset') AS BIGINT) AS password_resets_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'recipient_blocked') AS BIGINT) AS recipient_blocks_24h
  FROM (SELECT DISTINCT user_id, as_of_time FROM targets) t
  LEFT JOIN ev e ON e.user_id = t.user_id
    AND e.event_time >= t.as_of_time - INTERVAL 24 HOUR AND e.event_time < t.as_of_time
  GROUP BY t.user_id, t.as_of_time
)"""

LOOKBACK_EVENT_COUNTS_SQL = f"""WITH {_LABELS}, {_TARGETS}, {_EVENTS}, {_COUNTS}
SELECT * FROM counts"""

_STATE = """state AS (
  SELECT user_id, as_of_time, snapshot_time, account_status, plan, email_verified, phone_verified,
    profile_completeness
  FROM (
    SELECT t.user_id, t.as_of_time, s.snapshot_time, s.account_status, s.plan, s.email_verified,
      s.phone_verified, s.profile_completeness,
      row_number() OVER (PARTITION BY t.user_id, t.as_of_time ORDER BY s.snapshot_time DESC,
        s.account_status ASC NULLS FIRST, s.plan ASC NULLS FIRST, s.email_verified ASC NULLS FIRST,
        s.phone_verified ASC NULLS FIRST, s.profile_completeness ASC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT user_id, as_of_time FROM targets) t
    JOIN status_snapshots s ON s.user_id = t.user_id AND s.snapshot_time <= t.as_of_time
  ) AS ranked WHERE rn = 1
)"""

SNAPSHOT_AS_OF_SQL = f"""WITH {_LABELS}, {_TARGETS}, {_STATE}
SELECT * FROM state"""

_PROFILE = """prof AS (
  SELECT t.user_id, t.as_of_time,
    CAST(trunc((epoch_us(t.as_of_time) - epoch_us(a.created_at)) / 60000000.0) AS BIGINT) AS account_age_minutes,
    CAST(c.profile_updated_24h
      + CASE WHEN p.profile_created_at < t.as_of_time THEN 1 ELSE 0 END
      + CASE WHEN p.avatar_uploaded_at IS NOT NULL AND p.avatar_uploaded_at < t.as_of_time THEN 1 ELSE 0 END
      + CASE WHEN s.email_verified IS DISTINCT FROM 1 THEN 1 ELSE 0 END
      + CASE WHEN s.phone_verified IS DISTINCT FROM 1 THEN 1 ELSE 0 END
      + CASE WHEN s.profile_completeness < 50 THEN 1 ELSE 0 END AS BIGINT) AS profile_updates_24h,
    CAST(CASE WHEN p.avatar_uploaded_at IS NOT NULL AND p.avatar_uploaded_at < t.as_of_time THEN 1 ELSE 0 END
      AS INTEGER) AS avatar_uploaded,
    CAST(t.as_of_time AS DATE) AS partition_date,
    s.account_status AS account_status_as_of
  FROM (SELECT DISTINCT user_id, as_of_time FROM targets) t
  JOIN accounts a ON a.user_id = t.user_id
  JOIN account_profiles p ON p.user_id = t.user_id
  JOIN state s ON s.user_id = t.user_id AND s.as_of_time = t.as_of_time
  JOIN counts c ON c.user_id = t.user_id AND c.as_of_time = t.as_of_time
)"""

ACCOUNT_PROFILE_FEATURES_SQL = f"""WITH {_LABELS}, {_TARGETS}, {_EVENTS}, {_COUNTS}, {_STATE}, {_PROFILE}
SELECT * FROM prof"""

_RATIOS = """CASE WHEN c.messages_24h = 0 THEN 0.0 ELSE round(c.recipient_blocks_24h / c.messages_24h, 4) END
    AS recipient_block_rate_24h,
  CASE WHEN c.messages_1h = 0 THEN 0.0 ELSE round(c.link_messages_1h / c.messages_1h, 4) END
    AS message_link_ratio_1h"""

LOOKBACK_RATIOS_SQL = f"""WITH {_LABELS}, {_TARGETS}, {_EVENTS}, {_COUNTS}
SELECT c.user_id, c.as_of_time, {_RATIOS} FROM counts c"""

SNAPSHOT_FEATURE_ROWS_SQL = f"""WITH {_LABELS}, {_TARGETS}, {_EVENTS}, {_COUNTS}, {_STATE}, {_PROFILE}
SELECT c.user_id, c.as_of_time, p.account_age_minutes, c.contacts_24h, c.messages_1h, p.profile_updates_24h,
  c.new_device_logins_24h AS device_count_24h, c.failed_logins_24h AS failed_login_count_24h,
  c.country_changes_24h AS login_country_changes_24h, c.password_resets_24h AS password_reset_24h,
  {_RATIOS},
  s.plan, p.partition_date, t.target_source, a.signup_method, a.initial_country, p.account_status_as_of,
  s.email_verified, s.phone_verified, s.profile_completeness, pr.bio_length, p.avatar_uploaded
FROM prof p
JOIN counts c ON c.user_id = p.user_id AND c.as_of_time = p.as_of_time
JOIN state s ON s.user_id = p.user_id AND s.as_of_time = p.as_of_time
JOIN targets t ON t.user_id = p.user_id AND t.as_of_time = p.as_of_time
JOIN accounts a ON a.user_id = p.user_id
JOIN account_profiles pr ON pr.user_id = p.user_id
WHERE p.account_status_as_of = 'active'"""

LABELED_FEATURE_ROWS_SQL = f"""WITH f AS ({SNAPSHOT_FEATURE_ROWS_SQL}), {_LABELS}
SELECT f.user_id, f.as_of_time, l.label_value, f.account_age_minutes, f.contacts_24h, f.messages_1h,
  f.profile_updates_24h, f.device_count_24h, f.failed_login_count_24h, f.login_country_changes_24h,
  f.password_reset_24h, f.recipient_block_rate_24h, f.message_link_ratio_1h, f.plan, f.partition_date,
  f.target_source, f.signup_method, f.initial_country, f.account_status_as_of, f.email_verified,
  f.phone_verified, f.profile_completeness, f.bio_length, f.avatar_uploaded
FROM f JOIN labels l ON l.user_id = f.user_id AND l.as_of_time = f.as_of_time
ORDER BY f.user_id"""

REVIEW_FEEDBACK_LABELS_SQL = f"""WITH {_LABELS},
latest AS (SELECT user_id, max(label_time) AS lt, CAST(count(DISTINCT event_id) AS BIGINT) AS vc
           FROM labels GROUP BY user_id),
last_v AS (SELECT l.user_id, min(x.label_value) AS lo, max(x.label_value) AS hi
           FROM latest l JOIN labels x ON x.user_id = l.user_id AND x.label_time = l.lt GROUP BY l.user_id),
rev AS (SELECT DISTINCT l.user_id FROM latest l
        JOIN labels x ON x.user_id = l.user_id AND x.label_time < l.lt
        JOIN labels y ON y.user_id = l.user_id AND y.label_time = l.lt AND y.label_value <> x.label_value)
SELECT l.user_id, l.lt AS label_time, CAST(CASE WHEN v.lo = v.hi THEN v.lo END AS INTEGER) AS label_value,
  l.vc AS verdict_count, r.user_id IS NOT NULL AS reversed
FROM latest l JOIN last_v v ON v.user_id = l.user_id LEFT JOIN rev r ON r.user_id = l.user_id"""

# ---- set B -----------------------------------------------------------------

STAGE_ACCOUNTS_SQL = "SELECT user_id, created_at, plan FROM accounts"
STAGE_BEHAVIOR_SQL = "SELECT event_id, user_id, event_time, event_name, event_properties FROM behavior_logs"
STAGE_OPERATOR_ACTIONS_SQL = """SELECT event_id, user_id, action_time AS event_time, actor_type, action_name, reason_code
FROM operator_actions"""

LABELS_FROM_CONFIRMATIONS_SQL = """SELECT DISTINCT event_id, user_id, action_time AS label_time,
  CAST(1 AS INTEGER) AS label_value, reason_code
FROM operator_actions
WHERE actor_type = 'human_operator' AND action_name IN ('suspend_user', 'confirm_account_takeover', 'confirm_spam_account')"""

TARGETS_WITH_NEGATIVES_SQL = f"""WITH pos AS ({LABELS_FROM_CONFIRMATIONS_SQL})
SELECT DISTINCT user_id, label_time AS as_of_time, CAST(1 AS INTEGER) AS label_value FROM pos
UNION
SELECT a.user_id, a.created_at + INTERVAL 7 DAY, CAST(0 AS INTEGER) FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.user_id = a.user_id)"""

_B_TARGETS = f"""btargets AS (
  SELECT DISTINCT t.user_id, t.as_of_time, t.label_value, a.created_at, a.plan
  FROM ({TARGETS_WITH_NEGATIVES_SQL}) t JOIN accounts a ON a.user_id = t.user_id
)"""

_B_EVENTS = """bev AS (
  SELECT DISTINCT event_id, user_id, event_time, event_name,
    CASE WHEN json_valid(event_properties) THEN json_extract_string(event_properties, '$.device_id') END AS device_id,
    CASE WHEN json_valid(event_properties) THEN json_extract_string(event_properties, '$.country_code') END
      AS country_code
  FROM behavior_logs
)"""

_B_FEATURES = """bfeat AS (
  SELECT t.user_id, t.as_of_time, t.label_value,
    CAST(epoch_us(date_trunc('minute', t.as_of_time)) // 60000000
       - epoch_us(date_trunc('minute', t.created_at)) // 60000000 AS BIGINT) AS account_age_minutes,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'contact_created') AS BIGINT) AS contacts_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'message_sent'
      AND e.event_time >= t.as_of_time - INTERVAL 1 HOUR) AS BIGINT) AS messages_1h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'profile_updated') AS BIGINT) AS profile_updates_24h,
    CAST(count(DISTINCT e.device_id) FILTER (WHERE e.event_name = 'login') AS BIGINT) AS device_count_24h,
    CAST(count(e.event_id) FILTER (WHERE e.event_name = 'failed_login') AS BIGINT) AS failed_login_count_24h,
    CAST(count(DISTINCT e.country_code) FILTER (WHERE e.event_name = 'login') AS BIGINT)
      AS login_country_changes_24h,
    CAST(CASE WHEN count(e.event_id) FILTER (WHERE e.event_name = 'password_reset') > 0 THEN 1 ELSE 0 END
      AS INTEGER) AS password_reset_24h,
    coalesce(CAST(count(e.event_id) FILTER (WHERE e.event_name = 'recipient_blocked') AS DOUBLE)
      / nullif(count(e.event_id) FILTER (WHERE e.event_name = 'message_sent'), 0), 0.0) AS recipient_block_rate_24h,
    coalesce(CAST(count(e.event_id) FILTER (WHERE e.event_name = 'message_sent_with_link'
        AND e.event_time >= t.as_of_time - INTERVAL 1 HOUR) AS DOUBLE)
      / nullif(count(e.event_id) FILTER (WHERE e.event_name = 'message_sent'
        AND e.event_time >= t.as_of_time - INTERVAL 1 HOUR), 0), 0.0) AS message_link_ratio_1h,
    t.plan
  FROM btargets t
  LEFT JOIN bev e ON e.user_id = t.user_id
    AND e.event_time >= t.as_of_time - INTERVAL 24 HOUR AND e.event_time < t.as_of_time
  GROUP BY t.user_id, t.as_of_time, t.label_value, t.created_at, t.plan
)"""

_B_ALL = f"WITH {_B_TARGETS}, {_B_EVENTS}, {_B_FEATURES}"

LOOKBACK_DISTINCT_COUNTS_SQL = f"""{_B_ALL}
SELECT DISTINCT user_id, as_of_time, device_count_24h, login_country_changes_24h FROM bfeat"""

LOOKBACK_EVENT_FLAG_SQL = f"""{_B_ALL}
SELECT DISTINCT user_id, as_of_time, password_reset_24h FROM bfeat"""

EVENT_WINDOW_FEATURES_SQL = f"""{_B_ALL}
SELECT user_id, as_of_time, label_value, account_age_minutes, contacts_24h, messages_1h, profile_updates_24h,
  failed_login_count_24h, recipient_block_rate_24h, message_link_ratio_1h, plan
FROM bfeat"""

EVENT_FEATURE_ROWS_SQL = f"""{_B_ALL}
SELECT user_id, as_of_time, label_value, account_age_minutes, contacts_24h, messages_1h, profile_updates_24h,
  device_count_24h, failed_login_count_24h, login_country_changes_24h, password_reset_24h,
  recipient_block_rate_24h, message_link_ratio_1h, plan
FROM bfeat"""

# Row counts of the three stored evaluation tables.
EVALUATION_TABLES_BUILD_SQL = f"""SELECT 'eval_labels' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM ({HUMAN_LABELS_SQL}) AS l
UNION ALL SELECT 'eval_targets', CAST(count(*) AS BIGINT) FROM ({EVALUATION_TARGETS_SQL}) AS t
UNION ALL SELECT 'eval_feature_rows', CAST(count(*) AS BIGINT) FROM ({SNAPSHOT_FEATURE_ROWS_SQL}) AS f"""
