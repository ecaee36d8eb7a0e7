"""Oracle SQL (DuckDB dialect) for scoring-target selection at
2026-05-15 00:00 UTC."""

SCORING_TARGET_SELECTION_SQL = """WITH t AS (SELECT TIMESTAMPTZ '2026-05-15 00:00:00+00' AS run_time),
state AS (
  SELECT user_id, account_status FROM (
    SELECT s.user_id, s.account_status,
      row_number() OVER (PARTITION BY s.user_id ORDER BY s.snapshot_time DESC, s.account_status ASC NULLS FIRST,
        s.plan ASC NULLS FIRST, s.email_verified ASC NULLS FIRST, s.phone_verified ASC NULLS FIRST,
        s.profile_completeness ASC NULLS FIRST) AS rn
    FROM status_snapshots s, t WHERE s.snapshot_time <= t.run_time
  ) AS r WHERE rn = 1
)
SELECT a.user_id, t.run_time AS as_of_time,
  CASE WHEN a.created_at >= t.run_time - INTERVAL 24 HOUR AND a.created_at < t.run_time THEN 'new_account'
       ELSE 'recent_activity' END AS selection_reason
FROM accounts a CROSS JOIN t
JOIN state s ON s.user_id = a.user_id AND s.account_status = 'active'
WHERE NOT EXISTS (SELECT 1 FROM operator_actions o WHERE o.user_id = a.user_id AND o.action_time <= t.run_time)
  AND ((a.created_at >= t.run_time - INTERVAL 24 HOUR AND a.created_at < t.run_time)
       OR EXISTS (SELECT 1 FROM behavior_logs e WHERE e.user_id = a.user_id
                  AND e.event_time >= t.run_time - INTERVAL 24 HOUR AND e.event_time < t.run_time))"""
