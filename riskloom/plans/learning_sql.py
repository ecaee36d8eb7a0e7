"""Oracle SQL (DuckDB dialect) for the sampling jobs whose results are
fixed by their inputs (which rows a seeded draw picks is not; its sizes are)."""

_REASON = """CASE
    WHEN label_value IS DISTINCT FROM 0 THEN 'positive_label'
    WHEN coalesce(NOT isnan(recipient_block_rate_24h) AND recipient_block_rate_24h >= 0.25, false)
      THEN 'high_block_rate'
    WHEN coalesce(failed_login_count_24h >= 5, false) THEN 'high_failed_logins'
    WHEN coalesce(messages_1h >= 60, false) THEN 'high_message_volume'
    WHEN coalesce(contacts_24h >= 80, false) THEN 'high_contact_volume'
    WHEN coalesce(account_age_minutes < 1440, false) THEN 'too_new'
    ELSE 'selected_candidate' END"""

NEGATIVE_CANDIDATES_SQL = f"""SELECT f.* EXCLUDE (negative_exclusion_reason),
  negative_exclusion_reason = 'selected_candidate' AS negative_candidate,
  negative_exclusion_reason
FROM (SELECT *, {_REASON} AS negative_exclusion_reason FROM feature_rows) AS f"""

SAMPLING_REPORT_SQL = f"""WITH a AS (SELECT label_value, {_REASON} AS reason FROM feature_rows),
k AS (SELECT count(*) FILTER (WHERE label_value = 1) AS p,
             count(*) FILTER (WHERE reason = 'selected_candidate') AS c FROM a),
rows AS (
  SELECT 'before' AS section, coalesce(CAST(label_value AS VARCHAR), 'null') AS value, CAST(count(*) AS BIGINT) AS row_count
  FROM a GROUP BY 2
  UNION ALL SELECT 'after', '1', CAST(p AS BIGINT) FROM k
  UNION ALL SELECT 'after', '0', CAST(least(c, round_even(p * 1.0, 0)) AS BIGINT) FROM k
  UNION ALL SELECT 'reason', reason, CAST(count(*) AS BIGINT) FROM a GROUP BY reason
)
SELECT section, value, row_count FROM rows WHERE row_count > 0"""

SPLIT_BY_TIME_SQL = """SELECT user_id, as_of_time, label_value,
  CASE WHEN as_of_time < TIMESTAMPTZ '2026-05-15 00:00:00+00' THEN 'train' ELSE 'validation' END AS split
FROM feature_rows WHERE label_value IN (0, 1)"""
