"""Oracle SQL (DuckDB dialect) for the exact monitoring jobs."""

from riskloom.plans.features_sql import HUMAN_LABELS_SQL
from riskloom.plans.operations_sql import RUN_LOG_READ_SQL

_DISTINCT_SCORES = """ds AS (SELECT DISTINCT ON (score_result_id) * FROM score_results)"""

LABEL_COVERAGE_BY_DAY_SQL = f"""WITH labels AS ({HUMAN_LABELS_SQL}), {_DISTINCT_SCORES},
flag AS (
  SELECT ds.score_result_id, CAST(ds.scored_at AS DATE) AS score_date,
    EXISTS (SELECT 1 FROM labels l WHERE l.user_id = ds.user_id AND l.label_time >= ds.scored_at
            AND l.label_time < ds.scored_at + INTERVAL 7 DAY) AS labeled
  FROM ds
)
SELECT score_date, CAST(count(*) AS BIGINT) AS score_count,
  CAST(count(*) FILTER (WHERE labeled) AS BIGINT) AS labeled_count,
  count(*) FILTER (WHERE labeled) / count(*) AS labeled_share
FROM flag GROUP BY score_date ORDER BY score_date"""

SCORE_DISTRIBUTION_DRIFT_SQL = f"""WITH {_DISTINCT_SCORES},
b AS (
  SELECT score_version, CAST(scored_at AS DATE) AS score_date,
    CAST(LEAST(FLOOR(risk_score / 20) * 20, 80) AS DOUBLE) AS score_bucket_start
  FROM ds WHERE NOT isnan(risk_score) AND risk_score BETWEEN 0 AND 100
)
SELECT score_version, score_date, score_bucket_start, CAST(count(*) AS BIGINT) AS row_count,
  count(*) / sum(count(*)) OVER (PARTITION BY score_version, score_date) AS share
FROM b GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

PRODUCTION_SCORE_PRECISION_SQL = f"""WITH labels AS ({HUMAN_LABELS_SQL}),
s AS (SELECT DISTINCT ON (score_result_id) * FROM ({RUN_LOG_READ_SQL}) AS r),
firsts AS (
  SELECT s.score_result_id, s.score_version, s.risk_score,
    arg_min(l.label_value, (epoch_us(l.label_time), -l.label_value)) AS label_value
  FROM s JOIN labels l ON l.user_id = s.user_id AND l.label_time > s.as_of_time
    AND l.label_time <= s.as_of_time + INTERVAL 30 DAY
  GROUP BY s.score_result_id, s.score_version, s.risk_score
),
c AS (
  SELECT score_version, CAST(count(*) AS BIGINT) AS labeled_count,
    CAST(count(*) FILTER (WHERE label_value = 1 AND risk_score >= 80) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE label_value = 0 AND risk_score >= 80) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE label_value = 1 AND risk_score < 80) AS BIGINT) AS fn
  FROM firsts GROUP BY score_version
)
SELECT score_version, labeled_count, CAST(80 AS DOUBLE) AS threshold,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS "precision",
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, tp, fp, fn
FROM c ORDER BY score_version"""

_FEATURES = [
    "account_age_minutes", "contacts_24h", "messages_1h", "profile_updates_24h", "device_count_24h", "failed_login_count_24h",
    "login_country_changes_24h", "password_reset_24h", "recipient_block_rate_24h", "message_link_ratio_1h",
]
_VALUES = " UNION ALL ".join(
    f"SELECT as_of_time AS t, '{f}' AS feature, CASE WHEN isnan(CAST({f} AS DOUBLE)) THEN NULL ELSE CAST({f} AS DOUBLE) END AS value FROM feature_rows"
    for f in _FEATURES
)
# Compares both shares at every value of either side.
WEEKLY_FEATURE_DRIFT_SQL = f"""WITH v AS (
  SELECT feature, value,
    CASE WHEN t >= TIMESTAMPTZ '2026-05-15 00:00:00+00'
      THEN to_timestamp(CAST(floor(epoch(t) / 604800) * 604800 AS BIGINT)) END AS window_start
  FROM ({_VALUES})),
sizes AS (SELECT window_start, feature, count(value) AS value_count, 1 - count(value) / count(*) AS missing_share
  FROM v WHERE window_start IS NOT NULL GROUP BY ALL),
counts AS (SELECT feature, window_start, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
places AS (SELECT s.window_start, s.feature, p.value FROM sizes s
  JOIN (SELECT DISTINCT feature, value FROM counts) p USING (feature)),
shares AS (SELECT p.window_start, p.feature, p.value,
    coalesce(r.n, 0) AS reference, coalesce(w.n, 0) AS own
  FROM places p
  LEFT JOIN counts r ON r.feature = p.feature AND r.value = p.value AND r.window_start IS NULL
  LEFT JOIN counts w ON w.feature = p.feature AND w.value = p.value AND w.window_start = p.window_start),
running AS (SELECT window_start, feature,
    sum(reference) OVER o / nullif(sum(reference) OVER g, 0) AS a, sum(own) OVER o / nullif(sum(own) OVER g, 0) AS b
  FROM shares WINDOW g AS (PARTITION BY window_start, feature), o AS (PARTITION BY window_start, feature ORDER BY value))
SELECT s.window_start, s.feature, CAST(s.value_count AS BIGINT) AS value_count, s.missing_share, max(abs(a - b)) AS drift
FROM sizes s LEFT JOIN running r USING (window_start, feature) GROUP BY ALL"""
