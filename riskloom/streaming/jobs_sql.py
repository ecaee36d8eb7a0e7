"""Oracle SQL (DuckDB dialect) for the final results of the streaming jobs
whose output is fixed by their input."""

from riskloom.plans.operations_sql import BEHAVIOR_LOG_INGEST_SQL

# Hourly counts of distinct events that arrived before the hour's end plus two hours.
STREAM_HOURLY_EVENT_COUNTS_SQL = """WITH e AS (
  SELECT DISTINCT event_id, user_id, event_name, date_trunc('hour', event_time) AS window_start
  FROM behavior_logs
  WHERE ingested_at < date_trunc('hour', event_time) + INTERVAL 3 HOUR
)
SELECT user_id, window_start, CAST(count(DISTINCT event_id) AS BIGINT) AS event_count,
  CAST(count(DISTINCT event_id) FILTER (WHERE event_name IN ('message_sent', 'message_sent_with_link')) AS BIGINT)
    AS message_count,
  CAST(count(DISTINCT event_id) FILTER (WHERE event_name = 'failed_login') AS BIGINT) AS failed_login_count
FROM e GROUP BY user_id, window_start"""

STREAM_BEHAVIOR_INGEST_SQL = BEHAVIOR_LOG_INGEST_SQL
