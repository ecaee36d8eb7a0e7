"""Oracle SQL (DuckDB dialect) for the operational jobs in
``riskloom.plans.operations`` whose results are fixed by their inputs."""

_IN_RANGE = "NOT isnan(risk_score) AND risk_score BETWEEN 0 AND 100"

SCORE_CONTRACT_SQL = f"""SELECT score_result_id, user_id, risk_score, score_version, run_id
FROM score_results WHERE risk_score IS NULL OR NOT ({_IN_RANGE})"""

DECIDE_SQL = f"""SELECT score_result_id, user_id, risk_score,
  CASE WHEN risk_score >= 80 THEN 'action_candidate' ELSE 'no_action' END AS decision,
  CASE WHEN risk_score >= 95 THEN 'risk_score >= high_priority_threshold (' || printf('%.1f', risk_score) || ' >= 95.0)'
       WHEN risk_score >= 80 THEN 'risk_score >= candidate_threshold (' || printf('%.1f', risk_score) || ' >= 80.0)'
       ELSE 'risk_score < candidate_threshold (' || printf('%.1f', risk_score) || ' < 80.0)' END AS decision_reason,
  'decision_policy_v001' AS decision_policy_version,
  CASE WHEN risk_score >= 95 THEN 'high' WHEN risk_score >= 80 THEN 'standard' END AS candidate_priority
FROM score_results WHERE {_IN_RANGE}"""

RUN_LOG_READ_SQL = f"""SELECT s.* FROM score_results s
WHERE s.run_id IN (SELECT run_id FROM log_manifests WHERE dataset = 'score_results') AND {_IN_RANGE}"""

SCORE_LOG_REJECTS_SQL = f"""SELECT s.* FROM score_results s
WHERE s.run_id IN (SELECT run_id FROM log_manifests WHERE dataset = 'score_results')
  AND (s.risk_score IS NULL OR NOT ({_IN_RANGE}))"""

RUN_LOG_WRITE_SQL = """SELECT *, strftime(scored_at, '%Y-%m-%d') AS dt, strftime(scored_at, '%H') AS hour
FROM score_results"""

LATEST_SCORE_PER_KEY_SQL = f"""SELECT score_result_id, user_id, as_of_time, risk_score, score_source, score_version,
  feature_version, scored_at, run_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, as_of_time, score_version
                               ORDER BY scored_at DESC, score_result_id DESC) AS rn
  FROM ({RUN_LOG_READ_SQL}) AS r
) AS x WHERE rn = 1"""

_QUEUE = """SELECT *, 'https://review.example.local/users/' || user_id AS review_link,
  CAST(row_number() OVER (ORDER BY CASE candidate_priority WHEN 'high' THEN 0 WHEN 'standard' THEN 1 ELSE 99 END,
    risk_score DESC, user_id, action_candidate_id) AS BIGINT) AS queue_position
FROM action_candidates WHERE decision = 'action_candidate' AND candidate_status = 'open'"""

REVIEW_QUEUE_SQL = f"""SELECT action_candidate_id, score_result_id, user_id, as_of_time, risk_score, decision,
  decision_reason, decision_policy_version, candidate_priority, score_source, score_version, feature_version,
  candidate_status, review_link, queue_position, created_at
FROM ({_QUEUE}) AS q ORDER BY queue_position"""

REVIEW_QUEUE_TOP_K_SQL = f"""SELECT queue_position, user_id, risk_score, candidate_priority, decision,
  candidate_status, decision_reason, review_link
FROM ({_QUEUE}) AS q WHERE queue_position <= 20 ORDER BY queue_position"""

CANDIDATE_SUPERSEDE_SQL = """SELECT c.action_candidate_id, c.user_id, c.created_at,
  CASE WHEN c.candidate_status = 'open' AND NOT (c.created_at = n.created_at
            AND c.action_candidate_id = n.action_candidate_id) THEN 'superseded'
       ELSE c.candidate_status END AS candidate_status
FROM action_candidates c
LEFT JOIN (
  SELECT user_id, created_at, action_candidate_id FROM (
    SELECT user_id, created_at, action_candidate_id,
      row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, action_candidate_id DESC) AS rn
    FROM action_candidates WHERE candidate_status = 'open') AS o WHERE rn = 1
) AS n ON n.user_id = c.user_id"""

BEHAVIOR_LOG_INGEST_SQL = """SELECT DISTINCT event_id, user_id, event_time, event_name, event_detail, event_properties,
  ingested_at, CAST(event_time AS DATE) AS event_date
FROM behavior_logs
WHERE event_properties IS NULL
   OR (json_valid(event_properties) AND json_type(event_properties) = 'OBJECT')"""
