"""Oracle SQL (DuckDB dialect) for the evaluation jobs.

Each constant states in plain SQL what one job in ``riskloom.plans.evaluation``
returns, over views named after the stored tables. The test suite runs them in
DuckDB and compares the rows with the Spark results. The rule sets are
written out here independently of the Python rule tables, so a transcription
error on either side shows up as a mismatch.
"""

# Feature rows with NaN ratios turned into NULL (NaN earns no points).
_CLEAN = """
clean AS (
  SELECT *,
    CASE WHEN isnan(recipient_block_rate_24h) THEN NULL ELSE recipient_block_rate_24h END AS br,
    CASE WHEN isnan(message_link_ratio_1h) THEN NULL ELSE message_link_ratio_1h END AS lr
  FROM feature_rows
)"""

# Baseline additive rules, clamped once to [0, 100].
BASELINE_SCORE_EXPR = """CAST(GREATEST(0, LEAST(100,
      (CASE WHEN account_age_minutes <= 60 THEN 30 WHEN account_age_minutes <= 1440 THEN 15 ELSE 0 END)
    + (CASE WHEN contacts_24h >= 80 THEN 30 WHEN contacts_24h >= 30 THEN 15 ELSE 0 END)
    + (CASE WHEN messages_1h >= 60 THEN 25 WHEN messages_1h >= 20 THEN 10 ELSE 0 END)
    + (CASE WHEN profile_updates_24h >= 5 THEN 15 WHEN profile_updates_24h >= 2 THEN 5 ELSE 0 END)
    + (CASE WHEN device_count_24h >= 5 THEN 15 WHEN device_count_24h >= 3 THEN 5 ELSE 0 END)
    + (CASE WHEN failed_login_count_24h >= 8 THEN 15 WHEN failed_login_count_24h >= 3 THEN 5 ELSE 0 END)
    + (CASE WHEN login_country_changes_24h >= 2 THEN 20 ELSE 0 END)
    + (CASE WHEN password_reset_24h >= 1 THEN 10 ELSE 0 END)
    + (CASE WHEN br >= 0.25 THEN 20 WHEN br >= 0.10 THEN 10 ELSE 0 END)
    + (CASE WHEN lr >= 0.50 THEN 15 WHEN lr >= 0.25 THEN 5 ELSE 0 END)
    - (CASE WHEN lower(plan) IN ('paid', 'enterprise') THEN 10 ELSE 0 END))) AS DOUBLE)"""

# Conservative rules: stricter tiers and two-feature conjunctions.
CONSERVATIVE_SCORE_EXPR = """CAST(GREATEST(0, LEAST(100,
      (CASE WHEN account_age_minutes <= 60 THEN 15 WHEN account_age_minutes <= 1440 THEN 5 ELSE 0 END)
    + (CASE WHEN contacts_24h >= 100 THEN 25 WHEN contacts_24h >= 60 THEN 10 ELSE 0 END)
    + (CASE WHEN messages_1h >= 80 THEN 25 WHEN messages_1h >= 40 THEN 10 ELSE 0 END)
    + (CASE WHEN contacts_24h >= 80 AND messages_1h >= 60 THEN 20 ELSE 0 END)
    + (CASE WHEN profile_updates_24h >= 6 THEN 10 ELSE 0 END)
    + (CASE WHEN device_count_24h >= 6 THEN 10 ELSE 0 END)
    + (CASE WHEN failed_login_count_24h >= 10 THEN 10 ELSE 0 END)
    + (CASE WHEN login_country_changes_24h >= 2 AND failed_login_count_24h >= 3 THEN 25 ELSE 0 END)
    + (CASE WHEN password_reset_24h >= 1 AND login_country_changes_24h >= 1 THEN 15 ELSE 0 END)
    + (CASE WHEN br >= 0.35 THEN 20 ELSE 0 END)
    + (CASE WHEN lr >= 0.60 AND messages_1h >= 40 THEN 15 ELSE 0 END)
    - (CASE WHEN lower(plan) IN ('paid', 'enterprise') THEN 15 ELSE 0 END))) AS DOUBLE)"""

# Recall-heavy rules: looser tiers.
RECALL_HEAVY_SCORE_EXPR = """CAST(GREATEST(0, LEAST(100,
      (CASE WHEN account_age_minutes <= 60 THEN 35 WHEN account_age_minutes <= 1440 THEN 20 ELSE 0 END)
    + (CASE WHEN contacts_24h >= 70 THEN 35 WHEN contacts_24h >= 20 THEN 20 ELSE 0 END)
    + (CASE WHEN messages_1h >= 50 THEN 30 WHEN messages_1h >= 10 THEN 15 ELSE 0 END)
    + (CASE WHEN profile_updates_24h >= 4 THEN 20 WHEN profile_updates_24h >= 2 THEN 10 ELSE 0 END)
    + (CASE WHEN device_count_24h >= 4 THEN 20 WHEN device_count_24h >= 2 THEN 10 ELSE 0 END)
    + (CASE WHEN failed_login_count_24h >= 5 THEN 20 WHEN failed_login_count_24h >= 2 THEN 10 ELSE 0 END)
    + (CASE WHEN login_country_changes_24h >= 1 THEN 20 ELSE 0 END)
    + (CASE WHEN password_reset_24h >= 1 THEN 15 ELSE 0 END)
    + (CASE WHEN br >= 0.15 THEN 20 WHEN br >= 0.05 THEN 10 ELSE 0 END)
    + (CASE WHEN lr >= 0.35 THEN 15 WHEN lr >= 0.15 THEN 5 ELSE 0 END)
    - (CASE WHEN lower(plan) IN ('paid', 'enterprise') THEN 5 ELSE 0 END))) AS DOUBLE)"""

_SCORED = f"""WITH {_CLEAN.strip()},
scored AS (
  SELECT clean.*, {BASELINE_SCORE_EXPR} AS risk_score FROM clean
),
labeled AS (SELECT * FROM scored WHERE label_value IN (0, 1))"""

_FEATURE_COLUMNS = """user_id, as_of_time, label_value, account_age_minutes, contacts_24h, messages_1h,
  profile_updates_24h, device_count_24h, failed_login_count_24h, login_country_changes_24h, password_reset_24h,
  recipient_block_rate_24h, message_link_ratio_1h, plan, target_source, partition_date"""


def _thresholds(values) -> str:
    rows = ", ".join(f"({i}, CAST({float(v)} AS DOUBLE))" for i, v in enumerate(values))
    return f"thresholds AS (SELECT * FROM (VALUES {rows}) AS t(pos, threshold))"


def _metrics_select(groups: str = "") -> str:
    return f"""{groups}t.threshold,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS "precision",
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  tp, fp, fn"""


def _sweep(values) -> str:
    return f"""{_SCORED},
{_thresholds(values)},
counts AS (
  SELECT t.pos, t.threshold,
    CAST(count(l.risk_score) FILTER (WHERE l.label_value = 1 AND l.risk_score >= t.threshold) AS BIGINT) AS tp,
    CAST(count(l.risk_score) FILTER (WHERE l.label_value = 0 AND l.risk_score >= t.threshold) AS BIGINT) AS fp,
    CAST(count(l.risk_score) FILTER (WHERE l.label_value = 1 AND l.risk_score < t.threshold) AS BIGINT) AS fn
  FROM thresholds t LEFT JOIN labeled l ON TRUE
  GROUP BY t.pos, t.threshold
)
SELECT {_metrics_select()} FROM counts t ORDER BY t.pos"""


DEFAULT_THRESHOLDS = [float(t) for t in range(0, 101, 10)]

PRECISION_RECALL_SQL = _sweep([80.0])
THRESHOLD_SWEEP_SQL = _sweep(DEFAULT_THRESHOLDS)
EVALUATE_SCORER_SQL = f"""SELECT *, 'rule_based' AS score_source, 'rule_baseline_v001' AS score_version
FROM ({_sweep(DEFAULT_THRESHOLDS)}) AS s"""

FALSE_POSITIVES_SQL = f"""{_SCORED}
SELECT {_FEATURE_COLUMNS}, risk_score FROM scored
WHERE label_value = 0 AND risk_score >= 80 ORDER BY risk_score DESC"""

FALSE_NEGATIVES_SQL = f"""{_SCORED}
SELECT {_FEATURE_COLUMNS}, risk_score FROM scored
WHERE label_value = 1 AND risk_score < 80 ORDER BY risk_score DESC"""

_BUCKET = "LEAST(FLOOR(GREATEST(0, LEAST(100, risk_score)) / 20) * 20, 80)"

SCORE_BUCKETS_SQL = f"""{_SCORED}
SELECT CAST({_BUCKET} AS DOUBLE) AS score_bucket_start, CAST({_BUCKET} + 20 AS DOUBLE) AS score_bucket_end,
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE label_value = 1) AS BIGINT) AS positive_count,
  CAST(count(*) FILTER (WHERE label_value = 0) AS BIGINT) AS negative_count,
  avg(risk_score) AS average_score,
  CAST(count(*) FILTER (WHERE label_value = 0 AND risk_score >= 80) AS BIGINT) AS false_positive_count,
  CAST(count(*) FILTER (WHERE label_value = 1 AND risk_score < 80) AS BIGINT) AS false_negative_count
FROM labeled GROUP BY 1, 2 ORDER BY 1"""

CALIBRATION_SQL = f"""{_SCORED},
b AS (
  SELECT CAST({_BUCKET} AS DOUBLE) AS score_bucket_start, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE label_value = 1) AS BIGINT) AS positive_count, avg(risk_score) AS average_score
  FROM labeled GROUP BY 1
)
SELECT score_bucket_start, score_bucket_start + 20 AS score_bucket_end, row_count, positive_count,
  positive_count / row_count AS positive_rate, average_score, average_score / 100 AS average_score_probability,
  average_score / 100 - positive_count / row_count AS calibration_gap
FROM b ORDER BY 1"""

WINDOW_METRICS_SQL = f"""{_SCORED},
w AS (
  SELECT epoch_us(as_of_time) // 604800000000 AS wk,
    CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE label_value = 1) AS BIGINT) AS positive_count,
    CAST(count(*) FILTER (WHERE label_value = 0) AS BIGINT) AS negative_count,
    CAST(count(*) FILTER (WHERE label_value = 1 AND risk_score >= 80) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE label_value = 0 AND risk_score >= 80) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE label_value = 1 AND risk_score < 80) AS BIGINT) AS fn
  FROM labeled GROUP BY 1
)
SELECT to_timestamp(wk * 604800) AS window_start, to_timestamp((wk + 1) * 604800) AS window_end,
  row_count, positive_count, negative_count, CAST(80 AS DOUBLE) AS threshold,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS "precision",
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, tp, fp, fn
FROM w ORDER BY 1"""

SEGMENT_METRICS_SQL = f"""{_SCORED},
s AS (
  SELECT COALESCE(lower(trim(plan)), 'unknown') AS segment,
    CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE label_value = 1) AS BIGINT) AS positive_count,
    CAST(count(*) FILTER (WHERE label_value = 1 AND risk_score >= 80) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE label_value = 0 AND risk_score >= 80) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE label_value = 1 AND risk_score < 80) AS BIGINT) AS fn
  FROM labeled GROUP BY 1
)
SELECT segment, row_count, positive_count, CAST(80 AS DOUBLE) AS threshold,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS "precision",
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, tp, fp, fn
FROM s ORDER BY 1"""

_THREE_SCORES = f"""WITH {_CLEAN.strip()},
three AS (
  SELECT user_id, as_of_time, label_value,
    {BASELINE_SCORE_EXPR} AS baseline_score,
    {CONSERVATIVE_SCORE_EXPR} AS conservative_score,
    {RECALL_HEAVY_SCORE_EXPR} AS recall_heavy_score
  FROM clean
),
stacked AS (
  SELECT 'baseline' AS scorer, user_id, as_of_time, label_value, baseline_score AS risk_score FROM three
  UNION ALL SELECT 'conservative', user_id, as_of_time, label_value, conservative_score FROM three
  UNION ALL SELECT 'recall_heavy', user_id, as_of_time, label_value, recall_heavy_score FROM three
)"""

COMPARE_SCORES_SQL = f"""{_THREE_SCORES}
SELECT * FROM three ORDER BY baseline_score DESC"""

COMPARE_SWEEPS_SQL = f"""{_THREE_SCORES},
{_thresholds(DEFAULT_THRESHOLDS)},
scorers AS (SELECT * FROM (VALUES ('baseline'), ('conservative'), ('recall_heavy')) AS s(scorer)),
counts AS (
  SELECT s.scorer, t.threshold,
    CAST(count(x.risk_score) FILTER (WHERE x.label_value = 1 AND x.risk_score >= t.threshold) AS BIGINT) AS tp,
    CAST(count(x.risk_score) FILTER (WHERE x.label_value = 0 AND x.risk_score >= t.threshold) AS BIGINT) AS fp,
    CAST(count(x.risk_score) FILTER (WHERE x.label_value = 1 AND x.risk_score < t.threshold) AS BIGINT) AS fn
  FROM scorers s CROSS JOIN thresholds t
  LEFT JOIN stacked x ON x.scorer = s.scorer AND x.label_value IN (0, 1)
  GROUP BY s.scorer, t.threshold
)
SELECT {_metrics_select("t.scorer, ")} FROM counts t ORDER BY t.scorer, t.threshold"""

COMPARE_ERRORS_SQL = f"""{_THREE_SCORES}
SELECT scorer,
  CASE WHEN label_value = 0 THEN 'false_positive' ELSE 'false_negative' END AS error_type,
  user_id, as_of_time, label_value, risk_score
FROM stacked
WHERE (label_value = 0 AND risk_score >= 80) OR (label_value = 1 AND risk_score < 80)"""


def _means(feature: str, value: str) -> str:
    return f"""SELECT '{feature}' AS feature,
    avg(v) AS all_rows,
    avg(v) FILTER (WHERE label_value = 0 AND risk_score >= 80) AS false_positives,
    avg(v) FILTER (WHERE label_value = 1 AND risk_score < 80) AS false_negatives
  FROM (SELECT {value} AS v, label_value, risk_score FROM labeled) AS x"""


_MEAN_PARTS = [
    ("account_age_minutes", "CAST(account_age_minutes AS DOUBLE)"),
    ("contacts_24h", "CAST(contacts_24h AS DOUBLE)"),
    ("messages_1h", "CAST(messages_1h AS DOUBLE)"),
    ("profile_updates_24h", "CAST(profile_updates_24h AS DOUBLE)"),
    ("device_count_24h", "CAST(device_count_24h AS DOUBLE)"),
    ("failed_login_count_24h", "CAST(failed_login_count_24h AS DOUBLE)"),
    ("login_country_changes_24h", "CAST(login_country_changes_24h AS DOUBLE)"),
    ("password_reset_24h", "CAST(password_reset_24h AS DOUBLE)"),
    ("recipient_block_rate_24h", "br"),
    ("message_link_ratio_1h", "lr"),
]

ERROR_FEATURE_MEANS_SQL = f"""{_SCORED},
m AS (
  {" UNION ALL ".join(_means(f, v) for f, v in _MEAN_PARTS)}
)
SELECT feature, all_rows, false_positives, false_negatives,
  false_positives - all_rows AS fp_minus_all, false_negatives - all_rows AS fn_minus_all
FROM m"""

THRESHOLD_FOR_TARGET_PRECISION_SQL = f"""SELECT * FROM ({_sweep([float(t) for t in range(0, 101)])}) AS s
WHERE tp > 0 AND "precision" >= 0.9 ORDER BY threshold LIMIT 1"""

SCORE_BASELINE_SQL = f"""WITH {_CLEAN.strip()}
SELECT user_id, as_of_time, {BASELINE_SCORE_EXPR} AS risk_score FROM clean"""

SCORE_CONSERVATIVE_SQL = f"""WITH {_CLEAN.strip()}
SELECT user_id, as_of_time, {CONSERVATIVE_SCORE_EXPR} AS risk_score FROM clean"""

SCORE_RECALL_HEAVY_SQL = f"""WITH {_CLEAN.strip()}
SELECT user_id, as_of_time, {RECALL_HEAVY_SCORE_EXPR} AS risk_score FROM clean"""

SCORE_WITH_LINEAGE_SQL = f"""WITH {_CLEAN.strip()}
SELECT user_id, as_of_time, label_value, plan, {BASELINE_SCORE_EXPR} AS risk_score,
  'rule_based' AS score_source, 'rule_baseline_v001' AS score_version
FROM clean"""

SCORE_REASON_CODES_SQL = f"""WITH {_CLEAN.strip()}
SELECT user_id, as_of_time, {BASELINE_SCORE_EXPR} AS risk_score,
  list_filter([
    CASE WHEN account_age_minutes <= 1440 THEN 'account_age_minutes' END,
    CASE WHEN contacts_24h >= 30 THEN 'contacts_24h' END,
    CASE WHEN messages_1h >= 20 THEN 'messages_1h' END,
    CASE WHEN profile_updates_24h >= 2 THEN 'profile_updates_24h' END,
    CASE WHEN device_count_24h >= 3 THEN 'device_count_24h' END,
    CASE WHEN failed_login_count_24h >= 3 THEN 'failed_login_count_24h' END,
    CASE WHEN login_country_changes_24h >= 2 THEN 'login_country_changes_24h' END,
    CASE WHEN password_reset_24h >= 1 THEN 'password_reset_24h' END,
    CASE WHEN br >= 0.10 THEN 'recipient_block_rate_24h' END,
    CASE WHEN lr >= 0.25 THEN 'message_link_ratio_1h' END,
    CASE WHEN lower(plan) IN ('paid', 'enterprise') THEN 'plan_discount' END
  ], lambda x: x IS NOT NULL) AS reason_codes
FROM clean"""

FEATURE_CONTRACT_SQL = """SELECT user_id, as_of_time, label_value, plan,
  len(p) = 0 AS valid, p AS problems
FROM (
  SELECT *, list_filter([
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN as_of_time IS NULL THEN 'as_of_time' END,
    CASE WHEN label_value IS NULL OR label_value NOT IN (0, 1) THEN 'label_value' END,
    CASE WHEN account_age_minutes IS NULL THEN 'account_age_minutes' END,
    CASE WHEN contacts_24h IS NULL THEN 'contacts_24h' END,
    CASE WHEN messages_1h IS NULL THEN 'messages_1h' END,
    CASE WHEN profile_updates_24h IS NULL THEN 'profile_updates_24h' END,
    CASE WHEN device_count_24h IS NULL THEN 'device_count_24h' END,
    CASE WHEN failed_login_count_24h IS NULL THEN 'failed_login_count_24h' END,
    CASE WHEN login_country_changes_24h IS NULL THEN 'login_country_changes_24h' END,
    CASE WHEN password_reset_24h IS NULL THEN 'password_reset_24h' END,
    CASE WHEN recipient_block_rate_24h IS NULL OR isnan(recipient_block_rate_24h) THEN 'recipient_block_rate_24h' END,
    CASE WHEN message_link_ratio_1h IS NULL OR isnan(message_link_ratio_1h) THEN 'message_link_ratio_1h' END,
    CASE WHEN plan IS NULL THEN 'plan' END
  ], lambda x: x IS NOT NULL) AS p
  FROM feature_rows
) AS f"""

# The example volume scorer: contacts plus twice the messages, missing counts
# earning nothing, clipped to [0, 100], with its lineage.
SCORE_CUSTOM_SQL = """SELECT user_id, as_of_time,
  CAST(LEAST(GREATEST(coalesce(contacts_24h, 0) + 2 * coalesce(messages_1h, 0), 0), 100) AS DOUBLE) AS risk_score,
  'custom' AS score_source, 'volume_score_v001' AS score_version
FROM feature_rows"""
