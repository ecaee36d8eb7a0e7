"""Each evaluation job agrees with its oracle SQL run in DuckDB."""

import pytest

from riskloom.plans import evaluation, evaluation_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "precision_recall": (evaluation.precision_recall, evaluation_sql.PRECISION_RECALL_SQL),
    "threshold_sweep": (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    "evaluate_scorer": (evaluation.evaluate_scorer, evaluation_sql.EVALUATE_SCORER_SQL),
    "false_positives": (evaluation.false_positives, evaluation_sql.FALSE_POSITIVES_SQL),
    "false_negatives": (evaluation.false_negatives, evaluation_sql.FALSE_NEGATIVES_SQL),
    "score_buckets": (evaluation.score_buckets, evaluation_sql.SCORE_BUCKETS_SQL),
    "calibration": (evaluation.calibration, evaluation_sql.CALIBRATION_SQL),
    "window_metrics": (evaluation.window_metrics, evaluation_sql.WINDOW_METRICS_SQL),
    "segment_metrics": (evaluation.segment_metrics, evaluation_sql.SEGMENT_METRICS_SQL),
    "compare_scores": (evaluation.compare_scores, evaluation_sql.COMPARE_SCORES_SQL),
    "compare_sweeps": (evaluation.compare_sweeps, evaluation_sql.COMPARE_SWEEPS_SQL),
    "compare_errors": (evaluation.compare_errors, evaluation_sql.COMPARE_ERRORS_SQL),
    "error_feature_means": (evaluation.error_feature_means, evaluation_sql.ERROR_FEATURE_MEANS_SQL),
    "threshold_for_target_precision": (
        evaluation.threshold_for_target_precision,
        evaluation_sql.THRESHOLD_FOR_TARGET_PRECISION_SQL,
    ),
    "score_baseline": (evaluation.score_baseline, evaluation_sql.SCORE_BASELINE_SQL),
    "score_conservative": (evaluation.score_conservative, evaluation_sql.SCORE_CONSERVATIVE_SQL),
    "score_recall_heavy": (evaluation.score_recall_heavy, evaluation_sql.SCORE_RECALL_HEAVY_SQL),
    "score_with_lineage": (evaluation.score_with_lineage, evaluation_sql.SCORE_WITH_LINEAGE_SQL),
    "score_custom": (evaluation.score_custom, evaluation_sql.SCORE_CUSTOM_SQL),
    "score_reason_codes": (evaluation.score_reason_codes, evaluation_sql.SCORE_REASON_CODES_SQL),
    "feature_contract": (evaluation.feature_contract, evaluation_sql.FEATURE_CONTRACT_SQL),
}

ORDERED = {"threshold_sweep": [0], "evaluate_scorer": [0], "score_buckets": [0], "window_metrics": [0]}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle_sql(spark, name, scale):
    from tests.conftest import sf_dir

    base = sf_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck_rows(base, sql), ORDERED.get(name))
