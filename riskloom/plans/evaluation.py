"""Evaluation jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected. They read ``feature_rows``, score it in the
same projection as the scan, and aggregate. Those with a ``scorer`` judge any
scorer: a rule set, a user's function or a trained model (``model.column``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.rules import BASELINE, RULE_SETS
from riskloom.operators import metrics, scoring
from riskloom.operators.contracts import check_feature_rows
from riskloom.operators.scoring import BASELINE_SOURCE, ScoreSource, Scorer
from riskloom.sources.tables import read_table


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_rows")


def scored_rows(spark: SparkSession, base_dir: str, scorer: Scorer = BASELINE) -> DataFrame:
    """Stored feature rows with a risk score appended. Rows that the scorer gives
    no score, such as a model's rows without usable features, are left out."""
    return scoring.add_risk_score(feature_rows(spark, base_dir), scorer).filter(F.col("risk_score").isNotNull())


def precision_recall(
    spark: SparkSession, base_dir: str, threshold: float = 80.0, scorer: Scorer = BASELINE
) -> DataFrame:
    """Baseline precision, recall and confusion counts at one threshold."""
    return metrics.precision_recall(scored_rows(spark, base_dir, scorer), threshold)


def threshold_sweep(
    spark: SparkSession, base_dir: str, thresholds: Sequence[float] = metrics.DEFAULT_THRESHOLDS,
    scorer: Scorer = BASELINE,
) -> DataFrame:
    """Baseline metrics at each threshold of a list, in list order."""
    return metrics.confusion_sweep(scored_rows(spark, base_dir, scorer), thresholds)


def evaluate_scorer_outputs(
    df: DataFrame,
    scorer: Scorer = BASELINE,
    source: ScoreSource = BASELINE_SOURCE,
    thresholds: Sequence[float] = metrics.DEFAULT_THRESHOLDS,
) -> tuple[DataFrame, DataFrame]:
    """(scored rows with lineage, sweep with lineage) for any scorer."""
    scored = scoring.add_risk_score(df, scorer, source)
    sweep = metrics.confusion_sweep(scored, thresholds)
    sweep = sweep.withColumns({"score_source": F.lit(source.name), "score_version": F.lit(source.version)})
    return scored, sweep


def evaluate_scorer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sweep of the baseline scorer tagged with its lineage."""
    return evaluate_scorer_outputs(feature_rows(spark, base_dir))[1]


def false_positives(
    spark: SparkSession, base_dir: str, threshold: float = 80.0, scorer: Scorer = BASELINE
) -> DataFrame:
    return metrics.false_positives(scored_rows(spark, base_dir, scorer), threshold)


def false_negatives(
    spark: SparkSession, base_dir: str, threshold: float = 80.0, scorer: Scorer = BASELINE
) -> DataFrame:
    return metrics.false_negatives(scored_rows(spark, base_dir, scorer), threshold)


def score_buckets(
    spark: SparkSession, base_dir: str, bucket_size: float = 20, threshold: float = 80.0, scorer: Scorer = BASELINE
) -> DataFrame:
    return metrics.score_buckets(scored_rows(spark, base_dir, scorer), bucket_size, threshold)


def calibration(spark: SparkSession, base_dir: str, bucket_size: float = 20, scorer: Scorer = BASELINE) -> DataFrame:
    return metrics.calibration(scored_rows(spark, base_dir, scorer), bucket_size)


def window_metrics(
    spark: SparkSession, base_dir: str, threshold: float = 80.0, window: str = "7 days", scorer: Scorer = BASELINE
) -> DataFrame:
    return metrics.window_metrics(scored_rows(spark, base_dir, scorer), threshold, window)


def segment_metrics(
    spark: SparkSession, base_dir: str, threshold: float = 80.0, scorer: Scorer = BASELINE
) -> DataFrame:
    return metrics.segment_metrics(scored_rows(spark, base_dir, scorer), threshold)


def compare_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three rule scores side by side, highest baseline score first."""
    return scoring.compare_scores(feature_rows(spark, base_dir), RULE_SETS)


def compare_sweeps(
    spark: SparkSession, base_dir: str, thresholds: Sequence[float] = metrics.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Sweeps of the three rule sets, stacked and tagged by scorer."""
    return metrics.sweep_by_scorer(scoring.long_scores(feature_rows(spark, base_dir), RULE_SETS), thresholds)


def compare_errors(spark: SparkSession, base_dir: str, threshold: float = 80.0) -> DataFrame:
    """Misclassified rows of every rule set, tagged by scorer and error type."""
    return metrics.errors_by_scorer(scoring.long_scores(feature_rows(spark, base_dir), RULE_SETS), threshold)


def error_feature_means(
    spark: SparkSession, base_dir: str, threshold: float = 80.0, scorer: Scorer = BASELINE
) -> DataFrame:
    return metrics.error_feature_means(scored_rows(spark, base_dir, scorer), threshold)


def threshold_for_target_precision(
    spark: SparkSession, base_dir: str, target_precision: float = 0.9, scorer: Scorer = BASELINE
) -> DataFrame:
    return metrics.lowest_threshold_for_precision(scored_rows(spark, base_dir, scorer), target_precision)


def score_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score_rows(feature_rows(spark, base_dir), RULE_SETS["baseline"])


def score_conservative(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score_rows(feature_rows(spark, base_dir), RULE_SETS["conservative"])


def score_recall_heavy(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score_rows(feature_rows(spark, base_dir), RULE_SETS["recall_heavy"])


LINEAGE_COLUMNS = ["user_id", "as_of_time", "label_value", "plan", "risk_score", "score_source", "score_version"]


def score_with_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated feature rows with the baseline score and its lineage (key,
    label, plan and the three added columns)."""
    return scoring.add_risk_score(feature_rows(spark, base_dir), BASELINE, BASELINE_SOURCE).select(*LINEAGE_COLUMNS)


def volume_score(frame):
    """Example user scorer over a pandas frame of the scorer inputs: messages
    and contacts of the last day as a 0-100 volume score, missing counts
    earning nothing."""
    volume = frame["contacts_24h"].fillna(0) + 2 * frame["messages_1h"].fillna(0)
    return volume.clip(lower=0, upper=100).astype("float64")


CUSTOM_SOURCE = ScoreSource("custom", "volume_score_v001")


def score_custom(spark: SparkSession, base_dir: str, scorer: Scorer | None = None,
                 source: ScoreSource = CUSTOM_SOURCE) -> DataFrame:
    """Score the feature rows with a user-supplied scorer (by default a
    vectorised pandas function run on Arrow batches) and tag the lineage."""
    scorer = scorer if scorer is not None else scoring.PandasScorer(volume_score)
    scored = scoring.add_risk_score(feature_rows(spark, base_dir), scorer, source)
    return scored.select("user_id", "as_of_time", "risk_score", "score_source", "score_version")


def score_reason_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.reason_codes(feature_rows(spark, base_dir), BASELINE)


def feature_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row: whether it is usable for scoring and which fields are not."""
    checked = check_feature_rows(feature_rows(spark, base_dir))
    return checked.select("user_id", "as_of_time", "label_value", "plan", "valid", "problems")
