"""Queries for time-series validation, the naive baseline, and metrics on logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    APPLICATION_RATE,
    FOLD_PREFIX,
    HOLDOUT,
    KEYS,
    LABEL,
    MODEL,
    MONTH,
    SCORE,
    SPLIT,
)
from panelcast.models.baseline import RateBaseline
from panelcast.models.validation import cross_validate, fit_and_score
from panelcast.operators import metrics, splits
from panelcast.plans.report import unpivot_reports, write_reports
from panelcast.queries.inputs import read_features, split_features
from panelcast.runtime import materialize, create_scratch_folder
from panelcast.sources.schemas import SCORED_ROWS, TRAINING_ROWS

# Model name of the naive baseline in ``scored_rows``.
LOGGED_BASELINE = "history_rate"

_BY_SPLIT = (MODEL, SPLIT)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature table's chronological train/holdout split."""
    return splits.describe_split(split_features(spark, data_dir, features=()))


def fold_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature table's months into five cross-validation blocks and return the size of each."""
    return splits.fold_calendar(read_features(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ``training_rows`` to four expanding-window cross-validation folds."""
    return splits.assign_folds(TRAINING_ROWS.read_from(spark, data_dir)).select(
        "fold", *KEYS, "role", LABEL
    )


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout months using each client's historical application rate."""
    split = split_features(spark, data_dir, [APPLICATION_RATE])
    scored_df = fit_and_score(RateBaseline(), split.train, split.holdout)
    return scored_df.select(
        *KEYS, APPLICATION_RATE, SCORE, "score_negative", "predicted", LABEL
    )


def baseline_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the naive baseline on the training months as a benchmark for tuned models."""
    return cross_validate(
        RateBaseline(), split_features(spark, data_dir, [APPLICATION_RATE]).train
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and its eight derived metrics per logged model and split."""
    return metrics.threshold_metrics(SCORED_ROWS.read_from(spark, data_dir), _BY_SPLIT)


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and log loss per logged model and split."""
    return metrics.probability_losses(SCORED_ROWS.read_from(spark, data_dir), _BY_SPLIT)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC AUC per logged model and split."""
    return metrics.ranking_metrics(SCORED_ROWS.read_from(spark, data_dir), _BY_SPLIT)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision and ROC AUC per logged model and month, to within 0.004."""
    return metrics.approximate_ranking_metrics(
        SCORED_ROWS.read_from(spark, data_dir), (MODEL, MONTH)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of the ROC curve per logged model and split."""
    return metrics.curve_points(SCORED_ROWS.read_from(spark, data_dir), _BY_SPLIT)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of the precision-recall curve per logged model and split."""
    return metrics.precision_recall_points(roc_curve(spark, data_dir), _BY_SPLIT)


def fold_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each metric across folds for every logged model."""
    fold_scores = SCORED_ROWS.read_from(spark, data_dir).filter(
        F.col(SPLIT).startswith(FOLD_PREFIX)
    )
    return metrics.fold_means(
        metrics.classification_metrics(fold_scores, _BY_SPLIT), [MODEL]
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged model's holdout report as JSON and return one row per model and metric."""
    holdout_scores = SCORED_ROWS.read_from(spark, data_dir).filter(
        F.col(SPLIT) == HOLDOUT
    )
    holdout_metrics = materialize(
        metrics.classification_metrics(holdout_scores, [MODEL])
    )
    return unpivot_reports(
        write_reports(
            holdout_metrics, LOGGED_BASELINE, create_scratch_folder(spark, "report")
        )
    )
