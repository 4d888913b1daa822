"""Queries for scoring, explaining and backtesting the catalog's saved models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import APPLICATION_RATE, KEYS, LABEL, MODEL, MONTH, SCORE
from panelcast.functions.scores import sigmoid
from panelcast.models import ensemble
from panelcast.models.baseline import BASELINE, RateModel
from panelcast.models.ensemble import TreeEnsemble
from panelcast.operators.features import build_scoring_features
from panelcast.operators.metrics import classification_metrics
from panelcast.plans import predict
from panelcast.plans.production import predict_month
from panelcast.queries.inputs import (
    holdout_features,
    required_features,
    new_workspace,
    read_features,
    read_panel,
    workspace_with_panel,
)
from panelcast.sources.model_store import (
    load_catalog_model,
    load_catalog_models,
    save_model,
)
from panelcast.sources.schemas import EXPORT_LINES
from panelcast.sources.store import publish

# Catalog names for the production model and for the feature set of models that read the feature table.
CHAMPION = "champion"
PANEL_FEATURE_SET = "panel"


def predict_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job with the champion on the holdout months and return the CSV unpivoted by feature."""
    model = load_catalog_model(spark, data_dir, CHAMPION)
    workspace = new_workspace(spark)
    save_model(spark, model, workspace.model)
    publish(holdout_features(spark, data_dir, model.feature_names), workspace.holdout)
    predictions = predict.predict_and_explain(
        spark, workspace.model, workspace.holdout, workspace.predictions
    )
    return predict.unpivot_predictions(predictions)


def monthly_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the champion before and after loading the archived deliveries, and return the history by feature."""
    model = load_catalog_model(spark, data_dir, CHAMPION)
    workspace = workspace_with_panel(spark, data_dir)
    run_prediction = partial(
        predict_month, spark, workspace.panel, model, workspace.prediction_history
    )
    run_prediction()
    history = run_prediction(
        EXPORT_LINES.read_from(spark, data_dir), workspace.load_quarantine
    )
    return history.select(*KEYS, F.inline("inputs"), "base_value", SCORE)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature table with every saved panel model."""
    models = load_catalog_models(spark, data_dir, feature_set=PANEL_FEATURE_SET)
    return ensemble.score_with_models(read_features(spark, data_dir), models)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved panel model's features by attribution magnitude on the holdout set."""
    models = load_catalog_models(spark, data_dir, feature_set=PANEL_FEATURE_SET)
    return ensemble.attribution_summary(
        holdout_features(spark, data_dir, required_features(models)), models
    )


def attribution_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the champion's holdout attributions vary with each feature's value."""
    model = load_catalog_model(spark, data_dir, CHAMPION)
    return ensemble.attribution_spread(
        holdout_features(spark, data_dir, model.feature_names), model
    )


def next_month_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 clients that the champion ranks most likely to apply next month, each with an explanation."""
    model = load_catalog_model(spark, data_dir, CHAMPION)
    return ensemble.rank_top_leads(
        build_scoring_features(read_panel(spark, data_dir)), model
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twelve metrics for every saved panel model and the baseline on the same holdout months."""
    models = load_catalog_models(spark, data_dir, feature_set=PANEL_FEATURE_SET)
    holdout_df = holdout_features(
        spark, data_dir, required_features(models, APPLICATION_RATE)
    )
    metrics = classification_metrics(_score_with_baseline(holdout_df, models), [MODEL])
    return metrics.withColumnRenamed("prevalence", "random_score")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ranking metrics and Brier scores for the champion and the baseline."""
    champion = load_catalog_model(spark, data_dir, CHAMPION)
    scores = _score_with_baseline(read_features(spark, data_dir), [champion])
    return classification_metrics(scores, [MODEL, MONTH]).select(
        MODEL,
        MONTH,
        "n_rows",
        "prevalence",
        "average_precision",
        "roc_auc",
        "brier_score_loss",
    )


def _score_with_baseline(
    features_df: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    score_exprs = {
        BASELINE: F.col(SCORE),
        **{model.name: sigmoid(model.margin(features_df)) for model in models},
    }
    return ensemble.stack_model_outputs(
        RateModel().transform(features_df), score_exprs, SCORE, keep=[MONTH, LABEL]
    )
