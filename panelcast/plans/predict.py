"""Batch prediction job: score stored feature rows and write per-feature SHAP attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import KEYS, SCORE
from panelcast.models.ensemble import (
    ATTRIBUTION_SUFFIX,
    to_wide_attributions,
    explain,
    rank_top_leads,
)
from panelcast.operators.features import build_scoring_features
from panelcast.operators.frames import melt_groups
from panelcast.sources.model_store import load_model
from panelcast.sources.store import publish, read_table


def predict_and_explain(
    spark: SparkSession, model_path: str, features_path: str, output_path: str
) -> DataFrame:
    """Write keys, score, base value and ``<feature>_shap`` columns as CSV with a header, and read them back.

    The job is map-only and reads just the model's columns. It fails if any of them is missing from the input.
    """
    model = load_model(spark, model_path)
    explained_df = explain(read_table(spark, features_path), model)
    return publish(to_wide_attributions(explained_df, model), output_path, "csv")


def write_leads(
    spark: SparkSession,
    model_path: str,
    panel_path: str,
    output_path: str,
    n_leads: int,
) -> DataFrame:
    """Score the panel's latest month and write the clients most likely to apply next month to CSV."""
    leads = rank_top_leads(
        build_scoring_features(read_table(spark, panel_path)),
        load_model(spark, model_path),
        n_leads,
    )
    return publish(leads, output_path, "csv")


def attribution_names(predictions: DataFrame) -> list[str]:
    """Return the attribution column names in the prediction output."""
    return [name for name in predictions.columns if name.endswith(ATTRIBUTION_SUFFIX)]


def unpivot_predictions(predictions: DataFrame) -> DataFrame:
    """Unpivot the prediction output to one row per client, month and feature."""
    groups = {
        name.removesuffix(ATTRIBUTION_SUFFIX): [name]
        for name in attribution_names(predictions)
    }
    long_df = melt_groups(
        predictions,
        groups,
        "feature",
        ["attribution"],
        keep=[*KEYS, "base_value", SCORE],
    )
    return long_df.select(*KEYS, "feature", "attribution", "base_value", SCORE)
