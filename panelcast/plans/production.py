"""Monthly production job: load new deliveries, predict next month, and update the prediction history.

The history holds one stored table per scored month. A run writes only its own month, so earlier predictions
remain unchanged even if later files correct their source data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import KEYS, MODEL, MONTH, SCORE
from panelcast.errors import MissingOutputError, NotEnoughDataError
from panelcast.functions.numeric import double_array
from panelcast.models.ensemble import TreeEnsemble, explain
from panelcast.operators.features import build_scoring_features
from panelcast.plans.monthly_load import load_delivery
from panelcast.sources.files import Location
from panelcast.sources.store import StoredTable, publish, read_table

_MONTH_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"


def predict_month(
    spark: SparkSession,
    panel_path: str,
    model: TreeEnsemble,
    history_path: str,
    new_lines: DataFrame | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load any new lines, score and explain the panel's latest month, and return the full prediction history.

    Existing predictions for that month are overwritten, so the job is safe to rerun, even after an interruption.
    Rejected lines go to ``quarantine_path``, which defaults to a sibling of the panel path. Fails if the model
    requires a feature that is not derived from the panel.
    """
    if new_lines is not None:
        load_delivery(
            new_lines,
            panel_path,
            quarantine_path or f"{str(panel_path).rstrip('/')}_quarantine",
        )
    panel = read_table(spark, panel_path)
    latest_month = panel.agg(F.max(MONTH)).first()[0]
    if latest_month is None:
        raise NotEnoughDataError("The panel has no month to score.")

    feature_names = list(model.feature_names)
    inputs = F.arrays_zip(
        F.lit(feature_names), double_array(feature_names), "attributions"
    )
    predictions = explain(build_scoring_features(panel, latest_month), model).select(
        *KEYS,
        F.lit(model.name).alias(MODEL),
        SCORE,
        "base_value",
        inputs.cast(
            "array<struct<feature: string, feature_value: double, attribution: double>>"
        ).alias("inputs"),
    )
    publish(predictions, f"{history_path}/{latest_month:%Y-%m}")
    return read_history(spark, history_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Return all published predictions, one row per client and month, with the ``inputs`` used for scoring."""
    tables = [
        StoredTable(spark, f"{history_path}/{n}")
        for n in Location(spark, history_path).names(_MONTH_FOLDER_GLOB)
    ]
    folders = [
        folder for table in tables if table.exists() for folder in table.live_folders()
    ]
    if not folders:
        raise MissingOutputError(f"No predictions have been issued to {history_path}.")
    return spark.read.parquet(*folders)
