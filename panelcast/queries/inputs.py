"""Input readers and workspace helpers shared across queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.ensemble import TreeEnsemble
from panelcast.operators.features import select_feature_columns, build_labelled_features
from panelcast.operators.panel import build_panel
from panelcast.operators.splits import TimeSplit, time_split
from panelcast.plans.featurize import build_feature_table
from panelcast.plans.preprocess import build_and_store_panel
from panelcast.plans.workspace import Workspace
from panelcast.runtime import materialize, materialize_wide, create_scratch_folder
from panelcast.sources.schemas import ACCOUNTS, APPLICATIONS


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ACCOUNTS.read_from(spark, data_dir), APPLICATIONS.read_from(spark, data_dir)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(*read_feeds(spark, data_dir))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as a lazy plan, so that unused columns are pruned."""
    return build_labelled_features(read_panel(spark, data_dir))


def read_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for callers that use every column."""
    return build_labelled_features(read_panel(spark, data_dir), all_used=True)


def split_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] | None = None
) -> TimeSplit:
    """Materialize the given features (all by default) and split them into training and holdout months."""
    if features is None:
        return time_split(materialize_wide(read_all_features(spark, data_dir)))
    return time_split(
        materialize_wide(
            select_feature_columns(read_features(spark, data_dir), features)
        )
    )


def holdout_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Materialize the given features for just the holdout months. Finding the cutoff needs only keys and labels."""
    return materialize(
        select_feature_columns(
            time_split(read_features(spark, data_dir)).holdout, features
        )
    )


def required_features(
    models: Iterable[TreeEnsemble], *extra_features: str
) -> list[str]:
    """Return the sorted, deduplicated names of the models' features and ``extra_features``."""
    return sorted(
        {*extra_features, *(name for model in models for name in model.feature_names)}
    )


def new_workspace(spark: SparkSession) -> Workspace:
    return Workspace(create_scratch_folder(spark, "workspace"))


def workspace_with_panel(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = new_workspace(spark)
    build_and_store_panel(*read_feeds(spark, data_dir), workspace.panel)
    return workspace


def workspace_with_features(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = workspace_with_panel(spark, data_dir)
    build_feature_table(spark, workspace.panel, workspace.features)
    return workspace
