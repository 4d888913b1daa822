"""Feature engineering: transform the panel into one feature row per client and month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import (
    APPLICATION_COUNT,
    APPLICATION_RATE,
    APPLIED,
    CLIENT,
    TIME_TO_APPLICATION,
    KEYS,
    LABEL,
    MONTH,
    TARGETS,
    quoted,
)
from panelcast.operators.applications import time_to_application_columns
from panelcast.operators.frames import affix_columns, join_on_keys
from panelcast.operators.panel import add_derived_measures, dense_panel, panel_measures
from panelcast.operators.temporal import (
    INSERTED,
    add_all_temporal_features,
    add_temporal_features,
    fill_missing_months,
    history_window,
)
from panelcast.sources.schemas import numeric_columns, require_columns


def feature_names(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the keys and targets."""
    return numeric_columns(df, besides=(*KEYS, *TARGETS))


def select_feature_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the keys, the given features and the label."""
    columns = [*KEYS, *features, LABEL]
    return require_columns(df, columns, "Labelled rows").selectExpr(
        *map(quoted, columns)
    )


def build_labelled_features(
    panel: DataFrame,
    *,
    risk_code_to_date: bool = False,
    countdown: bool = False,
    all_used: bool = False,
) -> DataFrame:
    """Build features per client and month, labelled with whether the client applies next month.

    A client's first month has no lags and its last has no label, so both are dropped. Every numeric
    panel column is treated as a measure; the two standard feeds produce 115 features.

    ``risk_code_to_date`` makes every feature point-in-time correct. ``countdown`` adds a second target, the months
    until the client's next application. ``all_used`` returns the same rows but is faster when every feature is read.
    """
    series_df = _build_client_series(panel, risk_code_to_date, countdown)
    return _with_features(series_df, all_used=all_used).filter(F.col(LABEL).isNotNull())


def add_external_features(
    labelled_df: DataFrame, external_df: DataFrame, prefix: str
) -> DataFrame:
    """Left join another monthly table's features onto the labelled rows, prefixing their names.

    The external table's targets are excluded. Unmatched rows get 0 for its features and for ``<prefix>present``.
    """
    features = feature_names(external_df)
    flagged_df = external_df.select(
        *KEYS, *map(quoted, features), F.lit(1).alias("present")
    )
    prefixed_df = affix_columns(flagged_df, [*features, "present"], prefix)
    joined_df = join_on_keys([labelled_df, prefixed_df], only_first=True).filter(
        F.col(LABEL).isNotNull()
    )
    return joined_df.fillna(0, list(map(quoted, feature_names(prefixed_df))))


def build_scoring_features(panel: DataFrame, month: date | None = None) -> DataFrame:
    """Build unlabelled point-in-time features for one month, by default the latest in the panel.

    Only clients observed both in that month and in an earlier one are included.
    """
    scoring_month = F.lit(month or panel.agg(F.max(MONTH)).first()[0]).cast("date")
    series_df = _build_client_series(
        panel.filter(F.col(MONTH) <= scoring_month), risk_code_to_date=False
    )
    return _with_features(series_df, only_month=scoring_month).drop(LABEL)


def build_generic_features(df: DataFrame) -> DataFrame:
    """Fill the missing months of any monthly table and add temporal features for all its numeric columns."""
    measures = feature_names(df)
    return add_temporal_features(
        fill_missing_months(df, measures).drop(INSERTED), measures
    )


def latest_temporal_features(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the temporal features for each client's latest month."""
    dense_df = fill_missing_months(
        df, measures, carried={"_last": F.max(MONTH).over(Window.partitionBy(CLIENT))}
    )
    return add_temporal_features(dense_df, measures, only_month=F.col("_last")).drop(
        "_last", INSERTED
    )


def _build_client_series(
    panel: DataFrame, risk_code_to_date: bool, countdown: bool = False
) -> DataFrame:
    """Return the gap-filled measures, plus the columns that depend on a client's full history."""
    dense_df = add_derived_measures(
        dense_panel(panel, risk_code_to_date=risk_code_to_date).drop(INSERTED)
    )
    if countdown:
        dense_df = dense_df.select("*", time_to_application_columns()[0])
    cumulative_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return dense_df.withColumns(
        {
            APPLICATION_RATE: F.avg(APPLICATION_COUNT).over(cumulative_window),
            "_applies_next": F.lead(APPLIED).over(history_window()).cast("int"),
            "_has_past": F.row_number().over(history_window()) > 1,
        }
    )


def _with_features(
    series_df: DataFrame, only_month: Column | None = None, all_used: bool = False
) -> DataFrame:
    measures = panel_measures(
        series_df.drop(APPLICATION_RATE, TIME_TO_APPLICATION, "_applies_next")
    )
    if all_used:
        features_df = add_all_temporal_features(series_df, measures)
    else:
        features_df = add_temporal_features(series_df, measures, only_month=only_month)
    return (
        features_df.filter("_has_past")
        .selectExpr("*", f"_applies_next AS {LABEL}")
        .drop("_has_past", "_applies_next")
    )
