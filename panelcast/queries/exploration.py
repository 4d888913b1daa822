"""Queries for exploratory data analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import FEED_MEASURES, RISK_CODE
from panelcast.operators import applications, statistics
from panelcast.operators.features import feature_names
from panelcast.operators.feeds import get_latest_rows
from panelcast.operators.panel import merge_feeds
from panelcast.operators.profiles import client_profiles, unpivot_profiles
from panelcast.plans import explore
from panelcast.queries.inputs import read_all_features, read_feeds, read_panel
from panelcast.runtime import create_scratch_folder
from panelcast.sources.schemas import ACCOUNTS, APPLICATIONS


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the data for its six charts."""
    return explore.write_exploration(
        spark,
        ACCOUNTS.path_in(data_dir),
        APPLICATIONS.path_in(data_dir),
        create_scratch_folder(spark, "exploration"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the panel's columns before imputation."""
    return statistics.column_profile(
        merge_feeds(*read_feeds(spark, data_dir)), [RISK_CODE, *FEED_MEASURES]
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 115 features in one pass, with approximate distinct counts and quartiles."""
    features_df = read_all_features(spark, data_dir)
    return statistics.sketch_profile(features_df, feature_names(features_df))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between panel columns for the heat map."""
    return explore.measure_correlations(read_panel(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 100 equal-width bins for each account and derived measure."""
    return explore.measure_histograms(read_panel(spark, data_dir))


def signed_log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram on a signed log (asinh) scale for each account and derived measure."""
    return explore.signed_log_histograms(read_panel(spark, data_dir))


def seasonal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application rate per calendar month."""
    return applications.seasonal_rate(read_panel(spark, data_dir))


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's applications."""
    return applications.client_totals(read_panel(spark, data_dir))


def totals_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by their number of applications."""
    return applications.totals_histogram(read_panel(spark, data_dir))


def gap_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of months between a client's consecutive applications."""
    return applications.gap_density(
        get_latest_rows(APPLICATIONS.read_from(spark, data_dir))
    )


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's risk code and five summary statistics for each of twelve measures."""
    return unpivot_profiles(client_profiles(read_panel(spark, data_dir)))
