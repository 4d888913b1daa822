"""Exploratory data analysis job that builds the source tables for the charts.

All tables cover observed months only. Missing measures are ignored rather than filled with 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    BEHAVIOUR_MEASURES,
    CALENDAR_MONTH,
    CLIENT,
    MEASURES,
    RISK_CODE,
)
from panelcast.functions.numeric import signed_log
from panelcast.operators import applications, statistics
from panelcast.operators.frames import union_all
from panelcast.operators.maps import project_pca, neighbor_map
from panelcast.operators.neighbors import approximate_neighbors
from panelcast.operators.panel import add_derived_measures, build_panel
from panelcast.operators.profiles import client_profiles, unpivot_profiles, unit_vectors
from panelcast.runtime import map_concurrently, materialize
from panelcast.sources.deliveries import read_records
from panelcast.sources.schemas import FEEDS
from panelcast.sources.store import publish


@dataclass(frozen=True)
class Chart:
    """A function that builds a chart's table from the panel, and SQL expressions for its series, item and value."""

    table: Callable[[DataFrame], DataFrame]
    series: str
    item: str
    value: str


def measure_correlations(panel: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the fourteen measures, the risk code and the calendar month."""
    return statistics.pearson_matrix(
        add_derived_measures(panel), [*MEASURES, RISK_CODE, CALENDAR_MONTH]
    )


def measure_histograms(panel: DataFrame) -> DataFrame:
    """Compute histograms of the twelve account and derived measures, with 100 equal-width bins each."""
    return statistics.histograms(add_derived_measures(panel), BEHAVIOUR_MEASURES)


def signed_log_histograms(panel: DataFrame) -> DataFrame:
    """Compute the measure histograms on a signed log scale, so long tails don't obscure the distributions."""
    return statistics.histograms(
        add_derived_measures(panel), BEHAVIOUR_MEASURES, scale=signed_log
    )


def client_embedding(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute a PCA embedding of the client profiles, with application totals for colouring the points."""
    return _with_totals(project_pca(unit_vectors(profiles)), panel)


def client_neighbor_map(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute an embedding that keeps each client close to its 30 nearest neighbours, with application totals."""
    vectors_df = unit_vectors(profiles)
    return _with_totals(
        neighbor_map(project_pca(vectors_df), approximate_neighbors(vectors_df)), panel
    )


def _with_totals(embedding_df: DataFrame, panel: DataFrame) -> DataFrame:
    return embedding_df.join(applications.client_totals(panel).drop("n_months"), CLIENT)


CHARTS = {
    "pearson_matrix": Chart(
        measure_correlations, "column_a", "column_b", "correlation"
    ),
    "measure_histograms": Chart(measure_histograms, "measure", "bin", "n_rows"),
    "signed_log_histograms": Chart(signed_log_histograms, "measure", "bin", "n_rows"),
    "seasonal_rate": Chart(
        applications.seasonal_rate, "'all'", CALENDAR_MONTH, "application_rate"
    ),
    "totals_histogram": Chart(
        applications.totals_histogram, "'all'", "bin", "n_clients"
    ),
    "gap_density": Chart(applications.gap_density, "'all'", "bin", "density"),
}


def write_exploration(
    spark: SparkSession,
    accounts_path: str,
    applications_path: str,
    output_dir: str,
    *,
    from_csv: bool = False,
    with_neighbor_map: bool = False,
) -> DataFrame:
    """Write one table per chart, the client profiles, the PCA embedding and, optionally, the non-linear embedding.

    Returns the chart values read back from storage, keyed by ``chart``, ``series`` and ``item``.
    """
    feeds = [
        read_records(spark, path, feed) if from_csv else feed.read(spark, path)
        for feed, path in zip(FEEDS, (accounts_path, applications_path))
    ]
    panel = materialize(build_panel(*feeds))
    profiles = materialize(client_profiles(panel))
    table_builders = {
        "client_embedding": lambda panel: client_embedding(panel, profiles),
        "client_profile": lambda panel: unpivot_profiles(profiles),
        **{name: chart.table for name, chart in CHARTS.items()},
    }
    if with_neighbor_map:
        table_builders["client_neighbor_map"] = lambda panel: client_neighbor_map(
            panel, profiles
        )
    published_dfs = map_concurrently(
        spark,
        lambda name: publish(table_builders[name](panel), f"{output_dir}/{name}"),
        table_builders,
    )
    tables_by_name = dict(zip(table_builders, published_dfs))
    return union_all(
        tables_by_name[name].selectExpr(
            f"'{name}' AS chart",
            f"{chart.series} AS series",
            f"string({chart.item}) AS item",
            f"double({chart.value}) AS value",
        )
        for name, chart in CHARTS.items()
    )
