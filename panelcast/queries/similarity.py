"""Client similarity queries over 61-dimensional profile vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.applications import TOTAL_APPLICATIONS, client_totals
from panelcast.operators.neighbors import (
    approximate_neighbors,
    compare_with_neighbors,
    exact_neighbors,
)
from panelcast.operators.profiles import client_profiles, unit_vectors
from panelcast.plans import explore
from panelcast.queries.inputs import read_panel


def cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's 30 exact nearest neighbors by cosine similarity."""
    return exact_neighbors(_profile_vectors(read_panel(spark, data_dir)))


def approx_cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's 30 approximate nearest neighbors, using far fewer comparisons than an exact search."""
    return approximate_neighbors(_profile_vectors(read_panel(spark, data_dir)))


def neighbor_application_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's application total with those of its nearest neighbors."""
    panel = read_panel(spark, data_dir)
    return compare_with_neighbors(
        exact_neighbors(_profile_vectors(panel)),
        client_totals(panel),
        TOTAL_APPLICATIONS,
    )


def client_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear embedding of the clients, with their application totals."""
    panel = read_panel(spark, data_dir)
    return explore.client_embedding(panel, client_profiles(panel))


def client_neighbor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding that keeps each client close to its 30 nearest neighbors, with application totals."""
    panel = read_panel(spark, data_dir)
    return explore.client_neighbor_map(panel, client_profiles(panel))


def _profile_vectors(panel: DataFrame) -> DataFrame:
    return unit_vectors(client_profiles(panel))
