"""End-to-end tests for the batch jobs. The CSV data is synthetic."""

import re
from pathlib import Path

import numpy as np
import pytest

from panelcast import cli
from panelcast.operators.metrics import METRICS, ranking_metrics
from panelcast.operators.splits import time_split
from panelcast.plans.workspace import Workspace
from panelcast.queries import prediction
from panelcast.sources.store import read_table
from tests import samples
from tests.support import month


@pytest.fixture
def workspace(tmp_path):
    return Workspace(tmp_path / "workspace")


@pytest.fixture
def csv_paths(tmp_path):
    paths = [tmp_path / "accounts.csv", tmp_path / "applications.csv"]
    for path, rows in zip(paths, (samples.ACCOUNT_ROWS, samples.APPLICATION_ROWS)):
        records = [
            ",".join("NA" if value is None else str(value) for value in row)
            for row in rows
        ]
        path.write_text(
            "\n".join([",client_nr,yearmonth", *records, "export finished"])
        )
    return paths


def test_explore_writes_all_chart_profile_and_embedding_tables(
    spark, tmp_path, csv_paths
):
    accounts, applications, output = map(str, (*csv_paths, tmp_path / "charts"))
    path_args = [
        "--accounts",
        accounts,
        "--applications",
        applications,
        "--output",
        output,
    ]
    assert cli.main(["explore", "--csv", "--neighbor-map", *path_args]) == 0
    assert {
        path.name: read_table(spark, path).count() for path in Path(output).iterdir()
    } == {
        "pearson_matrix": 256,
        "measure_histograms": 1_200,
        "signed_log_histograms": 1_200,
        "seasonal_rate": 5,
        "totals_histogram": 31,
        "gap_density": 31,
        "client_profile": 36,
        "client_embedding": 3,
        "client_neighbor_map": 3,
    }


def test_prediction_history_has_attributions_for_two_months(spark, small_dir):
    history = prediction.monthly_prediction_run(spark, small_dir).toPandas()
    grouped = history.groupby(["client_nr", "month_start"])
    assert history.month_start.nunique() == 2 and set(grouped.size()) == {16}
    np.testing.assert_allclose(
        grouped.score.first(),
        1 / (1 + np.exp(-grouped.attribution.sum() - grouped.base_value.first())),
    )
