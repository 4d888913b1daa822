import math

import numpy as np
import pytest

from panelcast.operators import statistics
from panelcast.operators.features import feature_names
from panelcast.queries.exploration import approx_feature_profile
from panelcast.queries.inputs import read_features
from panelcast.runtime import create_small_dataframe
from tests.samples import NAN
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def figures(spark):
    rows = [
        (0.0, 0.1, None, None),
        (1.0, 0.1, None, 4.0),
        (1.0, 0.1, None, None),
        (10.0, 0.1, None, None),
    ]
    return create_small_dataframe(
        spark,
        [*rows, (NAN, 0.1, None, None)],
        "x double, flat double, absent double, lone double",
    )


def test_column_profile_is_exact_and_undefined_statistics_are_null(figures):
    profile = {
        row[0]: row[1:]
        for row in statistics.column_profile(figures, figures.columns).collect()
    }
    assert profile["x"] == pytest.approx(
        (5, 1, 1, 3, 3.0, math.sqrt(22), 0.0, 0.75, 1.0, 3.25, 10.0)
    )
    assert profile["flat"] == (5, 0, 0, 1, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1)
    assert profile["lone"] == (5, 4, 0, 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)
    assert profile["absent"] == (5, 5, 0, 0, *[None] * 7)


def test_column_profile_handles_empty_input(figures):
    assert collect_sorted_rows(statistics.column_profile(figures.limit(0), ["x"])) == [
        ("x", 0, 0, 0, 0, *[None] * 7)
    ]


def test_correlation_is_null_for_constant_and_disjoint_columns(figures):
    correlation_df = statistics.pearson_matrix(figures.repartition(3), figures.columns)
    assert correlation_df.count() == 16
    assert collect_sorted_rows(
        correlation_df.filter("column_a = 'x'"), "column_b", "n_rows", "correlation"
    ) == [
        ("absent", 0, None),
        ("flat", 4, None),
        ("lone", 1, None),
        ("x", 4, 1.0),
    ]


def test_correlation_is_numerically_stable_with_large_offsets(spark):
    x, noise = np.random.default_rng(3).normal(size=(2, 500))
    df = create_small_dataframe(
        spark, zip(x + 1e8, x + noise - 1e8), "a double, b double"
    )
    actual = (
        statistics.pearson_matrix(df, ["a", "b"])
        .filter("column_a < column_b")
        .first()
        .correlation
    )
    assert actual == pytest.approx(np.corrcoef(x, x + noise)[0, 1], abs=1e-6)


def test_correlation_handles_columns_constant_within_partitions(spark):
    df = spark.range(0, 400, 1, 4).selectExpr(
        "id div 100 AS a", "pow(id div 100, 2) AS b"
    )
    actual = (
        statistics.pearson_matrix(df, ["a", "b"])
        .filter("column_a < column_b")
        .first()
        .correlation
    )
    assert actual == pytest.approx(np.corrcoef([0, 1, 2, 3], [0, 1, 4, 9])[0, 1])
    assert collect_sorted_rows(statistics.pearson_matrix(df.limit(0), ["a"])) == [
        ("a", "a", 0, None)
    ]


def test_histograms_include_max_in_last_bin_and_pad_constant_ranges(figures):
    bins_df = statistics.histograms(figures, ["x", "lone", "absent"], n_bins=2)
    assert collect_sorted_rows(bins_df) == [
        ("lone", 0, 3.5, 0.5, 0),
        ("lone", 1, 4.0, 0.5, 1),
        ("x", 0, 0.0, 5.0, 3),
        ("x", 1, 5.0, 5.0, 1),
    ]


def test_integer_histogram_counts_out_of_range_values(spark):
    totals_df = create_small_dataframe(
        spark, [(0,), (30,), (31,), (32,), (-1,)], "total bigint"
    )
    bins_df = statistics.integer_histogram(totals_df, "total", 31)
    assert collect_sorted_rows(bins_df.filter("n_rows > 0")) == [
        (0, 1, 3, 2),
        (30, 2, 3, 2),
    ]
    assert collect_sorted_rows(
        statistics.integer_histogram(totals_df.limit(0), "total", 31)
    ) == [(i, 0, 0, 0) for i in range(31)]


def test_approx_feature_profile_is_within_tolerance_of_exact_statistics(
    spark, medium_dir
):
    features_df = read_features(spark, medium_dir)
    arrow_table = features_df.toArrow()
    profile = approx_feature_profile(spark, medium_dir).collect()
    assert sorted(row.feature for row in profile) == sorted(feature_names(features_df))
    for row in profile:
        values = np.sort(arrow_table[row.feature].to_numpy().round(6))
        assert (row.n_rows, row.n_zero) == (len(values), (values == 0).sum())
        assert (row["min"], row["max"]) == pytest.approx(
            (values[0], values[-1]), abs=1.1e-6
        )
        assert row.n_distinct == pytest.approx(len(np.unique(values)), rel=0.05)
        for name, q in statistics.QUARTILES.items():
            low, high = np.quantile(values, [q - 0.004, q + 0.004])
            assert low - 1.1e-6 <= row[name] <= high + 1.1e-6
