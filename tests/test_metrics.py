import json
from pathlib import Path

import numpy as np
import pytest

from panelcast.operators import metrics
from panelcast.plans.report import write_reports
from panelcast.queries.evaluation import approx_ranking_metrics
from panelcast.queries.evaluation_sql import LOGGED_SCORES, ranking_metrics_sql
from panelcast.runtime import create_small_dataframe
from tests.samples import COUNT_FEATURES, NAN, make_count_features_df
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_shuffle_write_bytes,
)

# One tie across the labels, and one score exactly at the threshold.
SCORES = [
    (0, 0.1),
    (0, 0.2),
    (0, 0.4),
    (1, 0.4),
    (1, 0.5),
    (0, 0.6),
    (1, 0.8),
    (1, 0.9),
]
INVALID_SCORES = [(None, 0.9), (1, None), (1, NAN)]


def make_scores_df(spark, rows):
    return create_small_dataframe(spark, rows, "label int, score double")


def test_classification_metrics_match_hand_computed_values(spark):
    assert metrics.classification_metrics(
        make_scores_df(spark, SCORES + INVALID_SCORES)
    ).first().asDict() == pytest.approx(
        {
            "n_rows": 8,
            "prevalence": 0.5,
            "accuracy": 0.625,
            "balanced_accuracy": 0.625,
            "average_precision": 0.854167,
            "roc_auc": 0.84375,
            "f1": 0.571429,
            "precision": 0.666667,
            "recall": 0.5,
            "cohen_kappa": 0.25,
            "matthews_corrcoef": 0.258199,
            "zero_one_loss": 0.375,
            "brier_score_loss": 0.15375,
            "log_loss": 0.461695,
        },
        abs=1e-6,
    )


def test_undefined_metrics_are_null_for_single_class_input(spark):
    result = metrics.classification_metrics(
        make_scores_df(spark, [(0, 0.0), (0, 0.2)])
    ).first()
    assert (result.average_precision, result.roc_auc, result.cohen_kappa) == (
        None,
        None,
        None,
    )
    assert (result.balanced_accuracy, result.f1, result.matthews_corrcoef) == (
        1.0,
        0.0,
        0.0,
    )


def test_metrics_are_null_without_valid_scores(spark):
    assert tuple(
        metrics.classification_metrics(make_scores_df(spark, INVALID_SCORES)).first()
    )[:4] == (0, None, None, None)


def test_losses_are_finite_for_confident_wrong_predictions(spark):
    result = metrics.probability_losses(
        make_scores_df(spark, [(1, 0.0), (0, 7.0)])
    ).first()
    assert (result.brier_score_loss, result.log_loss) == pytest.approx((1.0, 34.538776))


def test_large_counts_do_not_overflow(spark):
    scores_df = spark.range(600_000).selectExpr(
        "int(id % 2) AS label", "double(id % 2) AS score"
    )
    assert metrics.threshold_metrics(scores_df).first().matthews_corrcoef == 1.0


def test_precision_recall_curve_integrates_to_average_precision(spark):
    curve_df = metrics.precision_recall_points(
        metrics.curve_points(make_scores_df(spark, SCORES))
    )
    _, precision, recall = np.transpose(
        collect_sorted_rows(curve_df, "n_flagged", "precision", "recall")
    )
    assert len(precision) == 7
    assert precision @ np.diff(recall, prepend=0) == pytest.approx(0.854167, abs=1e-6)


def test_approximate_ranking_metrics_are_within_tolerance_across_score_distributions(
    spark,
):
    rng = np.random.default_rng(5)
    base_scores = rng.random(3_000)
    labels = (rng.random(3_000) < base_scores**4).astype(int)
    distributions = {
        "spread": base_scores,
        "tied": base_scores.round(1),
        "near zero": base_scores**8 * 1e-9,
        "tiny": base_scores * 1e-200,
        "near one": 1 - (1 - base_scores) * 1e-10,
        "narrow": 0.3 + base_scores * 1e-9,
    }
    rows = [
        (name, *row)
        for name, scores in distributions.items()
        for row in zip(labels, scores)
    ]
    scores_df = create_small_dataframe(
        spark, rows, "shape string, label int, score double"
    )
    approx_rows = collect_sorted_rows(
        metrics.approximate_ranking_metrics(scores_df, ["shape"])
    )
    for approx_row, exact_row in zip(
        approx_rows,
        collect_sorted_rows(metrics.ranking_metrics(scores_df, ["shape"])),
        strict=True,
    ):
        assert approx_row == pytest.approx(exact_row, abs=0.004)


def test_approximate_ranking_metrics_of_logged_scores_are_within_tolerance(
    spark, awkward_dir
):
    expected = run_sql(
        ranking_metrics_sql(LOGGED_SCORES, "model_name, month_start"), awkward_dir
    )
    assert_same_rows(
        approx_ranking_metrics(spark, awkward_dir), expected, tolerance=0.004
    )


def test_report_is_single_json_object_with_nulls_for_missing_metrics(spark, tmp_path):
    scores_df = make_scores_df(spark, SCORES).selectExpr("*", "'trees' AS model_name")
    write_reports(
        metrics.classification_metrics(scores_df, ["model_name"]), "baseline", tmp_path
    )
    [report] = [
        json.loads(path.read_text()) for path in Path(tmp_path).glob("*/part-*.json")
    ]
    assert (
        report["model_name"],
        report["random_score"],
        report["model_metrics"]["recall"],
    ) == ("trees", 0.5, 0.5)
    assert report["baseline_metrics"] == dict.fromkeys(metrics.METRICS)


def test_single_feature_metrics_are_exact_across_blocks(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=300)
    base_values = rng.normal(size=300) + labels
    columns = {
        "spread": base_values,
        "tied": base_values.round() + 1e-9 * base_values,
        "constant": np.zeros(300),
        "gaps": np.where(
            base_values > 1.5, np.inf, np.where(base_values < 0, np.nan, base_values)
        ),
    }
    rows = [
        *zip(labels.tolist(), *(values.tolist() for values in columns.values())),
        (None, 1.0, 1.0, 1.0, 1.0),
    ]
    features_df = create_small_dataframe(
        spark,
        rows,
        "label int, spread double, tied double, constant double, gaps double",
    )
    results = metrics.single_feature_metrics(
        features_df.repartition(3), list(columns), block_rows=40
    ).collect()
    assert sorted(row.feature for row in results) == sorted(columns)
    for name, *actual in results:
        is_valid = ~np.isnan(columns[name])
        values, is_positive = columns[name][is_valid].round(6), labels[is_valid] == 1
        expected = [
            np.mean(
                [is_positive[values >= value].mean() for value in values[is_positive]]
            ),
            np.mean(
                [is_positive[values <= value].mean() for value in values[is_positive]]
            ),
            np.mean(
                [
                    (values[~is_positive] < value) + (values[~is_positive] == value) / 2
                    for value in values[is_positive]
                ]
            ),
        ]
        assert actual == pytest.approx(expected, abs=1e-12)


def test_single_feature_metrics_shuffle_less_than_raw_input_size(spark):
    high_cardinality_exprs = [
        f"{name} * 1000 + client_nr AS {name}" for name in COUNT_FEATURES
    ]
    features_df = make_count_features_df(spark, 20_000).selectExpr(
        "label", *high_cardinality_exprs
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(
        metrics.single_feature_metrics(features_df, COUNT_FEATURES).collect()
    ) == len(COUNT_FEATURES)
    assert (
        get_shuffle_write_bytes(spark) - bytes_before < 8 * len(COUNT_FEATURES) * 20_000
    )
