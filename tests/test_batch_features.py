"""Tests for batched computation of all temporal features."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators.features import build_labelled_features
from panelcast.operators.temporal import (
    add_all_temporal_features,
    add_temporal_features,
)
from panelcast.runtime import materialize
from tests import samples
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def short_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_batched_features_match_window_functions_exactly(spark, short_batches):
    dense_df = spark.range(400).selectExpr(
        "floor(sqrt(id)) AS client_nr",
        "add_months(DATE'2000-01-01', int(id)) AS month_start",
        "xxhash64(id) / 7e9 AS `net.amount`",
        "0.1D AS constant",
        "double(array('0.0', '-0.0', '-1')[pmod(hash(id), 3)]) AS zeros",
        "double(array('1e308', 'inf', '-inf', '1')[least(pmod(hash(id), 20), 3)]) AS huge",
    )
    actual, expected = (
        transform(dense_df, dense_df.columns[2:])
        for transform in (add_all_temporal_features, add_temporal_features)
    )
    assert actual.dtypes == expected.dtypes
    assert list(map(repr, collect_sorted_rows(actual))) == list(
        map(repr, collect_sorted_rows(expected))
    )


def test_full_feature_table_uses_one_shuffle_and_no_sliding_window(spark):
    panel = materialize(
        samples.panel(spark).withColumn("further", F.col("client_nr") * 1.5)
    )
    features_df = build_labelled_features(panel, countdown=True, all_used=True)
    plan = get_physical_plan(features_df)
    assert (
        plan.count("Exchange") == 1
        and "stddev" not in plan
        and "collect_list" not in plan
    )
    assert_same_rows(
        features_df, build_labelled_features(panel, countdown=True), tolerance=0
    )
