import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.functions import arrays
from panelcast.functions.months import month_start
from panelcast.functions.numeric import (
    clip,
    finite_or_null,
    safe_ratio,
    signed_log,
    round_column,
)
from panelcast.functions.scores import class_probabilities, predicted_class
from panelcast.runtime import create_small_dataframe
from tests.samples import INF, NAN
from tests.support import month


def apply(spark, function, values, data_type="double"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_month_start_returns_null_for_invalid_months(spark):
    invalid_months = [None, 0, 202300, 202313, 189912, 210001, 20230115, -202301]
    dates = apply(spark, month_start, [190001, 209912, *invalid_months], "int")
    assert dates == [month(1900, 1), month(2099, 12), *[None] * len(invalid_months)]


def test_non_finite_values_become_null(spark):
    assert apply(spark, finite_or_null, [1.5, NAN, INF, -INF, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_safe_ratio_returns_zero_for_zero_or_null_denominator(spark):
    assert apply(
        spark, lambda count: safe_ratio(F.lit(40.0), count), [8.0, 0.0, None]
    ) == [5.0, 0.0, 0.0]


def test_signed_log_preserves_precision_across_magnitudes(spark):
    values = [0.0, 1e-200, -0.3, 7.0, -1e6, 1e8, -1e9, -1e300]
    assert apply(spark, signed_log, values) == pytest.approx(
        [math.asinh(v) for v in values], rel=1e-14, abs=0
    )


def test_clip_returns_null_for_missing_values(spark):
    assert apply(spark, clip, [-INF, 0.25, 1.5, NAN, None]) == [
        0.0,
        0.25,
        1.0,
        None,
        None,
    ]


def test_rounds_half_away_from_zero_without_overflow(spark):
    values = [1 / 128, -1 / 128, 0.1 + 0.2, 1e300, -INF, None]
    assert apply(spark, lambda value: round_column(value, 6), values) == [
        0.007813,
        -0.007813,
        0.3,
        1e300,
        -INF,
        None,
    ]


def test_score_at_threshold_predicts_negative_class(spark):
    assert apply(spark, predicted_class, [0.5, 0.5000001]) == [False, True]


def test_class_probabilities_clips_rates_above_one(spark):
    assert apply(spark, class_probabilities, [0.25, 1.5]) == [[0.75, 0.25], [0.0, 1.0]]


def test_matrices_round_trip_through_sliced_and_chunked_arrow_arrays():
    matrix = np.arange(18.0).reshape(6, 3)
    lists = arrays.matrix_to_lists(matrix)
    assert (
        arrays.lists_to_matrix(pa.chunked_array([lists[1:2], lists[2:]])) == matrix[1:]
    ).all()
    packed = arrays.pack_rows(matrix, np.array([1, 3, 2]))
    assert (arrays.unpack_rows(packed[1:2], 3) == matrix[1:4]).all()
    assert (
        arrays.unpack_rows(pa.chunked_array([packed[2:], packed[:1]]), 3)
        == matrix[[4, 5, 0]]
    ).all()
