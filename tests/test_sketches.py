"""Tests for column profiles computed from per-batch sketches."""

import math

import numpy as np
import pytest

from panelcast.operators.sketches import Sketch, merge_sketches
from panelcast.operators.statistics import sketch_profile
from panelcast.runtime import create_small_dataframe
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("n_distinct", [3, 300, 40_000, 10**9])
def test_sketch_size_and_error_stay_bounded_after_many_merges(n_distinct):
    values = np.sort(np.random.default_rng(3).integers(n_distinct, size=600_000)) / 8
    [sketch] = merge_sketches(
        [Sketch.of(batch, len(batch))] for batch in np.array_split(values, 280)
    )
    assert (sketch.n_rows, sketch.n_zero, *sketch.extremes) == (
        len(values),
        (values == 0).sum(),
        *values[[0, -1]],
    )
    assert sketch.n_distinct() == pytest.approx(len(np.unique(values)), rel=0.03)
    assert len(sketch.points) <= 2_048
    for q in (0.25, 0.5, 0.75):
        assert (
            np.quantile(values, q - 0.001)
            <= sketch.quantile(q)
            <= np.quantile(values, q + 0.001)
        )


def test_sketch_profile_avoids_explode_and_handles_special_values(spark):
    rows = [
        (-0.0, None, math.nan),
        (1e-9, None, 1.0),
        (None, None, -math.inf),
        (2.0, None, math.nan),
    ]
    df = create_small_dataframe(spark, rows, "a double, b int, c double").repartition(3)
    profile_df = sketch_profile(df, df.columns)
    assert "Generate" not in get_physical_plan(profile_df)
    assert repr(collect_sorted_rows(profile_df)) == repr(
        [
            ("a", 4, 2, 2, 0.0, 0.0, 0.0, 2.0, 2.0),
            ("b", 4, 0, 0, None, None, None, None, None),
            ("c", 4, 0, 3, -math.inf, -math.inf, -math.inf, 1.0, math.nan),
        ]
    )
    assert sketch_profile(df.limit(0), df.columns).count() == 0
