"""Gap filling, lag features and rolling features for monthly time series per entity.

The input has at most one row per entity and month, so window partition size is bounded by the number of
months. All windows share the same partitioning, so chaining these operators needs only one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.columns import CLIENT, KEYS, MONTH, quoted
from panelcast.functions.arrays import stack_columns
from panelcast.functions.months import months_diff
from panelcast.operators.frames import melt_groups
from panelcast.sources.schemas import require_absent

INSERTED = "inserted"
ROLLING_MONTHS = 12
ROLLING_STATISTICS = ("mean", "std", "median", "max", "min")


def history_window(entity: str = CLIENT, month: str = MONTH) -> WindowSpec:
    """Return a window partitioned by entity and ordered by month, ascending."""
    return Window.partitionBy(entity).orderBy(month)


def fill_missing_months(
    df: DataFrame,
    measures: Sequence[str],
    carried: Mapping[str, Column] | None = None,
    *,
    entity: str = CLIENT,
    month: str = MONTH,
) -> DataFrame:
    """Add rows for the missing months between each entity's first and last month, flagged as ``inserted``.

    Measures are cast to double and set to 0 where they are null or non-finite, and in inserted rows.
    ``carried`` columns are computed on the observed rows and forward-filled into the gaps.
    The query fails at execution time if an entity has a duplicate month.
    """
    carried = carried or {}
    months_to_next = F.coalesce(
        months_diff(F.col(month), F.lead(month).over(history_window(entity, month))),
        F.lit(1),
    )
    duplicate_error = F.raise_error(
        F.format_string(f"{entity} %s has a month twice.", entity)
    )
    observed_df = df.withColumns({**carried, "_span": months_to_next})
    observed_df = observed_df.withColumn(
        "_span", F.when(F.col("_span") > 0, F.col("_span")).otherwise(duplicate_error)
    )
    zero_fill_template = "coalesce(CASE WHEN _step = 0 AND abs(double({0})) < double('inf') THEN double({0}) END, 0D) AS {0}"
    return observed_df.selectExpr(
        "*", "explode(sequence(0, _span - 1, 1)) AS _step"
    ).selectExpr(
        quoted(entity),
        f"add_months({quoted(month)}, _step) AS {quoted(month)}",
        *[zero_fill_template.format(quoted(measure)) for measure in measures],
        *map(quoted, carried),
        f"_step > 0 AS {INSERTED}",
    )


def temporal_feature_names(measure: str) -> list[str]:
    """Return the names of the seven features that ``add_temporal_features`` derives from a measure."""
    return [
        f"lag_{measure}",
        f"diff_{measure}",
        *[f"{measure}_{name}" for name in ROLLING_STATISTICS],
    ]


def order_statistics(array_sql: str, size_sql: str) -> tuple[str, str, str]:
    """Return SQL expressions for the exact median, maximum and minimum of a sorted array; null if it is empty."""
    median_sql = f"(get({array_sql}, shiftright({size_sql} - 1, 1)) + get({array_sql}, shiftright({size_sql}, 1))) * 0.5D"
    return median_sql, f"get({array_sql}, {size_sql} - 1)", f"get({array_sql}, 0)"


def add_temporal_features(
    dense: DataFrame,
    measures: Sequence[str],
    *,
    n_months: int = ROLLING_MONTHS,
    only_month: Column | None = None,
    entity: str = CLIENT,
    month: str = MONTH,
) -> DataFrame:
    """Add each measure's lag, difference and five rolling statistics over ``n_months``, including the current month.

    The input must come from ``fill_missing_months``. Lag, difference and standard deviation are null in an
    entity's first month. Features not selected downstream are pruned. With ``only_month``, only that month's
    row is returned per entity, and its statistics are computed once instead of for every month.
    """
    if n_months < 2:
        raise ValueError("A rolling window needs at least two months.")
    require_absent(
        dense,
        [name for measure in measures for name in temporal_feature_names(measure)],
    )
    entity_window = f"PARTITION BY {quoted(entity)} ORDER BY {quoted(month)}"
    rolling_window = (
        f"{entity_window} ROWS BETWEEN {n_months - 1} PRECEDING AND CURRENT ROW"
    )
    output_filter = F.lit(True)
    if only_month is not None:
        dense = dense.filter(
            F.col(month).between(F.add_months(only_month, 1 - n_months), only_month)
        )
        rolling_window = (
            f"{entity_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        output_filter = F.col(month) == only_month

    window_exprs = [f"int(count(*) OVER ({rolling_window})) AS _n_recent"]
    feature_exprs = []
    for measure in measures:
        value_col, sorted_col = quoted(measure), quoted(f"_{measure}_sorted")
        lag, diff, mean, std, *order_stat_cols = map(
            quoted, temporal_feature_names(measure)
        )
        window_exprs += [
            f"lag({value_col}) OVER ({entity_window}) AS {lag}",
            f"avg({value_col}) OVER ({rolling_window}) AS {mean}",
            f"stddev_samp({value_col}) OVER ({rolling_window}) AS {std}",
            # Sorting a dozen values once is twice as fast as using ``percentile``, ``max`` and ``min``.
            f"sort_array(collect_list({value_col}) OVER ({rolling_window})) AS {sorted_col}",
        ]
        feature_exprs += [lag, f"{value_col} - {lag} AS {diff}", mean, std]
        feature_exprs += [
            f"{sql} AS {name}"
            for sql, name in zip(
                order_statistics(sorted_col, "_n_recent"), order_stat_cols
            )
        ]
    return (
        dense.selectExpr("*", *window_exprs)
        .filter(output_filter)
        .selectExpr(*map(quoted, dense.columns), *feature_exprs)
    )


def add_all_temporal_features(dense: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the same features as ``add_temporal_features``, bit for bit, using vectorized Arrow batches.

    This is faster than sliding window functions but prevents column pruning, so use it when all features are needed.
    """
    feature_cols = [
        name for measure in measures for name in temporal_feature_names(measure)
    ]
    require_absent(dense, feature_cols)
    input_cols = dense.columns
    schema = dense.schema.toNullable()
    for name in feature_cols:
        schema.add(name, "double")
    measure_indices = [input_cols.index(measure) for measure in measures]

    def append_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series = np.zeros((len(measures), ROLLING_MONTHS))
        for batch in batches:
            # A client's rows may span a batch boundary, so prepend the tail of the previous batch.
            series = np.hstack(
                [
                    series[:, 1 - ROLLING_MONTHS :],
                    stack_columns(batch.select(measure_indices).columns),
                ]
            )
            window_sizes = batch.columns[-1].to_numpy()
            features = [
                feature
                for values in series
                for feature in _rolling_features(values, window_sizes)
            ]
            yield pa.record_batch(
                [*batch.columns[:-1], *features], [*input_cols, *feature_cols]
            )

    windowed_df = dense.withColumn(
        "_n_recent",
        F.least(F.row_number().over(history_window()), F.lit(ROLLING_MONTHS)),
    )
    # Rename columns by position because ``mapInArrow`` cannot resolve names that contain a dot.
    renamed_df = windowed_df.sortWithinPartitions(*KEYS).toDF(
        *(f"c{index}" for index in range(len(input_cols) + 1))
    )
    return renamed_df.mapInArrow(append_features, schema)


def _rolling_features(values: np.ndarray, window_sizes: np.ndarray) -> list[pa.Array]:
    """Compute a measure's seven features. Row ``i`` uses the last ``window_sizes[i]`` of its twelve trailing values."""
    windows = sliding_window_view(values, len(window_sizes))
    counts = window_sizes + np.arange(1 - ROLLING_MONTHS, 1)[:, None]
    # Follow the same steps as Spark's ``avg`` and ``stddev_samp`` (Welford, 1962) to get identical rounding.
    total, mean, sum_squares = np.zeros((3, len(window_sizes)))
    for value, count in zip(np.where(counts > 0, windows, 0), np.maximum(counts, 1.0)):
        delta = value - mean
        mean_delta = delta / count
        total = total + value
        mean = mean + mean_delta
        sum_squares = sum_squares + delta * (delta - mean_delta)

    sort_keys = _flip_negatives(
        np.where(np.isnan(values), np.nan, values).view(np.int64)
    )
    sorted_windows = np.sort(
        np.where(
            counts.T > 0,
            sliding_window_view(sort_keys, ROLLING_MONTHS),
            np.iinfo(np.int64).max,
        )
    )
    median_low, median_high, maximum, minimum = (
        _flip_negatives(sorted_windows[np.arange(len(sorted_windows)), index]).view(
            np.float64
        )
        for index in ((window_sizes - 1) // 2, window_sizes // 2, window_sizes - 1, 0)
    )
    nullable_features = (
        windows[-2],
        windows[-1] - windows[-2],
        np.sqrt(sum_squares / np.maximum(window_sizes - 1, 1)),
    )
    lag, diff, std = (
        pa.array(feature, mask=window_sizes == 1) for feature in nullable_features
    )
    return [
        lag,
        diff,
        pa.array(total / window_sizes),
        std,
        *map(pa.array, ((median_low + median_high) * 0.5, maximum, minimum)),
    ]


def _flip_negatives(bits: np.ndarray) -> np.ndarray:
    """Convert double bit patterns to order-preserving integer sort keys, or back. -0.0 sorts below 0.0."""
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)


def unpivot_features(
    features_df: DataFrame,
    measures: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Unpivot wide feature rows to one row per measure, which is easier to read and to chart."""
    column_groups = {
        measure: [measure, *temporal_feature_names(measure)] for measure in measures
    }
    value_cols = ["value", "lag_value", "diff_value", *ROLLING_STATISTICS]
    long_df = melt_groups(
        features_df,
        column_groups,
        "measure",
        value_cols,
        keep=[*keys, *passthrough_cols],
    )
    return long_df.select(*keys, "measure", *value_cols, *passthrough_cols)
