"""Descriptive statistics of numeric columns: profiles, Pearson correlations and histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.columns import quoted
from panelcast.functions.arrays import stack_columns
from panelcast.functions.numeric import round_array, clip, finite_or_null
from panelcast.operators.frames import melt, map_indices_to_names
from panelcast.operators.ordered import add_running_aggregates, assign_range_blocks
from panelcast.operators.sketches import SKETCH_SCHEMA, Sketch, merge_sketches
from panelcast.runtime import materialize, create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
N_HISTOGRAM_BINS = 100

_PAIR_SUMMARY_SCHEMA = "pair long, n long, mean array<double>, products array<double>, low array<double>, high array<double>"
_SKETCH_PROFILE_SCHEMA = pa.schema(
    [("place", pa.int32())]
    + [(name, pa.int64()) for name in ("n_rows", "n_zero", "n_distinct")]
    + [(name, pa.float64()) for name in ("min", *QUARTILES, "max")]
)


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact column profiles: missing, zero and distinct counts, moments and quartiles.

    All statistics are derived from value counts. Quartiles use cumulative counts, which avoids moving
    all of a column's values to a single partition.
    """
    long_df = melt(df, columns, "column_name").withColumn(
        "value", finite_or_null(F.col("value"))
    )
    counts_df = materialize(
        long_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )
    non_null_df = assign_range_blocks(counts_df.where("value IS NOT NULL"), "value")
    cumulative_df = add_running_aggregates(
        non_null_df.selectExpr("*", "n * value AS mass"),
        ["column_name"],
        "value",
        sums=["n", "mass"],
    )

    value = F.col("value")
    n = F.col("n")
    n_total = F.col("n_total")
    mean = F.when(n == n_total, value).otherwise(F.col("mass_total") / n_total)
    stats_df = cumulative_df.groupBy("column_name").agg(
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)).alias("std"),
        F.min(value).alias("min"),
        *[
            _exact_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("max"),
    )
    # Zero-count placeholder rows keep every column in the profile when the input is empty.
    placeholders_df = create_small_dataframe(
        df.sparkSession, [(name, None, 0) for name in columns], counts_df.schema
    )
    by_column = counts_df.unionByName(placeholders_df).groupBy("column_name")
    return by_column.agg(
        F.sum(n).alias("n_rows"),
        F.expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
        F.expr("sum(if(value = 0, n, 0)) AS n_zero"),
        F.count(value).alias("n_distinct"),
    ).join(stats_df, "column_name", "left")


def _exact_quantile(probability: float) -> Column:
    """Interpolate linearly between the two sorted values around the rank ``probability * (n - 1)``."""
    rank = probability * (F.col("n_total") - 1)
    lower = F.max(F.when(F.col("n_before") <= F.floor(rank), F.col("value")))
    upper = F.max(F.when(F.col("n_before") <= F.ceil(rank), F.col("value")))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def sketch_profile(
    df: DataFrame, columns: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Profile many columns in a single pass, shuffling only sketches.

    Counts and min/max are exact. Distinct counts have a standard error near 1%, and quartiles have a rank
    error of about 0.1%. Values are rounded to ``decimals`` places to ignore floating-point noise.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sketch_column(column: pa.Array) -> Sketch:
            # Adding 0.0 normalizes -0.0 to 0.0 before hashing.
            return Sketch.of(
                round_array(column.drop_null().to_numpy(), decimals) + 0.0, len(column)
            )

        for index, merged in enumerate(
            merge_sketches([*map(sketch_column, batch.columns)] for batch in batches)
        ):
            yield pa.RecordBatch.from_pylist([{"place": index, **merged._asdict()}])

    values_df = df.selectExpr(
        *[f"double({quoted(name)}) AS c{index}" for index, name in enumerate(columns)]
    )
    sketches_df = values_df.mapInArrow(
        sketch_partition, f"place bigint, {SKETCH_SCHEMA}"
    )
    profile_df = sketches_df.groupBy("place").applyInArrow(
        _profile_from_sketches, from_arrow_schema(_SKETCH_PROFILE_SCHEMA)
    )
    return map_indices_to_names(profile_df, columns, "feature")


def _profile_from_sketches(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    [sketch] = merge_sketches(
        [Sketch.from_row(row)] for batch in batches for row in batch.to_struct_array()
    )
    min_value, max_value = sketch.extremes.tolist() or (None, None)
    counts = (sketch.n_rows, sketch.n_zero, sketch.n_distinct())
    profile_row = (
        key[0].as_py(),
        *counts,
        min_value,
        *map(sketch.quantile, QUARTILES.values()),
        max_value,
    )
    yield pa.record_batch(
        [[value] for value in profile_row], schema=_SKETCH_PROFILE_SCHEMA
    )


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column pair, using pairwise-complete observations.

    The correlation is null where it is undefined: for fewer than two rows or a constant column.
    """
    # Reduce each batch to one summary per pair. Co-moments are centred on the batch means, then adjusted to the
    # global means (Chan, Golub and LeVeque, 1979), which avoids precision loss for values far from zero.
    n_columns = len(columns)
    values_df = df.selectExpr(
        *[f"double({quoted(name)}) AS c{index}" for index, name in enumerate(columns)]
    )
    summaries_df = materialize(
        values_df.mapInArrow(_pair_summaries, _PAIR_SUMMARY_SCHEMA)
    )
    means_df = summaries_df.groupBy("pair").agg(
        *[F.expr(f"sum(n * mean[{a}]) / sum(n) AS overall{a}") for a in (0, 1)]
    )

    def merge_comoments(a: int, b: int) -> Column:
        return F.expr(
            f"sum(products[{2 * a + b}] + n * (mean[{a}] - overall{a}) * (mean[{b}] - overall{b}))"
        )

    coefficient = F.try_divide(
        merge_comoments(0, 1),
        F.sqrt(merge_comoments(0, 0)) * F.sqrt(merge_comoments(1, 1)),
    )
    has_variance = F.expr("min(low[0]) < max(high[0]) AND min(low[1]) < max(high[1])")
    by_pair = summaries_df.join(F.broadcast(means_df), "pair").groupBy("pair")
    correlations_df = by_pair.agg(
        F.sum("n").alias("n_rows"),
        F.when(has_variance, clip(coefficient, -1.0, 1.0)).alias("correlation"),
    )
    column_pairs = [
        (name_a, name_b, min(a, b) * n_columns + max(a, b))
        for a, name_a in enumerate(columns)
        for b, name_b in enumerate(columns)
    ]
    matrix_df = create_small_dataframe(
        df.sparkSession, column_pairs, "column_a string, column_b string, pair int"
    )
    return matrix_df.join(correlations_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n_rows, 0) AS n_rows",
        "if(column_a = column_b, sign(correlation), correlation) AS correlation",
    )


def _pair_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = stack_columns(batch.columns)
        summaries = []
        is_finite = np.isfinite(values)
        for a, b in combinations_with_replacement(range(len(values)), 2):
            pair_values = values[[a, b]].compress(is_finite[a] & is_finite[b], axis=1)
            if n_rows := pair_values.shape[1]:
                mean = pair_values.mean(axis=1)
                centred = pair_values - mean[:, None]
                comoments = np.einsum("an,bn->ab", centred, centred).ravel()
                summaries.append(
                    (
                        a * len(values) + b,
                        n_rows,
                        mean,
                        comoments,
                        pair_values.min(axis=1),
                        pair_values.max(axis=1),
                    )
                )
        if summaries:
            yield pa.record_batch(
                [*map(pa.array, zip(*summaries))],
                ["pair", "n", "mean", "products", "low", "high"],
            )


def equal_width_bins(
    long_df: DataFrame, name_col: str, value_col: str, n_bins: int
) -> DataFrame:
    """Assign each unpivoted value a ``bin``, one of ``n_bins`` equal-width bins over its source column's range.

    Also adds the range bounds, ``low`` and ``high``. The last bin includes its upper edge, and the range
    of a constant column is widened by 0.5 on both sides. The input is scanned twice.
    """
    value = F.col(value_col)
    low = F.col("low")
    high = F.col("high")
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds_df = long_df.groupBy(name_col).agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    bin_index = F.least(
        F.floor(F.try_divide(n_bins * (value - low), high - low)), F.lit(n_bins - 1)
    )
    return long_df.join(F.broadcast(bounds_df), name_col).withColumn(
        "bin", bin_index.cast("int")
    )


def bin_edges(n_bins: int) -> list[Column]:
    """Return the ``lower_edge`` and ``bin_width`` expressions for the output of ``equal_width_bins``."""
    return [
        F.expr(f"low + bin * (high - low) / {n_bins} AS lower_edge"),
        F.expr(f"(high - low) / {n_bins} AS bin_width"),
    ]


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int = N_HISTOGRAM_BINS,
    scale: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count each column's finite values in equal-width bins over its range, including empty bins.

    If ``scale`` is given, it is applied before binning and the bin edges are on the transformed scale.
    """
    long_df = melt(df, columns, "measure").where(
        finite_or_null(F.col("value")).isNotNull()
    )
    if scale:
        long_df = long_df.withColumn("value", scale(F.col("value")))
    group_cols = ["measure", "low", "high"]
    counts_df = (
        equal_width_bins(long_df, "measure", "value", n_bins)
        .groupBy(*group_cols, "bin")
        .count()
    )
    bins_df = _explode_bins(
        counts_df.groupBy(*group_cols).agg(_counts_by_bin()), n_bins
    )
    return bins_df.select("measure", "bin", *bin_edges(n_bins), "n_rows")


def integer_histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Count integers in bins with edges 0, 1, ..., ``n_bins``. The last bin includes its upper edge.

    Every row also includes the total counts of in-range (``n_inside``) and all other (``n_outside``) values.
    """
    value, out_of_range_bin = F.col(column), -1
    bin_index = F.when(
        value.between(0, n_bins), F.least(value, F.lit(n_bins - 1))
    ).otherwise(out_of_range_bin)
    counts_df = df.groupBy(bin_index.cast("int").alias("bin")).count()
    totals_df = counts_df.agg(
        _counts_by_bin(),
        F.expr(
            f"coalesce(sum(count) FILTER (WHERE bin != {out_of_range_bin}), 0) AS n_inside"
        ),
        F.expr(
            f"coalesce(sum(count) FILTER (WHERE bin = {out_of_range_bin}), 0) AS n_outside"
        ),
    )
    return _explode_bins(totals_df, n_bins).select(
        "bin", "n_rows", "n_inside", "n_outside"
    )


def _counts_by_bin() -> Column:
    return F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")


def _explode_bins(counts_df: DataFrame, n_bins: int) -> DataFrame:
    bins_df = counts_df.selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin")
    return bins_df.selectExpr("*", "coalesce(try_element_at(counts, bin), 0) AS n_rows")
