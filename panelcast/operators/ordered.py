"""Running aggregates and row numbers over groups of any size.

A window function sorts each group in a single task. To avoid that, each group is first range-partitioned
into *blocks*. Each block is sorted independently and starts from the aggregate of the preceding blocks, so
only a group's per-block aggregates ever need to be in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import DEFAULT_SEED, quoted
from panelcast.functions.arrays import stack_columns
from panelcast.runtime import materialize, parallelism, create_small_dataframe

BLOCK = "_block"

_MAX_BUCKETS = 16_384
_SAMPLES_PER_BUCKET = 64
_MIN_SAMPLE_SIZE = 10_000


def sampled_quantiles(
    df: DataFrame, n_rows: int, columns: Sequence[str], n_buckets: int
) -> list[np.ndarray]:
    """Return the approximate quantiles, in ascending order, that split each column into roughly equal buckets.

    They are only used for load balancing and never affect results, so a sample of bounded size is enough.
    """
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    fraction = min(
        max(_SAMPLES_PER_BUCKET * n_buckets, _MIN_SAMPLE_SIZE) / max(n_rows, 1), 1.0
    )
    sample = (
        df.selectExpr(*map(quoted, columns)).sample(fraction, DEFAULT_SEED).toArrow()
    )
    valid_values = [
        values[~np.isnan(values)] for values in stack_columns(sample.columns)
    ]
    probabilities = np.linspace(0, 1, n_buckets + 1)
    return [
        np.quantile(values, probabilities, method="lower") if len(values) else values
        for values in valid_values
    ]


def assign_range_blocks(
    df: DataFrame, column: str, n_blocks: int | None = None
) -> DataFrame:
    """Add a block ID that increases with a numeric column, splitting the rows into ranges of roughly equal size.

    Equal values share a block. The boundaries are computed once up front, so a retried task assigns
    the same blocks. The column must not be null or NaN.
    """
    [boundaries] = sampled_quantiles(
        df, df.count(), [column], n_blocks or 4 * parallelism(df.sparkSession)
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    splits = np.union1d(boundaries + 0.0, [-np.inf, 0.0, np.inf]).tolist()
    blocked_df = Bucketizer(splits=splits, inputCol=column, outputCol=BLOCK).transform(
        df
    )
    return blocked_df.withColumn(BLOCK, F.col(BLOCK).cast("int"))


def add_running_aggregates(
    blocked_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group.

    The input must have a block ID that increases with ``order_col``, which must be unique within a group. Each
    aggregated column ``c`` gets ``c_before``: a running sum (0 in the first row) or maximum (null in the first
    row). A summed column also gets ``c_total``, its sum over the whole group.
    """
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    block_aggs_df = blocked_df.groupBy(*by, BLOCK).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )

    # Each block gets an offset row that aggregates all preceding blocks. Its ``order_col`` is null, so it sorts first.
    block_window = Window.partitionBy(*by).orderBy(sort_order(BLOCK))
    preceding_blocks_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets_df = block_aggs_df.select(
        *by,
        BLOCK,
        *[
            F.coalesce(F.sum(name).over(preceding_blocks_window), F.lit(0)).alias(name)
            for name in sums
        ],
        *[F.max(name).over(preceding_blocks_window).alias(name) for name in maxima],
        *[F.sum(name).over(all_blocks_window).alias(f"{name}_total") for name in sums],
    )

    preceding_rows_window = (
        Window.partitionBy(BLOCK, *by)
        .orderBy(sort_order(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = blocked_df.unionByName(
        block_offsets_df, allowMissingColumns=True
    ).select(
        *map(quoted, blocked_df.drop(BLOCK).columns),
        *[
            agg_func(name).over(preceding_rows_window).alias(f"{name}_before")
            for name, agg_func in agg_funcs.items()
        ],
        *[
            F.first(f"{name}_total").over(preceding_rows_window).alias(f"{name}_total")
            for name in sums
        ],
    )
    return cumulative_df.filter(F.col(order_col).isNotNull())


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    sums: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add ``c_before`` and ``c_total`` for each summed column ``c``, ordered by the numeric ``order_col``.

    ``order_col`` must be unique within a group, so that no single group can skew a block.
    """
    blocked_df = assign_range_blocks(materialize(df), order_col)
    return add_running_aggregates(
        blocked_df, by, order_col, sums=sums, descending=descending
    )


def sort_with_row_index(
    df: DataFrame, order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Sort a DataFrame and prepend a consecutive, 1-based row index column.

    The result stays sorted, so its output files preserve the row order when read in filename order.
    """
    # Checkpoint to fix each row's position within its sorted partition before anything depends on it.
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets, next_index = [], 1
    for partition_id, first_position, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_index - first_position))
        next_index += n_rows
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_partition int, _shift bigint"
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_partition")
    return joined_df.selectExpr(
        f"_position + _shift AS {quoted(index_col)}", *map(quoted, df.columns)
    )
