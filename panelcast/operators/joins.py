"""A salted full outer join for skewed keys.

Adaptive query execution splits skewed partitions for inner, left and right joins, but not for full outer
joins, and a full outer join cannot be broadcast either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import quoted
from panelcast.runtime import parallelism, create_small_dataframe

# Cap the number of salted keys to bound the broadcast size. Any remaining key is smaller than each
# salted key, so it is a small fraction of the work and is joined without salting.
MAX_SPLIT_KEYS = 10_000


def skewed_full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_piece: int = 20_000
) -> DataFrame:
    """Return the rows of ``left.join(right, keys, "full")``, salting hot keys to spread them across tasks.

    For a hot key, the larger side's rows are distributed across salt buckets and the smaller side's rows are
    replicated to every bucket. Rows with a null key never match, so they are distributed but not replicated.
    """
    keys = list(keys)
    hot_keys_df = _find_hot_keys(left, right, keys, rows_per_piece)
    if hot_keys_df is None:
        return left.join(right, keys, "full")
    joined_df = _salt_rows(left, hot_keys_df, keys, "left").join(
        _salt_rows(right, hot_keys_df, keys, "right"), [*keys, "_piece"], "full"
    )
    # Drop replicas whose bucket has no rows from the other side: their matches are in other buckets.
    return joined_df.filter("_left_dealt OR _right_dealt").drop(
        "_piece", "_left_dealt", "_right_dealt"
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_piece: int
) -> DataFrame | None:
    """Find the keys whose join output exceeds ``rows_per_piece``, with each key's replicated side and bucket count."""
    spark = left.sparkSession
    keys_df = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    n_left = F.count_if("_left")
    n_right = F.count_if(~F.col("_left"))
    keys_not_null = F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    n_pairs = F.when(keys_not_null, n_left.cast("double") * n_right)
    key_sizes_df = keys_df.groupBy(*keys).agg(
        F.greatest(n_pairs, n_left + n_right).alias("_size"),
        F.when(~keys_not_null, "neither")
        .when(n_left < n_right, "left")
        .otherwise("right")
        .alias("_copied"),
    )
    n_buckets = F.ceil(
        F.least(F.col("_size") / rows_per_piece, F.lit(4 * parallelism(spark)))
    )
    hot_keys_df = (
        key_sizes_df.filter(F.col("_size") > rows_per_piece)
        .orderBy(F.desc("_size"))
        .limit(MAX_SPLIT_KEYS)
        .select(F.struct(*keys).alias("_key"), "_copied", n_buckets.alias("_n_pieces"))
    )
    hot_key_rows = hot_keys_df.collect()
    salt_specs = [
        (row["_key"].asDict(), row["_copied"], row["_n_pieces"]) for row in hot_key_rows
    ]
    return (
        create_small_dataframe(spark, salt_specs, hot_keys_df.schema)
        if salt_specs
        else None
    )


def _salt_rows(
    df: DataFrame, hot_keys_df: DataFrame, keys: list[str], side: str
) -> DataFrame:
    # Include the input partition ID in the salt so that exact duplicates are also spread across buckets.
    salted_df = df.withColumn(
        "_salt", F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns))
    )
    joined_df = salted_df.join(
        F.broadcast(hot_keys_df), F.struct(*keys) == F.col("_key"), "left"
    )
    n_buckets = F.coalesce("_n_pieces", F.lit(1))
    is_distributed = ~F.col("_copied").eqNullSafe(side)
    buckets = F.when(is_distributed, F.array(F.pmod("_salt", n_buckets))).otherwise(
        F.sequence(F.lit(0), n_buckets - 1)
    )
    return joined_df.select(
        *map(quoted, df.columns),
        is_distributed.alias(f"_{side}_dealt"),
        F.explode(buckets).alias("_piece"),
    )
