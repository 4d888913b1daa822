"""DataFrame helpers for renaming columns, unions, joins and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import KEYS, quoted


def affix_columns(
    df: DataFrame, columns: Iterable[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Rename the given columns by adding a prefix or a suffix."""
    return df.withColumnsRenamed({name: prefix + name + suffix for name in columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_on_keys(
    dfs: Iterable[DataFrame], keys: Sequence[str] = KEYS, *, only_first: bool = False
) -> DataFrame:
    """Full outer join DataFrames that each have one row per key.

    ``only_first`` uses a left join instead, and avoids shuffling the first DataFrame if it is already
    partitioned by the leading key. That key should have few rows per value, such as a client's monthly rows.
    """

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        if not only_first:
            return left.join(right, list(keys), "full")
        (left_key, right_key), *other_pairs = [
            (F.col(quoted(key)), F.col(quoted(f"_right_{key}"))) for key in keys
        ]
        # Spark partitions both sides by all equi-join keys, but not by keys in a range predicate.
        conditions = [
            left_key == right_key,
            *(lhs.between(rhs, rhs) for lhs, rhs in other_pairs),
        ]
        return left.join(
            affix_columns(right, keys, "_right_"), conditions, "left"
        ).drop(*(f"_right_{k}" for k in keys))

    return reduce(join_pair, dfs)


def build_partition_filter(df: DataFrame, partition_column: str) -> Column:
    """Build an ``IN`` filter from a partition column's distinct values, using literals to enable partition pruning.

    The column must have low cardinality, as valid months and hash buckets do.
    """
    return F.col(partition_column).isin(
        [value for value, in df.select(partition_column).distinct().collect()]
    )


def melt(
    df: DataFrame, columns: Sequence[str], name_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of column name and ``value``."""
    return melt_groups(
        df, {name: [name] for name in columns}, name_column, ["value"], keep
    )


def map_indices_to_names(
    df: DataFrame, names: Sequence[str], name_column: str
) -> DataFrame:
    """Replace the zero-based index column ``place`` with the corresponding entry of ``names``."""
    return df.select(F.lit(list(names))[F.col("place")].alias(name_column), "*").drop(
        "place"
    )


def melt_groups(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    name_column: str,
    value_columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named groups of numeric columns into one row per group, casting the values to double."""
    stack_args = []
    for name, columns in groups.items():
        stack_args += [
            F.lit(name),
            *[F.expr(f"double({quoted(column)})") for column in columns],
        ]
    stacked = F.stack(F.lit(len(groups)), *stack_args).alias(
        name_column, *value_columns
    )
    return df.select(*map(quoted, keep), stacked)
