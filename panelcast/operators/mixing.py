"""Seeded random grouping and sampling based on key hashes, deterministic across retries and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.runtime import parallelism

_MIN_GROUP_ROWS = 1_024
_MAX_GROUP_ROWS = 65_536

# Limit the rows per task so that the sort by group should not spill, even with wide rows.
_MOST_TASK_ROWS = 131_072


def apply_to_random_groups(
    df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    seed: int,
    func: Callable[[int, pa.Table], pa.Table],
    schema: StructType | str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Split the ``n_rows`` rows into disjoint random groups and call ``func(group_id, table)`` on each.

    A hash of the unique ``keys`` determines each row's group and its position in that group. The groups are
    therefore evenly sized and independent of the input's order and partitioning. If ``n_partitions`` is set,
    the output partitions and their order are also independent of the cluster.
    """
    rows_per_group = min(max(16 * math.isqrt(n_rows), _MIN_GROUP_ROWS), _MAX_GROUP_ROWS)
    n_groups = max(math.ceil(n_rows / rows_per_group), 1)
    if n_partitions:
        n_groups = math.ceil(n_groups / n_partitions) * n_partitions
    key_hash = F.xxhash64(F.lit(seed), *keys)
    assigned_df = df.withColumns(
        {"_draw": key_hash, "_group": F.pmod(key_hash, F.lit(n_groups)).cast("int")}
    )
    sort_keys = [(name, "ascending") for name in ("_draw", *keys)]

    def apply_in_hash_order(group: pa.Table) -> pa.Table:
        return func(
            group["_group"][0].as_py(),
            group.sort_by(sort_keys).drop_columns(["_draw", "_group"]),
        )

    n_tasks = min(
        n_groups, max(parallelism(df.sparkSession), math.ceil(n_rows / _MOST_TASK_ROWS))
    )
    partitioned_df = assigned_df.repartitionById(n_partitions or n_tasks, "_group")
    return partitioned_df.groupBy("_group").applyInArrow(apply_in_hash_order, schema)


def collect_random_sample(
    df: DataFrame, n_rows: int, keys: Sequence[str], sample_size: int, seed: int
) -> pa.Table:
    """Collect a random sample of the ``n_rows`` rows by taking the ``sample_size`` lowest key hashes."""
    normalized_hash = F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5
    # Pre-filter so that each partition does not send a full ``sample_size`` rows to the final merge.
    return (
        df.filter(normalized_hash <= (2 * sample_size + 100) / n_rows)
        .orderBy(normalized_hash)
        .limit(sample_size)
        .toArrow()
    )
