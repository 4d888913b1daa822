"""Partition documents into shards of nearly equal byte size using histogram sort (Kalé and Krishnan, 1993).

Exact byte counts below candidate keys are aggregated across all partitions, and only intervals that contain an
unresolved splitter are refined. These aggregations read two numbers per row. The documents themselves are
shuffled once, after all splitters are known.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.joins import named, unique_column_name
from panelcast.runtime import materialize, parallelism, create_small_dataframe

ROW_OVERHEAD_BYTES = 16

_TEXT_BITS, _ID_BITS, _PROBE_BITS = 36, 24, 6
_KEY_BITS = _TEXT_BITS + _ID_BITS

# Each histogram pass collects at most 2 ** _PROBE_BITS rows per range to the driver.
_MAX_RANGES = 20_000


class Splitters(NamedTuple):
    """Range start keys in ascending order, and the exact number of rows below each."""

    keys: np.ndarray
    rows_below: np.ndarray


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    tolerance: float = 0.002,
    bytes_per_task: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the columns ``size``, ``shard`` and ``slot`` (consecutive from 0 within each shard).

    A row's size is the UTF-8 byte length of its text (0 if null) plus ``ROW_OVERHEAD_BYTES``. Each shard boundary
    is within ``tolerance`` times the shard size of its ideal position, or else at the nearest row boundary, so
    a row larger than a shard leaves some shards empty. Rows are in a seeded random order with identical texts
    adjacent; a boundary splits such a group only if the tolerance requires it. Rows with the same id (including
    null) and text are never split. Empty input returns an empty result.

    Large shards are split into ranges in the same way, so no task sorts much more than ``bytes_per_task``.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_column = unique_column_name("key", docs)
    range_column = unique_column_name("range", docs)
    doc_id = named(id_column)
    text = named(text_column)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    keyed = docs.withColumns({key_column: _sort_key(doc_id, text, seed), "size": size})
    weights = materialize(keyed.select(F.col(key_column).alias("key"), "size"))

    total_bytes = weights.agg(F.sum("size")).first()[0] or 0
    n_tasks = min(
        max(total_bytes / bytes_per_task, parallelism(docs.sparkSession)), _MAX_RANGES
    )
    ranges_per_shard = math.ceil(n_tasks / n_shards)
    targets = (
        np.arange(1, n_shards * ranges_per_shard)
        / (n_shards * ranges_per_shard)
        * total_bytes
    )
    is_shard_boundary = (
        np.arange(1, n_shards * ranges_per_shard) % ranges_per_shard == 0
    )
    splitters = find_splitters(
        weights,
        targets,
        np.where(is_shard_boundary, tolerance, 0.05 / ranges_per_shard)
        * total_bytes
        / n_shards,
    )
    # Clamp each shard's ranges to its boundaries, so the boundaries do not depend on the number of ranges.
    starts, offsets = (
        _clamp_to_shard_boundaries(np.r_[0, values], ranges_per_shard)
        for values in splitters
    )

    partitioned = keyed.withColumn(
        range_column, _find_range_index(F.col(key_column), starts)
    ).repartitionById(len(starts), F.col(range_column))
    row_number = F.row_number().over(
        Window.partitionBy(range_column).orderBy(key_column, doc_id, text)
    )
    first_slots = F.lit(
        offsets - np.repeat(offsets[::ranges_per_shard], ranges_per_shard)
    )
    shard = F.floor(F.col(range_column) / ranges_per_shard).cast("int")
    return partitioned.withColumns(
        {"shard": shard, "slot": first_slots[F.col(range_column)] + row_number - 1}
    ).drop(key_column, range_column)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    weights: DataFrame, targets: np.ndarray, tolerances: np.ndarray
) -> Splitters:
    """Find a key per target with that many bytes below it, within tolerance. ``weights`` has ``(key, size)`` rows."""
    lower_bounds, bytes_below, rows_below = np.zeros((3, len(targets)), np.int64)
    unresolved = np.flatnonzero(targets > tolerances)
    shift = _KEY_BITS
    while len(unresolved):
        shift -= _PROBE_BITS
        bin_starts, n_bytes, n_rows, is_splittable = _histogram(
            weights, np.unique(lower_bounds[unresolved]), shift
        )
        cum_bytes = np.r_[0, np.cumsum(n_bytes)]
        cum_rows = np.r_[0, np.cumsum(n_rows)]
        first_bin = np.searchsorted(bin_starts, lower_bounds[unresolved])
        target_bin = (
            np.searchsorted(
                cum_bytes,
                targets[unresolved] - bytes_below[unresolved] + cum_bytes[first_bin],
            )
            - 1
        )

        undershoot = targets[unresolved] - (
            bytes_below[unresolved] + cum_bytes[target_bin] - cum_bytes[first_bin]
        )
        overshoot = n_bytes[target_bin] - undershoot
        is_resolved = (
            np.minimum(undershoot, overshoot) <= tolerances[unresolved]
        ) | ~is_splittable[target_bin]
        round_up = (is_resolved & (overshoot < undershoot)).astype(np.int64)
        lower_bounds[unresolved] = bin_starts[target_bin] + (round_up << shift)
        bytes_below[unresolved] += (
            cum_bytes[target_bin + round_up] - cum_bytes[first_bin]
        )
        rows_below[unresolved] += cum_rows[target_bin + round_up] - cum_rows[first_bin]
        unresolved = unresolved[~is_resolved]
    return Splitters(lower_bounds, rows_below)


def _sort_key(doc_id: Column, text: Column, seed: int) -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), text), 64 - _TEXT_BITS)
    return F.shiftleft(text_hash, _ID_BITS) + F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id), 64 - _ID_BITS
    )


def _histogram(
    weights: DataFrame, interval_starts: np.ndarray, shift: int
) -> list[np.ndarray]:
    """Split the given intervals into bins of 2 ** shift keys, and aggregate the non-empty bins."""

    def floor_key(bits: int) -> Column:
        return F.shiftleft(F.shiftright("key", bits), bits)

    intervals = create_small_dataframe(
        weights.sparkSession, zip(interval_starts.tolist()), "low long"
    )
    matched = weights.join(
        F.broadcast(intervals), floor_key(shift + _PROBE_BITS) == F.col("low"), "semi"
    )
    bins = matched.groupBy(floor_key(shift).alias("probe")).agg(
        F.sum("size"), F.count("*"), F.min("key") < F.max("key")
    )
    return [column.to_numpy() for column in bins.toArrow().sort_by("probe").columns]


def _clamp_to_shard_boundaries(values: np.ndarray, ranges_per_shard: int) -> np.ndarray:
    by_shard = values.reshape(-1, ranges_per_shard)
    next_boundary = np.r_[by_shard[1:, 0], np.iinfo(np.int64).max]
    return np.maximum.accumulate(np.minimum(by_shard, next_boundary[:, None]).ravel())


def _find_range_index(key: Column, starts: np.ndarray) -> Column:
    """Binary search for the last range that starts at or below the key."""
    strides = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(F.lit(starts), index + stride) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), search_step)
