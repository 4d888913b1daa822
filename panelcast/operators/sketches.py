"""Fixed-size sketches of a numeric column that can be merged in any order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SKETCH_SCHEMA = """
    n_rows bigint, n_zero bigint, extremes array<double>, points array<double>, weights array<double>,
    registers array<tinyint>
"""

_REGISTER_BITS = 14
_HASH_BITS = 64 - _REGISTER_BITS
_MAX_POINTS = 2_048

# Each compression adds a rank error of at most half a point's weight. Merging in batches limits the compressions.
_MERGE_BATCH_SIZE = 16


class Sketch(NamedTuple):
    """Exact counts and min/max, a quantile summary (sorted ``points`` with ``weights``), and HyperLogLog registers."""

    n_rows: int
    n_zero: int
    extremes: np.ndarray
    points: np.ndarray
    weights: np.ndarray
    registers: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, n_rows: int) -> Sketch:
        """Build a sketch from non-null values. NaN sorts as the largest value but is excluded from quantiles."""
        sorted_values = np.sort(values)
        n_non_nan = np.searchsorted(sorted_values, np.nan)
        sorted_values[n_non_nan:] = np.nan
        points, weights = _compress_points(
            sorted_values[:n_non_nan], np.ones(n_non_nan)
        )
        return cls(
            n_rows,
            int(np.count_nonzero(sorted_values == 0)),
            _min_max(sorted_values),
            points,
            weights,
            _build_hll_registers(sorted_values),
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Sketch:
        return cls(
            row["n_rows"].as_py(),
            row["n_zero"].as_py(),
            *(row[f].values.to_numpy() for f in cls._fields[2:]),
        )

    def quantile(self, probability: float) -> float | None:
        if not len(self.points):
            return None
        cum_weights = self.weights.cumsum()
        return float(
            self.points[np.searchsorted(cum_weights, probability * cum_weights[-1])]
        )

    def n_distinct(self) -> int:
        """Estimate the distinct count, without bias at any cardinality (Ertl, 2017)."""
        empty_fraction = float(np.mean(self.registers == 0))
        if empty_fraction == 1:
            return 0
        empty_term = empty_fraction + sum(
            empty_fraction**2**power * 2 ** (power - 1) for power in range(1, 32)
        )
        nonempty_term = np.sum(
            0.5 ** self.registers[self.registers > 0].astype(float)
        ) / len(self.registers)
        return round(
            len(self.registers) / (2 * math.log(2)) / (empty_term + nonempty_term)
        )


def merge_sketches(sketch_lists: Iterable[Sequence[Sketch]]) -> list[Sketch]:
    """Merge lists of per-column sketches into one sketch per column, merging hierarchically to limit memory use."""

    def merge_batch(batch: Iterable[Sequence[Sketch]]) -> list[Sketch]:
        return [
            _merge_column_sketches(column_sketches) for column_sketches in zip(*batch)
        ]

    pending_by_level = {}
    for sketches in sketch_lists:
        level = 0
        while len(pending_by_level.setdefault(level, [])) == _MERGE_BATCH_SIZE - 1:
            sketches, level = (
                merge_batch([*pending_by_level.pop(level), sketches]),
                level + 1,
            )
        pending_by_level[level].append(sketches)
    return merge_batch(
        sketches for pending in pending_by_level.values() for sketches in pending
    )


def _merge_column_sketches(sketches: Sequence[Sketch]) -> Sketch:
    n_rows, n_zero, *array_fields, registers = zip(*sketches)
    extremes, points, weights = map(np.concatenate, array_fields)
    order = points.argsort()
    compressed = _compress_points(points[order], weights[order])
    return Sketch(
        sum(n_rows),
        sum(n_zero),
        _min_max(np.sort(extremes)),
        *compressed,
        np.max(registers, axis=0),
    )


def _min_max(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([sorted_values[:1], sorted_values[-1:]])


def _compress_points(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted points into equal-weight buckets and keep the median of each."""
    if len(points) <= _MAX_POINTS:
        return points.copy(), weights
    cum_weights = weights.cumsum()
    bucket_weight = cum_weights[-1] / _MAX_POINTS
    return points[
        np.searchsorted(cum_weights, (np.arange(_MAX_POINTS) + 0.5) * bucket_weight)
    ], np.full(_MAX_POINTS, bucket_weight)


def _build_hll_registers(values: np.ndarray) -> np.ndarray:
    # Hash with SplitMix64. The high bits select a register, which tracks the most leading zeros in the remaining bits.
    hashes = values.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= factor
    hashes ^= hashes >> 31
    _, bit_lengths = np.frexp(
        (hashes & (2**_HASH_BITS - 1)).view(np.int64).astype(float)
    )
    registers = np.zeros(2**_REGISTER_BITS, np.int8)
    np.maximum.at(
        registers,
        (hashes >> _HASH_BITS).view(np.int64),
        (_HASH_BITS + 1 - bit_lengths).astype(np.int8),
    )
    return registers
