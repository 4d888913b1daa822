"""Vectorized conversions between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def stack_columns(columns: Iterable[ArrowColumn]) -> np.ndarray:
    """Stack numeric columns into a matrix of doubles with one row per column. Null becomes NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def lists_to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    return split_into_lists(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def split_into_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def pack_rows(
    matrix: np.ndarray, rows_per_value: np.ndarray | None = None
) -> pa.BinaryArray:
    """Serialize groups of consecutive matrix rows into binary values that Spark shuffles as opaque bytes."""
    row_counts = (
        np.ones(len(matrix), dtype=np.int64)
        if rows_per_value is None
        else rows_per_value
    )
    doubles = np.ascontiguousarray(matrix, dtype=np.float64)
    offsets = (
        np.r_[0, np.cumsum(row_counts)] * doubles.shape[1] * doubles.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(doubles)],
    )


def unpack_rows(packed: ArrowColumn, width: int) -> np.ndarray:
    """Deserialize a non-empty column of ``pack_rows`` values into a single matrix."""
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    combined = combined.cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:stop], np.float64).reshape(-1, width)


def compress_columns(columns: np.ndarray) -> bytes:
    """Losslessly compress a matrix of doubles, with one row per column, into a single binary value.

    Each column is split into byte planes (byte shuffling), because bytes at the same position tend to repeat.
    """
    planes = (
        np.ascontiguousarray(columns, dtype="<f8")
        .view(np.uint8)
        .reshape(*columns.shape, 8)
        .transpose(0, 2, 1)
    )
    return np.array(columns.shape, "<u4").tobytes() + pa.compress(
        np.ascontiguousarray(planes), "zstd", asbytes=True
    )


def decompress_columns(block: bytes) -> np.ndarray:
    """Decompress the output of ``compress_columns`` into the original matrix."""
    n_columns, n_rows = np.frombuffer(block, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(memoryview(block)[8:], 8 * n_columns * n_rows, "zstd"), np.uint8
    )
    doubles = np.stack(
        list(planes.reshape(n_columns, 8, n_rows).transpose(1, 0, 2)), axis=2
    )
    return np.ascontiguousarray(doubles).view("<f8").reshape(n_columns, n_rows)


def stack_batches(
    batches: Iterable[pa.RecordBatch], n_values: int
) -> Iterator[np.ndarray]:
    """Buffer batches until they hold ``n_values`` values, and yield each group as a ``stack_columns`` matrix."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) * batch.num_columns >= n_values:
            yield stack_columns(pa.Table.from_batches(buffer).columns)
            buffer = []
    if buffer:
        yield stack_columns(pa.Table.from_batches(buffer).columns)
