"""Vectorized tokenization and hashing of text batches, without a Python loop over the tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_SLICE_BYTES = 1 << 19
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Tokens(NamedTuple):
    """Token hashes for a batch of texts. The tokens of text i are ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def whole_text(text: Column) -> Column:
    """Apply the normalization shared by all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, where Spark's default of 64 MB adds up.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Split a batch of texts or lists into slices of about half a megabyte to bound a kernel's memory use.

    A single value is never split, even if it is larger.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = np.cumsum(lengths + 64, dtype=np.int64) // _SLICE_BYTES
    boundaries = np.r_[0, np.flatnonzero(np.diff(slice_ids)) + 1, len(values)].tolist()
    return map(slice, boundaries, boundaries[1:])


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``kernel`` to slices of each Arrow batch."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(batch[bounds]) for batch in batches for bounds in slice_bounds(batch)
        )

    limit_batch_bytes(SparkSession.active())
    # The kernels are deterministic, but this flag stops Catalyst from duplicating them in filters on their result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum consecutive segments, which must cover all values. An empty segment sums to 0."""
    sums = np.zeros(len(offsets) - 1, dtype=values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, and return the UTF-8 bytes and offsets of the padded texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(empty, texts, empty, space)
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def fold_case(texts: pa.Array) -> pa.Array:
    """Case-fold texts for case-insensitive comparison."""
    return pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII digits."""
    return data - np.uint8(ord("0")) < 10


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters and all non-ASCII characters outside the common punctuation blocks."""
    mask = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    latin_punct_starts = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    mask[latin_punct_starts[:, None] + np.arange(2)] = False
    lead_byte_indices = np.flatnonzero((data | 1) == 0xE3)
    wide_punct_starts = lead_byte_indices[
        data[lead_byte_indices + 1] == 0x80
    ]  # U+2000 to U+203F, and U+3000 to U+303F
    mask[wide_punct_starts[:, None] + np.arange(3)] = False
    return mask


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace, lowercasing A to Z."""
    data, offsets = to_padded_bytes(pc.ascii_lower(texts))
    in_token = ~is_space(data)
    return _hash_runs(data, offsets, in_token, in_token[1:] != in_token[:-1])


def split_words(texts: pa.Array, *, punctuation: bool = False) -> Tokens:
    """Tokenize into alphanumeric runs and, optionally, punctuation runs. Each kana or ideograph is its own token."""
    data, offsets = to_padded_bytes(texts)
    in_word = is_letter(data) | is_digit(data)
    in_token = ~is_space(data) if punctuation else in_word
    is_boundary = (in_word[1:] != in_word[:-1]) | (in_token[1:] != in_token[:-1])
    ideograph_starts = np.flatnonzero(data - np.uint8(0xE3) < 7)  # U+3000 to U+9FFF
    is_boundary[ideograph_starts - 1] = is_boundary[ideograph_starts + 2] = True
    return _hash_runs(data, offsets, in_token, is_boundary)


def _hash_runs(
    data: np.ndarray, offsets: np.ndarray, in_token: np.ndarray, is_boundary: np.ndarray
) -> Tokens:
    """Hash each run of token bytes between boundaries, reading eight bytes at a time."""
    boundaries = np.flatnonzero(is_boundary) + 1
    token_runs = np.flatnonzero(in_token[boundaries[:-1]])
    starts = boundaries[token_runs]
    lengths = boundaries[token_runs + 1] - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_tokens] - 1) // 8
    token_indices = np.repeat(long_tokens, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    hashes[long_tokens] += segment_sums(
        hash_chunks(
            starts[token_indices] + chunk_offsets,
            lengths[token_indices] - chunk_offsets,
        ),
        lengths_to_offsets(n_extra_chunks),
    )
    return Tokens(hashes, np.searchsorted(starts, offsets))
