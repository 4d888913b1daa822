"""Word shingles and their SuperMinHash signatures (Ertl, 2017), computed per batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelcast.llm.texts import (
    GOLDEN_GAMMA,
    Tokens,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_on_whitespace,
)

_UNSET = np.iinfo(np.uint64).max
_MAX_BATCH_ELEMENTS = 1 << 17


def build_shingle_sets(texts: pa.Array, width: int) -> Tokens:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = split_on_whitespace(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[position : position + len(rolling_hashes)]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = rolling_hashes[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return Tokens(shingles[unique_indices], np.searchsorted(unique_indices, offsets))


def compute_signatures(
    shingle_sets: Tokens, signature_size: int, seed: int
) -> np.ndarray:
    """Return one signature of ``signature_size`` minima per set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.
    Each element ranks the slots by its own random permutation, and hashes to ``rank + fraction`` in each. With
    only one slot of rank 0, an element is rarely the minimum in many, which gives lower variance than MinHash.
    """
    n_sets = len(shingle_sets.offsets) - 1
    signatures = np.full((n_sets, signature_size), _UNSET, np.uint64)
    set_indices = np.repeat(np.arange(n_sets), np.diff(shingle_sets.offsets))
    for start in range(0, len(set_indices), _MAX_BATCH_ELEMENTS):
        batch = slice(start, start + _MAX_BATCH_ELEMENTS)
        _update_minima(
            signatures,
            set_indices[batch],
            mix64(shingle_sets.hashes[batch] ^ np.uint64(seed)),
        )
    return signatures


def _update_minima(
    signatures: np.ndarray, set_indices: np.ndarray, rng_states: np.ndarray
) -> None:
    """Run the per-element Fisher-Yates shuffles vectorized. Skip a set once no later rank can lower its minima."""
    signature_size = signatures.shape[1]
    permutations = np.tile(
        np.arange(signature_size, dtype=np.min_scalar_type(signature_size - 1)),
        len(set_indices),
    )
    offsets = np.arange(len(set_indices)) * signature_size
    active_sets = np.bincount(set_indices, minlength=len(signatures)) > 0
    for rank in range(signature_size):
        rng_states += GOLDEN_GAMMA
        draws = mix64(rng_states)
        swap_indices = (
            offsets
            + rank
            + ((draws >> 32) * np.uint64(signature_size - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * signature_size + slots,
            (draws & 0xFFFFFFFF) | np.uint64(rank << 32),
        )

        still_active = signatures[active_sets].max(axis=1) >> 32 > rank
        if not still_active.any():
            return
        if not still_active.all():
            active_sets[active_sets] = still_active
            active_elements = active_sets[set_indices]
            set_indices = set_indices[active_elements]
            offsets = offsets[active_elements]
            rng_states = rng_states[active_elements]


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, together with its band number, to a signed 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
