"""Approximate matching of known word sequences in long texts, using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current word, and a hash bit of the step and the word decides whether to advance. Walks over two similar
sequences lose alignment at an edit but tend to realign, so a small edit distance maps to a small Hamming
distance, which can be detected by sampling a few positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from panelcast.llm.texts import GOLDEN_GAMMA, concat_ranges

_TABLES_PER_WALK = 8
_POSITIONS_PER_KEY = 4
_WALKS_PER_TRIAL = 4
_CALIBRATION_COPIES = 500
_MAX_BATCH_CELLS = 1 << 20
_PAIR_BITS = 20


def window_size(n_words: int) -> int:
    """Round an item's length down to three significant bits, so items of similar length share a window size."""
    shift = max(n_words.bit_length() - 3, 0)
    return n_words >> shift << shift


def hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent words to a ``_PAIR_BITS``-bit integer."""
    return ((words[:-1] * GOLDEN_GAMMA + words[1:]) >> (64 - _PAIR_BITS)).view(np.int64)


def embed(windows: np.ndarray, step_multipliers: np.ndarray) -> np.ndarray:
    """Embed each window (a row of word hashes) once per row of ``step_multipliers``. Axes: (walk, step, window)."""
    n_windows, size = windows.shape
    # Pad each window with a zero sentinel. Its hash bit is always 0, so a walk never advances past it.
    words = np.hstack([windows, np.zeros((n_windows, 1), np.uint64)]).ravel()
    positions = np.tile(np.arange(n_windows) * (size + 1), (len(step_multipliers), 1))
    embeddings = np.empty((*step_multipliers.shape, n_windows), np.uint64)
    for step in range(step_multipliers.shape[1]):
        embeddings[:, step] = current = words[positions]
        positions += (current * step_multipliers[:, step, None] >> 63).view(np.int64)
    return embeddings


class WindowIndex:
    """LSH index over the embeddings of items that share a window size.

    Walks are added until recall reaches ``target_recall`` on calibration copies with the maximum allowed edits.
    Recall is higher for copies with fewer edits, and exact copies are always found.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        max_edits: Sequence[int],
        target_recall: float,
        seed: int,
    ):
        self.size = window_size(len(items[0]))
        self._reach = max(len(item) + edits for item, edits in zip(items, max_edits))
        self._least_pairs = min(
            len(item) - 1 - 2 * edits for item, edits in zip(items, max_edits)
        )
        self._known_pairs = np.zeros(1 << _PAIR_BITS, bool)
        self._known_pairs[np.concatenate([hash_bigrams(item) for item in items])] = True

        rng = np.random.default_rng([seed, self.size])
        windows = np.array([item[: self.size] for item in items])
        sample_idx = rng.integers(len(items), size=_CALIBRATION_COPIES)
        edited_copies = np.array(
            [
                _apply_random_edits(items[i], max_edits[i], rng)[: self.size]
                for i in sample_idx
            ]
        )
        walks = []
        matched = np.zeros(len(sample_idx), bool)
        while not walks or matched.mean() < target_recall:
            walks.append(_sample_walks(2 * self.size, rng))
            matched |= (
                _keys(windows[sample_idx], *walks[-1])
                == _keys(edited_copies, *walks[-1])
            ).any(axis=0)
        self.recall = float(matched.mean())
        self._walks = [np.concatenate(parts) for parts in zip(*walks)]

        keys = np.hstack(
            [_keys(windows[batch], *self._walks) for batch in self._parts(len(items))]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = (order % len(items)).astype(np.int32)

    def candidates(
        self, words: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(item, start)`` for windows that share an LSH key with an item, ordered by start for each item."""
        starts = self._possible_starts(len(words), bigrams)
        for batch in self._parts(len(starts)):
            keys = _keys(
                words.take(starts[batch, None] + np.arange(self.size), mode="clip"),
                *self._walks,
            )
            first = np.searchsorted(self._keys, keys)
            hit = self._keys.take(first, mode="clip") == keys
            counts = np.searchsorted(self._keys, keys[hit], side="right") - first[hit]
            items = self._items[concat_ranges(first[hit], counts)].astype(np.int64)
            hit_starts = np.repeat(starts[batch][np.nonzero(hit)[1]], counts)
            yield from (
                divmod(packed, len(words))
                for packed in np.unique(items * len(words) + hit_starts).tolist()
            )

    def _possible_starts(self, n_words: int, bigrams: np.ndarray) -> np.ndarray:
        """Return the window starts that pass the bigram count filter: an edit breaks at most two bigrams."""
        if self._least_pairs <= 0:
            return np.arange(n_words)
        known_positions = np.flatnonzero(self._known_pairs[bigrams])
        last = known_positions[self._least_pairs - 1 :]
        first = known_positions[: len(last)]
        earliest = np.maximum(last + 2 - self._reach, np.r_[0, first + 1][:-1])
        return concat_ranges(earliest, np.maximum(first + 1 - earliest, 0))

    def _parts(self, n_windows: int) -> Iterator[slice]:
        batch_size = max(
            _MAX_BATCH_CELLS // max(params.size for params in self._walks), 1
        )
        return (
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        )


def _sample_walks(
    n_steps: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample step multipliers for a batch of walks, plus the positions and key multipliers of each hash table."""
    step_multipliers = (
        rng.integers(1 << 64, size=(_WALKS_PER_TRIAL, n_steps), dtype=np.uint64) | 1
    )
    positions = rng.integers(
        n_steps, size=(_WALKS_PER_TRIAL, _TABLES_PER_WALK, _POSITIONS_PER_KEY)
    )
    return (
        step_multipliers,
        positions,
        rng.integers(1 << 64, size=positions.shape, dtype=np.uint64) | 1,
    )


def _keys(
    windows: np.ndarray,
    step_multipliers: np.ndarray,
    positions: np.ndarray,
    key_multipliers: np.ndarray,
) -> np.ndarray:
    """Return the LSH keys, with one row per hash table and one column per window."""
    sampled = embed(windows, step_multipliers)[
        np.arange(len(step_multipliers))[:, None, None], positions
    ]
    return (
        ((sampled + 1) * key_multipliers[..., None])
        .sum(axis=2)
        .reshape(-1, len(windows))
    )


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random word substitutions, deletions and insertions, then pad the result with random words."""
    random_words = rng.integers(1 << 64, size=n_edits, dtype=np.uint64).tolist()
    words = item.tolist()
    for new_word, edit_type, fraction in zip(
        random_words, rng.integers(3, size=n_edits), rng.random(n_edits)
    ):
        position = int(fraction * len(words))
        words[position : position + 1] = ([new_word], [], [new_word, words[position]])[
            edit_type
        ]
    return np.array(words + random_words, np.uint64)


def find_closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any passage of ``words``, and that passage's end offset."""
    offsets = np.arange(len(words) + 1)
    distances = np.zeros_like(offsets)
    for word in item:
        from_prev_row = distances + 1
        np.minimum(
            from_prev_row[1:], distances[:-1] + (words != word), out=from_prev_row[1:]
        )
        distances = np.minimum.accumulate(from_prev_row - offsets) + offsets
    return int(distances.min()), int(distances.argmin())
