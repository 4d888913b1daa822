"""Byte-pair encoding and decoding with the vocabulary and merges of a published ``tokenizer.json`` file.

Both directions are map-only. A task merges each distinct word once and remembers the result.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InputError
from panelcast.functions.arrays import split_into_lists
from panelcast.llm.joins import named, unique_column_name
from panelcast.llm.texts import sliced_udf, whole_text

ID_BYTES = 4

# Supported pre-tokenizer patterns: the ByteLevel pattern (``use_regex``) and one that drops whitespace.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_FILE_BYTES = 64 << 20
_CACHE_BYTES = 96 << 20
_TOMBSTONE = -1


class Merges:
    """BPE merge rules, given in rank order as ``(left, right, merged)`` token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_ids: int):
        self._results = [merged for _, _, merged in merges]
        # Indexed by left id, then right id. The extra last entry is for ``_TOMBSTONE``, which never merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(n_ids + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank

    def apply(self, word: list[int]) -> list[int]:
        """Merge a word's symbols in rank order, breaking ties from left to right.

        The symbols form a doubly linked list, and a min-heap holds ``rank * size + pos`` for each mergeable
        adjacent pair. Stale entries are skipped when popped (lazy deletion), so merging n symbols takes
        O(n log n) time.
        """
        ranks, size = self._ranks, len(word)
        symbols = [*word, _TOMBSTONE]  # sentinel for both ends of the list
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 1)]
        heap = [
            ranks[a][b] * size + pos
            for pos, a in enumerate(word)
            if (b := symbols[pos + 1]) in ranks[a]
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            merged = self._results[rank]
            left = prev_pos[pos]
            right = next_pos[second_pos]
            symbols[pos], symbols[second_pos] = merged, _TOMBSTONE
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged)) is not None:
                heappush(heap, rank * size + left)
            if (rank := ranks[merged].get(symbols[right])) is not None:
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    The file is loaded on the driver and the tokenizer is serialized with the tasks. Unsupported settings
    raise an ``InputError`` that names the setting.
    """

    def __init__(self, path: str):
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise InputError(f"{path} is too large to be sent to every task.")
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _require_supported(model["type"] == "BPE", f"model {model['type']}")
        _reject_unsupported_options(
            model, "dropout", "continuing_subword_prefix", "ignore_merges"
        )
        for token in added_tokens:
            _reject_unsupported_options(
                token, "single_word", "lstrip", "rstrip", "normalized"
            )

        self._word = regex.compile(
            _get_pretokenizer_pattern(
                _get_steps(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        self._spaceless = self._word.pattern == _SPACELESS_PATTERN
        steps = _get_steps(spec["normalizer"], "normalizers")
        self._normalizers = [
            _build_normalizer(step)
            for step in steps
            if not (self._spaceless and step == _COLLAPSE_WHITESPACE)
        ]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        self._inner_ids = [vocabulary[char] for char in alphabet]
        self._final_ids = [
            vocabulary[char + (model.get("end_of_word_suffix") or "")]
            for char in alphabet
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = Merges(merges, max(vocabulary.values()) + 1)
        self._spellings, self._separator = _spellings(
            vocabulary | self._added, spec["decoder"]
        )

    def encode_piece(self, piece: bytes, cache: Mapping[bytes, bytes]) -> bytes:
        """Return the packed token ids of one or more adjacent pre-tokens, such as a word and its punctuation."""
        words = (
            [piece]
            if piece.isalpha()
            else list(map(str.encode, self._word.findall(piece.decode())))
        )
        if words != [piece]:
            return b"".join(map(cache.__getitem__, words))
        return _pack_ids(
            self._merges.apply(
                [
                    *map(self._inner_ids.__getitem__, piece[:-1]),
                    self._final_ids[piece[-1]],
                ]
            )
        )

    def encode_text(self, text: str, cache: Mapping[bytes, bytes]) -> bytes:
        """Encode text as packed 32-bit token ids, looking up each piece in a ``WordCache``."""
        packed = []
        for i, part in enumerate(self._added_token.split(text)):
            if i % 2:
                packed.append(_pack_ids([self._added[part]]))
                continue
            for normalize in self._normalizers:
                part = normalize(part)
            # When whitespace is only a delimiter, splitting on it is much faster than the regex.
            pieces = (
                part.encode().split()
                if self._spaceless
                else map(str.encode, self._word.findall(part))
            )
            packed += map(cache.__getitem__, pieces)
        return b"".join(packed)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids by concatenating its vocabulary strings."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        row_indices = np.repeat(
            np.arange(len(id_lists)),
            pc.list_value_length(id_lists).fill_null(0).to_numpy(),
        )
        counts = np.bincount(
            row_indices[pieces.is_valid().to_numpy(zero_copy_only=False)],
            minlength=len(id_lists),
        )
        joined = pc.binary_join(
            split_into_lists(pieces.drop_null(), counts), pa.scalar(self._separator)
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class WordCache(dict):
    """Per-task cache of packed token ids, keyed by word. Cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._tokenizer, self._bytes = tokenizer, 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._bytes > _CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self[piece] = packed = self._tokenizer.encode_piece(piece, self)
        self._bytes += 128 + len(piece) + len(packed)
        return packed


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_column: str = "text",
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column: an array or, if ``packed``, a binary value of little-endian 32-bit integers.

    If ``decoded`` is set, the same pass adds ``decoded_text`` (see ``decode``). Existing columns with these names
    are overwritten. Nothing is truncated, padded or inserted. Special tokens in the text map to their ids. Null
    or empty text yields no ids. Rows are processed independently, so duplicates and null ids pass through.
    """
    cache = WordCache(tokenizer)
    schema = {"token_ids": "binary" if packed else "array<int>"} | (
        {"decoded_text": "string"} if decoded else {}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        rows = [tokenizer.encode_text(text, cache) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(rows), "<i4")
        id_lists = split_into_lists(
            pa.array(ids), np.array([len(row) // ID_BYTES for row in rows], np.int64)
        )
        fields = [pa.array(rows, pa.binary()) if packed else id_lists]
        return pa.StructArray.from_arrays(
            [*fields, tokenizer.decode_lists(id_lists)] if decoded else fields,
            [*schema],
        )

    temp_column = unique_column_name("encoded", docs)
    encode_udf = sliced_udf(encode_batch, ", ".join(map(" ".join, schema.items())))
    encoded_df = docs.withColumn(
        temp_column, encode_udf(whole_text(named(text_column)))
    )
    return encoded_df.withColumns(
        {name: F.col(temp_column)[name] for name in schema}
    ).drop(temp_column)


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into ``decoded_text``, overwriting any existing column with that name.

    A byte-level decoder reconstructs the encoded text. Without a decoder, the raw vocabulary strings are
    joined with spaces. Null and unknown ids are skipped, and a null array yields an empty string.
    """
    return df.withColumn(
        "decoded_text", sliced_udf(tokenizer.decode_lists, "string")(named(ids_column))
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_alphabet() -> list[str]:
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(byte if byte in _PRINTABLE_BYTES else 0x100 + unprintable.index(byte))
        for byte in range(256)
    ]


def _spellings(
    vocabulary: Mapping[str, int], decoder: dict | None
) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the token separator used for decoding."""
    _require_supported(
        decoder is None or decoder["type"] == "ByteLevel", f"decoder {decoder}"
    )
    char_to_byte = (
        {char: byte for byte, char in enumerate(_byte_alphabet())} if decoder else {}
    )
    id_to_bytes = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary()), b"" if decoder else b" "


def _get_steps(spec: dict | None, steps_key: str) -> list[dict]:
    return spec.get(steps_key, [spec]) if spec else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizer format lowercases per character, so a word-final sigma does not take its final form.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(step["type"] == "Replace", f"normalizer {step['type']}")
    pattern = step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    return partial(regex.compile(pattern).sub, step["content"].replace("\\", "\\\\"))


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _SPACELESS_PATTERN
        ):
            return pattern
    raise InputError(f"The tokenizer's pre-tokenizer {steps} is not supported.")


def _reject_unsupported_options(spec: dict, *names: str) -> None:
    for name in names:
        _require_supported(not spec.get(name), f"option {name}")


def _require_supported(supported: bool, setting: str) -> None:
    if not supported:
        raise InputError(f"The tokenizer's {setting} is not supported.")
