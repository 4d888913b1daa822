"""Benchmark decontamination: find documents that contain an exact or approximate match of a benchmark item.

Item-sized windows of every document are hashed through the CGK embedding (see ``edit_embedding``), and each
collision is verified by exact edit distance. The documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.edit_embedding import (
    WindowIndex,
    find_closest_passage,
    window_size,
    hash_bigrams,
)
from panelcast.llm.joins import named, unique_column_name
from panelcast.llm.spans import let
from panelcast.llm.texts import Tokens, fold_case, sliced_udf, split_words, whole_text
from panelcast.runtime import materialize

_INDEX_BYTES_PER_ITEM = 6_000
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        [("edits", pa.int32()), ("item_id", pa.int64()), ("end_word", pa.int64())]
    )
)


@dataclass(frozen=True)
class MatchSettings:
    """Edit distance threshold and target recall for matching benchmark items.

    A passage matches if its word-level edit distance from an item is at most ``max_edit_percent`` of the item's
    length. A benchmark whose index would exceed ``index_bytes`` is split into blocks, with one scan per block.
    """

    max_edit_percent: int = 20
    target_recall: float = 0.98
    index_bytes: int = 64 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_percent < 50 and 0 < self.target_recall < 1):
            raise ValueError(
                "max_edit_percent must be from 0 to 49, and target_recall between 0 and 1."
            )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_column: str = "text",
    output_column: str = "passages",
) -> DataFrame:
    """Add an array of ``(edits, item_id, end_word)``, one per item found anywhere in the text, sorted by ``edits``.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``end_word`` is the exclusive end word offset of the item's
    best match (the earliest on ties). Case, punctuation and whitespace are ignored. Texts and items that are null or
    have no words never match; there is no other minimum length. Items with the same id, including null, count as one.
    Rows are processed independently, so duplicates and null ids pass through. Either DataFrame may be empty.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), whole_text(F.col("text")).alias("text")
    )
    items = materialize(items.distinct())
    estimated_bytes = (
        items.agg(
            F.sum(F.octet_length("text").cast("long") * 4 + _INDEX_BYTES_PER_ITEM)
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(estimated_bytes / settings.index_bytes)

    def match_block(block: int) -> Column:
        matcher = _BenchmarkMatcher(
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
            ).toArrow(),
            settings,
        )
        return sliced_udf(matcher.find, from_arrow_type(_PASSAGES_TYPE).simpleString())(
            whole_text(named(text_column))
        )

    result_df = docs.withColumn(output_column, match_block(0))
    for block in range(1, n_blocks):
        result_df = materialize(result_df).withColumn(
            output_column, F.concat(named(output_column), match_block(block))
        )
    return result_df.withColumn(
        output_column, let(F.sort_array(named(output_column)), _first_per_item)
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``closest_item`` and its ``edits`` to every row.

    Ties are broken by the smallest item id; uncontaminated rows get 0 items and nulls. Existing columns with
    these names are overwritten. See ``find_benchmark_passages`` for the matching rules.
    """
    temp_column = unique_column_name("passages", docs)
    columns = {
        "contaminated": F.size(temp_column) > 0,
        "n_items": F.size(temp_column).cast("long"),
        "closest_item": F.get(temp_column, 0)["item_id"],
        "edits": F.get(temp_column, 0)["edits"],
    }
    return (
        find_benchmark_passages(docs, benchmark, settings, text_column, temp_column)
        .withColumns(columns)
        .drop(temp_column)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_benchmark_passages`` finds a match, preserving the input schema."""
    temp_column = unique_column_name("passages", docs)
    annotated_df = find_benchmark_passages(
        docs, benchmark, settings, text_column, temp_column
    )
    return annotated_df.where(F.size(temp_column) == 0).drop(temp_column)


def _first_per_item(passages: Column) -> Column:
    def is_first(passage: Column, pos: Column) -> Column:
        return ~F.exists(
            F.slice(passages, 1, pos),
            lambda prev: prev["item_id"].eqNullSafe(passage["item_id"]),
        )

    return F.filter(passages, is_first)


class _BenchmarkItem(NamedTuple):
    id: int | None
    words: np.ndarray
    max_edits: int


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items, using one index per window size."""

    def __init__(self, block: pa.Table, settings: MatchSettings):
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        tokens = split_words(fold_case(block["text"].combine_chunks()))
        items_by_size = defaultdict(list)
        for item_id, words in zip(
            block["item_id"].to_pylist(), np.split(tokens.hashes, tokens.offsets[1:-1])
        ):
            if n_words := len(words):
                items_by_size[window_size(n_words)].append(
                    _BenchmarkItem(
                        item_id, words, n_words * settings.max_edit_percent // 100
                    )
                )
        self._groups = []
        for items in items_by_size.values():
            _, sequences, max_edits = zip(*items)
            self._groups.append(
                (
                    items,
                    WindowIndex(
                        sequences, max_edits, settings.target_recall, settings.seed
                    ),
                )
            )

    def find(self, texts: pa.Array) -> pa.Array:
        tokens = split_words(fold_case(texts))
        best_matches = [{} for _ in range(len(texts))]
        for doc_idx, item, start, stop in self._stretches(tokens):
            edits, end = find_closest_passage(item.words, tokens.hashes[start:stop])
            if edits <= item.max_edits:
                match = (edits, item.id, start + end - int(tokens.offsets[doc_idx]))
                best_matches[doc_idx][item.id] = min(
                    match, best_matches[doc_idx].get(item.id, match)
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], _PASSAGES_TYPE
        )

    def _stretches(
        self, tokens: Tokens
    ) -> Iterator[tuple[int, _BenchmarkItem, int, int]]:
        """Expand candidate windows into spans that cover any surrounding match, merging overlapping or adjacent ones."""
        bigram_hashes = hash_bigrams(tokens.hashes)
        for items, index in self._groups:
            candidate_spans = defaultdict(list)
            for item_idx, pos in index.candidates(tokens.hashes, bigram_hashes):
                doc_idx = int(np.searchsorted(tokens.offsets, pos, side="right")) - 1
                max_length = len(items[item_idx].words) + items[item_idx].max_edits
                start = max(pos - max_length, int(tokens.offsets[doc_idx]))
                stop = min(pos + 2 * max_length, int(tokens.offsets[doc_idx + 1]))
                merged_spans = candidate_spans[doc_idx, item_idx]
                if merged_spans and start <= merged_spans[-1][1]:
                    start = merged_spans.pop()[0]
                merged_spans.append((start, stop))
            for (doc_idx, item_idx), spans in candidate_spans.items():
                yield from (
                    (doc_idx, items[item_idx], start, stop) for start, stop in spans
                )
