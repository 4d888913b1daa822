import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_benchmark_passages,
    mark_contaminated,
)
from panelcast.llm.edit_embedding import find_closest_passage, embed
from panelcast.runtime import create_small_dataframe
from tests.llm.support import TEXT_SCHEMA, generate_text, generate_words
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 3), max_size=15),
)
def test_closest_passage_matches_reference_edit_distance(item, words):
    assert find_closest_passage(np.array(item), np.array(words))[
        0
    ] == min_edit_distance(item, words)


def test_edited_copies_embed_closer_than_unrelated_sequences():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(1, 2**64, size=(2, 41), dtype=np.uint64)
    hash_seeds = rng.integers(2**64, size=(200, 60), dtype=np.uint64) | 1
    embedded = embed(
        np.array([original[:40], np.delete(original, 2), unrelated[:40]]), hash_seeds
    )
    assert (
        (embedded[..., 0] != embedded[..., 1]).mean()
        < 0.45
        < 0.95
        < (embedded[..., 0] != embedded[..., 2]).mean()
    )


def test_matches_have_exact_distances_and_reach_target_recall(spark):
    rng = random.Random(0)
    items = [generate_words(length, length) for length in range(10, 70, 2)]
    docs, expected = [], {}
    for doc_id in range(600):
        item = items[doc_id % len(items)]
        edited = list(item)
        for _ in range(rng.randint(0, len(item) // 4)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice(
                [[], [f"z{pos}"], [f"z{pos}", edited[pos]]]
            )
        words = (
            generate_words(doc_id % 7 * 5, 1_000 + doc_id)
            + edited
            + generate_words(doc_id % 3 * 9, 2_000 + doc_id)
        )
        docs.append((doc_id, " ".join(words)))
        if (edits := min_edit_distance(item, words)) <= len(item) // 5:
            expected[doc_id, doc_id % len(items)] = edits
    benchmark_df = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    small_index_settings = MatchSettings(index_bytes=120_000)
    passages_df = find_benchmark_passages(
        create_small_dataframe(spark, docs, TEXT_SCHEMA),
        benchmark_df,
        small_index_settings,
    )
    actual = {
        (row.doc_id, passage.item_id): passage.edits
        for row in passages_df.collect()
        for passage in row.passages
    }
    assert actual.items() <= expected.items() and 0.98 * len(expected) <= len(
        actual
    ) < len(docs)
    assert all(pair in actual for pair, edits in expected.items() if edits == 0)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(20, 1, "de") + " straße"
    other_item = generate_text(30, 2)
    benchmark = [
        (5, item),
        (5, item),
        (4, item),
        (None, other_item),
        (6, None),
        (7, "..."),
        (8, "qq rr"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, item.upper().replace(" ", "!!\n")),
        (4, generate_text(150_000, 3) + " " + other_item),
        (5, item[: len(item) // 2]),
        (6, item[len(item) // 2 :]),
        (7, "qq, rr"),
        (7, "qq, rr"),
        (7, "qq"),
        (None, other_item),
    ]
    docs_df = create_small_dataframe(spark, docs, TEXT_SCHEMA).withColumns(
        {"passages": F.lit(0), "edits": F.lit("old")}
    )
    marked_df = mark_contaminated(
        docs_df, create_small_dataframe(spark, benchmark, BENCHMARK_SCHEMA)
    )
    assert marked_df.count() == len(docs)
    assert collect_sorted_rows(
        marked_df.filter("contaminated"), "doc_id", "n_items", "closest_item", "edits"
    ) == [
        (None, 1, None, 0),
        (3, 2, 4, 0),
        (4, 1, None, 0),
        (7, 1, 8, 0),
        (7, 1, 8, 0),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = create_small_dataframe(spark, [(1, "a b c"), (2, None)], TEXT_SCHEMA)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, create_small_dataframe(spark, [], BENCHMARK_SCHEMA))
    ) == collect_sorted_rows(docs_df)
