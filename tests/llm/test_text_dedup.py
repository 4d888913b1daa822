import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelcast.llm import text_dedup
from panelcast.llm.superminhash import build_shingle_sets, compute_signatures
from panelcast.llm.text_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from panelcast.llm.texts import GOLDEN_GAMMA, Tokens, mix64
from panelcast.runtime import create_small_dataframe
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_text,
    generate_words,
    reference_connected_components,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(docs):
    words = {doc_id: (text or "").encode().lower().split() for doc_id, text in docs}
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
        for n, w in words.items()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(shingles, similar_pairs).items()
    )


def test_early_stopping_signature_matches_full_permutations():
    shingles = build_shingle_sets(
        pa.array([generate_text(count, count) for count in (1, 7, 40, 400)]), 5
    )
    for doc_index, signature in enumerate(compute_signatures(shingles, 16, seed=0)):
        expected = [2**64] * 16
        for state in mix64(
            shingles.hashes[
                shingles.offsets[doc_index] : shingles.offsets[doc_index + 1]
            ]
        ):
            permutation = list(range(16))
            for rank, draw in enumerate(
                mix64(state + GOLDEN_GAMMA * np.arange(1, 17, dtype=np.uint64)).tolist()
            ):
                swap_index = rank + ((draw >> 32) * (16 - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
                )
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(2**64, size=(400, 40), dtype=np.uint64)
    signatures = compute_signatures(
        Tokens(
            np.hstack([hashes[:, :30], hashes[:, 10:]]).ravel(), np.arange(801) * 30
        ),
        240,
        seed=0,
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005 and estimates.var() < 0.65 * 0.25 / 240


def test_clusters_match_brute_force_for_large_groups_chains_and_shared_passages(spark):
    rng = random.Random(0)
    base_words = generate_words(120, 0)
    chain_words = generate_words(400, 1)
    texts = [" ".join(base_words)] * 40
    for variant in range(90):
        edited_positions = set(rng.sample(range(120), rng.randint(1, 7)))
        texts.append(
            " ".join(
                f"x{variant % 45}" if i in edited_positions else word
                for i, word in enumerate(base_words)
            )
        )
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in (0, 10, 20, 30, 41, 51, 62, 70, 80, 90)
    ]
    texts += [
        generate_text(60, 2) + " " + generate_text(suffix_len, 100 + suffix_len)
        for suffix_len in range(4, 40)
    ]
    docs = list(zip(rng.sample(range(1_000), len(texts)), texts))
    actual = cluster_near_duplicates(
        create_small_dataframe(spark, docs, TEXT_SCHEMA),
        MinHashSettings(shingles_per_block=2_000),
    )
    assert collect_sorted_rows(actual) == brute_force_dedup(docs)


def test_texts_sharing_only_a_passage_are_pruned_before_comparison(spark, monkeypatch):
    monkeypatch.delattr(text_dedup, "_tile_links")
    docs = [
        (n, generate_text(70, 0) + " " + generate_text(16 + n % 30, n + 1))
        for n in range(300)
    ]
    assert (
        cluster_near_duplicates(create_small_dataframe(spark, docs, TEXT_SCHEMA))
        .filter("kept")
        .count()
        == 300
    )


def test_clusters_match_brute_force_for_edge_case_texts(spark):
    long_text = generate_text(150_000, 3)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "ONE\x0btwo ",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    docs = list(
        enumerate(
            [*texts, long_text, "x " + long_text, long_text[: len(long_text) // 2]]
        )
    )
    df = create_small_dataframe(spark, docs, TEXT_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("id", "size", "kept")}
    )
    assert collect_sorted_rows(cluster_near_duplicates(df)) == brute_force_dedup(docs)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b", 0),
        (2, "a b", 1),
        (2, "a b", 1),
        (None, "a b", 2),
        (7, None, 3),
        (8, None, 4),
    ]
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, rows, TEXT_SCHEMA + ", key int")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "a b", 2),
        (2, "a b", 1),
        (7, None, 3),
        (8, None, 4),
    ]
