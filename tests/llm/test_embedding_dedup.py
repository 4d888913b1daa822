import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelcast.functions.arrays import matrix_to_lists
from panelcast.llm import embedding_dedup, hnsw
from panelcast.llm.embedding_dedup import (
    GraphSettings,
    calibrate_beam_width,
    find_near_duplicate_vectors,
)
from panelcast.runtime import create_small_dataframe
from tests.llm.support import reference_connected_components
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_builds_layers_and_finds_nearest_neighbors():
    points, queries = np.split(
        l2_normalize(np.random.default_rng(0).standard_normal((3_200, 16), np.float32)),
        [3_000],
    )
    graph = hnsw.build(points, degree=8, beam=40)
    assert [len(layer) for layer in graph.layers] == [3_000, 375, 46, 5]
    actual = hnsw.search(graph, queries, 50)[0][:, :10]
    expected = np.argsort(-queries @ points.T, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected)]) > 9.5


def test_calibrated_beam_width_reaches_target_recall_on_unindexed_queries():
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.standard_normal((3_000, 48), np.float32))
    queries = l2_normalize(
        points + 0.04 * rng.standard_normal(points.shape, np.float32)
    )
    graph = hnsw.build(points, degree=6, beam=20)
    beam_width = calibrate_beam_width(
        graph, np.arange(len(points)), queries, GraphSettings(first_beam=1)
    )
    recall = [
        np.mean(hnsw.search(graph, queries, width)[0][:, 0] == np.arange(len(points)))
        for width in (1, beam_width)
    ]
    assert recall[0] < 0.6 and recall[1] > 0.96


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((500, 24))
    near_threshold = base[:200] + 0.33 * rng.standard_normal((200, 24))
    cluster = base[-1] + 0.2 * rng.standard_normal((300, 24))
    angles = np.linspace(0, 3, 12)[:, None]
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    vectors = rng.permutation(
        np.vstack(
            [base, near_threshold, cluster, chain, *[cluster[:3]] * 40, 3 * base[:5]]
        )
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, GraphSettings(numbers_per_shard=12_000)
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_counts_dense_cluster_edges_without_pairwise_comparison():
    rng = np.random.default_rng(3)
    noise_scale = np.r_[np.full(200_000, 0.02), np.full(20, 0.33)]
    vectors = 1 + noise_scale[:, None] * rng.standard_normal((len(noise_scale), 8))
    ids = np.arange(len(vectors))
    n_copies = rng.integers(1, 4, len(vectors))
    sample_ids = np.r_[:20, len(ids) - 20 : len(ids)]
    is_similar = l2_normalize(vectors[sample_ids]) @ l2_normalize(vectors).T >= 0.95
    for cluster_ids, groups in ((ids * 0, ids), (ids % 2, ids % 2)):
        candidates = pa.table(
            {
                "id": ids,
                "copies": n_copies,
                "clump": cluster_ids,
                "vector": matrix_to_lists(vectors),
            }
        )
        edges = embedding_dedup._find_exact_edges(candidates, 0.95)
        degrees = np.bincount(edges["id"], edges["partners"], len(ids))
        assert (
            degrees[sample_ids].tolist()
            == ((is_similar & (groups[sample_ids, None] != groups)) @ n_copies).tolist()
        )
        assert not edges["root"].to_numpy()[:200_000].any()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0, 0.0]),
        (23, [5.0]),
    ]
    threshold_rows = [(30, [1.0, 0.0, 0.0, 0.0, 0.0]), (31, [19.0, 5.0, 3.0, 2.0, 1.0])]
    vectors_df = create_small_dataframe(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, *threshold_rows, (None, [1.0, 1.0])],
        VECTORS_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        vectors_df.withColumns({name: F.lit(0) for name in ("id", "vector", "n_links")})
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
