import numpy as np
import pytest

from panelcast.operators import neighbors
from panelcast.operators.maps import project_pca, neighbor_map
from panelcast.operators.neighbors import approximate_neighbors, exact_neighbors
from panelcast.operators.profiles import client_profiles, unit_vectors
from panelcast.queries import similarity
from panelcast.queries.inputs import read_panel
from panelcast.runtime import materialize, create_small_dataframe
from tests.brute_force import nearest_neighbors
from tests.support import collect_sorted_rows, get_shuffle_write_bytes


def make_vectors_df(spark, client_ids, vectors):
    rows = zip(client_ids.tolist(), vectors.tolist())
    return materialize(
        create_small_dataframe(spark, rows, "client_nr bigint, vector array<double>")
    )


def make_clustered_vectors(group_size):
    """Return client IDs and unit vectors: a random group, a cluster of exact duplicates and two of near-duplicates."""
    rng = np.random.default_rng(11)
    random_vectors = rng.normal(size=(group_size, 6))
    clusters = [
        random_vectors[i] + noise_scale * rng.normal(size=(group_size, 6))
        for i, noise_scale in enumerate([0, 1e-4, 1e-12])
    ]
    vectors = np.vstack([random_vectors, *clusters])
    return rng.permutation(len(vectors)) - 50, vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )


@pytest.fixture(scope="module")
def clients(spark, medium_dir):
    client_ids, vectors = zip(
        *collect_sorted_rows(
            unit_vectors(client_profiles(read_panel(spark, medium_dir)))
        )
    )
    return np.array(client_ids), np.array(vectors)


def compute_recall(actual, expected):
    kth_similarity = {client_id: score for client_id, _, _, score in expected}
    return np.mean(
        [score >= kth_similarity[client_id] - 1e-9 for client_id, _, _, score in actual]
    )


@pytest.mark.parametrize(("k", "cell_rows"), [(3, 8), (30, 8), (30, 5_000)])
def test_exact_neighbors_match_brute_force(spark, monkeypatch, k, cell_rows):
    monkeypatch.setattr(neighbors, "_VISITORS_PER_MEMBER", 3)
    client_ids, vectors = make_clustered_vectors(400)
    actual = collect_sorted_rows(
        exact_neighbors(make_vectors_df(spark, client_ids, vectors), k, cell_rows)
    )
    expected = nearest_neighbors(client_ids, vectors, k)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-12
    )


@pytest.mark.parametrize("n_clients", [0, 1, 4])
def test_fewer_than_k_clients_yield_all_pairs_and_finite_embeddings(spark, n_clients):
    vectors_df = make_vectors_df(spark, np.arange(n_clients), np.eye(4)[:n_clients])
    neighbors_df = exact_neighbors(vectors_df)
    assert collect_sorted_rows(neighbors_df) == collect_sorted_rows(
        approximate_neighbors(vectors_df)
    )
    assert neighbors_df.count() == n_clients * (n_clients - 1)
    points = collect_sorted_rows(
        neighbor_map(project_pca(vectors_df), neighbors_df, n_sweeps=1)
    )
    assert len(points) == n_clients and np.isfinite(points).all()


def test_approximate_neighbors_have_high_recall_on_dense_clusters(spark):
    client_ids, vectors = make_clustered_vectors(1_000)
    actual = collect_sorted_rows(
        approximate_neighbors(
            make_vectors_df(spark, client_ids, vectors), cell_rows=100
        )
    )
    assert [rank for _, rank, _, _ in actual] == list(range(1, 31)) * len(client_ids)
    assert len(
        {
            (client_id, neighbor_id)
            for client_id, _, neighbor_id, _ in actual
            if client_id != neighbor_id
        }
    ) == len(actual)
    assert compute_recall(actual, nearest_neighbors(client_ids, vectors, 30)) > 0.95


def test_approximate_neighbors_have_high_recall_on_client_profiles(
    spark, medium_dir, clients
):
    actual = collect_sorted_rows(similarity.approx_cosine_neighbors(spark, medium_dir))
    assert len(actual) == 30 * len(clients[0])
    assert compute_recall(actual, nearest_neighbors(*clients, 30)) > 0.95


def test_unit_vectors_drops_all_zero_profiles(spark):
    profiles_df = create_small_dataframe(
        spark, [(1, 0.0, 0), (2, -3.0, 4)], "client_nr bigint, a double, b int"
    )
    assert collect_sorted_rows(unit_vectors(profiles_df)) == [(2, [-0.6, 0.8])]


def test_client_embedding_projects_onto_first_two_principal_components(
    spark, medium_dir, clients
):
    centered = clients[1] - clients[1].mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False).Vh[:2]
    oriented_components = [
        component * np.sign(max(component, key=abs)) for component in components
    ]
    points = collect_sorted_rows(
        similarity.client_embedding(spark, medium_dir), "client_nr", "x", "y"
    )
    np.testing.assert_allclose(
        [point[1:] for point in points],
        centered @ np.transpose(oriented_components),
        atol=1e-9,
    )


def test_neighbor_map_preserves_more_neighbors_than_pca(spark, medium_dir, clients):
    true_pairs = {
        (client_id, neighbor_id)
        for client_id, _, neighbor_id, _ in nearest_neighbors(*clients, 30)
    }

    def compute_neighbor_preservation(query):
        client_ids, x, y = zip(
            *collect_sorted_rows(query(spark, medium_dir), "client_nr", "x", "y")
        )
        assert list(client_ids) == list(clients[0])
        neighbor_indices = np.hypot(
            np.subtract.outer(x, x), np.subtract.outer(y, y)
        ).argsort(axis=1)[:, 1:31]
        return np.mean(
            [
                (client_ids[i], client_ids[j]) in true_pairs
                for i, row in enumerate(neighbor_indices)
                for j in row
            ]
        )

    assert compute_neighbor_preservation(similarity.client_neighbor_map) >= max(
        0.45, compute_neighbor_preservation(similarity.client_embedding) + 0.15
    )


def test_exact_search_compares_under_a_quarter_of_all_pairs(spark, large_dir):
    vectors_df = materialize(
        unit_vectors(client_profiles(read_panel(spark, large_dir)))
    )
    comparison_counter = spark.sparkContext.accumulator(0)
    assert (
        exact_neighbors(vectors_df, compared=comparison_counter).count()
        == 30 * vectors_df.count()
    )
    assert 0 < comparison_counter.value / vectors_df.count() ** 2 < 0.25


def test_vector_is_shuffled_once_for_many_probed_cells(spark):
    # With random high-dimensional vectors, every query has to probe nearly all of the 70 cells.
    vectors = np.random.default_rng(5).normal(size=(4_900, 40))
    client_ids, vectors = np.arange(len(vectors)), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors_df = make_vectors_df(spark, client_ids, vectors)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = collect_sorted_rows(exact_neighbors(vectors_df, k=3, cell_rows=8))
    assert get_shuffle_write_bytes(spark) - bytes_before < 25 * vectors.nbytes
    assert [row[:3] for row in actual] == [
        row[:3] for row in nearest_neighbors(client_ids, vectors, 3)
    ]
