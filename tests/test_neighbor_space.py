"""Tests for the shuffle volume and disk usage of nearest-neighbor search."""

from pathlib import Path

import numpy as np

from panelcast.operators.neighbors import approximate_neighbors, exact_neighbors
from tests.support import get_shuffle_write_bytes
from tests.test_similarity import make_vectors_df


def make_random_unit_vectors(n_clients, n_dimensions):
    vectors = np.random.default_rng(2).normal(size=(n_clients, n_dimensions))
    return np.arange(n_clients), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_exact_neighbors_cleans_up_intermediate_shuffle_files(spark):
    client_ids, vectors = make_random_unit_vectors(1_000, 200)
    files_before = list_shuffle_files(spark)
    neighbors_df = exact_neighbors(make_vectors_df(spark, client_ids, vectors), k=3)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < 0.5 * vectors.nbytes
    )
    assert neighbors_df.count() == 3 * len(client_ids)


def test_vector_is_shuffled_to_its_own_region_once(spark):
    # With a single region, each vector is shuffled for deduplication, as a query and as a candidate.
    client_ids, vectors = make_random_unit_vectors(1_500, 200)
    vectors_df = make_vectors_df(spark, client_ids, vectors)
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(approximate_neighbors(vectors_df, k=3).collect()) == 3 * len(client_ids)
    assert get_shuffle_write_bytes(spark) - bytes_before < 4 * vectors.nbytes
