"""Two-dimensional client embeddings computed from the clients' unit vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import CLIENT, DEFAULT_SEED
from panelcast.functions.arrays import ArrowColumn, lists_to_matrix, matrix_to_lists
from panelcast.operators.neighbors import NEIGHBOR
from panelcast.operators.ordered import sort_with_row_index
from panelcast.runtime import materialize

# Clients at distance d in the embedding are neighbors with probability 1 / (1 + a * d^(2b)). These two
# values fit that curve to exp(-d), so there is no minimum distance between neighbors.
_CURVE_A = 1.9328
_CURVE_B = 0.7905

# A tile's clients are updated simultaneously, which needs smaller steps and stronger repulsion than sequential updates.
_START_SPREAD = 3.0
_FIRST_STEP_SIZE = 0.4
_MAX_STEP_NORM = 4.0
_NEGATIVE_SAMPLE_RATE = 5
_REPULSION_STRENGTH = 3.0

_TILE_ROWS = 50_000
_MIN_TILES = 8
_REPULSION_BATCH_SIZE = 32_768

# Takes a tile's clients and its anchors (neighbor and landmark positions), and returns the clients' new positions.
_TileOptimizer = Callable[[pa.Table, pa.Table], pa.Table]


def project_pca(vectors_df: DataFrame) -> DataFrame:
    """Project each client's vector onto the first two principal components, as ``x`` and ``y``.

    Each component's sign is chosen so that its largest-magnitude entry is positive, making the result reproducible.
    """
    first_row = vectors_df.first()
    if first_row is None:
        return vectors_df.selectExpr(CLIENT, "0D AS x", "0D AS y")
    mean, covariance = _compute_moments(vectors_df, origin=np.array(first_row.vector))
    # MLlib's PCA is not used because its SVD occasionally fails to converge on these profiles.
    components = np.linalg.eigh(covariance).eigenvectors.T[::-1][:2]
    directions = [
        direction * np.sign(max(direction, key=abs)) for direction in components
    ]

    def project(direction: np.ndarray) -> Column:
        products = F.zip_with(
            "vector", F.lit(direction), lambda value, weight: value * weight
        )
        return F.aggregate(
            products,
            F.lit(-float(mean @ direction)),
            lambda acc, product: acc + product,
        )

    return vectors_df.select(
        CLIENT, project(directions[0]).alias("x"), project(directions[1]).alias("y")
    )


def neighbor_map(
    initial_df: DataFrame,
    neighbors_df: DataFrame,
    n_sweeps: int = 6,
    steps_per_sweep: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Optimize an initial embedding so that each client is close to its neighbors and far from other clients.

    Minimizes the UMAP objective (McInnes, Healy and Melville, 2018) by block coordinate descent. Each sweep
    partitions the embedding into tiles with equal client counts, and each task updates one tile with all others
    held fixed. The tiling rotates between sweeps to avoid boundary artifacts. A tile approximates the rest of
    the embedding with *landmarks*: in every sweep, each client is assigned to one random tile as a landmark.
    """
    edges_df = materialize(_build_weighted_edges(neighbors_df))
    n_clients, x_stddev = initial_df.agg(F.count("*"), F.stddev_pop("x")).first()
    n_tiles = max(math.ceil(n_clients / _TILE_ROWS), min(_MIN_TILES, n_clients))

    def scale_and_jitter(axis: str) -> Column:
        # Jitter separates clients with identical profiles, so that they can be split across tiles.
        jitter = F.xxhash64(F.lit(seed), F.lit(axis), CLIENT) / 2.0**63 * 1e-3
        return (F.col(axis) * (_START_SPREAD / (x_stddev or 1.0)) + jitter).alias(axis)

    positions_df = materialize(
        initial_df.select(CLIENT, scale_and_jitter("x"), scale_and_jitter("y"))
    )
    if n_clients < 2:
        return positions_df
    step_schedule = np.linspace(
        _FIRST_STEP_SIZE, 0, n_sweeps * steps_per_sweep, endpoint=False
    ).reshape(n_sweeps, -1)
    for sweep, step_sizes in enumerate(step_schedule):
        tiled_df = materialize(
            _partition_into_tiles(positions_df, n_clients, n_tiles, angle=sweep)
        )
        optimizer = _make_tile_optimizer(n_clients, step_sizes, seed + sweep)
        positions_df = materialize(
            _optimize_tiles(tiled_df, n_tiles, edges_df, optimizer, seed + sweep)
        )
    return positions_df


def _compute_moments(
    vectors_df: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance in one pass, shifting by one of the vectors for numerical stability."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(batch.num_rows), lists_to_matrix(batch["vector"]) - origin]
            )
            products = (augmented.T @ augmented).ravel()
            yield pa.record_batch(
                {"place": np.arange(len(products)), "product": products}
            )

    partial_sums_df = vectors_df.select("vector").mapInArrow(
        sum_outer_products, "place bigint, product double"
    )
    totals = [
        total
        for _, total in sorted(
            partial_sums_df.groupBy("place").sum("product").collect()
        )
    ]
    moments = np.reshape(totals, (len(origin) + 1, -1)) / totals[0]
    shifted_mean = moments[0, 1:]
    return origin + shifted_mean, moments[1:, 1:] - np.outer(shifted_mean, shifted_mean)


def _build_weighted_edges(neighbors_df: DataFrame) -> DataFrame:
    """Build each client's adjacency list, with edge weights that decay with distance at a per-client bandwidth."""

    def compute_edge_weights(similarities: pa.Array) -> pa.Array:
        similarity_matrix = lists_to_matrix(similarities)
        relative_distances = (
            similarity_matrix.max(axis=1, keepdims=True) - similarity_matrix
        )
        # Binary search for the bandwidth at which a client's weights sum to log2(number of neighbors + 1).
        target_sum = math.log2(similarity_matrix.shape[1] + 1)
        log_bandwidth = np.full((len(similarity_matrix), 1), -16.0)
        for step in 16 / 2.0 ** np.arange(16):
            weights = np.exp(-relative_distances / 2**log_bandwidth)
            log_bandwidth -= step * np.sign(
                weights.sum(axis=1, keepdims=True) - target_sum
            )
        # No bandwidth can down-weight tied neighbors, so normalize to give every client the same update cost.
        return matrix_to_lists(
            weights * target_sum / weights.sum(axis=1, keepdims=True)
        )

    sorted_neighbors = F.sort_array(
        F.collect_list(F.struct(NEIGHBOR, "similarity"))
    ).alias("linked")
    weights = F.arrow_udf(compute_edge_weights, "array<double>")("linked.similarity")
    adjacency_df = neighbors_df.groupBy(CLIENT).agg(sorted_neighbors)
    return adjacency_df.select(
        CLIENT, F.col(f"linked.{NEIGHBOR}").alias("neighbors"), weights.alias("weights")
    )


def _partition_into_tiles(
    positions_df: DataFrame, n_clients: int, n_tiles: int, angle: float
) -> DataFrame:
    """Split the rotated embedding into strips, then the concatenated strips into tiles with equal client counts."""

    def bucketize(
        df: DataFrame, sort_keys: list[str], n_buckets: int, output_column: str
    ) -> DataFrame:
        ranked_df = sort_with_row_index(df, [*sort_keys, CLIENT], "place")
        return ranked_df.withColumn(
            output_column, F.expr(f"int((place - 1) * {n_buckets} DIV {n_clients})")
        ).drop("place", *sort_keys)

    x = F.col("x")
    y = F.col("y")
    cos = math.cos(angle)
    sin = math.sin(angle)
    rotated_df = positions_df.withColumns(
        {"across": x * cos - y * sin, "along": x * sin + y * cos}
    )
    return bucketize(
        bucketize(rotated_df, ["across"], math.isqrt(n_tiles), "strip"),
        ["strip", "along"],
        n_tiles,
        "tile",
    )


def _to_complex(x: ArrowColumn, y: ArrowColumn) -> np.ndarray:
    """Encode (x, y) positions as complex numbers."""
    return x.to_numpy() + 1j * y.to_numpy()


def _optimize_tiles(
    tiled_df: DataFrame,
    n_tiles: int,
    edges_df: DataFrame,
    optimizer: _TileOptimizer,
    seed: int,
) -> DataFrame:
    """Cogroup each tile's clients with its neighbor and landmark positions, and apply the optimizer."""
    clients_df = tiled_df.join(edges_df, CLIENT)
    # Deduplicate so that a tile fetches each neighbor once, even if several of its clients share it.
    neighbor_ids_df = clients_df.select(
        F.col("tile").alias("for_tile"), F.explode("neighbors").alias(CLIENT)
    ).distinct()
    anchor = F.struct(CLIENT, "x", "y").alias("anchor")
    neighbors_df = neighbor_ids_df.join(tiled_df, CLIENT).select(
        "for_tile", anchor, F.lit(False).alias("is_landmark")
    )
    random_tile = F.pmod(F.xxhash64(F.lit(seed), CLIENT), n_tiles).cast("int")
    anchors_df = neighbors_df.union(tiled_df.select(random_tile, anchor, F.lit(True)))
    clients_by_tile = clients_df.repartitionById(n_tiles, "tile").groupBy("tile")
    anchors_by_tile = anchors_df.repartitionById(n_tiles, "for_tile").groupBy(
        "for_tile"
    )
    return clients_by_tile.cogroup(anchors_by_tile).applyInArrow(
        optimizer, f"{CLIENT} bigint, x double, y double"
    )


def _make_tile_optimizer(
    n_clients: int, step_sizes: np.ndarray, seed: int
) -> _TileOptimizer:
    def optimize_tile(clients: pa.Table, anchors: pa.Table) -> pa.Table:
        clients = clients.sort_by(CLIENT)
        rng = np.random.default_rng([seed, clients["tile"][0].as_py()])
        tile_size = clients.num_rows

        # The tile's own clients come first in ``points``, and only their positions are updated.
        tables = (clients, pa.Table.from_struct_array(anchors["anchor"]))
        points = np.concatenate(
            [_to_complex(table["x"], table["y"]) for table in tables]
        )
        unique_ids, first_indices = np.unique(
            np.concatenate([t[CLIENT].to_numpy() for t in tables]), return_index=True
        )
        neighbor_indices = first_indices[
            np.searchsorted(unique_ids, lists_to_matrix(clients["neighbors"]))
        ]
        weights = lists_to_matrix(clients["weights"])

        # To mimic uniform negative sampling over all clients, sample within the tile in proportion to its size.
        landmark_ids = np.sort(
            tables[1][CLIENT].filter(anchors["is_landmark"]).to_numpy()
        )
        external_indices = first_indices[np.searchsorted(unique_ids, landmark_ids)]
        external_indices = external_indices[external_indices >= tile_size]
        local_fraction = tile_size / n_clients if len(external_indices) else 1.0

        for step_size in step_sizes:
            sources, neighbor_slots = np.nonzero(rng.random(weights.shape) < weights)
            attraction = _attractive_gradient(
                points[sources] - points[neighbor_indices[sources, neighbor_slots]]
            )
            negative_sources = np.repeat(
                sources.astype(np.int32), _NEGATIVE_SAMPLE_RATE
            )
            negative_targets = rng.integers(
                tile_size, size=len(negative_sources)
            ).astype(np.int32)
            external_slots = np.flatnonzero(
                rng.random(len(negative_sources)) >= local_fraction
            )
            negative_targets[external_slots] = rng.choice(
                external_indices, len(external_slots)
            )
            updates = np.zeros_like(points)
            np.add.at(updates, sources, attraction)
            np.add.at(updates, neighbor_indices[sources, neighbor_slots], -attraction)
            for start in range(0, len(negative_sources), _REPULSION_BATCH_SIZE):
                src = negative_sources[start : start + _REPULSION_BATCH_SIZE]
                dst = negative_targets[start : start + _REPULSION_BATCH_SIZE]
                np.add.at(
                    updates,
                    src,
                    _REPULSION_STRENGTH
                    * _repulsive_gradient(points[src] - points[dst]),
                )
            points[:tile_size] += step_size * _clip_by_norm(updates[:tile_size])
        return pa.table(
            {
                CLIENT: clients[CLIENT],
                "x": points[:tile_size].real,
                "y": points[:tile_size].imag,
            }
        )

    return optimize_tile


def _attractive_gradient(offsets: np.ndarray) -> np.ndarray:
    squared_distances = offsets.real**2 + offsets.imag**2 + 1e-12
    curve = _CURVE_A * squared_distances**_CURVE_B
    return offsets * (-2 * _CURVE_B * curve / (squared_distances * (1 + curve)))


def _repulsive_gradient(offsets: np.ndarray) -> np.ndarray:
    squared_distances = offsets.real**2 + offsets.imag**2
    return offsets * (
        2
        * _CURVE_B
        / ((0.001 + squared_distances) * (1 + _CURVE_A * squared_distances**_CURVE_B))
    )


def _clip_by_norm(updates: np.ndarray) -> np.ndarray:
    return updates / np.maximum(np.abs(updates) / _MAX_STEP_NORM, 1)
