"""Hierarchical navigable small-world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Searches and insertions are vectorized over batches to keep the work inside NumPy.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

NO_NODE = -1

_MAX_BATCH_SIZE = 512
_VALUES_PER_BATCH = 1 << 15


class Graph(NamedTuple):
    """Unit vectors and per-layer adjacency lists. A layer of size n has the first n nodes; 0 is the entry point."""

    points: np.ndarray
    layers: list[np.ndarray]


def build(points: np.ndarray, degree: int, beam: int) -> Graph:
    """Build a graph from randomly ordered unit vectors. Each layer has 1/``degree`` of the nodes of the one below."""
    graph = Graph(points, [np.full((len(points), 2 * degree), NO_NODE, np.int32)])
    while (size := len(graph.layers[-1]) // degree) > 1:
        graph.layers.append(np.full((size, degree), NO_NODE, np.int32))
    start = 1
    while start < len(points):
        stop = min(start + min(math.ceil(start / 2), _batch_size(points)), len(points))
        _insert(graph, np.arange(start, stop, dtype=np.int32), degree, beam)
        start = stop
    return graph


def search(
    graph: Graph, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` approximate nearest neighbours of each unit query, nearest first, and their cosines."""
    results = []
    for batch in np.array_split(
        queries, max(math.ceil(len(queries) / _batch_size(queries)), 1)
    ):
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(graph.layers[1:]):
            entry_points = _search_layer(graph.points, layer, batch, entry_points, 1)[
                0
            ][:, 0]
        results.append(
            _search_layer(graph.points, graph.layers[0], batch, entry_points, beam)
        )
    return tuple(map(np.concatenate, zip(*results)))


def _batch_size(points: np.ndarray) -> int:
    return min(max(_VALUES_PER_BATCH // points.shape[1], 16), _MAX_BATCH_SIZE)


def _cosines(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    return np.where(
        mask, (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], -np.inf
    )


def _top_k_nearest(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1)[:, :k]
    cosines = np.take_along_axis(cosines, order, 1)
    return (
        np.where(cosines > -np.inf, np.take_along_axis(nodes, order, 1), NO_NODE),
        cosines,
    )


def _search_layer(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search on one layer, expanding each query's nearest unexpanded node until none remain.

    A beam is a sorted row of integers, each packing a node's distance, its id, and a low bit that is set until
    the node is expanded. This lets a plain sort merge new candidates into the beam.
    """

    def pack_candidates(
        nodes: np.ndarray, active: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        distances = 2 - _cosines(points, nodes, queries[active], mask)
        return distances.view(np.int32).astype(np.int64) << 32 | np.where(
            mask, 2 * nodes + 3, 0
        )

    active = np.arange(len(queries))
    start_nodes = np.repeat(entry_points[:, None], beam, axis=1)
    beams = pack_candidates(start_nodes, active, np.arange(beam) == 0)
    unvisited = np.ones((len(queries), len(layer) + 1), bool)
    unvisited[:, NO_NODE] = unvisited[active, entry_points] = False
    while len(active):
        slots = (beams[active] & 1).argmax(axis=1)
        beams[active, slots] -= 1
        neighbours = layer[_unpack_node_ids(beams[active, slots])]
        candidates = pack_candidates(
            neighbours, active, unvisited[active[:, None], neighbours]
        )
        unvisited[active[:, None], neighbours] = False
        beams[active] = merged = np.sort(
            np.hstack([beams[active], candidates]), axis=1
        )[:, :beam]
        active = active[(merged & 1).any(axis=1)]
    return _unpack_node_ids(beams), 2 - (beams >> 32).astype(np.int32).view(np.float32)


def _unpack_node_ids(packed: np.ndarray) -> np.ndarray:
    return (packed.astype(np.int32) >> 1) - 1


def _insert(graph: Graph, batch: np.ndarray, degree: int, beam: int) -> None:
    """Insert a batch, top layer first. Its nodes are not yet reachable, so they are added as candidates directly."""
    points = graph.points
    entry_points = np.zeros(len(batch), np.int32)
    for layer in reversed(graph.layers):
        new_nodes = batch[batch < len(layer)]
        nearest, cosines = _search_layer(
            points, layer, points[batch], entry_points, beam if len(new_nodes) else 1
        )
        entry_points = nearest[:, 0]
        if len(new_nodes):
            pairwise_cosines = points[new_nodes] @ points[new_nodes].T
            np.fill_diagonal(pairwise_cosines, -np.inf)
            candidates = np.hstack(
                [
                    nearest[: len(new_nodes)],
                    np.broadcast_to(new_nodes, pairwise_cosines.shape),
                ]
            )
            top_candidates = _top_k_nearest(
                candidates,
                np.hstack([cosines[: len(new_nodes)], pairwise_cosines]),
                beam,
            )
            layer[new_nodes, :degree] = selected = _select_diverse_neighbors(
                points, *top_candidates, degree
            )
            sources, slots = np.nonzero(selected != NO_NODE)
            _add_reverse_edges(
                points, layer, new_nodes[sources], selected[sources, slots], degree
            )


def _select_diverse_neighbors(
    points: np.ndarray, nodes: np.ndarray, cosines: np.ndarray, k: int
) -> np.ndarray:
    """Select neighbours nearest first, pruning any that is closer to a selected one than to the node itself."""
    selected = np.full((len(nodes), k), NO_NODE, np.int32)
    for start in range(0, len(nodes), _batch_size(points)):
        batch = slice(start, start + _batch_size(points))
        vectors = points.take(nodes[batch], axis=0)
        is_diverse = vectors @ vectors.transpose(0, 2, 1) < cosines[batch, None, :]
        eligible = nodes[batch] != NO_NODE
        rows = np.arange(len(vectors))
        for slot in range(k):
            nearest = eligible.argmax(axis=1)
            selected[batch, slot] = np.where(
                eligible[rows, nearest], nodes[batch][rows, nearest], NO_NODE
            )
            eligible &= is_diverse[rows, nearest]
            eligible[rows, nearest] = False
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    layer: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    edges_per_round: int,
) -> None:
    """Add an edge from each target back to its source. Targets over the maximum degree reselect their neighbours."""
    missing = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
    order = missing[np.argsort(targets[missing], kind="stable")]
    sources = sources[order]
    targets = targets[order]
    max_degree = layer.shape[1]
    rounds, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), edges_per_round
    )
    for in_round in (rounds == round_idx for round_idx in np.unique(rounds)):
        nodes, rows = np.unique(targets[in_round], return_inverse=True)
        candidates = np.hstack(
            [layer[nodes], np.full((len(nodes), edges_per_round), NO_NODE, np.int32)]
        )
        candidates[rows, max_degree + slots[in_round]] = sources[in_round]
        candidates = np.sort(candidates, axis=1)[:, ::-1]
        layer[nodes] = candidates[:, :max_degree]
        over_capacity = candidates[:, max_degree] != NO_NODE
        nodes = nodes[over_capacity]
        candidates = candidates[over_capacity]
        cosines = _cosines(points, candidates, points[nodes], candidates != NO_NODE)
        layer[nodes] = _select_diverse_neighbors(
            points,
            *_top_k_nearest(candidates, cosines, max_degree + edges_per_round),
            max_degree,
        )
