"""Brute-force reference implementations used to verify the distributed ones."""

import math
from itertools import combinations

import numpy as np

from panelcast.models.ensemble import TreeEnsemble
from panelcast.models.trees import Tree


def kendall_tau_b(x, y) -> float | None:
    x_signs, y_signs = (
        np.sign(np.subtract.outer(v, v))
        for v in (np.asarray(x, float), np.asarray(y, float))
    )
    untied_product = np.abs(x_signs).sum() * np.abs(y_signs).sum()
    return (
        (x_signs * y_signs).sum() / math.sqrt(untied_product)
        if untied_product
        else None
    )


def expected_leaf_value(
    tree: Tree, rows: np.ndarray, coalition: frozenset, node: int = 0
) -> np.ndarray:
    """Return each row's expected leaf value given the features in ``coalition``, weighting other splits by cover."""
    left = tree.left_children[node]
    right = tree.right_children[node]
    if left < 0:
        return np.full(len(rows), tree.leaf_values[node])
    feature = tree.split_features[node]
    p_left = (
        rows[:, feature] < tree.thresholds[node]
        if feature in coalition
        else tree.covers[left] / tree.covers[node]
    )
    return p_left * expected_leaf_value(tree, rows, coalition, left) + (
        1 - p_left
    ) * expected_leaf_value(tree, rows, coalition, right)


def margins(model: TreeEnsemble, rows: np.ndarray) -> np.ndarray:
    return model.base_margin + sum(
        expected_leaf_value(tree, rows, frozenset(tree.split_features))
        for tree in model.trees
    )


def shapley_values(model: TreeEnsemble, rows: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by enumerating every feature subset of each tree."""
    values = np.zeros(rows.shape)
    for tree in model.trees:
        features = set(tree.split_features) - {-1}
        subsets = [
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        ]
        subset_values = {
            subset: expected_leaf_value(tree, rows, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in features - subset:
                weight = 1 / (len(features) * math.comb(len(features) - 1, len(subset)))
                values[:, feature] += weight * (
                    subset_values[subset | {feature}] - subset_values[subset]
                )
    return values


def nearest_neighbors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, int, float]]:
    similarities = vectors @ vectors.T
    neighbors = []
    for query_idx, query_id in enumerate(ids):
        order = np.lexsort((ids, -similarities[query_idx].round(9)))
        for rank, neighbor_idx in enumerate(order[order != query_idx][:k], start=1):
            neighbors.append(
                (
                    int(query_id),
                    rank,
                    int(ids[neighbor_idx]),
                    similarities[query_idx, neighbor_idx],
                )
            )
    return sorted(neighbors)
