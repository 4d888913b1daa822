"""Vectorized decision tree inference and SHAP values.

A batch is a matrix of shape ``(n_features, n_rows)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A binary tree stored as parallel lists indexed by node. Node 0 is the root, and a leaf's children are -1.

    A row goes left if its value is strictly below the threshold; a missing value goes right. A node's
    cover is the training weight that reached it.
    """

    left_children: Sequence[int]
    right_children: Sequence[int]
    split_features: Sequence[int]
    thresholds: Sequence[float]
    leaf_values: Sequence[float]
    covers: Sequence[float]


def expected_value(tree: Tree) -> float:
    """Return the mean leaf value, weighted by cover."""
    leaves = [node for node, child in enumerate(tree.left_children) if child < 0]
    return (
        sum(tree.leaf_values[leaf] * tree.covers[leaf] for leaf in leaves)
        / tree.covers[0]
    )


def add_leaf_values(tree: Tree, batch: np.ndarray, margins: np.ndarray) -> None:
    """Add each row's leaf value to ``margins`` in place."""
    stack = [(0, np.arange(batch.shape[1]))]
    while stack:
        node, row_indices = stack.pop()
        if tree.left_children[node] < 0:
            margins[row_indices] += tree.leaf_values[node]
        elif len(row_indices):
            goes_left = (
                batch[tree.split_features[node]].take(row_indices)
                < tree.thresholds[node]
            )
            stack.append((tree.left_children[node], row_indices.compress(goes_left)))
            stack.append((tree.right_children[node], row_indices.compress(~goes_left)))


def shapley_values(trees: Sequence[Tree], batch: np.ndarray) -> np.ndarray:
    """Return the exact Shapley value for each feature and row, with the same shape as ``batch``.

    The value of a feature coalition is the expected margin when its splits follow the row and all other
    splits are weighted by cover (Lundberg, Erion and Lee, 2018). This is a sum over the leaves, and a
    leaf's contribution depends only on which features fail the split conditions on its path. Contributions
    are therefore computed once per leaf and mismatch pattern, then looked up for each row.
    """
    shap_values = np.zeros(batch.shape)
    quadrature_rules: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for tree in trees:
        for leaf_value, cover_ratios, mismatch_masks in _leaf_paths(tree, batch):
            depth = len(cover_ratios)
            if 2**depth <= len(mismatch_masks):
                patterns = np.arange(2**depth)
                pattern_indices = mismatch_masks
            else:
                patterns, pattern_indices = np.unique(
                    mismatch_masks, return_inverse=True
                )
            if depth not in quadrature_rules:
                quadrature_rules[depth] = np.polynomial.legendre.leggauss(
                    (depth + 1) // 2
                )
            leaf_shap = leaf_value * _compute_path_shap(
                np.array([*cover_ratios.values()]), patterns, *quadrature_rules[depth]
            )
            for feature, shap_by_pattern in zip(cover_ratios, leaf_shap):
                shap_values[feature] += shap_by_pattern.take(pattern_indices)
    return shap_values


def _leaf_paths(
    tree: Tree, batch: np.ndarray
) -> Iterator[tuple[float, dict[int, float], np.ndarray]]:
    """Iterate over the root-to-leaf paths that contain at least one split.

    Yields the leaf value, the cover ratio of each feature on the path, and a bitmask per row. The mask
    has one bit per path feature, set if the row fails a split condition on that feature.
    """
    stack = [(0, {}, np.zeros(batch.shape[1], dtype=np.int64))]
    while stack:
        node, cover_ratios, mismatch_masks = stack.pop()
        if tree.left_children[node] < 0:
            if cover_ratios:
                yield tree.leaf_values[node], cover_ratios, mismatch_masks
            continue
        feature = tree.split_features[node]
        bit = np.int64(1 << [*cover_ratios, feature].index(feature))
        goes_left = batch[feature] < tree.thresholds[node]
        for child, is_mismatch in (
            (tree.left_children[node], ~goes_left),
            (tree.right_children[node], goes_left),
        ):
            cover_ratio = (
                cover_ratios.get(feature, 1.0) * tree.covers[child] / tree.covers[node]
            )
            stack.append(
                (
                    child,
                    {**cover_ratios, feature: cover_ratio},
                    mismatch_masks | is_mismatch * bit,
                )
            )


def _compute_path_shap(
    cover_ratios: np.ndarray,
    patterns: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the Shapley values of the probability of reaching a leaf, with shape ``(n_path_features, n_patterns)``.

    If each feature is known with probability t, the leaf probability is a product of per-feature factors. A
    feature's Shapley value is its marginal effect integrated over t from 0 to 1 (Owen, 1972). The integrand is
    a polynomial, so Gauss-Legendre quadrature is exact.
    """
    follows_path = 1 - (patterns >> np.arange(len(cover_ratios))[:, None] & 1)
    deltas = follows_path - cover_ratios[:, None]
    integrals = np.zeros(deltas.shape)
    for point, weight in zip(points, weights):
        factors = cover_ratios[:, None] + deltas * ((point + 1) / 2)
        integrals += weight / 2 * factors.prod(axis=0) / factors
    return deltas * integrals
