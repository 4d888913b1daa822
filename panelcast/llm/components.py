"""Connected components of an edge list, using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.joins import lookup_join
from panelcast.runtime import materialize, create_scratch_folder
from panelcast.sources.store import publish

# Checkpointing preserves Catalyst's size estimate, which is squared in every iteration. Writing a table resets it.
_ROUNDS_PER_TABLE = 4


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to n - 1, using vectorized union-find."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parent


def connected_components(
    edges: DataFrame, edges_per_partition: int = 1_000_000
) -> DataFrame:
    """Return materialized ``(node, component)`` rows mapping each non-root node to its component's smallest node.

    ``edges`` has two non-null long columns. Each iteration contracts every partition's edges into stars, then
    reattaches each star to its centre's parent, if any (based on Kiveris et al., 2014). Each partition emits at most
    one edge per child node, and edges are repartitioned by child node, so a huge component does not cause skew.
    """
    stars = materialize(edges.toDF("node", "component"))
    n_partitions = max(math.ceil(stars.count() / edges_per_partition), 1)
    stars = stars.repartition(n_partitions)
    for iteration in count(1):
        stars = materialize(
            stars.mapInArrow(_contract_to_stars, "node long, component long")
        )
        parent_updates = materialize(_find_unconverged_nodes(stars))
        if parent_updates.isEmpty():
            return stars
        joined_df = lookup_join(
            stars, parent_updates, "component", "left", spread_by="node"
        )
        stars = joined_df.select(
            "node", F.coalesce("parent", "component").alias("component")
        )
        if iteration % _ROUNDS_PER_TABLE == 0:
            stars = publish(
                stars, create_scratch_folder(edges.sparkSession, "components")
            )
        stars = stars.repartition(n_partitions, "node")


def with_component(
    df: DataFrame, node_column: str, components: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    joined_df = lookup_join(
        df,
        components.toDF(node_column, "component"),
        node_column,
        "left",
        spread_by=spread_by,
    )
    return joined_df.withColumn("component", F.coalesce("component", node_column))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[union_find(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
        )


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the smallest parent of each node that has multiple parents, or both a parent and children."""
    children = stars.toDF("component", "parent")
    centres = stars.select("component", F.lit(None).cast("long").alias("parent"))
    stats = (
        children.union(centres)
        .groupBy("component")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("n"))
    )
    return stats.filter("n > 1 AND parent IS NOT NULL").drop("n")
