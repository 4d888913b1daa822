"""Near-duplicate detection for embeddings, using per-shard HNSW search and exact cosine verification.

Identical vectors are deduplicated, and the rest are hash-partitioned into shards of bounded size. Within a shard,
nodes connected by high-similarity edges form a local cluster (the ``clump`` column). Every vector queries every
shard, and the search returns only candidate cluster pairs. Each pair is verified once, producing link counts and
a spanning forest. Vectors close to the pair's centre (its core) are guaranteed to link, and the rest are checked
by matrix multiplication. A large group of near-duplicates therefore never overflows a search beam or has to be
materialized as individual pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    split_into_lists,
)
from panelcast.llm import hnsw
from panelcast.llm.components import connected_components, union_find, with_component
from panelcast.llm.joins import lookup_join, named, deduplicate_by_id
from panelcast.runtime import materialize, parallelism

_MAX_BATCH_CELLS = 1 << 21
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class GraphSettings:
    """Settings for sharding, graph construction and search.

    Before a shard is searched with a block of queries, brute force computes the ground truth for ``audit_queries``
    of them and for the same number of synthetic probes at exactly ``min_cosine`` from its nodes. The beam width
    doubles from ``first_beam`` until both sets reach ``target_recall``. A link is lost only if the searches from
    both endpoints miss it.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.98
    audit_queries: int = 256
    first_beam: int = 8
    build_beam: int = 40
    degree: int = 16
    min_shards: int = 4
    numbers_per_shard: int = 1 << 23
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine <= 1 or self.degree < 2:
            raise ValueError(
                "min_cosine must be above 0 and at most 1, and degree at least 2."
            )

    @property
    def clump_cosine(self) -> float:
        """Local clustering threshold: roughly the cosine between two vectors both at ``min_cosine`` from a third."""
        return self.min_cosine**2 - 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Every link has a double-precision cosine similarity of at least the threshold. Vectors that are null, empty or
    zero, or contain a null or non-finite value, have no links. Vectors of different dimensions never link. Rows
    are deduplicated by id (see ``deduplicate_by_id``). A row with a null id has no links or component and is
    kept. Other columns are ignored, and empty input returns an empty result.
    """
    rows = vectors.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    rows = deduplicate_by_id(rows, "id", "vector").withColumn(
        "digest", _hash_vector(F.col("id"), F.col("vector"))
    )
    dedup_aggs = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    distinct_vectors = materialize(
        rows.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
    )

    n_values = (
        distinct_vectors.agg(F.sum(F.size("vector") + 2 * settings.degree)).first()[0]
        or 0
    )
    n_shards = max(
        math.ceil(n_values / settings.numbers_per_shard), settings.min_shards
    )
    nodes = materialize(_build_graphs(distinct_vectors, n_shards, settings))
    verified = materialize(
        _verify_candidates(
            nodes,
            materialize(_find_candidate_cluster_pairs(nodes, n_shards, settings)),
            settings,
        )
    )
    components = connected_components(
        verified.filter("id != root").select("id", "root")
    )
    link_counts = materialize(
        verified.groupBy(F.col("id").alias("original")).agg(
            F.sum("partners").alias("partners")
        )
    )

    duplicates = materialize(
        distinct_vectors.filter("copies > 1").select(
            "digest", F.col("id").alias("original"), "copies"
        )
    )
    joined = lookup_join(
        rows.select("id", "digest"), duplicates, "digest", "left", spread_by="id"
    )
    joined = joined.withColumn("original", F.coalesce("original", "id"))
    joined = lookup_join(joined, link_counts, "original", "left", spread_by="id")
    return with_component(joined, "original", components, spread_by="id").select(
        F.col("id").alias(id_column),
        (F.coalesce("partners", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _hash_vector(vector_id: Column, vector: Column) -> Column:
    """Return a content hash of the vector, or null if the vector is invalid or its id is null."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = vector_id.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    return F.when(
        is_valid,
        F.concat_ws(
            ":", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.lit(1), vector))
        ),
    )


def _build_graphs(
    distinct_vectors: DataFrame, n_shards: int, settings: GraphSettings
) -> DataFrame:
    """Build an HNSW graph per shard, adding each vector's shard, node index, per-layer neighbours and cluster id."""
    shard = F.pmod(F.xxhash64("id", F.lit(settings.seed)), n_shards).alias("shard")
    sharded = distinct_vectors.select(
        F.size("vector").alias("width"), shard, "id", "copies", "vector", "digest"
    )

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("digest").drop_columns("digest")
        graph = hnsw.build(
            _to_unit_vectors(members["vector"]), settings.degree, settings.build_beam
        )
        cluster_roots = _find_local_clusters(graph, settings.clump_cosine)
        graph_columns = {
            "node": np.arange(len(members), dtype=np.int32),
            "neighbours": _pack_layers(graph.layers),
            "clump": members["id"].to_numpy()[cluster_roots],
        }
        return pa.table(
            dict(zip(members.column_names, members.columns)) | graph_columns
        )

    schema = f"{sharded.drop('digest').schema.toNullable().toDDL()}, node int, neighbours array<array<int>>, clump long"
    return _repartition_and_group(sharded, "width", "shard").applyInArrow(
        build_shard_graph, schema
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group with an explicit partition count so AQE does not coalesce these small but compute-heavy partitions."""
    return df.repartition(4 * parallelism(df.sparkSession), *keys).groupBy(*keys)


def _find_local_clusters(graph: hnsw.Graph, min_cosine: float) -> np.ndarray:
    base_layer = graph.layers[0]
    cosines = np.column_stack(
        [
            np.einsum("nd,nd->n", graph.points, graph.points[column])
            for column in base_layer.T
        ]
    )
    nodes, slots = np.nonzero((cosines >= min_cosine) & (base_layer != hnsw.NO_NODE))
    return union_find(len(base_layer), nodes, base_layer[nodes, slots])


def _pack_layers(layers: list[np.ndarray]) -> pa.Array:
    node_ids = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency_lists = pa.concat_arrays([matrix_to_lists(layer) for layer in layers])
    return split_into_lists(
        adjacency_lists.take(np.argsort(node_ids, kind="stable")), np.bincount(node_ids)
    )


def _unpack_layers(packed: pa.ChunkedArray) -> list[np.ndarray]:
    layer_counts = pc.list_value_length(packed).to_numpy()
    return [
        lists_to_matrix(pc.list_element(packed[: np.sum(layer_counts > n)], n))
        for n in range(layer_counts.max())
    ]


def _find_candidate_cluster_pairs(
    nodes: DataFrame, n_shards: int, settings: GraphSettings
) -> DataFrame:
    """Query every shard with each shard's vectors as one block, and return the distinct candidate cluster pairs."""
    all_shards = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1)))
    graphs = nodes.select(
        "width",
        "shard",
        all_shards.alias("block"),
        "node",
        "vector",
        "neighbours",
        "clump",
    )
    blocks = nodes.select("width", all_shards, "shard", "node", "vector", "clump")
    blocks = blocks.toDF(
        "query_width",
        "asked_shard",
        "query_block",
        "query_node",
        "query",
        "query_clump",
    )

    def search_block(members: pa.Table, queries: pa.Table) -> pa.Table:
        pairs = (
            _search_shard(members, queries, settings)
            if len(members) and len(queries)
            else np.empty((0, 2), int)
        )
        return pa.table({"clump": pairs[:, 0], "other": pairs[:, 1]})

    cogrouped = _repartition_and_group(graphs, *graphs.columns[:3]).cogroup(
        _repartition_and_group(blocks, *blocks.columns[:3])
    )
    return cogrouped.applyInArrow(search_block, "clump long, other long").distinct()


def _search_shard(
    members: pa.Table, queries: pa.Table, settings: GraphSettings
) -> np.ndarray:
    members = members.sort_by("node")
    queries = queries.sort_by("query_node")
    graph = hnsw.Graph(
        _to_unit_vectors(members["vector"]), _unpack_layers(members["neighbours"])
    )
    clusters = members["clump"].to_numpy()
    query_vectors = _to_unit_vectors(queries["query"])
    beam = calibrate_beam_width(graph, clusters, query_vectors, settings)
    batch_size = max(_MAX_BATCH_CELLS // beam, 1)
    pairs = []
    for start in range(0, len(query_vectors), batch_size):
        query_idx, hits = _search_clusters(
            graph, clusters, query_vectors[start : start + batch_size], beam, settings
        )
        pairs.append(
            np.unique(
                np.sort(
                    [queries["query_clump"].to_numpy()[start + query_idx], hits], axis=0
                ).T,
                axis=0,
            )
        )
    pairs = np.concatenate(pairs)
    cluster_ids, sizes = np.unique(clusters, return_counts=True)
    return pairs[
        (pairs[:, 0] != pairs[:, 1]) | np.isin(pairs[:, 0], cluster_ids[sizes > 1])
    ]


def _search_clusters(
    graph: hnsw.Graph,
    clusters: np.ndarray,
    queries: np.ndarray,
    beam: int,
    settings: GraphSettings,
) -> tuple[np.ndarray, np.ndarray]:
    nodes, cosines = hnsw.search(graph, queries, beam)
    query_idx, ranks = np.nonzero(cosines >= settings.clump_cosine)
    return query_idx, clusters[nodes[query_idx, ranks]]


def calibrate_beam_width(
    graph: hnsw.Graph,
    clusters: np.ndarray,
    queries: np.ndarray,
    settings: GraphSettings,
) -> int:
    """Double the beam width until probes and sampled queries reach the target cluster recall against brute force."""
    rng = np.random.default_rng(settings.seed)
    sampled = queries[rng.permutation(len(queries))[: settings.audit_queries]]
    beam = settings.first_beam
    for query_set in (_generate_probes(graph.points, settings, rng), sampled):
        ground_truth = {
            (query_idx, cluster)
            for query_idx, cosines in enumerate(query_set @ graph.points.T)
            for cluster in np.unique(
                clusters[cosines >= settings.min_cosine - 1e-5]
            ).tolist()
        }
        while ground_truth and beam < len(graph.points):
            retrieved = zip(
                *(
                    part.tolist()
                    for part in _search_clusters(
                        graph, clusters, query_set, beam, settings
                    )
                )
            )
            if len(
                ground_truth.intersection(retrieved)
            ) >= settings.target_recall * len(ground_truth):
                break
            beam *= 2
    return beam


def _generate_probes(
    points: np.ndarray, settings: GraphSettings, rng: np.random.Generator
) -> np.ndarray:
    """Rotate random nodes by the threshold angle to generate the hardest queries that still have a match."""
    nodes = points[rng.integers(len(points), size=settings.audit_queries)]
    orthogonal = rng.standard_normal(nodes.shape, np.float32)
    orthogonal -= nodes * np.sum(orthogonal * nodes, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return (
        settings.min_cosine * nodes + math.sqrt(1 - settings.min_cosine**2) * orthogonal
    )


def _verify_candidates(
    nodes: DataFrame, candidate_pairs: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Return ``partners`` (link count, copies included) and union-find ``root`` per cluster pair and linked vector."""
    pair_clusters = candidate_pairs.select(
        F.col("clump").alias("first"), F.col("other").alias("second")
    )
    pair_clusters = pair_clusters.withColumn(
        "clump", F.explode(F.array_distinct(F.array("first", "second")))
    )
    members = nodes.select("clump", "id", "copies", "vector").join(
        pair_clusters, "clump"
    )

    def verify_pair(pair_members: pa.Table) -> pa.Table:
        return _find_exact_edges(pair_members, settings.min_cosine)

    return members.groupBy("first", "second").applyInArrow(
        verify_pair, "id long, partners long, root long"
    )


def _find_exact_edges(pair_members: pa.Table, min_cosine: float) -> pa.Table:
    pair_members = pair_members.sort_by("id")
    ids, copies, clusters = (
        pair_members[name].to_numpy() for name in ("id", "copies", "clump")
    )
    vectors = _to_scaled_vectors(pair_members["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    in_first = clusters == clusters.min()
    in_second = clusters == clusters.max()
    is_self_pair = clusters.min() == clusters.max()

    in_core = _core_mask(vectors / norms[:, None], min_cosine)
    other_core_size = np.where(
        in_first, copies[in_core & in_second].sum(), copies[in_core & in_first].sum()
    )
    link_counts = in_core * (other_core_size - copies * is_self_pair)
    roots = np.where(link_counts > 0, in_core.argmax(), np.arange(len(ids)))

    for masks in (
        (in_first & ~in_core, in_second),
        (~in_first & ~in_core, in_first & in_core),
    ):
        non_core, columns = map(np.flatnonzero, masks)
        column_vectors, batch_size = (
            vectors[columns].T,
            _MAX_BATCH_CELLS // (len(columns) + 1) + 1,
        )
        for rows in (
            non_core[start : start + batch_size]
            for start in range(0, len(non_core), batch_size)
        ):
            linked = (
                vectors[rows] @ column_vectors / np.outer(norms[rows], norms[columns])
                >= min_cosine
            )
            if is_self_pair:
                linked &= in_core[columns] | (rows[:, None] < columns)
            link_counts[rows] += linked @ copies[columns]
            link_counts[columns] += copies[rows] @ linked
            left, right = np.nonzero(linked & (roots[rows, None] != roots[columns]))
            roots = union_find(len(ids), roots[rows[left]], roots[columns[right]])[
                roots
            ]
    return pa.table({"id": ids, "partners": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _core_mask(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Flag vectors within half the threshold angle of the centre. Any two of them link, by the triangle inequality."""
    centre = np.median(unit_vectors, axis=0)
    centre /= np.linalg.norm(centre) or 1
    return (
        unit_vectors @ centre > math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN
    )


def _to_scaled_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two to avoid overflow when squaring."""
    vectors = lists_to_matrix(column).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    vectors = _to_scaled_vectors(column).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
