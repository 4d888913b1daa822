"""Cosine k-nearest-neighbour search over clients, without an all-pairs comparison.

The unit vectors are partitioned into *cells* around pivots that are sampled and then refined by k-means, so
cells are small where clients are dense. A query first probes its nearest cell, which bounds its k-th neighbour
distance, and then only the cells that could contain a closer neighbour (after Lu et al., 2012). Within a cell it is
compared only with the *leaves* whose bounding boxes are within that bound.

Nearby cells form a *region*. A query vector is shuffled to a region once for all the cells it probes there, and
only the region's top k candidates are returned. The query's primary region is searched first, and the results
prune the remaining probes. To handle skew, a region with many queries is split into several *salt buckets*.

Neighbours are ranked by similarity rounded to 9 decimals, with ties broken by the lower client number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.columns import CLIENT, DEFAULT_SEED
from panelcast.functions.arrays import lists_to_matrix, split_into_lists
from panelcast.operators.mixing import collect_random_sample
from panelcast.runtime import (
    materialize_and_release,
    create_small_dataframe,
    task_count,
)

N_NEIGHBORS = 30
NEIGHBOR = "neighbor_nr"

# With at most this many pivots there are at most 1.5 times as many cells. That bounds everything which
# is collected or broadcast here: two vectors and a few numbers per cell. More clients make cells larger.
MAX_PIVOTS = 65_536

_CELL_ROWS = 512
_K_MEANS_ITERATIONS = 2
_BOUNDING_BOX_DIMENSIONS = 16
_VISITORS_PER_MEMBER = 8
_MAX_SIMILARITIES_PER_BATCH = 250_000
_MAX_SALT_BUCKET_ROWS = 131_072
_QUERY_BATCH_SIZE = 8_192

# The cells that a query probes in a region are stored as a bitmask in one positive bigint.
_MAX_CELLS_PER_REGION = 63

# A neighbour's rank key (``place``) is its negated, quantized similarity. The margins cover floating-point error.
_QUANTIZATION_SCALE = 1e9
_SIMILARITY_MARGIN = 1e-13
_DISTANCE_MARGIN = 3e-7
_MAX_RANK_KEY = 2 * 10**9

_NEIGHBORS_SCHEMA = (
    f"{CLIENT} bigint, neighbor_rank int, {NEIGHBOR} bigint, similarity double"
)
_CANDIDATES_SCHEMA = f"{CLIENT} bigint, found array<struct<place bigint, {NEIGHBOR} bigint, similarity double>>"
_PROBES_TYPE = "array<struct<region bigint, cells bigint>>"
_PRIMARY_SEARCH_SCHEMA = f"{_CANDIDATES_SCHEMA}, vector array<double>, last_place bigint, visits {_PROBES_TYPE}"

# Batches of (query row indices, candidate client numbers, candidate similarities).
_CandidateBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

# Takes a batch of queries and a region's cells keyed by bit, and returns the search results.
_SearchFunction = Callable[[pa.Table, dict[int, "_Leaves"]], pa.Table]


class _Cells(NamedTuple):
    """Per-cell metadata, sorted by each cell's leader (the member with the lowest client number)."""

    ids: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    leader_nrs: np.ndarray
    leaders: np.ndarray
    pivots: np.ndarray
    regions: np.ndarray
    bits: np.ndarray


class _TopK(NamedTuple):
    """The running top k candidates for each query, best first. ``places`` holds their rank keys."""

    similarities: np.ndarray
    neighbor_nrs: np.ndarray
    places: np.ndarray


def exact_neighbors(
    vectors: DataFrame,
    k: int = N_NEIGHBORS,
    cell_rows: int = _CELL_ROWS,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of every client, given its materialized unit ``vector``.

    ``compared`` counts the client-to-client similarities computed, which helps to tune ``cell_rows``.
    """
    return approximate_neighbors(vectors, k, 1.0, cell_rows, compared)


def approximate_neighbors(
    vectors: DataFrame,
    k: int = N_NEIGHBORS,
    reach: float = 0.5,
    cell_rows: int = _CELL_ROWS,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours of every client, with their exact similarities.

    A cell is probed if its boundary is within ``reach`` times the current k-th neighbour distance. Few neighbours
    lie directly across a boundary, so half the distance gives at least 97% recall with a fraction of the probes,
    and a missed neighbour is never more than ``1 / reach`` times closer than its replacement.
    """
    if not 0 < reach <= 1:
        raise ValueError(f"reach must be above 0 and at most 1, not {reach}.")
    n_rows = vectors.count()
    if not n_rows:
        return create_small_dataframe(vectors.sparkSession, [], _NEIGHBORS_SCHEMA)
    index = _CellIndex(vectors, n_rows, k, cell_rows, compared)

    unbounded_queries = vectors.withColumn(
        "last_place", F.lit(_MAX_RANK_KEY).cast("long")
    )
    routed_queries = index.route(
        unbounded_queries, lambda cells, batch: _mark_nearest_cells(cells, batch, k + 1)
    )
    primary_results = index.visit_home(routed_queries, reach)
    return _explode_neighbors(
        _merge_top_k(
            primary_results.select(CLIENT, "found").unionByName(
                index.visit(primary_results)
            ),
            k,
        )
    )


def compare_with_neighbors(
    neighbors: DataFrame, totals: DataFrame, total_col: str
) -> DataFrame:
    """Return each client's ``total_col`` value together with the mean over its neighbours."""
    # Many clients may share a neighbour, which skews the join key. Adaptive execution splits skewed partitions,
    # but only if the other side comes directly from a shuffle rather than from an aggregation.
    neighbor_totals = materialize_and_release(
        totals.select(F.col(CLIENT).alias(NEIGHBOR), F.col(total_col).alias("theirs"))
    )
    neighbor_stats = (
        neighbors.join(neighbor_totals, NEIGHBOR)
        .groupBy(CLIENT)
        .agg(
            F.count("*").alias("n_neighbors"),
            F.count_if(F.col("theirs") > 0).alias("n_applying"),
            F.avg("theirs").alias("neighbor_mean"),
        )
    )
    return neighbor_totals.toDF(CLIENT, total_col).join(neighbor_stats, CLIENT)


class _CellIndex:
    """An index of candidate neighbours, partitioned into cells of bounded size."""

    def __init__(
        self,
        vectors: DataFrame,
        n_rows: int,
        k: int,
        cell_rows: int,
        compared: Accumulator | None,
    ):
        self.spark = vectors.sparkSession
        self.k = k
        self.compared = compared
        cell_rows = max(cell_rows, math.isqrt(n_rows), math.ceil(n_rows / MAX_PIVOTS))
        self.least_lane_rows = _VISITORS_PER_MEMBER * cell_rows
        sample = collect_random_sample(
            vectors, n_rows, [CLIENT], math.ceil(n_rows / cell_rows), DEFAULT_SEED
        )
        pivots = np.unique(lists_to_matrix(sample["vector"]), axis=0)
        for _ in range(_K_MEANS_ITERATIONS):
            pivots = self._centres(vectors, pivots)

        # Among clients with duplicate vectors, only the k + 1 lowest client numbers can win the tie-break.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy(CLIENT)
        )
        candidates = vectors.withColumn("nth_copy", duplicate_rank).where(
            F.col("nth_copy") <= k + 1
        )
        assignments = candidates.withColumn("home", self._nearest_pivot(pivots))
        assignments = materialize_and_release(
            assignments.select(CLIENT, "vector", "home.*")
        )

        # If a pivot has too many clients, hash-partition them across several cells.
        n_splits = F.ceil(F.count("*") / (2 * cell_rows)).alias("n_parts")
        splits_per_pivot = assignments.groupBy("pivot").agg(n_splits)
        cell_id = F.pmod(F.xxhash64(CLIENT), "n_parts") * len(pivots) + F.col("pivot")
        members = assignments.join(F.broadcast(splits_per_pivot), "pivot").withColumn(
            "cell", cell_id
        )

        cell_stats = members.groupBy("cell").agg(
            F.count("*"),
            F.max("distance"),
            F.min(CLIENT).alias("leader"),
            F.min_by("vector", CLIENT),
        )
        ids, *stat_arrays = map(
            np.array, zip(*sorted(cell_stats.collect(), key=lambda row: row.leader))
        )
        cell_pivots = pivots[ids % len(pivots)]
        regions, bits = _assign_regions(cell_pivots)
        self.cells = self.spark.sparkContext.broadcast(
            (ids, *stat_arrays, cell_pivots, regions, bits)
        )
        lookup_rows = zip(ids.tolist(), regions.tolist(), bits.tolist())
        cell_lookup = create_small_dataframe(
            self.spark, lookup_rows, "cell bigint, region bigint, bit bigint"
        )
        self.members = members.join(F.broadcast(cell_lookup), "cell")

    def route(
        self,
        queries: DataFrame,
        mark_cells: Callable[[_Cells, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Add each query's probes as a ``visits`` column. ``mark_cells`` selects the cells for a batch of queries."""
        broadcast_cells = self.cells

        def plan_probes(rows: pa.Array) -> pa.Array:
            cells = _Cells(*broadcast_cells.value)
            batch = pa.RecordBatch.from_struct_array(rows)
            chunks = _parts(batch.num_rows, len(cells.ids))
            return pa.concat_arrays(
                [
                    _build_probes(cells, mark_cells(cells, batch[chunk]))
                    for chunk in chunks
                ]
            )

        inputs = F.struct(*queries.drop(CLIENT).columns)
        probes = F.arrow_udf(plan_probes, _PROBES_TYPE)(inputs)
        return materialize_and_release(queries.withColumn("visits", probes))

    def visit_home(self, routed_queries: DataFrame, reach: float) -> DataFrame:
        """Search each query's primary region. Return its candidates (``found``) and remaining probes (``visits``)."""
        k = self.k
        compared = self.compared
        broadcast_cells = self.cells

        def search(queries: pa.Table, leaves_by_bit: dict[int, _Leaves]) -> pa.Table:
            return _search_primary_region(
                queries,
                leaves_by_bit,
                _Cells(*broadcast_cells.value),
                k,
                reach,
                compared,
            )

        return materialize_and_release(
            self._in_lanes(routed_queries, search, _PRIMARY_SEARCH_SCHEMA)
        )

    def visit(self, routed_queries: DataFrame) -> DataFrame:
        """Return the top candidates per query and probed region, with rank keys up to the query's ``last_place``."""
        k, compared = self.k, self.compared
        return self._in_lanes(
            routed_queries,
            lambda queries, leaves_by_bit: _search_secondary_region(
                queries, leaves_by_bit, k, compared
            ),
            _CANDIDATES_SCHEMA,
        )

    def _in_lanes(
        self, routed_queries: DataFrame, search: _SearchFunction, schema: str
    ) -> DataFrame:
        """Cogroup queries with the members of each probed region by salt bucket, and apply ``search``."""
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        probes = routed_queries.select(
            CLIENT, "vector", "last_place", F.inline("visits")
        )
        region_buckets, n_buckets = self._lanes(probes)
        salted_queries = probes.join(region_buckets, "region").selectExpr(
            CLIENT,
            "vector",
            "last_place",
            "region",
            "cells",
            f"first_lane + pmod(hash({CLIENT}), n_lanes) AS lane",
        )
        replicated_members = self.members.join(region_buckets, "region").selectExpr(
            "explode(sequence(first_lane, first_lane + n_lanes - 1)) AS host_lane",
            "bit",
            f"{CLIENT} AS {NEIGHBOR}",
            "vector AS host_vector",
        )
        query_groups = salted_queries.repartitionById(n_buckets, "lane").groupBy("lane")
        member_groups = replicated_members.repartitionById(
            n_buckets, "host_lane"
        ).groupBy("host_lane")
        return query_groups.cogroup(member_groups).applyInArrow(
            lambda queries, members: (
                _search_region(queries, members, search)
                if queries.num_rows
                else empty_result
            ),
            schema,
        )

    def _lanes(self, probes: DataFrame) -> tuple[DataFrame, int]:
        """Return each probed region's range of salt buckets (lanes) and the total count. Each bucket is one task."""
        counts = sorted(probes.groupBy("region").count().collect())
        n_probes = sum(count for _, count in counts)
        n_tasks = task_count(
            self.spark, n_probes, self.least_lane_rows, _MAX_SALT_BUCKET_ROWS
        )
        bucket_ranges, n_buckets = [], 0
        for region, count in counts:
            bucket_ranges.append(
                (
                    region,
                    n_buckets,
                    n_region_buckets := math.ceil(count * n_tasks / n_probes),
                )
            )
            n_buckets += n_region_buckets
        return F.broadcast(
            create_small_dataframe(
                self.spark, bucket_ranges, "region bigint, first_lane int, n_lanes int"
            )
        ), max(n_buckets, 1)

    def _centres(self, vectors: DataFrame, pivots: np.ndarray) -> np.ndarray:
        """Run one spherical k-means iteration, moving each pivot to the mean direction of its assigned vectors."""
        broadcast_pivots = self.spark.sparkContext.broadcast(pivots)

        def sum_by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Use fixed-point integers so the result does not depend on summation order.
            sums = np.zeros(broadcast_pivots.value.shape, np.int64)
            for points in (lists_to_matrix(batch["vector"]) for batch in batches):
                np.add.at(
                    sums,
                    _find_nearest_pivots(points, broadcast_pivots.value),
                    np.rint(points * 2**24).astype(np.int64),
                )
            yield pa.record_batch(
                {"place": np.flatnonzero(sums), "part": sums[sums != 0]}
            )

        partial_sums = vectors.select("vector").mapInArrow(
            sum_by_pivot, "place bigint, part bigint"
        )
        flat_indices, totals = (
            column.to_numpy()
            for column in partial_sums.groupBy("place").sum("part").toArrow().columns
        )
        updated_pivots = pivots + np.bincount(
            flat_indices, totals, minlength=pivots.size
        ).reshape(pivots.shape)
        return np.unique(
            updated_pivots / np.linalg.norm(updated_pivots, axis=1, keepdims=True),
            axis=0,
        )

    def _nearest_pivot(self, pivots: np.ndarray) -> Column:
        broadcast_pivots = self.spark.sparkContext.broadcast(pivots)

        def assign_pivot(vectors: pa.Array) -> pa.Array:
            points = lists_to_matrix(vectors)
            pivot_matrix = broadcast_pivots.value
            nearest = _find_nearest_pivots(points, pivot_matrix)
            distances = np.linalg.norm(points - pivot_matrix[nearest], axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(nearest), pa.array(distances)], ["pivot", "distance"]
            )

        return F.arrow_udf(assign_pivot, "pivot bigint, distance double")("vector")


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    sorted_candidates = F.sort_array(F.flatten(F.collect_list("found")))
    return (
        candidates.repartition(CLIENT)
        .groupBy(CLIENT)
        .agg(F.slice(sorted_candidates, 1, k).alias("found"))
    )


def _explode_neighbors(top_k: DataFrame) -> DataFrame:
    return top_k.select(CLIENT, F.posexplode("found")).selectExpr(
        CLIENT, "pos + 1 AS neighbor_rank", f"col.{NEIGHBOR}", "col.similarity"
    )


def _parts(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split rows into chunks whose ``n_columns``-wide similarity matrices fit in the CPU cache."""
    chunk_size = max(_MAX_SIMILARITIES_PER_BATCH // n_columns, 32)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (points[chunk] @ pivots.T).argmax(axis=1)
            for chunk in _parts(len(points), len(pivots))
        ]
    )


def _to_rank_keys(similarities: np.ndarray) -> np.ndarray:
    return np.rint(similarities * -_QUANTIZATION_SCALE).astype(np.int64)


def _sort_keys(similarities: np.ndarray) -> np.ndarray:
    """Pack rank key and column index into one integer sort key. Columns must be ordered by client number."""
    return _to_rank_keys(similarities) * similarities.shape[1] + np.arange(
        similarities.shape[1]
    )


def _to_distances(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, 0))


def _assign_regions(pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's region and mask bit, bisecting groups along their principal axis until they fit a region."""
    regions, bits = np.zeros((2, len(pivots)), dtype=np.int64)
    pending, n_regions = [np.arange(len(pivots))], 0
    while pending:
        group = pending.pop()
        if (n_needed := math.ceil(len(group) / _MAX_CELLS_PER_REGION)) > 1:
            centred = pivots[group] - pivots[group].mean(axis=0)
            projections = (
                centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
            )
            pending += np.split(
                group[np.argsort(projections)],
                [len(group) * (n_needed // 2) // n_needed],
            )
        else:
            regions[group], bits[group] = n_regions, 1 << np.arange(len(group))
            n_regions += 1
    return regions, bits


def _build_probes(cells: _Cells, marked: np.ndarray) -> pa.ListArray:
    """Convert each query's marked cells into a list of (region, cell bitmask) probes."""
    query_indices, cell_indices = marked.nonzero()
    masks = np.zeros((len(marked), cells.regions.max() + 1), dtype=np.int64)
    np.add.at(
        masks, (query_indices, cells.regions[cell_indices]), cells.bits[cell_indices]
    )
    probes = pa.StructArray.from_arrays(
        [pa.array(masks.nonzero()[1]), pa.array(masks[masks > 0])], ["region", "cells"]
    )
    return split_into_lists(probes, np.count_nonzero(masks, axis=1))


def _mark_nearest_cells(
    cells: _Cells, batch: pa.RecordBatch, n_members: int
) -> np.ndarray:
    """Mark the cells in each query's primary region, nearest first, until they contain ``n_members`` members."""
    neg_similarities = -lists_to_matrix(batch["vector"]) @ cells.pivots.T
    in_primary_region = (
        cells.regions == cells.regions[neg_similarities.argmin(axis=1), None]
    )
    neg_similarities[~in_primary_region] = np.inf
    # The smallest cells give an upper bound on how many cells any query needs to cover n_members.
    max_rank = min(
        np.searchsorted(np.sort(cells.sizes).cumsum(), n_members), len(cells.ids) - 1
    )
    nearest = np.argpartition(neg_similarities, max_rank, axis=1)[:, : max_rank + 1]
    nearest = np.take_along_axis(
        nearest, np.take_along_axis(neg_similarities, nearest, 1).argsort(axis=1), 1
    )
    sizes = cells.sizes[nearest]
    marked = np.zeros(neg_similarities.shape, dtype=bool)
    np.put_along_axis(marked, nearest, sizes.cumsum(axis=1) - sizes < n_members, 1)
    return marked & in_primary_region


def _mark_candidate_cells(
    cells: _Cells, points: np.ndarray, top_k: _TopK, reach: float
) -> np.ndarray:
    """Mark the cells that could contain one of a query's k nearest neighbours."""
    pivot_similarities = points @ cells.pivots.T

    # A member lies within its cell's radius, and on its pivot's side of the bisecting hyperplane with any other pivot.
    ball_distances = _to_distances(pivot_similarities) - cells.radii - _DISTANCE_MARGIN
    inter_pivot_distances = (
        _to_distances(cells.pivots[pivot_similarities.argmax(axis=1)] @ cells.pivots.T)
        + _DISTANCE_MARGIN
    )
    plane_distances = (
        pivot_similarities.max(axis=1, keepdims=True)
        - pivot_similarities
        - _SIMILARITY_MARGIN
    ) / inter_pivot_distances

    def compute_similarity_bound(plane_distance: np.ndarray) -> np.ndarray:
        return (
            1
            - np.maximum(np.maximum(ball_distances, plane_distance), 0) ** 2 / 2
            + _SIMILARITY_MARGIN
        )

    k = top_k.places.shape[1]
    kth_rank_key = top_k.places[:, -1:]
    kth_neighbor_nr = top_k.neighbor_nrs[:, -1:]
    min_rank_key = _to_rank_keys(compute_similarity_bound(plane_distances / reach))
    marked = (min_rank_key < kth_rank_key) | (
        (min_rank_key == kth_rank_key) & (cells.leader_nrs < kth_neighbor_nr)
    )
    if len(cells.ids) > k:
        # Cell leaders are candidates too. When many clients are tied, they prune all but k + 1 cells.
        leader_keys = _sort_keys(points @ cells.leaders.T - _SIMILARITY_MARGIN)
        marked &= (
            _sort_keys(compute_similarity_bound(plane_distances))
            <= np.partition(leader_keys, k, axis=1)[:, k, None]
        )
    return marked


class _Leaves:
    """A cell's members, split along their principal axes into k-d tree leaves, each with a bounding box."""

    def __init__(self, members: pa.Table):
        members = members.sort_by(NEIGHBOR)
        points = lists_to_matrix(members["host_vector"])
        centred = points - points.mean(axis=0)
        self.axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -_BOUNDING_BOX_DIMENSIONS:
        ]
        self.member_nrs = members[NEIGHBOR].to_numpy()
        self.leaves = []
        projections = points @ self.axes
        pending = [np.arange(len(points))]
        while pending:
            coords = projections[group := pending.pop()]
            if len(group) ** 2 > max(len(points) // 2, 1):
                pending += np.array_split(
                    group[np.argsort(coords[:, coords.var(axis=0).argmax()])], 2
                )
            else:
                self.leaves.append(
                    (group, points[group], coords.min(axis=0), coords.max(axis=0))
                )

    def best(
        self,
        queries: np.ndarray,
        max_rank_keys: np.ndarray,
        n_best: int,
        compared: Accumulator | None,
    ) -> _CandidateBatches:
        """Yield the top members for each query with a match within its rank key bound. Pruned members score -3."""
        min_similarities = (max_rank_keys + 1) / -_QUANTIZATION_SCALE
        squared_radii = (_to_distances(min_similarities) + _DISTANCE_MARGIN) ** 2
        projections = queries @ self.axes
        has_match = np.zeros(len(queries), dtype=bool)
        hits = []
        for group, points, box_min, box_max in self.leaves:
            box_offsets = projections - np.minimum(
                np.maximum(projections, box_min), box_max
            )
            query_indices = np.flatnonzero(
                np.einsum("gd,gd->g", box_offsets, box_offsets) <= squared_radii
            )
            similarities = points @ queries[query_indices].T
            meets_threshold = (
                similarities.max(axis=0) >= min_similarities[query_indices]
            )
            has_match[query_indices[meets_threshold]] = True
            hits.append(
                (query_indices[meets_threshold], group, similarities.T[meets_threshold])
            )
            if compared:
                compared.add(similarities.size)

        matched_indices = np.flatnonzero(has_match)
        query_to_row = has_match.cumsum() - 1
        scores = np.full((len(matched_indices), len(self.member_nrs)), -3.0)
        for query_indices, group, similarities in hits:
            scores[query_to_row[query_indices, None], group] = similarities
        n_best = min(n_best, len(self.member_nrs))
        for chunk in _parts(*scores.shape):
            top_indices = np.partition(_sort_keys(scores[chunk]), n_best - 1, axis=1)[
                :, :n_best
            ] % len(self.member_nrs)
            yield matched_indices[chunk], self.member_nrs[
                top_indices
            ], np.take_along_axis(scores[chunk], top_indices, 1)


def _search_region(
    queries: pa.Table, members: pa.Table, search: _SearchFunction
) -> pa.Table:
    bits = members["bit"].to_numpy()
    leaves_by_bit = {
        bit: _Leaves(members.filter(bits == bit)) for bit in np.unique(bits)
    }
    batches = (
        queries.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(search(batch, leaves_by_bit) for batch in batches)


def _search_primary_region(
    queries: pa.Table,
    leaves_by_bit: dict[int, _Leaves],
    cells: _Cells,
    k: int,
    reach: float,
    compared: Accumulator | None,
) -> pa.Table:
    """Search the queries' nearest cells, then the region's other candidate cells, and plan the remaining probes."""
    query_nrs, masks, max_rank_keys = (
        queries[name].to_numpy() for name in (CLIENT, "cells", "last_place")
    )
    points = lists_to_matrix(queries["vector"])
    top_k = _init_top_k(max_rank_keys, k)
    in_primary_region = cells.regions == queries["region"][0].as_py()
    marked = np.ones((len(points), len(cells.ids)), dtype=bool)

    def prune_cells(pruning_reach: float) -> None:
        active_rows = np.flatnonzero(marked.any(axis=1))
        for rows in (
            active_rows[chunk] for chunk in _parts(len(active_rows), len(cells.ids))
        ):
            marked[rows] &= _mark_candidate_cells(
                cells,
                points[rows],
                _TopK(*(values[rows] for values in top_k)),
                pruning_reach,
            )

    _search_cells(query_nrs, points, masks, top_k, leaves_by_bit, compared)
    prune_cells(reach)
    _search_cells(
        query_nrs,
        points,
        (marked[:, in_primary_region] @ cells.bits[in_primary_region]) & ~masks,
        top_k,
        leaves_by_bit,
        compared,
    )
    marked[:, in_primary_region] = False
    # With a reach of 1.0, the tighter bounds prune only probes that could not change the result.
    prune_cells(1.0)
    candidates = _build_candidates_table(query_nrs, *top_k).append_column(
        "vector", queries["vector"]
    )
    with_bounds = candidates.append_column(
        "last_place", pa.array(np.minimum(top_k.places[:, -1], max_rank_keys))
    )
    return with_bounds.append_column("visits", _build_probes(cells, marked))


def _search_secondary_region(
    queries: pa.Table,
    leaves_by_bit: dict[int, _Leaves],
    k: int,
    compared: Accumulator | None,
) -> pa.Table:
    query_nrs, masks, max_rank_keys = (
        queries[name].to_numpy() for name in (CLIENT, "cells", "last_place")
    )
    top_k = _init_top_k(max_rank_keys, k)
    _search_cells(
        query_nrs,
        lists_to_matrix(queries["vector"]),
        masks,
        top_k,
        leaves_by_bit,
        compared,
    )
    return _build_candidates_table(query_nrs, *top_k).filter(
        ~np.isnan(top_k.similarities[:, 0])
    )


def _init_top_k(max_rank_keys: np.ndarray, k: int) -> _TopK:
    # An empty slot has NaN similarity and sorts immediately after all candidates within the rank key bound.
    rank_keys = np.repeat(max_rank_keys[:, None] + 1, k, axis=1)
    return _TopK(
        np.full(rank_keys.shape, np.nan),
        np.full(rank_keys.shape, np.iinfo(np.int64).min),
        rank_keys,
    )


def _search_cells(
    query_nrs: np.ndarray,
    points: np.ndarray,
    masks: np.ndarray,
    top_k: _TopK,
    leaves_by_bit: dict[int, _Leaves],
    compared: Accumulator | None,
) -> None:
    """Search the cells in each query's bitmask, updating ``top_k`` in place to tighten the bound for the next cell."""
    rank_keys, k = top_k.places, top_k.places.shape[1]
    for bit, leaves in leaves_by_bit.items():
        query_rows = np.flatnonzero(masks & bit)
        for chunk in _parts(len(query_rows), 2 * len(leaves.leaves)):
            chunk_rows = query_rows[chunk]
            # Request k + 1 candidates because the query may match itself.
            for matched_indices, candidate_nrs, similarities in leaves.best(
                points[chunk_rows], rank_keys[chunk_rows, -1], k + 1, compared
            ):
                rows = chunk_rows[matched_indices]
                similarities[candidate_nrs == query_nrs[rows, None]] = -3.0
                candidates = (similarities, candidate_nrs, _to_rank_keys(similarities))
                merged = [
                    np.hstack([current[rows], values])
                    for current, values in zip(top_k, candidates)
                ]
                order = np.lexsort(merged[1:], axis=1)[:, :k]
                for current, values in zip(top_k, merged):
                    current[rows] = np.take_along_axis(values, order, 1)


def _build_candidates_table(
    query_nrs: np.ndarray,
    similarities: np.ndarray,
    neighbor_nrs: np.ndarray,
    rank_keys: np.ndarray,
) -> pa.Table:
    is_valid = ~np.isnan(similarities)
    candidates = pa.StructArray.from_arrays(
        [
            pa.array(values[is_valid])
            for values in (rank_keys, neighbor_nrs, similarities.clip(-1, 1))
        ],
        ["place", NEIGHBOR, "similarity"],
    )
    return pa.table(
        {CLIENT: query_nrs, "found": split_into_lists(candidates, is_valid.sum(axis=1))}
    )
