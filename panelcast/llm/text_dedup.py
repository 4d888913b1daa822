"""Near-duplicate text detection: SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Any two documents that share a band and meet the similarity threshold end up in the same cluster, without
enumerating the pairs in a bucket or capping bucket size:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with one pivot from its buckets. This resolves most of each duplicate cluster.
3. In buckets that still span several components, an exact bound on the overlap prunes documents that
   only share a passage with the others.
4. The rest are compared in tiles of bounded size, skipping tiles within a bucket's dominant component.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import matrix_to_lists, split_into_lists
from panelcast.llm.components import connected_components, with_component
from panelcast.llm.joins import (
    lookup_join,
    named,
    deduplicate_by_id,
    salted_join,
    keep_multivalued_keys,
    exclude_keys,
)
from panelcast.llm.superminhash import (
    hash_bands,
    build_shingle_sets,
    compute_signatures,
)
from panelcast.llm.texts import lengths_to_offsets, sliced_udf, whole_text
from panelcast.runtime import materialize

Counts = Column | np.ndarray | int


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. With 48 bands of 5 rows, the false negative rate at 75% similarity is about 2e-6."""

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_rows: int = 5
    shingles_per_block: int = 100_000
    seed: int = 0

    def similar(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Check whether two sets with this overlap meet the Jaccard threshold, using integer arithmetic."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def cluster_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` (smallest id in its cluster) and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A null or blank text has
    no shingles and matches nothing. Rows that share an id are treated as one document (see
    ``deduplicate_by_id``). A row with a null id matches nothing, has no component and is kept. Other columns
    are ignored, and empty input returns an empty result.
    """
    return _build_clusters(
        deduplicate_by_id(docs, id_column, text_column),
        settings,
        id_column,
        text_column,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster from ``cluster_near_duplicates``, preserving all columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    duplicates = _build_clusters(docs, settings, id_column, text_column).filter(
        "NOT kept"
    )
    return exclude_keys(docs, named(id_column), duplicates.select(named(id_column)))


def _build_clusters(
    docs: DataFrame, settings: MinHashSettings, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        named(id_column).cast("long").alias("id"),
        whole_text(named(text_column)).alias("text"),
    )
    sketches = _with_canonical_ids(materialize(_compute_sketches(texts, settings)))
    members = materialize(
        _find_bucket_collisions(sketches.filter("id = original AND size > 0"))
    )
    shingle_sets = materialize(
        _compute_shingle_sets(
            lookup_join(
                texts, materialize(members.select("id").distinct()), "id", "semi"
            ),
            settings,
        )
    )

    components = connected_components(
        _find_pivot_edges(members, shingle_sets, settings)
    )
    unresolved = _keep_multi_component_buckets(
        with_component(members, "id", components)
    )
    if not unresolved.isEmpty():
        unresolved = _keep_multi_component_buckets(
            _filter_by_overlap(unresolved, shingle_sets, settings)
        )
    if not unresolved.isEmpty():
        components = connected_components(
            components.union(_tile_links(unresolved, shingle_sets, settings))
        )

    return with_component(sketches, "original", components, spread_by="id").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def kernel(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, settings.shingle_words)
        signatures = compute_signatures(
            shingle_sets, settings.n_bands * settings.band_rows, settings.seed
        )
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.hashes[start:stop])
            for start, stop in zip(shingle_sets.offsets, shingle_sets.offsets[1:])
        ]
        buckets = matrix_to_lists(hash_bands(signatures, settings.n_bands))
        fields = [
            np.diff(shingle_sets.offsets),
            pa.array(digests, pa.binary()),
            buckets,
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "buckets"])

    sketch_udf = sliced_udf(kernel, "size long, digest binary, buckets array<long>")
    return texts.select("id", sketch_udf("text").alias("sketch")).select(
        "id", "sketch.*"
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def kernel(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, settings.shingle_words)
        return split_into_lists(
            pa.array(shingle_sets.hashes.view(np.int64)), np.diff(shingle_sets.offsets)
        )

    return texts.select(
        "id", sliced_udf(kernel, "array<long>")("text").alias("shingles")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same non-empty shingle set."""
    groups = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("id").alias("n"))
    )
    joined = lookup_join(
        sketches,
        materialize(groups.filter("n > 1").drop("n")),
        "digest",
        "left",
        spread_by="id",
    )
    return joined.withColumn(
        "original", F.when(F.col("id").isNotNull(), F.coalesce("original", "id"))
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    members = sketches.select("id", "size", F.explode("buckets").alias("bucket"))
    return keep_multivalued_keys(members, "bucket", "id", spread_by="id")


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each document with the most frequent pivot among its buckets, and return the matching pairs.

    A bucket's pivot is its smallest set: among texts built around one passage, it is the most similar to all others.
    """

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            (a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(left, right)
        )
        results = [
            settings.similar(
                len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
            )
            for a, b in pairs
        ]
        return pa.array(results, pa.bool_())

    pivots = materialize(
        members.groupBy("bucket").agg(
            F.min(F.struct("size", "id"))["id"].alias("pivot")
        )
    )
    candidates = lookup_join(members, pivots, "bucket", spread_by="id").filter(
        F.col("id") != F.col("pivot")
    )
    pairs = materialize(
        candidates.groupBy("id").agg(F.mode("pivot", deterministic=True).alias("pivot"))
    )
    pivot_sets = lookup_join(
        shingle_sets.toDF("pivot", "pivot_shingles"),
        materialize(pairs.select("pivot").distinct()),
        "pivot",
    )
    paired_sets = salted_join(
        lookup_join(shingle_sets, pairs, "id"),
        pivot_sets,
        ["pivot"],
        "inner",
        spread_by="id",
    )
    return paired_sets.filter(is_similar("shingles", "pivot_shingles")).select(
        "id", "pivot"
    )


def _keep_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span several components, and add per-bucket statistics.

    ``leader`` is the component of a pseudo-random member, so it is most likely the bucket's dominant component.
    """
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed"),
        F.count("*").alias("n_members"),
        F.min("size").alias("least_size"),
        F.min_by("component", F.xxhash64("id")).alias("leader"),
    )
    return materialize(
        lookup_join(
            members,
            materialize(bucket_stats.filter("mixed").drop("mixed")),
            "bucket",
            spread_by="id",
        )
    )


def _filter_by_overlap(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep members that could still match, bounding overlap by their shingles that also occur in another component."""
    docs = materialize(members.select("id", "component").distinct())
    shingles = lookup_join(shingle_sets, docs, "id").select(
        "id", "component", F.explode("shingles").alias("shingle")
    )
    shared_shingles = keep_multivalued_keys(
        shingles, "shingle", "component", spread_by="id"
    )
    overlap_bounds = materialize(
        shared_shingles.groupBy("id").agg(F.count("*").alias("overlap"))
    )
    can_match = settings.similar(
        F.col("overlap"), F.col("size"), F.greatest("least_size", "overlap")
    )
    return (
        lookup_join(members, overlap_bounds, "id")
        .filter(can_match)
        .select("bucket", "id", "size", "component")
    )


def _tile_links(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each pair of blocks that share a bucket, unless both contain only that bucket's ``leader`` component."""
    docs = materialize(_assign_blocks(members, settings.shingles_per_block))
    member_blocks = lookup_join(members, docs.select("id", "block"), "id")
    bucket_blocks = materialize(
        member_blocks.groupBy("bucket", "block").agg(
            F.expr("any(component != leader) AS strays")
        )
    )
    block_pairs = bucket_blocks.filter("strays").join(
        bucket_blocks.select("bucket", F.col("block").alias("other")), "bucket"
    )
    tiles = block_pairs.select(
        F.array_sort(F.array_distinct(F.array("block", "other"))).alias("tile")
    ).distinct()
    tile_docs = lookup_join(shingle_sets, docs, "id").join(
        tiles.withColumn("block", F.explode("tile")), "block"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, settings)

    return tile_docs.groupBy("tile").applyInArrow(
        find_edges, "node long, component long"
    )


def _assign_blocks(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Partition documents into blocks by their largest bucket's ``leader``, giving that component its own blocks."""
    docs = members.groupBy("id", "size", "component").agg(
        F.max(F.struct("n_members", "leader")).alias("largest")
    )
    group_key = F.xxhash64(
        "largest.leader", F.col("component") == F.col("largest.leader")
    )
    docs = materialize(docs.select("id", "size", "component", group_key.alias("home")))
    block_counts = materialize(
        docs.groupBy("home").agg(
            F.ceil(F.sum("size") / shingles_per_block).alias("n_blocks")
        )
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("id"), "n_blocks"))
    return lookup_join(docs, block_counts, "home", spread_by="id").select(
        "id", "size", "component", block.alias("block")
    )


def _find_tile_edges(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Compare a tile's documents on their full shingle sets, and return one edge per component merged into another."""
    sizes = tile["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    unique_shingles, shingle_indices = np.unique(
        tile["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    component_ids, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    for doc in np.flatnonzero(
        component_indices != np.bincount(component_indices).argmax()
    ):
        has_shingle = np.zeros(len(unique_shingles), bool)
        has_shingle[shingle_indices[offsets[doc] : offsets[doc + 1]]] = True
        overlaps = np.add.reduceat(
            has_shingle[shingle_indices], offsets[:-1], dtype=np.int64
        )
        matched_roots = roots[
            component_indices[settings.similar(overlaps, sizes[doc], sizes)]
        ]
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
        if not roots.any():
            break
    is_merged = component_ids != component_ids[roots]
    return pa.table(
        {"node": component_ids[is_merged], "component": component_ids[roots][is_merged]}
    )
