"""Select documents that resemble a target sample using importance resampling (DSIR; Xie et al., 2023).

One hashed unigram and bigram model is fitted to the target texts and another to the raw corpus. A document's
importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement, with probability proportional to weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.joins import named
from panelcast.llm.texts import (
    limit_batch_bytes,
    mix64,
    segment_sums,
    slice_bounds,
    sliced_udf,
    split_words,
    whole_text,
)
from panelcast.operators.ordered import sort_with_row_index
from panelcast.runtime import materialize


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, text_column: str = "text", bucket_bits: int = 14
) -> np.ndarray:
    """Return log P(bucket | target) - log P(bucket | raw) for the 2 ** bucket_bits buckets, fitted on all rows.

    The target model is smoothed towards the raw model, so an empty target gives a ratio of 1 for every bucket.
    """
    raw_counts, target_counts = (
        _count_buckets(df, text_column, bucket_bits) for df in (raw, target)
    )
    n_buckets = len(raw_counts)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_model = (target_counts + n_buckets * raw_model) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_model / raw_model)


def add_log_weights(
    docs: DataFrame, log_ratios: np.ndarray, text_column: str = "text"
) -> DataFrame:
    """Add ``log_weight``, the log importance weight of each full text. Null or blank texts get 0."""

    def kernel(texts: pa.Array) -> pa.Array:
        unigrams, bigrams, offsets = hash_ngrams(
            texts, len(log_ratios).bit_length() - 1
        )
        return pa.array(
            segment_sums(log_ratios[unigrams] + log_ratios[bigrams], offsets)
        )

    return docs.withColumn(
        "log_weight", sliced_udf(kernel, "double")(whole_text(named(text_column)))
    )


def gumbel_top_k(
    weighted: DataFrame, k: int, id_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Return each row's id, ``log_weight``, ``draw`` (1-based sampling rank) and ``selected``.

    Selects exactly k rows, or all rows if there are fewer. The noise is derived from the id, weight and seed,
    so results are deterministic across retries and partitionings. Null ids are sampled like any other, and
    duplicate rows get consecutive ranks. Other columns are ignored, and empty input returns an empty result.
    """
    random_bits = F.shiftrightunsigned(F.xxhash64("id", "log_weight", F.lit(seed)), 12)
    gumbel_noise = -F.log(-F.log((random_bits + 0.5) / float(1 << 52)))
    rows = weighted.select(named(id_column).alias("id"), "log_weight")
    with_sort_key = materialize(
        rows.withColumn("lateness", -(F.col("log_weight") + gumbel_noise))
    )
    ranked = sort_with_row_index(with_sort_key, ["lateness", "id"], "draw")
    return ranked.select(
        F.col("id").alias(id_column),
        "log_weight",
        "draw",
        (F.col("draw") <= k).alias("selected"),
    )


def hash_ngrams(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram bucket, the bucket of the bigram ending at it, and each text's token offset.

    Tokens are words and runs of punctuation, with case preserved. A bigram is hashed from the difference of its
    token hashes, so all repeated-token bigrams share one bucket and remain detectable at any corpus size.
    """
    tokens = split_words(texts, punctuation=True)
    prev_hashes = np.roll(tokens.hashes, 1)
    prev_hashes[tokens.offsets[:-1][np.diff(tokens.offsets) > 0]] = 0
    unigrams = tokens.hashes >> 64 - bucket_bits
    bigrams = mix64(tokens.hashes - prev_hashes) >> 64 - bucket_bits
    return unigrams.view(np.int64), bigrams.view(np.int64), tokens.offsets


def _count_buckets(docs: DataFrame, text_column: str, bucket_bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            for chunk in slice_bounds(batch[0]):
                for buckets in hash_ngrams(batch[0][chunk], bucket_bits)[:2]:
                    counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    limit_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(
        whole_text(named(text_column)).alias("text")
    ).mapInArrow(count_partition, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), minlength=1 << bucket_bits
    )
