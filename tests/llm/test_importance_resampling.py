import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm.importance_resampling import (
    add_log_weights,
    fit_log_ratios,
    gumbel_top_k,
    hash_ngrams,
)
from panelcast.llm.inputs import read_table
from panelcast.runtime import create_small_dataframe
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import collect_sorted_rows


def test_selects_high_quality_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    labelled_df = docs_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    log_ratios = fit_log_ratios(
        docs_df, labelled_df.filter("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = labelled_df.filter("doc_id % 3 = 0")
    ranked_df = gumbel_top_k(
        add_log_weights(held_out_df, log_ratios),
        held_out_df.filter("quality = 1").count(),
    )
    selection_rates = dict(
        ranked_df.join(held_out_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.15


def test_weights_are_likelihood_ratios_and_sampling_handles_edge_case_rows(spark):
    texts = [None, "", "a b, a!", "a b, a!", "b b b", generate_text(120_000, 0)]
    doc_ngrams = [
        [*unigrams, *bigrams]
        for unigrams, bigrams, _ in (
            hash_ngrams(pa.array([text or ""]), 4) for text in texts
        )
    ]
    raw_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    target_counts = Counter(doc_ngrams[2])

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + 16)
        return math.log(
            (target_counts[ngram] + 16 * raw_prob)
            / (target_counts.total() + 16)
            / raw_prob
        )

    docs_df = create_small_dataframe(
        spark, zip([None, 1, 2, 2, 3, 4], texts), TEXT_SCHEMA
    ).withColumn("log_weight", F.lit("old"))
    log_ratios = fit_log_ratios(
        docs_df, docs_df.filter("doc_id = 2").limit(1), bucket_bits=4
    )
    ids, weights, ranks, selected = zip(
        *collect_sorted_rows(gumbel_top_k(add_log_weights(docs_df, log_ratios), 3))
    )
    assert (
        ids == (None, 1, 2, 2, 3, 4)
        and sorted(ranks) == [1, 2, 3, 4, 5, 6]
        and sum(selected) == 3
    )
    assert weights == pytest.approx(
        [sum(map(compute_log_ratio, ngrams)) for ngrams in doc_ngrams]
    )


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_rows = collect_sorted_rows(
        gumbel_top_k(df, 1_000).filter("selected"), "doc_id"
    )
    assert (
        len(sampled_rows) == 1_000
        and 700 < sum(doc_id % 2 for doc_id, in sampled_rows) < 790
    )
    assert (
        collect_sorted_rows(
            gumbel_top_k(df.repartition(3), 1_000).filter("selected"), "doc_id"
        )
        == sampled_rows
    )
