"""Queries that run each corpus operator with default settings on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    bpe,
    html_extraction,
    importance_resampling,
    language_id,
    url_filter,
)
from panelcast.llm.addresses import extract_host
from panelcast.llm.decontamination import mark_contaminated
from panelcast.llm.embedding_dedup import find_near_duplicate_vectors
from panelcast.llm.inputs import read_table, load_word_tokenizer
from panelcast.llm.joins import lookup_join
from panelcast.llm.personal_data import PATTERN_KINDS, sanitize
from panelcast.llm.sharding import assign_shards
from panelcast.llm.text_dedup import cluster_near_duplicates
from panelcast.llm.url_filter import ALLOW, BLOCK, Rule
from panelcast.runtime import materialize

N_SHARDS = 40

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Hostname keywords that mark adult, advertising, gambling, pharmacy and link-spam sites as blocked seeds.
BLOCKED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "ads",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "viagra",
    "spam",
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_weights(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a digest of the entity spans, and all spans to mask."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample the documents towards those labelled high quality, sampling at the positive label rate."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    target_docs = lookup_join(
        docs,
        materialize(labels.filter("quality = 1").select("doc_id").distinct()),
        "doc_id",
        "semi",
    )
    positive_rate = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    weighted = importance_resampling.add_log_weights(
        docs, importance_resampling.fit_log_ratios(docs, target_docs)
    )
    return importance_resampling.gumbel_top_k(
        weighted, round(positive_rate * docs.count())
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbours at a cosine similarity of at least 0.95, and its cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's propagated trust and distrust scores."""
    pages = read_table(spark, data_dir, "pages")
    rule_results = url_filter.apply_rules(pages, URL_RULES)
    seeds = url_filter.seeds_from_rules(rule_results, BLOCKED_HOST_WORDS)
    return url_filter.classify_urls(
        rule_results,
        url_filter.compute_host_scores(url_filter.extract_host_links(pages), seeds),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its main text, markup and URL. The text model is trained on ``documents``."""
    model = language_id.fit_text_model(
        read_table(spark, data_dir, "documents"), F.col("text"), F.col("lang")
    )
    pages = read_table(spark, data_dir, "pages")
    predictions = language_id.identify_languages(
        html_extraction.extract_main_text(pages, html_extraction.fit_weights(pages)),
        model,
        key=F.col("page_id"),
        text=F.col("text"),
        declared=language_id.extract_declared_language(F.col("html")),
        host=extract_host(F.col("url")),
    )
    return predictions.withColumnRenamed("key", "page_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report the token count and SHA-256 digests of both results."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_word_tokenizer(),
        packed=True,
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.floor(F.length("token_ids") / bpe.ID_BYTES).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles at a Jaccard similarity of at least 75%."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest item with its word edit distance."""
    flagged_docs = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_docs.select(
        "doc_id", "contaminated", "n_items", "closest_item", "edits"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of nearly equal byte size, with a checksum of its text after sharding.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would shift every boundary.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
