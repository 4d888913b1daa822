"""Corpus pipeline stages. Each takes ``(spark, docs, data_dir)`` and processes all rows of ``docs``.

``docs`` has the schema of the documents table; extra columns pass through every stage except the last. Empty
input returns an empty result. ``data_dir`` contains any other tables that a stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, decontamination, language_id, personal_data, text_dedup
from panelcast.llm.inputs import read_table, load_word_tokenizer
from panelcast.llm.joins import row_key, unique_column_name, exclude_keys


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, including null texts and texts without letters.

    ``lang`` is both the text model's training label and the declared language, and ``source`` is the host; a null
    in either contributes no evidence. If no document has a ``lang``, nothing can be classified and all rows are
    kept. Each row is classified independently, even if its id is null or duplicated.
    """
    model = language_id.fit_text_model(docs, F.col("text"), F.col("lang"))
    if model.languages == (language_id.UNDETERMINED,):
        return docs
    key = row_key("doc_id", "text", "lang", "source")
    predictions = language_id.identify_languages(
        docs,
        model,
        key=key,
        text=F.col("text"),
        declared=F.col("lang"),
        host=F.col("source"),
    )
    return exclude_keys(docs, key, predictions.filter("NOT accepted").select("key"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by id, then keep the smallest id per near-duplicate cluster. Blank texts and null ids are kept."""
    return text_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table, regardless of id. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute ``n_chars``. All rows and nulls are preserved."""
    spans_column = unique_column_name("pii_spans", docs)
    sanitized = personal_data.sanitize(
        docs, spans_column=spans_column, output_column="text"
    )
    return sanitized.drop(spans_column).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded_text``. A null text has no tokens."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), load_word_tokenizer(), decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded_text",
    )
