"""Corpus pipeline: language identification, deduplication, decontamination, PII masking and tokenization.

This module belongs to ``panelcast.llm``, where the stages are defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import stages
from panelcast.llm.inputs import read_table
from panelcast.runtime import create_scratch_folder

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("pii", stages.mask_personal_data),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    Outputs are written to new subdirectories of ``output_dir``. If it is not set, they are written to the shared
    checkpoint directory and kept until the application ends.
    """
    base_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
