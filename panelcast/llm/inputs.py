"""Table and tokenizer loaders for the built-in corpus queries and pipeline stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.bpe import BpeTokenizer
from panelcast.sources.schemas import require_columns

# Required columns for each table.
COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any Spark-supported file system and check its required columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), COLUMNS[name], name
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the lowercase BPE tokenizer with end-of-word markers. The directory defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
