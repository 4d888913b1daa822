"""Streaming inference, and model performance monitoring as labels become available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import KEYS, MODEL, MONTH, SCORE
from panelcast.models.ensemble import TreeEnsemble, add_top_feature, score
from panelcast.operators.metrics import additive_metrics
from panelcast.sources.store import StoredTable
from panelcast.streaming.runner import for_each_batch, stream_writer


def score_stream(
    features_df: DataFrame,
    model: TreeEnsemble,
    output_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append each row's score and its feature with the largest absolute attribution to the ``predictions`` table."""
    explained_df = add_top_feature(score(features_df, model), model, by_size=True)
    predictions_df = explained_df.select(
        *KEYS, SCORE, "predicted", "top_feature", "top_attribution"
    )
    return (
        stream_writer(predictions_df, output_dir, every)
        .format("parquet")
        .start(f"{output_dir}/predictions")
    )


def monitor_scores(
    scored_df: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert error and loss metrics per model and month into the ``monthly_metrics`` table.

    The streaming state is a few sums per model and month, regardless of how many rows have been processed.
    """
    group_keys = [MODEL, MONTH]

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        StoredTable(batch_df.sparkSession, f"{output_dir}/monthly_metrics").upsert(
            batch_df, group_keys
        )

    return for_each_batch(
        additive_metrics(scored_df, group_keys), upsert_metrics, output_dir, every
    )
