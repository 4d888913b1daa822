"""Streaming jobs that incrementally update the panel and per-client aggregates from feed rows and corrections.

Stored rows keep their source row index, so the result does not depend on arrival order.
The stored tables are the only state: each micro-batch looks up and writes only the affected rows.
The panel is partitioned by month and the client histories by hash bucket, so each micro-batch reads
only the partitions for its own months or clients.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import (
    ACCOUNT_MEASURES,
    APPLICATION_COUNT,
    CLIENT,
    KEYS,
    MONTH,
    ROW_NR,
)
from panelcast.models.baseline import RateModel
from panelcast.operators import feeds
from panelcast.operators.applications import application_rates
from panelcast.operators.features import latest_temporal_features
from panelcast.operators.frames import build_partition_filter, union_all
from panelcast.operators.panel import fill_risk_code
from panelcast.sources.schemas import FEEDS
from panelcast.sources.store import StoredTable, monthly_table
from panelcast.streaming.runner import (
    for_each_batch,
    repartition_if_oversized,
    set_shuffle_partitions,
)

BUCKET = "client_bucket"
N_BUCKETS = 32


def maintain_panel(
    accounts: DataFrame,
    applications: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert both feed streams into the ``panel`` table and append invalid rows to ``quarantine``.

    Each row updates its own feed's columns immediately, without waiting for the matching row in the other feed.
    """
    streams = dict(zip(FEEDS, (accounts, applications)))
    columns_by_index = {
        feed.row_nr: feeds.value_columns(stream) for feed, stream in streams.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(~feeds.is_valid_row()).withColumn(
            "reason", feeds.invalid_reason()
        )
        StoredTable(batch_df.sparkSession, f"{output_dir}/quarantine").append(
            invalid_df, batch_id
        )

        panel_table = monthly_table(batch_df.sparkSession, f"{output_dir}/panel")
        valid_df = feeds.clean_feed_rows(batch_df.drop("feed"))
        set_shuffle_partitions(batch_df, n_rows := batch_df.count())
        if panel_table.exists():
            # Superseded rows have lower row indexes, so deduplication drops them again.
            stored_df = panel_table.read_unmerged().filter(
                build_partition_filter(valid_df, MONTH)
            )
            set_shuffle_partitions(batch_df, n_rows + stored_df.count())
            valid_df = valid_df.unionByName(
                stored_df.join(
                    valid_df.select(*KEYS).distinct(), list(KEYS), "left_semi"
                )
            )
        latest_df = fill_risk_code(feeds.keep_latest(valid_df, columns_by_index))
        panel_table.upsert(
            latest_df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, CLIENT), KEYS
        )

    combined_df = union_all(
        stream.withColumnRenamed(ROW_NR, feed.row_nr).withColumn(
            "feed", F.lit(feed.feed)
        )
        for feed, stream in streams.items()
    )
    return for_each_batch(combined_df, process_batch, output_dir, every)


def maintain_rolling_features(
    accounts: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the lag and 12-month rolling features of each client's latest month in the ``clients`` table."""
    measures_df = accounts.select(ROW_NR, *feeds.FEED_KEYS, *ACCOUNT_MEASURES)
    return maintain_per_client(
        measures_df,
        lambda history_df: latest_temporal_features(history_df, ACCOUNT_MEASURES),
        output_dir,
        every=every,
    )


def maintain_baseline_scores(
    applications: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each client's application rate and baseline score in the ``clients`` table."""
    counts_df = applications.select(ROW_NR, *feeds.FEED_KEYS, APPLICATION_COUNT)
    return maintain_per_client(
        counts_df,
        lambda history_df: RateModel().transform(application_rates(history_df)),
        output_dir,
        every=every,
    )


def maintain_per_client(
    feed: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    output_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append a feed's monthly rows to the ``months`` table and upsert one summary row per client into ``clients``.

    For each micro-batch, ``summarise`` receives the full deduplicated history of the clients in that batch.
    """
    columns_by_index = {ROW_NR: feeds.value_columns(feed)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df = repartition_if_oversized(batch_df, ROW_NR)
        bucket_expr = F.pmod(F.hash(CLIENT), N_BUCKETS)
        latest_df = feeds.get_latest_rows(input_df).withColumn(BUCKET, bucket_expr)
        months = StoredTable(
            batch_df.sparkSession,
            f"{output_dir}/months",
            partition_by=[BUCKET],
            cluster_by=KEYS,
        )
        months.append(
            latest_df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, *KEYS),
            batch_id,
        )

        bucketed_df = feeds.clean_feed_rows(batch_df).withColumn(BUCKET, bucket_expr)
        history_df = (
            months.read()
            .filter(build_partition_filter(bucketed_df, BUCKET))
            .drop(BUCKET)
        )
        set_shuffle_partitions(batch_df, history_df.count())
        # Avoid a semi join: it would be pushed down to every stored write, so a task would hold two sorts per write.
        affected_clients_df = feeds.clean_feed_rows(input_df).select(CLIENT).distinct()
        affected_history_df = history_df.join(
            affected_clients_df.hint("shuffle_hash"), CLIENT
        )
        # A client-month has at most one row per batch, so all later steps can reuse the join's partitioning by client.
        summary_df = summarise(feeds.keep_latest(affected_history_df, columns_by_index))
        StoredTable(batch_df.sparkSession, f"{output_dir}/clients").upsert(
            summary_df, [CLIENT]
        )

    return for_each_batch(feed, process_batch, output_dir, every)
