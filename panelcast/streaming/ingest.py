"""Streaming ingestion of CSV deliveries into one typed table per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import CLIENT, MONTH, ROW_NR, YEARMONTH
from panelcast.functions.months import month_start
from panelcast.operators.feeds import is_valid_row, find_rejected_lines
from panelcast.operators.frames import union_all
from panelcast.runtime import map_concurrently
from panelcast.sources.deliveries import read_lines, records
from panelcast.sources.schemas import FEEDS, Feed
from panelcast.sources.store import StoredTable
from panelcast.streaming.runner import file_stream_reader, for_each_batch


def ingest_deliveries(
    spark: SparkSession,
    accounts_folder: str,
    applications_folder: str,
    output_folder: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate incoming records and append them to the ``accounts`` and ``applications`` tables.

    Malformed lines and invalid records go to the ``quarantine`` table. Records are deduplicated against
    the stored tables, which avoids keeping a second copy of every record in the state store.
    """

    def append_feed(lines: DataFrame, feed: Feed, batch_id: int) -> None:
        table = StoredTable(
            lines.sparkSession, f"{output_folder}/{feed.feed}", cluster_by=[ROW_NR]
        )
        table.append(
            _filter_new_records(records(lines, feed).filter(is_valid_row()), table),
            batch_id,
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        lines.persist()
        try:
            StoredTable(lines.sparkSession, f"{output_folder}/quarantine").append(
                find_rejected_lines(lines), batch_id
            )
            map_concurrently(
                lines.sparkSession,
                lambda feed: append_feed(lines, feed, batch_id),
                FEEDS,
            )
        finally:
            lines.unpersist()

    input_stream = union_all(
        read_lines(file_stream_reader(spark, files_per_batch), folder, feed)
        for feed, folder in zip(FEEDS, (accounts_folder, applications_folder))
    )
    return for_each_batch(input_stream, process_batch, output_folder, every)


def ingested_months(spark: SparkSession, output_folder: str) -> DataFrame:
    """Count the ingested records and distinct clients per feed and month."""
    stored = union_all(
        StoredTable(spark, f"{output_folder}/{feed.feed}")
        .read()
        .withColumn("feed", F.lit(feed.feed))
        for feed in FEEDS
    )
    return stored.groupBy("feed", month_start(F.col(YEARMONTH)).alias(MONTH)).agg(
        F.count("*").alias("n_records"),
        F.count_distinct(CLIENT).alias("n_clients"),
        F.max(ROW_NR).alias("last_row_nr"),
    )


def _filter_new_records(arrived: DataFrame, table: StoredTable) -> DataFrame:
    if not table.exists():
        return arrived.distinct()
    # Row indexes increase over time, so filtering on the batch's range lets the scan skip most stored files.
    min_row_nr, max_row_nr = arrived.agg(F.min(ROW_NR), F.max(ROW_NR)).first()
    stored = table.read().filter(F.col(ROW_NR).between(min_row_nr, max_row_nr))
    join_conditions = [
        arrived[name].eqNullSafe(stored[name]) for name in arrived.columns
    ]
    return arrived.distinct().join(stored, join_conditions, "left_anti")
