"""Tests for streaming jobs with incremental input, restarts and replayed micro-batches.

The CSV records are synthetic test data.
"""

import re

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelcast import cli
from panelcast.columns import ACCOUNT_MEASURES
from panelcast.operators.features import latest_temporal_features
from panelcast.operators.feeds import get_latest_rows, is_valid_row
from panelcast.operators.metrics import additive_metrics
from panelcast.operators.panel import SOURCE_ROW_NRS, build_panel
from panelcast.sources import store
from panelcast.sources.schemas import ACCOUNTS, APPLICATIONS, SCORED_ROWS
from panelcast.sources.store import StoredTable, read_table
from panelcast.streaming import ingest, panel, runner, scoring
from tests import samples
from tests.support import (
    assert_same_rows,
    month,
    get_physical_plan,
    collect_sorted_rows,
)


class Inbox:
    """A landing directory for Parquet files, used as a streaming source."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return runner.read_parquet_stream(
            self.spark, self.folder, self.schema, files_per_batch=1
        )


def crash_before_commit_and_restart(module, start_query):
    """Fail a streaming query after its next micro-batch is written but before the checkpoint commit, then restart it."""

    def failing_for_each_batch(stream_df, process_batch, *args):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return runner.for_each_batch(stream_df, process_batch_and_fail, *args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        monkeypatch.setattr(module, "for_each_batch", failing_for_each_batch)
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_records_are_ingested_exactly_once_across_files_and_restarts(spark, tmp_path):
    accounts_dir = tmp_path / "accounts"
    applications_dir = tmp_path / "applications"
    output_dir = tmp_path / "out"
    accounts_dir.mkdir()
    applications_dir.mkdir()

    def start_query():
        return ingest.ingest_deliveries(
            spark, accounts_dir, applications_dir, output_dir
        )

    (applications_dir / "first.csv").write_text(
        ",client_nr\n1,5,202501,NA,0\n1,5,202501,,0\n2,,202501,0,0\n"
    )
    cli_args = [
        "--accounts",
        accounts_dir,
        "--applications",
        applications_dir,
        "--output",
        output_dir,
    ]
    assert cli.main(["ingest", *map(str, cli_args)]) == 0
    (applications_dir / "second.csv").write_text(
        '"1",5.0,202501,NA,0\r\n1,5,202501,1,1\n3,5,202501,NA,0\npaused\n'
    )
    (accounts_dir / "first.csv").write_text("1,5,202502,1,1,1e1,0,0,0,0,NA\n")
    crash_before_commit_and_restart(ingest, start_query)

    assert collect_sorted_rows(read_table(spark, output_dir / "applications")) == [
        (1, 5, 202501, None, 0),
        (1, 5, 202501, 1, 1),
        (3, 5, 202501, None, 0),
    ]
    assert collect_sorted_rows(
        read_table(spark, output_dir / "quarantine"), "reason"
    ) == [("malformed",), ("no_client",)]
    assert collect_sorted_rows(ingest.ingested_months(spark, output_dir)) == [
        ("accounts", month(2025, 2), 1, 1, 1),
        ("applications", month(2025, 1), 3, 1, 3),
    ]


def test_streaming_panel_matches_batch_panel(spark, tmp_path, awkward_dir):
    feed_dfs = [feed.read_from(spark, awkward_dir) for feed in (ACCOUNTS, APPLICATIONS)]
    sources = [
        Inbox(spark, tmp_path / f"feed{i}", df.schema) for i, df in enumerate(feed_dfs)
    ]

    def start_query():
        return panel.maintain_panel(
            *(source.stream() for source in sources), tmp_path / "out"
        )

    for source, df in zip(sources, feed_dfs):
        source.deliver(df.filter("row_nr % 2 = 0"))
    start_query().awaitTermination()
    for source, df in zip(sources, feed_dfs):
        source.deliver(df.filter("row_nr % 2 = 1"))
    crash_before_commit_and_restart(panel, start_query)

    assert_same_rows(
        read_table(spark, tmp_path / "out/panel").drop(*SOURCE_ROW_NRS),
        build_panel(*feed_dfs),
    )
    n_invalid = sum(df.filter(~is_valid_row()).count() for df in feed_dfs)
    assert read_table(spark, tmp_path / "out/quarantine").count() == n_invalid > 0


def test_rolling_features_handle_late_data_and_rewrite_only_affected_clients(
    spark, tmp_path
):
    source = Inbox(spark, tmp_path / "in", ACCOUNTS.schema)
    clients_table = StoredTable(spark, tmp_path / "out/clients")
    corrected_row = (20, 1, 201402, 0, 0, samples.NAN, 0, 0.0, 0.0, 0.0, 1)
    stale_row = (0, 1, 201404, 99, 99, 99.0, 0, 0.0, 0.0, 0.0, 1)
    backfill_row = (21, 1, 201201, 7, 7, 7.0, 0, 0.0, 0.0, 0.0, 1)

    def start_query():
        return panel.maintain_rolling_features(source.stream(), tmp_path / "out")

    source.deliver(samples.accounts(spark))
    start_query().awaitTermination()
    source.deliver(samples.accounts(spark, [corrected_row, stale_row, backfill_row]))
    crash_before_commit_and_restart(panel, start_query)

    all_accounts_df = spark.read.parquet(source.folder)
    assert_same_rows(
        clients_table.read(),
        latest_temporal_features(get_latest_rows(all_accounts_df), ACCOUNT_MEASURES),
    )
    assert collect_sorted_rows(
        spark.read.parquet(clients_table.live_folders()[-1]),
        "client_nr",
        "total_nr_trx_mean",
    ) == [(1, 8 / 12)]


def test_large_single_month_batch_uses_partition_pruning(spark, tmp_path, monkeypatch):
    accounts_source = Inbox(spark, tmp_path / "accounts", ACCOUNTS.schema)
    applications_source = Inbox(spark, tmp_path / "applications", APPLICATIONS.schema)
    accounts_source.deliver(samples.accounts(spark))
    applications_source.deliver(samples.applications(spark))
    applications_source.deliver(
        samples.applications(spark, [(100 + i, i, 201402, 0, 0) for i in range(1_500)])
    )
    plans, original_upsert = [], StoredTable.upsert

    def spy_upsert(table, df, keys):
        plans.append(get_physical_plan(df))
        return original_upsert(table, df, keys)

    monkeypatch.setattr(StoredTable, "upsert", spy_upsert)
    panel.maintain_panel(
        accounts_source.stream(), applications_source.stream(), tmp_path / "live"
    ).awaitTermination()
    assert re.search(
        r"PartitionFilters: \[[^]]*\(month_start#\d+ = 2014-02-01\)", plans[-1]
    )


def test_correction_replaces_monthly_application_count(spark, tmp_path):
    source = Inbox(spark, tmp_path / "in", APPLICATIONS.schema)
    source.deliver(
        samples.applications(
            spark, [(2, 5, 202401, 1, 9), (3, 5, 202404, 1, 1), (4, 6, 202401, 1, 2)]
        )
    )
    source.deliver(
        samples.applications(
            spark, [(5, 5, 202401, 1, 1), (3, 5, 202404, 1, 1), (1, 5, 202404, 1, 7)]
        )
    )
    panel.maintain_baseline_scores(source.stream(), tmp_path / "out").awaitTermination()
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "out/clients").drop("score_negative")
    ) == [
        (5, month(2024, 4), 4, 2, 0.5, 0.5, False),
        (6, month(2024, 1), 1, 2, 2.0, 1.0, True),
    ]


def test_streaming_panel_stays_correct_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTIAL_VERSIONS", 2)
    accounts_source, applications_source = (
        Inbox(spark, tmp_path / feed.feed, feed.schema)
        for feed in (ACCOUNTS, APPLICATIONS)
    )
    applications_source.deliver(samples.applications(spark))
    versions = [
        (row_nr, 1, 201401, row_nr, 0, 0.0, 0, 0.0, 0.0, 0.0, None)
        for row_nr in (12, 30, 11, 20)
    ]
    for version, sample_row in zip(versions, samples.ACCOUNT_ROWS):
        accounts_source.deliver(
            samples.accounts(
                spark, [version, sample_row, (-version[0], None, *version[2:])]
            )
        )
    panel.maintain_panel(
        accounts_source.stream(), applications_source.stream(), tmp_path / "out"
    ).awaitTermination()

    panel_table = StoredTable(spark, tmp_path / "out/panel")
    expected_df = build_panel(
        spark.read.parquet(accounts_source.folder), samples.applications(spark)
    )
    assert len(panel_table.live_folders()) <= 2
    assert_same_rows(panel_table.read().drop(*SOURCE_ROW_NRS), expected_df)
    assert read_table(spark, tmp_path / "out/quarantine").count() == len(versions)


def test_score_monitor_matches_batch_metrics(spark, tmp_path, awkward_dir):
    scores_df = SCORED_ROWS.read_from(spark, awkward_dir)
    source = Inbox(spark, tmp_path / "in", scores_df.schema)

    def start_query():
        return scoring.monitor_scores(source.stream(), tmp_path / "out")

    source.deliver(scores_df.filter(F.col("score_id") % 2 == 0))
    start_query().awaitTermination()
    source.deliver(scores_df.filter(F.col("score_id") % 2 == 1))
    crash_before_commit_and_restart(scoring, start_query)
    expected_df = additive_metrics(scores_df, ["model_name", "month_start"])
    assert_same_rows(read_table(spark, tmp_path / "out/monthly_metrics"), expected_df)


def test_shuffle_partitions_scale_with_history_without_changing_caller_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_MOST_TASK_ROWS", 1)
    n_clients = spark.sparkContext.defaultParallelism + 10
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    source = Inbox(spark, tmp_path / "in", APPLICATIONS.schema)
    partition_counts = []
    for yearmonth in (202401, 202402):
        source.deliver(
            samples.applications(
                spark, [(i, i, yearmonth, 1, 1) for i in range(n_clients)]
            )
        )

    def count_months(history_df):
        partition_counts.append(
            int(
                re.search(
                    r"hashpartitioning\(client_nr#\d+L, (\d+)\)",
                    get_physical_plan(history_df),
                )[1]
            )
        )
        return history_df.groupBy("client_nr").count()

    panel.maintain_per_client(
        source.stream(), count_months, tmp_path / "out"
    ).awaitTermination()
    assert (
        partition_counts == [n_clients, 2 * n_clients]
        and spark.conf.get("spark.sql.shuffle.partitions")
        == original_shuffle_partitions
    )
    assert collect_sorted_rows(read_table(spark, tmp_path / "out/clients")) == [
        (i, 2) for i in range(n_clients)
    ]


def test_upsert_shuffle_partitions_scale_with_batch_and_stored_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_MOST_TASK_ROWS", 1)
    n_clients = spark.sparkContext.defaultParallelism + 10
    accounts_source = Inbox(spark, tmp_path / "accounts", ACCOUNTS.schema)
    applications_source = Inbox(spark, tmp_path / "applications", APPLICATIONS.schema)
    (tmp_path / "accounts").mkdir()
    for row_offset in (0, n_clients):
        applications_source.deliver(
            samples.applications(
                spark, [(row_offset + i, i, 202401, 1, 1) for i in range(n_clients)]
            )
        )
    partition_counts = []
    original_upsert = StoredTable.upsert

    def spy_upsert(table, df, keys):
        partition_counts.append(
            int(
                re.search(
                    r"hashpartitioning\(client_nr[^)]*, (\d+)\)", get_physical_plan(df)
                )[1]
            )
        )
        return original_upsert(table, df, keys)

    monkeypatch.setattr(StoredTable, "upsert", spy_upsert)
    panel.maintain_panel(
        accounts_source.stream(), applications_source.stream(), tmp_path / "live"
    ).awaitTermination()
    assert partition_counts == [n_clients, 2 * n_clients]
