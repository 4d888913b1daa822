"""Queries that prepare the panel from the delivered feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import feeds, panel
from panelcast.operators.frames import union_all
from panelcast.plans import monthly_load, preprocess
from panelcast.queries.inputs import (
    new_workspace,
    read_feeds,
    read_panel,
    workspace_with_panel,
)
from panelcast.runtime import create_scratch_folder
from panelcast.sources.schemas import ACCOUNTS, APPLICATIONS, EXPORT_LINES, FEEDS


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job, writing one row per client and month found in either feed."""
    workspace = new_workspace(spark)
    return preprocess.prepare_panel(
        spark,
        ACCOUNTS.path_in(data_dir),
        APPLICATIONS.path_in(data_dir),
        workspace.panel,
        workspace.quarantine,
    )


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, upsert the archived deliveries into it, and return each row with its change type."""
    workspace = workspace_with_panel(spark, data_dir)
    lines = EXPORT_LINES.read_from(spark, data_dir)
    return monthly_load.load_delivery(lines, workspace.panel, workspace.load_quarantine)


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's records, headers, blank lines and malformed lines."""
    lines = EXPORT_LINES.read_from(spark, data_dir)
    return preprocess.audit_deliveries(
        lines, create_scratch_folder(spark, "quarantine")
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every quarantined feed row with its rejection reason, so that the source data can be fixed."""
    return preprocess.quarantined_rows(*read_feeds(spark, data_dir)).drop("record")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (client, month) keys in each feed."""
    return union_all(
        feeds.find_duplicate_keys(feed.read_from(spark, data_dir)).select(
            F.lit(feed.feed).alias("feed"), "*"
        )
        for feed in FEEDS
    )


def full_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the raw feeds without deduplicating them."""
    return panel.join_raw_feeds(*read_feeds(spark, data_dir))


def merge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month the join coverage of the feeds and how much of the panel needs imputation."""
    return panel.merge_coverage(panel.merge_feeds(*read_feeds(spark, data_dir)))


def sorted_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel as numbered CSV rows sorted by month and client, and read them back."""
    return preprocess.export_panel(
        read_panel(spark, data_dir), create_scratch_folder(spark, "export")
    )


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly series for each client, filling missing measures with 0."""
    return panel.dense_panel(read_panel(spark, data_dir))


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add turnover, net flow, balance range and average transaction sizes to the observed months."""
    return panel.add_derived_measures(read_panel(spark, data_dir))


def running_crg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months where a client's all-time risk code differs from its point-in-time value."""
    return panel.risk_code_history(read_panel(spark, data_dir))
