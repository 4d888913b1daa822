"""Build the panel by merging both feeds into one row per client and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import (
    CALENDAR_MONTH,
    CLIENT,
    DEFAULT_RISK_CODE,
    KEYS,
    MONTH,
    RISK_CODE,
    ROW_NR,
    quoted,
)
from panelcast.functions.numeric import safe_ratio
from panelcast.operators.feeds import (
    FEED_KEYS,
    keep_latest,
    nan_to_null,
    deduplicate_within_batches,
    clean_feed_rows,
    value_columns,
)
from panelcast.operators.frames import union_all
from panelcast.operators.joins import skewed_full_outer_join
from panelcast.operators.temporal import INSERTED, fill_missing_months, history_window
from panelcast.sources.schemas import (
    ACCOUNTS,
    APPLICATIONS,
    numeric_columns,
    require_absent,
)

# Lineage columns that identify the source feed rows of a panel row. They are not measures.
SOURCE_ROW_NRS = (ACCOUNTS.row_nr, APPLICATIONS.row_nr)


def merge_feeds(
    accounts: DataFrame, applications: DataFrame, *, n_ranges: int | None = None
) -> DataFrame:
    """Merge the latest records of both feeds. A feed's row number and values are null where it has no record.

    Deduplication and the join run as a single aggregation over the union of the feeds. This needs one shuffle,
    and resent rows are dropped before it. With ``n_ranges``, the output is range-partitioned into that many partitions
    and sorted by month and client. That prevents column pruning, so it is best used when writing all columns.
    """
    require_absent(accounts, value_columns(applications))
    feeds = {ACCOUNTS.row_nr: accounts, APPLICATIONS.row_nr: applications}
    columns_by_index = {index_col: value_columns(df) for index_col, df in feeds.items()}
    cleaned_feeds = {
        index_col: (
            deduplicate_within_batches(clean_feed_rows(df))
            if n_ranges
            else clean_feed_rows(df)
        )
        for index_col, df in feeds.items()
    }
    unioned_df = union_all(
        df.withColumnRenamed(ROW_NR, index_col)
        for index_col, df in cleaned_feeds.items()
    )
    if not n_ranges:
        return keep_latest(unioned_df, columns_by_index)
    partitioned_df = unioned_df.repartitionByRange(n_ranges, MONTH, CLIENT)
    return keep_latest(partitioned_df, columns_by_index).sortWithinPartitions(
        MONTH, CLIENT
    )


def fill_risk_code(df: DataFrame) -> DataFrame:
    """Replace null risk codes with the default."""
    return df.fillna({RISK_CODE: DEFAULT_RISK_CODE})


def build_panel(
    accounts: DataFrame, applications: DataFrame, *, n_ranges: int | None = None
) -> DataFrame:
    """Return one row per client and observed month. Extra feed columns are passed through."""
    return fill_risk_code(
        merge_feeds(accounts, applications, n_ranges=n_ranges).drop(*SOURCE_ROW_NRS)
    )


def join_raw_feeds(accounts: DataFrame, applications: DataFrame) -> DataFrame:
    """Full outer join the uncleaned feeds, keeping all record versions and unmatched rows."""
    joined_df = skewed_full_outer_join(
        nan_to_null(accounts).withColumnRenamed(ROW_NR, ACCOUNTS.row_nr),
        nan_to_null(applications).withColumnRenamed(ROW_NR, APPLICATIONS.row_nr),
        FEED_KEYS,
    )
    value_cols = value_columns(accounts) + value_columns(applications)
    return joined_df.select(*FEED_KEYS, *SOURCE_ROW_NRS, *map(quoted, value_cols))


def panel_measures(panel: DataFrame) -> list[str]:
    """Return the panel's measure names: all numeric columns other than keys and codes."""
    return numeric_columns(
        panel, besides=(*KEYS, RISK_CODE, CALENDAR_MONTH, *SOURCE_ROW_NRS)
    )


def dense_panel(panel: DataFrame, *, risk_code_to_date: bool = False) -> DataFrame:
    """Return a gap-filled series per client, with missing measures set to 0 and the client's maximum risk code.

    The all-time maximum leaks future information into earlier months. Set ``risk_code_to_date`` to use
    the running maximum instead.
    """
    frame_end = Window.currentRow if risk_code_to_date else Window.unboundedFollowing
    max_risk_code = F.max(RISK_CODE).over(
        history_window().rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return fill_missing_months(
        panel, panel_measures(panel), carried={RISK_CODE: max_risk_code}
    )


def risk_code_history(panel: DataFrame) -> DataFrame:
    """Return the running and all-time maximum risk codes per client and month, flagging where they differ."""
    running_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    all_time_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    risk_code_cols = {
        "crg_all_time": F.max(RISK_CODE).over(all_time_window),
        "crg_to_date": F.max(RISK_CODE).over(running_window),
    }
    dense_df = fill_missing_months(panel, measures=(), carried=risk_code_cols)
    return dense_df.select(
        *KEYS, *risk_code_cols, F.expr("crg_all_time != crg_to_date AS sees_future")
    )


def add_derived_measures(panel: DataFrame) -> DataFrame:
    """Add the calendar month, turnover, net flow, balance range and average transaction sizes."""
    credits = F.col("volume_credit_trx")
    debits = F.col("volume_debit_trx")
    return panel.withColumns(
        {
            CALENDAR_MONTH: F.month(MONTH),
            "total_volume_trx": credits + debits,
            "balance_change": credits - debits,
            "balance_range": F.col("max_balance") - F.col("min_balance"),
            "average_credit_trx": safe_ratio(credits, F.col("nr_credit_trx")),
            "average_debit_trx": safe_ratio(debits, F.col("nr_debit_trx")),
        }
    )


def merge_coverage(merged_df: DataFrame) -> DataFrame:
    """Count clients per month in the ``merge_feeds`` output by coverage: both feeds, one feed, or a gap."""
    in_accounts, in_applications = (
        F.col(index_col).isNotNull() for index_col in SOURCE_ROW_NRS
    )
    dense_df = fill_missing_months(
        merged_df,
        measures=(),
        carried={name: F.col(name) for name in (*SOURCE_ROW_NRS, RISK_CODE)},
    )
    is_observed = ~F.col(INSERTED)
    return dense_df.groupBy(MONTH).agg(
        F.count_if(is_observed & in_accounts & in_applications).alias("n_both"),
        F.count_if(is_observed & ~in_applications).alias("n_accounts_only"),
        F.count_if(is_observed & ~in_accounts).alias("n_applications_only"),
        F.count_if(~is_observed).alias("n_gaps"),
        F.count_if(is_observed & F.col(RISK_CODE).isNull()).alias("n_crg_filled"),
    )


def build_upsert_rows(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into the panel for ``changes``, an output of ``merge_feeds``.

    A change from one feed overwrites all of that feed's columns and leaves the others unchanged. The
    ``change`` column marks each row as ``inserted`` or ``updated``.
    """
    index_by_column = {
        name: feed.row_nr
        for feed in (ACCOUNTS, APPLICATIONS)
        for name in feed.schema.names
    }
    value_exprs = [
        (
            f"if(new.{index_by_column[name]} IS NULL, old.{name}, new.{name}) AS {name}"
            if name in index_by_column
            else f"old.{quoted(name)}"
        )
        for name in value_columns(panel)
    ]
    existing_df = panel.withColumn("_stored", F.lit(True)).alias("old")
    joined_df = changes.alias("new").join(existing_df, list(KEYS), "left")
    return fill_risk_code(
        joined_df.selectExpr(
            *KEYS, *value_exprs, "if(_stored, 'updated', 'inserted') AS change"
        )
    )
