"""Validation, deduplication and rejected-row reporting for the monthly feeds.

A feed may contain any number of rows per client and month. These transformations either pre-aggregate
before the shuffle or salt the key, so that a hot key never overloads a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import CLIENT, KEYS, MONTH, ROW_NR, YEARMONTH, quoted
from panelcast.errors import IntegrityError
from panelcast.functions.months import is_yearmonth, month_start
from panelcast.functions.numeric import finite_or_null
from panelcast.operators.frames import union_all
from panelcast.runtime import parallelism
from panelcast.sources.deliveries import MALFORMED, RECORD, parse_lines
from panelcast.sources.schemas import FEEDS

FEED_KEYS = (CLIENT, YEARMONTH)


def is_valid_row() -> Column:
    """Return a predicate that is true for feed rows with a non-null client and a valid month."""
    return F.col(CLIENT).isNotNull() & is_yearmonth(F.col(YEARMONTH))


def invalid_reason() -> Column:
    """Return the reason a feed row is invalid, or null if it is valid."""
    return F.when(F.col(CLIENT).isNull(), "no_client").when(
        ~is_yearmonth(F.col(YEARMONTH)), "bad_month"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: F.nanvl(quoted(name), F.lit(None)) for name in _float_columns(df)}
    )


def clean_feed_rows(df: DataFrame) -> DataFrame:
    """Drop invalid feed rows, convert the month to its start date and replace non-finite values with null."""
    finite_columns = {
        name: finite_or_null(F.col(quoted(name))) for name in _float_columns(df)
    }
    cleaned_df = df.filter(is_valid_row()).withColumns(
        {**finite_columns, YEARMONTH: month_start(F.col(YEARMONTH))}
    )
    return cleaned_df.withColumnRenamed(YEARMONTH, MONTH)


def value_columns(df: DataFrame) -> list[str]:
    """Return a feed's column names, excluding the keys and the row index."""
    return [
        name for name in df.columns if name not in (ROW_NR, CLIENT, YEARMONTH, MONTH)
    ]


def keep_latest(
    df: DataFrame, columns_by_index: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Deduplicate to one row per client and month, keeping the latest values.

    ``columns_by_index`` maps each row index to its value columns. These are all taken, nulls included,
    from the row where that index is highest. Rows where the index is null are ignored for those columns.
    """
    agg_exprs = []
    for index_column, columns in columns_by_index.items():
        agg_exprs.append(f"max({index_column}) AS {index_column}")
        agg_exprs += [
            f"max_by({quoted(name)}, {index_column}) AS {quoted(name)}"
            for name in columns
        ]
    return df.groupBy(*KEYS).agg(*map(F.expr, agg_exprs))


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate valid feed rows within each Arrow batch, leaving cross-batch duplicates to ``keep_latest``.

    Each batch keeps its latest row per key. A task holds at most one batch in memory, regardless of key cardinality.
    """
    # ``mapInArrow`` cannot resolve column names that contain a dot.
    columns = df.columns
    aliases = [f"c{index}" for index in range(len(df.columns))]
    sort_keys = [aliases[columns.index(name)] for name in (*KEYS, ROW_NR)]

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_batch = batch.sort_by(
                [(name, "ascending") for name in sort_keys], null_placement="at_start"
            )
            client, month = (
                sorted_batch[name].to_numpy(zero_copy_only=False)
                for name in sort_keys[:2]
            )
            is_latest = np.r_[
                (client[:-1] != client[1:]) | (month[:-1] != month[1:]), True
            ]
            yield sorted_batch.filter(is_latest).rename_columns(columns)

    return df.toDF(*aliases).mapInArrow(deduplicate, df.schema.toNullable())


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest valid feed row for each client and month."""
    return keep_latest(clean_feed_rows(df), {ROW_NR: value_columns(df)})


def find_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the distinct feed rows that are invalid or superseded.

    Adds ``reason``, ``n_copies`` and, for rows superseded by a later one, ``current_row_nr``.
    """
    salt = F.pmod(F.xxhash64(ROW_NR), F.lit(parallelism(df.sparkSession))).alias(
        "_salt"
    )
    superseded_keys_df = (
        df.filter(is_valid_row())
        .groupBy(*FEED_KEYS, salt)
        .agg(F.min(ROW_NR).alias("_oldest"), F.max(ROW_NR).alias("_newest"))
        .withColumn(
            "current_row_nr", F.max("_newest").over(Window.partitionBy(*FEED_KEYS))
        )
        .filter("_oldest < current_row_nr")
        .drop("_oldest", "_newest")
    )
    distinct_df = df.groupBy(ROW_NR, *FEED_KEYS).agg(
        F.count("*").alias("n_copies"),
        *[F.first(quoted(name)).alias(name) for name in value_columns(df)],
    )
    reason = invalid_reason().when(
        F.col(ROW_NR) < F.col("current_row_nr"), "superseded"
    )
    return (
        distinct_df.select("*", salt)
        .join(superseded_keys_df, [*FEED_KEYS, "_salt"], "left")
        .select(
            *map(quoted, df.columns),
            reason.alias("reason"),
            "n_copies",
            "current_row_nr",
        )
        .filter(F.col("reason").isNotNull())
    )


def find_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw lines that are malformed or contain an invalid record, with the rejection ``reason``."""
    return find_rejected_parsed_lines(parse_lines(lines_df, feed) for feed in FEEDS)


def find_rejected_parsed_lines(parsed_dfs: Iterable[DataFrame]) -> DataFrame:
    """Like ``find_rejected_lines``, but for lines that are already parsed."""
    kind = F.col("kind")
    reason = (
        F.when(kind == MALFORMED, MALFORMED)
        .when(kind == RECORD, invalid_reason())
        .alias("reason")
    )
    validated_df = union_all(
        df.select("feed", "file_name", "line_text", reason) for df in parsed_dfs
    )
    return validated_df.filter(F.col("reason").isNotNull())


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find the (client, month) keys that occur more than once in a feed.

    ``n_rows`` counts all rows for a key, ``n_deliveries`` the distinct row indexes and ``n_versions`` the
    distinct contents. Together they distinguish duplicate file loads, resent rows and corrections.
    """
    columns = [quoted(name) for name in value_columns(df)]
    deliveries_df = (
        nan_to_null(df)
        .dropna(subset=list(FEED_KEYS))
        .groupBy(*FEED_KEYS, *columns, ROW_NR)
        .count()
    )
    versions_df = deliveries_df.groupBy(*FEED_KEYS, *columns).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_deliveries"),
        F.min(ROW_NR).alias("first_row_nr"),
        F.max(ROW_NR).alias("last_row_nr"),
    )
    key_counts_df = versions_df.groupBy(*FEED_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_versions"),
        F.min("first_row_nr").alias("first_row_nr"),
        F.max("last_row_nr").alias("last_row_nr"),
    )
    return key_counts_df.filter("n_rows > 1")


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``IntegrityError`` if a key contains a null or is duplicated."""
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    violation = df.groupBy(*keys).count().filter(f"count > 1 OR {has_null_key}").first()
    if violation:
        raise IntegrityError(
            f"{dataset_name}: a key is incomplete or repeated, for example {violation.asDict()}."
        )


def require_valid_rows(df: DataFrame, dataset_name: str) -> None:
    """Raise ``IntegrityError`` if a feed row has a null client or an invalid month."""
    violation = (
        df.filter(~is_valid_row())
        .select(ROW_NR, invalid_reason().alias("reason"))
        .first()
    )
    if violation:
        raise IntegrityError(
            f"{dataset_name}: row {violation[ROW_NR]} is unusable ({violation.reason})."
        )


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in ("double", "float")]
