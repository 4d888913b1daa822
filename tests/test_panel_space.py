"""Tests for loading the feeds into the stored panel with a single small shuffle."""

import pytest

from panelcast.operators import feeds
from panelcast.sources.schemas import ACCOUNTS
from tests.support import get_physical_plan, collect_sorted_rows


def make_skewed_feed(spark, feed, n_rows):
    """Generate a feed with nulls, corrections and a hot key: every second row is the same month of client 0."""
    key_exprs = {
        "row_nr": "xxhash64(id)",
        "client_nr": "if(id % 2 = 0, 0, nullif(pmod(hash(id), 300), 7))",
        "yearmonth": "if(id % 2 = 0, 201401, 201401 + pmod(hash(id, 1), 13))",
    }
    column_exprs = {
        name: key_exprs.get(name, f"nullif(pmod(hash(id, '{name}'), 3), 2)")
        for name in feed.schema.names
    }
    cast_exprs = [
        f"{field.dataType.simpleString()}({column_exprs[field.name]}) AS {field.name}"
        for field in feed.schema
    ]
    return spark.range(n_rows, numPartitions=3).selectExpr(
        *cast_exprs, f"id / 7 AS `{feed.feed}.further`"
    )


def test_hot_key_is_deduplicated_within_batches_without_shuffle(spark):
    cleaned_df = feeds.clean_feed_rows(make_skewed_feed(spark, ACCOUNTS, 9_000))
    deduplicated_df = feeds.deduplicate_within_batches(cleaned_df)
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    hot_key_filter = "client_nr = 0 AND month_start = DATE'2014-01-01'"
    hot_key_rows = collect_sorted_rows(deduplicated_df.filter(hot_key_filter))
    assert (
        len(hot_key_rows) == 3
        and hot_key_rows[-1]
        == collect_sorted_rows(cleaned_df.filter(hot_key_filter))[-1]
    )
