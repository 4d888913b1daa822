"""Storage footprint tests. The feature table is the largest dataset that the jobs sort and write."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from panelcast.sources.store import publish
from tests.support import assert_same_rows


def test_published_tables_use_zstd_compression(spark, tmp_path):
    publish(spark.range(10, numPartitions=1), tmp_path)
    [file] = Path(tmp_path).glob("*/part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_dictionary_encodes_codes_but_not_amounts(spark, tmp_path):
    amount_expr = "if(id % 3 = 0, 0D, pmod(hash(id), 1000000) / 100D) AS amount"
    df = spark.range(6_000, numPartitions=1).selectExpr(
        "pmod(hash(id), 7) AS code", amount_expr
    )
    assert_same_rows(publish(df, tmp_path), df, tolerance=0)
    [file] = Path(tmp_path).glob("*/part-*")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [True, False]
