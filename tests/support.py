"""Helpers for building test data and comparing results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def month(year: int, month_number: int) -> date:
    return date(year, month_number, 1)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null does not equal NaN."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    pd.testing.assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(integer_object_nulls=True),
        expected.sort_by(sort_keys).to_pandas(integer_object_nulls=True),
        rtol=tolerance,
        atol=tolerance,
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    assert (
        actual.sort_by(sort_keys).select(non_float_cols).to_pydict()
        == expected.sort_by(sort_keys).select(non_float_cols).to_pydict()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes of a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty(30_000)
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_scratch_bytes(spark: SparkSession) -> int:
    """Return the size in bytes of the session's checkpoints and scratch tables."""
    files = Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*")
    return sum(file.stat().st_size for file in files)


@contextmanager
def without_automatic_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins so that joins are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
