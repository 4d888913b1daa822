"""Structured Streaming helpers for file sources, triggers, checkpoints and micro-batch partitioning."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from panelcast.runtime import parallelism

_MOST_TASK_ROWS = 250_000

# AQE coalesces small partitions up to this size. Narrow rows take many times more space in memory.
_MERGED_PARTITION_SIZE = "8m"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader, limited to ``files_per_batch`` files per micro-batch if set."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(str(input_dir))
    )


def stream_writer(
    stream_df: DataFrame, output_dir: str, every: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer that triggers at an interval like ``"5 minutes"``, or ``availableNow`` if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/progress"
    ).trigger(**trigger)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(batch_df, batch_id)`` with new or updated rows."""
    return (
        stream_writer(stream_df, output_dir, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def set_shuffle_partitions(batch_df: DataFrame, n_rows: int) -> None:
    """Scale the shuffle partition count to ``n_rows`` so that task size does not grow with the stored history.

    A streaming query runs its micro-batches in its own session, so the caller's configuration is unaffected.
    """
    spark = batch_df.sparkSession
    n_partitions = max(parallelism(spark), math.ceil(n_rows / _MOST_TASK_ROWS))
    spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
    spark.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", _MERGED_PARTITION_SIZE
    )


def repartition_if_oversized(df: DataFrame, spread_by: str) -> DataFrame:
    """Set a batch's shuffle partition count and repartition it if any partition is too large to group in memory."""
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = (
        partition_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    set_shuffle_partitions(df, n_rows)
    return (
        df.repartition(parallelism(df.sparkSession), spread_by)
        if max_partition_rows > _MOST_TASK_ROWS
        else df
    )
