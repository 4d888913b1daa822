"""Spark session utilities for checkpointing, shared scratch space, task sizing and concurrency."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Above this many tasks per stage, scheduling and shuffle overhead outweigh the benefit of smaller tasks.
_MAX_TASKS = 100_000

_checkpoint_lock = threading.Lock()


def checkpoint_folder(spark: SparkSession) -> str:
    """Return this session's part of the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or _create_local_temp_folder(spark)
            )
    return sc.getCheckpointDir()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = Location(spark, "file://" + tempfile.gettempdir())
    return folder.make_temporary_child(f"panelcast-{uuid.uuid4().hex}").path


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the shared checkpoint folder that is deleted when the application exits."""
    checkpoint_root = Location(spark, checkpoint_folder(spark))
    return checkpoint_root.make_temporary_child(f"{prefix}-{uuid.uuid4().hex}").path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation, even after executor loss."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up its shuffle dependencies without waiting for garbage collection."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def materialize_wide(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet, without preserving partitioning or row order.

    For wide tables this takes far less space than a checkpoint and allows column pruning on read.
    """
    folder = f"{create_scratch_folder(df.sparkSession, 'rows')}/parquet"
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to split a large group into."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count(
    spark: SparkSession, n_rows: int, least_rows: int, most_rows: int
) -> int:
    """Return a task count that uses all cores, subject to the minimum and maximum rows per task."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // least_rows)
    return min(max(usable_cores, math.ceil(n_rows / most_rows), 1), _MAX_TASKS)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small local collection, such as one row per feature or per trial."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks in one don't block the next."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
