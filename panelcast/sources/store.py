"""Versioned tables with atomic commits, so that an interrupted job cannot corrupt them.

Every write goes to a new version folder and is committed by creating its manifest. Readers
therefore see the previous snapshot until the write completes, and data files are never overwritten::

    panel/v000001/   base version with all rows
    panel/v000002/   delta whose rows supersede earlier rows with the same key
    panel/v000003/   no manifest: the write was interrupted, and the folder is ignored
    panel/_latest    "v000002", a pointer to the latest commit that avoids a directory listing

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import MONTH, quoted
from panelcast.errors import MissingOutputError, SchemaError
from panelcast.runtime import map_concurrently
from panelcast.sources.files import Location

# Reads slow down as upserts and appends accumulate, so this many deltas trigger compaction.
MAX_PARTIAL_VERSIONS = 16

_MANIFEST = "_manifest.json"
_LATEST = "_latest"
_VERSION_NAME = re.compile(r"v(\d{6,})")
_FORMAT_OPTIONS = {
    # Codes and counts fit in a small dictionary page. Amounts fall back to plain encoding, which compresses better.
    "parquet": {"compression": "zstd", "parquet.dictionary.page.size": "8192"},
    "csv": {"header": "true", "mode": "FAILFAST"},
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class _Manifest:
    """Snapshot metadata. Later ``versions`` are upserted into the first if ``keys`` is set, and appended otherwise."""

    versions: list[int]
    keys: list[str]
    batch_id: int | None
    file_format: str
    partition_by: list[str]
    schema: dict


class StoredTable:
    """A versioned table. Format and partitioning apply when it is created or replaced; readers need only the path.

    Compacted files are sorted by the table's keys or, if it has none, by ``cluster_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        manifest = self._last_manifest()
        return manifest.versions[-1] if manifest else 0

    def exists(self) -> bool:
        return self.version() > 0

    def live_folders(self) -> list[str]:
        """List the folders in the current snapshot, oldest first. New readers don't need any other versions."""
        return [
            self._folder(version).path for version in self._required_manifest().versions
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        manifest = self._required_manifest()
        return self._combine(manifest, manifest.versions)

    def read_unmerged(self) -> DataFrame:
        """Read without deduplicating by key. This avoids a shuffle but may include superseded rows."""
        manifest = self._required_manifest()
        return self._combine(replace(manifest, keys=[]), manifest.versions)

    def replace(self, df: DataFrame) -> StoredTable:
        """Replace the table's entire contents with ``df``."""
        self._write(df, self._new_manifest(df))
        return self

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> StoredTable:
        """Upsert ``df``, which must have one row per key. Only the incoming rows are written."""
        return self._extend(df, list(keys), batch_id=None)

    def append(self, df: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Append rows. Streaming jobs pass ``batch_id`` so that replaying a batch after a restart is idempotent."""
        manifest = self._last_manifest()
        if batch_id is not None and manifest and manifest.batch_id == batch_id:
            return self
        return self._extend(df, [], batch_id)

    def compact(self) -> StoredTable:
        """Compact recent versions into one. An older version is included once later ones total half its size.

        This limits write amplification: small changes don't rewrite a large table, and each row is rarely rewritten.
        """
        manifest = self._required_manifest()
        sizes = [self._folder(version).size() for version in manifest.versions]
        n_retained = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])), None
        )
        if n_retained is not None:
            df = self._combine(manifest, manifest.versions[n_retained:])
            sort_columns = list(
                dict.fromkeys(
                    manifest.partition_by + (manifest.keys or self.cluster_by)
                )
            )
            compacted = (
                df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance")
            )
            self._write(
                compacted, replace(manifest, versions=manifest.versions[:n_retained])
            )
        return self

    def _extend(
        self, df: DataFrame, keys: list[str], batch_id: int | None
    ) -> StoredTable:
        manifest = self._last_manifest() or self._new_manifest(df)
        if len(manifest.versions) > 1 and manifest.keys != keys:
            raise ValueError(
                f"{self.location.path} is being extended with keys {manifest.keys}."
            )
        stored_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(manifest.schema)
        }
        if differences := sorted(stored_types.items() ^ set(df.dtypes)):
            raise SchemaError(
                f"The new rows and {self.location.path} differ in {differences}."
            )
        self._write(
            df.selectExpr(*map(quoted, stored_types)),
            replace(manifest, keys=keys, batch_id=batch_id),
        )
        return (
            self.compact() if len(manifest.versions) >= MAX_PARTIAL_VERSIONS else self
        )

    def _write(self, df: DataFrame, base_manifest: _Manifest) -> None:
        version = self._last_started() + 1
        folder = self._folder(version)
        manifest = replace(base_manifest, versions=[*base_manifest.versions, version])
        writer = df.write.format(manifest.file_format).options(
            **_FORMAT_OPTIONS[manifest.file_format]
        )
        writer.partitionBy(*manifest.partition_by).save(folder.path)
        (folder / _MANIFEST).create(json.dumps(asdict(manifest)))
        (self.location / _LATEST).write_text(f"v{version:06d}\n")

    def _combine(self, manifest: _Manifest, versions: Sequence[int]) -> DataFrame:
        base, *deltas = [self._load(manifest, version) for version in versions]
        if not deltas or not manifest.keys:
            return reduce(DataFrame.unionByName, deltas, base)
        deltas_with_age = [
            df.withColumn("_age", F.lit(-i)) for i, df in enumerate(deltas)
        ]
        changes = reduce(DataFrame.unionByName, deltas_with_age)
        unchanged = base.join(
            changes.select(*manifest.keys), manifest.keys, "left_anti"
        )
        if len(deltas) > 1:
            recency_window = Window.partitionBy(*manifest.keys).orderBy("_age")
            changes = changes.withColumn(
                "_age", F.row_number().over(recency_window)
            ).filter("_age = 1")
        return changes.drop("_age").unionByName(unchanged)

    def _load(self, manifest: _Manifest, version: int) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.format(manifest.file_format).options(
            **_FORMAT_OPTIONS[manifest.file_format]
        )
        df = reader.schema(schema).load(self._folder(version).path)
        return (
            df.selectExpr(*map(quoted, schema.names)) if manifest.partition_by else df
        )

    def _new_manifest(self, df: DataFrame) -> _Manifest:
        return _Manifest(
            [], [], None, self.file_format, self.partition_by, df.schema.jsonValue()
        )

    def _last_manifest(self) -> _Manifest | None:
        for version in range(self._last_started(), 0, -1):
            manifest_file = self._folder(version) / _MANIFEST
            if manifest_file.exists():
                return _Manifest(**json.loads(manifest_file.read_text()))
        return None

    def _last_started(self) -> int:
        """Return the highest version, committed or not. List the folder only if there is no readable pointer."""
        pointer = self.location / _LATEST
        try:
            version = (
                int(pointer.read_text().removeprefix("v")) if pointer.exists() else None
            )
        except (Py4JJavaError, ValueError):
            version = None
        if version is None:
            matches = map(_VERSION_NAME.fullmatch, self.location.names("v*"))
            return max((int(match[1]) for match in matches if match), default=0)
        while self._folder(version + 1).exists():
            version += 1
        return version

    def _required_manifest(self) -> _Manifest:
        manifest = self._last_manifest()
        if manifest is None:
            raise MissingOutputError(f"No finished table at {self.location.path}.")
        return manifest

    def _folder(self, version: int) -> Location:
        return self.location / f"v{version:06d}"


def monthly_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a table partitioned by month, so that month filters benefit from partition pruning."""
    return StoredTable(spark, path, partition_by=[MONTH])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, or a plain Parquet file or folder written by another system."""
    table = StoredTable(spark, path)
    is_plain_parquet = table.location.exists() and not table._last_started()
    return spark.read.parquet(str(path)) if is_plain_parquet else table.read()


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    return (
        StoredTable(df.sparkSession, path, file_format=file_format).replace(df).read()
    )


def publish_all(dfs_by_path: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish several tables concurrently."""
    spark = next(iter(dfs_by_path.values())).sparkSession
    published = map_concurrently(
        spark, lambda path: publish(dfs_by_path[path], path), dfs_by_path
    )
    return dict(zip(dfs_by_path, published))
