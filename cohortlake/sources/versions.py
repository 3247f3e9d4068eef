"""Versioned outputs with atomic commits on plain files.

Each write goes to a new subfolder and becomes current only when its commit file is written alongside it. Readers
therefore never see partial output, and a failed write leaves the previous version in place. This module never
deletes data: ``superseded`` lists the versions that a retention policy may expire.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from cohortlake.errors import MissingInput
from cohortlake.operators.joins import upsert_by_key
from cohortlake.operators.shaping import union_all
from cohortlake.sources import files
from cohortlake.sources.csv_files import read_typed_csv, write_csv

_VERSION_PATTERN = re.compile(r"([0-9]{8})-[a-z]+-[0-9a-f]{8}")

# A version is a full snapshot, one upsert's change set, or a compaction of all changes since the last snapshot.
_FULL = "full"
_CHANGES = "changes"
_COMPACTED = "folded"

# Compaction rewrites a keyed table in full once its change sets reach this fraction of the snapshot's size.
_FULL_REWRITE_RATIO = 0.1


class VersionedFolder:
    """A folder of versions, in which the latest committed version is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def begin(self, version_type: str = _FULL) -> str:
        """Return the path for a new version, which is not visible to readers until committed."""
        version_numbers = [
            int(match[1])
            for name in self._names()
            if (match := _VERSION_PATTERN.match(name))
        ]
        return f"{self.folder}/{max(version_numbers, default=0) + 1:08d}-{version_type}-{uuid.uuid4().hex[:8]}"

    def commit(self, version: str, **metadata: Any) -> None:
        """Make a written version current by writing its commit file with a timestamp and ``metadata``."""
        files.write_json(
            self.spark,
            f"{version}.json",
            {"committed_at": datetime.now(UTC).isoformat(), **metadata},
        )

    @contextmanager
    def replacing(self, version_type: str = _FULL, **metadata: Any) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block succeeds."""
        version = self.begin(version_type)
        yield version
        self.commit(version, **metadata)

    def committed(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        commit_names = (
            name.removesuffix(".json")
            for name in self._names()
            if name.endswith(".json")
        )
        return [
            f"{self.folder}/{name}"
            for name in commit_names
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def current(self) -> str:
        """Return the path of the current version."""
        versions = self.committed()
        if not versions:
            raise MissingInput(f"nothing has been written to {self.folder}")
        return versions[-1]

    def record(self, version: str) -> dict[str, Any]:
        """Read a version's commit metadata."""
        return files.read_json(self.spark, f"{version}.json")

    def live(self) -> list[str]:
        """Return the paths of the latest snapshot and the change sets that still apply to it."""
        live_paths: list[str] = []
        for path in self.committed():
            retained_by_type = {
                _FULL: [],
                _COMPACTED: live_paths[:1],
                _CHANGES: live_paths,
            }
            live_paths = [*retained_by_type[path.rsplit("-", 2)[1]], path]
        return live_paths

    def superseded(self) -> list[str]:
        """Return older versions that new readers no longer use, including uncommitted output from failed runs."""
        live_paths = self.live()
        paths = [
            f"{self.folder}/{name}"
            for name in self._names()
            if _VERSION_PATTERN.fullmatch(name)
        ]
        return [
            path
            for path in paths
            if live_paths and path < live_paths[-1] and path not in live_paths
        ]

    def _names(self) -> list[str]:
        return sorted(files.names(self.spark, self.folder))


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the current version of a Parquet table and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, folder).replacing() as version:
        df.write.parquet(version)
    return spark.read.schema(df.schema).parquet(version)


def read_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by ``replace_table``."""
    return spark.read.parquet(VersionedFolder(spark, folder).current())


def replace_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` in row order as the current version of a CSV export, and read it back with the same schema."""
    spark = df.sparkSession
    with VersionedFolder(spark, folder).replacing() as version:
        write_csv(df, version)
    return read_typed_csv(spark, version, df.schema)


def build_partition_filter(changes_df: DataFrame, partition_column: str) -> Column:
    """Build a partition pruning filter that matches only the partitions present in ``changes_df``.

    Distinct values are collected to the driver, so the column must have bounded cardinality, such as a date or bucket.
    """
    column = col(partition_column)
    dtype = changes_df.schema[partition_column].dataType
    # Collect as strings, because very old dates do not round-trip through Python.
    values = [
        value
        for (value,) in changes_df.select(column.cast("string")).distinct().collect()
    ]
    predicate = column.isin(
        [lit(value).cast(dtype) for value in values if value is not None]
    )
    return predicate | column.isNull() if None in values else predicate


class KeyedTable:
    """A merge-on-read Parquet table with upserts: new rows for a key replace all existing rows for that key.

    Upserts are idempotent and write only their own rows, so cost scales with the size of the change. Reads merge the
    change sets with the latest snapshot. Once ``max_change_sets`` accumulate, they are compacted into one change set,
    or into a new snapshot if they are large relative to the table. With ``partition_by``, the table is partitioned by
    that column, so a read that filters on it scans only the matching partitions and the recent change sets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.versions = VersionedFolder(spark, folder)
        self._max_change_sets = max_change_sets
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.live())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the entire table with ``df`` and read it back."""
        return self._write(df, _FULL)

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df`` by key, creating the table on first use, and read the written changes back."""
        num_live_versions = len(self.versions.live())
        written_df = self._write(changes_df, _CHANGES if num_live_versions else _FULL)
        if num_live_versions >= self._max_change_sets:
            self._fold()
        return written_df

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes do not affect the result."""
        snapshot_path, *change_sets = self.versions.live() or [self.versions.current()]
        snapshot_df = self._read(snapshot_path)
        if not change_sets:
            return snapshot_df
        return upsert_by_key(
            snapshot_df, self._newest(change_sets, snapshot_df.schema), self.keys
        )

    def _fold(self) -> None:
        snapshot_path, *change_sets = self.versions.live()
        changed_bytes = sum(
            files.get_path_stats(self.spark, path).size for path in change_sets
        )
        if (
            changed_bytes
            >= _FULL_REWRITE_RATIO
            * files.get_path_stats(self.spark, snapshot_path).size
        ):
            self.replace(self.read())
        else:
            self._write(
                self._newest(change_sets, self._read(snapshot_path).schema), _COMPACTED
            )

    def _newest(self, change_sets: Sequence[str], schema: StructType) -> DataFrame:
        """Return each key's rows from the latest change set that contains that key."""
        change_dfs = [
            self.spark.read.schema(schema).parquet(path).select(schema.names)
            for path in change_sets
        ]
        if len(change_dfs) == 1:
            return change_dfs[0]
        combined_df = union_all(
            df.withColumn("_set", lit(index)) for index, df in enumerate(change_dfs)
        )
        recency_rank = rank().over(Window.partitionBy(*self.keys).orderBy(desc("_set")))
        return (
            combined_df.withColumn("_recency", recency_rank)
            .filter("_recency = 1")
            .select(schema.names)
        )

    def _read(self, version: str) -> DataFrame:
        """Read a version with its committed schema, since data files omit partition columns and may be absent."""
        schema_json = self.versions.record(version).get("schema")
        if schema_json is None:
            return self.spark.read.parquet(version)
        schema = StructType.fromJson(schema_json)
        return self.spark.read.schema(schema).parquet(version).select(schema.names)

    def _write(self, df: DataFrame, version_type: str) -> DataFrame:
        partition_columns = (
            [self._partition_by]
            if self._partition_by and version_type != _CHANGES
            else []
        )
        output_df = (
            df.hint("rebalance", *partition_columns) if partition_columns else df
        )
        with self.versions.replacing(
            version_type, schema=df.schema.jsonValue()
        ) as version:
            output_df.sortWithinPartitions(
                *partition_columns, *self.keys
            ).write.partitionBy(partition_columns).parquet(version)
        return self.spark.read.schema(df.schema).parquet(version).select(df.columns)
