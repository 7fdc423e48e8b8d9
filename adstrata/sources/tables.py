"""Parquet tables with atomic commits.

Overwriting Parquet in place leaves a partially written table if the job fails. Instead, each load
writes its files to a new directory and then publishes one small commit file, which lists the
directories that now make up the table and records how far its source has been consumed:

    ad_report/data/<load>/week=2025-05-26/part-....parquet
    ad_report/commits/00000002.json

Until that file exists, readers and restarted jobs see the previous version. Nothing is overwritten
or deleted; `Table.unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from adstrata.functions.dates import get_week_start_date
from adstrata.operators.schema import conform_to_schema, create_empty_df
from adstrata.session import apply_default_settings, new_scratch_path
from adstrata.sources.files import Folder

# Each task writes to only a few partitions. One open writer per partition lets Spark skip the sort,
# which would double the cost of a write. This is a session setting with no per-write equivalent.
MAX_OPEN_FILES = 8
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}


class Partitioning(NamedTuple):
    """A table's partition column: its name, and a function building its expression in a session."""

    label: str
    expression: Callable[[SparkSession], Column]


class TableSpec(NamedTuple):
    """The definition of a warehouse table.

    A `sparse` table gets a few rows from each of many tasks, so it is rebalanced into fewer files.
    """

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    sparse: bool = False


class ConcurrentLoadError(RuntimeError):
    """Raised when another job has committed to the table since this one opened it."""


def _commit_path(version: int) -> str:
    return f"commits/{version:08d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


class Table:
    """A snapshot of a warehouse table at open time, plus any commits made through this instance.

    With a `spec`, the table is writable and is read with the declared schema: columns missing from
    older files are null. Without one, it is read with the schema of its latest commit.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._spec = spec
        self.version = self._last_version()
        if not (spec or self.exists):
            raise FileNotFoundError(f"No table at {path}")
        commit = self._last_commit() if self.exists else {"progress": {}, "folders": []}
        self.schema: StructType = (
            spec.schema if spec else StructType.fromJson(commit["schema"])
        )
        self.progress: dict[str, Any] = commit["progress"]
        self._data: list[str] = commit["folders"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The values of the non-empty partitions, as strings."""
        return sorted({_parse_partition_value(folder) for folder in self._data})

    def weeks_since(self, start_date: date) -> list[str]:
        """Return the weekly partitions that may contain dates on or after `start_date`."""
        return [
            week
            for week in self.partitions
            if week >= get_week_start_date(start_date).isoformat()
        ]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the plain Parquet directories of the table, or of the given partitions."""
        return [
            f"{self._folder.path}/{folder}"
            for folder in self._data
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = self.folders(partitions)
        if not folders:
            return create_empty_df(self._spark, self.schema)
        return self._spark.read.schema(self.schema).parquet(*folders)

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, **progress: Any
    ) -> None:
        """Overwrite the whole table, or the given partitions, with `df` and record `progress`."""
        retained_folders = [
            folder
            for folder in self._data
            if partitions is not None
            and _parse_partition_value(folder) not in partitions
        ]
        self._commit(retained_folders + self._write(df), progress)

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append `df` and record `progress`."""
        self.replace(df, partitions=(), **progress)

    def record(self, **progress: Any) -> None:
        """Record `progress` in a metadata-only commit."""
        self._commit(self._data, progress)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.record()

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced or failed loads. In-progress loads appear too."""
        active_load_ids = {folder.split("/")[1] for folder in self._data}
        unused_paths = []
        for load_id in self._folder.list("data"):
            folders = (
                self._parts(f"data/{load_id}")
                if load_id in active_load_ids
                else [f"data/{load_id}"]
            )
            unused_paths += [
                f"{self._folder.path}/{folder}"
                for folder in folders
                if folder not in self._data
            ]
        return unused_paths

    def _last_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _last_commit(self) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_commit_path(self.version)))

    def _parts(self, load_dir: str) -> list[str]:
        return [
            f"{load_dir}/{name}" for name in self._folder.list(load_dir) if "=" in name
        ]

    def _write(self, df: DataFrame) -> list[str]:
        if self._spec is None:
            raise ValueError(f"{self._folder.path} was opened for reading")
        load_dir = f"data/{uuid.uuid4().hex}"
        df = conform_to_schema(df, self.schema)
        path = f"{self._folder.path}/{load_dir}"
        if self._spec.sparse:
            df = df.hint("rebalance")
        if self._spec.partitioning is None:
            df.write.parquet(path)
            return [load_dir]
        apply_default_settings(df.sparkSession, WRITE_SETTINGS)
        partition_col, partition_expr = self._spec.partitioning
        df.withColumn(partition_col, partition_expr(self._spark)).write.partitionBy(
            partition_col
        ).parquet(path)
        return self._parts(load_dir)

    def _commit(self, folders: list[str], progress: dict[str, Any]) -> None:
        progress = {**self.progress, **progress}
        commit = {
            "schema": self.schema.jsonValue(),
            "folders": folders,
            "progress": progress,
        }
        try:
            self._folder.create_text(_commit_path(self.version + 1), json.dumps(commit))
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self._folder.path} changed during the load"
            ) from error
        self.version, self._data, self.progress = self.version + 1, folders, progress


class Warehouse:
    """A directory of tables. `path` defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark, "warehouse")).rstrip("/")

    def open(self, spec: TableSpec) -> Table:
        """Open a table for writing. A new table is created by its first commit."""
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def table(self, name: str) -> Table:
        """Open an existing table for reading."""
        return Table(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read all rows of an existing table."""
        return self.table(name).read()

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return self._folder.has(f"{name}/{_commit_path(1)}")

    def names(self) -> list[str]:
        """List the names of the existing tables."""
        return [name for name in self._folder.list() if self.has(name)]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)
