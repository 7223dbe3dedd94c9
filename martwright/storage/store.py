"""Atomic, versioned storage for Parquet tables, so that a failed job never corrupts them.

A refresh reads the same tables it writes, so overwriting in place would destroy its input. Every
write goes to a new directory instead, and a small numbered JSON commit file, written last, lists
the directories that make up each table. Directories not listed in a commit file are never read.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from martwright.storage.folders import HadoopPath, zstd_writer, unique_name
from martwright.storage.tables import Table

SALT_COLUMN = "_lot"

_PARTITION_COLUMN = "part"
_NUM_SALT_BUCKETS = 8
# Increment whenever a table's partitioning changes, or partition pruning would miss existing rows.
_LAYOUT_VERSION = 2

Position = int | str


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer has already committed a change to the same table."""


class Segment(NamedTuple):
    """A data directory, relative to the store root, and the partition it belongs to."""

    path: str
    partition: int = 0


class Store:
    """A snapshot of the tables in a directory, as of when the store was opened or last committed.

    Pass an earlier `version` to read the tables and deltas as of that commit (time travel). Jobs
    and threads can share a store as long as they write to different tables.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, store_dir)
        self._commits = self.root / "commits"
        self._turn = Lock()
        self.version = 0
        self._tables: dict[str, list[Segment]] = {}
        self._progress: dict[str, Position] = {}
        if version := self._newest_version() if version is None else version:
            self._load(_commit_file_name(version))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, as commit numbers have no gaps."""

        def is_missing(version: int) -> bool:
            return not (self._commits / _commit_file_name(version)).exists()

        if is_missing(1):
            # The store is new, or its oldest commits have been archived.
            return max(
                (int(name.partition(".")[0]) for name in self._commits.names()),
                default=0,
            )
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _load(self, file_name: str) -> None:
        commit = json.loads((self._commits / file_name).read_text())
        if commit.get("layout") != _LAYOUT_VERSION:
            raise ValueError(
                f"{self.root.path} has another release's layout; load a new store"
            )
        self._tables = {
            name: [Segment(*entry) for entry in entries]
            for name, entries in commit["tables"].items()
        }
        self.version, self._progress = commit["version"], commit["progress"]

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been committed, even if it is empty."""
        return table.name in self._tables

    def paths(self, name: str, partitions: Collection[int] | None = None) -> list[str]:
        """Return a table's current data directories, optionally only for the given partitions."""
        return [
            (self.root / segment.path).path
            for segment in self._tables.get(name, [])
            if partitions is None or segment.partition in partitions
        ]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, empty if it is missing. Later commits do not affect it."""
        paths = self.paths(table.name, partitions)
        return _read_parquet(self.spark, table, paths)

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the rows that were written or rewritten after the given version."""
        old_paths = set(Store(self.spark, self.root.path, version).paths(table.name))
        return _read_parquet(
            self.spark, table, [p for p in self.paths(table.name) if p not in old_paths]
        )

    def progress(self, writer_id: str) -> Position | None:
        """Return the last position committed by `writer_id`, if any."""
        return self._progress.get(writer_id)

    def has_applied(self, writer_id: str, position: Position) -> bool:
        """Return whether `writer_id` has committed this position. Raise if it is already past it."""
        last_position = self.progress(writer_id)
        if last_position is not None and position < last_position:
            raise ValueError(
                f"{writer_id} is already at {last_position} and cannot go back to {position}"
            )
        return position == last_position

    @contextmanager
    def commit(self) -> Iterator[PendingChanges]:
        """Stage changes and commit them atomically, unless the block raises."""
        base_tables = self._tables
        changes = PendingChanges(self.root, base_tables)
        yield changes
        with self._turn:
            committed = False
            while not committed:
                if conflicts := [
                    n
                    for n in changes.tables
                    if self._tables.get(n) != base_tables.get(n)
                ]:
                    raise WriteConflict(
                        f"changed by another writer: {', '.join(conflicts)}"
                    )
                commit = {
                    "layout": _LAYOUT_VERSION,
                    "version": self.version + 1,
                    "progress": self._progress | changes.progress,
                    "tables": self._tables | changes.tables,
                }
                file_name = _commit_file_name(self.version + 1)
                committed = self._commits.publish_text(file_name, json.dumps(commit))
                self._load(file_name)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in a single commit and return it as read back from storage."""
        with self.commit() as changes:
            changes.replace(table, df)
        return self.read(table)

    def compact(self, table: Table) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        df = self.read(table)
        df = rebalance_for_write(table, df) if table.partition else df.hint("rebalance")
        with self.commit() as changes:
            changes.replace(table, df, arranged=True)

    def forget(self, table: Table, version: int) -> None:
        """Truncate a change log by dropping the segments it already had at the given version."""
        old_segments = set(
            Store(self.spark, self.root.path, version)._tables.get(table.name, [])
        )
        with self.commit() as changes:
            changes.tables[table.name] = [
                s for s in self._tables[table.name] if s not in old_segments
            ]

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions of the table that the rows of `df` map to."""
        return self.read(
            table, collect_partition_ids(table, df) if self.paths(table.name) else []
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete once no job is running."""
        referenced = {
            "/".join(s.path.split("/")[:2])
            for segments in self._tables.values()
            for s in segments
        }
        on_disk = (
            f"{name}/{entry}"
            for name in self._tables
            for entry in (self.root / name).names()
        )
        return [(self.root / path).path for path in on_disk if path not in referenced]


class PendingChanges:
    """Staged writes that are on disk but not visible to readers until committed."""

    def __init__(
        self, root: HadoopPath, base_tables: Mapping[str, list[Segment]]
    ) -> None:
        self._root = root
        self._stored = base_tables
        self.tables: dict[str, list[Segment]] = {}
        self.progress: dict[str, Position] = {}

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        as_delta: bool = False,
        arranged: bool = False,
    ) -> DataFrame:
        """Append rows without rewriting existing data, and return them as written.

        With `as_delta`, the same files also become the table's delta and are added to its change
        log, which keeps all three consistent. Set `arranged` if the rows are already clustered by
        partition, as they are after `rebalance_for_write` or when read directly from a stored table.
        """
        if table.partition is None and self._segments(table):
            # Comparing against the full history leaves few rows spread over many tasks.
            df = df.hint("rebalance")
        segments = self._write(table, df, arranged)
        self.tables[table.name] = self._segments(table) + segments
        if as_delta:
            self._announce(table, segments)
        return self._written(table, segments)

    def journal(self, table: Table, added_df: DataFrame, removed_df: DataFrame) -> None:
        """Log the rows added and removed by this commit's `replace`. `added_df` becomes the delta."""
        self._announce(table, self._write(table.added, added_df))
        self.append(table.removed, removed_df)

    def read(self, table: Table) -> DataFrame:
        """Read the table with these uncommitted changes applied."""
        return self._written(table, self._segments(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        *,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, and return the rows as written."""
        segments = self._write(table, df, arranged)
        retained_segments = []
        if partitions is not None:
            if unexpected_partitions := {
                segment.partition for segment in segments
            } - set(partitions):
                raise ValueError(
                    f"{table.name}: got rows for other partitions, {unexpected_partitions}"
                )
            retained_segments = [
                s for s in self._segments(table) if s.partition not in partitions
            ]
        self.tables[table.name] = retained_segments + segments
        return self._written(table, segments)

    def mirror(self, target: Table, source: Table) -> None:
        """Make `target` a shallow clone that references the same files as `source`."""
        self.tables[target.name] = self._segments(source)

    def replace_folder(self, name: str, save: Callable[[str], None]) -> None:
        """Stage an artifact that writes its own files, such as a fitted model."""
        path = f"{name}/{unique_name('files')}"
        save((self._root / path).path)
        self.tables[name] = [Segment(path)]

    def record(self, writer_id: str, position: Position) -> None:
        """Record the position of `writer_id` so that a replay of this step can be skipped."""
        self.progress[writer_id] = position

    def _announce(self, table: Table, segments: list[Segment]) -> None:
        self.tables[table.delta.name] = segments
        self.tables[table.added.name] = self._segments(table.added) + segments

    def _segments(self, table: Table) -> list[Segment]:
        return self.tables.get(table.name, self._stored.get(table.name, []))

    def _written(self, table: Table, segments: list[Segment]) -> DataFrame:
        paths = [(self._root / segment.path).path for segment in segments]
        return _read_parquet(self._root.spark, table, paths)

    def _write(
        self, table: Table, df: DataFrame, arranged: bool = False
    ) -> list[Segment]:
        path = f"{table.name}/{unique_name('rows')}"
        output_dir = self._root / path
        df = table.conform(df)
        if table.partition is None:
            zstd_writer(df).parquet(output_dir.path)
            return [Segment(path)]
        skip_shuffle = arranged or table.few_partitions
        df = (
            _with_partition_column(table, df)
            if skip_shuffle
            else rebalance_for_write(table, df)
        )
        zstd_writer(df).partitionBy(_PARTITION_COLUMN).parquet(output_dir.path)
        return [
            Segment(f"{path}/{name}", int(name.split("=")[1]))
            for name in output_dir.names()
        ]


def _with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumn(_PARTITION_COLUMN, expr(table.partition))


def rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by table partition so that tasks do not each write a small file per partition.

    Adaptive query execution splits a large partition across as many tasks as it needs.
    """
    return _with_partition_column(table, df).hint("rebalance", _PARTITION_COLUMN)


def repartition_by_key(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Repartition by table partition and a hash of `key`, so all rows of a key share a task.

    An alternative to `rebalance_for_write` for tables with many id partitions. A subsequent
    `distinct` that includes the added `SALT_COLUMN` needs no extra shuffle.
    """
    salt = expr(table.partition) * _NUM_SALT_BUCKETS + pmod(
        xxhash64(key), lit(_NUM_SALT_BUCKETS)
    )
    return df.withColumn(SALT_COLUMN, salt).repartition(SALT_COLUMN)


def collect_partition_ids(table: Table, df: DataFrame) -> set[int]:
    """Collect the small set of partition ids in `df`. An unpartitioned table uses partition 0."""
    return {
        row[0] for row in df.selectExpr(table.partition or "0").distinct().collect()
    }


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _read_parquet(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(table.schema).parquet(*paths) if paths else table.empty(spark)
    )
