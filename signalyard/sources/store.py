"""Partitioned Parquet tables with atomic partition replacement.

Overwriting a partition in place loses data if the job fails midway, and leaves no record of whether
a load was already merged. Instead, Spark writes each load to a new directory, and a small commit
file then lists the directories that make up the table and the loads that have been applied.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.session import (
    CONCURRENT_WRITER_CONF,
    temporary_conf_defaults,
    compute_num_partitions,
)
from signalyard.sources.files import HadoopFileSystem
from signalyard.sources.loads import LoadId

# Replaced directories are retained for this many further commits so that in-flight reads can finish.
RETAINED_COMMITS = 30

# Tiered compaction: this many same-level directories in a partition are merged into one at the next level.
FAN_IN = 8

# Maps each partition to the IDs of the writes that hold its data.
WritesByPartition = Mapping[str, Sequence[str]]


@dataclass
class _WriteTracker:
    """Tracks what this process has written to a store and since replaced. Nothing else is ever deleted."""

    lock: RLock = field(default_factory=RLock)
    commits: set[int] = field(default_factory=set)
    partitions_by_write: dict[str, set[str]] = field(default_factory=dict)
    replaced: deque[tuple[int, WritesByPartition]] = field(default_factory=deque)


_write_trackers: dict[str, _WriteTracker] = {}


class Store:
    """A table at `path` that supports concurrent readers and a single writer process at a time.

    Partitions are identified by their Hive-style path, e.g. `day=2024-01-10/slot=9`, with date, integer or
    simple string values. Files are sorted by `sort_by` so that filters on those columns can skip row groups.

    With `combine`, each write is a partial result with one row per key, and `combine` merges the rows of
    multiple writes. It is applied at read time (merge-on-read) to partitions that are not yet compacted.

    Spark sizes tasks by compressed bytes, which overloads them on highly compressible data. With `spread_by`,
    tasks that combine or sort are sized by row count instead. Rows in a partition with equal `spread_by` values
    go to the same task, so each such group must be small. With `combine`, the columns must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        spread_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.spread_by = list(spread_by)
        self.write_options = dict(write_options or {})
        self._combine = combine
        self._files = HadoopFileSystem(spark, path)
        self._run = _write_trackers.setdefault(path, _WriteTracker())
        self._last_seen = {"version": 0, "partitions": {}, "loads": {}}

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return self._current()["version"]

    def marks(self) -> dict[str, int]:
        """Return the marks: numeric metadata, such as a stream's current time, committed along with the data."""
        return dict(self._current().get("marks", {}))

    def mark(self, marks: Mapping[str, int]) -> None:
        """Update the marks in a metadata-only commit."""
        with self._run.lock:
            self._commit({}, {}, marks=marks)

    def partitions(self) -> list[str]:
        return sorted(self._writes())

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partitions that `rows` belong to."""
        partition_values = rows.select(*self.partition_by).distinct().collect()
        return {
            "/".join(f"{name}={row[name]}" for name in self.partition_by)
            for row in partition_values
        }

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories for the given partitions, or for the whole table."""
        return self._folders(self._writes(partitions))

    def has(self, load_id: LoadId) -> bool:
        return self._current()["loads"].get(load_id.writer, -1) >= load_id.sequence

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Other partitions are pruned before file listing."""
        selected = self._writes(partitions)
        unmerged = {
            name: writes
            for name, writes in selected.items()
            if self._combine and len(writes) > 1
        }
        merged_df = self._read(
            {name: writes for name, writes in selected.items() if name not in unmerged}
        )
        return (
            merged_df.unionByName(self._combined(self._read(unmerged)))
            if unmerged
            else merged_df
        )

    def write(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        replacing: Collection[str] = (),
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically drop the partitions in `replacing` and add `rows`. Already committed loads are skipped."""
        with self._run.lock:
            if not (load_id and self.has(load_id)):
                self._commit(
                    self._write_files(rows), self._writes(replacing), load_id, marks
                )

    def append(
        self,
        rows: DataFrame,
        load_id: LoadId,
        replacing: Collection[str] = (),
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Like `write`, but compacts a stream's many small loads `FAN_IN` at a time as they accumulate.

        After n loads, a partition has O(log n) directories and each row has been rewritten O(log n) times.
        """
        with self._run.lock:
            self.write(rows, load_id, replacing, marks)
            for level in count():
                level_writes = {
                    name: [w for w in writes if _get_compaction_level(w) == level]
                    for name, writes in self._writes().items()
                }
                if not self._rewrite(
                    {
                        name: writes
                        for name, writes in level_writes.items()
                        if len(writes) >= FAN_IN
                    }
                ):
                    break

    def replace(self, rows: DataFrame, marks: Mapping[str, int] | None = None) -> None:
        """Atomically replace the whole table with `rows`."""
        self.write(rows, replacing=self.partitions(), marks=marks)

    def overwrite(self, rows: DataFrame) -> None:
        """Atomically overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        with self._run.lock:
            new_writes = self._write_files(rows)
            self._commit(new_writes, self._writes(new_writes))

    def merge(self, updates_df: DataFrame, load_id: LoadId) -> None:
        """Upsert `updates_df`: write it, then compact only the partitions that have more than one write."""
        with self._run.lock:
            self.write(self.balanced(updates_df), load_id)
            self._rewrite(
                {
                    name: writes
                    for name, writes in self._writes().items()
                    if len(writes) > 1
                }
            )

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Rewrite each partition as a single directory of large, sorted files, unless it is already compacted."""
        with self._run.lock:
            selected = self._writes(partitions).items()
            self._rewrite(
                {
                    name: writes
                    for name, writes in selected
                    if len(writes) > 1 or not _get_compaction_level(writes[0])
                }
            )

    def balanced(
        self, rows: DataFrame, sizing_df: DataFrame | None = None
    ) -> DataFrame:
        """Repartition `rows` to produce few, evenly sized files, splitting large partitions across tasks.

        With `spread_by`, row counts come from `sizing_df` if given; it must have no fewer rows in any partition.
        """
        sizing_df = rows if sizing_df is None else sizing_df
        total_rows = sizing_df.count() if self.spread_by else 0
        if (num_tasks := compute_num_partitions(self.spark, total_rows)) == 1:
            return rows.hint("rebalance", *self.partition_by)
        # Give each partition a contiguous range of row offsets, then split the full range evenly across tasks.
        partition_key = F.struct(*self.partition_by).alias("_partition")
        counts_df = sizing_df.groupBy(partition_key).agg(F.count("*").alias("_rows"))
        offsets_df = counts_df.withColumn(
            "_end", F.sum("_rows").over(Window.orderBy("_partition"))
        )
        row_offset = F.col("_end") - 1 - F.pmod(F.xxhash64(*self.spread_by), "_rows")
        joined_df = rows.select("*", partition_key).join(
            F.broadcast(offsets_df), "_partition"
        )
        return joined_df.repartitionById(
            num_tasks, (row_offset * num_tasks / total_rows).cast("int")
        ).select(*rows.columns)

    def free_space(self, retained_commits: int = 0) -> None:
        """Vacuum replaced directories written by this process. Those from earlier runs are never deleted."""
        with self._run.lock:
            while len(self._run.replaced) > retained_commits:
                self._remove_own(*self._run.replaced.popleft())

    def unused_folders(self) -> list[str]:
        """Return the directories that the table no longer references. Only call this while no writer is active."""
        entries = self._files.names(f"{self.path}/data")
        writes = [
            name.removeprefix("write=") for name in entries if name.startswith("write=")
        ]
        existing_dirs = {
            self._folder(write_id, partition)
            for write_id in writes
            for partition in self._partitions_in(write_id)
        }
        return sorted(existing_dirs.difference(self.folders()))

    def _writes(self, partitions: Collection[str] | None = None) -> WritesByPartition:
        committed = self._current()["partitions"]
        return {
            name: writes
            for name, writes in committed.items()
            if partitions is None or name in partitions
        }

    def _read(self, selected: WritesByPartition) -> DataFrame:
        if not selected:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*self._folders(selected)).select(*self.schema.names)

    def _combined(self, rows: DataFrame) -> DataFrame:
        if (
            self.spread_by
            and (num_tasks := compute_num_partitions(self.spark, rows.count())) > 1
        ):
            num_tasks = max(num_tasks, self.spark.sparkContext.defaultParallelism)
            rows = rows.repartition(num_tasks, *self.partition_by, *self.spread_by)
        return self._combine(rows)

    def _rewrite(self, selected: WritesByPartition) -> bool:
        """Compact the selected writes into one directory per partition. Return False if none were selected."""
        if selected:
            existing_df = self._read(selected)
            rows = self._combined(existing_df) if self._combine else existing_df
            level = 1 + max(
                _get_compaction_level(write_id)
                for writes in selected.values()
                for write_id in writes
            )
            self._commit(
                self._write_files(self.balanced(rows, existing_df), level), selected
            )
        return bool(selected)

    def _write_files(self, rows: DataFrame, level: int = 0) -> WritesByPartition:
        """Write `rows` to a new directory, which is invisible to readers until committed."""
        write_id = f"{level}w{uuid4().hex}"
        typed_df = rows.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        if self.sort_by:
            typed_df = typed_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        with temporary_conf_defaults(typed_df.sparkSession, CONCURRENT_WRITER_CONF):
            typed_df.write.options(**self.write_options).partitionBy(
                *self.partition_by
            ).parquet(self._folder(write_id))
        new_writes = {
            partition: [write_id] for partition in self._partitions_in(write_id)
        }
        if new_writes:
            self._run.partitions_by_write[write_id] = set(new_writes)
        else:
            self._files.remove(self._folder(write_id))
        return new_writes

    def _commit(
        self,
        added: WritesByPartition,
        dropped: WritesByPartition,
        load_id: LoadId | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        snapshot = self._current()
        partitions = {name: list(writes) for name, writes in added.items()}
        for name, writes in snapshot["partitions"].items():
            if retained_writes := [
                write_id for write_id in writes if write_id not in dropped.get(name, ())
            ]:
                partitions[name] = retained_writes + partitions.get(name, [])
        commit = {
            "version": snapshot["version"] + 1,
            "partitions": partitions,
            "loads": snapshot["loads"]
            | ({load_id.writer: load_id.sequence} if load_id else {}),
            "marks": self.marks() | dict(marks or {}),
        }
        self._files.create_text(
            self._commit_file(commit["version"]), json.dumps(commit)
        )
        self._run.commits.add(commit["version"])
        self._run.replaced.append((snapshot["version"], dropped))
        self.free_space(RETAINED_COMMITS)

    def _remove_own(self, version: int, dropped: WritesByPartition) -> None:
        """Delete an old commit file and dropped directories, skipping any that this process did not create."""
        if version in self._run.commits:
            self._run.commits.remove(version)
            self._files.remove(self._commit_file(version))
        owned_writes = self._run.partitions_by_write
        for partition, writes in dropped.items():
            for write_id in owned_writes.keys() & writes:
                owned_writes[write_id].remove(partition)
                self._files.remove(
                    self._folder(write_id, partition if owned_writes[write_id] else "")
                )
                if not owned_writes[write_id]:
                    del owned_writes[write_id]

    def _partitions_in(self, write_id: str) -> list[str]:
        prefixes = [""]
        for _ in self.partition_by:
            prefixes = [
                f"{parent}{name}/"
                for parent in prefixes
                for name in self._files.names(self._folder(write_id, parent))
            ]
        return [partition.rstrip("/") for partition in prefixes]

    def _folders(self, selected: WritesByPartition) -> list[str]:
        return [
            self._folder(write_id, partition)
            for partition, writes in selected.items()
            for write_id in writes
        ]

    def _folder(self, write_id: str, partition: str = "") -> str:
        return f"{self.path}/data/write={write_id}/{partition}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _current(self) -> dict:
        latest_commit_file = self._files.last_name(
            f"{self.path}/commits", "[0-9]*.json"
        )
        if (
            latest_commit_file
            and int(latest_commit_file.removesuffix(".json"))
            != self._last_seen["version"]
        ):
            self._last_seen = json.loads(
                self._files.read_text(f"{self.path}/commits/{latest_commit_file}")
            )
        return self._last_seen


def _get_compaction_level(write_id: str) -> int:
    """Return the compaction level encoded in a write ID (0 if never compacted)."""
    return int(write_id.partition("w")[0] or 0)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole store at `path` with `rows`, replacing any earlier run's output, and read it back."""
    store = Store(rows.sparkSession, path, rows.schema, partition_by)
    store.replace(rows)
    return store.read()
