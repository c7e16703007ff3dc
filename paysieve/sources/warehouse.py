"""Parquet tables with atomic multi-table transactions.

Spark writes every change to new directories called segments: one per write, or one per write and day for a
date-partitioned table. A versioned commit file lists the segments that make up each table. Readers therefore see only
complete commits, and a failed job needs no rollback. Concurrent jobs require storage with atomic directory renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import day_of, timestamp_literal, utc_now
from paysieve.plans.scratch import scratch_folder
from paysieve.sources.filesystem import FileSystem
from paysieve.sources.tables import DataFolder, Table, TableSource

# Metadata columns: a row's segment and partition date, plus the commit version and tombstone flag of an upserted row.
_SEGMENT = "stored_segment"
_DAY = "stored_day"
_VERSION = "stored_version"
_TOMBSTONE = "stored_removed"
_METADATA_COLUMNS = (_SEGMENT, _DAY, _VERSION, _TOMBSTONE)
# Spark's partition name for a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tables are sorted to enable data skipping. A page is the smallest unit Parquet reads, so keep pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


class ConflictError(RuntimeError):
    """A concurrent job modified data that this transaction replaces. Nothing was committed; retry the job."""


class Segment(NamedTuple):
    """A Parquet directory under the warehouse root or, if `size` is None, newline-separated external paths."""

    path: str
    size: int | None = None

    @property
    def is_attached(self) -> bool:
        """Whether the files are external rather than managed by the warehouse."""
        return self.size is None

    @property
    def day(self) -> date | None:
        """The partition date, or None if the segment is external or has no date."""
        match = (
            None
            if self.is_attached
            else re.search(rf"/{_DAY}=(\d{{4}}-\d\d-\d\d)\Z", self.path)
        )
        return match and date.fromisoformat(match[1])


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open the latest warehouse snapshot at `location`, falling back to the `<table>.parquet` files there."""
    snapshot = Warehouse(spark, location).snapshot()
    return snapshot if snapshot.version else DataFolder(spark, location)


class Warehouse(TableSource):
    """The tables under one root directory. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._known_version = 0
        self._own: dict[Segment, Table] = {}

    @classmethod
    def working_copy(cls, source: TableSource, *tables: Table) -> Warehouse:
        """Create a warehouse in the scratch area, initialized with `tables` from `source`."""
        warehouse = cls(source.spark, scratch_folder(source.spark, "warehouse"))
        warehouse.attach(source, *tables)
        return warehouse

    def attach(self, source: TableSource, *tables: Table) -> None:
        """Initialize tables by referencing the files in `source`, which are never copied or modified."""
        with self.transaction() as txn:
            for table in tables:
                txn.attach(table, source.paths(table))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def paths(self, table: Table) -> list[str]:
        return self.snapshot().paths(table)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at `version`, which defaults to the latest commit."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        commit = json.loads(
            self.files.read_text(f"{self.commit_folder(version)}/commit.json")
        )
        tables = {
            name: [Segment(*entry) for entry in entries]
            for name, entries in commit["tables"].items()
        }
        return Snapshot(self, version, tables, commit["marks"])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Read from one snapshot and commit all writes when the block exits without an error."""
        txn = Transaction(self.snapshot())
        yield txn
        while txn.has_changes and not self._publish(txn.applied_to(self.snapshot())):
            pass
        self._own.update(txn.written)

    def own_segments(self) -> dict[Segment, Table]:
        """Return the segments written and committed through this instance that are still on disk."""
        return self._own.copy()

    def free(self, segment: Segment) -> None:
        """Delete a segment listed in `own_segments`. It must no longer have any readers."""
        table = self._own.pop(segment)
        segment_dir = f"{self.root}/{segment.path}"
        self.files.remove(segment_dir)
        if table.dated_by and not self.files.names(
            parent_dir := segment_dir.rpartition("/")[0]
        ):
            self.files.remove(parent_dir)

    def versions(self) -> list[int]:
        """List the retained commit versions, oldest first."""
        return list(map(int, self.files.names(f"{self.root}/_commits")))

    def commit_folder(self, version: int) -> str:
        """Return the commit directory for `version`."""
        return f"{self.root}/_commits/{version:012d}"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are consecutive, so probing from a known one avoids a directory listing."""
        version = self._known_version
        if not self.files.exists(self.commit_folder(version)):
            version = max(self.versions(), default=0)
        while self.files.exists(self.commit_folder(version + 1)):
            version += 1
        self._known_version = version
        return version

    def _publish(self, snapshot: Snapshot) -> bool:
        """Try to commit the snapshot and return whether it succeeded. The first rename to a given version wins."""
        writer_id = uuid.uuid4().hex
        commit_json = json.dumps(
            {"writer": writer_id, "tables": snapshot.tables, "marks": snapshot.marks}
        )
        staging_dir = f"{self.root}/_commits/_draft-{writer_id}"
        commit_dir = self.commit_folder(snapshot.version)
        self.files.write_text(f"{staging_dir}/commit.json", commit_json)
        self.files.rename(staging_dir, commit_dir)
        return self.files.read_text(f"{commit_dir}/commit.json") == commit_json


class Snapshot(TableSource):
    """The tables and job progress markers (`marks`) as of one commit."""

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        tables: dict[str, list[Segment]],
        marks: dict[str, Any],
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.tables = tables
        self.marks = marks

    def segments(
        self, table: Table, start: date = date.min, end: date = date.max
    ) -> list[Segment]:
        """List a table's segments, pruned to those that may contain rows from `start` to `end`, inclusive."""
        segments = self.tables.get(table.name, [])
        if (start, end) == (date.min, date.max):
            return segments
        return [
            segment
            for segment in segments
            if segment.is_attached or (segment.day and start <= segment.day <= end)
        ]

    def paths(self, table: Table) -> list[str]:
        return self._paths(self.segments(table))

    def read(
        self, table: Table, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read a table. For a date-partitioned table, the inclusive bounds prune partitions and filter rows."""
        date_range = (since or datetime.min).date(), (until or datetime.max).date()
        df = self.read_segments(table, self.segments(table, *date_range))
        if since is not None:
            df = df.filter(F.col(table.dated_by) >= timestamp_literal(since))
        if until is not None:
            df = df.filter(F.col(table.dated_by) <= timestamp_literal(until))
        return df

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the given date partitions of a table, plus any segments with no partition date."""
        partition_days = {None, *days}
        return self.read_segments(
            table,
            [
                segment
                for segment in self.segments(table)
                if segment.day in partition_days
            ],
        )

    def read_segments(self, table: Table, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments of a table, excluding tombstones and metadata columns."""
        df = self._scan(table, segments)
        return (
            df.filter(~F.col(_TOMBSTONE).eqNullSafe(True)) if table.key else df
        ).drop(*_METADATA_COLUMNS)

    def per_segment(
        self,
        table: Table,
        segments: Sequence[Segment],
        condition: Column,
        aggregate: Column,
    ) -> dict[Segment, Any]:
        """Aggregate the rows matching `condition` by segment. Segments with no matching rows are omitted."""
        segments_by_path = {segment.path: segment for segment in segments}
        aggregated = (
            self._scan(table, segments)
            .filter(condition)
            .groupBy(_SEGMENT)
            .agg(aggregate)
        )
        return {segments_by_path[path]: value for path, value in aggregated.collect()}

    def _paths(self, segments: Sequence[Segment]) -> list[str]:
        locations = (
            seg.path if seg.is_attached else f"{self.warehouse.root}/{seg.path}"
            for seg in segments
        )
        return [path for location in locations for path in location.split("\n")]

    def _scan(self, table: Table, segments: Sequence[Segment]) -> DataFrame:
        """Read segments with their metadata columns, deduplicating a keyed table to the latest row per key."""
        metadata_types = (
            {_VERSION: "bigint", _TOMBSTONE: "boolean"} if table.key else {}
        )
        df = self._load(table, segments, table.types | metadata_types)
        if not table.key or len(segments) < 2:
            return df
        values = F.struct(*(name for name in df.columns if name not in table.key))
        latest = df.groupBy(*table.key).agg(F.max_by(values, _VERSION).alias("latest"))
        return latest.select(*table.key, "latest.*").select(*df.columns)

    def _load(
        self, table: Table, segments: Sequence[Segment], types: dict[str, str]
    ) -> DataFrame:
        """Load and union segments. Managed segments are read in one scan, as partitions of the table directory."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        dfs = [
            self.spark.read.schema(schema)
            .parquet(*self._paths([segment]))
            .withColumn(_SEGMENT, F.lit(segment.path))
            for segment in segments
            if segment.is_attached
        ]
        if not segments:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in (types | {_SEGMENT: "string"}).items()
            )
            dfs = [self.spark.range(0).selectExpr(*null_exprs).limit(0)]
        if table.dated_by:
            dfs = [df.withColumn(_DAY, day_of(table.dated_by)) for df in dfs]
            schema += f", {_DAY} date"
        if managed_paths := self._paths(
            [segment for segment in segments if not segment.is_attached]
        ):
            reader = self.spark.read.schema(f"{schema}, part string")
            managed_df = reader.option(
                "basePath", f"{self.warehouse.root}/{table.name}"
            ).parquet(*managed_paths)
            path_expr = f"'{table.name}/part=' || part"
            if table.dated_by:
                path_expr += (
                    f" || '/{_DAY}=' || coalesce(string({_DAY}), '{_NULL_PARTITION}')"
                )
            dfs.append(managed_df.withColumn(_SEGMENT, F.expr(path_expr)).drop("part"))
        return reduce(DataFrame.unionByName, dfs)


class Transaction(Snapshot):
    """A snapshot with pending writes, which are not visible to its own reads.

    Each write returns its rows as read back from the new files. Missing columns are stored as null. Extra columns
    outside the table's schema are included in that result, but are not visible to readers of the table.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.warehouse, base.version, base.tables, base.marks)
        self.began_at = utc_now()
        self._added: dict[Table, list[Segment]] = defaultdict(list)
        self._dropped: dict[Table, set[Segment]] = defaultdict(set)
        self._exclusive: set[Table] = set()
        self._new_marks: dict[str, Any] = {}

    @property
    def written(self) -> dict[Segment, Table]:
        """The newly written segments, mapped to their tables."""
        return {
            segment: table
            for table, added in self._added.items()
            for segment in added
            if not segment.is_attached
        }

    @property
    def has_changes(self) -> bool:
        """Whether there is anything to commit."""
        return bool(self._added or self._dropped or self._new_marks)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        df = table.conform(df)
        path = f"{table.name}/part={uuid.uuid4().hex}"
        out_dir = f"{self.warehouse.root}/{path}"
        fs = self.warehouse.files
        if table.dated_by:
            by_day = df.withColumn(_DAY, day_of(table.dated_by)).sortWithinPartitions(
                _DAY, *table.sorted_by
            )
            by_day.write.options(
                **(_SMALL_PAGE_OPTIONS if table.sorted_by else {})
            ).partitionBy(_DAY).parquet(out_dir)
            segments = [
                Segment(f"{path}/{day}", fs.size(f"{out_dir}/{day}"))
                for day in fs.names(out_dir)
            ]
            if not segments:
                fs.remove(out_dir)
        else:
            df.write.parquet(out_dir)
            segments = [Segment(path, fs.size(out_dir))]
        self._added[table] += segments
        return self._load(table, segments, dict(df.dtypes)).drop(*_METADATA_COLUMNS)

    def upsert(
        self, table: Table, df: DataFrame, remove: Column | bool = False
    ) -> DataFrame:
        """Upsert rows by key, or delete them where `remove` is true. `df` must have at most one row per key."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        changes = table.conform(df).select(
            *table.columns, F.lit(remove).alias(_TOMBSTONE)
        )
        return self.append(
            table, changes.withColumn(_VERSION, F.lit(self.version + 1).cast("bigint"))
        )

    def discard(self, table: Table) -> None:
        """Remove this snapshot's rows from a table, preserving concurrent appends."""
        self._dropped[table].update(self.segments(table))

    def rewrite(
        self, table: Table, df: DataFrame, segments: Sequence[Segment] | None = None
    ) -> DataFrame:
        """Replace `segments` with `df`. Defaults to all of the table's segments in this snapshot."""
        self._dropped[table].update(
            self.segments(table) if segments is None else segments
        )
        return self.append(table, rebalance_for_write(table, df))

    def truncate(self, table: Table) -> None:
        """Remove all rows from a table. Any concurrent change to it causes a conflict."""
        self.discard(table)
        self._exclusive.add(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`."""
        self.truncate(table)
        return self.append(table, df)

    def delete(
        self, table: Table, condition: Column, among: Sequence[Segment] | None = None
    ) -> int:
        """Delete the rows matching `condition` and return the number deleted.

        Only segments with matching rows are rewritten. If `among` is given, only those segments are scanned.
        """
        if table.key:
            raise ValueError(f"rows of {table.name} are removed by an upsert")
        counts = self.per_segment(
            table,
            self.segments(table) if among is None else among,
            condition,
            F.count("*"),
        )
        if counts:
            self.merge_segments(table, list(counts), keep=~condition.eqNullSafe(True))
        return sum(counts.values())

    def merge_segments(
        self, table: Table, segments: Sequence[Segment], keep: Column | bool = True
    ) -> None:
        """Compact segments into one per day, retaining only the rows matching `keep`."""
        self.rewrite(
            table,
            self._scan(table, segments).filter(F.lit(keep)).drop(_SEGMENT, _DAY),
            segments,
        )

    def attach(self, table: Table, paths: Sequence[str]) -> None:
        """Replace a table's contents with references to existing Parquet data, without copying it."""
        self.truncate(table)
        absolute_paths = []
        for path in paths:
            fs = FileSystem(self.spark, path)
            if not fs.exists(path):
                raise FileNotFoundError(f"no table at {path}")
            absolute_paths.append(fs.absolute(path))
        if absolute_paths:
            self._added[table].append(Segment("\n".join(absolute_paths)))

    def mark(self, name: str, value: Any) -> None:
        """Set a JSON marker to commit with the writes. A concurrent change to the same marker causes a conflict."""
        self._new_marks[name] = value

    def applied_to(self, latest: Snapshot) -> Snapshot:
        """Return the snapshot produced by applying this transaction to `latest`, or raise `ConflictError`."""
        conflicts = [
            name
            for name in self._new_marks
            if latest.marks.get(name) != self.marks.get(name)
        ]
        conflicts += [
            table.name
            for table in self._exclusive
            if latest.segments(table) != self.segments(table)
        ]
        conflicts += [
            table.name
            for table, old in self._dropped.items()
            if not old <= set(latest.segments(table))
        ]
        if conflicts:
            raise ConflictError(
                f"changed by another job: {', '.join(sorted(set(conflicts)))}"
            )
        tables = dict(latest.tables)
        for table in self._added.keys() | self._dropped.keys():
            retained = [
                segment
                for segment in latest.segments(table)
                if segment not in self._dropped.get(table, ())
            ]
            tables[table.name] = retained + self._added.get(table, [])
        return Snapshot(
            self.warehouse, latest.version + 1, tables, latest.marks | self._new_marks
        )


def rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance partitions to produce evenly sized files. Spark splits a skewed day across several tasks."""
    if not table.dated_by:
        return df.hint("rebalance")
    return (
        df.withColumn(_DAY, day_of(table.dated_by)).hint("rebalance", _DAY).drop(_DAY)
    )
