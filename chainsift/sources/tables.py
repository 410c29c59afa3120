"""Parquet tables that are safe to write from jobs that may be rerun or interrupted.

Each table expects one writer at a time. A table that was never written reads as empty.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import array, coalesce, col, explode, struct
from pyspark.sql.types import StructType

from chainsift.operators.skew import semi_join_stored, anti_join_stored
from chainsift.session import checkpoint
from chainsift.sources.folders import Folder, TempFolder
from chainsift.sources.inputs import STRICT_READ_OPTIONS, create_empty_df


class Table:
    """A folder of Parquet files with a declared schema."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.spark = folder.spark
        self._declaration = schema

    @cached_property
    def schema(self) -> StructType:
        """The table schema, parsed from its DDL string."""
        return StructType.fromDDL(self._declaration)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _load(self, folders: Iterable[Folder], **options: str) -> DataFrame:
        paths = [folder.path for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            **STRICT_READ_OPTIONS, **options
        )
        return reader.parquet(*paths).select(*self.schema.names)


class SnapshotTable(Table):
    """A table stored as versioned full snapshots.

    Every write creates a new numbered version, and readers use the latest complete one. A write can therefore
    be derived from the table itself, and an interrupted write leaves the previous version intact.
    """

    def version(self) -> int | None:
        """Return the latest complete version number, or None if there is none."""
        return next(
            (
                version
                for version in reversed(self._numbers())
                if self._version(version).is_complete()
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read the latest complete snapshot."""
        version = self.version()
        return self._load([] if version is None else [self._version(version)])

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a new snapshot."""
        self._version(max(self._numbers(), default=0) + 1).write_rows(self._conform(df))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows with new keys and replace rows with existing keys. `df` must be unique by key."""
        df = self._conform(df)
        if self.version() is not None:
            df = checkpoint(df)
            df = df.unionByName(self.read().join(df, list(keys), "left_anti"))
        self.replace(df)

    def _numbers(self) -> list[int]:
        return [int(version) for version in self.folder.children("version-")]

    def _version(self, version: int) -> Folder:
        return self.folder / f"version-{version:08d}"


class DatePartitionedTable(Table):
    """A table with Hive-style date partitions. A write touches only the affected partitions."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        day: str = "block_date",
        sort_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema)
        self.day = day
        self._sort_by = sort_by
        self._journal = folder / "_journal"

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for `days`. Files in other partitions are never listed.

        Partitions left pending by an interrupted merge are read from its journal entry.
        """
        entry = self._unfinished_entry()
        if days is None and entry is None:
            return self._load([self.folder] if self.folder.exists() else [])
        requested_days = set(self.days() if days is None else days)
        pending_days = requested_days & self._days_of(entry)
        committed_days = sorted(
            requested_days.intersection(self._day_folders()) - pending_days
        )
        df = self._load(
            map(self._day_folder, committed_days), basePath=self.folder.path
        )
        return (
            df.union(
                self._load([entry / "rows"]).filter(col(self.day).isin(pending_days))
            )
            if pending_days
            else df
        )

    def days(self) -> list[date]:
        """Return the sorted dates of all partitions ever written."""
        return sorted(
            self._days_of(self._unfinished_entry()).union(self._day_folders())
        )

    def last_day(self) -> date | None:
        """Return the date of the latest non-empty partition."""
        return next(
            (day for day in reversed(self.days()) if not self.read([day]).isEmpty()),
            None,
        )

    def days_in(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in `df`."""
        return [row[0] for row in df.select(self.day).distinct().collect()]

    def replace_days(
        self, df: DataFrame, target_days: Sequence[date] = (), *, dealt: bool = False
    ) -> None:
        """Overwrite every date partition present in `df`.

        `target_days` lists all dates that `df` was computed for; any that now have no rows are truncated. It is
        required if `df` is derived from this table. Set `dealt` to skip the shuffle if `df` is already partitioned by date.
        """
        self._finish_stopped_merge()
        if target_days and self.folder.exists():
            self._rewrite(self._conform(df), target_days)
        else:
            self._overwrite(df, dealt)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose key is not yet in the table. `df` must be unique by key."""
        self._finish_stopped_merge()
        self.insert(
            anti_join_stored(df, self.read(), keys) if self.folder.exists() else df
        )

    def insert(self, df: DataFrame) -> None:
        """Append rows that are known to be new, without reading the table."""
        self._finish_stopped_merge()
        # Jobs stage files under attempt 0 by default. A random attempt ID avoids committing a killed job's files.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbits(30) + 1
        }
        self._writer(df).mode("append").options(**attempt_options).parquet(
            self.folder.path
        )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replaces: Callable[[Column, Column], Column],
    ) -> None:
        """Upsert `df`, updating an existing row only where `replaces(incoming, existing)` is true.

        `df` must be unique by key. Only partitions with changes are rewritten.
        """
        self._finish_stopped_merge()
        if not self.folder.exists():
            self._overwrite(df)
            return

        df = checkpoint(self._conform(df))
        existing_df = semi_join_stored(self.read(), df, keys).select(
            *keys, struct("*").alias("stored")
        )
        incoming = struct(*df.columns)
        existing = col("stored")
        changes_df = checkpoint(
            df.join(existing_df, list(keys), "left")
            .filter(existing[self.day].isNull() | replaces(incoming, existing))
            .select(
                *df.columns, coalesce(existing[self.day], self.day).alias("_day_left")
            )
        )
        affected_days = self.days_in(
            changes_df.select(explode(array(self.day, "_day_left")).alias(self.day))
        )
        if affected_days:
            unchanged_df = self.read(affected_days).join(
                changes_df, list(keys), "left_anti"
            )
            self._rewrite(
                unchanged_df.unionByName(changes_df.drop("_day_left")), affected_days
            )

    def _rewrite(self, df: DataFrame, days: Sequence[date]) -> None:
        """Replace the partitions for `days` with `df`, which may be derived from this table.

        Spark replaces a partition in two steps, and a failure between them would lose its data. The new
        data is therefore written to a journal entry first, which the next writer can replay.
        """
        entry = TempFolder(self._journal)
        (entry / "rows").write_rows(df)
        entry.write_json("days.json", [day.isoformat() for day in days])
        self._apply(entry)
        entry.remove()

    def _finish_stopped_merge(self) -> None:
        if entry := self._unfinished_entry():
            self._apply(entry)

    def _unfinished_entry(self) -> Folder | None:
        """Return the unapplied journal entry, if any. Every writer replays it first, so there is at most one."""
        entries = (self._journal / name for name in self._journal.children())
        return next(
            (
                e
                for e in entries
                if (e / "days.json").exists() and not (e / "applied.json").exists()
            ),
            None,
        )

    def _days_of(self, entry: Folder | None) -> set[date]:
        return (
            set(map(date.fromisoformat, entry.read_json("days.json")))
            if entry
            else set()
        )

    def _day_folders(self) -> list[date]:
        return [date.fromisoformat(day) for day in self.folder.children(f"{self.day}=")]

    def _apply(self, entry: Folder) -> None:
        df = self._load([entry / "rows"])
        self._overwrite(df)
        for empty_day in self._days_of(entry) - set(self.days_in(df)):
            self._day_folder(empty_day).write_rows(
                df.drop(self.day).limit(0), mode="overwrite"
            )
        entry.write_json("applied.json", True)

    def _day_folder(self, day: date) -> Folder:
        return self.folder / f"{self.day}={day.isoformat()}"

    def _overwrite(self, df: DataFrame, dealt: bool = False) -> None:
        writer = self._writer(df, dealt)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path
        )

    def _writer(self, df: DataFrame, dealt: bool = False) -> DataFrameWriter:
        df = self._conform(df)
        # Rebalancing writes a small date partition as one file and lets AQE split a large one.
        partitioned_df = df if dealt else df.hint("rebalance", self.day)
        return partitioned_df.sortWithinPartitions(
            self.day, *self._sort_by
        ).write.partitionBy(self.day)
