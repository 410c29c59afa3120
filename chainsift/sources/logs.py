"""Streaming sink tables, stored as one directory per micro-batch.

Spark may replay a micro-batch after a restart. Completed batches are skipped, and partially written
ones are ignored by readers and overwritten on retry, which gives exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from chainsift.operators.rows import last_per_key
from chainsift.operators.skew import semi_join_stored
from chainsift.session import checkpoint
from chainsift.sources.folders import Folder
from chainsift.sources.tables import DatePartitionedTable, Table

# Small pages without dictionary encoding allow efficient point lookups through Parquet's page index.
_SEEKABLE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 32 << 20,
}
# A point lookup costs about as much as scanning this many bytes. The number of keys per scan is capped.
_BYTES_PER_FETCH = 32 << 10
_MOST_FETCHES, _FETCHES_PER_SCAN = 5_000, 250


class BatchLog(Table):
    """An append-only table of micro-batches."""

    def batches(self) -> list[int]:
        """Return the IDs of the completed batches. Batches are written in order, so only the last can be partial."""
        batch_ids = [int(suffix) for suffix in self.folder.children("batch-")]
        return batch_ids if not batch_ids or self.has(batch_ids[-1]) else batch_ids[:-1]

    def next_batch(self) -> int:
        """Return the ID that follows the last completed batch."""
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was fully written."""
        return self._batch(batch_id).is_complete()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is already complete."""
        if not self.has(batch_id):
            self.replace_batch(df, batch_id)

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from a previous attempt."""
        self._batch(batch_id).write_rows(self._conform(df), mode="overwrite")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all completed batches, or only those with an ID less than `before`."""
        return self.read_batches(
            [
                batch_id
                for batch_id in self.batches()
                if before is None or batch_id < before
            ]
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given completed batches."""
        return self._load(map(self._batch, batch_ids))

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch-{batch_id:010d}"


class UpsertLog(BatchLog):
    """A table with one current row per key, into which each micro-batch upserts its changed rows.

    By default, every 8th batch also compacts the previous 7, every 64th the previous 63, and so on. This keeps
    read and write amplification low regardless of how long the stream runs. Rows are sorted by key hash, so
    that the keys of a small batch can be looked up in a large table without a full scan.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], fold_every: int = 8
    ):
        super().__init__(folder, f"{schema}, batch_id bigint, key_hash bigint")
        self.keys = list(keys)
        self.fold_every = fold_every

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must be unique by key, and compact earlier batches when due."""
        df = self._conform(
            df.withColumns({"batch_id": lit(batch_id), "key_hash": self._key_hash()})
        )
        if ids_to_compact := [
            prior_id
            for prior_id in self._needed_before(batch_id)
            if prior_id >= self._oldest_in(batch_id)
        ]:
            df = last_per_key(
                self.read_batches(ids_to_compact).unionByName(df),
                self.keys,
                ["batch_id"],
            )
            df = df.repartitionByRange("key_hash")
        self._batch(batch_id).write_rows(
            df.sortWithinPartitions("key_hash"),
            mode="overwrite",
            **_SEEKABLE_PARQUET_OPTIONS,
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to batch IDs less than `before` and keys in `matching`."""
        batch_ids = self._needed_before(self.next_batch() if before is None else before)
        changes_df = (
            self._changes_to(matching, batch_ids)
            if matching is not None and batch_ids
            else self.read_batches(batch_ids)
        )
        if len(batch_ids) > 1:
            changes_df = last_per_key(changes_df, self.keys, ["batch_id"])
        return changes_df.select(*self.schema.names).drop("batch_id", "key_hash")

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows whose key is not in any batch with an ID less than `before`. `df` must be unique by key."""
        if before == 0:
            return df
        df = checkpoint(df)
        return df.join(self.read(before, matching=df), self.keys, "left_anti")

    def _changes_to(self, keys_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        changes_df = self.read_batches(batch_ids)
        if max_lookups := min(
            sum(self._batch(batch_id).size() for batch_id in batch_ids)
            // _BYTES_PER_FETCH,
            _MOST_FETCHES,
        ):
            hashes = sorted(
                row[0]
                for row in keys_df.select(self._key_hash())
                .distinct()
                .take(max_lookups + 1)
            )
            if len(hashes) <= max_lookups:
                # Parquet skips pages for OR-ed equality predicates, but checks an IN list only by its min and max.
                predicates = (
                    " OR ".join(f"key_hash = {h}L" for h in chunk)
                    for chunk in batched(hashes, _FETCHES_PER_SCAN)
                )
                return reduce(
                    DataFrame.union,
                    map(changes_df.where, predicates),
                    changes_df.limit(0),
                )
        return semi_join_stored(changes_df, keys_df, self.keys)

    def _key_hash(self) -> Column:
        return xxhash64(
            *(col(key).cast(self.schema[key].dataType) for key in self.keys)
        )

    def _oldest_in(self, batch_id: int) -> int:
        """Return the ID of the earliest batch whose changes are stored in this batch's directory."""
        span = 1
        while batch_id > 0 and batch_id % (span * self.fold_every) == 0:
            span *= self.fold_every
        return 0 if span == batch_id > 1 else batch_id - span + 1

    def _needed_before(self, batch_id: int) -> list[int]:
        return (
            [*self._needed_before(self._oldest_in(batch_id - 1)), batch_id - 1]
            if batch_id > 0
            else []
        )


class MergeOnReadLog(Table):
    """A date-partitioned, merge-on-read table with the latest row per key according to `order_by`.

    The stream only appends batches, which are merged at read time. `compact` persists the merge outside the stream.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        date_column: str,
    ):
        super().__init__(folder, schema)
        self._keys, self._order = keys, order_by
        self._days = DatePartitionedTable(folder / "days", schema, date_column)
        self._appended = BatchLog(folder / "appended", schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if it is already complete."""
        self._appended.append(df, batch_id)

    def merge(self, df: DataFrame) -> None:
        """Upsert `df`, which must be unique by key, into the date-partitioned base table."""

        def build_sort_key(row: Column) -> Column:
            return struct(*(row[name].alias(name) for name in self._order))

        self._days.merge(
            df,
            self._keys,
            lambda incoming, existing: build_sort_key(incoming)
            > build_sort_key(existing),
        )

    def compact(self) -> None:
        """Merge the batches appended since the last compaction. Safe to run while the stream is active."""
        if pending_ids := self._waiting():
            self.merge(
                last_per_key(
                    self._appended.read_batches(pending_ids), self._keys, self._order
                )
            )
            self.folder.write_json(f"compacted-{pending_ids[-1]:010d}", True)

    def read(self) -> DataFrame:
        """Read the latest row per key across the base table and any uncompacted batches."""
        pending_ids = self._waiting()
        base_df = self._days.read()
        if not pending_ids:
            return base_df
        return last_per_key(
            base_df.union(self._appended.read_batches(pending_ids)),
            self._keys,
            self._order,
        )

    def _waiting(self) -> list[int]:
        last_compacted_id = max(
            map(int, self.folder.children("compacted-")), default=-1
        )
        return [
            batch_id
            for batch_id in self._appended.batches()
            if batch_id > last_compacted_id
        ]
