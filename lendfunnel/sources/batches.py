"""Parquet tables partitioned by batch ID, for incremental and streaming jobs.

Each batch is written to its own partition folder and becomes visible once committed. Batches are
added in ascending order and writes are idempotent, so an interrupted job can safely retry a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from lendfunnel.operators.grouping import first_per_key, summarize
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import create_empty_table, is_write_complete, replacing

_BATCH_DIR_PREFIX = "batch="


class BatchTable:
    """A Parquet table partitioned by batch ID."""

    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._complete: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        dir_names = [
            name for name in self.folder.names() if name.startswith(_BATCH_DIR_PREFIX)
        ]
        return sorted(
            filter(
                self.has,
                (int(name.removeprefix(_BATCH_DIR_PREFIX)) for name in dir_names),
            )
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Commits are final, so true results are cached."""
        if batch_id not in self._complete and is_write_complete(
            self._folder_of(batch_id)
        ):
            self._complete.add(batch_id)
        return batch_id in self._complete

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            replacing(df).parquet(self._folder_of(batch_id).path)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        if not selected_ids:
            return create_empty_table(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(self._folder_of(batch_id).path for batch_id in selected_ids)
        )

    def values_in(self, batch_id: int, column: str) -> list[Any]:
        """Collect a batch's distinct values for a low-cardinality column, such as the month."""
        return (
            summarize(self.read([batch_id]), [], found=f"collect_set({column})")
            .first()
            .found
        )

    def last_before(self, batch_id: int) -> int | None:
        """Return the last committed batch ID before ``batch_id``, without listing the folder."""
        return next(filter(self.has, reversed(range(batch_id))), None)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables in which each batch is a full snapshot."""
        latest_id = (
            max(self.batches(), default=None)
            if before is None
            else self.last_before(before)
        )
        return self.read([] if latest_id is None else [latest_id]).drop("batch")

    def _folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_DIR_PREFIX}{batch_id}"


class AppendTable(BatchTable):
    """An append-only table of consecutively numbered batches.

    Write cost scales with batch size rather than table size. Every ``compact_every`` batches the
    table is also compacted into a full snapshot, so a read never opens more folders than that.
    Snapshots are sorted by ``order``, which lets filters on its leading columns skip most files.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        order: Sequence[str],
        compact_every: int = 24,
    ) -> None:
        super().__init__(folder / "changes", schema)
        self.compacted = BatchTable(folder / "compacted", schema)
        self.order = list(order)
        self.compact_every = compact_every

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, compacting the table every ``compact_every`` batches."""
        super().add(batch_id, df)
        if (batch_id + 1) % self.compact_every == 0:
            self.compacted.add(
                batch_id, self.current(before=batch_id + 1).orderBy(*self.order)
            )

    def current(self, before: int | None = None) -> DataFrame:
        """Return the current table state, or its state prior to batch ``before``."""
        return self._versions(before).drop("batch")

    def _versions(self, before: int | None) -> DataFrame:
        end_id = max(self.batches(), default=-1) + 1 if before is None else before
        snapshot_id = self.compacted.last_before(end_id)
        changes_df = self.read(
            list(
                filter(
                    self.has,
                    range(0 if snapshot_id is None else snapshot_id + 1, end_id),
                )
            )
        )
        return (
            changes_df
            if snapshot_id is None
            else changes_df.unionByName(self.compacted.read([snapshot_id]))
        )


class UpsertTable(AppendTable):
    """A merge-on-read table keyed by the ``order`` columns. Each batch holds the upserted rows."""

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally prior to batch ``before``."""
        return self._latest_of(self._versions(before))

    def replaced_by(self, batch_id: int) -> DataFrame:
        """Return the previous versions of the rows a batch updated. Keys must not be null.

        The table is semi-joined on the batch's keys before deduplication. If the batch is small,
        Spark broadcasts those keys and avoids shuffling the table.
        """
        changed_keys_df = self.read([batch_id]).select(*self.order)
        return self._latest_of(
            self._versions(batch_id).join(changed_keys_df, self.order, "left_semi")
        )

    def _latest_of(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.order, "batch DESC").select(
            *self.schema.names
        )
