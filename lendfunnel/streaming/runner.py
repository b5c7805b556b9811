"""Write streams to batch tables with exactly-once semantics.

Spark's checkpoint records the input of each micro-batch and replays the batch after a failure.
Table writes are idempotent per batch ID, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendfunnel.runtime import configured, persisted
from lendfunnel.sources.batches import BatchTable

# Session config overrides these defaults. Use RocksDB because the state outgrows the JVM heap.
# Changelog checkpointing uploads only each batch's changes, and disabling row tracking avoids an
# extra lookup per key just to count state rows.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes ``changes`` to ``table`` and exposes its output via ``result``.

    ``prepare`` takes a micro-batch and its ID and returns the rows to write. ``afterwards`` is a
    post-write hook that updates downstream tables; it also runs when a batch is replayed.
    ``lookup`` is a static DataFrame read by every batch and cached while the job runs.

    The checkpoint is stored in the table's folder to keep the two in sync. It pins
    ``state_partitions`` on the first run, defaulting to the session's shuffle partition count.
    """

    changes: DataFrame
    table: BatchTable
    result: Callable[[], DataFrame]
    prepare: Callable[[DataFrame, int], DataFrame] | None = None
    afterwards: Callable[[int], None] | None = None
    lookup: DataFrame | None = None

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        with self._running(state_partitions, availableNow=True) as query:
            query.awaitTermination()
        return self.result()

    def following(
        self, interval: str, state_partitions: int | None = None
    ) -> AbstractContextManager[StreamingQuery]:
        """Run the query within a ``with`` block, triggering every ``interval``, e.g. ``5 minutes``."""
        return self._running(state_partitions, processingTime=interval)

    @contextmanager
    def _running(
        self, state_partitions: int | None, **trigger_options: str | bool
    ) -> Iterator[StreamingQuery]:
        spark = self.changes.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", (self.table.folder / "_checkpoint").path)
            .foreachBatch(self._store)
            .trigger(**trigger_options)
        )
        with nullcontext() if self.lookup is None else persisted(self.lookup):
            with configured(spark, settings):
                query = writer.start()
            try:
                yield query
            finally:
                query.stop()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.add(
                batch_id, self.prepare(batch_df, batch_id) if self.prepare else batch_df
            )
        if self.afterwards:
            self.afterwards(batch_id)
