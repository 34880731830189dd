"""Write streaming micro-batches to the warehouse with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedworks.session import default_settings
from feedworks.sources.files import FileSystem, join_uri
from feedworks.sources.scratch import scratch_scope
from feedworks.sources.warehouse import Transaction, Warehouse

_STREAMS = "_streams"

# Late rows are never dropped, so state grows with the number of keys and must be stored on disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class WarehouseSink:
    """Sink that manages the tables, checkpoint and progress of a named streaming query.

    A query resumes from its last commit in this warehouse. With ``restart`` it uses a new checkpoint,
    and its first micro-batch overwrites its tables. With a trigger ``interval`` such as "1 minute" it
    runs until stopped; without one it processes the available data and terminates. Small files in
    appended tables are compacted after every ``tidy_every`` micro-batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        query: str,
        interval: str | None = None,
        restart: bool = False,
        tidy_every: int = 64,
    ):
        self.warehouse = warehouse
        self.job = f"stream {query}"
        self._interval = interval
        self._restart = restart
        self._tidy_every = tidy_every
        saved_metadata = (
            {} if restart else warehouse.progress(self.job).get("notes", {})
        )
        self.is_resumed = bool(saved_metadata)
        # Query metadata, committed with every micro-batch.
        self.notes = saved_metadata or {
            "folder": join_uri(_STREAMS, query, uuid.uuid4().hex[:16])
        }
        self.folder = join_uri(warehouse.location, self.notes["folder"])

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
        tables: Iterable[str],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that writes ``tables`` via ``process_batch(tx, batch_df)`` per micro-batch."""
        snapshot = self.warehouse.snapshot()
        conflicts = [
            name
            for name in tables
            if name in snapshot.names() and snapshot.job_of(name) != self.job
        ]
        if conflicts and not self._restart:
            raise FileExistsError(
                f"{self.warehouse.location} holds {', '.join(conflicts)} from another job: "
                "use another warehouse, or ask for a restart to replace what is stored"
            )
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.write(process_batch, batch_df, batch_id)
        )
        with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
            return writer.start(checkpointLocation=join_uri(self.folder, "checkpoint"))

    def write(
        self,
        process_batch: Callable[[Transaction, DataFrame], object],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Commit a micro-batch together with its batch ID so that replays are idempotent."""
        last_batch_id = self.warehouse.progress(self.job).get("increment")
        if batch_id > 0 and last_batch_id == batch_id:
            # Already committed, but stateful operators only save state once the batch is fully read.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id > 0 and last_batch_id != batch_id - 1:
            raise RuntimeError(
                f"the tables in {self.warehouse.location} no longer match the checkpoint in "
                f"{self.folder}; restart the query"
            )
        with (
            scratch_scope(self.warehouse.spark),
            self.warehouse.transaction(self.job, restart=batch_id == 0) as tx,
        ):
            process_batch(tx, batch_df)
            if (batch_id + 1) % self._tidy_every == 0:
                for name in tx.names():
                    tx.merge_small_parts(name)
            tx.progress |= {"increment": batch_id, "notes": self.notes}

    def save_notes(self) -> None:
        """Commit the query metadata immediately. Call only while the query is not running."""
        with self.warehouse.transaction(self.job) as tx:
            tx.progress["notes"] = self.notes


def abandoned_folders(warehouse: Warehouse) -> list[str]:
    """Return orphaned checkpoint and staging directories. Assumes that no query is running."""
    fs = FileSystem(warehouse.spark, warehouse.location)
    root = join_uri(warehouse.location, _STREAMS)
    orphaned_paths = []
    for query in fs.names(join_uri(root, "*")):
        sink = WarehouseSink(warehouse, query)
        folders = [
            join_uri(root, query, name) for name in fs.names(join_uri(root, query, "*"))
        ]
        orphaned_paths += [folder for folder in folders if folder != sink.folder]
        if not sink.notes.get("backfilling"):
            staged_names = set(fs.names(join_uri(sink.folder, "*"))) - {"checkpoint"}
            orphaned_paths += [
                join_uri(sink.folder, name) for name in sorted(staged_names)
            ]
    return orphaned_paths
