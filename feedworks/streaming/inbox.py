"""Streaming file sources for the inbox folders that feeds are delivered to."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from feedworks import schemas
from feedworks.session import default_settings
from feedworks.sources.deliveries import text_lines
from feedworks.sources.files import FileSystem, join_uri
from feedworks.sources.scratch import write_partitioned
from feedworks.sources.tables import fingerprint, read_table
from feedworks.streaming.sink import WarehouseSink

# Session config key for the approximate number of backlog bytes to read per micro-batch.
INCREMENT_BYTES = "spark.feedworks.stream.incrementBytes"

_BYTES_PER_PARTITION = 64 * 2**20


def _reader(spark: SparkSession, paced: bool) -> DataStreamReader:
    """Create a file stream reader, rate-limited if ``paced`` is set.

    ``maxFileAge`` is raised because Spark otherwise ignores files a week older than the newest
    one, which can happen when a file is moved into the inbox.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="3650000d")
    default_bytes = 4 * spark.sparkContext.defaultParallelism * _BYTES_PER_PARTITION
    max_bytes = spark.conf.get(INCREMENT_BYTES, str(default_bytes))
    return reader.option("maxBytesPerTrigger", max_bytes) if paced else reader


def read_inbox(
    spark: SparkSession, inbox: str, table: str, paced: bool = True
) -> DataFrame:
    """Stream the Parquet files that arrive under ``<inbox>/<table>``, with the table's schema.

    If ``paced`` is false, each micro-batch reads all available files.
    """
    return (
        _reader(spark, paced)
        .schema(schemas.TABLES[table])
        .parquet(join_uri(inbox, table))
    )


def read_arriving_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `text_lines` of files arriving in a folder. Large files are read in splits."""
    return text_lines(_reader(spark, paced=True).text(folder, lineSep="\n"))


def replay(
    source: str,
    sink: WarehouseSink,
    increment_ids: Mapping[str, Column],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay stored tables through a streaming query, one increment at a time.

    ``increment_ids`` maps each table to an expression for its rows' increment numbers.
    ``start_query`` is called with one stream per table and ``sink``. The query terminates after
    each increment and resumes from its checkpoint, as it would under a scheduler. Increments are
    staged in the warehouse, so the next call resumes an interrupted replay, and rerunning a
    completed one is a no-op.
    """
    spark = sink.warehouse.spark
    fs = FileSystem(spark, sink.folder)
    staging_dir = join_uri(sink.folder, "held")
    inbox = join_uri(sink.folder, "inbox")
    fingerprints = [fingerprint(spark, source, table) for table in increment_ids]
    if not sink.is_resumed:
        sink.notes |= {"backfilled_from": fingerprints, "backfilling": True}
        for table, increment_id in increment_ids.items():
            df = read_table(spark, source, table)
            if write_partitioned(df, increment_id, join_uri(staging_dir, table)):
                fs.make_folder(join_uri(inbox, table))
            else:
                # Write an empty file so the query still creates its tables.
                df.write.parquet(join_uri(inbox, table))
    elif sink.notes.get("backfilled_from") != fingerprints:
        raise FileExistsError(
            f"the query has run on other input in {sink.warehouse.location}: ask for a restart"
        )
    if not sink.notes["backfilling"]:
        return

    pending: dict[int, list[tuple[str, str]]] = {}
    for table in increment_ids:
        for name in fs.names(join_uri(staging_dir, table, "part=*")):
            pending.setdefault(int(name.removeprefix("part=")), []).append(
                (table, name)
            )
    streams = [read_inbox(spark, inbox, table, paced=False) for table in increment_ids]
    # AQE does not resize streaming shuffles, and the default of 200 partitions rarely fits.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        fs.size(staging_dir) // _BYTES_PER_PARTITION,
    )
    with default_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        for increment_id in sorted(pending) or [0]:
            # Move the last table first, so an interruption never leaves orders ahead of customers.
            for table, name in reversed(pending.get(increment_id, [])):
                fs.rename(
                    join_uri(staging_dir, table, name),
                    join_uri(inbox, table, str(increment_id)),
                )
            start_query(*streams, sink=sink).awaitTermination()
    sink.notes["backfilling"] = False
    sink.save_notes()
    if not sink.is_resumed:
        for folder in (staging_dir, inbox):
            fs.remove(folder)
