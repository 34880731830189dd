"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from feedworks.sources.files import FileSystem, join_uri

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedworks-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch folder URI on shared storage."""
    folder = join_uri(_shared_folder(spark), f"feedworks-{uuid.uuid4().hex}")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    DataFrames built in the block may read from these folders, so consume them before it exits.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            FileSystem(spark, folder).remove(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder as Parquet and read it back.

    This truncates the lineage like a checkpoint, but later scans can prune columns, and Spark knows
    the actual size when it chooses a join strategy.
    """
    folder = scratch_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_partitioned(
    rows: DataFrame, partition_value: Column, folder: str
) -> dict[str, str]:
    """Write partitioned Parquet in one pass and return the subfolder name for each partition value.

    Values must be non-null and low-cardinality, such as months, batch numbers or table names.
    """
    rows.withColumn("part", partition_value).write.partitionBy("part").parquet(folder)
    subfolders = FileSystem(rows.sparkSession, folder).names(join_uri(folder, "part=*"))
    return {unquote(name.removeprefix("part=")): name for name in subfolders}
