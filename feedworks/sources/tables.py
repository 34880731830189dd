"""Locate and read a job's input tables.

A source is a location that holds each table as a Parquet file or folder named ``<table>.parquet``,
or a warehouse, or both, so one job's output tables can be the next job's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.sources.files import FileSystem, join_uri
from feedworks.sources.warehouse import Snapshot, Warehouse


def _locate(spark: SparkSession, source: str, name: str) -> str | Snapshot:
    snapshot = Warehouse(spark, source).snapshot()
    if name in snapshot.names():
        return snapshot
    path = join_uri(source, f"{name}.parquet")
    if not FileSystem(spark, source).exists(path):
        raise FileNotFoundError(
            f"{source} holds neither {name}.parquet nor a stored table {name}"
        )
    return path


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    in_warehouse = name in Warehouse(spark, source).snapshot().names()
    return in_warehouse or FileSystem(spark, source).exists(
        join_uri(source, f"{name}.parquet")
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    resolved = _locate(spark, source, name)
    if isinstance(resolved, Snapshot):
        df = resolved.read(name)
        return df.select(*schemas.TABLES[name].names) if name in schemas.TABLES else df
    return spark.read.load(resolved, "parquet", schemas.TABLES.get(name))


def fingerprint(spark: SparkSession, source: str, name: str) -> str:
    """Fingerprint a table without opening its data files.

    Uses the folder names of a warehouse table, or a hash of file paths, sizes and modification times.
    """
    resolved = _locate(spark, source, name)
    if isinstance(resolved, Snapshot):
        return " ".join(_folder_names(resolved, name).values())
    files_df = spark.read.load(resolved, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.select(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def appended_since(
    spark: SparkSession, source: str, name: str, previous_fingerprint: str
) -> DataFrame | None:
    """Return the rows appended to a warehouse table since a previous `fingerprint`.

    Returns None if the table is not in a warehouse or the changes were not append-only.
    """
    resolved = _locate(spark, source, name)
    if not isinstance(resolved, Snapshot):
        return None
    folders = _folder_names(resolved, name)
    previous_folders = set(previous_fingerprint.split())
    if not previous_folders <= set(folders.values()):
        return None
    return resolved.read_parts(
        name, [label for label in folders if folders[label] not in previous_folders]
    )


def _folder_names(snapshot: Snapshot, name: str) -> dict[str, str]:
    """Map partition labels to relative folder paths, independent of the warehouse URI's format."""
    root = join_uri(snapshot.location, "")
    return {
        label: folder.removeprefix(root)
        for label, folder in snapshot.folders(name).items()
    }
