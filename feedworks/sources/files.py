"""Folder and small-file operations using the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_uri(location: str, *segments: str) -> str:
    """Append path segments to a base URI."""
    return "/".join([str(location).rstrip("/"), *segments])


def scanned_paths(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input paths, formatted as in its metadata, without moving them to Python."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        F.regexp_replace("value", r"\A(\w+):///", "$1:/")
    )


def scanned_bytes(scan_df: DataFrame) -> int:
    """Return the total size in bytes of a scan's input files."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


class FileSystem:
    """Wrapper around a location's Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, pattern: str) -> bool:
        """Return whether anything matches a path or glob."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob, sorted by path."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and folders that match a path or glob."""
        paths = (entry.getPath() for entry in self._matches(pattern))
        return sum(self._fs.getContentSummary(path).getLength() for path in paths)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
