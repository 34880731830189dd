"""Read delivered feed files in place.

A feed is a file, folder or glob of text files, or a ``.parquet`` archive that holds one file per
row with the `schemas.DELIVERY` schema.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators.joins import broadcast_if_small
from feedworks.session import default_settings
from feedworks.sources.files import FileSystem, scanned_bytes, scanned_paths
from feedworks.sources.scratch import materialize

_ELEMENTS_PER_BLOCK = 1024
_BYTES_PER_SCAN_TASK = 128 * 2**20
_LINE_COLUMNS = ("file_id", "object_key", "header", "line_no", "line", "ending")

LineTest = Callable[[Column], Column]


class Lines(NamedTuple):
    """Numbered lines with columns file_id, object_key, header, line_no (1-based), line and ending.

    ``header`` is the result of the reader's header function on the first line of the row's file.
    ``noticed`` is true if any line matched the reader's ``notice`` predicate.
    """

    rows: DataFrame
    noticed: bool


def feed_read_context(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context with the Spark settings for feeds. Read and write the results inside it."""
    settings = {
        # Both passes over a plain file must use the same splits, even if the executor count changes.
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        # JSON may contain duplicate keys. The last value is used.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    return default_settings(spark, settings)


def require_feed(spark: SparkSession, uri: str) -> None:
    if not FileSystem(spark, uri).exists(uri):
        raise FileNotFoundError(f"source feed not found: {uri}")


class Feed:
    """The files currently at a URI, excluding those whose file_id is in ``taken``."""

    def __init__(self, spark: SparkSession, uri: str, taken: DataFrame | None = None):
        require_feed(spark, uri)
        self.spark = spark
        self.uri = uri
        self._taken = taken
        self.is_archive = uri.rstrip("/").endswith(".parquet")
        if self.is_archive:
            self._scan = spark.read.schema(schemas.DELIVERY).parquet(uri)
        else:
            self._scan = spark.read.load(uri, "binaryFile", recursiveFileLookup=True)

    @cached_property
    def files(self) -> DataFrame:
        """File metadata: file_id, object_key, delivered_at and, for plain files, size_bytes.

        File contents are not read.
        """
        if self.is_archive:
            files_df = self._scan.drop("body")
        else:
            # Scans skip empty files, so they appear only in Spark's file listing.
            non_empty_df = self._scan.select(
                *_file_columns()[1:], F.col("length").alias("size_bytes")
            )
            files_df = (
                scanned_paths(self._scan)
                .toDF("object_key")
                .join(non_empty_df, "object_key", "left")
            )
            files_df = files_df.fillna(0, "size_bytes").select(
                F.xxhash64("object_key").alias("file_id"), "*"
            )
        if self._taken is not None:
            return materialize(files_df.join(self._taken, "file_id", "left_anti"))
        return files_df if self.is_archive else materialize(files_df)

    @cached_property
    def parsing_tasks(self) -> int | None:
        """The number of partitions for parsing an archive, or None to skip repartitioning.

        A body is at most 2 GB, so it can only cause skew in a small archive, which is cheap to
        shuffle. An archive that already gives every core several scan tasks is not repartitioned.
        """
        cores = self.spark.sparkContext.defaultParallelism
        is_small = scanned_bytes(self._scan) < 4 * cores * _BYTES_PER_SCAN_TASK
        return cores if self.is_archive and is_small else None

    def bodies(self, below_bytes: int | None = None) -> DataFrame:
        """Read one row per file in archive format, skipping plain files of ``below_bytes`` or more."""
        if self.is_archive:
            return self._only_files(self._scan)
        text_df = self.spark.read.text(
            self.uri, wholetext=True, recursiveFileLookup=True
        )
        if below_bytes is not None:
            text_df = text_df.filter(F.col("_metadata.file_size") < below_bytes)
        body = F.regexp_replace("value", "\\A\ufeff", "").alias("body")
        empty_files_df = self.files.filter(F.col("size_bytes") == 0).drop("size_bytes")
        non_empty_df = self._only_files(text_df.select(*_file_columns(), body))
        return non_empty_df.unionByName(empty_files_df.withColumn("body", F.lit("")))

    def loose_lines(self, from_bytes: int = 0) -> DataFrame:
        """Read plain files of at least ``from_bytes`` as unnumbered lines.

        See `text_lines` and `with_places` for the columns.
        """
        text_df = self.spark.read.text(self.uri, lineSep="\n", recursiveFileLookup=True)
        lines_df = text_lines(
            text_df.filter(F.col("_metadata.file_size") >= from_bytes)
        )
        return self._only_files(lines_df, before_join=with_places)

    def lines(
        self, header: LineTest, notice: LineTest = F.isnull, from_bytes: int = 0
    ) -> Lines:
        """Read numbered lines. Plain files need at least ``from_bytes`` but have no maximum size."""
        if self.is_archive:
            return split_bodies(self.bodies(), header, notice, self.parsing_tasks)
        files_df = self.files.filter(F.col("size_bytes") >= from_bytes)
        return number_lines(self.loose_lines(from_bytes), header, notice, files_df)

    def _only_files(
        self, df: DataFrame, before_join: Callable = lambda df: df
    ) -> DataFrame:
        """Keep rows that belong to `files`. Files older than all of them are pruned from the scan."""
        if self.is_archive and self._taken is None:
            return df
        min_delivered_at, file_ids_df = self._selection
        return before_join(df.filter(F.col("delivered_at") >= min_delivered_at)).join(
            file_ids_df, "file_id", "left_semi"
        )

    @cached_property
    def _selection(self) -> tuple[Column, DataFrame]:
        (min_delivered_at,) = self.files.agg(
            F.min("delivered_at").cast("string")
        ).first()
        return F.lit(min_delivered_at).cast("timestamp_ntz"), broadcast_if_small(
            self.files.select("file_id")
        )


def _file_columns() -> list[Column]:
    """Build the archive metadata columns for a plain file scan. file_id is a hash of the path."""
    return [
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
    ]


def text_lines(text_df: DataFrame) -> DataFrame:
    """Select file metadata, ``split``, line and ending from an LF-delimited text scan or stream."""
    split_start = F.col("_metadata.file_block_start").alias("split")
    return text_df.select(
        *_file_columns(), split_start, *_line_and_ending(F.col("value"))
    )


def with_places(lines: DataFrame) -> DataFrame:
    """Add a ``place`` index, consecutive within each split. Must be applied before any shuffle."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def _line_and_ending(text: Column) -> list[Column]:
    ends_with_cr = text.endswith("\r")
    return [
        F.when(ends_with_cr, F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line"),
        F.when(ends_with_cr, "\r\n").otherwise("\n").alias("ending"),
    ]


def maybe_repartition(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df


def explode_with_position(
    files: DataFrame, array_column: str, tasks: int | None
) -> DataFrame:
    """Explode each file's array into one row per ``element``, with a 1-based ``position``.

    A null or empty array yields one row of nulls. If ``tasks`` is set, elements are repartitioned
    in blocks so that one large file does not cause a straggler task.
    """
    other_columns = files.drop(array_column).columns
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(array_column), F.lit(1)), F.lit(_ELEMENTS_PER_BLOCK)
    )
    slices = F.transform(
        block_starts, lambda start: F.slice(array_column, start, _ELEMENTS_PER_BLOCK)
    )
    blocks_df = files.select(
        *other_columns, F.posexplode_outer(slices).alias("block", "slice")
    )
    position = F.col("block").cast("bigint") * _ELEMENTS_PER_BLOCK + F.col("offset") + 1
    return (
        maybe_repartition(blocks_df, tasks, "file_id", "block")
        .select(
            *other_columns,
            "block",
            F.posexplode_outer("slice").alias("offset", "element"),
        )
        .select(*other_columns, position.alias("position"), "element")
    )


def split_bodies(
    files: DataFrame, header: LineTest, notice: LineTest, tasks: int | None
) -> Lines:
    """Split file bodies into lines at LF or CRLF. ``tasks`` is passed to `explode_with_position`."""
    # Append a CR to be stripped as the last line's ending, preserving any trailing CR in the data.
    raw_lines = F.split(F.concat("body", F.lit("\r")), "\n").alias("texts")
    split_df = files.select("file_id", "object_key", raw_lines)
    split_df = split_df.withColumn(
        "header", header(_line_and_ending(F.col("texts")[0])[0])
    )
    columns = [
        "*",
        F.col("position").alias("line_no"),
        *_line_and_ending(F.col("element")),
    ]
    unshuffled_df = split_df.select(
        F.posexplode_outer("texts").alias("position", "element")
    ).select(columns)
    lines_df = (
        explode_with_position(split_df, "texts", tasks)
        .select(columns)
        .select(*_LINE_COLUMNS)
    )
    return Lines(lines_df, not unshuffled_df.filter(notice(F.col("line"))).isEmpty())


def number_lines(
    lines: DataFrame, header: LineTest, notice: LineTest, files: DataFrame | None = None
) -> Lines:
    """Assign per-file line numbers to the output of `text_lines` and `with_places`.

    A task only knows a line's position within its own split. The first pass collects each split's
    line count and first line; the second rereads the files and converts positions to line numbers.
    Any file in ``files`` that has no lines gets one empty line.
    """
    header_value = F.when(F.col("split") == 0, header(F.col("line")))
    file_window = Window.partitionBy("file_id").orderBy("split")
    split_stats_df = materialize(
        lines.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min("place").alias("first_place"),
            F.min_by(header_value, "place").alias("header"),
            F.bool_or(notice(F.col("line"))).alias("noticed"),
        )
        .withColumn("header", F.first("header").over(file_window))
        .withColumn("before", F.sum("lines").over(file_window) - F.col("lines"))
    )
    position_in_split = F.col("place") - F.col("first_place") + 1
    file_changed_error = F.raise_error(
        F.concat(F.lit("a file changed while it was read: "), "object_key")
    )
    line_no = F.when(
        position_in_split.between(1, F.col("lines")),
        F.col("before") + position_in_split,
    )
    numbered_df = (
        lines.join(broadcast_if_small(split_stats_df), ["file_id", "split"], "left")
        .withColumn("line_no", line_no.otherwise(file_changed_error))
        .select(*_LINE_COLUMNS)
    )
    if files is not None:
        empty_line_columns = [header(F.lit("")), F.lit(1), *_line_and_ending(F.lit(""))]
        empty_files_df = files.join(split_stats_df, "file_id", "left_anti")
        numbered_df = numbered_df.union(
            empty_files_df.select("file_id", "object_key", *empty_line_columns)
        )
    return Lines(numbered_df, not split_stats_df.filter("noticed").isEmpty())
