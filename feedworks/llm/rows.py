"""Helpers for keying, sampling and ranking the rows of a corpus."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.session import get_shuffle_partitions
from feedworks.sources.files import FileSystem
from feedworks.sources.scratch import materialize

# Broadcast threshold for lookup tables, based on measured size. Larger tables are shuffled.
MAX_LIST_BYTES = 32 * 2**20
_SMALL_FILE_BYTES = 8 * 2**20
_SLICE_COLUMNS = ["group", "part"]
# Number of leading row hash bits used to split a skewed slice into ranges.
_RANGE_BITS = 16


def document_key() -> Column:
    """Return a key that distinguishes documents with the same id. The struct makes joins null-safe."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their per-key aggregate so that adaptive query execution can split skewed keys.

    AQE only handles skew if both sides are shuffled for the join itself. Wrapping the join key in a
    struct stops Spark from reusing the aggregate's partitioning, and makes the join null-safe.
    """
    condition = F.struct(key) == F.struct(F.col("_attached").alias(key))
    return df.join(agg_df.withColumnRenamed(key, "_attached"), condition, how).drop(
        "_attached"
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input made of a few small files, which would otherwise leave most cores idle."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    total_bytes = sum(
        FileSystem(spark, path).size(path) for path in map(unquote, files)
    )
    return df.repartition(cores) if total_bytes < cores * _SMALL_FILE_BYTES else df


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_rows(df: DataFrame, count: int, *by: str) -> DataFrame:
    """Sample up to ``count`` rows by `hash_fraction`. Only about twice that many are shuffled."""
    return (
        df.filter(hash_fraction(*by) * df.count() < 2 * count)
        .orderBy(hash_fraction(*by))
        .limit(count)
    )


def slice_count(num_rows: int) -> int:
    """Return the number of slices to use for `with_rank`, capped at about a million."""
    return min(max(num_rows // 50_000, 2**12), 2**20)


def row_hash() -> Column:
    """Hash all columns of a row, regardless of their types."""
    return F.xxhash64(F.struct("*").cast("string"))


def with_rank(
    df: DataFrame, group: Column, part: Column, slice_rows: int = 2**19
) -> DataFrame:
    """Return each ``row`` and its zero-based ``rank`` in its group, ordered by part, then `row_hash`.

    Slice offsets are broadcast, so the number of (group, part) slices must be bounded. A slice of up
    to ``slice_rows`` rows is ranked in one task. A larger slice, skewed by a hot key or duplicate
    rows, is split across tasks with the same result. The input is scanned twice, or three times if
    any slice is skewed.
    """
    rank_columns = group.alias("group"), part.alias("part"), row_hash().alias("hash")
    df = df.select(F.struct("*").alias("row"), *rank_columns)
    slices = df.groupBy(*_SLICE_COLUMNS).count()
    slices = materialize(
        slices.withColumn("start", _exclusive_running_sum("count", ["group"], "part"))
    )
    df = df.join(F.broadcast(slices), _SLICE_COLUMNS)
    is_skewed = F.col("count") > slice_rows
    row_number = F.row_number().over(
        Window.partitionBy(*_SLICE_COLUMNS).orderBy("hash")
    )
    ranked = df.filter(~is_skewed).select(
        "row", (F.col("start") + row_number - 1).alias("rank")
    )
    if slices.filter(is_skewed).isEmpty():
        return ranked
    return ranked.union(_rank_skewed(df.filter(is_skewed), slice_rows))


def _rank_skewed(df: DataFrame, chunk_size: int) -> DataFrame:
    """Deduplicate rows before shuffling, rank them by hash range, then restore duplicates in chunks."""
    deduplicated = materialize(
        df.groupBy(
            *_SLICE_COLUMNS, "start", "hash", F.md5(F.to_json("row")).alias("digest")
        )
        .agg(F.first("row").alias("row"), F.count("*").alias("copies"))
        .withColumn("range", F.shiftright("hash", 64 - _RANGE_BITS))
    )
    range_keys = [*_SLICE_COLUMNS, "range"]
    ranges = deduplicated.groupBy(*range_keys).agg(F.sum("copies").alias("rows"))
    ranges = ranges.withColumn(
        "before", _exclusive_running_sum("rows", _SLICE_COLUMNS, "range")
    )
    first_rank = (
        F.col("start")
        + F.col("before")
        + _exclusive_running_sum("copies", range_keys, "hash", "digest")
    )
    chunks = (
        deduplicated.join(ranges, range_keys)
        .withColumn("first", first_rank)
        .withColumn("last", F.col("first") + F.col("copies") - 1)
        .select(
            "row",
            "last",
            F.explode(F.sequence("first", "last", F.lit(chunk_size))).alias("first"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "first")
    )
    ranks = F.sequence("first", F.least("last", F.col("first") + chunk_size - 1))
    return chunks.select("row", F.explode(ranks).alias("rank"))


def _exclusive_running_sum(
    column: str, partition_by: list[str], *order_by: str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - F.col(column)
