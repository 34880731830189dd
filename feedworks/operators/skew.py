"""Detect skewed keys and distribute their rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.common import constant_map
from feedworks.session import get_shuffle_partitions

# Session config: the fraction of rows sampled for skew detection, and the row count below which
# splitting a key costs more than it saves.
SAMPLE_FRACTION = "spark.feedworks.skew.sampleShare"
MIN_SKEWED_ROWS = "spark.feedworks.skew.minRows"
_DEFAULTS = {SAMPLE_FRACTION: "0.01", MIN_SKEWED_ROWS: "50000"}


@dataclass(frozen=True)
class SkewedKeys:
    """Key values that have too many rows for a single task.

    They only affect partitioning, never results, so an estimate is sufficient.
    """

    columns: tuple[str, ...]
    parts: Mapping[
        int, int
    ]  # skewed key hash -> number of tasks to split the key across

    def __bool__(self) -> bool:
        return bool(self.parts)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into (non-skewed rows, skewed rows)."""
        is_skewed = F.xxhash64(*self.columns).isin(*self.parts)
        return df.filter(~is_skewed), df.filter(is_skewed)

    def part_count(self) -> Column:
        """Return the number of tasks each row's key is split across."""
        key_hash = F.xxhash64(*self.columns)
        part_counts = constant_map(self.parts).cast("map<bigint,int>")
        return F.when(key_hash.isin(*self.parts), part_counts[key_hash]).otherwise(1)


def detect_skewed_keys(
    df: DataFrame,
    columns: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> SkewedKeys:
    """Estimate from a sample which keys exceed half of an average shuffle partition.

    This allows at most two skewed keys per partition, which bounds the rows collected to the
    driver. If the key columns are expensive to compute, ``prepare`` can derive them on the sample.
    """
    spark = df.sparkSession
    fraction, min_rows = (
        float(spark.conf.get(*setting)) for setting in _DEFAULTS.items()
    )
    max_keys = 2 * get_shuffle_partitions(spark)
    key_counts = (
        prepare(df.sample(fraction=fraction, seed=0))
        .select(F.xxhash64(*columns).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= min_rows * fraction)
    )
    top_counts = dict(
        key_counts.orderBy(F.desc("rows"), "key").limit(max_keys + 1).collect()
    )
    sample_size = top_counts.pop(None, 0)
    parts = {
        key: math.ceil(count * max_keys / sample_size)
        for key, count in top_counts.items()
    }
    return SkewedKeys(
        tuple(columns), {key: count for key, count in parts.items() if count > 1}
    )


def with_group_aggregates(
    df: DataFrame, skewed_keys: SkewedKeys, **aggs: Column
) -> DataFrame:
    """Add per-key aggregates to every row.

    Non-skewed keys use a single window. Skewed keys are aggregated separately and the small result
    is broadcast-joined back, which avoids shuffling their rows.
    """
    window = Window.partitionBy(*skewed_keys.columns)
    window_exprs = {name: expr.over(window) for name, expr in aggs.items()}
    if not skewed_keys:
        return df.withColumns(window_exprs)
    non_skewed, skewed = skewed_keys.split(df)
    key = F.struct(*skewed_keys.columns)
    per_key = skewed.groupBy(key.alias("_group")).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    skewed = (
        skewed.withColumn("_group", key)
        .join(F.broadcast(per_key), "_group")
        .drop("_group")
    )
    return non_skewed.withColumns(window_exprs).unionByName(skewed)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the exact set of values, including null, with a relative frequency >= ``min_support``.

    Returns column_name, value, row_count and total_rows. All columns must have the same type. The
    first pass counts rows per hash bucket. Only a frequent bucket can contain a frequent value, and
    there are at most ``1 / min_support`` of those per column, so the second pass groups only a
    small subset of the values.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    num_buckets = len(columns) * math.ceil(16 / min_support)
    bucket = F.pmod(F.xxhash64("column_name", "value"), F.lit(num_buckets))
    total_rows = df.count()
    is_frequent = F.col("count") >= math.floor(min_support * total_rows)
    candidates = (
        unpivoted_df.groupBy(bucket.alias("bucket"))
        .count()
        .filter(is_frequent)
        .select("bucket")
    )
    return (
        unpivoted_df.join(
            F.broadcast(candidates), bucket == F.col("bucket"), "left_semi"
        )
        .groupBy("column_name", "value")
        .count()
        .filter(F.col("count") / max(total_rows, 1) >= min_support)
        .withColumnRenamed("count", "row_count")
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )
