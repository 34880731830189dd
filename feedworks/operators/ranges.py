"""Summarize a set of keys as a few range predicates to enable Parquet data skipping."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 32
# Log-scale buckets per power of two. Bucketing keys first bounds the rows collected to the driver.
_STEPS = 256


def covering_ranges(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate matching every non-null integer key, with few false positives."""
    value = F.col(key)
    bucket = F.floor(F.log2(F.abs(value.cast("double")) + 1) * _STEPS)
    bounds = (
        keys_df.filter(value.isNotNull())
        .groupBy(value < 0, bucket)
        .agg(F.min(key), F.max(key))
    )
    bounds = sorted(row[2:] for row in bounds.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = (
        [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(bounds)] if bounds else []
    )
    predicates = (
        value.between(bounds[i][0], bounds[j - 1][1])
        for i, j in zip(splits, splits[1:])
    )
    return reduce(or_, predicates, F.lit(False))
