"""Merge-on-read for tables stored as a base plus layers of upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metadata columns: the write that produced a row, its batch within that write, and whether it is
# a tombstone for its key.
LAYER = "_layer"
BATCH = "_batch"
DELETED = "_deleted"


def write_order() -> Column:
    """Return a struct that orders a key's rows from earliest to latest write."""
    return F.struct(LAYER, BATCH)


def merge_layers(layers_df: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently written row for each key, including tombstones."""
    latest_row = F.max_by(F.struct(*layers_df.drop(*keys).columns), write_order())
    return layers_df.groupBy(*keys).agg(latest_row.alias("row")).select(*keys, "row.*")


def apply_upserts(base_df: DataFrame, upserts_df: DataFrame, key: str) -> DataFrame:
    """Merge upserts into a base with unique keys, like `merge_layers` but aggregating only upserts.

    The base is anti-joined on the upsert keys, so it is not shuffled if it is bucketed or if there
    are few such keys. A null-safe join could not use buckets, so the base's null-key row is merged
    with the upserts instead.
    """
    is_null = F.col(key).isNull()
    unchanged_df = base_df.filter(~is_null).join(
        upserts_df.select(key), key, "left_anti"
    )
    merged_df = merge_layers(upserts_df.unionByName(base_df.filter(is_null)), key)
    return unchanged_df.unionByName(merged_df).select(*base_df.columns)
