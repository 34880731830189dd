"""Join helpers for salting skewed keys and broadcasting tables after a size check."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.common import total
from feedworks.operators.skew import SkewedKeys

MAX_BROADCAST_BYTES = 128 * 2**20

# Approximate hash table footprint of a row with a few numeric columns.
_BYTES_PER_ROW = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Scan ``df`` to estimate its size, and add a broadcast hint if it is within ``max_bytes``.

    The estimate assumes only numeric and string columns.
    """
    string_bytes = [
        total(F.octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    estimated_bytes = df.agg(sum(string_bytes, F.count("*") * _BYTES_PER_ROW)).first()[
        0
    ]
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def key_hashes(
    df: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame | None:
    """Return the ``_hash`` of each row's key with a broadcast hint, or None if too large."""
    if df.count() * _BYTES_PER_ROW > max_bytes:
        return None
    return F.broadcast(df.select(F.xxhash64(key).alias("_hash")))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Filter ``df`` before a shuffle, keeping at least the rows whose key occurs in ``keys_df``.

    Matching is null-safe. When ``keys_df`` is too large to broadcast, all rows are kept, since
    filtering would require the same shuffle that it is meant to reduce.
    """
    hashes_df = key_hashes(keys_df, key, max_bytes)
    if hashes_df is None:
        return df
    return df.join(hashes_df, F.xxhash64(key) == F.col("_hash"), "left_semi")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    skewed_keys: SkewedKeys,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Run a many-to-one join on ``skewed_keys.columns``, salting the skewed keys of ``left_df``.

    ``salt_by`` should vary between the rows of a key. Only ``right_df`` rows with a skewed key are
    replicated, once per salt value. ``how`` is "left", "inner", "left_semi" or "left_anti".
    """
    if not skewed_keys:
        return left_df.join(right_df, list(skewed_keys.columns), how)
    num_salts = skewed_keys.part_count()
    left_df = left_df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    right_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left_df.join(right_df, [*skewed_keys.columns, "_salt"], how).drop("_salt")
