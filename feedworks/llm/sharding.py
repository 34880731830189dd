"""Shuffle a table reproducibly into shards, with a Feistel permutation of its row numbers.

Rows are numbered consecutively in an order that depends only on their values. A keyed Feistel
network permutes the smallest domain of size 4**k that covers them, and out-of-range results are
permuted again until they are in range (cycle walking). The permuted numbers are assigned to shards
round-robin, so row numbers map to shard positions, and back, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.rows import row_hash, slice_count, with_rank
from feedworks.llm.words import mix64, odd_multipliers

_ROUNDS = 6


def permute(
    indices: np.ndarray, total: int, seed: int = 0, inverse: bool = False
) -> np.ndarray:
    """Apply a seeded permutation of ``range(total)``, or its inverse, to ``indices``."""
    half_bits = max(1, ((total - 1).bit_length() + 1) // 2)
    mask = np.uint64(2**half_bits - 1)
    round_keys = odd_multipliers(_ROUNDS, seed)
    result = np.array(indices, np.uint64)
    if np.any(result >= total):
        raise ValueError(f"only numbers below {total} can be permuted")
    pending = np.arange(len(result))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        result[pending] = (right << half_bits) | left
        pending = pending[result[pending] >= total]
    return result.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, keys: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (position in the shard), all consecutive from 0.

    Shard sizes differ by at most one row, and the result is independent of the input partitioning.
    Rows are hash-partitioned on all columns by default. Passing near-unique ``keys`` saves one scan
    of the other columns. Nulls are treated as ordinary values, duplicate rows get distinct
    positions, and empty input gives empty output. Hot keys and heavily duplicated rows are split
    across tasks. Existing columns with any of the three names are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows = df.count()

    @F.arrow_udf("bigint")
    def permute_ranks(ranks: pa.Array) -> pa.Array:
        return pa.array(permute(ranks.to_numpy(), num_rows, seed))

    slice_id = F.pmod(
        F.xxhash64(*keys) if keys else row_hash(), F.lit(slice_count(num_rows))
    )
    ranked = with_rank(df, F.lit(0), slice_id)
    output_row = (
        F.col("row")
        .withField("row_number", F.col("rank"))
        .withField("shard", (F.col("place") % num_shards).cast("int"))
        .withField("slot", F.call_function("div", F.col("place"), F.lit(num_shards)))
    )
    return (
        ranked.withColumn("place", permute_ranks("rank"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` to a new folder as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
