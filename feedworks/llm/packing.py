"""Pack documents into training sequences using best-fit decreasing bin packing.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The
algorithm can therefore run on a length histogram, and neither its runtime nor its plan grows with
the corpus. Chunks are then assigned to the planned slots by joining on their rank within each length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    positions_within_runs,
)
from feedworks.llm.rows import row_hash, slice_count, with_rank
from feedworks.llm.tokens import TEXT_BATCH_BYTES, broadcast_encoder
from feedworks.sources.scratch import materialize

_ID_BYTES = 4


class SlotAllocation(NamedTuple):
    """Slots for a range of equal-length chunks, distributed evenly across consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it into ``capacity``-token chunks.

    Only a text's last chunk may be shorter. Returns doc_id, piece (0-based chunk index), start,
    length and ids (little-endian 32-bit integers). A null or empty text produces one chunk with just
    the EOS token. Each row is chunked independently, even if its id is null or duplicated. Other
    columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer, with_ids=True)

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().ids(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id)
        offsets = offsets + np.arange(len(offsets))
        chunk_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(
            offsets[:-1], chunk_counts
        ) + capacity * positions_within_runs(chunk_counts)
        byte_offsets = (_ID_BYTES * np.append(starts, len(ids))).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        chunks = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(chunk_counts).astype(np.int32), chunks
        )

    chunks = map_text_batches(
        "text", lambda: tokenize_and_chunk, "array<binary>", TEXT_BATCH_BYTES
    )
    return documents.select(
        "doc_id", F.posexplode_outer(chunks).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / _ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots by running best-fit decreasing on a histogram of chunk lengths."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Runs of consecutive sequences with equal free space, as sorted (free space, first id, count).
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, first_id, n_sequences = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, count - n_placed)
            n_used = min(n_sequences, (count - n_placed) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    n_placed,
                    n_used * per_sequence,
                    per_sequence,
                    first_id,
                    capacity - free_space,
                )
            )
            n_placed += n_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, n_used))
            if n_used < n_sequences:
                insort(runs, (free_space, first_id + n_used, n_sequences - n_used))
    return plan


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each chunk based on its ``length``.

    Existing columns with those two names are replaced, and all others are preserved. The result is
    independent of input partitioning. Duplicate rows each get a slot, and empty input gives empty
    output. To avoid skew, a frequent length such as ``capacity`` is ranked in a number of slices
    proportional to its share of the chunks.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    histogram = dict(
        chunks.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    # The plan is small enough to broadcast, at a few rows per length: each length splits at most
    # two runs, and filling a run halves its free space.
    slots = F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(SlotAllocation._fields, plan.T))))
    )

    total = sum(histogram.values())
    slices_by_length = np.ones(capacity + 1, np.int32)
    for length, count in histogram.items():
        slices_by_length[length] = math.ceil(slice_count(total) * count / total)
    ranked = with_rank(
        chunks,
        F.col("length"),
        F.pmod(row_hash(), F.lit(slices_by_length)[F.col("length")]),
    )

    slot_idx = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    join_condition = (
        (F.col("row.length") == F.col("length"))
        & (slot_idx >= 0)
        & (slot_idx < F.col("pieces"))
    )
    return ranked.join(slots, join_condition).select(
        "row.*",
        (
            F.col("first_sequence") + F.call_function("div", slot_idx, per_sequence)
        ).alias("sequence_id"),
        (F.col("first_offset") + slot_idx % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: sequence_id, ids, doc_ids and offsets."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
