import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.llm import queries
from feedworks.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_slots,
)
from feedworks.llm.tokens import tokenizer_file
from tests.llm.test_tokens import load_reference_encoder
from tests.llm.texts import documents, random_words


def best_fit(lengths, capacity):
    """Return the sorted sequence lengths from a reference best-fit decreasing packing."""
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def sequence_lengths(placements):
    """Assert that each sequence's chunks are contiguous and return the sorted sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert end_offsets[sequence_id] == offset
        end_offsets[sequence_id] += length
    return sorted(end_offsets.values())


def expected_pieces(rows, capacity):
    encode = load_reference_encoder("word_bpe_49k.json")
    for doc_id, text in rows:
        ids = np.array([*encode(text or ""), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@given(st.lists(st.integers(1, 24), max_size=80))
@settings(deadline=None, database=None)
def test_plan_slots_matches_best_fit_decreasing(lengths):
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, num_chunks, per_sequence, first_sequence, offset in plan_slots(
            Counter(lengths), 24
        )
        for i in range(num_chunks)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert sequence_lengths(placements) == best_fit(lengths, 24)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_plan_slots_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_packing_round_trips_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (None, "no id"),
        (5, "x"),
        (5, "x"),
    ]
    rows += [
        (6, " ".join(random_words(400, 0))),
        *((n, "a common length") for n in range(10, 90)),
    ]
    packed_df = pack_chunks(
        chunk_documents(
            documents(spark, rows), tokenizer_file("word_bpe_49k.json"), 16
        ),
        16,
    )
    chunks = packed_df.collect()
    assert sorted((row[:5] for row in chunks), key=repr) == sorted(
        expected_pieces(rows, 16), key=repr
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in chunks]
    assert sequence_lengths(placements) == best_fit([row.length for row in chunks], 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_packing_is_independent_of_partitioning_and_conflicting_columns(spark):
    columns = [
        "id % 90 AS doc_id",
        "0 AS piece",
        "id % 7 + 1 AS length",
        "id AS rank",
        "1 AS offset",
    ]
    baseline, partitioned = (
        sorted(
            pack_chunks(
                spark.range(0, 200, 1, partitions).selectExpr(*columns, "2 AS row"), 9
            ).collect()
        )
        for partitions in (1, 5)
    )
    assert baseline == partitioned and sorted(row.rank for row in baseline) == list(
        range(200)
    )
    assert (
        max(
            sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in baseline
            )
        )
        == 9
    )


def test_packing_plan_handles_empty_input(spark):
    assert not queries.packing_plan(documents(spark, [])).collect()


def test_pack_documents_matches_reference(spark, small):
    rows = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(rows, 2048)
    ]
    plan = queries.pack_documents(spark, small).collect()
    assert sorted(row[:5] for row in plan) == sorted(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in plan]
    assert sequence_lengths(placements) == best_fit([row.length for row in plan], 2048)
