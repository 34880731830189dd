import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedworks.llm import queries
from feedworks.llm.sharding import assign_shards, permute, write_shards
from tests.llm.texts import documents, kept

ROWS = [(n, f"text {n}") for n in range(97)]
ROWS += [
    (None, None),
    (None, ""),
    (3, "text 3"),
    (3, "other"),
    (200, "long " * 100_000),
]


@pytest.mark.parametrize("total", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_bijective_and_round_trips(total):
    positions = permute(np.arange(total), total, seed=7)
    assert sorted(positions) == list(range(total))
    assert permute(positions, total, seed=7, inverse=True).tolist() == list(
        range(total)
    )


def test_permute_shuffles_by_seed_and_supports_large_ranges():
    indices = np.arange(5000)
    first = permute(indices, 5000, 1)
    second = permute(indices, 5000, 2)
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert (permute(permute(indices, 10**17), 10**17, inverse=True) == indices).all()


@pytest.mark.parametrize("keys", [[], ["doc_id"]])
def test_shard_assignment_follows_permutation_regardless_of_partitioning(spark, keys):
    sharded_df = assign_shards(documents(spark, ROWS), 8, keys, seed=3)
    assert kept(sharded_df.drop("row_number", "shard", "slot")) == sorted(
        ROWS, key=repr
    )
    rows = sorted(sharded_df.collect(), key=lambda row: row.row_number)
    positions = permute(np.arange(len(ROWS)), len(ROWS), seed=3)
    assert [(row.slot, row.shard) for row in rows] == [
        divmod(position, 8) for position in positions
    ]
    reordered_df = assign_shards(
        documents(spark, ROWS[::-1], partitions=1), 8, keys, seed=3
    )
    assert set(reordered_df.collect()) == set(rows)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    df = spark.range(500).selectExpr(
        "id AS doc_id", "'replaced' AS slot", "map(1, id) AS extra"
    )
    write_shards(assign_shards(df, 2), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(250)]


def test_assign_shards_handles_empty_input(spark):
    assert not assign_shards(documents(spark, []), 8).collect()


def test_shard_documents_treats_null_text_as_empty(spark, tmp_path):
    rows = [(0, None), (1, ""), *((n, "é" * n) for n in range(2, 21))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(queries.shard_documents(spark, str(tmp_path)).collect())
    texts = [(text or "").encode() for _, text in rows]
    assert [row[1:4] for row in report] == [
        (len(text) + 1, zlib.crc32(text), "rows") for text in texts
    ]
    assert sorted(Counter(row.shard for row in report).values()) == [
        2,
        2,
        2,
        3,
        3,
        3,
        3,
        3,
    ]
