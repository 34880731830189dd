import math

import numpy as np
import pytest

from feedworks.llm import neighbours, queries
from feedworks.llm.neighbours import (
    Cells,
    build_index,
    cells_for_recall,
    nearest_neighbours,
    search,
)


def table(spark, rows):
    schema = "vec_id bigint, embedding array<double>, cell string, vector string"
    return spark.createDataFrame(
        [(*row, "cell", "vector") for row in rows], schema
    ).coalesce(3)


def brute_force(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        )


def recall(actual, expected):
    expected = {(row[0], row[2], row[3]) for row in expected}
    return len({(row[0], row[2], row[3]) for row in actual} & expected) / len(expected)


def test_probes_non_empty_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    cells = Cells(
        [rng.normal(size=(7, 3)), rng.normal(size=(7, 2))], rng.integers(0, 3, 49)
    )
    query = rng.normal(size=5)
    scores = np.add.outer(
        cells.codebooks[0] @ query[:3], cells.codebooks[1] @ query[3:]
    ).ravel()
    assert list(cells.nearest_first(query)) == [
        n for n in np.argsort(-scores) if cells.sizes[n]
    ]


def test_probing_all_cells_is_exact_across_shards_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 10)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 7)) * rng.uniform(0.5, 2, (300, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = search(
        build_index(table(spark, rows)),
        table(spark, rows[::10]),
        20,
        99,
        shard_numbers=7 * 40,
    )
    assert sorted(row[:4] for row in result_df.collect()) == list(
        brute_force(rows, range(0, 300, 10), 20)
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 8))[np.arange(4000) % 40] + 0.3 * rng.normal(
        size=(4000, 8)
    )
    rows = list(enumerate(vectors.tolist()))
    index = build_index(table(spark, rows), cell_size=8)
    queries_df = table(spark, rows[::37])
    num_probes = cells_for_recall(index, queries_df, 10, 0.97, trials=50)
    assert (
        num_probes < 0.2 * np.count_nonzero(index.cells.sizes)
        and index.cells.sizes.sum() == 4000
    )
    actual = search(index, queries_df, 10, num_probes).collect()
    assert recall(actual, brute_force(rows, range(0, 4000, 37), 10)) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, -0.5]), (3, [2.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        spark,
        [
            *valid_rows,
            *valid_rows,
            (3, [1.0, 9.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 4),
        ],
    )
    assert sorted(nearest_neighbours(df, df).collect()) == list(
        brute_force(valid_rows, [1, 2, 3], 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    assert not nearest_neighbours(
        table(spark, rows), table(spark, [(1, [2.0])])
    ).collect()


def test_report_meets_recall_target(spark, medium):
    rows = spark.read.parquet(f"{medium}/embeddings.parquet").collect()
    expected = list(
        brute_force(rows, [row.vec_id for row in rows if row.vec_id % 20 == 0], 20)
    )
    actual = queries.nearest_embeddings(spark, medium).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
