"""Search vectors by inner product with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and each pair of centroids defines a cell. A
query probes cells in order of summed distance, using a heap to avoid scoring all pairs. The
distance to a centroid is the negative inner product. Entries in the probed cells are then reranked
using their original vectors.

Cells are concatenated and split into equal-sized shards, so a large cell spans multiple shards.
Each task reranks one shard for one block of queries. Only centroids and cell sizes are broadcast.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.batches import lengths_to_offsets, positions_within_runs
from feedworks.llm.rows import hash_fraction
from feedworks.session import get_shuffle_partitions
from feedworks.sources.scratch import materialize

_MAX_CENTROIDS = 1024
_ITERATIONS = 12
_QUERIES_PER_BLOCK = 2048
_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int64(),
    }
)


class Cells(NamedTuple):
    """The codebook for each vector half and the number of entries in each cell."""

    codebooks: list[np.ndarray]
    sizes: np.ndarray

    def nearest_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield non-empty cells in ascending order of summed distance from the query."""
        distances = [
            -codebook @ half
            for codebook, half in zip(self.codebooks, _split_halves(query))
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
            cell = rows[row] * len(columns) + columns[column]
            if self.sizes[cell]:
                yield cell


class MultiIndex(NamedTuple):
    """The indexed entries (vec_id, vector, cell), cell metadata and vector dimension."""

    entries: DataFrame
    cells: Cells
    dimension: int


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Index the embeddings and `search` them, probing enough cells to reach the target recall."""
    index = build_index(embeddings)
    return search(index, queries, k, cells_for_recall(index, queries, k, recall)).drop(
        "cell"
    )


def build_index(
    embeddings: DataFrame, cell_size: int = 32, sample_elements: int = 2**21
) -> MultiIndex:
    """Build a multi-index from rows with vec_id and embedding.

    Centroids are fitted on a sample totalling about ``sample_elements`` vector elements. A row is
    skipped if its id is null, or if its vector is null, all zeros, not of the most common dimension
    or contains a null or non-finite value. For duplicate ids, the lexicographically greatest
    vector is kept.
    """
    length_counts = (
        _valid_vectors(embeddings).groupBy(F.size("vector").alias("length")).count()
    )
    dimension, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = _deduplicate_vectors(embeddings, dimension)
    sample_table = vectors.filter(
        hash_fraction("vec_id") * count * dimension < sample_elements
    ).toArrow()
    sample = _to_matrix(sample_table.sort_by("vec_id")["vector"], dimension)
    n_centroids = min(math.isqrt(count // cell_size) + 1, _MAX_CENTROIDS)
    codebooks = [_k_means(half, n_centroids) for half in _split_halves(sample)]

    @F.arrow_udf("bigint")
    def assign_cell(vector: pa.Array) -> pa.Array:
        row, column = map(
            _nearest_centroids, _split_halves(_to_matrix(vector, dimension)), codebooks
        )
        return pa.array(row * n_centroids + column)

    entries = materialize(vectors.withColumn("cell", assign_cell("vector")))
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_centroids**2, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(entries, Cells(codebooks, sizes), dimension)


def cells_for_recall(
    index: MultiIndex, queries: DataFrame, k: int, recall: float, trials: int = 200
) -> int:
    """Estimate how many cells to probe for ``recall``, using brute force on ``trials`` queries."""
    sample = (
        _deduplicate_vectors(queries, index.dimension)
        .orderBy(hash_fraction("vec_id"))
        .limit(trials)
        .toArrow()
    )
    sample_queries = queries.sparkSession.createDataFrame(sample).toDF(
        "vec_id", "embedding"
    )
    ground_truth = search(index, sample_queries, k, len(index.cells.sizes))
    neighbour_cells = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    probe_counts = [1]
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _to_matrix(sample["vector"], index.dimension)
    ):
        cell_ranks = {
            cell: rank for rank, cell in enumerate(index.cells.nearest_first(query), 1)
        }
        probe_counts += [cell_ranks[cell] for cell in neighbour_cells.get(query_id, ())]
    return int(np.quantile(probe_counts, recall, method="higher"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    shard_numbers: int = 2**20,
) -> DataFrame:
    """Return the top ``k`` entries from each query's nearest ``n_probes`` cells.

    More cells are probed if these contain too few entries. Queries are validated and deduplicated
    like the indexed rows, and never match the entry with their own id. Returns query_id, rank
    (1-based, ties broken by smaller id), vec_id, score and cell. The score is the inner product of
    the original vectors in double precision. An empty index returns no rows.
    """
    spark = queries.sparkSession
    dimension = index.dimension
    broadcast_cells = spark.sparkContext.broadcast(tuple(index.cells))
    shard_size = max(1, shard_numbers // dimension)

    @F.arrow_udf("bigint")
    def assign_shard(cell: pa.Array, id_hash: pa.Array) -> pa.Array:
        sizes = Cells(*broadcast_cells.value).sizes
        cell = cell.to_numpy()
        return pa.array(
            (lengths_to_offsets(sizes)[cell] + id_hash.to_numpy() % sizes[cell])
            // shard_size
        )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                yield _build_probes(
                    query_batch, Cells(*broadcast_cells.value), n_probes, k, shard_size
                )

    queries = _deduplicate_vectors(queries, dimension)
    n_queries = max(queries.count(), 1)
    n_blocks = math.ceil(n_queries / _QUERIES_PER_BLOCK)
    probes = (
        # Queries are small but compute-heavy, so Spark would create too few partitions by default.
        queries.repartition(
            min(
                math.ceil(n_queries / _QUERY_BATCH_SIZE), get_shuffle_partitions(spark)
            ),
            "vec_id",
        )
        .mapInArrow(
            generate_probes,
            "query_id bigint, query array<double>, shard bigint, cells array<bigint>",
        )
        .withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int")
        )
    )
    entries = index.entries.withColumn(
        "shard", assign_shard("cell", F.xxhash64("vec_id"))
    )
    entries = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    candidates = (
        probes.groupBy("shard", "block")
        .cogroup(entries.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard_probes, shard_entries: _rerank(
                shard_probes, shard_entries, k, dimension
            ),
            "query_id bigint, vec_id bigint, score double, cell bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    )
    return ranked.filter(F.col("rank") <= k)


def _valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    valid_df = df.filter(
        has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
        & F.col("vec_id").isNotNull()
    )
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def _deduplicate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    valid_df = _valid_vectors(df).filter(F.size("vector") == dimension)
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    if not len(points):
        return np.zeros((count, points.shape[1]))
    centroids = points[
        np.random.default_rng(0).choice(len(points), count, len(points) < count)
    ]
    for _ in range(_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=count)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _build_probes(
    queries: pa.RecordBatch, cells: Cells, n_probes: int, k: int, shard_size: int
) -> pa.RecordBatch:
    """Build one row per (query, shard) pair to search, listing the cells to probe in that shard."""
    cell_offsets = lengths_to_offsets(cells.sizes)
    rows = []
    for query_idx, query in enumerate(queries["vector"].to_numpy(zero_copy_only=False)):
        probed_cells, n_candidates = [], 0
        for cell in cells.nearest_first(query):
            probed_cells.append(cell)
            n_candidates += cells.sizes[cell]
            if len(probed_cells) >= n_probes and n_candidates > k:
                break
        probed_cells = np.sort(np.array(probed_cells, np.int64))
        first_shards = cell_offsets[probed_cells] // shard_size
        spans = (cell_offsets[probed_cells + 1] - 1) // shard_size - first_shards + 1
        shards, splits = np.unique(
            np.repeat(first_shards, spans) + positions_within_runs(spans),
            return_index=True,
        )
        rows += zip(
            [query_idx] * len(shards),
            shards,
            np.split(np.repeat(probed_cells, spans), splits[1:]),
        )
    query_indices, shards, cell_lists = zip(*rows) if rows else ((), (), ())
    probe_columns = [
        pa.array(shards, pa.int64()),
        pa.array(cell_lists, pa.list_(pa.int64())),
    ]
    query_columns = queries.take(pa.array(query_indices, pa.int64())).columns
    return pa.record_batch(
        [*query_columns, *probe_columns], names=["query_id", "query", "shard", "cells"]
    )


def _rerank(probes: pa.Table, entries: pa.Table, k: int, dimension: int) -> pa.Table:
    """Return each query's top ``k`` entries from its probed cells within one shard."""
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    results = []
    for batch in probes.to_batches(_QUERY_BATCH_SIZE) if len(entries) else ():
        query_ids, queries = batch["query_id"].to_numpy(), _to_matrix(
            batch["query"], dimension
        )
        scores = _cell_scores(queries, batch["cells"], vectors, cells)
        scores[query_ids[:, None] == ids] = -np.inf

        # Rounding in a matrix product depends on position, so rescore candidates in or near the
        # top k with a fixed summation order. Identical vectors then tie exactly.
        kth_scores = np.partition(scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        tolerance = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        query_idx, entry_idx = np.nonzero(
            (scores >= (kth_scores - tolerance)[:, None]) & (scores > -np.inf)
        )
        exact_scores = sum(
            queries[query_idx, axis] * vectors[entry_idx, axis]
            for axis in range(dimension)
        )
        top_k = np.lexsort((ids[entry_idx], -exact_scores, query_idx))[
            positions_within_runs(np.bincount(query_idx)) < k
        ]
        columns = [
            query_ids[query_idx[top_k]],
            ids[entry_idx[top_k]],
            exact_scores[top_k],
            cells[entry_idx[top_k]],
        ]
        results.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(results, _RESULT_SCHEMA)


def _cell_scores(
    queries: np.ndarray, probed_cells: pa.Array, vectors: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Compute inner products of queries with entries in their probed cells. Other scores are -inf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    probed_ids = probed_cells.flatten().to_numpy()
    order = np.argsort(probed_ids)
    query_indices = np.repeat(
        np.arange(len(queries)), probed_cells.value_lengths().to_numpy()
    )[order]
    probed_ids, splits = np.unique(probed_ids[order], return_index=True)
    bounds = np.searchsorted(cells, [probed_ids, probed_ids + 1])
    for start, end, query_rows in zip(*bounds, np.split(query_indices, splits[1:])):
        scores[query_rows, start:end] = queries[query_rows] @ vectors[start:end].T
    return scores
