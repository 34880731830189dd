"""Count exact Jaccard similarity links between candidate shingle sets, without enumerating pairs.

Candidates are sets that share a bucket (``clump``). Sets with the same minimum anchor across their
buckets form a family. In a large family, a similarity lower bound links all sets near the centroid
(the core) without comparing them, however many there are. All other comparisons are matrix products
between two blocks of bounded size (a tile), and each pair of sets is compared in at most one tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.batches import BATCH_BYTES, balanced
from feedworks.llm.rows import MAX_LIST_BYTES, skew_aware_join, hash_fraction
from feedworks.llm.words import WordBatch
from feedworks.operators.joins import prefilter_by_keys
from feedworks.sources.scratch import materialize

# Each set takes one block slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2000
_MATRIX_COLUMNS = 4096
_CENTRE_SAMPLE = 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    batches = balanced(texts, BATCH_BYTES)
    return [
        shingles
        for batch in batches
        for shingles in WordBatch(pc.utf8_lower(batch)).shingle_sets(width)
    ]


def count_links(
    buckets: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    threshold: float,
    width: int,
    block_size: int,
) -> DataFrame:
    """Return partial link counts as (member, root, links) rows.

    Sum a member's rows for its total link count. The member is connected to the root in each row.
    ``sets`` has the columns member, key, size and copies, and ``texts`` has key and text. A link to
    a set is weighted by that set's number of copies.
    """
    candidates = materialize(
        buckets.groupBy("member")
        .agg(F.min("anchor").alias("family"), F.collect_set("clump").alias("clumps"))
        .join(sets.select("member", "key", "size", "copies"), "member")
    )
    texts = prefilter_by_keys(texts, candidates, "key", MAX_LIST_BYTES).dropDuplicates(
        ["key"]
    )
    candidates = materialize(
        candidates.join(texts, "key").withColumn("text", F.make_valid_utf8("text"))
    )
    cores = materialize(
        _flag_core_sets(candidates, threshold, width, block_size)
    ).filter("in_core")

    totals = cores.groupBy("family").agg(
        F.min("member").alias("root"), F.sum("copies").alias("all")
    )
    core_links = skew_aware_join(cores, totals, "family").selectExpr(
        "member", "root", "`all` - copies AS links"
    )
    tiles = _tiles(candidates, cores, block_size).groupBy("low", "high")
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold, width), core_links.schema
    )
    return core_links.filter(F.col("links") > 0).union(tile_links)


def _block_count(block_size: int) -> Column:
    return F.ceil(F.sum(F.ceil(F.col("size") / _SHINGLES_PER_SLOT)) / block_size).alias(
        "blocks"
    )


def _flag_core_sets(
    suspects: DataFrame, threshold: float, width: int, block_size: int
) -> DataFrame:
    """Compute the ``in_core`` flag for sets in families that span multiple blocks.

    The centroid holds the shingles found in a majority of sampled sets. If it has c shingles, two
    sets that each miss at most m and add at most e have Jaccard similarity >= (c - 2m) / (c + 2e).
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(
            shingle_sets(sample["text"].combine_chunks(), width)
        )
        shingles, counts = np.unique(all_shingles.view(np.int64), return_counts=True)
        return pa.table(
            {
                "family": sample["family"][:1],
                "centre": [shingles[2 * counts > len(sample)]],
            }
        )

    @F.arrow_udf("boolean")
    def is_near_centroid(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        pairs = zip(
            shingle_sets(texts, width), centroids.to_numpy(zero_copy_only=False)
        )
        sizes = [(len(s), len(c), np.isin(s.view(np.int64), c).sum()) for s, c in pairs]
        set_size, centroid_size, overlap = np.array(sizes).reshape(-1, 3).T
        return pa.array(
            (2 * overlap - centroid_size) / (centroid_size + 2 * (set_size - overlap))
            >= threshold
        )

    families = suspects.groupBy("family").agg(
        F.count("*").alias("sets"), _block_count(block_size)
    )
    large_family_sets = skew_aware_join(
        suspects, families.filter(F.col("blocks") > 1), "family"
    )
    sample = large_family_sets.filter(
        hash_fraction("key") * F.col("sets") < _CENTRE_SAMPLE
    ).select("family", "text")
    centroids = sample.groupBy("family").applyInArrow(
        compute_centroid, "family bigint, centre array<bigint>"
    )
    in_core = is_near_centroid("text", "centre").alias("in_core")
    return suspects.join(materialize(centroids), "family").select(
        "family", "member", "copies", in_core
    )


def _tiles(suspects: DataFrame, cores: DataFrame, block_size: int) -> DataFrame:
    """Replicate each text to every tile that pairs its block with one that may hold its candidates.

    Each family has two groups of blocks: core and non-core. The core is not compared with itself.
    """
    members = suspects.drop("text").join(
        cores.select("member", "in_core"), "member", "left"
    )
    members = members.withColumn("group", F.xxhash64("family", "in_core"))
    members = skew_aware_join(
        members, members.groupBy("group").agg(_block_count(block_size)), "group"
    )
    members = materialize(members.withColumn("own", F.struct("group", "blocks")))

    memberships = members.select("member", "own", F.explode("clumps").alias("clump"))
    bucket_groups = memberships.groupBy("clump").agg(
        F.collect_set("own").alias("groups")
    )
    candidate_groups = (
        skew_aware_join(
            memberships, bucket_groups.filter(F.size("groups") > 1), "clump"
        )
        .groupBy("member")
        .agg(F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups"))
    )
    block = F.xxhash64("group", F.pmod(F.xxhash64("key"), "blocks"))
    other_block = F.xxhash64("partner.group", "number")
    return (
        members.join(candidate_groups, "member", "left")
        .join(suspects.select("member", "text"), "member")
        .withColumn("partner", F.explode(F.coalesce("groups", F.array("own"))))
        .filter(F.col("in_core").isNull() | (F.col("partner") != F.col("own")))
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("partner.blocks") - 1))
        )
        .withColumns(
            {
                "block": block,
                "low": F.least(block, other_block),
                "high": F.greatest(block, other_block),
            }
        )
        .select("low", "high", "block", "member", "copies", "text")
    )


def _compare_tile(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    """Return the linked document count and connected component root for each linked set in a tile."""
    low, high, block, member, copies = (
        tile[name].to_numpy() for name in ("low", "high", "block", "member", "copies")
    )
    sets = shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.array([len(shingles) for shingles in sets])
    left, right = block == low, block == high
    overlaps = _intersection_sizes(sets, sizes, left, right)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(left, right)] = (
        overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ copies
    result = pa.table(
        {
            "member": member,
            "root": member[_component_roots(adjacency)],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each (left, right) pair of sets. Self-pairs may be undercounted."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
    num_columns = columns[-1] + 1 if len(columns) else 0
    overlaps = np.zeros((left.sum(), right.sum()))
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
