"""Chosen-path search for groups of similar sets (Christiani, Pagh and Sivertsen, 2018).

Every set is embedded as 64 MinHash tokens. A run starts with all sets in one bucket. Each bucket
samples about 1 / threshold token positions, and the sets that share the token at such a position
form a child bucket, so a similar pair has one common child on average and other pairs fewer. The
recursion ends at small buckets, whose sketches are compared by brute force, and at dense ones,
which splitting would not shrink. All runs are processed together, with several splits per shuffle.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.rows import MAX_LIST_BYTES, skew_aware_join, hash_fraction
from feedworks.llm.words import mix64, odd_multipliers
from feedworks.operators.joins import broadcast_if_small, union_all
from feedworks.sources.scratch import materialize

TOKENS = 64
# A sketch stores this many bits of each token, packed into one 64-bit integer per bit position.
SKETCH_BITS = 4

_PERMUTATIONS = odd_multipliers(TOKENS, seed=1)[:, None]
_SPLITS_PER_PASS = 5
# Beyond this depth, the additional runs cost more than the smaller buckets save.
_MAX_DEPTH = 15
# A bucket is dense if the mean similarity of its sets exceeds this fraction of the threshold.
_DENSE_THRESHOLD = 0.9


def compute_sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compute the MinHash tokens and the bit sketch for each set of hashes."""
    min_hashes = np.full((len(sets), TOKENS), np.iinfo(np.uint64).max)
    for row, hashes in zip(min_hashes, sets):
        for start in range(0, len(hashes), 1024):
            np.minimum(
                row, (_PERMUTATIONS * hashes[start : start + 1024]).min(axis=1), out=row
            )
    tokens = mix64(min_hashes).astype(np.int32)
    bits = (tokens[:, None, :] >> np.arange(SKETCH_BITS)[:, None]) & 1
    return tokens, np.packbits(bits, axis=2).view(np.int64)[:, :, 0]


def plan_runs(threshold: float, recall: float, depth: int) -> tuple[int, int]:
    """Return the run count and the minimum matching tokens (``least``) for the target recall.

    Both assume the worst case: a pair exactly at the threshold that is split ``depth`` times.
    """
    match_counts = np.arange(TOKENS + 1)
    binomial_coeffs = np.array(
        [math.comb(TOKENS, count) for count in match_counts], float
    )
    match_probs = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (TOKENS - match_counts)
    )
    least = int(np.searchsorted(np.cumsum(match_probs), (1 - recall) / 1000))
    extra_child_prob, min_children = math.modf(1 / threshold)
    survival_probs = np.ones(TOKENS + 1)
    for _ in range(depth):
        child_miss_probs = 1 - survival_probs * match_counts / TOKENS
        survival_probs = 1 - child_miss_probs**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_probs
        )
    survival_probs[:least] = 0
    if match_probs @ (survival_probs > 0) <= recall:
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )
    num_runs = next(
        n
        for n in itertools.count(1)
        if match_probs @ (1 - (1 - survival_probs) ** n) >= recall
    )
    return num_runs, least


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int
) -> DataFrame:
    """Group sets so that each similar pair shares a group with probability at least ``recall``.

    ``sets`` has the columns member, tokens and sketch. Returns clump (the group ID), anchor (the
    group's smallest member) and member.

    One split resolves most sets and needs only a few runs to reach the recall. Most remaining sets
    merely share a passage with many others, and `_search_rare_tokens` resolves those at a fixed
    cost each. Only the rest go through the deep recursion, which needs many runs. Its depth grows
    with the logarithm of the largest bucket's size, and any bucket that is still oversized at the
    end is returned as a single group.
    """
    miss_rate = 1 - recall
    groups, unresolved, largest_size = _search(
        sets, 1, threshold, 1 - 0.01 * miss_rate, bucket_size
    )
    if not largest_size:
        return groups
    remaining_sets = materialize(
        sets.select("member", "tokens", "sketch").join(unresolved, "member", "semi")
    )
    rare_token_groups, unresolved, largest_size = _search_rare_tokens(
        remaining_sets, threshold, 1 - 0.99 * miss_rate, bucket_size
    )
    if not largest_size:
        return union_all([groups, rare_token_groups])
    remaining_sets = materialize(remaining_sets.join(unresolved, "member", "semi"))
    depth = min(1 + math.ceil(math.log2(largest_size / bucket_size)), _MAX_DEPTH)
    deep_groups, unresolved, _ = _search(
        remaining_sets, depth, threshold, 1 - 0.99 * miss_rate, bucket_size
    )
    return union_all([groups, rare_token_groups, deep_groups, unresolved])


def _search(
    sets: DataFrame, depth: int, threshold: float, recall: float, bucket_size: int
) -> tuple[DataFrame, DataFrame, int | None]:
    """Apply `_split_buckets` to a root bucket of all sets, with enough runs to reach the recall."""
    num_runs, least = plan_runs(threshold, recall, depth)
    frontier = sets.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(num_runs))))
    frontier = frontier.select(
        "member", "tokens", F.xxhash64("run", F.lit(depth)).alias("path")
    )
    return _split_buckets(sets, frontier, depth, threshold, least, bucket_size)


def _search_rare_tokens(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int
) -> tuple[DataFrame, DataFrame, int | None]:
    """Bucket sets by their rarer tokens (prefix filtering) to avoid oversized buckets.

    Each set drops its ``least`` - 1 most frequent tokens. Two sets that match on ``least`` tokens
    both keep the rarest of those, so they are guaranteed to share a candidate group or an
    unresolved bucket. Returns the same tuple as `_split_buckets`.
    """
    _, least = plan_runs(threshold, recall, 1)
    member_tokens = sets.select(
        "member", F.posexplode("tokens").alias("position", "token")
    )
    shared_tokens = _drop_singleton_buckets(
        member_tokens.select("member", F.xxhash64("position", "token").alias("path"))
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("member").orderBy(F.desc("sets"), "path")
    )
    rare_tokens = shared_tokens.withColumn("place", frequency_rank).filter(
        F.col("place") >= least
    )
    return _split_buckets(
        sets,
        materialize(rare_tokens.select("member", "path")),
        0,
        threshold,
        least,
        bucket_size,
    )


def _split_buckets(
    sets: DataFrame,
    frontier: DataFrame,
    depth: int,
    threshold: float,
    least: int,
    bucket_size: int,
) -> tuple[DataFrame, DataFrame, int | None]:
    """Split the frontier's buckets up to ``depth`` more times.

    Returns the candidate groups, the members of unresolved buckets, and the size of the largest
    unresolved bucket (None if there are none).
    """
    small_groups, dense_groups = [], []
    for passes_left in range(max(math.ceil(depth / _SPLITS_PER_PASS), 1), 0, -1):
        for _ in range(depth // passes_left):
            frontier = _split(frontier, 1 / threshold)
            depth = depth - 1
        assignments = materialize(_drop_singleton_buckets(frontier))
        with_sketches = assignments.join(sets.select("member", "sketch"), "member")
        buckets = materialize(
            _inspect_buckets(with_sketches, threshold, least, bucket_size)
        )
        small_groups.append(buckets.filter(F.size("suspects") > 0).select("suspects"))
        large_buckets = buckets.filter(F.col("sets") > bucket_size).select(
            "path", "sets", "dense"
        )
        (largest_size,) = large_buckets.filter("NOT dense").agg(F.max("sets")).first()
        large_buckets = broadcast_if_small(large_buckets, MAX_LIST_BYTES)
        dense_groups.append(
            _group_members(assignments, large_buckets.filter("dense"), bucket_size)
        )
        unresolved = _group_members(
            assignments, large_buckets.filter("NOT dense"), bucket_size
        )
        if not largest_size:
            break
        frontier = sets.join(unresolved, "member").select(
            "member", "tokens", F.col("clump").alias("path")
        )

    candidates = union_all(small_groups).distinct()
    groups = candidates.select(
        F.xxhash64("suspects").alias("clump"),
        F.array_min("suspects").alias("anchor"),
        F.explode("suspects").alias("member"),
    )
    return union_all([groups, *dense_groups]), unresolved, largest_size


def _group_members(
    assignments: DataFrame, large_buckets: DataFrame, bucket_size: int
) -> DataFrame:
    members = assignments.filter(F.col("sets") > bucket_size).join(
        large_buckets, "path", "semi"
    )
    return members.select(F.col("path").alias("clump"), "anchor", "member")


def _split(rows: DataFrame, fan_out: float) -> DataFrame:
    """Assign each set to a child bucket for every token position that its bucket samples."""
    num_samples = F.floor(hash_fraction("path") + fan_out)
    position = F.pmod(F.xxhash64("path", "sample"), F.lit(TOKENS))
    child_path = F.xxhash64("path", "sample", F.col("tokens")[position])
    sampled = rows.withColumn("sample", F.explode(F.sequence(F.lit(1), num_samples)))
    return sampled.select("member", "tokens", child_path.alias("path"))


def _drop_singleton_buckets(frontier: DataFrame) -> DataFrame:
    """Drop single-set buckets, which are the majority, to avoid shuffling sketches for them."""
    assignments = frontier.select("path", "member")
    sizes = assignments.groupBy("path").agg(
        F.count("*").alias("sets"), F.min("member").alias("anchor")
    )
    return skew_aware_join(assignments, sizes.filter(F.col("sets") > 1), "path")


def _inspect_buckets(
    assignments: DataFrame, threshold: float, least: int, bucket_size: int
) -> DataFrame:
    """Find the similar sets in each small bucket, and sample each large one to test its density."""
    sample_key = hash_fraction("path", "member")
    sample = F.sort_array(F.collect_list(F.struct(sample_key, "member", "sketch")))
    buckets = (
        assignments.filter(sample_key * F.col("sets") < bucket_size)
        .groupBy("path", "sets")
        .agg(sample.alias("sample"))
    )

    def has_similar_set(entry: Column) -> Column:
        return F.exists(
            "sample",
            lambda other: (_agreement(entry, other) >= least)
            & (entry["member"] != other["member"]),
        )

    adjacent_matches = F.transform(
        "sample", lambda entry, i: _agreement(entry, F.get("sample", i + 1))
    )
    density_margin = F.aggregate(
        F.array_compact(adjacent_matches),
        F.lit(0.0),
        lambda acc, n: acc + n / TOKENS - _DENSE_THRESHOLD * threshold,
    )
    is_small = F.col("sets") <= bucket_size
    candidates = F.sort_array(F.filter("sample", has_similar_set)["member"])
    return buckets.select(
        "path",
        "sets",
        F.when(is_small, candidates).alias("suspects"),
        (~is_small & (density_margin > 0)).alias("dense"),
    )


def _agreement(left: Column, right: Column) -> Column:
    """Count the token positions at which two sketches match."""
    differences = (
        left["sketch"][bit].bitwiseXOR(right["sketch"][bit])
        for bit in range(SKETCH_BITS)
    )
    return TOKENS - F.bit_count(reduce(lambda acc, x: acc.bitwiseOR(x), differences))
