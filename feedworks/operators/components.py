"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.joins import salted_join
from feedworks.operators.skew import detect_skewed_keys, with_group_aggregates
from feedworks.sources.scratch import materialize


def match_keys(df: DataFrame, key: str, rules: Sequence[Sequence[str]]) -> DataFrame:
    """Return ``key`` and a match key, ``trait``, for each row and rule.

    Rows share a match key if they are equal on all of the rule's string columns. A row with a null
    in any of those columns gets no match key for that rule.
    """
    match_exprs = [
        F.when(
            F.least(F.lit(True), *map(F.isnotnull, rule)),
            F.array(F.lit(str(rule_index)), *rule),
        )
        for rule_index, rule in enumerate(rules)
    ]
    return df.select(key, F.explode(F.array(*match_exprs)).alias("trait")).dropna(
        subset="trait"
    )


def star_edges(df: DataFrame, key: str, rules: Sequence[Sequence[str]]) -> DataFrame:
    """Build edges between rows that match on all string columns of any rule; nulls never match.

    Each row is linked to the smallest key in its match group, so n rows produce n - 1 edges instead
    of all pairs. Returns ``anchor`` and the key column.
    """
    keys_df = match_keys(df, key, rules)
    edges_df = with_group_aggregates(
        keys_df, detect_skewed_keys(keys_df, ["trait"]), anchor=F.min(key)
    )
    return edges_df.filter(F.col("anchor") != F.col(key)).select("anchor", key)


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in an edge list of two bigint columns.

    Each iteration partitions the edges evenly, and every task contracts its subgraph into stars. A
    node shared by several tasks links their roots, and those links form the next, smaller graph.
    Roots are picked at random, so even a long chain shrinks by a constant factor per iteration,
    and a hub has at most one row per task. Every iteration is materialized to shared storage.
    """
    mappings = []
    for seed in itertools.count():
        edges_df = materialize(edges_df.toDF("a", "b"))
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        stars_df = edges_df.repartition(
            num_partitions, F.xxhash64("a", "b", F.lit(seed))
        ).mapInArrow(_make_contraction_task(seed), "node bigint, root bigint")
        if num_partitions == 1:
            break
        leader = F.min("root").over(Window.partitionBy("node"))
        stars_df = materialize(stars_df.withColumn("leader", leader))
        mappings.append(stars_df.select("node", "leader").distinct())
        edges_df = (
            stars_df.filter(F.col("root") != F.col("leader"))
            .select("root", "leader")
            .distinct()
        )

    labels_df = materialize(stars_df.toDF("node", "component"))
    for mapping_df in reversed(mappings):
        leaders_df = labels_df.withColumnRenamed("node", "leader")
        joined_df = salted_join(
            mapping_df, leaders_df, detect_skewed_keys(mapping_df, ["leader"]), "node"
        )
        component = F.coalesce("component", "leader").alias("component")
        labels_df = materialize(joined_df.select("node", component))
    return labels_df


def _make_contraction_task(seed: int):
    """Build a ``mapInArrow`` function that maps each node in a partition's edges to a root.

    The function is a closure so that it is serialized by value.
    """
    multiplier = random.Random(seed).getrandbits(64) | 1

    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa

        edges = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edges:
            return
        endpoints = np.concatenate(edges, axis=1).ravel()
        hashes = endpoints.view(np.uint64) * np.uint64(multiplier)
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        root = np.arange(len(first_indices))
        left, right = np.split(node_indices, 2)
        while not np.array_equal(left, right):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            left, right = root[left], root[right]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    return contract_partition
