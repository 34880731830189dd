"""Cluster near-duplicate documents by the Jaccard similarity of their word n-gram sets.

Documents with identical sets are deduplicated before the search. `chosen_path` then generates
candidate groups, `set_links` verifies and counts the links within each group, and each connected
component forms a cluster.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.batches import map_text_batches
from feedworks.llm.chosen_path import compute_sketches, find_candidate_groups
from feedworks.llm.rows import (
    MAX_LIST_BYTES,
    skew_aware_join,
    document_key,
    with_document_key,
)
from feedworks.llm.set_links import count_links, shingle_sets
from feedworks.operators.components import connected_components
from feedworks.operators.joins import broadcast_if_small
from feedworks.sources.scratch import materialize


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.999,
    bucket_size: int = 64,
    block_size: int = 512,
) -> DataFrame:
    """Cluster documents by linking those whose shingle similarity is at least ``threshold``.

    Returns one row per input row: doc_id, class_id (the smallest id in its cluster), n_links (the
    number of other rows similar to it, including exact duplicates), is_first (whether it is the
    cluster representative) and key. Links are exact, barring 64-bit shingle hash collisions. A
    worst-case pair is found with probability ``recall``, and typical pairs almost always.

    Case and ASCII punctuation are ignored, and a text with fewer than ``shingle_size`` words is a
    single shingle. Rows with a null id or no words form singleton clusters. Duplicate rows link to
    each other. Other columns are ignored. ``bucket_size`` and ``block_size`` only control how the
    work is partitioned.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    texts = documents.select(document_key().alias("key"), "text")
    sketches = materialize(_sketch_documents(texts, shingle_size))
    sketch_aggs = [F.first(name).alias(name) for name in ("size", "tokens", "sketch")]
    distinct_sets = materialize(
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), *sketch_aggs)
        .withColumn("member", F.monotonically_increasing_id())
    )
    candidate_groups = find_candidate_groups(
        distinct_sets, threshold, recall, bucket_size
    )
    links = materialize(
        count_links(
            candidate_groups, distinct_sets, texts, threshold, shingle_size, block_size
        )
    )
    representative_key = F.coalesce("first", "key")
    return (
        sketches.select("key", "digest")
        .join(_assign_clusters(distinct_sets, links), "digest", "left")
        .select(
            "key.doc_id",
            representative_key["doc_id"].alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (representative_key == F.col("key")).alias("is_first"),
            "key",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep one row per `cluster_near_duplicates` cluster: the smallest id, with all its columns."""
    linked = cluster_near_duplicates(documents, threshold, shingle_size).filter(
        F.col("n_links") > 0
    )
    duplicate_keys = linked.groupBy("key", "is_first").count()
    duplicate_keys = materialize(
        duplicate_keys.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    duplicate_keys = broadcast_if_small(duplicate_keys, MAX_LIST_BYTES)
    keyed_docs = with_document_key(documents)
    deduplicated = keyed_docs.join(
        duplicate_keys.filter("is_first"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        keyed_docs.join(duplicate_keys, "key", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _sketch_documents(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the size, tokens, sketch and digest of each row's shingle set.

    The digest is null for rows excluded from matching (null id or no shingles).
    """

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_size)
        tokens, sketch = compute_sketches(sets)
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ]
            ),
            "tokens": pa.array(list(tokens)),
            "sketch": pa.array(list(sketch)),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    schema = "size bigint, digest binary, tokens array<int>, sketch array<bigint>"
    is_valid = (F.col("size") > 0) & F.col("key.doc_id").isNotNull()
    return (
        texts.select(
            "key", map_text_batches("text", lambda: sketch_batch, schema).alias("set")
        )
        .select("key", "set.*")
        .withColumn("digest", F.when(is_valid, F.col("digest")))
    )


def _assign_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster representative's key and the per-document link count for each digest."""
    edges = links.select("member", "root").filter(F.col("member") != F.col("root"))
    components = connected_components(edges).withColumnRenamed("node", "member")
    sets = sets.select("member", "digest", "key", "copies")
    representatives = (
        sets.join(components, "member")
        .groupBy("component")
        .agg(F.min("key").alias("first"))
    )
    link_counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    linked = skew_aware_join(components, representatives, "component").join(
        link_counts, "member"
    )
    return sets.join(linked, "member", "left").select(
        "digest",
        F.coalesce("first", "key").alias("first"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
