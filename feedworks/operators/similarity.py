"""Skew-resistant self-joins that pair rows by exact match or an edit distance of one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.components import match_keys
from feedworks.operators.skew import detect_skewed_keys, with_group_aggregates
from feedworks.sources.scratch import materialize

_PIECE_LENGTH = 64
_MEMBERS_PER_TILE = 256


def one_edit_pairs(
    df: DataFrame, key: str, text: str, block_cols: Sequence[str] = ()
) -> DataFrame:
    """Return row pairs within a block at Levenshtein distance one, as structs a and b.

    An edit inserts, deletes or replaces one code point. ``key`` must be unique, and ``text`` must
    be unique within a block. Struct a holds the smaller key. Matching strings become equal after
    deleting at most one code point from each (symmetric delete), so candidates are joined on hashes
    of those deletions. The cost scales with the number of near matches rather than the block size.
    """
    signatures = _deletion_hashes(df, key, F.col(text), block_cols).hint("merge")
    candidates = (
        signatures.toDF("key_a", "mark")
        .join(signatures.toDF("key_b", "mark"), "mark")
        .filter(F.col("key_a") < F.col("key_b"))
        .select("key_a", "key_b")
        .distinct()
    )
    records = df.select(key, F.struct(*df.columns))
    return (
        candidates.join(records.toDF("key_a", "a"), "key_a")
        .join(records.toDF("key_b", "b"), "key_b")
        .filter(F.levenshtein(f"a.{text}", f"b.{text}", 1) == 1)
        .select("a", "b")
    )


def _deletion_hashes(
    df: DataFrame, key: str, text: Column, block_cols: Sequence[str]
) -> DataFrame:
    """Hash each string and every variant of it with one code point deleted.

    Long strings are split into chunks, and each chunk's prefix and suffix are hashed once, keeping
    the cost subquadratic in the string length. Chunk boundaries follow the shorter string of a
    pair, which may be this string or a match with one fewer code point.
    """
    length = F.length(text)
    shorter_length = F.col("shorter")
    start = F.col("start")
    min_length = F.when(length > _PIECE_LENGTH, length - 1).otherwise(length)
    chunk_size = F.greatest(F.lit(_PIECE_LENGTH), F.sqrt(shorter_length).cast("int"))
    suffix_length = F.greatest(shorter_length - start - chunk_size, F.lit(0))
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(shorter_length - 1, F.lit(0)), chunk_size
    )
    chunks = (
        df.withColumn("shorter", F.explode(F.sequence(min_length, length)))
        .withColumn("start", F.explode(chunk_starts))
        .select(
            key,
            F.xxhash64(
                *block_cols, F.left(text, start), F.right(text, suffix_length)
            ).alias("around"),
            F.substr(text, start + 1, length - start - suffix_length).alias("piece"),
        )
    )
    # The position just past the end deletes nothing, which yields the unmodified chunk.
    positions = F.sequence(F.lit(1), F.length("piece") + 1)
    signatures = F.transform(
        positions,
        lambda pos: F.xxhash64("around", F.overlay("piece", F.lit(""), pos, 1)),
    )
    return chunks.select(key, F.explode(F.array_distinct(signatures)))


def block_pairs(df: DataFrame, key: str, rules: Sequence[Sequence[str]]) -> DataFrame:
    """Return pairs (key_a < key_b) that match on every column of a blocking rule, once per rule.

    Nulls never match. Large blocks are salted into tiles, and each task joins a pair of tiles.
    """
    members = match_keys(df, key, rules)
    members = with_group_aggregates(
        members, detect_skewed_keys(members, ["trait"]), size=F.count("*")
    )
    members = materialize(members.filter(F.col("size") > 1))
    num_tiles = F.ceil(F.col("size") / _MEMBERS_PER_TILE)
    tile = F.pmod(F.xxhash64(key), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    join_keys = ["trait", "tile_a", "tile_b"]
    left = members.select("trait", tile, all_tiles, key).toDF(*join_keys, "key_a")
    right = members.select("trait", all_tiles, tile, key).toDF(*join_keys, "key_b")
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("key_a < key_b")
        .select("key_a", "key_b")
    )


def near_duplicates(
    df: DataFrame, key: str, text: str, block_cols: Sequence[str]
) -> DataFrame:
    """Find all row pairs within a block whose strings are at most one edit apart.

    Returns key_a (the smaller key), key_b, the blocking columns and edits. Matching runs on
    distinct strings. The matches are then joined back to their rows, salted by tile, so that a
    very frequent string is spread across tasks.
    """
    members = with_group_aggregates(
        df,
        detect_skewed_keys(df, [*block_cols, text]),
        spelling=F.min(key),
        users=F.count("*"),
    )
    members = materialize(
        members.withColumn("tiles", F.ceil(F.col("users") / _MEMBERS_PER_TILE))
    )
    distinct_df = members.filter(F.col(key) == F.col("spelling"))
    record = F.struct(*distinct_df.columns)
    exact_pairs = distinct_df.filter(F.col("users") > 1).select(
        record.alias("a"), record.alias("b")
    )
    pairs = one_edit_pairs(distinct_df, key, text, block_cols).unionByName(exact_pairs)

    tiled = members.select("spelling", F.pmod(F.xxhash64(key), "tiles"), key)
    for side in "ab":
        tile = F.explode(F.sequence(F.lit(0), F.col(f"{side}.tiles") - 1))
        pairs = (
            pairs.select("*", f"{side}.spelling", tile.alias("tile"))
            .join(
                tiled.toDF("spelling", "tile", f"key_{side}").hint("merge"),
                ["spelling", "tile"],
            )
            .drop("spelling", "tile")
        )
    is_fuzzy_match = F.col("a.spelling") != F.col("b.spelling")
    return pairs.filter(is_fuzzy_match | (F.col("key_a") < F.col("key_b"))).select(
        F.least("key_a", "key_b").alias("key_a"),
        F.greatest("key_a", "key_b").alias("key_b"),
        *(f"a.{name}" for name in block_cols),
        is_fuzzy_match.cast("int").alias("edits"),
    )
