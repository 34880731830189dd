"""Classify URLs against rules and a blocklist of any size, using only built-in Spark functions.

Rules and blocklisted URLs become join keys, and each input URL expands to every key it could match.
A blocked Bloom filter of bounded size discards nearly all non-matching keys before any shuffle. An
exact hash join then removes the false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import explode_rows, total
from feedworks.llm.rows import MAX_LIST_BYTES, skew_aware_join
from feedworks.llm.words import lower_ascii
from feedworks.operators.joins import union_all
from feedworks.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)|^$"
# Percent signs to preserve: invalid escapes, and escaped delimiters that change meaning if decoded.
_KEPT_PERCENT = r"(?i)%(?![0-9a-f]{2})|%(?=2[356bf]|3[df])"

# A Bloom filter block is one cache line, and a key sets one bit in each of the block's eight words.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user, default port, ``www.``, fragment, tracking parameters and redundant dots
    and slashes, decodes unnecessary percent escapes, resolves ``..`` and sorts the query parameters.
    """
    host = lower_ascii(
        _percent_decode(F.substring_index(_extract_url_part(url, 1), "@", -1))
    )
    host = F.regexp_replace(host, r"^www\.|(?<!\.)\.*+(:80|:443)?$", "")
    path = _resolve_parent_segments(
        F.regexp_replace(_percent_decode(extract_path(url)), r"/\.?(?=/|$)", "")
    )
    params = F.split(_percent_decode(_extract_url_part(url, 3)), "&")
    non_tracking_params = F.filter(
        params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a few (verdict, host, path) tuples."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    return spark.range(1, numPartitions=1).select(explode_rows(records))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | None = None,
    listed: DataFrame | None = None,
    max_blocks: int = 2**19,
) -> DataFrame:
    """Add or replace the host, path, rule, listed and verdict columns, based on each row's url.

    ``rules`` has the columns verdict (``allow`` or ``block``), host and path. A rule matches URLs on
    its host or any subdomain by path prefix. The longest match wins, and ``block`` wins ties. If no
    rule matches, a URL is blocked when its `canonical_url` equals that of a url in the ``listed``
    blocklist, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Entries without
    a host or verdict are ignored, null paths are treated as empty, and entries are deduplicated.
    Each input row is returned exactly once. The Bloom filter uses at most ``max_blocks`` * 64 bytes;
    an oversized list sends more false positives to the join but does not change the result.
    """
    lookup_df = materialize(_build_lookup_table(pages.sparkSession, rules, listed))
    num_entries, size_bytes, shapes = lookup_df.agg(
        F.count("*"), total(F.octet_length("key") + 64), F.collect_set("shape")
    ).first()
    blocks = min(max(math.ceil(num_entries / _KEYS_PER_BLOCK), 1), max_blocks)

    parsed_df = pages.drop("host", "path", "rule", "listed", "verdict").select(
        F.struct("*").alias("row"),
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    keys = parsed_df.select("url", F.explode(_lookup_keys(sorted(shapes))).alias("key"))
    candidates = _apply_bloom_filter(
        keys.filter(F.col("key").isNotNull()), lookup_df, blocks
    )
    hinted_lookup_df = lookup_df.hint(
        "broadcast" if size_bytes <= MAX_LIST_BYTES else "shuffle_hash"
    )
    is_rule = F.col("shape").isNotNull()
    best_rule = F.max(F.when(is_rule, F.struct(F.length("key"), "verdict", "key")))
    matches = (
        candidates.join(hinted_lookup_df, "key")
        .groupBy("url")
        .agg(best_rule.alias("deciding"), F.bool_or(~is_rule).alias("listed"))
    )
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return skew_aware_join(parsed_df, matches, "url", "left").select(
        "row.*",
        "host",
        "path",
        F.col("deciding.key").alias("rule"),
        F.coalesce("deciding.verdict", blocklist_verdict).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def _extract_url_part(url: Column | str, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, number), F.lit(""))


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, leaving the text unchanged if they are not valid UTF-8."""
    escaped = F.replace(
        F.regexp_replace(text, _KEPT_PERCENT, "%25"), F.lit("+"), F.lit("%2B")
    )
    decoded = F.try_url_decode(escaped)
    return F.when(~decoded.contains("\ufffd"), decoded).otherwise(text)


def _resolve_parent_segments(path: Column) -> Column:
    """Resolve each ``/..`` by removing the preceding path segment."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    resolved = F.aggregate(
        F.array_remove(F.split(path, "/"), ""), F.lit(""), apply_segment
    )
    return F.when(path.contains("/.."), resolved).otherwise(path)


def _page_key(url: Column | str) -> Column:
    """Return a URL's blocklist key. Rule keys never start with a slash, so they cannot collide."""
    return F.concat(F.lit("//"), canonical_url(url))


def _build_lookup_table(
    spark: SparkSession, rules: DataFrame | None, listed: DataFrame | None
) -> DataFrame:
    """Union rule and blocklist keys. Rules also have a verdict and shape (host label count, path length)."""
    if rules is None:
        rules = rule_table(spark, [("allow", "", "")])
    host = lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    )
    valid_rules = rules.filter(
        (host != "") & path.rlike("^(/|$)") & F.col("verdict").isin("allow", "block")
    )
    tables = [
        valid_rules.select(
            F.concat(host, path).alias("key"), "verdict", shape.alias("shape")
        )
    ]
    if listed is not None:
        tables.append(listed.select(_page_key("url").alias("key")).dropna())
    return union_all(tables).distinct()


def _lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Return a URL's blocklist key and one candidate rule key per rule shape."""
    host = F.nullif("host", F.lit(""))
    rule_keys = [
        F.concat(
            F.substring_index(host, ".", -num_labels),
            F.substring("path", 1, path_length),
        )
        for num_labels, path_length in shapes
    ]
    return F.array_distinct(F.array(_page_key("url"), *rule_keys))


def _apply_bloom_filter(
    keys: DataFrame, lookup_df: DataFrame, blocks: int
) -> DataFrame:
    """Build a blocked Bloom filter from ``lookup_df`` and keep the keys whose eight bits are all set."""

    def add_hash_columns(df: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("hash"), F.lit(blocks))
        return df.withColumn("hash", F.xxhash64("key")).withColumn("block", block)

    def bit_mask(word: int) -> Column:
        bit_index = F.shiftrightunsigned("hash", 6 * word).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    words = range(_WORDS_PER_BLOCK)
    block_bits = F.array(*(F.bit_or(bit_mask(word)) for word in words))
    bloom = add_hash_columns(lookup_df).groupBy("block").agg(block_bits.alias("words"))
    all_bits_set = F.least(
        *(F.col("words")[word].bitwiseAND(bit_mask(word)) != 0 for word in words)
    )
    return (
        add_hash_columns(keys)
        .join(F.broadcast(bloom), "block")
        .filter(all_bits_set)
        .select(*keys.columns)
    )
