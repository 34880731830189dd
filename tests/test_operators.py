"""Test operators against brute-force results on both the regular and skewed-key code paths."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedworks.operators import skew
from feedworks.operators.components import connected_components, star_edges
from feedworks.operators.dedup import latest_per_key
from feedworks.operators.gaps import find_gaps
from feedworks.operators.joins import broadcast_if_small, prefilter_by_keys, salted_join
from feedworks.operators.ordering import with_neighbours, with_running_aggregates
from feedworks.operators.similarity import near_duplicates
from feedworks.operators.skew import (
    SkewedKeys,
    find_frequent_values,
    detect_skewed_keys,
    with_group_aggregates,
)
from feedworks.session import default_settings
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def like_a_large_table(spark):
    """Disable partition coalescing and auto-broadcast, and enable skew detection on tiny inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        skew.SAMPLE_FRACTION: "1",
        skew.MIN_SKEWED_ROWS: "1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 7 and the null key each hold about a third of the rows."""
    rng = random.Random(0)
    rows = [
        (rng.choice([7, None, rng.randrange(300)]), i, rng.choice([None, *range(9)]))
        for i in range(900)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key bigint, at bigint, amount bigint")


@pytest.fixture(params=["split", "unsplit"])
def groups(request, skewed):
    if request.param == "unsplit":
        return SkewedKeys(("key",), {})
    return detect_skewed_keys(skewed, ["key"])


def test_detects_only_skewed_keys(skewed):
    assert len(detect_skewed_keys(skewed, ["key"]).parts) == 2
    assert not detect_skewed_keys(skewed, ["at"])
    assert not detect_skewed_keys(skewed.limit(0), ["key"])


def test_latest_per_key_ignores_input_order_and_duplicates(spark):
    rows = [(1, 2, "a"), (1, 2, "b"), (1, None, "z"), (1, 1, "z")]
    rows += [(None, None, None), (None, None, "a")]
    for input_rows in (rows, rows[::-1] * 2):
        df = spark.createDataFrame(input_rows, "key int, version int, text string")
        latest = latest_per_key(df, ["key"], "version")
        assert_same_rows(latest.collect(), [(1, 2, "b"), (None, None, "a")])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, groups, how):
    right_df = spark.range(1, 200, 2).select(F.col("id").alias("key"), -F.col("id"))
    expected = skewed.join(right_df, "key", how)
    assert_same_rows(
        salted_join(skewed, right_df, groups, "at", how).collect(), expected.collect()
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, skewed):
    skewed_keys = detect_skewed_keys(skewed, ["key"])
    joined = salted_join(skewed, spark.range(300).toDF("key"), skewed_keys, "at")
    key_partitions = joined.select("key", F.spark_partition_id()).distinct().collect()
    assert Counter(key for key, _ in key_partitions)[7] > 2


def test_group_aggregates_match_window_function(skewed, groups):
    expected = skewed.withColumn("all", F.sum("amount").over(Window.partitionBy("key")))
    actual = with_group_aggregates(skewed, groups, all=F.sum("amount"))
    assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_neighbours_match_lag_and_lead_and_ignore_duplicates(skewed, groups, keys):
    window = Window.partitionBy(*keys).orderBy("at")
    expected = skewed.select("at", F.lag("at").over(window), F.lead("at").over(window))
    actual = with_neighbours(skewed.union(skewed), ["at"], groups if keys else None)
    assert_same_rows(
        actual.select("at", "previous.at", "next.at").collect(), expected.collect()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, groups, keys):
    amount = F.col("amount")
    window = Window.partitionBy(*keys).orderBy(F.desc("at"))
    sparse_col = F.when(F.col("at") % 200 == 0, -F.col("at"))
    expected = skewed.select(
        "*", F.sum(amount).over(window), F.max(sparse_col).over(window)
    )
    actual = with_running_aggregates(
        skewed,
        [F.desc("at")],
        groups if keys else None,
        {"sum": amount},
        {"most": sparse_col},
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_frequent_values_are_exact(skewed):
    counts = Counter(
        (name, row[name]) for row in skewed.collect() for name in ("key", "amount")
    )
    expected = [(*value, count, 900) for value, count in counts.items() if count >= 90]
    assert_same_rows(
        find_frequent_values(skewed, ["key", "amount"], 0.1).collect(), expected
    )


def test_broadcasts_only_within_size_limit(spark, skewed):
    keys_df = spark.createDataFrame([(None,), (7,)], "key bigint")
    assert {row.key for row in prefilter_by_keys(skewed, keys_df, "key").collect()} == {
        None,
        7,
    }
    assert prefilter_by_keys(skewed, keys_df, "key", max_bytes=100) is skewed
    assert broadcast_if_small(keys_df, max_bytes=100) is keys_df
    assert broadcast_if_small(keys_df, max_bytes=1000) is not keys_df
    wide_df = keys_df.withColumn("note", F.repeat(F.lit("x"), 1000))
    assert broadcast_if_small(wide_df, max_bytes=1000) is wide_df


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5, 5, None],
        [-(2**63), -(2**63) + 2, -1, 0, 63, 64, 2**63 - 3, 2**63 - 1],
        random.Random(0).choices(range(-2000, 2000), k=3000),
        random.Random(0).choices(range(2**45), k=300),
    ],
)
def test_find_gaps_matches_sorted_scan(spark, ids):
    sorted_ids = sorted(set(ids) - {None})
    expected = [
        (a + 1, b - 1, b - a - 1)
        for a, b in itertools.pairwise(sorted_ids)
        if b - a > 1
    ]
    df = spark.createDataFrame([(value,) for value in ids], "id bigint")
    assert_same_rows(find_gaps(df, "id").collect(), expected)


@pytest.mark.parametrize("edges_per_task", [10_000, 250])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(-200, 200)] + [
        (2**62, i) for i in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(300)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    labels = connected_components(edges_df, edges_per_task)
    actual = labels.groupBy("component").agg(F.collect_list("node")).collect()
    components = sorted(map(sorted, set(expected.values())))
    assert sorted(sorted(nodes) for _, nodes in actual) == components


def test_star_edges_link_matching_rows_and_ignore_nulls(spark):
    rows = [
        (3, "x", None),
        (1, "x", None),
        (2, "x", "y"),
        (4, None, "x"),
        (5, None, "y"),
    ]
    people = spark.createDataFrame(rows, "id bigint, one string, other string")
    edges = star_edges(people, "id", [["one"], ["other"]])
    assert_same_rows(edges.collect(), [(1, 2), (1, 3), (2, 5)])


def reference_edit_distance(a, b):
    """Return the edit distance if it is 0 or 1, otherwise None."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return 0 if a == b else 1 if a[1:] in (b, b[1:]) or a == b[1:] else None


@pytest.mark.parametrize(
    "lengths", [(1, 2, 5), (63, 64, 65, 128, 129), (4224, 4225, 4226)]
)
def test_near_duplicates_match_pairwise_comparison(spark, lengths):
    rng, names = random.Random(0), []
    for length in lengths:
        name = "".join(rng.choices("abé😀", k=length))
        for pos in [
            0,
            length - 1,
            length,
            63,
            64,
            65,
            *rng.choices(range(length), k=4),
        ]:
            names += [
                name[:pos] + char + name[pos + skip :]
                for char in ("", "é")
                for skip in (0, 1)
            ]
    rows = [
        (row_id, rng.choice("xxy"), name) for row_id, name in enumerate(names) if name
    ]
    expected = [
        (a[0], b[0], a[1], distance)
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1]
        and (distance := reference_edit_distance(a[2], b[2])) is not None
    ]
    people = spark.createDataFrame(rows, "id bigint, zip string, name string")
    assert_same_rows(near_duplicates(people, "id", "name", ["zip"]).collect(), expected)


def test_near_duplicates_include_all_pairs_for_frequent_values(spark):
    name = F.when(F.col("id") < 600, "ann").otherwise("anne").alias("name")
    pairs = near_duplicates(spark.range(900).select("id", name), "id", "name", [])
    assert pairs.count() == pairs.distinct().count() == 900 * 899 // 2
