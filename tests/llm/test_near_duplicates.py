import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedworks.llm import chosen_path, queries, set_links
from feedworks.llm.chosen_path import compute_sketches, plan_runs
from feedworks.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from feedworks.statements import load_statement
from tests.compare import assert_matches_sql
from tests.llm.texts import documents, kept, random_words, words


def brute_force(rows):
    """Return each row's document ID, cluster ID and link count, using exact Jaccard similarity."""
    shingle_sets = []
    for doc_id, text in rows:
        tokens = words((text or "").lower()) if doc_id is not None else []
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    adjacency = []
    for row_index, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        )
        matches = {
            other
            for other, n in overlaps.items()
            if 5 * n >= 4 * len(shingles | shingle_sets[other])
        }
        adjacency.append(matches - {row_index})
    labels = [doc_id for doc_id, _ in rows]
    while labels != (
        next_labels := [
            min(labels[n] for n in {i, *links}) for i, links in enumerate(adjacency)
        ]
    ):
        labels = next_labels
    return sorted(
        (
            (row[0], label, len(links))
            for row, label, links in zip(rows, labels, adjacency)
        ),
        key=repr,
    )


def found(clusters_df):
    return sorted(
        map(tuple, clusters_df.select("doc_id", "class_id", "n_links").collect()),
        key=repr,
    )


TEXT = random_words(104, "text")
EDGE_CASE_ROWS = [
    (5, " ".join(TEXT)),
    (5, " ".join(TEXT)),
    (6, ", ".join(TEXT).upper()),
    (7, " ".join(TEXT[:84])),
    (8, " ".join(TEXT[21:])),
    (8, " ".join(random_words(50, "other"))),
    (None, " ".join(TEXT)),
    (9, None),
    (10, None),
    (11, ""),
    (12, "Très court"),
    (13, "TRÈS court!"),
    (14, "très court texte"),
    (15, " ".join(random_words(150_000, "long"))),
    (
        16,
        " ".join(random_words(150_000, "long")[:140_000] + random_words(9_000, "end")),
    ),
    (
        17,
        " ".join(
            random_words(150_000, "long")[:100_000] + random_words(50_000, "tail")
        ),
    ),
]


def test_clusters_edge_cases_and_pair_at_exact_threshold(spark):
    expected = brute_force(EDGE_CASE_ROWS)
    assert {(7, 5, 3), (8, 8, 0), (13, 12, 1), (16, 15, 1), (17, 17, 0)} <= set(
        expected
    )
    assert found(cluster_near_duplicates(documents(spark, EDGE_CASE_ROWS))) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    expected = [row for row in EDGE_CASE_ROWS[1:] if row[0] not in (6, 7, 13, 16)]
    assert kept(drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))) == sorted(
        expected, key=repr
    )


def test_partitioning_preserves_links_in_dense_clusters_chains_and_shared_passages(
    spark,
):
    rng = random.Random(1)
    base = random_words(150, "base")
    passage = random_words(70, "passage")
    chain_words = random_words(600, "ribbon")
    dense_cluster = [
        [word if rng.random() < 0.99 else f"x{n}" for word in base] for n in range(150)
    ]
    shared_passage_texts = [
        passage + random_words(rng.randint(3, 80), n) for n in range(150)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 500, 7)]
    texts = dense_cluster + [base] * 150 + shared_passage_texts + chain
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), bucket_size=16, block_size=20
    )
    assert found(clusters_df) == brute_force(rows)


def test_large_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tiles, original_tiles = [], set_links._tiles
    monkeypatch.setattr(
        set_links,
        "_tiles",
        lambda *args: tiles.append(original_tiles(*args)) or tiles[0],
    )
    base = random_words(200, "base")
    rows = [
        (n, " ".join([*base[: n % 200], f"x{n}", *base[n % 200 :]]))
        for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), block_size=32)
    assert sorted(found(clusters_df)) == [(n, 0, 2999) for n in range(3000)]
    assert tiles[0].count() <= 3 * len(rows)


def test_splits_per_text_do_not_grow_with_shared_passage_frequency(spark, monkeypatch):
    original_split = chosen_path._split
    passage = random_words(30, "passage")

    def measure_splits_per_text(num_texts):
        splits = []
        monkeypatch.setattr(
            chosen_path,
            "_split",
            lambda *args: splits.append(original_split(*args)) or splits[-1],
        )
        texts = [passage + random_words(90, n) for n in range(num_texts)]
        rows = list(
            enumerate(map(" ".join, texts + [text[:-20] for text in texts[::10]]))
        )
        assert found(
            cluster_near_duplicates(documents(spark, rows), bucket_size=16)
        ) == brute_force(rows)
        return sum(children_df.count() for children_df in splits) / len(rows)

    assert measure_splits_per_text(200) <= 1.1 * measure_splits_per_text(40)


def test_finds_pairs_sharing_one_rare_token_in_large_bucket(spark):
    tokens = np.random.default_rng(0).integers(0, 2**31, (260, 64), np.int32)
    _, min_overlap = plan_runs(0.8, 0.999, 1)
    tokens[:, : min_overlap - 1] = tokens[0, : min_overlap - 1]
    for pair in range(30):
        tokens[2 * pair + 1, min_overlap + pair] = tokens[2 * pair, min_overlap + pair]
    bits = (tokens[:, None, :] >> np.arange(chosen_path.SKETCH_BITS)[:, None]) & 1
    sketches = np.packbits(bits, axis=2).view(np.int64)[:, :, 0]
    rows = list(zip(range(len(tokens)), tokens.tolist(), sketches.tolist()))
    sets_df = spark.createDataFrame(
        rows, "member bigint, tokens array<int>, sketch array<bigint>"
    )
    groups = (
        chosen_path.find_candidate_groups(sets_df, 0.8, 0.999, 16)
        .toPandas()
        .groupby("clump")
        .member.agg(set)
    )
    assert all({2 * pair, 2 * pair + 1} in list(groups) for pair in range(30))


def test_empty_input_returns_no_clusters(spark):
    assert not cluster_near_duplicates(documents(spark, [])).collect()


def test_report_matches_brute_force_and_reference_sql(spark, medium):
    rows = (
        spark.read.parquet(f"{medium}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report_df = queries.near_duplicate_classes(spark, medium)
    assert found(report_df) == brute_force(rows)
    assert_matches_sql(report_df, medium, load_statement("near_duplicate_classes"))


def test_token_match_rate_estimates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**64, (300, 100), np.uint64)
    (left, _), (right, _) = compute_sketches(list(hashes[:, :90])), compute_sketches(
        list(hashes[:, 10:])
    )
    match_rates = (left == right).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(0.05, abs=0.01)


def test_run_count_increases_with_recall_and_depth():
    assert plan_runs(0.8, 0.8, 1)[0] == 1
    assert (
        plan_runs(0.8, 0.9, 5)[0]
        < plan_runs(0.8, 0.999, 5)[0]
        < plan_runs(0.8, 0.999, 20)[0]
    )
    with pytest.raises(ValueError, match="out of reach"):
        plan_runs(0.01, 0.999, 3)
