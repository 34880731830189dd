import math
import random

import pytest

from feedworks.llm import queries
from feedworks.llm.decontamination import (
    find_contamination,
    drop_contaminated,
    match_passages,
)
from feedworks.statements import load_statement
from tests.compare import assert_matches_sql
from tests.llm.texts import documents, kept, random_words, words

ITEM = random_words(30, "item")
BENCHMARK = [
    (10, " ".join(ITEM)),
    (10, " ".join(ITEM)),
    (9, " ".join(ITEM[15:]).upper()),
    (3, "Two words!"),
    (4, "one short item of seven words, élan"),
    (5, "la " * 12),
    (None, " ".join(random_words(12, "nameless"))),
    (6, None),
    (7, "?!"),
]
CORPUS = [
    (1, " ".join(random_words(50, 1) + ITEM[2:14] + random_words(5, 2) + ITEM[16:28])),
    (2, "\n".join(ITEM[:9] + ["other"] + ITEM[10:19])),
    (3, "TWO, words and two words and ÉLAN"),
    (4, "One short item of seven words. élan"),
    (4, "one short item of seven words, Élan"),
    (5, "La! " * 300),
    (6, "la " * 9),
    (7, " ".join(random_words(12, "nameless"))),
    (8, " ".join(random_words(200_000, 3) + ITEM * 5)),
    (9, None),
    (10, ""),
    (None, " ".join(ITEM)),
    (11, " ".join(ITEM[:5])),
    (12, " ".join(ITEM[5:10])),
    (13, "two words"),
    (13, "two words"),
]


def benchmark(spark, rows=BENCHMARK):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def brute_force(text):
    text = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK:
        item = words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        first_words = {ngram[0] for ngram in ngrams}
        for i, word in enumerate(text):
            if word in first_words and tuple(text[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return (
        len(text),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids - {None}),
    )


def test_contamination_matches_brute_force_on_edge_cases(spark):
    rows = find_contamination(documents(spark, CORPUS), benchmark(spark)).collect()
    hit_positions = [
        [i for start, end in row.spans for i in range(start, end)] for row in rows
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_hit, hits, row.item_ids)
        for row, hits in zip(rows, hit_positions)
    ]
    expected = [(doc_id, *brute_force(text)) for doc_id, text in CORPUS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.spans for row in rows if row.doc_id == 1] == [[(50, 62), (67, 79)]]


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = sorted((row for row in CORPUS if not brute_force(row[1])[1]), key=repr)
    assert (
        kept(drop_contaminated(documents(spark, CORPUS), benchmark(spark)))
        == clean_rows
    )


def test_prefix_filter_preserves_all_partial_matches(spark):
    rng = random.Random(0)
    items = {i: random_words(rng.randint(2, 90), i, vocabulary=12) for i in range(12)}
    texts = {}
    for i in range(60):
        edited = [word if rng.random() < 0.93 else "typo" for word in items[i % 12]]
        texts[i] = (
            random_words(rng.randrange(150), -i - 1, 12)
            + edited
            + random_words(9, 99, 12)
        )

    def get_shingles(tokens, width):
        return {
            tuple(tokens[pos : pos + width]) for pos in range(len(tokens) - width + 1)
        }

    expected = set()
    for item_id, item in items.items():
        width = min(3, len(item))
        item_shingles = get_shingles(item, width)
        for doc_id, text in texts.items():
            for start in range(len(text)):
                if tuple(text[start : start + width]) in item_shingles:
                    overlap = len(
                        item_shingles
                        & get_shingles(text[start : start + len(item)], width)
                    )
                    if overlap >= math.ceil(0.75 * len(item_shingles)):
                        expected.add(
                            (doc_id, item_id, start, overlap / len(item_shingles))
                        )

    corpus, passages = (
        [(key, " ".join(tokens)) for key, tokens in dataset.items()]
        for dataset in (texts, items)
    )
    matches_df = match_passages(
        documents(spark, corpus), benchmark(spark, passages), 0.75, width=3
    )
    actual = [
        (row.key.doc_id, item_id, match.start, match.containment)
        for row in matches_df.collect()
        for match in row.matches
        for item_id in match.item_ids
    ]
    assert len(expected) > 100 and sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "corpus, items, hits", [([], BENCHMARK, []), (CORPUS[:2], [], [0, 0])]
)
def test_empty_tables(spark, corpus, items, hits):
    result_df = find_contamination(documents(spark, corpus), benchmark(spark, items))
    assert [row.n_hit for row in result_df.collect()] == hits


def test_report_matches_reference_sql(spark, small):
    report_df = queries.benchmark_contamination(spark, small)
    assert_matches_sql(report_df, small, load_statement("benchmark_contamination"))
