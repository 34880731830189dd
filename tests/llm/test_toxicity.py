"""Tests for toxicity scoring. All abusive texts are synthetic."""

import pytest

from feedworks.llm import queries
from feedworks.llm.lexicon_learning import learn_lexicon
from feedworks.llm.toxicity import Lexicon, Matcher, drop_toxic, deobfuscate, toxicity
from tests.llm.test_language import generate_text
from tests.llm.texts import documents, kept

WEIGHTS = {"idiot*": 1.0, "loser": 1.0, "trash": 0.5, "worthless": 1.0, "jerk+": 1.0}
LEXICON = Lexicon(WEIGHTS, exceptions=["trash can"], cutoff=0.1)


def found(text):
    terms = list(LEXICON.weights)
    return [
        terms[index]
        for _, index in Matcher(terms, LEXICON.exceptions).find(deobfuscate(text))
    ]


def scores(spark, texts, lexicon=LEXICON):
    df = documents(spark, [(None, text) for text in texts])
    return [score for (score,) in df.select(toxicity("text", lexicon)).collect()]


@pytest.mark.parametrize(
    "text, term",
    [
        ("You IDIOTS!", "idiot*"),
        ("1d10t", "idiot*"),
        ("\u0456d\u0456\u043et", "idiot*"),
        ("W\u039fR\u0422\u0397LESS", "worthless"),
        ("ｉｄｉｏｔ", "idiot*"),
        ("id\u200biot", "idiot*"),
        ("«!d!ot»", "idiot*"),
        ("1o$3r!!", "loser"),
        ("loser$$$", "loser"),
        ("w0rthle$$", "worthless"),
        ("trash can, trash", "trash"),
        ("trash cannot", "trash"),
        ("jerk, jerks", "jerk+"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert found(text) == [term]


@pytest.mark.parametrize(
    "text", ["closer", "losers", "a Trash-Can", "trash can trash can", "10537", ""]
)
def test_benign_texts_have_no_matches(text):
    assert not found(text)


def test_scores_increase_with_weight_and_decrease_with_length(spark):
    toxic_tail_text = "fine " * 100_000 + "loser " * 99
    texts = [
        None,
        "",
        "fine",
        "loser " + "fine " * 200,
        "trash",
        "loser",
        "loser loser",
        toxic_tail_text,
    ]
    actual = scores(spark, texts)
    assert (
        actual[:3] == [0, 0, 0]
        and 0 < actual[3] < 0.5 < actual[4] < actual[5] < actual[6] < 1
    )
    assert actual[5] == pytest.approx(1 / (1 + 0.1 * 21**0.5)) and actual[7] > 0.5
    assert scores(spark, [toxic_tail_text], LEXICON._replace(background=0.001)) == [0]
    assert scores(spark, ["loser"], Lexicon({}, [])) == [0] and scores(spark, []) == []


def test_only_toxic_rows_are_dropped(spark):
    rows = [
        (1, "fine"),
        (1, "fine"),
        (None, None),
        (2, ""),
        (2, "loser"),
        (None, "idiot"),
    ]
    assert kept(drop_toxic(documents(spark, rows), LEXICON)) == sorted(
        rows[:4], key=repr
    )


def test_learns_stems_without_overfitting_to_duplicated_text(spark):
    texts = [(generate_text("ka", 60, n), 0) for n in range(150)]
    texts += [
        (f"{generate_text('ka', 60, -n)} grok{n * 'a'} grok{n * 'u'}", 1)
        for n in range(1, 21)
    ]
    texts += [(f"{generate_text('ka', 60, 999)} groki groko bystander", 1)] * 40
    texts += [(None, 1), ("", 0), ("unlabelled", None)]
    labels = [(n, toxic) for n, (_, toxic) in enumerate(texts)] * 2 + [(None, 1)]
    lexicon = learn_lexicon(
        documents(spark, [(n, text) for n, (text, _) in enumerate(texts)]),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        Lexicon({}),
    )
    assert list(lexicon.weights) == ["grok+"]
    unseen_score, benign_score = scores(
        spark, [generate_text("ka", 60, 500) + " groke gr0ky", "bystander"], lexicon
    )
    assert unseen_score >= 0.5 > benign_score


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_falls_back_to_base_lexicon_when_a_class_is_missing(spark, labels):
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    assert learn_lexicon(documents(spark, [(1, "text")]), labels, LEXICON) == LEXICON


def test_held_out_precision_and_recall(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = (
        queries.score_toxicity(spark, medium)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.85 * max(
        sum(row.toxic for row in rows), sum(row.predicted for row in rows), 1
    )
