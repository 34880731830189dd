import random

from pyspark.sql import functions as F

from feedworks.llm import queries
from feedworks.llm.language import (
    drop_unidentified,
    detect_language,
    learn_dictionaries,
)
from tests.llm.texts import documents, kept

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": ["ka", "mo", "ri", "tun", "sel"],
    "zh": ["ще", "до", "вал", "ни", "ку"],
}


def generate_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def train_dictionaries(spark, rows):
    return learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))


def detect_languages(spark, texts, dictionaries, **options):
    df = documents(spark, [(None, text) for text in texts])
    return [
        pred
        for (pred,) in df.select(
            detect_language(spark, "text", dictionaries, **options)
        ).collect()
    ]


def test_training_and_detection_handle_edge_cases(spark):
    examples = [
        (generate_text(lang, 300, seed), lang)
        for seed, lang in enumerate(["ka", "zh", "zh"])
    ]
    examples += [(None, "xx"), ("123", "yy"), ("no label", None), ("unknown", "und")]
    dictionaries = train_dictionaries(spark, examples * 2)
    assert list(dictionaries) == ["zh", "ka"]

    valid_texts = [
        generate_text("ka", 20, 9).upper(),
        generate_text("zh", 20, 9),
        "kamorika " * 99_999 + generate_text("zh", 90, 9),
    ]
    predictions = detect_languages(
        spark, [*valid_texts, None, "", "12 + 3 = ²", "q"], dictionaries
    )
    assert [pred.lang for pred in predictions] == [
        "ka",
        "zh",
        "zh",
        "und",
        "und",
        "und",
        "zh",
    ]
    assert all(0.5 < pred.score < 1 and not pred.rejected for pred in predictions[:3])
    assert all(pred.score == 0 and pred.rejected for pred in predictions[3:])

    rows = [
        (1, valid_texts[0]),
        (1, valid_texts[0]),
        (None, valid_texts[1]),
        (2, None),
        (3, "q"),
    ]
    assert kept(drop_unidentified(documents(spark, rows), dictionaries)) == sorted(
        rows[:3], key=repr
    )
    assert not detect_languages(spark, [], dictionaries)


def test_low_margin_prediction_is_rejected(spark):
    shared_dictionary = f" {generate_text('ka', 500)} ".encode()
    (pred,) = detect_languages(
        spark,
        [generate_text("ka", 50, 1)],
        {"first": shared_dictionary, "second": shared_dictionary},
    )
    assert (pred.lang, pred.margin, pred.rejected) == ("first", 0, True)


def test_detection_with_zero_or_one_language(spark):
    assert train_dictionaries(spark, []) == {}
    assert detect_languages(spark, ["word"], {})[0].lang == "und"
    known, unknown = detect_languages(
        spark,
        [generate_text("ka", 9, 1), "xyz"],
        {"ka": generate_text("ka", 500).encode()},
    )
    assert (known.lang, known.rejected, unknown.lang, unknown.rejected) == (
        "ka",
        False,
        "ka",
        True,
    )


def test_held_out_accuracy(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.identify_languages(spark, medium)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang == row.lang_pred for row in predictions)
        >= 0.97 * len(predictions)
        > 100
    )
    assert sum(row.rejected for row in predictions) <= 0.02 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    df = documents(spark, [(n, generate_text("ka", 20, n)) for n in range(40)])
    df = df.withColumn("lang", F.when(queries.held_out(), "secret").otherwise("ka"))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.identify_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {"ka"} and any(
        row.held_out for row in predictions
    )
