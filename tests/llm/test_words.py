import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.llm.batches import balanced, map_text_batches
from feedworks.llm.words import WordBatch
from tests.llm.texts import words

TEXTS = st.lists(st.text("aAbZé中 \n\0_.-1", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_batch_matches_regex_tokenization(texts):
    batch = WordBatch(pa.array(["skipped", *texts])[1:])
    assert batch.counts.tolist() == [len(words(text)) for text in texts]
    for text, start, count in zip(texts, batch.firsts, batch.counts):
        assert not count or batch.text(start, start + count) == " ".join(words(text))


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    shingles = [
        tuple(tokens[i : i + width])
        for tokens in map(words, texts)
        for i in range(len(tokens))
    ]
    hashes = WordBatch(pa.array(texts, pa.string())).shingles(width).tolist()
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_long_word_hashes_depend_on_last_byte_and_chunk_order():
    texts = ["a" * 99 + "b", "a" * 99 + "c", "aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa"]
    assert len(set(WordBatch(pa.array(texts)).shingles(1))) == 4


def test_batches_are_balanced_by_bytes_and_preserve_all_texts():
    texts = ["x" * size for size in (0, 30, 30, 500, 1, 0, 90, 90, 5)]
    batches = [batch.to_pylist() for batch in balanced(pa.array(texts), 100)]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[1:])) <= 100 for batch in batches)
    assert not list(balanced(pa.array([], pa.string()), 100))


def test_map_text_batches_sanitizes_nulls_and_invalid_utf8(spark):
    # The byte FF is deliberately invalid UTF-8.
    df = spark.createDataFrame([(None,), (b"a\xff",)], "raw binary")
    result_df = df.select(
        map_text_batches(
            F.col("raw").cast("string"), lambda: lambda texts: texts, "string"
        )
    )
    assert [text for (text,) in result_df.collect()] == ["", "a\ufffd"]
