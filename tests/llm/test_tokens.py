from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedworks.llm import queries, tokens
from tests.llm.texts import documents, random_words

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
PARTS = [
    *"aZs9é中😀Σ.,;:!?'|<  \n\t\r\0\x1c\x85\xa0\u2003\u3000\u0301",
    "<|endoftext|>",
    "'ll",
    "the",
]
PARTS += "文的。，、/"


def load_reference_encoder(name):
    path = tokens.tokenizer_file(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splitting_and_caching_preserve_token_ids(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    encoder = tokens.broadcast_encoder(spark, tokens.tokenizer_file(name), True)()
    reference = load_reference_encoder(name)

    @given(
        st.lists(st.lists(st.sampled_from(PARTS), max_size=40).map("".join), max_size=5)
    )
    @settings(max_examples=400, deadline=None, database=None)
    def assert_matches_reference(texts):
        ids, offsets = encoder.ids(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference, texts))

    assert_matches_reference()


@pytest.mark.parametrize("separator", [" ", "\t", "x/", "文。"])
@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_text_is_tokenized_in_small_batches(name, separator):
    load = (
        tokens._load_sentencepiece
        if name.endswith(".model")
        else tokens._load_tokenizers
    )
    vocabulary = load(Path(tokens.tokenizer_file(name)).read_bytes())
    batch_sizes = []

    def encode(texts):
        batch_sizes.append(sum(map(len, texts)))
        return vocabulary.encode(texts)

    text = separator.join(random_words(40_000, 0, vocabulary=10**6))
    counts = tokens.Encoder(vocabulary._replace(encode=encode), with_ids=False).count(
        pa.array([text])
    )
    assert counts.tolist() == [len(load_reference_encoder(name)(text))]
    assert sum(batch_sizes) > 250_000 and max(batch_sizes) < 70_000


@pytest.mark.parametrize("name", VOCABULARIES[::2])
def test_token_count_matches_reference_for_edge_cases(spark, name):
    texts = [
        None,
        "",
        " ",
        "a <|endoftext|> b",
        "same",
        "same",
        " ".join(random_words(50_000, 1)),
        "x" * 9999,
    ]
    count_col = tokens.token_count(spark, "text", tokens.tokenizer_file(name))
    df = documents(spark, [(None, text) for text in texts])
    reference = load_reference_encoder(name)
    assert [n for (n,) in df.select(count_col).collect()] == [
        len(reference(text or "")) for text in texts
    ]
    assert not documents(spark, []).select(count_col).collect()


def test_count_tokens_report_matches_reference(spark, small):
    reference = load_reference_encoder("byte_bpe_50k.json")
    rows = spark.read.parquet(f"{small}/documents.parquet").collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(reference(row.text))) for row in rows
    ]
    expected = sorted((*row, row[2] > 512) for row in counts)
    assert sorted(queries.count_tokens(spark, small).collect()) == expected
