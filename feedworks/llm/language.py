"""Detect a text's language by finding the Zstandard dictionary that compresses it best.

Each language has a raw-content dictionary of its most frequent words, with the most frequent last,
where back-references are cheapest. A text is reduced to its distinct words to prevent self-matches,
and is compressed in short chunks so that the dictionary stays effective throughout the text.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.common import constant_map
from feedworks.llm.batches import map_text_batches
from feedworks.llm.rows import hash_fraction

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_PART_BYTES = 2048
_LONGEST_ENTRY = 64
# Zstandard stores incompressible input raw, so all languages would tie. Padding keeps it compressible.
_PADDING = bytes(64)
# The margin that maps to a score of 0.5.
_EVEN_MARGIN = 0.02
_LETTER_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def learn_dictionaries(
    examples: DataFrame, texts_per_language: int = 3000, dictionary_bytes: int = 2**17
) -> dict[str, bytes]:
    """Build one dictionary per language from text and lang columns, most frequent language first.

    Samples about ``texts_per_language`` full texts per language. Rows are ignored if lang is null
    or ``und``, or if the text contains no letters.
    """
    examples = examples.select("lang", "text").filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    counts = examples.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    counts = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    if not counts:
        return {}

    def deduplicate_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_distinct_words(text) for text in texts.to_pylist()], pa.string()
        )

    words = F.split(map_text_batches("text", lambda: deduplicate_words, "string"), " ")
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    entries = (
        examples.filter(
            hash_fraction("text") * constant_map(counts)[F.col("lang")]
            < texts_per_language
        )
        .select("lang", F.explode_outer(words).alias("word"))
        .filter(F.octet_length("word").between(1, _LONGEST_ENTRY))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= dictionary_bytes // 4)
        .withColumn("filled", F.sum(F.octet_length("word") + 1).over(frequency_window))
        .filter(F.col("filled") <= dictionary_bytes)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False)[
        "word"
    ]
    words_by_lang = dict(
        entries.groupBy("lang").agg(F.array_join(sorted_words, " ")).collect()
    )
    return {
        lang: f" {words_by_lang[lang]} ".encode()
        for lang in counts
        if lang in words_by_lang
    }


def detect_language(
    spark: SparkSession,
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.005,
) -> Column:
    """Detect the language of a full text, returning a struct of lang, margin, score and rejected.

    The margin is the fraction by which the smallest compressed size is below the second smallest,
    and the score maps it to the range 0 to 1. A text with a margin below ``min_margin`` is rejected
    but still gets the best-matching language. Ties go to the language listed first. Null texts and
    texts without letters are rejected with lang ``und`` and score 0, as is every text when
    ``dictionaries`` is empty.
    """
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))
    result_type = pa.struct(
        {
            "lang": pa.string(),
            "margin": pa.float64(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
    )

    def create_detector():
        languages = list(broadcast_dictionaries.value)
        compressors = [
            _compressor(content) for content in broadcast_dictionaries.value.values()
        ]
        if len(languages) == 1:
            compressors.append(_compressor(b""))

        def classify_text(text: str) -> tuple:
            if not languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, 0.0, True
            data = _distinct_words(text)
            chunks = [
                data[i : i + _PART_BYTES] + _PADDING
                for i in range(0, len(data), _PART_BYTES)
            ]
            sizes = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            best = min(range(len(languages)), key=sizes.__getitem__)
            margin = max(0.0, 1 - sizes.pop(best) / min(sizes))
            return (
                languages[best],
                margin,
                margin / (margin + _EVEN_MARGIN),
                margin < min_margin,
            )

        return lambda texts: pa.array(
            [classify_text(text) for text in texts.to_pylist()], result_type
        )

    return map_text_batches(
        text,
        create_detector,
        "lang string, margin double, score double, rejected boolean",
    )


def drop_unidentified(
    documents: DataFrame, dictionaries: Mapping[str, bytes]
) -> DataFrame:
    """Drop documents rejected by `detect_language`, preserving all columns."""
    return documents.filter(
        ~detect_language(documents.sparkSession, "text", dictionaries)["rejected"]
    )


def _distinct_words(text: str) -> bytes:
    words = dict.fromkeys(text.lower().encode().translate(_LETTER_OR_SPACE).split())
    return b" ".join([b"", *words, b""])


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that uses ``content`` as its dictionary.

    The fast strategy with a target length disables literal compression, so savings come only from
    the dictionary.
    """
    content = _PADDING + content
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
