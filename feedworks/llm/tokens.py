"""Tokenize whole texts or count their tokens, exactly matching the tokenizer library's output.

Texts are split into segments at safe boundaries, which no token spans. Segments are encoded in
batches balanced by byte size, so the library needs no more memory for a very long text than for many
short ones. Segments repeat often, so each worker caches recent ones to avoid re-encoding them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from feedworks.llm.batches import (
    balanced,
    lengths_to_offsets,
    map_text_batches,
    positions_within_runs,
    utf8_buffers,
)

TEXT_BATCH_BYTES = 4 * 2**20
_PIECE_BATCH_BYTES = 2**16
_MEMORY_BYTES = 32 * 2**20

# A segment may start at whitespace after a visible character, at punctuation after a letter, or at
# CJK punctuation after an ideograph.
_WHITESPACE = " \n\t"
_PUNCTUATION = ".,;:!?/"
_CJK_PUNCTUATION = "。，、"
# Contexts in which splitting before the character at {0} must not change the tokenization.
_BOUNDARY_TEST_TEMPLATE = (
    "It{0}is{0} so{0}{0}2{0}4{0}\n.{0}'s é{0}ü  {0}\t中{0}文{0}x{0}\u0301 a{0})b{0}"
)
# Serialized protobuf normalizer_spec { add_dummy_prefix: false }. Append to a model to override it.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Vocabulary(NamedTuple):
    """A tokenizer's batch encode function, tokens that may span a boundary, and text prefix."""

    encode: Callable[[list[str]], list[list[int]]]
    spanning: list[str]
    prefix: str = ""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Count the tokens in a whole text (0 if null or empty). Only counts are returned to the JVM.

    ``tokenizer`` is the path of a ``.json`` file for tokenizers or a ``.model`` file for
    sentencepiece. No special tokens are added, and there is no padding or truncation. Special token
    strings inside a text get the library's default handling.
    """
    get_encoder = broadcast_encoder(spark, tokenizer, with_ids=False)

    def make_counter():
        count = get_encoder().count
        return lambda texts: pa.array(count(texts))

    return map_text_batches(text, make_counter, "bigint", TEXT_BATCH_BYTES)


def broadcast_encoder(
    spark: SparkSession, tokenizer: str, with_ids: bool
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get the worker's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"vocabulary": Path(tokenizer).read_bytes()}
    )
    load = _load_sentencepiece if tokenizer.endswith(".model") else _load_tokenizers

    def get_encoder() -> Encoder:
        # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(load(state["vocabulary"]), with_ids)
        return state["encoder"]

    return get_encoder


class Encoder:
    """Encodes batches of texts segment by segment, caching the results.

    Each boundary character is tested against the tokenizer and used only if splitting there leaves
    the tokens unchanged. A tokenizer whose tokens span words therefore receives unsplit texts.
    """

    def __init__(self, vocabulary: Vocabulary, with_ids: bool):
        self._encode, self._spanning, self._prefix = vocabulary
        self._with_ids = with_ids
        self._boundaries = "".join(
            filter(self._is_safe, _WHITESPACE + _PUNCTUATION + _CJK_PUNCTUATION)
        )
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, text_offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._lengths[cache_indices])[text_offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        cache_indices, text_offsets = self._look_up(texts)
        lengths = self._lengths[cache_indices]
        positions = np.repeat(
            lengths_to_offsets(self._lengths)[cache_indices], lengths
        ) + positions_within_runs(lengths)
        return self._ids[positions], lengths_to_offsets(lengths)[text_offsets]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's cache index and each text's segment offset, encoding cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        if self._prefix:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, self._prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        segments, text_offsets = _split(texts, self._boundaries)
        cache_indices = (
            pc.index_in(segments, self._pieces)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        is_miss = cache_indices < 0
        misses = segments.filter(is_miss).dictionary_encode()
        cache_indices[is_miss] = len(self._pieces) + misses.indices.to_numpy()
        self._remember(misses.dictionary)
        return cache_indices, text_offsets

    def _remember(self, segments: pa.Array) -> None:
        lengths, ids = [self._lengths], [self._ids]
        for batch in balanced(segments, _PIECE_BATCH_BYTES):
            encoded = self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            lengths.append(np.fromiter(map(len, encoded), np.int32))
            if self._with_ids:
                ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
        self._pieces = pa.concat_arrays([self._pieces, segments])
        self._lengths, self._ids = np.concatenate(lengths), np.concatenate(ids)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._lengths, self._ids = np.empty(0, np.int32), np.empty(0, "<u4")

    def _is_safe(self, character: str) -> bool:
        text = character.join(
            [_BOUNDARY_TEST_TEMPLATE.format(character), *self._spanning, "end"]
        )
        text_tokens, *segment_tokens = self._encode(
            [text, *_split(pa.array([text]), character)[0].to_pylist()]
        )
        return text_tokens == list(chain.from_iterable(segment_tokens))


def _split(texts: pa.Array, boundaries: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts before ``boundaries`` (zero-copy). Return segments and each text's segment offset."""
    data, offsets = utf8_buffers(texts)
    positions = np.flatnonzero(_byte_mask(boundaries)[data[3:]]) + 3
    prev_byte = data[positions - 1]
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    # There is no whitespace between U+00C0 and U+07FF, or between U+4000 and U+FFFF.
    after_multibyte = (prev_byte >= 0x80) & (
        (data[positions - 2] >= 0xC3) | (data[positions - 3] >= 0xE4)
    )
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | after_multibyte
    is_start = np.zeros(len(data) + 1, bool)
    is_start[positions] = np.where(
        _byte_mask(_WHITESPACE)[data[positions]], after_visible, after_letter
    )
    for punctuation in set(boundaries) & set(_CJK_PUNCTUATION):
        is_start[_after_ideographs(data, punctuation)] = True
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
    return segments, np.searchsorted(starts, offsets)


def _after_ideographs(data: np.ndarray, punctuation: str) -> np.ndarray:
    """Return byte offsets where three-byte ``punctuation`` follows U+5000 to U+8FFF (all letters)."""
    first, second, third = punctuation.encode()
    positions = np.flatnonzero(data[3:-2] == first) + 3
    lead = data[positions - 3]
    return positions[
        (data[positions + 1] == second)
        & (data[positions + 2] == third)
        & (lead >= 0xE5)
        & (lead <= 0xE8)
    ]


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("ascii", "ignore")))


def _load_tokenizers(vocabulary: bytes) -> Vocabulary:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Vocabulary(
        encode,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )


def _load_sentencepiece(vocabulary: bytes) -> Vocabulary:
    """Load a SentencePiece model. Any dummy prefix space must apply only to a text's first segment."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary, num_threads=1)
    no_prefix_model = SentencePieceProcessor(
        model_proto=vocabulary + _NO_DUMMY_PREFIX, num_threads=1
    )
    spans_boundary = re.compile(
        rf"\S[{_WHITESPACE}]|[^\W_][{_PUNCTUATION}{_CJK_PUNCTUATION}]"
    ).search
    spanning = list(
        filter(
            spans_boundary,
            (model.id_to_piece(n).replace("▁", " ") for n in range(len(model))),
        )
    )
    test_texts = [
        prefix + _BOUNDARY_TEST_TEMPLATE.format(" ") for prefix in ("", " ", "\n")
    ]
    if no_prefix_model.encode([f" {text}" for text in test_texts]) == model.encode(
        test_texts
    ):
        return Vocabulary(no_prefix_model.encode, spanning, prefix=" ")
    return Vocabulary(model.encode, spanning)
