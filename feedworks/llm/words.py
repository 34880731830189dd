"""Vectorized tokenization and shingle hashing for text batches, with no Python object per word."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    utf8_buffers,
)

# Once A-Z are lower-cased, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWERED_OR_SPACE = bytes(
    byte if re.match(WORD, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lower_ascii(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Tokenize text into an array column, using the same rules as `WordBatch`."""
    return F.regexp_extract_all(lower_ascii(F.make_valid_utf8(text)), F.lit(WORD), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return deterministic pseudorandom multipliers, each odd and so invertible modulo 2**64."""
    return (
        mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed % 2**64))
        | 1
    )


class WordBatch:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_buffers(texts)
        delimited = np.insert(data, offsets, ord(" ")).tobytes()
        self._data = delimited.translate(_LOWERED_OR_SPACE) + b" " * 8
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.firsts = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.firsts)
        self.remaining = np.repeat(self.firsts[1:], self.counts) - np.arange(
            self.firsts[-1]
        )
        self._hashes = self._hash_words()

    def text(self, start: int, end: int) -> str:
        """Return the words in the index range ``[start, end)``, joined by single spaces."""
        return b" ".join(
            self._data[self._starts[start] : self._ends[end - 1]].split()
        ).decode()

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated where its text ends."""
        hash_sums = np.zeros(len(self._hashes), np.uint64)
        for offset, multiplier in enumerate(odd_multipliers(width)):
            terms = self._hashes[offset:] * multiplier
            terms[self.remaining[: len(terms)] <= offset] = 0
            hash_sums[: len(terms)] += terms
        return mix64(hash_sums)

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, sorted.

        A text with at least one but fewer than ``width`` words has a single shingle.
        """
        shingles = self.shingles(width)
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        sets = (
            np.sort(shingles[start : start + size])
            for start, size in zip(self.firsts, sizes)
        )
        return [np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sets]

    def _hash_words(self) -> np.ndarray:
        """Hash each word by mixing and summing its eight-byte chunks."""
        lengths = self._ends - self._starts
        chunk_counts = (lengths + 7) // 8
        byte_offsets = 8 * positions_within_runs(chunk_counts)
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        chunks = sliding_view[np.repeat(self._starts, chunk_counts) + byte_offsets]
        chunks &= _LOW_BYTES[
            np.minimum(np.repeat(lengths, chunk_counts) - byte_offsets, 8)
        ]
        return np.add.reduceat(
            mix64(mix64(chunks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(chunk_counts)[:-1],
        )
