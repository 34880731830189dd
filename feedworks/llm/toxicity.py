"""Score text toxicity with a weighted lexicon, using Aho-Corasick matching on deobfuscated text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from feedworks.llm.batches import map_text_batches

# Common English insults, usable without labelled training data.
COMMON_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scumbag*",
)
# Harmless phrases that contain a word which may be an insult on its own.
COMMON_EXCEPTIONS = (
    "bastard sword*",
    "circus clown*",
    "clown fish",
    "idiot proof",
    "idiot savant*",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)

# Homoglyphs of each Latin letter. Uppercase forms are listed only if they map to a different letter.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һнΗ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ηոΝ",
    "o": "оο",
    "p": "рρ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уΥ",
    "z": "Ζ",
}
# Leetspeak substitutions: digits and symbols used in place of letters.
_SUBSTITUTES = str.maketrans("01345789@$!|", "oieastbgasil")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_UNUSUAL = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_SUBSTITUTE_RUN = re.compile(r"[0-9@$!|]+")
_ALPHANUMERIC_OR_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
# Smoothing added to every word count, so one match in a very short text does not score too high.
_PRIOR_WORDS = 20


class Lexicon(NamedTuple):
    """Terms with positive weights, and exception phrases that suppress their matches.

    A trailing ``*`` matches zero or more further letters of a word, and ``+`` one or more. ``cutoff``
    is the `intensity` that scores 0.5, and ``background`` is the per-word weight of non-toxic text.
    """

    weights: Mapping[str, float] = dict.fromkeys(COMMON_INSULTS, 1.0)
    exceptions: Sequence[str] = COMMON_EXCEPTIONS
    cutoff: float = 0.1
    background: float = 0.0


def toxicity(text: Column | str, lexicon: Lexicon = Lexicon()) -> Column:
    """Score a whole text from 0 to 1, where 0.5 or higher counts as toxic.

    The score rises with the `intensity` of matches outside exception phrases. If several terms start
    at the same word, only the highest weight counts. Text that is null, empty or has no matches scores 0.
    """

    def make_scorer():
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        weights = list(lexicon.weights.values())

        def score(text: str) -> float:
            folded, max_weights = deobfuscate(text), {}
            for offset, term_index in matcher.find(folded):
                max_weights[offset] = max(
                    weights[term_index], max_weights.get(offset, 0)
                )
            raw_score = intensity(
                math.fsum(max_weights.values()), word_count(folded), lexicon.background
            )
            return raw_score / (raw_score + lexicon.cutoff)

        return lambda texts: pa.array(
            [score(text) for text in texts.to_pylist()], pa.float64()
        )

    return map_text_batches(text, make_scorer, "double")


def drop_toxic(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Keep documents whose `toxicity` is below 0.5, preserving all columns."""
    return documents.filter(toxicity("text", lexicon) < 0.5)


def intensity(weight, num_words, background: float = 0.0):
    """Return the weight above background, divided by the square root of the smoothed word count.

    Length normalization is sublinear because the noise from chance matches grows with that root.
    """
    return (
        np.maximum(weight - background * num_words, 0)
        / (num_words + _PRIOR_WORDS) ** 0.5
    )


def word_count(folded: str) -> int:
    return folded.count(" ") - 1


def deobfuscate(text: str) -> str:
    """Case-fold text, decode homoglyphs and leetspeak, and surround each word with single spaces."""
    text = _UNUSUAL.sub(
        _normalize_character, unicodedata.normalize("NFKC", text)
    ).casefold()
    words = (
        _SUBSTITUTE_RUN.sub(_decode_leetspeak, text)
        .encode()
        .translate(_ALPHANUMERIC_OR_SPACE)
    )
    return b" ".join([b"", *words.split(), b""]).decode()


def _normalize_character(match: re.Match) -> str:
    category = unicodedata.category(match[0])
    if category in ("Cf", "Mn"):
        return ""
    if category[0] not in "LMN":
        return " "
    return _HOMOGLYPH_TO_LATIN.get(match[0]) or _HOMOGLYPH_TO_LATIN.get(
        match[0].lower(), match[0]
    )


def _decode_leetspeak(match: re.Match) -> str:
    """Convert digits and symbols in words to letters, skipping numbers and trailing punctuation."""
    run = match[0]
    before = match.start() - 1
    after = match.end()
    if match.string[after : after + 1].isalpha():
        return run.translate(_SUBSTITUTES)
    if before < 0 or not match.string[before].isalpha():
        return run
    return run.rstrip("!|").replace("$$$", " ").translate(_SUBSTITUTES)


class Matcher:
    """Finds all terms and exception phrases in one pass over deobfuscated text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            key = self._skeleton(
                deobfuscate(term)[: -1 if term.endswith(("*", "+")) else None]
            )
            if key.strip():
                entry = (term_index, len(key), term.endswith("+"))
                self._automaton.add_word(key, (*self._automaton.get(key, ()), entry))
        self._automaton.make_automaton()

    def find(self, folded: str) -> list[tuple[int, int]]:
        """Return (offset, term index) for each match that does not start inside an exception phrase."""
        if not len(self._automaton):
            return []
        hits, exception_offsets = [], set()
        for end, entries in self._automaton.iter(self._skeleton(folded)):
            for term_index, length, requires_suffix in entries:
                if requires_suffix and folded[end + 1] == " ":
                    continue
                if term_index is None:
                    exception_offsets.update(range(end - length + 1, end))
                else:
                    hits.append((end - length + 1, term_index))
        return [hit for hit in hits if hit[0] not in exception_offsets]

    @staticmethod
    def _skeleton(folded: str) -> str:
        """Replace l with i for matching, since the digit 1 can stand for either letter."""
        return folded.replace("l", "i")
