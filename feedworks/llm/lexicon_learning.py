"""Learn the terms, weights and cutoff of a toxicity lexicon from labelled texts.

Spark counts words and prefixes by label and selects those associated with toxic texts as
candidates. The candidates are matched against the same texts, and terms are then selected greedily
by their net gain in correctly classified texts.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.batches import map_text_batches
from feedworks.llm.rows import sample_rows
from feedworks.llm.toxicity import Lexicon, Matcher, deobfuscate, intensity, word_count
from feedworks.llm.words import WordBatch
from feedworks.sources.scratch import materialize

_STEM_LENGTHS = range(3, 11)
_LONGEST_TERM = 40
# Minimum fraction of a term's matches that must be in toxic texts.
_MIN_PRECISION = 0.7
# A term is selected if it correctly classifies at least _MIN_GAIN more texts, or if its association
# with toxic texts is significant at _MAX_P_VALUE.
_MIN_GAIN = 1.6
_MAX_P_VALUE = 1e-6


class _TermHits(NamedTuple):
    """Per-text labels and word counts, plus a sparse document-term matrix as (text, term, count)."""

    toxic: np.ndarray
    words: np.ndarray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = 20_000,
    max_terms: int = 2000,
) -> Lexicon:
    """Extend ``base`` by at most ``max_terms`` terms. ``labels`` has doc_id and toxic (0 or 1).

    Samples at most ``max_examples`` labels and uses their full texts. Exact duplicates and most
    near-duplicates count once, and an id with conflicting labels is treated as toxic. Rows with a
    null id, text or label are ignored. Returns ``base`` unless both classes are present.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = (
        sample_rows(labels, max_examples, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = materialize(_normalize_and_deduplicate(examples))
    word_counts = dict(sample.groupBy("toxic").agg(F.sum("words") + 1).collect())
    if len(word_counts) < 2:
        return base
    toxic_prior = word_counts[True] / sum(word_counts.values())
    terms = [*base.weights, *_select_candidate_terms(sample, toxic_prior, max_terms)]
    hits = _match_terms(sample, terms, base.exceptions)
    weights = _fit_term_weights(hits, terms, base, toxic_prior)
    totals = np.bincount(hits.text, hits.count * weights[hits.term], len(hits.toxic))
    background = float(totals[~hits.toxic].sum() / word_counts[False])
    return base._replace(
        weights={term: float(weight) for term, weight in zip(terms, weights) if weight},
        cutoff=_best_cutoff(intensity(totals, hits.words, background), hits.toxic)
        or base.cutoff,
        background=background,
    )


def _normalize_and_deduplicate(examples: DataFrame) -> DataFrame:
    """Normalize the texts and deduplicate them by label and minimum shingle hash."""

    def extract_features(texts: pa.Array) -> pa.Array:
        normalized = [deobfuscate(text) for text in texts.to_pylist()]
        columns = {
            "folded": pa.array(normalized),
            "words": pa.array(map(word_count, normalized), pa.int64()),
            "family": pa.array(
                [
                    shingles[:1].tobytes()
                    for shingles in WordBatch(texts).shingle_sets(5)
                ]
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    example = map_text_batches(
        "text", lambda: extract_features, "folded string, words bigint, family binary"
    )
    return (
        examples.select("toxic", example.alias("example"))
        .groupBy("toxic", "example.family")
        .agg(F.min("example").alias("example"))
        .select("toxic", "example.folded", "example.words")
    )


def _select_candidate_terms(
    sample: DataFrame, toxic_prior: float, max_terms: int
) -> list[str]:
    """Return the words and prefixes most significantly associated with toxic texts."""
    word = F.col("word")
    stems = [
        F.when(F.length(word) > n, F.concat(word.substr(1, n), F.lit("+")))
        for n in _STEM_LENGTHS
    ]
    precision = F.col("in_toxic") / F.col("in_all")
    candidates = (
        sample.select(
            "toxic", F.explode(F.array_distinct(F.split("folded", " "))).alias("word")
        )
        .filter(F.length(word).between(1, _LONGEST_TERM))
        .groupBy(word)
        .agg(F.count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
        .withColumn("term", F.explode(F.array(word, *stems)))
        .dropna()
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all"))
        .filter((F.col("in_toxic") > 1) & (precision >= _MIN_PRECISION))
    )
    significance = F.col("in_toxic") * F.log(precision / toxic_prior)
    top_terms = (
        candidates.orderBy(significance.desc(), "term").limit(max_terms).collect()
    )
    # Sort more specific terms first so that they win ties during greedy selection.
    return sorted(
        (row.term for row in top_terms), key=lambda term: (-len(term.rstrip("+")), term)
    )


def _match_terms(sample: DataFrame, terms: list[str], exceptions) -> _TermHits:
    result_type = pa.list_(pa.struct({"term": pa.int32(), "count": pa.int32()}))

    def create_term_counter():
        matcher = Matcher(terms, exceptions)

        def count_terms(normalized: str) -> list[tuple[int, int]]:
            return list(Counter(term for _, term in matcher.find(normalized)).items())

        return lambda texts: pa.array(
            [count_terms(text) for text in texts.to_pylist()], result_type
        )

    matches = map_text_batches(
        "folded", create_term_counter, "array<struct<term:int, count:int>>"
    ).alias("found")
    table = sample.select(
        "toxic", "words", matches, F.xxhash64("folded").alias("order")
    ).toArrow()
    table = table.sort_by("order")
    hits = table["found"].combine_chunks()
    columns = [
        table["toxic"],
        table["words"],
        hits.value_parent_indices(),
        *hits.flatten().flatten(),
    ]
    return _TermHits(*(column.to_numpy() for column in columns))


def _fit_term_weights(
    hits: _TermHits, terms: list[str], base: Lexicon, toxic_prior: float
) -> np.ndarray:
    """Return each term's weight, or 0 if not selected. ``terms`` must start with those of ``base``."""

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(hits.term, values, len(terms))

    def predict_soft(weight: np.ndarray) -> np.ndarray:
        """Return a smooth approximation of the toxic prediction for each hit's text at this weight."""
        return 1 - 1 / (
            1 + (intensity(weight, hits.words[hits.text]) / base.cutoff) ** 2
        )

    is_toxic = hits.toxic[hits.text]
    n_toxic = sum_by_term(is_toxic)
    n_nontoxic = sum_by_term(~is_toxic)
    toxic_rate = (n_toxic + toxic_prior) / (n_toxic + n_nontoxic + 1)
    log_likelihood_ratio = n_toxic * np.log(
        toxic_rate / toxic_prior
    ) + n_nontoxic * np.log((1 - toxic_rate) / (1 - toxic_prior))
    is_significant = (toxic_rate > toxic_prior) & (
        log_likelihood_ratio >= -math.log(_MAX_P_VALUE)
    )
    precision = sum_by_term(predict_soft(hits.count) * is_toxic) / (
        sum_by_term(predict_soft(hits.count)) + 0.1
    )

    keys = np.array(
        [term[:-1] if term.endswith(("*", "+")) else f"{term} " for term in terms], str
    )
    weights = np.zeros(len(terms))
    totals = np.zeros(len(hits.toxic))
    is_candidate = precision >= _MIN_PRECISION

    def select_term(term: int, weight: float) -> None:
        weights[term] = weight
        is_candidate[
            np.char.startswith(keys, keys[term]) | np.char.startswith(keys[term], keys)
        ] = False
        totals[hits.text[hits.term == term]] += weight * hits.count[hits.term == term]

    for term, weight in enumerate(base.weights.values()):
        select_term(term, weight)
    while True:
        current_totals = totals[hits.text]
        delta = predict_soft(
            current_totals + precision[hits.term] * hits.count
        ) - predict_soft(current_totals)
        gain = sum_by_term(np.where(is_toxic, delta, -delta))
        eligible = np.flatnonzero(is_candidate & (is_significant | (gain >= _MIN_GAIN)))
        if not len(eligible):
            return weights
        best = eligible[np.argmax(gain[eligible])]
        select_term(best, precision[best])


def _best_cutoff(intensities: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the midpoint between adjacent intensities that minimizes misclassifications."""
    levels, level_indices = np.unique(np.append(intensities, 0), return_inverse=True)
    error_deltas = np.cumsum(
        np.bincount(level_indices, np.append(np.where(is_toxic, 1, -1), 0))
    )
    cutoffs = (levels + np.append(levels[1:], 2 * levels[-1])) / 2
    return float(cutoffs[np.argmin(error_deltas)])
