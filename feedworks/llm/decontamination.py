"""Find benchmark passages inside documents with a prefix-filtered set similarity join.

1. A single scan extracts candidate excerpts from the documents, using a Bloom filter of the
   passages' shingles. Excerpts are deduplicated across documents, so each is searched only once.
2. Shingles are ordered by ascending frequency in the excerpts. A passage that must share ``needed``
   of its ``size`` shingles must share one of its ``size - needed + 1`` rarest, so only that prefix
   is joined.
3. An excerpt is pruned if it has too few shingles in total (length filter), or too few from the
   shared shingle onward in that order (positional filter).
4. The remaining candidates are verified against the actual words with a passage-length sliding
   window.

Document texts are read once and never shuffled, and the benchmark can be of any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.batches import map_text_batches
from feedworks.llm.rows import (
    MAX_LIST_BYTES,
    skew_aware_join,
    document_key,
    with_document_key,
)
from feedworks.llm.words import WordBatch, split_words
from feedworks.operators.joins import broadcast_if_small
from feedworks.sources.scratch import materialize

# Maximum Bloom filter size, in 64-bit words. Each shingle sets bits in a single word, at the
# positions given by four 6-bit fields of its hash.
_MAX_FILTER_WORDS = 2**22
_BIT_FIELDS = (40, 46, 52, 58)
# A long run of Bloom filter hits is split into overlapping excerpts after this many window starts.
_STARTS_PER_EXCERPT = 64

_EXCERPT = pa.struct(
    {
        "start": pa.int64(),
        "starts": pa.int64(),
        "text": pa.string(),
        "shingles": pa.list_(pa.int64()),
    }
)
_WINDOW = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
        "verbatim": pa.bool_(),
    }
)


def item_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Explode items into (item_id, text) n-grams of ``window`` words. Shorter items are kept whole."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    items = benchmark.select("item_id", split_words("text").alias("words"))
    return items.select("item_id", F.explode(ngrams).alias("text"))


def match_passages(
    documents: DataFrame, passages: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Find document windows that contain at least a ``threshold`` fraction of a passage's shingles.

    ``passages`` has item_id and text. A window starts at a shingle of the passage and has at most
    as many words as the passage. Returns one row per document row: key (doc_id and a hash of the
    text), n_words and matches. Each match has the passage's item_ids, the start and end word offsets
    (zero-based, end exclusive), a containment score, and a verbatim flag.

    Null and empty texts have no words and match nothing, on either side. A passage of fewer than
    ``width`` words is a single shingle. Passages are deduplicated, and null item ids are omitted.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    probes = materialize(_build_probes(passages, threshold, width))
    scan_col = _scan(probes, width).alias("scan")
    scanned = materialize(
        documents.select(document_key().alias("key"), scan_col).select("key", "scan.*")
    )
    occurrences = scanned.select("key", F.inline("excerpts")).withColumn(
        "excerpt", F.md5(F.concat_ws(" ", "starts", "text"))
    )
    excerpts = occurrences.select("excerpt", "starts", "text", "shingles").distinct()
    shingle_freqs = (
        occurrences.select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )

    windows = _make_verifier(width)("text", "starts", "passage", "needed")
    verified = (
        _candidate_pairs(excerpts, probes, shingle_freqs)
        .join(probes.select("probe", "passage", "needed", "item_ids"), "probe")
        .join(excerpts.drop("shingles"), "excerpt")
        .select("excerpt", "item_ids", F.inline_outer(windows))
        .filter(F.col("start").isNotNull())
        .groupBy("excerpt")
        .agg(F.collect_list(F.struct("item_ids", *_WINDOW.names)).alias("matches"))
    )

    def to_document_offsets(match: Column) -> Column:
        shifted = match.withField("start", match["start"] + F.col("start"))
        return shifted.withField("end", match["end"] + F.col("start"))

    document_matches = (
        skew_aware_join(
            occurrences.select("key", "excerpt", "start"), verified, "excerpt"
        )
        .groupBy("key")
        .agg(
            F.flatten(F.collect_set(F.transform("matches", to_document_offsets))).alias(
                "matches"
            )
        )
    )
    matched = skew_aware_join(
        scanned.select("key", "n_words"), document_matches, "key", "left"
    )
    return matched.withColumn("matches", F.coalesce("matches", F.array()))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find exact matches of ``window`` consecutive words between documents and benchmark items.

    Returns one row per document row: doc_id, key, n_words, n_hit (the number of matched words),
    the merged spans (start and end), and the sorted item_ids. Null, empty and duplicate rows are
    handled as in `match_passages`. An empty benchmark produces no matches.
    """
    matched = match_passages(documents, item_windows(benchmark, window), threshold=1.0)
    exact_matches = F.filter("matches", lambda match: match["verbatim"])
    covered_offsets = F.transform(
        exact_matches, lambda match: F.sequence(match["start"], match["end"] - 1)
    )
    hit_offsets = F.col("hit")
    starts = F.filter(
        hit_offsets, lambda offset, i: ~F.get(hit_offsets, i - 1).eqNullSafe(offset - 1)
    )
    ends = F.filter(
        hit_offsets, lambda offset, i: ~F.get(hit_offsets, i + 1).eqNullSafe(offset + 1)
    )
    spans = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
    return matched.withColumn("hit", _sorted_set(covered_offsets)).select(
        "key.doc_id",
        "key",
        "n_words",
        F.size(hit_offsets).cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        _sorted_set(exact_matches["item_ids"]).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    hit_keys = (
        find_contamination(documents, benchmark, window)
        .filter(F.col("n_hit") > 0)
        .select("key")
    )
    hit_keys = broadcast_if_small(materialize(hit_keys), MAX_LIST_BYTES)
    return (
        with_document_key(documents).join(hit_keys, "key", "left_anti").select("row.*")
    )


def _sorted_set(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _build_probes(passages: DataFrame, threshold: float, width: int) -> DataFrame:
    """Deduplicate passages and add their shingles and the minimum overlap required for a match."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            hashes.view(np.int64) for hashes in WordBatch(texts).shingle_sets(width)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    words = split_words("text")
    return (
        passages.filter(F.size(words) > 0)
        .groupBy(
            F.array_join(words, " ").alias("passage"), F.size(words).alias("length")
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn(
            "shingles",
            map_text_batches("passage", lambda: compute_shingles, "array<bigint>"),
        )
        .withColumn("needed", F.ceil(F.size("shingles") * threshold - 1e-9))
        .withColumn("probe", F.monotonically_increasing_id())
    )


def _build_bloom_filter(probes: DataFrame, shingle_count: int) -> np.ndarray:
    size = min(2 ** (4 * shingle_count).bit_length(), _MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shingle >>> {shift} & 63))" for shift in _BIT_FIELDS
    )
    nonzero_words = (
        probes.select(F.explode("shingles").alias("shingle"))
        .groupBy(F.col("shingle").bitwiseAND(size - 1))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom


def _possible_hits(bloom: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    filter_words = bloom[shingles & (len(bloom) - 1)]
    indices = np.flatnonzero(filter_words)
    for shift in _BIT_FIELDS:
        indices = indices[
            (filter_words[indices] >> ((shingles[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices


def _scan(probes: DataFrame, width: int) -> Column:
    """Build a column with each text's word count and candidate excerpts."""
    shingle_count, max_length, min_overlap, widths = probes.agg(
        F.sum(F.size("shingles")),
        F.max("length"),
        F.min("needed"),
        F.collect_set(F.least("length", F.lit(width))),
    ).first()
    bloom = probes.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(probes, shingle_count or 0)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        excerpts = [[] for _ in words.counts]
        for i, excerpt in (
            _extract_excerpts(words, bloom.value, widths, max_length, min_overlap)
            if widths
            else ()
        ):
            excerpts[i].append(excerpt)
        columns = [pa.array(words.counts), pa.array(excerpts, pa.list_(_EXCERPT))]
        return pa.StructArray.from_arrays(columns, ["n_words", "excerpts"])

    excerpt_schema = (
        "struct<start:bigint, starts:bigint, text:string, shingles:array<bigint>>"
    )
    return map_text_batches(
        "text", lambda: scan_batch, f"n_words bigint, excerpts array<{excerpt_schema}>"
    )


def _extract_excerpts(
    words: WordBatch,
    bloom: np.ndarray,
    widths: Sequence[int],
    max_length: int,
    min_overlap: int,
) -> Iterator[tuple[int, tuple]]:
    """Group Bloom filter hits within a window's length of each other; yield (text index, excerpt).

    Windows may only start in an excerpt's first ``starts`` words. Later start positions belong to
    the next excerpt.
    """
    hits = []
    for width in widths:
        shingles = words.shingles(width).view(np.int64)
        offsets = _possible_hits(bloom, shingles)
        hits.append(
            np.stack([offsets, shingles[offsets]])[:, words.remaining[offsets] >= width]
        )
    hits = np.concatenate(hits, axis=1)
    offsets, shingles = hits[:, np.argsort(hits[0])]
    text_ids = np.searchsorted(words.firsts, offsets, "right") - 1
    is_new_run = (np.diff(text_ids, prepend=-1) != 0) | (
        np.diff(offsets, prepend=0) >= max_length
    )
    chunk_ids = (offsets - offsets[is_new_run][np.cumsum(is_new_run) - 1]) // max(
        max_length, _STARTS_PER_EXCERPT
    )
    window_ends = offsets + np.minimum(max_length, words.remaining[offsets])
    hit_ends = np.searchsorted(offsets, window_ends)
    chunk_starts = np.flatnonzero(is_new_run | (np.diff(chunk_ids, prepend=0) != 0))
    for first, end in pairwise([*chunk_starts.tolist(), len(offsets)]):
        unique_shingles = sorted(set(shingles[first : hit_ends[end - 1]].tolist()))
        if len(unique_shingles) >= min_overlap:
            stop = min(
                window_ends[end - 1], offsets[hit_ends[end - 1] - 1] + max(widths)
            )
            start = offsets[first] - words.firsts[text_ids[first]]
            n_starts = offsets[end - 1] - offsets[first] + 1
            yield text_ids[first], (
                start,
                n_starts,
                words.text(offsets[first], stop),
                unique_shingles,
            )


def _candidate_pairs(
    excerpts: DataFrame, probes: DataFrame, shingle_freqs: DataFrame
) -> DataFrame:
    """Return the (excerpt, probe) pairs that pass the prefix, length and positional filters."""

    def rank_shingles(df: DataFrame, id_col: str, *columns: str) -> DataFrame:
        """Explode and rank shingles rarest first; ``rest`` counts those from the current one onward."""
        rank = F.row_number().over(
            Window.partitionBy(id_col).orderBy("count", "shingle")
        )
        size = F.size("shingles").alias("size")
        shingle = F.explode("shingles").alias("shingle")
        with_freqs = skew_aware_join(
            df.select(id_col, *columns, size, shingle), shingle_freqs, "shingle", "left"
        )
        return with_freqs.withColumn("rest", F.col("size") - rank + 1).drop("count")

    min_overlap = F.col("needed")
    prefixes = rank_shingles(probes, "probe", "needed").filter(
        F.col("rest") >= min_overlap
    )
    return (
        rank_shingles(excerpts, "excerpt")
        .join(prefixes.select("probe", "needed", "shingle"), "shingle")
        .filter((F.col("size") >= min_overlap) & (F.col("rest") >= min_overlap))
        .select("excerpt", "probe")
        .distinct()
    )


def _make_verifier(width: int):
    @F.arrow_udf(
        "array<struct<start:bigint, end:bigint, containment:double, verbatim:boolean>>"
    )
    def verify(
        text: pa.Array, n_starts: pa.Array, passage: pa.Array, min_overlap: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (text, n_starts, passage, min_overlap))
        )
        return pa.array(
            [list(_scan_windows(*row, width)) for row in rows], pa.list_(_WINDOW)
        )

    return verify


def _scan_windows(
    text: str, n_starts: int, passage: str, min_overlap: int, width: int
) -> Iterator[tuple]:
    """Slide a passage-sized window over an excerpt, counting the passage's shingles inside it."""
    words = text.split(" ")
    passage_words = passage.split(" ")
    width = min(width, len(passage_words))
    passage_shingles = set(zip(*(passage_words[shift:] for shift in range(width))))
    shingles = enumerate(zip(*(words[shift:] for shift in range(width))))
    hits = [
        (offset, shingle) for offset, shingle in shingles if shingle in passage_shingles
    ]
    window_counts, right = Counter(), 0
    for start, shingle in hits:
        while right < len(hits) and hits[right][0] + width <= start + len(
            passage_words
        ):
            window_counts[hits[right][1]] += 1
            right += 1
        if start < n_starts and len(window_counts) >= min_overlap:
            is_verbatim = words[start : start + len(passage_words)] == passage_words
            yield start, hits[right - 1][0] + width, len(window_counts) / len(
                passage_shingles
            ), is_verbatim
        window_counts[shingle] -= 1
        if not window_counts[shingle]:
            del window_counts[shingle]
