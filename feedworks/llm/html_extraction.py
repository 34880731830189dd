"""Extract the main text of web pages with a tree-structured graphical model over their DOM.

Each node is classified as boilerplate, content, or mixed. Edge potentials couple each node to its
parent, so a short line inside an article tends to be content, while prose inside a comment thread
tends to be boilerplate. Sum-product message passing gives each text block's probability of being
content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm import tree_crf
from feedworks.llm.batches import map_text_batches
from feedworks.llm.html_features import (
    IN_ARTICLE,
    IN_ARTICLE_HEADER,
    features,
    assign_zones,
)
from feedworks.llm.html_layouts import labelled_layouts
from feedworks.llm.html_tree import TEXT, Forest
from feedworks.llm.rows import sample_rows, hash_fraction
from feedworks.sources.scratch import materialize

BOILERPLATE, MIXED, CONTENT = range(3)
_MAX_EXAMPLE_BYTES = 2**17


def train_extractor(
    labelled: DataFrame | None = None, max_pages: int = 1000, layouts: int = 800
) -> tree_crf.TreeModel:
    """Fit the model on synthetic layouts and on rows of html and text (the ground-truth main text).

    At most ``max_pages`` rows of up to 128 KB are used. Rows with a null html or text are ignored.
    """
    examples = labelled_layouts(layouts)
    if labelled is not None:
        size_bytes = F.octet_length("html") + F.octet_length("text")
        eligible = labelled.select("html", "text").filter(
            size_bytes <= _MAX_EXAMPLE_BYTES
        )
        examples += sample_rows(eligible, max_pages, "html", "text").collect()
    if not examples:
        raise ValueError("there is no labelled page to learn from")
    forest = Forest(html for html, _ in examples)
    is_text = forest.kind == TEXT
    content_lines = [set(text.split("\n")) for _, text in examples]
    is_content = np.zeros_like(is_text)
    is_content[is_text] = [
        text in content_lines[page]
        for page, text in zip(forest.page[is_text], forest.texts)
    ]
    content_counts = forest.summed_up(is_content)
    block_counts = forest.summed_up(is_text)
    states = np.select(
        [content_counts == 0, content_counts < block_counts],
        [BOILERPLATE, MIXED],
        CONTENT,
    )
    feature_indices, n_features = features(forest)
    return tree_crf.fit(
        feature_indices, states, forest.parent, forest.levels, (n_features, CONTENT + 1)
    )


def label_by_markup(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample about ``max_pages`` pages and label those whose markup identifies the article.

    Training on these weak labels adapts the model to a crawl that has no hand-labelled pages.
    """

    def label_batch(html_batch: pa.Array) -> pa.Array:
        forest = Forest(html_batch.to_pylist())
        return _join_kept_blocks(
            forest, np.isin(assign_zones(forest), (IN_ARTICLE, IN_ARTICLE_HEADER))
        )

    sampled = (
        pages.select("html")
        .filter(hash_fraction("html") * pages.count() < max_pages)
        .distinct()
    )
    labelled = sampled.withColumn(
        "text", map_text_batches("html", lambda: label_batch, "string")
    )
    return materialize(labelled).filter(F.col("text") != "")


def main_text(html: Column | str, model: tree_crf.TreeModel) -> Column:
    """Extract the blocks of a full page that are more likely content than boilerplate, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles,
    form controls and hidden elements are always excluded. A null or empty page returns an empty
    string, and malformed markup is parsed on a best-effort basis.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        forest = Forest(html_batch.to_pylist())
        marginals = tree_crf.marginals(
            model, features(forest)[0], forest.parent, forest.levels
        )
        return _join_kept_blocks(
            forest, marginals[:, CONTENT] > marginals[:, BOILERPLATE]
        )

    return map_text_batches(html, lambda: extract_batch, "string")


def _join_kept_blocks(forest: Forest, keep_mask: np.ndarray) -> pa.Array:
    is_text = forest.kind == TEXT
    blocks_by_page = [[] for _ in forest.levels[0]]
    for page, text, keep in zip(
        forest.page[is_text].tolist(), forest.texts, keep_mask[is_text]
    ):
        if keep:
            blocks_by_page[page].append(text)
    return pa.array(["\n".join(blocks) for blocks in blocks_by_page], pa.string())
