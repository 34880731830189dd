"""Compute language-independent categorical features for every node in a forest of pages."""

from __future__ import annotations

import numpy as np

from feedworks.llm.html_tree import (
    ARTICLE,
    BOX,
    CELL,
    FIGURE,
    FURNITURE,
    HEADER,
    HEADING,
    MAIN,
    POST,
    TEXT,
    TITLE,
    Forest,
)

# Zones: the page region a node belongs to, according to the markup.
UNMARKED_PAGE, OUTSIDE, AROUND, IN_MAIN, IN_ARTICLE, IN_ARTICLE_HEADER = range(6)
IN_OTHER_ARTICLE, IN_HEADER, IN_FURNITURE = range(6, 9)

_CHAR_COUNT_BINS = (12, 30, 80, 200, 600, 2000)
_LINK_DENSITY_BINS = (0.01, 0.25, 0.55, 0.9)
_SHARE_BINS = (0.02, 0.1, 0.3, 0.6, 0.9, 0.999)
_BLOCK_COUNT_BINS = (2, 3, 5, 10)
_NUM_POSITIONS = 9


def features(forest: Forest) -> tuple[np.ndarray, int]:
    """Return the indices of each node's active indicator features, and the total feature count."""
    zones = assign_zones(forest)
    is_text = forest.kind == TEXT
    prose_chars = (forest.chars - forest.linked) * is_text * (zones != IN_FURNITURE)
    block_counts = forest.summed_up(is_text)
    subtree_prose = forest.summed_up(prose_chars)
    is_container = np.isin(forest.kind, (BOX, CELL)) & (block_counts > 1) | (
        forest.depth == 0
    )
    container = _nearest_ancestor(forest, is_container)[forest.parent]

    # Two candidates for the article node: the container that directly holds the most prose (core),
    # and the smallest one that holds both the headline and other prose (story).
    core = _best_per_page(forest, np.bincount(container, prose_chars, len(zones)))
    headline = _find_headlines(forest, zones, core)
    in_heading = forest.passed_down(np.isin(forest.kind, (TITLE, HEADING)))
    has_body = forest.summed_up(prose_chars * ~in_heading) > 0
    story = _nearest_ancestor(forest, has_body | (forest.depth == 0))[headline]
    story = np.where(headline < 0, core, story)

    def bucketize(values: np.ndarray, edges: tuple) -> tuple[np.ndarray, int]:
        return np.digitize(values, edges), len(edges) + 1

    def to_flag(values: np.ndarray) -> tuple[np.ndarray, int]:
        return values.astype(np.int64), 2

    def count_blocks(predicate) -> np.ndarray:
        is_match = np.zeros_like(is_text)
        is_match[is_text] = [predicate(text) for text in forest.texts]
        return forest.summed_up(is_match)

    # Each categorical feature is a tuple of (value per node, cardinality).
    leaf = to_flag(is_text)
    zone = (zones, IN_FURNITURE + 1)
    kind = (np.where(is_text, forest.kind[forest.parent], forest.kind), FIGURE + 1)
    mean_length = bucketize(
        forest.chars / np.maximum(block_counts, 1), _CHAR_COUNT_BINS
    )
    link_density = bucketize(
        forest.linked / np.maximum(forest.chars, 1), _LINK_DENSITY_BINS
    )
    core_pos, story_pos = (
        (_relative_position(forest, container, nodes), _NUM_POSITIONS)
        for nodes in (core, story)
    )
    sibling_counts = _count_same_name_siblings(forest, is_container)
    feature_crosses = [
        (leaf, kind, core_pos),
        (leaf, kind, zone),
        (leaf, zone, link_density),
        (zone, link_density, kind),
        (zone, core_pos),
        (zone, story_pos),
        (core_pos, story_pos, to_flag(headline[forest.page] < 0)),
        (leaf, (_relative_position(forest, container, headline), _NUM_POSITIONS), zone),
        (leaf, mean_length, link_density),
        (
            link_density,
            (link_density[0][forest.parent], link_density[1]),
            bucketize(block_counts, _BLOCK_COUNT_BINS),
        ),
        (
            bucketize(
                subtree_prose
                / np.maximum(subtree_prose[forest.levels[0]][forest.page], 1),
                _SHARE_BINS,
            ),
            story_pos,
        ),
        ((forest.mark, FURNITURE + 1), zone),
        (to_flag(forest.passed_down(sibling_counts > 1)), story_pos, zone),
        (
            to_flag(forest.summed_up(sibling_counts > 1) > 1),
            to_flag(sibling_counts > 1),
            story_pos,
        ),
        (to_flag(forest.summed_up(zones == IN_FURNITURE) > 0), zone),
        (
            to_flag(2 * count_blocks(lambda text: text[-1] in ".!?。") >= block_counts),
            leaf,
            zone,
        ),
        (to_flag(count_blocks(lambda text: "©" in text) > 0), leaf, zone),
        (
            to_flag(forest.controls > 0),
            to_flag(forest.controls[forest.parent] > 0),
            story_pos,
        ),
    ]
    columns, n_features = [], 0
    for cross in feature_crosses:
        values, cardinalities = zip(*cross)
        columns.append(n_features + np.ravel_multi_index(values, cardinalities))
        n_features += int(np.prod(cardinalities))
    return np.stack(columns, axis=1), n_features


def assign_zones(forest: Forest) -> np.ndarray:
    """Assign each node a zone from the tag, class, id and role of the node and its ancestors."""
    mark = forest.mark
    root = forest.levels[0][forest.page]
    prose_chars = (forest.chars - forest.linked) * (forest.kind == TEXT)
    has_title = (
        forest.summed_up((forest.kind == TITLE) & (forest.linked < forest.chars)) > 0
    )
    # A form or boilerplate-named container that holds the headline and most of the prose is a
    # layout wrapper, not boilerplate.
    non_boilerplate_chars = forest.summed_up(
        prose_chars * ~forest.passed_down(mark == FURNITURE)
    )[root]
    is_layout = has_title & (forest.summed_up(prose_chars) > non_boilerplate_chars)
    in_boilerplate = forest.passed_down((mark == FURNITURE) & ~is_layout)

    # Teasers and comments are also marked up as articles. The main one has the headline, or else the
    # most prose. Containers with article-like names may be part of it, unless their heading is a link.
    by_tag, by_name, is_main = (
        (mark == value) & ~in_boilerplate for value in (ARTICLE, POST, MAIN)
    )
    scores = (
        1
        + forest.summed_up(prose_chars * ~in_boilerplate)
        + has_title * forest.chars[root]
    )
    is_link_heading = np.isin(forest.kind, (TITLE, HEADING)) & (
        forest.linked == forest.chars
    )
    other_tagged, other_named = (
        mask
        & (np.arange(len(mark)) != _best_per_page(forest, mask * scores)[forest.page])
        for mask in (by_tag, by_name)
    )
    is_article = by_tag | by_name
    is_other = other_tagged | (other_named & np.roll(is_link_heading, -1))
    in_article, in_main, in_header = map(
        forest.passed_down, (is_article, is_main, mark == HEADER)
    )
    article_counts = forest.summed_up(is_article)
    main_counts = forest.summed_up(is_main)
    conditions = {
        IN_FURNITURE: in_boilerplate,
        IN_OTHER_ARTICLE: forest.passed_down(is_other),
        IN_ARTICLE_HEADER: in_header & (in_article | in_main),
        IN_HEADER: in_header,
        IN_ARTICLE: in_article,
        IN_MAIN: in_main & (article_counts[root] == 0),
        AROUND: article_counts + main_counts > 0,
        OUTSIDE: article_counts[root] + main_counts[root] > 0,
    }
    return np.select(list(conditions.values()), list(conditions), UNMARKED_PAGE)


def _nearest_ancestor(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor-or-self for which ``mask`` is true."""
    return forest.passed_down(np.arange(len(mask)) * mask)


def _best_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return each page's highest-scoring node (the first on ties), or -1 if no score is positive."""
    best = np.lexsort((-scores, forest.page))[forest.levels[0]]
    return np.where(scores[best] > 0, best, -1)


def _find_headlines(forest: Forest, zones: np.ndarray, core: np.ndarray) -> np.ndarray:
    """Return each page's non-link h1 that is closest to the start of its ``core`` container."""
    is_title = (
        (forest.kind == TITLE)
        & (zones != IN_FURNITURE)
        & (forest.linked < forest.chars)
    )
    return _best_per_page(
        forest, is_title / (1 + np.abs(np.arange(len(zones)) - core[forest.page]))
    )


def _count_same_name_siblings(forest: Forest, is_container: np.ndarray) -> np.ndarray:
    """For each container, count the sibling containers with the same name, including itself.

    Repeated names are typical of comments and teasers.
    """
    keys = np.where(
        is_container & (forest.depth > 0), forest.parent * 2**32 + forest.signature, -1
    )
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[group_ids] * (keys >= 0)


def _relative_position(
    forest: Forest, container: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Classify each node's position in the tree relative to its page's anchor node."""
    node = np.arange(len(container))
    anchor = anchors[forest.page]
    is_descendant = (node > anchor) & (node < anchor + forest.size[anchor])
    is_sibling = (forest.parent == forest.parent[anchor]) & (forest.depth > 0)
    is_similar = (forest.signature == forest.signature[anchor]) & (
        forest.kind == forest.kind[anchor]
    )
    conditions = [
        anchor < 0,
        node == anchor,
        is_descendant & (container == anchor),
        is_descendant,
        (node < anchor) & (anchor < node + forest.size),
        forest.passed_down(is_sibling & is_similar & (forest.signature != 0)),
        (node < anchor) & forest.passed_down(is_sibling),
        node < anchor,
    ]
    return np.select(conditions, list(range(len(conditions))), len(conditions))
