"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.llm import queries
from feedworks.llm.html_extraction import main_text, train_extractor
from feedworks.llm.html_features import features
from feedworks.llm.html_layouts import labelled_layouts
from feedworks.llm.html_tree import Forest
from feedworks.llm.tree_crf import sum_product
from tests.llm.texts import documents

TITLE = "The bridge is open again"
BODY = [
    "After two years of repairs the old bridge carried its first tram on Monday morning, and the "
    "people who had gathered on both banks of the river cheered as it reached the middle.",
    "It was worth the wait.",
    "Engineers replaced every rivet and most of the deck, but kept the lamps, which date from the "
    "year in which the bridge was built and are said to be the last of their kind.",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in BODY)
LINKS = "<ul>" + '<li><a href="/x">Another section</a>' * 5 + "</ul>"
OPINION = (
    "I crossed it every day as a child and I still think that the money was badly spent. "
    * 2
)
PAGES = {
    "marked by tags": f"<header><h1>Town Paper</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}"
    f"<aside><p>{OPINION}</aside><footer>Filed under traffic.</footer></article></main>"
    f"<form><p>{OPINION}<input></form><footer>© Town Paper</footer>",
    "marked by names": f'<div id="cookieBar">{OPINION}</div><div class="page has-sidebar">'
    f'<div class="post">{ARTICLE}<div class="ad-slot">{OPINION}</div></div><div id="comments">'
    + f'<div class="comment"><b>Ann</b><div class="content"><p>{OPINION}</div></div>'
    * 9
    + f'</div><div class="sidebar"><p>{OPINION}</p>{LINKS}</div></div>',
    "comments in the article": f'<article>{ARTICLE}<section class="comments"><h2>Replies</h2>'
    + f"<article><p>{OPINION}</p></article>" * 3,
    "unmarked": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>Readers write</h3>"
    + f'<div><a href="/u">Ann</a><p>{OPINION}</p></div>' * 4
    + "</div></div><div>© Town Paper. All rights reserved.</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}</table><div>© Town Paper</div>",
    "inside one form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div><footer>© Town Paper</footer></form>",
    "teasers": f"<article>{ARTICLE}</article><div>"
    + f'<article><h3><a href="/x">Read on</a></h3><p>{OPINION}</p></article>' * 3,
    "in parts": f"<nav>{LINKS}</nav><div><h1>{TITLE}</h1>"
    + "".join(
        f'<div class="story"><p>{text}</div><div class="ad">{OPINION}</div>'
        for text in BODY
    ),
    "only boxes": f"<div>{LINKS}</div><div>"
    + "".join(f"<div>{text}</div>" for text in [TITLE, *BODY])
    + "</div><div>© Town Paper</div>",
    "nothing else": ARTICLE,
}


@pytest.fixture(scope="module")
def model():
    return train_extractor()


def extract(spark, model, pages):
    pages_df = documents(spark, [(None, page) for page in pages])
    return [text for (text,) in pages_df.select(main_text("text", model)).collect()]


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    levels = [[0, 5], [1, 4, 6], [2, 3]]
    node_potentials = rng.normal(size=(7, 3))
    edge_potentials = rng.normal(size=(3, 3))
    node_weights = np.zeros((7, 3))
    edge_weights = np.zeros((3, 3))
    children = [1, 2, 3, 4, 6]
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edge_states = states[parent[children]], states[children]
        weight = np.exp(
            node_potentials[range(7), states].sum() + edge_potentials[edge_states].sum()
        )
        node_weights[range(7), states] += weight
        np.add.at(edge_weights, edge_states, weight)
    beliefs = sum_product(
        node_potentials, edge_potentials, parent, list(map(np.array, levels))
    )
    total = node_weights[0].sum()
    assert np.allclose(beliefs.nodes, node_weights / total) and np.allclose(
        beliefs.edges, edge_weights / total
    )
    assert beliefs.log_partition == pytest.approx(np.log(total))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp; <b>b</b>c&nbsp;\n &#233;&lt;p&gt;<P>d", ["a & bc é<p>", "d"]),
        (
            '<script>"</p><p>"</script><style>p{}</style><title>t</title><!-- <p>c -->x',
            ["x"],
        ),
        ('<p title="a > b">1 < 2</p>', ["1 < 2"]),
        ("a<br>b<br>\n<br>c<hr>d", ["a b", "c", "d"]),
        (
            '<p>a <span hidden><span>b</span>c</span><button>d</button>e<i style="display: none">f',
            ["a e"],
        ),
        ('<p title="a hidden gem">a<svg/>b</div></table>c', ["abc"]),
        ("a<script>never closed", ["a"]),
        ("a&#" + "9" * 5000 + ";<a href='never closed", ["a\ufffd"]),
        pytest.param("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"], id="deep"),
        pytest.param("a" + "<b c=" * 50_000, ["a"], id="unclosed"),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(page, blocks):
    assert Forest([page]).texts == blocks


TAGS = "p div li td h1 a article nav script button br hr input svg".split()
HTML_FRAGMENTS = st.sampled_from(
    [
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", "<{} hidden>", "<{} href=x>")
    ]
) | st.sampled_from(["word", "Two words.", *' <>&"='])


@given(
    st.lists(st.lists(HTML_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=3)
)
@settings(max_examples=200, deadline=None, database=None)
def test_page_features_are_independent_of_batching(pages):
    per_page_features = [features(Forest([page]))[0] for page in pages]
    assert np.array_equal(features(Forest(pages))[0], np.concatenate(per_page_features))


def test_extracts_article_from_handwritten_pages(spark, model):
    actual = dict(zip(PAGES, extract(spark, model, PAGES.values())))
    assert actual == dict.fromkeys(PAGES, "\n".join([TITLE, *BODY]))


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages, texts = zip(*labelled_layouts(300, seed=1))
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(page_texts)
            for line in text.split("\n")
        }
        for page_texts in (extract(spark, model, pages), texts)
    )
    assert len(actual & expected) >= 0.96 * max(len(actual), len(expected))


def test_handles_blank_duplicate_and_long_pages(spark, model):
    long_page = (
        f"<nav>{LINKS}</nav><article>{ARTICLE}{f'<p>{BODY[0]}' * 20_000}</article>"
    )
    *blanks, original, duplicate, long_text = extract(
        spark, model, [None, "", "<p> </p>", ARTICLE, ARTICLE, long_page]
    )
    assert (
        blanks == ["", "", ""]
        and original == duplicate
        and long_text.count("\n") == 20_003
    )
    assert extract(spark, model, []) == []


def test_labelled_pages_override_default_extraction(spark):
    page = (
        "<article><p>A teaser.</p></article><footer><p>What matters here.</p></footer>"
    )
    labelled = [(page, "What matters here.")] * 5 + [(None, "no page"), (page, None)]
    model = train_extractor(
        spark.createDataFrame(labelled, "html string, text string"), layouts=0
    )
    assert extract(spark, model, [page]) == ["What matters here."]


def test_report_returns_full_article_text(spark, medium):
    def get_article_text(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = spark.read.parquet(f"{medium}/pages.parquet").collect()
    expected = [
        (page.page_id, page.url, text := get_article_text(page.html), len(text))
        for page in pages
    ]
    assert sorted(queries.extract_main_text(spark, medium).collect()) == sorted(
        expected
    )
