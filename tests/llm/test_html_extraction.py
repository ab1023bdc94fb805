"""Test CRF message passing against brute-force enumeration, and extraction on valid and malformed synthetic HTML."""

import html
import itertools
import re

import numpy as np
import pytest

from tests.llm.corpus import documents, read_sample_rows
from tests.support import to_sorted_tuples
from tocsin.llm import queries
from tocsin.llm.dom import parse_page
from tocsin.llm.html_extraction import fit_extractor, label_by_markup, train_extractor
from tocsin.llm.page_layouts import layout_example, generate_layout_examples
from tocsin.llm.tree_crf import Forest, TreeCRF
from tocsin.session import create_small_table

LONG_PARAGRAPH = "A sentence that goes on for quite a while. " * 9 + "End."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
PAGES = {
    None: "",
    "": "",
    "no markup": "no markup",
    f"<nav>{MENU}</nav><footer>Legal</footer>": "",
    "<div>" * 3000 + "deep": "deep",
    f"<article><h1>Title</h1>{f'<p>{LONG_PARAGRAPH}' * 3000}</article>": "\n".join(
        ["Title"] + [LONG_PARAGRAPH] * 3000
    ),
    f"""<header><h1>Site</h1>{MENU}</header><div class="cookieBanner">{LONG_PARAGRAPH}</div><main><article><h1>Title</h1>
        <p>Yes.<p>Yes.{'<div class=ad>Buy</div>' * 20}<ul><li>One<li>Two</ul><form>Mail<input></form></article>
        <section id="comments"><h2>Replies</h2>{f'<article><p>{LONG_PARAGRAPH}</p></article>' * 50}</section></main>
        <aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}</footer>""": "Title\nYes.\nYes.\nOne\nTwo",
    f'<div class="a">{MENU}</div><div class="b"><h1>Title</h1><p>{LONG_PARAGRAPH}</p></div><div class="c">All rights</div>': (
        f"Title\n{LONG_PARAGRAPH}"
    ),
    f'<div class="has-sidebar"><nav>{MENU}</nav><div class="post"><h1>Title</h1>{LONG_PARAGRAPH}</div></div>': f"Title\n{LONG_PARAGRAPH}",
}


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_small_table(
        spark, [(None, "text"), ("<p>page", None)], "html string, text string"
    )
    return train_extractor(generate_layout_examples(spark).union(invalid_df))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [0, 0, 1, 1, 0, 5, 5]
    edge_types = [0, 1, 0, 1, 1, 0, 0]
    crf = TreeCRF(rng.normal(0, 2, (7, 3)), rng.normal(0, 2, (2, 3, 3)))
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((7, 3, 3))
    edges = [1, 2, 3, 4, 6]
    for labels in map(np.array, itertools.product(range(3), repeat=7)):
        endpoint_labels = labels[parents][edges], labels[edges]
        potentials = (
            crf.node_weights[range(7), labels],
            crf.edge_weights[(np.take(edge_types, edges), *endpoint_labels)],
        )
        weight = np.exp(sum(map(np.sum, potentials)))
        node_totals[range(7), labels] += weight
        edge_totals[(edges, *endpoint_labels)] += weight
    node_marginals, edge_marginals = crf.marginals(
        Forest(parents, edge_types, np.arange(7), np.arange(8))
    )
    assert np.allclose(
        node_marginals, node_totals / node_totals[0].sum()
    ) and np.allclose(edge_marginals, edge_totals / node_totals[0].sum())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\t x<br>y<P>&lt;b&gt; &amp;amp; &#x41;&nbsp;&am",
            ["a bold x y", "<b> &amp; A &am"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style>a<!-- <p>c</p> -->b<hr>1 < 2',
            ["ab", "1 < 2"],
        ),
        (
            '<div title="a>b">x<p>y</div>z</span></p>w<p class="open',
            ["x", "y", "z", "w"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a" + "<b " * 50_000, ["a"]),
        ("&#" + "9" * 5000, ["\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_extracts_main_text_from_hand_labelled_pages(spark, model):
    pages = documents(spark, [(None, page) for page in [*PAGES, ""]])
    assert [row[0] for row in pages.select(model.main_text("text")).collect()] == [
        *PAGES.values(),
        "",
    ]
    assert pages.limit(0).select(model.main_text("text")).collect() == []


def test_accuracy_on_held_out_layouts(spark, model):
    pages = create_small_table(
        spark, [*map(layout_example, range(1000, 1200))], "html string, text string"
    )
    assert pages.filter(model.main_text("html") == pages.text).count() >= 175


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(queries.page_main_texts(spark, sample_dir)) == expected


def test_auto_labelling_requires_semantic_markup_and_training_requires_labels(spark):
    pages = create_small_table(
        spark, [("x<main>a<nav>b</nav></main>",), ("<p>a",), (None,)], "html string"
    )
    assert [row.text for row in label_by_markup(pages).collect()] == ["a", None, None]
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor([])
