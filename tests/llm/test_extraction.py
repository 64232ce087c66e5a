"""Tests for main text extraction on hand-written and held-out pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrisk.llm import queries
from kinrisk.llm.extraction import extract_main_text, fit_extractor
from kinrisk.llm.extraction.boosting import fit_boosted_trees
from kinrisk.llm.extraction.dom import DomForest
from kinrisk.llm.extraction.features import node_features
from kinrisk.llm.extraction.layouts import generate_synthetic_pages
from kinrisk.llm.extraction.main_text import decode, extract_main_texts
from kinrisk.llm.extraction.markup import HINT_BITS
from kinrisk.sources.tables import literal_table
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    with_colliding_columns,
)

BLOCKS = [
    "A title of some words",
    generate_text(1, 60),
    "Yes.",
    generate_text(2, 45),
    generate_text(3, 25),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
OTHER = generate_text(4, 14)
TALK = "".join(
    f"<div><a>Ann</a><p>{generate_text(n, 70)}</p></div>" for n in range(5, 9)
)

HTML_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><p>{OTHER}</header><nav>{LINK_LIST_HTML}</nav><main><article>{TITLE}"
    f"{BODY}</article><section id=comments><h2>Replies</h2>{TALK}</section></main>"
    f"<aside><p>{generate_text(9, 90)}</p></aside><footer><p>{OTHER}</p></footer>",
    "named": f"<div id=topNav>{LINK_LIST_HTML}</div><div class='wrap has-sidebar'><div class=post>{TITLE}"
    f"{BODY}</div><div class=sidebar><p>{OTHER}</p>{LINK_LIST_HTML}</div></div>"
    f"<div class=cookie-bar><p>{OTHER}</p><button>OK</button></div>",
    "anonymous": f"<div class=x1>{LINK_LIST_HTML}</div><div class=x2><div class=x3>{TITLE}{BODY}</div>"
    f"<div class=x4><h3>More</h3>{LINK_LIST_HTML}</div></div><div class=x5>{OTHER}</div>",
    "inserts": f"<article>{TITLE}<div class=ad-slot>{OTHER}</div>{BODY}<form><p>{OTHER}<input>"
    f"</form><p hidden>{OTHER}<div class=comments>{TALK}</div><footer>{OTHER}</footer></article>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{TITLE}{BODY}</table><div>{OTHER}</div>",
    "wrapped in a form": f"<form><nav>{LINK_LIST_HTML}</nav><div id=content>{TITLE}{BODY}</div></form>",
    "bare": f"<html><head><title>Tab</title></head><body>{TITLE}{BODY}",
}

FIRST = f"<p>{BLOCKS[1]}</p>"
REST = "".join(f"<p>{text}</p>" for text in BLOCKS[2:])
HEAD, TAIL = BLOCKS[1].split(" ", 1)

# Article content whose class or ID contains a boilerplate keyword.
for naming in (
    "class='article-body margin-bottom'",
    "class=border-bottom",
    "class='entry-content has-sidebar'",
    "class='rte ad-free'",
    "class='copy hidden-print'",
):
    HTML_LAYOUTS[naming] = (
        f"<nav>{LINK_LIST_HTML}</nav><article>{TITLE}<div {naming}>{BODY}</div></article>"
    )
for anchor in (
    "side-effects",
    "legal-background",
    "ad-hoc-networks",
    "comments-on-the-law",
):
    HTML_LAYOUTS[anchor] = (
        f"<article>{TITLE}{FIRST}<section id={anchor}>{REST}</section></article>"
    )

# Inline elements within a paragraph that must be either removed or preserved.
for inside in (
    f"{HEAD} <span class=ad>Buy <span>this</span> now</span>",
    f"{HEAD} <ins class=adsbygoogle>{OTHER}</ins>",
    f"{HEAD} <button>Share</button>",
    f"{HEAD} <span hidden>unseen</span>",
    f"{HEAD} <em style='VISIBILITY: hidden'>{OTHER}</em>",
    f"{HEAD} <amp-ad>Sale</amp-ad>",
    f"{HEAD} <script data-x='a<b'>run()</script>",
    f"<glossary-term>{HEAD}</glossary-term>",
    f"<span class=align-top>{HEAD}</span>",
):
    HTML_LAYOUTS[inside] = f"<article>{TITLE}<p>{inside} {TAIL}</p>{REST}</article>"

HTML_LAYOUTS |= {
    "anchored heading": f"<article>{TITLE}{FIRST}<h2 id=social-impact>{BLOCKS[2]}</h2>"
    f"<p>{BLOCKS[3]}<p>{BLOCKS[4]}</article>",
    "custom elements": f"<site-nav>{LINK_LIST_HTML}</site-nav><news-item>{TITLE}{BODY}</news-item>"
    f"<user-comments>{TALK}</user-comments><site-footer><p>{OTHER}</p></site-footer>",
    "linked ad": f"<main>{TITLE}{FIRST}<a class=dfp-ad-tile><div>{OTHER}</div></a>{REST}</main>",
    "blocks and modifiers": f"<div class=c-masthead__nav>{LINK_LIST_HTML}</div><div class=c-feature>{TITLE}"
    f"<div class=c-feature__copy>{BODY}</div></div><div class=c-promo--wide>{OTHER}</div>",
    "utilities": f"<div class='flex gap-2'>{LINK_LIST_HTML}</div><div class='mx-auto pt-4'>{TITLE}{BODY}"
    f"</div><div class='mt-8 small'>{OTHER}</div>",
    "generated names": f"<header class=css-1x2y>{LINK_LIST_HTML}</header><main class=css-9k>{TITLE}"
    f"<div class=sc-bdVaJa>{BODY}</div></main><footer class=css-77>{OTHER}</footer>",
    "German names": f"<div id=kopf>{LINK_LIST_HTML}</div><div id=inhalt>{TITLE}{BODY}</div>"
    f"<div id=rand><h3>Mehr</h3>{LINK_LIST_HTML}</div><div id=fuss>{OTHER}</div>",
    "wiki": f"<div id=mw-panel>{LINK_LIST_HTML}</div><div class=mw-body>{TITLE}"
    f"<div class=mw-parser-output>{BODY}</div></div><div id=catlinks>{LINK_LIST_HTML}</div>",
    "manual": f"<div class=toctree role=navigation>{LINK_LIST_HTML}</div><div class=document role=main>"
    f"<section id=top-level-search>{TITLE}{BODY}</section></div>",
    "blog": f"<div class='hentry category-advertisement tag-cookies'>{TITLE}{BODY}</div>"
    f"<ol class=commentlist id=comments>{TALK}</ol><div class=colophon>{OTHER}</div>",
    "grid": f"<div class='navbar-expand fixed-top'>{LINK_LIST_HTML}</div><div class=col-md-8>{TITLE}{BODY}"
    f"</div><div class='col-md-4 blog-sidebar'><p>{OTHER}</p>{LINK_LIST_HTML}</div>",
    "paper": f"<article>{TITLE}<section id=results>{FIRST}</section><section id=responses>"
    f"<h2>{BLOCKS[2]}</h2><p>{BLOCKS[3]}</section><section id=outlook><p>{BLOCKS[4]}</article>",
    "recipe": f"<div id=onetrust class=otCookieSheet><p>{OTHER}</div><div class=wprm>{TITLE}"
    f"<div id=cookie-dough>{BODY}</div></div>",
    "microdata": f"<div role=banner>{OTHER}</div><div itemscope>{TITLE}<div itemprop=articleBody>"
    f"{BODY}</div></div><div role=contentinfo><p>{OTHER}</div>",
    "paywall": f"<main>{TITLE}{FIRST}<div class=piano-subscribe-offer><p>{OTHER}<a>Join</a></div>"
    f"{REST}<p class=copyright>{OTHER}</main>",
}


@pytest.fixture(scope="module")
def model():
    return fit_extractor()


@pytest.mark.parametrize("layout", HTML_LAYOUTS)
def test_hand_written_layouts(model, layout):
    assert extract_main_texts([HTML_LAYOUTS[layout]], model)[0].split("\n") == BLOCKS


def test_accuracy_on_held_out_pages(model):
    pages, ground_truth = zip(*generate_synthetic_pages(400, seed=7))
    actual = [set(text.split("\n")) for text in extract_main_texts(pages, model)]
    expected = [set(text.split("\n")) for text in ground_truth]
    true_positives = sum(
        len(actual_blocks & expected_blocks)
        for actual_blocks, expected_blocks in zip(actual, expected)
    )
    assert true_positives > 0.97 * max(sum(map(len, actual)), sum(map(len, expected)))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp; b&#33;\n\t c&nbsp;d &lt;i&gt;", ["a &amp; b! c d <i>"]),
        (
            "<P>in<B>line</B><br>same<br> <br>next<hr>last",
            ["inline same", "next", "last"],
        ),
        ("<p title='a>b'>x<script>'</p>'</script>y<!-- <p> -->z</b></div>", ["xyz"]),
        ("<ul><li>one<li>two</ul>1 < 2<style>never closed", ["one", "two", "1 < 2"]),
        ("<svg/>seen<svg><text>unseen</text></svg>&#" + "9" * 5000, ["seen\ufffd"]),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(markup, blocks):
    assert list(DomForest([markup]).texts.values()) == blocks


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_matches_brute_force_optimum(nodes):
    parents = np.array(
        [raw_parent % max(i, 1) for i, (raw_parent, _) in enumerate(nodes)]
    )
    scores = np.array([score for _, score in nodes], float)
    all_masks = np.array(list(product([0, 1], repeat=len(nodes))))
    valid_masks = all_masks[(all_masks <= all_masks[:, parents]).all(axis=1)]
    keep_mask = np.array(decode(parents, scores))
    assert (keep_mask <= keep_mask[parents]).all() and keep_mask @ scores == (
        valid_masks @ scores
    ).max()


def test_subtree_features_match_naive_ancestor_traversal():
    forest = DomForest(page for page, _ in generate_synthetic_pages(12, seed=3))
    nodes = range(len(forest))
    parents = forest.parent.tolist()

    def get_path_to_root(node):
        return (
            [node]
            if parents[node] == node
            else [node, *get_path_to_root(parents[node])]
        )

    subtree_chars, subtree_link_chars = np.zeros((2, len(forest)))
    for node in nodes:
        subtree_chars[get_path_to_root(node)] += forest.chars[node]
        subtree_link_chars[get_path_to_root(node)] += forest.link_chars[node]
    expected = [
        subtree_chars,
        subtree_chars[parents],
        subtree_link_chars / np.maximum(subtree_chars, 1),
        [len(get_path_to_root(node)) for node in nodes],
        [parents.count(parents[node]) for node in nodes],
        [
            np.count_nonzero(forest.hints[get_path_to_root(node)] & HINT_BITS["side"])
            for node in nodes
        ],
    ]
    features = node_features(forest)
    assert all(np.isclose(features, values).all(axis=1).any() for values in expected)


def test_decode_drops_zero_score_subtrees():
    assert decode(np.array([0, 0, 0, 2]), np.array([1.0, 0, -2, 2])) == [
        True,
        False,
        False,
        False,
    ]


def test_boosting_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = features[0] ** 2 + features[1] ** 2 < 1
    trees = fit_boosted_trees(features[:, :4000], labels[:4000], n_trees=20)
    assert ((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]).mean() > 0.97


def test_handles_edge_case_rows(spark, model):
    page = f"<article>{TITLE}{BODY}</article>"
    text = "\n".join(BLOCKS)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINK_LIST_HTML}</nav><footer>{OTHER}</footer>", ""),
        (4, f"<article>{BODY * 2000}</article>", "\n".join(BLOCKS[1:] * 2000)),
        (5, "<div>" * 5000 + page, text),
        *[(None, page, text)] * 2,
    ]
    schema = "page_id long, html string, wanted string"
    actual = extract_main_text(
        with_colliding_columns(literal_table(spark, cases, schema)), model
    ).collect()
    assert [row.text for row in actual] == [row.wanted for row in actual] and len(
        actual
    ) == 7
    assert_columns_preserved(actual)
    assert extract_main_text(literal_table(spark, [], schema), model).isEmpty()


def test_page_texts_extracts_sample_articles(spark, larger_sample):
    pages = (
        queries.read_corpus(spark, larger_sample, "pages")
        .select("page_id", "html")
        .collect()
    )
    expected = {}
    for page_id, markup in pages:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page_id] = "\n".join(filter(None, text_blocks))
    actual = queries.page_texts(spark, larger_sample).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
