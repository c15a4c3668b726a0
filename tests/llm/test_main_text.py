"""Test message passing against brute-force enumeration, and extraction on held-out pages. All pages are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_docs_with_ids, prose
from trackyard.llm.main_text import (
    CrfSettings,
    edge_marginals,
    extract_main_text,
    fit_page_model,
    main_texts,
)
from trackyard.llm.page_features import node_features
from trackyard.llm.page_tree import PageTrees

LABELLED_SCHEMA = "html string, main_text string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a </a> <li> <tr> <svg> <h1> <!-- &#x &#99999999999; x '".split()


def page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_line(max_words):
        return " ".join(prose(rng.getrandbits(30), rng.randint(1, max_words)).split())

    title, *paragraphs = lines = [
        random_line(6),
        *(random_line(80) for _ in range(rng.randint(1, 8))),
    ]
    article = f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}<div class=ad>{random_line(30)}</div>"
    article = rng.choice(["<article>{}</article>", "<div class=x1>{}</div>"]).format(
        article
    )
    menu = "".join(
        f"<li><a href=/>{name}</a>" for name in (random_line(2), random_line(2), title)
    )
    comments = "".join(
        f"<div><p>{random_line(90)}</div>" for _ in range(rng.randrange(12))
    )
    html = f"<ul>{menu}</ul><div>{random_line(20)}</div>{article}<div id=comments>{comments}</div><footer>{random_line(9)}"
    return html, "\n".join(lines)


def extract_text_blocks(html: str | None) -> list[str]:
    return [text for text in PageTrees([html]).texts if text]


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        *map(page, range(150)),
        page(0),
        (None, "x"),
        ("<p>x", None),
        ("", "not on the page"),
    ]
    return fit_page_model(
        create_docs_with_ids(spark, rows, LABELLED_SCHEMA), CrfSettings(steps=200)
    )


def test_sum_product_matches_brute_force_marginals():
    trees = PageTrees(["<div><p>a</p>b<ul><li>c</ul></div><p>d"])
    num_nodes = len(trees.parents)
    potentials = np.random.default_rng(1).normal(0, 2, (num_nodes, 2, 2))
    expected = np.zeros((num_nodes, 2, 2))
    for labelling in itertools.product((0, 1), repeat=num_nodes - 1):
        states = np.array([1, *labelling])
        edges = np.arange(1, num_nodes), states[trees.parents[1:]], states[1:]
        expected[edges] += np.exp(potentials[edges].sum())
    np.testing.assert_allclose(
        edge_marginals(trees, potentials)[1:], expected[1:] / expected[1].sum()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n <b>b</b>c&amp;lt; &#233;&nbsp;<br>d<p><i>e", ["a bc&lt; é d", "e"]),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<div>a<p>b</p>c</div>d<hr>e", ["a", "b", "c", "d", "e"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>a<span hidden><span>b</span>c</span>d<svg/>e<button>f", ["ade"]),
        (
            '<p title="a hidden gem">a<p style="display: none">b<p>1 < 2 <![x y]>',
            ["a", "1 < 2"],
        ),
        (
            '<p aria-hidden="true">a<p aria-hidden=false>b<p style="visibility:hidden">c',
            ["b"],
        ),
        (
            "<div><span class=ad><span>a</span> b</span>c <span class=ad>d</span></div>",
            ["a b", "c d"],
        ),
    ],
)
def test_text_blocks_match_browser_rendering(html, blocks):
    assert extract_text_blocks(html) == blocks


def test_extracts_exact_article_from_held_out_pages(spark, weights):
    held_out = create_docs_with_ids(
        spark, list(map(page, range(1000, 1100))), LABELLED_SCHEMA
    )
    assert extract_main_text(held_out, weights).filter("text = main_text").count() >= 98


def test_features_are_independent_of_batching():
    pages = [
        page(1)[0] + "</footer><div></div>",
        "<h1>a</h1>",
        "",
        "<form><h2>b</h2><p>c",
        page(2)[0],
    ]
    batch = PageTrees(pages)
    per_page_features = np.concatenate(
        [node_features(PageTrees([html]))[1][1:] for html in pages]
    )
    np.testing.assert_array_equal(
        node_features(batch)[1][batch.parents >= 0], per_page_features
    )


def test_long_and_deeply_nested_pages_are_not_truncated(weights):
    lines = [
        "Title",
        *(f"This is line number {i} of a very long article." for i in range(20_000)),
    ]
    article = f"<article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</article>"
    comments = "<div id=comments>" + f"<p>{prose(1)}" * 2000
    assert main_texts(weights, [article + comments]) == ["\n".join(lines)]
    assert (
        extract_text_blocks("<div>" * 5000 + "deep") == ["deep"]
        and len(main_texts(weights, ["<div>" * 5000 + "deep"])) == 1
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_yields_subset_of_text_blocks(weights, fragments):
    (text,) = main_texts(weights, ["".join(fragments)])
    assert set(text.splitlines()) <= set(extract_text_blocks("".join(fragments)))


def test_handles_edge_case_rows_and_empty_tables(spark, weights):
    rows = [(None, None), (1, ""), *[(2, page(1)[0])] * 2]
    pages = create_docs_with_ids(spark, rows, "page_id int, html string").withColumn(
        "TEXT", lit(0)
    )
    expected = [(None, ""), (1, ""), *[(2, page(1)[1])] * 2]
    assert_rows_equal(extract_main_text(pages, weights).drop("html"), expected)
    assert extract_main_text(pages.limit(0), weights).isEmpty()
    assert main_texts(
        fit_page_model(create_docs_with_ids(spark, [], LABELLED_SCHEMA)),
        ["<nav>a</nav><p>b"],
    ) == ["a\nb"]
