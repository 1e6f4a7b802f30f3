"""Page parsing on long broken pages, and the page model against plain enumeration of all labellings."""

import itertools
import math
import random
import time

import pytest

from tidemark.llm.html_extraction import PageModel, extract_text, node_features, standard_model
from tidemark.llm.page_tree import parse_page


@pytest.mark.parametrize(
    "page",
    [
        "<a " * 300_000,
        "<!" * 400_000,
        "<div>" * 60_000 + "</span>" * 60_000,
        "<li><ul>" + "<div>" * 60_000 + "<li>x</li>" * 40_000,
    ],
    ids=["unclosed tags", "unclosed declarations", "stray end tags", "items below open elements"],
)
def test_broken_pages_take_no_longer_than_others(page):
    started = time.monotonic()
    standard_model().main_text(page)
    assert time.monotonic() - started < 60


@pytest.mark.parametrize(
    "page,texts",
    [
        ("<p>one<!-- > two", ["one"]),
        ("<p>one > two<!-- three", ["one > two"]),
        ("<p>one</p>two <b", ["one", "two <b"]),
        ("<ul><li>a<ul><li>b</ul><li>c", ["a", "b", "c"]),
        ("<div>a</p>b</div>c", ["ab", "c"]),
    ],
)
def test_unfinished_markup_ends_where_it_should(page, texts):
    assert [node.text for node in parse_page(page) if node.text] == texts


def test_marginals_are_those_of_all_labellings():
    draw = random.Random(8)
    nodes = parse_page('<div class="nav"><a>x</a></div><article>One sentence.<p>two<aside>three</aside></article>')
    features = [node_features(node) for node in nodes]
    model = standard_model()
    model = PageModel(tuple(draw.gauss(0, 1) for _ in model.unary), tuple(tuple(draw.gauss(0, 1) for _ in range(4)) for _ in range(2)))
    weights = {}
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(model.unary[f] for found, label in zip(features, labels) if label for f in found)
        score += sum(model.pair[not nodes[k].tag][2 * labels[nodes[k].parent] + labels[k]] for k in range(1, len(nodes)))
        weights[labels] = math.exp(score)
    total = sum(weights.values())
    chances, _ = model.marginals(nodes, features)
    for k, chance in enumerate(chances):
        assert chance == pytest.approx(sum(w for labels, w in weights.items() if labels[k]) / total)


def test_every_row_keeps_its_place(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "<article><p>Some words that make a sentence.</p></article>", None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect())
    assert found[:3] == [(1, ""), (1, ""), (2, "")] and found[3][0] == 3
    assert extract_text(pages.limit(0)).count() == 0
