"""Main text of web pages by a tree-structured graphical model.

Every node of a page's tree is either content or not. Potentials say how well a node's features go with either, and
how well a child's label goes with its parent's. Sum-product messages, first from the leaves to the root and then back,
give each node's exact marginal; training fits the potentials so that marginals match labelled pages.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.page_layouts import FILLINGS, LABELLED_PAGES
from tidemark.llm.page_tree import Node, parse_page

#: Words in class names, ids and roles that tell what an element is for.
HINTS = {
    "content": "article content post entry story main body text prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toolbar tabs pagination pager toc links",
    "frame": "header footer banner masthead contentinfo copyright legal site top bottom",
    "side": "sidebar aside complementary widget rail related recommended more popular trending tags",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion",
    "comment": "comment comments respond reply replies disqus discussion reviews",
    "notice": "cookie cookies consent gdpr notice alert message popup modal overlay subscribe newsletter warning paywall",
    "form": "form search searchbox login signup register contact",
    "share": "share sharing social follow buttons byline",
}
TAGS = {
    "content": "article main",
    "menu": "nav menu",
    "frame": "header footer",
    "side": "aside dialog",
    "form": "form fieldset search",
    "root": "html body",
    "group": "div section center details address",
}
_HINT_OF = {word: group for group, words in HINTS.items() for word in words.split()}
_TAG_OF = {tag: group for group, tags in TAGS.items() for tag in tags.split()}
_NAMES = (
    ["element", "hidden"] + [f"hint {x}" for x in HINTS] + [f"tag {x}" for x in TAGS]
    + ["text", "short", "line", "long", "linked", "partly linked", "sentence"]
)
_FEATURES = {name: k for k, name in enumerate(_NAMES)}


def node_features(node: Node) -> list[int]:
    if node.tag:
        found = {f"hint {_HINT_OF[word]}" for word in node.hints if word in _HINT_OF}
        if node.tag in _TAG_OF:
            found.add(f"tag {_TAG_OF[node.tag]}")
        style = node.attributes.get("style", "").replace(" ", "")
        if "hidden" in node.attributes or node.attributes.get("aria-hidden") == "true" or "display:none" in style:
            found.add("hidden")
        return [_FEATURES[name] for name in ("element", *sorted(found))]
    size = len(node.text)
    found = ["text", "short" if size < 25 else "line" if size < 120 else "long"]
    if node.linked:
        found.append("linked" if 2 * node.linked > size else "partly linked")
    if node.text[-1] in ".!?:;…。！？\"”":
        found.append("sentence")
    return [_FEATURES[name] for name in found]


@dataclass(frozen=True)
class PageModel:
    """Log-potentials: `unary` of each feature for content, `pair` by parent's and child's label (elements, texts)."""

    unary: tuple[float, ...]
    pair: tuple[tuple[float, ...], tuple[float, ...]]

    def marginals(self, nodes: Sequence[Node], features: Sequence[list[int]]) -> tuple[list[float], np.ndarray]:
        """Probability of content for each node, and the expected number of each pair of labels by kind of child.

        Messages are log-odds: what is sent to a node says how much more its subtree, or the rest of the page, speaks
        for content than against it.
        """
        own = [sum(self.unary[k] for k in found) for found in features]
        upward = [0.0] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            pair = self.pair[not nodes[k].tag]
            upward[k] = _soft(pair[2], pair[3] + own[k]) - _soft(pair[0], pair[1] + own[k])
            own[nodes[k].parent] += upward[k]
        expected = np.zeros((2, 4))
        chances = [_chance(own[0])] * len(nodes)
        whole = own[:1] * len(nodes)
        for k in range(1, len(nodes)):
            kind = int(not nodes[k].tag)
            pair = self.pair[kind]
            above = whole[nodes[k].parent] - upward[k]
            whole[k] = own[k] + _soft(pair[1], pair[3] + above) - _soft(pair[0], pair[2] + above)
            chances[k] = _chance(whole[k])
            joint = (pair[0], pair[1] + own[k], pair[2] + above, pair[3] + above + own[k])
            most = max(joint)
            weights = [math.exp(value - most) for value in joint]
            total = sum(weights)
            for state in range(4):
                expected[kind, state] += weights[state] / total
        return chances, expected

    def main_text(self, page: str) -> str:
        """Text blocks that are more likely content than not, in page order, one a line."""
        nodes = parse_page(page)
        chances, _ = self.marginals(nodes, [node_features(node) for node in nodes])
        return "\n".join(node.text for node, chance in zip(nodes, chances, strict=True) if node.text and chance > 0.5)


def _soft(one: float, other: float) -> float:
    most = max(one, other)
    return most + math.log1p(math.exp(min(one, other) - most))


def _chance(odds: float) -> float:
    return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, odds))))


def train_page_model(pages: Sequence[str], steps: int = 300, rate: float = 0.3, decay: float = 0.002) -> PageModel:
    """Fits the potentials to pages whose elements carry `data-main` marks, by AdaGrad steps on the likelihood."""
    examples = []
    for page in pages:
        nodes = parse_page(page)
        labels = [0] * len(nodes)
        for k, node in enumerate(nodes):
            labels[k] = int(node.attributes.get("data-main", labels[node.parent] if k else 0))
        features = [node_features(node) for node in nodes]
        observed = np.zeros((2, 4))
        for k in range(1, len(nodes)):
            observed[int(not nodes[k].tag), 2 * labels[nodes[k].parent] + labels[k]] += 1
        examples.append((nodes, labels, features, observed))
    unary, pair = np.zeros(len(_NAMES)), np.zeros((2, 4))
    unary_squares, pair_squares = np.full(len(_NAMES), 1e-9), np.full((2, 4), 1e-9)
    for _ in range(steps):
        model = PageModel(tuple(unary.tolist()), tuple(tuple(row) for row in pair.tolist()))
        unary_step, pair_step = -decay * len(examples) * unary, -decay * len(examples) * pair
        for nodes, labels, features, observed in examples:
            chances, expected = model.marginals(nodes, features)
            for label, chance, found in zip(labels, chances, features, strict=True):
                unary_step[found] += label - chance
            pair_step += observed - expected
        unary_squares += unary_step**2
        pair_squares += pair_step**2
        unary += rate * unary_step / np.sqrt(unary_squares)
        pair += rate * pair_step / np.sqrt(pair_squares)
    return PageModel(tuple(unary.tolist()), tuple(tuple(row) for row in pair.tolist()))


@functools.cache
def standard_model() -> PageModel:
    """The model learned from the labelled example layouts."""
    pages = []
    for page in LABELLED_PAGES:
        for name, filling in FILLINGS.items():
            page = page.replace(name, filling)
        pages.append(page)
    return train_page_model(pages)


def extract_text(pages: DataFrame, model: PageModel | None = None, output: str = "text") -> DataFrame:
    """Adds the main text of each whole page in column `html`; null pages and pages without any give an empty text.

    White space inside a block becomes one space, and blocks are joined by line feeds. Every row is kept; an existing
    column named `output` is replaced.
    """
    model = model or standard_model()

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([model.main_text(page or "") for page in htmls], dtype="object")

    return pages.withColumn(output, main_text("html"))
