"""HTML pages as trees of block elements whose leaves are blocks of text."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

_MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open>\Z))|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)|[^>]*)>",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not part of the readable page.
UNREAD = frozenset("head title script style noscript template iframe object svg canvas audio video select textarea button".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style title textarea iframe noscript xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can stand in a page's head. Any other, and text, ends the head, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body article main section div nav header footer aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
    "thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary dialog menu search center "
    "hr legend option hgroup".split()
)
#: Elements that end an open element of the second set when they begin, up to an element of the third.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_HINTED = frozenset(("class", "id", "role", "aria-label", "itemprop"))


@dataclass
class Node:
    """A block element, or a block of text (`tag` is then empty)."""

    parent: int
    tag: str = ""
    hints: frozenset[str] = frozenset()
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    linked: int = 0


def parse_page(page: str) -> list[Node]:
    """Nodes in page order, parents before children. Unclosed, misplaced and unknown tags are put up with.

    Tags that are never closed, and end tags of elements that aren't open, take no longer than others.
    """
    nodes = [Node(-1, "html")]
    stack: list[tuple[str, int]] = [("html", 0)]
    open_at: dict[str, list[int]] = defaultdict(list)  # where in the stack each kind of element is open
    markup_end = page.rfind(">") + 1
    pieces: list[str] = []
    links = linked = unread = position = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            nodes.append(Node(stack[-1][1], text=text, linked=linked))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links, unread
        for tag, _ in stack[depth:]:
            open_at[tag].pop()
            links -= tag == "a"
            unread -= tag in UNREAD
            if tag in BLOCKS:
                flush()
        del stack[depth:]

    def innermost(*tags: str) -> int:
        return max((open_at[tag][-1] for tag in tags if open_at[tag]), default=0)

    def read(text: str) -> None:
        nonlocal linked
        if stack[-1][0] == "head" and text.strip():
            close(len(stack) - 1)
        if text and not unread:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if links else 0

    while found := _MARKUP.search(page, position, markup_end):
        read(page[position : found.start()])
        position = found.end() if found["open"] is None else len(page)
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            depth = innermost(tag)
            if depth:
                if tag in BLOCKS:
                    flush()
                close(depth)
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            close(len(stack) - 1)
        if tag in BLOCKS:
            flush()
            ends, within = _CLOSES.get(tag, (set(), set()))
            depth = innermost("p", *ends)
            if depth > innermost(*within):
                close(depth)
        if tag in VOID:
            if tag == "br":
                read(" ")
            continue
        if tag == "html":
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, position)
            position = end.start() if end else len(page)
        owner = stack[-1][1]
        if tag in BLOCKS and not unread:
            attributes = {
                name.lower(): next(filter(None, values), "") for name, *values in _ATTRIBUTE.findall(found["attributes"])
            }
            named = " ".join(attributes[name] for name in attributes if name in _HINTED)
            nodes.append(Node(owner, tag, frozenset(word.lower() for word in _HINT.findall(named)), attributes))
            owner = len(nodes) - 1
        open_at[tag].append(len(stack))
        stack.append((tag, owner))
        links += tag == "a"
        unread += tag in UNREAD
    read(page[position:].partition("<!--")[0])
    flush()
    return nodes
