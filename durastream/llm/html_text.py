"""The main text of web pages, by composite text density.

A node's density is its characters per tag, lowered where much of the text is links.  Article text is dense and
stands side by side, so the node whose children's densities add up to most is the core of the article.  Elements that
say what they are (menus, forms, adverts, reader comments and so on) are left out beforehand.
"""

from __future__ import annotations

import html
import itertools
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column

from durastream.llm import texts as tx

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg math object select button canvas audio video".split())
#: What such an element holds is no markup, so nothing but its own closing tag ends it.
_RAW_END = {tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>", re.I) for tag in _RAW}
#: Without a closing tag, only these hide the rest of the page; the others would take the article with them.
_TO_THE_END = frozenset("script style".split())
#: These don't lie within one another: where a second one begins, the first was never closed.
_APART = {tag: re.compile(rf"<{tag}(?![^\s/>])", re.I) for tag in "textarea title noscript iframe select button canvas audio video".split()}
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that are a piece of an article, never all of it.
_TEXT_BLOCKS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd tr th caption figcaption".split())
#: Sums of densities that differ by less than this factor are about equal.
_TIE = 0.95
#: Elements that end when one of the same group begins.
_SIBLINGS = {tag: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
_ENCLOSING = frozenset("ul ol dl table select".split())
_OUTSIDE = frozenset("nav footer aside form dialog menu".split())
_KEEP = frozenset("html body article main".split())
_ARTICLE = frozenset("article post entry content story main".split())
_OUTSIDE_LABELS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies discussion disqus "
    "gdpr menu modal nav navbar navigation newsletter notice notices popup promo promotion recommended related replies reply respond search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_EDGE_LABELS = frozenset("footer header masthead".split())
_COMMENT_LABELS = frozenset("comment comments discussion disqus replies reply respond".split())
#: Names such as has-sidebar describe the layout around an element, not what it holds.
_LAYOUT = re.compile(r"(?:has|with|without|no)[-_]")
#: An element that holds more than this share of the page's text outside links is no mere addition to it, whatever it is called.
_MOST, _NEARLY_ALL = 0.5, 0.9


@dataclass
class Node:
    tag: str
    parent: int
    #: The share of the page's text up to which the element is left out; 0 for one that doesn't look like an addition.
    outside: float
    first: int
    last: int = -1
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    hidden: bool = False
    own_chars: int = 0
    children: list[int] = field(default_factory=list)


def _outside(tag: str, attributes: str, within_article: bool) -> float:
    """Whether an element says that it isn't part of the article, as the share of the page's text up to which that is believed."""
    if tag in _OUTSIDE or (tag == "header" and not within_article):
        return _MOST if tag == "form" and not within_article else _NEARLY_ALL
    if tag in _KEEP or "=" not in attributes:
        return 0
    names = [name for found in _LABEL.findall(attributes) for name in "".join(found).lower().split()]
    labels = {part for name in names if not _LAYOUT.match(name) for part in re.split(r"[^a-z]+", name)}
    if labels & _OUTSIDE_LABELS or (labels & _EDGE_LABELS and not labels & _ARTICLE and not within_article):
        sure = within_article or labels & _COMMENT_LABELS or labels <= _OUTSIDE_LABELS | _EDGE_LABELS
        return _NEARLY_ALL if sure else _MOST
    return 0


def _after_hidden(source: str, at: int, tag: str, empty: bool) -> int:
    """Where the page goes on after an element that hides its content, whose opening tag ends at ``at``."""
    if empty and tag not in _TO_THE_END:
        return at
    end = _RAW_END[tag].search(source, at)
    if not end:
        return len(source) if tag in _TO_THE_END else at
    return at if tag in _APART and _APART[tag].search(source, at, end.start()) else end.end()


class Page:
    """The nodes of a page in order, and its text as pieces with their nodes; None between pieces ends a block."""

    def __init__(self, source: str):
        self.pieces: list[tuple[int, str] | None] = []
        self.nodes = [Node("", 0, 0, 0)]
        stack, at = [0], 0
        while match := _MARKUP.search(source, at):
            closing, tag = match[1], (match[2] or "").lower()
            self._text(source[at : match.start()], stack[-1])
            at = match.end()
            if not tag:
                continue
            if tag not in _INLINE:
                self.pieces.append(None)
            if closing:
                self._close(stack, {tag})
            elif tag in _RAW:
                at = _after_hidden(source, at, tag, match[3].rstrip().endswith("/"))
            elif tag in _EMPTY:
                self.nodes[stack[-1]].tags += 1
            else:
                if tag in _SIBLINGS:
                    self._close(stack, set(_SIBLINGS[tag]), _ENCLOSING)
                elif tag not in _INLINE:
                    self._close(stack, {"p"}, _ENCLOSING | _KEEP | {"div", "section"})
                within = any(self.nodes[n].tag in ("article", "main") for n in stack)
                self.nodes.append(Node(tag, stack[-1], _outside(tag, match[3], within), len(self.pieces)))
                self.nodes[stack[-1]].children.append(len(self.nodes) - 1)
                stack.append(len(self.nodes) - 1)
        self._text(source[at:], stack[-1])
        for number in stack:
            self.nodes[number].last = len(self.pieces)
        self._hide()
        self._add_up()

    def _text(self, text: str, node: int) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            self.pieces.append((node, text))
            self.nodes[node].chars += len(text.strip())

    def _close(self, stack: list[int], tags: set[str], within: frozenset[str] = frozenset()) -> None:
        """Ends the innermost open element of these tags, and all inside it, unless one of ``within`` comes first."""
        for depth in range(len(stack) - 1, 0, -1):
            tag = self.nodes[stack[depth]].tag
            if tag in tags:
                for number in stack[depth:]:
                    self.nodes[number].last = len(self.pieces)
                del stack[depth:]
                return
            if tag in within:
                return

    def _hide(self) -> None:
        """Hides the elements that say they aren't part of the article, unless they hold it."""
        held = [node.chars for node in self.nodes]
        articles = [node.tag in ("article", "main") for node in self.nodes]
        for number in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[number]
            if node.tag != "a":
                held[node.parent] += held[number]
            articles[node.parent] |= articles[number]
        # an article within an addition is a teaser or a comment, if there is one elsewhere
        added, elsewhere = [False], False
        for node in self.nodes[1:]:
            added.append(added[node.parent] or node.outside > 0)
            elsewhere |= node.tag in ("article", "main") and not added[-1]
        for number, node in enumerate(self.nodes[1:], 1):
            holds = (articles[number] and not elsewhere) or held[number] > node.outside * held[0]
            node.hidden = self.nodes[node.parent].hidden or (node.outside > 0 and not holds)
            if node.hidden:
                node.chars = node.tags = 0

    def _add_up(self) -> None:
        for node in self.nodes:
            node.own_chars = node.chars
        for node in reversed(self.nodes[1:]):
            if node.hidden:
                continue
            if node.tag == "a":
                node.link_chars, node.link_tags = node.chars, node.link_tags + 1
            above = self.nodes[node.parent]
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags

    def density(self, node: Node, body: Node) -> float:
        """Characters per tag, on a logarithm whose base grows with the share of links."""
        if not node.chars or node.hidden:
            return 0.0
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        return node.chars / max(node.tags, 1) * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0001) + 1)

    def main_part(self) -> tuple[int, int]:
        """The pieces of the article, by their first and last number.

        The node with the largest sum of child densities is its core.  The least density on the path from the body to the core is
        the threshold.  An element on this path that holds another node as dense, by itself or by its sum, a headline, or more text in elements like
        the one on the path, is an article of several parts, short ones included.
        The body holds more than the article: of it, only what lies between the first and the last dense node is taken.
        """
        start = next((n for n, node in enumerate(self.nodes) if node.tag == "body"), 0)
        body = self.nodes[start]
        densities = [self.density(node, body) for node in self.nodes]
        sums = [0.0] * len(self.nodes)
        for number, node in enumerate(self.nodes):
            if node.hidden or node.tag in _TEXT_BLOCKS:
                continue
            loose = Node("", number, 0, 0, chars=node.own_chars, tags=1)  # text that is in no block of its own
            for child in node.children:
                if self.nodes[child].tag in _INLINE:
                    loose.chars += self.nodes[child].chars - self.nodes[child].link_chars
                else:
                    sums[number] += densities[child]
            sums[number] += self.density(loose, body)
        most = max(sums[start:])
        # of nodes that are about equal, an article element is the likeliest, then the innermost
        core = max((n for n in range(start, len(self.nodes)) if sums[n] >= _TIE * most), key=lambda n: (self.nodes[n].tag in ("article", "main"), sums[n], n))
        path = [core]
        while path[-1] > start:
            path.append(self.nodes[path[-1]].parent)
        threshold = min(densities[n] for n in path)
        first, last = self.nodes[core].first, self.nodes[core].last
        for inner, number in itertools.pairwise(path):
            others = [c for c in self.nodes[number].children if c != inner]
            parts = [self.nodes[c] for c in others if max(densities[c], sums[c]) >= threshold]
            alike = (n for n in (self.nodes[c] for c in others) if n.tag in ("h1", self.nodes[inner].tag) and n.chars > 2 * n.link_chars)
            if number > start and (parts or any(alike)):
                parts = [self.nodes[number]]
            first, last = min([first, *(n.first for n in parts)]), max([last, *(n.last for n in parts)])
        return first, last

    def blocks(self, first: int, last: int) -> list[str]:
        """The text of some pieces by block, with single spaces."""
        found, block = [], []
        for piece in [*self.pieces[first:last], None]:
            if piece is not None:
                block.append("" if self.nodes[piece[0]].hidden else piece[1])
            elif block:
                text = " ".join("".join(block).split())
                if text:
                    found.append(text)
                block = []
        return found


def main_text(source: str | None) -> str:
    page = Page(source or "")
    return " ".join(page.blocks(*page.main_part()))


def main_texts(source: Column) -> Column:
    """The main text of each whole page, its blocks joined by spaces; empty for a null page or one without text."""
    return tx.text_column(source, lambda part: {"text": [main_text(page) for page in part.to_pylist()]}, {"text": "string"})["text"]
