"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. What a block looks like gives the cost of calling it
content or boilerplate; blocks that are neighbours in the text or in the document tree
cost something if they are labelled differently. The cheapest labelling is a minimum
cut, found by pushing flow from content-like to boilerplate-like blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from html.parser import HTMLParser
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose text is never shown, or is shown as part of a control.
UNSEEN = set("head title script style template noscript svg math iframe object select button textarea option datalist canvas audio video".split())
HEAD_ONLY = set("meta title style script link base noscript template".split())
#: Elements that stay within a line of text; all others start a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that hold only text; what stands in them belongs to the element around.
TEXT_ONLY = set("p h1 h2 h3 h4 h5 h6".split())
#: Elements, and whole names in class, id and role, that mark boilerplate.
AGAINST = set(
    "nav footer aside form header menu navbar navigation breadcrumb breadcrumbs sidebar masthead banner contentinfo complementary search "
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended widget pagination pager toolbar copyright legal "
    "comment comments commentlist respond reply replies disqus discussion "
    "site-header site-footer page-header page-footer site-navigation main-navigation main-nav nav-menu main-menu nav-links "
    "left-sidebar right-sidebar sidebar-left sidebar-right widget-area ad-container ad-wrapper ad-slot ad-banner cookie-banner cookie-notice "
    "cookie-consent newsletter-signup share-buttons social-links social-share related-posts related-articles disqus_thread "
    "comment-list comment-body comment-content comments-area comments-section comment-respond".split()
)
IN_FAVOUR = set("article main content post entry story main-content page-content post-content post-body entry-content article-content article-body story-body".split())
#: What a mark of boilerplate costs the text it encloses, and the words from where on that can shrink to nothing.
MARK_COST, LONG_TEXT = 6.0, 100
#: What it costs to label neighbouring blocks differently, within one element and across elements.
SAME_PARENT, OTHER_PARENT = 1.0, 0.15


class _Element(NamedTuple):
    """An open element: its evidence, the element that its text belongs to, and the paragraph that a new block would end."""

    name: str
    number: int
    evidence: tuple[bool, int]
    parent: int
    paragraph: int


class _Blocks(HTMLParser):
    """Cuts a page into blocks of (text, share of it in links, whether it is in favoured elements, innermost mark, parent)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, (False, 0), 0, 0)]
        self.numbers: dict[str, list[int]] = defaultdict(list)  # of the open elements with each name
        self.blocks: list[tuple[str, float, bool, int, int]] = []
        self.marks = [0]  # the mark around each mark of boilerplate; the first stands for none
        self.text: list[str] = []
        self.linked = self.elements = 0

    def cut(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked / len(text), *self.open[-1].evidence, self.open[-1].parent))
        self.text, self.linked = [], 0

    def close_from(self, number: int) -> None:
        """Close the open element with this number and all inside it."""
        while self.open[-1].number >= number:
            self.numbers[self.open.pop().name].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.cut()
            if self.numbers["head"] and tag not in HEAD_ONLY:
                self.close_from(self.numbers["head"][0])
            elif self.open[-1].paragraph:
                self.close_from(self.open[-1].paragraph)
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            self.elements += 1
            inside, number = self.open[-1], self.elements
            parent = inside.parent if tag in INLINE or tag in TEXT_ONLY else number
            paragraph = number if tag == "p" else inside.paragraph if tag in INLINE else 0
            self.open.append(_Element(tag, number, self.evidence(tag, dict(attrs)), parent, paragraph))
            self.numbers[tag].append(number)

    def evidence(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, int]:
        """Whether the innermost sign is in favour of content, and the innermost mark of boilerplate."""
        favoured, mark = self.open[-1].evidence
        if tag in INLINE or tag in ("html", "body"):
            return favoured, mark
        words = {tag, *" ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower().split()}
        if tag == "header" and favoured:
            words.discard(tag)  # an article's own heading
        if words & AGAINST or "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower():
            self.marks.append(mark)
            return False, len(self.marks) - 1
        return favoured or bool(words & ({"article", "main"} if mark else IN_FAVOUR)), mark

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        if self.numbers[tag]:
            if tag in INLINE:
                del self.open[bisect_left(self.open, self.numbers[tag].pop(), key=attrgetter("number"))]
            else:
                self.close_from(self.numbers[tag][-1])

    def handle_data(self, data: str) -> None:
        if not any(self.numbers.get(name) for name in UNSEEN):
            self.text.append(data)
            self.linked += len(data.strip()) if self.numbers["a"] else 0


def _mark_costs(page: _Blocks) -> list[float]:
    """What each mark costs the blocks inside: less, the more of the page's unlinked text it encloses beyond half.

    An element that holds nearly all of a long text is a frame around the page, whatever its name says.
    """
    words = [0.0] * len(page.marks)
    for text, linked, _, mark, _ in page.blocks:
        words[mark] += (text.count(" ") + 1) * max(0.0, 1 - linked)
    for mark in range(len(words) - 1, 0, -1):
        words[page.marks[mark]] += words[mark]
    costs = [0.0]
    for mark in range(1, len(words)):
        relief = max(0.0, 2 * words[mark] / words[0] - 1) * min(1.0, words[mark] / LONG_TEXT) if words[0] else 0.0
        costs.append(max(costs[page.marks[mark]], MARK_COST * (1 - relief)))
    return costs


def _lean(text: str, linked: float, favoured: bool, cost: float) -> float:
    """How much rather a block is content, judged by itself; negative for boilerplate."""
    words = text.count(" ") + 1
    return min(words, 40) / 10 - 0.8 + 0.8 * (text[-1] in ".!?:\"'") - 4 * linked + 3 * favoured - cost


def minimum_cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling.

    A label against a node's lean costs its size, and an edge between different labels
    its weight. Surplus of content-like nodes is pushed along edges to the nearest
    nodes that lean the other way; nodes from where no more can be pushed are content.
    """
    room: list[dict[int, float]] = [{} for _ in leans]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0) + weight
        room[b][a] = room[b].get(a, 0) + weight
    left = list(leans)
    content = [False] * len(leans)
    for start in range(len(leans)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                at = queue.popleft()
                for to, free in room[at].items():
                    if free > 1e-9 and to not in came and not content[to]:
                        came[to] = at
                        if left[to] < -1e-9:
                            end = to
                            break
                        queue.append(to)
            if end is None:
                for node in came:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(room[a][b] for b, a in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return content


def extract(html: str | None) -> str:
    """The content blocks of one page in page order, with an empty line between them."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.cut()
    blocks = page.blocks
    edges = [(k, k + 1, SAME_PARENT if a[-1] == b[-1] else OTHER_PARENT) for k, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if last.get(block[-1], k - 1) < k - 1:
            edges.append((last[block[-1]], k, SAME_PARENT))
        last[block[-1]] = k
    costs = _mark_costs(page)
    content = minimum_cut([_lean(*block[:3], costs[block[3]]) for block in blocks], edges)
    return "\n\n".join(block[0] for block, kept in zip(blocks, content) if kept)


@F.pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    return pages.map(extract, na_action=None)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """The rows of ``pages`` with the main text of their whole HTML as column ``name``.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by an empty line. A null or empty page, and one without
    content, has an empty text.
    """
    return pages.withColumn(name, main_text(F.col(html)))
