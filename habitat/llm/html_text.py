"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is read into text blocks. Consecutive blocks of the same kind under the
same parent form a segment. A linear classifier gives each segment a cost for
either label, content or boilerplate; these become the capacities from the
source and to the sink. Neighbours on the page and segments near each other in
the document tree are joined by smoothness edges, which cost something when cut.
The maximum flow saturates a minimum cut, and what stays reachable from the
source is the content.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as part of a page's prose.
UNSEEN = frozenset(
    "head script style noscript template svg math iframe object embed audio video canvas map select datalist"
    " option button textarea input dialog".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Elements, roles and words of class and id names that mark what surrounds an article.
AROUND = frozenset(
    "nav menu navigation navbar breadcrumb breadcrumbs footer aside sidebar complementary contentinfo form search login"
    " signup newsletter subscribe ad ads advert adverts advertisement advertising sponsor sponsored promo promoted banner"
    " cookie cookies consent gdpr notice notices alert popup modal overlay comment comments respond disqus reply replies"
    " related recommended recommendations share sharing social widget widgets toolbar pagination pager copyright".split()
)
# Those of them whose own entries are often article elements, such as comments and teasers.
ENTRIES = frozenset(
    "comment comments respond disqus reply replies related recommended recommendations sidebar widget widgets promo".split()
)
# Parts of compound names that state something about an element, as in has-sidebar or category-social.
STATES = frozenset(
    "has no not with without is category tag type format status open opened closed active enabled disabled visible".split()
)
# Names like those in AROUND for page headers, which count only outside an article.
HEADERS = frozenset("header masthead topbar".split())
# Elements and names that mark an article.
ARTICLE = frozenset("article main story post entry articlebody".split())

# Weights of the classifier: log odds of content.
BIAS, PER_WORD, MOST_WORDS, LINKED, HEADING = -0.5, 0.05, 40, -4.0, 1.0
INSIDE_ARTICLE, SURROUNDING, PERHAPS_SURROUNDING = 4.0, -12.0, -8.0
# Capacities of smoothness edges between neighbours on the page and by distance in the tree.
NEIGHBOURS, NEAR_IN_TREE = 0.5, 1.0


@dataclass
class Element:
    tag: str
    parent: Element | None
    depth: int
    around: float
    article: bool
    unseen: bool
    # Whether an article or main element lies above, and whether none can outweigh what marks surroundings.
    inside: bool = False
    lasting: bool = False


@dataclass
class Segment:
    """Consecutive text blocks of one kind under one parent."""

    element: Element
    texts: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0

    def odds(self) -> float:
        """Log odds that the segment is content."""
        score = BIAS + PER_WORD * min(self.words, MOST_WORDS) + LINKED * self.linked / max(self.words, 1)
        score += HEADING * (self.element.tag in ("h1", "h2", "h3"))
        return score + INSIDE_ARTICLE * self.element.article + self.element.around


def _names(attributes: list[tuple[str, str | None]]) -> tuple[set[str], set[str]]:
    """Whole names in class and id, and the parts of compound ones that do not just state something."""
    whole, parts = set(), set()
    for name in " ".join(v for k, v in attributes if v and k in ("class", "id")).split():
        found = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - {""}
        if len(found) == 1:
            whole |= found
        elif not found & STATES:
            parts |= found
    return whole, parts


class _Reader(HTMLParser):
    """Collects a page's segments in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, 0, 0.0, False, False)
        self.segments: list[Segment] = []
        self.text: list[str] = []
        self.words = self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            block = self.at
            while block.tag in INLINE and block.parent:
                block = block.parent
            last = self.segments[-1] if self.segments else None
            kind = (block.parent, block.tag, block.around, block.article)
            alike = last and kind == (last.element.parent, last.element.tag, last.element.around, last.element.article)
            if not alike or (last.linked * 2 > last.words) != (self.linked * 2 > self.words):
                last = Segment(block)
                self.segments.append(last)
            last.texts.append(text)
            last.words += self.words
            last.linked += self.linked
        self.text = []
        self.words = self.linked = 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.leave_open(tag)
        if tag in VOID:
            return
        up = self.at
        whole, parts = (set(), set()) if tag in ("html", "body") else _names(attributes)
        kinds = {tag, *(w for k, v in attributes if k == "role" and v for w in v.lower().split())}
        article = up.article or bool((kinds | whole | parts) & ARTICLE)
        marks = AROUND if article else AROUND | HEADERS
        lasting = up.lasting or bool(kinds & marks or (whole | parts) & ENTRIES)
        own = SURROUNDING if (kinds | whole) & marks else PERHAPS_SURROUNDING if parts & marks else 0.0
        around = min(up.around, own)
        begins = not up.inside and bool(kinds & {"article", "main"})
        if begins and not lasting:
            around = 0.0
        hidden = any(k == "hidden" or (k == "style" and v and "display:none" in v.replace(" ", "")) for k, v in attributes)
        self.at = Element(tag, up, up.depth + 1, around, article, up.unseen or tag in UNSEEN or hidden, up.inside or begins, lasting)
        self.links += tag == "a"

    def leave_open(self, tag: str) -> None:
        """Close what a new block ends without an end tag: a paragraph, or an earlier item of the same list."""
        ends = {"p", *{"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}.get(tag, ())}
        ends |= {tag} & {"li", "tr", "option"} | ({"head"} if tag == "body" else set())
        found = self.at
        while found.parent and (found.tag in INLINE or found.tag in ends):
            if found.tag in ends:
                self.leave(found)
            found = found.parent

    def leave(self, element: Element) -> None:
        while self.at is not element:
            self.links -= self.at.tag == "a"
            self.at = self.at.parent
        self.links -= element.tag == "a"
        self.at = element.parent

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        found = self.at
        while found.parent and found.tag != tag:
            found = found.parent
        if found.parent:
            self.leave(found)

    def handle_data(self, data: str) -> None:
        if not self.at.unseen:
            self.text.append(data)
            count = len(data.split())
            self.words += count
            self.linked += count * (self.links > 0)


def _distance(one: Element, other: Element) -> int:
    """Steps from one element to another in the document tree."""
    steps = 0
    while one is not other:
        if one.depth >= other.depth:
            one = one.parent
        else:
            other = other.parent
        steps += 1
    return steps


def source_side(supply: list[float], drain: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Nodes on the source's side of a minimum cut, found by augmenting shortest paths.

    ``supply`` and ``drain`` are the capacities from the source and to the sink,
    ``edges`` those between nodes, equal in both directions.
    """
    supply, drain = list(supply), list(drain)
    left = {**edges, **{(b, a): c for (a, b), c in edges.items()}}
    near: list[list[int]] = [[] for _ in supply]
    for a, b in left:
        near[a].append(b)
    while True:
        came = {i: -1 for i, c in enumerate(supply) if c > 1e-9}
        queue = deque(came)
        while queue:
            node = queue.popleft()
            if drain[node] > 1e-9:
                break
            for other in near[node]:
                if other not in came and left[node, other] > 1e-9:
                    came[other] = node
                    queue.append(other)
        else:
            return [i in came for i in range(len(supply))]
        path = [node]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(supply[path[-1]], drain[node], *(left[s] for s in steps))
        supply[path[-1]] -= flow
        drain[node] -= flow
        for a, b in steps:
            left[a, b] -= flow
            left[b, a] += flow


def main_text(html: str | None) -> str:
    """The article's text blocks joined by line breaks; empty if the page has none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    segments = reader.segments
    odds = [s.odds() for s in segments]
    edges: dict[tuple[int, int], float] = {}
    parents: dict[int, int] = {}
    for i, segment in enumerate(segments):
        if i:
            steps = _distance(segments[i - 1].element, segment.element)
            edges[i - 1, i] = NEIGHBOURS + NEAR_IN_TREE / max(steps - 1, 1)
        earlier = parents.get(id(segment.element.parent))
        if earlier is not None and earlier < i - 1:
            edges[earlier, i] = NEAR_IN_TREE
        parents[id(segment.element.parent)] = i
    content = source_side([max(o, 0.0) for o in odds], [max(-o, 0.0) for o in odds], edges)
    return "\n".join(text for segment, kept in zip(segments, content) if kept for text in segment.texts)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``: the whole main text of each page.

    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows give equal texts; other columns are carried along, but for one
    already named ``text_col``.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, text_col])

    schema = pages.select(*kept, F.lit("").alias(text_col)).schema
    return pages.select(*kept, html_col).mapInArrow(extract, schema)
