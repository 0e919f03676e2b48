"""The main text of web pages.

The page's parser events become lines, one for each block of text.  A line's
text-to-tag ratio is its characters per tag; the ratios are smoothed along the
page with a Gaussian, which joins an article's short lines to the long ones
around them, and the lines above a threshold mark the region of content.  The
element that holds the region gives all its text, however short some lines are.

Names such as ``sidebar`` mark what is around an article, but also the layout of
elements that hold it.  So a marked element counts as content if it encloses the
article's element or most of the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from heapq import heapify, heappop, heappush
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of the Gaussian, in lines.
SIGMA = 1.5
#: Lines count as content from this share of the page's mean smoothed ratio on.
THRESHOLD = 0.5
#: Characters of a usual paragraph.  Longer ones count no more, so that a single one
#: doesn't outweigh the rest of an article.
PARAGRAPH = 200
#: Grouping elements within each other that are told apart.
DEPTH = 60
#: Share of the region that an element must hold to give all its text.
HELD = 0.8

_BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that group blocks of text.
_GROUPS = set("article body center div form main section table td".split())
#: Elements that never hold an article's text.
_ASIDE = set("""aside button dialog footer head iframe menu nav noscript object script select style svg
    template textarea title""".split())
#: Words in a class, id or role that mark what is around an article.
_ASIDE_NAMES = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer discussion dialog disqus footer gdpr login menu modal
    nav navbar navigation newsletter notice notices notification overlay pagination pager popup promo promotion
    related replies respond reply search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
#: Those of what readers add, which may be much longer than the article.
_REPLY_NAMES = set("comment comments discussion disqus replies reply respond".split())
#: A marked element with this many times the text outside holds the page's text.
MOST = 4
#: Characters outside from which on replies are never taken for the article.
ARTICLE_CHARS = 200


class _Lines(HTMLParser):
    """Collects lines: text, tags before its end, region, and the numbers of the
    grouping elements around it, from the outermost.  What an aside holds is left out,
    also in the middle of a line.

    Elements marked by a name, and forms, are asides unless their number is in
    ``content``.  ``chars`` has the characters outside links for the innermost
    marked element around them, 0 for none."""

    def __init__(self, content: Collection[int] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self.content = content
        self.marked: dict[int, tuple[int, bool]] = {}  # the marked element around it, replies
        self.chars: dict[int, int] = defaultdict(int)
        self.articles: dict[str, int] = {}  # the marked element around the first article and main
        self.elements = 0
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.tags = self.regions = 0
        # Element, aside, region, innermost marked element, never content, groups around
        self.open: list[tuple[str, bool, int, int, bool, tuple[int, ...]]] = [("", False, 0, 0, False, (0,))]

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][2], self.open[-1][5]))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
            if any(e[0] == "p" for e in self.open[-8:]):  # a block ends an open paragraph
                self._close("p")
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        self.elements += 1
        _, aside, region, mark, never, groups = self.open[-1]
        names = {w for k, v in attrs if k in ("class", "id", "role") and v
                 for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", v).lower())}
        never = never or tag in _ASIDE or (tag == "header" and not region)
        # An article within an article is a reply if its name says so.
        named = tag not in ("html", "body", "main", "article") or (
            tag == "article" and any(e[0] == "article" for e in self.open))
        if tag == "form" or named and (names & _ASIDE_NAMES or "header" in names and not region):
            self.marked[self.elements] = mark, bool(names & _REPLY_NAMES)
            mark = self.elements
            aside = aside or mark not in self.content
        aside = aside or never
        if tag in ("article", "main") and not never:
            self.articles.setdefault(tag, mark)
        if tag in ("article", "main") and not region:
            self.regions += 1
            region = self.regions
        if tag in _GROUPS and len(groups) < DEPTH:
            groups = (*groups, self.elements)
        self.open.append((tag, aside, region, mark, never, groups))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self.end_line()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag == "p" and self.open[i][0] in ("article", "main", "td", "div", "section", "body"):
                return

    def handle_data(self, data: str) -> None:
        tag, aside, _, mark, never, _ = self.open[-1]
        if not aside:
            self.text.append(data)
        if not never and tag != "a":
            self.chars[mark] += len(data.strip())

    def enclosing(self) -> set[int]:
        """The marked elements that enclose the article or most of the text."""
        total = defaultdict(int, self.chars)
        inner = defaultdict(list)
        for n, (around, replies) in reversed(self.marked.items()):
            total[around] += total[n] if around else 0
            inner[around].append((replies, -total[n], n))
        holders = set()
        for n in self.articles.values():
            while n:
                holders.add(n)
                n = self.marked[n][0]
        found, outside = set(), self.chars[0]
        queue = [(n not in holders, replies, size, n) for replies, size, n in inner[0]]
        heapify(queue)
        while queue:
            apart, replies, size, n = heappop(queue)
            if (not apart or -size > MOST * outside) and not (replies and outside >= ARTICLE_CHARS):
                found.add(n)
                outside += self.chars[n]
                for r, size, k in inner[n]:
                    heappush(queue, (k not in holders, r, size, k))
        return found


def _parsed(html: str, content: Collection[int] = ()) -> _Lines:
    parser = _Lines(content)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """The ratios averaged with their neighbours by a Gaussian."""
    reach = int(3 * sigma) + 1
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return (np.convolve(ratios, weights, "full")[reach:-reach]
            / np.convolve(np.ones(len(ratios)), weights, "full")[reach:-reach])


def main_text(html: str | None, sigma: float = SIGMA, threshold: float = THRESHOLD) -> str:
    """The article's blocks in page order, one a line; empty if there is none."""
    html = re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html or "")
    parser = _parsed(html)
    if enclosing := parser.enclosing():
        parser = _parsed(html, enclosing)
    lines = parser.lines
    if not lines:
        return ""
    sizes = np.array([min(len(line[0]), PARAGRAPH) for line in lines], float)
    level = smoothed(sizes / [1 + line[1] for line in lines], sigma)
    content = level >= threshold * level.mean()
    # An article's element holds it whole, however short some of its lines are.
    mass: dict[int, float] = defaultdict(float)
    held: dict[int, float] = defaultdict(float)
    for (text, _, region, groups), size, chosen in zip(lines, sizes, content):
        if chosen:
            mass[region] += len(text)
            for group in groups:
                held[group] += size
    whole = {r for r, n in mass.items() if r and n >= 0.2 * max(mass.values())}
    if whole:
        content = np.array([line[2] in whole for line in lines])
    else:
        # Elements are numbered from the outside in, so the last is the innermost.
        holder = max(group for group, size in held.items() if size >= HELD * held[0])
        content |= np.array([holder in line[3] for line in lines])
        content[np.flatnonzero(content)[0]:np.flatnonzero(content)[-1] + 1] = True
    return "\n".join(line[0] for line, chosen in zip(lines, content) if chosen)


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its length, in
    place of the html.  Null, empty and text-free pages have an empty text."""
    kept = [c for c in pages.columns if c.lower() not in (html.lower(), "text", "n_chars")]
    rows = pages.select(*kept, F.col(html).alias("text"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("text")], pa.string())
            yield pa.record_batch([*(batch.column(c) for c in kept), texts], names=[*kept, "text"])

    return rows.mapInArrow(extract, rows.schema).withColumn("n_chars", F.length("text").cast("long"))
