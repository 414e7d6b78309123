"""The main text of web pages, found by the density of text between tags.

A page is read as a stream of parser events. Every block-level element that
holds text gives one line with the number of its characters and tags. The
ratio of the two is high in an article and low in menus and link lists
(Weninger et al., "CETR: content extraction via tag ratios"). The ratios are
smoothed with a Gaussian kernel, so a short paragraph between long ones counts
as part of them, and lines above one standard deviation form the content
clusters. The element that holds the clusters is the content region; all of
its text is returned, short lines included.

Elements whose tag or class says that they are no article text (navigation,
forms, adverts, reader comments and so on) never give lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Radius and width, in lines, of the kernel that smooths text-to-tag ratios.
RADIUS, SIGMA = 2, 1.0
#: An element is the content region if it holds this share of the clustered text of the element around it.
REGION_SHARE = 0.75

#: Elements that begin and end a line of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new element of the same name ends.
_SIBLINGS = frozenset("dd dt li td th tr".split())
#: Elements that hold no article text.
_OTHER = frozenset("""aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object script
search select style svg template textarea title video""".split())
#: Words in a class, id or role that mark an element as no article text.
_OTHER_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies
disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related
share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that, beside "header", mark the heading of an article and not of the page.
_ARTICLE_WORDS = frozenset("article entry post story".split())
#: Words that mark reader comments; an article inside is a comment, too.
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies respond".split())
_WORD = re.compile("[a-z]+")
#: Containers that the search for the content region may enter.
_CONTAINERS = frozenset("article body div html main section table tbody td tr".split())

_TEXT, _OTHER_TEXT, _COMMENTS = range(3)


class _Lines(HTMLParser):
    """Lines of text of one page, and the tree of block elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.names, self.parents = [""], [0]
        self.open, self.opened = [(0, "", _TEXT, None, False)], Counter()
        self.node, self.kind, self.skipped, self.link = 0, _TEXT, None, False
        self.parts, self.tags, self.linked = [], 0, 0
        self.lines: list[tuple[str, int, int, int]] = []

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.lines.append((text, self.tags, self.linked, self.node))
            self.tags = 0
        self.parts, self.linked = [], 0

    def _kind(self, tag: str, attrs: list) -> int:
        """Whether an element holds article text, given what is around it."""
        words = set()
        if tag not in ("html", "body"):
            for name, value in attrs:
                if value and name in ("class", "id", "role"):
                    words.update(_WORD.findall(value.lower()))
        if self.kind == _COMMENTS or words & _COMMENT_WORDS:
            return _COMMENTS
        if tag in ("article", "main"):
            return _TEXT
        if words & _ARTICLE_WORDS or "article" in (self.names[self.node], self.names[self.parents[self.node]]):
            tag, words = "" if tag == "header" else tag, words - {"header"}
        return _OTHER_TEXT if tag in _OTHER or words & _OTHER_WORDS else self.kind

    def _close(self) -> None:
        self.opened[self.open.pop()[1]] -= 1
        self.node, _, self.kind, self.skipped, self.link = self.open[-1]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self.end_line()
            if tag == "hr":
                return
            if (top := self.open[-1][1]) == "p" or top == tag and tag in _SIBLINGS:
                self._close()
            kind = self._kind(tag, attrs)
            self.open[-1] = (self.node, self.open[-1][1], self.kind, self.skipped, self.link)
            self.names.append(tag)
            self.parents.append(self.node)
            self.node, self.kind = len(self.names) - 1, kind
            self.open.append((self.node, tag, kind, self.skipped, self.link))
            self.opened[tag] += 1
        elif tag == "br":
            self.parts.append(" ")
        elif self.skipped:
            if self.skipped[0] == tag:
                self.skipped = (tag, self.skipped[1] + 1)
        elif tag == "a":
            self.link = True
        if tag not in _BLOCKS and tag not in _VOID and not self.skipped and self._kind(tag, attrs) != self.kind:
            self.skipped = (tag, 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCKS:
            self.end_line()
            if self.opened[tag]:
                while self.open[-1][1] != tag:
                    self._close()
                self._close()
        elif self.skipped:
            if self.skipped[0] == tag:
                self.skipped = (tag, self.skipped[1] - 1) if self.skipped[1] > 1 else None
        elif tag == "a":
            self.link = False

    def handle_data(self, data: str) -> None:
        if self.kind == _TEXT and not self.skipped:
            self.parts.append(data)
            if self.link:
                self.linked += len(data)


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Gaussian average of each value and its neighbours; beyond the ends there is nothing to average."""
    kernel = np.exp(-0.5 * (np.arange(-RADIUS, RADIUS + 1) / SIGMA) ** 2)
    middle = slice(RADIUS, RADIUS + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(len(ratios)), kernel)[middle]


def _region(page: _Lines, weight: np.ndarray) -> tuple[int, int]:
    """First and last element of the content region; an element's descendants follow it directly."""
    n = len(page.names)
    total, titles, last, heaviest = np.zeros(n), np.zeros(n, int), np.arange(n), np.zeros(n, int)
    for (_, _, _, node), w in zip(page.lines, weight):
        total[node] += w
        titles[node] += page.names[node] == "h1"
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        total[up] += total[i]
        titles[up] += titles[i]
        last[up] = max(last[up], last[i])
        if page.names[i] in _CONTAINERS and (not heaviest[up] or total[i] >= total[heaviest[up]]):
            heaviest[up] = i
    at = 0
    while page.names[at] != "article" and (child := heaviest[at]):
        if total[child] < REGION_SHARE * total[at] or titles[child] < titles[at] and page.names[child] != "article":
            break
        at = child
    return at, last[at]


def main_text(html: str) -> str:
    """The article of a page: one line for each block, white space inside a block as single spaces."""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    chars = np.array([len(text) for text, *_ in page.lines], float)
    tags, linked, nodes = np.array([line[1:] for line in page.lines]).T
    ratios = smooth(np.maximum(chars - linked, 0) / np.maximum(tags, 1))
    content = ratios >= min(ratios.std(), ratios.max())
    first, last = _region(page, np.where(content, chars, 0))
    kept = (nodes >= first) & (nodes <= last)
    if page.names[first] != "article":
        kept &= content | (2 * linked <= chars)
    return "\n".join(line[0] for line, keep in zip(page.lines, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points of the text) of every row of ``pages``.

    The whole ``html`` is read. A null or empty page, or one without text,
    gives an empty text. Character references are decoded. Text outside any
    tag is a page of its own. Repeated rows each give a row, and columns other
    than the three read are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
