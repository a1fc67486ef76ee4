"""Main text of web pages by the density of text along the page.

The standard library's streaming parser turns a page into lines, one for each
block of text, that know how many characters and tags they hold. The ratio of
the two is high in articles and low in menus and footers. A Gaussian smooths
it along the page, and lines above the spread of the smoothed ratios form
clusters. The cluster with most text marks the content; its region is the
article, main or body element around it, along with those of its kind beside it
that hold dense lines too. All text of these regions belongs to the result,
short lines too, but for parts that their element or name marks as menus,
notices, adverts, forms, comments and the like.

Character references are decoded, white space inside a line becomes one space,
lines are trimmed and joined by one space.

Defined cases: null, empty and tag-only pages have an empty text; unclosed and
misnested tags, and pages cut off anywhere, are read as far as they go;
repeated rows get equal texts; an empty table gives an empty result. Only the
id, url and html columns are read. Very long pages are parsed in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Width of the Gaussian in lines.
SIGMA = 1.0

#: Elements whose text is never part of an article.
ASIDE = frozenset("head title nav header footer aside menu form button select textarea dialog script style noscript template "
                  "iframe object svg canvas audio video".split())
#: Elements within a line of text; any other starts a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset(["article", "main", "body"])
#: Elements that end where the next of their kind begins.
SIBLINGS = frozenset("li dt dd tr td th option".split())
#: Words in an element's class, id or role that mark parts around an article.
ASIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|advertising|banners?|sponsor(?:ed|s)?|promo(?:tion|tions|s)?|cookies?|consent|"
    r"notices?|notifications?|alerts?|popups?|modals?|newsletters?|subscribe|nav|navigation|navbar|menus?|breadcrumbs?|sidebars?|"
    r"asides?|complementary|contentinfo|footer|masthead|comments?|disqus|respond|replies|share|sharing|social|related|"
    r"recommended|pagination|pager|toolbar|widgets?|search|login|signup)(?![a-z])")


def marks_aside(names: str | None) -> bool:
    """Whether one of the names marks a part around the article; "has-sidebar" and the like only describe a page that has one."""
    return any(ASIDE_NAMES.search(name) for name in (names or "").lower().split() if not name.startswith(("has-", "with-", "no-")))


@dataclass
class Line:
    region: int
    aside: bool
    text: list[str] = field(default_factory=list)
    tags: int = 0


class PageLines(HTMLParser):
    """Collects the lines of a page while its tags go by."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []
        # Places of the open elements that are not inline, and the open elements by name, in
        # all and within each open region: end tags that close nothing are told without a search.
        self.blocks: list[int] = []
        self.named: Counter = Counter()
        self.scopes: list[Counter] = [Counter()]
        #: For each region, its element and the region around it.
        self.regions: list[tuple[str, int]] = [("", 0)]
        self.lines = [Line(0, False)]

    def _open(self, tag: str, region: int, aside: bool) -> None:
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.named[tag] += 1
        self.scopes[-1][tag] += 1
        if tag in REGIONS:
            self.scopes.append(Counter())
        self.open.append((tag, region, aside))

    def _close_from(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop()[0]
            if tag in REGIONS:
                self.scopes.pop()
            self.scopes[-1][tag] -= 1
            self.named[tag] -= 1
            if self.blocks and self.blocks[-1] == len(self.open):
                self.blocks.pop()

    def _start_line(self) -> None:
        _, region, aside = self.open[-1] if self.open else ("", 0, False)
        last = self.lines[-1]
        if last.text:
            self.lines.append(Line(region, aside))
        else:
            last.region, last.aside = region, aside

    def _close_before(self, tag: str) -> None:
        """A block ends the paragraph, and a list item or cell the one before it, that were left open."""
        around = self.open[self.blocks[-1]][0] if self.blocks else ""
        if around == "p" or around == tag and tag in SIBLINGS:
            self._close_from(self.blocks[-1])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.lines[-1].tags += 1
        if tag in VOID:
            if tag not in INLINE:
                self._start_line()
            return
        if tag == "body" and len(self.scopes) == 1:
            self._close_from(0)  # a head left open ends here
        if tag not in INLINE:
            self._close_before(tag)
        _, region, aside = self.open[-1] if self.open else ("", 0, False)
        if tag in REGIONS:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        else:
            aside = aside or tag in ASIDE or any(name in ("class", "id", "role") and marks_aside(value) for name, value in attrs)
        self._open(tag, region, aside)
        if tag not in INLINE or aside != self.lines[-1].aside:
            self._start_line()

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        # A stray end tag doesn't close the article around it.
        if (self.named if tag in REGIONS or tag == "html" else self.scopes[-1])[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self._close_from(at)
        if tag not in INLINE or (self.open[-1][2] if self.open else False) != self.lines[-1].aside:
            self._start_line()

    def handle_data(self, data: str) -> None:
        self.lines[-1].text.append(data)


def content_regions(lines: list[Line], sizes: np.ndarray, regions: list[tuple[str, int]], sigma: float = SIGMA) -> set[int]:
    """The region that holds most text of the densest cluster of lines, and its
    likes beside it that hold dense lines too, as parts of one article do."""
    ratio = sizes / np.maximum(1, [line.tags for line in lines])
    reach = int(np.ceil(3 * sigma))
    bell = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma ** 2))
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), bell / bell.sum(), mode="valid")
    dense = smooth >= min(smooth.std(), smooth.max())
    cluster = np.cumsum(np.diff(dense, prepend=dense[0]))
    inside = sizes * dense
    best = np.bincount(cluster, weights=inside).argmax()
    held: dict[int, float] = {}
    for k in np.flatnonzero((cluster == best) & dense):
        held[lines[k].region] = held.get(lines[k].region, 0) + inside[k]
    first = max(held, key=held.get)
    return {first} | {lines[k].region for k in np.flatnonzero(dense) if regions[lines[k].region] == regions[first]}


def main_text(html: str | None, sigma: float = SIGMA) -> str:
    """The article of a page as one line of text."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    lines, texts = [], []
    for line in parser.lines:
        text = "" if line.aside else " ".join("".join(line.text).split())
        if text:
            lines.append(line)
            texts.append(text)
    if not lines:
        return ""
    kept = content_regions(lines, np.array([len(t) for t in texts], dtype=float), parser.regions, sigma)
    return " ".join(t for line, t in zip(lines, texts) if line.region in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def page_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: its main ``text`` and the number of characters in it."""
    return pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), html_col) \
        .mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_articles_at(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all pages of a landing folder."""
    return page_articles(spark.read.parquet(f"{folder}/pages.parquet"))
