"""The main text of web pages, found by how much text each line has for its tags.

The standard library's parser reports a page as events. They become lines, one
for each block of text, with the number of tags that stood in it. The ratio of
text to tags, smoothed over neighbouring lines by a Gaussian, is high in prose
and low in menus and link lists; a threshold from the page's own ratios splits
the lines into the two clusters. The content region is the smallest part of the
page that holds the prose, and everything in it is kept but what its tags or
names mark as something else. A name counts only if the page's article or most
of its prose is not in the element.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea option iframe object svg "
    "canvas menu dialog audio video".split()
)
# Elements that end a line of text where they begin and end.
BLOCKS = frozenset(
    "html body main article section div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tfoot tr td th "
    "caption blockquote pre figure figcaption address hr br details summary hgroup center".split()
)
# Blocks that can hold a whole article.
REGIONS = frozenset("body main article section div td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TABLE = frozenset("table caption tbody thead tfoot tr td th".split())
CELLS = frozenset("td th caption".split())
IN_HEAD = frozenset("title base link meta script style noscript template".split())
# Elements whose end tag may be left out: what begins after them and ends them, and what around it keeps them open.
_LISTS, _ROWS = frozenset("ul ol menu".split()) | CELLS, frozenset("tbody thead tfoot".split())
_AFTER_P = (BLOCKS - TABLE | {"table", "nav", "aside", "footer", "form", "menu", "dialog", "fieldset"}) - {"br", "html", "body"}
IMPLIED_ENDS = {tag: [(frozenset({"p"}), CELLS | {"button", "object", "template"})] for tag in _AFTER_P}
for _tags, _ended, _around in [
    ("li", {"li"}, _LISTS),
    ("dt dd", {"dt", "dd"}, CELLS | {"dl"}),
    ("td th", CELLS, {"tr", "table"}),
    ("tr", {"tr", "caption"}, {"table"}),
    ("tbody thead tfoot", _ROWS | {"caption"}, {"table"}),
    ("option", {"option"}, {"select", "optgroup"}),
    ("optgroup", {"optgroup", "option"}, {"select"}),
]:
    for _tag in _tags.split():
        IMPLIED_ENDS[_tag] = [(frozenset(_ended), frozenset(_around)), *IMPLIED_ENDS.get(_tag, [])]
# Names in class, id or role that mark boilerplate, as whole words of the name.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu\w*|"
    r"breadcrumbs?|sidebar|side|aside|complementary|footer|contentinfo|header|masthead|comments?|disqus|repl(?:y|ies)|"
    r"respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|"
    r"widgets?|toolbar|skip)(?=$|[\s_-])",
    re.I,
)
# Names that say what an element has beside it or lacks, and those of an article's own header.
NO_MARKS = re.compile(
    r"(?:^|(?<=[\s_-]))(?:(?:has|no|with|without)[_-]\S*|(?:entry|post|article|story|content|page|section)[_-]+header(?=$|[\s_-]))",
    re.I,
)
HEADERS = re.compile(r"header|masthead", re.I)
REPLIES = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.I)
SPREAD = 2  # lines, the Gaussian's standard deviation


@dataclass
class Line:
    text: str
    tags: int
    region: int  # the number of the innermost region element around it, 0 for none
    article: int  # that of the outermost article or main element
    marked: int  # that of the innermost element whose names mark boilerplate


@dataclass
class Element:
    """An open element, with the numbers that a line in it gets."""

    tag: str
    skipped: bool
    region: int
    article: int
    marked: int


@dataclass
class PageLines(HTMLParser):
    """Collects the lines of a page from parser events; skipped elements give none.

    Elements whose names mark boilerplate are numbered and skipped, but for those in ``kept``.
    """

    kept: Container[int] = ()
    lines: list[Line] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element("", False, 0, 0, 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag's open elements stand in ``open``
        self.pieces: list[str] = []
        self.tags = 0
        # The region or marked element around each one, by number; the first stands for the page.
        self.regions, self.marks = [0], [0]
        self.unread = 0  # characters in elements skipped for their names
        self.replies: set[int] = set()  # marked elements that hold what readers wrote
        self.around: dict[int, int] = {}  # the innermost marked element around each article

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            inner = self.open[-1]
            self.lines.append(Line(text, self.tags, inner.region, inner.article, inner.marked))
        self.pieces, self.tags = [], 0

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of these tags, 0 for none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def close_from(self, place: int) -> None:
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def end_implied(self, tag: str) -> None:
        """Close the elements that HTML ends where ``tag`` begins."""
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        elif tag == "body" or (tag in BLOCKS and not self.last(("noscript", "template"))):
            self.close_open(frozenset({"head"}), frozenset({"body"}))
        for ended, around in IMPLIED_ENDS.get(tag, ()):
            self.close_open(ended, around)

    def close_open(self, ended: frozenset[str], around: frozenset[str]) -> None:
        if (place := self.last(ended)) > self.last(around):
            self.close_from(place)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.end_implied(tag)
        self.tags += 1
        if tag in VOID:
            return
        around = self.open[-1]
        names = NO_MARKS.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        hidden = any(k == "hidden" for k, _ in attrs)
        in_article = bool(around.article)
        if tag in ("article", "main"):
            marked = tag == "article" and bool(re.search(r"comment|reply", names, re.I))
        else:
            marked = tag not in ("html", "body") and bool(MARKS.search(HEADERS.sub("", names) if in_article else names))
        skipped = around.skipped or tag in SKIPPED or hidden or (tag == "header" and not in_article)
        element = Element(tag, skipped, around.region, around.article, around.marked)
        if marked:
            element.marked = len(self.marks)
            self.marks.append(around.marked)
            element.skipped |= element.marked not in self.kept
            if REPLIES.search(names):
                self.replies.add(element.marked)
        if tag in REGIONS:
            element.region = len(self.regions)
            self.regions.append(around.region)
            if tag in ("article", "main") and not marked:
                element.article = around.article or element.region
                self.around[element.region] = around.marked
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        # A stray end tag doesn't close the region around it.
        if tag in REGIONS | SKIPPED | TABLE or tag == "html":
            around = 0
        else:
            around = self.last(("td",) if tag in BLOCKS and tag != "p" else REGIONS)
        if (place := self.last((tag,))) > around:
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self.close_from(len(self.open) - 1)  # text begins the body
        if not self.open[-1].skipped:
            self.pieces.append(data)
        elif self.open[-1].marked:
            self.unread += len(data)


def prose(lines: list[Line]) -> np.ndarray:
    """Which lines belong to the cluster with much text for its tags."""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    reach = np.arange(-3 * SPREAD, 3 * SPREAD + 1)
    weights = np.exp(-(reach**2) / (2 * SPREAD**2))
    total = np.convolve(np.pad(ratios, 3 * SPREAD), weights, "valid")
    smooth = total / np.convolve(np.pad(np.ones(len(ratios)), 3 * SPREAD), weights, "valid")
    return smooth >= min(smooth.std(), smooth.mean())


def page_lines(html: str, kept: Container[int] = ()) -> PageLines:
    page = PageLines(kept)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def misnamed(page: PageLines) -> set[int]:
    """Elements that hold the article, whatever their names say, in a page read with all its marked elements.

    The article is what stands in article and main elements. In a page without
    them it is the prose.
    """
    lines = [line for line in page.lines if line.article]
    if not lines and page.lines:
        lines = [line for line, kept in zip(page.lines, prose(page.lines), strict=True) if kept]
    free, held, inside = 0, 0, [0] * len(page.marks)
    wrappers: set[int] = set()
    for line in lines:
        around = page.around.get(line.article, 0)
        if line.marked == around:
            held += len(line.text) if around else 0
            free += 0 if around else len(line.text)
        while around and around not in wrappers:
            wrappers.add(around)
            around = page.marks[around]
        inside[line.marked] += len(line.text)
    # Elements have higher numbers than those around them.
    for mark in range(len(inside) - 1, 0, -1):
        inside[page.marks[mark]] += inside[mark]
    total = inside[0]
    # Readers may write more than the author, so their part counts only if there is hardly anything else.
    most = {mark for mark, n in enumerate(inside) if mark and n > total * (0.9 if mark in page.replies else 0.5)}
    return most | (wrappers if held > free else set())


def region_of(lines: list[Line], around: list[int]) -> range:
    """The numbers of the smallest region that holds all these lines, and of the regions in it."""
    last = list(range(len(around)))
    for number in range(len(around) - 1, 0, -1):
        last[around[number]] = max(last[around[number]], last[number])
    region, end = min(line.region for line in lines), max(line.region for line in lines)
    while last[region] < end:
        region = around[region]
    return range(region, last[region] + 1)


def main_text(html: str | None) -> str:
    """The page's article: its blocks in page order, joined by single spaces.

    Empty for a null or empty page and for one without text.
    """
    page = page_lines(html or "")
    # Only then can an element skipped for its name hold the article or most of the prose.
    if page.unread and (any(page.around.values()) or page.unread >= sum(len(line.text) for line in page.lines if line.article)):
        if kept := misnamed(page_lines(html or "", range(1, len(page.marks)))):
            page = page_lines(html or "", kept)
    lines = page.lines
    if not lines:
        return ""
    chosen = [line for line, kept in zip(lines, prose(lines), strict=True) if kept]
    inside = sum(len(line.text) for line in chosen if line.article)
    if 2 * inside >= sum(len(line.text) for line in chosen):
        return " ".join(line.text for line in lines if line.article)
    region = region_of(chosen, page.regions)
    return " ".join(line.text for line in lines if line.region in region)


def extract_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, instead of its source."""
    kept = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(*kept, html)
    schema = rows.select(*kept, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], schema.names)

    return rows.mapInArrow(run, schema)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text and its length in code points for every page."""
    return extract_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.char_length("text").cast("long"))
