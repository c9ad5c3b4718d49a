"""The main text of web pages.

The standard library's parser hands over a page as events. They give lines, one for each
block of text, with the number of tags in it; what lies in page furniture (menus, headers, footers,
sidebars, notices, adverts, forms, comments, scripts) is left out. The text-to-tag ratio of the
lines, smoothed with a Gaussian, has a threshold above which lines are content.
An article that holds nearly all content is the text of the page, with all its lines,
short ones too. Otherwise the text is all of the page but short links outside the region
that holds everything else.

Nulls, empty pages and pages of furniture alone have an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that do not end a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
REGIONS = frozenset("article body div html main section table tbody td tr".split())
ARTICLES = frozenset(["article", "main"])
FURNITURE = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Words in a tag's class or id that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer form menu "
    "modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: The same outside an article; inside, they hold its title.
HEADERS = frozenset(["header", "masthead"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0
#: Share of the content that an article must hold to stand for the page.
NEARLY_ALL = 0.85


class Lines(HTMLParser):
    """The lines of a page: text, tags, the number of the region it is in, and whether it is all links.

    Regions are numbered as they open, from 1; 0 is the page.  ``parents`` and ``articles`` give for each the region
    around it and the outermost article around it, 0 where there is none.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, bool]] = []
        self.parents, self.articles = [0], [0]
        self.open: list[tuple[str, bool, int]] = []  # tag, in furniture, region
        self.around: Counter[str] = Counter()  # how often each tag is open
        self.text: list[str] = []
        self.tags = 0
        self.links = True

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((text, self.tags, self.open[-1][2] if self.open else 0, self.links))
            self.tags = 0
        self.text, self.links = [], True

    def close_to(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Closes the innermost open ``tag``, and all in it, unless one of ``within`` is in between."""
        if not self.around[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.around.subtract(closed for closed, _, _ in self.open[k:])
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        values = {name: value or "" for name, value in attrs}
        names, own = ({part.lower() for part in NAME_PARTS.findall(values.get(name, ""))} for name in ("class", "id"))
        if tag not in HEADINGS and (tag != "section" or own <= FURNITURE_NAMES):  # theirs are often made from a title
            names |= own
        headers = not any(self.around[article] for article in ARTICLES) and (tag in HEADERS or names & HEADERS)
        return bool(tag in FURNITURE or headers or tag not in ("html", "body", *ARTICLES) and (
            names & FURNITURE_NAMES or values.get("role", "").lower() in FURNITURE_ROLES or "hidden" in values
            or re.search(r"display\s*:\s*none", values.get("style", ""))))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            if tag != "br":
                self.close_to("p", REGIONS)
        if tag in VOID:
            return
        if tag in ("li", "td", "tr", "dd", "dt", "option"):
            self.close_to(tag, frozenset(["ul", "ol", "table", "dl", "select"]))
        if tag in (*ARTICLES, "body"):  # a menu or head that was never closed
            self.close_to("nav", ARTICLES)
            self.close_to("head")
        inside, region = (self.open[-1][1], self.open[-1][2]) if self.open else (False, 0)
        if tag in REGIONS:
            self.parents.append(region)
            article = self.articles[region]
            region = len(self.articles)
            self.articles.append(article or (region if tag in ARTICLES else 0))
        self.open.append((tag, inside or self.furniture(tag, attrs), region))
        self.around[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "script", "iframe"):
            self.close_to(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.close_to(tag, REGIONS if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
            if self.links and any(map(str.isalnum, data)):
                self.links = self.around["a"] > 0 and not any(self.around[heading] for heading in HEADINGS)


def content_lines(sizes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio is at least the standard deviation of all ratios."""
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    ratio = sizes / np.maximum(tags, 1)
    smooth = (np.convolve(ratio, kernel) / np.convolve(np.ones(len(ratio)), kernel))[reach : reach + len(ratio)]
    return smooth >= min(smooth.std(), smooth.max())


def main_text(html: str) -> str:
    """The article's lines, joined by one space."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.found:
        return ""
    texts, tags, regions, links = zip(*page.found, strict=True)
    sizes = np.array([len(text) for text in texts])
    content = sizes * content_lines(sizes, np.array(tags))
    held: dict[int, int] = {}
    for region, size in zip(regions, content.tolist(), strict=True):
        if article := page.articles[region]:
            held[article] = held.get(article, 0) + size
    chosen = max(held, key=held.get, default=0)
    if not chosen or held[chosen] < NEARLY_ALL * content.sum():
        needed = np.bincount([region for region, size, link in zip(regions, content.tolist(), links, strict=True) if size or not link], minlength=len(page.parents)).tolist()
        total = sum(needed)
        for region in range(len(needed) - 1, 0, -1):  # regions inside come after those around them
            if needed[region] == total:
                break
            needed[page.parents[region]] += needed[region]
        else:
            region = 0
        chosen = region
    inside = [chosen == 0]
    for region in range(1, len(page.parents)):
        inside.append(region == chosen or inside[page.parents[region]])
    return " ".join(text for text, region in zip(texts, regions, strict=True) if inside[region])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
