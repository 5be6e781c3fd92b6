"""Main text of web pages, chosen by the density of text among tags.

The standard library's parser streams through a page.  Every block of text becomes a line with its
number of characters per tag.  These densities are smoothed over neighbouring lines, and the lines
above a threshold form the dense clusters.  The element that holds them is the article; its lines
are the main text, short ones too, except for parts that are named as menus, notices and the like.
A name does not count where the element encloses the article, as in ``<div class="page has-sidebar">``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.session import table_path

# Elements that have no end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text stands apart from what surrounds it.
_BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
# Elements that are never part of an article's text.
_APART = frozenset("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
# Words in an element's class, id or role that name something beside the article.
_NAMED = frozenset("ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr header login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that stand beside those in a name without changing what it means, as in "share-buttons".
_LAYOUT = frozenset("area article articles aside bar block body bottom box button buttons center column container content div entry fixed footer form global group header heading icon icons inline inner item items left link links list main media menu message more my outer overlay page panel popular post posts primary region right row secondary section site slot small stories sticky story text title top unit us wide wrap wrapper".split())
_ROOTS = frozenset(("html", "body", "main"))
# Elements that a start tag ends, and those that keep it from doing so.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
    "option": (("option",), ("select", "datalist")),
}
# Elements that hold blocks; the article is one of them.
_HOLDERS = frozenset("article body center div html main section td".split())
# Elements that can stand in a page's head; any other one ends it.
_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())


class _Open(NamedTuple):
    """An element whose end has not come yet."""

    name: str
    number: int
    hidden: bool  # whether it is or lies in an element that never holds an article's text
    named: tuple[int, ...]  # it and those around it that are named as something beside the article
    article: int  # the article or main element around it, unless a named one lies between; else 0


@lru_cache(1 << 12)
def _said(names: str) -> frozenset[str]:
    """What names say about an element: words of those names that hold no other word, as "related-work" does."""
    words = (frozenset(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower())) for name in names.split())
    return frozenset().union(*(w & _NAMED for w in words if w <= _NAMED | _LAYOUT))


class _Lines(HTMLParser):
    """Blocks of text outside boilerplate: (text, tags, characters in links, path of element numbers)."""

    def __init__(self, enclosing: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.enclosing = enclosing  # elements whose names do not count
        self.open: list[_Open] = []
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.articles: set[int] = set()
        self.names: dict[int, frozenset[str]] = {}  # what named article elements are named
        self.held: Counter = Counter()  # characters outside links by named elements and article
        self.text: list[str] = []
        self.tags = self.linked = self.count = 0

    @property
    def around(self) -> _Open:
        return self.open[-1] if self.open else _Open("", 0, False, (), 0)

    def find_enclosing(self) -> frozenset[int]:
        """Named elements that enclose the article.

        The article is the largest text, where being in an article element counts tenfold and every
        name around that element a tenth.  Articles named like it are articles too.
        """
        def weight(place):
            named, article = place
            return self.held[place] * 10.0 ** (bool(article) - sum(n not in self.names for n in named))

        named, article = max(self.held, key=weight, default=((), 0))
        alike = {n for n, names in self.names.items() if article in named and names == self.names[article]}
        return frozenset(named) | alike

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            blocks = tuple(x.number for x in self.open if x.name in _HOLDERS)
            self.lines.append((text, self.tags, self.linked, blocks))
        self.text, self.tags, self.linked = [], 0, 0

    def close_to(self, at: int) -> None:
        if any(x.name in _BLOCKS for x in self.open[at:]):
            self.flush()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if self.around.name == "head" and tag not in _HEAD:
            self.close_to(len(self.open) - 1)
        if tag in _ENDS:
            ended, kept = _ENDS[tag]
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].name in ended + kept), None)
            if at is not None and self.open[at].name in ended:
                self.close_to(at)
        if tag in _BLOCKS:
            names = [name for name, *_ in self.open]
            if "p" in names:  # a paragraph ends where the next block begins
                self.close_to(names.index("p"))
            self.flush()
        self.tags += 1
        if tag in _VOID:
            self.text.append(" ")
            return
        if tag in ("td", "th"):
            self.text.append(" ")
        self.count += 1
        given = dict(attrs)
        names = frozenset()
        if tag not in _ROOTS and self.count not in self.enclosing:
            names = _said(" ".join(given.get(a) or "" for a in ("class", "id", "role")))
        around, article = self.around, tag in ("article", "main")
        hidden = around.hidden or tag in _APART or "hidden" in given
        if article and names and not hidden:
            self.names[self.count] = names
        self.open.append(_Open(tag, self.count, hidden, (*around.named, self.count) if names else around.named,
                               self.count if article else 0 if names else around.article))
        if article and not hidden and not self.around.named:
            self.articles.add(self.count)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].name == tag:
                self.close_to(at)
                break
        self.tags += 1

    def handle_data(self, data):
        size = len(data.strip())
        if size and self.around.name == "head":
            self.close_to(len(self.open) - 1)
        around = self.around
        if around.hidden:
            return
        linked = any(x.name == "a" for x in self.open)
        if not linked:
            self.held[around.named, around.article] += size
        if not around.named:
            self.text.append(data)
            self.linked += size * linked


def _dense(lines: list, width: float = 2.0) -> np.ndarray:
    """Which lines lie in clusters of many characters per tag."""
    density = np.array([(len(text) - linked) / max(1, tags) for text, tags, linked, _ in lines])
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(density, kernel)[reach:-reach] / np.convolve(np.ones(len(density)), kernel)[reach:-reach]
    return smooth >= min(density.std() or smooth.max(), smooth.max())


def _read(html: str, enclosing: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(enclosing)
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser


def main_text(html: str) -> str:
    """The article's blocks in page order, two line feeds between them; empty if there is none.

    White space within a block is one space, and character references are decoded.  Broken markup
    is read as far as it goes.
    """
    parser = _read(html)
    if enclosing := parser.find_enclosing():
        parser = _read(html, enclosing)
    lines = parser.lines
    if not lines:
        return ""
    dense = [line for line, d in zip(lines, _dense(lines)) if d] or lines
    weight = Counter()
    for text, _, linked, path in dense:
        for number in path:
            weight[number] += len(text) - linked
    roots = {n for n in parser.articles if weight[n]}
    marked = bool(roots)
    if not marked:  # the smallest element that holds nearly all of the dense text
        total = sum(len(text) - linked for text, _, linked, _ in dense)
        roots = {max((n for n, w in weight.items() if w >= 0.9 * total), default=0)}
    kept = [line for line in lines if not roots.isdisjoint(line[3])] if roots != {0} else dense

    if marked:
        return "\n\n".join(line[0] for line in kept)
    # Without an article element, runs of lines that are nothing but links are menus.
    links = [linked >= 0.9 * len(text.replace(" ", "")) for text, _, linked, _ in kept]
    run = lambda i: any(all(links[j:j + 3]) and j + 3 <= len(links) for j in range(max(0, i - 2), i + 1))
    return "\n\n".join(line[0] for i, line in enumerate(kept) if not (links[i] and run(i)))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``; null pages have an empty text."""
    names = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"_row": batch["_row"], "text": pa.array([main_text(x.as_py() or "") for x in batch["html"]], pa.string())})

    rows = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(html).alias("html"))
    found = rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, text string")
    return found.select(*[F.col(f"_row.`{c}`") for c in names], "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
