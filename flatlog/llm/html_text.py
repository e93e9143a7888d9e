"""Extract the main text of HTML pages by the ratio of text to tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlog.llm.batches import add_columns

#: Elements that never hold article text.
SKIPPED_TAGS = frozenset(
    "aside button canvas datalist dialog footer head header iframe label menu nav noscript object script select"
    " style svg template textarea".split()
)
#: Class names, ids and roles of elements that hold no article text, alone or as the last part of a name.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus menu modal nav navbar navigation newsletter notice notices popup promo promoted related reply replies"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Class names, ids and roles that count only as a whole: ``post-header`` may hold an article's title.
SKIPPED_WHOLE_NAMES = frozenset(
    "banner complementary contentinfo dialog footer form header masthead page-footer page-header search"
    " site-footer site-header".split()
)
#: Last parts that only say what an element holds, as in ``share-buttons``: the part before them counts.
HOLDER_NAMES = frozenset(
    "area bar block box buttons form icons items label links list message posts section signup slot unit".split()
)
#: First parts that tell what stands beside an element: ``has-sidebar`` is no sidebar.
STATE_NAMES = frozenset("has hide is no not show with without".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5"
    " h6 hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may lack an end tag, and the start tags that then end them.
ENDED_BY = {
    "p": BLOCK_TAGS | {"aside", "dialog", "footer", "form", "header", "menu", "nav"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot", "thead"},
    "td": {"td", "th", "tr", "tbody", "tfoot", "thead"},
    "th": {"td", "th", "tr", "tbody", "tfoot", "thead"},
}
#: Elements with items of their own, which end no item around them.
LIST_TAGS = frozenset("dl menu ol table ul".split())
#: Elements whose text stands or falls together.
REGION_TAGS = frozenset("article body div form main section table td".split())
#: Elements that are one region with all regions inside.
WHOLE_TAGS = ("article", "main")
#: Lines on either side that the smoothing reaches, and its standard deviation in lines.
SMOOTHING_REACH, SMOOTHING_SIGMA = 2, 1.0
#: Letters a tag that count at most, so that one long paragraph doesn't make ordinary ones look short.
MOST_RATIO = 60.0


class _Open:
    """Open elements, innermost last, with how many there are of each name."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()

    def push(self, tag: str, value: int = 0) -> None:
        self.stack.append((tag, value))
        self.count[tag] += 1

    def close(self, tag: str) -> bool:
        """Close the innermost element of that name and all inside it; false if none is open."""
        if not self.count[tag]:
            return False
        while True:
            name, _ = self.stack.pop()
            self.count[name] -= 1
            if name == tag:
                return True

    def any_of(self, tags: Iterable[str]) -> bool:
        return any(self.count[tag] for tag in tags)


class _Lines(HTMLParser):
    """Collects a page's text blocks as lines: region, text, the tags within and before it, and if it is in a form."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, int, bool]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.outer = ""  # the element that is skipped, if any
        self.inside = _Open()  # open ones inside it: all, or those of its name
        self.regions = _Open()
        self.seen_regions = 0
        self.forms = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            region = self.regions.stack[-1][1] if self.regions.stack else 0
            self.lines.append((region, text, self.tags, self.forms > 0))
            self.tags = 0
        self.parts.clear()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` is no HTML: like a comment, it ends at the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def skip(self, tag: str = "") -> None:
        self.outer, self.inside = tag, _Open()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.outer:
            ended = tag in ENDED_BY.get(self.outer, ()) and not self.inside.any_of(LIST_TAGS)
            if not ended and not (self.outer == "head" and tag == "body"):
                if tag == self.outer or self.outer in ENDED_BY and tag not in VOID_TAGS:
                    self.inside.push(tag)
                return
            self.skip()
        if tag not in VOID_TAGS and (tag in SKIPPED_TAGS or tag not in ("html", "body", "form") and _names_skip(attrs)):
            self.end_line()
            self.skip(tag)
            return
        if tag in BLOCK_TAGS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag == "form":
            self.forms += 1
        if tag in REGION_TAGS:
            self.seen_regions += 1
            whole = self.regions.any_of(WHOLE_TAGS)
            self.regions.push(tag, self.regions.stack[-1][1] if whole else self.seen_regions)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag in ("svg", "canvas", "iframe", "object"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.outer:
            if self.inside.close(tag):
                return
            if tag == self.outer:
                self.skip()
                return
            if self.outer not in ENDED_BY or tag == "p" or tag not in BLOCK_TAGS and tag not in ("body", "html"):
                return
            self.skip()  # the end of an element around it
        if tag in BLOCK_TAGS:
            self.end_line()
        self.tags += 1
        if tag == "form":
            self.forms = max(0, self.forms - 1)
        if tag in REGION_TAGS:
            self.regions.close(tag)

    def handle_data(self, data: str) -> None:
        if not self.outer:
            self.parts.append(data)


def _names_skip(attrs: list[tuple[str, str | None]]) -> bool:
    for key, value in attrs:
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key in ("class", "id", "role") and value:
            if any(name in SKIPPED_WHOLE_NAMES or _tells_skipped(name) for name in value.lower().split()):
                return True
    return False


def _tells_skipped(name: str) -> bool:
    parts = [part for part in re.split(r"[^a-z]+", name) if part]
    if len(parts) > 1 and parts[-1] in HOLDER_NAMES:
        parts.pop()
    return bool(parts) and parts[-1] in SKIPPED_NAMES and STATE_NAMES.isdisjoint(parts)


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    offsets = np.arange(-SMOOTHING_REACH, SMOOTHING_REACH + 1)
    kernel = np.exp(-(offsets**2) / (2 * SMOOTHING_SIGMA**2))
    padded = np.pad(ratios, SMOOTHING_REACH, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one per line; empty if there is none.

    Each block is a line with a ratio of characters to tags, bounded and smoothed over its neighbours.  A
    region (an article, or else the nearest section, division or table) belongs to the content
    if its best ratio reaches the standard deviation of all or it is the best region; then all of
    its lines do, however short.  Forms are left out, unless one encloses most of the page's text.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    in_forms = sum(len(text) if in_form else -len(text) for _, text, _, in_form in parser.lines)
    lines = [line[:3] for line in parser.lines if in_forms > 0 or not line[3]]
    if not lines:
        return ""
    ratios = _smoothed(np.array([min(MOST_RATIO, len(text) / max(1, tags)) for _, text, tags in lines]))
    best: dict[int, float] = {}
    for (region, _, _), ratio in zip(lines, ratios, strict=True):
        best[region] = max(best.get(region, 0.0), ratio)
    threshold = min(float(ratios.std()), max(best.values()))
    return "\n".join(text for region, text, _ in lines if best[region] >= threshold)


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, and ``n_chars``, its code points.

    A null or empty page has an empty text.  Pages are never shuffled.
    """

    def extract(column: pa.Array) -> list[list]:
        texts = [main_text(page) for page in column.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return add_columns(pages, "text string, n_chars bigint", html, extract)
