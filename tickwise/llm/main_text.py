"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page's events.  Block elements cut the page into
lines; each line has a ratio of text characters to tags.  A Gaussian smooths the ratios over
neighbouring lines, and lines above a threshold between the two clusters of ratios are content.
The article element with most content is the page's main region; its lines are the text, short
ones included.  Without one, the text is the innermost block that holds nearly all content, and the
headings and content lines beside it.  Elements that by name are not article text are left out
wherever they stand.  So are labelled ones and forms, however long, unless nothing else on the page
is content: then the label marks the layout around the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappush
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose start and end begin a new line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu "
    "nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
# Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold article text.
LEFT_OUT = frozenset(
    "head script style noscript template nav menu header footer aside button select textarea "
    "label legend datalist iframe object svg canvas audio video dialog".split())
# Elements that an article can't stand in; one that is still open then was never closed.
CLOSED_BY_ARTICLE = frozenset("nav menu header footer button select label".split())
# Words in an element's class, id or role that mark it as no article text.  "has-sidebar" or
# "comments-open" tell about the page instead.
LABELS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas.)(?<!\bwith.)(?<!\bno.)(ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|consent|"
    r"disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notices?|paywall|popup|"
    r"promo\w*|recommended|related|replies|search|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|widget|complementary|alert)(?=$|[\s_-])"
    r"(?!-(?:open|closed|enabled|disabled)\b)", re.IGNORECASE)
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = frozenset("article body div form main section table td".split())
SIGMA = 2.0  # Lines over which the ratios are smoothed.
SHARE = 0.9  # Part of the content that the main block of a page without an article must hold.
PROSE_WORDS = 10  # A line of so many words is content beside longer ones as well.


def main_texts(pages: DataFrame, html_column: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``pages`` and text, for every row.

    Character references are decoded, white space inside a line becomes one space, and lines
    are joined by one space in page order.  Null and empty pages have an empty text; broken
    or cut-off markup is read as far as it goes.  Repeated rows give repeated results.
    """
    rows = pages.select(*keep, F.col(html_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(main_text, batch.column(len(keep)).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)


def main_text(html: str | None) -> str:
    """The main text of one page."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    sizes = [[len(" ".join(text.split())) for _, text in line] for line in page.lines]
    kept = _unlabelled(page, 0, sizes)
    weights = _content(page, sizes, kept)
    region = _article(page, kept, _held(page, sizes), _held(page, weights))
    if region is None:
        return _joined(_beside(page, weights, _block(page, _held(page, weights))), kept)
    return _joined(page.lines, _unlabelled(page, region, sizes))


class _Page(HTMLParser):
    """Collects the lines of a page that may be article text, with their tags.

    A line is a list of pieces, each with its innermost region.  Regions are the blocks that can
    hold an article and all elements with a label.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.tags = [], []
        self.headings, self.links = [], []  # Whether a line is a heading, or nothing but links.
        self.kinds, self.labels, self.parents = ["page"], [set()], [-1]
        self._open = [("", 0, False, False)]  # name, innermost region, left out, in an article
        self._n_open = Counter()
        self._headers = []  # Open regions with the label "header".
        self._pieces, self._tags = [], 0
        self._heading = self._in_link = self._has_prose = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        self._in_link |= tag == "a"
        self._tags += 1
        if tag in VOID:
            return
        if tag in ("p", "li") and self._open[-1][0] == tag:
            self._close()
        if tag in ARTICLES:
            for name in CLOSED_BY_ARTICLE:
                while self._n_open[name]:
                    self._close()
        _, region, out, in_article = self._open[-1]
        labels = set()
        if not out:
            out = tag in LEFT_OUT and not (tag == "header" and in_article)
            if tag == "form":
                labels = {tag}
            elif tag not in ("html", "body"):
                labels = {word.lower() for name, value in attrs if name in ("class", "id", "role") and value
                          for word in LABELS.findall(value)}
            if in_article:
                labels.discard("header")
        if tag in REGIONS or labels:
            self.kinds.append(tag)
            self.labels.append(labels)
            self.parents.append(region)
            region = len(self.kinds) - 1
            if "header" in labels:
                self._headers.append(region)
        if tag == "h1":  # A header with the headline belongs to the article.
            for header in self._headers:
                self.labels[header].discard("header")
            self._headers = []
        self._heading |= tag in HEADINGS
        self._open.append((tag, region, out, in_article or tag in ARTICLES))
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self._in_link &= tag != "a"
        self._tags += 1
        if self._n_open[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        """Close the innermost open element."""
        tag, region, *_ = self._open.pop()
        self._n_open[tag] -= 1
        if self._headers and self._headers[-1] == region != self._open[-1][1]:
            self._headers.pop()
        return tag

    def handle_data(self, data):
        _, region, out, _ = self._open[-1]
        if not out:
            self._has_prose = self._has_prose or not self._in_link and any(map(str.isalnum, data))
            if self._pieces and self._pieces[-1][0] == region:
                self._pieces[-1][1].append(data)
            else:
                self._pieces.append((region, [data]))

    def end_line(self):
        line = [(region, "".join(words)) for region, words in self._pieces]
        if any(text.strip() for _, text in line):
            self.lines.append(line)
            self.tags.append(self._tags)
            self.headings.append(self._heading)
            self.links.append(not self._heading and not self._has_prose)
        self._pieces, self._tags = [], 0
        self._heading = self._in_link = self._has_prose = False


def _joined(lines: list[list[tuple[int, str]]], regions: set[int]) -> str:
    """The text of the pieces in ``regions``."""
    texts = ("".join(text for region, text in line if region in regions) for line in lines)
    return " ".join(" ".join(texts).split())


def _smoothed(values: np.ndarray) -> np.ndarray:
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    total = np.convolve(values, kernel)[reach:reach + len(values)]
    return total / np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]


def _threshold(values: np.ndarray) -> float:
    """The middle between the means of two clusters, or the least value if there is one."""
    cut = values.mean()
    for _ in range(20):
        low, high = values[values < cut], values[values >= cut]
        if not len(low) or not len(high):
            return values.min()
        moved = (low.mean() + high.mean()) / 2
        if moved == cut:
            break
        cut = moved
    return cut


def _content(page: _Page, sizes: list[list[int]], regions: set[int]) -> list[list[int]]:
    """The sizes of the pieces in ``regions``, or 0 on lines with a low text-to-tag ratio."""
    sizes = [[size if region in regions else 0 for (region, _), size in zip(line, own)]
             for line, own in zip(page.lines, sizes)]
    texts = np.array([sum(own) for own in sizes])
    lines = np.flatnonzero(texts)
    smooth = _smoothed(texts[lines] / np.maximum(1, np.array(page.tags)[lines]))
    content = set(lines[smooth >= _threshold(smooth)].tolist())
    return [own if at in content else [0] * len(own) for at, own in enumerate(sizes)]


def _held(page: _Page, sizes: list[list[int]]) -> list[int]:
    """The size of the text in each region with all below it."""
    held = [0] * len(page.kinds)
    for line, parts in zip(page.lines, sizes):
        for (region, _), size in zip(line, parts):
            held[region] += size
    for region in range(len(held) - 1, 0, -1):  # Parents come first.
        held[page.parents[region]] += held[region]
    return held


def _unlabelled(page: _Page, top: int, sizes: list[list[int]]) -> set[int]:
    """The regions in ``top`` that no label leaves out.

    If they hold neither content nor an article, labels are about layout: the labelled region with
    most text counts as unlabelled, with all beside it that are labelled alike, and so on.
    """
    below = [[] for _ in page.kinds]
    for region, parent in enumerate(page.parents[1:], 1):
        below[parent].append(region)
    everything = set(range(len(page.kinds)))
    content = _held_alone(page, _content(page, sizes, everything))
    held, kept, labelled, new, found = _held(page, sizes), set(), [], [top], False
    while True:
        while new:
            region = new.pop()
            kept.add(region)
            found = found or content[region] > 0 or page.kinds[region] in ARTICLES and held[region] > 0
            for child in below[region]:
                if not page.labels[child]:
                    new.append(child)
                elif held[child]:
                    heappush(labelled, (-held[child], child))
        if found or not labelled:
            return kept
        label = page.labels[labelled[0][1]]
        new = [region for _, region in labelled if page.labels[region] == label]
        labelled = [entry for entry in labelled if page.labels[entry[1]] != label]
        heapify(labelled)


def _held_alone(page: _Page, weights: list[list[int]]) -> list[int]:
    """The size of the content lines and longer sentences in each region itself."""
    own = [0] * len(page.kinds)
    for line, parts in zip(page.lines, weights):
        for (region, text), size in zip(line, parts):
            own[region] += size if size or len(text.split()) < PROSE_WORDS else len(text)
    return own


def _article(page: _Page, kept: set[int], held: list[int], content: list[int]) -> int | None:
    """The article element with most content, or else the main element."""
    for wanted in ("article", "main"):
        found = [region for region in sorted(kept) if page.kinds[region] == wanted and held[region]]
        if found:
            return max(found, key=lambda region: (content[region], held[region], -region))
    return None


def _block(page: _Page, held: list[int]) -> int:
    """The innermost block with nearly all content."""
    return max(r for r, kind in enumerate(page.kinds)
               if (r == 0 or kind in REGIONS) and held[r] >= SHARE * held[0])


def _beside(page: _Page, weights: list[list[int]], block: int) -> list[list[tuple[int, str]]]:
    """The lines in ``block`` and what belongs to them.

    In the element around it, that is all but lists of links; elsewhere, headings and content lines.
    """
    parent = page.parents[block] if block else 0
    around = block if page.kinds[parent] in ("page", "body") else parent
    within = {}
    for top in (around, block):
        within[top] = {top}
        for region in range(top + 1, len(page.kinds)):
            if page.parents[region] in within[top]:
                within[top].add(region)
    stands = lambda line, top: any(region in within[top] for region, _ in line)
    links = [False, *(link and not stands(line, block) for line, link in zip(page.lines, page.links)), False]
    return [line for at, (line, own, heading) in enumerate(zip(page.lines, weights, page.headings), 1)
            if not (links[at] and (links[at - 1] or links[at + 1])) and (heading or any(own) or stands(line, around))]
