"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line of text per block element, and page furniture
(menus, forms, adverts and the like) to a blank line. The text lengths of every few
neighbouring lines are added up. Where the sums surge, a text begins, and where
they dive, it ends; stretches in one container are joined, and the one that holds
most text is the article. <article> and <main> can only widen it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Neighbouring lines whose text lengths are added up.
WINDOW = 3
#: A text surges where a window reaches this share of the highest sum, or so many characters.
SURGE_SHARE, SURGE_CHARS = 0.15, 80

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = "script|style|noscript|template|svg|iframe|object|textarea|title|select|head"
ARTICLES = frozenset(("article", "main"))
#: Blocks that are parts of a text, not containers of their own.
PARTS = frozenset("blockquote dd details dl dt fieldset figure form li ol p pre section table tbody td tfoot th thead tr ul".split())
#: Elements whose end tag may be missing, and those that the next one ends; a list or table keeps its own.
ENDED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "a": ("a",)}
LISTS = frozenset("ul ol menu dl table".split())
NONE: frozenset[str] = frozenset()
#: Elements nested deeper hang on the one at this depth, as in browsers.
DEEPEST = 500
FURNITURE = frozenset("nav footer aside button dialog menu search".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
FURNITURE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion "
    "related share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Names of what readers have written.
READERS = frozenset("comment comments disqus".split())
#: The rest of a tag: > may stand in quotes, unless a page has a quote that never ends.
_QUOTED, _PLAIN = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+", "[^>]*+"


def _tokens(rest: str) -> re.Pattern[str]:
    return re.compile(
        rf"<!--.*?(?:-->|(?P<comment>\Z))|<(?P<raw>{RAW})(?=[\s/>]){rest}>.*?(?:</(?P=raw)\s*+>|(?P<open>\Z))"
        rf"|<[!?][^>]*+>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>{rest})(?P<closed>>?)",
        re.S | re.I,
    )


_TOKEN, _PLAIN_TOKEN = _tokens(_QUOTED), _tokens(_PLAIN)
_NAMES = re.compile(r"(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ROLE = re.compile(r"role\s*=\s*[\"']?([a-z]+)", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


def tokens(html: str) -> Iterator[re.Match[str]]:
    """Tags, comments and elements without text, in one pass: what follows the last > is text, and quotes count until one never ends."""
    at, end, pattern = 0, html.rfind(">") + 1, _TOKEN
    while token := pattern.search(html, at, end):
        if token["name"] and not token["closed"]:
            pattern, at = _PLAIN_TOKEN, token.start()
            continue
        yield token
        at = token.end()


class Element:
    """An element of a page, with the text found in it."""

    __slots__ = ("name", "rest", "parent", "kind", "box", "article", "text", "lines", "longest", "skipped")

    def __init__(self, name: str, rest: str, parent: Element | None) -> None:
        self.name, self.rest, self.parent = name, rest, parent
        in_article = parent is not None and parent.article is not None
        self.kind = furniture_kind(name, rest, in_article)
        #: The nearest furniture and the outermost marked article that hold this element or are it.
        self.box = self if self.kind else parent and parent.box
        self.article = parent.article if in_article else self if name in ARTICLES and not self.kind else None
        self.text = self.lines = self.longest = 0
        self.skipped = False


def furniture_kind(name: str, rest: str, in_article: bool) -> str:
    """Why an element seems to be part of the page rather than of its text, if it does; an article's own header belongs to it."""
    if name == "form":
        return "named"
    if name in FURNITURE or name == "header" and not in_article:
        return "sure"
    if not rest or name in ("html", "body", "main"):
        return ""
    words = _words(rest)
    if name == "article":
        return "readers" if words & READERS else ""
    role = _ROLE.search(rest)
    if role and role[1].lower() in FURNITURE_ROLES or _HIDDEN.search(rest):
        return "sure"
    return "readers" if words & READERS else "named" if words & FURNITURE_WORDS else ""


def _words(rest: str) -> set[str]:
    return {w for found in _NAMES.findall(rest) for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(found)).lower())}


def skip_furniture(elements: list[Element]) -> None:
    """Mark the furniture to leave out, from the text of every element.

    A name can also describe a layout ("has-sidebar"), and an end tag can be missing.
    So nothing is left out that holds an article at least half as long as the
    page's longest, or, if only its name speaks against it, most of the page's
    text. Readers' comments may well be longer than the article; they stay only
    where there is hardly any other text.
    """
    for e in reversed(elements):
        if e.name in ARTICLES and not e.kind:
            e.longest = max(e.longest, e.text)
        if e.parent:
            e.parent.text += e.text
            e.parent.lines += e.lines
            e.parent.longest = max(e.parent.longest, e.longest)
    page = elements[0]
    for e in elements:
        if e.kind:
            most = 2 * e.text > page.text and (e.kind == "named" or e.kind == "readers" and page.text - e.text < SURGE_CHARS)
            holds_article = e.longest > 0 and 2 * e.longest >= page.longest
            outer = e.parent and e.parent.box
            e.skipped = bool(outer and outer.skipped) or not (most or holds_article)


def groups(name: str) -> list[str | frozenset[str]]:
    """The name itself and the sets of names that limit what an end tag closes."""
    return [name, *(names for names in (LISTS, BLOCKS) if name in names)]


def text_lines(html: str) -> list[tuple[str, int, Element]]:
    """The page's lines: text, its length outside links, and the element it stands in. Skipped furniture leaves a blank line."""
    page = Element("", "", None)
    elements, stack = [page], [page]
    places: dict[str | frozenset[str], list[int]] = defaultdict(list)  # where in the stack the elements of a name or of these names are
    lines: list[list[tuple[str, bool, Element]]] = [[]]
    linked = False

    def end(wanted: tuple[str, ...], limits: frozenset[str]) -> None:
        """Close the innermost open element of these names, with all in it, unless a limit lies between."""
        inner = max((places[n][-1] for n in wanted if places[n]), default=0)
        if inner and not (limits and places[limits] and places[limits][-1] > inner):
            for e in stack[inner:]:
                for held in groups(e.name):
                    places[held].pop()
            del stack[inner:]

    def add(text: str) -> None:
        if text:
            lines[-1].append((text, linked, stack[-1]))
            if not linked:
                stack[-1].text += len(text.strip())

    at = 0
    for token in tokens(html):
        add(html[at : token.start()])
        never_ends = token["comment"] is not None or token["open"] is not None
        at = len(html) if never_ends else token.end()
        if not (name := token["name"]):
            continue
        name, ends = name.lower(), bool(token["end"])
        if name in BLOCKS and lines[-1]:
            lines.append([])
        elif name in ("br", "td", "th"):
            add(" ")
        if name == "a":
            linked = not ends
        if ends:
            end((name,), LISTS if name in ENDED_BY_NEXT else NONE if name in BLOCKS else BLOCKS)
        elif name not in VOID:
            if name in BLOCKS:
                end(("p",), NONE)
            if name in ENDED_BY_NEXT:
                end(ENDED_BY_NEXT[name], LISTS)
            for held in groups(name):
                places[held].append(len(stack))
            stack.append(Element(name, token["rest"], stack[min(len(stack), DEEPEST) - 1]))
            elements.append(stack[-1])
    add(html[at:].partition("<!--")[0])
    for line in lines:
        if any(not text.isspace() for text, *_ in line):
            line[0][2].lines += 1
    skip_furniture(elements)

    found: list[tuple[str, int, Element]] = []
    for line in lines:
        kept = [part for part in line if not (part[2].box and part[2].box.skipped)]
        text = " ".join(unescape("".join(part[0] for part in kept)).split())
        if text:
            found.append((text, max(0, len(text) - sum(len(part[0]) for part in kept if part[1])), kept[0][2]))
        elif len(kept) < len(line) and not (found and not found[-1][0] and found[-1][2].box is line[0][2].box):
            found.append(("", 0, line[0][2]))
    return found


def same_container(one: Element, other: Element) -> bool:
    """Whether two lines' elements lie in one container, or in neighbouring ones that start with the same tag."""

    def containers(e: Element | None) -> list[Element]:
        held = []
        while e:
            if e.lines > 1 and e.name not in PARTS:
                held.append(e)
            e = e.parent
        return held

    a, b = containers(one), containers(other)
    if not a or not b or a[0] in b or b[0] in a:
        return True
    return a[0].parent is b[0].parent and (a[0].name, a[0].rest) == (b[0].name, b[0].rest)


def article_span(lengths: np.ndarray, least: float, places: list[Element]) -> tuple[int, int]:
    """First and end line of the stretch with most text between a surge of the window sums and a dive.

    Stretches in one container are one text: what parts them is short lines, such as dialogue, or skipped furniture.
    """
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of each line and those after it
    within = np.concatenate(([False], (sums >= least) & (sums > 0), [False]))
    edges = np.flatnonzero(np.diff(within.astype(np.int8)))
    spans: list[tuple[int, int]] = []
    last = None
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        b = min(len(lengths), b + WINDOW - 1)
        long = a + np.flatnonzero(lengths[a:b] * WINDOW >= least)
        if last is not None and same_container(places[last], places[long[0]]):
            a = spans.pop()[0]
        spans.append((a, b))
        last = long[-1]
    start, end = max(spans, key=lambda s: lengths[s[0] : s[1]].sum(), default=(0, 0))
    full = np.flatnonzero(lengths[start:end])
    return (start + int(full[0]), start + int(full[-1]) + 1) if len(full) else (0, 0)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text.

    Links count as text only in a marked article (<article> or <main>). A marked article that the stretch found
    reaches into is taken as a whole, and so are those beside it.
    """
    lines = text_lines(html or "")
    if not lines:
        return ""
    places = [place for *_, place in lines]
    lengths = np.array([len(text) if place.article else n for text, n, place in lines], np.int64)
    highest = np.convolve(lengths, np.ones(WINDOW, np.int64)).max()
    start, end = article_span(lengths, max(1.0, min(SURGE_SHARE * highest, SURGE_CHARS)), places)
    beside = {id(place.article.parent) for place in places[start:end] if place.article}
    wide = [i for i, (text, _, place) in enumerate(lines) if text and place.article and id(place.article.parent) in beside]
    if wide:
        start, end = min(start, wide[0]), max(end, wide[-1] + 1)
    return "\n".join(text for text, *_ in lines[start:end] if text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, url and ``text`` of every row. Null and empty pages have the empty text. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, "id long, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
