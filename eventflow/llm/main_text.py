"""Extract the article of web pages: the best-scoring run of words and tags.

Words score positive and tags negative, and a linear scan finds the contiguous
region with the highest total.  How much each counts comes from labelled pages,
those that mark their article themselves: the weight of a word in its
surroundings (running text, links, beside a marked article) and of each tag is the
logarithm of how much more often it occurs inside articles than outside.  Pages
without such marks are then judged by the same weights.  Parts inside the
region that hold no article text, such as adverts, forms and reader comments,
are left out by the names that pages give them; which names do is learned too,
starting from the usual ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import text_slices

# Names of page parts, as tags, classes, ids or roles, that usually hold no article text.
USUAL_PARTS = frozenset("""
    ad ads adsbygoogle adsense advert advertisement advertorial adverts alert alertdialog aside banner breadcrumb breadcrumbs button
    comment comments complementary contentinfo cookie cookies dialog disqus footer form gdpr header masthead menu menubar
    modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion related
    reply respond search select share sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget
""".split())
PART_TAGS = frozenset("aside button dialog footer form header menu nav select".split())
NEGATING = frozenset("has no with without".split())     # as in a wrapper's "has-sidebar"
TITLE_PARTS = frozenset("article content entry post story title".split())
INLINE = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base col embed img input link meta param source track".split())   # br and hr break text
RAW = frozenset("iframe noembed noframes script style template textarea title xmp".split())
# Tags whose end may be missing, and the tags that limit where it is looked for.
UNCLOSED = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}

# An attribute value may hold ">"; a tag or comment that never ends reaches to the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in RAW}

TEXT, LINK, PART, BESIDE = "text", "link", "part", "beside the article"
# Word and tag counts inside and outside articles that the labelled pages' counts are added to.
USUAL_COUNTS = {TEXT: (300, 60), LINK: (10, 60), PART: (1, 60), BESIDE: (1, 60)}
ANY_TAG, ARTICLE_TAG = (20, 40), (60, 20)
ARTICLE_TAGS = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table td th tr ul".split()) | INLINE - {"a"}
KNOWN = 1000         # words outside articles that a usual name of a part counts as seen with; others count a tenth inside


class Weights(NamedTuple):
    words: dict[str, float]     # by surroundings
    tags: dict[str, float]
    parts: frozenset[str]       # names of parts without article text


class Piece(NamedTuple):
    text: str | None            # None for a tag
    kind: str                   # the tag's name, or the words' surroundings
    marked: bool                # inside the element that the page marks as its article


class _Open(NamedTuple):
    tag: str
    part: bool
    mark: bool
    names: tuple[str, ...]
    inside: int                 # words read before it, inside and outside the article
    outside: int


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """Lower-case words in an element's class, id and role, and its tag if that says what the part is for."""
    found = [tag] if tag in PART_TAGS else []
    if "=" in attributes:
        for values in NAMES.findall(attributes):
            for value in "".join(values).split():
                name = [part.lower() for part in NAME_PART.findall(value)]
                found += [] if NEGATING.intersection(name[:1]) else name
    return tuple(found)


class PageReader:
    """Reads pages into their words and tags, without scripts, styles and comments.

    ``seen`` counts, for every name of an element, the words below it inside
    and outside of marked articles.  Every tag is handled in constant time.
    """

    def __init__(self, parts: frozenset[str]):
        self.parts = parts
        self.seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])

    def read(self, html: str) -> list[Piece]:
        lowered = html.lower()
        self.mark = next((tag for tag in ("article", "main") if f"<{tag}" in lowered), None)
        self.opened: list[_Open] = []
        self.places: dict[str, list[int]] = defaultdict(list)      # of each open tag, and of all blocks as ""
        self.in_part = self.in_mark = self.inside = self.outside = 0
        pieces, at = [], 0
        while found := MARKUP.search(html, at):
            self._words(html[at:found.start()], pieces)
            at = found.end()
            tag = (found[2] or "").lower()
            if tag in RAW and not found[1]:
                end = RAW_ENDS[tag].search(html, at)
                at = end.start() if end else len(html)
            elif tag and tag not in VOID and tag not in RAW:
                part = self.in_part
                if found[1]:
                    self._end(tag)
                elif tag not in ("br", "hr"):
                    self._start(tag, found[3])
                if tag not in INLINE:
                    pieces.append(Piece(None, PART if part or self.in_part else tag, self.in_mark > 0))
                elif not part and not self.in_part:
                    pieces.append(Piece(None, tag, self.in_mark > 0))
        self._words(html[at:], pieces)
        self._close(0)
        return pieces

    def _words(self, text: str, pieces: list[Piece]) -> None:
        if not text:
            return
        number = len(text.split())
        if self.in_mark and not self.in_part:
            self.inside += number
        else:
            self.outside += number
        pieces.append(Piece(text, PART if self.in_part else LINK if self.places["a"] else TEXT, self.in_mark > 0))

    def _start(self, tag: str, attributes: str) -> None:
        blocks = self.places[""]
        if tag not in INLINE:
            if self.places["p"] and self.places["p"][-1] > (blocks or [-1])[-1]:
                self._close(self.places["p"][-1])
            if tag in UNCLOSED and self.places[tag] and all(
                    self.places[tag][-1] > (self.places[around] or [-1])[-1] for around in UNCLOSED[tag]):
                self._close(self.places[tag][-1])
        names = () if tag in ("html", "body") else _names(tag, attributes)
        part = bool(self.parts.intersection(names))
        if part and "header" in names and (self.in_mark or TITLE_PARTS.intersection(names)):
            part = bool(self.parts.intersection(names) - {"header"})
        self.places[tag].append(len(self.opened))
        if tag not in INLINE and tag != "p":
            blocks.append(len(self.opened))
        self.opened.append(_Open(tag, part, tag == self.mark, names, self.inside, self.outside))
        self.in_part += part
        self.in_mark += tag == self.mark

    def _end(self, tag: str) -> None:
        if self.places[tag]:
            around = [] if tag not in INLINE and tag != "p" else self.places[""][-1:] + (self.places["p"][-1:] if tag != "p" else [])
            if all(self.places[tag][-1] > place for place in around):
                self._close(self.places[tag][-1])

    def _close(self, upto: int) -> None:
        while len(self.opened) > upto:
            last = self.opened.pop()
            self.places[last.tag].pop()
            if last.tag not in INLINE and last.tag != "p":
                self.places[""].pop()
            self.in_part -= last.part
            self.in_mark -= last.mark
            for name in set(last.names):
                self.seen[name][0] += self.inside - last.inside
                self.seen[name][1] += self.outside - last.outside


def learn_weights(pages: DataFrame, most: int = 2000) -> Weights:
    """Weights from at most ``most`` of the ``pages`` (``page_id``, ``html``) that mark their article, picked by hash.

    They are looked for among four times as many pages.  Without such pages
    the usual counts decide alone.
    """
    place = F.xxhash64("page_id", F.length("html"))
    drawn = pages.where(F.pmod(place, F.lit(1 << 30)) <= (4 * most << 30) // max(pages.count(), 4 * most))
    marked = drawn.where(F.lower("html").contains("<article"))
    sample = [r.html for r in marked.orderBy(place, "html").limit(most).select("html").collect()]
    reader = PageReader(USUAL_PARTS)
    words = {kind: list(counts) for kind, counts in USUAL_COUNTS.items()}
    tags = defaultdict(lambda: list(ANY_TAG), {tag: list(ARTICLE_TAG) for tag in ARTICLE_TAGS})
    for html in sample:
        for piece in reader.read(html):
            outside = not piece.marked or piece.kind == PART
            if piece.text is None:
                if piece.kind != PART:
                    tags[piece.kind][outside] += 1
                continue
            number = len(piece.text.split())
            words[piece.kind][outside] += number
            if outside and piece.kind != PART:
                words[BESIDE][1] += number
    every = [*(counts for kind, counts in words.items() if kind != BESIDE), *tags.values()]
    base = log(sum(c[0] for c in every) / sum(c[1] for c in every))

    def weight(counts: list[int] | tuple[int, int]) -> float:
        return log(counts[0] / counts[1]) - base

    text = max(weight(words[TEXT]), 0.1)
    parts = {name for name in USUAL_PARTS | set(reader.seen)
             if 20 * (reader.seen[name][0] + (0 if name in USUAL_PARTS else KNOWN / 10)) < reader.seen[name][1] + (KNOWN if name in USUAL_PARTS else 0)}
    # one link among the words of a text must not cut it off
    return Weights({TEXT: text, LINK: min(max(weight(words[LINK]), -text), 0.0), BESIDE: min(weight(words[BESIDE]), -text)},
                   {tag: min(weight(counts), 0.0) for tag, counts in tags.items()} | {"": min(weight(ANY_TAG), 0.0)}, frozenset(parts))


def _breaks(piece: Piece) -> bool:
    return piece.text is None and piece.kind not in INLINE and piece.kind != "br"


def article_text(html: str, weights: Weights) -> str:
    """The text blocks of the best-scoring region of a page, joined by an empty line."""
    reader = PageReader(weights.parts)
    pieces = reader.read(html)
    best = total = 0.0
    region, start = (0, 0), 0
    for i, piece in enumerate(pieces):
        if piece.text is not None:
            beside = reader.mark and not piece.marked and piece.kind != PART
            kind = BESIDE if beside else TEXT if piece.marked and piece.kind == LINK else piece.kind
            # other parts are left out of the text, so they must not end the region either
            total += weights.words[kind] * len(piece.text.split()) if kind != PART else 0
        elif not piece.marked and piece.kind != PART:
            total += weights.tags.get(piece.kind, weights.tags[""])
        if total < 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    start, end = region
    if start == end:
        return ""
    # a block belongs to the article as a whole
    while start and not _breaks(pieces[start - 1]):
        start -= 1
    while end < len(pieces) and not _breaks(pieces[end]):
        end += 1
    blocks: list[list[str]] = [[]]
    for piece in pieces[start:end]:
        if _breaks(piece):
            blocks.append([])
        elif piece.kind == "br":
            blocks[-1].append(" ")
        elif piece.text is not None and piece.kind != PART:
            blocks[-1].append(piece.text)
    texts = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def extract_articles(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` holds the article's blocks in page order, character references
    decoded and white space inside a block turned into single spaces, joined by
    an empty line.  Null and empty pages, and pages without an article, have an
    empty text.  Repeated rows and null ids are returned as they are; other
    columns play no part.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch["html"]):
                part = batch.slice(first, last - first)
                texts = [article_text(html or "", weights) for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
