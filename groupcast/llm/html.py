"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element becomes a line; menus, adverts,
scripts and other furniture go.  Over windows of a few lines, the summed length
of the text that is no link surges in the main text and dives to nothing where it
ends.  What stands between two dives is kept if it has a surge.  How high a surge
must be depends on the page: its densest text always has one.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupcast.session import ship_package

#: Lines in a window.
WINDOW = 3
#: Characters in a window that make a surge, on pages with as much.
SURGE = 86
#: Beside a main article, a text must have this share of the article's highest sum too.
SHARE = 0.25

#: Elements whose content is never part of a text.
FURNITURE = frozenset("head script style noscript template svg math nav footer aside form button select textarea iframe object canvas video audio dialog menu".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that belong to the line they stand in.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that often hold the main text.
ARTICLE = frozenset(("article", "main"))
#: Classes, ids and roles of reader comments.
COMMENTS = frozenset("comment comments comment-list comments-area comments-section comment-respond commentlist disqus disqus-thread respond".split())
#: Classes, ids and roles of other furniture.
MARKS = frozenset(
    "ad ads advert adverts advertisement ad-banner ad-container ad-slot ad-wrapper banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies cookie-banner cookie-consent cookie-notice"
    " footer page-footer site-footer header page-header site-header menu main-menu nav-menu modal nav navbar navigation main-nav main-navigation site-nav site-navigation newsletter newsletter-signup notice popup promo promoted"
    " related related-articles related-posts share share-buttons sharing sidebar primary-sidebar secondary-sidebar social social-links social-media social-share sponsor sponsored subscribe toolbar widget widget-area widgets".split()
)
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = frozenset(("script", "style", "textarea", "title", "iframe", "noscript"))


class Tag(NamedTuple):
    start: int
    end: int
    name: str
    attributes: str
    opens: bool
    closes: bool


def tags_of(html: str) -> list[Tag]:
    """All tags and comments; a comment has no name, and an element without content neither opens nor closes."""
    tags: list[Tag] = []
    endless: set[str] = set()
    at = 0
    while token := TOKEN.search(html, at):
        at = token.end()
        name, attributes = (token[2] or "").lower(), token[3] or ""
        holds = bool(name) and name not in VOID
        tags.append(Tag(token.start(), at, name, attributes, holds and not token[1] and not attributes.endswith("/"), holds and bool(token[1])))
        if name in RAW and tags[-1].opens and name not in endless:
            end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            if end:
                at = end.start()
            else:
                endless.add(name)
    return tags


def ends_of(tags: list[Tag]) -> dict[int, tuple[int, bool]]:
    """For each opening tag, the tag that ends its element, and whether that is its own closing tag."""
    ends: dict[int, tuple[int, bool]] = {}
    stack: list[int] = []
    still_open: Counter[str] = Counter()
    for at, tag in enumerate(tags):
        if tag.opens:
            stack.append(at)
            still_open[tag.name] += 1
        elif tag.closes and still_open[tag.name]:
            own = False
            while not own:
                top = stack.pop()
                still_open[tags[top].name] -= 1
                own = tags[top].name == tag.name
                ends[top] = at, own
    return ends


def text_before(html: str, tags: list[Tag]) -> list[int]:
    """Characters before each tag, and on the whole page, that are neither link text nor the content of a script or the like."""
    found = [0]
    at, counts, in_link = 0, True, False
    for tag in tags:
        found.append(found[-1] + (len(html[at : tag.start].strip()) if counts and not in_link else 0))
        at, counts = tag.end, not (tag.opens and tag.name in RAW)
        in_link = tag.opens if tag.name == "a" else in_link
    found.append(found[-1] + (len(html[at:].strip()) if counts and not in_link else 0))
    return found[1:]


def lines_of(html: str) -> list[tuple[str, int, int]]:
    """The page's lines: text, number of the innermost article it stands in (0 for none), and how much of it is link text.

    A ``main`` element without articles is one itself.  Furniture leaves
    nothing where it stands within a text, and ``WINDOW`` empty lines where an
    article begins or ends beside it.  Furniture that is never closed ends
    where an article begins.
    """
    tags = tags_of(html)
    ends = ends_of(tags)
    before = text_before(html, tags)
    articles = [at for at, tag in enumerate(tags) if tag.opens and tag.name in ARTICLE]
    stories = [at for at in articles if tags[at].name == "article"]
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    linked = number = 0
    inside: list[int] = []
    in_link = removed = False

    def marked(place: int) -> bool:
        """Whether a whole class, id or role names furniture; a wrapper of most of the page's text is none, but comments may outweigh a text."""
        tag = tags[place]
        names = {name for found in NAMED.findall(tag.attributes) for name in "".join(found).lower().replace("_", "-").split()}
        if tag.name in ("html", "body") or not names & (MARKS | COMMENTS) or tag.name == "header" and inside:
            return False
        held = before[ends.get(place, (len(tags), False))[0]] - before[place]
        return bool(names & COMMENTS) or 2 * held <= before[-1]

    def end_line() -> None:
        nonlocal linked, removed
        text = " ".join(unescape("".join(parts)).split())
        if text:
            own = inside[-1] if inside else 0
            if removed and lines and lines[-1][1] != own:
                lines.extend([("", own, 0)] * WINDOW)
            lines.append((text, own, min(linked, len(text))))
            removed = False
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    at = place = 0
    while place < len(tags):
        tag = tags[place]
        add(html[at : tag.start])
        at = tag.end
        place += 1
        if not tag.name:
            continue
        if tag.opens:
            if tag.name in FURNITURE or marked(place - 1) or tag.name == "header" and not inside:
                end_line()
                removed = True
                end, closed = ends.get(place - 1, (len(tags), False))
                if closed:
                    at, place = tags[end].end, end + 1
                    continue
                after = bisect(articles, place - 1)
                if not inside and after < len(articles):
                    end = min(end, articles[after])
                at, place = tags[end].start if end < len(tags) else len(html), end
                continue
        if tag.name == "a":
            in_link = tag.opens
        if tag.name == "br":
            parts.append(" ")
        elif tag.name not in INLINE:
            end_line()
        if tag.name in ARTICLE:
            if tag.opens:
                own = bisect(stories, place - 1)
                holds = tag.name == "main" and own < len(stories) and stories[own] < ends.get(place - 1, (len(tags), False))[0]
                number += not holds
                inside.append(0 if holds else number)
            elif tag.closes and inside:
                inside.pop()
    rest = html[at:]
    add(rest[: rest.rfind("<")] if re.search(r"<[a-zA-Z/!][^>]*$", rest) else rest)  # a tag may be cut off
    end_line()
    return lines


def window_sums(lines: list[tuple[str, int, int]], links: bool = False) -> np.ndarray:
    """Characters in each line and the ``WINDOW`` - 1 after it; link text counts with ``links``."""
    lengths = np.array([len(text) - (0 if links else linked) for text, _, linked in lines] + [0] * (WINDOW - 1), np.int64)
    return np.convolve(lengths, np.ones(WINDOW, np.int64), "valid")


def surges(lines: list[tuple[str, int, int]], least: float, links: bool) -> list[str]:
    """The lines between two dives (windows without text) where a window has ``least`` characters."""
    kept: list[str] = []
    for empty, run in groupby(zip(lines, window_sums(lines, links).tolist()), lambda line: not line[1]):
        run = list(run)
        if not empty and max(total for _, total in run) >= least:
            kept += [text for (text, _, linked), _ in run if len(text) > (0 if links else linked)]
    return kept


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line.

    The largest article with at least as much text as stands outside all
    articles is taken for the main one, and any text in it makes a surge.
    Other text needs ``SURGE`` characters in a window and ``SHARE`` of the main
    article's highest sum, which short notices and comments don't have.  Without
    a main article, the page's highest sum is a surge however low it is.
    """
    lines = lines_of(html or "")
    sizes: Counter[int] = Counter()
    for text, number, linked in lines:
        sizes[number] += len(text) - linked
    largest = max((number for number in sizes if number), key=lambda number: sizes[number], default=0)
    main = largest if sizes[largest] >= sizes[0] else 0
    highest = window_sums([line for line in lines if line[1] == main or not main]).max(initial=0)
    least = max(SURGE, SHARE * highest) if main else max(1, min(SURGE, highest))
    kept: list[str] = []
    for inside, part in groupby(lines, lambda line: main > 0 and line[1] == main):
        kept += surges(list(part), 1 if inside else least, inside)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Each page's main text: ``page`` (a struct of the input's columns other than the HTML) and ``text``.

    A null page is empty, and a page without a main text gives an empty text.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed.
    """
    ship_package(pages.sparkSession)
    others = [F.col(f"`{name}`") for name in pages.columns if name != html_column]
    rows = pages.select(F.struct(F.lit(True).alias("row"), *others).alias("page"), F.col(html_column).alias("html"))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    found = rows.mapInArrow(run, T.StructType([rows.schema["page"], T.StructField("text", T.StringType())]))
    return found.select(F.col("page").dropFields("row").alias("page") if others else F.col("page"), "text")
