"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element gives one line.  Text lengths
are summed over a sliding window of lines; a stretch of main text begins where
the sum surges and ends where it dives.  Elements and class words only change
how much a line weighs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3               # lines summed
SURGE = 120              # characters in a window that start the main text
OUTSIDE = 8              # how much less a line weighs outside the elements that mark the main text

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
#: Elements whose content is not text.
HIDDEN = frozenset("script style noscript template head title iframe object svg math canvas textarea select".split())
#: Elements around the text of a page.
AROUND = frozenset("nav header footer aside form menu dialog button".split())
MAIN = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Words in class, id or role that mark such a part.
HINTS = frozenset("ads advert advertisement advertising breadcrumb breadcrumbs comment comments complementary cookie cookies footer gdpr "
                  "nav navbar navigation newsletter popup sidebar sponsor sponsored subscribe".split())
#: These do so only where no other name stands beside them, since they name subjects too.
SUBJECTS = frozenset("ad banner consent form menu modal notice promo related search share sharing social widget".split())
#: A name that starts with one of these describes the layout around a part, not the part.
LAYOUT = frozenset("has no with without".split())
MARKS = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _marked(attributes: str) -> bool:
    """Whether the names of an element say that it is not main text."""
    for value in MARKS.findall(attributes):
        names = [re.findall("[a-z]+", name) for name in value.strip("\"'").lower().split()]
        names = [name for name in names if name and name[0] not in LAYOUT]
        if any(HINTS.intersection(name) for name in names) or names and all(SUBJECTS.intersection(name) for name in names):
            return True
    return False


def _walk(page: str) -> Iterator[tuple[str, str, str, int]]:
    """What a page consists of, in order: ``(kind, name or text, attributes, place)``.

    The kinds are ``text``, ``open``, ``close`` (of the innermost open
    element) and ``tag`` (every tag, before what it opens or closes).
    """
    open_names: list[str] = []
    many: Counter[str] = Counter()

    def close() -> tuple[str, str, str, int]:
        many[name := open_names.pop()] -= 1
        return "close", name, "", at

    at = 0
    while at < len(page):
        token = TOKEN.search(page, at)
        end = token.start() if token else len(page)
        if end > at:
            yield "text", page[at:end], "", at
        if not token:
            break
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        yield "tag", name, "", at
        if token[1]:
            if many[name]:
                while open_names[-1] != name:
                    yield close()
                yield close()
        elif name not in VOID and not token[3].endswith("/"):
            if name in HIDDEN:
                end_tag = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end_tag.end() if end_tag else len(page)
                continue
            if name in ("p", "li"):     # these end where the next one starts
                while open_names and open_names[-1] in (name, *INLINE):
                    yield close()
            open_names.append(name)
            many[name] += 1
            yield "open", name, token[3], at


def _wrappers(page: str) -> frozenset[int]:
    """Places of the elements around the first article or, without one, around the first main heading.

    Whatever their names say, they hold the main text.
    """
    places: list[int] = []
    apart = 0                # open elements that never hold the main text
    heading: frozenset[int] = frozenset()
    for kind, name, _, place in _walk(page):
        if kind == "open":
            if not apart and name in MAIN:
                return frozenset(places)
            if not apart and name == "h1" and not heading:
                heading = frozenset(places)
            places.append(place)
            apart += name in AROUND and name != "form"
        elif kind == "close":
            places.pop()
            apart -= name in AROUND and name != "form"
    return heading


def page_lines(page: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lines of a page outside menus and the like, their text lengths without links, and which an element marks as main text."""
    lines, weights, inside = [], [], []
    parts: list[str] = []
    linked = dropped = main = link = 0
    wrappers = _wrappers(page)
    drops: list[bool] = []   # for each open element, whether its content is dropped

    def end_line() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(text)
            weights.append(len(text) if main else max(len(text) - linked, 0))
            inside.append(main > 0)
        parts, linked = [], 0

    for kind, name, attributes, place in _walk(page):
        if kind == "text":
            if not dropped:
                parts.append(name)
                linked += len(name) * (link > 0)
        elif kind == "tag":
            if name not in INLINE:
                end_line()
            elif name == "br":
                parts.append(" ")
        elif kind == "open":
            around = name in AROUND and not (name == "header" and main)
            drops.append(place not in wrappers and name not in ("body", *MAIN) and (around or _marked(attributes)))
            dropped += drops[-1]
            main += name in MAIN
            link += name == "a"
        else:
            dropped -= drops.pop()
            main -= name in MAIN
            link -= name == "a"
    end_line()
    return lines, np.array(weights, np.int64), np.array(inside, bool)


def _stretches(weight: np.ndarray) -> np.ndarray:
    """Which lines lie in a stretch whose window sums surge before they dive to nothing."""
    sums = np.convolve(weight, np.ones(WINDOW, np.int64))[WINDOW - 1:]    # of each line and those after it
    surge = min(SURGE, max(int(sums.max()), 1))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    kept = np.zeros(len(weight), bool)
    for start, end in edges.reshape(-1, 2).tolist():
        if sums[start:end].max() >= surge:
            kept[start + int(np.argmax(weight[start:end] > 0)):end] = True
    return kept


def main_text(page: str | None) -> str:
    """The main text of one page, one line per block; empty if there is none.

    Where an element marks the main text, other lines need ``OUTSIDE`` times
    as much text to count.
    """
    lines, weight, inside = page_lines(page or "")
    if not lines:
        return ""
    if inside.any():
        kept = _stretches(weight * inside) & inside
        beyond = weight * ~inside // OUTSIDE
        if np.convolve(beyond, np.ones(WINDOW, np.int64)).max() >= SURGE:
            kept |= _stretches(beyond) & ~inside
    else:
        kept = _stretches(weight)
    return "\n".join(line for line, k in zip(lines, kept.tolist()) if k)


def extract_text(page: str | Column) -> Column:
    """The main text of a column of HTML pages; a null page gives an empty text."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
