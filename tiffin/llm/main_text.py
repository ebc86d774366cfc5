"""The main text of web pages, by the distribution of text over lines.

Markup is stripped so that every block element is a line.  Menus, page
headers, footers, forms and the like are left out, unless only their names say
so and they hold much of the text; those that frame a page leave empty lines
behind.  Adverts and reader comments are always left out.  The text
lengths of a sliding window of lines then rise where the main text begins (a
surge) and fall to nothing where it ends (a dive).  What stands in an article
or main element is always main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.texts import pieces

#: Lines whose text lengths are added up.
WINDOW_LINES = 3
#: A stretch of lines is main text if some window has so many characters, about a sentence ...
SURGE_CHARS = 80
#: ... or, on pages of little text, this share of the page's fullest one.
SURGE_SHARE = 0.3

#: Elements without main text, whatever they hold.
SKIPPED = set(
    "head title nav header footer aside form button select textarea input label fieldset dialog menu "
    "iframe object svg canvas video audio map template noscript".split()
)
#: Those of them that frame a page rather than stand in its text.
FRAMING = set("head title nav header footer aside dialog menu".split())
#: Elements that stand in the text without breaking it.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of class names, ids and roles of elements that seldom have main text.
NOT_MAIN = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|"
    r"subscribe|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Those of reader comments, adverts and cookie notices, which are left out however long they are.
NEVER_MAIN = re.compile(r"(?:^|[_-])(?:ads?|adverts?|advertisement|comments?|consent|cookies?|disqus)(?:$|[_-])", re.IGNORECASE)
#: Names that tell what a layout has around the text, or whether it is on, such as has-sidebar and comments-open.
LAYOUT = re.compile(r"(?:^|[_-])(?:has|no|not|with|without)[_-]|[_-](?:on|off|open|closed|enabled|disabled|active|count)$", re.IGNORECASE)
#: An element with a name of NOT_MAIN is kept if it holds this share of the text that may be main text.
LARGE_SHARE = 0.5

_DROPPED = re.compile(r"<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


def _named(element: str, attributes: str, words: re.Pattern, in_article: bool) -> bool:
    """Whether one of ``words`` in the names of an element says that it isn't main text.

    Ids of headings and sections are link targets made from their titles; one
    counts only if it is a section's and nothing but a listed word.  The header of an
    article is main text.
    """
    for kind, *values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            found = words.search(name)
            if not found or LAYOUT.search(name) or (in_article and found[0].strip("_-").lower() == "header"):
                continue
            if kind.lower() != "id" or not (element == "section" or re.fullmatch("h[1-6]", element)):
                return True
            if element == "section" and found[0] == name:
                return True
    return False


def _without_small(lines: list[str], inside: list[bool], doubtful: list[tuple[int, int]]) -> list[tuple[str, bool]]:
    """Lines, with whether they are in an article, without the ranges in ``doubtful`` that don't hold much of the text.

    If there are articles, only their text counts.
    """
    counts = [len(line) * (within or not any(inside)) for line, within in zip(lines, inside, strict=True)]
    before = [0, *accumulate(counts)]
    gone = set()
    for start, stop in doubtful:
        if before[stop] - before[start] < LARGE_SHARE * before[-1] or before[stop] == before[start]:
            gone.update(range(start, stop))
    return [line for i, line in enumerate(zip(lines, inside, strict=True)) if i not in gone]


def _lines(html: str) -> list[tuple[str, bool]]:
    """The text of each block and whether it is in an article, with empty lines where the frame of the page was left out."""
    html = _DROPPED.sub(" ", html)
    lines, parts = [], []
    skipped, depth, article = "", 0, 0  # the element being left out, its nesting, and how many articles are open
    never = False  # whether it is left out with all articles in it
    inside, doubtful = [], []  # whether each line is in an article, and the lines of elements named otherwise
    opened = []  # such elements that are open: name, nesting and first line

    def close(count: int) -> None:
        """Leave all but the first ``count`` open elements."""
        doubtful.extend((start, len(lines)) for _, _, start in opened[count:])
        del opened[count:]

    def end_line() -> None:
        if text := _SPACE.sub(" ", unescape("".join(parts))).strip():
            lines.append(text)
        parts.clear()
        inside.extend([article > 0] * (len(lines) - len(inside)))

    def gap() -> None:
        lines.extend([""] * WINDOW_LINES)
        inside.extend([False] * WINDOW_LINES)

    at = 0
    for tag in _TAG.finditer(html):
        if not skipped:
            parts.append(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if skipped:
            if name == skipped and not tag[3].endswith("/"):
                depth += -1 if closing else 1
            elif (name in ("article", "main") and not never) or (closing and name == "body"):
                depth = 0  # the element was never closed
            skipped = skipped if depth else ""
            if skipped or never or name not in ("article", "main"):
                continue
        frame = name in ("html", "body", "article", "main")
        named = not closing and "=" in tag[3]
        otherwise = named and not frame and _named(name, tag[3], NOT_MAIN, article > 0)
        never = named and (not frame or name == "article") and _named(name, tag[3], NEVER_MAIN, article > 0)
        left_out = name in SKIPPED and not (name == "header" and article)
        if not closing and (left_out or never or (otherwise and name in INLINE)):
            if name not in INLINE:
                end_line()
                if name in FRAMING and not article:
                    gap()
            if name not in VOID and not tag[3].endswith("/"):
                skipped, depth = name, 1
        elif name in ("article", "main"):
            end_line()
            close(0)
            before, article = article, max(0, article + (-1 if closing else 1))
            if not before or not article:
                gap()
        elif name in INLINE:
            parts.append(" " if name in ("br", "img") else "")
        else:
            end_line()
            if name in VOID or tag[3].endswith("/"):
                continue
            if otherwise:
                opened.append([name, 1, len(lines)])
            elif same := [i for i, x in enumerate(opened) if x[0] == name][-1:]:
                opened[same[0]][1] += -1 if closing else 1
                if not opened[same[0]][1]:
                    close(same[0])
    if not skipped:
        parts.append(html[at:])
    end_line()
    close(0)
    return _without_small(lines, inside, doubtful)


def main_text(html: str) -> str:
    """The main text of one page: a line for each block."""
    found = _lines(html)
    lines, inside = [line for line, _ in found], np.array([within for _, within in found], bool)
    length = np.array([len(line) for line in lines])
    if not length.any():
        return ""
    window = np.convolve(length, np.ones(WINDOW_LINES, int))[: len(length)]  # a line and those before it
    edges = np.flatnonzero(np.diff(window > 0, prepend=False, append=False))
    limit = min(SURGE_CHARS, SURGE_SHARE * window.max())
    kept = []
    for surge, dive in zip(edges[::2], edges[1::2], strict=True):
        if inside[surge:dive].any() or window[surge:dive].max() >= limit:
            kept += [line for line in lines[surge:dive] if line]
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Character references are decoded and white space within a block becomes
    one space.  Null and empty pages and pages without text have an empty
    text.  A page of any length is read to its end, also if its markup is cut
    off.  Repeated rows each get the same result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 2):
            texts = [main_text(html or "") for html in piece.column(2).to_pylist()]
            columns = [piece.column(0), piece.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kinds = {field.name: field.dataType.simpleString() for field in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint"
    )
