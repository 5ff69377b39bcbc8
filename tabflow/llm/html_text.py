"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per text block.  The text lengths of the
lines (link text does not count) are summed over a sliding window; the article
starts where the sum surges and ends where it dives, and the text between is
kept.  Menus, footers, adverts, forms and reader comments are recognised by
their elements, roles and class names and leave a stretch of empty lines, which
makes the sum dive at their edges, unless they stand between blocks of one
container.  Where the text so found lies in an article or main element, this bounds it:
all of its lines that are not beside the article are kept, links included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabflow.sources import read_table

WINDOW = 3
SURGE = 80  # characters in a window that only running text reaches

_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_ATTRIBUTES = re.compile(r"""(?:[^>"'=]|=\s*+(?:"[^"]*"|'[^']*')?|["'])*+>""")
#: Elements whose content is no text of the page.
_RAW = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in
        "script style noscript template textarea title svg iframe select math object".split()}
_NAMED = re.compile(r"\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?",
                    re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("nav footer aside form button menu dialog fieldset".split())
ASIDE_ROLES = frozenset(
    "navigation banner complementary contentinfo search dialog alert menu menubar toolbar".split())
#: Words in class names and ids that mark what stands beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu "
    "nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent "
    "notice gdpr popup modal overlay newsletter subscribe subscription signup login form comment "
    "comments respond replies disqus share sharing social related recommended widget toolbar pager "
    "pagination".split())
COMMENT_WORDS = frozenset("comment comments respond replies disqus".split())
#: A new one of these ends an open one of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol p pre section table ul".split())


#: Elements that structure a text; any other one that is not inline is a container.
TEXT_PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption "
    "figure figcaption section details summary center address header".split())


class Line(NamedTuple):
    """One block of text, its characters outside links, the number of its article, and its containers.

    An empty line has the container of the skipped element that it stands for.
    """

    text: str
    weight: int
    article: int  # 1, 2, ...; IN_MAIN: in the main element but no article; 0: neither
    within: tuple[int, ...] = ()


IN_MAIN = -1
GAP = [Line("", 0, 0)] * WINDOW


class Tag(NamedTuple):
    """A piece of markup: its place, and for a start or end tag its name and attributes."""

    start: int
    end: int
    name: str = ""
    closes: bool = False
    attributes: str = ""


def markup(html: str) -> Iterator[Tag]:
    """Tags, comments and elements without text, in order; the time grows with the page's length only."""
    at, quoted = 0, True
    while (at := html.find("<", at)) >= 0:
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            yield Tag(at, at := end + 3 if end >= 0 else len(html))
            continue
        found = _TAG.match(html, at)
        if not found and html[at + 1:at + 2] not in ("!", "?", "/"):
            at += 1
            continue
        ends = _ATTRIBUTES.match(html, found.end()) if found and quoted else None
        if ends:
            end = ends.end()
        else:  # a quote that never closes holds for no tag after this one either
            quoted = quoted and not found
            end = html.find(">", at) + 1
            if not end:
                return
        if not found:
            yield Tag(at, at := end)
            continue
        name = found[2].lower()
        if name in _RAW and not found[1]:
            closing = _RAW[name].search(html, end)
            yield Tag(at, at := closing.end() if closing else len(html))
        else:
            yield Tag(at, at := end, name, bool(found[1]), html[found.end():end - 1])


PERHAPS, BESIDE, NEVER = 1, 2, 3


def _beside(tag: str, attrs: str, in_article: bool) -> int:
    """Whether an element holds something other than the page's article.

    ``PERHAPS`` means that only a part of a class name says so, such as in
    ``cookie-bar``, but also in ``has-sidebar``.  What is hidden or a reader's comment is
    ``NEVER`` part of the article.
    """
    if tag in ASIDE or (tag == "header" and not in_article):
        return BESIDE
    if not attrs or tag in ("html", "body"):
        return 0
    found = 0
    for name, value in _NAMED.findall(attrs):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return NEVER
        if name == "style":
            if "display:none" in value.replace(" ", ""):
                return NEVER
        elif name == "role":
            if value in ASIDE_ROLES:
                return BESIDE
        elif name in ("class", "id"):
            marks = COMMENT_WORDS if tag in ("article", "main") else ASIDE_WORDS | ({"header"} if not in_article else set())
            if COMMENT_WORDS & set(value.split()):
                return NEVER
            if marks & set(value.split()):
                return BESIDE
            if marks & set(_WORDS.findall(value)):
                found = PERHAPS
    return found


class _Open(NamedTuple):
    """An open element: whether it is skipped, the article outside it, and the containers of its text.

    ``seen`` is the page's text before it, and ``articles`` the skipped articles before it.
    """

    tag: str
    beside: int
    outer: int
    place: int
    inner: int | None
    next: int | None
    direct: bool
    seen: int
    articles: int


def page_lines(html: str) -> list[Line]:
    """The page's text blocks in order; whatever stands beside the article is a gap of empty lines.

    An element that seems to stand beside the article but holds most of the page's
    text, and no article is outside it, is read after all.
    """
    lines, wrappers = _read_lines(html, frozenset())
    return _read_lines(html, wrappers)[0] if wrappers else lines


def _read_lines(html: str, wrappers: frozenset[int]) -> tuple[list[Line], frozenset[int]]:
    """The lines, and the places of skipped elements that hold the article; ``wrappers`` are not skipped."""
    lines: list[Line] = []
    parts: list[str] = []
    weight = links = articles = article = 0
    stack = [_Open("", 0, 0, -1, None, None, True, 0, 0)]
    open_tags: dict[str, int] = {}
    skipped = seen = passed = 0
    left_out: list[tuple[int, int]] = []  # place and text of skipped elements that may hold the article
    at = 0

    def containers(of_text: bool) -> tuple[int, ...]:
        """The innermost container; for text right in it, which may be a paragraph, also the next one."""
        top = stack[-1]
        if top.inner is None:
            return (-1,)
        return (top.inner, top.next) if of_text and top.direct and top.next is not None else (top.inner,)

    def end_line() -> None:
        nonlocal weight
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                lines.append(Line(text, weight, article, containers(True)))
            parts.clear()
        weight = 0

    def pop() -> None:
        nonlocal skipped, links, article
        top = stack.pop()
        open_tags[top.tag] -= 1
        if top.tag == "a":
            links -= 1
        if top.beside:
            skipped -= 1
            if top.beside == PERHAPS or (top.beside == BESIDE and passed > top.articles):
                left_out.append((top.place, seen - top.seen))
        if top.outer != article:
            end_line()
            lines.extend(GAP)
            article = top.outer

    for found in markup(html):
        if found.start > at:
            piece = html[at:found.start]
            size = 0 if links else len(piece.strip())
            seen += size
            if not skipped:
                parts.append(piece)
                weight += size
        at = found.end
        tag = found.name
        if not tag:
            continue
        if tag not in INLINE:
            end_line()
        if found.closes:
            if open_tags.get(tag):
                while stack[-1].tag != tag:
                    pop()
                pop()
            continue
        if tag in VOID:
            continue
        ended = SIBLINGS.get(tag, ())
        if tag in ENDS_PARAGRAPH and open_tags.get("p"):
            ended = {"p"}
        if ended:
            depth = len(stack) - 1
            while stack[depth].tag in INLINE:
                depth -= 1
            if stack[depth].tag in ended:
                while len(stack) > depth:
                    pop()
        beside = 0 if at in wrappers else _beside(tag, found.attributes, article != 0)
        if beside and not skipped:
            lines.extend([Line("", 0, 0, containers(False))] * WINDOW)
        inner, outer, direct = stack[-1].inner, stack[-1].next, stack[-1].direct
        if tag in TEXT_PARTS:
            direct = False
        elif tag not in INLINE:
            inner, outer, direct = at, inner, True
        stack.append(_Open(tag, beside, article, at, inner, outer, direct, seen, passed))
        open_tags[tag] = open_tags.get(tag, 0) + 1
        skipped += bool(beside)
        links += tag == "a"
        passed += bool(skipped and not beside and tag in ("article", "main"))
        if not skipped and (tag == "article" and article <= 0 or tag == "main" and not article):
            articles += tag == "article"
            article = articles if tag == "article" else IN_MAIN
            lines.extend(GAP)
    piece = html[at:]
    if not skipped:
        parts.append(piece)
        weight += len(piece.strip())
    seen += len(piece.strip())
    end_line()
    if any(x.article and x.weight for x in lines):
        return lines, frozenset()
    while len(stack) > 1:
        pop()
    return lines, frozenset(place for place, size in left_out if 2 * size > seen)


def joined(lines: list[Line]) -> list[Line]:
    """The lines without the gaps of skipped elements that stand between blocks of their own container."""
    found: list[Line] = []
    gap: list[Line] = []
    before: set[int] = set()
    held = Counter(x.within[0] for x in lines if x.text)
    for line in lines:
        if not line.text:
            gap.append(line)
            continue
        # Only a container with a single line may be a paragraph of the next one.
        within = set(line.within if held[line.within[0]] == 1 else line.within[:1])
        if not all(before & within & set(x.within) for x in gap):
            found += gap
        gap, before = [], within
        found.append(line)
    return found + gap


def surges(weights: list[int], least: int) -> list[tuple[int, int]]:
    """Runs of lines between a surge and a dive of the windowed sum: ``[start, end)``.

    A run starts at the first line of a window whose sum reaches ``least`` and
    ends before the first window whose sum is zero.
    """
    runs, start, total = [], None, sum(weights[:WINDOW])
    for i in range(len(weights)):
        if start is None and total >= least and weights[i]:
            start = i
        elif start is not None and total == 0:
            runs.append((start, i))
            start = None
        total += (weights[i + WINDOW] if i + WINDOW < len(weights) else 0) - weights[i]
    if start is not None:
        runs.append((start, len(weights)))
    return runs


def main_text(html: str | None) -> str:
    """The article of one page as blocks joined by newlines; empty if there is none."""
    if not html:
        return ""
    lines = joined(page_lines(html))
    weights = [x.weight for x in lines]
    runs = surges(weights, SURGE) or surges(weights, 1)
    mass: Counter[int] = Counter()
    for a, b in runs:
        for line in lines[a:b]:
            mass[line.article] += line.weight
    del mass[0]
    if +mass:  # the text lies in an article, which bounds it
        best = max(+mass, key=lambda a: (a > 0, mass[a], -a))
        return "\n".join(x.text for x in lines if x.article == best and x.text)
    sums = [sum(weights[a:b]) for a, b in runs]
    runs = [r for r, s in zip(runs, sums) if 3 * s >= max(sums)]
    # A short heading right above the surge belongs to the article.
    runs = [(a - 1 if a and lines[a - 1].weight else a, b) for a, b in runs]
    return "\n".join(x.text for a, b in runs for x in lines[a:b] if x.text)


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None).astype(object)


def extract_main_text(pages: DataFrame, html: str | Column = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as column ``name`` (replacing one of that name).

    NULL, empty and markup-only pages give the empty string.  Rows are handled
    one by one, so repeated pages give repeated results, and every other column
    is passed through.  An empty table gives no rows.  Pages are read whole, and the
    time a page takes grows with its length, however broken its markup is.
    """
    column = F.col(f"`{html}`") if isinstance(html, str) else html
    return pages.withColumn(name, _main_texts(column))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``(page_id, url, text, n_chars)``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
