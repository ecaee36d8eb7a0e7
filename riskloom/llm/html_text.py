"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped and each block element becomes a line. Lines of menus,
adverts, forms and the like count as empty. The lengths of lines are summed over
a sliding window: text begins where the sum surges, ends where it dives, and
all lines between a surge and the next dive are kept. Article elements add weight
to their lines, but text outside of them counts as well: pages put their text in
plain elements too, beside articles that only announce other pages. On a page
without articles, all lines that stand in one element with a long text belong to it:
its title and author, a linked paragraph, the words after a list of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import read_table

WINDOW = 3  # lines in a block
SURGE = 80  # characters that a block needs to begin a text
# Elements without readable text, and elements around the article.
SILENT = "script style noscript template svg math iframe object canvas audio video select textarea"
AROUND = "nav header footer aside form menu dialog button"
# Class, id and role names that mark such parts in other elements, and words that such names can begin or end with.
# Any other word gives a name another sense: has-sidebar is a layout, section-header a heading.
MARKS = (
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert menu nav navbar navigation breadcrumb breadcrumbs pagination sidebar complementary "
    "comment comments disqus respond replies reply footer contentinfo header masthead share sharing social related "
    "recommended newsletter subscribe subscription signup login search popup modal overlay toolbar widget"
)
BEFORE = "site page main global top bottom left right primary secondary mobile sticky fixed google dfp gpt div js"
AFTER = (
    "top bottom left right area bar block box button buttons container form group icons inner item items label link links "
    "list media news outer posts articles stories section slot unit wrap wrapper x"
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption address".split())
# How the legal line under a page begins or ends, where no element marks it as a footer.
LEGAL = (
    "all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
    "tutti i diritti riservati", "todos os direitos reservados",
)

# End tags may be left out: a start tag ends the open elements listed for it, but none beyond the elements that bound them.
_ENDS_P = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_CELLS = {"td", "th", "caption"}
_ROWS = {"thead", "tbody", "tfoot", "tr"}
_BOUNDS = _ENDS_P | _CELLS | _ROWS | {"body", "button"}
_IN_LISTS = _BOUNDS - {"address", "div", "p"}
_ENDS = {name: ({"p"}, _BOUNDS - {"p"}) for name in _ENDS_P}
_ENDS_ITEM = {
    "li": ({"li"}, _IN_LISTS - {"li"}),
    "dt": ({"dt", "dd"}, _IN_LISTS - {"dt", "dd"}),
    "dd": ({"dt", "dd"}, _IN_LISTS - {"dt", "dd"}),
    "td": (_CELLS, {"table", "tr"}),
    "th": (_CELLS, {"table", "tr"}),
    "tr": (_CELLS | {"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_CELLS | _ROWS, {"table"})),
    "option": ({"option"}, {"datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"datalist"}),
}

_SILENT = "|".join(SILENT.split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    # A head without an end tag ends where its own elements do.
    r"|<head\b[^>]*>.*?</head\s*>|<title\b[^>]*>(?:.*?</title\s*>|[^<]*)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_AROUND = set(AROUND.split())
_NO_TEXT = _AROUND - {"header", "form"}  # whole pages can stand in a form
_LEGAL = re.compile(rf"\s*(?:©|\(c\) ?\d|copyright\b[\s©]*(?:\(c\) ?)?\d).*|(?:.*\W)?(?:{'|'.join(LEGAL)})\W*", re.I | re.S)
_NAME = re.compile(
    r"(?!page header)(?:(?:{}) )*(?:{})(?: (?:{}))*".format(*("|".join(x.split()) for x in (BEFORE, MARKS, f"{MARKS} {AFTER}")))
)


@lru_cache(10_000)
def _is_mark(name: str) -> bool:
    words = re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()
    return _NAME.fullmatch(" ".join(re.findall("[a-z]+", words))) is not None


def _is_around(name: str, attributes: str, in_article: bool, in_code: bool) -> bool:
    if name in _AROUND and not (name == "header" and in_article):
        return True
    if not attributes or in_code or name in MAIN or name in ("html", "head", "body"):
        return False
    names = {word for found in _MARK.findall(attributes) for word in "".join(found).split()}
    # The header of an article has its title.
    return any(_is_mark(word) and not (in_article and word.lower() == "header") for word in names)


class _Skipped(NamedTuple):
    """An element that is marked as standing around the article."""

    name: str
    place: int  # in the open elements
    parent: int  # the skipped element around it; 0 is the page
    articles: int  # open around it


class Line(NamedTuple):
    text: str  # empty for a part around the article
    size: int  # without links outside of article elements
    main: bool  # stands in an article element
    place: int = 0  # the element that its paragraph stands in
    paragraph: bool = False  # is a paragraph in an element below the body


def _holds_text(lines: list[tuple[Line, int]], skipped: list[_Skipped]) -> list[bool]:
    """Whether each skipped element has the page's text after all: most of the
    text in articles, and more than what stands outside, or, where no article
    has a text, most of all text."""
    own, articles = [0] * len(skipped), [0] * len(skipped)
    for line, k in lines:
        own[k] += line.size
        articles[k] += line.size * line.main
    sizes = own.copy()
    for k in range(len(skipped) - 1, 0, -1):
        sizes[skipped[k].parent] += sizes[k]
        articles[skipped[k].parent] += articles[k]
    holds, outside = [True], own[0]
    for k, element in enumerate(skipped[1:], 1):
        no_article = articles[0] < SURGE if element.articles else not articles[0]
        holds.append(
            holds[element.parent]
            and (
                (2 * articles[k] > articles[0] and sizes[k] > outside)
                or (no_article and element.name not in _NO_TEXT and sizes[k] >= SURGE and 2 * sizes[k] > sizes[0])
            )
        )
        outside += own[k] * holds[k]
    return holds


def split_lines(html: str) -> list[Line]:
    """The page's lines in order; each part around the article is one empty line."""
    lines: list[tuple[Line, int]] = []
    parts: list[str] = []
    opened: list[str] = []  # open elements; inline ones only if they are skipped
    numbers: list[int] = []  # of the open elements
    counts: Counter[str] = Counter()
    skipped = [_Skipped("", -1, 0, 0)]
    skips: list[int] = []  # the open ones of them
    linked = main = at = number = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                size = len(text) if main else max(len(text) - linked, 0)
                place = len(opened) - 1
                while place >= 0 and opened[place] in PARAGRAPHS:
                    place -= 1
                paragraph = 0 <= place < len(opened) - 1 and opened[place] not in ("body", "html")
                lines.append((Line(text, size, main > 0, numbers[place] if place >= 0 else 0, paragraph), skips[-1] if skips else 0))
            parts.clear()
        linked = 0

    def end(place: int) -> None:
        """End the element at this place and all in it."""
        nonlocal main
        close()
        while len(opened) > place:
            name = opened.pop()
            numbers.pop()
            counts[name] -= 1
            if skips and skipped[skips[-1]].place == len(opened):
                main = skipped[skips.pop()].articles
            elif name in MAIN:
                main -= 1

    def end_open(names: set[str], bounds: set[str]) -> None:
        """End the outermost open element of these names within the bounds."""
        if any(counts[name] for name in names):
            found = None
            for place in range(len(opened) - 1, -1, -1):
                if opened[place] in names:
                    found = place
                elif opened[place] in bounds:
                    break
            if found is not None:
                end(found)

    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            text = html[at : tag.start()]
            parts.append(text)
            if in_link:
                linked += len(text)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        ends = bool(tag[2])
        if name == "a":
            in_link = not ends
        inline = name in INLINE and not (skips and skipped[skips[-1]].name == name)
        if ends:
            if inline:
                continue
            close()
            if counts[name]:
                for place in range(len(opened) - 1, -1, -1):
                    if opened[place] == name:
                        end(place)
                        break
                    if opened[place] in _CELLS and name not in _ROWS and name != "table":
                        break  # A stray end tag in a cell ends nothing around the table.
            continue
        if not inline:
            close()
            for rules in (_ENDS, _ENDS_ITEM):
                if name in rules:
                    end_open(*rules[name])
        if name in VOID:
            continue
        while name in MAIN and skips and skipped[skips[-1]].name in ("nav", "header", "menu"):
            # An article inside an unclosed menu or header still is the article.
            main = skipped[skips.pop()].articles
        if _is_around(name, tag[4], main > 0, counts["pre"] > 0):
            close()
            skipped.append(_Skipped(name, len(opened), skips[-1] if skips else 0, main))
            skips.append(len(skipped) - 1)
            main = 0
        elif inline:
            continue
        opened.append(name)
        number += 1
        numbers.append(number)
        counts[name] += 1
        main += name in MAIN
    parts.append(html[at:])
    close()
    if len(skipped) == 1:
        return [line for line, _ in lines]
    holds = _holds_text(lines, skipped)
    outermost = [0] * len(skipped)
    for k in range(1, len(skipped)):
        outermost[k] = outermost[skipped[k].parent] or (0 if holds[k] else k)
    found: list[Line] = []
    last = 0
    for line, k in lines:
        around = outermost[k]
        if not around:
            found.append(line)
        elif around != last:  # A skipped element is one line.
            found.append(Line("", 0, line.main))
        last = around
    return found


def main_lines(lines: list[Line], window: int = WINDOW, surge: int = SURGE) -> list[str]:
    """The lines between each surge of the windowed text length and the next dive."""
    # Each line of an article has at least the weight of a surge, so short ones count too.
    sizes = [max(line.size, surge) if line.main and line.size else line.size for line in lines]
    kept, inside = [False] * len(lines), False
    total = sum(sizes[:window])
    for i in range(len(lines)):
        if not inside and sizes[i] and total >= surge:
            inside = True
        elif inside and not total:
            inside = False
        kept[i] = inside and sizes[i] > 0
        total += (sizes[i + window] if i + window < len(sizes) else 0) - sizes[i]
    if not any(line.main and line.size for line in lines):
        places = {line.place for line, keep in zip(lines, kept, strict=True) if keep and line.size >= surge}
        kept = [keep or (line.place in places and (line.size > 0 or line.paragraph)) for line, keep in zip(lines, kept, strict=True)]
    return [line.text for line, keep in zip(lines, kept, strict=True) if keep and line.text and (line.main or not _LEGAL.fullmatch(line.text))]


def extract(html: str | None) -> str:
    """The main text of one page: its lines joined by blanks. A page without a
    surge, such as a very short one, gives all its lines that aren't around the article."""
    lines = split_lines(html or "")
    return " ".join(main_lines(lines) or [line.text for line in lines if line.size])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text and n_chars, the
    code points of the text. Null and empty pages give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html) for html in batch.column("html").to_pylist()]
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
