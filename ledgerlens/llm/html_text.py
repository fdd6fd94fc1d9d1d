"""Extract a web page's article by tag-path ratios.

Blocks of text are grouped by their path of tags from the root. Paths of an
article hold long, punctuated blocks; paths of menus and lists hold short ones
without punctuation. The two ratios are smoothed along the page, multiplied and
compared with a threshold taken from the page itself, which selects blocks. The
article is the smallest section that holds all selected blocks and the headings
they stand under, without parts that the page itself marks as something else.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Start tags, end tags, comments and declarations. A quote opens a value only right after an equals sign.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_NAME_PART = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?…。，、！？]")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
SECTION = {"article", "body", "div", "html", "main", "section", "td"}
#: Elements that an element of the same group closes when it starts.
CLOSED_BY_NEXT = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
#: Elements that are never part of an article.
OUTSIDE = {"aside", "button", "dialog", "footer", "form", "head", "input", "menu", "nav", "select"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Classes and roles that mark the same. As part of a longer name or in an id they are only a hint.
OUTSIDE_NAMES = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer discussion disqus footer form gdpr menu modal nav navbar navigation newsletter notice notification popup promo promoted related replies reply share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())


#: Those of them that also name the layout of ordinary text, and so are never more than a hint.
LAYOUT_NAMES = {"form", "social", "toolbar", "widget"}
MARKING_NAMES = OUTSIDE_NAMES - LAYOUT_NAMES


class Nesting:
    """Numbered elements, each with the nearest one around it; 0 is the page itself.

    An element has a larger number than those around it, and elements are
    numbered in page order, so one pass settles a question about all of them.
    """

    def __init__(self) -> None:
        self.tags, self.around = [""], [0]

    def add(self, tag: str, around: int) -> int:
        self.tags.append(tag)
        self.around.append(around)
        return len(self.tags) - 1

    def outwards(self, element: int) -> Iterator[int]:
        """The element and all around it, innermost first, without the page."""
        while element:
            yield element
            element = self.around[element]

    def inside(self, chosen: set[int]) -> np.ndarray:
        """For each element, whether it is or lies in a chosen one."""
        found = np.zeros(len(self.tags), dtype=bool)
        for element, around in enumerate(self.around):
            found[element] = element in chosen or found[around]
        return found

    def common(self, elements: set[int]) -> int:
        """The smallest element around all the given ones, which the first and the last of them settle."""
        first, last = min(elements), max(elements)
        while last > first:
            last = self.around[last]
            first, last = min(first, last), max(first, last)
        return first


@dataclass
class TextBlock:
    """Text between two block boundaries, with its tag path and the innermost section and hinted element around it."""

    text: str
    path: int
    section: int
    hint: int


@dataclass
class Page:
    """The text blocks outside marked parts, in order, and the elements that they refer to."""

    blocks: list[TextBlock]
    paths: Nesting
    sections: Nesting
    hints: Nesting


def _outside(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether the element is marked as no part of an article, and whether its names only hint at that.

    Sites make ids of headings from their words, and an inline element belongs
    to the sentence around it, so hints count for other block elements only.
    """
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True, False
    hinted = False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True, False
        if name in ("class", "id", "role") and tag not in ("html", "body", "article", "main"):
            if name != "id" and MARKING_NAMES & set(value.split()):
                return True, False
            hinted |= tag in BLOCK - HEADINGS and bool(OUTSIDE_NAMES & set(_NAME_PART.findall(value)))
    return False, hinted


@dataclass
class _Open:
    """An open element: whether its text is left out, and the path, section and hinted element that its text has."""

    tag: str = ""
    outside: bool = False
    path: int = 0
    section: int = 0
    hint: int = 0


def read_page(page: str) -> Page:
    """Split the page into text blocks; the time grows with its length, however deep its elements nest."""
    found = Page([], Nesting(), Nesting(), Nesting())
    stack = [_Open()]
    open_tags: Counter[str] = Counter()
    path_numbers: dict[tuple[int, str], int] = {}
    pieces: list[str] = []
    at = 0

    def flush() -> None:
        if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
            found.blocks.append(TextBlock(text, stack[-1].path, stack[-1].section, stack[-1].hint))
        pieces.clear()

    def close(depth: int) -> None:
        open_tags.subtract(x.tag for x in stack[depth:])
        del stack[depth:]

    while at < len(page):
        tag = _TAG.search(page, at)
        if not stack[-1].outside:
            pieces.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if not (name := (tag[2] or "").lower()):
            continue
        if name in BLOCK:
            flush()
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            if open_tags[name]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == name))
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            group = next((g for g in CLOSED_BY_NEXT if name in g), {"p"} if name in BLOCK else ())
            for k in range(len(stack) - 1, 0, -1) if any(open_tags[x] for x in group) else ():
                if stack[k].tag in group:
                    close(k)
                    break
                if stack[k].tag in BLOCK and stack[k].tag not in {"p"} | HEADINGS:
                    break
            around = stack[-1]
            outside, hinted = _outside(name, tag[3], open_tags["article"] + open_tags["main"] > 0)
            element = _Open(name, around.outside or outside, around.path, around.section, around.hint)
            if name in BLOCK:
                step = (around.path, name)
                if step not in path_numbers:
                    path_numbers[step] = found.paths.add(name, around.path)
                element.path = path_numbers[step]
            if name in SECTION:
                element.section = found.sections.add(name, around.section)
            if hinted:
                element.hint = found.hints.add(name, around.hint)
            stack.append(element)
            open_tags[name] += 1
    flush()
    return found


def path_scores(found: list[TextBlock], reach: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """For each block, its path's mean text length times mean punctuation: both smoothed over neighbouring blocks, and as they are."""
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for block in found:
        sums[block.path] += (len(block.text), len(_MARKS.findall(block.text)), 1)
    ratios = np.array([sums[b.path][:2] / sums[b.path][2] for b in found])
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / 2.0)
    share = np.convolve(np.ones(len(found)), weights)[reach : reach + len(found)]
    smooth = np.stack([np.convolve(ratios[:, k], weights)[reach : reach + len(found)] / share for k in (0, 1)], axis=1)
    return smooth[:, 0] * (smooth[:, 1] + 0.1), ratios[:, 0] * (ratios[:, 1] + 0.1)


def _hints(page: Page, selected: np.ndarray, high: np.ndarray) -> tuple[set[int], set[int]]:
    """The hinted elements that hold no article, and those of them whose text lies mostly on low paths.

    An element around the page's first selected text and most of the rest is a
    frame, whatever its name. All others count while the article is looked for;
    inside it only those on low paths do.
    """
    length = np.array([len(b.text) for b in page.blocks])
    sums = np.zeros((len(page.hints.tags), 3))
    np.add.at(sums, [b.hint for b in page.blocks], np.stack([length, length * high, length * selected], axis=1))
    for element in range(len(sums) - 1, 0, -1):
        sums[page.hints.around[element]] += sums[element]
    first = page.blocks[int(np.argmax(selected))].hint
    frames = {e for e in page.hints.outwards(first) if 2 * sums[e][2] > (length * selected).sum()}
    hints = set(range(1, len(sums))) - frames
    return hints, {e for e in hints if 2 * sums[e][1] < sums[e][0]}


def _article(page: Page, selected: np.ndarray, hinted: np.ndarray) -> int:
    """The smallest section with all selected blocks and the headings they stand under; 0 if no section has them all.

    Where article elements, or else main, hold most of the selected text, only
    blocks inside them count. Blocks on paths without any punctuation, such as
    menu items, are selected for their neighbours' sake and don't widen the section.
    A heading holds until one of its level or above, or a list that is not selected.
    """
    found, sections = page.blocks, page.sections
    free = selected & ~hinted
    punctuated = {b.path for b in found if _MARKS.search(b.text)}
    core = next((c for c in (free & np.array([b.path in punctuated for b in found]), free) if c.any()), selected)
    length = core * np.array([len(b.text) for b in found])
    within = np.array([b.section for b in found])
    inside = np.ones(len(found), dtype=bool)
    for kind in ("article", "main"):
        of_kind = sections.inside({s for s, tag in enumerate(sections.tags) if tag == kind})[within]
        if 2 * length[of_kind].sum() > length.sum():
            inside = of_kind
            break
    listed = page.paths.inside({p for p, tag in enumerate(page.paths.tags) if tag == "li"})
    around: set[int] = set()
    headings: dict[str, int] = {}
    for k in np.flatnonzero(inside):
        block, tag = found[k], page.paths.tags[found[k].path]
        if tag in HEADINGS and not hinted[k]:
            headings = {level: s for level, s in headings.items() if level < tag} | {tag: block.section}
        elif core[k]:
            around |= {*headings.values(), block.section}
        elif listed[block.path]:
            headings = {}
    smallest = sections.common(around or set(headings.values()) or {0})
    outermost = {sections.tags[s]: s for s in sections.outwards(smallest)}
    return outermost.get("article") or outermost.get("main") or smallest


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one to a line; empty if the page has no text."""
    found = read_page(page or "")
    if not found.blocks:
        return ""
    scores, own_scores = path_scores(found.blocks)
    threshold = min(scores.mean(), scores.std() or scores.mean())
    selected = scores >= threshold
    hints, low = _hints(found, selected, own_scores >= threshold)
    around = np.array([b.hint for b in found.blocks])
    chosen = found.sections.inside({_article(found, selected, found.hints.inside(hints)[around])})
    dropped = found.hints.inside(low)
    return "\n".join(b.text for b in found.blocks if chosen[b.section] and not dropped[b.hint])


def extract_main_text(pages: DataFrame, html_column: str = "html", output_column: str = "text", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and the article of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks. A null or empty page, and one
    without text, gives an empty text. Repeated rows give equal results; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                texts = pa.array([main_text(x.as_py()) for x in part.column(len(keep))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*keep, output_column])

    chosen = pages.select(*keep, F.col(html_column).alias("_page"))
    kinds = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep)
    return chosen.mapInArrow(run, f"{kinds}, `{output_column}` string")
