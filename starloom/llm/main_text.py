"""Main text of web pages by tag-path ratios.

The blocks of a page that lie under the same path of tags are judged together: by how much
text and punctuation the path holds per block, and whether it lies in an article.  These
are fused into one ratio and smoothed along the page, and paths below a threshold of the
page's own level are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import small_batches

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
BLOCKS = frozenset(
    "html body article section main header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption blockquote pre figure figcaption form fieldset details summary address hr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is no markup, up to their own end tag.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
# Elements that never hold main text.
ASIDE = frozenset("head script style title textarea iframe noscript template svg math canvas object nav footer aside form "
                  "button select dialog menu noembed noframes".split())
# Class, id and role names that mark such parts in other elements.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination share sharing social related recommended recommendations comment comments disqus reply "
    "replies respond footer header masthead search widget complementary contentinfo dialog".split())
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("ul ol li dl dt dd table thead tbody tfoot tr th td".split())
ARTICLE = 1.25  # weight of paths in an article or main element
FULL_LETTERS, FULL_MARKS = 200, 4  # of a full paragraph; more say nothing more
SMOOTH = 0.4  # share that its neighbours have in a unit's ratio
KEEP = 0.15  # of the page's typical ratio that a path needs


def named_aside(tag: str, attributes: str) -> bool:
    """Whether a class, id or role, taken as a whole, names an element a menu, an advert or the like."""
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    return any(name in ASIDE_WORDS for m in HINTS.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split())


class TagPaths:
    """Paths of tags from the root, each known by a number, so that deep ones take no more room."""

    def __init__(self) -> None:
        self.tag, self.above, self.article = [""], [0], [False]  # number 0 is the root
        self.known: dict[tuple[int, str], int] = {}

    def below(self, path: int, tag: str) -> int:
        number = self.known.setdefault((path, tag), len(self.tag))
        if number == len(self.tag):
            self.tag.append(tag)
            self.above.append(path)
            self.article.append(self.article[path] or tag in ("article", "main"))
        return number


class Opened(NamedTuple):
    """An open element."""

    tag: str
    gone: bool  # it or one above is set aside
    named: int  # the innermost element around that its name sets aside; 0 if none
    path: int
    linked: bool
    block: int  # place of the innermost block element, itself included; -1 if none


def blocks_of(page: str, paths: TagPaths) -> list[tuple[int, str, int]]:
    """The page's blocks outside of menus and the like: path of tags, text, letters in links.

    An element that only its name sets aside stays if it holds a main heading and most of
    the text: then it wraps the page.
    """
    out: list[tuple[int, str, int]] = []
    names: list[int] = []  # for each block, the innermost element around it that its name sets aside
    # Of each such element: the next one around it, whether it holds a main heading, its letters.
    outer, headed, held = [0], [True], [0]
    root = Opened("", False, 0, 0, False, -1)
    stack: list[Opened] = []
    count: Counter[str] = Counter()  # open elements by tag
    parts: list[str] = []
    at, linked = 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1] if stack else root
            out.append((top.path, text, linked))
            names.append(top.named)
            held[top.named] += len(text)
        parts.clear()
        linked = 0

    def close_last() -> str:
        tag = stack.pop().tag
        count[tag] -= 1
        return tag

    while True:
        m = MARKUP.search(page, at)
        text = page[at:m.start() if m else len(page)]
        top = stack[-1] if stack else root
        if text and not top.gone:
            parts.append(text)
            linked += len(text) * top.linked
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if m[1]:
            if count[tag]:
                if tag in BLOCKS:
                    flush()
                while close_last() != tag:
                    pass
            continue
        if tag in BLOCKS:
            flush()
            k = top.block
            while k >= 0:  # end tags that may be left out
                opened = stack[k].tag
                if tag in CLOSED_BY.get(opened, ()):
                    while len(stack) > k:
                        close_last()
                    break
                if opened in SCOPES.get(tag, ()) or tag not in SCOPES:
                    break
                k = stack[k - 1].block if k else -1
            top = stack[-1] if stack else root
        if tag in EMPTY:
            continue
        gone = top.gone or tag in ASIDE or tag == "header" and not paths.article[top.path]
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        named = top.named
        if not gone and named_aside(tag, m[3] or ""):
            if tag in BLOCKS:
                named = len(outer)
                outer.append(top.named)
                headed.append(False)
                held.append(0)
            else:
                gone = True
        if tag in ("h1", "main") and not gone:
            headed[named] = True
        block = tag in BLOCKS
        stack.append(Opened(tag, gone, named, paths.below(top.path, tag) if block else top.path,
                            top.linked or tag == "a", len(stack) if block else top.block))
        count[tag] += 1
    flush()
    for k in range(len(outer) - 1, 0, -1):  # inner elements come after those around them
        held[outer[k]] += held[k]
        headed[outer[k]] |= headed[k]
    stays = [True]
    for k in range(1, len(outer)):
        stays.append(stays[outer[k]] and headed[k] and held[k] > held[0] / 2)
    return [b for b, k in zip(out, names) if stays[k]]


def units_of(blocks: list[int], paths: TagPaths) -> tuple[list[int], np.ndarray]:
    """Paths of the units that are judged, and the unit of each block.

    Successive items of a list or cells of a table are one unit: each alone is short,
    however much the whole says.
    """
    around = list(range(len(paths.tag)))  # of each path, the unit's: without the items at its end
    for k, tag in enumerate(paths.tag):  # a path comes after those above it
        if tag in ITEMS:
            around[k] = around[paths.above[k]]
    units: list[int] = []
    of = []
    for path in blocks:
        item = around[path] != path
        unit = paths.below(around[path], "list") if item else path
        if not units or not item or unit != units[-1]:
            units.append(unit)
        of.append(len(units) - 1)
    return units, np.array(of)


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by empty lines; empty if there is none."""
    tree = TagPaths()
    blocks = blocks_of(page or "", tree)
    if not blocks:
        return ""
    units, unit = units_of([p for p, _, _ in blocks], tree)
    paths = {p: k for k, p in enumerate(dict.fromkeys(units))}
    of = np.array([paths[p] for p in units])
    size = np.array([len(t) for _, t, _ in blocks], dtype=float)
    letters = np.bincount(unit, weights=size)
    links = np.bincount(unit, weights=np.minimum([n for _, _, n in blocks], size))
    marks = np.bincount(unit, weights=[len(PUNCTUATION.findall(t)) for _, t, _ in blocks])
    marks += [n if tree.tag[u] == "list" else 0 for u, n in zip(units, np.bincount(unit))]  # an item ends like a sentence
    count = np.bincount(of)
    length = np.bincount(of, weights=letters - links) / count
    punctuation = np.bincount(of, weights=marks) / count
    weight = np.array([ARTICLE if tree.article[p] else 1.0 for p in paths])
    fused = (weight * np.minimum(length, FULL_LETTERS) * (1 + np.minimum(punctuation, FULL_MARKS)))[of]
    headings = [k for k in range(len(units) - 2, -1, -1) if tree.tag[units[k]] in HEADINGS]
    for k in headings:  # a heading belongs to what follows it
        fused[k] = fused[k + 1]
    # A short unit between full paragraphs gains; none loses by what stands next to it.
    beside = np.pad(fused, 1, mode="edge")
    near = fused ** (1 - SMOOTH) * np.minimum(beside[:-2], beside[2:]) ** SMOOTH
    smooth = (np.bincount(of, weights=np.maximum(near, fused)) / count)[of]
    order = np.argsort(smooth)
    upto = np.cumsum(letters[order])
    typical = smooth[order[np.searchsorted(upto, upto[-1] / 2)]]  # half of the text has at least this ratio
    keep = smooth >= KEEP * typical
    keep &= ~(np.bincount(of, weights=links) > 0.5 * np.bincount(of, weights=letters))[of]
    for k in headings:
        keep[k] = keep[k + 1]
    return "\n\n".join(t for (_, t, _), k in zip(blocks, keep[unit]) if k)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every whole page: (id, text, n_chars).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line in page order.  A page that is NULL, empty or
    without main text has an empty text.
    """
    small_batches(pages.sparkSession)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "html"):
            texts = [main_text(h) for h in f["html"]]
            yield pd.DataFrame({"id": f["id"], "text": texts, "n_chars": [len(t) for t in texts]})

    return (pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
            .mapInPandas(extract, f"id {dict(pages.dtypes)[id_col]}, text string, n_chars long").withColumnRenamed("id", id_col))
