"""Extract the main text of web pages by tag-path ratios.

Text blocks are grouped by their path of tags from the root.  A path's text length and punctuation per
block show how much it reads like prose.  The two ratios are fused, and the best of a section holds for
all that the section encloses, so a heading, a table cell or a short paragraph stands or falls with the
article around it.  Outside an article, or where the page names none, sections below a share of the
page's best are left out: all of them if there is an article, else those of links before or after the text.
Inside an article, a section of several links and nothing else has no prose and is left out.

Forms and elements named like page furniture are left out first, unless one holds more prose than all
that is not so marked: then it, those around it and others of their names are judged by their ratios.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP_SHARE = 0.3  # of the best section's fused ratio

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
SECTION = ARTICLE | frozenset(("body", "div", "section", "td"))
# Never part of an article: navigation, page furniture, controls and what is not text.
FURNITURE = frozenset("head title nav footer aside button select textarea script style noscript template svg iframe "
                      "object dialog menu".split())
# Class names, ids and roles that tell of furniture, alone or before words for a box, as in comment-list.
# Other names that hold one of them may tell of a layout, as has-sidebar does.
FURNITURE_NAMES = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
                            "consent cookie cookies disclaimer disqus footer login main-menu main-nav menu modal nav "
                            "navbar navigation newsletter notice notices popup promo promoted promotion related replies "
                            "reply share sharing sidebar signup site-footer site-header site-nav social sponsor sponsored "
                            "subscribe toolbar widget".split())
BOXES = frozenset("area articles banner bar block body box buttons consent container form item links list notice panel popup "
                  "posts section share slot thread unit widget wrap wrapper".split())
SIBLINGS_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = frozenset(".,;:!?¡¿…。，、！？")
MARKED = frozenset(("form",))
UNMARKED = ARTICLE | frozenset(("html", "body"))  # whatever their names
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Element:
    """An element of the page and what it takes over from those around it."""

    def __init__(self, tag: str, around: Element | None, path: int, furniture: bool, names: frozenset):
        self.tag, self.around, self.path, self.names = tag, around, path, names
        self.furniture = furniture or around is not None and around.furniture
        self.heading = tag in HEADINGS or around is not None and around.heading
        self.marked = self if names else around and around.marked  # the closest that may be furniture
        self.part = self if tag in SECTION else around and around.part  # the closest section
        article = around and around.article
        self.article = article or (self if tag in ARTICLE else None)  # the outermost
        self.section = self.article or self.part  # what the text is judged with


@dataclass
class Block:
    inside: Element
    text: str
    menu: bool  # links without a word beside them

    @property
    def prose(self) -> float:
        """Length, raised by punctuation and by an article around it; links alone are none."""
        marks = sum(c in PUNCTUATION for c in self.text)
        return 0 if self.menu else len(self.text) * (1 + math.log1p(marks)) * _weight(self.inside.section)


def _weight(section: Element | None) -> int:
    return 3 if section and section.tag in ARTICLE else 1


def _names_furniture(name: str) -> bool:
    first, *others = name.split("-")
    return name in FURNITURE_NAMES or first in FURNITURE_NAMES and all(o in BOXES or o[:1].isdigit() for o in others)


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or "display:none" in (attrs.get("style") or "").lower().replace(" ", "")


class PageBlocks(HTMLParser):
    """Text blocks of a page in order, without those inside elements that are always furniture."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("", None, 0, False, frozenset())]
        self._tags: Counter[str] = Counter()  # of the open elements
        self._paths: dict[tuple[int, str], int] = {}  # number of each path, by that around it and the last tag
        self._text: list[str] = []
        self._link = False
        self._linked: set[bool] = set()  # whether the words since the last block are in links
        self._unseen: list[str] = []  # a hidden element within a line, and those of its tag inside it
        self.feed(html)
        self.close()
        self._end_block()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        self._unseen.clear()
        linked, self._linked = self._linked, set()
        inside = self._open[-1]
        if text and not inside.furniture:
            self.blocks.append(Block(inside, text, linked == {True} and not inside.heading))

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._tags[tag] -= 1
        return tag

    def _end_head(self, tag: str | None = None) -> None:
        """Close a head without an end tag when text or ``tag`` begins the body."""
        if self._open[-1].tag == "head" and tag not in IN_HEAD or tag == "body":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_head(tag)
        if tag == "a":
            self._link = any(key == "href" for key, _ in attrs)
        if tag in VOID:
            if tag not in INLINE:
                self._text.append(" ") if tag == "br" else self._end_block()
            return
        names = {name for key, value in attrs if key in ("class", "id", "role")
                 for name in (value or "").lower().replace("_", "-").split()}
        hidden = tag not in UNMARKED and _is_hidden(dict(attrs))
        furniture = hidden or tag in FURNITURE or tag == "header" and not self._open[-1].article
        marked = frozenset() if tag in UNMARKED else frozenset(filter(_names_furniture, names)) | MARKED & {tag}
        if tag in INLINE and (hidden or not marked):
            if hidden and not self._unseen or tag in self._unseen:
                self._unseen.append(tag)
            return
        self._end_block()
        ends = SIBLINGS_END.get(tag, set()) | {"p"}
        while self._open[-1].tag in ends:
            self._pop()
        around = self._open[-1]
        path = self._paths.setdefault((around.path, tag), len(self._paths) + 1)
        self._open.append(Element(tag, around, path, furniture, marked))
        self._tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        if tag in self._unseen:
            self._unseen.pop()
        elif self._tags[tag]:
            self._end_block()
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        if data.strip():
            self._end_head()
        if any(map(str.isalnum, data)):
            self._linked.add(self._link)
        self._text.append(data)


def _any_around(element: Element | None, wanted: Callable[[Element], bool], closest: str,
                known: dict[Element | None, bool]) -> bool:
    """Whether ``element`` or one that ``closest`` leads to is wanted; ``known`` keeps the answers."""
    climbed = []
    while element not in known:
        climbed.append(element)
        if wanted(element):
            known[element] = True
        else:
            element = element.around and getattr(element.around, closest)
    known.update(dict.fromkeys(climbed, known[element]))
    return known[element]


def _without_furniture(blocks: list[Block]) -> list[Block]:
    """Blocks outside marked elements, and those in marked ones that hold most of the prose."""
    prose: dict[Element | None, float] = defaultdict(float, {None: 0.0})
    parts: dict[Element | None, list[bool]] = defaultdict(list)
    for block in blocks:
        prose[block.inside.marked] += block.prose
        parts[block.inside.part].append(block.menu)
    judged, marked = set(), max(prose, key=prose.__getitem__)
    while marked:
        judged.add(marked.names)
        marked = marked.around and marked.around.marked
    menus = {part for part, links in parts.items() if len(links) > 1 and all(links) and part and part.article not in (None, part)}
    known: dict[Element | None, bool] = {None: False}
    return [b for b in blocks if b.inside.part not in menus
            and not _any_around(b.inside.marked, lambda e: e.names not in judged, "marked", known)]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one to a line; empty if there is none."""
    blocks = _without_furniture(PageBlocks(html).blocks) if html else []
    by_path: dict[tuple, list[Block]] = defaultdict(list)
    for block in blocks:
        by_path[block.inside.section, block.inside.path].append(block)
    best: dict[Element | None, float] = defaultdict(float)
    for (section, _), same in by_path.items():
        length = sum(len(b.text) for b in same) / len(same)
        marks = sum(c in PUNCTUATION for b in same for c in b.text) / len(same)
        fused = math.log1p(length) * (1 + math.log1p(marks)) * _weight(section)
        best[section] = max(best[section], fused)
    least = KEEP_SHARE * max(best.values(), default=0)
    prose = {section for section, ratio in best.items() if ratio >= least or section and section.tag in ARTICLE}
    enclosing = {section for section in prose if section and section.tag != "body"}
    named = any(section.tag in ARTICLE for section in enclosing)
    known: dict[Element | None, bool] = {None: False}
    chosen = [b.inside.section in prose or _any_around(b.inside.section, enclosing.__contains__, "section", known)
              for b in blocks]
    first, last = (chosen.index(True), len(chosen) - chosen[::-1].index(True)) if blocks else (0, 0)
    return "\n".join(b.text for i, b in enumerate(blocks)
                     if chosen[i] or not named and (first < i < last or not b.menu))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with column text, the main text of each whole html.

    A null or empty page, or one without an article, gets an empty text.  Every row is read on its
    own, repeated ones too; an existing column text is replaced.
    """
    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extracted("html"))
