"""Web pages as trees of block elements, with the text in page order.

Inline elements (links, emphasis and the like) count as text of the block around them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Parts of formulas, which stand within a sentence, and their source text, which isn't shown.
FORMULA = frozenset("math merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
FORMULA_SOURCE = frozenset(("annotation", "annotation-xml"))
INLINE = FORMULA | FORMULA_SOURCE | frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as such.
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: Elements that may stand in the head. Any other ends it, as pages may leave its end out.
HEAD = frozenset("title base link meta style script noscript template".split())
#: Elements that end an open element of the same group, which pages often leave unclosed.
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Where the search for an unclosed element stops.
SCOPES = frozenset("ul ol dl table article section main aside nav header footer form body".split())
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A block element: its parent's number, tag, and the words of its class, id and role."""

    parent: int
    tag: str
    words: frozenset[str] = frozenset()
    attributes: frozenset[str] = frozenset()
    hidden: bool = False
    text_length: int = 0
    link_length: int = 0


@dataclass
class Page:
    """`blocks` in page order, parents first. The first is the page itself, and stands for `html` and `body`, which pages may leave out. `text` holds (number of the block, run of text) in page order."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "#page")])
    text: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open = [0]
        #: How many elements are open by tag, so that only those that are there are searched for.
        self.counts: Counter[str] = Counter()
        self.links = 0
        self.unseen = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            self.unseen += tag in FORMULA_SOURCE
            if tag == "br":
                self.handle_data(" ")
            return
        blocks = self.page.blocks
        if tag in ("html", "body"):
            self._close({"head"})
            blocks[0].attributes |= {name for name, _ in attrs}
            return
        # A paragraph ends where the next block starts.
        self.unseen = 0
        self._close({"p"} | ENDS_ITSELF.get(tag, set()) | (set() if tag in HEAD else {"head"}))
        self.links = 0
        given = dict(attrs)
        words = WORD.findall(" ".join(given.get(name) or "" for name in ("class", "id", "role")).lower())
        parent = self.open[-1]
        blocks.append(Block(parent, tag, frozenset(words), frozenset(given), blocks[parent].hidden or tag in HIDDEN))
        if tag not in EMPTY:
            self.open.append(len(blocks) - 1)
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tags: set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.page.blocks[self.open[depth]].tag
            if tag in tags:
                self._leave(depth)
                return
            if tag in SCOPES:
                return

    def _leave(self, depth: int) -> None:
        self.counts.subtract(self.page.blocks[i].tag for i in self.open[depth:])
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
            self.unseen = max(self.unseen - (tag in FORMULA_SOURCE), 0)
            return
        if not self.counts[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.page.blocks[self.open[depth]].tag == tag:
                self._leave(depth)
                self.links = 0
                return

    def handle_data(self, data: str) -> None:
        if self.page.blocks[self.open[-1]].tag == "head" and data.strip():
            self._close({"head"})
        block = self.page.blocks[self.open[-1]]
        if not block.hidden and not self.unseen:
            self.page.text.append((self.open[-1], data))
            length = len("".join(data.split()))
            block.text_length += length
            block.link_length += length if self.links else 0


def read_page(html: str) -> Page:
    """Parse a page; broken mark-up is read as far as it makes sense."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.page
