"""Text blocks of an HTML page, with the names of the elements around them."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that don't end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr img
    math maction menclose merror mfenced mfrac mglyph mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot
    mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr mlabeledtr munder munderover none semantics
    annotation annotation-xml""".split())
SPACE = frozenset("br mspace mtd".split())  # these part the words around them
# Elements without text of a page (annotations repeat a formula in another notation, unseen), and those
# that have no end tag.
HIDDEN = frozenset("""head script style template noscript iframe object svg select textarea button title annotation
    annotation-xml""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag is often left out; they enclose no others of their kind.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())

# Elements that begin a block of text and never stand in a button or the like.
BLOCKS = frozenset("""address article aside blockquote body dd dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr li main nav ol p pre section table ul""".split())
# What a head may hold; any other element begins the page, also where neither </head> nor <body> is written.
HEAD = frozenset("title meta link base script style noscript template".split())
# Hidden elements that can't enclose blocks: one that follows shows that the end tag was left out.
FLAT = frozenset("head title svg select button textarea annotation annotation-xml".split())

_NAME = re.compile(r"[a-z]+")
_BESIDE = re.compile(r"\b(has|with|without|no)-[\w-]+")  # classes that tell what stands beside the text


class Block(NamedTuple):
    path: tuple[str, ...]  # distinct names of the enclosing elements: tag, class and id words, outermost first
    text: str
    linked: float  # share of the characters inside links


class _Open(NamedTuple):
    """An element that hasn't ended."""

    tag: str
    path: tuple[str, ...]  # distinct names of it and those around it; shared, where it adds none
    hidden: bool


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Open("", (), False)]
        self._hidden_from = 0  # the outermost hidden element, while inside one
        self._links = 0
        self._text: list[str] = []
        self._linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(self._open[-1].path, text, min(1.0, self._linked / len(text))))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag, attributes):
        inside = self._open[-1]
        if inside.hidden:
            outer = self._open[self._hidden_from].tag
            if outer == "head" and inside.tag in FLAT and tag not in HEAD or outer in FLAT - {"head"} and tag in BLOCKS:
                del self._open[self._hidden_from :]
                inside = self._open[-1]
        if tag in SPACE:
            self._text.append(" ")
        if tag == "a":
            self._links += 1
        if tag in HIDDEN:
            if tag not in INLINE:
                self.end_block()
            if not inside.hidden:
                self._hidden_from = len(self._open)
            self._open.append(_Open(tag, inside.path, True))
            return
        if tag in INLINE:
            return
        self.end_block()
        if tag in EMPTY or tag in ("html", "body"):
            return
        if tag in LOOSE and inside.tag in LOOSE:
            self._open.pop()
            inside = self._open[-1]
        named = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role")).lower()
        own = "div" if tag == "header" and not {"article", "main"}.isdisjoint(inside.path) else tag  # an article's own header
        new = [n for n in dict.fromkeys([own, *_NAME.findall(_BESIDE.sub(" ", named))]) if n not in inside.path]
        self._open.append(_Open(tag, (*inside.path, *new) if new else inside.path, inside.hidden))

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in INLINE and tag not in HIDDEN:
            return
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                break

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._text.append(data)
            if self._links:
                self._linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page, in order. White space is collapsed, character references are
    decoded; scripts, styles, comments and the head have none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
