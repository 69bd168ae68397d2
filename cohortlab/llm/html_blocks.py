"""Leaf text blocks of web pages with the tags and names above them."""

from __future__ import annotations

import re
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td textarea tfoot th thead title tr ul".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("script style noscript template svg iframe object canvas".split())
#: Tags that end an open tag of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BlockReader(HTMLParser):
    """Collects ``(path, text, linked)`` per block: its open tags, the text with
    single spaces, and how many of its characters are links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                path = tuple(name for _, names in self.open for name in names)
                self.blocks.append((path, text, self.linked))
            self.parts, self.linked = [], 0

    def close_to(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                for name, _ in self.open[depth:]:
                    self.links -= name == "a"
                    self.unseen -= name in UNSEEN_TAGS
                del self.open[depth:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if any(name == "p" for name, _ in self.open):
                self.close_to("p")  # a block ends an open paragraph
            if self.open and self.open[-1][0] == tag and tag in SELF_CLOSING:
                self.open.pop()
        elif tag == "br":
            self.parts.append(" ")
        if tag not in EMPTY_TAGS:
            names = [f"<{tag}>"]
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names += sorted({part.lower() for part in NAME_PART.findall(value)})
            self.open.append((tag, tuple(names)))
            self.links += tag == "a"
            self.unseen += tag in UNSEEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
