"""Cut web pages into leaf blocks: stretches of text between block-level tags."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

#: Tags that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i img ins del kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that never hold anything.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is not markup, and none of the page's text either.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in "script style title textarea noscript template iframe noframes svg math select object xmp".split()}
NOTHING, PARAGRAPH = frozenset(), frozenset({"p"})
AROUND_PARAGRAPHS = frozenset("div td th li section article aside blockquote".split())
#: Opening tags that close an open one of the same family, and what shields an outer one.
CLOSES = {
    name: (frozenset(closed.split()), frozenset(shields.split()))
    for name, closed, shields in [
        ("li", "li", "ul ol menu"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"),
        ("tr", "tr", "table"), ("td", "td th", "table tr"), ("th", "td th", "table tr"),
    ]
}
#: A tag whose quoted values may hold ">", and one that ends at the first ">".
QUOTED = re.compile(r"""</?[a-zA-Z](?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?|["'])*+>""")
NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
MARKED = re.compile(r"""\b(?:class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements nested deeper count as part of the one around them.
DEEPEST = 500


class Block(NamedTuple):
    """``marks``: tags around it and words of their attributes; ``linked``: characters in links."""

    text: str
    marks: frozenset[str]
    linked: int


def attribute_words(attributes: str) -> set[str]:
    """Lower-case words of the attributes that name a tag's role: ``class="siteNav-top"`` gives site, nav and top."""
    return {f".{w.lower()}" for m in MARKED.finditer(attributes) for w in PART.findall(m.group(0).partition("=")[2] or m.group(0))}


class Tag(NamedTuple):
    name: str
    closing: bool
    marks: frozenset[str]


@functools.lru_cache(maxsize=20_000)
def parse_tag(source: str) -> Tag:
    slash, name = NAME.match(source).groups()
    name = name.lower()
    # The attributes of html and body describe the page, not a part of it.
    marks = frozenset() if slash or name in {"html", "body", *INLINE} else frozenset({name} | attribute_words(source[len(name) + 1 :]))
    return Tag(name, bool(slash), marks)


def tags(page: str) -> Iterator[tuple[int, int, Tag | None]]:
    """Start and end of every tag; comments, declarations and raw content come as one without a ``Tag``."""
    at, endless, plain = 0, set(), False
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, None
            continue
        at = page.find(">", start) + 1
        if not at:
            return
        if page[start + 1] in "!?":
            yield start, at, None
            continue
        if not NAME.match(page, start):
            at = start + 1
            continue
        if not plain and (page.count('"', start, at) % 2 or page.count("'", start, at) % 2):
            # A quote that never ends would hide the rest of the page; quotes then no longer count.
            found = QUOTED.match(page, start)
            at, plain = (found.end(), False) if found else (at, True)
        tag = parse_tag(page[start:at])
        if tag.name in RAW and not tag.closing and tag.name not in endless:
            close = RAW[tag.name].search(page, at)
            end = page.find(">", close.end()) + 1 if close else 0
            if end:
                at = end
            else:
                # Without an end the rest is read as markup, so that no text is lost.
                endless.add(tag.name)
            yield start, at, None
        else:
            yield start, at, tag


def leaf_blocks(page: str, known: frozenset[str] | None = None) -> list[Block]:
    """The blocks of ``page`` in order, those without text left out.

    White space within a block becomes one blank; character references are decoded.
    ``known`` limits the marks kept, which bounds the memory for deeply nested pages.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    opened: Counter = Counter()
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def finish() -> None:
        text = "".join(pieces)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(linked, len(text))))
        pieces.clear()

    def leave(names: frozenset[str], shields: frozenset[str]) -> None:
        """Close the innermost open tag of ``names`` with all it holds, unless a shield is nearer."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                opened.subtract([name for name, _ in stack[i:]])
                del stack[i:]
                return
            if stack[i][0] in shields:
                return

    for start, end, tag in tags(page):
        if start > at:
            pieces.append(page[at:start])
            linked += (start - at) if in_link else 0
        at = end
        if tag is None:
            continue
        name = tag.name
        if name == "a":
            in_link = not tag.closing
        elif name == "br":
            pieces.append(" ")
        elif name not in INLINE:
            if pieces:
                finish()
            linked, in_link = 0, False
            if tag.closing:
                if opened[name]:
                    leave(frozenset([name]), NOTHING)
                continue
            if opened["p"]:
                leave(PARAGRAPH, AROUND_PARAGRAPHS)
            if name in CLOSES:
                leave(*CLOSES[name])
            if name not in VOID and len(stack) < DEEPEST:
                marks = tag.marks if known is None else tag.marks & known
                stack.append((name, stack[-1][1] | marks))
                opened[name] += 1
    pieces.append(page[at:])
    finish()
    return blocks
