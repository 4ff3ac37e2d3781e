"""Cut a page into flat blocks of text, with what is known about each."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr br""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no part of an article's text.
CHROME = frozenset("""aside nav footer form fieldset button select menu dialog noscript template svg iframe object canvas
audio video map""".split())
# Words in a class, id or role that mark such parts.
CHROME_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promoted comment comments
respond discussion disqus cookie cookies consent gdpr notice notices alert menu nav navbar navigation breadcrumb breadcrumbs
sidebar widget widgets related recommended share sharing social newsletter subscribe signup login search popup modal
footer copyright toolbar pagination pager masthead contentinfo complementary""".split())
# Beginnings of such words, for names written as one: commentlist, footerbox.
CHROME_STEMS = re.compile("comment(?!ary)|advert|sponsor|cookie|newsletter|footer|sidebar")
MAIN = frozenset(("article", "main"))
# Elements that hold a line or paragraph of text; only a whole name marks these, not a part of one.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# Elements that end by themselves where the next of the same kind begins.
_REPEATED = frozenset("p li dt dd tr td th option".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|xmp)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_PARTS = re.compile(r"[-_]+|(?<=[a-z0-9])(?=[A-Z])")
_RIGHTS = re.compile(r"©|\(c\) *\d{4}|copyright +\d{4}|all rights reserved", re.IGNORECASE)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


class Block(NamedTuple):
    """One block's text, its words, the share of them in links, where it stands:
    in chrome (menus, adverts, comments and the like), in an article; and whether
    it claims rights to the page."""

    text: str
    words: int
    link_density: float
    chrome: bool
    article: bool
    rights: bool


def _marks_chrome(tag: str, attributes: str, article: bool) -> bool:
    if tag in CHROME or tag == "header" and not article:
        return True
    if "=" not in attributes and "hidden" not in attributes or tag in ("html", "body", *MAIN):
        return False
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            # "ad-box" is an advert, "with-sidebar" a page layout, "share-price" a kind of paragraph
            parts = [name.lower()] if tag in TEXT else _PARTS.sub(" ", name).lower().split()
            if ((not CHROME_WORDS.isdisjoint(parts) or any(map(CHROME_STEMS.match, parts)))
                    and not {"with", "has", "no", "content", "main", "article"} & set(parts)):
                return True
    return bool(_HIDDEN.search(attributes))


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in page order.  Markup is read leniently: elements may
    be left open, and a page may end anywhere.  White space within a block,
    line breaks included, is one space; blocks without a word are left out."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    chrome = article = False
    stack: list[tuple[str, bool, bool]] = []
    links = at = 0

    def close() -> None:
        found = html.unescape("".join(pieces)).split()
        if found:
            within = len(html.unescape(" ".join(linked)).split())
            line = " ".join(found)
            blocks.append(Block(line, len(found), min(1.0, within / len(found)), chrome, article, bool(_RIGHTS.search(line))))
        pieces.clear(), linked.clear()

    def text(part: str) -> None:
        if part:
            pieces.append(part)
            if links:
                linked.append(part)

    for markup in _MARKUP.finditer(page):
        text(page[at:markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append("\n")
        if tag not in INLINE:
            close()
        if markup["end"]:
            if tag == "a":
                links = 0
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                if tag in INLINE:
                    close()
                _, chrome, article = stack[depth]
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if tag == "a":
            links = 1
        if stack and tag not in INLINE and (stack[-1][0] == "p" or tag in _REPEATED and stack[-1][0] == tag):
            _, chrome, article = stack.pop()
        marks = not chrome and _marks_chrome(tag, markup["attributes"], article)
        if tag not in INLINE or marks:
            if marks and tag in INLINE:
                close()
            stack.append((tag, chrome, article))
            chrome, article = chrome or marks, article or tag in MAIN
    text(page[at:])
    close()
    return blocks
