"""Listing cards from one results page, with the standard library's HTML parser.

This module runs inside Spark's Python workers, one call per page, and is
shipped to them by value, so it imports nothing but the standard library and
pyarrow (for the Arrow batches Spark exchanges with it).  Markup is read
leniently: an end tag closes the most recent open element of its name (and
everything opened inside it), a stray end tag is ignored, void elements never
hold children, and an unfinished page simply ends.  Text inside ``script`` and
``style``, and comments, is not markup and not text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr "
    "basefont bgsound frame image isindex menuitem nextid spacer command".split())
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))

_ATTRIBUTE = r"""[^\s"'<>/=]+(?:="[^"]*"|='[^']*')?"""
# Text up to the next markup, and that markup if it is one of the plain kinds that every parser reads alike:
# an end tag, a start tag with quoted or empty attributes, a comment or the document type.
_PLAIN_MARKUP = re.compile(
    rf"([^<]*)<(?:/([a-zA-Z][a-zA-Z0-9]*)>|([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r]+{_ATTRIBUTE})*)[ \t\n\r]*(/?)>"
    r"|!--(?!-?>)[^-]*(?:-(?!-)[^-]*)*-->|!(?i:doctype)[^>]*>)")
_PLAIN_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:=(?:"([^"]*)"|'([^']*)'))?""")
# The content of a script or style up to its end tag.
_PLAIN_RAW_TEXT = {tag: re.compile(rf"[^<]*(?:<(?!/{tag}|!--)[^<]*)*(?=</{tag}>)", re.IGNORECASE) for tag in RAW_TEXT_ELEMENTS}


class Match:
    """An element with this tag (any tag when None) carrying all these classes."""
    __slots__ = ("tag", "classes")

    def __init__(self, tag: str | None, classes: tuple[str, ...] = ()):
        self.tag = tag
        self.classes = frozenset(classes)

    def __call__(self, element: "Element") -> bool:
        return (self.tag is None or element.tag == self.tag) and self.classes <= element.classes

    def __repr__(self) -> str:
        return f"Match({self.tag!r}, {tuple(sorted(self.classes))!r})"


class CardLayout(NamedTuple):
    """Where a results page keeps its cards and each card its fields."""
    card: Match = Match("div", ("content-item", "item"))
    title: Match = Match(None, ("ct_title",))          # first one; its first title link
    title_link: Match = Match("a")
    price: Match = Match(None, ("ct_price",))
    area: Match = Match(None, ("ct_dt",))
    dimensions: Match = Match(None, ("ct_kt",))
    direction: Match = Match(None, ("ct_direct",))
    address: Match = Match(None, ("ct_dis",))          # every address link inside it
    address_link: Match = Match("a")
    characteristics: Match = Match(None, ("characteristics",))
    road_width: Match = Match("span", ("road-width",))
    floors: Match = Match("span", ("floors",))
    bedroom: Match = Match("span", ("bedroom",))


# The listing site's layout.
LISTING_SITE = CardLayout()
# Fields read from the first element that matches: in the card, and in its characteristics.
_FIRST_ANYWHERE = frozenset(("price", "area", "dimensions", "direction"))
_FIRST_CHARACTERISTICS = frozenset(("road_width", "floors", "bedroom"))


class Element:
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict, classes: frozenset[str]):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children: list = []


def _classes(attrs: dict) -> frozenset[str]:
    return frozenset((attrs.get("class") or "").split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, frozenset())
        self.open = [self.root]

    def _element(self, tag, attrs):
        values = {}
        for key, value in attrs:
            values.setdefault(key, "" if value is None else value)
        element = Element(tag, values, _classes(values))
        self.open[-1].children.append(element)
        return element

    def handle_starttag(self, tag, attrs):
        element = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        children = self.open[-1].children
        if self.open[-1].tag in RAW_TEXT_ELEMENTS:
            return
        # a plain "<" reaches here apart from the text around it: join them again
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def read_plain_markup(self, html: str) -> int:
        """Build the tree from the start of ``html`` as far as its markup is plain; returns where that ends.

        Gives what feeding the same text gives, in a fraction of the time.
        """
        at, seen, match, opened = 0, {}, _PLAIN_MARKUP.match, self.open
        while found := match(html, at):
            data, ended, tag, written, empty = found.groups()
            end = found.end()
            if tag:
                tag = tag.lower()
                if tag in RAW_TEXT_ELEMENTS:
                    content = None if empty else _PLAIN_RAW_TEXT[tag].match(html, end)
                    if content is None:
                        break
                    end = content.end()
            if data:
                self.handle_data(unescape(data) if "&" in data else data)
            if tag:
                # a page repeats most of its tags
                if written not in seen:
                    attrs = _attributes(written)
                    seen[written] = attrs, _classes(attrs)
                element = Element(tag, *seen[written])
                opened[-1].children.append(element)
                if not empty and tag not in VOID_ELEMENTS:
                    opened.append(element)
            elif ended:
                ended = ended.lower()
                if opened[-1].tag == ended:
                    opened.pop()
                else:
                    self.handle_endtag(ended)
            at = end
        return at

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` of any kind, also kinds that the base class refuses."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def _attributes(written: str) -> dict:
    """The attributes of a plain start tag; of repeated ones the first counts."""
    values = {}
    for name, value, other in _PLAIN_ATTRIBUTE.findall(written):
        values.setdefault(name.lower(), unescape(value or other))
    return values


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html[builder.read_plain_markup(html):])
    builder.close()
    return builder.root


def descendants(element: Element):
    """Descendant elements in document order."""
    stack = list(reversed([c for c in element.children if isinstance(c, Element)]))
    while stack:
        node = stack.pop()
        yield node
        stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))


def text(element: Element | None) -> str:
    """Descendant text nodes in order, each stripped, joined with no separator."""
    if element is None:
        return ""
    parts = []
    stack = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            stripped = node.strip()
            if stripped:
                parts.append(stripped)
        elif node.tag not in RAW_TEXT_ELEMENTS:
            stack.extend(reversed(node.children))
    return "".join(parts)


def text_lengths(root: Element) -> dict[Element, int]:
    """The length of every descendant's :func:`text`, in document order, each text node counted once."""
    lengths = dict.fromkeys(descendants(root), 0)
    # children come after their parents in document order
    for element in reversed(lengths):
        if element.tag not in RAW_TEXT_ELEMENTS:
            lengths[element] = sum(len(c.strip()) if isinstance(c, str) else lengths[c] for c in element.children)
    return lengths


def _read_card(card: Element, layout: CardLayout, roles: dict[tuple, frozenset[str]]) -> dict:
    """All fields of one card in a single pass over its descendants, in document order.

    ``roles`` keeps which parts of the layout an element of a tag and classes may be, since cards repeat them.
    """
    found = dict.fromkeys(("price", "area", "dimensions", "direction", "road_width", "floors", "bedroom"))
    title_block = anchor = None
    address = []
    # (element, under characteristics, under address, under the first title block)
    stack = [(c, False, False, False) for c in reversed(card.children) if isinstance(c, Element)]
    while stack:
        node, in_char, in_addr, in_title = stack.pop()
        kind = node.tag, node.classes
        parts = roles.get(kind)
        if parts is None:
            parts = roles[kind] = frozenset(name for name, match in zip(layout._fields, layout) if match(node))
        starts_title = False
        if parts:
            for name in parts & _FIRST_ANYWHERE | (parts & _FIRST_CHARACTERISTICS if in_char else frozenset()):
                if found[name] is None:
                    found[name] = node
            if in_addr and "address_link" in parts:
                address.append(text(node))
            if in_title and anchor is None and "title_link" in parts:
                anchor = node
            starts_title = title_block is None and "title" in parts
            if starts_title:
                title_block = node
        children = [c for c in reversed(node.children) if isinstance(c, Element)]
        if children:
            flags = in_char or "characteristics" in parts, in_addr or "address" in parts, in_title or starts_title
            stack.extend((c, *flags) for c in children)
    return {
        "classes": card.attrs.get("class", ""),
        "title": text(anchor),
        "href": anchor.attrs.get("href") if anchor is not None else None,
        "price_text": text(found["price"]),
        "area_text": text(found["area"]),
        "dimensions_text": text(found["dimensions"]),
        "direction_text": text(found["direction"]),
        "location": ", ".join(address),
        "road_width": text(found["road_width"]),
        "floors": text(found["floors"]),
        "rooms": text(found["bedroom"]),
    }


def cards(html: str, layout: CardLayout = LISTING_SITE) -> list[dict]:
    """Every listing card of a page, in document order, with its raw field texts.

    ``href`` is None when the title block has no link or the link has no
    ``href``; field texts are ``""`` when their element is missing.
    """
    roles: dict[tuple, frozenset[str]] = {}
    return [_read_card(node, layout, roles) for node in descendants(parse(html)) if layout.card(node)]


CARD_FIELDS = ["classes", "title", "href", "price_text", "area_text", "dimensions_text",
               "direction_text", "location", "road_width", "floors", "rooms"]
_CARD_ARROW = pa.schema([("page_id", pa.int64()), ("crawl_date", pa.date32()),
                         ("card_pos", pa.int32())] + [(f, pa.string()) for f in CARD_FIELDS])
_STATS_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                          ("crawl_date", pa.date32()), ("cards", pa.int32()),
                          ("empty_url_cards", pa.int32()), ("html_chars", pa.int32())])


def card_batches(batches: Iterator[pa.RecordBatch],
                 layout: CardLayout = LISTING_SITE) -> Iterator[pa.RecordBatch]:
    """Arrow batches of pages (page_id, crawl_date, html) to batches of cards."""
    for batch in batches:
        out = {name: [] for name in _CARD_ARROW.names}
        for page_id, day, html in zip(batch.column("page_id").to_pylist(),
                                      batch.column("crawl_date").to_pylist(),
                                      batch.column("html").to_pylist()):
            for pos, card in enumerate(cards(html or "", layout), start=1):
                out["page_id"].append(page_id)
                out["crawl_date"].append(day)
                out["card_pos"].append(pos)
                for field in CARD_FIELDS:
                    out[field].append(card[field])
        yield pa.RecordBatch.from_pydict(out, schema=_CARD_ARROW)


def page_stat_batches(batches: Iterator[pa.RecordBatch],
                      layout: CardLayout = LISTING_SITE) -> Iterator[pa.RecordBatch]:
    """Arrow batches of pages to one row per page: cards, cards without a URL, length."""
    for batch in batches:
        found = [cards(html or "", layout) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "page_id": batch.column("page_id"),
            "url": batch.column("url"),
            "crawl_date": batch.column("crawl_date"),
            "cards": [len(c) for c in found],
            "empty_url_cards": [sum(1 for card in c if card["href"] is None) for c in found],
            "html_chars": [len(html or "") for html in batch.column("html").to_pylist()],
        }, schema=_STATS_ARROW)
