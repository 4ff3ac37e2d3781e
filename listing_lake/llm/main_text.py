"""The main text of web pages, by classifying flat blocks of text.

A block is described by its own words and link density, those of the blocks
before and after it, and the kind of element it stands in.  A decision tree,
grown from a small labelled table, tells main text from the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listing_lake.llm import decision_tree, words
from listing_lake.llm.html_blocks import Block, blocks_of

# Labelled blocks, made up after common page layouts, page by page in order: words, share of
# them in links, where the block stands (C: chrome such as menus, adverts and comments; A: an
# article; -: neither; R and B: as - and A, and it claims rights to the page), and whether it is main text (1) or not (0).
LABELLED_PAGES = (
    # news page with an article element
    ((1, 1.0, "C", 0), (1, 1.0, "C", 0), (8, 0.0, "C", 0), (9, 0.0, "A", 1), (60, 0.0, "A", 1), (1, 0.0, "A", 1),
     (35, 0.1, "A", 1), (2, 0.0, "A", 1), (12, 0.0, "C", 0)),
    # short article between a notice and reader comments
    ((25, 0.1, "C", 0), (4, 0.0, "A", 1), (3, 0.0, "A", 1), (45, 0.0, "C", 0), (30, 0.0, "C", 0), (6, 0.3, "C", 0)),
    # article with quotes of one word and a paragraph that is a link
    ((2, 1.0, "C", 0), (6, 0.0, "A", 1), (1, 0.0, "A", 1), (7, 1.0, "A", 1), (80, 0.0, "A", 1), (18, 0.0, "C", 0)),
    # blog page without telling elements
    ((1, 1.0, "-", 0), (1, 1.0, "-", 0), (2, 1.0, "-", 0), (6, 0.0, "-", 1), (70, 0.02, "-", 1), (40, 0.0, "-", 1),
     (3, 0.0, "-", 1), (55, 0.05, "-", 1), (4, 1.0, "-", 0), (3, 1.0, "-", 0), (5, 0.4, "-", 0)),
    # a link home, a heading and paragraphs
    ((1, 1.0, "-", 0), (5, 0.0, "-", 1), (60, 0.0, "-", 1), (40, 0.0, "-", 1)),
    ((2, 1.0, "-", 0), (4, 0.0, "-", 1), (100, 0.0, "-", 1), (3, 1.0, "-", 0)),
    # plain page: a heading and paragraphs
    ((5, 0.0, "-", 1), (30, 0.0, "-", 1), (25, 0.0, "-", 1), (20, 0.0, "-", 1)),
    # long article right before menus and related links
    ((7, 0.0, "A", 1), (90, 0.0, "A", 1), (40, 0.0, "A", 1), (2, 0.0, "A", 1), (5, 1.0, "C", 0), (6, 1.0, "C", 0)),
    ((1, 1.0, "C", 0), (50, 0.0, "A", 1), (8, 0.0, "A", 1), (12, 0.0, "A", 1), (9, 1.0, "C", 0), (3, 1.0, "C", 0)),
    # link lists around one long text
    ((3, 1.0, "-", 0), (4, 1.0, "-", 0), (3, 1.0, "-", 0), (120, 0.01, "-", 1), (3, 1.0, "-", 0), (6, 0.9, "-", 0)),
    # encyclopedia: links in every paragraph
    ((1, 1.0, "-", 0), (1, 1.0, "-", 0), (2, 0.0, "-", 1), (13, 0.25, "-", 1), (40, 0.2, "-", 1), (60, 0.3, "-", 1), (26, 0.25, "-", 1),
     (2, 0.0, "-", 1), (15, 0.3, "-", 1), (35, 0.35, "-", 1), (4, 1.0, "-", 0), (9, 0.0, "R", 0)),
    # a menu in one line, a short heading, and text down to a plain footer
    ((3, 1.0, "-", 0), (2, 0.0, "-", 1), (40, 0.0, "-", 1), (70, 0.0, "-", 1), (7, 0.0, "R", 0)),
    ((6, 1.0, "-", 0), (1, 0.0, "-", 1), (25, 0.1, "-", 1), (55, 0.0, "-", 1), (12, 0.2, "R", 0), (4, 1.0, "-", 0)),
    # articles on copyright, and one that ends with such a line
    ((4, 0.0, "-", 1), (60, 0.0, "R", 1), (45, 0.05, "R", 1), (30, 0.0, "-", 1)),
    ((6, 0.0, "A", 1), (50, 0.0, "A", 1), (30, 0.0, "A", 1), (3, 0.0, "B", 1), (14, 0.0, "C", 0)),
    ((5, 0.0, "A", 1), (9, 0.0, "B", 1), (40, 0.0, "A", 1), (12, 0.0, "B", 1)),
    # front page: teasers that are links, and lines with dates
    ((2, 1.0, "-", 0), (9, 1.0, "-", 0), (3, 0.0, "-", 0), (11, 1.0, "-", 0), (3, 0.0, "-", 0), (10, 1.0, "-", 0)),
    # article set in layout elements, with a long advert and a form
    ((40, 0.0, "C", 0), (12, 0.0, "-", 1), (50, 0.0, "-", 1), (65, 0.0, "-", 1), (10, 0.0, "C", 0), (2, 1.0, "C", 0)),
)
_PLACES = {"C": (1.0, 0.0, 0.0), "A": (0.0, 1.0, 0.0), "-": (0.0, 0.0, 0.0), "R": (0.0, 0.0, 1.0),
           "B": (0.0, 1.0, 1.0)}


def _rows(page: list[tuple[float, ...]]) -> list[tuple[float, ...]]:
    """Words, link density, chrome, article and rights of each block, with the neighbours' words and link density."""
    sides = [(0.0, 0.0), *[block[:2] for block in page], (0.0, 0.0)]
    return [(*block, *sides[i], *sides[i + 2]) for i, block in enumerate(page)]


@functools.cache
def block_tree() -> decision_tree.Node:
    """The tree grown from the labelled pages."""
    rows = [row for page in LABELLED_PAGES for row in _rows([(n, links, *_PLACES[place]) for n, links, place, _ in page])]
    labels = [label == 1 for page in LABELLED_PAGES for *_, label in page]
    return decision_tree.grow(np.array(rows), np.array(labels))


def main_text(page: str | None, tree: decision_tree.Node) -> str:
    """Main text of one page: its blocks in page order, one per line."""
    blocks: list[Block] = blocks_of(page or "")
    rows = _rows([(float(b.words), b.link_density, float(b.chrome), float(b.article), float(b.rights)) for b in blocks])
    return "\n".join(block.text for block, row in zip(blocks, rows) if decision_tree.decide(tree, row))


def _extract(batches: Iterator[pa.RecordBatch], tree: decision_tree.Node) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "html"):
        texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Reads ``page_id``, ``url`` and ``html``; one row per input row.  Character
    references are decoded, white space within a block is one space, and blocks
    are joined by a line feed.  A null or empty page, or one without main text,
    gives an empty text.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        functools.partial(_extract, tree=block_tree()), "page_id long, url string, text string, n_chars long")
