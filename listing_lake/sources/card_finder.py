"""Listing cards found on results pages without being told their markup.

A card is what a results page repeats most of its text in.  Counting elements and
their text by tag and class over all pages shows which one that is, so the crawl goes
on after the site has renamed or rearranged its elements.
"""

from __future__ import annotations

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.sources.page_parser import Match, descendants, parse, text, text_lengths
from listing_lake.sources.pages import spread

# Executors get these functions inside the pickled task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements of a kind on a page, on average, from which it counts as repeated.
LEAST_REPEATS = 5
# Share of a card's elements that have a further class, from which every card must have it.
LEAST_SHARE = 0.5


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page in batch.column("html").to_pylist():
            kinds: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
            for element, chars in text_lengths(parse(page or "")).items():
                if element.classes:
                    seen = kinds[element.tag, element.classes]
                    seen[0] += 1
                    seen[1] += chars
            rows += [(tag, sorted(classes), *seen) for (tag, classes), seen in kinds.items()]
        columns = zip(*rows) if rows else ([], [], [], [])
        types = (pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                         names=["tag", "classes", "elements", "chars"])


def learn_card(pages: DataFrame) -> Match | None:
    """The tag and classes of the repeated element that holds most of the pages' text, or None if nothing is repeated."""
    kinds = (spread(pages.select("page_id", "html")).mapInArrow(_kinds, "tag string, classes array<string>, elements long, chars long")
             .groupBy("tag", "classes").agg(F.sum("elements").alias("elements"), F.sum("chars").alias("chars"), F.count("*").alias("pages"))
             .checkpoint())
    by_class = kinds.select("tag", F.explode("classes").alias("name"), "elements", "chars", "pages").groupBy("tag", "name").agg(
        F.sum("elements").alias("elements"), F.sum("chars").alias("chars"), F.sum("pages").alias("pages"))
    card = (by_class.where(F.col("elements") >= LEAST_REPEATS * F.col("pages"))
            .orderBy(F.desc("chars"), F.desc("elements"), "tag", "name").first())
    if card is None:
        return None
    # elements may lack the class or have others besides; what most cards have belongs to a card
    beside = (kinds.where((F.col("tag") == card.tag) & F.array_contains("classes", card.name))
              .select(F.explode("classes").alias("name"), "elements").groupBy("name").agg(F.sum("elements").alias("elements"))
              .where(F.col("elements") >= LEAST_SHARE * card.elements).collect())
    return Match(card.tag, tuple(row.name for row in beside))


def _cards(batches: Iterator[pa.RecordBatch], card: Match) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(page_id, position, text(element))
                for page_id, page in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist())
                for position, element in enumerate(filter(card, descendants(parse(page or ""))), 1)]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.string()))],
                                         names=["page_id", "card_pos", "text"])


def found_cards(pages: DataFrame) -> DataFrame:
    """Every card of every page: ``page_id``, ``card_pos`` from 1 in page order, and the card's ``text``."""
    card = learn_card(pages)
    schema = "page_id long, card_pos int, text string"
    if card is None:
        return pages.sparkSession.createDataFrame([], schema)
    return spread(pages.select("page_id", "html")).mapInArrow(functools.partial(_cards, card=card), schema)
