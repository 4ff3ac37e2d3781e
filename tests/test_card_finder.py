"""Cards found without a layout, against the cards that the known layout finds."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listing_lake.schemas import PAGE_SCHEMA
from listing_lake.sources.card_finder import found_cards
from listing_lake.sources.page_parser import LISTING_SITE, descendants, parse, text


def renamed(html):
    """The page with every class under another name."""
    return re.sub(r'class="([^"]*)"', lambda found: 'class="' + re.sub(r"\S+", lambda name: f"z{name[0][::-1]}", found[1]) + '"', html)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_known_cards_are_found(spark, data_root, folder):
    pages = spark.read.schema(PAGE_SCHEMA).parquet(f"{data_root}/{folder}/listing_pages.parquet")
    found = Counter((r.page_id, r.text) for r in found_cards(pages).collect())
    known = Counter((r.page_id, text(card)) for r in pages.collect() for card in descendants(parse(r.html)) if LISTING_SITE.card(card))
    both = (found & known).total()
    assert both >= 0.95 * known.total() and both >= 0.95 * found.total()
    other = pages.select("page_id", F.udf(renamed)("html").alias("html"))
    assert Counter((r.page_id, r.text) for r in found_cards(other).collect()) == found


def test_pages_without_cards(spark):
    pages = spark.createDataFrame([(1, "<p class=a>Try again later"), (2, ""), (3, None), (4, "<div class='x'><![if")], "page_id long, html string")
    assert found_cards(pages).count() == found_cards(pages.limit(0)).count() == 0
