"""Listing cards extracted from stored result pages, as a Spark job.

Each page is parsed once, in a Python worker (``mapInArrow``, Arrow batches in
and out).  Pages are independent, so the job scales with the number of tasks;
they are dealt out evenly first.  Everything after parsing (label removal, URL building, the
crawl-day stamp) is plain Spark expressions.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from listing_lake.functions.text import UNICODE_WS
from listing_lake.schemas import RAW_COLUMNS
from listing_lake.sources import page_parser
from listing_lake.sources.page_parser import LISTING_SITE, CardLayout

# Executors get the parser inside the pickled task, so the package need not be
# installed on them.
cloudpickle.register_pickle_by_value(page_parser)

# The listing site's origin; card links are relative to it.
SITE_ORIGIN = "https://nhadat.example"

# Field labels (price, area, dimensions, facing direction), removed from their own field's text.
FIELD_LABELS = {"price": "Giá:", "area": "Diện tích:", "dimensions": "KT:", "direction": "Hướng:"}

CARD_SCHEMA = StructType(
    [StructField("page_id", LongType()), StructField("crawl_date", DateType()),
     StructField("card_pos", IntegerType())]
    + [StructField(f, StringType()) for f in page_parser.CARD_FIELDS])

PAGE_STATS_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()),
    StructField("crawl_date", DateType()), StructField("cards", IntegerType()),
    StructField("empty_url_cards", IntegerType()), StructField("html_chars", IntegerType())])


def spread(pages: DataFrame) -> DataFrame:
    """Spread pages over tasks before parsing, which is far slower than moving
    their HTML.  Page ids are unique, so hashing them spreads pages evenly and,
    unlike a round-robin split, needs no local sort to be retry-safe.  The number
    of tasks is given, since adaptive execution would merge them by their size."""
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(tasks, "page_id")


def extract_cards(pages: DataFrame, layout: CardLayout = LISTING_SITE) -> DataFrame:
    """One row per card: page, position and the raw texts of its fields."""
    return (spread(pages.select("page_id", "crawl_date", "html"))
            .mapInArrow(functools.partial(page_parser.card_batches, layout=layout), CARD_SCHEMA))


def page_stats(pages: DataFrame, layout: CardLayout = LISTING_SITE) -> DataFrame:
    """Per page, pages without cards included: cards found, cards without a
    usable URL, and the page's length in characters."""
    return (spread(pages.select("page_id", "url", "crawl_date", "html"))
            .mapInArrow(functools.partial(page_parser.page_stat_batches, layout=layout),
                        PAGE_STATS_SCHEMA))


def strip_label(text: Column, label: str) -> Column:
    """Remove every ``label`` and then surrounding Unicode whitespace."""
    without = F.replace(text, F.lit(label), F.lit(""))
    return F.regexp_replace(without, rf"^{UNICODE_WS}+|{UNICODE_WS}+\z", "")


def listing_url(href: Column, origin: str = SITE_ORIGIN) -> Column:
    """Origin followed directly by the link as written; ``""`` without a link."""
    return F.when(href.isNull(), F.lit("")).otherwise(F.concat(F.lit(origin), href))


def card_records(cards: DataFrame, origin: str = SITE_ORIGIN,
                 labels: dict[str, str] = FIELD_LABELS) -> DataFrame:
    """Cards as the crawler's 11-field raw record, keyed by page and position."""
    return cards.select(
        "page_id", "card_pos", "title",
        listing_url(F.col("href"), origin).alias("url"),
        *[strip_label(F.col(f"{field}_text"), labels[field]).alias(field)
          for field in ("price", "area", "dimensions", "direction")],
        "location", "floors", "rooms", "road_width",
        F.date_format("crawl_date", "yyyy-MM-dd").alias("date"))


def raw_listings_from_pages(pages: DataFrame, origin: str = SITE_ORIGIN,
                            layout: CardLayout = LISTING_SITE,
                            labels: dict[str, str] = FIELD_LABELS) -> DataFrame:
    """The raw records of every card of every page, in the raw zone's columns."""
    return card_records(extract_cards(pages, layout), origin, labels).select(*RAW_COLUMNS)


def whole_listings_from_pages(pages: DataFrame) -> DataFrame:
    """As :func:`raw_listings_from_pages`, without the last card of a page that was cut off,
    since its fields may be incomplete."""
    cut_off = pages.select("page_id", (~F.contains("html", F.lit("</html>"))).alias("cut_off"))
    records = card_records(extract_cards(pages)).join(cut_off, "page_id")
    is_last = F.col("card_pos") == F.max("card_pos").over(Window.partitionBy("page_id"))
    return records.withColumn("is_last", is_last).where("not (cut_off and is_last)").select(*RAW_COLUMNS)


# DuckDB statement of the cards of every page, used by the tests: complete
# ``div`` start tags outside scripts and comments whose class list holds both
# card classes, numbered in document order.
HTML_CARDS_SQL = r"""
WITH cleaned AS (
  SELECT page_id,
    regexp_replace(html, '(?s)<script\b.*?</script\s*>|<!--.*?-->', '', 'g') AS body
  FROM listing_pages
), found AS (
  SELECT page_id,
    list_filter(regexp_extract_all(body, '<div\s(?:[^>]*?\s)?class\s*=\s*"([^"]*)"[^>]*>', 1),
                lambda c: list_contains(regexp_split_to_array(c, '\s+'), 'content-item')
                      AND list_contains(regexp_split_to_array(c, '\s+'), 'item')) AS classes
  FROM cleaned
)
SELECT page_id, unnest(generate_series(1, len(classes)))::INTEGER AS card_pos,
       unnest(classes) AS classes
FROM found WHERE len(classes) > 0"""
