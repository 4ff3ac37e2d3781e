"""Listings that advertise the same home under different URLs and reworded headlines."""

from __future__ import annotations

import math
import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from listing_lake.operators.components import connected_components
from listing_lake.operators.curate import TIE_BREAK, curated_projection
from listing_lake.operators.market import rounded_price

# Executors get these functions inside the pickled task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The lower price in percent of the higher one, and the words of the shorter title that the other must have.
LEAST_PRICE_PERCENT = LEAST_WORDS_PERCENT = 90
PLACE = ["district", "ward", "area"]
# Width of a band of prices, as a logarithm: prices that are alike lie in the same band or the next,
# also after rounding.
BAND = -1.001 * math.log(LEAST_PRICE_PERCENT / 100)
# Adverts at a place from which they are looked up by word instead of all being compared.
CROWDED = 5000
_WORD = re.compile(r"[^\W_]+")


def title_words(title: str) -> list[str]:
    """The distinct words of a title: runs of letters and digits, in one case and composed."""
    return sorted(set(_WORD.findall(unicodedata.normalize("NFKC", title).lower())))


# Python, since Spark has no function that composes characters; one title per listing.
@F.pandas_udf(ArrayType(StringType()))
def _words(titles: pd.Series) -> pd.Series:
    return titles.map(title_words, na_action="ignore")


def _alike(price: str, words: str, other_price: str, other_words: str) -> Column:
    """Whether two adverts at one place have prices and titles that are alike."""
    fewer = F.least(F.size(words), F.size(other_words))
    return ((100 * F.least(price, other_price) >= LEAST_PRICE_PERCENT * F.greatest(price, other_price))
            & (100 * F.size(F.array_intersect(words, other_words)) >= LEAST_WORDS_PERCENT * fewer))


def _as_other(homes: DataFrame, *columns: str) -> DataFrame:
    return homes.select(*PLACE, "band", *columns, *[F.col(c).alias(f"other_{c}") for c in ("home", "price", "words")])


def _links(homes: DataFrame, crowded_from: int = CROWDED) -> DataFrame:
    """Pairs of adverts whose titles and prices are alike.

    Each advert is sent once with its words, and once more for each of two bands of prices, and
    compared with the dearer ones there.  Where a place is crowded, words narrow the search down.
    """
    homes = homes.withColumn("band", F.floor(F.log(F.greatest(F.col("price"), F.lit(1.0))) / BAND).cast("long"))
    # few, since each stands for thousands of adverts
    crowded = F.broadcast(homes.groupBy(*PLACE).count().where(F.col("count") >= crowded_from).select(*PLACE))
    sparse = homes.join(crowded, PLACE, "left_anti")
    cheaper = sparse.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    pairs = (cheaper.join(_as_other(sparse), [*PLACE, "band"])
             .where((F.struct("price", "home") < F.struct("other_price", "other_home")) & _alike("price", "words", "other_price", "other_words")))
    return pairs.select(F.col("home").alias("a"), F.col("other_home").alias("b")).unionAll(
        _links_by_word(homes.join(crowded, PLACE, "left_semi")))


def _links_by_word(homes: DataFrame) -> DataFrame:
    """As :func:`_links`, for places with many adverts.

    Of a title's words, in order of their rarity at the place, so few may be missing in the
    other that one of its first words must be there.  Each advert thus looks up others by one
    or two rare words, within the same place and a band of prices, and pairs are formed of these only.
    """
    word = F.explode("words").alias("word")
    rare = homes.select(*PLACE, word).groupBy(*PLACE, "word").agg(F.count("*").alias("uses"))
    by_word = homes.select(*PLACE, "band", "home", "price", "words", word)
    ranked = (by_word.join(rare, [*PLACE, "word"])
              .withColumn("rank", F.row_number().over(Window.partitionBy("home").orderBy("uses", "word"))))
    needed = F.ceil(F.size("words") * LEAST_WORDS_PERCENT / 100)
    shorter = (ranked.where(F.col("rank") <= F.size("words") - needed + 1).drop("rank", "uses")
               .withColumn("band", F.explode(F.array(*[F.col("band") + step for step in (-1, 0, 1)]))))
    return (shorter.join(_as_other(by_word, "word"), [*PLACE, "word", "band"])
            .where((F.col("home") != F.col("other_home")) & (F.size("words") <= F.size("other_words"))
                   & _alike("price", "words", "other_price", "other_words"))
            .select(F.col("home").alias("a"), F.col("other_home").alias("b")))


def same_home_groups(raw: DataFrame) -> DataFrame:
    """Groups of listings for one home: ``url``, the group's smallest ``group_url`` and its number of ``listings``.

    Two listings are linked if district, ward and area are equal, the lower price is at least
    90 % of the higher, and 90 % of the distinct words of the title with fewer words are in the
    other.  Groups hold everything that links connect; listings without one are left out.
    Listings with the same words and price count as one advert while links are sought.
    """
    kept = (curated_projection(raw, ("title",)).where("url is not null")
            .groupBy("url").agg(F.min(F.struct("date", *TIE_BREAK, "title")).alias("kept")).select("url", "kept.*"))
    listings = (kept.where("district is not null and ward is not null")
                .select("url", *PLACE, rounded_price().alias("price"), _words("title").alias("words")).where("size(words) > 0"))
    advert = [*PLACE, "price", "words"]
    # an advert is known by its smallest URL
    members = listings.withColumn("home", F.min("url").over(Window.partitionBy(*advert))).checkpoint()
    homes = members.where("url = home").drop("url")
    groups = connected_components(_links(homes)).withColumnsRenamed({"vertex": "home", "component": "group_url"})
    grouped = members.join(groups, "home", "left").select("url", F.coalesce("group_url", "home").alias("group_url"))
    sizes = grouped.groupBy("group_url").agg(F.count("*").alias("listings")).where("listings > 1")
    return grouped.join(sizes, "group_url").select("url", "group_url", "listings")
