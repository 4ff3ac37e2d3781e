"""Districts of addresses that the prefix rule misses or misspells."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from listing_lake.operators.recover import plain_text

# Executors get the tidying function inside the pickled task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What a part of an address that names no district starts with, and what a district may start with.
OTHER_PARTS = ("đường", "phố", "phường", "xã", "thị xã", "thị trấn", "thành phố")
DISTRICTS = ("quận", "huyện")


# Python, since Spark has no function that composes characters; distinct texts only.
@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


def _without_one(text: str) -> Column:
    """The text and all texts that lack one of its characters: two texts one edit apart share one of these."""
    return F.expr(f"array_distinct(concat(array({text}), transform(sequence(1, greatest(length({text}), 1)), "
                  f"at -> concat(left({text}, at - 1), substr({text}, at + 1)))))")


def address_match(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct raw ``location`` with the published ``district`` it names, if any.

    Case, spacing, decomposed accents, a missing prefix and one wrong, missing or
    additional character don't matter.  Of several matches the district with the most
    published listings counts, ties by name.  Names are looked up by what is left of them
    without one character, so addresses are compared with similar names only.
    """
    known = (history.where("district is not null").groupBy("district").agg(F.count("*").alias("listings"))
             .withColumn("name", _plain("district")))
    locations = raw.select("location").distinct()
    part = F.regexp_replace(F.trim("part"), f"^({'|'.join(DISTRICTS)}) ", "")
    parts = (locations.select("location", F.explode(F.split(_plain("location"), ",")).alias("part"))
             .where(~F.trim("part").rlike(f"^({'|'.join(OTHER_PARTS)}) ")).select("location", part.alias("part"))
             .where(F.length("part") <= known.select(F.max(F.length("name")) + 1).scalar()))
    found = (parts.withColumn("key", F.explode(_without_one("part")))
             .join(known.withColumn("key", F.explode(_without_one("name"))), "key")
             .where(F.levenshtein("part", "name") <= 1)
             .groupBy("location").agg(F.min(F.struct(-F.col("listings"), "district"))["district"].alias("district")))
    return locations.join(found, "location", "left")
