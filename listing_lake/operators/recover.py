"""Listings lost only to the spelling of their price or area.

Quarantined rows are read again after tidying both texts: full-width and
decomposed characters, capitals, spacing, thousands dots and a spelling variant
of the unit no longer stand in the way.  What is still unreadable stays in
quarantine.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from listing_lake.functions.price import THOUSAND
from listing_lake.operators.curate import curate_listings, has_url, priced, with_amount_and_area
from listing_lake.operators.merge import new_listings, valid_urls
from listing_lake.schemas import RAW_COLUMNS

# Executors get the tidying functions inside the pickled task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Another spelling of the unit for thousands.
THOUSAND_VARIANT = "nghìn"


def plain_text(text: str) -> str:
    """Compatibility-composed, lower-case text with single spaces."""
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


def tidy_area(text: str) -> str:
    """``45,5 m²`` becomes ``45.5 m2``."""
    return plain_text(text).replace(",", ".")


def tidy_price(text: str) -> str:
    """``1.200,5 Tỷ`` becomes ``1200,5 tỷ``: with a decimal comma, dots part thousands."""
    plain = plain_text(text).replace(THOUSAND_VARIANT, THOUSAND)
    rest = plain.lstrip("0123456789.,")
    amount = plain[:len(plain) - len(rest)]
    return (amount.replace(".", "") if "." in amount and "," in amount else amount) + rest


# Python, since Spark has no function that composes characters; rejected rows only.
@F.pandas_udf(StringType())
def _tidy_areas(texts: pd.Series) -> pd.Series:
    return texts.map(tidy_area, na_action="ignore")


@F.pandas_udf(StringType())
def _tidy_prices(texts: pd.Series) -> pd.Series:
    return texts.map(tidy_price, na_action="ignore")


def reread_rejects(rejects: DataFrame) -> DataFrame:
    """Rejected rows with tidied ``price`` and ``area``, whether they are now
    ``readable``, and the texts as crawled in ``price_before`` and ``area_before``.

    ``rejects`` has the raw columns and ``reason``.  Rows without a URL can't be
    helped by tidying and are never readable.
    """
    plain = (rejects.withColumnsRenamed({"price": "price_before", "area": "area_before"})
             .withColumn("price", _tidy_prices("price_before"))
             .withColumn("area", _tidy_areas("area_before")))
    parsed = with_amount_and_area(plain, carry=["price_before", "area_before", "reason"])
    readable = has_url(F.col("url")) & F.col("area_m2").isNotNull() & priced(parsed, "area_m2").isNotNull()
    return parsed.withColumn("readable", F.coalesce(readable, F.lit(False))).drop("area_m2", "__amount")


def recovered_listings(reread: DataFrame, raw: DataFrame, history: DataFrame) -> DataFrame:
    """Curated listings out of the readable rows of :func:`reread_rejects`, for
    URLs that have neither a valid sighting in ``raw`` nor a published row."""
    found = curate_listings(reread.where("readable").select(*RAW_COLUMNS))
    return new_listings(new_listings(found, valid_urls(raw)), history)


def still_rejected(reread: DataFrame) -> DataFrame:
    """The rows that stay in quarantine, as they were."""
    before = {"price": F.col("price_before").alias("price"), "area": F.col("area_before").alias("area")}
    return reread.where(~F.col("readable")).select(*[before.get(c, F.col(c)) for c in RAW_COLUMNS], "reason")
