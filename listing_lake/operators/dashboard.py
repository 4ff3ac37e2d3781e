"""Figures that a dashboard keeps between days and updates from what is new.

Neither rereads the listings that came before: listing counts grow by the day's new
listings, and price quartiles for any range of days come from one small summary per
district and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.curate import CURATE_LISTINGS_SQL, curated_projection
from listing_lake.operators.market import PRICE_BAND_VND, PRICE_TOP_BAND, district_price_histogram, rounded_price

# Places of a daily price summary; its quantiles are off by about 0.4 % of the prices.
SUMMARY_SIZE = 1000
ROLLING_DAYS = 30
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def listing_counts(listings: DataFrame) -> DataFrame:
    """Listings per district and price band, as the dashboard's histogram has them."""
    return district_price_histogram(listings).select("district", "band", "listings")


def refreshed_counts(counts: DataFrame, new: DataFrame, days: DataFrame) -> DataFrame:
    """Listing counts at the end of every one of ``days``, from the ``counts`` before them and ``new`` listings.

    ``new`` are listings published on these days (``date``), each once.  One row per
    day, district and band that holds a listing by then: all its ``listings``, and
    the ``new_listings`` of that day.  The counts of the last day serve as ``counts``
    next time.  Rows are few: they don't grow with the number of listings.
    """
    band = F.least(F.floor(rounded_price() / F.lit(float(PRICE_BAND_VND))), F.lit(PRICE_TOP_BAND)).cast("int")
    added = new.groupBy("date", "district", band.alias("band")).agg(F.count("*").alias("added"))
    before = counts.select(F.lit("").alias("date"), "district", "band", F.col("listings").alias("added"))
    changes = added.unionByName(before)
    all_days = days.select(F.array_sort(F.collect_set("date"))).scalar()
    held = changes.groupBy("district", "band").agg(F.min("date").alias("since")).withColumn("days", all_days)
    unchanged = held.select(F.explode(F.filter("days", lambda day: day >= F.col("since"))).alias("date"), "district", "band",
                            F.lit(0).cast("long").alias("added"))
    daily = changes.unionByName(unchanged).groupBy("date", "district", "band").agg(F.sum("added").alias("new_listings"))
    so_far = Window.partitionBy("district", "band").orderBy("date")
    return (daily.withColumn("listings", F.sum("new_listings").over(so_far)).where("date <> ''")
            .select("date", "district", "band", "listings", "new_listings"))


def daily_price_summaries(raw: DataFrame) -> DataFrame:
    """One summary per district and crawl day of what listings asked that day, the lowest price of each.

    ``summary`` is a KLL sketch, whose size is bounded however many listings it covers;
    ``prices`` counts them exactly.
    """
    lowest = (curated_projection(raw).groupBy("district", "date", "url").agg(F.min(rounded_price()).alias("price")))
    return lowest.groupBy("district", "date").agg(
        F.count("*").alias("prices"), F.kll_sketch_agg_double("price", SUMMARY_SIZE).alias("summary"))


def _quartiles(merged: DataFrame) -> list:
    return [F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in QUARTILES.items()]


def price_quartiles_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Per district, the price quartiles of all days from ``first`` to ``last``, from the stored summaries alone."""
    merged = summaries.where(F.col("date").between(first, last)).groupBy("district").agg(
        F.sum("prices").alias("prices"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    return merged.select("district", "prices", *_quartiles(merged))


def rolling_price_quartiles(summaries: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per district and stored day, the price quartiles of the ``days`` that end on it, from the stored summaries alone."""
    day = F.unix_date(F.try_to_date(F.col("date")))
    window = Window.partitionBy("district").orderBy(day).rangeBetween(1 - days, 0)
    merged = summaries.select("district", "date", F.sum("prices").over(window).alias("prices"),
                              F.kll_merge_agg_double("summary", SUMMARY_SIZE).over(window).alias("summary"))
    return merged.select("district", "date", "prices", *_quartiles(merged))


# DuckDB statement of listing counts refreshed on every crawl day, used by the tests.
REFRESHED_COUNTS_SQL = f"""
WITH listings AS (
  SELECT '' AS date, district, price FROM listing_history
  UNION ALL SELECT date, district, price FROM ({CURATE_LISTINGS_SQL}) c
  WHERE NOT EXISTS (SELECT 1 FROM listing_history h WHERE h.url = c.url)
), banded AS (
  SELECT date, district, least(floor(round(price) / {PRICE_BAND_VND}.0), {PRICE_TOP_BAND})::INTEGER AS band FROM listings
)
SELECT d.date, b.district, b.band, count(*)::BIGINT AS listings, count(*) FILTER (WHERE b.date = d.date)::BIGINT AS new_listings
FROM (SELECT DISTINCT date FROM raw_listings) d JOIN banded b ON b.date <= d.date GROUP BY d.date, b.district, b.band"""
