"""Listings over time: what price was known on a day, and how long listings stay.

A listing has one row per day at most before any window, and districts one row
per number of days, so windows stay small however often a listing is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.curate import (
    CURATE_LISTINGS_SQL,
    CURATED_PROJECTION_BODY_SQL,
    filter_url,
    parsed_sightings,
)
from listing_lake.operators.lifecycle import EXIT_AFTER_DAYS, lifespans


def price_as_of(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Every listing on every day it was crawled, with the asking price last known by then.

    Prices are known from the published listings and from valid sightings; the
    lowest of a day counts.  A day whose own price is negotiable or unreadable
    takes the latest price before it (``price_date``), or NULL if there is none.
    Crawled days and prices are put in order together and the last price is
    carried forward, so no pairs of the two are formed.
    """
    seen = parsed_sightings(filter_url(raw)).select(
        "url", "date", F.when(F.col("reason").isNull(), F.col("price_vnd")).alias("price"), F.lit(True).alias("crawled"))
    published = history.select("url", "date", "price", F.lit(False).alias("crawled"))
    days = seen.unionByName(published).groupBy("url", "date").agg(F.min("price").alias("price"), F.max("crawled").alias("crawled"))
    known = F.when(F.col("price").isNotNull(), F.struct("price", F.col("date").alias("price_date")))
    so_far = Window.partitionBy("url").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("known", F.last(known, ignorenulls=True).over(so_far)).where("crawled")
            .select("url", "date", "known.price", "known.price_date"))


def sale_survival(raw: DataFrame, gone_after: int = EXIT_AFTER_DAYS) -> DataFrame:
    """Per district, the share of listings still on the market after each number of days.

    A listing is gone when it has not been seen for more than ``gone_after`` days
    before the latest crawl day.  One that is still there counts as at risk up to
    the days it has been seen, and not as a sale (the Kaplan-Meier estimate), so
    recent listings don't make homes seem to sell faster than they do.  One row
    per district and number of days after which a listing went.
    """
    latest = raw.select(F.max("date")).scalar()
    last = F.try_to_date(F.col("last_date"))
    counted = (lifespans(raw).select("district", F.datediff(last, F.try_to_date(F.col("first_date"))).alias("days"),
                                     (F.datediff(F.try_to_date(latest), last) > gone_after).alias("gone"))
               .groupBy("district", "days").agg(F.count("*").alias("listings"), F.count_if("gone").alias("gone")))
    by_days = Window.partitionBy("district").orderBy("days")
    at_risk = F.sum("listings").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (counted.withColumn("at_risk", at_risk).where("gone > 0")
            .select("district", "days", "at_risk", "gone",
                    F.product(1 - F.col("gone") / F.col("at_risk")).over(by_days).alias("survival")))


# DuckDB statements of the same results, used by the tests.
PRICE_AS_OF_SQL = f"""
WITH known AS (
  SELECT url, date, min(price) AS price FROM (
    SELECT url, date, price FROM listing_history
    UNION ALL SELECT url, date, price FROM ({CURATED_PROJECTION_BODY_SQL})) GROUP BY url, date
), days AS (SELECT DISTINCT url, date FROM raw_listings WHERE url <> '')
SELECT d.url, d.date, k.price, k.date AS price_date
FROM days d LEFT JOIN known k ON k.url = d.url AND k.date <= d.date
QUALIFY row_number() OVER (PARTITION BY d.url, d.date ORDER BY k.date DESC) = 1"""

SALE_SURVIVAL_SQL = f"""
WITH spans AS (
  SELECT k.district, (l.last_date::DATE - k.date::DATE)::INTEGER AS days,
    (SELECT max(date) FROM raw_listings)::DATE - l.last_date::DATE > {EXIT_AFTER_DAYS} AS gone
  FROM ({CURATE_LISTINGS_SQL}) k
  JOIN (SELECT url, max(date) AS last_date FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY url) l USING (url)
), rows AS (
  SELECT g.district, g.days, count(*) AS at_risk, count(*) FILTER (WHERE s.gone AND s.days = g.days) AS gone
  FROM (SELECT DISTINCT district, days FROM spans WHERE gone) g
  JOIN spans s ON s.district IS NOT DISTINCT FROM g.district AND s.days >= g.days
  GROUP BY g.district, g.days)
SELECT district, days, at_risk, gone,
  product(1 - gone / at_risk) OVER (PARTITION BY district ORDER BY days) AS survival
FROM rows"""
