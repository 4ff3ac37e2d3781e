"""Crawl and parser monitoring over the raw zone.

These measures watch the crawl itself: how much arrives per day, how often the
same card repeats, which URLs dominate, which price formats appear, how often
each listing is seen, and what is on offer each day.  How listings reprice,
leave and come back is in ``lifecycle``.  All are aggregations that combine partially before
the shuffle, so the pinned listing that sits on every results page never lands
in one task as all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.area import area_sql
from listing_lake.functions.price import arm_sql, price_arm, vnd_sql
from listing_lake.functions.quantiles import (
    exact_percentiles,
    percentile_column_name,
    percentile_sql,
)
from listing_lake.operators.curate import (
    CURATED_PROJECTION_BODY_SQL,
    curated_projection,
    has_url,
    priced,
    with_amount_and_area,
)
from listing_lake.operators.market import rounded_price
from listing_lake.schemas import RAW_COLUMNS

TOP_SIGHTED = 20
# Base-2 logarithm of the distinct-URL sketch's places; 16,384 places err by 0.8 % (standard error).
DISTINCT_URLS_LOG_SIZE = 14


def price_rule_mix(raw: DataFrame) -> DataFrame:
    """Raw rows taken by each price rule (NULL: none), how many got a price, and the share."""
    parsed = with_amount_and_area(raw)
    ruled = parsed.select(price_arm(F.col("price")).alias("arm"),
                          priced(parsed, "area_m2").alias("__vnd"))
    counted = ruled.groupBy("arm").agg(F.count(F.lit(1)).alias("raw_rows"),
                                       F.count("__vnd").alias("priced_rows"))
    # the grouped result has one row per rule, so a single-partition window is tiny
    total = F.sum("raw_rows").over(Window.partitionBy(F.lit(0)))
    return counted.select("arm", "raw_rows", "priced_rows",
                          (F.col("raw_rows") / total).alias("share"))


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows, repeated rows, repeated URLs and conflicting URLs.

    Three chained aggregations, each combining partially before its shuffle:
    identical rows, then rows per day and URL (rows without a usable URL share
    one group), then days.
    """
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    url = F.when(has_url(F.col("url")), F.col("url"))
    per_url = distinct_rows.groupBy("date", url.alias("__url")).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__variants"))
    has = F.col("__url").isNotNull()
    per_day = per_url.groupBy("date").agg(
        F.sum("__rows").alias("rows"), F.sum("__variants").alias("distinct_rows"),
        F.count(F.when(has & (F.col("__rows") > 1), 1)).alias("repeated_urls"),
        F.count(F.when(has & (F.col("__variants") > 1), 1)).alias("conflicting_urls"))
    return per_day.select("date", "rows", "distinct_rows",
                          (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                          "repeated_urls", "conflicting_urls")


def url_variant_groups(raw: DataFrame) -> DataFrame:
    """URLs that differ from another only by letter case or query string.

    Letters are lower-cased one by one; the two that ``lower`` treats by context
    or turns into two characters are replaced before.

    Variants are counted per base and joined back rather than counted by a
    window: a listing linked with a different query string from every page can
    have very many variants, and a skewed join can be split where a window
    partition cannot.
    """
    per_url = (raw.where(has_url(F.col("url")))
               .groupBy("url").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("base", F.lower(F.translate(F.substring_index(F.col("url"), "?", 1), "İΣ", "iσ"))))
    shared = (per_url.groupBy("base").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") > 1))
    return per_url.join(shared, "base").select("url", "base", "variants", "rows")


def top_sighted_urls(raw: DataFrame, k: int = TOP_SIGHTED) -> DataFrame:
    """The ``k`` URLs with the most raw rows, with days seen and share of all rows."""
    total = raw.select(F.count(F.lit(1))).scalar()
    per_day = (raw.where(has_url(F.col("url")))
               .groupBy("url", "date").agg(F.count(F.lit(1)).alias("rows")))
    per_url = per_day.groupBy("url").agg(F.sum("rows").alias("rows"),
                                         F.count(F.lit(1)).alias("days_seen"))
    order = [F.col("rows").desc(), F.col("url").asc()]
    top = per_url.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "url", "rows", "days_seen", (F.col("rows") / total).alias("share"))


def daily_distinct_urls_approx(raw: DataFrame, log_size: int = DISTINCT_URLS_LOG_SIZE) -> DataFrame:
    """Per day: exact row count and an estimate of distinct URLs from a theta
    sketch, which is bounded per day and exact while the day has fewer distinct
    URLs than the sketch has places."""
    url = F.when(has_url(F.col("url")), F.col("url"))
    return raw.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(url, log_size)), F.lit(0)).alias("approx_urls"))


def listing_sightings(raw: DataFrame) -> DataFrame:
    """Per URL over valid sightings: first and last day, days seen, sightings, price range.

    One grouping: a URL's crawl days and prices are few, so their distinct values
    are gathered as sets, which combine before the shuffle.
    """
    def distinct(column: str) -> Column:
        return F.size(F.collect_set(column)).cast("long")

    return curated_projection(raw).groupBy("url").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        distinct("date").alias("days_seen"), F.count(F.lit(1)).alias("sightings"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        distinct("price").alias("price_values"))


def district_daily_inventory(raw: DataFrame) -> DataFrame:
    """Per day and district: distinct listings, sightings and exact median price."""
    valid = curated_projection(raw).select("date", "district", "url",
                                           rounded_price().alias("price"))
    inventory = exact_percentiles(
        valid, ["date", "district"], "price", [0.5],
        extra=[F.countDistinct("url").alias("listings"), F.count(F.lit(1)).alias("sightings")],
        materialize=True)
    return inventory.select("date", "district", "listings", "sightings",
                            F.col(percentile_column_name("p", 0.5)).alias("median_price"))


# DuckDB statements of the same results, used by the tests.
_AREA = area_sql("area")

PRICE_RULE_MIX_SQL = f"""
SELECT arm, count(*)::BIGINT AS raw_rows, count(vnd)::BIGINT AS priced_rows,
  count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {arm_sql('price')} AS arm, {vnd_sql('price', _AREA)} AS vnd FROM raw_listings)
GROUP BY arm"""

RAW_DUPLICATE_ROWS_SQL = f"""
WITH d AS (SELECT {', '.join(RAW_COLUMNS)}, count(*) AS n FROM raw_listings
           GROUP BY ALL),
u AS (SELECT date, url, sum(n) AS rows, count(*) AS variants FROM d
      WHERE url IS NOT NULL AND url <> '' GROUP BY date, url)
SELECT p.date, p.rows, p.distinct_rows, (p.rows - p.distinct_rows)::BIGINT AS repeated_rows,
  coalesce(q.repeated_urls, 0)::BIGINT AS repeated_urls,
  coalesce(q.conflicting_urls, 0)::BIGINT AS conflicting_urls
FROM (SELECT date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows FROM d GROUP BY date) p
LEFT JOIN (SELECT date, count(*) FILTER (WHERE rows > 1) AS repeated_urls,
                  count(*) FILTER (WHERE variants > 1) AS conflicting_urls
           FROM u GROUP BY date) q ON p.date IS NOT DISTINCT FROM q.date"""

URL_VARIANT_GROUPS_SQL = """
SELECT url, base, variants, rows FROM (
  SELECT url, base, rows, count(*) OVER (PARTITION BY base)::BIGINT AS variants FROM (
    SELECT url, lower(split_part(url, '?', 1)) AS base, count(*)::BIGINT AS rows
    FROM raw_listings WHERE url IS NOT NULL AND url <> '' GROUP BY url))
WHERE variants > 1"""

TOP_SIGHTED_URLS_SQL = f"""
SELECT (row_number() OVER (ORDER BY rows DESC, url ASC))::INTEGER AS rank, url, rows, days_seen,
  rows / (SELECT count(*) FROM raw_listings) AS share
FROM (SELECT url, count(*)::BIGINT AS rows, count(DISTINCT date)::BIGINT AS days_seen
      FROM raw_listings WHERE url IS NOT NULL AND url <> '' GROUP BY url)
ORDER BY rows DESC, url ASC LIMIT {TOP_SIGHTED}"""

DAILY_DISTINCT_URLS_APPROX_SQL = """
SELECT date, count(*)::BIGINT AS rows,
  count(DISTINCT CASE WHEN url <> '' THEN url END)::BIGINT AS approx_urls
FROM raw_listings GROUP BY date"""

LISTING_SIGHTINGS_SQL = f"""
SELECT url, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT date)::BIGINT AS days_seen, count(*)::BIGINT AS sightings,
  min(price) AS min_price, max(price) AS max_price, count(DISTINCT price)::BIGINT AS price_values
FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY url"""

DISTRICT_DAILY_INVENTORY_SQL = f"""
SELECT date, district, count(DISTINCT url)::BIGINT AS listings, count(*)::BIGINT AS sightings,
  {percentile_sql("round(price)", 0.5)} AS median_price
FROM ({CURATED_PROJECTION_BODY_SQL}) GROUP BY date, district"""
