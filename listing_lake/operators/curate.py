"""From raw sightings to curated listings.

A raw row is valid when it has a URL, a readable area and a readable price
(the price may need the area).  Validity filters run before deduplication, so
an invalid sighting never hides a valid one.  Curated listings keep one row per
URL, compared verbatim: the sighting from the URL's earliest crawl day, ties
broken by the other curated columns, ascending with NULLs first, so that the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.address import (
    CITY,
    DISTRICT_PREFIXES,
    ROAD_PREFIXES,
    WARD_PREFIXES,
    address_city,
    address_district,
    address_part_sql,
    address_road,
    address_ward,
)
from listing_lake.functions.area import area_sql, parse_area
from listing_lake.functions.counts import (
    parse_floors,
    parse_road_width,
    parse_rooms,
    road_width_sql,
    whole_count_sql,
)
from listing_lake.functions.ids import listing_id, listing_ids_sql
from listing_lake.functions.price import price_amount, price_vnd, vnd_sql
from listing_lake.schemas import CURATED_COLUMNS, RAW_COLUMNS

# Curated columns that break ties between sightings of one URL on its first day
# (the city is the same for every row, so it cannot break a tie).
TIE_BREAK = ["road", "ward", "district", "area", "dimensions", "direction",
             "floors", "rooms", "road_width", "price"]

# Curated columns decided per sighting; id and city follow from the URL and the crawl.
UNKEYED_COLUMNS = [c for c in CURATED_COLUMNS if c not in ("id", "city")]


def has_url(url: Column) -> Column:
    """A listing URL is present: neither NULL nor empty.  Whitespace alone passes."""
    return url.isNotNull() & (url != "")


def filter_url(raw: DataFrame) -> DataFrame:
    """Raw rows that carry a URL; pushed down to the Parquet scan."""
    return raw.where(has_url(F.col("url")))


def filter_area(raw: DataFrame) -> DataFrame:
    """Raw rows whose area reads as m², with the parsed ``area_m2``."""
    return (raw.select(*RAW_COLUMNS, parse_area(F.col("area")).alias("area_m2"))
            .where(F.col("area_m2").isNotNull()))


def with_amount_and_area(raw: DataFrame, area_name: str = "area_m2", carry=()) -> DataFrame:
    """Raw columns plus the parsed area and price amount, each parsed once."""
    return raw.select(*carry, *RAW_COLUMNS, parse_area(F.col("area")).alias(area_name),
                      price_amount(F.col("price")).alias("__amount"))


def priced(df: DataFrame, area_name: str) -> Column:
    """The price rules over a frame from ``with_amount_and_area``."""
    return price_vnd(F.col("price"), F.col(area_name), F.col("__amount"))


def filter_price(raw: DataFrame) -> DataFrame:
    """Raw rows whose price reads as VND (using the parsed area), with ``price_vnd``."""
    parsed = with_amount_and_area(raw, "__area_m2")
    return (parsed.select(*RAW_COLUMNS, priced(parsed, "__area_m2").alias("price_vnd"))
            .where(F.col("price_vnd").isNotNull()))


def parsed_sightings(raw: DataFrame) -> DataFrame:
    """Every raw row with its parsed area and price and the first rule it fails."""
    parsed = with_amount_and_area(raw)
    with_price = parsed.select(*RAW_COLUMNS, "area_m2",
                               priced(parsed, "area_m2").alias("price_vnd"))
    reason = (F.when(~has_url(F.col("url")), F.lit("url"))
              .when(F.col("area_m2").isNull(), F.lit("area"))
              .when(F.col("price_vnd").isNull(), F.lit("price")))
    return with_price.withColumn("reason", reason)


def _curated_columns(area_m2: Column, price: Column, carry=()) -> list[Column]:
    location = F.col("location")
    return [
        *[F.col(c) for c in carry],
        listing_id(F.col("url")).alias("id"),
        F.col("url"),
        address_road(location).alias("road"),
        address_ward(location).alias("ward"),
        address_district(location).alias("district"),
        address_city(location).alias("city"),
        area_m2.alias("area"),
        F.col("dimensions"),
        F.col("direction"),
        parse_floors(F.col("floors")).alias("floors"),
        parse_rooms(F.col("rooms")).alias("rooms"),
        parse_road_width(F.col("road_width")).alias("road_width"),
        price.alias("price"),
        F.col("date"),
    ]


def curated_projection(raw: DataFrame, carry=()) -> DataFrame:
    """Every valid sighting in the 14-column curated form, repeats kept.

    Columns named in ``carry`` are passed through in front of the curated ones.
    """
    with_area = with_amount_and_area(filter_url(raw), "__area", carry)
    valid_area = with_area.where(F.col("__area").isNotNull())
    with_price = valid_area.select("*", priced(valid_area, "__area").alias("__price"))
    valid = with_price.where(F.col("__price").isNotNull())
    return valid.select(*_curated_columns(F.col("__area"), F.col("__price"), carry))


def earliest_per_url(df: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``url``: the smallest by ``order`` (NULLs first), as a whole row.

    A ``min`` over a struct is aggregated partially before the shuffle, so a URL
    seen millions of times (a pinned listing) reaches the reducer as one row per
    map task instead of all its rows.
    """
    rest = [c for c in keep if c not in order and c != "url"]
    picked = df.groupBy("url").agg(F.min(F.struct(*order, *rest)).alias("__row"))
    return picked.select(*[F.col("url") if c == "url" else F.col(f"__row.{c}") for c in keep])


def curate_listings(raw: DataFrame) -> DataFrame:
    """The whole raw zone as curated listings, one row per URL with a valid sighting."""
    return kept_sightings(curated_projection(raw).drop("id", "city"))


def kept_sightings(valid: DataFrame) -> DataFrame:
    """Curated listings out of valid sightings (``UNKEYED_COLUMNS``): the one to keep of each URL."""
    return with_key_columns(earliest_per_url(valid, ["date", *TIE_BREAK], UNKEYED_COLUMNS))


def with_key_columns(one_per_url: DataFrame) -> DataFrame:
    """Adds id and city to one row per URL, in curated column order."""
    derived = {"id": listing_id(F.col("url")).alias("id"),
               "city": address_city(F.col("url")).alias("city")}
    return one_per_url.select(*[derived.get(c, F.col(c)) for c in CURATED_COLUMNS])


def dedup_by_url(raw: DataFrame) -> DataFrame:
    """One whole raw row per URL (NULL URLs form one group), from its earliest day."""
    order = ["date"] + [c for c in RAW_COLUMNS if c not in ("url", "date")]
    return earliest_per_url(raw, order, RAW_COLUMNS)


def curate_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that curation drops, with the first validity rule each fails."""
    return (parsed_sightings(raw).where(F.col("reason").isNotNull())
            .select(*RAW_COLUMNS, "reason"))


# DuckDB statements of the same results, used by the tests.
_AREA = area_sql("area")
_PRICE = vnd_sql("price", _AREA)
_CURATED_EXPRS = f"""
    url,
    {address_part_sql('location', ROAD_PREFIXES)} AS road,
    {address_part_sql('location', WARD_PREFIXES)} AS ward,
    {address_part_sql('location', DISTRICT_PREFIXES)} AS district,
    '{CITY}' AS city,
    {_AREA} AS area,
    dimensions, direction,
    {whole_count_sql('floors')} AS floors,
    {whole_count_sql('rooms')} AS rooms,
    {road_width_sql('road_width')} AS road_width,
    {_PRICE} AS price,
    date"""

VALID_SIGHTINGS_SQL = f"""
SELECT title, {_CURATED_EXPRS} FROM raw_listings
WHERE url IS NOT NULL AND url <> '' AND {_AREA} IS NOT NULL AND {_PRICE} IS NOT NULL"""

CURATED_PROJECTION_BODY_SQL = f"""
SELECT i.id, v.* FROM (
  SELECT {_CURATED_EXPRS} FROM raw_listings
  WHERE url IS NOT NULL AND url <> '' AND {_AREA} IS NOT NULL AND {_PRICE} IS NOT NULL
) v JOIN ({listing_ids_sql("SELECT url FROM raw_listings")}) i USING (url)"""

CURATED_PROJECTION_SQL = f"""
SELECT id, url, road, ward, district, city, area, dimensions, direction, floors, rooms,
       road_width, price, date
FROM ({CURATED_PROJECTION_BODY_SQL})"""

CURATE_LISTINGS_SQL = f"""
SELECT id, url, road, ward, district, city, area, dimensions, direction, floors, rooms,
       road_width, price, date
FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY date NULLS FIRST,
    {', '.join(c + ' NULLS FIRST' for c in TIE_BREAK)}) AS rn
  FROM ({CURATED_PROJECTION_BODY_SQL})
) WHERE rn = 1"""

FILTER_URL_SQL = "SELECT * FROM raw_listings WHERE url IS NOT NULL AND url <> ''"

FILTER_AREA_SQL = f"""
SELECT *, {_AREA} AS area_m2 FROM raw_listings WHERE {_AREA} IS NOT NULL"""

FILTER_PRICE_SQL = f"""
SELECT *, {_PRICE} AS price_vnd FROM raw_listings WHERE {_PRICE} IS NOT NULL"""

_REASON = f"""CASE WHEN url IS NULL OR url = '' THEN 'url'
     WHEN {_AREA} IS NULL THEN 'area' WHEN {_PRICE} IS NULL THEN 'price' END"""

CURATE_REJECTS_SQL = f"""
SELECT * FROM (SELECT *, {_REASON} AS reason FROM raw_listings) WHERE reason IS NOT NULL"""

DEDUP_BY_URL_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY date NULLS FIRST,
    {', '.join(c + ' NULLS FIRST' for c in RAW_COLUMNS if c not in ('url', 'date'))}) AS rn
  FROM raw_listings
) WHERE rn = 1"""

DAILY_PARSE_QUALITY_SQL = f"""
SELECT date, count(*)::BIGINT AS raw_rows,
  count(*) FILTER (WHERE reason = 'url')::BIGINT AS url_rejects,
  count(*) FILTER (WHERE reason = 'area')::BIGINT AS area_rejects,
  count(*) FILTER (WHERE reason = 'price')::BIGINT AS price_rejects,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_rows,
  count(DISTINCT CASE WHEN url <> '' THEN url END)::BIGINT AS distinct_urls
FROM (SELECT *, {_REASON} AS reason FROM raw_listings)
GROUP BY date"""


def daily_parse_quality(raw: DataFrame) -> DataFrame:
    """Per crawl day: rows, rejects by first failing rule, valid rows, distinct URLs.

    Rows are first counted per day and URL (a partial aggregate, no row is
    duplicated for the distinct count), then per day.
    """
    parsed = parsed_sightings(raw)
    reason = F.col("reason")
    per_url = parsed.groupBy("date", F.when(has_url(F.col("url")), F.col("url")).alias("url")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(reason == "url", 1)).alias("url_rejects"),
        F.count(F.when(reason == "area", 1)).alias("area_rejects"),
        F.count(F.when(reason == "price", 1)).alias("price_rejects"),
        F.count(F.when(reason.isNull(), 1)).alias("valid_rows"))
    return per_url.groupBy("date").agg(
        F.sum("rows").alias("raw_rows"), F.sum("url_rejects").alias("url_rejects"),
        F.sum("area_rejects").alias("area_rejects"), F.sum("price_rejects").alias("price_rejects"),
        F.sum("valid_rows").alias("valid_rows"), F.count("url").alias("distinct_urls"))
