"""Parser outputs per distinct raw value.

Each parser is applied once per distinct input text rather than once per row:
raw rows repeat heavily (a listing recurs every day), and the distinct values
are collected by a partial aggregate before anything is parsed.  These tables
document exactly what each parser makes of every text the crawl has produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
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
from listing_lake.functions.price import (
    TOTAL_FACTORS,
    amount_sql,
    arm_sql,
    price_amount,
    price_arm,
    price_vnd,
    vnd_sql,
)


def _distinct(raw: DataFrame, *cols: str) -> DataFrame:
    return raw.select(*cols).distinct()


def parse_area_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "area").select(F.col("area").alias("area_text"),
                                         parse_area(F.col("area")).alias("area_m2"))


def parse_floors_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "floors").select(F.col("floors").alias("floors_text"),
                                           parse_floors(F.col("floors")).alias("floors"))


def parse_rooms_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "rooms").select(F.col("rooms").alias("rooms_text"),
                                          parse_rooms(F.col("rooms")).alias("rooms"))


def parse_road_width_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "road_width").select(
        F.col("road_width").alias("road_width_text"),
        parse_road_width(F.col("road_width")).alias("road_width"))


def address_road_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "location").select("location",
                                             address_road(F.col("location")).alias("road"))


def address_ward_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "location").select("location",
                                             address_ward(F.col("location")).alias("ward"))


def address_district_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "location").select(
        "location", address_district(F.col("location")).alias("district"))


def address_city_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "location").select("location",
                                             address_city(F.col("location")).alias("city"))


def listing_id_values(raw: DataFrame) -> DataFrame:
    urls = _distinct(raw.where(F.col("url").isNotNull()), "url")
    return urls.select("url", listing_id(F.col("url")).alias("id"))


def price_amount_values(raw: DataFrame) -> DataFrame:
    return _distinct(raw, "price").select(F.col("price").alias("price_text"),
                                          price_amount(F.col("price")).alias("amount"))


def parse_price_values(raw: DataFrame) -> DataFrame:
    pairs = _distinct(raw, "price", "area").select(
        "price", "area", price_amount(F.col("price")).alias("__amount"),
        parse_area(F.col("area")).alias("__area_m2"))
    return pairs.select(F.col("price").alias("price_text"), F.col("area").alias("area_text"),
                        price_arm(F.col("price")).alias("arm"),
                        price_vnd(F.col("price"), F.col("__area_m2"), F.col("__amount"))
                        .alias("price_vnd"))


def price_total_values(raw: DataFrame, arm: str) -> DataFrame:
    """Distinct price texts that the total-price rule ``arm`` takes first."""
    factor = TOTAL_FACTORS[arm]
    texts = _distinct(raw, "price").where(price_arm(F.col("price")) == arm)
    amount = price_amount(F.col("price"))
    return texts.select(F.col("price").alias("price_text"), amount.alias("amount"),
                        (amount * F.lit(factor)).alias("price_vnd"))


def price_unit_values(raw: DataFrame, arm: str) -> DataFrame:
    """Distinct (price, area) pairs whose price the per-m² rule ``arm`` takes first."""
    pairs = (_distinct(raw, "price", "area").where(price_arm(F.col("price")) == arm)
             .select("price", "area", price_amount(F.col("price")).alias("amount"),
                     parse_area(F.col("area")).alias("area_m2")))
    return pairs.select(F.col("price").alias("price_text"), F.col("area").alias("area_text"),
                        "amount", "area_m2",
                        price_vnd(F.col("price"), F.col("area_m2"), F.col("amount"))
                        .alias("price_vnd"))


# DuckDB statements of the same results, used by the tests.
PARSE_AREA_SQL = f"SELECT area AS area_text, {area_sql('area')} AS area_m2 FROM (SELECT DISTINCT area FROM raw_listings)"
PARSE_FLOORS_SQL = f"SELECT floors AS floors_text, {whole_count_sql('floors')} AS floors FROM (SELECT DISTINCT floors FROM raw_listings)"
PARSE_ROOMS_SQL = f"SELECT rooms AS rooms_text, {whole_count_sql('rooms')} AS rooms FROM (SELECT DISTINCT rooms FROM raw_listings)"
PARSE_ROAD_WIDTH_SQL = f"SELECT road_width AS road_width_text, {road_width_sql('road_width')} AS road_width FROM (SELECT DISTINCT road_width FROM raw_listings)"
ADDRESS_ROAD_SQL = f"SELECT location, {address_part_sql('location', ROAD_PREFIXES)} AS road FROM (SELECT DISTINCT location FROM raw_listings)"
ADDRESS_WARD_SQL = f"SELECT location, {address_part_sql('location', WARD_PREFIXES)} AS ward FROM (SELECT DISTINCT location FROM raw_listings)"
ADDRESS_DISTRICT_SQL = f"SELECT location, {address_part_sql('location', DISTRICT_PREFIXES)} AS district FROM (SELECT DISTINCT location FROM raw_listings)"
ADDRESS_CITY_SQL = f"SELECT location, '{CITY}' AS city FROM (SELECT DISTINCT location FROM raw_listings)"
LISTING_ID_SQL = listing_ids_sql("SELECT url FROM raw_listings")
PRICE_AMOUNT_SQL = f"SELECT price AS price_text, {amount_sql('price')} AS amount FROM (SELECT DISTINCT price FROM raw_listings)"
PARSE_PRICE_SQL = f"""
SELECT price AS price_text, area AS area_text, {arm_sql('price')} AS arm,
  {vnd_sql('price', area_sql('area'))} AS price_vnd
FROM (SELECT DISTINCT price, area FROM raw_listings)"""


def price_total_sql(arm: str) -> str:
    factor = TOTAL_FACTORS[arm]
    return f"""
SELECT price AS price_text, {amount_sql('price')} AS amount, {amount_sql('price')} * {factor} AS price_vnd
FROM (SELECT DISTINCT price FROM raw_listings) WHERE {arm_sql('price')} = '{arm}'"""


def price_unit_sql(arm: str) -> str:
    return f"""
SELECT price AS price_text, area AS area_text, {amount_sql('price')} AS amount,
  {area_sql('area')} AS area_m2, {vnd_sql('price', area_sql('area'))} AS price_vnd
FROM (SELECT DISTINCT price, area FROM raw_listings) WHERE {arm_sql('price')} = '{arm}'"""


PRICE_TOTAL_BILLION_SQL = price_total_sql("total_billion")
PRICE_TOTAL_MILLION_SQL = price_total_sql("total_million")
PRICE_TOTAL_THOUSAND_SQL = price_total_sql("total_thousand")
PRICE_UNIT_MILLION_SQL = price_unit_sql("unit_million")
PRICE_UNIT_BILLION_SQL = price_unit_sql("unit_billion")
PRICE_UNIT_THOUSAND_SQL = price_unit_sql("unit_thousand")

