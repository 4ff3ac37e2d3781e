"""Declared schemas of the three tables the lake works with."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The crawler's record: eleven strings, in this order.
RAW_COLUMNS = [
    "title", "url", "price", "area", "dimensions", "direction",
    "location", "floors", "rooms", "road_width", "date",
]
RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# The published table: one row per listing URL.
CURATED_SCHEMA = StructType([
    StructField("id", IntegerType(), True),
    StructField("url", StringType(), True),
    StructField("road", StringType(), True),
    StructField("ward", StringType(), True),
    StructField("district", StringType(), True),
    StructField("city", StringType(), True),
    StructField("area", DoubleType(), True),
    StructField("dimensions", StringType(), True),
    StructField("direction", StringType(), True),
    StructField("floors", IntegerType(), True),
    StructField("rooms", IntegerType(), True),
    StructField("road_width", DecimalType(10, 0), True),
    StructField("price", DoubleType(), True),
    StructField("date", StringType(), True),
])
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# A stored results page.
PAGE_SCHEMA = StructType([
    StructField("page_id", LongType(), True),
    StructField("url", StringType(), True),
    StructField("html", StringType(), True),
    StructField("crawl_date", DateType(), True),
])
