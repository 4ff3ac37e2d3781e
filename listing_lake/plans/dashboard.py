"""Dashboard figures kept in storage between crawl days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.dashboard import (
    daily_price_summaries,
    listing_counts,
    refreshed_counts,
    rolling_price_quartiles,
)
from listing_lake.sources.raw_zone import path_exists

COUNTS_SCHEMA = "district string, band int, listings long, new_listings long, date string"
SUMMARIES_SCHEMA = "district string, prices long, summary binary, date string"


def _store_days(rows: DataFrame, path: str) -> None:
    """Write each day's rows in place of what was stored for it; other days stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def refresh_dashboard(spark: SparkSession, store: str, history: DataFrame, new: DataFrame, days: DataFrame,
                      since: str | None = None) -> DataFrame:
    """Bring the stored listing counts up to the latest of ``days``; returns all stored counts.

    The first time, counts start from ``history``.  Later only ``new`` listings of days
    after the last stored one are counted, so refreshing a day twice changes nothing.
    When a snapshot of an earlier day arrives late, ``since`` names the day to start again from.
    """
    before, path = f"{store}/before", f"{store}/days"
    if not path_exists(spark, before):
        listing_counts(history).write.parquet(before)
    counts, last = spark.read.parquet(before), ""
    if path_exists(spark, path):
        stored = spark.read.schema(COUNTS_SCHEMA).parquet(path)
        last = stored.where(F.col("date") < since if since else F.lit(True)).agg(F.max("date")).first()[0] or ""
        counts = stored.where(F.col("date") == last) if last else counts
    _store_days(refreshed_counts(counts, new.where(F.col("date") > last), days.where(F.col("date") > last)), path)
    return (spark.read.schema(COUNTS_SCHEMA).parquet(path)
            .select("date", "district", "band", "listings", "new_listings"))


def price_sketch_store(spark: SparkSession, store: str, raw: DataFrame) -> DataFrame:
    """Store a price summary for each district and crawl day in ``raw``, then answer from
    all stored ones: the price quartiles of the 30 days that end on each day."""
    _store_days(daily_price_summaries(raw), store)
    return rolling_price_quartiles(spark.read.schema(SUMMARIES_SCHEMA).parquet(store))
