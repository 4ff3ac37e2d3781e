"""Withdrawing a crawl day that turned out faulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.curate import curate_listings
from listing_lake.schemas import CURATED_COLUMNS, CURATED_SCHEMA
from listing_lake.session import shared_dir
from listing_lake.sources.catalog import read_table, replace_table
from listing_lake.sources.raw_zone import scan_snapshots, set_aside_snapshot


def retract_crawl_day(spark: SparkSession, raw_root: str, table: str, table_root: str, day: str,
                      baseline: DataFrame) -> DataFrame:
    """Publish the table as if ``day`` had never been crawled, and keep later runs from reading it.

    Listings taken from that day fall back to their next valid sighting, or go if
    they have none.  Those whose ``url`` is in ``baseline``, the listings published
    before the raw zone was first merged, stay whatever their date.  All other rows
    stay as they are.  One row per changed listing: ``url``, ``action`` (``replaced``
    or ``removed``), ``old_price``, and ``new_price`` and ``new_date``, NULL when removed.

    The snapshot is set aside first.  What to change is then read from the published
    table, so a run that stopped halfway is completed by running it again, and a
    repeated run finds nothing to change and publishes nothing.
    """
    shared_dir(spark)
    set_aside_snapshot(spark, raw_root, day)
    published = read_table(spark, table, CURATED_SCHEMA)
    taken = (published.where(F.col("date") == day).join(baseline.select("url"), "url", "left_anti")
             .select("url", F.col("price").alias("old_price")))
    # only listings of that day are curated again
    others = scan_snapshots(spark, raw_root).join(taken.select("url"), "url", "left_semi")
    next_best = curate_listings(others).select("url", F.struct(*CURATED_COLUMNS).alias("next"))
    changes = taken.join(next_best, "url", "left").checkpoint()
    if not changes.isEmpty():
        kept = published.join(changes.select("url"), "url", "left_anti").select(*CURATED_COLUMNS)
        replace_table(spark, table, kept.unionByName(changes.where("next is not null").select("next.*")), table_root)
    return changes.select(
        "url", F.when(F.col("next").isNull(), "removed").otherwise("replaced").alias("action"), "old_price",
        F.col("next.price").alias("new_price"), F.col("next.date").alias("new_date"))
