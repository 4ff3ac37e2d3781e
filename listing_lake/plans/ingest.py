"""Page ingest and the scheduled day.

Ingest turns stored result pages into raw records and lands them as day
snapshots.  The scheduled day lands each crawl day's pages and then publishes
what a transform of the whole raw zone would, day by day in date order; a day
whose ingest fails raises before its transform runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.curate import curate_listings
from listing_lake.plans.transform import RunReport, publish_listings
from listing_lake.sources.pages import SITE_ORIGIN, raw_listings_from_pages
from listing_lake.sources.raw_zone import scan_snapshots, write_snapshots


def ingest_daily_snapshots(pages: DataFrame, raw_root: str, origin: str = SITE_ORIGIN) -> None:
    """Extract every card of ``pages`` and land it in the raw zone by crawl day.

    Days present in ``pages`` replace their snapshots; other days are untouched.
    """
    write_snapshots(raw_listings_from_pages(pages, origin), raw_root)


def daily_crawl_and_publish(spark: SparkSession, pages: DataFrame, raw_root: str, table: str,
                            table_root: str, origin: str = SITE_ORIGIN,
                            incremental: bool = False) -> list[RunReport]:
    """For each crawl day in ascending order: ingest its pages, then transform and publish.

    Every day publishes what a transform of the whole raw zone would.  The first one
    reads the whole zone.  From then on the table holds every URL with a valid sighting
    there, and the merge never changes a published row, so that only the snapshot that a
    later day has just landed can add listings, and only that is read again.

    Reports count the raw rows of the whole zone, or with ``incremental`` those of the
    day alone after the first.
    """
    days = [r[0].isoformat() for r in pages.select("crawl_date").distinct().orderBy("crawl_date").collect()]
    reports = []
    rows_by_day: dict[str | None, int] = {}
    for i, day in enumerate(days):
        ingest_daily_snapshots(pages.where(F.col("crawl_date") == day), raw_root, origin)
        unmerged = scan_snapshots(spark, raw_root, day if i > 0 else None)

        def raw_rows() -> int:
            counted = dict(map(tuple, unmerged.groupBy("date").count().collect()))
            rows_by_day.update(counted)
            return sum((counted if incremental else rows_by_day).values())

        reports.append(publish_listings(spark, curate_listings(unmerged), raw_rows, table, table_root))
    return reports
