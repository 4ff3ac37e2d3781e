"""The daily publish for a table whose history has grown long: only what gains listings is rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_lake.operators.curate import curate_listings
from listing_lake.operators.merge import new_listings
from listing_lake.sources.buckets import BUCKETS, add_to_buckets, lay_out, read_buckets


def bucketed_publish(spark: SparkSession, raw: DataFrame, table: str, table_root: str) -> DataFrame:
    """Merge the raw zone insert-only into the table, replacing only the buckets that gain listings.

    A table not yet stored in buckets is laid out first.  Running again on the same
    raw zone rewrites nothing.  One row per bucket: its ``old_rows``, the ``new_rows``
    added, and whether it was ``rewritten``.
    """
    lay_out(spark, table, table_root)
    published = read_buckets(spark, table)
    old = {row["bucket"]: row["count"] for row in published.groupBy("bucket").count().collect()}
    added = add_to_buckets(spark, table, new_listings(curate_listings(raw), published), table_root)
    return spark.createDataFrame([(bucket, old.get(bucket, 0), added.get(bucket, 0), bucket in added) for bucket in range(BUCKETS)],
                                 "bucket int, old_rows long, new_rows long, rewritten boolean")
