"""Streaming page ingest: stored pages extracted into the raw zone as they arrive.

Each micro-batch extracts the cards of newly arrived page files and appends
them to the raw zone, partitioned by crawl day.  The file sink and checkpoint
make each page's cards land exactly once across stops and restarts.  A zone
written this way is read through the sink's commit log, so it must be fed by
this stream only, not by batch snapshot writes as well.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from listing_lake.schemas import PAGE_SCHEMA
from listing_lake.sources.pages import SITE_ORIGIN, raw_listings_from_pages


def page_extract_stream(spark: SparkSession, source: str, raw_root: str, checkpoint: str,
                        origin: str = SITE_ORIGIN, files_per_batch: int | None = None) -> None:
    """Extract every page file available now into the raw zone, then stop.  All
    files that have arrived make one micro-batch unless ``files_per_batch`` is set."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = raw_listings_from_pages(reader.parquet(source), origin)
    query = (rows.writeStream.format("parquet")
             .partitionBy("date")
             .option("path", raw_root)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
