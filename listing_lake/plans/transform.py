"""The daily transform: raw zone to the published curated table.

One run scans the raw zone once, curates it, merges new listings insert-only
into the published table, and publishes the merged rows as the table's new
version.  The three report counts are observed while the new version is
written, and the top-priced rows are read from the published table, so the
raw data is processed by a single Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators.audit import CHECKS, failing_rows
from listing_lake.operators.curate import curate_listings
from listing_lake.operators.merge import incremental_merge, new_listings, top_by_price
from listing_lake.schemas import CURATED_COLUMNS, CURATED_SCHEMA
from listing_lake.sources.catalog import (
    conform,
    create_table,
    new_version_path,
    publish_version,
    read_table,
    replace_table,
    stage_version,
    table_exists,
)
from listing_lake.sources.raw_zone import scan_snapshots


LOG = logging.getLogger(__name__)


@dataclass
class RunReport:
    raw_rows: int
    merged_rows: int
    new_rows: int
    top: list[Row]
    version: str


def _count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with its rows counted as they pass; unnamed, so observations never clash."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def history_and_new(spark: SparkSession, incoming: DataFrame, table: str,
                    key: str = "url") -> tuple[DataFrame, DataFrame]:
    """(history, new rows) of an insert-only merge into the published table.

    Incoming columns are first cast to the table's types by name.  A missing
    table is empty history; one that exists but cannot be read raises.
    """
    history = read_table(spark, table, CURATED_SCHEMA)
    if table_exists(spark, table):
        incoming = conform(incoming, spark.table(table).schema).select(*CURATED_COLUMNS)
    return history, new_listings(incoming, history, key)


def transform_run(spark: SparkSession, raw_root: str, table: str, table_root: str,
                  key: str = "url", top_k: int = 10) -> RunReport:
    """Scan, curate, merge, publish and report; any failure raises."""
    raw, raw_seen = _count(scan_snapshots(spark, raw_root))
    return publish_listings(spark, curate_listings(raw), lambda: raw_seen.get["rows"], table, table_root, key, top_k)


def publish_listings(spark: SparkSession, curated: DataFrame, raw_rows: Callable[[], int], table: str,
                     table_root: str, key: str = "url", top_k: int = 10) -> RunReport:
    """Merge curated listings insert-only into the table, publish it and report.
    ``raw_rows`` tells how many raw rows they came from; it is asked after the write."""
    if not table_exists(spark, table):
        create_table(spark, table, CURATED_SCHEMA, new_version_path(table_root),
                     namespace_location=f"{table_root.rstrip('/')}/namespace")
    history, new = history_and_new(spark, curated, table, key)
    new, new_seen = _count(new)
    merged, merged_seen = _count(history.unionByName(new))
    version = replace_table(spark, table, merged, table_root)
    top = top_by_price(spark.table(table), top_k).collect()
    report = RunReport(raw_rows=raw_rows(), merged_rows=merged_seen.get["rows"],
                       new_rows=new_seen.get["rows"], top=top, version=version)
    LOG.info("published %s at %s: %d raw rows, %d new rows, %d rows after the merge",
             table, version, report.raw_rows, report.new_rows, report.merged_rows)
    for row in top:
        LOG.info("top %d: %s at %.0f VND", row["rank"], row["url"], row["price"])
    return report


def rebuild_curated_table(spark: SparkSession, raw_root: str, table: str,
                          table_root: str) -> str:
    """Replace the table with the curated whole raw zone, ignoring history."""
    return replace_table(spark, table, curate_listings(scan_snapshots(spark, raw_root)),
                         table_root)


def audited_publish(spark: SparkSession, raw: DataFrame, table: str, table_root: str) -> DataFrame:
    """Stage the insert-only merge, check it, and publish it only if no blocking check fails.

    Returns one row per check: ``check_name``, ``blocking``, ``failing_rows``, and
    ``published``, the same on every row.  Otherwise the old table stays as it is,
    and the staged version is left for inspection.
    """
    history = read_table(spark, table, CURATED_SCHEMA)
    version = stage_version(spark, table, incremental_merge(history, curate_listings(raw)), table_root)
    staged = spark.read.schema(CURATED_SCHEMA).parquet(version)
    failing = failing_rows(staged, history).first().asDict()
    published = not any(blocking and failing[check] for check, blocking in CHECKS.items())
    report = [(check, blocking, failing[check], published) for check, blocking in CHECKS.items()]
    if published:
        publish_version(spark, table, version, CURATED_SCHEMA)
    LOG.info("audit of %s: %s", version, report)
    return spark.createDataFrame(report, "check_name string, blocking boolean, failing_rows long, published boolean")
