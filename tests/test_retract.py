"""Withdrawing a crawl day from the published table."""

import uuid

from pyspark.sql import functions as F

from listing_lake.operators.curate import curate_listings
from listing_lake.operators.merge import RETRACTED_DAY_SQL, incremental_merge
from listing_lake.plans.retract import retract_crawl_day
from listing_lake.plans.transform import transform_run
from listing_lake.schemas import CURATED_SCHEMA, RAW_SCHEMA
from listing_lake.sources.catalog import register_table
from listing_lake.sources.raw_zone import scan_snapshots, write_snapshots
from tests.oracle import assert_same, duckdb_over, rows_of

DAY = "2025-06-01"


def test_the_day_leaves_no_trace(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/raw_listings.parquet")
    history = spark.read.schema(CURATED_SCHEMA).parquet(f"{folder}/listing_history.parquet")
    name, zone, root = f"retract_{uuid.uuid4().hex[:8]}.listings", f"{scratch}/raw", f"{scratch}/table"
    register_table(spark, name, f"{folder}/listing_history.parquet", CURATED_SCHEMA, f"{scratch}/ns")
    write_snapshots(raw, zone)
    transform_run(spark, zone, name, root)

    def version():
        return spark.table(name).inputFiles()

    before = version()
    assert retract_crawl_day(spark, zone, name, root, "1999-01-01", history).isEmpty() and version() == before
    changes = retract_crawl_day(spark, zone, name, root, DAY, history)
    assert {r.action for r in changes.collect()} == {"replaced", "removed"}
    assert_same(changes, duckdb_over(folder), RETRACTED_DAY_SQL)
    expected = rows_of(incremental_merge(history, curate_listings(raw.where(F.col("date") != DAY))).collect())
    assert rows_of(spark.table(name).collect()) == expected
    assert scan_snapshots(spark, zone).where(F.col("date") == DAY).isEmpty()

    # again, and after a later daily run
    after = version()
    assert retract_crawl_day(spark, zone, name, root, DAY, history).isEmpty() and version() == after
    transform_run(spark, zone, name, root)
    assert rows_of(spark.table(name).collect()) == expected
