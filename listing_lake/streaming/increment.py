"""Streaming fold of raw snapshots into the published table.

Each micro-batch reads the snapshot files that have newly arrived, keeps their
valid sightings in curated form, tags each with the file it arrived in, and
appends them to a staging Parquet sink, in a partition named by the stream and
the micro-batch's number.  The file sink and the query's checkpoint commit every
batch exactly once, so stopping and restarting never loses or repeats a snapshot.

Every committed batch is then published once, in order, reading only its own
partition: for a URL the table does not hold yet, the row comes from the
first-arrived file holding a valid sighting of it (chosen within that file as
curation chooses), and it is added insert-only.  The table records the number of
the last batch folded in from each stream, so a restart goes on with the next.
The numbers come from the checkpoint, not from a clock.  History rows are never
displaced, URLs are remembered for ever (no watermark), and a batch that is
published again after a failure adds nothing because the fold is an anti join
against the table.  Arrival order is the order in which the stream took the files,
so when snapshots arrive in date order the table equals the batch transform's.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from listing_lake.operators.curate import (
    TIE_BREAK,
    UNKEYED_COLUMNS,
    curated_projection,
    earliest_per_url,
    with_key_columns,
)
from listing_lake.plans.transform import history_and_new
from listing_lake.schemas import CURATED_SCHEMA, RAW_SCHEMA
from listing_lake.sources.catalog import (
    create_table,
    new_version_path,
    replace_table,
    table_exists,
)
from listing_lake.sources.raw_zone import path_exists

LOG = logging.getLogger(__name__)
ARRIVAL = ["arrived_at", "arrived_from"]
MICRO_BATCH = ["stream", "batch"]
# Table properties with this prefix and a stream's id hold the last micro-batch folded in from it.
FOLDED_THROUGH = "listing_lake.folded_through."

# Staged sightings: where they arrived from, their curated columns, and the micro-batch.
STAGED_SCHEMA = StructType(
    [StructField("arrived_at", TimestampType()), StructField("arrived_from", StringType())]
    + [f for f in CURATED_SCHEMA.fields if f.name != "id"]
    + [StructField("stream", StringType()), StructField("batch", LongType())])


def micro_batch(row: Column) -> Column:
    """The id of the running stream and the number of its micro-batch, which a retry keeps."""
    @F.pandas_udf("stream string, batch long")
    def running(rows: pd.Series) -> pd.DataFrame:
        task = TaskContext.get()
        return pd.DataFrame({"stream": task.getLocalProperty("sql.streaming.queryId"),
                             "batch": int(task.getLocalProperty("streaming.sql.batchId"))}, index=rows.index)
    return running(row)


def start_staging(spark: SparkSession, source: str, staging: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Start the staging stream over every snapshot file available now; it stops
    by itself when they are processed.  All of them make one micro-batch unless
    ``files_per_batch`` is set."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source).select(
        "*", F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_path").alias("arrived_from"))
    staged = curated_projection(raw, carry=ARRIVAL).drop("id").withColumn("__batch", micro_batch(F.col("date")))
    return (staged.select("*", "__batch.*").drop("__batch").writeStream.format("parquet")
            .partitionBy(*MICRO_BATCH)
            .option("path", staging)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def first_arrivals(staged: DataFrame) -> DataFrame:
    """One curated row per URL from the first file that held a valid sighting of it."""
    first = earliest_per_url(staged.drop("id", "city"), [*ARRIVAL, "date", *TIE_BREAK],
                             UNKEYED_COLUMNS)
    return with_key_columns(first)


def folded_through(spark: SparkSession, table: str) -> dict[str, int]:
    """The last micro-batch folded into the table, by stream."""
    return {row.key.removeprefix(FOLDED_THROUGH): int(row.value)
            for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if row.key.startswith(FOLDED_THROUGH)}


def publish_committed(spark: SparkSession, staging: str, table: str, table_root: str) -> list[str]:
    """Fold every committed micro-batch that the table does not hold yet into it,
    one after the other; returns the new versions."""
    if not path_exists(spark, f"{staging}/_spark_metadata"):
        return []
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staging)
    waiting = staged.select(*MICRO_BATCH)
    for stream, last in folded_through(spark, table).items():
        waiting = waiting.where((F.col("stream") != stream) | (F.col("batch") > last))
    versions = []
    for stream, batch in sorted(map(tuple, waiting.distinct().collect()), key=lambda one: one[::-1]):
        arrived = first_arrivals(staged.where((F.col("stream") == stream) & (F.col("batch") == batch)).drop(*MICRO_BATCH))
        history, new = history_and_new(spark, arrived, table)
        versions.append(replace_table(spark, table, history.unionByName(new), table_root))
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{FOLDED_THROUGH}{stream}' = '{batch}')")
        LOG.info("published %s at %s after micro-batch %d", table, versions[-1], batch)
    return versions


def daily_increment(spark: SparkSession, source: str, table: str, table_root: str,
                    work: str, files_per_batch: int | None = None,
                    poll_seconds: float = 0.2) -> list[str]:
    """Stage every newly arrived snapshot and publish after each micro-batch; safe
    to stop and rerun.  Returns the versions published, oldest first."""
    staging = f"{work}/arrivals"
    if not table_exists(spark, table):
        create_table(spark, table, CURATED_SCHEMA, new_version_path(table_root),
                     namespace_location=f"{table_root.rstrip('/')}/namespace")
    versions = publish_committed(spark, staging, table, table_root)
    query = start_staging(spark, source, staging, f"{work}/arrivals-checkpoint", files_per_batch)
    while query.isActive:
        query.awaitTermination(poll_seconds)
        versions += publish_committed(spark, staging, table, table_root)
    query.awaitTermination()
    return versions + publish_committed(spark, staging, table, table_root)
