"""The raw zone: one Parquet snapshot partition per crawl day.

Rows are landed as the crawler wrote them, eleven strings with ``date`` as the
partition column.  Re-landing a day replaces that day's partition only
(dynamic partition overwrite), so a retried day never duplicates rows or
touches other days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.schemas import RAW_COLUMNS, RAW_SCHEMA


def write_snapshots(rows: DataFrame, root: str) -> None:
    """Land raw rows under ``root``, one ``date=`` partition per crawl day.

    Days present in ``rows`` are replaced; other days are left as they are.
    Rows are rebalanced by day before writing: adaptive execution splits a large
    day over several writer tasks and packs small days together, so file sizes
    follow the advisory partition size rather than the number of days.
    """
    (rows.select(*RAW_COLUMNS)
     .hint("rebalance", "date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("date")
     .parquet(root))


def _hadoop_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _hadoop_fs(spark, path)
    return fs.exists(hadoop_path)


def set_aside_snapshot(spark: SparkSession, root: str, day: str) -> bool:
    """Move a day's snapshot to ``_withdrawn`` in the raw zone, which scans pass over.

    Nothing is deleted.  Returns whether the zone had the day.  A zone of flat
    files has no snapshot that could be moved, and raises.
    """
    exists, flat, _ = _layout(spark, root)
    if flat:
        raise ValueError(f"raw zone {root} is not stored by day")
    fs, path = _hadoop_fs(spark, root)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    snapshot = new_path(path, f"date={day}")
    if not exists or not fs.exists(snapshot):
        return False
    # a folder of its own, since a day may be landed and withdrawn again
    aside = new_path(path, f"_withdrawn/{uuid.uuid4().hex}")
    fs.mkdirs(aside)
    if not fs.rename(snapshot, new_path(aside, snapshot.getName())):
        raise OSError(f"could not set {snapshot} aside")
    return True


def _layout(spark: SparkSession, root: str) -> tuple[bool, bool, bool]:
    """(exists, has flat Parquet files, has day folders) for a raw zone root."""
    fs, path = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return False, False, False
    if fs.getFileStatus(path).isFile():
        return True, True, False
    flat = day = False
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if status.isDirectory():
            if not name.startswith("date="):
                raise ValueError(f"raw zone {root} holds the folder {name}, which is no date= partition")
            day = True
        elif status.isFile():
            flat = True
    return True, flat, day


def scan_snapshots(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Every snapshot row as one table with the declared raw schema, or those of one ``day``.

    ``date`` stays a string.  A root that mixes flat snapshot files with day
    partitions is rejected, since Spark would silently read only part of it.
    A missing or empty zone reads as zero rows, as does a day it does not hold.
    One day is read from its own folder, without listing the files of all others.
    """
    exists, flat, by_day = _layout(spark, root)
    if flat and by_day:
        raise ValueError(f"raw zone {root} mixes flat snapshot files with date= partitions")
    if not exists or not (flat or by_day):
        return spark.createDataFrame([], RAW_SCHEMA)
    reader = spark.read.schema(RAW_SCHEMA)
    if day is None:
        return reader.parquet(root).select(*RAW_COLUMNS)
    # what a stream has written counts only as far as the zone's commit log names it
    if flat or path_exists(spark, f"{root}/_spark_metadata"):
        return reader.parquet(root).select(*RAW_COLUMNS).where(F.col("date") == day)
    snapshot = f"{root}/date={day}"
    if not path_exists(spark, snapshot):
        return spark.createDataFrame([], RAW_SCHEMA)
    return reader.option("basePath", root).parquet(snapshot).select(*RAW_COLUMNS)
