"""Where tables come from and where jobs may write.

Jobs read tables from a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``).  Anything a job writes goes under the shared
folder named by ``spark.checkpoint.dir``, so that every executor of a cluster
can reach it; each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from listing_lake.schemas import CURATED_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA

_DECLARED = {
    "raw_listings": RAW_SCHEMA,
    "listing_history": CURATED_SCHEMA,
    "listing_pages": PAGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listing-lake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/listing-lake/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
