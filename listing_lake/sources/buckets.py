"""A published table stored in buckets, of which a publish rewrites only some.

A row's bucket follows from its listing id.  Every publish writes one folder that
holds the buckets it changed; the table is a view over the folder that last wrote
each bucket.  Replacing the view is a single catalog operation, so readers see all
changed buckets or none, and a failed write leaves the table as it was.  Its
properties say which folder holds which buckets.  Superseded buckets are left for
the operator to remove.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from listing_lake.functions.ids import listing_id
from listing_lake.schemas import CURATED_COLUMNS, CURATED_SCHEMA
from listing_lake.sources.catalog import new_version_path, read_table, table_exists

BUCKETS = 256
STORED_IN = "listing_lake.buckets"
BUCKETED_SCHEMA = StructType([*CURATED_SCHEMA.fields, StructField("bucket", IntegerType())])


def bucket_of(url: Column) -> Column:
    return F.pmod(listing_id(url), F.lit(BUCKETS)).cast("int")


def bucket_folders(spark: SparkSession, name: str) -> dict[str, list[int]] | None:
    """The buckets that each folder holds, or None if the table does not exist or is stored otherwise."""
    if not table_exists(spark, name):
        return None
    found = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return json.loads(found[STORED_IN]) if STORED_IN in found else None


def _stored_sql(folders: dict[str, list[int]], columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT {', '.join(columns)} FROM parquet.`{folder}` WHERE bucket IN ({', '.join(map(str, buckets))})"
                              for folder, buckets in folders.items())


def read_buckets(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows with their ``bucket``; a filter on it reads only those buckets."""
    return spark.sql(_stored_sql(bucket_folders(spark, name), BUCKETED_SCHEMA.fieldNames()))


def _write(rows: DataFrame, table_root: str) -> str:
    folder = new_version_path(table_root)
    (rows.select(*CURATED_COLUMNS, bucket_of(F.col("url")).alias("bucket")).hint("rebalance", "bucket")
     .write.mode("errorifexists").partitionBy("bucket").parquet(folder))
    return folder


def _commit(spark: SparkSession, name: str, folders: dict[str, list[int]]) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{STORED_IN}' = '{json.dumps(folders)}') "
              f"AS {_stored_sql(folders, CURATED_COLUMNS)}")


def lay_out(spark: SparkSession, name: str, table_root: str) -> None:
    """Store a table in buckets, once.  One stored otherwise stays as it is, under the
    name ``<name>_unbucketed``; one that does not exist starts empty."""
    if bucket_folders(spark, name) is not None:
        return
    folder = _write(read_table(spark, name, CURATED_SCHEMA), table_root)
    # a file without rows, so that an empty table has its columns too
    spark.createDataFrame([], CURATED_SCHEMA).write.mode("append").parquet(f"{folder}/bucket=0")
    replaced = table_exists(spark, name)
    if replaced:
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_unbucketed")
    try:
        _commit(spark, name, {folder: list(range(BUCKETS))})
    except Exception:
        if replaced:
            spark.sql(f"ALTER TABLE {name}_unbucketed RENAME TO {name}")
        raise


def add_to_buckets(spark: SparkSession, name: str, new: DataFrame, table_root: str) -> dict[int, int]:
    """Add rows whose URLs the table does not hold, rewriting only the buckets they fall in.
    Returns the number of rows added to each of these."""
    # written first, so that they are found once: that means parsing the raw zone
    staged = spark.read.schema(BUCKETED_SCHEMA).parquet(_write(new, table_root))
    # one row per bucket
    added = {row["bucket"]: row["count"] for row in staged.groupBy("bucket").count().collect()}
    if not added:
        return added
    kept = read_buckets(spark, name).where(F.col("bucket").isin(list(added)))
    folder = _write(kept.unionByName(staged), table_root)
    folders = {other: [bucket for bucket in buckets if bucket not in added] for other, buckets in bucket_folders(spark, name).items()}
    _commit(spark, name, {**{other: buckets for other, buckets in folders.items() if buckets}, folder: sorted(added)})
    return added
