"""The published curated table, kept in the session catalog.

The table is an unpartitioned Parquet table whose data lives in version
folders under a table root.  Publishing writes a complete new version folder
and then points the table at it in one catalog operation, so readers see the
old or the new content, never a mix, and a failed write leaves the previous
version in place.  Superseded versions are left for the operator to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listing_lake.functions.casts import lenient_cast, lenient_cast_sql
from listing_lake.schemas import CURATED_SCHEMA, RAW_COLUMNS


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _namespace(name: str) -> str | None:
    parts = name.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 namespace_location: str | None = None) -> None:
    """Create the namespace and an empty Parquet table at ``location`` if absent."""
    ns = _namespace(name)
    if ns and not spark.catalog.databaseExists(ns):
        where = f" LOCATION '{namespace_location}'" if namespace_location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{where}")
    if not table_exists(spark, name):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(location)
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def register_table(spark: SparkSession, name: str, location: str, schema: StructType,
                   namespace_location: str | None = None) -> None:
    """Register existing Parquet data at ``location`` as the table ``name``."""
    ns = _namespace(name)
    if ns and not spark.catalog.databaseExists(ns):
        where = f" LOCATION '{namespace_location}'" if namespace_location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{where}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def read_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """The table's rows, or zero rows with ``schema`` when it does not exist.

    Only a missing table means empty: a table that exists but cannot be read
    raises, so a broken table is never mistaken for an empty history.
    """
    if not table_exists(spark, name):
        return spark.createDataFrame([], schema)
    spark.catalog.refreshTable(name)
    table = spark.table(name)
    return table.select(*[f.name for f in schema.fields])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns that share a name with ``schema`` to its types.

    Extra columns stay and keep their order; missing columns are not added;
    unreadable values become NULL.
    """
    target = {f.name: f.dataType for f in schema.fields}
    out = []
    for field in df.schema.fields:
        col = df[field.name]
        if field.name in target:
            col = lenient_cast(col, field.dataType, target[field.name]).alias(field.name)
        out.append(col)
    return df.select(*out)


def new_version_path(table_root: str) -> str:
    """A fresh version folder under a table root; versions are never reused."""
    return f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"


def stage_version(spark: SparkSession, name: str, rows: DataFrame, table_root: str) -> str:
    """Write ``rows`` to a fresh version folder for table ``name``, which stays as it is.

    An existing table that is not stored as Parquet, or has other columns,
    raises a ValueError before anything is written.  Returns the folder.
    """
    if table_exists(spark, name):
        described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if described.get("Provider", "").lower() != "parquet":
            raise ValueError(f"{name} is a table of {described.get('Provider')}; only Parquet tables can be replaced")
        current = spark.table(name).schema
        if [(f.name, f.dataType) for f in current.fields] != [(f.name, f.dataType) for f in rows.schema.fields]:
            raise ValueError(f"{name} has other columns than the rows to publish: {current.simpleString()}")
    version = new_version_path(table_root)
    rows.write.mode("errorifexists").parquet(version)
    return version


def publish_version(spark: SparkSession, name: str, version: str, schema: StructType) -> None:
    """Make a staged version the whole content of table ``name``, in one catalog operation."""
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version, source="parquet", schema=schema)


def replace_table(spark: SparkSession, name: str, rows: DataFrame, table_root: str) -> str:
    """Publish ``rows`` as the whole content of table ``name`` in one commit.

    The rows are written to a fresh version folder first; only when the write
    has succeeded is the table pointed at it.  If the table does not exist it is
    created there.  Returns the new version's location.
    """
    version = stage_version(spark, name, rows, table_root)
    publish_version(spark, name, version, rows.schema)
    return version


def _conform_raw_sql() -> str:
    types = {f.name: f.dataType for f in CURATED_SCHEMA.fields}
    columns = [f"{lenient_cast_sql(c, types[c])} AS {c}" if c in types else c for c in RAW_COLUMNS]
    return f"SELECT {', '.join(columns)} FROM raw_listings"


# DuckDB statement of raw rows conformed to the published table's types, used by the tests.
SCHEMA_CONFORM_SQL = _conform_raw_sql()
