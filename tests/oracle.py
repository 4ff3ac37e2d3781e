"""Helpers to compare a Spark result with a DuckDB statement of it."""

import decimal
import math

import duckdb

TABLES = ["raw_listings", "listing_history", "listing_pages"]


def duckdb_over(data_dir):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(rows, digits=15):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(df, con, sql, digits=15):
    ours = rows_of(df.collect(), digits)
    theirs = rows_of(con.execute(sql).fetchall(), digits)
    assert len(ours) == len(theirs)
    assert ours == theirs
