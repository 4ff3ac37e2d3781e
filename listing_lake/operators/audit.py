"""Checks that a staged table must pass before it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.merge import INCREMENTAL_MERGE_SQL
from listing_lake.schemas import CURATED_COLUMNS

# Every check, and whether rows that fail it keep the table from being published.
CHECKS = {"url_missing": True, "url_repeated": True, "history_lost": True,
          "id_shared": False, "area_zero": False, "price_zero": False, "district_missing": False}


def failing_rows(staged: DataFrame, history: DataFrame) -> DataFrame:
    """One row with a column per check: the staged rows that fail it.

    - ``url_missing``: no URL.
    - ``url_repeated``: the URL occurs more than once.
    - ``history_lost``: counts published rows without an identical staged row.
    - ``id_shared``: another URL has the same id.
    - ``area_zero``, ``price_zero``: not above 0.
    - ``district_missing``: no district.
    """
    def rows_where(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    def not_above_zero(name: str) -> Column:
        return ~F.coalesce(F.col(name) > 0, F.lit(False))

    plain = staged.agg(
        rows_where(F.col("url").isNull() | (F.col("url") == "")).alias("url_missing"),
        rows_where(not_above_zero("area")).alias("area_zero"),
        rows_where(not_above_zero("price")).alias("price_zero"),
        rows_where(F.col("district").isNull()).alias("district_missing"))
    repeated = (staged.where("url is not null").groupBy("url").agg(F.count("*").alias("rows")).where("rows > 1")
                .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("url_repeated")))
    shared = (staged.where("id is not null").groupBy("id")
              .agg(F.count("*").alias("rows"), F.min("url").alias("low"), F.max("url").alias("high"))
              .where("low <> high").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("id_shared")))
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}")) for c in CURATED_COLUMNS]
    lost = history.alias("h").join(staged.alias("s"), same, "left_anti").agg(F.count("*").alias("history_lost"))
    return plain.select("*", repeated.scalar().alias("url_repeated"), shared.scalar().alias("id_shared"),
                        lost.scalar().alias("history_lost")).select(*CHECKS)


# DuckDB statement of the report on merging the raw rows into the history, used by the tests.
AUDIT_SQL = f"""
WITH staged AS ({INCREMENTAL_MERGE_SQL}), checks AS (
  SELECT 'url_missing' AS check_name, true AS blocking,
    (SELECT count(*) FROM staged WHERE url IS NULL OR url = '') AS failing_rows
  UNION ALL SELECT 'url_repeated', true, (SELECT count(*) FROM staged WHERE url IN
    (SELECT url FROM staged GROUP BY url HAVING count(*) > 1))
  UNION ALL SELECT 'history_lost', true,
    (SELECT count(*) FROM (SELECT {', '.join(CURATED_COLUMNS)} FROM listing_history
      EXCEPT SELECT * FROM staged))
  UNION ALL SELECT 'id_shared', false, (SELECT count(*) FROM staged WHERE id IN
    (SELECT id FROM staged GROUP BY id HAVING count(DISTINCT url) > 1))
  UNION ALL SELECT 'area_zero', false, (SELECT count(*) FROM staged WHERE NOT coalesce(area > 0, false))
  UNION ALL SELECT 'price_zero', false, (SELECT count(*) FROM staged WHERE NOT coalesce(price > 0, false))
  UNION ALL SELECT 'district_missing', false, (SELECT count(*) FROM staged WHERE district IS NULL)
)
SELECT check_name, blocking, failing_rows::BIGINT AS failing_rows,
  NOT (SELECT bool_or(blocking AND failing_rows > 0) FROM checks) AS published
FROM checks"""
