"""Ad-hoc SQL over the published table.

Analysts and dashboards query the table by name through Spark SQL; named
parameters are bound by Spark (``args``), never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A dashboard query: price distribution per district for listings above an area.
# The median is the bounded-memory sketch, so one large district never has to
# fit in one task; the lake's exact-percentile jobs serve exact figures.
DISTRICT_DASHBOARD_SQL = """
SELECT district,
       count(*) AS listings,
       percentile_approx(round(price), 0.5, 10000) AS median_price,
       avg(try_divide(price, area)) AS mean_price_per_m2
FROM {table}
WHERE area >= :min_area
GROUP BY district
"""


def serve_sql(spark: SparkSession, table: str, text: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL in which ``{table}`` names the published table."""
    return spark.sql(text.format(table=table), args=args or {})
