"""Floor area in square metres from text such as ``50 m2`` or ``45.5m2``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.text import ASCII_WS

# Digits with an optional dot and fraction, optionally followed by one ``m2``;
# whitespace may surround both.  A decimal comma, ``m²``, ``M2`` or a sign fail.
AREA_PATTERN = rf"^{ASCII_WS}*([0-9]+(?:\.[0-9]*)?){ASCII_WS}*(?:m2{ASCII_WS}*)?\z"
AREA_PATTERN_SQL = AREA_PATTERN.replace(r"\z", "$")


def parse_area(area: Column) -> Column:
    """Area in m² as a double, or NULL when the text is unreadable. ``1.200 m2`` is 1.2."""
    number = F.regexp_extract(area, AREA_PATTERN, 1)
    return F.when(number != "", number.try_cast("double"))


def area_sql(expr: str) -> str:
    """The same rule as a DuckDB expression."""
    number = f"regexp_extract({expr}, '{AREA_PATTERN_SQL}', 1)"
    return f"(CASE WHEN {number} <> '' THEN TRY_CAST({number} AS DOUBLE) END)"
