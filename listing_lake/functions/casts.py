"""Lenient casts from text to a table's column types.

A value that does not read as the target type becomes NULL instead of failing
the job, whatever the session's ANSI setting.  Text to int accepts a decimal
and truncates it (``4.7`` is 4), as a non-ANSI cast does, but no exponent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from listing_lake.functions.counts import NUMBER
from listing_lake.functions.text import ASCII_WS

_TRIMMED = rf"^{ASCII_WS}*(.*?){ASCII_WS}*\z"
_NUMBER_ONLY = rf"^{NUMBER}\z"
_DECIMAL_ONLY = r"^[+-]?[0-9]*(?:\.[0-9]*)?\z"


def _trimmed(text: Column) -> Column:
    return F.regexp_extract(text, _TRIMMED, 1)


def lenient_cast(column: Column, source: DataType, target: DataType) -> Column:
    """Cast ``column`` of type ``source`` to ``target``; unreadable values give NULL."""
    if source == target:
        return column
    if isinstance(target, StringType):
        return column.cast(target)
    if not isinstance(source, StringType):
        return column.try_cast(target)
    body = _trimmed(column)
    if isinstance(target, (DoubleType, FloatType, DecimalType)):
        return F.when(body.rlike(_NUMBER_ONLY), body.try_cast(target))
    if isinstance(target, (IntegerType, LongType, ShortType)):
        sign = F.regexp_extract(body, r"^([+-]?)", 1)
        digits = F.regexp_extract(body, r"^[+-]?([0-9]*)", 1)
        whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
        readable = body.rlike(_DECIMAL_ONLY) & body.rlike("[0-9]")
        return F.when(readable, whole.try_cast(target))
    return column.try_cast(target)


def lenient_cast_sql(expr: str, target: DataType) -> str:
    """The same cast of a text expression as a DuckDB expression, for tests."""
    body = f"regexp_extract({expr}, '{_TRIMMED.replace(chr(92) + 'z', '$')}', 1)"
    if isinstance(target, StringType):
        return expr
    if isinstance(target, (DoubleType, FloatType, DecimalType)):
        sql_type = "DOUBLE" if not isinstance(target, DecimalType) else \
            f"DECIMAL({target.precision},{target.scale})"
        pattern = _NUMBER_ONLY.replace(chr(92) + "z", "$")
        return (f"(CASE WHEN regexp_matches({body}, '{pattern}') "
                f"THEN TRY_CAST({body} AS {sql_type}) END)")
    sign = f"regexp_extract({body}, '^([+-]?)', 1)"
    digits = f"regexp_extract({body}, '^[+-]?([0-9]*)', 1)"
    whole = f"({sign} || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END)"
    pattern = _DECIMAL_ONLY.replace(chr(92) + "z", "$")
    return (f"(CASE WHEN regexp_matches({body}, '{pattern}') AND regexp_matches({body}, '[0-9]') "
            f"THEN TRY_CAST({whole} AS INTEGER) END)")
