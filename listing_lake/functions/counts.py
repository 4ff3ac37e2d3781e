"""Whole-number attributes: floors, bedrooms and road width.

``""`` or NULL means the attribute was not given and reads as -1; text that is
given but unreadable reads as NULL, and the row is kept either way.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.text import ASCII_WS

NOT_GIVEN = -1

# An optionally signed decimal with at least one digit, as the first word.
_DECIMAL_TOKEN = r"^[+-]?[0-9]*(?:\.[0-9]*)?\z"
# The same, with the lookahead asking for a digit right after the sign or the dot.
_DECIMAL_WORD = r"^(?=[+-]?\.?[0-9])[+-]?[0-9]*(?:\.[0-9]*)?\z"
# A number for a decimal cast: sign, digits with optional fraction, optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ROAD_WIDTH = rf"^{ASCII_WS}*({NUMBER}){ASCII_WS}*m?\z"


def whole_count(text: Column) -> Column:
    """First space-separated word as an int, fraction truncated; -1 when not given."""
    word = F.regexp_extract(F.substring_index(text, " ", 1), _DECIMAL_WORD, 0)
    integer_part = F.substring_index(word, ".", 1)
    whole = F.when(integer_part.isin("", "+", "-"), F.concat(integer_part, F.lit("0"))) \
        .otherwise(integer_part)
    return (F.when(text.isNull() | (text == ""), F.lit(NOT_GIVEN))
            .when(word != "", whole.try_cast("int")))


parse_floors = whole_count
parse_rooms = whole_count


def parse_road_width(text: Column) -> Column:
    """Whole metres as decimal(10,0), rounded half away from zero; -1 when not given."""
    number = F.regexp_extract(text, _ROAD_WIDTH, 1)
    return (F.when(text.isNull() | (text == ""), F.lit(NOT_GIVEN).cast("decimal(10,0)"))
            .when(number != "", number.try_cast("decimal(10,0)")))


def whole_count_sql(t: str) -> str:
    token = f"split_part({t}, ' ', 1)"
    sign = f"regexp_extract({token}, '^([+-]?)', 1)"
    digits = f"regexp_extract({token}, '^[+-]?([0-9]*)', 1)"
    whole = f"({sign} || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END)"
    pattern = _DECIMAL_TOKEN.replace(r"\z", "$")
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN -1 "
            f"WHEN regexp_matches({token}, '{pattern}') AND regexp_matches({token}, '[0-9]') "
            f"THEN TRY_CAST({whole} AS INTEGER) END)")


def road_width_sql(t: str) -> str:
    number = f"regexp_extract({t}, '{_ROAD_WIDTH.replace(chr(92) + 'z', '$')}', 1)"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(-1 AS DECIMAL(10,0)) "
            f"WHEN {number} <> '' THEN TRY_CAST({number} AS DECIMAL(10,0)) END)")
