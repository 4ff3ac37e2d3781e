"""Road, ward and district names from a comma-separated address.

Each part is found independently: the leftmost prefix word, in lower case or
with a capital first letter, followed by whitespace, and then the text up to
the next comma.  Matching is by code point: upper-case or decomposed prefixes do
not match, and a prefix inside a longer name (``Thị xã``) does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.text import ASCII_WS

# Prefix words of each address part (road or street; ward or commune;
# urban or rural district), lower case and capitalised.
ROAD_PREFIXES = ("đường", "phố", "Đường", "Phố")
WARD_PREFIXES = ("phường", "xã", "Phường", "Xã")
DISTRICT_PREFIXES = ("quận", "huyện", "Quận", "Huyện")

# The one city the crawl covers.
CITY = "Hà Nội"


def prefix_pattern(prefixes) -> str:
    return "(?:" + "|".join(prefixes) + ")" + ASCII_WS + "+([^,]+)"


def address_part(location: Column, prefixes) -> Column:
    """Name after the leftmost prefix, spaces trimmed; NULL when no prefix matches.

    A match always captures at least one character, so an empty capture means
    no match, and the pattern runs once per row.
    """
    captured = F.regexp_extract(location, prefix_pattern(prefixes), 1)
    return F.when(captured != "", F.trim(captured))


def address_road(location: Column) -> Column:
    return address_part(location, ROAD_PREFIXES)


def address_ward(location: Column) -> Column:
    return address_part(location, WARD_PREFIXES)


def address_district(location: Column) -> Column:
    return address_part(location, DISTRICT_PREFIXES)


def address_city(location: Column, city: str = CITY) -> Column:
    """The crawl's city, whatever the address says."""
    return F.lit(city)


def address_part_sql(loc: str, prefixes) -> str:
    pattern = prefix_pattern(prefixes)
    return (f"(CASE WHEN regexp_matches({loc}, '{pattern}') "
            f"THEN trim(regexp_extract({loc}, '{pattern}', 1), ' ') END)")
