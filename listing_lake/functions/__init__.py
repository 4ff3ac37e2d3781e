"""Column-level parsers: each takes raw string Columns and returns a typed Column.

They are built only from Spark's built-in expressions, so they stay inside
whole-stage code generation and never fail on odd input, whatever the ANSI
setting: every conversion is guarded by a pattern and done with ``try_cast``.
"""

from listing_lake.functions.address import (
    address_city,
    address_district,
    address_road,
    address_ward,
)
from listing_lake.functions.area import parse_area
from listing_lake.functions.counts import parse_floors, parse_road_width, parse_rooms, whole_count
from listing_lake.functions.ids import listing_id
from listing_lake.functions.price import price_amount, price_arm, price_vnd

__all__ = [
    "address_city", "address_district", "address_road", "address_ward",
    "parse_area", "parse_floors", "parse_road_width", "parse_rooms", "whole_count",
    "listing_id", "price_amount", "price_arm", "price_vnd",
]
