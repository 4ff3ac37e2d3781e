"""Golden cases for every parser, under ANSI and legacy cast semantics."""

import decimal
import unicodedata

import pytest
from pyspark.sql import functions as F

from listing_lake.functions import (
    address_city,
    address_district,
    address_road,
    address_ward,
    listing_id,
    parse_area,
    parse_floors,
    parse_road_width,
    price_amount,
    price_arm,
    price_vnd,
)
from listing_lake.functions.casts import lenient_cast
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, StringType


# All price, area, count and address texts below are made up for the tests.


def run(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


AREA_CASES = [
    ("50 m2", 50.0), ("50m2", 50.0), ("50", 50.0), ("50. m2", 50.0), (" 50 m2 ", 50.0),
    ("45.5 m2", 45.5), ("1.200 m2", 1.2), ("0 m2", 0.0), ("50 \t m2\n", 50.0),
    ("45,5 m2", None), ("50 m²", None), ("50 M2", None), (".5 m2", None), ("-5 m2", None),
    ("m2", None), ("KXĐ", None), ("", None), (None, None), ("50 m2m2", None),
    ("50 m2", None), ("50 m2 ", None),
]


def test_parse_area(spark, ansi):
    got = run(spark, [c[0] for c in AREA_CASES], parse_area)
    assert got == [c[1] for c in AREA_CASES]


PRICE_CASES = [  # (text, area, arm, vnd)
    ("5 tỷ", 50.0, "total_billion", 5e9), ("5tỷ", 50.0, "total_billion", 5e9),
    ("5,5 tỷ", 50.0, "total_billion", 5.5e9), ("5.5 tỷ", 50.0, "total_billion", 5.5e9),
    ("4,1 tỷ", 50.0, "total_billion", 4099999999.9999995),
    ("3/4 tỷ", 50.0, "total_billion", 3e9), ("0 tỷ", 50.0, "total_billion", 0.0),
    ("850 triệu", 50.0, "total_million", 850e6), ("1.200 triệu", 50.0, "total_million", 1.2e6),
    ("2 tỷ 500 triệu", 50.0, "total_million", 2e6), ("900 ngàn", 50.0, "total_thousand", 9e5),
    ("120 triệu / m2", 50.0, "unit_million", 6e9), ("120 triệu/m2", 50.0, "unit_million", 6e9),
    ("120 triệu / m2", None, "unit_million", None),
    ("1,5 tỷ / m2", 50.0, "unit_billion", 75e9), ("2 tỷ / m2", 50.0, "unit_billion", 2e9),
    ("8 tỷ / m2", None, "unit_billion", 8e9),
    ("500 ngàn / m2", 50.0, "unit_thousand", 25e6),
    ("1.200,5 tỷ", 50.0, "total_billion", None), ("Từ 5 tỷ", 50.0, "total_billion", None),
    (" 5 tỷ", 50.0, "total_billion", None),
    ("Thỏa thuận", 50.0, None, None), ("15 triệu / tháng", 50.0, None, None),
    ("120 triệu / m²", 50.0, None, None), ("5 Tỷ", 50.0, None, None),
    ("900 nghìn", 50.0, None, None), ("", 50.0, None, None), (None, 50.0, None, None),
    ("5 tỷ ", 50.0, None, None),
    ("5 tổ tỷ", 50.0, None, None),  # decomposed accents, made up for the test
]


def test_price_rules(spark, ansi):
    df = spark.createDataFrame([(p, a) for p, a, _, _ in PRICE_CASES], "p string, a double")
    rows = df.select(price_arm(F.col("p")), price_vnd(F.col("p"), F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [(arm, vnd) for _, _, arm, vnd in PRICE_CASES]


def test_price_amount(spark, ansi):
    cases = [("5,5 tỷ", 5.5), ("5.5 tỷ", 5.5), ("1.200 triệu", 1.2), ("850 triệu", 850.0),
             ("5. tỷ", 5.0), ("1.200,5 tỷ", None), (" 5 tỷ", None), ("Từ 5 tỷ", None),
             ("Thỏa thuận", None), ("", None), (None, None), (".,", None), ("5d tỷ", 5.0)]
    assert run(spark, [c[0] for c in cases], price_amount) == [c[1] for c in cases]


COUNT_CASES = [
    ("4 lầu", 4), ("4 tầng", 4), ("4", 4), ("2.5 lầu", 2), ("45.", 45), (".5", 0),
    ("-2.5 lầu", -2), ("+3", 3), ("", -1), (None, -1), ("3PN", None), ("2,5 lầu", None),
    ("nhiều lầu", None), (" 4 lầu", None), ("1e2", None), ("99999999999 lầu", None),
    ("2147483647", 2147483647), ("2147483648", None), ("-", None), ("4\tlầu", None),
]


def test_floors_and_rooms(spark, ansi):
    expected = [c[1] for c in COUNT_CASES]
    assert run(spark, [c[0] for c in COUNT_CASES], parse_floors) == expected


ROAD_CASES = [
    ("6m", 6), ("6 m", 6), ("6", 6), ("2.5m", 3), ("4.4m", 4), ("-2.5m", -3), ("", -1),
    (None, -1), ("3,5m", None), ("6M", None), ("m", None), ("---", None), ("6mm", None),
    ("12345678901", None), (" 7 ", 7),
]


def test_road_width(spark, ansi):
    got = run(spark, [c[0] for c in ROAD_CASES], parse_road_width)
    assert got == [None if c[1] is None else decimal.Decimal(c[1]) for c in ROAD_CASES]


ADDRESS_CASES = [
    ("Đường Láng, Phường Láng Hạ, Quận Đống Đa, Hà Nội", "Láng", "Láng Hạ", "Đống Đa"),
    ("phố Huế , quận Hai Bà Trưng", "Huế", None, "Hai Bà Trưng"),
    ("Xã An Khánh, Huyện Hoài Đức", None, "An Khánh", "Hoài Đức"),
    ("Thị trấn Trâu Quỳ, Huyện Gia Lâm", None, None, "Gia Lâm"),
    ("Thị xã Sơn Tây, Hà Nội", None, "Sơn Tây", None),
    ("Xã Đường Lâm, Thị xã Sơn Tây", "Lâm", "Đường Lâm", None),
    ("Quận Ba Đình, Thành phố Hà Nội", "Hà Nội", None, "Ba Đình"),
    ("Đường Láng Quận Đống Đa", "Láng Quận Đống Đa", None, "Đống Đa"),
    ("QUẬN BA ĐÌNH", None, None, None), ("", None, None, None), (None, None, None, None),
    (unicodedata.normalize("NFD", "Quận Ba Đình, Hà Nội"), None, None, None),
    ("Quận\u00a0Ba Đình", None, None, None),
    ("Quận Ba Đình", None, None, None),
    ("Đường  , Quận X", "", None, "X"),
]


def test_address_parts(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in ADDRESS_CASES], "v string")
    rows = df.select(address_road(F.col("v")), address_ward(F.col("v")),
                     address_district(F.col("v")), address_city(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [(c[1], c[2], c[3], "Hà Nội") for c in ADDRESS_CASES]


def test_listing_id(spark):
    urls = ["https://listings.example/p-1.html", "", "https://listings.example/p-55636.html",
            "https://listings.example/p-375403.html"]
    assert run(spark, urls, listing_id) == [23441408, 142593372, -1900209371, -1900209371]


@pytest.mark.parametrize("target,cases", [
    (DoubleType(), [("50", 50.0), (" 50 ", 50.0), ("1e2", 100.0), ("50 m2", None),
                    ("5d", None), ("NaN", None), ("", None), (None, None)]),
    (IntegerType(), [("4", 4), ("4.7", 4), (" -3 ", -3), (".5", 0), ("4 lầu", None),
                     ("1e2", None), ("99999999999", None), ("", None)]),
    (DecimalType(10, 0), [("2.5", decimal.Decimal(3)), ("6", decimal.Decimal(6)),
                          ("12345678901", None), ("x", None)]),
])
def test_lenient_cast(spark, ansi, target, cases):
    got = run(spark, [c[0] for c in cases], lambda c: lenient_cast(c, StringType(), target))
    assert got == [c[1] for c in cases]
