"""Factors of the asking price, against a regression with a column per district."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_lake.operators.curate import curate_listings
from listing_lake.operators.merge import incremental_merge
from listing_lake.operators.price_drivers import price_drivers
from listing_lake.operators.valuation import IMPLAUSIBLE_PRICES_SQL, implausible_prices
from listing_lake.schemas import CURATED_SCHEMA, RAW_SCHEMA
from tests.oracle import assert_same, duckdb_over

COUNTED = ["floors", "rooms", "road_width"]


def factors(listings):
    return {r.attribute: (r.listings, r.coefficient) for r in price_drivers(listings).collect()}


def homes(spark, rows):
    """Made-up listings: district, area, floors, rooms, road width, price."""
    return spark.createDataFrame(rows, "district string, area double, floors int, rooms int, road_width int, price double")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_a_column_per_district(spark, data_root, folder):
    history = spark.read.schema(CURATED_SCHEMA).parquet(f"{data_root}/{folder}/listing_history.parquet")
    rows = history.where("area > 0 and price > 0").collect()
    places = sorted({str(r.district) for r in rows})
    terms = []
    for r in rows:
        counts = [None if r[c] in (None, -1) else float(r[c]) for c in COUNTED]
        terms.append([np.log(r.area), *[c or 0.0 for c in counts], *[float(c is None) for c in counts],
                      *[float(str(r.district) == place) for place in places]])
    expected = np.linalg.lstsq(np.array(terms), np.log([r.price for r in rows]), rcond=None)[0]
    found = factors(history)
    assert [found[name][1] for name in ("area", *COUNTED)] == pytest.approx(expected[:4].tolist(), rel=1e-6, abs=1e-9)
    assert [found[name][0] for name in ("area", *COUNTED)] == [
        len(rows), *[sum(r[c] not in (None, -1) for r in rows) for c in COUNTED]]
    dearer = factors(history.withColumn("price", F.col("price") * 7))
    assert [dearer[name][1] for name in found] == pytest.approx([found[name][1] for name in found], rel=1e-6, abs=1e-9)


def test_what_the_listings_leave_open_is_null(spark):
    # rooms are always twice the floors, the road is never given, and area acts with power 1
    rows = [(place, area, floors, 2 * floors, None if floors == 1 else -1, level * area * 1.05 ** floors)
            for place, level in (("A", 1e7), (None, 3e7)) for area in (30.0, 50.0, 80.0) for floors in (1, 2, 5)]
    found = factors(homes(spark, rows + [("A", 0.0, 1, 1, 1, 1e9), ("A", 50.0, 1, 1, 1, None)]))
    assert found == {"area": (18, pytest.approx(1.0)), "floors": (18, None), "rooms": (18, None), "road_width": (0, None)}
    assert set(factors(homes(spark, [])).values()) == {(0, None)}
    assert factors(homes(spark, rows[:1]))["area"] == (1, None)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_implausible_prices_match_sql(spark, data_root, folder):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/{folder}/raw_listings.parquet")
    history = spark.read.schema(CURATED_SCHEMA).parquet(f"{data_root}/{folder}/listing_history.parquet")
    merged = incremental_merge(history, curate_listings(raw))
    found = implausible_prices(merged)
    assert not found.isEmpty()
    assert_same(found, duckdb_over(f"{data_root}/{folder}"), IMPLAUSIBLE_PRICES_SQL)
    assert sorted(map(str, implausible_prices(merged.unionByName(merged)).collect())) == sorted(map(str, found.collect()))
