"""Prices known by a day, survival, and figures that are kept between days."""

import math

import pytest
from pyspark.sql import functions as F

from listing_lake.operators import dashboard, timeline
from listing_lake.operators.curate import curate_listings, curated_projection
from listing_lake.operators.merge import new_listings
from listing_lake.plans.dashboard import refresh_dashboard
from listing_lake.schemas import CURATED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tests.oracle import assert_same, duckdb_over


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return (spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/raw_listings.parquet"),
            spark.read.schema(CURATED_SCHEMA).parquet(f"{folder}/listing_history.parquet"), duckdb_over(folder))


def test_price_as_of_matches_a_join_of_all_pairs(tables):
    raw, history, con = tables
    assert_same(timeline.price_as_of(raw, history), con, timeline.PRICE_AS_OF_SQL)


def test_survival_matches_counting_at_risk_listings(tables):
    raw, _, con = tables
    assert_same(timeline.sale_survival(raw), con, timeline.SALE_SURVIVAL_SQL, digits=12)


def sightings(spark, rows):
    """Raw rows of made-up listings: url, day, price text."""
    filled = [{**dict.fromkeys(RAW_COLUMNS, ""), "url": url, "date": f"2025-06-{day:02}", "price": price, "area": "50 m2",
               "location": "Quận A"} for url, day, price in rows]
    return spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS) for row in filled], RAW_SCHEMA)


def test_survival_by_hand(spark):
    # a is gone after 2 days, b after 4; c and d are still there, d for only a day
    raw = sightings(spark, [("a", 1, "1 tỷ"), ("a", 3, "1 tỷ"), ("b", 1, "1 tỷ"), ("b", 5, "1 tỷ"), ("c", 10, "1 tỷ"), ("c", 20, "1 tỷ"),
                            ("d", 19, "1 tỷ"), ("d", 20, "1 tỷ")])
    got = [tuple(r) for r in timeline.sale_survival(raw).orderBy("days").collect()]
    assert got == [("A", 2, 3, 1, pytest.approx(2 / 3)), ("A", 4, 2, 1, pytest.approx(1 / 3))]


def test_price_as_of_by_hand(spark):
    raw = sightings(spark, [("a", 1, "Thỏa thuận"), ("a", 2, "3 tỷ"), ("a", 2, "2 tỷ"), ("a", 4, ""), ("", 4, "1 tỷ"), (None, 4, "1 tỷ")])
    history = spark.createDataFrame([], CURATED_SCHEMA)
    assert [tuple(r) for r in timeline.price_as_of(raw, history).orderBy("date").collect()] == [
        ("a", "2025-06-01", None, None), ("a", "2025-06-02", 2e9, "2025-06-02"), ("a", "2025-06-04", 2e9, "2025-06-02")]


def test_refreshed_counts_equal_a_recount(spark, tables, scratch):
    raw, history, con = tables
    new = new_listings(curate_listings(raw), history)
    whole = dashboard.refreshed_counts(dashboard.listing_counts(history), new, raw)
    assert_same(whole, con, dashboard.REFRESHED_COUNTS_SQL)
    # in two steps, the second from what the first left; then again from a day on, as after a late snapshot
    early, expected = F.col("date") <= "2025-07-10", sorted(map(str, whole.collect()))
    refresh_dashboard(spark, scratch, history, new.where(early), raw.where(early))
    for since in (None, None, "2025-07-20", "2025-05-01"):
        assert sorted(map(str, refresh_dashboard(spark, scratch, history, new, raw, since).collect())) == expected


def test_price_summaries_answer_any_range(spark, tables):
    raw = tables[0].unionByName(tables[0])
    summaries = dashboard.daily_price_summaries(raw).cache()
    prices = {}
    for r in curated_projection(raw).select("district", "date", "url", F.round("price").alias("price")).collect():
        key = r.district, r.date, r.url
        prices[key] = min(prices.get(key, math.inf), r.price)

    def check(row, first, last):
        own = sorted(p for (district, date, _), p in prices.items() if district == row.district and first <= date <= last)
        assert row.prices == len(own)
        found = [row.p25, row.p50, row.p75]
        assert found == sorted(found)
        for share, value in zip((0.25, 0.5, 0.75), found):
            ranks = [i for i, p in enumerate(own, 1) if p == value]
            aim = math.ceil(share * len(own))
            assert ranks and min(abs(rank - aim) for rank in ranks) <= math.ceil(0.02 * len(own))

    for row in dashboard.rolling_price_quartiles(summaries).where("date > '2025-08-01'").limit(300).collect():
        first = spark.sql(f"SELECT date_sub('{row.date}', 29)").first()[0]
        check(row, str(first), row.date)
    for row in dashboard.price_quartiles_between(summaries, "2025-06-10", "2025-08-20").collect():
        check(row, "2025-06-10", "2025-08-20")
