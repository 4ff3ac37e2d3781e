"""Market analytics and crawl monitoring against DuckDB and by hand."""

import math

import pytest

from listing_lake.operators import lifecycle, market, monitoring
from listing_lake.schemas import CURATED_SCHEMA, RAW_SCHEMA
from tests.oracle import assert_same, duckdb_over, rows_of

HISTORY_ORACLES = {
    "district_price_summary": (market.district_price_summary, market.DISTRICT_PRICE_SUMMARY_SQL),
    "district_price_histogram": (market.district_price_histogram,
                                 market.DISTRICT_PRICE_HISTOGRAM_SQL),
    "area_price_bands": (market.area_price_bands, market.AREA_PRICE_BANDS_SQL),
    "inventory_mix": (market.inventory_mix, market.INVENTORY_MIX_SQL),
    "road_premium": (market.road_premium, market.ROAD_PREMIUM_SQL),
}

RAW_ORACLES = {
    "price_rule_mix": (monitoring.price_rule_mix, monitoring.PRICE_RULE_MIX_SQL),
    "raw_duplicate_rows": (monitoring.raw_duplicate_rows, monitoring.RAW_DUPLICATE_ROWS_SQL),
    "url_variant_groups": (monitoring.url_variant_groups, monitoring.URL_VARIANT_GROUPS_SQL),
    "top_sighted_urls": (monitoring.top_sighted_urls, monitoring.TOP_SIGHTED_URLS_SQL),
    "listing_sightings": (monitoring.listing_sightings, monitoring.LISTING_SIGHTINGS_SQL),
    "district_daily_inventory": (monitoring.district_daily_inventory,
                                 monitoring.DISTRICT_DAILY_INVENTORY_SQL),
    "daily_distinct_urls_approx": (monitoring.daily_distinct_urls_approx,
                                   monitoring.DAILY_DISTINCT_URLS_APPROX_SQL),
    "listing_price_changes": (lifecycle.listing_price_changes,
                              lifecycle.LISTING_PRICE_CHANGES_SQL),
    "listing_relists": (lifecycle.listing_relists, lifecycle.LISTING_RELISTS_SQL),
    "district_weekly_price_trend": (lifecycle.district_weekly_price_trend,
                                    lifecycle.DISTRICT_WEEKLY_PRICE_TREND_SQL),
    "district_absorption": (lifecycle.district_absorption, lifecycle.DISTRICT_ABSORPTION_SQL),
    "price_cut_before_exit": (lifecycle.price_cut_before_exit,
                              lifecycle.PRICE_CUT_BEFORE_EXIT_SQL),
    "district_time_on_market": (lifecycle.district_time_on_market,
                                lifecycle.DISTRICT_TIME_ON_MARKET_SQL),
    "repost_detection": (lifecycle.repost_detection, lifecycle.REPOST_DETECTION_SQL),
    "agent_concentration": (lifecycle.agent_concentration, lifecycle.AGENT_CONCENTRATION_SQL),
    "price_band_turnover": (lifecycle.price_band_turnover, lifecycle.PRICE_BAND_TURNOVER_SQL),
}


def history(spark, folder):
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{folder}/listing_history.parquet")


def raw(spark, folder):
    return spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/raw_listings.parquet")


@pytest.mark.parametrize("name", sorted(HISTORY_ORACLES))
def test_history_measures_match_duckdb(spark, data_root, name):
    fn, sql = HISTORY_ORACLES[name]
    folder = f"{data_root}/odd"
    assert_same(fn(history(spark, folder)), duckdb_over(folder), sql, digits=14)


@pytest.mark.parametrize("name", sorted(RAW_ORACLES))
def test_raw_measures_match_duckdb(spark, data_root, name):
    fn, sql = RAW_ORACLES[name]
    folder = f"{data_root}/odd"
    assert_same(fn(raw(spark, folder)), duckdb_over(folder), sql, digits=14)


def test_unit_price_and_fit_close_to_duckdb(spark, data_root):
    folder = f"{data_root}/odd"
    con = duckdb_over(folder)
    ours = rows_of(market.district_unit_price(history(spark, folder)).collect(), 10)
    theirs = rows_of(con.execute(market.DISTRICT_UNIT_PRICE_SQL).fetchall(), 10)
    assert ours == theirs
    fit = {(r.district, r.is_total): r for r in market.area_price_fit(history(spark, folder)).collect()}
    expected = con.execute("""
        SELECT district, false, count(*), corr(area, round(price) / 1e9),
               regr_slope(round(price) / 1e9, area), regr_intercept(round(price) / 1e9, area)
        FROM listing_history GROUP BY district
        UNION ALL
        SELECT NULL, true, count(*), corr(area, round(price) / 1e9),
               regr_slope(round(price) / 1e9, area), regr_intercept(round(price) / 1e9, area)
        FROM listing_history""").fetchall()
    assert len(fit) == len(expected)
    for district, total, n, corr, slope, intercept in expected:
        row = fit[(district, total)]
        assert row.listings == n
        for got, want in ((row.corr, corr), (row.slope, slope), (row.intercept, intercept)):
            if want is None or math.isnan(want):
                assert got is None
            else:
                assert got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_fit_is_null_when_undefined(spark):
    rows = [("a", 50.0, 1e9), ("b", 40.0, 1e9), ("b", 40.0, 2e9), ("c", 30.0, 3e9), ("c", 60.0, 3e9)]
    df = spark.createDataFrame(rows, "district string, area double, price double")
    fit = {r.district: r for r in market.area_price_fit(df).collect() if not r.is_total}
    assert (fit["a"].corr, fit["a"].slope) == (None, None)         # one row
    assert (fit["b"].corr, fit["b"].slope) == (None, None)         # constant area
    assert fit["c"].corr is None and fit["c"].slope == 0.0         # constant price


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_quantiles_within_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = market.district_price_quantiles_approx(history(spark, folder)).collect()
    prices = {}
    for r in history(spark, folder).collect():
        prices.setdefault(r.district, []).append(float(round(r.price)))
    for row in got:
        values = sorted(prices[row.district])
        n = len(values)
        assert row.listings == n
        picked = [row.p10, row.p25, row.p50, row.p75, row.p90]
        assert picked == sorted(picked)
        for q, value in zip([0.1, 0.25, 0.5, 0.75, 0.9], picked):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n)


def test_distinct_urls_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.date: (r.rows, r.approx_urls)
           for r in monitoring.daily_distinct_urls_approx(raw(spark, folder)).collect()}
    exact = dict(duckdb_over(folder).execute(
        "SELECT date, count(DISTINCT CASE WHEN url <> '' THEN url END) FROM raw_listings "
        "GROUP BY date").fetchall())
    assert set(got) == set(exact)
    for day, true_count in exact.items():
        estimate = got[day][1]
        if true_count <= 100:
            assert estimate == true_count
        else:
            assert abs(estimate - true_count) <= 0.05 * true_count


def test_sql_serving_binds_parameters(spark, data_root, scratch):
    from pyspark.sql import functions as F
    from listing_lake.sources.catalog import register_table
    from listing_lake.sources.serving import DISTRICT_DASHBOARD_SQL, serve_sql
    name = "serving_test.listings"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS serving_test LOCATION '{scratch}/ns'")
    register_table(spark, name, f"{data_root}/odd/listing_history.parquet", CURATED_SCHEMA)
    served = {r.district: r.listings for r in
              serve_sql(spark, name, DISTRICT_DASHBOARD_SQL, {"min_area": 60}).collect()}
    direct = {r.district: r["count"] for r in history(spark, f"{data_root}/odd")
              .where(F.col("area") >= 60).groupBy("district").count().collect()}
    assert served == direct


def test_bands_survive_huge_areas(spark):
    rows = [("a", 1e15, 5e9), ("a", 30.0, 6e9), ("b", 1e300, 7e9)]
    df = spark.createDataFrame(rows, "district string, area double, price double")
    got = {r.band: r.listings for r in market.area_price_bands(df).collect()}
    assert got == {1: 1, None: 2}


def test_template_ranking_is_limited_before_its_shuffle(spark, data_root):
    plan = lifecycle.agent_concentration(raw(spark, f"{data_root}/odd"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("measure", [
    lifecycle.district_absorption, lifecycle.agent_concentration, lifecycle.price_band_turnover,
    lifecycle.price_cut_before_exit, lifecycle.repost_detection, monitoring.listing_sightings])
def test_raw_rows_are_parsed_once(spark, data_root, measure):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused
    try:
        plan = measure(raw(spark, f"{data_root}/odd"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len([line for line in scans if "price:string" in line]) == 1
