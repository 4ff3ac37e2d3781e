"""Validation, curation and deduplication."""

import pytest
from pyspark.sql import functions as F

from listing_lake.operators import curate
from listing_lake.schemas import CURATED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tests.oracle import assert_same, duckdb_over


def raw_rows(spark, rows):
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def sighting(url, date, price="5 tỷ", area="50 m2", title="t", **kw):
    """A made-up raw sighting for the tests."""
    return dict(title=title, url=url, price=price, area=area, dimensions="5x10m", direction="",
                location="Đường A, Phường B, Quận C", floors="4 lầu", rooms="", road_width="6m",
                date=date, **kw)


def test_curated_schema_and_values(spark):
    df = curate.curate_listings(raw_rows(spark, [sighting("u1", "2025-08-10")]))
    assert [(f.name, f.dataType) for f in df.schema.fields] == \
        [(f.name, f.dataType) for f in CURATED_SCHEMA.fields]
    row = df.collect()[0]
    assert (row.road, row.ward, row.district, row.city, row.area, row.floors, row.rooms,
            int(row.road_width), row.price) == ("A", "B", "C", "Hà Nội", 50.0, 4, -1, 6, 5e9)


def test_earliest_valid_sighting_wins(spark):
    rows = [sighting("u1", "2025-08-11", price="9 tỷ"),
            sighting("u1", "2025-08-10", price="7 tỷ"),
            sighting("u2", "2025-08-10", price="Thỏa thuận"),   # invalid on day 1
            sighting("u2", "2025-08-12", price="3 tỷ"),
            sighting("u3", "2025-08-10", price="8 tỷ"),
            sighting("u3", "2025-08-10", price="6 tỷ"),         # same day, edited price
            sighting("U3", "2025-08-10"), sighting("u3?ref=x", "2025-08-10"),
            sighting("", "2025-08-01"), sighting(None, "2025-08-01"), sighting(" ", "2025-08-01")]
    got = {r.url: (r.date, r.price) for r in curate.curate_listings(raw_rows(spark, rows)).collect()}
    assert got == {"u1": ("2025-08-10", 7e9), "u2": ("2025-08-12", 3e9),
                   "u3": ("2025-08-10", 6e9), "U3": ("2025-08-10", 5e9),
                   "u3?ref=x": ("2025-08-10", 5e9), " ": ("2025-08-01", 5e9)}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_result_does_not_depend_on_partitioning(spark, data_root, partitions):
    raw = spark.read.parquet(f"{data_root}/odd/raw_listings.parquet")
    base = sorted(curate.curate_listings(raw).collect())
    shuffled = raw.repartition(partitions, F.rand(seed=partitions))
    assert sorted(curate.curate_listings(shuffled).collect()) == base


def test_rejects_and_projection_cover_every_row(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_listings.parquet")
    kept = curate.curated_projection(raw).count()
    rejected = curate.curate_rejects(raw)
    assert kept + rejected.count() == raw.count()
    quality = curate.daily_parse_quality(raw).collect()
    for q in quality:
        assert q.raw_rows == q.url_rejects + q.area_rejects + q.price_rejects + q.valid_rows


def test_dedup_keeps_whole_rows(spark):
    rows = [sighting("u1", "2025-08-11", price="1 tỷ"), sighting("u1", "2025-08-10", price="2 tỷ"),
            sighting(None, "2025-08-12"), sighting(None, "2025-08-09", price="x")]
    got = sorted((r.url or "", r.date, r.price)
                 for r in curate.dedup_by_url(raw_rows(spark, rows)).collect())
    assert got == [("", "2025-08-09", "x"), ("u1", "2025-08-10", "2 tỷ")]


def test_curation_has_one_shuffle_and_no_python(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/raw_listings.parquet")
    plan = curate.curate_listings(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    # repeats of one URL are combined before the shuffle, so a pinned listing
    # reaches the reducer as one row per map task
    exchange_at = plan.index("Exchange hashpartitioning(url")
    assert "partial_min(struct" in plan[exchange_at:]


ORACLES = {
    "filter_url": (curate.filter_url, curate.FILTER_URL_SQL),
    "filter_area": (curate.filter_area, curate.FILTER_AREA_SQL),
    "filter_price": (curate.filter_price, curate.FILTER_PRICE_SQL),
    "curated_projection": (curate.curated_projection, curate.CURATED_PROJECTION_SQL),
    "curate_listings": (curate.curate_listings, curate.CURATE_LISTINGS_SQL),
    "dedup_by_url": (curate.dedup_by_url, curate.DEDUP_BY_URL_SQL),
    "curate_rejects": (curate.curate_rejects, curate.CURATE_REJECTS_SQL),
    "daily_parse_quality": (curate.daily_parse_quality, curate.DAILY_PARSE_QUALITY_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_duckdb(spark, data_root, name, folder):
    fn, sql = ORACLES[name]
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/{folder}/raw_listings.parquet")
    assert_same(fn(raw), duckdb_over(f"{data_root}/{folder}"), sql)


def test_same_result_without_ansi(spark, data_root):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/odd/raw_listings.parquet")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(curate.curate_listings(raw).collect())
        strict_rejects = sorted(curate.curate_rejects(raw).collect(), key=str)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert sorted(curate.curate_listings(raw).collect()) == strict
        assert sorted(curate.curate_rejects(raw).collect(), key=str) == strict_rejects
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
