"""Properties: parsers never throw and agree with their SQL statements on
arbitrary text; curated URLs are unique; history passes the merge unchanged."""

import decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_lake.functions import (
    address_district,
    address_road,
    parse_area,
    parse_floors,
    parse_road_width,
    price_arm,
    price_vnd,
)
from listing_lake.functions.address import DISTRICT_PREFIXES, ROAD_PREFIXES, address_part_sql
from listing_lake.functions.area import area_sql
from listing_lake.functions.counts import road_width_sql, whole_count_sql
from listing_lake.functions.price import arm_sql, vnd_sql
from listing_lake.operators import curate, merge
from listing_lake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_SCHEMA

TOKENS = ["0", "1", "2", "5", "9", "12", ",", ".", " ", "  ", "\t", "\n", "\x0b", "\xa0", "m2",
          "m²", "m", "M", "tỷ", "Tỷ", "triệu", "ngàn", "nghìn", "/", "-", "+", "e", "lầu",
          "Quận ", "quận", "Đường", "phố ", "Xã", "Phường", "Hà Nội", "a", "Đ", ", "]

texts = st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), max_size=7).map("".join),
                  st.text(max_size=8))


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


@settings(max_examples=25, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(texts, texts), min_size=40, max_size=80))
def test_parsers_agree_with_sql(spark, values):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame(values, "a string, b string")
    ours = df.select(
        "a", "b", parse_area(F.col("a")).alias("area"), parse_floors(F.col("a")).alias("floors"),
        parse_road_width(F.col("a")).alias("width"), price_arm(F.col("a")).alias("arm"),
        price_vnd(F.col("a"), parse_area(F.col("b"))).alias("vnd"),
        address_road(F.col("a")).alias("road"), address_district(F.col("a")).alias("district"),
    ).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, a VARCHAR, b VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(i, a, b) for i, (a, b) in enumerate(values)])
    theirs = con.execute(f"""
        SELECT a, b, {area_sql('a')}, {whole_count_sql('a')}, {road_width_sql('a')},
               {arm_sql('a')}, {vnd_sql('a', area_sql('b'))},
               {address_part_sql('a', ROAD_PREFIXES)}, {address_part_sql('a', DISTRICT_PREFIXES)}
        FROM t ORDER BY i""").fetchall()
    assert [tuple(norm(v) for v in r) for r in ours] == [tuple(norm(v) for v in r) for r in theirs]


def test_curated_urls_are_unique(spark, data_root):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/odd/raw_listings.parquet")
    curated = curate.curate_listings(raw)
    assert curated.count() == curated.select("url").distinct().count()


def test_history_passes_the_merge_unchanged(spark, data_root):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/odd/raw_listings.parquet")
    history = spark.read.schema(CURATED_SCHEMA).parquet(
        f"{data_root}/odd/listing_history.parquet")
    merged = merge.incremental_merge(history, curate.curate_listings(raw))
    assert history.select(*CURATED_COLUMNS).exceptAll(merged).count() == 0
    assert merged.count() == merged.select("url").distinct().count()
