"""Raw zone, the published table, the daily transform and the streams."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from listing_lake.operators import curate, merge
from listing_lake.plans import ingest
from listing_lake.plans.ingest import daily_crawl_and_publish, ingest_daily_snapshots
from listing_lake.plans.transform import rebuild_curated_table, transform_run
from listing_lake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, PAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from listing_lake.sources import pages
from listing_lake.sources.catalog import conform, read_table, register_table, replace_table
from listing_lake.sources.raw_zone import scan_snapshots, write_snapshots
from listing_lake.streaming.increment import daily_increment, folded_through
from listing_lake.streaming.page_stream import page_extract_stream


def odd(spark, data_root, name, schema):
    return spark.read.schema(schema).parquet(f"{data_root}/odd/{name}.parquet")


def table_name():
    return f"lake_test_{uuid.uuid4().hex[:8]}.listings"


def multiset(df):
    return sorted((tuple("" if v is None else str(v) for v in r) for r in df.collect()))


def test_snapshot_rerun_replaces_only_its_day(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    root = f"{scratch}/raw"
    write_snapshots(raw, root)
    days = sorted(r[0] for r in raw.select("date").distinct().collect())
    write_snapshots(raw.where(F.col("date") == days[-1]), root)
    zone = scan_snapshots(spark, root)
    assert [f.dataType.simpleString() for f in zone.schema.fields] == ["string"] * 11
    assert multiset(zone) == multiset(raw)
    before = multiset(zone.where(F.col("date") != days[0]))
    write_snapshots(raw.where(F.col("date") == days[0]).limit(1), root)
    assert multiset(scan_snapshots(spark, root).where(F.col("date") != days[0])) == before
    assert scan_snapshots(spark, root).where(F.col("date") == days[0]).count() == 1


def test_mixed_or_empty_zone(spark, data_root, scratch):
    assert scan_snapshots(spark, f"{scratch}/missing").count() == 0
    os.makedirs(f"{scratch}/empty")
    assert scan_snapshots(spark, f"{scratch}/empty").count() == 0
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA).limit(20)
    write_snapshots(raw, f"{scratch}/mixed")
    raw.write.parquet(f"{scratch}/flat")
    flat_file = next(f for f in os.listdir(f"{scratch}/flat") if f.endswith(".parquet"))
    os.link(f"{scratch}/flat/{flat_file}", f"{scratch}/mixed/data-20250810.parquet")
    with pytest.raises(ValueError):
        scan_snapshots(spark, f"{scratch}/mixed")


def test_missing_table_is_empty_and_broken_table_fails(spark, scratch):
    assert read_table(spark, table_name(), CURATED_SCHEMA).count() == 0
    broken = f"{scratch}/broken"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "w") as handle:
        handle.write("not parquet")   # made-up corrupt file for the test
    name = table_name()
    register_table(spark, name, broken, CURATED_SCHEMA, namespace_location=f"{scratch}/ns")
    with pytest.raises(Exception):
        read_table(spark, name, CURATED_SCHEMA).collect()


def test_failed_publish_leaves_previous_version(spark, data_root, scratch):
    name = table_name()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    history = odd(spark, data_root, "listing_history", CURATED_SCHEMA)
    replace_table(spark, name, history, f"{scratch}/table")
    failing = history.withColumn("price", F.when(F.col("price") > 0, F.raise_error("boom"))
                                 .otherwise(F.col("price")))
    with pytest.raises(Exception):
        replace_table(spark, name, failing, f"{scratch}/table")
    assert multiset(spark.table(name)) == multiset(history)


def test_conform_casts_by_name(spark):
    df = spark.createDataFrame([("4", "x", "keep"), ("x", "50", "also")],
                               "floors string, area string, extra string")
    out = conform(df, CURATED_SCHEMA)
    assert out.columns == ["floors", "area", "extra"]
    assert [tuple(r) for r in out.collect()] == [(4, None, "keep"), (None, 50.0, "also")]


def test_transform_run_twice(spark, data_root, scratch):
    name = table_name()
    root = f"{data_root}/odd/raw_listings.parquet"
    register_table(spark, name, f"{data_root}/odd/listing_history.parquet", CURATED_SCHEMA,
                   namespace_location=f"{scratch}/ns")
    first = transform_run(spark, root, name, f"{scratch}/table")
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    history = odd(spark, data_root, "listing_history", CURATED_SCHEMA)
    expected = merge.incremental_merge(history, curate.curate_listings(raw))
    assert multiset(spark.table(name)) == multiset(expected)
    assert first.raw_rows == raw.count()
    assert first.merged_rows == first.new_rows + history.count()
    assert [r.url for r in first.top] == [r.url for r in merge.top_by_price(expected).collect()]
    second = transform_run(spark, root, name, f"{scratch}/table")
    assert second.new_rows == 0 and second.merged_rows == first.merged_rows
    assert multiset(spark.table(name)) == multiset(expected)


def test_rebuild_creates_then_replaces(spark, data_root, scratch):
    name = table_name()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    root = f"{data_root}/odd/raw_listings.parquet"
    rebuild_curated_table(spark, root, name, f"{scratch}/table")
    once = multiset(spark.table(name))
    rebuild_curated_table(spark, root, name, f"{scratch}/table")
    assert multiset(spark.table(name)) == once
    assert len(once) == curate.curate_listings(odd(spark, data_root, "raw_listings", RAW_SCHEMA)).count()


def land_by_day(raw, root, days):
    for day in days:
        write_snapshots(raw.where(F.col("date") == day), root)


def test_stream_in_date_order_equals_batch_and_survives_restart(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    history = odd(spark, data_root, "listing_history", CURATED_SCHEMA)
    days = sorted(r[0] for r in raw.select("date").distinct().collect())[:12]
    zone = f"{scratch}/raw"
    name = table_name()
    register_table(spark, name, f"{data_root}/odd/listing_history.parquet", CURATED_SCHEMA,
                   namespace_location=f"{scratch}/ns")
    land_by_day(raw, zone, days[:5])
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work")
    land_by_day(raw, zone, days[5:])
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work")   # restart
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work")   # nothing new
    expected = merge.incremental_merge(history, curate.curate_listings(
        raw.where(F.col("date").isin(days))))
    assert multiset(spark.table(name)) == multiset(expected)


def test_late_snapshot_never_displaces(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    days = sorted(r[0] for r in raw.select("date").distinct().collect())[:4]
    zone = f"{scratch}/raw"
    name = table_name()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    land_by_day(raw, zone, days[2:])
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work")
    published = {r.url: r for r in spark.table(name).collect()}
    land_by_day(raw, zone, days[:2])            # earlier days arrive late
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work")
    after = {r.url: r for r in spark.table(name).collect()}
    assert all(after[u] == row for u, row in published.items())
    late = curate.curate_listings(raw.where(F.col("date").isin(days[:2])))
    assert set(after) == set(published) | {r.url for r in late.collect()}


def test_page_stream_equals_batch_ingest(spark, data_root, scratch):
    all_pages = odd(spark, data_root, "listing_pages", PAGE_SCHEMA)
    days = sorted(r[0] for r in all_pages.select("crawl_date").distinct().collect())
    source = f"{scratch}/pages"
    for day in days[:3]:
        all_pages.where(F.col("crawl_date") == day).write.mode("append").parquet(source)
    page_extract_stream(spark, source, f"{scratch}/stream-raw", f"{scratch}/checkpoint")
    for day in days[3:6]:
        all_pages.where(F.col("crawl_date") == day).write.mode("append").parquet(source)
    page_extract_stream(spark, source, f"{scratch}/stream-raw", f"{scratch}/checkpoint")
    streamed = spark.read.schema(RAW_SCHEMA).parquet(f"{scratch}/stream-raw").select(*RAW_COLUMNS)
    ingest_daily_snapshots(all_pages.where(F.col("crawl_date").isin(days[:6])), f"{scratch}/batch-raw")
    assert multiset(streamed) == multiset(scan_snapshots(spark, f"{scratch}/batch-raw"))


def test_scheduled_days_publish_everything(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    history = odd(spark, data_root, "listing_history", CURATED_SCHEMA)
    all_pages = odd(spark, data_root, "listing_pages", PAGE_SCHEMA)
    days = sorted(r[0] for r in all_pages.select("crawl_date").distinct().collect())[:3]
    some_pages = all_pages.where(F.col("crawl_date").isin(days))
    zone = f"{scratch}/raw"
    write_snapshots(raw, zone)
    name = table_name()
    register_table(spark, name, f"{data_root}/odd/listing_history.parquet", CURATED_SCHEMA,
                   namespace_location=f"{scratch}/ns")
    reports = daily_crawl_and_publish(spark, some_pages, zone, name, f"{scratch}/table")
    assert len(reports) == 3
    everything = raw.unionByName(pages.raw_listings_from_pages(some_pages))
    expected = merge.incremental_merge(history, curate.curate_listings(everything))
    assert multiset(spark.table(name).select(*CURATED_COLUMNS)) == multiset(expected)


def test_conform_matches_duckdb(spark, data_root):
    from listing_lake.sources.catalog import SCHEMA_CONFORM_SQL
    from tests.oracle import assert_same, duckdb_over
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    assert_same(conform(raw, CURATED_SCHEMA), duckdb_over(f"{data_root}/odd"), SCHEMA_CONFORM_SQL)


def test_transform_run_creates_missing_table(spark, data_root, scratch):
    name = table_name()
    report = transform_run(spark, f"{data_root}/odd/raw_listings.parquet", name, f"{scratch}/table")
    curated = curate.curate_listings(odd(spark, data_root, "raw_listings", RAW_SCHEMA))
    assert report.new_rows == report.merged_rows == curated.count()
    assert [(f.name, f.dataType) for f in spark.table(name).schema.fields] == \
        [(f.name, f.dataType) for f in CURATED_SCHEMA.fields]
    assert multiset(spark.table(name)) == multiset(curated)


def test_stream_over_an_empty_zone(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    name = table_name()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    daily_increment(spark, f"{scratch}/raw", name, f"{scratch}/table", f"{scratch}/work")
    assert spark.table(name).count() == 0


def test_day_filter_prunes_partitions(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    root = f"{scratch}/raw"
    write_snapshots(raw, root)
    one_day = scan_snapshots(spark, root).where(F.col("date") == "2025-06-01").select("url")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-06-01" in plan
    assert "ReadSchema: struct<url:string>" in plan
    assert one_day.count() == raw.where(F.col("date") == "2025-06-01").count()


def test_one_day_is_read_from_its_own_folder(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    write_snapshots(raw, f"{scratch}/raw")
    raw.write.parquet(f"{scratch}/flat")
    day = "2025-06-01"
    expected = multiset(raw.where(F.col("date") == day))
    one_day = scan_snapshots(spark, f"{scratch}/raw", day)
    assert multiset(one_day) == multiset(scan_snapshots(spark, f"{scratch}/flat", day)) == expected != []
    assert {os.path.basename(os.path.dirname(f)) for f in one_day.inputFiles()} == {f"date={day}"}
    assert one_day.schema == scan_snapshots(spark, f"{scratch}/raw").schema
    assert scan_snapshots(spark, f"{scratch}/raw", "1999-01-01").count() == 0


def test_retried_day_adds_nothing(spark, data_root, scratch):
    all_pages = odd(spark, data_root, "listing_pages", PAGE_SCHEMA)
    days = sorted(r[0] for r in all_pages.select("crawl_date").distinct().collect())[:2]
    some_pages = all_pages.where(F.col("crawl_date").isin(days))
    zone = f"{scratch}/raw"
    name = table_name()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    daily_crawl_and_publish(spark, some_pages, zone, name, f"{scratch}/table")
    table, raw_zone = multiset(spark.table(name)), multiset(scan_snapshots(spark, zone))
    reports = daily_crawl_and_publish(spark, some_pages, zone, name, f"{scratch}/table")
    assert [r.new_rows for r in reports] == [0, 0]
    assert multiset(spark.table(name)) == table
    assert multiset(scan_snapshots(spark, zone)) == raw_zone


def test_incremental_days_publish_the_same_table(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    all_pages = odd(spark, data_root, "listing_pages", PAGE_SCHEMA)
    days = sorted(r[0] for r in all_pages.select("crawl_date").distinct().collect())[:4]
    some_pages = all_pages.where(F.col("crawl_date").isin(days))
    tables = []
    for mode in (False, True):
        zone = f"{scratch}/raw-{mode}"
        write_snapshots(raw, zone)
        name = table_name()
        register_table(spark, name, f"{data_root}/odd/listing_history.parquet", CURATED_SCHEMA,
                       namespace_location=f"{scratch}/ns-{mode}")
        daily_crawl_and_publish(spark, some_pages, zone, name, f"{scratch}/table-{mode}",
                                incremental=mode)
        tables.append(multiset(spark.table(name)))
    assert tables[0] == tables[1]


def test_every_micro_batch_is_published_once(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    zone, name = f"{scratch}/raw", table_name()
    raw.where("url is not null").repartition(6).write.parquet(zone)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    versions = daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work", files_per_batch=1)
    assert len(versions) == len(set(versions)) == 6
    before = multiset(spark.table(name))
    assert daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work") == []
    assert multiset(spark.table(name)) == before


def test_no_clock_and_no_second_stream_skips_a_batch(spark, data_root, scratch):
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    days = sorted(r[0] for r in raw.select("date").distinct().collect())[:6]
    zone, name = f"{scratch}/raw", table_name()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    land_by_day(raw, zone, days[:3])
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work")
    # what is folded in is told by the checkpoint's numbers, which a clock can't turn back
    assert list(folded_through(spark, name).values()) == [0]
    land_by_day(raw, zone, days[3:5])
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/work")
    assert list(folded_through(spark, name).values()) == [1]
    land_by_day(raw, zone, days[5:])
    daily_increment(spark, zone, name, f"{scratch}/table", f"{scratch}/other-work")   # a new stream starts at 0 again
    assert sorted(folded_through(spark, name).values()) == [0, 1]
    expected = curate.curate_listings(raw.where(F.col("date").isin(days)))
    assert multiset(spark.table(name).select("url")) == multiset(expected.select("url"))


def test_streams_read_a_file_and_a_folder_alike(spark, data_root, scratch):
    from listing_lake.plans import jobs
    for table, schema in (("raw_listings", RAW_SCHEMA), ("listing_history", CURATED_SCHEMA), ("listing_pages", PAGE_SCHEMA)):
        odd(spark, data_root, table, schema).repartition(3).write.parquet(f"{scratch}/tables/{table}.parquet")
    for job in (jobs.daily_increment, jobs.page_extract_stream):
        from_folder = job(spark, f"{scratch}/tables")
        assert from_folder.count() == job(spark, f"{data_root}/odd").count() > 0


def test_unsafe_tables_are_refused(spark, data_root, scratch):
    history = odd(spark, data_root, "listing_history", CURATED_SCHEMA)
    name = table_name()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{scratch}/ns'")
    replace_table(spark, name, history, f"{scratch}/table")
    with pytest.raises(ValueError, match="other columns"):
        replace_table(spark, name, history.drop("road"), f"{scratch}/table")
    assert spark.table(name).count() == history.count()
    spark.sql(f"CREATE TABLE {name}_json (id INT) USING json")
    with pytest.raises(ValueError, match="only Parquet"):
        replace_table(spark, f"{name}_json", history.select("id"), f"{scratch}/table")
    history.write.parquet(f"{scratch}/zone/day=1")
    with pytest.raises(ValueError, match="no date= partition"):
        scan_snapshots(spark, f"{scratch}/zone")


def test_each_day_publishes_what_the_whole_zone_would(spark, data_root, scratch, monkeypatch):
    all_pages = odd(spark, data_root, "listing_pages", PAGE_SCHEMA)
    days = sorted(r[0] for r in all_pages.select("crawl_date").distinct().collect())[:3]
    some_pages = all_pages.where(F.col("crawl_date").isin(days))
    raw = odd(spark, data_root, "raw_listings", RAW_SCHEMA)
    # an old snapshot of the last day, which its pages replace
    old = raw.where("date = '2025-06-01'").withColumns({"date": F.lit(days[2].isoformat()), "url": F.concat("url", F.lit("?old"))})
    curated_rows = []

    def counted(rows):
        curated_rows.append(rows.count())
        return curate.curate_listings(rows)

    monkeypatch.setattr(ingest, "curate_listings", counted)
    tables, reports = [], []
    for way in ("days", "whole"):
        zone, root, name = f"{scratch}/{way}-raw", f"{scratch}/{way}-table", table_name()
        write_snapshots(raw.unionByName(old), zone)
        register_table(spark, name, f"{data_root}/odd/listing_history.parquet", CURATED_SCHEMA, namespace_location=f"{scratch}/{way}-ns")
        if way == "days":
            found = daily_crawl_and_publish(spark, some_pages, zone, name, root)
            landed = [scan_snapshots(spark, zone).where(F.col("date") == day.isoformat()).count() for day in days]
        else:
            found = []
            for day in days:
                ingest_daily_snapshots(some_pages.where(F.col("crawl_date") == day), zone)
                found.append(transform_run(spark, zone, name, root))
        reports.append([(r.raw_rows, r.merged_rows, r.new_rows, r.top) for r in found])
        tables.append(multiset(spark.table(name)))
    assert reports[0] == reports[1] and tables[0] == tables[1]
    # what earlier days published is not curated again
    assert curated_rows[0] == reports[0][0][0] and curated_rows[1:] == landed[1:]
