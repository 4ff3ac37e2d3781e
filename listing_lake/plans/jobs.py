"""Runnable jobs over a data folder, one per query the lake answers.

Each job takes a ``SparkSession`` and a folder holding the tables as
``raw_listings.parquet``, ``listing_pages.parquet`` and
``listing_history.parquet``, and returns a DataFrame over the whole tables.
Jobs that write (snapshots, the published table, streams) write only under a
fresh folder inside the session's shared ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators import addresses, curate, lifecycle, market, merge, monitoring, parsers, price_breaks, recover, same_home, timeline, valuation
from listing_lake.operators.price_drivers import price_drivers as _price_drivers
from listing_lake.plans import dashboard
from listing_lake.plans.bucketed import bucketed_publish as _bucketed_publish
from listing_lake.plans.ingest import daily_crawl_and_publish as _crawl_and_publish
from listing_lake.plans.ingest import ingest_daily_snapshots as _ingest
from listing_lake.plans.retract import retract_crawl_day as _retract
from listing_lake.plans.transform import audited_publish as _audited_publish
from listing_lake.plans.transform import rebuild_curated_table as _rebuild
from listing_lake.plans.transform import transform_run as _transform
from listing_lake.schemas import CURATED_SCHEMA, RAW_COLUMNS
from listing_lake.session import read_table, run_dir, shared_dir, table_path
from listing_lake.sources import card_finder
from listing_lake.sources import pages as page_source
from listing_lake.sources.catalog import conform, register_table, replace_table
from listing_lake.sources.catalog import read_table as read_catalog_table
from listing_lake.sources.raw_zone import scan_snapshots, write_snapshots
from listing_lake.sources.serving import DISTRICT_DASHBOARD_SQL, serve_sql
from listing_lake.streaming.crawl_counts import late_crawl_counts as _crawl_counts
from listing_lake.streaming.increment import daily_increment as _increment
from listing_lake.streaming.page_stream import page_extract_stream as _page_stream

LOG = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_history")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def _published_history(spark: SparkSession, data_dir: str, purpose: str) -> tuple[str, str]:
    """Register the history table in a fresh namespace; returns (table name, work folder)."""
    work = run_dir(spark, purpose)
    name = f"listing_lake_{uuid.uuid4().hex[:12]}.listings"
    register_table(spark, name, table_path(data_dir, "listing_history"), CURATED_SCHEMA,
                   namespace_location=f"{work}/namespace")
    return name, work


# Validation and curation

def filter_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.filter_url(_raw(spark, data_dir))


def filter_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.filter_area(_raw(spark, data_dir))


def filter_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.filter_price(_raw(spark, data_dir))


def curated_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.curated_projection(_raw(spark, data_dir))


def curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.curate_listings(_raw(spark, data_dir))


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.dedup_by_url(_raw(spark, data_dir))


def _quarantine(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The rejected raw rows as a quarantine table; returns (table name, work folder)."""
    work = run_dir(spark, "quarantine")
    name = f"listing_lake_{uuid.uuid4().hex[:12]}.rejects"
    rejects = curate.curate_rejects(_raw(spark, data_dir))
    rejects.write.mode("errorifexists").parquet(f"{work}/rejects")
    register_table(spark, name, f"{work}/rejects", rejects.schema, namespace_location=f"{work}/namespace")
    return name, work


def curate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows written to a quarantine table, read back through the catalog."""
    return spark.table(_quarantine(spark, data_dir)[0])


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings recovered from quarantine by tidying their price and area text.

    They are added to the published table, and the quarantine table keeps only
    the rows that are still unreadable.
    """
    quarantine, quarantine_work = _quarantine(spark, data_dir)
    name, work = _published_history(spark, data_dir, "recover")
    history = read_catalog_table(spark, name, CURATED_SCHEMA)
    reread = recover.reread_rejects(spark.table(quarantine))
    recover.recovered_listings(reread, _raw(spark, data_dir), history).write.parquet(f"{work}/recovered")
    recovered = spark.read.schema(CURATED_SCHEMA).parquet(f"{work}/recovered")
    replace_table(spark, name, merge.history_union(history, recovered), f"{work}/table")
    replace_table(spark, quarantine, recover.still_rejected(reread), f"{quarantine_work}/table")
    return recovered


def daily_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.daily_parse_quality(_raw(spark, data_dir))


# Parsers per distinct value

def parse_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.parse_area_values(_raw(spark, data_dir))


def parse_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.parse_floors_values(_raw(spark, data_dir))


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.parse_rooms_values(_raw(spark, data_dir))


def parse_road_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.parse_road_width_values(_raw(spark, data_dir))


def address_road(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.address_road_values(_raw(spark, data_dir))


def address_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.address_ward_values(_raw(spark, data_dir))


def address_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.address_district_values(_raw(spark, data_dir))


def address_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.address_city_values(_raw(spark, data_dir))


def listing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.listing_id_values(_raw(spark, data_dir))


def price_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.price_amount_values(_raw(spark, data_dir))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.parse_price_values(_raw(spark, data_dir))


def price_total_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.price_total_values(_raw(spark, data_dir), "total_billion")


def price_total_million(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.price_total_values(_raw(spark, data_dir), "total_million")


def price_total_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.price_total_values(_raw(spark, data_dir), "total_thousand")


def price_unit_million(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.price_unit_values(_raw(spark, data_dir), "unit_million")


def price_unit_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.price_unit_values(_raw(spark, data_dir), "unit_billion")


def price_unit_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.price_unit_values(_raw(spark, data_dir), "unit_thousand")


def price_rule_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.price_rule_mix(_raw(spark, data_dir))


# Merge with the published history

def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.new_listings(curate.curate_listings(_raw(spark, data_dir)),
                              _history(spark, data_dir))


def new_listings_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.new_listings(curate.curate_listings(_raw(spark, data_dir)),
                              _history(spark, data_dir), key="id")


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged rows, written to the run's folder and read back; logs how many are new."""
    name, work = _published_history(spark, data_dir, "merge")
    history = read_catalog_table(spark, name, CURATED_SCHEMA)
    merged, new_rows = merge.merge_and_count(history, curate.curate_listings(_raw(spark, data_dir)))
    merged.write.parquet(f"{work}/merged")
    LOG.info("incremental merge: %d new rows", new_rows.get["new_rows"])
    return spark.read.schema(merged.schema).parquet(f"{work}/merged")


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.distinct_ids(_history(spark, data_dir))


def history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    history = _history(spark, data_dir)
    new = merge.new_listings(curate.curate_listings(_raw(spark, data_dir)), history)
    return merge.history_union(history, new)


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.hash_collisions(_history(spark, data_dir),
                                 merge.valid_urls(_raw(spark, data_dir)))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_counts(_raw(spark, data_dir), _history(spark, data_dir))


def top_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = merge.incremental_merge(_history(spark, data_dir),
                                     curate.curate_listings(_raw(spark, data_dir)))
    return merge.top_by_price(merged)


def daily_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.daily_new_listings(_raw(spark, data_dir), _history(spark, data_dir))


def district_new_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.district_new_supply(_raw(spark, data_dir), _history(spark, data_dir))


def stale_published_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.stale_published_listings(_raw(spark, data_dir), _history(spark, data_dir))


def listing_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.listing_comparables(new_listings(spark, data_dir), _history(spark, data_dir))


def new_listing_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.new_listing_valuation(new_listings(spark, data_dir), _history(spark, data_dir))


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.listing_versions(_raw(spark, data_dir), _history(spark, data_dir))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    name, _ = _published_history(spark, data_dir, "history")
    return read_catalog_table(spark, name, CURATED_SCHEMA)


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    name, _ = _published_history(spark, data_dir, "conform")
    return conform(_raw(spark, data_dir), spark.table(name).schema)


# Market analytics over the published listings

def district_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.district_price_summary(_history(spark, data_dir))


def district_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.district_price_histogram(_history(spark, data_dir))


def area_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.area_price_fit(_history(spark, data_dir))


def area_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.area_price_bands(_history(spark, data_dir))


def road_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.road_premium(_history(spark, data_dir))


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What area, floors, bedrooms and road width add to the price of published listings."""
    return _price_drivers(_history(spark, data_dir))


def implausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published and new listings whose price per m² is far from their district's."""
    merged = merge.incremental_merge(_history(spark, data_dir), curate.curate_listings(_raw(spark, data_dir)))
    return valuation.implausible_prices(merged)


def district_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.district_price_index(_raw(spark, data_dir))


def inventory_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.inventory_mix(_history(spark, data_dir))


def district_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.district_unit_price(_history(spark, data_dir))


def district_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.district_price_quantiles_approx(_history(spark, data_dir))


# Crawl monitoring

def listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.listing_sightings(_raw(spark, data_dir))


def district_daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.district_daily_inventory(_raw(spark, data_dir))


def daily_distinct_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.daily_distinct_urls_approx(_raw(spark, data_dir))


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.raw_duplicate_rows(_raw(spark, data_dir))


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.url_variant_groups(_raw(spark, data_dir))


def top_sighted_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.top_sighted_urls(_raw(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.listing_price_changes(_raw(spark, data_dir))


def listing_relists(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.listing_relists(_raw(spark, data_dir))


def district_weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.district_weekly_price_trend(_raw(spark, data_dir))


def district_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.district_absorption(_raw(spark, data_dir))


def price_cut_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.price_cut_before_exit(_raw(spark, data_dir))


def district_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.district_time_on_market(_raw(spark, data_dir))


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.repost_detection(_raw(spark, data_dir))


def agent_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.agent_concentration(_raw(spark, data_dir))


def price_band_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.price_band_turnover(_raw(spark, data_dir))


# Pages

def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_source.extract_cards(_pages(spark, data_dir))


def html_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("page_id", "card_pos", "classes")


def html_field_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("page_id", "card_pos", "price_text", "area_text",
                                          "dimensions_text", "direction_text")


def html_title_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return (page_source.card_records(_cards(spark, data_dir))
            .select("page_id", "card_pos", "title", "url"))


def html_label_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    return (page_source.card_records(_cards(spark, data_dir))
            .select("page_id", "card_pos", "price", "area", "dimensions", "direction"))


def html_location_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("page_id", "card_pos", "location")


def html_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("page_id", "card_pos", "road_width", "floors", "rooms")


def html_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (page_source.card_records(_cards(spark, data_dir))
            .select("page_id", "card_pos", *RAW_COLUMNS))


def page_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_source.page_stats(_pages(spark, data_dir))


# Raw zone, publishing and scheduled runs

def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every day, rerun the latest day, and read the zone back."""
    root = f"{run_dir(spark, 'snapshots')}/raw"
    raw = _raw(spark, data_dir)
    write_snapshots(raw, root)
    latest = raw.agg(F.max("date")).first()[0]
    write_snapshots(raw.where(F.col("date") == F.lit(latest)), root)
    return scan_snapshots(spark, root)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw rows as day snapshots and read the zone back as one table."""
    root = f"{run_dir(spark, 'snapshots')}/raw"
    write_snapshots(_raw(spark, data_dir), root)
    return scan_snapshots(spark, root)


def ingest_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every stored page, re-ingest the latest day, and read the zone back."""
    root = f"{run_dir(spark, 'ingest')}/raw"
    pages = _pages(spark, data_dir)
    _ingest(pages, root)
    latest = pages.agg(F.max("crawl_date")).first()[0]
    _ingest(pages.where(F.col("crawl_date") == F.lit(latest)), root)
    return scan_snapshots(spark, root)


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily transform over the raw rows against the published history; the
    published table read back."""
    name, work = _published_history(spark, data_dir, "transform")
    _transform(spark, table_path(data_dir, "raw_listings"), name, f"{work}/table")
    return spark.table(name)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published table with its insert-only merge, then read it back."""
    name, work = _published_history(spark, data_dir, "replace")
    history = read_catalog_table(spark, name, CURATED_SCHEMA)
    merged = merge.incremental_merge(history, curate.curate_listings(_raw(spark, data_dir)))
    replace_table(spark, name, merged, f"{work}/table")
    return spark.table(name)


def audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table checked and then published; the report of every check."""
    name, work = _published_history(spark, data_dir, "audit")
    return _audited_publish(spark, _raw(spark, data_dir), name, f"{work}/table")


def retract_crawl_day(spark: SparkSession, data_dir: str, day: str = "2025-06-01") -> DataFrame:
    """The raw rows landed, merged and published, then one faulty day withdrawn; the listings that changed."""
    name, work = _published_history(spark, data_dir, "retract")
    write_snapshots(_raw(spark, data_dir), f"{work}/raw")
    _transform(spark, f"{work}/raw", name, f"{work}/table")
    return _retract(spark, f"{work}/raw", name, f"{work}/table", day, baseline=_history(spark, data_dir))


def rebuild_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new published table built from the raw rows alone, read back."""
    work = run_dir(spark, "rebuild")
    name = f"listing_lake_{uuid.uuid4().hex[:12]}.listings"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]} LOCATION '{work}/namespace'")
    _rebuild(spark, table_path(data_dir, "raw_listings"), name, f"{work}/table")
    return spark.table(name)


def _stream_source(data_dir: str, name: str) -> str:
    """A table's path as a pattern, which a stream accepts for a single file as for a folder of files."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows streamed into the published history; the table read back."""
    name, work = _published_history(spark, data_dir, "increment")
    _increment(spark, _stream_source(data_dir, "raw_listings"), name, f"{work}/table", work)
    return spark.table(name)


def daily_crawl_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows as the existing zone, then each crawl day's stored pages
    ingested and published in date order; the final table read back."""
    name, work = _published_history(spark, data_dir, "daily")
    raw_root = f"{work}/raw"
    write_snapshots(_raw(spark, data_dir), raw_root)
    _crawl_and_publish(spark, _pages(spark, data_dir), raw_root, name, f"{work}/table")
    return spark.table(name)


def page_extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pages streamed into a fresh raw zone; the zone read back."""
    work = run_dir(spark, "page-stream")
    _page_stream(spark, _stream_source(data_dir, "listing_pages"), f"{work}/raw", f"{work}/checkpoint")
    return scan_snapshots(spark, f"{work}/raw")


def sql_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dashboard query through Spark SQL against the published history."""
    name, _ = _published_history(spark, data_dir, "serving")
    return serve_sql(spark, name, DISTRICT_DASHBOARD_SQL, {"min_area": 0})


# Listings over time, and figures kept between days

def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing on every day it was crawled, with the asking price last known by then."""
    return timeline.price_as_of(_raw(spark, data_dir), _history(spark, data_dir))


def sale_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the share of listings still on the market after each number of days."""
    return timeline.sale_survival(_raw(spark, data_dir))


def bucketed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows merged into the published history, rewriting only the buckets that gain listings."""
    name, work = _published_history(spark, data_dir, "buckets")
    return _bucketed_publish(spark, _raw(spark, data_dir), name, f"{work}/table")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing counts per district and price band, kept current after each crawl day."""
    raw, history = _raw(spark, data_dir), _history(spark, data_dir)
    new = merge.new_listings(curate.curate_listings(raw), history)
    return dashboard.refresh_dashboard(spark, run_dir(spark, "dashboard"), history, new, raw.select("date"))


def price_sketch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles of 30 days at a time, from one stored summary per district and day."""
    return dashboard.price_sketch_store(spark, f"{run_dir(spark, 'price-sketches')}/days", _raw(spark, data_dir))


def district_price_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a district's asking-price level shifted for a week or longer."""
    return price_breaks.district_price_breaks(_raw(spark, data_dir))


def late_crawl_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, listings and first sightings per crawl day, from the raw rows as a stream."""
    return _crawl_counts(spark, _stream_source(data_dir, "raw_listings"), run_dir(spark, "crawl-counts"))


def address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw location with the published district it names, misspelt or not."""
    return addresses.address_match(_raw(spark, data_dir), _history(spark, data_dir))


def same_home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the raw rows and stored pages that advertise the same home under different URLs."""
    shared_dir(spark)
    records = page_source.whole_listings_from_pages(_pages(spark, data_dir))
    return same_home.same_home_groups(_raw(spark, data_dir).unionByName(records))


def card_layout_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing card of every stored page, found without being told the markup."""
    shared_dir(spark)
    return card_finder.found_cards(_pages(spark, data_dir))
