"""The insert-only merge, counts, top listings and id collisions."""

import pytest

from listing_lake.operators import curate, lifecycle, merge
from listing_lake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_SCHEMA
from tests.oracle import assert_same, duckdb_over
from tests.test_curate import raw_rows, sighting


def curated(spark, rows):
    return curate.curate_listings(raw_rows(spark, rows))


def test_history_wins_and_merge_is_idempotent(spark):
    history = curated(spark, [sighting("A", "2025-01-01"), sighting("B", "2025-01-01", price="1 tỷ")])
    incoming = curated(spark, [sighting("B", "2025-08-10", price="9 tỷ"), sighting("C", "2025-08-10")])
    merged = merge.incremental_merge(history, incoming)
    got = {r.url: r.price for r in merged.collect()}
    assert got == {"A": 5e9, "B": 1e9, "C": 5e9}
    again = merge.incremental_merge(merged, incoming)
    assert sorted(again.collect()) == sorted(merged.collect())
    assert merge.new_listings(incoming, merged).count() == 0


def test_no_history_means_everything_is_new(spark):
    incoming = curated(spark, [sighting("A", "2025-08-10"), sighting("B", "2025-08-10")])
    empty = spark.createDataFrame([], CURATED_SCHEMA)
    assert merge.incremental_merge(empty, incoming).count() == 2


def test_history_columns_aligned_by_name(spark):
    history = curated(spark, [sighting("A", "2025-01-01")])
    shuffled = history.select(*reversed(CURATED_COLUMNS))
    incoming = curated(spark, [sighting("C", "2025-08-10")])
    merged = merge.incremental_merge(shuffled, incoming)
    assert merged.columns == CURATED_COLUMNS
    assert {r.url for r in merged.collect()} == {"A", "C"}


def test_id_collision(spark):
    old, new = "https://listings.example/p-55636.html", "https://listings.example/p-375403.html"
    history = curated(spark, [sighting(old, "2025-01-01")])
    incoming = curated(spark, [sighting(new, "2025-08-10")])
    assert merge.new_listings(incoming, history, key="url").count() == 1
    assert merge.new_listings(incoming, history, key="id").count() == 0
    pairs = merge.hash_collisions(history, incoming.select("url")).collect()
    assert sorted((r.url, r.in_history, r.incoming, r.urls_sharing) for r in pairs) == [
        (new, False, True, 2), (old, True, False, 2)]


def test_top_by_price_breaks_ties_by_url(spark):
    rows = [sighting(f"u{i}", "2025-08-10", price="5 tỷ") for i in range(12)]
    top = merge.top_by_price(curated(spark, rows)).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [r.url for r in top] == sorted(f"u{i}" for i in range(12))[:10]


ORACLES = {
    "new_listings": (lambda raw, hist: merge.new_listings(curate.curate_listings(raw), hist),
                     merge.NEW_LISTINGS_SQL),
    "new_listings_by_id": (lambda raw, hist: merge.new_listings(curate.curate_listings(raw), hist, "id"),
                           merge.NEW_LISTINGS_BY_ID_SQL),
    "incremental_merge": (lambda raw, hist: merge.incremental_merge(hist, curate.curate_listings(raw)),
                          merge.INCREMENTAL_MERGE_SQL),
    "run_counts": (merge.merge_counts, merge.RUN_COUNTS_SQL),
    "top_by_price": (lambda raw, hist: merge.top_by_price(
        merge.incremental_merge(hist, curate.curate_listings(raw))), merge.TOP_BY_PRICE_SQL),
    "hash_collisions": (lambda raw, hist: merge.hash_collisions(hist, merge.valid_urls(raw)),
                        merge.HASH_COLLISIONS_SQL),
    "daily_new_listings": (merge.daily_new_listings, merge.DAILY_NEW_LISTINGS_SQL),
    "district_new_supply": (merge.district_new_supply, merge.DISTRICT_NEW_SUPPLY_SQL),
    "stale_published_listings": (merge.stale_published_listings,
                                 merge.STALE_PUBLISHED_LISTINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_root, name):
    fn, sql = ORACLES[name]
    folder = f"{data_root}/odd"
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/raw_listings.parquet")
    hist = spark.read.schema(CURATED_SCHEMA).parquet(f"{folder}/listing_history.parquet")
    assert_same(fn(raw, hist), duckdb_over(folder), sql)


def test_price_changes_by_hand(spark):
    rows = [sighting("u", "2025-08-10", price="5 tỷ"), sighting("u", "2025-08-10", price="4 tỷ"),
            sighting("u", "2025-08-11", price="4 tỷ"), sighting("u", "2025-08-13", price="6 tỷ"),
            sighting("u", "2025-08-12", price="Thỏa thuận"), sighting("v", "2025-08-10")]
    got = [tuple(r) for r in lifecycle.listing_price_changes(raw_rows(spark, rows)).collect()]
    assert got == [("u", "2025-08-13", "2025-08-11", 4e9, 6e9, 2e9)]


def test_merge_reports_new_rows(spark):
    history = curated(spark, [sighting("A", "2025-01-01")])
    incoming = curated(spark, [sighting("A", "2025-08-10"), sighting("B", "2025-08-10"),
                               sighting("C", "2025-08-11")])
    merged, counted = merge.merge_and_count(history, incoming)
    rows = merged.collect()
    assert counted.get["new_rows"] == 2 == len(rows) - history.count()
    again, counted_again = merge.merge_and_count(merged, incoming)
    again.collect()
    assert counted_again.get["new_rows"] == 0


def test_url_variants_by_hand(spark):
    from listing_lake.operators import monitoring
    rows = [sighting("https://x.example/p-1.html", "2025-08-10"),
            sighting("https://x.example/p-1.html", "2025-08-11"),
            sighting("https://X.example/P-1.html", "2025-08-10"),
            sighting("https://x.example/p-1.html?ref=home", "2025-08-10"),
            sighting("https://x.example/p-2.html", "2025-08-10"),
            sighting("", "2025-08-10"), sighting(None, "2025-08-10")]
    got = sorted(tuple(r) for r in monitoring.url_variant_groups(raw_rows(spark, rows)).collect())
    base = "https://x.example/p-1.html"
    assert got == [("https://X.example/P-1.html", base, 3, 1),
                   ("https://x.example/p-1.html", base, 3, 2),
                   ("https://x.example/p-1.html?ref=home", base, 3, 1)]


def test_price_cut_before_exit_by_hand(spark):
    rows = [sighting("gone", "2025-08-01", price="9 tỷ"), sighting("gone", "2025-08-05", price="8 tỷ"),
            sighting("gone", "2025-08-10", price="7 tỷ"), sighting("gone", "2025-08-10", price="6 tỷ"),
            sighting("stays", "2025-08-05"), sighting("stays", "2025-08-30"),
            sighting("other", "2025-08-30", price="Thỏa thuận")]
    got = [tuple(r) for r in lifecycle.price_cut_before_exit(raw_rows(spark, rows)).collect()]
    # the window is the last 14 days seen: 2025-07-28 .. 2025-08-10, so all three days count
    assert got == [("gone", "C", "2025-08-10", 3, 9e9, 6e9, -3e9)]


def test_reposts_by_hand(spark):
    rows = [sighting("old", "2025-08-01", title="Nhà đẹp"), sighting("old", "2025-08-05", title="Nhà đẹp"),
            sighting("new", "2025-08-20", title="Nhà đẹp"),          # back 15 days later: a repost
            sighting("late", "2025-10-01", title="Nhà đẹp"),         # 42 days after "new": too late
            sighting("other", "2025-08-21", title="Nhà khác"),       # another title
            sighting("overlap", "2025-08-03", title="Nhà đẹp", price="6 tỷ")]
    got = [tuple(r)[:3] for r in lifecycle.repost_detection(raw_rows(spark, rows)).collect()]
    assert got == [("new", "old", 15)]


def test_repost_of_a_listing_overlapped_by_another(spark):
    # made-up sightings: "a" leaves before "c" comes, while "b" stays
    days = {"a": ("2025-08-01", "2025-08-10"), "b": ("2025-08-02", "2025-08-31"), "c": ("2025-08-12", "2025-08-12")}
    rows = [sighting(url, day, title="Nhà đẹp") for url, seen in days.items() for day in sorted(set(seen))]
    rows += [sighting(url, day, title="") for url, day in (("x", "2025-08-01"), ("y", "2025-08-05"))]
    got = [tuple(r)[:3] for r in lifecycle.repost_detection(raw_rows(spark, rows)).collect()]
    assert got == [("c", "a", 2)]


def test_price_index_by_hand(spark):
    # made-up sightings: one listing rises by a tenth, one falls by a tenth, one is new
    rows = [sighting("a", "2025-06-03", price="10 tỷ"), sighting("a", "2025-07-03", price="11 tỷ"),
            sighting("b", "2025-06-03", price="10 tỷ"), sighting("b", "2025-07-01", price="20 tỷ"),
            sighting("b", "2025-07-09", price="9 tỷ"), sighting("c", "2025-07-03", price="50 tỷ"),
            sighting("c", "2025-08-03", price="50 tỷ")]
    got = sorted(tuple(r)[1:] for r in lifecycle.district_price_index(raw_rows(spark, rows)).collect())
    assert [r[:2] for r in got] == [("2025-06", 0), ("2025-07", 2), ("2025-08", 0)]
    assert [round(r[2], 9) for r in got] == [100, round(100 * 0.99 ** 0.5, 9), round(100 * 0.99 ** 0.5, 9)]
