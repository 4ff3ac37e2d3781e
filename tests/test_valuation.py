"""Comparables and estimates for new listings, listing versions, recovered rejects and the audit before publishing."""

import statistics

import pytest

from listing_lake.operators import audit, curate, lifecycle, merge, recover, valuation
from listing_lake.plans import jobs
from listing_lake.plans.transform import audited_publish
from listing_lake.schemas import CURATED_SCHEMA
from listing_lake.session import read_table
from listing_lake.sources.catalog import replace_table
from tests.oracle import assert_same, duckdb_over
from tests.test_curate import raw_rows, sighting


def published(spark, rows):
    """Made-up published listings: url, district, area, price, date."""
    return spark.createDataFrame(
        [(i, url, None, None, district, "Hà Nội", area, None, None, -1, -1, None, price, date)
         for i, (url, district, area, price, date) in enumerate(rows)], CURATED_SCHEMA)


@pytest.mark.parametrize("job, sql", [(jobs.listing_comparables, valuation.LISTING_COMPARABLES_SQL),
                                      (jobs.listing_versions, lifecycle.LISTING_VERSIONS_SQL),
                                      (jobs.audited_publish, audit.AUDIT_SQL)],
                         ids=["comparables", "versions", "audit"])
def test_matches_duckdb(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), duckdb_over(f"{data_root}/odd"), sql)


def test_comparables_by_hand(spark):
    new = published(spark, [("n", "A", 50.0, 1e9, "2025-08-01"), ("alone", "C", 50.0, 1e9, "2025-08-01"),
                            ("no-area", "A", 0.0, 1e9, "2025-08-01"), ("no-district", None, 50.0, 1e9, "2025-08-01")])
    old = published(spark, [("far", "A", 90.0, 1e9, "2025-01-01"), ("below", "A", 48.0, 1e9, "2025-01-01"),
                            ("above", "A", 52.0, 1e9, "2025-01-02"), ("above-b", "A", 52.0, 1e9, "2025-01-01"),
                            ("same", "A", 50.0, 1e9, None), ("farther", "A", 91.0, 1e9, "2025-01-01"),
                            ("zero", "A", 0.0, 1e9, "2025-01-01"), ("other", "B", 50.0, 1e9, "2025-01-01")])
    got = sorted(tuple(r)[:3] for r in valuation.listing_comparables(new, old).collect())
    assert got == [("n", rank, url) for rank, url in enumerate(["same", "above", "above-b", "below", "far"], 1)]
    assert valuation.listing_comparables(new, old.limit(0)).count() == 0


def test_estimates_beat_the_median_price(spark, data_root):
    folder = f"{data_root}/sf0.01"
    history = read_table(spark, folder, "listing_history")
    rows = jobs.new_listing_valuation(spark, folder).collect()
    assert all(0 < r.estimate < float("inf") for r in rows)
    median = statistics.median(r.price for r in history.where("area > 0 and price > 0").collect())
    asked = [r for r in rows if r.price > 0]
    model = statistics.median(abs(r.estimate - r.price) / r.price for r in asked)
    assert model < 0.95 * statistics.median(abs(median - r.price) / r.price for r in asked)


def test_estimates_without_history_or_attributes(spark):
    new = published(spark, [("n", None, 0.0, 1e9, None), ("m", "unknown", 1e300, 0.0, None)])
    none = valuation.new_listing_valuation(new, new.limit(0)).collect()
    assert [r.estimate for r in none] == [valuation.UNINFORMED_PRICE] * 2
    old = published(spark, [("a", "A", 50.0, 2e9, "2025-01-01"), ("b", None, 70.0, 3e9, "2025-01-01")])
    assert all(2e9 <= r.estimate <= 3e9 for r in valuation.new_listing_valuation(new, old).collect())


def test_versions_by_hand(spark):
    history = curate.curate_listings(raw_rows(spark, [sighting("u", "2025-01-01")]))
    raw = raw_rows(spark, [sighting("u", "2025-08-01"), sighting("u", "2025-08-03", price="6 tỷ"),
                           sighting("u", "2025-08-03", price="7 tỷ"), sighting("u", "2025-08-05"),
                           sighting("u", "2025-08-04", price="Thỏa thuận"), sighting("v", "2025-08-05")])
    got = sorted((r.url, r.price, r.valid_from, r.last_seen, r.valid_to)
                 for r in lifecycle.listing_versions(raw, history).collect())
    assert got == [("u", 5e9, "2025-01-01", "2025-08-01", "2025-08-03"), ("u", 5e9, "2025-08-05", "2025-08-05", None),
                   ("u", 6e9, "2025-08-03", "2025-08-03", "2025-08-05"), ("v", 5e9, "2025-08-05", "2025-08-05", None)]


def test_recovers_listings_lost_to_spelling(spark):
    raw = raw_rows(spark, [
        sighting("capital", "2025-08-02", price="5  Tỷ"), sighting("dots", "2025-08-01", price="1.200,5 tỷ"),
        sighting("area", "2025-08-01", area="45,5 m²"), sighting("thousand", "2025-08-01", price="900 nghìn"),
        sighting("open", "2025-08-01", price="Thỏa thuận"), sighting("rent", "2025-08-01", price="15 triệu / tháng"),
        sighting("from", "2025-08-01", price="Từ 5 tỷ"), sighting("unknown", "2025-08-01", area="KXĐ"),
        sighting("valid", "2025-08-01", price="5 Tỷ"), sighting("valid", "2025-08-02"),
        sighting("known", "2025-08-01", price="5 Tỷ"), sighting("", "2025-08-01"), sighting("null", "2025-08-01", price=None)])
    history = curate.curate_listings(raw_rows(spark, [sighting("known", "2025-01-01")]))
    reread = recover.reread_rejects(curate.curate_rejects(raw))
    got = {r.url: (r.price, r.area) for r in recover.recovered_listings(reread, raw, history).collect()}
    area = curate.curate_listings(raw).where("url = 'valid'").first().area
    assert got == {"capital": (5e9, area), "dots": (1200.5e9, area), "area": (5e9, 45.5), "thousand": (9e5, area)}
    left = recover.still_rejected(reread)
    assert {r.url for r in left.collect()} == {"open", "rent", "from", "unknown", "", "null"}
    assert left.exceptAll(curate.curate_rejects(raw)).count() == 0


def test_recovered_listings_are_new(spark, data_root):
    folder = f"{data_root}/odd"
    found = jobs.recover_rejects(spark, folder)
    urls = merge.valid_urls(read_table(spark, folder, "raw_listings")).union(
        read_table(spark, folder, "listing_history").select("url"))
    assert found.count() == found.select("url").distinct().count() > 0
    assert found.join(urls, "url", "left_semi").count() == 0


def test_failed_audit_keeps_the_old_table(spark, scratch):
    raw = raw_rows(spark, [sighting("new", "2025-08-01")])
    good = published(spark, [("a", "A", 50.0, 1e9, "2025-01-01")])
    for name, rows, passes in (("audit_good", good, True), ("audit_bad", good.union(good), False)):
        replace_table(spark, name, rows, f"{scratch}/{name}")
        reports = [sorted(audited_publish(spark, raw, name, f"{scratch}/{name}").collect()) for _ in range(2)]
        assert reports[0] == reports[1] and {r.published for r in reports[0]} == {passes}
        assert {r.check_name: r.failing_rows for r in reports[0]}["url_repeated"] == (0 if passes else 2)
        assert sorted(r.url for r in spark.table(name).collect()) == (["a", "new"] if passes else ["a", "a"])
        spark.sql(f"DROP TABLE {name}")
