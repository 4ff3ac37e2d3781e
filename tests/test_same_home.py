"""Listings for the same home, against a comparison of all pairs."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from listing_lake.operators.components import connected_components
from listing_lake.operators.curate import TIE_BREAK, curated_projection
from listing_lake.operators.same_home import _links, same_home_groups, title_words
from listing_lake.schemas import PAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from listing_lake.sources.pages import whole_listings_from_pages


def by_hand(raw):
    kept = curated_projection(raw, ("title",)).groupBy("url").agg(F.min(F.struct("date", *TIE_BREAK, "title")).alias("k")).select("url", "k.*")
    places = collections.defaultdict(list)
    for r in kept.collect():
        if r.district is not None and r.ward is not None and title_words(r.title or ""):
            places[r.district, r.ward, r.area].append((r.url, int(r.price + 0.5), set(title_words(r.title))))
    group = {url: url for homes in places.values() for url, *_ in homes}

    def root(url):
        while group[url] != url:
            url = group[url]
        return url

    for homes in places.values():
        for (a, p, words), (b, q, others) in itertools.combinations(homes, 2):
            if 10 * min(p, q) >= 9 * max(p, q) and 10 * len(words & others) >= 9 * min(len(words), len(others)):
                low, high = sorted([root(a), root(b)])
                group[high] = low
    sizes = collections.Counter(map(root, group))
    return {(url, root(url), sizes[root(url)]) for url in group if sizes[root(url)] > 1}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_listings(spark, data_root, folder):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/{folder}/raw_listings.parquet")
    pages = spark.read.schema(PAGE_SCHEMA).parquet(f"{data_root}/{folder}/listing_pages.parquet")
    rows = raw.unionByName(whole_listings_from_pages(pages)).cache()
    assert set(map(tuple, same_home_groups(rows.unionByName(rows)).collect())) == by_hand(rows)


def test_reworded_titles(spark):
    # made-up adverts: few words and prices, so that many are alike
    rng, rows = random.Random(9), []
    words = ["bán", "nhà", "đẹp", "hẻm", "xe", "hơi", "gần", "chợ", "sổ", "hồng", "3", "tầng", "mới", "giá", "tốt"]
    for i in range(400):
        title = " ".join(rng.choices(words, k=rng.choice([1, 2, 5, 10, 14])))
        rows.append({**dict.fromkeys(RAW_COLUMNS, ""), "url": f"u{i:03}", "title": rng.choice([title, title.upper(), "!", None]),
                     "price": f"{rng.choice([3, 3.2, 3.5, 4, 9])} tỷ", "area": rng.choice(["50 m2", "60 m2"]), "date": "2025-06-01",
                     "location": rng.choice(["Phường A, Quận B", "Phường C, Quận B", "Quận B"])})
    raw = spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS) for row in rows], RAW_SCHEMA)
    found = set(map(tuple, same_home_groups(raw).collect()))
    assert found == by_hand(raw) and len(found) > 50
    assert same_home_groups(raw.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(50)] + [(70, 60), (70, 60), (5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(51), 0), 60: 60, 70: 60}


@pytest.mark.parametrize("kind", ["long", "string"])
def test_components_around_hubs(spark, kind):
    # hubs with the smallest, a middling and the largest name, two of them linked, beside small groups
    edges = ([(100, i) for i in range(1000, 3000)] + [(i, 5000) for i in range(3000, 4500)] + [(9999, i) for i in range(5001, 7000)]
             + [(1500, 9999)] + [(i, i + 1) for i in range(7000, 7400, 2)])
    got = dict(map(tuple, connected_components(
        spark.createDataFrame(edges, "a long, b long").selectExpr(f"cast(a as {kind}) a", f"cast(b as {kind}) b")).collect()))
    groups = [{100, 9999, *range(1000, 3000), *range(5001, 7000)}, {5000, *range(3000, 4500)}, *[{i, i + 1} for i in range(7000, 7400, 2)]]
    named = [{str(v) if kind == "string" else v for v in group} for group in groups]
    assert got == {vertex: min(group) for group in named for vertex in group}


def test_crowded_places_have_the_same_links(spark):
    # made-up adverts: two places, with many titles and prices that are nearly alike
    rng, homes = random.Random(3), []
    for i in range(500):
        words = sorted(rng.sample([f"w{k:02}" for k in range(16)], rng.choice([1, 3, 10, 12, 13])))
        homes.append((rng.choice("AAB"), "W", 50.0, f"u{i:03}", float(rng.choice([0, 1, 9, 10, 90, 99, 100, 110, 111])), words))
    frame = spark.createDataFrame(homes, "district string, ward string, area double, home string, price double, words array<string>").cache()
    alike = {frozenset((a[3], b[3])) for a, b in itertools.combinations(homes, 2)
             if a[0] == b[0] and 10 * min(a[4], b[4]) >= 9 * max(a[4], b[4]) and 10 * len({*a[5]} & {*b[5]}) >= 9 * min(len(a[5]), len(b[5]))}
    assert len(alike) > 100
    for crowded_from in (1, 250, 5000):
        assert {frozenset(link) for link in _links(frame, crowded_from).collect()} == alike
