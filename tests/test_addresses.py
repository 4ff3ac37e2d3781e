"""Districts found in misspelt addresses, against a comparison of every address with every name."""

import random
import unicodedata
from collections import Counter

import pytest

from listing_lake.operators.addresses import DISTRICTS, OTHER_PARTS, address_match
from listing_lake.schemas import CURATED_SCHEMA, RAW_SCHEMA


def plain(text):
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:] and len(a) == len(b))


def by_hand(location, published):
    matches = []
    for part in plain(location or "").split(","):
        part = part.strip()
        if not part.startswith(tuple(f"{word} " for word in OTHER_PARTS)):
            for word in DISTRICTS:
                if part.startswith(f"{word} "):
                    part = part[len(word) + 1:]
                    break
            matches += [(-rows, name) for name, rows in published.items() if one_edit(part, plain(name))]
    return min(matches)[1] if location is not None and matches else None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_location(spark, data_root, folder):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_root}/{folder}/raw_listings.parquet")
    history = spark.read.schema(CURATED_SCHEMA).parquet(f"{data_root}/{folder}/listing_history.parquet")
    published = Counter(r.district for r in history.select("district").collect() if r.district is not None)
    got = {r.location: r.district for r in address_match(raw, history).collect()}
    assert got.keys() == {r.location for r in raw.select("location").collect()}
    assert got == {location: by_hand(location, published) for location in got}
    assert sum(district is not None for district in got.values()) > len(got) / 2


def test_altered_names_are_found_and_others_left_alone(spark):
    # made-up district names
    rng = random.Random(3)
    names = ["Lạc Hạnh", "Thanh Vân", "Đông Sơn", "Bắc Hà"]
    history = spark.createDataFrame([(name,) for name in names], "district string")
    rows = [("Đường Lạc Hạnh", None), ("Quận Lac Hạnh", "Lạc Hạnh"), ("Lạc Hạnh, Hà Nội", "Lạc Hạnh"), ("Hà Nội", None), ("", None), (None, None)]
    for name in names:
        for _ in range(40):
            at, letter = rng.randrange(len(name)), rng.choice("xyzq")
            changed = rng.choice([name[:at] + name[at + 1:], name[:at] + letter + name[at:], name[:at] + letter + name[at + 1:]])
            text = rng.choice(["Quận ", "HUYỆN  ", ""]) + unicodedata.normalize("NFD", changed)
            rows += [(f"Phố Mới, {text}", name), (f"{changed[:2]}q{changed[3:]}zz", None)]
    got = {r.location: r.district for r in address_match(spark.createDataFrame([row[:1] for row in rows], "location string"), history).collect()}
    assert got == dict(rows)
