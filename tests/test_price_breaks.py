"""Shifts of a district's price level, planted and by exhaustive search."""

import itertools
import math

import numpy as np
import pytest

from listing_lake.operators.price_breaks import best_cuts, district_price_breaks
from listing_lake.schemas import RAW_COLUMNS, RAW_SCHEMA


def exhaustive(levels, least):
    n, found = len(levels), []
    step = float(np.mean(np.diff(levels) ** 2)) / 2
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), count):
            parts = np.split(levels, cuts)
            if all(len(part) >= least for part in parts):
                found.append((round(sum(((part - part.mean()) ** 2).sum() for part in parts) + 4 * math.log(n) * step * count, 12), count, cuts))
    return list(min(found)[2])


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(60):
        levels = rng.normal(size=rng.integers(6, 16)) * 0.3
        levels[len(levels) // 2:] += rng.choice([0, 1.5])
        assert best_cuts(levels, 3) == exhaustive(levels, 3)
    assert best_cuts(np.full(30, 17.3)) == [] and best_cuts(np.arange(13.0)) == []


def test_planted_breaks(spark):
    rng, rows = np.random.default_rng(5), []
    for district, new_level in (("A", 1.3), ("B", 1.0), ("C", 1.0)):
        for day in range(1, 29):
            for home in range(9):
                price = 5000 * (new_level if day > 12 else 1.0) * (1 if district == "C" else rng.uniform(0.97, 1.03))
                rows.append({**dict.fromkeys(RAW_COLUMNS, ""), "url": f"{district}{home}", "date": f"2025-06-{day:02}",
                             "price": f"{price:.3f} triệu", "area": "50 m2", "location": f"Quận {district}"})
    raw = spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS) for row in rows], RAW_SCHEMA)
    (found,) = district_price_breaks(raw.unionByName(raw)).collect()
    assert (found.district, found.date, found.change) == ("A", "2025-06-13", pytest.approx(0.3, abs=0.02))
    assert district_price_breaks(raw.limit(0)).count() == 0
