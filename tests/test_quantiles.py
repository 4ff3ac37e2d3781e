"""Exact percentiles: the distributed rank method against a brute-force answer."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_lake.functions.quantiles import exact_percentiles, percentile_column_name

FRACTIONS = [0.1, 0.25, 0.5, 0.75, 0.9]


def brute_force(rows):
    groups = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    out = {}
    for key, values in groups.items():
        present = sorted(v for v in values if v is not None)
        out[key] = [None if not present else float(np.quantile(present, q, method="linear"))
                    for q in FRACTIONS]
    return out


def by_spark(df, keys, fractions, extra=()):
    """Spark's own aggregate, which holds a group in one task."""
    return df.groupBy(*keys).agg(*extra, *[
        F.percentile("v", F.lit(q)).alias(percentile_column_name("p", q)) for q in fractions]).collect()


def test_exact_percentiles(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]       # a skewed group, repeats
    rows += [("hot", None)] * 5
    rows += [(None, float(rng.randint(0, 10**9))) for _ in range(40)]       # NULL key is a group
    rows += [("one", 42.0), ("nulls", None), ("two", 1.0), ("two", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = exact_percentiles(df, ["k"], "v", FRACTIONS).collect()
    names = [percentile_column_name("p", q) for q in FRACTIONS]
    result = {r.k: [r[n] for n in names] for r in got}
    expected = brute_force(rows)
    assert set(result) == set(expected)
    for key, values in expected.items():
        for got_value, want in zip(result[key], values):
            if want is None:
                assert got_value is None, key
            else:
                assert got_value == pytest.approx(want, rel=1e-12), key


def test_by_rank_with_two_keys(spark):
    rows = [(d % 3, None if d % 7 == 0 else f"x{d % 2}", float(d * 37 % 101)) for d in range(600)]
    df = spark.createDataFrame(rows, "a int, b string, v double")
    got = exact_percentiles(df, ["a", "b"], "v", [0.5]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, by_spark(df, ["a", "b"], [0.5])), key=str)


def test_rank_method_and_aggregate_give_identical_doubles(spark):
    rng = random.Random(3)
    rows = [(k % 3, rng.uniform(0, 1e6) / rng.choice([1, 3, 7])) for k in range(500)]
    df = spark.createDataFrame(rows, "k int, v double")
    fast = by_spark(df, ["k"], FRACTIONS)
    ranked = exact_percentiles(df, ["k"], "v", FRACTIONS).collect()
    assert sorted(map(tuple, fast)) == sorted(map(tuple, ranked))


def test_extra_aggregates(spark):
    rows = [(k % 4 if k % 9 else None, float(k % 13)) for k in range(400)]
    df = spark.createDataFrame(rows, "k int, v double")
    extra = [F.count(F.lit(1)).alias("n"), F.sum("v").alias("total")]
    fast = by_spark(df, ["k"], [0.5, 0.9], extra)
    ranked = exact_percentiles(df, ["k"], "v", [0.5, 0.9], extra=extra).collect()
    as_set = lambda rows: sorted((tuple(r.asDict().items()) for r in rows), key=str)
    assert as_set(fast) == as_set(ranked)
