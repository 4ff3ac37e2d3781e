"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A vertex with more than one in this many of all edges has them dealt over as many tasks.
PARTS = 128
# Vertices tracked to find those; counts are off by under a thousandth of all edges.
TRACKED = 4096


def _join_least(edges: DataFrame, least: DataFrame, hubs: list) -> DataFrame:
    """``edges`` with the least neighbour ``m`` of their ``a``; a hub's row is copied to every part of its edges."""
    is_hub = F.col("a").isin(hubs)
    dealt = edges.withColumn("part", F.when(is_hub, F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int")).otherwise(0))
    copied = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.when(is_hub, PARTS - 1).otherwise(0))))
    return dealt.join(copied, ["a", "part"]).drop("part")


def connected_components(edges: DataFrame) -> DataFrame:
    """Each vertex with the smallest vertex it can reach.

    ``edges`` has columns ``a`` and ``b`` of one type, numbers or strings; their direction, repeats
    and loops don't matter, and rows with a null are left out.  Returns ``vertex``
    and ``component``; no edges give no rows.

    Alternating large and small stars: every vertex hangs its larger, then its
    smaller neighbours onto the smallest one it knows, until nothing moves.
    Each step is a minimum per vertex, combined before its shuffle, and a join in
    which the edges of a hub are dealt over many tasks.  Hubs are few, since each has
    a fixed share of all edges.  Each round is checkpointed, so a lost executor costs
    one round at most.
    """
    edges = (edges.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        often = [F.expr(f"approx_top_k({end}, {PARTS}, {TRACKED})") for end in ("a", "b")]
        *now, larger, smaller = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), *often).first()
        if now == before:
            break
        before = now
        hubs = [found["item"] for found in (*larger, *smaller) if found["count"] * PARTS > now[0]]
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (_join_least(both.where("b > a"), least, hubs)
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = _join_least(large, least, hubs)
        edges = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
    return (edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()))
