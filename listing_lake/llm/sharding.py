"""Shuffle rows into shards: every order equally likely, shard sizes at most one apart.

How many rows each input partition gives each shard is drawn first, exactly as a
uniform shuffle of all rows would have it (a communication matrix with
hypergeometric entries).  Then each partition permutes its rows and deals them
out by those counts, and each shard permutes what it got.  No step orders more
than a block of rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one block holds on average, before and after the exchange.
BLOCK_ROWS = 20_000


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good items among ``drawn`` out of good + bad, for populations of any size."""
    low, high = max(0, drawn - bad), min(good, drawn)
    mean = drawn * good / max(1, good + bad)
    reach = 12 * math.sqrt(mean + 1) + 12  # beyond this lies less than a double can tell from 0
    low, high = max(low, math.floor(mean - reach)), min(high, math.ceil(mean + reach))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate([[0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], "right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends each shard.  Rows of the matrix add up to
    ``rows``, its columns to shard sizes at most one apart."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for left in rows:
        sent, others = [], sum(room)
        for shard in range(shards):
            others -= room[shard]
            sent.append(_hypergeometric(rng, room[shard], others, left) if others else left)
            left -= sent[-1]
        room = [a - b for a, b in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in it (from 0, without gaps).

    ``key`` should tell rows apart; rows that share one stay together in the
    random orders, and null is a key like any other.  Existing columns named
    ``shard`` or ``slot`` are replaced.  The same rows and seed give the same
    shards, also when a lost task runs again.  No rows give no rows.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]

    def draw(step: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(step), F.col(f"row.{key}"))

    packed = rows.select(F.struct(*columns).alias("row"))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = packed.withColumn("block", F.pmod(draw(1), F.lit(blocks)))
    # one row per block
    sizes = dealt.groupBy("block").count().orderBy("block").collect()
    matrix = communication_matrix([size["count"] for size in sizes], shards, seed)
    ends = spark.createDataFrame([(size["block"], np.cumsum(sent).tolist()) for size, sent in zip(sizes, matrix)],
                                 "block long, ends array<long>")
    first = Window.partitionBy("block").orderBy(draw(2), F.xxhash64("row"))
    sub_blocks = -(-blocks // shards)
    sent = (dealt.withColumn("at", F.row_number().over(first) - 1).join(ends, "block")
            .select("row", F.size(F.filter("ends", lambda end: end <= F.col("at"))).alias("shard"),
                    F.pmod(draw(3), F.lit(sub_blocks)).alias("part"))
            .checkpoint())
    parts = sent.groupBy("shard", "part").count()
    parts = parts.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
                                           - F.col("count")).alias("before"))
    second = Window.partitionBy("shard", "part").orderBy(draw(4), F.xxhash64("row"))
    return (sent.withColumn("at", F.row_number().over(second) - 1).join(parts, ["shard", "part"])
            .select("row.*", "shard", (F.col("before") + F.col("at")).alias("slot")))
