"""Rearranged texts against a plain version, and ranks against counting; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_lake.llm.fill_in_middle import fill_in_middle, restored_text
from listing_lake.llm.wavelet import WaveletMatrix

TEXTS = [None, "", "\n", "\n\n", "one line", "a\nb\n", "a\nb", "é\n\n日本 🙂\nend\n", "has <S> in it\nx", "<P", "S>\n<\nP>", "x\r\ny\n",
         "long " * 20_000 + "\n" + "tail", "same\n" * 5]


def test_ranks_and_places():
    rng = np.random.default_rng(1)
    for size in (0, 1, 64, 65, 1000):
        symbols = rng.integers(0, 8, size)
        matrix, places = WaveletMatrix(symbols, 3), np.arange(size + 1)
        for symbol in range(8):
            ranks = np.concatenate([[0], np.cumsum(symbols == symbol)])
            assert np.array_equal(matrix.rank(symbol, places), ranks)
        both = np.concatenate([[0], np.cumsum((symbols == 1) | (symbols == 6))])
        counts = np.arange(both[-1] + 2)
        found = matrix.find((1, 6), counts, np.zeros(len(counts), np.int64), np.full(len(counts), size))
        assert np.array_equal(found, np.minimum(np.searchsorted(both, counts), size))


def by_hand(doc_id, text, pattern, seed):
    text, digest = text or "", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    units, draws = re.findall(pattern, text), [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    assert "".join(units) == text
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, pattern", [
    ("line", r"[^\n]*\n|[^\n]+"), ("word", r"\n|[ \t]*[^ \t\n]+\n|[ \t]*[^ \t\n]+(?=[ \t])|[^\n]+\n|[^\n]+")])
def test_forms(spark, unit, pattern):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(["a", "é", "\n", " ", "word", "🙂", "<", "P>"], k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no\nid\n", ""), (5, "same id\nagain", ""), (5, "a\nb\n", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(table, unit, seed=7)
    got = made.withColumn("text", restored_text(F.col("output"), F.col("form"))).collect()
    expected = [(i, *by_hand(i, text, pattern, 7), text or "") for i, text, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_shares_and_empty_tables(spark):
    table = spark.range(4000).selectExpr("id as doc_id", "'One. Two! Three' as text")
    counts = {r.form: r["count"] for r in fill_in_middle(table, "sentence", percent=50, suffix_first_percent=25).groupBy("form").count().collect()}
    assert abs(counts["plain"] - 2000) < 150 and abs(counts["spm"] - 500) < 100
    assert fill_in_middle(table.limit(0)).count() == 0
