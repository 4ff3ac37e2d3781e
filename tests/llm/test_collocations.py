"""Collocations against a plain count of all phrases; the texts are made up for the tests."""

import collections
import random
import re

import pytest

from listing_lake.llm import collocations

ODD = [("en", None), ("en", ""), (None, " \t "), (None, "only one"), ("en", "a b a b"), ("", "no name")]


def by_hand(rows, least, longest, top):
    times, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")):
            held = re.findall(r"[^ \t]+", piece)
            total[lang] += len(held)
            for size in range(1, longest + 1):
                times[lang].update(tuple(held[i:i + size]) for i in range(len(held) - size + 1))
    found = []
    for lang, counts in times.items():
        candidates = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        covered = {longer[i:i + size] for longer, b in candidates.items() for size in range(2, len(longer))
                   for i in range(len(longer) - size + 1) if 100 * b >= 50 * counts[longer[i:i + size]]}
        scored = []
        for phrase in candidates.keys() - covered:
            a = counts[phrase]
            score, _, left, right = min((10 ** 6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]],
                                         counts[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, share", [(3, 0.125), (3, 0.0), (4, 0.5)])
def test_all_phrases(spark, monkeypatch, longest, share):
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", share)  # without a sample, further passes find everything
    rng = random.Random(6)
    vocabulary = ["the", "River", "bank", "é", "été", "of", "İ", "a", *[f"w{i}" for i in range(40)]]
    firm = ["new york city", "as well as", "of the", "new  york"]
    rows = ODD + [(rng.choice(["en", "en", "de", None]),
                   "".join(rng.choice([*rng.choices(vocabulary, k=6), rng.choice(firm)]) + rng.choice([" ", " ", " ", "\t", ", ", ".\r\n"])
                           for _ in range(rng.randint(1, 60)))) for _ in range(400)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, a int").repartition(3)
    got = collocations.find_collocations(table, 10, longest, 60)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 10, longest, 60)


def test_large_counts_and_empty_tables(spark):
    table = spark.createDataFrame([("en", "x y " * 200_000)], "lang string, text string")
    (row, *_) = collocations.find_collocations(table, longest=2).orderBy("rank").collect()
    assert tuple(row) == ("en", 1, "x y", 200_000, 200_000, 200_000, 400_000, 1_000_000)
    assert collocations.find_collocations(table.limit(0)).count() == 0
