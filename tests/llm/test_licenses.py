"""Licences found in texts against a plain search; the surrounding texts are made up for the tests."""

import random
import re

import pytest

from listing_lake.llm.license_texts import PHRASES, TEMPLATES
from listing_lake.llm.licenses import scan_licenses, words_of


@pytest.fixture(scope="module")
def rng():
    return random.Random(8)


def filler(rng, count):
    return " ".join(rng.choices(["the", "software", "river", "license", "été", "version", "2", "of", "copyright", "notice"], k=count))


def test_every_place_of_every_phrase(spark, rng):
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "BY-NC", "by", "nc", "İ", "ſ", "x", "2.0", ",", "\n"]
    texts = [None, "", "--", "Under the MIT License", "under the mit licenseé", "CC BY-NC 4.0", "under\x00the mit  license",
             "apache license version 2\ncc by nc", "cc by nc " * 20_000,
             *[" ".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(1500)]]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "cc by nc", 1), (3, "cc by nc", 1)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)).collect()
    expected = []
    for i, text, _ in rows:
        held = words_of(text or "")
        assert held == re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        expected.append((i, len(held), sorted((label, at) for phrase, label in PHRASES.items() for own in [phrase.split()]
                                              for at in range(len(held)) if held[at:at + len(own)] == own)))
    assert sorted(map(repr, ((r.doc_id, r.n_words, sorted((m.label, m.first_word) for m in r.matches if m.is_phrase))
                             for r in got))) == sorted(map(repr, expected))


def test_copies_of_licences(spark, rng):
    texts, expected = [], []
    for template in TEMPLATES:
        for changes in (0, 3):
            copy = template.text.split()
            fixed = {word for phrase in template.required for word in words_of(phrase)}
            free = [i for i, word in enumerate(copy) if not fixed & set(words_of(word))]
            for at in sorted(rng.sample(free, min(len(free), changes)), reverse=True):
                copy[at:at + 1] = rng.choice([[], ["other"], [copy[at], "more"]])
            texts.append(f"{filler(rng, rng.randint(0, 500))} {' '.join(copy)}\n{filler(rng, 30)}")
            expected.append({template.label})
    texts += [filler(rng, 3000), " ".join(sorted(TEMPLATES[0].text.split())), TEMPLATES[0].text[:300],
              texts[0] + filler(rng, 400) + TEMPLATES[4].text, "software license copyright notice " * 5000]
    expected += [set(), set(), set(), {"mit", TEMPLATES[4].label}, set()]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, labels in zip(got, expected):
        assert {match.label for match in row.matches} == labels, texts[row.doc_id][-400:]
        assert all(0.8 <= match.share <= 1 and 0 <= match.first_word <= match.last_word < row.n_words for match in row.matches)


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
