"""Find licences in texts by an index of rare words and their positions.

The index lists, for the rarest words of every phrase and licence text, where in
it they stand.  How rare a word is, all documents tell.  Looking up a document's
rare licence words gives, for each hit, the place where that licence would begin.
Where enough hits agree on a place, the words there are compared with the licence's,
and its required phrases must stand among them.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.llm import words
from listing_lake.llm.license_texts import PHRASES, TEMPLATES, Template

# Words are ASCII letters and digits and all characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_WORD = np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)])
# Words of a licence text that the index lists, and the share of these that must agree on a place.
RARE_WORDS, AGREEING = 12, 0.5
# Places that far apart agree, so that inserted and missing words do no harm.
SHIFT = 32
# The share of a licence's words, weighted by rarity, that a copy of it must hold.
LEAST_SHARE = 0.8

MATCH_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                 ("share", pa.float64()), ("is_phrase", pa.bool_())]))


def words_of(text: str) -> list[str]:
    return _WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))


class Vocabulary:
    """Numbers the words of licences, and finds them in texts."""

    def __init__(self, texts: Sequence[str]):
        self.words = sorted({word for text in texts for word in words_of(text)})
        data = np.frombuffer("".join(self.words).encode(), np.uint8)
        ends = np.cumsum([len(word.encode()) for word in self.words])
        hashes = words.span_hashes(data, np.concatenate([[0], ends[:-1]]), ends) if self.words else np.zeros(1, np.uint64)
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]

    def ids(self, text: str) -> np.ndarray:
        return np.searchsorted(self.words, words_of(text))

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, -1 if no licence has it, and the text it is in."""
        data, offsets = words.texts_of(column)
        data = words.ASCII_LOWER[data]
        found = words.runs_of(_IN_WORD[data], offsets)
        hashes = words.span_hashes(data, found.starts, found.ends)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, self._order[at], -1), found.text


def _holding(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    size = len(vocabulary.words)
    counts = np.zeros(size + 1, np.int64)
    for batch in words.slices(batches, "text"):
        ids, text = vocabulary.find(batch.column("text"))
        known = ids >= 0
        counts[:size] += np.bincount(np.unique(text[known] * size + ids[known]) % size, minlength=size)
        counts[size] += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(counts)], names=["word", "documents"])


def rarity(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Inverse document frequency of each licence word, over all documents."""
    # one row per licence word
    rows = (documents.select("text").mapInArrow(functools.partial(_holding, vocabulary=vocabulary), "word long, documents long")
            .groupBy("word").agg(F.sum("documents").alias("documents")).collect())
    counts = np.zeros(len(vocabulary.words) + 1)
    for row in rows:
        counts[row.word] = row.documents
    return np.log((counts[-1] + 2) / (counts[:-1] + 1))


class LicenseIndex:
    """Positions of rare words in phrases and licence texts."""

    def __init__(self, vocabulary: Vocabulary, idf: np.ndarray, phrases: Mapping[str, str], templates: Sequence[Template]):
        self.vocabulary, self.idf = vocabulary, idf
        self.phrases = [(label, vocabulary.ids(phrase)) for phrase, label in phrases.items()]
        self.labels = [template.label for template in templates]
        self.texts = [vocabulary.ids(template.text) for template in templates]
        self.required = [[vocabulary.ids(phrase) for phrase in template.required] for template in templates]
        self.counts = [np.bincount(text, minlength=len(idf)) for text in self.texts]
        # words of equal rarity are taken in a mixed order, so that they come from all over a text
        mixed = np.argsort(words.mixed(np.arange(1, len(idf) + 1, dtype=np.uint64)))
        order = mixed[np.argsort(-idf[mixed], kind="stable")]
        postings, self.needed = [], []
        for number, text in enumerate(self.texts):
            rare = order[np.isin(order, text)][:RARE_WORDS]
            self.needed.append(math.ceil(AGREEING * len(rare)))
            postings += [(word, number, place) for place, word in enumerate(text) if word in rare]
        self.postings = np.array(sorted(postings), np.int64).reshape(-1, 3)
        # the last entry is empty; number -1 finds it
        self.starts = np.searchsorted(self.postings[:, 0], np.arange(len(idf) + 1))
        self.sizes = np.append(np.diff(self.starts), 0)

    def places(self, ids: np.ndarray, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where the words of a phrase stand in a row within one text, found by the rarest of them."""
        rarest = int(np.argmax(self.idf[phrase]))
        at = np.flatnonzero(ids == phrase[rarest]) - rarest
        at = at[(at >= 0) & (at + len(phrase) <= len(ids))]
        for step, word in enumerate(phrase):
            at = at[ids[at + step] == word]
        return at[text[at] == text[at + len(phrase) - 1]]

    def candidates(self, ids: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
        """Templates, and the range of words where each may begin, as its rare words agree."""
        hits = np.flatnonzero(self.sizes[ids])
        sizes = self.sizes[ids[hits]]
        listed = np.repeat(self.starts[ids[hits]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        word, template, place = self.postings[listed].T
        hits = np.repeat(hits, sizes)
        begin = hits - place
        found = []
        for grid in (0, SHIFT // 2):  # two grids, since places that agree may lie on both sides of a cell's edge
            cell = (begin + grid) // SHIFT
            keys = np.stack([text[hits], template, cell, word])
            order = np.lexsort(keys[::-1])
            keys, starts = keys[:, order], begin[order]
            new_word = np.any(np.diff(keys, prepend=-9) != 0, axis=0)
            first = np.flatnonzero(np.any(np.diff(keys[:3], prepend=-9) != 0, axis=0))
            if not len(first):
                continue
            agreeing = np.add.reduceat(new_word.astype(np.int64), first)
            enough = agreeing >= np.array(self.needed)[keys[1, first]]
            low, high = np.minimum.reduceat(starts, first), np.maximum.reduceat(starts, first)
            found += zip(keys[1, first][enough].tolist(), low[enough].tolist(), high[enough].tolist(), keys[0, first][enough].tolist())
        return list(dict.fromkeys(found))

    def matches(self, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """The number of words of each text, and the licences in it."""
        ids, text = self.vocabulary.find(column)
        cuts = np.searchsorted(text, np.arange(len(column) + 1)).tolist()
        found: list[list[dict]] = [[] for _ in range(len(column))]

        def add(number: int, label: str, first: int, last: int, share: float, is_phrase: bool) -> None:
            found[number].append({"label": label, "first_word": first - cuts[number], "last_word": last - cuts[number],
                                  "share": share, "is_phrase": is_phrase})

        for label, phrase in self.phrases:
            for at in self.places(ids, text, phrase).tolist():
                add(int(text[at]), label, at, at + len(phrase) - 1, 1.0, True)
        copies = []
        for template, low, high, number in self.candidates(ids, text):
            first, end = max(low, cuts[number]), min(high + len(self.texts[template]), cuts[number + 1])
            region, wanted = ids[first:end], self.counts[template]
            held = (np.minimum(np.bincount(region[region >= 0], minlength=len(wanted)), wanted) * self.idf).sum()
            share = held / (wanted * self.idf).sum()
            if share >= LEAST_SHARE and all(len(self.places(region, text[first:end], phrase)) for phrase in self.required[template]):
                copies.append((held, number, first, end - 1, min(1.0, float(share)), template))
        taken: dict[int, list[tuple[int, int]]] = {}
        # of licences in the same place, the one with most words there counts: others are parts of it
        for _, number, first, last, share, template in sorted(copies, key=lambda copy: (-copy[0], copy[1:])):
            others = taken.setdefault(number, [])
            if not any(2 * (min(last, b) - max(first, a) + 1) > last - first + 1 for a, b in others):
                others.append((first, last))
                add(number, self.labels[template], first, last, share, False)
        return np.diff(cuts), found


def _scan(batches: Iterator[pa.RecordBatch], index: LicenseIndex) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        n_words, found = index.matches(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(found, MATCH_TYPE)],
                                         names=["doc_id", "n_words", "matches"])


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licences in each document, one row per input row.

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``n_words`` counts
    the text's words.  ``matches`` lists every place of every phrase
    (``is_phrase``) and every copy of a licence text: its ``label``, its first and
    last word, counted from 0, and the ``share`` of the licence's words it holds,
    1 for a phrase.  A null or empty text has no words and no matches.
    """
    vocabulary = Vocabulary([*phrases, *(part for template in templates for part in (template.text, *template.required))])
    index = LicenseIndex(vocabulary, rarity(documents, vocabulary), phrases, templates)
    return documents.select("doc_id", "text").mapInArrow(
        functools.partial(_scan, index=index),
        "doc_id long, n_words long, matches array<struct<label: string, first_word: long, last_word: long, "
        "share: double, is_phrase: boolean>>")
