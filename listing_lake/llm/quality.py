"""Rules that tell prose worth training on from boilerplate.

Counts over words and lines reject the plain cases.  For the rest, a linear-chain
conditional random field labels each line content or boilerplate in the context
of its neighbours, and the share of words in content lines decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.llm import line_crf, words

# A text fails with fewer words than this, or with more than this percentage of
# its words in a run of REPEAT_WORDS words that it holds twice.
LEAST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WORDS = 10, 20, 5
# Share of words in content lines from which a text is kept.
CONTENT_SHARE = 0.5
# Labelled documents of each class that the line model is trained on, and the lines one may have.
TRAINING_DOCUMENTS, TRAINING_LINES = 1000, 500

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = {
    "symbols": _SYMBOLS,
    "digits": np.isin(np.arange(256), list(b"0123456789")),
    "capitals": (np.arange(256) >= 65) & (np.arange(256) <= 90),
    "other_marks": np.isin(np.arange(256), list(b"!?:;=/\\_~^@[]{}()\"'`+-")),
}
_STOPS = np.isin(np.arange(256), list(b".!?"))


class Measured(NamedTuple):
    """Counts per text, and features, words and text of each line that holds a word."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    line_text: np.ndarray


def measure(column: pa.Array) -> Measured:
    """Count words, symbols, repeated lines and repeated runs of words, and describe each line."""
    texts = words.texts_of(column)
    n, data = len(column), texts.data
    found, lines = words.words_of(texts), words.lines_of(texts)
    first_word = np.searchsorted(found.starts, lines.starts)
    line_words = np.searchsorted(found.starts, lines.ends) - first_word
    filled = line_words > 0
    lines = words.Spans(*[part[filled] for part in lines])
    first_word, line_words = first_word[filled], line_words[filled]

    def total(flags: np.ndarray, spans: words.Spans) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[spans.ends] - sums[spans.starts]

    own = words.mixed(np.arange(1, n + 1, dtype=np.uint64))
    keys = words.span_hashes(data, lines.starts, lines.ends) ^ own[lines.text]
    _, first = np.unique(keys, return_index=True)
    repeated_line = np.ones(len(keys), bool)
    repeated_line[first] = False

    hashes = words.span_hashes(data, found.starts, found.ends)
    runs, at = words.shingles_of(hashes, found.text, REPEAT_WORDS)
    _, code, times = np.unique(runs ^ own[found.text[at]], return_inverse=True, return_counts=True)
    repeats = at[times[code] > 1]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, repeats, 1)
    np.add.at(edges, repeats + REPEAT_WORDS, -1)
    in_repeat = np.cumsum(edges)[:-1] > 0

    characters = (data & 0xC0) != 0x80
    word_chars = total(characters, found)
    char_sums = np.concatenate([[0], np.cumsum(word_chars)])
    line_chars = char_sums[first_word + line_words] - char_sums[first_word]
    repeat_sums = np.concatenate([[0], np.cumsum(in_repeat)])
    per_text = functools.partial(np.bincount, minlength=n)
    counts = {
        "n_words": per_text(found.text),
        "word_chars": per_text(found.text, word_chars).astype(np.int64),
        "n_symbols": total(_SYMBOLS[data], words.Spans(texts.offsets[:-1], texts.offsets[1:], None)),
        "n_dup_lines": per_text(lines.text[repeated_line]),
        "n_repeat_words": per_text(found.text[in_repeat]),
    }
    # shares saturate early: one character in ten is already a lot
    shares = [np.minimum(1, 5 * total(flags[data], lines) / line_chars) for flags in _CLASSES.values()]
    features = np.stack([
        np.ones(len(line_words)), np.log1p(line_words) / 3, line_chars / line_words / 10, *shares,
        _STOPS[data[found.ends[first_word + line_words - 1] - 1]] if len(line_words) else np.zeros(0),
        repeated_line, (repeat_sums[first_word + line_words] - repeat_sums[first_word]) / line_words], axis=1)
    return Measured(counts, np.minimum(features, 3), line_words, lines.text)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        seen = measure(batch.column("text"))
        cuts = np.searchsorted(seen.line_text, np.arange(batch.num_rows + 1))
        rows = [seen.features[a:b].tobytes() if 0 < b - a <= TRAINING_LINES else None for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())],
                                         names=["quality", "features"])


def train_line_model(documents: DataFrame, labels: DataFrame) -> line_crf.LineModel | None:
    """Learn from labelled documents which lines are content.

    ``labels`` has ``doc_id`` and ``quality`` (1: worth keeping, 0: not; null is
    left out); a document's label stands for its lines.  Training takes
    TRAINING_DOCUMENTS documents of each class, the first by a hash of their id,
    and of these the ones of at most TRAINING_LINES lines.  Returns None if
    either class has none.
    """
    chosen = [labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for quality in (0, 1)]
    # at most two times TRAINING_DOCUMENTS ids, so they can go to every executor
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
            .select("text", "quality").mapInArrow(_features, "quality int, features binary")
            .where("features is not null").collect())
    rows.sort()
    if len({row.quality for row in rows}) < 2:
        return None
    features = [np.frombuffer(row.features).reshape(-1, 7 + len(_CLASSES) - 1) for row in rows]
    lengths = [len(x) for x in features]
    return line_crf.fit(np.concatenate(features), np.repeat([row.quality for row in rows], lengths),
                        np.repeat(np.arange(len(rows)), lengths))


def _judge(batches: Iterator[pa.RecordBatch], model: line_crf.LineModel | None) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        seen = measure(batch.column("text"))
        counts, share = seen.counts, np.ones(batch.num_rows)
        if model:
            content = line_crf.decode(model, seen.features, seen.line_text)
            share = (np.bincount(seen.line_text, seen.line_words * content, batch.num_rows)
                     / np.maximum(1, counts["n_words"]))
        failed = ((counts["n_words"] < LEAST_WORDS)
                  | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, counts.values()), pa.array(share), pa.array(failed),
             pa.array(~failed & (share >= CONTENT_SHARE))],
            names=["doc_id", *counts, "content_share", "base_failed", "kept"])


def judge_quality(documents: DataFrame, model: line_crf.LineModel | None) -> DataFrame:
    """One row per document: its counts and whether to keep it.

    Reads ``doc_id`` and ``text``, ignores other columns.  Returns ``n_words``;
    ``word_chars``, characters in words; ``n_symbols``, characters out of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in a run of five that the text holds twice;
    ``content_share``, the share of words in lines that the model labels content;
    ``base_failed`` and ``kept``.  A null or empty text has counts of 0 and fails.
    Repeated rows are judged alike.  Without a model every line counts as content.
    """
    return (documents.select("doc_id", "text")
            .mapInArrow(functools.partial(_judge, model=model),
                        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                        "n_repeat_words long, content_share double, base_failed boolean, kept boolean"))


def _keep(batches: Iterator[pa.RecordBatch], model: line_crf.LineModel | None) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        (judged,) = _judge(iter([batch]), model)
        yield batch.filter(judged.column("kept"))


def filter_quality(documents: DataFrame, model: line_crf.LineModel | None) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_quality` keeps, with all their columns."""
    return documents.mapInArrow(functools.partial(_keep, model=model), documents.schema)
