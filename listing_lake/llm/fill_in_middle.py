"""Rearrange texts so that a model learns to fill in a missing middle.

Two cuts part a text into prefix, middle and suffix, and the middle moves to the
end, behind marks.  Cuts fall between whole units (lines, sentences or words).
Every byte gets a class that tells which unit it ends; ranks in a wavelet matrix
over the classes count the units and find both cuts, for many texts at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm import words
from listing_lake.llm.wavelet import WaveletMatrix

# Classes of bytes: within a word or space, last of a word, last of a sentence, end of a line.
INNER, WORD_END, SENTENCE_END, LINE_END = range(4)
# A larger unit's end also ends the smaller ones.
UNITS = {"line": (LINE_END,), "sentence": (SENTENCE_END, LINE_END), "word": (WORD_END, SENTENCE_END, LINE_END)}
# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_STOPS = np.isin(np.arange(256), list(b".!?"))
_BLANK = np.isin(np.arange(256), list(b" \t"))


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of every byte: words and sentences end before a space or tab, lines with their newline."""
    classes = np.zeros(len(data), np.uint8)
    ends = _BLANK[data[1:]] & ~_BLANK[data[:-1]]
    classes[:-1][ends] = WORD_END
    classes[:-1][ends & _STOPS[data[:-1]]] = SENTENCE_END
    classes[data == words.NEWLINE] = LINE_END
    return classes


def _rearrange(batches: Iterator[pa.RecordBatch], unit: str, marks: tuple[str, str, str]) -> Iterator[pa.RecordBatch]:
    ends, (before_prefix, before_suffix, before_middle) = UNITS[unit], (mark.encode() for mark in marks)
    for batch in words.slices(batches, "text"):
        data, offsets = words.texts_of(batch.column("text"))
        first, last = offsets[:-1], offsets[1:]
        matrix = WaveletMatrix(byte_classes(data), 2)
        ended = matrix.count(ends, offsets)
        full = last > first
        # what follows the last end is a unit too
        open_end = full.copy()
        open_end[full] = matrix.count(ends, last[full] - 1) == ended[1:][full]
        units = np.diff(ended) + open_end
        cuts = np.sort([batch.column(name).to_numpy() % (units + 1) for name in ("draw_1", "draw_2")], axis=0)
        from_, to = (matrix.find(ends, ended[:-1] + cut, first, last) for cut in cuts)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        raw, forms, outputs = data.tobytes(), batch.column("form").to_pylist(), []
        for i, (a, b, c, d) in enumerate(zip(first.tolist(), from_.tolist(), to.tolist(), last.tolist())):
            if a == d or any(mark in raw[a:d] for mark in (before_prefix, before_suffix, before_middle)):
                forms[i] = "plain"
            if forms[i] == "psm":
                outputs.append(b"".join([before_prefix, raw[a:b], before_suffix, raw[c:d], before_middle, raw[b:c]]))
            elif forms[i] == "spm":
                outputs.append(b"".join([before_suffix, raw[c:d], before_prefix, raw[a:b], before_middle, raw[b:c]]))
            else:
                outputs.append(raw[a:d])
        plain = np.array([form == "plain" for form in forms], bool)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(units), pa.array(forms, pa.string()),
             pa.array(characters[from_] - characters[first], mask=plain),
             pa.array(characters[to] - characters[from_], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(documents: DataFrame, unit: str = "line", seed: int = 0, percent: int = 100, suffix_first_percent: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per document with its text rearranged.

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``output`` is in one
    of three ``form``s: ``psm`` (prefix, suffix, middle, each behind its mark),
    ``spm`` (suffix, prefix, middle) or ``plain``, the text itself.  Plain are
    empty and null texts, texts that hold a mark, and all but ``percent`` of the
    others; ``suffix_first_percent`` of the rest are spm.  ``n_units`` counts the
    text's units, ``prefix_chars`` and ``middle_chars`` are lengths in characters,
    null if plain.  All choices follow from a digest of ``seed`` and ``doc_id``, so
    reruns agree and rows that share an id draw the same numbers; a null id draws
    as an empty one.  No mark may begin with an end of another.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")

    form = (F.when(draw(3) % 100 >= percent, "plain").when(draw(4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    return (documents.select("doc_id", "text", draw(1).alias("draw_1"), draw(2).alias("draw_2"), form.alias("form"))
            .mapInArrow(functools.partial(_rearrange, unit=unit, marks=marks),
                        "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"))


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from, in the given form."""
    def part(own: str) -> Column:
        found = F.substring_index(output, own, -1)
        for mark in marks:
            if mark != own:
                found = F.substring_index(found, mark, 1)
        return found

    prefix, suffix, middle = map(part, marks)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
