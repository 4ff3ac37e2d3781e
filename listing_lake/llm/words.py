"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

A word is a run of characters other than space and the ASCII controls tab to
carriage return (``[^\\x20\\x09-\\x0D]+``).  Those separators are single bytes in
UTF-8, so words, lines and their hashes come from whole-array operations on the
Arrow buffer of a text column, without a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that one round of whole-array work takes; a longer text is taken alone, whole.
SLICE_BYTES = 1 << 20
# Spans of more bytes are hashed by a digest: sums of powers meet on some regular strings from 1,024 bytes on.
SUMMED_BYTES = 256

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
NEWLINE = 0x0A
_LETTERS = np.isin(np.arange(256) & 0xDF, np.arange(65, 91)) & (np.arange(256) < 128)

_BYTE_KEYS = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Texts back to back: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Pieces of the texts: byte ranges, and the index of the text each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The buffer of a string or binary column; null reads as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = texts_of(batch.column(column)).offsets
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def words_of(texts: Texts) -> Spans:
    """Every word of every text, in order."""
    return runs_of(~SEPARATORS[texts.data], texts.offsets)


def lines_of(texts: Texts) -> Spans:
    """Every line of every text, empty ones included, as splitting at ``\\n`` gives them."""
    breaks = np.flatnonzero(texts.data == NEWLINE)
    first, last = texts.offsets[:-1], texts.offsets[1:]
    starts = np.concatenate([first, breaks + 1])
    ends = np.concatenate([last, breaks])
    at_break = np.searchsorted(texts.offsets, breaks, "right") - 1
    text = np.concatenate([np.arange(len(first)), at_break])
    order = np.lexsort((starts, text))
    ends = ends[np.lexsort((ends, text))]
    return Spans(starts[order], ends, text[order])


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Runs of bytes for which ``inside`` holds, none across an offset."""
    n = len(inside)
    if not n:
        return Spans(*[np.zeros(0, np.int64)] * 3)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Spans(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(offsets, starts, "right") - 1)


def cut_before_marks(data: np.ndarray, spans: Spans, kept_whole: Iterable[str]) -> Spans:
    """Cut spans wherever a punctuation mark follows an ASCII letter.  Tokenizers
    part the two anyway, and fewer distinct pieces remain.  Marks that occur in
    the strings ``kept_whole`` cut nothing."""
    marks = np.isin(np.arange(256), list(b",.;:!?#$%&*()")) & ~np.isin(np.arange(256), list("".join(kept_whole).encode()))
    inside = marks[data[1:]] & _LETTERS[data[:-1]]
    inside[spans.starts[spans.starts > 0] - 1] = False
    at = np.flatnonzero(inside) + 1
    order = np.argsort(np.concatenate([spans.starts, at]), kind="stable")
    text = np.concatenate([spans.text, spans.text[np.searchsorted(spans.starts, at, "right") - 1]])
    return Spans(np.concatenate([spans.starts, at])[order], np.sort(np.concatenate([spans.ends, at])), text[order])


def mixed(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys, one to one, so that every bit depends on all bits."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _powers_of(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _Powers:
    """Powers of the base and their inverses, as many as were needed so far.  Tasks make their own."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def reach(self, count: int) -> None:
        if len(self.up) < count:
            room = max(count, 2 * SLICE_BYTES)
            self.up, self.down = _powers_of(_BASE, room), _powers_of(pow(_BASE, -1, 1 << 64), room)


_powers = _Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range: equal bytes hash alike wherever they stand.

    One running sum of keyed bytes times powers serves all ranges: a range's
    part of the sum, divided by the power at its start, depends on its bytes only.
    Ranges of more than SUMMED_BYTES take a BLAKE2 digest instead.
    """
    n = len(data)
    _powers.reach(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers.up[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers.down[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > SUMMED_BYTES).tolist():
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def shingles_of(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within one text, and the first word's index."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(hashes) - width + 1
    total = np.zeros(last, np.uint64)
    for i in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + last]
    at = np.flatnonzero(text[:last] == text[width - 1:])
    return mixed(total[at]), at
