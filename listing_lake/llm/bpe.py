"""Byte-level byte-pair encoding of whole corpora, and decoding.

Texts are cut into words as the vocabulary's pattern does.  New words are merged
many at a time: their symbols lie in one flat array, and each round looks up all
neighbouring pairs by binary search in the sorted list of mergeable pairs and
merges the lowest-ranked pair of every word.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from listing_lake.llm import words
from listing_lake.llm.pieces import PieceCodec

# How the vocabulary cuts text into words before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond ASCII, as UTF-8.
_WIDE_SPACES = tuple(chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_NONE = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    """Mergeable pairs as ``left * size + right``, sorted, with rank and result; ids of
    the 256 bytes; every token's bytes end to end; ids of tokens matched before all else."""

    size: int
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    token_bytes: np.ndarray
    token_starts: np.ndarray
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the others take the letters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    ids, letters = stored["model"]["vocab"], _byte_letters()
    added = stored["added_tokens"]
    if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError(f"{path}: added tokens that take in their surroundings are not supported")
    special = {token["content"]: token["id"] for token in added}
    size = max(*ids.values(), *special.values()) + 1
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in stored["model"]["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    token = [b""] * size
    for text, i in ids.items():
        token[i] = text.encode() if text in special else bytes(letters[letter] for letter in text)
    for text, i in special.items():
        token[i] = text.encode()
    by_byte = {byte: ids[letter] for letter, byte in letters.items()}
    return Vocabulary(size, pairs[order], order, np.array([ids[a + b] for a, b in merges])[order],
                      np.array([by_byte[b] for b in range(256)]), np.frombuffer(b"".join(token), np.uint8),
                      np.cumsum([0, *map(len, token)]), special)


def merge_words(parts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words end to end, and the index of the word each belongs to."""
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(parts), np.uint8)]
    owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        keys = symbols[:-1] * vocabulary.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        found = (vocabulary.pairs[at] == keys) & (owner[:-1] == owner[1:])
        ranks = np.append(np.where(found, vocabulary.ranks[at], _NONE), _NONE)
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(owner))))
        ended = lowest == _NONE
        chosen = np.flatnonzero((ranks == lowest) & ~ended)
        # of overlapping pairs, as in "aaa", every other one merges, from the left
        begins = np.concatenate([[True], np.diff(chosen) != 1])[:len(chosen)]
        place = np.arange(len(chosen)) - np.maximum.accumulate(np.where(begins, np.arange(len(chosen)), 0))
        chosen = chosen[place % 2 == 0]
        symbols[chosen] = vocabulary.merged[at[chosen]]
        if ended.any():
            done.append((symbols[ended], owner[ended]))
        stays = ~ended
        stays[chosen + 1] = False
        symbols, owner = symbols[stays], owner[stays]
    if not done:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbols, owner = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(owner, kind="stable")
    return symbols[order], owner[order]


def _encode_pieces(pieces: list[str], vocabulary: Vocabulary, pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
    parts, owner, special = [], [], {}
    for i, piece in enumerate(pieces):
        if piece in vocabulary.special:
            special[i] = vocabulary.special[piece]
        else:
            # most pieces are a word of letters, which the pattern leaves whole
            found = [piece] if piece[piece[0] == " ":].isalpha() else pattern.findall(piece)
            parts += found
            owner += [i] * len(found)
    ids, part = merge_words([text.encode() for text in parts], vocabulary)
    piece = np.array(owner, np.int64)[part]
    if special:
        piece = np.concatenate([piece, list(special)])
        order = np.argsort(piece, kind="stable")
        ids, piece = np.concatenate([ids, list(special.values())])[order], piece[order]
    return ids, np.bincount(piece, minlength=len(pieces))


def _cut(texts: words.Texts, special: regex.Pattern | None) -> words.Spans:
    """Cut texts where no word of the pattern can reach across: each piece is a run
    of other characters with the space before it, the white space left between
    two runs (its last character apart unless that is the space), or a special token."""
    data, offsets = texts.data, texts.offsets
    space, raw = words.SEPARATORS[data], data.tobytes()
    if len(data) and data.max() >= 0xC2:
        for wide in _WIDE_SPACES:
            at = raw.find(wide)
            while at >= 0:
                space[at:at + len(wide)] = True
                at = raw.find(wide, at + len(wide))
    bounds, tokens = offsets, np.zeros((0, 2), np.int64)
    if special:
        # a match that crosses from one text into the next is none
        tokens = np.array([found.span() for a, b in _texts_with(raw, offsets, special)
                           for found in special.finditer(raw, a, b)], np.int64).reshape(-1, 2)
        bounds = np.sort(np.concatenate([offsets, tokens.ravel()]), kind="stable")
        for a, b in tokens:
            space[a:b] = False
    run = words.runs_of(~space, bounds)
    is_token = np.isin(run.starts, tokens[:, 0])
    # white space before each run, from the end of the run before it or the start of its segment
    before = np.maximum(np.concatenate([[0], run.ends[:-1]])[:len(run.starts)], bounds[run.text])
    last = run.starts - 1
    while len(moving := np.flatnonzero((last > before) & ((data[np.maximum(last, 0)] & 0xC0) == 0x80))):
        last[moving] -= 1
    gap = run.starts > before
    joined = gap & (data[np.maximum(run.starts - 1, 0)] == 0x20) & ~is_token
    starts = np.where(joined, run.starts - 1, run.starts)
    apart = gap & ~joined & ~is_token
    rest = np.where(joined | apart, last, run.starts)
    # white space that ends a segment
    final = np.maximum(np.concatenate([[0], run.ends])[np.searchsorted(run.starts, bounds[1:])], bounds[:-1])
    pieces_from = np.concatenate([starts, last[apart], before[rest > before], final[bounds[1:] > final]])
    pieces_to = np.concatenate([run.ends, run.starts[apart], rest[rest > before], bounds[1:][bounds[1:] > final]])
    order = np.argsort(pieces_from, kind="stable")
    pieces_from = pieces_from[order]
    return words.Spans(pieces_from, pieces_to[order], np.searchsorted(offsets, pieces_from, "right") - 1)


def _texts_with(raw: bytes, offsets: np.ndarray, special: regex.Pattern) -> Iterator[tuple[int, int]]:
    if special.search(raw):
        yield from zip(offsets[:-1].tolist(), offsets[1:].tolist())


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(functools.partial(_encode_pieces, vocabulary=vocabulary, pattern=regex.compile(PATTERN)))
    longest_first = sorted(vocabulary.special, key=len, reverse=True)
    special = regex.compile(b"|".join(regex.escape(token.encode()) for token in longest_first)) if longest_first else None
    for batch in words.slices(batches, "text", 2 * words.SLICE_BYTES):
        texts = words.texts_of(batch.column("text"))
        pieces = words.cut_before_marks(texts.data, _cut(texts, special), vocabulary.special)
        ids, starts = codec.ids(texts.data, pieces, batch.num_rows)
        raw = ids.astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), starts[1:].tolist())], pa.binary())],
            names=["doc_id", "ids"])


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, little-endian unsigned
    32-bit integers.  One row per input row; a null or empty text has no ids.  A
    special token's name in a text is that token."""
    return documents.select("doc_id", "text").mapInArrow(
        functools.partial(_encode, vocabulary=vocabulary), "doc_id long, ids binary")


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of tokens end to end, and where each token begins in them."""
    starts, lengths = vocabulary.token_starts[ids], vocabulary.token_starts[ids + 1] - vocabulary.token_starts[ids]
    ends = np.cumsum(lengths)
    at = np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    return vocabulary.token_bytes[at], np.concatenate([[0], ends])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "ids", 2 * words.SLICE_BYTES):
        rows = batch.column("ids").to_pylist()
        data, starts = decode_ids(np.frombuffer(b"".join(row or b"" for row in rows), "<u4").astype(np.int64), vocabulary)
        raw, cuts = data.tobytes(), starts[np.cumsum([0, *[len(row or b"") // 4 for row in rows]])].tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("ids"),
             pa.array([raw[a:b].decode(errors="replace") for a, b in zip(cuts, cuts[1:])], pa.string())],
            names=["doc_id", "ids", "text"])


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; bytes that are no
    valid UTF-8 become replacement characters, null or no ids an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        functools.partial(_decode, vocabulary=vocabulary), "doc_id long, ids binary, text string")
