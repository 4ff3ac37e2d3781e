"""Canonical Huffman codes of limited length for token ids, and blocks coded with them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Longest code in bits: a decoding table has 2 ** LONGEST entries.
LONGEST = 18
# Ids between two checkpoints.  A block is decoded from all its checkpoints at once.
STRIDE = 256


class Code(NamedTuple):
    """Code bits and their number for each id; 0 bits for ids that never occur."""

    bits: np.ndarray
    lengths: np.ndarray


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Code lengths of least total size with none above LONGEST (package-merge); 0 where the count is 0."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) > 1 << LONGEST:
        raise ValueError(f"{len(used)} different ids don't fit codes of {LONGEST} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(LONGEST):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, own = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        own[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[used] = np.maximum(own, 1)
    return lengths


def canonical(lengths: np.ndarray) -> Code:
    """The codes that the lengths alone determine: in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    # each code is the one before it plus 1, extended to its own length
    steps = np.left_shift(1, LONGEST - lengths[order])
    bits = np.zeros(len(lengths), np.uint64)
    bits[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order])
    return Code(bits, lengths)


def encode_block(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """The ids' codes end to end, and the bit at which every STRIDE-th id begins."""
    lengths = code.lengths[ids]
    ends = np.cumsum(lengths)
    begins = ends - lengths
    word = begins >> 5
    # a code begins in one 32-bit word and may end in the next
    placed = code.bits[ids] << (64 - (begins & 31) - lengths).astype(np.uint64)
    out = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(ids):
        out[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes(), begins[::STRIDE]


def decoding_table(code: Code) -> np.ndarray:
    """For each LONGEST-bit prefix of a stream, its first id times 32 plus the code's length."""
    order = np.lexsort((np.arange(len(code.lengths)), code.lengths))
    order = order[code.lengths[order] > 0]
    table = np.zeros(1 << LONGEST, np.int64)
    filled = np.repeat(order * 32 + code.lengths[order], np.left_shift(1, LONGEST - code.lengths[order]))
    table[:len(filled)] = filled
    return table


def decode_block(payload: bytes, checkpoints: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block."""
    stream = np.frombuffer(payload, ">u4").astype(np.uint64)
    at, out = checkpoints.astype(np.int64), np.zeros(len(checkpoints) * STRIDE, np.int64)
    for step in range(min(STRIDE, count)):
        if step == (count - 1) % STRIDE + 1:
            at = at[:-1]  # the last stretch is shorter
        word = at >> 5
        window = (stream[word] << np.uint64(32)) | stream[word + 1]
        found = table[(window << (at & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST)]
        out[np.arange(len(at)) * STRIDE + step] = found >> 5
        at = at + (found & 31)
    return out[:count]
