"""SuperMinHash signatures of sets of 64-bit keys.

Every element deals its random values out over the signature's slots in an
order of its own: the slot it reaches in step j gets the value j plus a random
fraction.  A slot keeps the least value it gets.  Since one element never gives
a low value to two slots, the slots of a signature are more spread out, and
estimate similarity with less variance, than independent minima do.  Once each
slot holds a value from step j or earlier, later steps change nothing, so large
sets stop after a few steps.
"""

from __future__ import annotations

import numpy as np

from listing_lake.llm.words import mixed

# Slots of a signature: a prime, so that every stride visits every slot.
SLOTS = 331
_FRACTION = np.uint64(32)
_STEP_KEY = np.uint64(0x9E3779B97F4A7C15)
_UNSET = np.iinfo(np.uint64).max


def signature(elements: np.ndarray) -> np.ndarray:
    """The signature of a set of distinct keys; two sets agree in a slot with
    probability equal to their Jaccard similarity.  ``elements`` must not be empty."""
    low = np.full(SLOTS, _UNSET, np.uint64)
    # an element's order of slots: start + step * stride, modulo the number of slots
    order = mixed(elements ^ _STEP_KEY)
    start = (order & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
    stride = (order >> np.uint64(32)) % np.uint64(SLOTS - 1) + np.uint64(1)
    done = 0
    while done < SLOTS:
        # as many steps at a time as give each slot about two values
        steps = np.arange(done, min(SLOTS, done + 1 + 2 * SLOTS // len(elements)), dtype=np.uint64)[:, None]
        slots = (start + steps * stride) % np.uint64(SLOTS)
        fractions = mixed(elements + (steps + np.uint64(1)) * _STEP_KEY) >> _FRACTION
        np.minimum.at(low, slots.ravel().astype(np.int64), ((steps << _FRACTION) | fractions).ravel())
        done += len(steps)
        if int(low.max()) >> 32 < done:
            break
    return low


def band_keys(low: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of ``rows`` slots; sets that agree in a whole band share its key."""
    values = low[:bands * rows].reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(rows):
        keys = mixed(keys * np.uint64(31) + values[:, row])
    return keys


def sketch(low: np.ndarray) -> np.ndarray:
    """One bit per slot, packed into bytes: enough to estimate similarity cheaply."""
    return np.packbits((mixed(low) & np.uint64(1)).astype(np.uint8))


def similarity(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of sketches: bits of differing values agree half the time."""
    differing = np.bitwise_count(sketches ^ others).sum(axis=-1, dtype=np.int64)
    return 1 - 2 * differing / SLOTS
