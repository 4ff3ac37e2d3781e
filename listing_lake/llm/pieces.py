"""Token ids of texts by way of their distinct pieces, each encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from listing_lake.llm.words import Spans, span_hashes

# Distinct pieces remembered at a time; beyond it the memory starts afresh.
REMEMBERED = 1 << 20


class PieceCodec:
    """Remembers the ids of pieces it has seen.

    ``encode`` takes distinct strings and returns their ids end to end, and how
    many each has.  Pieces are told apart by 64-bit hashes of their bytes.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        # hashes in ascending order, and the number of each piece in order of arrival
        self._known, self._number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def ids(self, data: np.ndarray, pieces: Spans, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and where each of ``texts`` texts begins in them."""
        distinct, first, code = np.unique(span_hashes(data, pieces.starts, pieces.ends),
                                          return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        within = place < len(self._known)
        new[within] = self._known[place[within]] != distinct[within]
        if new.any():
            raw, at = data.tobytes(), first[new]
            ids, lengths = self._encode([raw[a:b].decode() for a, b in zip(pieces.starts[at].tolist(), pieces.ends[at].tolist())])
            self._number = np.insert(self._number, place[new], len(self._known) + np.arange(len(at)))
            self._known = np.insert(self._known, place[new], distinct[new])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        # each place moved up by the new pieces before it
        which = self._number[place + np.cumsum(new) - new][code]
        starts, lengths = self._starts[which], self._starts[which + 1] - self._starts[which]
        ends = np.cumsum(lengths)
        at = np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        cuts = np.searchsorted(pieces.text, np.arange(texts + 1))
        return self._ids[at], np.concatenate([[0], ends])[cuts]
