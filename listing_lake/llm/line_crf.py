"""A linear-chain conditional random field that labels a text's lines 0 or 1.

A labelling scores the sum, over its lines, of the line's features times the
label's weights, plus a weight for each pair of neighbouring labels.  Training
maximises the likelihood of labelled chains; decoding finds the best labelling.
Chains of any length are worked on together, one position at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LineModel(NamedTuple):
    """Weights of label 1 over label 0 per feature, and of each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray


class _Chains:
    """Rows grouped by position: ``at(t)`` are the t-th rows of all chains that long, longest chains first."""

    def __init__(self, chain: np.ndarray):
        _, first, length = np.unique(chain, return_index=True, return_counts=True)
        order = np.argsort(-length, kind="stable")
        self.first, self.length = first[order], length[order]
        self.longest = int(self.length.max(initial=0))
        self._alive = np.searchsorted(-self.length, -np.arange(self.longest + 1), "left")

    def at(self, t: int) -> np.ndarray:
        return self.first[:self._alive[t]] + t


def _scores(model: LineModel, features: np.ndarray) -> np.ndarray:
    one = features @ model.weights
    return np.stack([np.zeros_like(one), one], axis=1)


def decode(model: LineModel, features: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """The best label of each row (Viterbi); ``chain`` names each row's chain, in order."""
    chains, best = _Chains(chain), _scores(model, features)
    back = np.zeros(best.shape, np.int8)
    for t in range(1, chains.longest):
        rows = chains.at(t)
        paths = best[rows - 1][:, :, None] + model.moves
        back[rows] = paths.argmax(axis=1)
        best[rows] += paths.max(axis=1)
    labels = best.argmax(axis=1).astype(np.int8)
    for t in range(chains.longest - 1, 0, -1):
        rows = chains.at(t)
        labels[rows - 1] = back[rows, labels[rows]]
    return labels


def fit(features: np.ndarray, labels: np.ndarray, chain: np.ndarray,
        steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Weights of greatest likelihood, by gradient steps on all chains at once.

    ``decay`` pulls weights to 0, so that chains of one label only can't make
    a change of label impossible.
    """
    chains = _Chains(chain)
    follows = np.concatenate([chains.at(t) for t in range(1, chains.longest)] or [np.zeros(0, np.int64)])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[follows - 1], labels[follows]), 1)
    weights, size = np.zeros(features.shape[1] + 4), len(chains.first)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        model = LineModel(weights[:-4], weights[-4:].reshape(2, 2))
        expected, pairs = _expected(model, features, chains)
        gradient = np.concatenate([features.T @ (labels - expected), (seen - pairs).ravel()]) / size - decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights + rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(weights[:-4], weights[-4:].reshape(2, 2))


def _expected(model: LineModel, features: np.ndarray, chains: _Chains) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 per row, and expected counts of neighbouring labels (forward-backward)."""
    scores = _scores(model, features)
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, chains.longest):
        rows = chains.at(t)
        ahead[rows] += np.logaddexp.reduce(ahead[rows - 1][:, :, None] + model.moves, axis=1)
    for t in range(chains.longest - 1, 0, -1):
        rows = chains.at(t)
        behind[rows - 1] = np.logaddexp.reduce(model.moves + (scores[rows] + behind[rows])[:, None, :], axis=2)
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    pairs = np.zeros((2, 2))
    for t in range(1, chains.longest):
        rows = chains.at(t)
        joint = ahead[rows - 1][:, :, None] + model.moves + (scores[rows] + behind[rows])[:, None, :]
        pairs += np.exp(joint - total[rows][:, None, None]).sum(axis=0)
    return np.exp(both[:, 1] - total), pairs
