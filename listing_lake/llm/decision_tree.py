"""A small decision tree for tables of a few hundred labelled rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """Rows with ``feature`` up to ``limit`` go to ``low``, others to ``high``; a leaf has a label only."""

    label: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """Split where the labels get purest (Gini), until they are pure or ``depth`` is used up."""
    label = bool(2 * labels.sum() > len(labels))
    if depth == 0 or labels.all() or not labels.any():
        return Node(label)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit)
    if best is None:
        return Node(label)
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return Node(label, feature, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


def decide(node: Node, row: tuple[float, ...]) -> bool:
    """The label of one row."""
    while node.low is not None and node.high is not None:
        node = node.low if row[node.feature] <= node.limit else node.high
    return node.label
