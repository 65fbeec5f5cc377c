"""Brute-force reference implementations of the operators, using plain Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def compute_exact_pagerank(
    nodes: Sequence, edges: Iterable[tuple], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving the linear system directly instead of iterating."""
    num_nodes = len(nodes)
    if not num_nodes:
        return {}
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - damping * transitions.T,
                np.full(num_nodes, (1 - damping) / num_nodes),
            ),
        )
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def compute_roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the fraction of (positive, negative) pairs that the scores rank correctly; ties count as 0.5."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )
