"""Reference implementations of standard algorithms for small inputs, written for clarity."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def geodesic_m(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Return the distance in metres between (lon, lat) points (published Andoyer-Lambert formula)."""
    a, f = 6378137, 1 / 298.257223563
    b1, b2 = (
        math.atan((1 - f) * math.tan(math.radians(lat))) for _, lat in (start, end)
    )
    p, q = (b1 + b2) / 2, (b2 - b1) / 2
    hav_dlon = math.sin(math.radians(end[0] - start[0]) / 2) ** 2
    h = math.sin(q) ** 2 + math.cos(b1) * math.cos(b2) * hav_dlon
    if h == 0:
        return 0.0
    s = 2 * math.asin(math.sqrt(h))
    x = (s - math.sin(s)) * (math.sin(p) * math.cos(q)) ** 2 / (1 - h)
    y = (s + math.sin(s)) * (math.cos(p) * math.sin(q)) ** 2 / h
    return a * (s - f * (x + y) / 2)


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    groups: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def group_by_label(assignments: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def shortest_distances(
    edges: list[tuple[str, str, float]], origin: str
) -> dict[str, float]:
    distances, has_changed = {origin: 0.0}, True
    while has_changed:
        has_changed = False
        for src, dst, length in edges:
            if distances.get(src, math.inf) + length < distances.get(dst, math.inf):
                distances[dst], has_changed = distances[src] + length, True
    return distances


def pagerank(nodes: list[str], edges: list[tuple[str, str, float]]) -> dict[str, float]:
    num_nodes = len(nodes)
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        transitions[index[src], index[dst]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(nodes, ranks.tolist()))


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance over code points using dynamic programming."""
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]
