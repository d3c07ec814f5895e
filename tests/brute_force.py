"""Brute-force reference implementations, used to validate the jobs on small inputs."""

from __future__ import annotations

import re
from collections.abc import Iterable


def normalize_name(name: str) -> str:
    """Lowercase a name, trim surrounding spaces and collapse repeated spaces."""
    return re.sub(" +", " ", name.strip(" ").lower())


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]


def find_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of the undirected graph defined by `edges`."""
    components: set[frozenset[int]] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = (components - overlapping) | {frozenset(edge).union(*overlapping)}
    return components
