"""Compute each source's word quota in a mix, and which groups of documents supply it.

Uses only aggregate word counts: one per source and one per pattern, where a pattern is the set of
sources that a document belongs to.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases within each epoch of a pattern.
_COST_STEPS = 16


def in_source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Split ``budget`` by weight, redistributing any excess over a source's limit to the others."""
    targets = dict.fromkeys(limits, 0.0)
    weighted_sources = [source for source in limits if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: limits[source] / weights[source]
    ):
        share = weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(limits[source], budget * share))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def solve_word_flows(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute the min-cost max-flow of words from patterns to the quotas of their sources.

    A pattern supplies at most ``max_epochs`` times its size, and its per-word cost rises the more
    it has been sampled. That is the only edge on a path with a cost, and the cost is convex, so
    successive shortest paths reduces to saturating the cost steps in increasing order.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(1, max_epochs * _COST_STEPS + 1):
        for pattern, size in sizes.items():
            residual = size * step // _COST_STEPS - sum(network.flows[pattern].values())
            while residual and (pushed := network.augment(pattern, residual)):
                residual -= pushed
    return network.flows


class _FlowNetwork:
    def __init__(
        self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]
    ) -> None:
        self.flows = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self._unmet = dict(quotas)
        self._shared: dict[Source, list[Pattern]] = {source: [] for source in quotas}
        for pattern in sizes:
            for source in pattern if len(pattern) > 1 else ():
                self._shared[source].append(pattern)
        # Sources with no augmenting path to an unmet quota. They can never regain one.
        self._closed: set[Source] = set()

    def augment(self, start: Pattern, max_words: int) -> int:
        """Push up to ``max_words`` from ``start`` to an unmet quota, and return the amount pushed.

        A saturated source can accept the flow if another pattern reroutes to a different source.
        """
        paths = {
            source: [(start, source, 1)]
            for source in start
            if source not in self._closed
        }
        queue = deque(sorted(paths, key=lambda source: -self._unmet[source]))
        while queue:
            source = queue.popleft()
            if self._unmet[source]:
                return self._send(paths[source], min(max_words, self._unmet[source]))
            for pattern in self._shared[source]:
                for neighbor in pattern if self.flows[pattern][source] else ():
                    if neighbor not in paths and neighbor not in self._closed:
                        paths[neighbor] = [
                            *paths[source],
                            (pattern, source, -1),
                            (pattern, neighbor, 1),
                        ]
                        queue.append(neighbor)
        self._closed.update(paths)
        return 0

    def _send(self, path: list[tuple[Pattern, Source, int]], max_words: int) -> int:
        reverse_capacities = (
            self.flows[pattern][source] for pattern, source, sign in path if sign < 0
        )
        bottleneck = min([max_words, *reverse_capacities])
        for pattern, source, sign in path:
            self.flows[pattern][source] += sign * bottleneck
            self._unmet[source] -= sign * bottleneck
        return bottleneck
