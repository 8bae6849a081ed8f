"""Solvers for planning a data mix: compute each source's word quota and allocate documents' words to fill it.

The problems are small: they scale with the number of sources and membership patterns, not the number of documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# The cost per word increases this many times per epoch over a pattern, so load is also balanced within an epoch.
COST_STEPS_PER_EPOCH = 8


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` in proportion to weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    weighted_sources = sorted(
        (source for source in caps if weights.get(source, 0) > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


class _FlowNetwork:
    """Tracks the flow of words from patterns to their sources, and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.owed = dict(quotas)
        self.drawn: dict[Source, dict[Pattern, int]] = defaultdict(dict)
        self._saturated: set[Source] = set()

    def push(self, pattern: Pattern, n_words: int) -> None:
        """Push up to ``n_words`` of additional flow from ``pattern``, rerouting other patterns' flow as needed."""
        while n_words and (path := self._augmenting_path(pattern)):
            target = path[0][0]
            reverse_edges = [
                (full_source, supplier)
                for (_, supplier), (full_source, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                n_words,
                self.owed[target],
                *(
                    self.drawn[full_source][supplier]
                    for full_source, supplier in reverse_edges
                ),
            )
            for source, supplier in path:
                self.drawn[source][supplier] = (
                    self.drawn[source].get(supplier, 0) + bottleneck
                )
            for full_source, supplier in reverse_edges:
                self.drawn[full_source][supplier] -= bottleneck
            self.owed[target] -= bottleneck
            n_words -= bottleneck

    def _augmenting_path(self, pattern: Pattern) -> list[tuple[Source, Pattern]]:
        """Find a path of (source, supplying pattern) edges from a source with remaining quota back to ``pattern``."""
        paths = {
            source: [(source, pattern)]
            for source in pattern
            if source not in self._saturated
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.owed.get(source, 0) > 0:
                return paths[source]
            for supplier, flow in self.drawn[source].items():
                for neighbour in supplier if flow else ():
                    if neighbour not in paths and neighbour not in self._saturated:
                        paths[neighbour] = [(neighbour, supplier), *paths[source]]
                        queue.append(neighbour)
        self._saturated.update(paths)
        return []


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Solve a min-cost max-flow from patterns to quotas, returning the words each pattern supplies to each source.

    A pattern's capacity is ``max_epochs`` times its size, and its cost per word increases with the fraction already
    used. Only these supply edges have a cost, so successive shortest paths reduces to filling them in cost order.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * COST_STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            network.push(
                pattern,
                size * (step + 1) // COST_STEPS_PER_EPOCH
                - size * step // COST_STEPS_PER_EPOCH,
            )
    return {
        pattern: {
            source: n_words
            for source in pattern
            if (n_words := network.drawn[source].get(pattern))
        }
        for pattern in sizes
    }
