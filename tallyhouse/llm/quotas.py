"""Compute per-source token targets, and the min-cost flow that meets them, from membership pattern totals."""

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise

Source = str | None
Pattern = tuple[Source, ...]

# The marginal cost of a token rises with each eighth of an epoch that its pattern has already supplied.
_COST_STEPS_PER_EPOCH = 8


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at its limit and redistributing the excess proportionally."""
    targets = dict.fromkeys(weights, 0.0)
    active_sources = sorted(
        (source for source in weights if weights[source] > 0),
        key=lambda s: limits[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        targets[source] = float(
            min(limits[source], budget * weights[source] / remaining_weight)
        )
        if targets[source] == limits[source]:
            budget = budget - limits[source]
            remaining_weight = remaining_weight - weights[source]
    return targets


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the tokens each pattern supplies to each of its sources, as a min-cost maximum flow within the quotas.

    Tokens enter a pattern over parallel arcs of increasing cost, which makes the cost of repetition convex. Arcs from
    patterns to sources have zero cost. A shortest augmenting path therefore starts with the cheapest arc that can
    still reach an unmet quota, so processing arcs in cost order implements the successive shortest path algorithm.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(max_epochs * _COST_STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            network.supply(
                pattern,
                size * (step + 1) // _COST_STEPS_PER_EPOCH
                - size * step // _COST_STEPS_PER_EPOCH,
            )
    return network.flow


class _FlowNetwork:
    """A bipartite network that tracks the flow from patterns to sources and each source's remaining quota."""

    def __init__(
        self, patterns: Mapping[Pattern, int], quotas: Mapping[Source, int]
    ) -> None:
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self.wanted = dict(quotas)
        self.dead_ends = set()
        self.suppliers = defaultdict(list)
        for pattern in patterns:
            for source in pattern:
                self.suppliers[source].append(pattern)

    def supply(self, pattern: Pattern, capacity: int) -> None:
        """Push up to ``capacity`` more tokens from a pattern, rerouting flow from other patterns where needed."""
        while capacity and (path := self._augmenting_path(pattern)):
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in pairwise(path)
            ]
            end_source = path[-1][1]
            amount = min(
                capacity,
                self.wanted[end_source],
                *(self.flow[supplier][source] for supplier, source in reverse_arcs),
            )
            for supplier, source in path:
                self.flow[supplier][source] += amount
            for supplier, source in reverse_arcs:
                self.flow[supplier][source] -= amount
            self.wanted[end_source] -= amount
            capacity -= amount

    def _augmenting_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of an augmenting path to an unmet quota, or an empty list if there is none.

        Each arc but the last replaces the flow that the next arc's pattern sends to a saturated source.
        """
        paths, queue, visited = {}, deque([(start, [])]), {start}
        while queue:
            pattern, path = queue.popleft()
            new_sources = [
                source
                for source in pattern
                if source not in paths and source not in self.dead_ends
            ]
            paths |= {source: [*path, (pattern, source)] for source in new_sources}
            if unsaturated_sources := [
                source for source in new_sources if self.wanted[source]
            ]:
                return paths[unsaturated_sources[0]]
            for source in new_sources:
                for supplier in self.suppliers[source]:
                    if self.flow[supplier][source] and supplier not in visited:
                        visited.add(supplier)
                        queue.append((supplier, paths[source]))
        self.dead_ends.update(paths)
        return []
