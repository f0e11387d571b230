"""Quota allocation for weighted sources, and a minimum-cost flow solver to fill quotas when sources overlap."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None
# The sources that a document belongs to.
SourcePattern = tuple[Source, ...]
# The forward arcs of a path through the residual network.
_AugmentingPath = list[tuple[SourcePattern, Source]]

# Number of times the per-word cost increases during each pass over a pattern.
_COST_STEPS_PER_PASS = 4


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally among the other sources."""
    shares = dict.fromkeys(weights, 0.0)
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        share = min(
            remaining * positive_weights[source] / remaining_weight, caps[source]
        )
        shares[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - positive_weights[source]
    return shares


def min_cost_max_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the number of words each pattern supplies to each of its sources in a minimum-cost maximum flow.

    A pattern supplies its size up to ``max_passes`` times, through parallel arcs of increasing cost;
    the downstream arcs to its sources and their quotas have zero cost. The cost of a shortest augmenting
    path is therefore that of its first arc, and the successive shortest path algorithm reduces to
    adding arcs in cost order and augmenting until no path remains.
    """
    network = _ResidualNetwork(quotas)
    for step in range(_COST_STEPS_PER_PASS * max_passes):
        for pattern, size in sizes.items():
            network.push(
                pattern,
                size * (step + 1) // _COST_STEPS_PER_PASS
                - size * step // _COST_STEPS_PER_PASS,
            )
    return {
        pattern: {
            source: num_words
            for source in pattern
            if (num_words := network.inflow[source][pattern])
        }
        for pattern in sizes
    }


class _ResidualNetwork:
    """The residual network between patterns and sources.

    Path search visits only sources, which are far fewer than patterns. Source A has an arc to
    source B as long as some pattern that sends flow to A also contains B.
    """

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.inflow: dict[Source, Counter[SourcePattern]] = {
            source: Counter() for source in quotas
        }
        self._room = dict(quotas)
        self._bridges: dict[Source, dict[Source, list[SourcePattern]]] = {
            source: defaultdict(list) for source in quotas
        }
        self._dead_ends: set[Source] = set()

    def push(self, pattern: SourcePattern, supply: int) -> None:
        """Push up to ``supply`` from the pattern, rerouting existing flow to other sources to free up capacity."""
        while supply and (path := self._augmenting_path(pattern)):
            end = path[-1][1]
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in pairwise(path)
            ]
            amount = min(
                supply,
                self._room[end],
                *(self.inflow[source][supplier] for supplier, source in reverse_arcs),
            )
            for supplier, source in path:
                self._feed(supplier, source, amount)
            for supplier, source in reverse_arcs:
                self.inflow[source][supplier] -= amount
            self._room[end] -= amount
            supply -= amount

    def _feed(self, supplier: SourcePattern, source: Source, amount: int) -> None:
        if not self.inflow[source][supplier]:
            for neighbour in supplier:
                if neighbour != source:
                    self._bridges[source][neighbour].append(supplier)
        self.inflow[source][supplier] += amount

    def _augmenting_path(self, pattern: SourcePattern) -> _AugmentingPath:
        """Return a shortest path to a source with remaining capacity, or an empty path if there is none."""
        visited = []
        for path in self._shortest_paths(pattern):
            visited.append(path[-1][1])
            if self._room[visited[-1]]:
                return path
        self._dead_ends.update(visited)
        return []

    def _shortest_paths(self, pattern: SourcePattern) -> Iterator[_AugmentingPath]:
        """Yield one path to each source reachable from the pattern, in breadth-first order."""
        queue = deque(
            [(pattern, source)] for source in pattern if source not in self._dead_ends
        )
        yield from queue
        visited = set(pattern)
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            for neighbour, suppliers in self._bridges[source].items():
                if neighbour in visited or neighbour in self._dead_ends:
                    continue
                while suppliers and not self.inflow[source][suppliers[-1]]:
                    suppliers.pop()
                if suppliers:
                    visited.add(neighbour)
                    queue.append([*path, (suppliers[-1], neighbour)])
                    yield queue[-1]
