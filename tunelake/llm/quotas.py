"""Per-source word quotas and their allocation across groups of documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
# A membership pattern: the sources that a document belongs to.
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases in each pass over a pattern's documents.
COST_STEPS = 16


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until no source exceeds its cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights can't be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    shares = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), total * active_weights[source] / remaining_weight
        )
        total = total - shares[source]
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, Fraction], max_repeats: int
) -> dict[Source, dict[Pattern, float]]:
    """Return the word allocation per source and pattern that fills the quotas as far as possible at minimum cost.

    A pattern can supply any of its sources, up to a total of ``max_repeats`` times its size. Its marginal cost
    increases with usage, so repetition is spread as evenly as source membership allows.

    Uses the successive shortest paths algorithm. Only pattern supply has a cost, so any augmenting path from the
    cheapest unsaturated cost step is a shortest path, and a pattern with no path will never have one later.
    """
    # Amounts are in units of 1 / COST_STEPS words, so the capacity of each cost step equals the pattern's size.
    demand = {source: round(quota * COST_STEPS) for source, quota in quotas.items()}
    flows: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
    active_patterns = list(sizes)
    for _ in range(max_repeats * COST_STEPS):
        active_patterns = [
            pattern
            for pattern in active_patterns
            if _route_supply(pattern, sizes[pattern], demand, flows)
        ]
    return {
        source: {
            pattern: amount / COST_STEPS
            for pattern, amount in inflows.items()
            if amount
        }
        for source, inflows in flows.items()
    }


def _route_supply(
    pattern: Pattern,
    supply: int,
    demand: dict[Source, int],
    flows: dict[Source, dict[Pattern, int]],
) -> bool:
    """Route a pattern's ``supply`` to sources with unmet demand. Return whether all of it was routed."""
    while supply and (path := _find_augmenting_path(pattern, demand, flows)):
        target = path[0][1]
        reverse_edges = [
            (supplier, source) for (supplier, _), (_, source) in zip(path, path[1:])
        ]
        bottleneck = min(
            supply,
            demand[target],
            *(flows[source][supplier] for supplier, source in reverse_edges),
        )
        for supplier, source in path:
            flows[source][supplier] = flows[source].get(supplier, 0) + bottleneck
        for supplier, source in reverse_edges:
            flows[source][supplier] -= bottleneck
        demand[target] -= bottleneck
        supply -= bottleneck
    return not supply


def _find_augmenting_path(
    start: Pattern,
    demand: Mapping[Source, int],
    flows: Mapping[Source, Mapping[Pattern, int]],
) -> list[tuple[Pattern, Source]]:
    """Find an augmenting path from ``start`` to a source with unmet demand, using breadth-first search.

    Return its forward edges in reverse order, or an empty list if no path exists.
    """
    parents: dict[Source, tuple[Pattern, Source]] = {
        source: (start, source) for source in start
    }
    queue = deque(parents)
    while queue:
        source = queue.popleft()
        if demand[source]:
            path = [(parents[source][0], source)]
            while parents[source][1] != source:
                source = parents[source][1]
                path.append((parents[source][0], source))
            return path
        for supplier in (
            supplier for supplier, amount in flows[source].items() if amount
        ):
            for neighbor in supplier:
                if neighbor not in parents:
                    parents[neighbor] = (supplier, source)
                    queue.append(neighbor)
    return []
