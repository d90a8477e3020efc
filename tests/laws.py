"""Invariants that every valid fluid communities assignment must satisfy."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction

from tests import brute_force


def check_communities(
    members: Iterable[tuple],
    vertices: Iterable[int],
    edges: list[tuple],
    k: int = 10,
    mean_own_weight: bool = False,
) -> dict[int, bool]:
    """Validate (id, component, community) rows and return whether each vertex has converged."""
    members = list(members)
    labels = {
        vertex: (component, community) for vertex, component, community in members
    }
    assert len(labels) == len(members)
    assert {
        vertex: component for vertex, (component, _) in labels.items()
    } == brute_force.components(vertices, edges)

    communities_by_component = defaultdict(list)
    for vertex in sorted(labels):
        communities_by_component[labels[vertex][0]].append(labels[vertex][1])
    for communities in communities_by_component.values():
        assert list(dict.fromkeys(communities)) == list(range(min(k, len(communities))))

    adjacency = brute_force.partners(edges)
    size = Counter(labels.values())
    settled = {}
    for vertex, own in labels.items():
        mean_weight = Fraction(adjacency[vertex].total(), len(adjacency[vertex]) or 1)
        votes = Counter({own: mean_weight if mean_own_weight else 1})
        for neighbour, weight in adjacency[vertex].items():
            votes[labels[neighbour]] += weight
        settled[vertex] = all(
            Fraction(n, size[label]) <= Fraction(votes[own], size[own])
            for label, n in votes.items()
        )
    return settled


def check_balance(members: Iterable[tuple]) -> None:
    """Assert that no community contains more than two thirds of a large component."""
    community_sizes = Counter(
        (component, community) for _, component, community in members
    )
    component_sizes = Counter(component for component, _ in community_sizes.elements())
    for (component, _), size in community_sizes.items():
        assert (
            3 * size <= 2 * component_sizes[component]
            or component_sizes[component] < 500
        )


def check_detected_communities(
    members: Iterable[tuple], vertices: Iterable[int], edges: list[tuple], k: int = 10
) -> None:
    """Assert that (id, component, community, settled) rows are valid, correctly flagged and at least 95% converged."""
    members = list(members)
    settled = check_communities([row[:3] for row in members], vertices, edges, k)
    assert {row[0]: row[3] for row in members} == settled
    assert sum(settled.values()) >= 0.95 * len(settled)
    check_balance(row[:3] for row in members)
