"""Brute-force reference implementations for checking results on small inputs."""

from collections import Counter, defaultdict
from collections.abc import Iterable

Edge = tuple[int, int]


def partners(edges: Iterable[tuple]) -> dict[int, Counter]:
    """Build an undirected adjacency map. An edge's optional third field is its weight."""
    adjacency = defaultdict(Counter)
    for src, dst, *weight in edges:
        for vertex, neighbour in ((src, dst), (dst, src)):
            adjacency[vertex][neighbour] = (
                adjacency[vertex][neighbour] + weight[0] if weight else 1
            )
    return adjacency


def components(vertices: Iterable[int], edges: Iterable[tuple]) -> dict[int, int]:
    """Map each vertex to the smallest vertex in its connected component."""
    adjacency, labels = partners(edges), {}
    for start in sorted({*vertices, *adjacency}):
        stack = [] if start in labels else [start]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = start
                stack += adjacency[vertex]
    return labels


def nearest_sources(
    edges: Iterable[Edge], sources: Iterable[int]
) -> dict[int, tuple[int, int]]:
    """Map each reachable vertex to (distance, nearest source), breaking ties by the smallest source."""
    best = {source: (0, source) for source in sources}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if src in best and (
                candidate := (best[src][0] + 1, best[src][1])
            ) < best.get(dst, (len(edges) + 1,)):
                best[dst], changed = candidate, True
    return best


def user_graph(
    inputs: Iterable[Edge], outputs: Iterable[Edge]
) -> tuple[dict[int, int], set[Edge]]:
    """Return the owner of each address and the edges between owners, given (tx_id, addr_id) pairs."""
    inputs, outputs = list(inputs), list(outputs)
    sender = dict(inputs)
    owner = components(
        (address for _, address in outputs),
        ((sender[tx], address) for tx, address in inputs),
    )
    edges = {
        (owner[sender[tx]], owner[address]) for tx, address in outputs if tx in sender
    }
    return owner, {(src, dst) for src, dst in edges if src != dst}


def nearest_centroid_index(value: float, centroids: list[float]) -> int:
    return min(range(len(centroids)), key=lambda index: abs(value - centroids[index]))


def squared_error(values: list[float], centroids: list[float]) -> float:
    return sum(
        min((value - centroid) ** 2 for centroid in centroids) for value in values
    )


def lloyd(values: list[float], initial_centroids: Iterable[float]) -> list[list[float]]:
    """Run Lloyd's k-means algorithm and return the initial centroids and those after each iteration."""
    history = [sorted(initial_centroids)]
    counts = Counter(values)
    for _ in range(34):
        totals, sizes = Counter(), Counter()
        for value, count in counts.items():
            cluster = nearest_centroid_index(value, history[-1])
            totals[cluster] += value * count
            sizes[cluster] += count
        history.append(
            [
                totals[i] / sizes[i] if sizes[i] else old
                for i, old in enumerate(history[-1])
            ]
        )
        if all((new - old) ** 2 <= 3 for old, new in zip(*history[-2:])):
            break
    return history
