"""The few routines that run inside tasks, each on input of bounded size.

The module travels with the tasks, so executors need not have this package installed.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract_edges(
    batches: Iterator[pd.DataFrame], scope: Sequence[str], salt: int, chunk_edges: int
) -> Iterator[pd.DataFrame]:
    """Replace each chunk of edges by links from its vertices to one root per connected piece."""
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += len(batch)
        if n_edges >= chunk_edges:
            yield _link_to_roots(pd.concat(chunk), scope, salt)
            chunk, n_edges = [], 0
    if n_edges:
        yield _link_to_roots(pd.concat(chunk), scope, salt)


def _link_to_roots(
    edges: pd.DataFrame, scope: Sequence[str], salt: int
) -> pd.DataFrame:
    ends = edges.melt(id_vars=list(scope), value_vars=["src", "dst"], value_name="id")[
        [*scope, "id"]
    ]
    # Vertices are numbered by a salted one-to-one hash, and the lowest number becomes the root. All
    # chunks thus favour the same vertices, and a chain of rising ids shrinks as fast as any other.
    priority = pd.util.hash_array(ends["id"].to_numpy(np.int64) ^ salt)
    number = ends.groupby([*scope, priority]).ngroup().to_numpy()
    first_row = np.empty(number.max() + 1, np.int64)
    first_row[number] = np.arange(len(number))

    root = np.arange(len(first_row))
    left, right = np.split(number, 2)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]

    vertices = ends.iloc[first_row]
    links = vertices.assign(
        root=vertices["id"].to_numpy()[root], opens_chunk=np.arange(len(root)) == 0
    )
    # Rising ids take less room in files and shuffles than hashed order does.
    return links.sort_values("id")


def optimal_kmeans_1d(
    values: np.ndarray, weights: np.ndarray, k: int
) -> tuple[list[float], float]:
    """The means of the ``k`` runs of rising values with the least weighted squared error, and that error."""
    n = len(values)
    error = np.full((k + 1, n + 1), np.inf)
    error[0, 0] = 0.0
    run_start = np.zeros((k + 1, n + 1), np.int64)
    for end in range(1, n + 1):
        # Measuring from the run's last value keeps large values from cancelling small errors.
        offset = values[end - 1 :: -1] - values[end - 1]
        weight = weights[end - 1 :: -1]
        run_error = np.cumsum(weight * offset**2) - np.cumsum(
            weight * offset
        ) ** 2 / np.cumsum(weight)
        options = error[:k, :end] + run_error[::-1]
        run_start[1:, end], error[1:, end] = options.argmin(axis=1), options.min(axis=1)

    means, end = [], n
    for n_runs in range(k, 0, -1):
        start = run_start[n_runs, end]
        means.append(float(np.average(values[start:end], weights=weights[start:end])))
        end = start
    return means[::-1], max(float(error[k, n]), 0.0)
