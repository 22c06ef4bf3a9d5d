"""Compute connected components over the edges of a single partition."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def make_edge_contractor(max_edges: int) -> Callable[[Batches], Batches]:
    """Return a function that maps edges to ``(node, root)``, in chunks of about ``max_edges``.

    An edge is ``(a, b, a_priority, b_priority)``. The root of a component is the node with the
    lowest priority value. A node is emitted once for each chunk that contains it.
    """

    def contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for edges in _chunk_edges(batches, max_edges):
            yield from _find_roots(edges).to_batches(max_chunksize=10_000)

    return contract_edges


def _chunk_edges(batches: Batches, max_edges: int) -> Iterator[pa.Table]:
    buffer, num_edges = [], 0
    for batch in batches:
        for start in range(0, len(batch), max_edges):
            buffer.append(batch.slice(start, max_edges))
            num_edges += len(buffer[-1])
            if num_edges >= max_edges:
                yield pa.Table.from_batches(buffer)
                buffer, num_edges = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_roots(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priority)
    a, b = np.split(np.argsort(priority_order)[codes], 2)

    root = np.arange(len(priority_order))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.table({"node": nodes, "root": nodes.take(root)})
