"""Sum outer products of sparse vectors, one square block at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def make_product_summer(tile: int) -> Callable[[Batches], Batches]:
    """Return a function that maps vector pairs, sorted by tile pair, to sums ``(a, b, total)``."""

    def sum_products(batches: Batches) -> Iterator[pa.RecordBatch]:
        for (left_tile, right_tile), group in groupby(
            _split_by_tile_pair(batches), key=itemgetter(0)
        ):
            block = np.zeros(tile * tile)
            for _, batch in group:
                _add_outer_products(block, tile, batch["left"], batch["right"])
            nonzero_idx = np.flatnonzero(block)
            a = left_tile * tile + nonzero_idx // tile
            b = right_tile * tile + nonzero_idx % tile
            yield pa.record_batch({"a": a, "b": b, "total": block[nonzero_idx]}).filter(
                a <= b
            )

    return sum_products


def _split_by_tile_pair(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split the batches into slices that each contain a single tile pair."""
    for batch in filter(len, batches):
        tiles = np.column_stack([batch["left_tile"], batch["right_tile"]])
        boundaries = np.flatnonzero(np.diff(tiles, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(tiles[start].tolist()), batch.slice(start, end - start)


def _unpack_vectors(
    vectors: pa.ListArray, tile: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, weights = vectors.flatten().flatten()
    return (
        vectors.value_lengths().to_numpy(),
        indices.to_numpy() % tile,
        weights.to_numpy(),
    )


def _add_outer_products(
    block: np.ndarray, tile: int, left: pa.ListArray, right: pa.ListArray
) -> None:
    """Accumulate outer products into ``block``; pass n handles entry n of every left vector."""
    left_sizes, rows, row_weights = _unpack_vectors(left, tile)
    right_sizes, columns, column_weights = _unpack_vectors(right, tile)
    left_ends = np.cumsum(left_sizes)
    offsets = np.repeat(left_ends - left_sizes, right_sizes)
    ends = np.repeat(left_ends, right_sizes)
    while len(offsets):
        np.add.at(
            block, rows[offsets] * tile + columns, row_weights[offsets] * column_weights
        )
        has_next = offsets + 1 < ends
        offsets = offsets[has_next] + 1
        ends = ends[has_next]
        columns = columns[has_next]
        column_weights = column_weights[has_next]
