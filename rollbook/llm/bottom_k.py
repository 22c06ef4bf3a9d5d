"""Task-level near-duplicate detection: bottom-k sketches, candidate pairs and verification."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rollbook.llm.words import (
    TokenizedTexts,
    splitmix64,
    run_indices,
    run_starts,
    tokenize_whitespace,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter, non-empty text is a single shingle.
        percent: Minimum Jaccard similarity between the shingle sets of near duplicates, in percent.
        sketch_size: Number of smallest shingle hashes kept per text (the k in bottom-k).
        miss_rate: Maximum false negative probability for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("need shingle_words >= 1 and 0 < percent <= 100")
        if not self.least_shared:
            raise ValueError("the sketch is too small for this threshold and miss rate")

    @property
    def least_shared(self) -> int:
        """Minimum number of hashes a pair must share in a full union sketch (binomial quantile)."""
        k, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(tail <= self.miss_rate for tail in accumulate(pmf))


def sketch_texts(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[list, list, list]:
    """Return the shingle set size, shingle set digest and bottom-k sketch of each text."""
    shingle_sets = _hashed_shingle_sets(texts, similarity.shingle_words)
    return (
        [len(hashes) for hashes in shingle_sets],
        [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
        [hashes[: similarity.sketch_size] for hashes in shingle_sets],
    )


def estimate_tiles(
    similarity: SimilarityConfig, seats: Iterator[tuple], mingle: bool = False
) -> Iterator[tuple]:
    """Find candidate pairs within each tile by comparing sketches.

    Takes sorted ``(tile, on_right, node, sketch)`` rows and yields
    ``(tile, position, node, candidate_mask)``. The left texts of a tile are compared with its right
    texts. If there are no right texts or ``mingle`` is set, all pairs are compared.
    ``candidate_mask`` has a bit set for the position of each candidate match. Texts that belong to
    no candidate pair are dropped.
    """
    min_shared = similarity.least_shared
    for tile, rows in groupby(seats, key=lambda row: row[0]):
        _, on_right, nodes, sketches = zip(*rows)
        n_left = len(nodes) if mingle else on_right.count(False)
        candidates = _estimate_similar_pairs(similarity, min_shared, sketches, n_left)
        for pos in np.flatnonzero(
            candidates.any(axis=0) | candidates.any(axis=1)
        ).tolist():
            yield tile, pos, nodes[pos], np.packbits(candidates[pos]).tobytes()


def verify_tiles(
    similarity: SimilarityConfig, seats: Iterator[tuple]
) -> Iterator[tuple]:
    """Verify the candidate pairs of each tile with exact Jaccard similarity.

    Takes sorted ``(tile, position, node, candidate_mask, text)`` rows and yields edges
    ``(root, node)``, where the root is the first node of the connected component within the tile.
    Shingles are compared by their words rather than their hashes. Pairs that are already in the
    same component are skipped.
    """
    for _, rows in groupby(seats, key=lambda row: row[0]):
        _, positions, nodes, candidate_masks, texts = zip(*rows)
        shingle_sets, n_distinct = _exact_shingle_sets(
            pa.array(texts), similarity.shingle_words
        )
        sizes = np.array([len(ids) for ids in shingle_sets])
        positions = np.array(positions)
        roots, present = np.arange(len(shingle_sets)), np.zeros(n_distinct, bool)
        for i, mask in enumerate(candidate_masks):
            is_candidate = np.unpackbits(np.frombuffer(mask, np.uint8))[positions]
            others = np.flatnonzero(is_candidate & (roots != roots[i]))
            if not len(others):
                continue
            present[shingle_sets[i]] = True
            hits = present[np.concatenate([shingle_sets[j] for j in others])]
            present[shingle_sets[i]] = False
            shared = np.add.reduceat(hits, run_starts(sizes[others]), dtype=np.int64)
            union = sizes[i] + sizes[others] - shared
            to_merge = roots[
                np.append(i, others[100 * shared >= similarity.percent * union])
            ]
            roots[np.isin(roots, to_merge)] = to_merge.min()
        yield from (
            (nodes[root], nodes[i]) for i, root in enumerate(roots) if root != i
        )


def deal_shingles(
    similarity: SimilarityConfig, buckets: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    """Hash-partition the shingles of each ``(node, text)`` into ``(bucket, node, hashes)`` rows."""
    for node, text in texts:
        (hashes,) = _hashed_shingle_sets(pa.array([text]), similarity.shingle_words)
        hashes = hashes[np.argsort(hashes % buckets)]
        bucket_ids, starts = np.unique(hashes % buckets, return_index=True)
        for bucket, bucket_hashes in zip(
            bucket_ids.tolist(), np.split(hashes, starts[1:])
        ):
            yield bucket, node, bucket_hashes.tobytes()


def count_private_shingles(dealt: Iterator[tuple]) -> Iterator[tuple]:
    """Count the shingles that are unique to each node, per bucket.

    Takes the output of ``deal_shingles``, grouped by bucket, and yields ``(node, count)``.
    """
    for _, rows in groupby(dealt, key=lambda row: row[0]):
        _, nodes, buffers = zip(*rows)
        node_idx, _ = run_indices(np.array([len(buffer) // 8 for buffer in buffers]))
        hashes = np.frombuffer(b"".join(buffers), np.int64)
        _, first_idx, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield from zip(
            nodes, np.bincount(node_idx[first_idx[counts == 1]], minlength=len(nodes))
        )


def _estimate_similar_pairs(
    similarity: SimilarityConfig,
    min_shared: int,
    sketches: Sequence[np.ndarray],
    n_left: int,
) -> np.ndarray:
    """Return a boolean matrix of the pairs that share enough of their union's k smallest hashes.

    ``postings`` is the tile's inverted index: the rank of a hash in each sketch that contains it.
    The n-th hash that two sketches share, at ranks i and j, has rank i + j - n in their union.
    """
    sizes = np.array([len(sketch) for sketch in sketches])
    sketch_idx, positions = run_indices(sizes)
    hashes = np.concatenate(sketches)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    rows = np.where(counts > 1, np.cumsum(counts > 1), 0)[inverse]
    postings = np.zeros((rows.max() + 1, len(sizes)), np.int16)
    postings[rows, sketch_idx] = (positions + 1) * (rows > 0)

    candidates = np.zeros((len(sizes), len(sizes)), bool)
    for left, left_rows in enumerate(np.split(rows, run_starts(sizes)[1:])[:n_left]):
        right_start = left + 1 if n_left == len(sizes) else n_left
        ranks = postings[left_rows, right_start:]
        overlap = np.cumsum(ranks > 0, axis=0, dtype=np.int16)
        union_ranks = postings[left_rows, left][:, None] + ranks - overlap
        shared = ((ranks > 0) & (union_ranks <= similarity.sketch_size)).sum(axis=0)
        union = sizes[left] + sizes[right_start:] - overlap[-1]
        # If the union is smaller than a sketch, both sets are complete and the similarity is exact.
        meets_threshold = 100 * shared >= similarity.percent * union
        candidates[left, right_start:] = np.where(
            union < similarity.sketch_size, meets_threshold, shared >= min_shared
        )
    return candidates


def _build_shingles(
    texts: pa.Array, width: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words, all shingles as rows of word ids padded with -1, and the count per text."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    padded = np.insert(words.ids, np.cumsum(words.counts).repeat(width), -1)
    text_idx, positions = run_indices(counts)
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    return (
        words,
        windows[run_starts(words.counts + width)[text_idx] + positions],
        counts,
    )


def _hashed_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words, shingles, counts = _build_shingles(texts, width)
    word_hashes = np.append(words.hashes(), np.uint64(0))
    hashes = np.zeros(len(shingles), np.uint64)
    for column in shingles.T:
        hashes = splitmix64(hashes + word_hashes[column])
    return _sorted_unique_sets(hashes.view(np.int64), counts)


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], int]:
    """Return each text's dictionary-encoded shingle set and the size of the shared dictionary."""
    _, shingles, counts = _build_shingles(texts, width)
    buffers = [None, pa.py_buffer(shingles.tobytes())]
    rows = pa.Array.from_buffers(
        pa.binary(width * shingles.itemsize), len(shingles), buffers
    )
    encoded = rows.dictionary_encode()
    return _sorted_unique_sets(encoded.indices.to_numpy(), counts), len(
        encoded.dictionary
    )


def _sorted_unique_sets(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    runs = map(np.sort, np.split(values, run_starts(counts)[1:]))
    return [np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in runs]
