"""Bloom filter over word windows (n-grams), used to rule out texts that contain none of them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import map_slices_to_columns
from rollbook.llm.words import (
    TokenizedTexts,
    splitmix64,
    tokenize_normalized,
    run_indices,
    run_starts,
)

MAX_FILTER_BYTES = 32 * 2**20
NUM_PROBES = 8


@dataclass(frozen=True)
class WindowBloomFilter:
    """A bit array packed into 64-bit ``cells``, and the indexed window ``lengths`` in words."""

    cells: np.ndarray
    lengths: frozenset[int]

    def screen(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its number of n-grams that pass the filter."""
        words = tokenize_normalized(texts)
        text_ids, positions = run_indices(words.counts)
        remaining = words.counts[text_ids] - positions
        hit_counts = np.zeros(len(texts), np.int64)
        for length, hashes in _ngram_hashes(words, max(self.lengths, default=0)):
            if length in self.lengths:
                starts = self._passing(hashes)
                hit_counts += np.bincount(
                    text_ids[starts[remaining[starts] >= length]], None, len(texts)
                )
        return words.counts, hit_counts

    def _passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes whose bits are all set. Most fail the first probe."""
        indices = np.arange(len(hashes))
        for probe in range(NUM_PROBES):
            cell, mask = _probe_position(hashes[indices], probe, len(self.cells))
            indices = indices[self.cells[cell] & mask != 0]
        return indices


def build_window_filter(
    windows: DataFrame, words_col: str = "words", max_bytes: int = MAX_FILTER_BYTES
) -> WindowBloomFilter:
    """Build a Bloom filter from a stored table of non-null windows.

    The filter uses eight bytes per window, up to ``max_bytes``, and has no false negatives. At the
    default size, ten million windows give a false positive rate of about 1 in 50,000, which rises
    with more windows.
    """
    words = F.col(words_col).cast("string")
    size = max(1, min(windows.count(), max_bytes // 8))
    schema = "length long, cell array<long>, bit array<long>"
    bit_positions = map_slices_to_columns(
        windows, words, schema, lambda: partial(_window_bit_positions, size)
    )
    lengths = bit_positions.select("length").distinct().collect()
    cell_bits = bit_positions.select(F.inline(F.arrays_zip("cell", "bit"))).groupBy(
        "cell"
    )
    cell_bits = cell_bits.agg(F.bit_or("bit").alias("bits")).toArrow()
    cells = np.zeros(size, np.int64)
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return WindowBloomFilter(cells, frozenset(row.length for row in lengths))


def _window_bit_positions(
    size: int, windows: pa.Array
) -> tuple[np.ndarray, list, list]:
    """Return each window's word count and the cell indices and bit masks of its probes."""
    words = tokenize_normalized(windows)
    starts = run_starts(words.counts)
    window_hashes = np.zeros(len(windows), np.uint64)
    for length, hashes in _ngram_hashes(words, words.counts.max()):
        window_hashes[words.counts == length] = hashes[starts[words.counts == length]]
    cells, masks = zip(
        *(_probe_position(window_hashes, probe, size) for probe in range(NUM_PROBES))
    )
    return words.counts, list(np.column_stack(cells)), list(np.column_stack(masks))


def _ngram_hashes(
    words: TokenizedTexts, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``max_length`` with the n-gram hash at every start position."""
    word_hashes = words.hashes()[words.ids]
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, max_length + 1):
        hashes = splitmix64(hashes[:-1] + word_hashes[length - 1 :])
        yield length, hashes


def _probe_position(
    hashes: np.ndarray, probe: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_index = splitmix64(hashes + np.uint64(probe)).view(np.int64) % (64 * size)
    return bit_index >> 6, 1 << (bit_index & 63)
