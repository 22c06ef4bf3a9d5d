"""Detect benchmark contamination in a corpus with a single-pass Aho-Corasick scan."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.expressions import index_range, let, prefix_scan, whole_text
from rollbook.llm.tasks import SliceReader, map_slices_to_columns, map_partition_rows
from rollbook.llm.window_filter import (
    MAX_FILTER_BYTES,
    WindowBloomFilter,
    build_window_filter,
)
from rollbook.llm.words import SPACE, normalized_word_offsets, normalized_words
from rollbook.sources.scratch import materialize

# An automaton uses up to about 60 bytes of memory per byte of window text.
MAX_WINDOW_BYTES = 4 * 2**20
OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "passages array<struct<first_word int, end_word int, start int, end int>>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_cols: Sequence[str] = ("text",),
    text_col: str = "text",
    max_window_bytes: int = MAX_WINDOW_BYTES,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Annotate each document with its ``window``-word n-gram matches against ``benchmark`` items.

    Items have an ``item_id`` and the text columns ``item_cols``, such as a question and an answer.
    An item text shorter than ``window`` is a single window, and one without words is skipped.
    Matching ignores ASCII case and punctuation.

    Adds ``n_words``; ``n_hit``, the number of words covered by a match; ``item_ids``, as sorted
    strings; and ``passages``, the contiguous spans of matched words, as word offsets and as code
    point offsets into the original text (end exclusive). Rows that share an ``item_id`` are one
    item. Items with a null id are matched but omitted from ``item_ids``. A null text has no words.
    Returns one row per row of ``docs``, including duplicates. Output columns overwrite existing
    columns of the same name.

    The total size of the windows is measured before they are sent to the tasks. If it exceeds
    ``max_window_bytes``, they are sharded across several automata, and a Bloom filter of at most
    ``max_filter_bytes`` selects the candidate documents. Only the candidates are scanned and joined
    to their matches on ``doc_id``, so the corpus is read twice but never shuffled. Sharding does
    not change the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*map(whole_text, item_cols)))
    )
    windows = map_partition_rows(
        items, "words binary, item_id string", partial(_generate_windows, window)
    )
    windows = materialize(windows)
    total_bytes = windows.agg(F.sum(F.length("words"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / max_window_bytes)

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = windows.filter(
            F.pmod(F.xxhash64("words", "item_id"), F.lit(n_shards)) == shard
        )
        create_reader = partial(_create_scanner, shard_df.distinct().toArrow())
        return map_slices_to_columns(
            df, whole_text(text_col), OVERLAP_SCHEMA, create_reader
        )

    if n_shards == 1:
        return scan_shard(docs, 0)
    prefilter = partial(
        _prefilter_texts, build_window_filter(windows, max_bytes=max_filter_bytes)
    )
    prefiltered = map_slices_to_columns(
        docs, whole_text(text_col), OVERLAP_SCHEMA, lambda: prefilter
    )
    # Every task builds its own automaton, so rebalance the few candidates into full partitions.
    candidates = materialize(prefiltered.filter("n_hit > 0").hint("rebalance"))
    other_scans = (
        scan_shard(candidates.select("doc_id", text_col), shard)
        for shard in range(1, n_shards)
    )
    return prefiltered.filter("n_hit = 0").union(
        _merge_scan_results(scan_shard(candidates, 0), other_scans, text_col)
    )


def _prefilter_texts(windows: WindowBloomFilter, texts: pa.Array) -> tuple:
    """Return overlap columns from the Bloom filter alone.

    The result is final for texts without a hit. A positive ``n_hit`` only flags a candidate.
    """
    empty_lists = [[]] * len(texts)
    return *windows.screen(texts), empty_lists, empty_lists


def _generate_windows(length: int, items: Iterator[tuple]) -> Iterator[tuple]:
    for item_id, text in items:
        if words := normalized_words(text):
            for start in range(max(1, len(words) - length + 1)):
                yield _join_padded(words[start : start + length]), item_id


def _join_padded(words: list[bytes]) -> bytes:
    """Join words with spaces, padding both ends so that a window only matches whole words."""
    return b" " + b" ".join(words) + b" "


def _create_scanner(windows: pa.Table) -> SliceReader:
    automaton = ahocorasick.Automaton()
    window_items = []
    for words, item_id in zip(
        windows["words"].to_pylist(), windows["item_id"].to_pylist()
    ):
        key = words.decode("latin-1")
        if key not in automaton:
            automaton.add_word(key, (words.count(b" ") - 1, len(window_items)))
            window_items.append([])
        if item_id is not None:
            window_items[automaton.get(key)[1]].append(item_id)
    automaton.make_automaton()

    def scan_text(text: str) -> tuple:
        words = normalized_words(text)
        padded = _join_padded(words)
        matched_windows = set()
        runs = []
        for pos, (length, window) in (
            automaton.iter(padded.decode("latin-1")) if window_items else ()
        ):
            if not matched_windows:
                space_counts = np.cumsum(
                    np.frombuffer(padded, np.uint8) == SPACE, dtype=np.int32
                )
            matched_windows.add(window)
            end = int(space_counts[pos]) - 1
            first = end - length
            while runs and runs[-1][1] >= first:
                first = min(first, runs.pop()[0])
            runs.append((first, end))
        if not runs:
            return len(words), 0, [], []
        starts, ends = normalized_word_offsets(text)
        return (
            len(words),
            sum(end - first for first, end in runs),
            sorted(
                {
                    item_id
                    for window in matched_windows
                    for item_id in window_items[window]
                }
            ),
            [(first, end, starts[first], ends[end - 1]) for first, end in runs],
        )

    return lambda texts: zip(*map(scan_text, texts.to_pylist()))


def _merge_scan_results(
    first_scan: DataFrame, other_scans: Iterator[DataFrame], text_col: str
) -> DataFrame:
    """Merge the matches from the remaining shards into the first shard's results.

    Each scan is materialized before the next shard's windows are collected.
    """
    join_key = F.struct("doc_id", F.xxhash64(whole_text(text_col)).alias("text_hash"))
    shard_matches = (
        materialize(
            df.filter("n_hit > 0").select(join_key.alias("key"), "item_ids", "passages")
        )
        for df in other_scans
    )
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "passages")
    ]
    matches = reduce(DataFrame.union, shard_matches).groupBy("key").agg(*agg_exprs)
    matches = matches.select(F.struct("*").alias("more"))

    def concat_matches(name: str) -> Column:
        return F.concat(first_scan[name], F.coalesce(matches.more[name], F.array()))

    n_hit = F.aggregate(
        "passages", F.lit(0), lambda acc, run: acc + run.end_word - run.first_word
    )
    merged_cols = {
        "item_ids": F.sort_array(F.array_distinct(concat_matches("item_ids"))),
        "passages": let(F.sort_array(concat_matches("passages")), _merge_passages),
    }
    joined = first_scan.join(matches, join_key == matches.more.key, "left")
    return (
        joined.withColumns(merged_cols)
        .drop(matches.more)
        .withColumn("n_hit", n_hit.cast("long"))
    )


def _merge_passages(runs: Column) -> Column:
    """Merge overlapping or adjacent passages in a sorted array."""

    def merge(running_max: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            gap = F.get(runs, i).first_word > F.get(running_max.end_word, i - 1)
            return F.coalesce(gap, F.lit(True))

        def build_passage(first: Column, last: Column) -> Column:
            return F.struct(
                runs[first].first_word.alias("first_word"),
                running_max.end_word[last].alias("end_word"),
                runs[first].start.alias("start"),
                running_max.end[last].alias("end"),
            )

        indices = index_range(F.size(runs))
        last_indices = F.filter(indices, lambda i: has_gap_before(i + 1))
        return F.zip_with(
            F.filter(indices, has_gap_before), last_indices, build_passage
        )

    max_ends = [
        prefix_scan(runs[name], F.greatest).alias(name) for name in ("end_word", "end")
    ]
    return let(F.struct(*max_ends), merge)
