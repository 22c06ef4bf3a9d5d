from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import near_duplicates, queries
from rollbook.llm.bottom_k import SimilarityConfig, estimate_tiles, sketch_texts
from rollbook.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_sorted,
    random_text,
    read_sample_texts,
    sentence,
    write_tables,
)


def brute_force_groups(texts, similarity):
    """Group near-duplicates by computing the Jaccard similarity of every pair of texts."""
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for text in texts:
        words = tuple(ascii_lower(text).encode().split())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({words[start : start + shingle_size] for start in starts})
    group_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        shared = len(a & b) if len(a) < 2 * len(b) < 4 * len(a) else 0
        if shared and 100 * shared >= similarity.percent * (len(a) + len(b) - shared):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [low if label == high else label for label in group_ids]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(words, seed, num_edits):
    words, rng = list(words), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_texts():
    """Build near-threshold groups, a long transitive chain, tiny shingle sets and a common passage."""
    texts = [apply_random_edits(random_text(n % 3, 150), n, n % 7) for n in range(240)]
    texts += [
        " ".join(random_text(4, 700)[start : start + 100]) for start in range(0, 600, 7)
    ]
    texts += [sentence(5, num_words) for num_words in range(1, 30)]
    texts += [f"{sentence(6, 60)} {sentence(100 + n, n % 40)}" for n in range(120)]
    texts += [
        sentence(7, 19),
        sentence(7, 22),
        sentence(8, 18),
        sentence(8, 21),
        *EDGE_CASE_TEXTS,
    ]
    Random(0).shuffle(texts)
    return texts


def test_report_matches_brute_force_pairwise_comparison(spark, data_dir, tmp_path):
    long_doc = random_text(9, 60_000)
    texts = [
        *make_edge_case_texts(),
        *read_sample_texts(data_dir),
        apply_random_edits(long_doc, 1, 500),
        apply_random_edits(long_doc, 2, 500),
    ]
    rows = collect_sorted(queries.near_duplicates(spark, write_tables(tmp_path, texts)))
    assert rows == brute_force_groups(texts, queries.NEAR_DUPLICATE_SIMILARITY)


def test_small_tiles_across_many_tasks_find_all_groups(spark, as_if_large):
    texts = make_edge_case_texts()
    rows = collect_sorted(find_duplicate_groups(documents(spark, texts), block_texts=6))
    assert rows == brute_force_groups(texts, SimilarityConfig())


def test_large_group_and_common_passage_scale_linearly(spark, monkeypatch):
    """Most pairs of copies are just below the threshold, and the passage is most of each text."""
    tile_row_counts = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(members, block):
        tile_row_counts.append((tiles_df := original_tiles(members, block)).count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    copies = [apply_random_edits(random_text(1, 170), n, 2) for n in range(1000)]
    common_passage_texts = [
        f"{sentence(2, 60)} {sentence(10 + n, 8 + n % 30)}" for n in range(1000)
    ]
    groups = find_duplicate_groups(
        documents(spark, copies + common_passage_texts), block_texts=100
    )
    assert groups.filter("kept").count() == 1 + len(common_passage_texts)
    assert sum(tile_row_counts) < 1.2 * len(copies + common_passage_texts)


def test_estimate_counts_shared_hashes_in_bottom_k_of_union():
    similarity = SimilarityConfig(3, 85)
    texts = [apply_random_edits(random_text(1, 200), n, n) for n in range(60)]
    sketches = sketch_texts(similarity, pa.array(texts))[2]
    estimates = estimate_tiles(
        similarity, (("t", False, n, sketch) for n, sketch in enumerate(sketches))
    )
    candidate_pairs = {
        (index, other_index)
        for _, index, _, bitmap in estimates
        for other_index in np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8))
        )
    }
    assert 0 < len(candidate_pairs) < 1500
    for (i, a), (j, b) in combinations(enumerate(map(set, sketches)), 2):
        shared = len(a & b & set(sorted(a | b)[: similarity.sketch_size]))
        assert ((i, j) in candidate_pairs) == (shared >= similarity.least_shared)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    a, b = sentence(1, 100), sentence(2, 100)
    rows = [
        (5, a),
        (2, a.upper() + " more"),
        (2, a.upper() + " more"),
        (5, b),
        (None, a),
    ]
    rows += [(None, a), (7, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    deduplicated_df = drop_near_duplicates(
        docs.selectExpr("*", "1 AS text_hash", "2 AS kept")
    )
    assert collect_sorted(deduplicated_df) == [
        (*rows[n], 1, 2) for n in (1, 3, 6, 7, 4, 5)
    ]


def test_tie_break_window_only_processes_rows_with_duplicate_ids(spark):
    rows = [(n, sentence(n, 20), "only") for n in range(1, 50)]
    rows += [(0, sentence(0, 20), f"source {n}") for n in range(25)]
    results = [
        drop_near_duplicates(
            spark.createDataFrame(input_rows, "doc_id long, text string, id string")
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert collect_sorted(results[0]) == collect_sorted(results[1])
    assert collect_sorted(results[0])[1:] == rows[:49]
    plan = results[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("WindowGroupLimit") :]


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=20, sketch_size=16)
