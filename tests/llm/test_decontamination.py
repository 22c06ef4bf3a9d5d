import re
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.decontamination import find_benchmark_overlap
from rollbook.llm.window_filter import MAX_FILTER_BYTES, build_window_filter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    digest,
    documents,
    collect_sorted,
    read_sample_rows,
    read_sample_texts,
    sentence,
    write_tables,
)

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_report(texts, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[words[start : start + 10]].add(str(item_id))
    lengths = set(map(len, item_ids_by_window))
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest(
            ",".join(sorted(matched_ids))
        ), bool(hit_positions)


def random_repetitive_text(seed, num_words):
    rng = Random(seed)
    return "".join(
        rng.choice("aAé") + rng.choice([" ", "_", ",\n"]) for _ in range(num_words)
    )


def test_report_matches_brute_force_window_search(spark, data_dir, tmp_path):
    items = [
        *read_sample_rows(data_dir, "benchmark"),
        (9, "WORD"),
        (100, "word."),
        (7, None),
        (8, "?"),
    ]
    items += [(200 + n, random_repetitive_text(n, 6 + n)) for n in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        "swordfish",
        sentence(1, 100_000) + " word",
        *read_sample_texts(data_dir),
    ]
    texts += [random_repetitive_text(100 + n, 300) for n in range(10)]
    report_df = queries.benchmark_overlap(
        spark, write_tables(tmp_path, texts, benchmark=items)
    )
    assert list(map(tuple, collect_sorted(report_df))) == list(
        reference_report(texts, items)
    )


def test_question_and_answer_offsets_refer_to_original_text(spark):
    items = spark.createDataFrame(
        [("q1", "Who wrote it?", "Zoë did"), (None, None, "nameless item")],
        "item_id string, question string, answer string",
    )
    text = "😀 so: WHO -- wrote\nit?! Well, Zoë  did. A nameless item"
    overlap_df = find_benchmark_overlap(
        documents(spark, [text]), items, 10, ["question", "answer"]
    )
    (row,) = overlap_df.collect()
    matched_texts = [text[passage.start : passage.end] for passage in row.passages]
    assert (matched_texts, row.item_ids) == (
        ["WHO -- wrote\nit", "Zoë  did", "nameless item"],
        ["q1"],
    )


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 8])
def test_sharded_benchmark_matches_single_automaton(spark, filter_bytes):
    items = spark.createDataFrame(
        [(n, random_repetitive_text(n, 5 + n)) for n in range(12)], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *(random_repetitive_text(50 + n, 200) for n in range(6))],
    )
    docs = docs.union(docs).selectExpr(
        "nullif(doc_id, 8) AS doc_id", "text", "1 AS more"
    )
    sharded_df = find_benchmark_overlap(
        docs, items, max_window_bytes=300, max_filter_bytes=filter_bytes
    )
    assert collect_sorted(sharded_df) == collect_sorted(
        find_benchmark_overlap(docs, items)
    )


def test_corpus_is_scanned_twice_regardless_of_automaton_count(spark):
    items = [(n, sentence(n, 4 + n)) for n in range(20)]
    texts = [
        f"{sentence(50 + n, 40)} {items[n][1].upper() if n % 4 else ''}"
        for n in range(20)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = (
        documents(spark, texts)
        .coalesce(1)
        .mapInArrow(count_rows, "doc_id long, text string")
    )
    overlap_df = find_benchmark_overlap(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), max_window_bytes=1500
    )
    counts = [
        (row.doc_id, row.n_words, row.n_hit, len(row.item_ids))
        for row in collect_sorted(overlap_df)
    ]
    assert counts == [row[:4] for row in reference_report(texts, items)]
    assert rows_read.value == 2 * len(texts)


def test_window_filter_has_no_false_negatives_and_few_false_positives(spark):
    windows = [sentence(n, 3 + n % 8) for n in range(2_000)]
    window_filter = build_window_filter(documents(spark, windows), "text")
    _, contaminated_hits = window_filter.screen(
        pa.array([f"é, {window.title()}!" for window in windows])
    )
    word_counts, clean_hits = window_filter.screen(
        pa.array(["", *(sentence(9_000 + n, 200) for n in range(200))])
    )
    assert contaminated_hits.all() and not clean_hits.any()
    assert word_counts.tolist() == [0] + [200] * 200


def test_empty_benchmark_has_no_overlap(spark):
    overlap_df = find_benchmark_overlap(
        documents(spark, ["a b"]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert overlap_df.first()[2:] == (2, 0, [], [])
