"""Test the package's handling of nulls, duplicates, empty tables and column name collisions."""

import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from rollbook.llm import bpe, pii, quality, queries, secret_scan, url_filter
from rollbook.llm.bottom_k import verify_tiles
from rollbook.llm.chat_layouts import canonical_turns
from rollbook.llm.decontamination import find_benchmark_overlap
from rollbook.llm.licenses import TokenAutomaton, find_licenses
from rollbook.llm.simhash import with_fingerprint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    write_tables,
)

EMPTY_CLASSIFIER = url_filter.UrlClassifier(url_filter.Segmenter({}), 0.0, {})


def scored(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    return quality.score_quality(docs, quality.fit_quality_model(docs, labels))


OPERATORS = {
    "secrets": partial(secret_scan.redact_secrets, formats=[]),
    "quality": scored,
    "urls": partial(url_filter.judge_urls, classifier=EMPTY_CLASSIFIER, url_col="text"),
    "overlap": lambda docs: find_benchmark_overlap(
        docs, docs.selectExpr("doc_id item_id", "text")
    ),
    "licenses": find_licenses,
    "personal data": pii.redact_personal_data,
    "turns": partial(canonical_turns, record_col="text"),
    "fingerprint": with_fingerprint,
    "tokens": lambda docs: bpe.encode_texts(
        docs, bpe.load_vocabulary(), with_decoded=True
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_map_rows_one_to_one_and_overwrite_colliding_columns(spark, name):
    operator = OPERATORS[name]
    input_df = (
        documents(spark, EDGE_CASE_TEXTS)
        .union(spark.sql("SELECT NULL, 'a'"))
        .coalesce(1)
    )
    result = operator(input_df)
    output_cols = result.columns[2:]
    colliding_cols = {
        variant: F.lit("x")
        for name in output_cols
        for variant in (name.upper(), f"_{name}_")
    }
    collision_result = operator(input_df.union(input_df).withColumns(colliding_cols))
    assert collect_sorted(collision_result.select(result.columns)) == collect_sorted(
        result.union(result)
    )
    assert len(collision_result.columns) == 2 + len(colliding_cols)
    assert (
        get_executed_plan(result.filter(F.col(output_cols[0]).isNotNull())).count(
            "EvalPython"
        )
        <= 1
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    encoded = bpe.encode_texts(docs, bpe.load_vocabulary(), with_decoded=True)
    assert encoded.select("decoded").first()[0] == "a\ufffdb"


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_scan,
        queries.quality_scores,
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.license_scan,
        queries.personal_data,
        queries.near_duplicates,
        queries.token_round_trip,
    ],
)
def test_empty_tables_produce_empty_report(spark, tmp_path, query):
    assert not query(
        spark, write_tables(tmp_path, labels=[], benchmark=[], pages=[])
    ).collect()


def test_executor_code_unpickles_without_library_installed():
    executor_code = [
        quality.describe_passages,
        bpe.Encoder,
        EMPTY_CLASSIFIER,
        TokenAutomaton,
        verify_tiles,
    ]
    script = "import pickle, sys; sys.modules['rollbook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_code),
        check=True,
    )
