"""The low-quality text and the credential in this corpus are synthetic test data."""

import pytest

import corpus_pipeline
from rollbook.sources.versions import read_published
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, sentence, write_tables


def write_small_corpus(base_dir):
    clean = [sentence(n, 80 + n) for n in range(40)]
    low_quality = [sentence(100 + n, 90).upper().replace(" ", "!! ") for n in range(20)]
    benchmark_text = sentence(200, 15)
    injected = [
        clean[0],
        clean[1] + " with more",
        f"{sentence(201, 60)} {benchmark_text} {sentence(202, 60)}",
        f"{sentence(203, 90)} password=swordfish99",
    ]
    rows = [
        (n, text, "en", None, len(text))
        for n, text in enumerate(clean + low_quality + injected)
    ]
    labels = [(n, int(n < 40)) for n in range(60)]
    write_tables(
        base_dir, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )
    return rows


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rows = write_small_corpus(tmp_path)
    result = collect_sorted(corpus_pipeline.run(spark, str(tmp_path)))
    redacted = rows[63][1].replace("swordfish99", "[REDACTED]")
    assert [row[:5] for row in result] == [
        *rows[:40],
        (63, redacted, "en", None, len(redacted)),
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in result
    )


def test_resumes_interrupted_run_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    write_small_corpus(tmp_path)
    stages = corpus_pipeline.STAGES
    output_dir = f"{tmp_path}/output"

    def interrupt(*_):
        raise InterruptedError

    def publish(working):
        patched_stages = [
            (name, stage if n in working else interrupt)
            for n, (name, stage) in enumerate(stages)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.publish(spark, str(tmp_path), output_dir)

    with pytest.raises(InterruptedError):
        publish(working={0, 1})
    assert list(publish(working={2, 3, 4}).values()) == [64, 44, 42, 41, 41, 41]
    token_rows = collect_sorted(read_published(spark, f"{output_dir}/tokens"))
    assert [row.doc_id for row in token_rows if row.round_trips] == [*range(40), 63]

    write_tables(tmp_path, ["other documents"])
    with pytest.raises(InterruptedError):
        publish(working={4})


def test_stages_handle_edge_cases_column_name_collisions_and_empty_input(
    spark, tmp_path
):
    write_small_corpus(tmp_path)
    expected_columns = list(corpus_pipeline.DOCUMENT_COLUMNS)
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = spark.createDataFrame(
        rows, spark.read.parquet(f"{tmp_path}/documents.parquet").schema
    )
    docs_df = docs_df.selectExpr(
        "*", "'x' score", "'x' kept", "'x' n_hit", "'x' secrets", "'x' decoded"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df.coalesce(1), str(tmp_path))
        assert result_df.columns[:5] == expected_columns
        assert name == "bpe_encoding" or result_df.columns == expected_columns
        assert {row[:5] for row in result_df.collect()} <= set(rows)
        assert not stage(spark, docs_df.limit(0), str(tmp_path)).collect()
