"""The low-quality text in these tests is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.attention import Bags, init_attention_model
from rollbook.llm.quality import (
    PASSAGE_WORDS,
    describe_passages,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    collect_sorted,
    random_text,
    read_sample_rows,
    sentence,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels = dict(read_sample_rows(data_dir, "labels"))
    rows = collect_sorted(queries.quality_scores(spark, data_dir))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )

    flipped_labels = labels | {
        row.doc_id: 1 - labels[row.doc_id] for row in held_out_rows
    }
    doc_rows = [row[:2] for row in read_sample_rows(data_dir, "documents")]
    input_dir = write_tables(
        tmp_path, documents=doc_rows, labels=flipped_labels.items()
    )
    assert collect_sorted(queries.quality_scores(spark, input_dir)) == rows


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    labels = np.array([1.0, 0.0, 1.0])
    model = init_attention_model(np.zeros(5), 4, 3)
    model.weights["output"] += rng.normal(size=4)
    for name, analytic_grad in model.gradient(bags, labels).items():
        for index in np.ndindex(analytic_grad.shape):
            base_loss = model.loss(bags, labels)
            model.weights[name][index] += 1e-7
            numeric_grad = (model.loss(bags, labels) - base_loss) / 1e-7
            assert numeric_grad == pytest.approx(analytic_grad[index], abs=1e-4)


def test_attention_identifies_single_low_quality_passage(spark):
    def make_text(seed, num_passages, spam_index):
        words = random_text(seed, num_passages * PASSAGE_WORDS)
        if spam_index is not None:
            start = spam_index * PASSAGE_WORDS
            words[start : start + PASSAGE_WORDS] = ["BUY!!", "NOW!!"] * (
                PASSAGE_WORDS // 2
            )
        return " ".join(words)

    texts = [
        make_text(n, 8, None if n % 2 else Random(n).randrange(8)) for n in range(200)
    ]
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    model = fit_quality_model(documents(spark, texts), labels)
    unseen_docs = documents(
        spark, [make_text(900, 12, None), make_text(901, 12, 11), make_text(902, 12, 4)]
    )
    clean_row, *spam_rows = collect_sorted(score_quality(unseen_docs, model))
    assert clean_row.score > 0.9
    assert [(row.score < 0.3, row.key_passage) for row in spam_rows] == [
        (True, 11),
        (True, 4),
    ]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "a a a b", "", sentence(1, 100), " "]
    per_text_features = [describe_passages(pa.array([text])).features for text in texts]
    batched = describe_passages(pa.array(["x y", *texts]).slice(1))
    assert batched.sizes.tolist() == [1, 1, 1, 3, 1]
    assert np.array_equal(batched.features, np.concatenate(per_text_features))


def test_score_defaults_to_half_without_usable_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels = spark.createDataFrame(
        [(None, 1), (0, None), (1, 7), (99, 1)], LABELS_SCHEMA
    )
    assert set(
        column_values(score_quality(docs, fit_quality_model(docs, labels)), "score")
    ) == {0.5}


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        "rollbook.llm.quality.train", lambda bags, labels: bags.sizes.tolist()
    )
    docs = documents(spark, [sentence(n, 3 * PASSAGE_WORDS) for n in range(20)])
    labels = spark.createDataFrame([(n, 1) for n in range(20)] * 2, LABELS_SCHEMA)
    assert fit_quality_model(docs.union(docs), labels, max_documents=5) == [3] * 5
    assert fit_quality_model(docs, labels, max_passages=10) == [3] * 3
