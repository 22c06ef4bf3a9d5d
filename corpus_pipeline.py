"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the output of the previous stage, and the data directory, which
holds the labels and the benchmark. Every stage except the last returns only the ``documents``
columns. Null text is treated as empty but stays null, and empty input produces empty output.
Duplicate rows are kept until ``deduplicate``, and rows with a null id are never deduplicated.

To publish the tokens: ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import bpe, quality
from rollbook.llm.decontamination import find_benchmark_overlap
from rollbook.llm.expressions import whole_text
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.queries import train_quality_model
from rollbook.llm.secret_scan import fit_corpus_formats, redact_secrets
from rollbook.session import build_session
from rollbook.sources.origins import file_fingerprint
from rollbook.sources.scratch import new_scratch_path, write_table
from rollbook.sources.tables import read_table
from rollbook.sources.versions import (
    HadoopDirectory,
    VersionStore,
    publish_table,
    read_published,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    scored_df = quality.score_quality(docs, train_quality_model(spark, sf_dir))
    return _select_document_columns(
        scored_df.filter(F.col("score") >= quality.QUALITY_THRESHOLD)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the lowest id, per near-duplicate cluster (5-word shingle similarity >= 80%)."""
    return drop_near_duplicates(_select_document_columns(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any benchmark item."""
    overlap_df = find_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return _select_document_columns(overlap_df.filter("n_hit = 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the documents that changed."""
    redacted_df = redact_secrets(docs, fit_corpus_formats(docs))
    if "n_chars" in docs.columns:
        char_count = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        redacted_df = redacted_df.withColumn("n_chars", char_count)
    return _select_document_columns(redacted_df)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    encoded_df = bpe.encode_texts(
        _select_document_columns(docs), bpe.load_vocabulary(), with_decoded=True
    )
    return encoded_df.withColumn(
        "round_trips", F.col("decoded") == whole_text("text")
    ).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    After a stage is written, this run's output for the previous stage is deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        docs = write_table(stage(spark, docs, sf_dir), stage_path)
        if previous_path:
            HadoopDirectory(spark, previous_path).remove()
        previous_path = stage_path
    return docs


def publish(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, int]:
    """Publish the tokens under ``output_dir`` and return the document count after each stage.

    Intermediate tables are checkpointed under ``stages``, keyed by a fingerprint of the input
    files. An interrupted run resumes after its last completed stage, while changed input triggers
    a full rerun. The final stage always runs and adds a new version to ``tokens``.
    """
    fingerprint = file_fingerprint(spark, data_dir, "documents", "labels", "benchmark")
    checkpoint_dir = (
        f"{output_dir}/stages/{sha256(fingerprint.encode()).hexdigest()[:16]}"
    )
    docs = read_table(spark, data_dir, "documents")
    counts = {"input": docs.count()}
    for name, stage in STAGES:
        is_last = name == STAGES[-1][0]
        root = f"{output_dir}/tokens" if is_last else f"{checkpoint_dir}/{name}"
        if is_last or VersionStore(spark, root).latest_number() < 0:
            publish_table(stage(spark, docs, data_dir), root)
        docs = read_published(spark, root)
        counts[name] = docs.count()
    return counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``publish`` from the command line and print the per-stage document counts."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder to publish in, and to resume from"
    )
    args = parser.parse_args(argv)
    for name, count in publish(build_session("corpus"), args.data, args.output).items():
        print(f"{name}: {count:,} documents")


def _select_document_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*(name for name in DOCUMENT_COLUMNS if name in rows.columns))


if __name__ == "__main__":
    main()
