"""Corpus operators exposed as ``(spark, data_dir)`` queries that each return a per-row report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import bpe, quality, url_filter
from rollbook.llm.attention import AttentionModel
from rollbook.llm.bottom_k import SimilarityConfig
from rollbook.llm.decontamination import find_benchmark_overlap
from rollbook.llm.license_templates import PHRASE_TEMPLATES
from rollbook.llm.licenses import find_licenses
from rollbook.llm.near_duplicates import find_duplicate_groups
from rollbook.llm.pii import find_pii
from rollbook.llm.secret_scan import RULE_KINDS, fit_corpus_formats, find_secrets
from rollbook.llm.url_rules import UrlRule
from rollbook.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
CORE_PII_KINDS = ("email", "ip", "card", "phone")
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, detected by fixed rules or learned formats."""
    docs = read_table(spark, data_dir, "documents")
    secrets_df = find_secrets(docs, fit_corpus_formats(docs))
    return secrets_df.select("doc_id", *_span_summary_columns("secrets", RULE_KINDS))


def train_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train a model on the quality labels, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    docs = read_table(spark, data_dir, "documents")
    return quality.fit_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "n_passages",
        "key_passage",
        "key_attention",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] | DataFrame = URL_RULES
) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, by a rule or by the URL classifier."""
    pages = read_table(spark, data_dir, "pages")
    segmenter = url_filter.fit_segmenter(pages, "html")
    examples = url_filter.label_by_keywords(pages, segmenter)
    verdicts = url_filter.judge_urls(
        pages, url_filter.fit_url_classifier(examples, segmenter), rules
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each document overlaps the benchmark and which items it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licensing phrases and license texts matched in each document."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    matches = F.col("licenses")
    phrases = F.filter(
        matches,
        lambda match: match.label.isin(
            [template.label for template in PHRASE_TEMPLATES]
        ),
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(phrases).alias("n_base"),
        F.array_min(phrases.first_word).cast("long").alias("first_word"),
        F.array_max(phrases.first_word).cast("long").alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.score), F.lit(0.0)).alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document, with the score of the surest find."""
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_summary_columns("personal_data", CORE_PII_KINDS),
        F.coalesce(F.array_max("personal_data.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication retains it."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.load_vocabulary(tokenizer_file)
    return bpe.encode_texts(docs, vocabulary, packed=True, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _span_summary_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a digest of the base-kind spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return [
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]
