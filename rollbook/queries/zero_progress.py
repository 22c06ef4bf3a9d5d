"""Queries on zero-progress (never started) enrollments."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import zero_progress
from rollbook.queries.inputs import DEFAULT_QUERY_SETTINGS, typed_rows
from rollbook.settings import Settings


def zero_progress_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return zero-progress enrollments, flagging those from the migration or a bulk-enrolled user."""
    return zero_progress.zero_progress_rows(
        typed_rows(spark, data_dir, settings), settings
    )


def zero_progress_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count zero-progress enrollments, both in total and from the platform migration."""
    counts_df = _counts(spark, data_dir, settings, "day")
    return zero_progress.zero_progress_kpis(counts_df, settings).drop("bulk_users")


def zero_progress_bulk_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count users with at least ``bulk_threshold`` (default 5) zero-progress enrollments."""
    counts_df = _counts(spark, data_dir, settings, "username")
    return zero_progress.zero_progress_kpis(counts_df, settings).select("bulk_users")


def zero_progress_top_courses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 12 courses by zero-progress enrollment count."""
    ranked_df = zero_progress.top_zero_progress_courses_and_days(
        _counts(spark, data_dir, settings, "course")
    )
    return ranked_df.selectExpr("rank", "label AS course", "enrollments")


def zero_progress_top_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 dates by zero-progress enrollment count."""
    ranked_df = zero_progress.top_zero_progress_courses_and_days(
        _counts(spark, data_dir, settings, "day")
    )
    return ranked_df.selectExpr("rank", "date(label) AS day", "enrollments")


def migration_adjusted_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compute completion rates with and without the migration's zero-progress enrollments."""
    return zero_progress.migration_adjusted_rates(
        typed_rows(spark, data_dir, settings), settings
    )


def bulk_enrollment_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Detect bulk enrollments as bursts of zero-progress enrollments close in time within a course."""
    return zero_progress.bulk_enrollment_bursts(
        typed_rows(spark, data_dir, settings), settings
    )


def _counts(
    spark: SparkSession, data_dir: str, settings: Settings, section: str
) -> DataFrame:
    counts_df = zero_progress.zero_progress_counts(
        typed_rows(spark, data_dir, settings)
    )
    return counts_df.filter(counts_df["section"] == section)
