"""Streaming queries that run until all available input has been processed.

A later call with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    consumer_domains,
    resolve_output_dir,
    typed_rows,
)
from rollbook.settings import Settings
from rollbook.sources.origins import file_fingerprint
from rollbook.sources.tables import stream_table
from rollbook.streaming.downloads import DownloadIngest
from rollbook.streaming.enrollments import CohortKpis, MonthlyActivity, RecentCompanies
from rollbook.streaming.updates import CompletionNotices, EnrollmentState, UpdateMonitor


def stream_download_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Return the records from each report's latest valid download."""
    job = DownloadIngest(spark, resolve_output_dir(spark, output_dir), settings)
    return job.catch_up(stream_table(spark, data_dir, "export_archives"))


def stream_enrollment_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Return the current state of each enrollment that has received an update."""
    job = EnrollmentState(spark, resolve_output_dir(spark, output_dir), settings)
    return job.catch_up(stream_table(spark, data_dir, "enrollment_updates"))


def stream_completion_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Emit one notification per user and newly completed course."""
    master_df = typed_rows(spark, data_dir, settings)
    fingerprint = file_fingerprint(spark, data_dir, "enrollments")
    job = CompletionNotices(
        spark,
        resolve_output_dir(spark, output_dir),
        master_df,
        fingerprint,
        settings=settings,
    )
    return job.catch_up(stream_table(spark, data_dir, "enrollment_updates"))


def stream_update_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Count distinct, late, missing-key and zero-progress updates per export hour."""
    job = UpdateMonitor(spark, resolve_output_dir(spark, output_dir), settings)
    return job.catch_up(stream_table(spark, data_dir, "enrollment_updates"))


def stream_cohort_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Count users and enrollments per cohort."""
    job = CohortKpis(spark, resolve_output_dir(spark, output_dir), settings)
    return job.catch_up(stream_table(spark, data_dir, "enrollments"))


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Count enrollments and completions by audience and month."""
    job = MonthlyActivity(spark, resolve_output_dir(spark, output_dir), settings)
    return job.catch_up(stream_table(spark, data_dir, "enrollments"))


def stream_recent_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Return the top 10 companies by user count over the trailing 90 days."""
    domains_df = consumer_domains(spark, data_dir)
    job = RecentCompanies(
        spark, resolve_output_dir(spark, output_dir), domains_df, settings=settings
    )
    return job.catch_up(stream_table(spark, data_dir, "enrollments"))
