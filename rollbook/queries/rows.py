"""Row-level queries: the cleaned table, individual cleaning steps and filtered extracts."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import cleaning, cohorts, companies
from rollbook.operators.rules import with_department, with_role
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    consumer_domains,
    enriched_rows,
    master,
    resolve_output_dir,
    typed_rows,
)
from rollbook.schema import COMPLETED, TIMESTAMP_COLUMNS
from rollbook.settings import Settings
from rollbook.sources.versions import publish_table


def clean_enrollments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish and return the typed table with audience, activity and company columns."""
    cleaned_df = cleaning.clean_enrollments(
        master(spark, data_dir), consumer_domains(spark, data_dir), settings
    )
    return publish_table(cleaned_df, resolve_output_dir(spark, output_dir))


def parse_timestamps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Parse the three timestamp columns, returning null for missing or invalid values."""
    return typed_rows(spark, data_dir, settings).select("row_id", *TIMESTAMP_COLUMNS)


def coerce_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Cast progress to a number, defaulting to 0 for missing or non-numeric values."""
    return typed_rows(spark, data_dir, settings).select("row_id", "progress")


def normalize_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Fill missing values and trim whitespace in the status, job title, branch and mobile columns."""
    return typed_rows(spark, data_dir, settings).select(
        "row_id", *cleaning.TEXT_DEFAULTS
    )


def flag_internal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Flag rows that belong to staff."""
    return typed_rows(spark, data_dir, settings).select("row_id", "is_internal")


def flag_active(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Flag rows whose user accessed the platform after the migration."""
    enrollments_df = typed_rows(spark, data_dir, settings)
    return cohorts.flag_active(enrollments_df, settings).select("row_id", "is_active")


def enrich_company(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return each row's company, derived from its email domain when missing."""
    return enriched_rows(spark, data_dir, settings).select("row_id", "company_enriched")


def classify_role(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Classify each row's job title into a role family."""
    enrollments_df = typed_rows(spark, data_dir, settings)
    return with_role(enrollments_df, settings=settings).select("row_id", "role")


def classify_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Assign a department to each staff row."""
    staff_df = typed_rows(spark, data_dir, settings).filter("is_internal")
    return with_department(staff_df, settings).select("row_id", "department")


def segment_filter(
    spark: SparkSession,
    data_dir: str,
    audience: str = "external",
    cohort: str = "active",
    status: str | None = COMPLETED,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Filter enrollments by audience, cohort and status."""
    enrollments_df = enriched_rows(spark, data_dir, settings)
    return cohorts.segment(enrollments_df, audience, cohort, status, settings).select(
        "row_id",
        "username",
        "course",
        "company_enriched",
        "enrollment_date",
        "completion_date",
    )


def company_scope(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return external rows that have a company. The company tab counts only these rows."""
    enrollments_df = enriched_rows(spark, data_dir, settings)
    return companies.company_scope(enrollments_df).select("row_id", "company")


def trailing_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the company enrollments in each time window of the company tab."""
    return companies.trailing_window(enriched_rows(spark, data_dir, settings), settings)
