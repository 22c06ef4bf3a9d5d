"""Data quality checks on the master table, and entity resolution for learners and companies."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import identity, quality
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    consumer_domains,
    enriched_rows,
    master,
    typed_rows,
)
from rollbook.settings import Settings


def cell_quality_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Profile each export column for missing, whitespace-padded and unparseable values."""
    return quality.cell_quality_profile(master(spark, data_dir), settings)


def enrollment_quality_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return rows that distort or are excluded from dashboard metrics, with the reason."""
    return quality.enrollment_quality_audit(master(spark, data_dir), settings)


def dedupe_enrollments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Deduplicate enrollments by user and course, keeping the attempt that progressed furthest."""
    return quality.dedupe_enrollments(typed_rows(spark, data_dir, settings))


def user_attribute_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Find users with conflicting company, job title or audience values across rows."""
    return quality.user_attribute_conflicts(enriched_rows(spark, data_dir, settings))


def learner_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Group accounts that are transitively linked by shared email addresses."""
    return identity.learner_identity_groups(typed_rows(spark, data_dir, settings))


def company_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Group company names and email domains that refer to the same employer."""
    enrollments_df = typed_rows(spark, data_dir, settings)
    return identity.company_identity_groups(
        enrollments_df, consumer_domains(spark, data_dir), settings
    )


def company_name_near_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Find company names that differ by a single typo."""
    return identity.company_name_near_matches(enriched_rows(spark, data_dir, settings))
