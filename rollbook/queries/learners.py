"""User metrics for staff and external learners."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import breakdowns, kpis, learners, users
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    load_cohort_metrics,
    load_user_profiles,
    load_facet_counts,
    typed_rows,
    load_user_totals,
)
from rollbook.settings import Settings


def user_last_access(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return each user's last access time and active flag."""
    return users.user_last_access(load_user_totals(spark, data_dir, settings))


def cohort_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count the users who did and did not return after the platform migration."""
    return kpis.cohort_split(load_cohort_metrics(spark, data_dir, settings))


def dataset_extent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the size and date range of the master table."""
    return kpis.dataset_extent(load_cohort_metrics(spark, data_dir, settings))


def last_login(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the latest login date per cohort."""
    return kpis.last_login(load_cohort_metrics(spark, data_dir, settings))


def overall_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compute KPIs per cohort across staff and external learners."""
    return kpis.overall_kpis(load_cohort_metrics(spark, data_dir, settings))


def internal_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compute staff KPIs per cohort."""
    return kpis.internal_kpis(load_cohort_metrics(spark, data_dir, settings))


def profile_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compute external learner count, average completions and mobile usage per cohort."""
    return kpis.profile_kpis(load_cohort_metrics(spark, data_dir, settings))


def department_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compute staff enrollment count and completion rate by cohort and department."""
    return breakdowns.department_summary(
        load_facet_counts(spark, data_dir, settings, "department")
    )


def learner_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return each external learner's first job title and company, with their activity counts."""
    return learners.learner_profiles(load_user_profiles(spark, data_dir, settings))


def first_row_per_user(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the job title and company from each external learner's first row."""
    return learner_profiles(spark, data_dir, settings).select(
        "username", "job_title", "company"
    )


def user_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count enrollments and completions per external learner."""
    profiles_df = learners.learner_profiles(load_user_totals(spark, data_dir, settings))
    return profiles_df.select("username", "enrollments", "completions")


def completion_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count external learners by cohort and number of completions."""
    return kpis.completion_histogram(load_cohort_metrics(spark, data_dir, settings))


def role_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compute learner count, enrollment count and completion rate by cohort and role family."""
    user_totals_df = users.aggregate_user_totals(
        typed_rows(spark, data_dir, settings), settings, ["job_title"]
    )
    return learners.role_summary(user_totals_df, settings)


def role_enrollments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return external enrollments with the role family from each learner's first row."""
    return learners.role_enrollments(typed_rows(spark, data_dir, settings), settings)


def branch_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count external enrollments by cohort and platform branch."""
    return breakdowns.branch_distribution(
        load_facet_counts(spark, data_dir, settings, "branch")
    )


def top_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 external learners per cohort by completion count."""
    return learners.top_users(load_user_profiles(spark, data_dir, settings))


def learner_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Group users by first enrollment month and count how many enrolled in each later month."""
    return learners.learner_retention(typed_rows(spark, data_dir, settings))
