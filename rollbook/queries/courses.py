"""Course queries: rankings, funnels and transitions between courses."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import breakdowns, courses
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    load_facet_counts,
    typed_rows,
)
from rollbook.settings import Settings


def top_courses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the most completed courses per cohort for external learners, staff and both combined."""
    return breakdowns.top_courses(
        load_facet_counts(spark, data_dir, settings, "course")
    )


def top_courses_external(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 courses per cohort by external learner completions."""
    return _top_courses_for_audience(spark, data_dir, settings, "external")


def top_courses_internal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 courses per cohort by staff completions."""
    return _top_courses_for_audience(spark, data_dir, settings, "internal")


def top_courses_overall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 12 courses per cohort by completions across both audiences."""
    return _top_courses_for_audience(spark, data_dir, settings, "all")


def course_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the enrollment funnel and time to completion for each course."""
    return courses.course_funnel(typed_rows(spark, data_dir, settings))


def completion_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return each course's cumulative completion rate by days since enrollment."""
    return courses.completion_curves(typed_rows(spark, data_dir, settings))


def course_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return pairs of courses completed by the same users, as candidates for bundling."""
    return courses.course_pairs(typed_rows(spark, data_dir, settings))


def course_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the transitions from each course to the next course users enroll in."""
    return courses.course_transitions(typed_rows(spark, data_dir, settings))


def _top_courses_for_audience(
    spark: SparkSession, data_dir: str, settings: Settings, audience: str
) -> DataFrame:
    return (
        top_courses(spark, data_dir, settings)
        .filter(f"audience = '{audience}'")
        .drop("audience")
    )
