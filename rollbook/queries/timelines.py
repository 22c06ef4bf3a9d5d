"""Monthly time series, period-over-period comparisons and the yearly engagement cube."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import cube, periods, series
from rollbook.operators.tallies import count_logins
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    count_daily_events,
    materialize_last_access,
    load_facet_counts,
    typed_rows,
    load_user_totals,
)
from rollbook.settings import Settings
from rollbook.sources.tables import read_table


def monthly_enrollments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count total, external and in-progress external enrollments by cohort and month."""
    return series.monthly_enrollments(
        load_facet_counts(spark, data_dir, settings, "enrolled")
    )


def month_spine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the labeled month spine shared by all of a cohort's time series."""
    return monthly_enrollments(spark, data_dir, settings).select(
        "cohort", "month_start", "label"
    )


def monthly_in_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count in-progress external enrollments by cohort and enrollment month."""
    monthly_df = monthly_enrollments(spark, data_dir, settings)
    return monthly_df.select("cohort", "month_start", "external_in_progress")


def monthly_completions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count total and external completions by cohort and month."""
    return series.monthly_completions(
        load_facet_counts(spark, data_dir, settings, "completed")
    )


def monthly_logins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count users by cohort and month of last access."""
    return series.monthly_logins(
        count_logins(load_user_totals(spark, data_dir, settings))
    )


def department_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count staff enrollments by cohort, department and month."""
    return series.department_monthly(
        load_facet_counts(spark, data_dir, settings, "department", "enrolled")
    )


def period_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count enrollments, completions and logins by cohort and reporting period."""
    df = typed_rows(spark, data_dir, settings)
    periods_df = read_table(spark, data_dir, "report_periods")
    return periods.period_counts(
        df, materialize_last_access(df, settings), periods_df, settings
    )


def week_over_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compare each cohort's last seven days with the previous seven days."""
    return _get_period_comparison(spark, data_dir, settings, "wow")


def month_over_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compare each cohort's month to date with the full previous month."""
    return _get_period_comparison(spark, data_dir, settings, "mom")


def year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compare each cohort's last 12 months plus the month to date with the previous 12 months."""
    return _get_period_comparison(spark, data_dir, settings, "yoy")


def comparison_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Backfill the week, month and year comparisons for every day since the platform migration."""
    df = typed_rows(spark, data_dir, settings)
    as_of = settings.report_day
    daily_counts_df = count_daily_events(
        df, materialize_last_access(df, settings), settings
    )
    comparisons_df = periods.compare_periods(daily_counts_df, settings.cutover, as_of)
    return comparisons_df.drop("range_cur", "range_prior")


def engagement_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Build a cube of enrollment, completion and user counts over cohort, audience, branch and year."""
    return cube.engagement_cube(typed_rows(spark, data_dir, settings), settings)


def _get_period_comparison(
    spark: SparkSession, data_dir: str, settings: Settings, comparison: str
) -> DataFrame:
    df = typed_rows(spark, data_dir, settings)
    as_of = settings.report_day
    daily_counts_df = count_daily_events(
        df, materialize_last_access(df, settings), settings
    )
    comparisons_df = periods.compare_periods(daily_counts_df, as_of, as_of)
    return comparisons_df.filter(comparisons_df["comparison"] == comparison).drop(
        "comparison", "as_of"
    )
