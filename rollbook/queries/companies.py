"""Company queries: KPIs, leaderboards and per-account metrics."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import accounts, breakdowns, companies, leaderboards
from rollbook.plans.layouts import LEADERBOARD_COLUMNS
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    enriched_rows,
    load_facet_counts,
)
from rollbook.settings import Settings
from rollbook.sources.scratch import materialize


def company_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Count external enrollments by cohort, company and status."""
    return breakdowns.company_counts(
        load_facet_counts(spark, data_dir, settings, "company")
    )


def external_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return external enrollment KPIs for each cohort."""
    return breakdowns.external_kpis(
        load_facet_counts(spark, data_dir, settings, "company")
    )


def top_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 15 companies per cohort by external enrollments."""
    return breakdowns.top_companies(
        load_facet_counts(spark, data_dir, settings, "company")
    )


def company_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return users, enrollments, completion rate and intensity per company and time window."""
    return _load_company_metrics(spark, data_dir, settings).drop("last_enrolled")


def company_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return totals per time window, including the share of the five largest companies."""
    return leaderboards.company_totals(
        materialize(_load_company_metrics(spark, data_dir, settings)), settings
    )


def company_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top five companies' enrollment share for each window with at least five companies."""
    totals = company_totals(spark, data_dir, settings)
    return totals.select("window_name", "top_five_share").dropna()


def company_insights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return up to four sentences per window summarizing the top companies, with their metrics."""
    metrics = materialize(_load_company_metrics(spark, data_dir, settings))
    return leaderboards.company_insights(
        leaderboards.build_company_leaderboards(metrics, settings, k=1),
        leaderboards.company_totals(metrics, settings),
    )


def companies_by_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 companies per window by user count."""
    return _get_leaderboard(spark, data_dir, settings, "by_users")


def companies_by_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 companies per window by enrollment count."""
    return _get_leaderboard(spark, data_dir, settings, "by_vol")


def companies_by_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 companies per window by completion rate, subject to a minimum size."""
    return _get_leaderboard(spark, data_dir, settings, "by_rate")


def companies_by_intensity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 companies per window by enrollments per user, subject to a minimum size."""
    return _get_leaderboard(spark, data_dir, settings, "by_intensity")


def recent_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top 10 companies by user count over the last 90 days."""
    leaderboard_df = _get_leaderboard(spark, data_dir, settings, "recent")
    return leaderboard_df.filter("window_name = 'all'").drop("window_name")


def company_scorecards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return each company's rank, cumulative share, active users, idle enrollments and top course."""
    return accounts.company_scorecards(
        enriched_rows(spark, data_dir, settings), settings
    )


def company_top_learners(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return the top three learners per company by completions."""
    return accounts.company_top_learners(enriched_rows(spark, data_dir, settings))


def company_period_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Compare each company's week, month and year with the prior period."""
    return accounts.company_period_comparison(
        enriched_rows(spark, data_dir, settings), settings
    )


def company_rolling_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return each company's rolling 90-day distinct user count at each month end."""
    return accounts.company_rolling_users(
        enriched_rows(spark, data_dir, settings), settings
    )


def _load_company_metrics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return companies.company_metrics(enriched_rows(spark, data_dir, settings), settings)


def _get_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings, name: str
) -> DataFrame:
    leaderboards_df = leaderboards.build_company_leaderboards(
        _load_company_metrics(spark, data_dir, settings), settings
    )
    return leaderboards_df.filter(leaderboards_df["board"] == name).select(
        "window_name", "rank", *LEADERBOARD_COLUMNS[name]
    )
