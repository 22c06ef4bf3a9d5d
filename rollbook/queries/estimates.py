"""Approximate aggregations based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import sketches
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    enriched_rows,
    resolve_output_dir,
    typed_rows,
)
from rollbook.settings import Settings
from rollbook.sources.versions import publish_table


def approx_company_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Estimate the distinct user count per company and time window."""
    return sketches.approx_company_users(
        enriched_rows(spark, data_dir, settings), settings
    )


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish sketches per branch and month, then estimate rolling 12-month reach from them alone."""
    monthly_sketches = sketches.monthly_reach_summaries(
        typed_rows(spark, data_dir, settings)
    )
    return sketches.rolling_reach(
        publish_table(monthly_sketches, resolve_output_dir(spark, output_dir))
    )


def approx_completion_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Estimate the median and upper-percentile completion time per company."""
    return sketches.approx_completion_times(enriched_rows(spark, data_dir, settings))


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Estimate the most frequent job titles and return them with their rule-based role family."""
    return sketches.approx_frequent_titles(
        typed_rows(spark, data_dir, settings), settings
    )
