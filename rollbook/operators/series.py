"""Gap-filled monthly time series built from daily facet counts.

All series in a cohort cover the same months, from the cohort's first enrollment to its last
across both audiences. Events outside that range are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import MONTH_LABEL_FORMAT, label, truncate_to_month
from rollbook.operators.tallies import facet


def _aggregate_by_month(
    daily_df: DataFrame, count_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``count_cols`` by cohort, ``group_cols`` and month over exactly the cohort's month range.

    The input has one row per series and day, so window partitions are bounded by the date range.
    """
    series_keys = ["cohort", *group_cols]
    numbered_df = daily_df.select(
        *series_keys,
        *count_cols,
        *aliased_columns(
            month=truncate_to_month("day"),
            first=truncate_to_month("min(first_enrolled) OVER (PARTITION BY cohort)"),
            last=truncate_to_month("max(last_enrolled) OVER (PARTITION BY cohort)"),
            place=f"row_number() OVER (PARTITION BY {', '.join(series_keys)} ORDER BY day)",
        ),
    )
    # Fill gaps by exploding each series' first row across all months; it adds 0 to other months.
    months_sql = """IF(place = 1,
                   transform(sequence(0, int(months_between(last, first))),
                             n -> add_months(first, n)),
                   array(month))"""
    return (
        numbered_df.withColumn("month_start", F.expr(f"explode({months_sql})"))
        .filter("month_start BETWEEN first AND last")
        .groupBy(*series_keys, "month_start")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum(IF(month_start = month, {name}, 0))"
                    for name in count_cols
                }
            )
        )
    )


def monthly_enrollments(facet_counts_df: DataFrame) -> DataFrame:
    """Count total, external and external in-progress enrollments by cohort and month."""
    count_cols = ("enrollments", "external_enrollments", "external_in_progress")
    return _aggregate_by_month(
        facet(facet_counts_df, "enrolled"), count_cols
    ).selectExpr(
        "cohort",
        "month_start",
        f"{label('month_start', MONTH_LABEL_FORMAT)} AS label",
        *count_cols,
    )


def monthly_completions(facet_counts_df: DataFrame) -> DataFrame:
    """Count total and external completions by cohort and completion month."""
    return _aggregate_by_month(
        facet(facet_counts_df, "completed"), ["completions", "external_completions"]
    )


def monthly_logins(facet_counts_df: DataFrame) -> DataFrame:
    """Count users by cohort and month of latest access, so each user is counted once."""
    return _aggregate_by_month(facet(facet_counts_df, "login"), ["logins"])


def department_monthly(facet_counts_df: DataFrame) -> DataFrame:
    """Count staff enrollments by cohort and month for every department in the cohort.

    Also requires the ``enrolled`` facet, which determines the cohort's month range.
    """
    filtered_df = facet_counts_df.filter("facet IN ('department', 'enrolled')")
    daily_df = filtered_df.withColumnRenamed("label", "department")
    return _aggregate_by_month(daily_df, ["enrollments"], ["department"]).filter(
        "department IS NOT NULL"
    )
