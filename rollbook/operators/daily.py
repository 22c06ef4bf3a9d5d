"""Point-in-time KPIs as of the end of each day, computed from the table's change history."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    HAS_COMPANY,
    HAS_USER,
    IS_COMPLETED,
    IS_EXTERNAL,
    IS_NEVER_STARTED,
    has_activity_after_cutover,
)
from rollbook.functions.sql import create_values_df, aliased_columns, quoted, stack
from rollbook.settings import DEFAULT_SETTINGS, Settings


class _DailyMetric(NamedTuple):
    """A count of rows matching the ``rows`` predicate, or of their distinct ``key`` values.

    Each row is counted on the days in ``[start, end)``. All fields are SQL expressions.
    """

    rows: str
    key: str = "NULL"
    start: str = "NULL"
    end: str = "NULL"


def _weekly_metric(time_column: str, condition: str = "true") -> _DailyMetric:
    return _DailyMetric(
        f"{condition} AND {time_column} IS NOT NULL",
        start=time_column,
        end=f"date({time_column}) + 7",
    )


def daily_figures(
    history_df: DataFrame, days: Sequence[date], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the metrics for each ``run_day`` in ``days``.

    ``history_df`` holds enriched rows with validity ranges from ``compute_validity_ranges``. A row
    contributes to a metric over a date range, so it emits a +1 delta at the start and a -1 delta at
    the end. Running sums of the deltas cover any number of days in a single pass. Both windows have
    at most one row per day in each partition.
    """
    has_login = f"{HAS_USER} AND last_access IS NOT NULL"
    metrics = {
        "total_rows": _DailyMetric("true"),
        "users": _DailyMetric(HAS_USER, "username"),
        "active_users": _DailyMetric(
            has_activity_after_cutover("last_access", settings), "username"
        ),
        "completed": _DailyMetric(IS_COMPLETED),
        "external_rows": _DailyMetric(IS_EXTERNAL),
        "zero_progress_rows": _DailyMetric(IS_NEVER_STARTED),
        "companies": _DailyMetric(HAS_COMPANY, "company_enriched"),
        "week_enrollments": _weekly_metric("enrollment_date"),
        "week_completions": _weekly_metric("completion_date", IS_COMPLETED),
        "seen_since_week": _DailyMetric(
            has_login, "username", end="date(last_access) + 7"
        ),
        "seen_after_week": _DailyMetric(has_login, "username", end="last_access"),
    }
    metric_ranges = (
        (
            quoted(name),
            metric.rows,
            f"string({metric.key})",
            f"date({metric.start})",
            f"date({metric.end})",
        )
        for name, metric in metrics.items()
    )
    running_count = F.sum("change").over(
        Window.partitionBy("figure", "key").orderBy("run_day")
    )
    delta_sql = "IF(key IS NULL, change, int(held > 0) - int(held - change > 0))"
    daily_deltas = {
        name: f"ifnull(sum({delta_sql}) FILTER (WHERE figure = '{name}'), 0)"
        for name in metrics
    }
    date_spine_df = create_values_df(
        history_df.sparkSession, "day", list(map(str, days))
    )
    return (
        history_df.selectExpr(
            "*", stack(["figure", "counts", "key", "start", "end"], metric_ranges)
        )
        .withColumn("start", F.greatest("start", "from_day", F.lit(min(days))))
        .withColumn("end", F.least("end", "until_day"))
        .filter("counts AND (start < end) IS NOT FALSE")
        .selectExpr("figure", "key", "stack(2, start, 1, end, -1) AS (run_day, change)")
        .filter(F.col("run_day") <= max(days))
        .groupBy("figure", "key", "run_day")
        .agg(F.sum("change").alias("change"))
        .withColumn("held", running_count)
        .unionByName(
            date_spine_df.selectExpr("date(day) AS run_day"), allowMissingColumns=True
        )
        .groupBy("run_day")
        .agg(*aliased_columns(**daily_deltas))
        .withColumns(
            {name: F.sum(name).over(Window.orderBy("run_day")) for name in metrics}
        )
        .filter(F.col("run_day").isin(list(days)))
        .selectExpr(
            *("run_day", "total_rows", "users", "active_users"),
            "users - active_users AS legacy_users",
            *("completed", "external_rows", "zero_progress_rows", "companies"),
            *("week_enrollments", "week_completions"),
            "seen_since_week - seen_after_week AS week_logins",
        )
    )
