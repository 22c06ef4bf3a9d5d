"""Enrollment, completion and login counts over time ranges.

Counts use running totals instead of a range join. The count in ``[start, end)`` is the running
total before ``end`` minus the running total before ``start``, so overlapping ranges add no cost.
A login is a user's latest access, so each user is counted once.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_USER, IS_COMPLETED
from rollbook.functions.sql import aliased_columns, quoted, stack
from rollbook.functions.times import (
    MONTH_LABEL_FORMAT,
    label,
    truncate_to_month,
    format_date_range,
)
from rollbook.functions.totals import row_count, sum_of
from rollbook.operators.cohorts import aggregate_by_cohort, explode_every_cohort
from rollbook.operators.ordering import with_running_totals
from rollbook.settings import DEFAULT_SETTINGS, Settings

COMPARISONS = ("wow", "mom", "yoy")

# SQL expression for each compared event count, evaluated over the daily facet counts.
_EVENT_COUNT_EXPRS = {
    "enr": "IF(facet = 'enrolled', enrollments, 0)",
    "cmp": "IF(facet = 'completed', completions, 0)",
    "login": "IF(facet = 'login', logins, 0)",
}
_COMPARISON_PERIODS = ("cur", "prior")
COMPARED_COUNTS = tuple(
    f"{event}_{period}"
    for event in _EVENT_COUNT_EXPRS
    for period in _COMPARISON_PERIODS
)


def comparison_start_exprs(as_of: str) -> dict[str, tuple[str, str]]:
    """Return SQL for the prior and current period start dates of each comparison.

    The current period ends on ``as_of``; the prior period ends where the current one starts.
    Monthly and yearly periods start on the first of a month, so their current periods include a
    partial month.
    """
    month_start = truncate_to_month(as_of)
    return {
        "wow": (f"date_sub({as_of}, 13)", f"date_sub({as_of}, 6)"),
        "mom": (f"add_months({month_start}, -1)", month_start),
        "yoy": (f"add_months({month_start}, -24)", f"add_months({month_start}, -12)"),
    }


def comparison_periods(as_of_df: DataFrame) -> DataFrame:
    """Return the boundaries and labels of both periods for each ``as_of`` date and comparison."""
    start_rows = (
        (quoted(name), *starts)
        for name, starts in comparison_start_exprs("as_of").items()
    )
    period_cols = aliased_columns(
        end="date_add(as_of, 1)",
        range_cur=_period_label("start", "as_of"),
        range_prior=_period_label("prior_start", "date_sub(start, 1)"),
    )
    periods_df = as_of_df.selectExpr(
        "as_of", stack(["comparison", "prior_start", "start"], start_rows)
    )
    return periods_df.select("*", *period_cols)


def _period_label(first_day: str, last_day: str) -> str:
    return f"""CASE comparison WHEN 'wow' THEN {format_date_range(first_day, last_day, "MMM d")}
                               WHEN 'mom' THEN {label(first_day, "MMMM yyyy")}
                               ELSE {format_date_range(first_day, last_day, MONTH_LABEL_FORMAT)} END"""


def compare_periods(
    facet_counts_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute WoW, MoM and YoY counts per cohort as of each day from ``first_day`` to ``last_day``.

    Requires the ``enrolled``, ``completed`` and ``login`` facets, whose size is bounded by the
    number of calendar days.
    """
    prior_starts = [
        prior for prior, _ in comparison_start_exprs(f"DATE '{first_day}'").values()
    ]
    daily_df = (
        facet_counts_df.filter("facet IN ('enrolled', 'completed', 'login')")
        .filter(f"day >= least({', '.join(prior_starts)}) AND day <= DATE '{last_day}'")
        .select("cohort", "day", *aliased_columns(**_EVENT_COUNT_EXPRS))
    )
    as_of_df = facet_counts_df.sparkSession.range(
        0, (last_day - first_day).days + 1, numPartitions=1
    ).selectExpr(f"date_add(DATE '{first_day}', int(id)) AS as_of")
    # One row per boundary, with the sign of its running total in the current and prior counts.
    boundaries_df = explode_every_cohort(comparison_periods(as_of_df)).selectExpr(
        "*",
        "stack(3, prior_start, 0, -1, start, -1, 1, end, 1, 0) AS (day, cur, prior)",
    )
    preceding_days_window = (
        Window.partitionBy("cohort")
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    count_exprs = {
        f"{e}_{period}": f"ifnull(sum({e} * {period}), 0)"
        for e in _EVENT_COUNT_EXPRS
        for period in _COMPARISON_PERIODS
    }
    return (
        daily_df.unionByName(boundaries_df, allowMissingColumns=True)
        .withColumns(
            {
                event: F.sum(event).over(preceding_days_window)
                for event in _EVENT_COUNT_EXPRS
            }
        )
        .filter("as_of IS NOT NULL")
        .groupBy("cohort", "comparison", "as_of", "range_cur", "range_prior")
        .agg(*aliased_columns(**count_exprs))
    )


def period_counts(
    df: DataFrame,
    users_df: DataFrame,
    periods_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count events per cohort and period (``period_id``, ``starts_at``, ``ends_at``).

    Periods may overlap and start at any timestamp. A period with a null or reversed boundary is
    empty. Events keep their time of day only on days split by a boundary; all others are
    pre-aggregated by day before the shuffle. The broadcast list of split days is bounded by the
    number of calendar days. ``users_df`` is read for both activity and logins, so it should be
    materialized.
    """
    boundaries_df = periods_df.selectExpr(
        "period_id",
        "IF(starts_at < ends_at, 1, 0) AS is_range",
        "stack(2, starts_at, -1, ends_at, 1) AS (time, sign)",
    )
    split_days_df = (
        boundaries_df.filter("time != date(time)")
        .selectExpr("date(time) AS cut_day")
        .distinct()
    )

    def truncate_event_times(events_df: DataFrame) -> DataFrame:
        joined_df = events_df.join(
            F.broadcast(split_days_df), F.expr("date(time) = cut_day"), "left"
        )
        return joined_df.withColumn(
            "time", F.expr("IF(cut_day IS NULL, date(time), time)")
        )

    enrollment_events_df = df.selectExpr(
        "*",
        f"""stack(2, enrollment_date, 1, 0, IF({IS_COMPLETED}, completion_date, NULL), 0, 1)
            AS (time, enrollments, completions)""",
    ).filter("time IS NOT NULL")
    aggregates = {name: sum_of(name) for name in ("enrollments", "completions")}
    login_events_df = truncate_event_times(
        users_df.withColumnRenamed("last_seen", "time")
    )
    logins_df = aggregate_by_cohort(
        login_events_df, ["time"], {"logins": row_count(HAS_USER, "time IS NOT NULL")}
    )
    timeline_df = (
        aggregate_by_cohort(
            truncate_event_times(enrollment_events_df),
            ["time"],
            aggregates,
            users_df,
            settings,
        )
        .unionByName(logins_df, allowMissingColumns=True)
        .unionByName(explode_every_cohort(boundaries_df), allowMissingColumns=True)
    )
    # Sort boundaries before events with the same timestamp so their running totals exclude them.
    order_by = ["time", F.asc_nulls_last("period_id")]
    event_cols = (*aggregates, "logins")
    return (
        with_running_totals(
            timeline_df,
            ["cohort"],
            order_by,
            {e: f"ifnull({e}, 0)" for e in event_cols},
        )
        .filter("period_id IS NOT NULL")
        .groupBy("cohort", "period_id")
        .agg(
            *aliased_columns(
                **{event: f"sum({event} * sign * is_range)" for event in event_cols}
            )
        )
    )
