"""Per-company summaries and time series for account managers.

Distinct users are counted in two stages, grouping by company and user first. This mitigates skew
by spreading a large company across its users and pre-aggregating shared logins before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    HAS_COURSE,
    HAS_USER,
    IS_COMPLETED,
    IS_NEVER_STARTED,
)
from rollbook.functions.sql import aliased_columns, quoted, stack
from rollbook.functions.totals import (
    merge_partial_aggregates,
    aggregate_rows,
    max_of,
    row_count,
    sum_columns,
)
from rollbook.operators.cohorts import aggregate_by_activity
from rollbook.operators.companies import company_scope
from rollbook.operators.ordering import top_k, with_running_totals
from rollbook.operators.periods import comparison_start_exprs
from rollbook.settings import DEFAULT_SETTINGS, Settings


def company_scorecards(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each company's enrollment rank, cumulative share, user counts and top course."""
    aggregates = {
        "enrollments": row_count(),
        "zero_progress": row_count(IS_NEVER_STARTED),
        "last_enrolled": max_of("enrollment_date"),
    }
    user_aggs = aliased_columns(
        users="count(learner)", active_users="count_if(is_active)"
    )
    company_rows = company_scope(rows).withColumn("learner", F.col("username"))
    companies = (
        aggregate_by_activity(
            company_rows, ["company", "learner"], aggregates, rows, settings
        )
        .groupBy("company", "learner", "is_active")
        .agg(*merge_partial_aggregates(aggregates))
        .groupBy("company")
        .agg(*merge_partial_aggregates(aggregates), *user_aggs)
    )
    completions = (
        company_scope(rows.filter(f"{IS_COMPLETED} AND {HAS_COURSE}"))
        .groupBy("company", *aliased_columns(top_course="course"))
        .count()
    )
    top_courses = top_k(completions, ["company"], [F.desc("count"), "top_course"], 1)
    ranked = with_running_totals(
        companies.join(top_courses.select("company", "top_course"), "company", "left"),
        keys=[],
        order=[F.desc("enrollments"), "company"],
        values={"rank": "1", "covered": "enrollments"},
    )
    total_enrollments = ranked.agg(F.sum("enrollments")).scalar()
    return ranked.select(
        "company",
        "rank",
        "enrollments",
        "users",
        "active_users",
        "zero_progress",
        "top_course",
        "last_enrolled",
        F.try_divide("covered", total_enrollments).alias("cumulative_share"),
    )


def company_top_learners(rows: DataFrame, k: int = 3) -> DataFrame:
    """Return each company's top ``k`` learners by completions, breaking ties by earliest row."""
    aggregates = aliased_columns(
        completions=f"count_if({IS_COMPLETED})",
        enrollments="count(*)",
        first_row_id="min(row_id)",
    )
    learners = (
        company_scope(rows)
        .filter(HAS_USER)
        .groupBy("company", "username")
        .agg(*aggregates)
    )
    return top_k(
        learners, ["company"], [F.desc("completions"), "first_row_id"], k
    ).select("company", "rank", "username", "completions", "enrollments")


def company_period_comparison(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each company's enrollments, enrolling users and completions with the prior period.

    A comparison is omitted for a company with no activity in either period.
    """
    as_of = f"DATE '{settings.report_day}'"
    count_cols = ("enr_cur", "enr_prior", "cmp_cur", "cmp_prior")
    period_conditions = [
        (
            quoted(name),
            f"enrolled BETWEEN {start} AND {as_of}",
            f"enrolled BETWEEN {prior_start} AND {start} - 1",
            f"finished BETWEEN {start} AND {as_of}",
            f"finished BETWEEN {prior_start} AND {start} - 1",
        )
        for name, (prior_start, start) in comparison_start_exprs(as_of).items()
    ]
    date_cols = aliased_columns(
        enrolled="date(enrollment_date)",
        finished=f"IF({IS_COMPLETED}, date(completion_date), NULL)",
    )
    user_aggs = aliased_columns(
        users_cur="count(username) FILTER (WHERE enr_cur > 0)",
        users_prior="count(username) FILTER (WHERE enr_prior > 0)",
    )
    return (
        company_scope(rows)
        .select("company", "username", *date_cols)
        .selectExpr("*", stack(["comparison", *count_cols], period_conditions))
        .filter(" OR ".join(count_cols))
        .groupBy("company", "comparison", "username")
        .agg(*aggregate_rows({name: row_count(name) for name in count_cols}))
        .groupBy("company", "comparison")
        .agg(
            *sum_columns("enr_cur", "enr_prior"),
            *user_aggs,
            *sum_columns("cmp_cur", "cmp_prior"),
        )
    )


def company_rolling_users(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each company's rolling enrollments and exact distinct users at each month end.

    The window spans ``settings.recent_days``. Each row is exploded to the few month ends whose
    window contains it, up to the latest month in the table.
    """
    aggregates = {"enrollments": row_count(), "completions": row_count(IS_COMPLETED)}
    exclusive_end = f"date_add(day, {settings.recent_days})"
    latest_month = rows.selectExpr(_month_index("date(max(enrollment_date))")).scalar()
    month_bounds = aliased_columns(
        first=_month_index("day"),
        last=f"least({_month_index(exclusive_end)} - 1, latest)",
    )
    return (
        company_scope(rows)
        .withColumns({"day": F.to_date("enrollment_date"), "latest": latest_month})
        .select("*", *month_bounds)
        .withColumn(
            "month", F.expr("explode(IF(first <= last, sequence(first, last), NULL))")
        )
        .groupBy("company", "month", "username")
        .agg(*aggregate_rows(aggregates))
        .groupBy("company", "month")
        .agg(
            *sum_columns("enrollments"),
            *aliased_columns(users="count(username)"),
            *sum_columns("completions"),
        )
        .withColumn(
            "month", F.expr("last_day(make_date(month div 12, month % 12 + 1, 1))")
        )
        .withColumnRenamed("month", "month_end")
    )


def _month_index(date_sql: str) -> str:
    return f"(year({date_sql}) * 12 + month({date_sql}) - 1)"
