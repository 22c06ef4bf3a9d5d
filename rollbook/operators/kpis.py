"""Dashboard KPIs, all derived from a single pass over the users in ``aggregate_cohort_metrics``."""

from itertools import count, pairwise

from pyspark.sql import DataFrame

from rollbook.functions.enrollment import HAS_USER
from rollbook.functions.numbers import COMPLETION_RATE, percent, ratio
from rollbook.functions.sql import aliased_columns, quoted, stack
from rollbook.functions.times import (
    DAY_LABEL_FORMAT,
    MONTH_LABEL_FORMAT,
    label,
    format_date_range,
)
from rollbook.operators.cohorts import summarize_cohorts, explode_own_and_all_cohorts

# Completion histogram buckets, as a mapping of inclusive lower bound to label.
COMPLETION_BUCKETS = {
    0: "0 courses",
    1: "1 course",
    2: "2–3 courses",
    4: "4–5 courses",
    6: "6–10 courses",
    11: "11+ courses",
}


def aggregate_cohort_metrics(users_df: DataFrame) -> DataFrame:
    """Aggregate users into one row per cohort, with the base metrics for all KPIs."""
    is_learner = f"{HAS_USER} AND external_enrollments > 0"
    cumulative_bucket_aggs = {
        f"learners_from_{lower_bound}": f"count_if({is_learner} AND external_completions >= {lower_bound})"
        for lower_bound in COMPLETION_BUCKETS
    }
    return summarize_cohorts(
        explode_own_and_all_cohorts(users_df),
        users="count(username)",
        active_users="count_if(is_active)",
        staff=f"count_if({HAS_USER} AND enrollments > external_enrollments)",
        enrollments="sum(enrollments)",
        completions="sum(completions)",
        external_enrollments="sum(external_enrollments)",
        internal_enrollments="sum(enrollments - external_enrollments)",
        internal_completions="sum(completions - external_completions)",
        learner_completions=f"sum(external_completions) FILTER (WHERE {HAS_USER})",
        external_mobile="sum(external_mobile)",
        first_enrolled="min(first_enrolled)",
        last_enrolled="max(last_enrolled)",
        last_seen="max(last_seen)",
        **cumulative_bucket_aggs,
    )


def cohort_split(metrics_df: DataFrame) -> DataFrame:
    """Return one row counting active users (seen after the platform cutover) and legacy users."""
    return metrics_df.filter("cohort = 'all'").select(
        aliased_columns(
            active_users="active_users",
            legacy_users="users - active_users",
            total_users="users",
            legacy_pct=percent("users - active_users", "users"),
        )
    )


def dataset_extent(metrics_df: DataFrame) -> DataFrame:
    """Return one row with the dataset's size, date range and dashboard date range label."""
    return metrics_df.filter("cohort = 'all'").select(
        aliased_columns(
            total_rows="enrollments",
            users="users",
            first_enrollment="first_enrolled",
            last_enrollment="last_enrolled",
            date_range=f"ifnull({format_date_range('first_enrolled', 'last_enrolled', MONTH_LABEL_FORMAT)}, '')",
        )
    )


def last_login(metrics_df: DataFrame) -> DataFrame:
    """Return each cohort's formatted last login date, or a dash if there is none."""
    date_label = label("last_seen", DAY_LABEL_FORMAT)
    return metrics_df.selectExpr("cohort", f"ifnull({date_label}, '—') AS last_login")


def overall_kpis(metrics_df: DataFrame) -> DataFrame:
    """Return enrollment, completion and user KPIs per cohort, across both audiences."""
    return metrics_df.select(
        aliased_columns(
            cohort="cohort",
            total="enrollments",
            completed="completions",
            unique_users="users",
            completion_rate=COMPLETION_RATE,
            ext_total="external_enrollments",
            int_total="internal_enrollments",
        )
    )


def internal_kpis(metrics_df: DataFrame) -> DataFrame:
    """Return enrollment, completion and user KPIs per cohort, for staff only."""
    return metrics_df.select(
        aliased_columns(
            cohort="cohort",
            total="internal_enrollments",
            completed="internal_completions",
            completion_rate=percent("internal_completions", "internal_enrollments"),
            unique_users="staff",
            avg_comp=ratio("internal_completions", "staff", places=2),
        )
    )


def profile_kpis(metrics_df: DataFrame) -> DataFrame:
    """Return the external learner count, average completions and mobile usage per cohort.

    ``mobile_pct`` divides mobile enrollments by learners, so it can exceed 100.
    """
    learner_count_column = "learners_from_0"
    return metrics_df.select(
        aliased_columns(
            cohort="cohort",
            total_users=learner_count_column,
            avg_completions=ratio(
                "learner_completions", learner_count_column, places=2
            ),
            mobile_yes="external_mobile",
            mobile_pct=percent("external_mobile", learner_count_column),
        )
    )


def completion_histogram(metrics_df: DataFrame) -> DataFrame:
    """Count external learners per cohort and completion bucket, including empty buckets."""
    cumulative_counts = [
        *(f"learners_from_{lower_bound}" for lower_bound in COMPLETION_BUCKETS),
        "0",
    ]
    bucket_counts = (
        f"{current_count} - {next_count}"
        for current_count, next_count in pairwise(cumulative_counts)
    )
    buckets = zip(count(1), map(quoted, COMPLETION_BUCKETS.values()), bucket_counts)
    return metrics_df.selectExpr("cohort", stack(["bucket", "label", "users"], buckets))
