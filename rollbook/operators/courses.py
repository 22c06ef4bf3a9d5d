"""Course analytics: enrollment funnels, completion curves, co-occurrence and transitions."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    COMPLETION_SECONDS,
    HAS_COURSE,
    HAS_PAIR,
    IS_COMPLETED,
    IS_IN_PROGRESS,
    IS_NEVER_STARTED,
)
from rollbook.functions.numbers import COMPLETION_RATE
from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import SECONDS_PER_DAY
from rollbook.operators.cooccurrence import TILE, CourseIndex, cooccurrence
from rollbook.operators.ordering import exact_quantiles, with_previous_value
from rollbook.sources.scratch import materialize

DURATION_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def course_funnel(enrollments_df: DataFrame) -> DataFrame:
    """Return funnel counts, completion rate and time-to-completion quantiles for each course."""
    with_course_df = enrollments_df.filter(HAS_COURSE)
    count_aggs = aliased_columns(
        enrollments="count(*)",
        users="count(DISTINCT username)",
        zero_progress=f"count_if({IS_NEVER_STARTED})",
        in_progress=f"count_if({IS_IN_PROGRESS})",
        completions=f"count_if({IS_COMPLETED})",
    )
    completed_df = with_course_df.filter(IS_COMPLETED).withColumn(
        "seconds", F.expr(COMPLETION_SECONDS)
    )
    durations_df = materialize(
        completed_df.select("row_id", "course", "seconds")
    ).dropna()
    quantiles_df = exact_quantiles(
        durations_df, "course", "seconds", DURATION_QUANTILES, SECONDS_PER_DAY
    )
    return (
        with_course_df.groupBy("course")
        .agg(*count_aggs)
        .withColumn("rate", F.expr(COMPLETION_RATE))
        .join(quantiles_df, "course", "left")
    )


def completion_curves(enrollments_df: DataFrame) -> DataFrame:
    """Estimate each course's cumulative completion share by days since enrollment (Kaplan-Meier).

    Open enrollments are right-censored at the table's latest enrollment date. Completions with a
    missing date or one before enrollment are excluded. Rows are pre-aggregated by course and day,
    so each window partition has at most one row per day.
    """
    count_aggs = aliased_columns(leaving="count(*)", completions="count_if(finished)")
    observed_seconds = "bigint(IF(finished, completion_date, anchor) - enrollment_date)"
    duration_window = Window.partitionBy("course").orderBy("duration_days")
    prior_exits = F.sum("leaving").over(duration_window) - F.col("leaving")
    survival_probability = F.product(1 - F.col("completions") / F.col("at_risk")).over(
        duration_window
    )
    return (
        enrollments_df.filter(f"{HAS_COURSE} AND enrollment_date IS NOT NULL")
        .filter(f"NOT {IS_COMPLETED} OR completion_date >= enrollment_date")
        .withColumn("anchor", enrollments_df.agg(F.max("enrollment_date")).scalar())
        .withColumn("finished", F.expr(f"{IS_COMPLETED} AND completion_date <= anchor"))
        .groupBy(
            "course",
            *aliased_columns(
                duration_days=f"int({observed_seconds} div {SECONDS_PER_DAY})"
            ),
        )
        .agg(*count_aggs)
        .withColumn(
            "at_risk", F.sum("leaving").over(Window.partitionBy("course")) - prior_exits
        )
        .filter("completions > 0")
        .select("course", "duration_days", "at_risk", "completions")
        .withColumn("completed_share", 1 - survival_probability)
    )


def course_pairs(
    enrollments_df: DataFrame, min_users: int = 5, tile: int = TILE
) -> DataFrame:
    """Return course pairs completed by at least ``min_users`` common users, with their lift.

    Lift is the ratio of observed co-occurrence to that expected if the courses were independent.
    There is no cap on the number of courses per user.
    """
    completed_df = enrollments_df.filter(f"{IS_COMPLETED} AND {HAS_PAIR}")
    entries_df = materialize(
        completed_df.selectExpr("username AS owner", "course").distinct()
    )
    catalog = CourseIndex(
        entries_df.groupBy("course").count().filter(f"count >= {min_users}")
    )
    course_a_df, course_b_df = (
        catalog.courses.select("number", "course", "count").toDF(
            side, f"course_{side}", f"users_{side}"
        )
        for side in "ab"
    )
    return (
        cooccurrence(entries_df.withColumn("weight", F.lit(1)), catalog, tile)
        .filter(f"a < b AND total >= {min_users}")
        .join(course_a_df, "a")
        .join(course_b_df, "b")
        .withColumn("all_users", entries_df.agg(F.count_distinct("owner")).scalar())
        .selectExpr(
            "course_a",
            "course_b",
            "bigint(total) AS users_both",
            "users_a",
            "users_b",
            "total * all_users / (double(users_a) * users_b) AS lift",
        )
    )


def course_transitions(enrollments_df: DataFrame) -> DataFrame:
    """Count course-to-course transitions, using each user's first enrollment in each course."""
    first_enrollments_df = (
        enrollments_df.filter(HAS_PAIR)
        .groupBy("username", "course")
        .agg(*aliased_columns(enrolled="min(enrollment_date)"))
        .filter("enrolled IS NOT NULL")
    )
    return (
        with_previous_value(
            first_enrollments_df,
            ["username"],
            "date(enrolled)",
            ["enrolled", "course"],
            "course",
        )
        .filter("previous IS NOT NULL")
        .groupBy(aliased_columns(from_course="previous", to_course="course"))
        .agg(*aliased_columns(users="count(*)"))
        .withColumn(
            "share", F.expr("users / sum(users) OVER (PARTITION BY from_course)")
        )
    )
