"""Learner analytics: profiles, job roles, rankings and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_USER, IS_LEARNER
from rollbook.functions.numbers import COMPLETION_RATE
from rollbook.functions.sql import aliased_columns, quoted
from rollbook.functions.times import truncate_to_month
from rollbook.functions.totals import sum_columns
from rollbook.operators.cohorts import explode_own_and_all_cohorts
from rollbook.operators.ordering import top_k
from rollbook.operators.rules import with_role
from rollbook.operators.skew import file_block_salt, salted_join
from rollbook.operators.users import FIRST_ROW_ATTRIBUTES, aggregate_user_totals
from rollbook.schema import PLACEHOLDERS
from rollbook.settings import DEFAULT_SETTINGS, Settings


def learner_profiles(users_df: DataFrame) -> DataFrame:
    """Return each external learner's counts, with the job title and company of their first row."""
    return (
        users_df.filter(f"{HAS_USER} AND external_enrollments > 0")
        .selectExpr(
            "username",
            "first_row_id",
            *(name for name in FIRST_ROW_ATTRIBUTES if name in users_df.columns),
            "is_active",
            "external_enrollments AS enrollments",
            "external_completions AS completions",
        )
        .withColumnRenamed("company_enriched", "company")
    )


def role_summary(
    users_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate learner metrics by cohort and role family, ranking roles by learner count."""
    return (
        explode_own_and_all_cohorts(
            with_role(learner_profiles(users_df), settings=settings)
        )
        .groupBy("cohort", "role")
        .agg(
            *aliased_columns(users="count(*)"),
            *sum_columns("enrollments", "completions"),
        )
        .selectExpr(
            "cohort",
            "role",
            "row_number() OVER (PARTITION BY cohort ORDER BY users DESC, role) AS rank",
            "users",
            "enrollments",
            "completions",
            f"{COMPLETION_RATE} AS rate",
        )
    )


def top_users(users_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each cohort's top ``k`` learners by completions, breaking ties by ``first_row_id``."""
    learners_df = explode_own_and_all_cohorts(learner_profiles(users_df))
    display_columns = [
        f"IF({name} IN ({quoted(*PLACEHOLDERS)}), '', {name}) AS {name}"
        for name in ("company", "job_title")
    ]
    return top_k(
        learners_df, ["cohort"], [F.desc("completions"), "first_row_id"], k
    ).selectExpr(
        "cohort", "rank", "username", *display_columns, "completions", "enrollments"
    )


def role_enrollments(
    enrollments_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return external learners' enrollments with the role family from each learner's first row."""
    learner_enrollments_df = enrollments_df.filter(IS_LEARNER)
    roles_df = with_role(
        aggregate_user_totals(learner_enrollments_df, settings, ["job_title"]),
        settings=settings,
    )
    joined_df = salted_join(
        learner_enrollments_df,
        roles_df.select("username", "role"),
        ["username"],
        file_block_salt(),
    )
    return joined_df.select("row_id", "username", "role", "course", "status")


def learner_retention(enrollments_df: DataFrame) -> DataFrame:
    """Compute monthly retention: users enrolling in each month, by month of first enrollment.

    Both windows run over distinct months, so each partition has at most one row per month.
    """
    return (
        enrollments_df.filter(HAS_USER)
        .selectExpr("username", f"{truncate_to_month('enrollment_date')} AS month")
        .distinct()
        .withColumn("first_month", F.min("month").over(Window.partitionBy("username")))
        .filter("month IS NOT NULL")
        .groupBy(
            "first_month",
            *aliased_columns(months_later="int(months_between(month, first_month))"),
        )
        .agg(*aliased_columns(users="count(*)"))
        .withColumn("starters", F.max("users").over(Window.partitionBy("first_month")))
        .withColumn("share", F.try_divide("users", "starters"))
    )
