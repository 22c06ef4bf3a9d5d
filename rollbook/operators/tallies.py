"""Enrollment counts by cohort for each reporting dimension (facet), computed in one pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.functions.enrollment import (
    HAS_COURSE,
    HAS_USER,
    IS_COMPLETED,
    IS_ENROLLED_ONLY,
    IS_EXTERNAL,
    IS_IN_PROGRESS,
)
from rollbook.functions.sql import quoted, stack
from rollbook.functions.totals import max_of, min_of, row_count
from rollbook.operators.cohorts import aggregate_by_cohort
from rollbook.operators.rules import with_department
from rollbook.settings import DEFAULT_SETTINGS, Settings


class Facet(NamedTuple):
    """SQL expressions for a dimension's filter (``rows``) and grouping keys (``label``, ``day``)."""

    rows: str = "true"
    label: str = "NULL"
    day: str = "NULL"


FACETS = {
    "enrolled": Facet(day="enrollment_date"),
    "completed": Facet(day=f"IF({IS_COMPLETED}, completion_date, NULL)"),
    "department": Facet("is_internal", label="department", day="enrollment_date"),
    "course": Facet(f"{IS_COMPLETED} AND {HAS_COURSE}", label="course"),
    "company": Facet(IS_EXTERNAL, label="company_enriched"),
    "branch": Facet(IS_EXTERNAL, label="branch"),
}

_COUNT_AGGREGATES = {
    "enrollments": row_count(),
    "completions": row_count(IS_COMPLETED),
    "external_enrollments": row_count(IS_EXTERNAL),
    "external_completions": row_count(IS_EXTERNAL, IS_COMPLETED),
    "external_in_progress": row_count(IS_EXTERNAL, IS_IN_PROGRESS),
    "external_enrolled_only": row_count(IS_EXTERNAL, IS_ENROLLED_ONLY),
    "first_enrolled": min_of("enrollment_date"),
    "last_enrolled": max_of("enrollment_date"),
}


def count_enrollments_by_facet(
    df: DataFrame,
    facets: Sequence[str] = tuple(FACETS),
    settings: Settings = DEFAULT_SETTINGS,
    users: DataFrame | None = None,
) -> DataFrame:
    """Count enrollments by ``cohort``, ``facet``, ``label`` and ``day`` for the selected facets.

    Spark prunes unused counts and the input columns that only they need.
    Pass the materialized ``aggregate_user_totals`` of ``df`` as ``users`` to avoid a second scan.
    """
    selected_facets = {name: FACETS[name] for name in facets}
    facet_rows = (
        (quoted(name), spec.rows, f"string({spec.label})", f"date({spec.day})")
        for name, spec in selected_facets.items()
    )
    stacked_df = (
        (with_department(df, settings) if "department" in selected_facets else df)
        .selectExpr("*", stack(["facet", "_counts", "label", "day"], facet_rows))
        .filter("_counts")
    )
    activity_df = df if users is None else users
    return aggregate_by_cohort(
        stacked_df, ["facet", "label", "day"], _COUNT_AGGREGATES, activity_df, settings
    )


def count_logins(users: DataFrame) -> DataFrame:
    """Count users by ``cohort`` and ``day`` of latest access, as the ``login`` facet."""
    aggregates = {"logins": row_count(HAS_USER)}
    if "first_enrolled" in users.columns:
        aggregates["first_enrolled"] = min_of("first_enrolled")
        aggregates["last_enrolled"] = max_of("last_enrolled")
    login_events_df = users.selectExpr(
        "*", "'login' AS facet", "date(last_seen) AS day"
    )
    return aggregate_by_cohort(login_events_df, ["facet", "day"], aggregates)


def facet(facet_counts_df: DataFrame, name: str) -> DataFrame:
    """Filter the counts to one facet and rename ``label`` to the facet's name."""
    return facet_counts_df.filter(f"facet = '{name}'").withColumnRenamed("label", name)
