"""The user-level table from which all per-user metrics are derived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    HAS_USER,
    IS_COMPLETED,
    IS_EXTERNAL,
    IS_MOBILE,
    has_activity_after_cutover,
)
from rollbook.functions.sql import aliased_columns
from rollbook.functions.totals import (
    merge_partial_aggregates,
    aggregate_rows,
    max_of,
    min_of,
    row_count,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings

# Attributes that can vary across a user's rows. Values come from the user's first external row.
FIRST_ROW_ATTRIBUTES = ("job_title", "company_enriched")


def aggregate_user_totals(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    attributes: Sequence[str] = FIRST_ROW_ATTRIBUTES,
) -> DataFrame:
    """Return one row per username with totals and the ``attributes`` of their first external row.

    Rows without a user are grouped under a null username, so sums still cover the whole table.
    Partial aggregation reduces shared logins before the shuffle. Selecting a string value requires
    a sort-based aggregate, so rows are first aggregated by user and attributes, and only the few
    resulting groups are sorted.
    """
    aggregates = {
        "last_seen": max_of("last_access"),
        "first_enrolled": min_of("enrollment_date"),
        "last_enrolled": max_of("enrollment_date"),
        "enrollments": row_count(),
        "completions": row_count(IS_COMPLETED),
        "external_enrollments": row_count(IS_EXTERNAL),
        "external_completions": row_count(IS_EXTERNAL, IS_COMPLETED),
        "external_mobile": row_count(IS_EXTERNAL, IS_MOBILE),
        "first_row_id": min_of(f"IF({IS_EXTERNAL}, row_id, NULL)"),
    }
    attributes = [name for name in attributes if name in df.columns]
    users_df = df.groupBy("username", *attributes).agg(*aggregate_rows(aggregates))
    if attributes:
        first_value_cols = aliased_columns(
            **{name: f"min_by({name}, first_row_id)" for name in attributes}
        )
        users_df = users_df.groupBy("username").agg(
            *merge_partial_aggregates(aggregates), *first_value_cols
        )
    return users_df.withColumn(
        "is_active", F.expr(has_activity_after_cutover("last_seen", settings))
    )


def user_last_access(users_df: DataFrame) -> DataFrame:
    """Return each user's latest access time and active flag."""
    return users_df.filter(HAS_USER).select("username", "last_seen", "is_active")
